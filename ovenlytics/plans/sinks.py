"""Writers for the report pack and the per-branch packs.

Each call writes into a fresh run folder ``<folder>/run=<id>`` and never
deletes anything; readers take the newest run (``latest_run``), so writing
again replaces the earlier output for every reader without appending to it.
"""

from __future__ import annotations

import datetime as _dt
import uuid
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from ovenlytics.plans.pack import text_ready

TEXT_FORMATS = ("csv", "json", "text")

# Reports written at the same time: each is its own Spark job, and most are small
# aggregates, so running several at once keeps the cluster's task slots busy.
CONCURRENT_WRITES = 8


def _each(fn, names, parallel: int):
    """``fn`` over ``names`` on ``parallel`` driver threads (each submits its own Spark jobs), in order."""
    if parallel <= 1:
        return [fn(n) for n in names]
    with ThreadPoolExecutor(max_workers=parallel) as pool:
        return list(pool.map(fn, names))


def new_run_id() -> str:
    return _dt.datetime.now(_dt.timezone.utc).strftime("%Y%m%dT%H%M%S%f") + "-" + uuid.uuid4().hex[:8]


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(conf), p


def latest_run(spark: SparkSession, folder: str) -> str | None:
    """The newest finished ``run=`` folder under ``folder`` (names sort by time), or None.

    A run is finished once Spark has marked its table, or the manifest written last, as complete."""
    fs, p = _fs(spark, folder)
    if not fs.exists(p):
        return None
    for name in sorted((s.getPath().getName() for s in fs.listStatus(p)), reverse=True):
        run = f"{folder.rstrip('/')}/{name}"
        if name.startswith("run=") and any(fs.exists(_fs(spark, f"{run}/{mark}")[1]) for mark in ("_SUCCESS", "_manifest/_SUCCESS")):
            return run
    return None


def _prepare(df: DataFrame, fmt: str) -> DataFrame:
    return text_ready(df) if fmt in TEXT_FORMATS else df


def _writer(df: DataFrame, fmt: str):
    w = df.write.mode("errorifexists").format(fmt)
    if fmt in TEXT_FORMATS:  # listings repeat most of each line's text, which takes many times the lines' own size
        w = w.option("compression", "gzip")
    if fmt == "csv":
        w = w.option("header", True).option("quote", '"').option("escape", '"') \
            .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
    return w


def _read(spark: SparkSession, path: str, fmt: str) -> DataFrame:
    r = spark.read.format(fmt)
    if fmt == "csv":
        r = r.option("header", True).option("multiLine", True).option("quote", '"').option("escape", '"')
    return r.load(path)


def write_report_pack(spark: SparkSession, reports: dict[str, DataFrame], folder: str,
                      fmt: str = "parquet", names=None, parallel: int = CONCURRENT_WRITES) -> DataFrame:
    """Write the chosen reports (default all), one table per report, plus a manifest.

    Returns the manifest: one row per report with the number of rows written, counted
    while they are written.
    An empty report is still written with its columns.  Up to ``parallel`` reports
    are written at once.
    """
    run = f"{folder.rstrip('/')}/run={new_run_id()}"

    def one(name):
        written = Observation()
        counted = _prepare(reports[name], fmt).observe(written, F.count(F.lit(1)).alias("rows"))
        _writer(counted, fmt).save(f"{run}/{name}")
        return name, written.get.get("rows", 0)  # a table known to be empty is not observed

    counts = _each(one, list(names or reports), parallel)
    manifest = spark.createDataFrame(counts, "report string, row_count bigint")
    manifest.coalesce(1).write.mode("errorifexists").parquet(f"{run}/_manifest")
    return spark.read.parquet(f"{run}/_manifest")


def write_branch_packs(spark: SparkSession, reports: dict[str, DataFrame], folder: str,
                       fmt: str = "parquet", parallel: int = CONCURRENT_WRITES) -> DataFrame:
    """Write each report partitioned by branch (one folder per branch) in one pass per report.

    Rows are dealt out by ranges of branch and further columns first: each task writes to few branches,
    large branches are shared by several tasks, and the number of files follows the data.

    Returns one manifest row per (report, branch) with the rows written for that branch.
    """
    run = f"{folder.rstrip('/')}/run={new_run_id()}"

    def one(name):
        path, rows = f"{run}/{name}", _prepare(reports[name], fmt)
        plain = [c for c, kind in rows.dtypes if c != "branch" and not kind.startswith(("array", "map", "struct"))]
        _writer(rows.repartitionByRange("branch", *plain[:3]), fmt).partitionBy("branch").save(path)
        return name, path

    parts = []
    for name, path in _each(one, list(reports), parallel):
        written = _read(spark, path, fmt)
        parts.append(written.groupBy(F.coalesce(F.col("branch").cast("string"), F.lit("")).alias("branch"))
                     .agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(name).alias("report"), "branch",
                                                                         "row_count"))
    manifest = parts[0]
    for p in parts[1:]:
        manifest = manifest.unionByName(p)
    manifest.coalesce(1).write.mode("errorifexists").parquet(f"{run}/_manifest")
    return spark.read.parquet(f"{run}/_manifest")


def read_report(spark: SparkSession, folder: str, name: str, fmt: str = "parquet") -> DataFrame:
    """A report of the newest run under ``folder``."""
    run = latest_run(spark, folder)
    if run is None:
        raise FileNotFoundError(f"no report run under {folder}")
    return _read(spark, f"{run}/{name}", fmt)


def commit_batch(spark: SparkSession, df: DataFrame, folder: str, batch_id: int) -> bool:
    """Write one micro-batch's output to ``<folder>/batch=<id>`` at most once.

    The batch is written to a private staging folder (``_staging``, hidden from readers)
    and then renamed into place.  A replayed batch whose folder is already in place is
    skipped, so a restart after a lost executor or driver neither repeats nor overwrites
    output.  Returns True when this call put the batch in place.
    """
    fs, final = _fs(spark, f"{folder.rstrip('/')}/batch={batch_id}")
    if fs.exists(final):
        return False
    staging = f"{folder.rstrip('/')}/_staging/batch={batch_id}-{new_run_id()}"
    df.write.mode("errorifexists").parquet(staging)
    _, staged = _fs(spark, staging)
    fs.mkdirs(final.getParent())
    if fs.rename(staged, final):
        return True
    if fs.exists(final):
        # Another attempt of the same batch won the rename; this attempt's copy is its own.
        fs.delete(staged, True)
        return False
    raise IOError(f"could not move batch {batch_id} into {folder}")
