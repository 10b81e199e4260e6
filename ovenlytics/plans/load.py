"""The nightly load: all order sources in one cleansed table, and what each of them brought."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ovenlytics.config import DEFAULT_RULES, Rules
from ovenlytics.functions import text as T
from ovenlytics.operators.cleanse import RAW_ROLES, prepare_items
from ovenlytics.plans.sinks import latest_run, new_run_id


def load_sources(spark: SparkSession, sources: dict[str, DataFrame], table: str, missing: dict[str, list[str]] | None = None,
                 rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Cleanse the raw lines of every source, store them with their ``source`` in one table, and return one
    row per source: lines loaded, lines without a time or a date, orders, the dates they span, and
    the roles that found no header (``missing``, per source).

    Each load is written to a fresh ``run=<id>`` folder of ``table``; ``loaded_lines`` reads the newest
    finished one, so a rerun replaces the earlier load for all readers.
    """
    lines = reduce(DataFrame.unionByName, [
        raw.select("line_seq", *RAW_ROLES, F.lit(name).alias("source"),
                   (T.strip(F.coalesce("time_raw", F.lit(""))) == "").alias("no_time_cell")) for name, raw in sources.items()])
    run = f"{table.rstrip('/')}/run={new_run_id()}"
    prepare_items(lines, rules, keep=("source", "no_time_cell")).write.mode("errorifexists").parquet(run)
    stored = spark.read.parquet(run)
    brought = stored.groupBy("source").agg(
        F.count("*").alias("rows_loaded"), F.count_if("no_time_cell").alias("blank_time_rows"),
        F.count_if(F.col("pickup_ts").isNull()).alias("undated_rows"), F.count_distinct("order_key").alias("orders"),
        F.min("pickup_date").alias("first_date"), F.max("pickup_date").alias("last_date"))
    names = spark.createDataFrame([(n, sorted((missing or {}).get(n, []))) for n in sources], "source string, missing_roles array<string>")
    counts = ("rows_loaded", "blank_time_rows", "undated_rows", "orders")
    return names.join(brought, "source", "left").select(
        "source", *[F.coalesce(c, F.lit(0).cast("bigint")).alias(c) for c in counts], "first_date", "last_date", "missing_roles")


def loaded_lines(spark: SparkSession, table: str) -> DataFrame:
    """The cleansed lines of the newest finished load."""
    run = latest_run(spark, table)
    if run is None:
        raise FileNotFoundError(f"no load at {table}")
    return spark.read.parquet(run)
