"""Helpers shared by the corpus operators: derived columns through Arrow, and stored tables."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ovenlytics.session import scratch_path

_ROWS = 1000  # rows whose new columns a task makes at once


def column(name: str) -> Column:
    """The column of exactly this name, whatever characters it holds."""
    return F.col("`" + name.replace("`", "``") + "`")


def others(df: DataFrame, names: Iterable[str]) -> list[str]:
    """The columns of ``df`` that a result with the columns ``names`` keeps beside them; an
    input column of the same name (in any case) gives way."""
    taken = {n.lower() for n in names}
    return [c for c in df.columns if c.lower() not in taken]


def free_name(taken: Iterable[str]) -> str:
    """A column name that ``taken`` does not hold."""
    return "_" * (1 + max([0, *map(len, taken)]))


def with_text_columns(df: DataFrame, text: str, added: str | T.StructType,
                      start: Callable[[], Callable[[pa.Array], list]], keep: list[str] | None = None) -> DataFrame:
    """``df`` (or its columns ``keep``) with columns computed from the whole text of each row.

    ``start`` runs once in each task and returns a function from an Arrow array of texts to
    the new columns' values.  Rows are neither moved nor reordered.
    """
    added = added if isinstance(added, T.StructType) else T._parse_datatype_string(added)
    keep = others(df, added.names) if keep is None else keep
    source = df.select(*[column(c) for c in keep], column(text).cast("string").alias(free_name(keep)))
    schema = T.StructType([*source.schema.fields[:-1], *added.fields])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark.sql.pandas.types import to_arrow_schema

        out = to_arrow_schema(schema)
        compute = start()
        for batch in (b.slice(at, _ROWS) for b in batches for at in range(0, len(b), _ROWS)):
            new = [v if isinstance(v, pa.Array) else pa.array(v, f.type)
                   for v, f in zip(compute(batch.column(len(keep))), list(out)[len(keep):])]
            yield pa.RecordBatch.from_arrays([*batch.columns[:len(keep)], *new], names=out.names)
        pa.default_memory_pool().release_unused()  # the worker lives on for other stages

    return source.mapInArrow(run, schema)


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as a Parquet table of its own in the shared checkpoint folder and read it
    back: later steps scan the table, also after executors are lost."""
    path = scratch_path(df.sparkSession, f"{name}-{uuid.uuid4().hex}")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def with_row_key(df: DataFrame) -> tuple[DataFrame, str]:
    """``df`` stored with one more column that numbers its rows, and that column's name.  Stored,
    the numbers stay the same however often the rows are read."""
    key = free_name(df.columns)
    return stored(df.withColumn(key, F.monotonically_increasing_id()), "numbered-rows"), key


def release_shuffles(spark: SparkSession) -> None:
    """Let Spark delete the files of finished shuffles.  It does so when the driver's garbage
    collector finds them unused, which may take long in a job of many steps."""
    spark.sparkContext._jvm.System.gc()
