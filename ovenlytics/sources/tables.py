"""Parquet tables of a data folder."""

from __future__ import annotations

import math
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

ROWS_PER_TASK = 100_000  # rows that one task cleanses, on average


def table_path(folder: str, name: str) -> str:
    return os.path.join(folder, f"{name}.parquet")


def table_state(spark: SparkSession, folder: str, name: str) -> tuple:
    """Names, sizes and times of a table's files; it differs once the table has changed."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(table_path(folder, name))
    files = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).listFiles(path, True)
    found = []
    while files.hasNext():
        f = files.next()
        found.append((f.getPath().toString(), f.getLen(), f.getModificationTime()))
    return tuple(sorted(found))


def read_table(spark: SparkSession, folder: str, name: str, spread: bool = True) -> DataFrame:
    """Read ``<folder>/<name>.parquet``; filters and projections push into the scan.

    Cleansing is CPU-heavy per row, far more than a shuffle, and a file's bytes say little
    about its rows (a block of rows is read by one task, however large it is).  So rows are
    dealt out by their id, the first column, to at least one task per slot, and to more in a
    large table: a task has about ``ROWS_PER_TASK`` rows whatever the table's size.
    ``spread=False`` returns the table as scanned.
    """
    df = spark.read.parquet(table_path(folder, name))
    if spread:
        tasks = max(spark.sparkContext.defaultParallelism, math.ceil(df.count() / ROWS_PER_TASK))
        df = df.repartition(tasks, F.xxhash64(df.columns[0]))
    return df
