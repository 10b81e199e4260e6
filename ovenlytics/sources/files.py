"""Delimited-text and JSON exports of order lines."""

from __future__ import annotations

import csv

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ovenlytics.sources.database import DB_FIELDS, DB_TIME_FIELDS, conform_db_export
from ovenlytics.sources.records import read_records
from ovenlytics.sources.sheet import conform_headers

CANDIDATE_DELIMITERS = ",;|\t"


def sniff_delimiter(header_line: str) -> str:
    """Tab if it splits the header into more than one column, else the sniffed delimiter (comma by default)."""
    if len(header_line.split("\t")) > 1:
        return "\t"
    try:
        return csv.Sniffer().sniff(header_line, delimiters=CANDIDATE_DELIMITERS).delimiter
    except csv.Error:
        return ","


_CSV = {"quote": '"', "escape": '"', "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}


def read_delimited(spark: SparkSession, path: str, sep: str | None = None, multiline: bool = True) -> DataFrame:
    """CSV, TSV or TXT export with a header; every column as text, missing cells "".

    Without ``sep`` only the first line of the export is read on the driver to choose the
    delimiter.  With ``multiline`` quoted cells may hold delimiters, quotes and line breaks
    (chef notes do); large files are still read by many tasks (see ``records``).  Exports known to keep
    every record on one line can pass ``multiline=False``, which saves a pass over the data.
    """
    if sep is None:
        first = spark.read.text(path).limit(1).collect()
        sep = sniff_delimiter(first[0][0] if first else "")
    whole = spark.read.options(**_CSV).option("header", True).option("sep", sep).option("multiLine", multiline).csv(path)
    names = whole.columns
    if not multiline or not names:
        return whole.select(*[F.coalesce(F.col(f"`{c}`"), F.lit("")).alias(c) for c in names])
    rows = read_records(spark, path).where(~F.col("first") & (F.trim(F.rtrim("record", F.lit("\r"))) != ""))
    schema = ", ".join(f"c{k} string" for k in range(len(names)))
    cells = F.from_csv(F.regexp_replace("record", "\r$", ""), schema, {**_CSV, "sep": sep})
    rows = rows.select(cells.alias("_c"))
    return rows.select(*[F.coalesce(F.col(f"_c.c{k}"), F.lit("")).alias(c) for k, c in enumerate(names)])


def write_delimited(df: DataFrame, path: str, sep: str = ",") -> None:
    """Write lines as text with a header, quoting so that quotes, delimiters and line breaks
    round-trip.  The target must not exist yet: nothing is overwritten."""
    (df.write.mode("errorifexists").option("header", True).option("sep", sep).option("quote", '"')
     .option("escape", '"').option("quoteAll", True).option("ignoreLeadingWhiteSpace", False)
     .option("ignoreTrailingWhiteSpace", False).csv(path))


def read_json_records(spark: SparkSession, path: str, multiline: bool = False) -> DataFrame:
    """JSON records (one per line unless ``multiline``) with every primitive read as text."""
    return spark.read.option("primitivesAsString", True).option("multiLine", multiline).json(path)


def read_json_orders(spark: SparkSession, path: str, multiline: bool = False) -> DataFrame:
    """JSON order records in the raw line shape.

    Records carrying an ``order_id`` field are database rows and go through the database
    conformer (database fields they lack count as blank); any other records are read as
    sheet-shaped lines and bound by their headers.  Only the inferred schema decides the
    route, so no record reaches the driver.
    """
    df = read_json_records(spark, path, multiline)
    if "order_id" not in df.columns:
        return conform_headers(df)
    needed = ["id", *DB_FIELDS.values(), "delivery_date", "pickup_time", "courier_handoff_time", *DB_TIME_FIELDS]
    missing = [c for c in dict.fromkeys(needed) if c not in df.columns]
    filled = df.select("*", *[F.lit(None).cast("string").alias(c) for c in missing])
    if "id" in missing:
        filled = filled.withColumn("id", F.monotonically_increasing_id())
    return conform_db_export(filled.withColumn("id", F.col("id").cast("bigint")))
