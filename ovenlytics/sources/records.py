"""Records of delimited text whose quoted cells may break lines, read by many tasks per file.

Spark deals large files out in splits, and a line break only ends a record outside quotes.  One pass
counts the quotes of each split; their running parity tells every split whether it begins inside a
quoted cell.  A second pass joins lines to records within each split, and the pieces of records that
cross split borders are put together afterwards.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

_KEPT = 4 << 20  # characters of finished records held before they are passed on


def _lines(spark: SparkSession, path: str) -> DataFrame:
    """Lines with their file and the start of their split; a carriage return stays with its line."""
    return (spark.read.option("lineSep", "\n").text(path)
            .select(F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("split"), "value"))


def _joined(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Lines (with file, split and whether the split begins inside quotes) to records.

    ``edge`` is 0 for whole records, 1 for what ends a record of an earlier split, 2 for a split that lies
    within one record, and 3 for what begins a record that a later split ends."""
    at, open_, begun, first = None, False, True, False
    kept: list[str] = []
    out: list[tuple] = []
    size = 0

    def flush():
        rows, out[:] = list(out), []
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), (
            pa.string(), pa.int64(), pa.int64(), pa.bool_(), pa.string()))], names=["file", "split", "edge", "first", "record"])

    def leave():
        if at is not None and (open_ or kept):
            out.append((*at, 3 if begun else 2, first and begun, "\n".join(kept)))

    for batch in batches:
        odd = pc.equal(pc.bit_wise_and(pc.count_substring(batch.column(3), '"'), 1), 1).to_pylist()
        for file, split, inside, line, turns in zip(*(batch.column(k).to_pylist() for k in range(4)), odd):
            if at != (file, split):
                leave()
                at, open_, begun, first, kept = (file, split), inside, not inside, split == 0, []
            kept.append(line)
            size += len(line)
            open_ ^= turns
            if not open_:
                out.append((*at, 0 if begun else 1, first and begun, "\n".join(kept)))
                first, begun, kept = first and not begun, True, []
        if size > _KEPT and out:
            size = 0
            yield flush()
    leave()
    if out:
        yield flush()


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """``record`` (its text, without the line break that ends it) and ``first`` (whether it is its file's first
    record) of every record under ``path``.

    A quote inside a cell has to be doubled and its cell quoted, as exports write it.  The splits' parities
    are broadcast: one short row per split of a file.
    """
    lines = _lines(spark, path)
    quotes = F.sum(F.length("value") - F.length(F.replace("value", F.lit('"'), F.lit("")))).alias("n")
    before = F.sum("n").over(Window.partitionBy("file").orderBy("split").rowsBetween(Window.unboundedPreceding, -1))
    splits = lines.groupBy("file", "split").agg(quotes).select("file", "split", (F.coalesce(before, F.lit(0)) % 2 == 1).alias("inside"))
    marked = lines.join(F.broadcast(splits), ["file", "split"]).select("file", "split", "inside", "value")
    pieces = marked.mapInArrow(_joined, "file string, split long, edge long, first boolean, record string")

    crossing = pieces.where("edge > 0")
    place = Window.partitionBy("file").orderBy("split", "edge")
    crossing = crossing.withColumn("_of", F.sum(F.when(F.col("edge") == 3, 1).otherwise(0)).over(place))
    parts = F.array_sort(F.collect_list(F.struct("split", "edge", "record")))
    whole = crossing.groupBy("file", "_of").agg(F.bool_or("first").alias("first"),
                                                F.array_join(F.transform(parts, lambda p: p["record"]), "\n").alias("record"))
    return pieces.where("edge = 0").select("first", "record").unionByName(whole.select("first", "record"))
