"""Delimited files with line breaks in cells, cut into many splits."""

import csv
import random

import pytest

from ovenlytics.sources import files


@pytest.mark.parametrize("split", ["64b", "1k", "64m"])
@pytest.mark.parametrize("ending", ["\n", "\r\n"])
def test_exact_round_trip_over_many_splits(spark, tmp_path, split, ending):
    pick = random.Random(len(split))
    parts = ["a", "\n", '"', ",", " ", "\t", "ملاحظة", "\n\n", '""', "x" * 90, ""]
    rows = {(k, n): ["".join(pick.choices(parts, k=pick.randint(0, 8))) for _ in range(3)] for k in range(2) for n in range(150)}
    rows[0, 7] = ["long\n" * 400, '"', "\n"]  # a record over many splits
    for k in range(2):
        with open(tmp_path / f"part-{k}.csv", "w", newline="", encoding="utf-8") as f:
            out = csv.writer(f, quoting=csv.QUOTE_ALL, lineterminator=ending)
            out.writerow(["id", "first note", "b", "c"])
            out.writerows([f"{k}-{n}", *cells] for (part, n), cells in rows.items() if part == k)
    spark.conf.set("spark.sql.files.maxPartitionBytes", split)
    spark.conf.set("spark.sql.files.openCostInBytes", "1b")
    try:
        table = files.read_delimited(spark, str(tmp_path), ",")
        assert table.columns == ["id", "first note", "b", "c"]
        got = sorted(map(tuple, table.collect()))
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
        spark.conf.unset("spark.sql.files.openCostInBytes")
    assert got == sorted((f"{k}-{n}", *cells) for (k, n), cells in rows.items())


def test_one_large_file_is_read_by_many_tasks(spark, tmp_path):
    (tmp_path / "a.csv").write_text('id,note\n' + '1,"line\nbreak"\n' * 2000)
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4k")
    try:
        table = files.read_delimited(spark, str(tmp_path / "a.csv"))
        assert table.rdd.getNumPartitions() > 4 and table.where("note = 'line\nbreak'").count() == 2000
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
