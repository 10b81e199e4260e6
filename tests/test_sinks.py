"""Micro-batch output is put in place once and replays are skipped; text reports are compressed."""

import os
import pathlib
import tempfile

from ovenlytics.plans import sinks
from ovenlytics.plans.sinks import commit_batch


def test_commit_batch_writes_once(spark):
    folder = os.path.join(tempfile.mkdtemp(prefix="ovenlytics-sinks-"), "out")
    first = spark.createDataFrame([(1, "a"), (2, "b")], "k int, v string")
    replay = spark.createDataFrame([(9, "z")], "k int, v string")
    assert commit_batch(spark, first, folder, 0) is True
    assert commit_batch(spark, replay, folder, 0) is False
    assert commit_batch(spark, replay, folder, 1) is True
    back = spark.read.parquet(folder)
    assert sorted((r.batch, r.k) for r in back.collect()) == [(0, 1), (0, 2), (1, 9)]


def test_text_reports_are_stored_compressed_and_read_back_whole(spark):
    folder = tempfile.mkdtemp(prefix="ovenlytics-sinks-")
    rows = [(n, "Torta - Riyadh", f'a long note, "quoted"\nwith a second line {n % 7}') for n in range(5000)]
    report = spark.createDataFrame(rows, "line_seq long, branch string, note string")
    for fmt in ("csv", "json"):
        sinks.write_report_pack(spark, {"listing": report}, f"{folder}/{fmt}", fmt)
        stored = sum(f.stat().st_size for f in pathlib.Path(folder, fmt).rglob("listing/part-*"))
        assert stored < sum(len(note) for _, _, note in rows) / 4
        back = sinks.read_report(spark, f"{folder}/{fmt}", "listing", fmt).select("line_seq", "branch", "note")
        assert sorted((int(r[0]), r[1], r[2]) for r in back.collect()) == rows
