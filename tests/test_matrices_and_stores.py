"""Matrices over any text, reports that follow their input, and unfinished runs."""

import dataclasses
import os

import pytest
from pyspark.sql import functions as F

from ovenlytics.config import DEFAULT_RULES
from ovenlytics.functions.text import international_phone
from ovenlytics.operators import operations, sales
from ovenlytics.plans import jobs, sinks


@pytest.fixture(scope="module")
def filled(spark):
    # Made-up fillings: differing by case, with a backtick, and named like a column.
    rows = [("b1", "p1", "Pistachio", 2), ("b1", "p1", "pistachio", 3), ("b2", "p2", "a`b", 5), ("b2", "p1", "branch", 1),
            ("b2", "p1", "product", 4)]
    return spark.createDataFrame(rows, "branch string, product string, filling string, qty int").withColumn(
        "qty", F.col("qty").cast("decimal(18,4)"))


@pytest.mark.parametrize("report, row", [(sales.branch_variety_heatmap, "branch"), (sales.product_variety_heatmap, "product"),
                                         (operations.top_matrix, "product")])
def test_matrix_takes_any_name(filled, report, row):
    got = {(r[row], r["filling"]): int(r["qty"]) for r in report(filled).collect()}
    lines = filled.collect()
    want = {(a, f): sum(int(r["qty"]) for r in lines if r[row] == a and r["filling"] == f)
            for a in {r[row] for r in lines} for f in {r["filling"] for r in lines}}
    assert got == want


def test_branch_without_hours_has_a_row_per_hour(spark):
    orders = spark.createDataFrame([("b1", 9), ("b1", 9), ("b1", 10), ("b2", None)], "branch string, pickup_hour int")
    got = [tuple(r) for r in sales.branch_hour_heatmap(orders).collect()]
    assert got == [("b1", 9, 2), ("b1", 10, 1), ("b2", 9, 0), ("b2", 10, 0)]


def test_reports_follow_new_lines_and_rules(spark, small, tmp_path):
    lines = spark.read.parquet(os.path.join(small, "order_lines.parquet"))
    lines.where("line_seq % 2 = 0").write.parquet(str(tmp_path / "order_lines.parquet"))
    half = jobs.items(spark, str(tmp_path)).count()
    assert jobs.items(spark, str(tmp_path), dataclasses.replace(DEFAULT_RULES)).count() == half
    lines.where("line_seq % 2 = 1").write.mode("append").parquet(str(tmp_path / "order_lines.parquet"))
    assert jobs.items(spark, str(tmp_path)).count() == lines.count() > half


def test_unfinished_run_is_not_read(spark, tmp_path):
    reports = {"totals": spark.createDataFrame([(1,)], "n int")}
    sinks.write_report_pack(spark, reports, str(tmp_path))
    (tmp_path / "run=99999999T000000000000-made-up" / "totals").mkdir(parents=True)
    assert [r["n"] for r in sinks.read_report(spark, str(tmp_path), "totals").collect()] == [1]


def test_phone_forms(spark):
    given = {"0500000001": "966500000001", "500000001": "966500000001", "00966500000001": "966500000001",
             "05000000012": "05000000012", "0044 20 7946 0000": "442079460000", "": "", None: ""}
    rows = spark.createDataFrame([(k,) for k in given], "phone string").select("phone", international_phone("phone")).collect()
    assert {r[0]: r[1] for r in rows} == given
