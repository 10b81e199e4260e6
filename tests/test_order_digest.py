"""The order digest on made-up lines: which parts count, and orders too long for one group."""

from decimal import Decimal

from ovenlytics.operators.orders import LINES_PER_SPAN, order_digest

SCHEMA = ("order_key string, line_seq bigint, product string, filling string, note string, reasons array<string>, "
          "qty decimal(18,4), phone string")


def _line(key, seq, product="cake", filling="", note="", reasons=(), phone=""):
    return key, seq, product, filling, note, list(reasons), Decimal(1), phone


def _digest(spark, rows):
    return order_digest(spark.createDataFrame(rows, SCHEMA))


def test_blank_like_cells_are_skipped_but_their_texts_count_as_parts(spark):
    row = _digest(spark, [_line("a", 1, "gold, -", "None", " - "), _line("a", 2, "Gold،،gold\n ", "nan, Mango", "")]).first()
    assert row.products == ["gold", "-", "Gold"]
    assert row.fillings == ["nan", "Mango"] and row.notes == []


def test_long_orders_are_digested_in_spans_and_keep_line_order(spark):
    far = 3 * LINES_PER_SPAN
    rows = [_line("a", far + i, f"late {i}", phone="0500000002") for i in range(8)]  # made-up numbers
    rows += [_line("a", i, f"early {i % 4}", reasons=["photo"], phone="0500000001" if i == 2 else "") for i in range(8)]
    digest = _digest(spark, rows)
    row = digest.first()
    assert row.products == [f"early {i}" for i in range(4)] + [f"late {i}" for i in range(6)]
    assert (row.reasons, row.qty, row.phone) == (["photo"], 16, "0500000001")
    plan = digest._jdf.queryExecution().executedPlan().toString()
    assert plan.split("Initial Plan")[-1].count("Exchange hashpartitioning") == 2  # lines are shuffled once, spans once
