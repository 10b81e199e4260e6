"""Checks of what the reports rest on: repeated exports, booked totals and cancelled sales."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ovenlytics.functions.measures import dec
from ovenlytics.operators.cleanse import RAW_ROLES


def repeated_export_lines(raw: DataFrame, items: DataFrame) -> DataFrame:
    """Lines that the export delivered more than once (equal in every text field), with the quantity and
    sales that reports count too often.

    Copies meet by a SHA-256 of their fields, so the shuffle carries short keys instead of whole lines.
    """
    cells = F.to_json(F.array(*[F.col(c) for c in RAW_ROLES]))
    keyed = raw.select("line_seq", F.unhex(F.sha2(cells, 256)).alias("_cells"))
    found = keyed.groupBy("_cells").agg(F.min("line_seq").alias("line_seq"), F.max("line_seq").alias("last_line_seq"),
                                        F.count("*").alias("copies")).where("copies > 1").drop("_cells")
    extra = lambda c: dec((F.col("copies") - 1) * F.col(c))
    return found.join(items, "line_seq").select(
        "line_seq", "last_line_seq", "copies", "order_key", "branch", "product", "is_cancelled",
        extra("qty").alias("extra_qty"), extra("item_total").alias("extra_sales"))


def order_total_gaps(active_items: DataFrame, active_orders: DataFrame) -> DataFrame:
    """Orders whose booked total differs from the sum of their lines, or between their lines."""
    sums = active_items.groupBy("order_key").agg(
        F.count("*").alias("lines"), F.min("order_total").alias("lowest_total"), dec(F.sum("item_total")).alias("lines_total"))
    booked = active_orders.select("order_key", "order_no", "branch", "order_total")
    gaps = booked.join(sums, "order_key").withColumn("gap", dec(F.col("lines_total") - F.col("order_total")))
    return gaps.where((F.col("gap") != 0) | (F.col("lowest_total") != F.col("order_total"))).select(
        "order_key", "order_no", "branch", "lines", "order_total", "lowest_total", "lines_total", "gap")


def cancellation_losses(items: DataFrame) -> DataFrame:
    """Per branch and product with cancelled lines: orders, how many were cancelled, and what was lost.

    Lines are first reduced to one row per order, so busy products reach the counts pre-aggregated."""
    gone = F.col("is_cancelled")
    per_order = items.groupBy("branch", "product", "order_key").agg(
        F.bool_or("is_cancelled").alias("_gone"), F.sum(F.when(gone, F.col("qty"))).alias("_qty"),
        F.sum(F.when(gone, F.col("item_total"))).alias("_sales"))
    sums = per_order.groupBy("branch", "product").agg(
        F.count("*").alias("orders"), F.count_if("_gone").alias("cancelled_orders"),
        dec(F.sum("_qty")).alias("lost_qty"), dec(F.sum("_sales")).alias("lost_sales")).where("cancelled_orders > 0")
    rate = F.bround(F.col("cancelled_orders") * F.lit(100).cast("decimal(5,0)") / F.col("orders"), 1).cast("double")
    return sums.select("branch", "product", "orders", "cancelled_orders", rate.alias("cancel_rate"), "lost_qty", "lost_sales")
