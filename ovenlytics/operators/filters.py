"""Selections over cleansed lines: the filter bar, search, facets and row listings."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ovenlytics import config
from ovenlytics.config import FilterSpec

SEARCH_COLUMNS = ("order_key", "order_no", "brand", "branch", "customer", "product", "phone", "note")


def _in(col: str, values) -> Column:
    return F.col(col).isin(list(values)) if values else F.lit(True)


def filter_items(items: DataFrame, spec: FilterSpec = FilterSpec()) -> DataFrame:
    """AND of brand, inclusive date range, branch, status, filling and campaign.

    An empty list means no filter on that field; undated lines pass every date
    filter; cancelled lines are dropped unless the spec includes them.  Run it on
    stored items (a table or checkpoint): Catalyst pushes filters through
    projections by inlining them, which would repeat the cleansing expressions.
    """
    cond = _in("brand_code", spec.brands) & _in("branch", spec.branches) & _in("status", spec.statuses)
    cond = cond & _in("filling", spec.fillings) & _in("campaign", spec.campaigns)
    if spec.date_from is not None or spec.date_to is not None:
        lo = F.lit(spec.date_from) if spec.date_from is not None else None
        hi = F.lit(spec.date_to) if spec.date_to is not None else None
        in_range = F.lit(True)
        if lo is not None:
            in_range = in_range & (F.col("pickup_date") >= lo)
        if hi is not None:
            in_range = in_range & (F.col("pickup_date") <= hi)
        cond = cond & (F.col("pickup_date").isNull() | in_range)
    if not spec.include_cancelled:
        cond = cond & ~F.col("is_cancelled")
    out = items.where(cond)
    if spec.search:
        out = search_items(out, spec.search)
    return out


def search_items(df: DataFrame, text: str, cols=SEARCH_COLUMNS) -> DataFrame:
    """Literal, case-insensitive substring search over the space-joined columns."""
    phrase = (text or "").strip().lower()
    if not phrase:
        return df
    hay = F.lower(F.concat_ws(" ", *[F.coalesce(F.col(c).cast("string"), F.lit("")) for c in cols]))
    return df.where(hay.contains(F.lit(phrase)))


def filter_facets(items: DataFrame, brand: str | None = None) -> DataFrame:
    """Sorted distinct options of each filter: (facet, value, pos).

    Dates, brands, fillings and campaigns are global; branches and statuses are
    narrowed to the chosen brand.  One scan; each facet is a small distinct set.
    """
    chosen = F.lit(True) if not brand else (F.col("brand_code") == brand)
    pairs = F.array(
        F.when(F.col("pickup_date").isNotNull(),
               F.struct(F.lit("date").alias("facet"), F.date_format("pickup_date", "yyyy-MM-dd").alias("value"))),
        F.struct(F.lit("brand").alias("facet"), F.col("brand_code").alias("value")),
        F.when(F.col("filling") != "", F.struct(F.lit("filling").alias("facet"), F.col("filling").alias("value"))),
        F.struct(F.lit("campaign").alias("facet"), F.col("campaign").alias("value")),
        F.when(chosen, F.struct(F.lit("branch").alias("facet"), F.col("branch").alias("value"))),
        F.when(chosen, F.struct(F.lit("status").alias("facet"), F.col("status").alias("value"))),
    )
    facets = items.select(F.inline(F.array_compact(pairs))).distinct()
    w = Window.partitionBy("facet").orderBy("value")
    return facets.withColumn("pos", F.row_number().over(w))


def default_date_range(items: DataFrame, today: _dt.date) -> DataFrame:
    """Earliest and latest pickup date and ``today`` clamped between them."""
    agg = items.agg(F.min("pickup_date").alias("min_date"), F.max("pickup_date").alias("max_date"))
    t = F.lit(today)
    return agg.select(
        "min_date", "max_date",
        F.when(F.col("min_date").isNull(), F.lit(None).cast("date"))
        .otherwise(F.least(F.greatest(t, F.col("min_date")), F.col("max_date"))).alias("default_date"),
    )


NEED_ACTION_COLUMNS = ("order_no", "order_key", "branch", "status", "date_text", "time_text", "customer",
                       "product", "filling", "qty", "phone", "reasons", "note")


def need_action(active_items: DataFrame) -> DataFrame:
    """Flagged lines projected to thirteen columns; identical projections collapse."""
    return active_items.where(F.col("needs_action")).select(*NEED_ACTION_COLUMNS).distinct()


def quality_flags(lines: DataFrame, unknown_branch: str = config.UNKNOWN_BRANCH) -> list[tuple[str, str, Column]]:
    """The eight data-quality checks as (name, severity, predicate)."""
    return [
        ("missing_date", "high", F.col("date_text") == ""),
        ("missing_time", "high", F.col("time_text") == ""),
        ("unnamed_product", "high", F.col("product") == config.UNNAMED_PRODUCT),
        ("unknown_branch", "medium", F.col("branch_name") == unknown_branch),
        ("missing_status", "medium", F.col("status") == config.UNSPECIFIED),
        ("zero_total", "medium", F.col("order_total") == 0),
        ("auto_repaired", "low", F.col("was_repaired")),
        ("main_without_filling", "low", ~F.col("is_addon") & (F.col("filling") == "")),
    ]


def data_quality_details(lines: DataFrame) -> DataFrame:
    """Lines with a missing date or time, unknown branch, unnamed product or zero total."""
    checks = {n: c for n, _, c in quality_flags(lines)}
    cond = (checks["missing_date"] | checks["missing_time"] | checks["unknown_branch"]
            | checks["unnamed_product"] | checks["zero_total"])
    return lines.where(cond).select(
        "line_seq", "order_no", "order_key", "branch", "status", "date_raw", "time_raw", "date_text",
        "time_text", "was_repaired", "customer", "product", "order_total",
    )


def multi_item_orders(active_orders: DataFrame) -> DataFrame:
    """Orders with more than one line, biggest first."""
    return active_orders.where(F.col("line_count") > 1).orderBy(
        F.desc("line_count"), F.desc("order_total"), F.asc("order_key"))


def time_of_day(ts: str = "pickup_ts") -> Column:
    """Seconds since midnight, for sorting listings by time of day rather than as text."""
    return F.hour(ts) * 3600 + F.minute(ts) * 60 + F.second(ts)


def variety_order_details(filled: DataFrame) -> DataFrame:
    """Main lines with a filling, sorted by filling, branch and time of day."""
    return filled.select(
        "line_seq", "order_no", "order_key", "branch", "status", "pickup_date", "time_text", "hour_label",
        "customer", "product", "filling", "qty", "item_total", "reasons", "note",
        time_of_day().alias("_tod"),
    ).orderBy("filling", "branch", F.asc_nulls_last("_tod"), "line_seq").drop("_tod")
