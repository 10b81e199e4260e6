"""Order-level tables: the order rollup and the per-order line digest."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ovenlytics.functions import text as T
from ovenlytics.functions.measures import DECIMAL

# First-line fields of an order; "" counts as a value.
FIRST_LINE_FIELDS = (
    "order_no", "customer", "brand", "brand_code", "branch_name", "branch_code", "branch",
    "status", "pickup_date", "date_text", "time_text", "handoff_raw", "pickup_ts",
    "pickup_hour", "hour_label", "hour_range",
)
# Fields that take the first non-null value over the order's lines.
FIRST_VALUE_FIELDS = ("handoff_ts",)


def line_order_key():
    """Lines of an order sorted by pickup time (nulls last), then source order."""
    return F.struct(F.col("pickup_ts").isNull(), F.col("pickup_ts"), F.col("line_seq"))


def rollup_orders(items: DataFrame) -> DataFrame:
    """One row per ``order_key``: first-line fields, max total, line counts and any-line flags.

    A single hash aggregate with map-side partial aggregation, so an order holding
    a large share of the lines (walk-in sales) does not overload one task.
    """
    k = line_order_key()
    first = F.min_by(F.struct(*FIRST_LINE_FIELDS), k).alias("_first")
    firsts_nonnull = [F.min_by(F.col(c), F.when(F.col(c).isNotNull(), k)).alias(c) for c in FIRST_VALUE_FIELDS]
    agg = items.groupBy("order_key").agg(
        first,
        *firsts_nonnull,
        F.max("order_total").alias("order_total"),
        F.count(F.lit(1)).alias("line_count"),
        F.count_if(F.col("is_addon")).alias("addon_count"),
        F.bool_or("is_addon").alias("has_addons"),
        F.bool_or("needs_action").alias("needs_action"),
        F.bool_or("is_cancelled").alias("is_cancelled"),
    )
    return agg.select(
        "order_key",
        *[F.col("_first")[c].alias(c) for c in FIRST_LINE_FIELDS],
        *FIRST_VALUE_FIELDS,
        "order_total", "line_count",
        (F.col("line_count") - F.col("addon_count")).alias("main_count"),
        "addon_count", "has_addons", "needs_action", "is_cancelled",
    )


@dataclass
class ActiveSets:
    """The line and order sets every report reads.

    ``lines`` are the filtered lines (I), ``items`` the non-cancelled ones (AI),
    ``orders`` the non-cancelled orders rolled up from ``lines`` (AO); ``main``,
    ``addons`` and ``filled`` are AI without add-ons, add-ons only, and main lines
    that have a filling.
    """

    lines: DataFrame
    orders_all: DataFrame

    @property
    def items(self) -> DataFrame:
        return self.lines.where(~F.col("is_cancelled"))

    @property
    def orders(self) -> DataFrame:
        return self.orders_all.where(~F.col("is_cancelled"))

    @property
    def main(self) -> DataFrame:
        return self.items.where(~F.col("is_addon"))

    @property
    def addons(self) -> DataFrame:
        return self.items.where(F.col("is_addon"))

    @property
    def filled(self) -> DataFrame:
        return self.main.where(F.col("filling") != "")


def active_sets(filtered_lines: DataFrame) -> ActiveSets:
    """Roll the filtered lines up to orders and expose the report inputs."""
    return ActiveSets(filtered_lines, rollup_orders(filtered_lines))


_SKIP_CELLS = ("", "nan", "none", "-")
_PART_MARKS = ("،", ",", "\n")
LINES_PER_SPAN = 65_536  # line numbers whose lines are digested together first


def _parts(name: str):
    """Trimmed parts of a text cell, split at commas (Latin or Arabic) and newlines; none for a blank-like cell.

    Most cells have one part and are not split at all.
    """
    cell = T.strip(T.blank_if_null(name))
    parts = F.transform(F.split(cell, f"[{''.join(_PART_MARKS)}]+"), lambda p: T.strip(p))
    return (F.when(F.lower(cell).isin(list(_SKIP_CELLS)), F.array().cast("array<string>"))
            .when(T.contains_any(cell, _PART_MARKS), F.filter(parts, lambda p: p != ""))
            .otherwise(F.array(cell)))


def _first_parts(rows: DataFrame, keys: list, limits: dict[str, int]) -> DataFrame:
    """Per group of ``keys``: the first distinct parts of each list in ``pos`` order, and the total quantity."""
    grouped = rows.groupBy(*keys).agg(
        F.sort_array(F.collect_list(F.struct("pos", *limits))).alias("_rows"), F.sum("qty").alias("qty"))
    return grouped.select("*", *[
        F.slice(F.array_distinct(F.flatten(F.col(f"_rows.{n}"))), 1, k).alias(n) for n, k in limits.items()]).drop("_rows")


def order_digest(active_items: DataFrame, max_parts: int = 10, max_notes: int = 6) -> DataFrame:
    """Per order: first distinct products, fillings, reasons and note parts in line order,
    total quantity and first non-empty phone.

    An order can hold a large share of all lines (walk-in sales), so lines are digested in spans of
    line numbers first, and an order's spans, each cut to the parts that can still count, afterwards.
    """
    limits = {"products": max_parts, "fillings": max_parts, "reasons": max_parts, "notes": max_notes, "phones": 1}
    lines = active_items.select(
        "order_key", F.floor(F.col("line_seq") / LINES_PER_SPAN).alias("span"), F.col("line_seq").alias("pos"), "qty",
        _parts("product").alias("products"), _parts("filling").alias("fillings"), "reasons", _parts("note").alias("notes"),
        F.when(F.col("phone") != "", F.array("phone")).otherwise(F.array().cast("array<string>")).alias("phones"))
    spans = _first_parts(lines, ["order_key", "span"], limits).withColumnRenamed("span", "pos")
    return _first_parts(spans, ["order_key"], limits).select(
        "order_key", "products", "fillings", "reasons", "notes", F.col("qty").cast(DECIMAL).alias("qty"),
        F.coalesce(F.get("phones", F.lit(0)), F.lit("")).alias("phone"))


# Separators of the digest's lists in text exports: products, fillings and notes are joined
# by a bar, follow-up reasons by an Arabic comma.
DIGEST_TEXT_SEPARATORS = {"products": " | ", "fillings": " | ", "reasons": "، ", "notes": " | "}


def order_digest_text(digest: DataFrame) -> DataFrame:
    """The order digest with each list joined into one text cell, as exports show it."""
    return digest.select(
        "order_key",
        *[F.array_join(F.col(n), sep).alias(n) for n, sep in DIGEST_TEXT_SEPARATORS.items()],
        "qty", "phone",
    )
