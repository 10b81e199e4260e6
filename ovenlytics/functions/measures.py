"""Shared measures: counts, sums, averages and half-even rounded rates."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

DECIMAL = "decimal(18,4)"


def _c(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def rnd(x, places: int) -> Column:
    """Half-even rounding of a double at ``places`` decimals, scaling first."""
    scale = 10 ** places
    return F.bround(_c(x).cast("double") * scale, 0) / scale


def pct(a, b, places: int = 1) -> Column:
    """``a * 100 / b`` rounded half-even; 0 when ``b`` is 0 or null."""
    ratio = F.try_divide(_c(a).cast("double") * 100.0, _c(b).cast("double"))
    return rnd(F.coalesce(ratio, F.lit(0.0)), places)


def ratio(a, b) -> Column:
    """``a / b`` as a double, null when ``b`` is 0."""
    return F.try_divide(_c(a).cast("double"), _c(b).cast("double"))


def orders_n() -> Column:
    """Exact distinct orders at line grain."""
    return F.count_distinct("order_key")


def qty_sum() -> Column:
    return F.sum("qty").cast(DECIMAL)


def sales_sum(col: str = "item_total") -> Column:
    return F.sum(col).cast(DECIMAL)


def dec(x) -> Column:
    return _c(x).cast(DECIMAL)


def zero_dec() -> Column:
    return F.lit(0).cast(DECIMAL)
