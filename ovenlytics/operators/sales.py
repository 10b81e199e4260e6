"""Core sales, product, filling, add-on and campaign reports.

Each report is one ``groupBy`` whose aggregates are all partial-aggregable
(sums, counts, exact distinct counts through Spark's expand rewrite), so the
shuffle carries one row per group and partition, however skewed the keys are.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ovenlytics.functions.measures import DECIMAL, dec, orders_n, pct, qty_sum, ratio, sales_sum


def sales_by_branch(active_orders: DataFrame) -> DataFrame:
    """Per branch: orders, sales, average order, orders with add-ons, orders needing action, add-on rate."""
    agg = active_orders.groupBy("branch").agg(
        F.count(F.lit(1)).alias("orders"),
        F.sum("order_total").alias("_sales"),
        F.count_if("has_addons").alias("orders_with_addons"),
        F.count_if("needs_action").alias("orders_need_action"),
    )
    return branch_report(agg)


def branch_report(sums: DataFrame) -> DataFrame:
    """The branch sales report from each branch's sums (``_sales`` and the counts)."""
    return sums.select(
        "branch", "orders",
        dec("_sales").alias("sales"),
        ratio("_sales", "orders").alias("avg_order"),
        "orders_with_addons", "orders_need_action",
        pct("orders_with_addons", "orders").alias("addon_rate"),
    ).orderBy(F.desc("sales"), F.asc("branch"))


def sales_by_hour(active_orders: DataFrame) -> DataFrame:
    """Per pickup hour of day across dates: orders, sales and average order (null hour last)."""
    agg = active_orders.groupBy("pickup_hour").agg(
        F.count(F.lit(1)).alias("orders"), F.sum("order_total").alias("_sales"))
    return agg.select(
        "pickup_hour", "orders", dec("_sales").alias("sales"), ratio("_sales", "orders").alias("avg_order"),
    ).orderBy(F.asc_nulls_last("pickup_hour"))


def status_report(active_orders: DataFrame, by=("branch", "status")) -> DataFrame:
    """Distinct orders per branch and status (or any other keys)."""
    return active_orders.groupBy(*by).agg(orders_n().alias("orders")).orderBy(*by)


def _line_report(df: DataFrame, keys, extra=()) -> DataFrame:
    return df.groupBy(*keys).agg(
        orders_n().alias("orders"), qty_sum().alias("qty"), sales_sum().alias("sales"), *extra)


def product_performance(main: DataFrame) -> DataFrame:
    """Per main product: orders, quantity, sales, mean unit price and lines needing action."""
    return _line_report(main, ["product"], [
        F.avg(F.col("unit_price").cast("double")).alias("avg_price"),
        F.count_if("needs_action").alias("need_action"),
    ]).orderBy(F.desc("sales"), F.desc("qty"), F.asc("product"))


def product_by_branch(main: DataFrame) -> DataFrame:
    return _line_report(main, ["branch", "product"]).orderBy(
        F.asc("branch"), F.desc("sales"), F.asc("product"))


def variety_report(filled: DataFrame) -> DataFrame:
    """Per filling of main lines: orders, quantity, sales, mean unit price and lines needing action."""
    return _line_report(filled, ["filling"], [
        F.avg(F.col("unit_price").cast("double")).alias("avg_price"),
        F.count_if("needs_action").alias("need_action"),
    ]).orderBy(F.desc("qty"), F.desc("sales"), F.asc("filling"))


def variety_by(filled: DataFrame, dim: str) -> DataFrame:
    """Per ``dim`` and filling: orders, quantity and sales of main lines; dim asc, quantity desc."""
    out = _line_report(filled, [dim, "filling"])
    first = F.asc_nulls_last(dim) if dim == "pickup_hour" else F.asc(dim)
    return out.orderBy(first, F.desc("qty"), F.asc("filling"))


def variety_by_branch(filled: DataFrame) -> DataFrame:
    return variety_by(filled, "branch")


def variety_by_product(filled: DataFrame) -> DataFrame:
    return variety_by(filled, "product")


def variety_by_hour(filled: DataFrame) -> DataFrame:
    return variety_by(filled, "pickup_hour")


def variety_by_campaign(filled: DataFrame) -> DataFrame:
    return variety_by(filled, "campaign")


def addons_summary(addons: DataFrame) -> DataFrame:
    return _line_report(addons, ["addon_category"]).orderBy(F.desc("qty"), F.asc("addon_category"))


def addons_by_branch(addons: DataFrame) -> DataFrame:
    return _line_report(addons, ["branch", "addon_category"]).orderBy(
        F.asc("branch"), F.desc("qty"), F.asc("addon_category"))


def campaign_summary(active_items: DataFrame) -> DataFrame:
    return _line_report(active_items, ["campaign"], [F.count_if("needs_action").alias("need_action")]).orderBy(
        F.desc("orders"), F.asc("campaign"))


def campaign_products(active_items: DataFrame) -> DataFrame:
    return _line_report(active_items, ["campaign", "product"]).orderBy(
        F.asc("campaign"), F.desc("orders"), F.asc("product"))


def need_action_reasons(df: DataFrame) -> DataFrame:
    """Rows per follow-up reason (each row counted once per distinct reason it carries)."""
    return (df.select(F.explode(F.array_distinct("reasons")).alias("reason"))
            .groupBy("reason").agg(F.count(F.lit(1)).alias("lines"))
            .orderBy(F.desc("lines"), F.asc("reason")))


def matrix(df: DataFrame, row: str, col: str, measure, rows: DataFrame | None = None) -> DataFrame:
    """Long-form matrix (row, col, ``_v``) over every row value of ``rows`` (default: of ``df``) and
    every column value of ``df`` that is not null; cells without lines have a null ``_v``.

    Lines are aggregated first.  Each row's cells are then kept in a map, and the distinct column
    values, one list, are looked up in it, so any text may be a value.
    """
    cells = df.where(F.col(col).isNotNull()).groupBy(row, col).agg(measure.alias("_v"))
    maps = cells.groupBy(F.col(row).alias("_row")).agg(F.map_from_entries(F.collect_list(F.struct(col, "_v"))).alias("_cells"))
    every = cells.agg(F.collect_set(col).alias("_values"))
    rows = (df if rows is None else rows).select(row).distinct()
    return (rows.join(maps, rows[row].eqNullSafe(F.col("_row")), "left").join(F.broadcast(every))
            .select(row, F.explode("_values").alias(col), "_cells")
            .select(row, col, F.try_element_at("_cells", F.col(col)).alias("_v")))


def branch_hour_heatmap(active_orders: DataFrame) -> DataFrame:
    """Branch by observed pickup hour matrix of order counts, zero-filled (null hour left out)."""
    m = matrix(active_orders, "branch", "pickup_hour", F.count(F.lit(1)))
    return m.select("branch", "pickup_hour", F.coalesce("_v", F.lit(0)).cast("bigint").alias("orders")).orderBy(
        "branch", "pickup_hour")


def branch_variety_heatmap(filled: DataFrame) -> DataFrame:
    m = matrix(filled, "branch", "filling", F.sum("qty"))
    return m.select("branch", "filling", F.coalesce("_v", F.lit(0)).cast(DECIMAL).alias("qty")).orderBy(
        "branch", "filling")


def product_variety_heatmap(filled: DataFrame) -> DataFrame:
    m = matrix(filled, "product", "filling", F.sum("qty"))
    return m.select("product", "filling", F.coalesce("_v", F.lit(0)).cast(DECIMAL).alias("qty")).orderBy(
        "product", "filling")


# Kitchen prep totals of one branch at a time, computed for every branch at once.

def branch_product_prep(main: DataFrame) -> DataFrame:
    return main.groupBy("branch", "product", "filling").agg(qty_sum().alias("qty"), orders_n().alias("orders")) \
        .orderBy(F.asc("branch"), F.desc("qty"), F.desc("orders"), F.asc("product"), F.asc("filling"))


def branch_filling_prep(active_items: DataFrame) -> DataFrame:
    return active_items.where(F.col("filling") != "").groupBy("branch", "filling").agg(
        qty_sum().alias("qty"), orders_n().alias("orders")).orderBy(F.asc("branch"), F.desc("qty"), F.asc("filling"))


def branch_addon_prep(addons: DataFrame) -> DataFrame:
    return addons.groupBy("branch", "addon_category").agg(qty_sum().alias("qty"), orders_n().alias("orders")) \
        .orderBy(F.asc("branch"), F.desc("qty"), F.asc("addon_category"))


def branch_orders_by_hour(active_items: DataFrame) -> DataFrame:
    """Orders per branch by the hour of each order's first line in source order."""
    firsts = active_items.groupBy("order_key").agg(
        F.min_by(F.struct("branch", "pickup_hour"), F.col("line_seq")).alias("_f"))
    return (firsts.select(F.col("_f.branch").alias("branch"), F.col("_f.pickup_hour").alias("pickup_hour"))
            .groupBy("branch", "pickup_hour").agg(F.count(F.lit(1)).alias("orders"))
            .orderBy("branch", F.asc_nulls_last("pickup_hour")))


def branch_day_sales(active_items: DataFrame) -> DataFrame:
    """Branch sales for every pickup date, as if the report ran once per day.

    A day's selection holds its dated lines plus every undated line (undated lines
    pass any date filter), so an order with undated lines appears on every day.
    Rather than copying undated lines into each day, the job rolls up each order's
    undated part once (``U``) and each (day, order) dated part once (``D``), then
    per day adds: the undated-only contribution of every order in ``U`` (the same
    for all days), plus, for orders dated that day, the merged order minus its
    undated-only contribution.  All measures (orders, max total, add-on flag) merge
    exactly, so the result equals the per-day rollup.
    """
    k = F.struct(F.col("pickup_ts"), F.col("line_seq"))
    dated = active_items.where(F.col("pickup_date").isNotNull())
    undated = active_items.where(F.col("pickup_date").isNull())
    d = dated.groupBy("pickup_date", "order_key").agg(
        F.min_by("branch", k).alias("d_branch"), F.max("order_total").alias("d_total"),
        F.bool_or("is_addon").alias("d_addons"))
    u = undated.groupBy("order_key").agg(
        F.min_by("branch", F.col("line_seq")).alias("u_branch"), F.max("order_total").alias("u_total"),
        F.bool_or("is_addon").alias("u_addons"))
    merged = d.join(u, "order_key", "left")
    total = F.greatest(F.col("d_total"), F.coalesce(F.col("u_total"), F.col("d_total")))
    addons = F.col("d_addons") | F.coalesce(F.col("u_addons"), F.lit(False))
    # One pass over the merged orders yields both the day's merged order and, for orders
    # with undated lines, the removal of their undated-only contribution.
    plus = F.struct(F.col("pickup_date"), F.col("d_branch").alias("branch"), F.lit(1).alias("n"),
                    total.cast(DECIMAL).alias("s"), addons.cast("int").alias("a"))
    minus = F.when(F.col("u_branch").isNotNull(), F.struct(
        F.col("pickup_date"), F.col("u_branch").alias("branch"), F.lit(-1).alias("n"),
        (-F.col("u_total")).cast(DECIMAL).alias("s"), (-F.col("u_addons").cast("int")).alias("a")))
    deltas = merged.select(F.inline(F.filter(F.array(plus, minus), lambda x: x.isNotNull())))
    base = u.groupBy(F.col("u_branch").alias("branch")).agg(
        F.count(F.lit(1)).alias("base_n"), F.sum("u_total").alias("base_s"),
        F.count_if("u_addons").alias("base_a"))
    # The undated part is one short list (a row per branch) that every day takes over.
    undated_part = base.agg(F.collect_list(F.struct("branch", F.col("base_n").alias("n"), F.col("base_s").alias("s"),
                                                    F.col("base_a").alias("a"))).alias("_base"))
    every_day = dated.select("pickup_date").distinct().join(F.broadcast(undated_part)).select("pickup_date", F.inline("_base"))
    out = deltas.unionByName(every_day).groupBy("pickup_date", "branch").agg(
        F.sum("n").cast("bigint").alias("orders"), F.sum("s").alias("_s"),
        F.sum("a").cast("bigint").alias("orders_with_addons")).where(F.col("orders") > 0)
    return out.select("pickup_date", "branch", "orders", dec("_s").alias("sales"),
                      ratio("_s", "orders").alias("avg_order"), "orders_with_addons",
                      pct("orders_with_addons", "orders").alias("addon_rate")).orderBy("pickup_date", "branch")


def approx_orders_by_branch_day(active_items: DataFrame, lg_config_k: int = 16) -> DataFrame:
    """Estimated distinct orders per branch and pickup date from mergeable HLL sketches.

    Sketches combine map-side, so the shuffle carries one small sketch per group and
    partition instead of every (group, order) pair.  With 2^16 buckets the relative
    standard error is about 0.4%, and small groups are held exactly in the sketch's
    list and set modes.
    """
    return active_items.groupBy("branch", "pickup_date").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("order_key", lg_config_k)).alias("orders_est")
    ).orderBy("branch", F.asc_nulls_last("pickup_date"))
