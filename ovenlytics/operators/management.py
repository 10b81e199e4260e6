"""Management reports: rankings, segments, tiers, add-on opportunity and capacity.

Windows here run over already aggregated rows (one per branch, product or
filling), never over raw lines.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ovenlytics.config import DEFAULT_RULES, Rules
from ovenlytics.functions import text as T
from ovenlytics.functions.measures import DECIMAL, dec, orders_n, pct, qty_sum, ratio, rnd
from ovenlytics.operators import sales


def advanced_branch_ranking(active_orders: DataFrame, active_items: DataFrame) -> DataFrame:
    """Branch sales with line and quantity totals, action rate and dense ranks by sales and orders."""
    o = active_orders.groupBy("branch").agg(
        F.count(F.lit(1)).alias("orders"),
        F.sum("order_total").alias("_sales"),
        F.count_if("has_addons").alias("orders_with_addons"),
        F.count_if("needs_action").alias("orders_need_action"),
        F.sum("line_count").alias("lines"),
    )
    q = active_items.groupBy("branch").agg(qty_sum().alias("_qty"))
    j = o.join(q, "branch", "left")
    w_sales = Window.orderBy(F.desc("sales"))
    w_orders = Window.orderBy(F.desc("orders"))
    return j.select(
        "branch", "orders", dec("_sales").alias("sales"), ratio("_sales", "orders").alias("avg_order"),
        "orders_with_addons", "orders_need_action",
        pct("orders_with_addons", "orders").alias("addon_rate"),
        F.col("lines").cast("bigint").alias("lines"),
        F.coalesce("_qty", F.lit(0).cast(DECIMAL)).alias("qty"),
        pct("orders_need_action", "orders").alias("action_rate"),
    ).select(
        "*",
        F.dense_rank().over(w_sales).cast("int").alias("sales_rank"),
        F.dense_rank().over(w_orders).cast("int").alias("orders_rank"),
    ).orderBy("sales_rank", "orders_rank", "branch")


def advanced_product_value(main: DataFrame, quantile: float = 0.65) -> DataFrame:
    """Main products segmented by quantity and sales per order against their 65th percentiles."""
    perf = sales.product_performance(main)
    base = perf.select(
        "product", "orders", "qty", "sales", "avg_price", "need_action",
        rnd(ratio("sales", "orders"), 2).alias("sales_per_order"),
        pct("need_action", "orders").alias("action_rate"),
    )
    cuts = base.agg(
        F.percentile(F.col("qty").cast("double"), quantile).alias("q_cut"),
        F.percentile("sales_per_order", quantile).alias("v_cut"),
        F.sum("sales").alias("total_sales"),
    )
    j = base.join(F.broadcast(cuts), how="inner")
    hi_q = F.col("qty").cast("double") >= F.col("q_cut")
    hi_v = F.col("sales_per_order") >= F.col("v_cut")
    return j.select(
        "product", "orders", "qty", "sales", "avg_price", "need_action", "sales_per_order", "action_rate",
        pct("sales", "total_sales").alias("sales_share"),
        F.when(hi_q & hi_v, "hero_product").when(hi_q, "volume_driver").when(hi_v, "high_value_niche")
        .otherwise("low_priority").alias("segment"),
    ).orderBy(F.desc("sales"), F.desc("qty"), F.asc("product"))


def advanced_filling_intelligence(filled: DataFrame) -> DataFrame:
    """Per filling: shares, action rate and a production tier by quantity rank (low to high)."""
    rep = sales.variety_report(filled)
    w_all = Window.partitionBy()
    w_rank = Window.orderBy(F.asc("qty"), F.asc("filling"))
    n = F.count(F.lit(1)).over(w_all)
    r = F.row_number().over(w_rank)
    out = rep.select(
        "*",
        pct("need_action", "orders").alias("action_rate"),
        pct("qty", F.sum("qty").over(w_all)).alias("qty_share"),
        pct("sales", F.sum("sales").over(w_all)).alias("sales_share"),
        r.alias("_r"), n.alias("_n"),
    )
    tier = (F.when(F.col("_r") <= F.greatest(F.lit(1.0), F.col("_n") * 0.33), "low")
            .when(F.col("_r") <= F.greatest(F.lit(2.0), F.col("_n") * 0.66), "medium").otherwise("high"))
    return out.withColumn("tier", tier).drop("_r", "_n").orderBy(F.desc("qty"), F.desc("sales"), F.asc("filling"))


def advanced_filling_by_branch_rank(filled: DataFrame) -> DataFrame:
    """Fillings ranked by quantity within each branch (dense rank)."""
    rep = sales.variety_by_branch(filled)
    w = Window.partitionBy("branch").orderBy(F.desc("qty"))
    return rep.withColumn("rank", F.dense_rank().over(w).cast("int")).orderBy("branch", "rank", "filling")


def advanced_campaign_performance(active_items: DataFrame) -> DataFrame:
    """Per campaign: the summary, action rate, and top branch, product and filling by quantity.

    The three "top" dimensions are unpivoted into one long frame, aggregated once
    and reduced with ``min_by`` (largest quantity, ties to the smallest value).
    """
    summary = sales.campaign_summary(active_items)
    dims = active_items.select("campaign", "qty", F.inline(F.array(
        F.struct(F.lit("branch").alias("dim"), F.col("branch").alias("value")),
        F.struct(F.lit("product").alias("dim"), F.col("product").alias("value")),
        F.struct(F.lit("filling").alias("dim"), F.col("filling").alias("value")),
    )))
    per_value = dims.groupBy("campaign", "dim", "value").agg(F.sum("qty").alias("q"))
    tops = per_value.groupBy("campaign").agg(*[
        F.min_by("value", F.when(F.col("dim") == d, F.struct(-F.col("q"), F.col("value")))).alias(f"top_{d}")
        for d in ("branch", "product", "filling")
    ])
    return summary.join(tops, "campaign", "left").select(
        "campaign", "orders", "qty", "sales", "need_action",
        pct("need_action", "orders").alias("action_rate"),
        "top_branch", "top_product", "top_filling",
    ).orderBy(F.desc("sales"), F.desc("orders"), F.asc("campaign"))


def advanced_addons_opportunity_branch(active_orders: DataFrame) -> DataFrame:
    """Per branch: add-on uptake, average order with and without add-ons, and an opportunity tier."""
    agg = active_orders.groupBy("branch").agg(
        F.count(F.lit(1)).alias("orders"),
        F.count_if("has_addons").alias("with_addons"),
        F.avg(F.col("order_total").cast("double")).alias("avg_order"),
        F.avg(F.when(F.col("has_addons"), F.col("order_total").cast("double"))).alias("avg_with"),
        F.avg(F.when(~F.col("has_addons"), F.col("order_total").cast("double"))).alias("avg_without"),
    )
    out = agg.select(
        "branch", "orders", "with_addons",
        (F.col("orders") - F.col("with_addons")).alias("without_addons"),
        pct("with_addons", "orders").alias("addon_rate"),
        "avg_order", "avg_with", "avg_without",
        rnd(F.coalesce("avg_with", F.lit(0.0)) - F.coalesce("avg_without", F.lit(0.0)), 2).alias("uplift"),
    )
    tier = F.when(F.col("addon_rate") < 25, "high_opportunity").when(F.col("addon_rate") < 45, "medium_opportunity") \
        .otherwise("good")
    order = F.when(F.col("tier") == "high_opportunity", 0).when(F.col("tier") == "medium_opportunity", 1).otherwise(2)
    return out.withColumn("tier", tier).orderBy(order, F.asc("addon_rate"), F.desc("without_addons"), F.asc("branch"))


def bundle_hint(product, limit: int = 28, suffix: str = " + Candles/Gift Card"):
    """Product name cut to ``limit`` characters (27 plus an ellipsis) with the bundle suggestion."""
    name = F.when(F.length(product) > limit,
                  F.concat(F.rtrim(F.substring(product, 1, limit - 1), F.lit(T.WHITESPACE)), F.lit("…"))
                  ).otherwise(product)
    return F.concat(name, F.lit(suffix))


def advanced_addons_product_opportunity(main: DataFrame, active_orders: DataFrame) -> DataFrame:
    """Per main product: orders, how many also had add-ons, the gap, uptake rate and a bundle hint."""
    pairs = main.select("order_key", "product").distinct()
    flags = active_orders.select("order_key", "has_addons")
    j = pairs.join(flags, "order_key", "left")
    agg = j.groupBy("product").agg(
        F.count(F.lit(1)).alias("orders"),
        F.count_if(F.coalesce("has_addons", F.lit(False))).alias("with_addons"),
    )
    return agg.select(
        "product", "orders", "with_addons",
        (F.col("orders") - F.col("with_addons")).alias("without_addons"),
        pct("with_addons", "orders").alias("addon_rate"),
        bundle_hint(F.col("product")).alias("bundle"),
    ).orderBy(F.desc("without_addons"), F.desc("orders"), F.asc("product"))


def advanced_notes_by_product(active_items: DataFrame) -> DataFrame:
    """Per product: orders, mean untrimmed note length, flagged lines and follow-up rate."""
    agg = active_items.groupBy("product").agg(
        orders_n().alias("orders"),
        F.avg(F.length(T.blank_if_null(F.col("note"))).cast("double")).alias("avg_note_len"),
        F.count_if("needs_action").alias("need_action"),
    )
    return agg.withColumn("action_rate", pct("need_action", "orders")).orderBy(
        F.desc("need_action"), F.desc("avg_note_len"), F.asc("product"))


def advanced_notes_keywords(active_items: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Lines and percent of lines whose note mentions each topic; every topic is listed."""
    low = F.lower(T.blank_if_null(F.col("note")))
    counts = active_items.agg(
        F.count(F.lit(1)).alias("_all"),
        *[F.count_if(T.contains_any(low, words)).alias(name) for name, words in rules.note_topics],
    )
    stack = F.array(*[F.struct(F.lit(n).alias("topic"), F.col(n).cast("bigint").alias("lines"),
                               pct(F.col(n), F.col("_all")).alias("pct")) for n, _ in rules.note_topics])
    return counts.select(F.inline(stack)).orderBy(F.desc("lines"), F.asc("topic"))


def advanced_hourly_capacity(active_orders: DataFrame, active_items: DataFrame) -> DataFrame:
    """Per pickup hour of the orders, with item quantity and lines by each line's own hour.

    Both sides are aggregated to at most 25 rows before the null-safe join.
    """
    o = active_orders.groupBy("pickup_hour").agg(
        F.count(F.lit(1)).alias("orders"),
        F.sum("order_total").alias("_sales"),
        F.count_if("needs_action").alias("need_action"),
    )
    i = active_items.groupBy(F.col("pickup_hour").alias("_h")).agg(
        qty_sum().alias("_qty"), F.count(F.lit(1)).alias("_lines"))
    j = o.join(F.broadcast(i), o["pickup_hour"].eqNullSafe(i["_h"]), "left")
    return j.select(
        "pickup_hour", "orders", dec("_sales").alias("sales"), ratio("_sales", "orders").alias("avg_order"),
        "need_action", pct("need_action", "orders").alias("action_rate"),
        F.coalesce("_qty", F.lit(0).cast(DECIMAL)).alias("qty"),
        F.coalesce("_lines", F.lit(0)).cast("bigint").alias("lines"),
    ).orderBy(F.asc_nulls_last("pickup_hour"))


def _top_by(df: DataFrame, name: str, measure: str):
    """(name, measure) of the row with the largest measure, ties to the smallest name."""
    return F.min_by(F.struct(F.col(name).alias("label"), F.col(measure).alias("value")),
                    F.struct(-F.col(measure), F.col(name)))


def advanced_executive_summary(active_orders: DataFrame, main: DataFrame) -> DataFrame:
    """Nine executive indicators as (indicator, label, value) rows."""
    kpi = active_orders.agg(
        F.count(F.lit(1)).alias("orders"),
        F.sum("order_total").cast("double").alias("sales"),
        F.count_if("has_addons").alias("with_addons"),
        F.count_if("needs_action").alias("need_action"),
    )
    by_branch = active_orders.groupBy("branch").agg(F.sum("order_total").cast("double").alias("m"))
    by_hour = active_orders.groupBy("hour_range").agg(F.count(F.lit(1)).cast("double").alias("m"))
    by_product = main.groupBy("product").agg(F.sum("qty").cast("double").alias("m"))
    by_filling = main.where(F.col("filling") != "").groupBy("filling").agg(F.sum("qty").cast("double").alias("m"))
    tops = None
    for ind, frame, name in (("top_branch", by_branch, "branch"), ("top_product", by_product, "product"),
                             ("top_filling", by_filling, "filling"), ("busiest_hour", by_hour, "hour_range")):
        one = frame.agg(_top_by(frame, name, "m").alias("t")).select(
            F.lit(ind).alias("indicator"), F.coalesce(F.col("t.label"), F.lit("")).alias("label"),
            F.col("t.value").alias("value"))
        tops = one if tops is None else tops.unionByName(one)
    head = kpi.select(F.inline(F.array(
        F.struct(F.lit("orders").alias("indicator"), F.lit("").alias("label"),
                 F.col("orders").cast("double").alias("value")),
        F.struct(F.lit("sales").alias("indicator"), F.lit("").alias("label"), F.col("sales").alias("value")),
        F.struct(F.lit("avg_order").alias("indicator"), F.lit("").alias("label"),
                 ratio("sales", "orders").alias("value")),
        F.struct(F.lit("addon_rate").alias("indicator"), F.lit("").alias("label"),
                 pct("with_addons", "orders").alias("value")),
        F.struct(F.lit("action_rate").alias("indicator"), F.lit("").alias("label"),
                 pct("need_action", "orders").alias("value")),
    )))
    return head.unionByName(tops)
