"""Operations: production queue, action list, schedules, prep sheets, drill-downs,
top-k views, indicator rows and alerts.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ovenlytics import config
from ovenlytics.functions import text as T
from ovenlytics.functions.measures import DECIMAL, dec, orders_n, pct, qty_sum, ratio, sales_sum
from ovenlytics.operators import sales
from ovenlytics.operators.filters import search_items, time_of_day

QUEUE_COLUMNS = (
    "line_seq", "hour_range", "time_shown", "date_shown", "brand", "branch", "order_no", "order_key", "status",
    "customer", "kind", "product", "filling", "qty", "priority", "reasons", "phone", "contact_link", "note",
    "pickup_ts", "pickup_hour",
)
QUEUE_SEARCH = ("order_no", "order_key", "customer", "product", "filling", "phone", "note")
ACTION_SEARCH = ("order_no", "order_key", "customer", "product", "phone", "note")
# Columns whose identical values collapse action rows into one.
ACTION_KEY_COLUMNS = (
    "priority", "state", "actions", "hour_range", "time_shown", "date_shown", "brand", "branch", "order_no",
    "order_key", "status", "customer", "product", "filling", "qty", "phone", "contact_link", "internal_note",
    "note", "pickup_ts", "pickup_hour",
)
ACTION_PRIORITIES = ("critical", "high", "medium")


def _shown(col: str, placeholder: str) -> Column:
    return F.when(F.col(col) == "", F.lit(placeholder)).otherwise(F.col(col))


def queue_order() -> list[Column]:
    return [F.asc_nulls_last("pickup_ts"), F.asc("branch"), F.asc("order_key"), F.asc("line_seq")]


def production_queue(active_items: DataFrame) -> DataFrame:
    """Every non-cancelled line as a queue row, in pickup order."""
    return active_items.select(
        "line_seq", "hour_range",
        _shown("time_text", config.NO_TIME).alias("time_shown"),
        _shown("date_text", config.NO_DATE).alias("date_shown"),
        "brand", "branch", "order_no", "order_key", "status", "customer",
        F.when(F.col("is_addon"), "addon").otherwise("main").alias("kind"),
        "product", "filling", "qty",
        F.when(F.col("needs_action"), "high").otherwise("normal").alias("priority"),
        "reasons", "phone", "contact_link", "note", "pickup_ts", "pickup_hour",
    ).orderBy(*queue_order())


def action_center(active_items: DataFrame, unknown_branch: str = config.UNKNOWN_BRANCH) -> DataFrame:
    """Lines needing follow-up or missing date, time or branch; identical rows collapse.

    ``action_id`` is the smallest ``line_seq`` of each collapsed group (a partial-aggregable min).
    """
    gaps = [("missing_date", F.col("date_text") == ""), ("missing_time", F.col("time_text") == ""),
            ("unknown_branch", F.col("branch_name") == unknown_branch)]
    any_gap = reduce(lambda a, b: a | b, [c for _, c in gaps])
    lines = active_items.where(F.col("needs_action") | any_gap)
    actions = F.concat(F.col("reasons"), F.array_compact(F.array(*[F.when(c, F.lit(n)) for n, c in gaps])))
    rows = lines.select(
        "line_seq", actions.alias("actions"), "hour_range",
        _shown("time_text", config.NO_TIME).alias("time_shown"),
        _shown("date_text", config.NO_DATE).alias("date_shown"),
        "brand", "branch", "order_no", "order_key", "status", "customer", "product", "filling", "qty",
        "phone", "contact_link", "note", "pickup_ts", "pickup_hour",
        F.lit("not started").alias("state"), F.lit("").alias("internal_note"),
    )

    def has(*xs):
        return F.arrays_overlap(F.col("actions"), F.array(*[F.lit(x) for x in xs]))

    rows = rows.withColumn(
        "priority",
        F.when(has("sensitive", "missing_date", "missing_time", "unknown_branch"), "critical")
        .when(has("photo", "contact", "phone"), "high").otherwise("medium"))
    grouped = rows.groupBy(*ACTION_KEY_COLUMNS).agg(F.min("line_seq").alias("action_id"))
    rank = F.array_position(F.array(*[F.lit(p) for p in ACTION_PRIORITIES]), F.col("priority"))
    return grouped.select("action_id", *ACTION_KEY_COLUMNS).orderBy(
        rank, F.asc_nulls_last("pickup_ts"), F.asc("branch"), F.asc("action_id"))


def daily_operations(active_orders: DataFrame) -> DataFrame:
    """Order schedule with twelve columns, in pickup order."""
    return active_orders.select(
        "order_key", "order_no", "customer", "brand", "branch", "status", "pickup_date", "time_text",
        "hour_label", "order_total", "line_count", "addon_count", "needs_action", "pickup_ts",
    ).orderBy(F.asc_nulls_last("pickup_ts"), F.asc("branch"), F.asc("order_key")).drop("pickup_ts")


def branch_prep_sheet(active_items: DataFrame, branch: str | None = None) -> DataFrame:
    """Kitchen sheet of every branch (or one): ten columns, by time of day and order number."""
    df = active_items if branch is None else active_items.where(F.col("branch") == branch)
    return df.select(
        "line_seq", "branch", "time_text", "order_no", "status", "customer", "product", "filling", "qty",
        "item_total", "reasons", "note", time_of_day().alias("_tod"),
    ).orderBy("branch", F.asc_nulls_last("_tod"), "order_no", "line_seq").drop("_tod")


def queue_view(queue: DataFrame, branches=(), hour_ranges=(), statuses=(), priorities=(),
               hide_addons: bool = False, action_only: bool = False, search: str = "") -> DataFrame:
    """Production queue filtered like the queue screen; keeps queue columns and order."""
    cond = F.lit(True)
    for col, values in (("branch", branches), ("hour_range", hour_ranges), ("status", statuses),
                        ("priority", priorities)):
        if values:
            cond = cond & F.col(col).isin(list(values))
    if hide_addons:
        cond = cond & (F.col("kind") == "main")
    if action_only:
        cond = cond & (F.col("priority") == "high")
    return search_items(queue.where(cond), search, QUEUE_SEARCH)


def action_view(actions: DataFrame, branches=(), priorities=(), reason: str | None = None,
                search: str = "") -> DataFrame:
    """Action list filtered by branch, priority and a single reason, plus search."""
    cond = F.lit(True)
    if branches:
        cond = cond & F.col("branch").isin(list(branches))
    if priorities:
        cond = cond & F.col("priority").isin(list(priorities))
    if reason:
        cond = cond & F.array_contains("actions", reason)
    return search_items(actions.where(cond), search, ACTION_SEARCH)


def print_batch(queue: DataFrame, limit: int = 140, branches=()) -> DataFrame:
    """The first ``limit`` main lines needing action, in queue order (a top-k, not a full sort)."""
    rows = queue_view(queue, branches=branches, hide_addons=True, action_only=True)
    return rows.orderBy(*queue_order()).limit(limit)


def filling_mix(variety: DataFrame, k: int = 7) -> DataFrame:
    """Top ``k`` fillings by quantity with the rest summed as ``Other``, as shares of all quantity.

    ``variety`` is the per-filling report (one row per filling), so the window is small.
    """
    w = Window.orderBy(F.desc("qty"), F.asc("filling"))
    ranked = variety.select("filling", "qty", F.row_number().over(w).alias("_r"))
    label = F.when(F.col("_r") <= k, F.col("filling")).otherwise(F.lit("Other"))
    mixed = ranked.groupBy(label.alias("filling")).agg(F.sum("qty").alias("qty"), F.min("_r").alias("_r"))
    total = F.sum("qty").over(Window.partitionBy())
    return mixed.select("filling", dec("qty").alias("qty"), pct("qty", total).alias("share"), "_r") \
        .orderBy("_r").drop("_r")


def top_values(df: DataFrame, name: str, measure: Column, k: int) -> DataFrame:
    """The ``k`` values of ``name`` with the largest ``measure`` (ties to the smaller name)."""
    return df.groupBy(name).agg(measure.alias("_m")).orderBy(F.desc("_m"), F.asc(name)).limit(k).select(name)


def top_fillings_by(filled: DataFrame, k: int = 6) -> DataFrame:
    """Branch-by-filling rows restricted to the ``k`` fillings with the largest overall quantity."""
    top = top_values(filled, "filling", F.sum("qty"), k)
    rows = sales.variety_by_branch(filled)
    return rows.join(F.broadcast(top), "filling", "left_semi").select(
        "branch", "filling", "orders", "qty", "sales").orderBy("branch", F.desc("qty"), "filling")


def top_matrix(filled: DataFrame, products: int = 10, fillings: int = 6) -> DataFrame:
    """Product-by-filling quantity matrix of the top products, then the top fillings within them."""
    top_p = top_values(filled, "product", F.sum("qty"), products)
    lines = filled.join(F.broadcast(top_p), "product", "left_semi")
    top_f = top_values(lines, "filling", F.sum("qty"), fillings)
    cells = lines.join(F.broadcast(top_f), "filling", "left_semi")
    return sales.matrix(cells, "product", "filling", F.sum("qty"), rows=top_p).select(
        "product", "filling", F.coalesce(dec("_v"), F.lit(0).cast(DECIMAL)).alias("qty")).orderBy("product", "filling")


def leaderboard(report: DataFrame, k: int, order: list[Column]) -> DataFrame:
    """Head of a report in its own sort order, numbered from 1."""
    head = report.orderBy(*order).limit(k)
    return head.withColumn("pos", F.row_number().over(Window.orderBy(*order)))


def product_deep_dive(main: DataFrame, active_orders: DataFrame) -> DataFrame:
    """For every main product: totals, orders by branch and quantity by filling, in long form."""
    pairs = main.select("product", "order_key").distinct()
    addon = pairs.join(active_orders.select("order_key", "has_addons"), "order_key", "left") \
        .groupBy("product").agg(F.count_if(F.coalesce("has_addons", F.lit(False))).alias("addon_orders"))
    totals = main.groupBy("product").agg(orders_n().alias("orders"), qty_sum().alias("qty"),
                                          sales_sum().alias("sales")).join(addon, "product", "left")
    total_rows = totals.select("product", F.lit("total").alias("dim"), F.lit("").alias("value"),
                               "orders", "qty", "sales", F.coalesce("addon_orders", F.lit(0)).alias("addon_orders"))
    null_dec = F.lit(None).cast(DECIMAL)
    by_branch = main.groupBy("product", "branch").agg(orders_n().alias("orders")).select(
        "product", F.lit("branch").alias("dim"), F.col("branch").alias("value"), "orders",
        null_dec.alias("qty"), null_dec.alias("sales"), F.lit(None).cast("bigint").alias("addon_orders"))
    by_filling = main.where(F.col("filling") != "").groupBy("product", "filling").agg(qty_sum().alias("qty")).select(
        "product", F.lit("filling").alias("dim"), F.col("filling").alias("value"),
        F.lit(None).cast("bigint").alias("orders"), "qty", null_dec.alias("sales"),
        F.lit(None).cast("bigint").alias("addon_orders"))
    return total_rows.unionByName(by_branch).unionByName(by_filling).orderBy("product", "dim", "value")


def branch_deep_dive(active_orders: DataFrame, main: DataFrame, top: int = 12) -> DataFrame:
    """For every branch: totals, its top main products by quantity, and orders by hour, in long form."""
    null_dec, null_long = F.lit(None).cast(DECIMAL), F.lit(None).cast("bigint")
    totals = active_orders.groupBy("branch").agg(
        F.count(F.lit(1)).alias("orders"), F.sum("order_total").alias("_s"),
        F.count_if("needs_action").alias("need_action"))
    total_rows = totals.select(
        "branch", F.lit("total").alias("dim"), F.lit("").alias("value"), F.lit(None).cast("int").alias("rank"),
        "orders", dec("_s").alias("sales"), ratio("_s", "orders").alias("avg_order"), "need_action",
        null_dec.alias("qty"))
    per_product = main.groupBy("branch", "product").agg(qty_sum().alias("qty"), orders_n().alias("orders"))
    w = Window.partitionBy("branch").orderBy(F.desc("qty"), F.asc("product"))
    product_rows = per_product.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= top).select(
        "branch", F.lit("product").alias("dim"), F.col("product").alias("value"), F.col("rank").cast("int"),
        "orders", null_dec.alias("sales"), F.lit(None).cast("double").alias("avg_order"),
        null_long.alias("need_action"), "qty")
    hour_rows = active_orders.groupBy("branch", "pickup_hour").agg(F.count(F.lit(1)).alias("orders")).select(
        "branch", F.lit("hour").alias("dim"), F.coalesce(F.col("pickup_hour").cast("string"), F.lit("")).alias("value"),
        F.lit(None).cast("int").alias("rank"), "orders", null_dec.alias("sales"),
        F.lit(None).cast("double").alias("avg_order"), null_long.alias("need_action"), null_dec.alias("qty"))
    return total_rows.unionByName(product_rows).unionByName(hour_rows).orderBy("branch", "dim", "rank", "value")


def _normal_state(col: Column) -> Column:
    return F.lower(T.strip(col))


def apply_follow_up_edits(actions: DataFrame, edits: DataFrame) -> DataFrame:
    """Merge staff edits into the action list; only the allowed states are accepted.

    An edit sets the internal note (null keeps ""), and sets the state when its
    trimmed, lower-cased value is an allowed state.  Edits for unknown actions
    are ignored (see ``rejected_follow_up_edits`` for a report of them).
    """
    e = edits.select(F.col("action_id").alias("_id"), _normal_state(F.col("state")).alias("_state"),
                     F.col("internal_note").alias("_note"))
    j = actions.join(e, actions["action_id"] == e["_id"], "left")
    allowed = F.col("_state").isin(list(config.FOLLOW_UP_STATES))
    return j.select(
        *[F.col(c) for c in actions.columns if c not in ("state", "internal_note")],
        F.when(allowed, F.col("_state")).otherwise(F.col("state")).alias("state"),
        F.when(F.col("_id").isNotNull(), F.coalesce("_note", F.lit(""))).otherwise(F.col("internal_note"))
        .alias("internal_note"),
    )


def rejected_follow_up_edits(actions: DataFrame, edits: DataFrame) -> DataFrame:
    """Edits that were not applied, with the reason: unknown action or state outside the list."""
    known = actions.select("action_id").withColumn("_known", F.lit(True))
    j = edits.join(known, "action_id", "left")
    bad_state = ~_normal_state(F.col("state")).isin(list(config.FOLLOW_UP_STATES))
    return j.where(F.col("_known").isNull() | bad_state).select(
        "action_id", "state",
        F.when(F.col("_known").isNull(), "unknown_action").otherwise("state_not_allowed").alias("reason"))


def one_row(*frames: DataFrame) -> DataFrame:
    """Combine single-row aggregates into one row (union then a global aggregate)."""
    stacked = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), frames)
    return stacked.agg(*[F.max(c).alias(c) for c in stacked.columns])


def headline_kpis(active_items: DataFrame, active_orders: DataFrame, classified: DataFrame) -> DataFrame:
    """One row of headline indicators (zeros and "" when empty)."""
    o = active_orders.agg(
        F.count(F.lit(1)).alias("orders"), F.sum("order_total").alias("_sales"),
        F.count_if("needs_action").alias("need_action"), F.count_if("has_addons").alias("with_addons"))
    i = active_items.agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum(F.when(F.col("is_addon"), F.col("item_total"))).alias("_addon_sales"),
        F.count_if(F.col("date_text") == "").alias("missing_date"),
        F.count_if(F.col("time_text") == "").alias("missing_time"))
    late = classified.agg(
        F.count_if(F.col("late_status").isin("critical", "medium", "minor")).alias("late"),
        F.count_if(F.col("late_status") == "at_risk").alias("at_risk"),
        F.count_if(F.col("late_status") == "critical").alias("critical"))
    by_branch = active_orders.groupBy("branch").agg(F.count(F.lit(1)).alias("n"))
    tb = by_branch.agg(F.min_by(F.struct("branch", "n"), F.struct(-F.col("n"), F.col("branch"))).alias("_tb"))
    by_hour = active_orders.where(F.col("pickup_hour").isNotNull()).groupBy("pickup_hour").agg(
        F.count(F.lit(1)).alias("n"))
    th = by_hour.agg(F.min_by(F.struct("pickup_hour", "n"), F.struct(-F.col("n"), F.col("pickup_hour"))).alias("_th"))
    row = one_row(o, i, late, tb.select(F.col("_tb.branch").alias("top_branch"), F.col("_tb.n").alias("top_branch_orders")),
                  th.select(F.col("_th.pickup_hour").alias("top_hour"), F.col("_th.n").alias("top_hour_orders")))
    z = F.lit(0).cast("bigint")
    return row.select(
        F.coalesce("lines", z).alias("lines"), F.coalesce("orders", z).alias("orders"),
        F.coalesce(dec("_sales"), F.lit(0).cast(DECIMAL)).alias("sales"),
        F.coalesce(ratio("_sales", "orders"), F.lit(0.0)).alias("avg_order"),
        F.coalesce("need_action", z).alias("need_action"), F.coalesce("with_addons", z).alias("with_addons"),
        pct("with_addons", "orders").alias("addon_rate"), pct("need_action", "orders").alias("action_rate"),
        F.coalesce(dec("_addon_sales"), F.lit(0).cast(DECIMAL)).alias("addon_sales"),
        F.coalesce("missing_date", z).alias("missing_date"), F.coalesce("missing_time", z).alias("missing_time"),
        F.coalesce("late", z).alias("late"), F.coalesce("at_risk", z).alias("at_risk"),
        F.coalesce("critical", z).alias("critical"),
        F.coalesce("top_branch", F.lit("")).alias("top_branch"),
        F.coalesce("top_branch_orders", z).alias("top_branch_orders"),
        F.col("top_hour").cast("int").alias("top_hour"),
        F.coalesce("top_hour_orders", z).alias("top_hour_orders"),
    )


def view_kpis(queue: DataFrame, actions: DataFrame, variety: DataFrame) -> DataFrame:
    """Indicator rows of the queue, action and filling views (absent measures null)."""
    q = queue.agg(F.lit("queue").alias("view"), F.count(F.lit(1)).alias("lines"), orders_n().alias("orders"),
                  F.count_if(F.col("priority") == "high").alias("high"), qty_sum().alias("qty"))
    a = actions.agg(F.lit("actions").alias("view"), F.count(F.lit(1)).alias("lines"),
                    F.count_if(F.col("priority").isin("critical", "high")).alias("high"),
                    F.count_if(F.col("phone") != "").alias("with_phone"), orders_n().alias("orders"))
    f = variety.agg(F.lit("fillings").alias("view"), F.count(F.lit(1)).alias("lines"), qty_sum().alias("qty"),
                    sales_sum("sales").alias("sales"),
                    F.min_by(F.struct("filling", "qty"), F.struct(-F.col("qty"), F.col("filling"))).alias("_t"))
    f = f.select("view", "lines", "qty", "sales", F.col("_t.filling").alias("top"),
                 dec("_t.qty").alias("top_qty"))
    out = q.unionByName(a, allowMissingColumns=True).unionByName(f, allowMissingColumns=True)
    return out.select("view", "lines", "orders", "high", "with_phone", dec("qty").alias("qty"),
                      dec("sales").alias("sales"), "top", "top_qty")


def branch_prep_summary(queue: DataFrame, actions: DataFrame, product_prep: DataFrame,
                        filling_prep: DataFrame) -> DataFrame:
    """Per branch, the row counts of the queue, action list, product prep and filling prep."""
    tagged = [df.select("branch", F.lit(tag).alias("_t")) for tag, df in
              (("queue", queue), ("action", actions), ("product", product_prep), ("filling", filling_prep))]
    allrows = reduce(DataFrame.unionByName, tagged)
    return allrows.groupBy("branch").agg(*[
        F.count_if(F.col("_t") == t).alias(f"{t}_rows") for t in ("queue", "action", "product", "filling")
    ]).orderBy("branch")


def queue_load(queue: DataFrame, by: str = "hour_range") -> DataFrame:
    """Distinct orders of a (filtered) queue by hour range or by branch."""
    return queue.groupBy(by).agg(orders_n().alias("orders")).orderBy(by)


def alerts(kpis: DataFrame, actions: DataFrame) -> DataFrame:
    """Up to six ordered alerts, each present only if it applies."""
    n_actions = actions.agg(F.count(F.lit(1)).alias("action_rows"))
    row = one_row(kpis, n_actions)
    c = F.col

    def item(pos, kind, count, cond):
        return F.when(cond, F.struct(F.lit(pos).alias("pos"), kind.alias("kind"), count.cast("bigint").alias("count")))
    late_kind = F.when(c("critical") > 0, "critical").when(c("late") > 0, "late").otherwise("at_risk")
    late_n = F.when(c("critical") > 0, c("critical")).when(c("late") > 0, c("late")).otherwise(c("at_risk"))
    act_kind = F.when(c("action_rows") > 0, "actions").otherwise("flagged_orders")
    act_n = F.when(c("action_rows") > 0, c("action_rows")).otherwise(c("need_action"))
    entries = F.array(
        item(1, late_kind, late_n, (c("critical") + c("late") + c("at_risk")) > 0),
        item(2, act_kind, act_n, (c("action_rows") > 0) | (c("need_action") > 0)),
        item(3, F.lit("missing_date"), c("missing_date"), c("missing_date") > 0),
        item(4, F.lit("missing_time"), c("missing_time"), c("missing_time") > 0),
        item(5, F.lit("peak_hour"), c("top_hour_orders"), c("orders") > 0),
        item(6, F.lit("top_branch"), c("top_branch_orders"), c("orders") > 0),
    )
    return row.select(F.inline(F.array_compact(entries))).select(F.col("pos").cast("int"), "kind", "count")
