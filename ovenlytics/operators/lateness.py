"""Courier-aware lateness: grade orders against a clock and break the late ones down.

The clock (``as_of``) is a parameter, never read from the machine, so a
grading is reproducible and can be re-run for any tick.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ovenlytics.config import LatenessPolicy
from ovenlytics.functions.measures import DECIMAL, dec, rnd
from ovenlytics.functions.schedule import minutes_between
from ovenlytics.operators.sales import matrix

LATE_STATUSES = ("critical", "medium", "minor")
FOCUS_STATUSES = LATE_STATUSES + ("at_risk",)
PRIORITY_OF = {"critical": "critical", "medium": "high", "minor": "medium", "at_risk": "alert", "on_time": "normal"}
SEVERITY = ("critical", "high", "medium", "alert", "normal")

# Suggested actions by status: (handed over, still pending).
ACTIONS = {
    "critical": ("review_and_log_cause", "contact_customer_and_check_branch"),
    "medium": ("review_dispatch_time", "check_branch_and_expedite"),
    "minor": ("log_delay", "follow_up_preparation"),
}


def _whole_minutes(start: Column, end: Column) -> Column:
    return F.bround(minutes_between(start, end), 0).cast("bigint")


def duration_text(minutes: Column) -> Column:
    """``1 h 30 min``, ``2 h``, ``45 min``; zero is ``0 min``."""
    h = F.floor(minutes / 60).cast("bigint")
    m = (minutes - h * 60).cast("bigint")
    return (F.when((h > 0) & (m > 0), F.format_string("%d h %d min", h, m))
            .when(h > 0, F.format_string("%d h", h))
            .otherwise(F.format_string("%d min", m)))


def _stamp_text(ts: str) -> Column:
    return F.coalesce(F.date_format(ts, "yyyy-MM-dd hh:mm a"), F.lit(""))


def classify_lateness(active_orders: DataFrame, policy: LatenessPolicy) -> DataFrame:
    """Grade every non-cancelled order that has a pickup time.

    Minutes are rounded half-even to whole numbers before any comparison.
    """
    as_of = F.lit(policy.as_of).cast("timestamp_ntz")
    o = active_orders.where(F.col("pickup_ts").isNotNull() & ~F.col("is_cancelled"))
    handed = F.col("handoff_ts").isNotNull()
    o = o.select(
        "*",
        handed.alias("handed_over"),
        F.when(handed, _whole_minutes(F.col("pickup_ts"), F.col("handoff_ts"))).alias("actual_min"),
        _whole_minutes(F.col("pickup_ts"), as_of).alias("current_min"),
        _whole_minutes(as_of, F.col("pickup_ts")).alias("remaining_min"),
    ).withColumn("delay_min", F.when(F.col("handed_over"), F.col("actual_min")).otherwise(F.col("current_min")))
    d, r = F.col("delay_min"), F.col("remaining_min")
    in_window = ~F.col("handed_over") & (r >= 0) & (r <= policy.risk)
    status = (F.when(d > policy.critical_after, "critical").when(d > policy.medium_after, "medium")
              .when(d > policy.grace, "minor").when(in_window, "at_risk").otherwise("on_time"))
    delay_type = (F.when(F.col("handed_over"), "handed_over").when(d > policy.grace, "pending_late")
                  .when(in_window, "pending_risk").otherwise("on_time"))
    prio = F.create_map(*[x for k, v in PRIORITY_OF.items() for x in (F.lit(k), F.lit(v))])
    return o.withColumn("late_status", status).select(
        "*",
        prio[F.col("late_status")].alias("priority"),
        delay_type.alias("delay_type"),
        F.when(d > 0, duration_text(d)).otherwise(F.lit("-")).alias("delay_text"),
        F.when(r >= 0, duration_text(r)).otherwise(F.lit("-")).alias("remaining_text"),
        _stamp_text("pickup_ts").alias("pickup_text"),
        _stamp_text("handoff_ts").alias("handoff_text"),
    )


def _suggested_action(reasons: Column) -> Column:
    s, handed = F.col("late_status"), F.col("handed_over")
    expr = None
    for status, (done, pending) in ACTIONS.items():
        branch = F.when(handed, F.lit(done)).otherwise(F.lit(pending))
        expr = F.when(s == status, branch) if expr is None else expr.when(s == status, branch)
    follow = F.arrays_overlap(reasons, F.array(F.lit("photo"), F.lit("contact")))
    return (expr.when((s == "at_risk") & F.coalesce(follow, F.lit(False)), F.lit("resolve_follow_up"))
            .when(s == "at_risk", F.lit("confirm_readiness")).otherwise(F.lit("none")))


LATE_COLUMNS = (
    "priority", "late_status", "delay_type", "suggested_action", "delay_text", "remaining_text",
    "pickup_text", "handoff_text", "handed_over", "brand", "branch", "order_no", "order_key", "status",
    "customer", "order_total", "products", "fillings", "qty", "reasons", "phone", "notes", "hour_label",
    "pickup_hour", "pickup_ts", "handoff_ts", "delay_min", "actual_min", "current_min", "remaining_min",
)


def late_action_center(classified: DataFrame, digest: DataFrame) -> DataFrame:
    """Late and at-risk orders with their line digest and a suggested action, most severe first.

    The filter runs before the join, so only the (small) focus set meets the digest.
    """
    focus = classified.where(F.col("late_status").isin(list(FOCUS_STATUSES)))
    empty = F.array().cast("array<string>")
    joined = focus.join(digest, "order_key", "left").select(
        *[c for c in focus.columns],
        *[F.coalesce(F.col(n), empty).alias(n) for n in ("products", "fillings", "reasons", "notes")],
        F.coalesce(digest["qty"], F.lit(0).cast(DECIMAL)).alias("qty"),
        F.coalesce(digest["phone"], F.lit("")).alias("phone"),
    ).withColumn("suggested_action", _suggested_action(F.col("reasons")))
    severity = F.array_position(F.array(*[F.lit(s) for s in SEVERITY]), F.col("priority"))
    return joined.select(*LATE_COLUMNS).orderBy(severity, F.desc("delay_min"), F.asc("order_key"))


def late_orders(focus: DataFrame) -> DataFrame:
    return focus.where(F.col("late_status").isin(list(LATE_STATUSES)))


def late_risk_orders(focus: DataFrame) -> DataFrame:
    return focus.where(F.col("late_status") == "at_risk")


def late_delivered_late(late: DataFrame) -> DataFrame:
    return late.where(F.col("handoff_ts").isNotNull())


def late_pending_late(late: DataFrame) -> DataFrame:
    return late.where(F.col("handoff_ts").isNull())


def late_by_branch(late: DataFrame) -> DataFrame:
    return late.groupBy("branch").agg(
        F.count(F.lit(1)).alias("late_orders"),
        rnd(F.avg("delay_min"), 1).alias("mean_delay"),
        F.max("delay_min").alias("max_delay"),
        dec(F.sum("order_total")).alias("late_value"),
        F.count_if("handed_over").alias("handed_over"),
    ).orderBy(F.desc("late_orders"), F.desc("max_delay"), F.asc("branch"))


def late_by_hour(late: DataFrame) -> DataFrame:
    return late.groupBy("pickup_hour").agg(
        F.count(F.lit(1)).alias("late_orders"),
        rnd(F.avg("delay_min"), 1).alias("mean_delay"),
        dec(F.sum("order_total")).alias("late_value"),
    ).orderBy(F.asc_nulls_last("pickup_hour"))


def late_reasons(focus: DataFrame) -> DataFrame:
    return (focus.select(F.explode(F.array_distinct("reasons")).alias("reason"))
            .groupBy("reason").agg(F.count(F.lit(1)).alias("orders"))
            .orderBy(F.desc("orders"), F.asc("reason")))


def late_summary(focus: DataFrame, policy: LatenessPolicy) -> DataFrame:
    """One row, always present: counts, delay stats, value, parameters and the branch with most late orders.

    Per-branch partial sums first, then one global aggregate over the branches.
    """
    is_late = F.col("late_status").isin(list(LATE_STATUSES))
    per_branch = focus.groupBy("branch").agg(
        F.count_if(is_late).alias("late"),
        F.count_if(is_late & F.col("handoff_ts").isNull()).alias("pending_late"),
        F.count_if(is_late & F.col("handoff_ts").isNotNull()).alias("handed_late"),
        F.count_if(F.col("late_status") == "at_risk").alias("at_risk"),
        F.sum(F.when(is_late, F.col("delay_min"))).alias("delay_sum"),
        F.max(F.when(is_late, F.col("delay_min"))).alias("max_delay"),
        F.sum(F.when(is_late, F.col("order_total"))).alias("late_value"),
    )
    zero = F.lit(0).cast("bigint")
    total = per_branch.agg(
        *[F.coalesce(F.sum(n), zero).cast("bigint").alias(n) for n in ("late", "pending_late", "handed_late", "at_risk")],
        F.sum("delay_sum").alias("delay_sum"),
        F.max("max_delay").alias("max_delay"),
        F.coalesce(dec(F.sum("late_value")), F.lit(0).cast(DECIMAL)).alias("late_value"),
        F.min_by("branch", F.when(F.col("late") > 0, F.struct(-F.col("late"), F.col("branch")))).alias("top_branch"),
    )
    return total.select(
        "late", "pending_late", "handed_late", "at_risk",
        rnd(F.try_divide(F.col("delay_sum").cast("double"), F.col("late").cast("double")), 1).alias("mean_delay"),
        "max_delay", "late_value",
        F.lit(policy.as_of).cast("timestamp_ntz").alias("as_of"),
        F.lit(policy.grace).cast("int").alias("grace"),
        F.lit(policy.risk).cast("int").alias("risk"),
        F.coalesce("top_branch", F.lit("")).alias("top_branch"),
    )


def late_branch_hour_heatmap(late: DataFrame) -> DataFrame:
    m = matrix(late, "branch", "pickup_hour", F.count(F.lit(1)))
    return m.select("branch", "pickup_hour", F.coalesce("_v", F.lit(0)).cast("bigint").alias("late_orders")) \
        .orderBy("branch", "pickup_hour")


# ---- lateness over a moving clock -------------------------------------------------

_FLOOR = "0001-01-01 00:00:00"


def _first_gap_above(n: int) -> int:
    """Smallest gap u (microseconds after pickup) whose half-even rounded minutes exceed ``n``."""
    base = (60 * n + 30) * 1_000_000
    return base if n % 2 == 1 else base + 1


def status_intervals(policy: LatenessPolicy) -> list[tuple[str, int | None, int | None]]:
    """Clock intervals (gap after pickup, microseconds, [lo, hi)) in which a pending order has each status."""
    c, m, g, r = policy.critical_after, policy.medium_after, policy.grace, policy.risk
    a = _first_gap_above
    out = [("critical", a(c), None)]
    if m < c:
        out.append(("medium", a(m), a(c)))
    top_minor = min(m, c)
    if g < top_minor:
        out.append(("minor", a(g), a(top_minor)))
    out.append(("at_risk", a(-r - 1), a(0)))
    out.append(("on_time", None, a(-r - 1)))
    top_on_time = min(g, m, c)
    if top_on_time > 0:
        out.append(("on_time", a(0), a(top_on_time)))
    return out


def status_events(active_orders: DataFrame, policy: LatenessPolicy, keys=()) -> DataFrame:
    """(late_status, t, delta) change events: +1 when an order enters a status, -1 when it leaves.

    ``keys`` names order columns (for example ``branch``) the events are kept apart by.

    Handed-over orders keep one status for every clock value; pending orders move through the
    intervals of ``status_intervals``.  Events are aggregated per (status, time), so their number
    is bounded by distinct pickup times, not by orders.
    """
    o = active_orders.where(F.col("pickup_ts").isNotNull() & ~F.col("is_cancelled"))
    floor = F.lit(_FLOOR).cast("timestamp_ntz")
    handed = o.where(F.col("handoff_ts").isNotNull())
    d = F.bround(minutes_between(F.col("pickup_ts"), F.col("handoff_ts")), 0)
    fixed = (F.when(d > policy.critical_after, "critical").when(d > policy.medium_after, "medium")
             .when(d > policy.grace, "minor").otherwise("on_time"))
    keys = list(keys)
    handed_events = handed.select(*keys, fixed.alias("late_status"), floor.alias("t"), F.lit(1).alias("delta"))
    pending = o.where(F.col("handoff_ts").isNull())
    marks = []
    for status, lo, hi in status_intervals(policy):
        start = floor if lo is None else F.timestamp_add("MICROSECOND", F.lit(lo), F.col("pickup_ts"))
        marks.append(F.struct(F.lit(status).alias("late_status"), start.alias("t"), F.lit(1).alias("delta")))
        if hi is not None:
            end = F.timestamp_add("MICROSECOND", F.lit(hi), F.col("pickup_ts"))
            marks.append(F.struct(F.lit(status).alias("late_status"), end.alias("t"), F.lit(-1).alias("delta")))
    pending_events = pending.select(*keys, F.inline(F.array(*marks)))
    return (handed_events.unionByName(pending_events)
            .groupBy(*keys, "late_status", "t").agg(F.sum("delta").alias("delta")))


def status_counts_at(ticks: DataFrame, events: DataFrame) -> DataFrame:
    """Orders per lateness status at each tick: the prefix sum of the change events up to ``as_of``.

    A distributed prefix sum: running totals within each (status, minute) bucket, plus the
    totals of all earlier minutes of that status.  Buckets are bounded by the calendar span.
    """
    statuses = F.array(*[F.lit(s) for s in ("critical", "medium", "minor", "at_risk", "on_time")])
    tick_rows = ticks.select("tick_id", F.col("as_of").cast("timestamp_ntz").alias("t"),
                             F.explode(statuses).alias("late_status"), F.lit(0).cast("bigint").alias("delta"))
    ev = events.select(F.lit(None).cast("bigint").alias("tick_id"), "t", "late_status",
                       F.col("delta").cast("bigint").alias("delta"))
    rows = ev.unionByName(tick_rows).withColumn("bucket", F.date_trunc("minute", "t"))
    per_bucket = rows.groupBy("late_status", "bucket").agg(F.sum("delta").alias("bucket_delta"))
    w_buckets = Window.partitionBy("late_status").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_bucket.select("late_status", "bucket",
                                F.coalesce(F.sum("bucket_delta").over(w_buckets), F.lit(0)).alias("offset"))
    w_in = (Window.partitionBy("late_status", "bucket").orderBy("t", F.col("tick_id").isNotNull())
            .rowsBetween(Window.unboundedPreceding, 0))
    running = rows.withColumn("running", F.sum("delta").over(w_in)).where(F.col("tick_id").isNotNull())
    counts = running.join(offsets, ["late_status", "bucket"]).select(
        "tick_id", F.col("t").alias("as_of"), "late_status",
        (F.col("offset") + F.col("running")).cast("bigint").alias("orders"))
    return counts.where(F.col("orders") > 0)


LATE_STATUSES = ("critical", "medium", "minor")


def status_counts_by(ticks: DataFrame, events: DataFrame, keys, statuses=None) -> DataFrame:
    """Orders per key and lateness status at each tick, from ``status_events(..., keys)``.

    Each (key, status) timeline becomes intervals of constant count (a running sum over
    its events in time order).  Intervals holding orders are clipped to the ticks' span,
    spread over the calendar days they cover and equi-joined with the ticks of each day,
    then kept where the tick falls inside: a day-bucketed range join, so no tick is paired
    with every key and no key's events meet every tick.
    """
    keys = list(keys)
    ev = events if statuses is None else events.where(F.col("late_status").isin(list(statuses)))
    w = Window.partitionBy(*keys, "late_status").orderBy("t")
    timeline = ev.select(
        *keys, "late_status", "t",
        F.sum("delta").over(w.rowsBetween(Window.unboundedPreceding, 0)).alias("orders"),
        F.lead("t").over(w).alias("until"))
    span = ticks.agg(F.min("as_of").cast("timestamp_ntz").alias("_lo"),
                     F.timestamp_add("MICROSECOND", F.lit(1), F.max("as_of").cast("timestamp_ntz")).alias("_hi"))
    start = F.greatest(F.col("t"), F.col("_lo"))
    end = F.least(F.coalesce(F.col("until"), F.col("_hi")), F.col("_hi"))
    live = (timeline.where(F.col("orders") > 0).join(F.broadcast(span), how="inner")
            .select(*keys, "late_status", "orders", start.alias("start"), end.alias("end"))
            .where(F.col("start") < F.col("end")))
    last = F.timestamp_add("MICROSECOND", F.lit(-1), F.col("end"))
    by_day = live.withColumn("day", F.explode(F.sequence(F.to_date("start"), F.to_date(last))))
    tick_days = ticks.select("tick_id", F.col("as_of").cast("timestamp_ntz").alias("as_of"),
                             F.to_date("as_of").alias("day"))
    hits = tick_days.join(by_day, "day").where((F.col("start") <= F.col("as_of")) & (F.col("as_of") < F.col("end")))
    return hits.select("tick_id", "as_of", *keys, "late_status", F.col("orders").cast("bigint").alias("orders"))
