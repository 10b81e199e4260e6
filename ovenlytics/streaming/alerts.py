"""Alerts for orders that a moving clock finds late while they wait for the courier.

Each order is turned once into the spans of time in which it waits with a late grade.  A batch of clock
ticks then looks for the first tick in every span, so an order gets one alert per grade.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ovenlytics.config import LatenessPolicy
from ovenlytics.functions.schedule import minutes_between
from ovenlytics.operators.lateness import LATE_STATUSES, status_intervals
from ovenlytics.plans.sinks import commit_batch

ALERT_COLUMNS = ("order_key", "late_status", "tick_id", "as_of", "delay_min", "order_no", "branch")


def late_spans(active_orders: DataFrame, policy: LatenessPolicy) -> DataFrame:
    """Orders with the span [``since``, ``until``) in which they wait with each late grade."""
    after = lambda gap: F.timestamp_add("MICROSECOND", F.lit(gap), F.col("pickup_ts"))
    spans = F.array(*[F.struct(F.lit(status).alias("late_status"), after(lo).alias("since"),
                               (F.least(after(hi), F.col("handoff_ts")) if hi else F.col("handoff_ts")).alias("until"))
                      for status, lo, hi in status_intervals(policy) if status in LATE_STATUSES])
    orders = active_orders.where(F.col("pickup_ts").isNotNull() & ~F.col("is_cancelled"))
    rows = orders.select("order_key", "order_no", "branch", "pickup_ts", F.inline(spans))
    return rows.where(F.col("until").isNull() | (F.col("since") < F.col("until")))


def first_ticks(spans: DataFrame, ticks: DataFrame) -> DataFrame:
    """The alert of each span that holds a tick: the earliest by ``as_of``, then ``tick_id``.

    A tick serves the spans that begin after the tick before it.  Spans and ticks meet by the hour
    in which a span begins; a tick after a long pause covers several hours.
    """
    clock = ticks.select("tick_id", F.col("as_of").cast("timestamp_ntz").alias("as_of")).where("as_of is not null")
    clock = clock.groupBy("as_of").agg(F.min("tick_id").alias("tick_id"))
    hour = lambda ts: F.date_trunc("HOUR", ts).cast("timestamp_ntz")
    clock = (clock.withColumn("_first", spans.agg(F.min("since")).scalar()).where(F.col("as_of") >= F.col("_first"))
             .withColumn("before", F.lag("as_of").over(Window.orderBy("as_of"))))
    hours = F.sequence(hour(F.coalesce("before", "_first")), hour(F.col("as_of")), F.expr("interval 1 hour"))
    clock = clock.select("tick_id", "as_of", "before", F.explode(hours).alias("hour"))
    met = spans.withColumn("hour", hour(F.col("since"))).join(clock, "hour").where(
        (F.col("since") <= F.col("as_of")) & (F.col("before").isNull() | (F.col("since") > F.col("before")))
        & (F.col("until").isNull() | (F.col("as_of") < F.col("until"))))
    delay = F.bround(minutes_between(F.col("pickup_ts"), F.col("as_of")), 0).cast("bigint")
    return met.withColumn("delay_min", delay).select(*ALERT_COLUMNS)


def alert_late_orders(spark: SparkSession, active_orders: DataFrame, ticks: DataFrame, policy: LatenessPolicy, out_dir: str,
                      checkpoint: str, trigger: dict | None = None):
    """Write alerts to ``<out_dir>/alerts`` as clock ticks arrive; returns the running query.

    The orders' late spans are kept in ``<out_dir>/spans`` when the job first starts, in order of
    time, so that a batch of ticks reads those it can meet.  An alert is written once: later batches
    write it again only if a tick that arrived late proves to be an earlier one (``late_alerts`` then
    takes that).  A replayed batch is skipped.
    """
    out_dir = out_dir.rstrip("/")
    spans = late_spans(active_orders, policy)
    commit_batch(spark, spans.repartitionByRange("since").sortWithinPartitions("since"), f"{out_dir}/spans", 0)
    kept = spark.read.schema(spans.schema).parquet(f"{out_dir}/spans/batch=0")
    schema = "order_key string, late_status string, as_of timestamp_ntz, tick_id bigint, batch bigint"

    def each_batch(batch: DataFrame, batch_id: int) -> None:
        low, high = batch.agg(F.min("as_of"), F.max("as_of")).first()
        in_reach = kept.where((F.col("since") <= F.lit(high)) & (F.col("until").isNull() | (F.col("until") > F.lit(low))))
        found = first_ticks(in_reach, batch)
        if batch_id > 0:
            sent = spark.read.schema(schema).parquet(f"{out_dir}/alerts").where(F.col("batch") < batch_id)
            sent = sent.select("order_key", "late_status", F.struct("as_of", "tick_id").alias("_sent"))
            found = found.join(sent, (found["order_key"] == sent["order_key"]) & (found["late_status"] == sent["late_status"])
                               & (F.col("_sent") <= F.struct(found["as_of"], found["tick_id"])), "left_anti")
        commit_batch(spark, found, f"{out_dir}/alerts", batch_id)

    return (ticks.writeStream.foreachBatch(each_batch).option("checkpointLocation", checkpoint)
            .trigger(**(trigger or {"availableNow": True})).start())


def late_alerts(spark: SparkSession, out_dir: str) -> DataFrame:
    """One alert per order and grade, from the earliest tick that found it."""
    alerts = spark.read.parquet(f"{out_dir.rstrip('/')}/alerts")
    rest = [c for c in ALERT_COLUMNS if c not in ("order_key", "late_status")]
    first = alerts.groupBy("order_key", "late_status").agg(F.min_by(F.struct(*rest), F.struct("as_of", "tick_id")).alias("_a"))
    return first.select("order_key", "late_status", "_a.*")
