"""Queries whose result no single SQL statement states, checked against direct computations
on the smallest table set: per-day sales, approximate counts, the moving-clock monitor,
the change-feed merge and the streaming jobs."""

import datetime as dt
import re

import pandas as pd
import pytest
from pyspark.sql import functions as F

from ovenlytics.config import LatenessPolicy
from ovenlytics.functions.text import WHITESPACE
from ovenlytics.operators import lateness, orders, sales
from ovenlytics.plans import jobs


@pytest.fixture(scope="module")
def sets(spark, small):
    return jobs.active(spark, small)


def _per_day_rollup(items):
    lines = items.select("order_key", "line_seq", "pickup_ts", "pickup_date", "branch", "order_total",
                         "is_addon").toPandas()
    lines["order_total"] = lines["order_total"].astype(float)
    undated = lines[lines["pickup_date"].isna()]
    want = {}
    for day in sorted(lines["pickup_date"].dropna().unique()):
        sel = pd.concat([lines[lines["pickup_date"] == day], undated])
        sel = sel.assign(_null=sel["pickup_ts"].isna()).sort_values(["_null", "pickup_ts", "line_seq"])
        per_order = sel.groupby("order_key").agg(branch=("branch", "first"), total=("order_total", "max"),
                                                 addons=("is_addon", "max"))
        for branch, g in per_order.groupby("branch"):
            want[(day, branch)] = (len(g), round(g["total"].sum(), 4), int(g["addons"].sum()))
    return want


def _assert_day_sales(got_df, want):
    got = {(r.pickup_date, r.branch): (r.orders, float(r.sales), r.orders_with_addons) for r in got_df.collect()}
    assert set(got) == set(want)
    for key, (n, s, a) in want.items():
        assert got[key][0] == n and abs(got[key][1] - s) < 1e-6 and got[key][2] == a


def test_branch_day_sales_equals_per_day_rollup(spark, sets):
    _assert_day_sales(sales.branch_day_sales(sets.items), _per_day_rollup(sets.items))


def test_branch_day_sales_of_one_brand_equals_per_day_rollup(spark, small):
    brand_items = jobs.items(spark, small).where("brand_code = 'MIZZLE' AND NOT is_cancelled")
    want = _per_day_rollup(brand_items)
    assert want and all(branch.startswith("MIZZLE - ") for _, branch in want)
    _assert_day_sales(jobs.branch_day_sales_by_brand(spark, small, "MIZZLE"), want)


def test_order_digest_text_equals_line_by_line_digest(spark, sets):
    lines = sets.items.select("order_key", "line_seq", "product", "filling", "note").toPandas()
    skip = {"", "nan", "none", "-"}

    def joined(values, sep, limit):
        out = []
        for v in values:
            for part in re.split(r"[،,\n]+", v):
                part = part.strip(WHITESPACE)
                if part.lower() not in skip and part not in out and len(out) < limit:
                    out.append(part)
        return sep.join(out)

    want = {}
    for key, g in lines.sort_values("line_seq").groupby("order_key"):
        want[key] = (joined(g["product"], " | ", 10), joined(g["filling"], " | ", 10), joined(g["note"], " | ", 6))
    digest = orders.order_digest_text(orders.order_digest(sets.items))
    got = {r.order_key: (r.products, r.fillings, r.notes) for r in digest.collect()}
    assert got == want


def test_approx_orders_within_bounds(spark, sets):
    approx = sales.approx_orders_by_branch_day(sets.items)
    exact = sets.items.groupBy("branch", "pickup_date").agg(F.count_distinct("order_key").alias("exact"))
    cond = (approx["branch"] == exact["branch"]) & approx["pickup_date"].eqNullSafe(exact["pickup_date"])
    rows = approx.join(exact, cond, "full").select(approx["orders_est"], exact["exact"]).collect()
    for r in rows:
        assert r.exact is not None and r.orders_est is not None
        if r.exact <= 100:
            assert r.orders_est == r.exact
        else:
            assert abs(r.orders_est - r.exact) <= 0.02 * r.exact


def test_monitor_counts_equal_direct_grading(spark, sets):
    policy = LatenessPolicy(as_of=dt.datetime(2026, 1, 1), grace=10, risk=30)
    ticks = spark.createDataFrame(
        [(i, dt.datetime(2026, 3, 1, 8, 0) + dt.timedelta(minutes=37 * i, seconds=i % 60)) for i in range(60)],
        "tick_id long, as_of timestamp_ntz")
    events = lateness.status_events(sets.orders, policy)
    got = {(r.tick_id, r.late_status): r.orders for r in lateness.status_counts_at(ticks, events).collect()}
    for tick in ticks.collect()[::7]:
        p = LatenessPolicy(as_of=tick.as_of, grace=policy.grace, risk=policy.risk)
        direct = lateness.classify_lateness(sets.orders, p).groupBy("late_status").count().collect()
        for r in direct:
            assert got.get((tick.tick_id, r.late_status)) == r["count"]


def test_counts_by_branch_equal_direct_grading(spark, sets):
    policy = LatenessPolicy(as_of=dt.datetime(2026, 1, 1), grace=10, risk=30)
    ticks = spark.createDataFrame(
        [(i, dt.datetime(2026, 2, 27, 8, 0) + dt.timedelta(minutes=53 * i, seconds=i % 60)) for i in range(150)],
        "tick_id long, as_of timestamp_ntz")
    events = lateness.status_events(sets.orders, policy, keys=("branch",))
    got = {(r.tick_id, r.branch, r.late_status): r.orders
           for r in lateness.status_counts_by(ticks, events, ["branch"]).collect()}
    want = {}
    for tick in ticks.collect()[::9]:
        p = LatenessPolicy(as_of=tick.as_of, grace=policy.grace, risk=policy.risk)
        for r in lateness.classify_lateness(sets.orders, p).groupBy("branch", "late_status").count().collect():
            want[(tick.tick_id, r.branch, r.late_status)] = r["count"]
    assert want
    checked = {t for t, _, _ in want}
    assert {k: v for k, v in got.items() if k[0] in checked} == want
    late = lateness.status_counts_by(ticks, events, ["branch"], lateness.LATE_STATUSES)
    assert {(r.tick_id, r.branch, r.late_status): r.orders for r in late.collect()} == {
        k: v for k, v in got.items() if k[2] in lateness.LATE_STATUSES}


def test_merge_line_changes_keeps_highest_version(spark, small):
    merged = {r.line_seq: (r.version, r.note) for r in jobs.merge_line_changes(spark, small).collect()}
    lines = spark.read.parquet(f"{small}/order_lines.parquet").select("line_seq", "note").toPandas()
    changes = spark.read.parquet(f"{small}/line_versions.parquet").select(
        "line_seq", "version", "deleted", "note").toPandas()
    want = {int(r.line_seq): (0, r.note, False) for r in lines.itertuples()}
    for r in changes.sort_values("version").itertuples():
        if r.version >= want.get(int(r.line_seq), (-1, None, False))[0]:
            want[int(r.line_seq)] = (int(r.version), r.note, bool(r.deleted))
    want = {k: (v, n) for k, (v, n, d) in want.items() if not d}
    assert merged == want
