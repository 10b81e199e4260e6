"""Dashboard tables, audits and the nightly load against SQL over the cleansed lines."""

import datetime as dt

import duckdb
import pytest
from pyspark.sql import functions as F

from ovenlytics.operators import boards, operations
from ovenlytics.plans import jobs, load, sinks

CANCELLATIONS = """
SELECT * FROM (
    SELECT branch, product, count(DISTINCT order_key) AS orders,
           count(DISTINCT order_key) FILTER (is_cancelled) AS cancelled_orders,
           sum(qty) FILTER (is_cancelled) AS lost_qty, sum(item_total) FILTER (is_cancelled) AS lost_sales
    FROM items GROUP BY ALL) WHERE cancelled_orders > 0
"""
TOTAL_GAPS = """
SELECT order_key, count(*) AS lines, max(order_total) AS order_total, min(order_total) AS lowest_total,
       sum(item_total) AS lines_total, sum(item_total) - max(order_total) AS gap
FROM items WHERE NOT is_cancelled GROUP BY order_key
HAVING gap <> 0 OR lowest_total <> max(order_total)
"""
FILLINGS_BY_HOUR = """
WITH filled AS (SELECT * FROM items WHERE NOT is_cancelled AND NOT is_addon AND filling <> ''),
leaders AS (SELECT filling FROM filled GROUP BY filling ORDER BY sum(qty) DESC, filling LIMIT 6)
SELECT pickup_hour, filling, count(DISTINCT order_key) AS orders, sum(qty) AS qty
FROM filled JOIN leaders USING (filling) GROUP BY ALL
"""
WEEK_AHEAD = """
WITH main AS (SELECT * FROM items WHERE NOT is_cancelled AND NOT is_addon),
days AS (SELECT DATE '2026-04-01' + d::INT AS day FROM range(7) r(d)),
found AS (SELECT day, pickup_date, branch, product, filling, qty FROM days JOIN main
          ON pickup_date IN (SELECT day - (7 * w)::INT FROM range(9) r(w)))
SELECT day AS pickup_date, branch, product, filling,
       coalesce(sum(qty) FILTER (pickup_date = day), 0)::DECIMAL(18,4) AS booked_qty,
       coalesce(sum(qty) FILTER (pickup_date < day), 0)::DOUBLE / 8 AS usual_qty
FROM found GROUP BY ALL
"""


@pytest.fixture(scope="module")
def sql(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    lines = jobs.items(spark, folder).select("line_seq", "branch", "product", "filling", "order_key", "qty", "item_total",
                                            "order_total", "pickup_hour", "pickup_date", "is_cancelled", "is_addon")
    con = duckdb.connect()
    con.register("items", lines.toArrow())
    con.execute(f"CREATE VIEW order_lines AS SELECT * FROM read_parquet('{folder}/order_lines.parquet')")
    return lambda text: con.execute(text)


@pytest.mark.parametrize("job, text", [(jobs.cancellation_losses, CANCELLATIONS), (jobs.order_total_gaps, TOTAL_GAPS),
                                       (jobs.top_fillings_by_hour, FILLINGS_BY_HOUR),
                                       (jobs.week_ahead_demand, WEEK_AHEAD)])
def test_matches_sql(spark, small, sql, job, text):
    want = sql(text)
    names = [c[0] for c in want.description]
    got = job(spark, small).select(*names).collect()
    assert got and sorted(map(str, map(tuple, got))) == sorted(map(str, want.fetchall()))


def test_repeated_lines_count_too_often(spark, small, sql):
    columns = ", ".join(c[0] for c in sql("SELECT * FROM order_lines LIMIT 0").description if c[0] != "line_seq")
    want = {r[:3] for r in sql(f"SELECT min(line_seq), max(line_seq), count(*) FROM order_lines GROUP BY {columns} HAVING count(*) > 1").fetchall()}
    got = jobs.repeated_export_lines(spark, small).collect()
    qty = dict(sql("SELECT line_seq, qty FROM items").fetchall())
    assert want and {(r["line_seq"], r["last_line_seq"], r["copies"]) for r in got} == want
    assert all(r["extra_qty"] == (r["copies"] - 1) * qty[r["line_seq"]] for r in got)


def test_leaderboards_follow_the_full_reports(spark, small):
    got = jobs.management_leaderboards(spark, small).collect()
    for board, job, name, rating in (("fillings", jobs.advanced_filling_intelligence, "filling", "tier"),
                                     ("products", jobs.advanced_product_value, "product", "segment")):
        rows = {r[name]: r for r in job(spark, small).collect()}
        own = sorted((r for r in got if r["board"] == board), key=lambda r: r["pos"])
        first, second = ("qty", "sales") if board == "fillings" else ("sales", "qty")
        want = sorted(rows.values(), key=lambda r: (-r[first], -r[second], r[name]))[:len(own)]
        assert len(own) == min(len(rows), 12 if board == "fillings" else 20)
        assert [(r["pos"], r["name"], r["rating"]) for r in own] == [(k + 1, r[name], r[rating]) for k, r in enumerate(want)]


def test_list_filters_offer_what_the_lists_hold(spark, small):
    lines = jobs.active(spark, small).items
    queue, actions = operations.production_queue(lines).collect(), operations.action_center(lines).collect()
    got = {}
    for r in sorted(boards.work_list_filters(operations.production_queue(lines), operations.action_center(lines)).collect(),
                    key=lambda r: r["pos"]):
        got.setdefault((r["view"], r["facet"]), []).append(r["value"])
    hours = {r["hour_range"]: 24 if r["pickup_hour"] is None else r["pickup_hour"] for r in queue}
    assert got["queue", "hour_range"] == sorted(hours, key=hours.get)
    assert got["queue", "branch"] == sorted({r["branch"] for r in queue})
    assert got["queue", "status"] == sorted({r["status"] for r in queue})
    assert got["actions", "priority"] == sorted({r["priority"] for r in actions})
    assert got["actions", "reason"] == sorted({a for r in actions for a in r["actions"]})


def test_follow_up_round_writes_the_edited_list(spark, small, tmp_path):
    board = jobs.follow_up_board(spark, small, str(tmp_path)).collect()
    written = spark.read.parquet(sinks.latest_run(spark, str(tmp_path))).collect()
    want = {r["action_id"]: r["state"] for r in jobs.apply_follow_up_edits(spark, small).collect()}
    assert {r["action_id"]: r["state"] for r in written} == want
    assert sum(r["actions"] for r in board) == len(written) == len(want)
    for r in board:
        own = [w for w in written if (w["branch"], w["state"]) == (r["branch"], r["state"])]
        assert r["urgent"] == sum(w["priority"] in ("critical", "high") for w in own)
        assert r["with_phone"] == sum(bool(w["phone"]) for w in own) and r["orders"] == len({w["order_key"] for w in own})


def test_load_keeps_every_line_of_every_source(spark, small, tmp_path):
    table = str(tmp_path / "lines")
    got = {r["source"]: r for r in jobs.load_all_sources(spark, small, table).collect()}
    stored = load.loaded_lines(spark, table)
    assert {r["source"]: r["rows_loaded"] for r in got.values()} == {
        r["source"]: r["count"] for r in stored.groupBy("source").count().collect()}
    own = jobs.items(spark, small)
    assert got["order_lines"]["undated_rows"] == own.where("pickup_ts is null").count()
    assert got["order_lines"]["orders"] == own.select("order_key").distinct().count()
    assert got["order_lines"]["first_date"] == own.agg(F.min("pickup_date")).first()[0] > dt.date(2025, 1, 1)
    empty = {"a": jobs.order_lines(spark, small).limit(0)}
    row = load.load_sources(spark, empty, table, {"a": ["qty", "note"]}).first()
    assert row["rows_loaded"] == 0 and row["first_date"] is None and row["missing_roles"] == ["note", "qty"]
    assert load.loaded_lines(spark, table).count() == 0


def test_packs_count_rows_while_writing(spark, tmp_path):
    rows = spark.range(1000).select(F.when(F.col("id") < 900, "big").otherwise("small").alias("branch"), "id")
    reports = {"all": rows, "none": rows.limit(0), "few": rows.where("id < 3").orderBy("id")}
    got = dict(map(tuple, sinks.write_report_pack(spark, reports, str(tmp_path / "pack")).collect()))
    assert got == {"all": 1000, "none": 0, "few": 3}
    assert sinks.read_report(spark, str(tmp_path / "pack"), "none").columns == ["branch", "id"]
    packs = sinks.write_branch_packs(spark, {"all": rows}, str(tmp_path / "branches")).collect()
    assert {(r["branch"], r["row_count"]) for r in packs} == {("big", 900), ("small", 100)}
