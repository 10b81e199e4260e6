"""Edge cases of the cleansing rules and report thresholds.

All rows are made up for the test.
"""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from ovenlytics.config import LatenessPolicy
from ovenlytics.functions import schedule
from ovenlytics.operators import cleanse, lateness, management


def cleanse_rows(spark, rows, columns):
    return {r.line_seq: r for r in cleanse.prepare_items(spark.createDataFrame(rows, columns)).collect()}


def test_amounts_and_quantities(spark):
    rows = [(1, "1,250.50 SAR", "2.5"), (2, "-5", "0"), (3, ".5", "-3"), (4, "free", "2 pcs"),
            (5, "٣٠٠", "2d"), (6, "", "")]
    got = cleanse_rows(spark, rows, ["line_seq", "order_total", "qty"])
    assert [float(got[i].order_total) for i in range(1, 7)] == [1250.5, -5.0, 5.0, 0.0, 300.0, 0.0]
    assert [float(got[i].qty) for i in range(1, 7)] == [2.5, 1, 1, 1, 1, 1]


def test_brands_and_branches(spark):
    rows = [(1, "Le Molin", "", "Rawda"), (2, "new co", "", ""), (3, "", "al arid", ""),
            (4, "", "X1", ""), (5, "", "", "Torta Urejha")]
    got = cleanse_rows(spark, rows, ["line_seq", "brand_code", "branch_code", "store_text"])
    assert got[1].brand_code == "LEMOULIN" and got[1].brand == "Le Moulin"
    assert got[2].brand_code == "NEWCO"
    assert got[3].branch_code == "AL_ARID" and got[3].branch_name == "العارض"
    assert got[4].branch_code == "X1" and got[4].branch_name == "العقيق"
    assert got[5].brand_code == "TORTA" and got[5].branch_code == "URAIJA" and got[5].branch == "TORTA - عريجاء"
    assert got[2].order_key == "NEWCO|AQIQ|"


def test_fillings_products_tags(spark):
    rows = [(1, "vanilla sprinkles", "Cardamom  Cake", ""), (2, "chocolate vanilla", "nan", ""),
            (3, "lemon", "كيكة عيد الحب", ""), (4, "Lemon raspberry", "Half Birthday Cake", "x" * 91),
            (5, "none", "Gold Candle", "x" * 90)]
    got = cleanse_rows(spark, rows, ["line_seq", "filling", "product", "note"])
    assert [got[i].filling for i in range(1, 6)] == ["Vanilla Sprinkles", "Vanilla", "lemon", "Lemon Raspberry", ""]
    assert got[1].product == "Cardamom Cake" and got[1].is_addon and got[1].addon_category == "Gift Cards"
    assert got[2].product == "unnamed_product" and got[2].addon_category == "main"
    assert got[3].campaign == "Eid" and got[4].campaign == "Birthday"
    assert "long_note" in got[4].reasons and "long_note" not in got[5].reasons


def test_phones(spark):
    rows = [(1, "0500000001 or +966500000002", ""), (2, "call 050-000-0001", ""), (3, "", "Sara 500000001"),
            (4, "00966500000001", "")]
    got = cleanse_rows(spark, rows, ["line_seq", "note", "customer"])
    assert got[1].phone == "+966500000002" and got[1].phone_intl == "966500000002"
    assert got[2].phone == "0500000001" and got[2].phone_intl == "966500000001"
    assert got[3].phone_intl == "966500000001" and got[3].contact_link == "https://wa.me/966500000001"
    assert got[2].reasons == ["contact", "phone"]


def test_schedule_repair(spark):
    rows = [
        (1, "", "2026-06-22 5:00 PM", ""), (2, "2026-06-23", "2026-06-22 5:00 PM", ""),
        (3, "2026-06-22 3:00 PM", "5:00 PM", ""), (4, "5:00 PM", "2026-06-22", ""),
        (5, "", "5:00 PM", ""), (6, "2026-06-22", "", ""), (7, "06/22/2026", "", ""), (8, "05/06/2026", "", ""),
        (9, "2026-06-22", "5:00 PM", "11:00 AM"), (10, "2026-06-22", "5:00 PM", "10:59 AM"),
        (11, "2026-06-22", "5:00 PM", "soon"), (12, "2026-05-27T19:15:00+03:00", "", ""),
        (13, "2026-05-27T16:15:00Z", "", ""), (14, "٢٠٢٦-٠٣-١١", "١٠:٢٠ م", ""), (15, "2026-06-22", "11:50 PM", "12:20 AM"),
    ]
    got = cleanse_rows(spark, rows, ["line_seq", "date_raw", "time_raw", "handoff_raw"])
    assert (got[1].date_text, got[1].time_text, got[1].was_repaired) == ("2026-06-22", "5:00 PM", True)
    assert got[2].date_text == "2026-06-23"
    assert got[3].time_text == "3:00 PM"
    assert (got[4].date_text, got[4].time_text) == ("2026-06-22", "12:00 AM")
    assert got[5].pickup_ts is None
    assert got[6].pickup_ts == dt.datetime(2026, 6, 22)
    assert got[7].pickup_date == dt.date(2026, 6, 22)
    assert got[8].pickup_date == dt.date(2026, 6, 5)
    assert got[9].handoff_ts == dt.datetime(2026, 6, 22, 11, 0)
    assert got[10].handoff_ts == dt.datetime(2026, 6, 23, 10, 59)
    assert got[11].handoff_ts is None
    assert got[12].pickup_ts == dt.datetime(2026, 5, 27, 19, 15)
    assert got[13].pickup_ts == dt.datetime(2026, 5, 27, 19, 15)
    assert got[14].pickup_ts == dt.datetime(2026, 3, 11, 22, 20)
    assert got[15].handoff_ts == dt.datetime(2026, 6, 23, 0, 20)


def test_hour_labels(spark):
    got = cleanse_rows(spark, [(1, "2026-06-22", "11:10 PM"), (2, "2026-06-22", "12:30 AM"), (3, "", "")],
                       ["line_seq", "date_raw", "time_raw"])
    assert (got[1].hour_range, got[1].hour_label) == ("11:00 PM - 12:00 AM", "11-12 AM")
    assert got[2].hour_range == "12:00 AM - 1:00 AM"
    assert got[3].hour_label == "no_time"


def test_lateness_thresholds(spark):
    as_of = dt.datetime(2026, 6, 22, 18, 0)
    pickups = {d: as_of - dt.timedelta(minutes=d) for d in (10, 11, 15, 16, 60, 61)}
    rows = [(f"o{d}", p, None, False) for d, p in pickups.items()]
    rows += [("half", as_of - dt.timedelta(minutes=10, seconds=30), None, False),
             ("r0", as_of, None, False), ("r30", as_of + dt.timedelta(minutes=30), None, False),
             ("r31", as_of + dt.timedelta(minutes=31), None, False)]
    df = spark.createDataFrame(rows, "order_key string, pickup_ts timestamp_ntz, handoff_ts timestamp_ntz, "
                                     "is_cancelled boolean")
    got = {r.order_key: r.late_status for r in
           lateness.classify_lateness(df, LatenessPolicy(as_of=as_of)).collect()}
    assert [got[f"o{d}"] for d in (10, 11, 15, 16, 60, 61)] == ["on_time", "minor", "minor", "medium", "medium",
                                                                 "critical"]
    assert got["half"] == "on_time"
    assert (got["r0"], got["r30"], got["r31"]) == ("at_risk", "at_risk", "on_time")
    strict = {r.order_key: r.late_status for r in
              lateness.classify_lateness(df, LatenessPolicy(as_of=as_of, grace=30)).collect()}
    assert strict["o16"] == "medium"


def test_tiers_and_percentiles(spark):
    rates = spark.createDataFrame(
        [("a", 1000, 249, 100.0), ("b", 1000, 250, 100.0), ("c", 1000, 449, 100.0), ("d", 1000, 450, 100.0)],
        "branch string, n int, w int, t double")
    orders_ = rates.select("branch", F.explode(F.sequence(F.lit(1), F.col("n"))).alias("i"), "w", "t").select(
        "branch", (F.col("i") <= F.col("w")).alias("has_addons"), F.col("t").cast("decimal(18,4)").alias("order_total"))
    tiers = {r.branch: r.tier for r in management.advanced_addons_opportunity_branch(orders_).collect()}
    assert tiers == {"a": "high_opportunity", "b": "medium_opportunity", "c": "medium_opportunity", "d": "good"}
    main = spark.createDataFrame([("p1", "k1", 1), ("p2", "k2", 2), ("p3", "k3", 10)],
                                 "product string, order_key string, q int").select(
        "product", "order_key", F.col("q").cast("decimal(18,4)").alias("qty"),
        F.lit(10).cast("decimal(18,4)").alias("item_total"), F.lit(10).cast("decimal(18,4)").alias("unit_price"),
        F.lit(False).alias("needs_action"))
    seg = {r.product: r.segment for r in management.advanced_product_value(main).collect()}
    assert seg["p3"] in ("hero_product", "volume_driver") and seg["p1"] in ("low_priority", "high_value_niche")


def test_schedule_cells_are_matched_once(spark):
    cells = spark.createDataFrame([("2026-03-05 5:30 PM",), ("",), ("soon",)], ["cell"])
    parsed = schedule.with_stamp(cells, "cell", "ts", "Asia/Riyadh")
    assert [r.ts for r in parsed.collect()] == [dt.datetime(2026, 3, 5, 17, 30), None, None]
    plan = parsed._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("regexp_replace(cell") == 1
