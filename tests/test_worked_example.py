"""The seven-line order example, end to end.

The rows are made up for the test: two brands, a merged date-and-time cell,
Arabic digits, a cancelled line and a walk-in line without any id.
"""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from ovenlytics.config import LatenessPolicy
from ovenlytics.operators import cleanse, filters, lateness, management, operations, orders, sales
from ovenlytics.plans import pack

COLUMNS = ["line_seq", "order_id", "store_text", "status", "order_total", "date_raw", "time_raw", "handoff_raw",
           "product", "filling", "qty", "item_total", "note"]
ROWS = [
    (1, "100", "Mizzle Rawda", "Accepted", "250 SAR", "2026-06-22", "5:00 PM", "", "Birthday Cake", "vanilla", "1", "230", "write Sara"),
    (2, "100", "Mizzle Rawda", "Accepted", "250", "2026-06-22", "5:00 PM", "5:12 PM", "Gold Candle", "", "2", "20", ""),
    (3, "100", "Torta Qurtuba", "Accepted", "١٨٠", "", "2026-06-22 4:30 PM", "", "Plain Cake", "شوكولاتة", "٢", "180", "call 050 000 0001"),
    (4, "101", "Mizzle Rawda", "Accepted", "120", "22/06/2026", "18:20", "", "Plain Cake", "Vanilla", "", "120", "photo"),
    (5, "102", "Mizzle Rawda", "Cancelled", "90", "2026-06-22", "1:00 PM", "", "Plain Cake", "mango", "1", "90", ""),
    (6, "103", "Torta Qurtuba", "Delivered", "1,000", "2026-06-21", "11:50 PM", "12:20 AM", "Graduation Cake", "oreo", "1", "1000", ""),
    (7, "104", "Kiosk", "", "-", "", "", "", "", "", "0", "", ""),
]
POLICY = LatenessPolicy(as_of=dt.datetime(2026, 6, 22, 18, 0), grace=10, risk=30)
RAWDA, QURTUBA, AQIQ = "MIZZLE - الروضة", "TORTA - قرطبة", "العقيق"


@pytest.fixture(scope="module")
def sets(spark):
    raw = spark.createDataFrame(ROWS, COLUMNS)
    items = cleanse.prepare_items(raw).cache()
    return orders.active_sets(filters.filter_items(items))


def test_order_keys_and_totals(sets):
    got = {r.order_key: (float(r.order_total), r.line_count) for r in sets.orders.collect()}
    assert got == {
        "MIZZLE|RAWDA|100": (250.0, 2), "TORTA|QURTUBA|100": (180.0, 1), "MIZZLE|RAWDA|101": (120.0, 1),
        "TORTA|QURTUBA|103": (1000.0, 1), "NO_BRAND|AQIQ|104": (0.0, 1),
    }


def test_sales_by_branch(sets):
    rows = sales.sales_by_branch(sets.orders).collect()
    got = {r.branch: (r.orders, float(r.sales), r.avg_order, r.orders_with_addons, r.orders_need_action, r.addon_rate)
           for r in rows}
    assert got == {
        QURTUBA: (2, 1180.0, 590.0, 0, 1, 0.0),
        RAWDA: (2, 370.0, 185.0, 1, 2, 50.0),
        AQIQ: (1, 0.0, 0.0, 0, 0, 0.0),
    }
    assert [r.branch for r in rows] == [QURTUBA, RAWDA, AQIQ]


def test_executive_summary(sets):
    got = {r.indicator: r.value for r in management.advanced_executive_summary(sets.orders, sets.main).collect()}
    assert got["orders"] == 5 and got["sales"] == 1550 and got["avg_order"] == 310
    assert got["addon_rate"] == 20.0 and got["action_rate"] == 60.0


def test_lateness(sets):
    classified = {r.order_key: (r.delay_min, r.late_status, r.handed_over)
                  for r in lateness.classify_lateness(sets.orders, POLICY).collect()}
    assert classified == {
        "MIZZLE|RAWDA|100": (12, "minor", True),
        "TORTA|QURTUBA|100": (90, "critical", False),
        "MIZZLE|RAWDA|101": (-20, "at_risk", False),
        "TORTA|QURTUBA|103": (30, "medium", True),
    }
    late = pack.lateness_pack(sets, POLICY)
    s = late["late_summary"].first()
    assert (s.late, s.pending_late, s.handed_late, s.at_risk) == (3, 1, 2, 1)
    assert s.mean_delay == 44.0 and s.max_delay == 90 and float(s.late_value) == 1430.0


def test_queue_and_action_order(sets):
    queue = [r.line_seq for r in operations.production_queue(sets.items).collect()]
    assert queue == [6, 3, 1, 2, 4, 7]
    actions = [(r.action_id, r.priority) for r in operations.action_center(sets.items).collect()]
    assert actions == [(7, "critical"), (3, "high"), (4, "high"), (1, "medium")]
