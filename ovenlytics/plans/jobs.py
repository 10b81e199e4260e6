"""Runnable jobs: each takes a Spark session and the folder holding the tables.

A job reads the parquet tables it needs from ``<folder>/<table>.parquet``, runs
the operators and returns a lazy DataFrame.  Parameters that a report screen
would offer (brand, dates, clock, thresholds) are keyword arguments with the
defaults of the standard report run.
"""

from __future__ import annotations

import datetime as _dt
import functools

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ovenlytics.config import DEFAULT_RULES, FilterSpec, LatenessPolicy, Rules
from ovenlytics.operators import audits, baskets, boards, cleanse, filters, lateness, management, operations, orders, quality, sales
from ovenlytics.operators.orders import ActiveSets
from ovenlytics.plans import load, pack, sinks
from ovenlytics.session import scratch_path
from ovenlytics.sources import database, sheet
from ovenlytics.sources.tables import read_table, table_state

STANDARD_AS_OF = _dt.datetime(2026, 4, 1, 12, 0)


def standard_policy(as_of: _dt.datetime = STANDARD_AS_OF, grace: int = 10, risk: int = 30) -> LatenessPolicy:
    return LatenessPolicy(as_of=as_of, grace=grace, risk=risk)


# ---- inputs ---------------------------------------------------------------

def _returns(*names: str):
    """The job returns exactly these columns, in this order; the operators behind it may
    compute more (the report pack and the views use the wider tables)."""
    def wrap(fn):
        @functools.wraps(fn)
        def job(spark, folder, *args, **kwargs):
            return fn(spark, folder, *args, **kwargs).select(*names)
        return job
    return wrap


def order_lines(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "order_lines")


_STORED: dict = {}


def cleansed(spark: SparkSession, folder: str, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """The lazy cleansing plan over ``order_lines`` (no storage)."""
    return cleanse.prepare_items(order_lines(spark, folder), rules)


def _source(spark: SparkSession, folder: str, rules: Rules) -> tuple:
    """What stored lines depend on: new lines or other rules give another value."""
    return spark.sparkContext.applicationId, table_state(spark, folder, "order_lines"), repr(rules)


def items(spark: SparkSession, folder: str, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Cleansed lines, computed once per session, state of the input and rules, and stored as a
    parquet table in the shared checkpoint folder; every report scans that table.

    Storing cuts the lineage (a lost executor re-reads the table, not the exports), lets
    report scans prune columns and push filters into parquet, and keeps filters on
    derived columns from being inlined into the cleansing projections.
    """
    key = _source(spark, folder, rules)
    path = _STORED.get(key)
    if path is None:
        path = scratch_path(spark, f"items-{sinks.new_run_id()}")
        cleansed(spark, folder, rules).write.parquet(path)
        _STORED[key] = path
    return spark.read.parquet(path)


_ROLLED: dict = {}


def active(spark: SparkSession, folder: str, spec: FilterSpec = FilterSpec(),
           rules: Rules = DEFAULT_RULES) -> ActiveSets:
    """Filtered lines and their orders (default: every line except cancelled ones).

    The orders are rolled up once per session, folder and selection and stored next to
    the items, so a report that reads them several times (the headline figures read
    them four times) shuffles the lines once, and its scans prune columns.
    """
    lines = filters.filter_items(items(spark, folder, rules), spec)
    key = (*_source(spark, folder, rules), repr(spec))
    path = _ROLLED.get(key)
    if path is None:
        path = scratch_path(spark, f"orders-{sinks.new_run_id()}")
        orders.rollup_orders(lines).write.parquet(path)
        _ROLLED[key] = path
    return ActiveSets(lines, spark.read.parquet(path))


def _step(spark: SparkSession, folder: str, *cols: str) -> DataFrame:
    return items(spark, folder).select("line_seq", *cols)


# ---- cleansing steps ------------------------------------------------------

# Reference SQL (DuckDB): Arabic-Indic and Persian digits to ASCII, outer white space trimmed.
NORMALIZE_DIGITS_SQL = """
SELECT line_seq,
       regexp_replace(translate(coalesce(qty, ''), '٠١٢٣٤٥٦٧٨٩۰۱۲۳۴۵۶۷۸۹', '01234567890123456789'),
                      '^\\s+|\\s+$', '', 'g') AS qty,
       regexp_replace(translate(coalesce(order_total, ''), '٠١٢٣٤٥٦٧٨٩۰۱۲۳۴۵۶۷۸۹', '01234567890123456789'),
                      '^\\s+|\\s+$', '', 'g') AS order_total,
       regexp_replace(translate(coalesce(item_total, ''), '٠١٢٣٤٥٦٧٨٩۰۱۲۳۴۵۶۷۸۹', '01234567890123456789'),
                      '^\\s+|\\s+$', '', 'g') AS item_total,
       regexp_replace(translate(coalesce(date_raw, ''), '٠١٢٣٤٥٦٧٨٩۰۱۲۳۴۵۶۷۸۹', '01234567890123456789'),
                      '^\\s+|\\s+$', '', 'g') AS date_raw,
       regexp_replace(translate(coalesce(time_raw, ''), '٠١٢٣٤٥٦٧٨٩۰۱۲۳۴۵۶۷۸۹', '01234567890123456789'),
                      '^\\s+|\\s+$', '', 'g') AS time_raw
FROM order_lines
"""


def normalize_digits(spark, folder):
    return cleanse.normalize_digits(order_lines(spark, folder))


def clean_amounts(spark, folder):
    return _step(spark, folder, "order_total", "item_total", "unit_price")


def clean_quantities(spark, folder):
    return _step(spark, folder, "qty")


def resolve_brands(spark, folder):
    return items(spark, folder).select("line_seq", "brand_code", F.col("brand").alias("brand_name"))


def resolve_branches(spark, folder):
    return _step(spark, folder, "branch_code", "branch_name", "branch")


def assign_order_keys(spark, folder):
    return _step(spark, folder, "order_key", "order_no")


def normalize_products(spark, folder):
    return _step(spark, folder, "product")


def normalize_fillings(spark, folder):
    return _step(spark, folder, "filling")


def repair_schedule(spark, folder):
    return _step(spark, folder, "date_text", "time_text", "was_repaired")


def derive_pickup(spark, folder):
    return _step(spark, folder, "pickup_ts", "pickup_date", "pickup_hour")


def derive_handoff(spark, folder):
    return _step(spark, folder, "handoff_ts")


def bucket_hours(spark, folder):
    return _step(spark, folder, "pickup_hour", "hour_label", "hour_range")


def flag_statuses(spark, folder):
    return _step(spark, folder, "status", "is_cancelled", "is_completed")


def tag_addons(spark, folder):
    return _step(spark, folder, "is_addon", "addon_category")


def tag_campaigns(spark, folder):
    return _step(spark, folder, "campaign")


def extract_phones(spark, folder):
    return _step(spark, folder, "phone")


def add_contact_links(spark, folder):
    return _step(spark, folder, "phone_intl", "contact_link")


def tag_follow_ups(spark, folder):
    return _step(spark, folder, "reasons", "needs_action")


def localize_timestamps(spark, folder):
    rows = read_table(spark, folder, "db_order_rows")
    return cleanse.localize_timestamps(
        rows, {"pickup_local": "pickup_datetime", "handoff_local": "courier_handoff_datetime"})


def prepare_items(spark, folder):
    return cleansed(spark, folder)


def rollup_orders(spark, folder):
    return orders.rollup_orders(items(spark, folder)).select(
        "order_key", "order_no", "customer", "brand", "branch", "status", "pickup_ts", "order_total",
        "line_count", "main_count", "addon_count", "has_addons", "needs_action", "is_cancelled")


# Reference SQL (DuckDB): rows loaded and rows whose pickup time is blank after trimming.
LOAD_AUDIT_SQL = """
SELECT count(*)::BIGINT AS rows_loaded,
       count(*) FILTER (WHERE regexp_replace(coalesce(time_raw, ''), '^\\s+|\\s+$', '', 'g') = '')::BIGINT
         AS blank_time_rows
FROM order_lines
"""


def load_audit(spark, folder):
    return quality.load_audit(read_table(spark, folder, "order_lines", spread=False))


# ---- filters and listings ---------------------------------------------------

def filter_items(spark, folder, brands=("MIZZLE",), date_from=_dt.date(2026, 3, 1), date_to=_dt.date(2026, 3, 31)):
    spec = FilterSpec(brands=tuple(brands), date_from=date_from, date_to=date_to)
    return filters.filter_items(items(spark, folder), spec).select(
        "line_seq", "order_key", "brand", "branch", "pickup_date", "is_cancelled")


def search_items(spark, folder, text="photo"):
    live = items(spark, folder).where(~F.col("is_cancelled"))
    return filters.search_items(live, text).select("line_seq", "order_key", "note")


def filter_facets(spark, folder, brand="TORTA"):
    return filters.filter_facets(items(spark, folder), brand)


def default_date_range(spark, folder, today=_dt.date(2026, 7, 15)):
    return filters.default_date_range(items(spark, folder), today)


def need_action(spark, folder):
    return filters.need_action(active(spark, folder).items)


@_returns("line_seq", "order_key", "branch", "date_raw", "time_raw", "date_text", "time_text",
          "was_repaired", "product", "order_total")
def data_quality_details(spark, folder):
    return filters.data_quality_details(active(spark, folder).lines)


@_returns("order_key", "branch", "line_count", "addon_count", "order_total")
def multi_item_orders(spark, folder):
    return filters.multi_item_orders(active(spark, folder).orders)


@_returns("line_seq", "branch", "product", "filling", "qty", "item_total", "reasons")
def variety_order_details(spark, folder):
    return filters.variety_order_details(active(spark, folder).filled)


# ---- core reports -----------------------------------------------------------

def sales_by_branch(spark, folder):
    """Branch sales report over all non-cancelled orders."""
    return sales.sales_by_branch(active(spark, folder).orders)


def sales_by_hour(spark, folder):
    return sales.sales_by_hour(active(spark, folder).orders)


def status_report(spark, folder):
    return sales.status_report(active(spark, folder).orders)


def product_performance(spark, folder):
    return sales.product_performance(active(spark, folder).main)


def product_by_branch(spark, folder):
    return sales.product_by_branch(active(spark, folder).main)


def variety_report(spark, folder):
    return sales.variety_report(active(spark, folder).filled)


def variety_by_branch(spark, folder):
    return sales.variety_by_branch(active(spark, folder).filled)


def variety_by_product(spark, folder):
    return sales.variety_by_product(active(spark, folder).filled)


def variety_by_hour(spark, folder):
    return sales.variety_by_hour(active(spark, folder).filled)


def variety_by_campaign(spark, folder):
    return sales.variety_by_campaign(active(spark, folder).filled)


def addons_summary(spark, folder):
    return sales.addons_summary(active(spark, folder).addons)


def addons_by_branch(spark, folder):
    return sales.addons_by_branch(active(spark, folder).addons)


def campaign_summary(spark, folder):
    return sales.campaign_summary(active(spark, folder).items)


def campaign_products(spark, folder):
    return sales.campaign_products(active(spark, folder).items)


def need_action_reasons(spark, folder):
    return sales.need_action_reasons(active(spark, folder).items)


def data_quality_summary(spark, folder):
    return quality.data_quality_summary(active(spark, folder).lines)


def advanced_data_quality_score(spark, folder):
    return quality.advanced_data_quality_score(active(spark, folder).lines)


def branch_hour_heatmap(spark, folder):
    return sales.branch_hour_heatmap(active(spark, folder).orders)


def branch_variety_heatmap(spark, folder):
    return sales.branch_variety_heatmap(active(spark, folder).filled)


def product_variety_heatmap(spark, folder):
    return sales.product_variety_heatmap(active(spark, folder).filled)


def branch_product_prep(spark, folder):
    return sales.branch_product_prep(active(spark, folder).main)


def branch_filling_prep(spark, folder):
    return sales.branch_filling_prep(active(spark, folder).items)


def branch_addon_prep(spark, folder):
    return sales.branch_addon_prep(active(spark, folder).addons)


def branch_orders_by_hour(spark, folder):
    return sales.branch_orders_by_hour(active(spark, folder).items)


def order_digest(spark, folder):
    return orders.order_digest(active(spark, folder).items)


def order_digest_text(spark, folder):
    """The order digest with its lists joined into text, as the order exports carry it."""
    return orders.order_digest_text(orders.order_digest(active(spark, folder).items))


# ---- management ---------------------------------------------------------------

@_returns("branch", "orders", "sales", "avg_order", "lines", "qty", "action_rate", "sales_rank",
          "orders_rank")
def advanced_branch_ranking(spark, folder):
    s = active(spark, folder)
    return management.advanced_branch_ranking(s.orders, s.items)


@_returns("product", "orders", "qty", "sales", "sales_per_order", "action_rate", "sales_share", "segment")
def advanced_product_value(spark, folder):
    return management.advanced_product_value(active(spark, folder).main)


@_returns("filling", "orders", "qty", "sales", "action_rate", "qty_share", "sales_share", "tier")
def advanced_filling_intelligence(spark, folder):
    return management.advanced_filling_intelligence(active(spark, folder).filled)


def advanced_filling_by_branch_rank(spark, folder):
    return management.advanced_filling_by_branch_rank(active(spark, folder).filled)


@_returns("campaign", "orders", "qty", "sales", "action_rate", "top_branch", "top_product", "top_filling")
def advanced_campaign_performance(spark, folder):
    return management.advanced_campaign_performance(active(spark, folder).items)


def advanced_addons_opportunity_branch(spark, folder):
    return management.advanced_addons_opportunity_branch(active(spark, folder).orders)


def advanced_addons_product_opportunity(spark, folder):
    s = active(spark, folder)
    return management.advanced_addons_product_opportunity(s.main, s.orders)


def advanced_notes_by_product(spark, folder):
    return management.advanced_notes_by_product(active(spark, folder).items)


def advanced_notes_keywords(spark, folder):
    return management.advanced_notes_keywords(active(spark, folder).items)


def advanced_hourly_capacity(spark, folder):
    s = active(spark, folder)
    return management.advanced_hourly_capacity(s.orders, s.items)


def advanced_executive_summary(spark, folder):
    s = active(spark, folder)
    return management.advanced_executive_summary(s.orders, s.main)


# ---- lateness -------------------------------------------------------------------

def _late(spark, folder, name, policy=None):
    return pack.lateness_pack(active(spark, folder), policy or standard_policy())[name]


@_returns("order_key", "delay_min", "remaining_min", "late_status", "priority", "delay_type", "handed_over")
def classify_lateness(spark, folder):
    return _late(spark, folder, "classify_lateness")


@_returns("order_key", "late_status", "priority", "suggested_action", "delay_min", "branch", "order_total",
          "products", "reasons", "phone")
def late_action_center(spark, folder):
    return _late(spark, folder, "late_action_center")


@_returns("order_key", "late_status", "delay_min", "handed_over")
def late_orders(spark, folder):
    return _late(spark, folder, "late_orders")


@_returns("order_key", "remaining_min", "branch")
def late_risk_orders(spark, folder):
    return _late(spark, folder, "late_risk_orders")


@_returns("order_key", "delay_min", "branch")
def late_delivered_late(spark, folder):
    return _late(spark, folder, "late_delivered_late")


@_returns("order_key", "delay_min", "branch")
def late_pending_late(spark, folder):
    return _late(spark, folder, "late_pending_late")


def late_by_branch(spark, folder):
    return _late(spark, folder, "late_by_branch")


def late_by_hour(spark, folder):
    return _late(spark, folder, "late_by_hour")


def late_reasons(spark, folder):
    return _late(spark, folder, "late_reasons")


def late_summary(spark, folder):
    return _late(spark, folder, "late_summary")


def late_branch_hour_heatmap(spark, folder):
    return _late(spark, folder, "late_branch_hour_heatmap")


# ---- operations -------------------------------------------------------------------

@_returns("line_seq", "hour_range", "time_shown", "date_shown", "branch", "order_key", "kind", "product",
          "filling", "qty", "priority", "reasons", "contact_link", "pickup_ts")
def production_queue(spark, folder):
    return operations.production_queue(active(spark, folder).items)


@_returns("action_id", "priority", "state", "actions", "branch", "order_no", "order_key", "product",
          "filling", "qty", "phone", "internal_note", "pickup_ts")
def action_center(spark, folder):
    return operations.action_center(active(spark, folder).items)


@_returns("order_key", "order_no", "branch", "pickup_date", "time_text", "order_total", "line_count",
          "addon_count", "needs_action")
def daily_operations(spark, folder):
    return operations.daily_operations(active(spark, folder).orders)


@_returns("line_seq", "branch", "time_text", "order_no", "product", "filling", "qty", "item_total",
          "reasons", "note")
def branch_prep_sheet(spark, folder):
    return operations.branch_prep_sheet(active(spark, folder).items)


@_returns("line_seq", "branch", "kind", "priority", "pickup_ts")
def queue_view(spark, folder):
    queue = operations.production_queue(active(spark, folder).items)
    return operations.queue_view(queue, priorities=("high",), hide_addons=True)


@_returns("action_id", "priority", "actions", "branch")
def action_view(spark, folder, reason="photo"):
    return operations.action_view(operations.action_center(active(spark, folder).items), reason=reason)


@_returns("line_seq", "branch", "order_key", "product", "pickup_ts")
def print_batch(spark, folder, limit=140):
    return operations.print_batch(operations.production_queue(active(spark, folder).items), limit)


def filling_mix(spark, folder):
    return operations.filling_mix(sales.variety_report(active(spark, folder).filled))


@_returns("branch", "filling", "orders", "qty")
def top_fillings_by(spark, folder):
    return operations.top_fillings_by(active(spark, folder).filled)


def top_matrix(spark, folder):
    return operations.top_matrix(active(spark, folder).filled)


@_returns("pos", "product", "sales", "qty")
def leaderboard(spark, folder, k=15):
    perf = sales.product_performance(active(spark, folder).main)
    return operations.leaderboard(perf, k, [F.desc("sales"), F.desc("qty"), F.asc("product")]).select(
        F.col("pos").cast("int"), "product", "sales", "qty", "orders", "avg_price", "need_action")


def product_deep_dive(spark, folder):
    s = active(spark, folder)
    return operations.product_deep_dive(s.main, s.orders)


def branch_deep_dive(spark, folder):
    s = active(spark, folder)
    return operations.branch_deep_dive(s.orders, s.main)


def headline_kpis(spark, folder, policy=None):
    s = active(spark, folder)
    classified = lateness.classify_lateness(s.orders, policy or standard_policy())
    return operations.headline_kpis(s.items, s.orders, classified)


def view_kpis(spark, folder):
    s = active(spark, folder)
    return operations.view_kpis(operations.production_queue(s.items), operations.action_center(s.items),
                                sales.variety_report(s.filled))


def alerts(spark, folder, policy=None):
    s = active(spark, folder)
    classified = lateness.classify_lateness(s.orders, policy or standard_policy())
    kpis = operations.headline_kpis(s.items, s.orders, classified)
    return operations.alerts(kpis, operations.action_center(s.items))


def branch_prep_summary(spark, folder):
    s = active(spark, folder)
    return operations.branch_prep_summary(
        operations.production_queue(s.items), operations.action_center(s.items),
        sales.branch_product_prep(s.main), sales.branch_filling_prep(s.items))


def queue_load(spark, folder):
    return operations.queue_load(operations.production_queue(active(spark, folder).items))


@_returns("action_id", "priority", "state", "internal_note", "branch", "order_no", "product")
def apply_follow_up_edits(spark, folder):
    actions = operations.action_center(active(spark, folder).items)
    return operations.apply_follow_up_edits(actions, read_table(spark, folder, "follow_up_edits", spread=False))


# ---- sources ----------------------------------------------------------------------

# Reference SQL (DuckDB): sheet columns bound to the line roles, missing cells blank.
SHEET_INGEST_SQL = """
SELECT line_seq,
       coalesce(order_no, '') AS order_no, coalesce(order_id, '') AS order_id,
       coalesce(customer_name, '') AS customer, coalesce(chef_name, '') AS store_text,
       coalesce(order_status, '') AS status, coalesce(order_price, '') AS order_total,
       coalesce(delivery_date, '') AS date_raw, coalesce(pickup_time, '') AS time_raw,
       coalesce(courier_delivery_time, '') AS handoff_raw, coalesce(item_id, '') AS item_id,
       coalesce(dish_id, '') AS dish_id, coalesce(product, '') AS product, coalesce(variety, '') AS filling,
       '' AS filling_price, coalesce(note, '') AS note, '' AS unit_price, coalesce(discount, '') AS discount,
       coalesce(quantity, '') AS qty, coalesce(item_total, '') AS item_total,
       coalesce(brand_code, '') AS brand_code, coalesce(branch_code, '') AS branch_code,
       coalesce(source_branch_name, '') AS source_branch
FROM sheet_lines
"""


def sheet_ingest(spark, folder):
    return sheet.conform_headers(read_table(spark, folder, "sheet_lines"))


def sheet_sales_by_branch(spark, folder):
    raw = sheet.conform_headers(read_table(spark, folder, "sheet_lines"))
    return sales.sales_by_branch(orders.active_sets(filters.filter_items(cleanse.prepare_items(raw))).orders)


# Reference SQL (DuckDB): the newest 50,000 rows of tenant 11.
SCAN_ORDER_TABLE_SQL = """
SELECT id, delivery_date, created_at
FROM db_order_rows
WHERE company_id = 11
ORDER BY delivery_date DESC NULLS LAST, created_at DESC NULLS LAST, id DESC
LIMIT 50000
"""


def scan_order_table(spark, folder, company_id=11, max_rows=50_000):
    rows = database.scan_order_table(read_table(spark, folder, "db_order_rows"), company_id, max_rows)
    return rows.select("id", "delivery_date", "created_at")


def _db_lines(spark, folder, company_id=11):
    rows = database.scan_order_table(read_table(spark, folder, "db_order_rows"), company_id)
    return database.conform_db_export(rows)


@_returns("line_seq", "order_no", "order_id", "customer", "store_text", "status", "order_total",
          "date_raw", "time_raw", "handoff_raw", "product", "filling", "note", "qty", "item_total",
          "unit_price", "brand_code", "branch_code", "source_branch", "pickup_ts")
def db_export_ingest(spark, folder, company_id=11):
    return _db_lines(spark, folder, company_id)


def db_sales_by_branch(spark, folder, company_id=11):
    raw = _db_lines(spark, folder, company_id)
    return sales.sales_by_branch(orders.active_sets(filters.filter_items(cleanse.prepare_items(raw))).orders)


# ---- whole-pack jobs -----------------------------------------------------------------

def _kept_sets(spark, folder, spec: FilterSpec = FilterSpec()) -> ActiveSets:
    """Cleanse once and keep the result: items are stored and orders checkpointed to the shared folder."""
    kept = items(spark, folder)
    lines = filters.filter_items(kept, spec)
    return ActiveSets(lines, orders.rollup_orders(lines).checkpoint())


def _kept(spark):
    """Stores a table that several reports of a pack are made from."""
    def keep(df: DataFrame) -> DataFrame:
        path = scratch_path(spark, f"pack-{sinks.new_run_id()}")
        df.write.parquet(path)
        return spark.read.parquet(path)
    return keep


def report_pack_refresh(spark, folder, out=None, policy=None):
    """Cleanse once, roll up once, write every report of the pack and return the manifest."""
    reports = pack.report_pack(_kept_sets(spark, folder), policy or standard_policy(), _kept(spark))
    return sinks.write_report_pack(spark, reports, out or scratch_path(spark, "report_pack"))


def report_pack_export(spark, folder, out=None, fmt="csv", policy=None):
    """Export the pack in a text format (lists joined, timestamps as text) with its manifest."""
    reports = pack.report_pack(_kept_sets(spark, folder), policy or standard_policy(), _kept(spark))
    return sinks.write_report_pack(spark, reports, out or scratch_path(spark, "report_export"), fmt)


BRANCH_PACK = ("branch_prep_sheet", "production_queue", "action_center", "branch_product_prep",
               "branch_filling_prep", "branch_addon_prep", "branch_orders_by_hour")


def branch_pack_export(spark, folder, out=None, policy=None):
    reports = pack.report_pack(_kept_sets(spark, folder), policy or standard_policy())
    return sinks.write_branch_packs(spark, {n: reports[n] for n in BRANCH_PACK},
                                    out or scratch_path(spark, "branch_packs"))


def late_order_pack(spark, folder, out=None, policy=None):
    reports = pack.lateness_pack(_kept_sets(spark, folder), policy or standard_policy(), _kept(spark))
    return sinks.write_report_pack(spark, reports, out or scratch_path(spark, "late_pack"))


# ---- per-day and approximate ------------------------------------------------------------

def branch_day_sales(spark, folder):
    return sales.branch_day_sales(active(spark, folder).items)


def branch_day_sales_by_brand(spark, folder, brand="MIZZLE"):
    """Per-day branch sales of one brand's lines (undated lines of that brand count every day)."""
    return sales.branch_day_sales(active(spark, folder, FilterSpec(brands=(brand,))).items)


def approx_orders_by_branch_day(spark, folder):
    return sales.approx_orders_by_branch_day(active(spark, folder).items)


# ---- streaming --------------------------------------------------------------------------

@_returns("line_seq", "version", "deleted", "order_key", "branch", "product", "qty", "item_total",
          "pickup_ts", "is_cancelled")
def stream_items(spark, folder, out=None):
    """Cleanse the change feed as a stream into an items table; returns that table."""
    from ovenlytics.streaming import feed
    run = out or scratch_path(spark, f"stream_items-{sinks.new_run_id()}")
    changes = feed.read_feed(spark, f"{folder.rstrip('/')}/line_versions*.parquet")
    feed.stream_items(changes, f"{run}/items", f"{run}/_checkpoint").awaitTermination()
    return spark.read.parquet(f"{run}/items")


# Reference SQL (DuckDB): highest version of each line wins; deleted winners drop out.
MERGE_LINE_CHANGES_SQL = """
WITH all_rows AS (
    SELECT line_seq, 0::BIGINT AS version, false AS deleted, order_no, order_id, customer, store_text, status,
           order_total, date_raw, time_raw, handoff_raw, product, filling, note, qty, item_total
    FROM order_lines
    UNION ALL
    SELECT line_seq, version, deleted, order_no, order_id, customer, store_text, status,
           order_total, date_raw, time_raw, handoff_raw, product, filling, note, qty, item_total
    FROM line_versions
), ranked AS (
    SELECT *, row_number() OVER (PARTITION BY line_seq ORDER BY version DESC, deleted DESC) AS rn FROM all_rows
)
SELECT line_seq, version, order_no, order_id, customer, store_text, status, order_total, date_raw, time_raw,
       handoff_raw, product, filling, note, qty, item_total
FROM ranked WHERE rn = 1 AND NOT deleted
"""


def merge_line_changes(spark, folder):
    from ovenlytics.streaming import feed
    changes = read_table(spark, folder, "line_versions", spread=False)
    return feed.merge_line_changes(read_table(spark, folder, "order_lines", spread=False), changes).select(
        "line_seq", "version", "order_no", "order_id", "customer", "store_text", "status", "order_total",
        "date_raw", "time_raw", "handoff_raw", "product", "filling", "note", "qty", "item_total")


def refresh_reports(spark, folder, out=None):
    """Branch sales kept current from the change feed; returns the newest report."""
    from ovenlytics.streaming import feed
    run = out or scratch_path(spark, f"refresh-{sinks.new_run_id()}")
    changes = feed.read_feed(spark, f"{folder.rstrip('/')}/line_versions*.parquet")
    feed.refresh_reports(spark, order_lines(spark, folder), changes, run, f"{run}/_checkpoint").awaitTermination()
    return feed.latest_report(spark, run)


def monitor_lateness(spark, folder, out=None, policy=None):
    """Orders per lateness status at every clock tick; returns all tick results."""
    from ovenlytics.streaming import feed
    run = out or scratch_path(spark, f"monitor-{sinks.new_run_id()}")
    ticks = feed.read_feed(spark, f"{folder.rstrip('/')}/clock_ticks*.parquet", feed.TICK_SCHEMA)
    query = feed.monitor_lateness(spark, active(spark, folder).orders, ticks, policy or standard_policy(),
                                  f"{run}/counts", f"{run}/_checkpoint")
    query.awaitTermination()
    return spark.read.parquet(f"{run}/counts").drop("batch")


def late_orders_by_tick_branch(spark, folder, policy=None):
    """Late orders per clock tick, branch and lateness grade, as the clock moves over the span."""
    events = lateness.status_events(active(spark, folder).orders, policy or standard_policy(), keys=("branch",))
    ticks = read_table(spark, folder, "clock_ticks", spread=False)
    return lateness.status_counts_by(ticks, events, ["branch"], lateness.LATE_STATUSES)


def merge_into_lines_table(spark, folder, table=None):
    """Store the order lines as a lines table and merge the change feed into it; returns every line's
    winning row, deleted lines as tombstones."""
    from ovenlytics.streaming import versions
    table = table or scratch_path(spark, f"lines-table-{sinks.new_run_id()}")
    versions.create_lines_table(spark, read_table(spark, folder, "order_lines", spread=False), table)
    versions.merge_into_lines_table(spark, table, read_table(spark, folder, "line_versions", spread=False))
    return versions.read_line_winners(spark, table)


def order_change_log(spark, folder):
    """What the change feed changed on each order line after its export, field by field."""
    from ovenlytics.streaming import versions
    return versions.change_log(read_table(spark, folder, "order_lines", spread=False),
                               read_table(spark, folder, "line_versions", spread=False))


def late_order_alerts(spark, folder, out=None, policy=None):
    """One alert per order and late grade, as the clock stream finds orders that still wait for the courier."""
    from ovenlytics.streaming import alerts, feed
    run = out or scratch_path(spark, f"late-alerts-{sinks.new_run_id()}")
    ticks = feed.read_feed(spark, f"{folder.rstrip('/')}/clock_ticks*.parquet", feed.TICK_SCHEMA)
    alerts.alert_late_orders(spark, active(spark, folder).orders, ticks, policy or standard_policy(), run,
                             f"{run}/_checkpoint").awaitTermination()
    return alerts.late_alerts(spark, run)


def products_bought_together(spark, folder):
    """Pairs of products and add-ons that share orders, with their lift."""
    return baskets.products_bought_together(active(spark, folder).items)


def repeated_export_lines(spark, folder):
    """Lines delivered more than once, and what reports count too often because of them."""
    return audits.repeated_export_lines(read_table(spark, folder, "order_lines", spread=False), items(spark, folder))


def order_total_gaps(spark, folder):
    """Orders whose booked total disagrees with their lines."""
    sets = active(spark, folder)
    return audits.order_total_gaps(sets.items, sets.orders)


def cancellation_losses(spark, folder):
    """Sales that branches and products lose to cancellations."""
    return audits.cancellation_losses(items(spark, folder))


def top_fillings_by_hour(spark, folder):
    """Hourly demand for the six fillings ordered most."""
    return boards.top_fillings_by_hour(sales.variety_by_hour(active(spark, folder).filled))


def week_ahead_demand(spark, folder, first_day=STANDARD_AS_OF.date()):
    """What kitchens have booked for the coming week, beside what each weekday usually needs."""
    return boards.week_ahead_demand(active(spark, folder).main, first_day)


def management_leaderboards(spark, folder):
    """Leading fillings, branches and products in one ranked table."""
    sets = active(spark, folder)
    return boards.management_leaderboards(
        management.advanced_filling_intelligence(sets.filled), management.advanced_branch_ranking(sets.orders, sets.items),
        management.advanced_product_value(sets.main))


def work_list_filters(spark, folder):
    """The choices of the production queue's and the action list's own filters."""
    lines = active(spark, folder).items
    return boards.work_list_filters(operations.production_queue(lines), operations.action_center(lines))


def follow_up_board(spark, folder, out=None):
    """Merge staff edits into the action list, write the list, and return each branch's progress."""
    actions = operations.apply_follow_up_edits(operations.action_center(active(spark, folder).items),
                                               read_table(spark, folder, "follow_up_edits", spread=False))
    path = f"{out or scratch_path(spark, 'action_list')}/run={sinks.new_run_id()}"
    actions.write.mode("errorifexists").parquet(path)
    return boards.follow_up_board(spark.read.parquet(path))


def load_all_sources(spark, folder, out=None):
    """Cleanse and store the lines of all three order sources; returns what each brought."""
    sheets = read_table(spark, folder, "sheet_lines")
    sources = {"order_lines": order_lines(spark, folder), "sheet_lines": sheet.conform_headers(sheets),
               "db_order_rows": _db_lines(spark, folder)}
    missing = sheet.missing_roles(sheet.bind_headers([c for c in sheets.columns if c != "line_seq"]))
    return load.load_sources(spark, sources, out or scratch_path(spark, "all-lines"), {"sheet_lines": missing})


def rejected_follow_up_edits(spark, folder):
    """Staff edits that were not applied, with the reason."""
    actions = operations.action_center(active(spark, folder).items)
    return operations.rejected_follow_up_edits(actions, read_table(spark, folder, "follow_up_edits", spread=False))
