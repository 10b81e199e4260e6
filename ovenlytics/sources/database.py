"""Order-database rows: tenant scans and conforming rows to the raw line shape."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ovenlytics.config import DEFAULT_RULES, Rules
from ovenlytics.functions import schedule as S
from ovenlytics.functions import text as T

# Database field of each raw line role.
DB_FIELDS = {
    "order_no": "order_number", "order_id": "order_id", "customer": "customer_name",
    "store_text": "branch_name", "status": "order_status", "order_total": "order_total_amount",
    "item_id": "item_id", "dish_id": "dish_id", "product": "product_name", "filling": "variety_name",
    "filling_price": "variety_price", "note": "chef_note", "unit_price": "unit_price",
    "discount": "discount_amount", "qty": "quantity", "item_total": "product_total_amount",
    "brand_code": "brand_code", "branch_code": "branch_code", "source_branch": "source_branch_name",
}
# Full pickup and handoff datetimes (UTC text) that fill blank schedule cells.
DB_TIME_FIELDS = ("pickup_datetime", "courier_handoff_datetime")
AUDIT_FIELDS = ("id", "company_id", "brand_id", "branch_id", "late_minutes", "timing_status", "source",
                "sheet_synced_at", "created_at")


def scan_order_table(db_rows: DataFrame, company_id=None, max_rows: int | None = None) -> DataFrame:
    """Rows of one tenant, newest first by delivery date text, insert time and id.

    Without ``max_rows`` the scan is uncapped and unordered work stays distributed;
    with it, Spark plans a top-k (``TakeOrderedAndProject``), not a full sort.
    """
    df = db_rows if company_id is None else db_rows.where(F.col("company_id") == company_id)
    order = [F.desc_nulls_last("delivery_date"), F.desc_nulls_last("created_at"), F.desc("id")]
    return df.orderBy(*order).limit(max_rows) if max_rows else df


def _text(field: str) -> F.Column:
    return F.coalesce(F.col(field).cast("string"), F.lit(""))


def conform_db_export(db_rows: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Database rows to the raw line shape, audit fields kept alongside.

    Blank quantity becomes "1" and blank line amounts "0".  ``pickup_ts`` is the
    pickup datetime on the business wall clock; a blank date or pickup time is
    filled from it, and a blank handoff time from the handoff datetime.
    """
    tz = rules.time_zone
    base = db_rows.select(
        "*",
        T.ascii_digits(_text(DB_TIME_FIELDS[0])).alias("_pdt"),
        T.ascii_digits(_text(DB_TIME_FIELDS[1])).alias("_hdt"),
    )
    base = S.with_stamp(base, "_pdt", "pickup_local", tz)
    base = S.with_stamp(base, "_hdt", "handoff_local", tz)

    def blank(c):
        return T.strip(_text(c)) == ""

    roles = {}
    for role, field in DB_FIELDS.items():
        roles[role] = _text(field)
    roles["store_text"] = F.when(blank("branch_name"), _text("source_branch_name")).otherwise(_text("branch_name"))
    roles["qty"] = F.when(blank("quantity"), F.lit("1")).otherwise(_text("quantity"))
    for role, field in (("item_total", "product_total_amount"), ("unit_price", "unit_price"),
                        ("filling_price", "variety_price")):
        roles[role] = F.when(blank(field), F.lit("0")).otherwise(_text(field))
    roles["date_raw"] = F.when(blank("delivery_date"), F.coalesce(S.iso_date(F.col("pickup_local")), F.lit(""))) \
        .otherwise(_text("delivery_date"))
    roles["time_raw"] = F.when(blank("pickup_time"), F.coalesce(S.fmt_12h(F.col("pickup_local")), F.lit(""))) \
        .otherwise(_text("pickup_time"))
    roles["handoff_raw"] = F.when(
        blank("courier_handoff_time"),
        F.coalesce(F.date_format("handoff_local", "yyyy-MM-dd HH:mm:ss"), F.lit(""))
    ).otherwise(_text("courier_handoff_time"))
    audits = [F.col(a) for a in AUDIT_FIELDS if a in db_rows.columns and a != "id"]
    return base.select(
        F.col("id").cast("bigint").alias("line_seq"),
        *[roles[r].alias(r) for r in roles],
        F.col("pickup_local").alias("pickup_ts"),
        F.col("id"),
        *audits,
    )
