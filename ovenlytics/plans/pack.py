"""The report pack: every named report built from one cleansing and one rollup."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ovenlytics.config import LatenessPolicy
from ovenlytics.operators import filters, lateness, management, operations, quality, sales
from ovenlytics.operators.orders import ActiveSets, order_digest

LATENESS_REPORTS = (
    "classify_lateness", "late_action_center", "late_orders", "late_risk_orders", "late_delivered_late",
    "late_pending_late", "late_by_branch", "late_by_hour", "late_reasons", "late_summary",
    "late_branch_hour_heatmap",
)


def lateness_pack(sets: ActiveSets, policy: LatenessPolicy, keep: Callable = lambda df: df) -> dict[str, DataFrame]:
    """The eleven lateness tables.  Writers pass ``keep``, which stores a table and returns it as stored:
    orders are then graded once for all tables."""
    classified = keep(lateness.classify_lateness(sets.orders, policy))
    focus = keep(lateness.late_action_center(classified, order_digest(sets.items)))
    late = lateness.late_orders(focus)
    return {
        "classify_lateness": classified,
        "late_action_center": focus,
        "late_orders": late,
        "late_risk_orders": lateness.late_risk_orders(focus),
        "late_delivered_late": lateness.late_delivered_late(late),
        "late_pending_late": lateness.late_pending_late(late),
        "late_by_branch": lateness.late_by_branch(late),
        "late_by_hour": lateness.late_by_hour(late),
        "late_reasons": lateness.late_reasons(focus),
        "late_summary": lateness.late_summary(focus, policy),
        "late_branch_hour_heatmap": lateness.late_branch_hour_heatmap(late),
    }


def report_pack(sets: ActiveSets, policy: LatenessPolicy, keep: Callable = lambda df: df) -> dict[str, DataFrame]:
    """Every named report over the same active sets (lazy; nothing runs until written)."""
    ai, ao, main, add, fill = sets.items, sets.orders, sets.main, sets.addons, sets.filled
    queue = operations.production_queue(ai)
    actions = operations.action_center(ai)
    variety = sales.variety_report(fill)
    product_prep = sales.branch_product_prep(main)
    filling_prep = sales.branch_filling_prep(ai)
    late = lateness_pack(sets, policy, keep)
    kpis = operations.headline_kpis(ai, ao, late["classify_lateness"])
    reports = {
        "sales_by_branch": sales.sales_by_branch(ao),
        "sales_by_hour": sales.sales_by_hour(ao),
        "status_report": sales.status_report(ao),
        "product_performance": sales.product_performance(main),
        "product_by_branch": sales.product_by_branch(main),
        "variety_report": variety,
        "variety_by_branch": sales.variety_by_branch(fill),
        "variety_by_product": sales.variety_by_product(fill),
        "variety_by_hour": sales.variety_by_hour(fill),
        "variety_by_campaign": sales.variety_by_campaign(fill),
        "addons_summary": sales.addons_summary(add),
        "addons_by_branch": sales.addons_by_branch(add),
        "campaign_summary": sales.campaign_summary(ai),
        "campaign_products": sales.campaign_products(ai),
        "need_action_reasons": sales.need_action_reasons(ai),
        "need_action": filters.need_action(ai),
        "data_quality_summary": quality.data_quality_summary(sets.lines),
        "data_quality_details": filters.data_quality_details(sets.lines),
        "multi_item_orders": filters.multi_item_orders(ao),
        "variety_order_details": filters.variety_order_details(fill),
        "branch_hour_heatmap": sales.branch_hour_heatmap(ao),
        "branch_variety_heatmap": sales.branch_variety_heatmap(fill),
        "product_variety_heatmap": sales.product_variety_heatmap(fill),
        "production_queue": queue,
        "action_center": actions,
        "daily_operations": operations.daily_operations(ao),
        "branch_prep_sheet": operations.branch_prep_sheet(ai),
        "branch_product_prep": product_prep,
        "branch_filling_prep": filling_prep,
        "branch_addon_prep": sales.branch_addon_prep(add),
        "branch_orders_by_hour": sales.branch_orders_by_hour(ai),
        "branch_prep_summary": operations.branch_prep_summary(queue, actions, product_prep, filling_prep),
        "queue_load": operations.queue_load(queue),
        "print_batch": operations.print_batch(queue),
        "filling_mix": operations.filling_mix(variety),
        "top_fillings_by": operations.top_fillings_by(fill),
        "top_matrix": operations.top_matrix(fill),
        "advanced_executive_summary": management.advanced_executive_summary(ao, main),
        "advanced_branch_ranking": management.advanced_branch_ranking(ao, ai),
        "advanced_product_value": management.advanced_product_value(main),
        "advanced_filling_intelligence": management.advanced_filling_intelligence(fill),
        "advanced_filling_by_branch_rank": management.advanced_filling_by_branch_rank(fill),
        "advanced_campaign_performance": management.advanced_campaign_performance(ai),
        "advanced_addons_opportunity_branch": management.advanced_addons_opportunity_branch(ao),
        "advanced_addons_product_opportunity": management.advanced_addons_product_opportunity(main, ao),
        "advanced_notes_by_product": management.advanced_notes_by_product(ai),
        "advanced_notes_keywords": management.advanced_notes_keywords(ai),
        "advanced_data_quality_score": quality.advanced_data_quality_score(sets.lines),
        "advanced_hourly_capacity": management.advanced_hourly_capacity(ao, ai),
        "order_digest": order_digest(ai),
        "headline_kpis": kpis,
        "view_kpis": operations.view_kpis(queue, actions, variety),
        "alerts": operations.alerts(kpis, actions),
        "product_deep_dive": operations.product_deep_dive(main, ao),
        "branch_deep_dive": operations.branch_deep_dive(ao, main),
    }
    reports.update(late)
    return reports


def text_ready(df: DataFrame) -> DataFrame:
    """Lists joined by `` | `` and timestamps as ``yyyy-MM-dd HH:mm:ss``, for text formats."""
    out = []
    for f in df.schema.fields:
        t = f.dataType.simpleString()
        c = F.col(f"`{f.name}`")
        if t.startswith("array"):
            c = F.array_join(c.cast("array<string>"), " | ")
        elif t.startswith("timestamp"):
            c = F.date_format(c, "yyyy-MM-dd HH:mm:ss")
        out.append(c.alias(f.name))
    return df.select(*out)
