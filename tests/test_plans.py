"""Plan checks: cleansing stays narrow and no report evaluates Python per row."""

from ovenlytics.operators import cleanse
from ovenlytics.plans import jobs


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_cleansing_has_no_shuffle_or_python(spark, small):
    raw = spark.read.parquet(f"{small}/order_lines.parquet")
    plan = _plan(cleanse.prepare_items(raw))
    assert "Exchange" not in plan
    assert "Python" not in plan and "ArrowEval" not in plan


def test_reports_run_without_python(spark, small):
    for name in ("sales_by_branch", "order_digest", "late_action_center", "action_center", "branch_day_sales"):
        plan = _plan(getattr(jobs, name)(spark, small))
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan, name


def test_report_scans_prune_columns(spark, small):
    plan = _plan(jobs.sales_by_branch(spark, small))
    assert "ReadSchema" in plan and "note" not in plan.split("ReadSchema")[1].split("\n")[0]
