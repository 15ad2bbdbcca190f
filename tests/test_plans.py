"""Physical plans: no cartesian products, nested-loop joins or Python evaluation."""

import pytest

from curbside.plans import check_jobs, jobs, report_jobs
from curbside.plans.models import Warehouse

FORBIDDEN = ["CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython"]

MODELS = [name for name in jobs.MODEL_COLUMNS] + [
    "order_basket_totals", "item_sales", "customer_order_history",
]
REPORTS = [
    "daily_sales_by_truck", "rolling_7day_revenue_by_truck", "truck_utilization",
    "discount_effectiveness", "channel_mix_by_month", "brand_monthly_sales", "brand_yoy_growth",
    "menu_engineering_summary", "segment_value_summary", "franchise_performance",
    "country_quarterly_sales", "service_speed_by_location", "top_locations_by_revenue",
    "top_customers_by_country", "lapsed_high_value_customers", "price_consistency_by_item",
    "service_time_anomalies", "customer_cohort_retention", "order_total_reconciliation",
    "fact_reconciliation", "location_hourly_heatmap", "customer_channel_migration",
    "approx_monthly_unique_customers_by_truck", "approx_order_total_quantiles_by_truck",
]
CHECKS = ["quality_report", "duplicate_delivery_report", "unknown_reference_report",
          "check_relationships", "late_arrival_report"]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", MODELS)
def test_model_plans(spark, small_root, name):
    plan = _plan(getattr(jobs, name)(spark, small_root))
    assert not [f for f in FORBIDDEN if f in plan]


@pytest.mark.parametrize("name", REPORTS + CHECKS)
def test_report_plans(spark, small_root, name):
    module = check_jobs if name in CHECKS else report_jobs
    plan = _plan(getattr(module, name)(spark, small_root))
    assert not [f for f in FORBIDDEN if f in plan]


def test_current_rows_use_window_group_limit_and_pushdown(spark, small_root):
    plan = _plan(jobs.int_orders_enriched(spark, small_root))
    assert "WindowGroupLimit" in plan
    assert "PushedFilters: [IsNotNull(order_id)" in plan


def test_derived_columns_decide_no_tie(spark, small_root):
    wh = Warehouse.from_folder(spark, small_root)
    for rows, derived in ((wh.current_headers, "order_day_of_week"), (wh.valid_lines, "line_discount_percentage")):
        assert derived in rows.columns
        assert derived not in rows.select("order_id")._jdf.queryExecution().optimizedPlan().toString()
