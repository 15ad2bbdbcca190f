"""Spark jobs against independently written DuckDB SQL over the same raw tables."""

import math
from decimal import Decimal

import duckdb
import pytest

from curbside.plans import (
    check_jobs,
    insight_jobs,
    jobs,
    report_jobs,
    stream_jobs,
    warehouse_jobs,
)
from curbside.plans.reference_sql import REFERENCE_SQL
from curbside.sources.feeds import FEED_ORDER

JOBS = {
    "stg_order_headers": jobs.stg_order_headers,
    "stg_order_details": jobs.stg_order_details,
    "int_orders_enriched": jobs.int_orders_enriched,
    "daily_sales_by_truck": report_jobs.daily_sales_by_truck,
    "customer_order_history": jobs.customer_order_history,
    "late_arrival_report": check_jobs.late_arrival_report,
    "check_unique": check_jobs.check_unique,
    "check_relationships": check_jobs.check_relationships,
    "stg_countries": jobs.stg_countries,
    "stg_franchises": jobs.stg_franchises,
    "stg_locations": jobs.stg_locations,
    "stg_truck": jobs.stg_truck,
    "item_sales": jobs.item_sales,
    "dim_truck": jobs.dim_truck,
    "stg_menu": jobs.stg_menu,
    "stg_customer_loyalty": jobs.stg_customer_loyalty,
    "int_customers_segmented": jobs.int_customers_segmented,
    "int_menu_profitability": jobs.int_menu_profitability,
    "dim_country": jobs.dim_country,
    "dim_city": jobs.dim_city,
    "dim_location": jobs.dim_location,
    "dim_franchise": jobs.dim_franchise,
    "dim_customer": jobs.dim_customer,
    "dim_menu_item": jobs.dim_menu_item,
    "fact_order": jobs.fact_order,
    "fact_order_detail": jobs.fact_order_detail,
    "fact_reconciliation": report_jobs.fact_reconciliation,
    "rolling_7day_revenue_by_truck": report_jobs.rolling_7day_revenue_by_truck,
    "truck_utilization": report_jobs.truck_utilization,
    "discount_effectiveness": report_jobs.discount_effectiveness,
    "hourly_demand_profile": report_jobs.hourly_demand_profile,
    "channel_mix_by_month": report_jobs.channel_mix_by_month,
    "brand_monthly_sales": report_jobs.brand_monthly_sales,
    "brand_yoy_growth": report_jobs.brand_yoy_growth,
    "menu_engineering_summary": report_jobs.menu_engineering_summary,
    "segment_value_summary": report_jobs.segment_value_summary,
    "franchise_performance": report_jobs.franchise_performance,
    "country_quarterly_sales": report_jobs.country_quarterly_sales,
    "service_speed_by_location": report_jobs.service_speed_by_location,
    "top_locations_by_revenue": report_jobs.top_locations_by_revenue,
    "top_customers_by_country": report_jobs.top_customers_by_country,
    "lapsed_high_value_customers": report_jobs.lapsed_high_value_customers,
    "price_consistency_by_item": report_jobs.price_consistency_by_item,
    "service_time_anomalies": report_jobs.service_time_anomalies,
    "customer_cohort_retention": report_jobs.customer_cohort_retention,
    "rfm_quintile_scores": report_jobs.rfm_quintile_scores,
    "order_total_reconciliation": report_jobs.order_total_reconciliation,
    "customer_visit_sessions": insight_jobs.customer_visit_sessions,
    "duplicate_delivery_report": check_jobs.duplicate_delivery_report,
    "unknown_reference_report": check_jobs.unknown_reference_report,
    "menu_health_json_quarantine": check_jobs.menu_health_json_quarantine,
    "ingestion_audit": check_jobs.ingestion_audit,
    "check_not_null": check_jobs.check_not_null,
    "check_accepted_values": check_jobs.check_accepted_values,
    "check_accepted_range": check_jobs.check_accepted_range,
    "write_orders_by_month": warehouse_jobs.write_orders_by_month,
    "stream_order_ingest": stream_jobs.stream_order_ingest,
    "stream_line_ingest": stream_jobs.stream_line_ingest,
    "stream_slow_service_alerts": stream_jobs.stream_slow_service_alerts,
    "stream_hourly_truck_sales": stream_jobs.stream_hourly_truck_sales,
    "stream_truck_operating_sessions": stream_jobs.stream_truck_operating_sessions,
    "stream_item_daily_units": stream_jobs.stream_item_daily_units,
    "stream_load_quality_monitor": stream_jobs.stream_load_quality_monitor,
    "location_hourly_heatmap": report_jobs.location_hourly_heatmap,
    "customer_channel_migration": report_jobs.customer_channel_migration,
}


def _norm(v):
    if isinstance(v, float):
        return round(v, 6) if not math.isnan(v) else "nan"
    if isinstance(v, Decimal):
        return Decimal(v).normalize()
    return v


def _key(row):
    return tuple((x is None, str(x)) for x in row)


@pytest.fixture(scope="module")
def duck(small_root):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in FEED_ORDER:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{small_root}/{name}.parquet')")
    return con


@pytest.mark.parametrize("name", sorted(REFERENCE_SQL))
def test_job_matches_reference_sql(spark, duck, small_root, name):
    df = JOBS[name](spark, small_root)
    cols = df.columns
    got = sorted((tuple(_norm(r[c]) for c in cols) for r in df.collect()), key=_key)
    rel = duck.sql(REFERENCE_SQL[name])
    want_rows = rel.fetchall()
    index = {c: i for i, c in enumerate(rel.columns)}
    want = sorted((tuple(_norm(r[index[c]]) for c in cols) for r in want_rows), key=_key)
    assert len(got) == len(want)
    assert got == want
