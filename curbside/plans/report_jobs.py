"""Report jobs over a folder of raw tables: ``(spark, root) -> DataFrame``.

Each job builds the models it needs with ``Warehouse`` (as of the default
date) and applies one report operator.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from curbside.operators import reports as R
from curbside.plans.models import Warehouse


def _wh(spark: SparkSession, root: str) -> Warehouse:
    return Warehouse.from_folder(spark, root)


def daily_sales_by_truck(spark: SparkSession, root: str) -> DataFrame:
    """Daily orders, items, revenue, cost and profit per truck."""
    return R.daily_sales_by_truck(_wh(spark, root)["int_orders_enriched"])


def rolling_7day_revenue_by_truck(spark: SparkSession, root: str) -> DataFrame:
    """Trailing seven-day revenue and orders per truck and selling day."""
    return R.rolling_7day_revenue_by_truck(_wh(spark, root)["int_orders_enriched"])


def truck_utilization(spark: SparkSession, root: str) -> DataFrame:
    """Selling days, orders per day, locations and shifts per truck."""
    wh = _wh(spark, root)
    return R.truck_utilization(wh["dim_truck"], wh["int_orders_enriched"], wh["stg_order_headers"])


def discount_effectiveness(spark: SparkSession, root: str) -> DataFrame:
    """Discounted versus full-price orders by month."""
    return R.discount_effectiveness(_wh(spark, root)["int_orders_enriched"])


def hourly_demand_profile(spark: SparkSession, root: str) -> DataFrame:
    """Order volume and ticket by weekday and hour."""
    return R.hourly_demand_profile(_wh(spark, root)["int_orders_enriched"])


def channel_mix_by_month(spark: SparkSession, root: str) -> DataFrame:
    """Monthly orders, revenue and share per order channel."""
    return R.channel_mix_by_month(_wh(spark, root)["int_orders_enriched"])


def brand_monthly_sales(spark: SparkSession, root: str) -> DataFrame:
    """Monthly units, revenue and profit per truck brand."""
    wh = _wh(spark, root)
    return R.brand_monthly_sales(wh["fact_order_detail"], wh["fact_order"])


def brand_yoy_growth(spark: SparkSession, root: str) -> DataFrame:
    """Year-over-year monthly revenue growth per truck brand."""
    wh = _wh(spark, root)
    return R.brand_yoy_growth(R.brand_monthly_sales(wh["fact_order_detail"], wh["fact_order"]))


def menu_engineering_summary(spark: SparkSession, root: str) -> DataFrame:
    """Menu-engineering class counts and sales per brand."""
    wh = _wh(spark, root)
    return R.menu_engineering_summary(wh["dim_menu_item"], wh["int_menu_profitability"])


def segment_value_summary(spark: SparkSession, root: str) -> DataFrame:
    """Customers and lifetime value per segment and value tier."""
    return R.segment_value_summary(_wh(spark, root)["dim_customer"])


def franchise_performance(spark: SparkSession, root: str) -> DataFrame:
    """Trucks, orders, revenue and profit per franchise owner."""
    wh = _wh(spark, root)
    return R.franchise_performance(wh["dim_truck"], wh["dim_franchise"], wh["fact_order"])


def country_quarterly_sales(spark: SparkSession, root: str) -> DataFrame:
    """Quarterly orders, revenue and loyalty share per selling country."""
    wh = _wh(spark, root)
    return R.country_quarterly_sales(wh["int_orders_enriched"], wh["dim_location"])


def service_speed_by_location(spark: SparkSession, root: str) -> DataFrame:
    """Median and slow share of service minutes per location and meal period."""
    return R.service_speed_by_location(_wh(spark, root)["int_orders_enriched"])


def top_locations_by_revenue(spark: SparkSession, root: str) -> DataFrame:
    """The five highest-revenue locations in each city."""
    wh = _wh(spark, root)
    return R.top_locations_by_revenue(wh["int_orders_enriched"], wh["dim_location"])


def top_customers_by_country(spark: SparkSession, root: str) -> DataFrame:
    """The ten biggest-spending loyalty customers per country."""
    wh = _wh(spark, root)
    return R.top_customers_by_country(wh["dim_customer"], wh.customer_order_history)


def lapsed_high_value_customers(spark: SparkSession, root: str) -> DataFrame:
    """Valuable customers now At Risk or Churned."""
    wh = _wh(spark, root)
    return R.lapsed_high_value_customers(wh["dim_customer"], wh.customer_order_history)


def price_consistency_by_item(spark: SparkSession, root: str) -> DataFrame:
    """Lines per item charged off list or inconsistently."""
    wh = _wh(spark, root)
    return R.price_consistency_by_item(wh.current_lines, wh.current_menu)


def service_time_anomalies(spark: SparkSession, root: str) -> DataFrame:
    """Orders served far slower than their truck's norm."""
    return R.service_time_anomalies(_wh(spark, root)["int_orders_enriched"])


def customer_cohort_retention(spark: SparkSession, root: str) -> DataFrame:
    """Monthly retention of first-order-month cohorts."""
    return R.customer_cohort_retention(_wh(spark, root)["int_orders_enriched"])


def approx_monthly_unique_customers_by_truck(spark: SparkSession, root: str) -> DataFrame:
    """Approximate distinct loyalty customers per truck and month."""
    return R.approx_monthly_unique_customers_by_truck(_wh(spark, root)["int_orders_enriched"])


def approx_order_total_quantiles_by_truck(spark: SparkSession, root: str) -> DataFrame:
    """Approximate order-total percentiles per truck."""
    return R.approx_order_total_quantiles_by_truck(_wh(spark, root)["int_orders_enriched"])


def rfm_quintile_scores(spark: SparkSession, root: str) -> DataFrame:
    """RFM quintile scores per customer."""
    return R.rfm_quintile_scores(_wh(spark, root).customer_order_history)


def sampled_order_audit(spark: SparkSession, root: str) -> DataFrame:
    """A seeded one-percent sample of each truck's orders."""
    return R.sampled_order_audit(_wh(spark, root)["int_orders_enriched"])


def order_total_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    """Orders whose header amount disagrees with their lines."""
    wh = _wh(spark, root)
    return R.order_total_reconciliation(wh.current_headers, wh.current_lines)


def fact_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    """Orders whose fact profit differs from their line-fact profit."""
    wh = _wh(spark, root)
    return R.fact_reconciliation(wh["fact_order"], wh["fact_order_detail"])


def location_hourly_heatmap(spark: SparkSession, root: str) -> DataFrame:
    """Orders and revenue per location, weekday and hour for staffing."""
    return R.location_hourly_heatmap(_wh(spark, root)["int_orders_enriched"])


def customer_channel_migration(spark: SparkSession, root: str) -> DataFrame:
    """Months where a loyalty customer's dominant order channel changed."""
    return R.customer_channel_migration(_wh(spark, root)["int_orders_enriched"])
