"""Runnable jobs over a folder of raw tables: one function per published result.

Every job takes ``(spark, root)`` where ``root`` holds the raw tables as
``<root>/<table>.parquet`` and returns a lazy ``DataFrame`` with the
documented columns (internal columns such as the load stamp and the audit
timestamps are left out).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from curbside.operators import marts as M
from curbside.plans.models import Warehouse

STG_COUNTRIES = [
    "country_sk", "country_id", "city_id", "city_name", "population", "country_name",
    "iso_currency", "iso_country", "region_name",
]
STG_FRANCHISES = [
    "franchise_id", "franchise_owner_name", "first_name", "last_name", "city_name",
    "country_name", "email", "phone_number", "has_complete_name", "has_valid_email",
]
STG_LOCATIONS = [
    "location_id", "placekey", "location_name", "city_name", "region_name", "iso_country_code",
    "country_name", "location_type", "estimated_foot_traffic",
]
STG_MENU = [
    "menu_id", "menu_type_id", "menu_type_name", "truck_brand_name", "menu_item_id",
    "menu_item_name", "item_category", "cost_of_goods_usd", "sale_price_usd",
    "profit_margin_pct", "calories", "protein_grams", "carbs_grams", "fat_grams", "sodium_mg",
    "is_vegetarian", "is_vegan", "is_gluten_free", "has_valid_pricing",
]
STG_TRUCK = [
    "truck_id", "menu_type_id", "franchise_id", "primary_city", "region_name", "iso_region",
    "country_name", "iso_country_code", "is_franchise", "is_electric_vehicle", "vehicle_year",
    "vehicle_make", "vehicle_model", "truck_opening_date", "vehicle_age_category",
    "operational_status", "days_in_operation", "truck_maturity",
]
STG_CUSTOMER_LOYALTY = [
    "customer_id", "first_name", "last_name", "customer_name", "city_name", "country_name",
    "postal_code", "preferred_language", "gender", "favourite_brand", "marital_status",
    "children_count", "sign_up_date", "birthday_date", "email", "phone_number", "age",
    "age_group", "days_since_signup", "initial_segment", "has_complete_name",
    "has_valid_email", "has_valid_birthday",
]
STG_ORDER_HEADERS = [
    "order_id", "truck_id", "location_id", "customer_id", "discount_id", "shift_id",
    "shift_start_time", "shift_end_time", "order_channel", "order_timestamp",
    "served_timestamp", "order_currency", "order_amount", "order_tax_amount",
    "order_discount_amount", "order_total", "processing_time_minutes", "discount_percentage",
    "order_hour", "order_day_of_week", "meal_period",
]
STG_ORDER_DETAILS = [
    "order_detail_id", "order_id", "menu_item_id", "discount_id", "line_number", "quantity",
    "unit_price", "line_total", "line_discount_amount", "calculated_unit_price",
    "line_discount_percentage", "net_line_total", "is_valid_line_item",
    "price_quantity_consistent",
]
ORDER_BASKET_TOTALS = [
    "order_id", "line_item_count", "total_items_ordered", "calculated_order_total",
    "avg_item_price", "total_line_discounts", "category_count", "categories_ordered",
    "total_cost_of_goods", "order_profit",
]
INT_ORDERS_ENRICHED = [
    "order_id", "truck_id", "location_id", "customer_id", "order_channel", "order_timestamp",
    "meal_period", "order_total", "processing_time_minutes", "discount_percentage",
    "line_item_count", "total_items_ordered", "calculated_order_total", "avg_item_price",
    "total_line_discounts", "category_count", "categories_ordered", "total_cost_of_goods",
    "order_profit", "order_profit_margin_pct", "order_size_category", "service_speed_category",
    "revenue_category",
]
ITEM_SALES = [
    "menu_item_id", "orders_containing_item", "total_quantity_sold", "total_revenue",
    "avg_selling_price", "total_discounts_given", "quantity_sold_30_days", "revenue_30_days",
    "mobile_sales", "walkin_sales", "breakfast_sales", "lunch_sales", "dinner_sales",
]
INT_MENU_PROFITABILITY = [
    "menu_item_id", "menu_item_name", "truck_brand_name", "item_category", "cost_of_goods_usd",
    "sale_price_usd", "profit_margin_pct", "orders_containing_item", "total_quantity_sold",
    "total_revenue", "avg_selling_price", "quantity_sold_30_days", "total_profit",
    "actual_profit_margin_pct", "sales_performance_tier", "profitability_tier", "trend_status",
    "peak_meal_period",
]
CUSTOMER_ORDER_HISTORY = [
    "customer_id", "total_orders", "total_spent", "avg_order_value", "first_order_date",
    "last_order_date", "avg_days_between_orders", "days_since_last_order", "mobile_orders",
    "lunch_orders", "discounted_orders", "orders_last_90_days", "spent_last_90_days",
]
INT_CUSTOMERS_SEGMENTED = [
    "customer_id", "customer_name", "days_since_signup", "total_orders", "total_spent",
    "days_since_last_order", "avg_days_between_orders", "estimated_lifetime_value",
    "customer_segment", "digital_engagement_level", "price_sensitivity", "is_active_customer",
]

# Published columns of each model, in order.
MODEL_COLUMNS = {
    "stg_countries": STG_COUNTRIES,
    "stg_franchises": STG_FRANCHISES,
    "stg_locations": STG_LOCATIONS,
    "stg_menu": STG_MENU,
    "stg_truck": STG_TRUCK,
    "stg_customer_loyalty": STG_CUSTOMER_LOYALTY,
    "stg_order_headers": STG_ORDER_HEADERS,
    "stg_order_details": STG_ORDER_DETAILS,
    "int_orders_enriched": INT_ORDERS_ENRICHED,
    "int_menu_profitability": INT_MENU_PROFITABILITY,
    "int_customers_segmented": INT_CUSTOMERS_SEGMENTED,
    "dim_country": M.DIM_COUNTRY_COLUMNS,
    "dim_city": M.DIM_CITY_COLUMNS,
    "dim_location": M.DIM_LOCATION_COLUMNS,
    "dim_franchise": M.DIM_FRANCHISE_COLUMNS,
    "dim_truck": M.DIM_TRUCK_COLUMNS,
    "dim_customer": M.DIM_CUSTOMER_COLUMNS,
    "dim_menu_item": M.DIM_MENU_ITEM_COLUMNS,
    "fact_order": M.FACT_ORDER_COLUMNS,
    "fact_order_detail": M.FACT_ORDER_DETAIL_COLUMNS,
}


def _model(spark: SparkSession, root: str, name: str) -> DataFrame:
    return Warehouse.from_folder(spark, root)[name].select(*MODEL_COLUMNS[name])


def stg_countries(spark: SparkSession, root: str) -> DataFrame:
    """Cleaned countries and cities."""
    return _model(spark, root, "stg_countries")


def stg_franchises(spark: SparkSession, root: str) -> DataFrame:
    """Cleaned franchise owners."""
    return _model(spark, root, "stg_franchises")


def stg_locations(spark: SparkSession, root: str) -> DataFrame:
    """Cleaned, classified selling locations."""
    return _model(spark, root, "stg_locations")


def stg_menu(spark: SparkSession, root: str) -> DataFrame:
    """Cleaned menu with margin, nutrition and diet flags."""
    return _model(spark, root, "stg_menu")


def stg_truck(spark: SparkSession, root: str) -> DataFrame:
    """Cleaned fleet with age class and operating status."""
    return _model(spark, root, "stg_truck")


def stg_customer_loyalty(spark: SparkSession, root: str) -> DataFrame:
    """Cleaned loyalty members."""
    return _model(spark, root, "stg_customer_loyalty")


def stg_order_headers(spark: SparkSession, root: str) -> DataFrame:
    """Cleaned order headers."""
    return _model(spark, root, "stg_order_headers")


def stg_order_details(spark: SparkSession, root: str) -> DataFrame:
    """Cleaned order lines."""
    return _model(spark, root, "stg_order_details")


def order_basket_totals(spark: SparkSession, root: str) -> DataFrame:
    """Per-order totals of current valid lines."""
    return Warehouse.from_folder(spark, root).order_basket_totals.select(*ORDER_BASKET_TOTALS)


def int_orders_enriched(spark: SparkSession, root: str) -> DataFrame:
    """Current orders with basket economics and classes."""
    return _model(spark, root, "int_orders_enriched")


def item_sales(spark: SparkSession, root: str) -> DataFrame:
    """Per-item sales with 30-day, channel and meal-period slices."""
    return Warehouse.from_folder(spark, root).item_sales.select(*ITEM_SALES)


def int_menu_profitability(spark: SparkSession, root: str) -> DataFrame:
    """Validly priced items with realised profitability and tiers."""
    return _model(spark, root, "int_menu_profitability")


def customer_order_history(spark: SparkSession, root: str) -> DataFrame:
    """Per-customer order history and counters."""
    return Warehouse.from_folder(spark, root).customer_order_history.select(
        *CUSTOMER_ORDER_HISTORY
    )


def int_customers_segmented(spark: SparkSession, root: str) -> DataFrame:
    """Loyalty members with lifetime value and segments."""
    return _model(spark, root, "int_customers_segmented")


def dim_country(spark: SparkSession, root: str) -> DataFrame:
    """Country dimension."""
    return _model(spark, root, "dim_country")


def dim_city(spark: SparkSession, root: str) -> DataFrame:
    """City dimension."""
    return _model(spark, root, "dim_city")


def dim_location(spark: SparkSession, root: str) -> DataFrame:
    """Location dimension."""
    return _model(spark, root, "dim_location")


def dim_franchise(spark: SparkSession, root: str) -> DataFrame:
    """Franchise dimension."""
    return _model(spark, root, "dim_franchise")


def dim_truck(spark: SparkSession, root: str) -> DataFrame:
    """Truck dimension."""
    return _model(spark, root, "dim_truck")


def dim_customer(spark: SparkSession, root: str) -> DataFrame:
    """Customer dimension."""
    return _model(spark, root, "dim_customer")


def dim_menu_item(spark: SparkSession, root: str) -> DataFrame:
    """Menu item dimension."""
    return _model(spark, root, "dim_menu_item")


def fact_order(spark: SparkSession, root: str) -> DataFrame:
    """Order fact."""
    return _model(spark, root, "fact_order")


def fact_order_detail(spark: SparkSession, root: str) -> DataFrame:
    """Order line fact."""
    return _model(spark, root, "fact_order_detail")
