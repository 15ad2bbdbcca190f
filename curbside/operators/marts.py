"""Star-schema marts: seven type-1 dimensions and two facts.

Dimensions keep one current row per natural key (latest load, then the
smallest output columns) and carry an MD5 surrogate key. Facts resolve
natural ids to dimension keys, with ``'-1'`` for ids that have no dimension
row. Dimension lookups are equi-joins on a key that is unique in the
dimension, so a fact keeps its row count; NULL ids are spread over many
reducers rather than hashed onto one.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from curbside.functions.keys import LOAD_TS, UNKNOWN_KEY, latest_per_key, left_lookup, surrogate_key
from curbside.functions.literals import date_lit
from curbside.functions.numeric import truncated_percent
from curbside.functions.text import map_synonyms

DEFAULT_AS_OF = dt.datetime(2024, 7, 1)

# Display time zone label by cleaned ISO country code; anything else is UTC.
TIMEZONES = {
    "America/New_York": ["US"],
    "America/Toronto": ["CA"],
    "Europe/London": ["GB"],
    "Europe/Paris": ["FR"],
    "Europe/Berlin": ["DE"],
    "Asia/Tokyo": ["JP"],
    "Australia/Sydney": ["AU"],
}

DIM_COUNTRY_COLUMNS = [
    "country_sk", "country_id", "country_name", "iso_currency", "iso_country", "region_name",
    "is_active",
]
DIM_CITY_COLUMNS = [
    "city_sk", "city_id", "city_name", "country_sk", "population", "timezone", "is_active",
]
DIM_LOCATION_COLUMNS = [
    "location_sk", "location_id", "placekey", "location_name", "city_name", "region_name",
    "country_name", "iso_country_code", "location_type", "estimated_foot_traffic", "latitude",
    "longitude", "business_potential_score", "is_active",
]
DIM_FRANCHISE_COLUMNS = [
    "franchise_sk", "franchise_id", "franchise_owner_name", "city_name", "country_name",
    "email", "phone_number", "has_complete_name", "has_valid_email", "profile_completeness",
    "is_active",
]
DIM_TRUCK_COLUMNS = [
    "truck_sk", "truck_id", "menu_type_id", "franchise_sk", "is_franchise", "vehicle_year",
    "is_electric_vehicle", "truck_opening_date", "vehicle_age_category", "operational_status",
    "days_in_operation", "truck_maturity", "sustainability_score", "operational_category",
    "truck_status", "is_active",
]
DIM_TRUCK_EXTRA = [
    "primary_city", "region_name", "country_name", "iso_country_code", "vehicle_make",
    "vehicle_model",
]
DIM_CUSTOMER_COLUMNS = [
    "customer_sk", "customer_id", "customer_name", "email", "age", "age_group",
    "customer_segment", "digital_engagement_level", "price_sensitivity",
    "estimated_lifetime_value", "is_active_customer", "customer_value_tier",
    "communication_preference", "is_active",
]
DIM_CUSTOMER_EXTRA = [
    "first_name", "last_name", "city_name", "country_name", "postal_code", "preferred_language",
    "gender", "favourite_brand", "marital_status", "children_count", "sign_up_date",
    "birthday_date", "phone_number", "days_since_signup", "has_complete_name",
    "has_valid_email", "has_valid_birthday",
]
DIM_MENU_ITEM_COLUMNS = [
    "menu_item_sk", "menu_item_id", "menu_item_name", "truck_brand_name", "item_category",
    "cost_of_goods_usd", "sale_price_usd", "profit_margin_pct", "is_vegetarian", "is_vegan",
    "is_gluten_free", "sales_performance_tier", "profitability_tier", "trend_status",
    "peak_meal_period", "menu_matrix_classification", "dietary_options_score", "is_active",
]
DIM_MENU_ITEM_EXTRA = [
    "menu_id", "menu_type_id", "menu_type_name", "calories", "protein_grams", "carbs_grams",
    "fat_grams", "sodium_mg", "has_valid_pricing",
]
FACT_ORDER_COLUMNS = [
    "order_sk", "order_id", "truck_sk", "location_sk", "customer_sk", "order_date",
    "order_channel", "meal_period", "order_total", "total_cost_of_goods", "order_profit",
    "order_profit_margin_pct", "processing_time_minutes", "line_item_count",
    "total_items_ordered", "order_size_category", "service_speed_category", "revenue_category",
    "categories_ordered",
]
FACT_ORDER_EXTRA = [
    "shift_id", "shift_start_time", "shift_end_time", "order_timestamp", "served_timestamp",
    "order_currency", "order_hour", "order_day_of_week", "order_amount", "order_tax_amount",
    "order_discount_amount", "avg_item_price", "discount_percentage", "category_count",
]
FACT_ORDER_DETAIL_COLUMNS = [
    "order_detail_sk", "order_detail_id", "order_sk", "menu_item_sk", "quantity", "unit_price",
    "line_total", "net_line_total", "line_cost_of_goods", "line_profit",
    "line_profit_margin_pct", "item_category", "truck_brand_name", "is_vegetarian", "is_vegan",
    "is_gluten_free",
]
FACT_ORDER_DETAIL_EXTRA = [
    "discount_id", "line_number", "line_discount_amount", "line_discount_percentage",
    "is_valid_line_item", "price_quantity_consistent",
]


def _current(df: DataFrame, key: str, columns: list[str], extra: list[str] = ()) -> DataFrame:
    """Dedup to the current row per key and order the output columns."""
    ordered = [*columns, *extra]
    deduped = latest_per_key(df.select(*ordered, LOAD_TS), [key], [c for c in ordered if c != key])
    return deduped.select(*ordered, LOAD_TS)


def dim_country(stg_countries: DataFrame) -> DataFrame:
    """One current row per country with standard name, ISO codes and region."""
    rows = stg_countries.select(
        "country_sk", "country_id", "country_name", "iso_currency", "iso_country",
        "region_name", F.lit(True).alias("is_active"), LOAD_TS,
    )
    return _current(rows, "country_id", DIM_COUNTRY_COLUMNS)


def dim_city(stg_countries: DataFrame) -> DataFrame:
    """One current row per city with its country's key and a time-zone label."""
    rows = stg_countries.where(F.col("city_id").isNotNull()).select(
        surrogate_key("city_id").alias("city_sk"),
        "city_id",
        "city_name",
        surrogate_key("country_id").alias("country_sk"),
        "population",
        map_synonyms(F.col("iso_country"), TIMEZONES, "UTC").alias("timezone"),
        F.lit(True).alias("is_active"),
        LOAD_TS,
    )
    return _current(rows, "city_id", DIM_CITY_COLUMNS)


def business_potential(location_type: Column, traffic: Column) -> Column:
    return (
        F.when((location_type == "Downtown") & (traffic == "High"), 95)
        .when((location_type == "Business District") & (traffic == "High"), 90)
        .when((location_type == "University") & (traffic == "Medium"), 85)
        .when((location_type == "Market") & (traffic == "Medium"), 80)
        .when((location_type == "Park") & (traffic == "Medium"), 75)
        .when(location_type == "Event", 70)
        .otherwise(60)
    )


def dim_location(stg_locations: DataFrame) -> DataFrame:
    """One current row per location with a business potential score."""
    rows = stg_locations.select(
        surrogate_key("location_id").alias("location_sk"),
        "location_id", "placekey", "location_name", "city_name", "region_name", "country_name",
        "iso_country_code", "location_type", "estimated_foot_traffic",
        F.lit(None).cast("double").alias("latitude"),
        F.lit(None).cast("double").alias("longitude"),
        business_potential(F.col("location_type"), F.col("estimated_foot_traffic"))
        .cast("int")
        .alias("business_potential_score"),
        F.lit(True).alias("is_active"),
        LOAD_TS,
    )
    return _current(rows, "location_id", DIM_LOCATION_COLUMNS)


def dim_franchise(stg_franchises: DataFrame) -> DataFrame:
    """One current row per franchise owner with profile completeness."""
    rows = stg_franchises.select(
        surrogate_key("franchise_id").alias("franchise_sk"),
        "franchise_id", "franchise_owner_name", "city_name", "country_name", "email",
        "phone_number", "has_complete_name", "has_valid_email",
        F.when(F.col("has_complete_name") & F.col("has_valid_email"), "Complete Profile")
        .when(F.col("has_complete_name"), "Basic Profile")
        .otherwise("Incomplete Profile")
        .alias("profile_completeness"),
        F.lit(True).alias("is_active"),
        "first_name",
        "last_name",
        LOAD_TS,
    )
    return _current(rows, "franchise_id", DIM_FRANCHISE_COLUMNS, ["first_name", "last_name"])


def sustainability_score(electric: Column, vehicle_year: Column, as_of) -> Column:
    age = F.year(date_lit(as_of)) - vehicle_year
    return (
        F.when(electric, 100)
        .when(age <= 3, 80)
        .when(age <= 7, 60)
        .otherwise(40)
    )


def operational_category(status: Column, days: Column) -> Column:
    active = status == "Active"
    return (
        F.when(active & (days >= 365), "Established Performer")
        .when(active & (days >= 90), "Growing Operation")
        .when(active & (days > 0), "New Launch")
        .when(status == "Planned", "Pre-Launch")
        .otherwise("Inactive")
    )


def dim_truck(stg_truck: DataFrame, dim_franchise_df: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    """One current row per truck with its franchise key and operating scores.

    Only franchised trucks take a franchise key; the flag is part of the join
    condition so company trucks stay unmatched even with a valid id.
    """
    franchises = dim_franchise_df.select(
        F.col("franchise_id").alias("_fid"), F.col("franchise_sk")
    )
    trucks = stg_truck.join(
        franchises,
        (stg_truck["franchise_id"] == franchises["_fid"]) & stg_truck["is_franchise"],
        "left",
    )
    rows = trucks.select(
        surrogate_key("truck_id").alias("truck_sk"),
        "truck_id", "menu_type_id", "franchise_sk", "is_franchise", "vehicle_year",
        "is_electric_vehicle", "truck_opening_date", "vehicle_age_category",
        "operational_status", "days_in_operation", "truck_maturity",
        sustainability_score(F.col("is_electric_vehicle"), F.col("vehicle_year"), as_of)
        .cast("int")
        .alias("sustainability_score"),
        operational_category(F.col("operational_status"), F.col("days_in_operation")).alias(
            "operational_category"
        ),
        F.col("operational_status").alias("truck_status"),
        F.lit(True).alias("is_active"),
        *DIM_TRUCK_EXTRA,
        LOAD_TS,
    )
    return _current(rows, "truck_id", DIM_TRUCK_COLUMNS, DIM_TRUCK_EXTRA)


def value_tier(ltv: Column) -> Column:
    return (
        F.when(ltv >= 500, "High Value")
        .when(ltv >= 200, "Medium Value")
        .when(ltv >= 50, "Low Value")
        .otherwise("Minimal Value")
    )


# Communication preference for each digital engagement level.
COMMUNICATION = {
    "Digital Only": ["Digital Native"],
    "Digital Preferred": ["Digital Friendly"],
    "Multi-Channel": ["Mixed Channel"],
    "Traditional Preferred": ["Traditional"],
}


def dim_customer(customers_segmented: DataFrame) -> DataFrame:
    """One current row per loyalty member with value tier and contact preference."""
    rows = customers_segmented.select(
        surrogate_key("customer_id").alias("customer_sk"),
        "customer_id", "customer_name", "email", "age", "age_group", "customer_segment",
        "digital_engagement_level", "price_sensitivity", "estimated_lifetime_value",
        "is_active_customer",
        value_tier(F.col("estimated_lifetime_value")).alias("customer_value_tier"),
        map_synonyms(F.col("digital_engagement_level"), COMMUNICATION, None).alias(
            "communication_preference"
        ),
        F.lit(True).alias("is_active"),
        *DIM_CUSTOMER_EXTRA,
        LOAD_TS,
    )
    return _current(rows, "customer_id", DIM_CUSTOMER_COLUMNS, DIM_CUSTOMER_EXTRA)


def menu_matrix(margin: Column, tier: Column) -> Column:
    return (
        F.when((margin >= 60) & (tier == "High Performer"), "Star")
        .when((margin >= 60) & tier.isin("Medium Performer", "Low Performer"), "Cash Cow")
        .when((margin < 40) & (tier == "High Performer"), "Loss Leader")
        .when((margin < 40) & tier.isin("Low Performer", "New/Inactive"), "Dog")
        .otherwise("Question Mark")
    )


def dim_menu_item(menu_profitability: DataFrame) -> DataFrame:
    """One row per validly priced item with menu-engineering class and diet score."""
    flags = ["is_vegetarian", "is_vegan", "is_gluten_free"]
    rows = menu_profitability.select(
        surrogate_key("menu_item_id").alias("menu_item_sk"),
        "menu_item_id", "menu_item_name", "truck_brand_name", "item_category",
        "cost_of_goods_usd", "sale_price_usd", "profit_margin_pct", *flags,
        "sales_performance_tier", "profitability_tier", "trend_status", "peak_meal_period",
        menu_matrix(F.col("profit_margin_pct"), F.col("sales_performance_tier")).alias(
            "menu_matrix_classification"
        ),
        sum(F.col(f).cast("int") for f in flags).cast("int").alias("dietary_options_score"),
        F.lit(True).alias("is_active"),
        *DIM_MENU_ITEM_EXTRA,
        LOAD_TS,
    )
    return _current(rows, "menu_item_id", DIM_MENU_ITEM_COLUMNS, DIM_MENU_ITEM_EXTRA)


def _key_presence(dim: DataFrame, natural: str, sk_name: str) -> DataFrame:
    return dim.select(F.col(natural), F.col(natural.replace("_id", "_sk")).alias(sk_name))


def key_lookup(staged: DataFrame, natural: str) -> DataFrame:
    """Distinct ids of a staged entity with their surrogate key (a dimension's key set)."""
    return (
        staged.select(natural).where(F.col(natural).isNotNull()).distinct()
        .withColumn(natural.replace("_id", "_sk"), surrogate_key(natural))
    )


def menu_item_lookup(current_valid_menu: DataFrame) -> DataFrame:
    """Menu-item key, cost, labels and diet flags from the current validly priced rows."""
    return current_valid_menu.select(
        surrogate_key("menu_item_id").alias("menu_item_sk"), "menu_item_id", "cost_of_goods_usd",
        "item_category", "truck_brand_name", "is_vegetarian", "is_vegan", "is_gluten_free",
    )


def fact_order(
    orders_enriched: DataFrame,
    dim_truck_df: DataFrame,
    dim_location_df: DataFrame,
    dim_customer_df: DataFrame,
) -> DataFrame:
    """One row per current order with dimension keys, date, measures and classes."""
    df = orders_enriched
    df = left_lookup(df, _key_presence(dim_truck_df, "truck_id", "truck_sk"), "truck_id",
                     spread_by="order_id")
    df = left_lookup(df, _key_presence(dim_location_df, "location_id", "location_sk"),
                     "location_id", spread_by="order_id")
    df = left_lookup(df, _key_presence(dim_customer_df, "customer_id", "customer_sk"),
                     "customer_id", spread_by="order_id")
    unknown = F.lit(UNKNOWN_KEY)
    return df.select(
        surrogate_key("order_id").alias("order_sk"),
        "order_id",
        F.coalesce("truck_sk", unknown).alias("truck_sk"),
        F.coalesce("location_sk", unknown).alias("location_sk"),
        F.coalesce("customer_sk", unknown).alias("customer_sk"),
        F.to_date("order_timestamp").alias("order_date"),
        *FACT_ORDER_COLUMNS[6:],
        *FACT_ORDER_EXTRA,
        "truck_id",
        "location_id",
        "customer_id",
        LOAD_TS,
    )


def fact_order_detail(
    valid_lines: DataFrame, fact_order_df: DataFrame, dim_menu_item_df: DataFrame
) -> DataFrame:
    """One row per current valid line with order and item keys, cost and profit.

    ``valid_lines`` are current staged lines that pass the validity rule.
    """
    orders = fact_order_df.select("order_id", "order_sk")
    return line_facts(valid_lines.join(orders, "order_id", "left"), dim_menu_item_df)


def line_facts(lines: DataFrame, dim_menu_item_df: DataFrame) -> DataFrame:
    """The line fact for lines that carry their ``order_sk``, or NULL for an unknown order."""
    items = dim_menu_item_df.select(
        "menu_item_id", "menu_item_sk", F.col("cost_of_goods_usd").alias("_cost"),
        "item_category", "truck_brand_name", "is_vegetarian", "is_vegan", "is_gluten_free",
    )
    df = lines.join(items, "menu_item_id", "left")
    cost = (
        F.col("quantity") * F.coalesce(F.col("_cost"), F.lit(0).cast("decimal(10,2)"))
    ).cast("decimal(22,2)")
    df = df.withColumn("line_cost_of_goods", cost).withColumn(
        "line_profit", (F.col("net_line_total") - F.col("line_cost_of_goods")).cast("decimal(24,4)")
    )
    unknown = F.lit(UNKNOWN_KEY)
    return df.select(
        surrogate_key("order_detail_id").alias("order_detail_sk"),
        "order_detail_id",
        F.coalesce("order_sk", unknown).alias("order_sk"),
        F.coalesce("menu_item_sk", unknown).alias("menu_item_sk"),
        "quantity", "unit_price", "line_total", "net_line_total", "line_cost_of_goods",
        "line_profit",
        truncated_percent(F.col("line_profit"), F.col("net_line_total"), 4, 4)
        .cast("decimal(38,4)")
        .alias("line_profit_margin_pct"),
        "item_category",
        "truck_brand_name",
        *[F.coalesce(f, F.lit(False)).alias(f) for f in ["is_vegetarian", "is_vegan",
                                                          "is_gluten_free"]],
        *FACT_ORDER_DETAIL_EXTRA,
        "order_id",
        "menu_item_id",
        LOAD_TS,
    )
