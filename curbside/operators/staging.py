"""Staging models: clean each raw feed into typed, standardised rows.

Each function takes the raw table, keeps repeated rows (deduplication happens
in the dimensions and intermediates that need current rows) and carries the
load stamp ``_ingestion_timestamp`` as a trailing internal column. Every rule
is a native column expression, so a whole model is one narrow stage:
scan, filter and project with no shuffle.

Rules that derive from a cleaned value read the cleaned value: a clamped
quantity feeds the line arithmetic, a cleaned ISO code decides the region.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from curbside.functions.keys import LOAD_TS, surrogate_key
from curbside.functions.literals import clock_seconds, date_lit
from curbside.functions.numeric import finite_or_zero, truncated_percent, truncated_quotient
from curbside.functions.text import (
    blank_to_null,
    clean_email,
    clean_phone,
    contains_any,
    full_name,
    is_blank,
    json_object,
    map_synonyms,
    norm,
    title_words,
    valid_email,
)

DEFAULT_AS_OF = dt.datetime(2024, 7, 1)

# Standard country names by upper-cased raw spelling; others stay upper case.
COUNTRY_NAMES = {"United States": ["UNITED STATES"], "United Kingdom": ["UK"]}

# Sales region by cleaned two-letter ISO country code; anything else is Other.
REGIONS = {
    "North America": ["US", "CA"],
    "Europe": ["GB", "FR", "PL"],
    "Asia Pacific": ["IN", "JP", "KR"],
    "Australia": ["AU"],
}

# Location keywords, searched anywhere in the upper-cased name; first match wins.
LOCATION_TYPES = [
    ("Park", ["PARK"]),
    ("Downtown", ["DOWNTOWN", "CITY CENTER"]),
    ("Business District", ["BUSINESS", "OFFICE"]),
    ("University", ["UNIVERSITY", "COLLEGE"]),
    ("Market", ["MARKET", "FARMER"]),
    ("Event", ["FESTIVAL", "EVENT"]),
]
FOOT_TRAFFIC = [
    ("High", ["DOWNTOWN", "CITY CENTER"]),
    ("Medium", ["BUSINESS", "UNIVERSITY", "PARK", "MARKET"]),
]

# Menu categories by upper-cased raw spelling; others stay upper case.
ITEM_CATEGORIES = {
    "Main Dish": ["MAIN", "ENTREE", "ENTREES"],
    "Side Dish": ["SIDE", "SIDES"],
    "Beverage": ["DRINK", "DRINKS", "BEVERAGE"],
    "Dessert": ["DESSERT", "DESSERTS"],
    "Appetizer": ["APPETIZER", "APPETIZERS", "STARTER"],
}

# Diet keywords searched in the upper-cased item name.
VEGETARIAN_WORDS = ["VEGGIE", "VEGETARIAN"]
VEGAN_WORDS = ["VEGAN"]
GLUTEN_FREE_WORDS = ["GLUTEN FREE", "GF"]

# Health JSON: numeric keys are read as text so quoted numbers count; the diet
# keys are read as booleans so only a JSON true counts.
HEALTH_SCHEMA = (
    "calories string, protein_g string, carbs_g string, fat_g string, sodium_mg string, "
    "vegetarian boolean, vegan boolean, gluten_free boolean"
)
HEALTH_NUMBERS = [
    ("calories", "calories"),
    ("protein_g", "protein_grams"),
    ("carbs_g", "carbs_grams"),
    ("fat_g", "fat_grams"),
    ("sodium_mg", "sodium_mg"),
]

# Order channels by upper-cased raw spelling; anything else (NULL too) is Other.
ORDER_CHANNELS = {
    "Mobile App": ["MOBILE", "APP", "MOBILE APP"],
    "Walk-up": ["WALK-UP", "WALKUP", "WALK_UP", "WALKIN"],
    "Online": ["ONLINE", "WEB", "WEBSITE"],
    "Phone": ["PHONE", "CALL"],
    "Kiosk": ["KIOSK", "SELF-SERVICE"],
}

# Loyalty profile vocabularies: upper-cased code or full word to label.
LANGUAGES = {
    "English": ["EN", "ENG", "ENGLISH"],
    "Spanish": ["ES", "ESP", "SPANISH"],
    "French": ["FR", "FRA", "FRENCH"],
    "German": ["DE", "GER", "GERMAN"],
    "Japanese": ["JA", "JAP", "JAPANESE"],
}
GENDERS = {
    "Male": ["M", "MALE"],
    "Female": ["F", "FEMALE"],
    "Other": ["O", "OTHER"],
    "Prefer not to say": ["N", "PREFER NOT TO SAY"],
}
MARITAL_STATUSES = {
    "Single": ["S", "SINGLE"],
    "Married": ["M", "MARRIED"],
    "Divorced": ["D", "DIVORCED"],
    "Widowed": ["W", "WIDOWED"],
}


def _as_of_date(as_of) -> Column:
    return date_lit(as_of)


def _ladder(pairs, test) -> Column:
    out = None
    for label, words in pairs:
        cond = test(words)
        out = F.when(cond, label) if out is None else out.when(cond, label)
    return out


def region_name(iso_country: Column) -> Column:
    """Sales region of a cleaned ISO country code."""
    return map_synonyms(iso_country, REGIONS, "Other")


def stg_countries(raw_country: DataFrame) -> DataFrame:
    """Countries and cities with standard names, ISO codes and region.

    Rows without a country id, with a blank country, or whose cleaned
    two-letter ISO code is missing are dropped.
    """
    iso_country = F.when(F.octet_length(F.trim("iso_country")) == 2, norm("iso_country"))
    cleaned = raw_country.select(
        surrogate_key("country_id").alias("country_sk"),
        "country_id",
        "city_id",
        F.col("city").alias("city_name"),
        F.col("city_population").alias("population"),
        map_synonyms(norm("country"), COUNTRY_NAMES, norm("country")).alias("country_name"),
        F.when(F.octet_length(F.trim("iso_currency")) == 3, norm("iso_currency"))
        .otherwise("USD")
        .alias("iso_currency"),
        iso_country.alias("iso_country"),
        (~is_blank("country")).alias("_country_present"),
        LOAD_TS,
    )
    return (
        cleaned.withColumn("region_name", region_name(F.col("iso_country")))
        .withColumn(
            "is_valid_record", F.col("_country_present") & F.col("iso_country").isNotNull()
        )
        .where(F.col("country_id").isNotNull() & F.col("is_valid_record"))
        .select(
            "country_sk", "country_id", "city_id", "city_name", "population", "country_name",
            "iso_currency", "iso_country", "region_name", "is_valid_record", LOAD_TS,
        )
    )


def stg_franchises(raw_franchise: DataFrame) -> DataFrame:
    """Franchise owners with title-case places, validated e-mail and phone."""
    return raw_franchise.where(F.col("franchise_id").isNotNull()).select(
        "franchise_id",
        full_name("first_name", "last_name").alias("franchise_owner_name"),
        "first_name",
        "last_name",
        title_words("city").alias("city_name"),
        title_words("country").alias("country_name"),
        clean_email("e_mail").alias("email"),
        clean_phone("phone_number").alias("phone_number"),
        (F.col("first_name").isNotNull() & F.col("last_name").isNotNull()).alias(
            "has_complete_name"
        ),
        valid_email("e_mail").alias("has_valid_email"),
        LOAD_TS,
    )


def location_type(name_upper: Column) -> Column:
    return _ladder(LOCATION_TYPES, lambda w: contains_any(name_upper, w)).otherwise("Other")


def foot_traffic(name_upper: Column) -> Column:
    return _ladder(FOOT_TRAFFIC, lambda w: contains_any(name_upper, w)).otherwise("Low")


def stg_locations(raw_location: DataFrame) -> DataFrame:
    """Selling locations classified by type and foot traffic from name keywords."""
    upper_name = F.upper("location")
    return raw_location.where(F.col("location_id").isNotNull() & ~is_blank("location")).select(
        "location_id",
        F.trim("placekey").alias("placekey"),
        norm("location").alias("location_name"),
        norm("city").alias("city_name"),
        norm("region").alias("region_name"),
        norm("iso_country_code").alias("iso_country_code"),
        norm("country").alias("country_name"),
        location_type(upper_name).alias("location_type"),
        foot_traffic(upper_name).alias("estimated_foot_traffic"),
        LOAD_TS,
    )


def stg_menu(raw_menu: DataFrame) -> DataFrame:
    """Menu items with standard categories, margin, nutrition and diet flags."""
    cost = F.coalesce(F.col("cost_of_goods_usd"), F.lit(0).cast("decimal(10,2)"))
    price = F.coalesce(F.col("sale_price_usd"), F.lit(0).cast("decimal(10,2)"))
    health = json_object("menu_item_health_metrics_obj", HEALTH_SCHEMA)
    upper_name = F.upper("menu_item_name")
    base = raw_menu.where(
        F.col("menu_item_id").isNotNull() & ~is_blank("menu_item_name")
    ).select(
        "menu_id",
        "menu_type_id",
        norm("menu_type").alias("menu_type_name"),
        norm("truck_brand_name").alias("truck_brand_name"),
        "menu_item_id",
        norm("menu_item_name").alias("menu_item_name"),
        map_synonyms(norm("item_category"), ITEM_CATEGORIES, norm("item_category")).alias(
            "item_category"
        ),
        cost.alias("cost_of_goods_usd"),
        price.alias("sale_price_usd"),
        health.alias("_health"),
        upper_name.alias("_upper_name"),
        LOAD_TS,
    )
    c, p = F.col("cost_of_goods_usd"), F.col("sale_price_usd")
    numbers = [
        finite_or_zero(F.col(f"_health.{key}").try_cast("double")).alias(name)
        for key, name in HEALTH_NUMBERS
    ]

    def diet(key: str, words: list[str]) -> Column:
        return F.coalesce(F.col(f"_health.{key}"), F.lit(False)) | contains_any(
            F.col("_upper_name"), words
        )

    return base.select(
        "menu_id", "menu_type_id", "menu_type_name", "truck_brand_name", "menu_item_id",
        "menu_item_name", "item_category", "cost_of_goods_usd", "sale_price_usd",
        truncated_percent(p - c, p, 2, 2).cast("decimal(12,2)").alias("profit_margin_pct"),
        *numbers,
        diet("vegetarian", VEGETARIAN_WORDS).alias("is_vegetarian"),
        diet("vegan", VEGAN_WORDS).alias("is_vegan"),
        diet("gluten_free", GLUTEN_FREE_WORDS).alias("is_gluten_free"),
        ((p > c) & (c >= 0)).alias("has_valid_pricing"),
        LOAD_TS,
    )


def stg_truck(raw_truck: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    """The truck fleet with vehicle age class and operating status as of a date."""
    as_of_date = _as_of_date(as_of)
    year_now = F.year(as_of_date)
    opened = F.col("truck_opening_date")
    days = F.datediff(as_of_date, opened)
    base = raw_truck.where(F.col("truck_id").isNotNull()).select(
        "truck_id",
        "menu_type_id",
        "franchise_id",
        norm("primary_city").alias("primary_city"),
        norm("region").alias("region_name"),
        norm("iso_region").alias("iso_region"),
        norm("country").alias("country_name"),
        norm("iso_country_code").alias("iso_country_code"),
        F.coalesce(F.col("franchise_flag") == 1, F.lit(False)).alias("is_franchise"),
        F.coalesce(F.col("ev_flag") == 1, F.lit(False)).alias("is_electric_vehicle"),
        F.col("year").alias("vehicle_year"),
        norm("make").alias("vehicle_make"),
        norm("model").alias("vehicle_model"),
        "truck_opening_date",
        F.when(F.col("year") >= year_now - 2, "New")
        .when(F.col("year") >= year_now - 5, "Standard")
        .when(F.col("year") >= year_now - 10, "Older")
        .otherwise("Legacy")
        .alias("vehicle_age_category"),
        F.when(opened > as_of_date, "Planned")
        .when(opened <= as_of_date, "Active")
        .otherwise("Unknown")
        .alias("operational_status"),
        F.when(opened <= as_of_date, days).otherwise(0).alias("days_in_operation"),
        F.when(opened > as_of_date, "Pre-Launch")
        .when(opened.isNull(), "Mature")
        .when(days <= 90, "New Truck")
        .when(days <= 365, "Established")
        .otherwise("Mature")
        .alias("truck_maturity"),
        LOAD_TS,
    )
    return base


def stg_customer_loyalty(raw_customer_loyalty: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Loyalty members with standard profile labels, contacts and age group."""
    as_of_date = _as_of_date(as_of)
    birthday = F.col("birthday_date")
    age = F.year(as_of_date) - F.year(birthday)
    days_since_signup = F.datediff(as_of_date, F.col("sign_up_date"))
    return raw_customer_loyalty.where(F.col("customer_id").isNotNull()).select(
        "customer_id",
        norm("first_name").alias("first_name"),
        norm("last_name").alias("last_name"),
        full_name("first_name", "last_name").alias("customer_name"),
        norm("city").alias("city_name"),
        norm("country").alias("country_name"),
        norm("postal_code").alias("postal_code"),
        map_synonyms(norm("preferred_language"), LANGUAGES, norm("preferred_language")).alias(
            "preferred_language"
        ),
        map_synonyms(norm("gender"), GENDERS, "Not specified").alias("gender"),
        norm("favourite_brand").alias("favourite_brand"),
        map_synonyms(norm("marital_status"), MARITAL_STATUSES, "Not specified").alias(
            "marital_status"
        ),
        "children_count",
        "sign_up_date",
        "birthday_date",
        clean_email("e_mail").alias("email"),
        clean_phone("phone_number").alias("phone_number"),
        age.alias("age"),
        F.when(age < 25, "Gen Z")
        .when(age < 40, "Millennial")
        .when(age < 55, "Gen X")
        .when(age.isNotNull(), "Boomer+")
        .otherwise("Unknown")
        .alias("age_group"),
        days_since_signup.alias("days_since_signup"),
        F.when(days_since_signup <= 30, "New")
        .when(days_since_signup <= 90, "Recent")
        .when(days_since_signup <= 365, "Established")
        .otherwise("Veteran")
        .alias("initial_segment"),
        (F.col("first_name").isNotNull() & F.col("last_name").isNotNull()).alias(
            "has_complete_name"
        ),
        valid_email("e_mail").alias("has_valid_email"),
        F.coalesce(
            birthday.between(F.to_date(F.lit("1900-01-01")), as_of_date), F.lit(False)
        ).alias("has_valid_birthday"),
        LOAD_TS,
    )


def meal_period(hour: Column) -> Column:
    return (
        F.when(hour.between(6, 10), "Breakfast")
        .when(hour.between(11, 14), "Lunch")
        .when(hour.between(15, 17), "Snack")
        .when(hour.between(18, 21), "Dinner")
        .otherwise("Late Night")
    )


def minutes_crossed(start: Column, end: Column) -> Column:
    """Minute boundaries crossed from ``start`` to ``end`` (negative allowed)."""
    minute = lambda ts: F.floor(clock_seconds(ts) / 60)
    return (minute(end) - minute(start)).cast("bigint")


STG_ORDER_HEADER_COLUMNS = [
    "order_id", "truck_id", "location_id", "customer_id", "discount_id", "shift_id",
    "shift_start_time", "shift_end_time", "order_channel", "order_timestamp",
    "served_timestamp", "order_currency", "order_amount", "order_tax_amount",
    "order_discount_amount", "order_total", "processing_time_minutes",
    "discount_percentage", "order_hour", "order_day_of_week", "meal_period",
]


def clean_order_headers(raw_order_header: DataFrame) -> DataFrame:
    """Header cleansing without the row filter (see ``header_rejected``)."""
    zero = F.lit(0).cast("decimal(10,2)")
    amount = F.coalesce(F.col("order_amount"), zero)
    discount = F.coalesce(F.col("order_discount_amount"), zero)
    hour = F.hour("order_ts")
    return raw_order_header.select(
        "order_id",
        "truck_id",
        "location_id",
        "customer_id",
        blank_to_null("discount_id").alias("discount_id"),
        "shift_id",
        "shift_start_time",
        "shift_end_time",
        map_synonyms(F.upper(F.trim("order_channel")), ORDER_CHANNELS, "Other").alias(
            "order_channel"
        ),
        F.col("order_ts").alias("order_timestamp"),
        F.col("served_ts").alias("served_timestamp"),
        F.coalesce(F.upper(F.trim("order_currency")), F.lit("USD")).alias("order_currency"),
        amount.alias("order_amount"),
        F.coalesce(F.col("order_tax_amount"), zero).alias("order_tax_amount"),
        discount.alias("order_discount_amount"),
        F.coalesce(F.col("order_total"), zero).alias("order_total"),
        minutes_crossed(F.col("order_ts"), F.col("served_ts")).alias("processing_time_minutes"),
        truncated_percent(discount, amount, 2, 2).cast("decimal(12,2)").alias(
            "discount_percentage"
        ),
        hour.alias("order_hour"),
        (F.weekday("order_ts") + 1).alias("order_day_of_week"),
        meal_period(hour).alias("meal_period"),
        LOAD_TS,
    )


def header_rejected() -> Column:
    """Raw header rows the staging filter drops: missing keys or no positive total."""
    return ~(
        F.col("order_id").isNotNull()
        & F.col("truck_id").isNotNull()
        & F.col("order_ts").isNotNull()
        & F.coalesce(F.col("order_total") > 0, F.lit(False))
    )


def stg_order_headers(raw_order_header: DataFrame) -> DataFrame:
    """Orders with standard channel and currency, service minutes and meal period.

    Rows without an order id, truck or order time, or with a total that is
    not positive, are dropped.
    """
    return clean_order_headers(raw_order_header.where(~header_rejected()))


def line_kept() -> Column:
    """Raw line rows the staging filter keeps: line, order and item ids present."""
    return (
        F.col("order_detail_id").isNotNull()
        & F.col("order_id").isNotNull()
        & F.col("menu_item_id").isNotNull()
    )


STG_ORDER_DETAIL_COLUMNS = [
    "order_detail_id", "order_id", "menu_item_id", "discount_id", "line_number", "quantity",
    "unit_price", "line_total", "line_discount_amount", "calculated_unit_price",
    "line_discount_percentage", "net_line_total", "is_valid_line_item",
    "price_quantity_consistent",
]


def stg_order_details(raw_order_detail: DataFrame) -> DataFrame:
    """Order lines with clamped quantity, zero-filled amounts and validity flags.

    The quantity is clamped to 1-99 first (0, negative or NULL become 1) and
    every later term uses the clamped value.
    """
    zero = F.lit(0).cast("decimal(10,2)")
    q_raw = F.col("quantity")
    clamped = (
        F.when(q_raw.between(1, 99), q_raw).when(q_raw > 99, F.lit(99)).otherwise(F.lit(1))
    )
    first = raw_order_detail.where(line_kept()).select(
        "order_detail_id",
        "order_id",
        "menu_item_id",
        blank_to_null("discount_id").alias("discount_id"),
        "line_number",
        clamped.cast("int").alias("quantity"),
        F.coalesce(F.col("unit_price"), zero).alias("unit_price"),
        F.coalesce(F.col("price"), zero).alias("line_total"),
        F.coalesce(F.col("order_item_discount_amount"), zero)
        .cast("decimal(18,4)")
        .alias("line_discount_amount"),
        F.col("price").alias("_price"),
        LOAD_TS,
    )
    q, p, u = F.col("quantity"), F.col("_price"), F.col("unit_price")
    d = F.col("line_discount_amount")
    return first.select(
        "order_detail_id", "order_id", "menu_item_id", "discount_id", "line_number",
        "quantity", "unit_price", "line_total", "line_discount_amount",
        F.when(p > 0, truncated_quotient(p, q, 2)).otherwise(u).cast("decimal(12,2)").alias(
            "calculated_unit_price"
        ),
        truncated_percent(d, p, 4, 4).cast("decimal(18,4)").alias("line_discount_percentage"),
        (p - d).cast("decimal(18,4)").alias("net_line_total"),
        ((u >= 0) & F.coalesce(p >= 0, F.lit(False))).alias("is_valid_line_item"),
        F.coalesce(F.abs(p - q * u) <= F.lit(0.01).cast("decimal(3,2)"), F.lit(False)).alias(
            "price_quantity_consistent"
        ),
        LOAD_TS,
    )
