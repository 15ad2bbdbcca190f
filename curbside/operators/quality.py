"""Declarative data-quality checks evaluated as Spark aggregates.

Five check kinds, each counting offenders (a check passes with none):

* ``not_null``: rows where the column is NULL;
* ``unique``: non-NULL values held by more than one row (one per value);
* ``accepted_values``: distinct non-NULL values outside the list;
* ``accepted_range``: rows whose non-NULL value lies outside inclusive bounds;
* ``relationships``: child rows whose non-NULL key has no parent row.

``quality_report`` evaluates a whole rule set in one job: each table is
scanned once, emitting tagged (check, value) tuples for the keys and the
offending rows its checks need, and two aggregations over the union of all
tuples give every verdict.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

@dataclass(frozen=True)
class Rule:
    """One declared check on a model column."""

    table: str
    column: str
    check: str
    values: tuple = ()
    min_value: float | None = None
    max_value: float | None = None
    parent: str | None = None
    parent_field: str | None = None
    scope: str | None = None  # an SQL condition; other rows are not checked


def _out_of_range(c: Column, lo, hi) -> Column:
    cond = F.lit(False)
    if lo is not None:
        cond = cond | (c < F.lit(lo))
    if hi is not None:
        cond = cond | (c > F.lit(hi))
    return c.isNotNull() & cond


def not_null(df: DataFrame, table: str, columns: Sequence[str]) -> DataFrame:
    """One verdict per column: rows where it is NULL."""
    counts = df.agg(*[F.count_if(F.col(c).isNull()).alias(f"_{i}") for i, c in enumerate(columns)])
    rows = [
        F.struct(F.lit(c).alias("column_name"), F.col(f"_{i}").cast("bigint").alias("failures"))
        for i, c in enumerate(columns)
    ]
    return counts.select(F.explode(F.array(*rows)).alias("r")).select(
        F.lit(table).alias("table_name"),
        "r.column_name",
        F.lit("not_null").alias("check_name"),
        "r.failures",
        (F.col("r.failures") == 0).alias("passed"),
    )


def unique(df: DataFrame, column: str, count_name: str = "occurrences") -> DataFrame:
    """Non-NULL values of ``column`` held by more than one row, with their row count."""
    return (
        df.where(F.col(column).isNotNull())
        .groupBy(column)
        .agg(F.count(F.lit(1)).alias(count_name))
        .where(F.col(count_name) > 1)
    )


def accepted_values(df: DataFrame, table: str, column: str, values: Sequence) -> DataFrame:
    """Distinct non-NULL values outside ``values``, with the rows holding each."""
    c = F.col(column)
    return (
        df.where(c.isNotNull() & ~c.isin(list(values)))
        .groupBy(c.cast("string").alias("value"))
        .agg(F.count(F.lit(1)).alias("failures"))
        .select(
            F.lit(table).alias("table_name"), F.lit(column).alias("column_name"), "value",
            "failures",
        )
    )


def accepted_range(
    df: DataFrame, table: str, bounds: Sequence[tuple[str, float | None, float | None]]
) -> DataFrame:
    """One verdict per (column, min, max): rows with a value outside the bounds."""
    counts = df.agg(
        *[
            F.count_if(_out_of_range(F.col(c), lo, hi)).alias(f"_{i}")
            for i, (c, lo, hi) in enumerate(bounds)
        ]
    )
    rows = [
        F.struct(
            F.lit(c).alias("column_name"),
            F.lit(lo).cast("double").alias("min_value"),
            F.lit(hi).cast("double").alias("max_value"),
            F.col(f"_{i}").cast("bigint").alias("failures"),
        )
        for i, (c, lo, hi) in enumerate(bounds)
    ]
    return counts.select(F.explode(F.array(*rows)).alias("r")).select(
        F.lit(table).alias("table_name"),
        "r.column_name",
        "r.min_value",
        "r.max_value",
        "r.failures",
        (F.col("r.failures") == 0).alias("passed"),
    )


def relationships(
    child: DataFrame, column: str, parent: DataFrame, field: str, count_name: str = "rows"
) -> DataFrame:
    """Distinct non-NULL child keys with no parent row, and the child rows holding each."""
    keys = parent.select(F.col(field).alias(column)).where(F.col(column).isNotNull()).distinct()
    orphans = child.where(F.col(column).isNotNull()).join(keys, column, "left_anti")
    return orphans.groupBy(column).agg(F.count(F.lit(1)).alias(count_name))


def _whole_number(df: DataFrame, column: str) -> bool:
    return df.schema[column].dataType.typeName() in ("byte", "short", "integer", "long")


def _tagged(check: int, value: Column, number: bool, side: int) -> Column:
    """A (check, id, v, side) tuple; whole numbers stand in ``id`` and all other values, as text, in ``v``."""
    none = F.lit(None)
    return F.struct(
        F.lit(check).alias("check"), (value if number else none).cast("bigint").alias("id"),
        (none if number else value).cast("string").alias("v"), F.lit(side).alias("side"),
    )


def _tagged_rows(df: DataFrame, checks: list[tuple[int, Rule]], numbers: set[int]) -> DataFrame:
    """Tuples of one table for the checks that read it.

    NULL and range checks emit one tuple per offending row (value NULL);
    uniqueness and relationship checks emit every non-NULL key; accepted
    values emit each offending value. Side 0 marks rows of the checked table.
    Offenders are rare, so their tuples are only formed for rows that have one.
    """
    keys, offenders, offending = [], [], F.lit(False)
    for i, r in checks:
        c = F.col(r.column)
        scope = F.expr(r.scope) if r.scope else F.lit(True)
        if r.check in ("unique", "relationships"):
            keys.append(F.when(c.isNotNull() & scope, _tagged(i, c, i in numbers, 0)))
            continue
        if r.check == "not_null":
            cond, value = c.isNull(), F.lit(None)
        elif r.check == "accepted_range":
            cond, value = _out_of_range(c, r.min_value, r.max_value), F.lit(None)
        else:
            cond, value = c.isNotNull() & ~c.isin(list(r.values)), c
        cond = F.coalesce(cond & scope, F.lit(False))
        offenders.append(F.when(cond, _tagged(i, value, False, 0)))
        offending = offending | cond
    if not offenders:
        tuples = F.array(*keys)
    elif not keys:
        df, tuples = df.where(offending), F.array(*offenders)
    else:
        tuples = F.when(offending, F.array(*keys, *offenders)).otherwise(F.array(*keys))
    return df.select(F.explode(tuples).alias("t")).where("t is not null").select("t.*")


def quality_report(models: Mapping[str, DataFrame], rules: Sequence[Rule]) -> DataFrame:
    """One verdict row per rule whose tables are available in ``models``.

    All checks are evaluated in one job: each table is scanned once to emit
    tagged tuples, the tuples of all tables are grouped by (check, value),
    and a second, tiny aggregation turns the groups into failure counts.
    Map-side combining keeps a frequent value (or the single NULL group of a
    not-null check) to one partial row per task.
    """
    spark = next(iter(models.values())).sparkSession
    usable = [
        (i, r) for i, r in enumerate(rules)
        if r.table in models and (r.check != "relationships" or r.parent in models)
    ]
    by_table: dict[str, list[tuple[int, Rule]]] = {}
    for i, r in usable:
        by_table.setdefault(r.table, []).append((i, r))
    numbers = {
        i for i, r in usable if _whole_number(models[r.table], r.column)
        and (r.check != "relationships" or _whole_number(models[r.parent], r.parent_field))
    }
    parts = [_tagged_rows(models[t], checks, numbers) for t, checks in by_table.items()]
    for i, r in usable:
        if r.check == "relationships":
            parent = models[r.parent].where(F.col(r.parent_field).isNotNull())
            parts.append(parent.select(_tagged(i, F.col(r.parent_field), i in numbers, 1).alias("t")).select("t.*"))
    tagged = parts[0]
    for p in parts[1:]:
        tagged = tagged.unionByName(p)
    groups = tagged.groupBy("check", "id", "v").agg(
        F.count_if(F.col("side") == 0).alias("n"), F.max("side").alias("has_parent")
    )
    per_check = groups.groupBy("check").agg(
        F.sum("n").alias("rows"),
        F.count_if(F.col("n") > 1).alias("repeated_values"),
        F.count_if(F.col("n") > 0).alias("values"),
        F.sum(F.when(F.col("has_parent") == 0, F.col("n")).otherwise(0)).alias("orphan_rows"),
    )
    declared = spark.createDataFrame(
        [(i, r.table, r.column, r.check) for i, r in usable],
        "check int, table_name string, column_name string, check_name string",
    )
    kind = F.col("check_name")
    failures = (
        F.when(kind.isin("not_null", "accepted_range"), F.col("rows"))
        .when(kind == "unique", F.col("repeated_values"))
        .when(kind == "accepted_values", F.col("values"))
        .otherwise(F.col("orphan_rows"))
    )
    joined = declared.join(per_check, "check", "left")
    return joined.select(
        "check", "table_name", "column_name", "check_name",
        F.coalesce(failures, F.lit(0)).cast("bigint").alias("failures"),
    ).withColumn("passed", F.col("failures") == 0).orderBy("check").drop("check")


def _nn(table: str, *cols: str) -> list[Rule]:
    return [Rule(table, c, "not_null") for c in cols]


def _uq(table: str, *cols: str) -> list[Rule]:
    return [Rule(table, c, "unique") for c in cols]


def _av(table: str, col: str, values) -> Rule:
    return Rule(table, col, "accepted_values", tuple(values))


def _ar(table: str, col: str, lo=None, hi=None, scope: str | None = None) -> Rule:
    return Rule(table, col, "accepted_range", min_value=lo, max_value=hi, scope=scope)


FLAG = (False, True)
CHANNELS = ("Mobile App", "Walk-up", "Online", "Phone", "Kiosk", "Other")
MEALS = ("Breakfast", "Lunch", "Snack", "Dinner", "Late Night")
SEGMENTS = ("VIP", "Loyal", "Regular", "At Risk", "New", "Churned", "Occasional")

# The declared checks of the warehouse, per model, in declaration order.
DECLARED_RULES: list[Rule] = [
    *_nn("stg_countries", "country_id"),
    *_nn("stg_franchises", "franchise_id"),
    *_nn("stg_locations", "location_id"),
    *_nn("stg_menu", "menu_id"),
    *_nn("stg_truck", "truck_id"),
    *_nn("stg_customer_loyalty", "customer_id"),
    *_uq("stg_order_headers", "order_id"),
    *_nn("stg_order_headers", "order_id", "order_total"),
    _ar("stg_order_headers", "order_total", 0, 1000),
    _av("stg_order_headers", "order_channel", CHANNELS),
    _av("stg_order_headers", "meal_period", MEALS),
    *_uq("stg_order_details", "order_detail_id"),
    *_nn("stg_order_details", "order_detail_id", "order_id"),
    Rule("stg_order_details", "order_id", "relationships", parent="stg_order_headers",
         parent_field="order_id"),
    *_nn("stg_order_details", "menu_item_id", "quantity"),
    _ar("stg_order_details", "quantity", 1, 99),
    *_nn("stg_order_details", "unit_price"),
    _ar("stg_order_details", "unit_price", 0, 100),
    *_nn("stg_order_details", "is_valid_line_item"),
    _av("stg_order_details", "is_valid_line_item", FLAG),
    *_uq("int_orders_enriched", "order_id"),
    *_nn("int_orders_enriched", "order_id", "line_item_count"),
    _ar("int_orders_enriched", "line_item_count", 0, 5000),
    *_nn("int_orders_enriched", "total_items_ordered"),
    _ar("int_orders_enriched", "total_items_ordered", 0),
    _ar("int_orders_enriched", "order_profit_margin_pct", -10000, 10000),
    _av("int_orders_enriched", "order_size_category",
        ("Single Item", "Small", "Medium", "Large", "Extra Large")),
    _av("int_orders_enriched", "service_speed_category",
        ("Very Fast", "Fast", "Standard", "Slow", "Very Slow")),
    _av("int_orders_enriched", "revenue_category",
        ("Low Value", "Medium Value", "High Value", "Premium Value")),
    *_uq("int_menu_profitability", "menu_item_id"),
    *_nn("int_menu_profitability", "menu_item_id"),
    _av("int_menu_profitability", "sales_performance_tier",
        ("High Performer", "Medium Performer", "Low Performer", "New/Inactive")),
    _av("int_menu_profitability", "profitability_tier",
        ("High Margin", "Medium Margin", "Low Margin", "Unprofitable")),
    _av("int_menu_profitability", "trend_status", ("Trending Up", "Stable", "Declining", "Inactive")),
    _av("int_menu_profitability", "peak_meal_period", ("Breakfast", "Lunch", "Dinner", "No Clear Peak")),
    _ar("int_menu_profitability", "actual_profit_margin_pct", -10000, 10000),
    *_uq("int_customers_segmented", "customer_id"),
    *_nn("int_customers_segmented", "customer_id"),
    _av("int_customers_segmented", "customer_segment", SEGMENTS),
    _av("int_customers_segmented", "digital_engagement_level",
        ("Digital Native", "Digital Friendly", "Mixed Channel", "Traditional")),
    _av("int_customers_segmented", "price_sensitivity",
        ("High Price Sensitivity", "Moderate Price Sensitivity", "Low Price Sensitivity")),
    *_nn("int_customers_segmented", "estimated_lifetime_value"),
    _ar("int_customers_segmented", "estimated_lifetime_value", 0),
    *_nn("int_customers_segmented", "is_active_customer"),
    _av("int_customers_segmented", "is_active_customer", FLAG),
    *_uq("dim_country", "country_sk"),
    *_nn("dim_country", "country_sk"),
    *_uq("dim_country", "country_id"),
    *_nn("dim_country", "country_id", "iso_country", "iso_currency", "is_active"),
    _av("dim_country", "is_active", FLAG),
    *_uq("dim_city", "city_sk"),
    *_nn("dim_city", "city_sk"),
    *_uq("dim_city", "city_id"),
    *_nn("dim_city", "city_id", "country_sk"),
    Rule("dim_city", "country_sk", "relationships", parent="dim_country", parent_field="country_sk"),
    _ar("dim_city", "population", 0, 50_000_000, "population is not null"),
    *_nn("dim_city", "timezone"),
    _av("dim_city", "timezone", ("America/New_York", "America/Toronto", "Europe/London",
                                 "Europe/Paris", "Europe/Berlin", "Asia/Tokyo",
                                 "Australia/Sydney", "UTC")),
    *_uq("dim_location", "location_sk"),
    *_nn("dim_location", "location_sk"),
    *_uq("dim_location", "location_id"),
    *_nn("dim_location", "location_id"),
    _av("dim_location", "location_type", ("Downtown", "Business District", "University",
                                          "Market", "Park", "Event", "Other")),
    _av("dim_location", "estimated_foot_traffic", ("High", "Medium", "Low")),
    *_nn("dim_location", "business_potential_score"),
    _ar("dim_location", "business_potential_score", 0, 100),
    *_nn("dim_location", "iso_country_code"),
    *_uq("dim_franchise", "franchise_sk"),
    *_nn("dim_franchise", "franchise_sk"),
    *_uq("dim_franchise", "franchise_id"),
    *_nn("dim_franchise", "franchise_id", "profile_completeness"),
    _av("dim_franchise", "profile_completeness",
        ("Complete Profile", "Basic Profile", "Incomplete Profile")),
    *_nn("dim_franchise", "has_complete_name"),
    _av("dim_franchise", "has_complete_name", FLAG),
    *_nn("dim_franchise", "has_valid_email"),
    _av("dim_franchise", "has_valid_email", FLAG),
    *_uq("dim_truck", "truck_sk"),
    *_nn("dim_truck", "truck_sk"),
    *_uq("dim_truck", "truck_id"),
    *_nn("dim_truck", "truck_id", "sustainability_score"),
    _ar("dim_truck", "sustainability_score", 0, 100),
    *_nn("dim_truck", "operational_category"),
    _av("dim_truck", "operational_category", ("Established Performer", "Growing Operation",
                                              "New Launch", "Pre-Launch", "Inactive")),
    _ar("dim_truck", "vehicle_year", 1900, 2030, "vehicle_year is not null"),
    *_nn("dim_truck", "is_electric_vehicle"),
    _av("dim_truck", "is_electric_vehicle", FLAG),
    *_uq("dim_customer", "customer_sk"),
    *_nn("dim_customer", "customer_sk"),
    *_uq("dim_customer", "customer_id"),
    *_nn("dim_customer", "customer_id", "customer_segment"),
    _av("dim_customer", "customer_segment", SEGMENTS),
    *_nn("dim_customer", "customer_value_tier"),
    _av("dim_customer", "customer_value_tier",
        ("High Value", "Medium Value", "Low Value", "Minimal Value")),
    *_nn("dim_customer", "communication_preference"),
    _av("dim_customer", "communication_preference",
        ("Digital Only", "Digital Preferred", "Multi-Channel", "Traditional Preferred")),
    *_nn("dim_customer", "estimated_lifetime_value"),
    _ar("dim_customer", "estimated_lifetime_value", 0, 200_000),
    _ar("dim_customer", "age", 13, 120, "age is not null"),
    *_uq("dim_menu_item", "menu_item_sk"),
    *_nn("dim_menu_item", "menu_item_sk"),
    *_uq("dim_menu_item", "menu_item_id"),
    *_nn("dim_menu_item", "menu_item_id", "sale_price_usd"),
    _ar("dim_menu_item", "sale_price_usd", 0.5, 100),
    *_nn("dim_menu_item", "cost_of_goods_usd"),
    _ar("dim_menu_item", "cost_of_goods_usd", 0.1, 50),
    *_nn("dim_menu_item", "menu_matrix_classification"),
    _av("dim_menu_item", "menu_matrix_classification",
        ("Star", "Cash Cow", "Loss Leader", "Dog", "Question Mark")),
    *_nn("dim_menu_item", "dietary_options_score"),
    _ar("dim_menu_item", "dietary_options_score", 0, 3),
    _ar("dim_menu_item", "calories", 50, 2000, "calories is not null"),
    *_uq("fact_order", "order_sk"),
    *_nn("fact_order", "order_sk"),
    *_uq("fact_order", "order_id"),
    *_nn("fact_order", "order_id", "truck_sk", "order_total"),
    _ar("fact_order", "order_total", 0, 1000),
    *_nn("fact_order", "order_channel"),
    _av("fact_order", "order_channel", CHANNELS),
    *_nn("fact_order", "meal_period"),
    _av("fact_order", "meal_period", MEALS),
    *_uq("fact_order_detail", "order_detail_sk"),
    *_nn("fact_order_detail", "order_detail_sk"),
    *_uq("fact_order_detail", "order_detail_id"),
    *_nn("fact_order_detail", "order_detail_id", "order_sk", "menu_item_sk", "quantity"),
    _ar("fact_order_detail", "quantity", 1, 99),
    *_nn("fact_order_detail", "unit_price"),
    _ar("fact_order_detail", "unit_price", 0, 100),
    *_nn("fact_order_detail", "net_line_total", "is_valid_line_item"),
    _av("fact_order_detail", "is_valid_line_item", FLAG),
]
