"""Intermediate models: order economics, item profitability, customer segments.

Shape of the work, chosen for large inputs:

* Lines are aggregated to one row per order *before* they meet the headers,
  so the big line table never joins the big header table row by row.
* Aggregations are plain ``groupBy().agg()``: Spark combines partial results
  on the map side, so a hot key (the drink every truck sells, a customer who
  orders all day) reaches the reducer as one partial row per task.
* Menu rows are looked up by an equi-join without a broadcast hint; adaptive
  execution broadcasts the menu when its measured size is small and keeps a
  sort-merge join otherwise.
* Anonymous orders (NULL customer) are filtered out before customer-level
  shuffles: they never join and would otherwise pile onto a single reducer.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from curbside.functions.keys import LOAD_TS, latest_per_key, left_lookup
from curbside.functions.literals import ts_lit
from curbside.functions.numeric import exact_mean, round_half_even, truncated_percent
from curbside.operators.staging import STG_ORDER_DETAIL_COLUMNS, STG_ORDER_HEADER_COLUMNS

DEFAULT_AS_OF = dt.datetime(2024, 7, 1)

# Columns that tell staged copies apart. Those left out follow from earlier ones, so
# they decide no tie, and need not be moved and sorted where nobody reads them.
HEADER_TIES = STG_ORDER_HEADER_COLUMNS[1 : STG_ORDER_HEADER_COLUMNS.index("processing_time_minutes")]
VALID_LINE_TIES = STG_ORDER_DETAIL_COLUMNS[1 : STG_ORDER_DETAIL_COLUMNS.index("calculated_unit_price")]

STG_MENU_COLUMNS = [
    "menu_id", "menu_type_id", "menu_type_name", "truck_brand_name", "menu_item_id",
    "menu_item_name", "item_category", "cost_of_goods_usd", "sale_price_usd",
    "profit_margin_pct", "calories", "protein_grams", "carbs_grams", "fat_grams", "sodium_mg",
    "is_vegetarian", "is_vegan", "is_gluten_free", "has_valid_pricing",
]


def _ts(as_of) -> Column:
    return ts_lit(as_of)


def _date(as_of) -> Column:
    return F.to_date(_ts(as_of))


def current_headers(stg_headers: DataFrame) -> DataFrame:
    """One staged header per order id: latest load, then smallest columns."""
    return latest_per_key(stg_headers, ["order_id"], HEADER_TIES)


def current_lines(stg_details: DataFrame) -> DataFrame:
    """One staged line per line id: latest load, then smallest columns."""
    return latest_per_key(stg_details, ["order_detail_id"], STG_ORDER_DETAIL_COLUMNS[1:])


def current_menu(stg_menu: DataFrame) -> DataFrame:
    """One staged menu row per item id: latest load, then smallest columns."""
    cols = [c for c in STG_MENU_COLUMNS if c != "menu_item_id"]
    return latest_per_key(stg_menu, ["menu_item_id"], cols)


def valid_current_lines(stg_details: DataFrame) -> DataFrame:
    """Current lines that pass the validity rule."""
    return latest_per_key(stg_details.where("is_valid_line_item"), ["order_detail_id"], VALID_LINE_TIES)


def order_basket_totals(stg_details: DataFrame, stg_menu: DataFrame) -> DataFrame:
    """Per order id, totals of its current valid lines.

    An unknown menu item costs 0 and adds no category. Orders whose lines
    point to no header are kept.
    """
    return priced_baskets(valid_current_lines(stg_details), current_menu(stg_menu))


def priced_baskets(valid_lines: DataFrame, menu: DataFrame) -> DataFrame:
    """Totals per order of current valid lines and current menu rows."""
    lines = valid_lines.select(
        "order_id", "menu_item_id", "quantity", "unit_price", "net_line_total",
        "line_discount_amount",
    )
    menu = menu.select("menu_item_id", "item_category", "cost_of_goods_usd")
    return basket_totals(lines.join(menu, "menu_item_id", "left"))


def basket_totals(priced: DataFrame) -> DataFrame:
    """Aggregate priced lines (with item category and cost) to one row per order."""
    cost = F.col("quantity") * F.coalesce(
        F.col("cost_of_goods_usd"), F.lit(0).cast("decimal(10,2)")
    )
    agg = priced.groupBy("order_id").agg(
        F.count(F.lit(1)).alias("line_item_count"),
        F.sum("quantity").cast("bigint").alias("total_items_ordered"),
        F.sum("net_line_total").cast("decimal(28,4)").alias("calculated_order_total"),
        F.sum("unit_price").alias("_unit_price_sum"),
        F.sum("line_discount_amount").cast("decimal(28,4)").alias("total_line_discounts"),
        F.collect_set("item_category").alias("_categories"),
        F.sum(cost).cast("decimal(28,2)").alias("total_cost_of_goods"),
    )
    return agg.select(
        "order_id",
        "line_item_count",
        "total_items_ordered",
        "calculated_order_total",
        exact_mean(F.col("_unit_price_sum"), F.col("line_item_count")).alias("avg_item_price"),
        "total_line_discounts",
        F.size("_categories").cast("bigint").alias("category_count"),
        F.array_join(F.sort_array("_categories"), ", ").alias("categories_ordered"),
        "total_cost_of_goods",
        (F.col("calculated_order_total") - F.col("total_cost_of_goods"))
        .cast("decimal(28,4)")
        .alias("order_profit"),
    )


BASKET_COLUMNS = [
    "line_item_count", "total_items_ordered", "calculated_order_total", "avg_item_price",
    "total_line_discounts", "category_count", "categories_ordered", "total_cost_of_goods",
    "order_profit",
]


def size_category(items: Column) -> Column:
    return (
        F.when(items == 1, "Single Item")
        .when(items <= 3, "Small")
        .when(items <= 6, "Medium")
        .when(items <= 10, "Large")
        .otherwise("Extra Large")
    )


def speed_category(minutes: Column) -> Column:
    return (
        F.when(minutes <= 3, "Very Fast")
        .when(minutes <= 5, "Fast")
        .when(minutes <= 8, "Standard")
        .when(minutes <= 12, "Slow")
        .otherwise("Very Slow")
    )


def revenue_category(total: Column) -> Column:
    return (
        F.when(total < 10, "Low Value")
        .when(total < 25, "Medium Value")
        .when(total < 50, "High Value")
        .otherwise("Premium Value")
    )


def int_orders_enriched(
    stg_headers: DataFrame, stg_details: DataFrame, stg_menu: DataFrame
) -> DataFrame:
    """Every current order with basket totals, profit, margin and classes.

    An order without valid lines gets zero counts and sums, a 0.0 average
    and an empty category list.
    """
    return int_orders_enriched_from(
        current_headers(stg_headers), order_basket_totals(stg_details, stg_menu)
    )


def int_orders_enriched_from(headers: DataFrame, basket: DataFrame) -> DataFrame:
    """Enrich current headers (one per order) with their basket totals."""
    joined = headers.join(basket, "order_id", "left")
    zero4 = F.lit(0).cast("decimal(28,4)")
    filled = joined.select(
        *STG_ORDER_HEADER_COLUMNS,
        F.coalesce("line_item_count", F.lit(0).cast("bigint")).alias("line_item_count"),
        F.coalesce("total_items_ordered", F.lit(0).cast("bigint")).alias("total_items_ordered"),
        F.coalesce("calculated_order_total", zero4).alias("calculated_order_total"),
        F.coalesce("avg_item_price", F.lit(0.0)).alias("avg_item_price"),
        F.coalesce("total_line_discounts", zero4).alias("total_line_discounts"),
        F.coalesce("category_count", F.lit(0).cast("bigint")).alias("category_count"),
        F.coalesce("categories_ordered", F.lit("")).alias("categories_ordered"),
        F.coalesce("total_cost_of_goods", F.lit(0).cast("decimal(28,2)")).alias(
            "total_cost_of_goods"
        ),
        F.coalesce("order_profit", zero4).alias("order_profit"),
        LOAD_TS,
    )
    return filled.select(
        *STG_ORDER_HEADER_COLUMNS,
        *BASKET_COLUMNS,
        truncated_percent(F.col("order_profit"), F.col("order_total"), 4, 4)
        .cast("decimal(38,4)")
        .alias("order_profit_margin_pct"),
        size_category(F.col("total_items_ordered")).alias("order_size_category"),
        speed_category(F.col("processing_time_minutes")).alias("service_speed_category"),
        revenue_category(F.col("order_total")).alias("revenue_category"),
        LOAD_TS,
    )


def item_sales(stg_details: DataFrame, stg_headers: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Per menu item: units, revenue, discounts, order count and sales slices."""
    return item_sales_of(valid_current_lines(stg_details), current_headers(stg_headers), as_of)


def item_sales_of(valid_lines: DataFrame, headers: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Sales per menu item of current valid lines.

    They inner-join current headers, so orphan lines drop out. All slices are
    computed in the same single aggregation.
    """
    lines = valid_lines.select(
        "order_id", "menu_item_id", "quantity", "unit_price", "net_line_total",
        "line_discount_amount",
    )
    headers = headers.select("order_id", "order_timestamp", "order_channel", "meal_period")
    sold = lines.join(headers, "order_id", "inner")
    q = F.col("quantity").cast("double")
    recent = F.col("order_timestamp") >= _ts(as_of) - F.expr("INTERVAL 30 DAYS")

    def units_where(cond: Column) -> Column:
        return F.sum(F.when(cond, q).otherwise(0.0))

    agg = sold.groupBy("menu_item_id").agg(
        F.count_distinct("order_id").alias("orders_containing_item"),
        F.sum(q).alias("total_quantity_sold"),
        F.sum("net_line_total").alias("_revenue"),
        F.sum("unit_price").alias("_unit_price_sum"),
        F.count(F.lit(1)).alias("_lines"),
        F.sum("line_discount_amount").alias("_discounts"),
        units_where(recent).alias("quantity_sold_30_days"),
        F.sum(F.when(recent, F.col("net_line_total"))).alias("_revenue_30"),
        units_where(F.col("order_channel") == "Mobile App").alias("mobile_sales"),
        units_where(F.col("order_channel") == "Walk-up").alias("walkin_sales"),
        units_where(F.col("meal_period") == "Breakfast").alias("breakfast_sales"),
        units_where(F.col("meal_period") == "Lunch").alias("lunch_sales"),
        units_where(F.col("meal_period") == "Dinner").alias("dinner_sales"),
    )
    return agg.select(
        "menu_item_id",
        F.col("orders_containing_item").cast("bigint").alias("orders_containing_item"),
        "total_quantity_sold",
        F.col("_revenue").cast("double").alias("total_revenue"),
        exact_mean(F.col("_unit_price_sum"), F.col("_lines")).alias("avg_selling_price"),
        F.col("_discounts").cast("double").alias("total_discounts_given"),
        "quantity_sold_30_days",
        F.coalesce(F.col("_revenue_30").cast("double"), F.lit(0.0)).alias("revenue_30_days"),
        "mobile_sales",
        "walkin_sales",
        "breakfast_sales",
        "lunch_sales",
        "dinner_sales",
    )


ITEM_SALES_MEASURES = [
    "total_quantity_sold", "total_revenue", "total_discounts_given", "quantity_sold_30_days",
    "revenue_30_days", "mobile_sales", "walkin_sales", "breakfast_sales", "lunch_sales",
    "dinner_sales",
]


def sales_tier(units: Column) -> Column:
    return (
        F.when(units >= 1000, "High Performer")
        .when(units >= 100, "Medium Performer")
        .when(units >= 10, "Low Performer")
        .otherwise("New/Inactive")
    )


def profitability_tier(margin: Column) -> Column:
    return (
        F.when(margin >= 70, "High Margin")
        .when(margin >= 50, "Medium Margin")
        .when(margin >= 30, "Low Margin")
        .otherwise("Unprofitable")
    )


def int_menu_profitability(
    stg_menu: DataFrame, stg_details: DataFrame, stg_headers: DataFrame, as_of=DEFAULT_AS_OF
) -> DataFrame:
    """Every validly priced item with sales, realised margin, tiers and peak period."""
    return menu_profitability_of(stg_menu, item_sales(stg_details, stg_headers, as_of))


def menu_profitability_of(stg_menu: DataFrame, sales: DataFrame) -> DataFrame:
    """Validly priced items with the given ``item_sales``."""
    items = current_menu(stg_menu.where("has_valid_pricing"))
    joined = items.join(sales, "menu_item_id", "left")
    filled = joined.select(
        *STG_MENU_COLUMNS,
        F.coalesce("orders_containing_item", F.lit(0).cast("bigint")).alias(
            "orders_containing_item"
        ),
        *[F.coalesce(c, F.lit(0.0)).alias(c) for c in ITEM_SALES_MEASURES],
        F.coalesce("avg_selling_price", F.col("sale_price_usd").cast("double")).alias(
            "avg_selling_price"
        ),
        LOAD_TS,
    )
    revenue = F.col("total_revenue")
    profit = revenue - F.col("total_quantity_sold") * F.col("cost_of_goods_usd").cast("double")
    b, lu, d = F.col("breakfast_sales"), F.col("lunch_sales"), F.col("dinner_sales")
    units, recent = F.col("total_quantity_sold"), F.col("quantity_sold_30_days")
    return filled.withColumn("total_profit", profit).select(
        *STG_MENU_COLUMNS,
        "orders_containing_item",
        "total_quantity_sold",
        "total_revenue",
        "avg_selling_price",
        "total_discounts_given",
        "quantity_sold_30_days",
        "revenue_30_days",
        "total_profit",
        F.when(revenue > 0, round_half_even(F.col("total_profit") / revenue * 100.0, 2))
        .otherwise(F.col("profit_margin_pct").cast("double"))
        .alias("actual_profit_margin_pct"),
        sales_tier(units).alias("sales_performance_tier"),
        profitability_tier(F.col("profit_margin_pct")).alias("profitability_tier"),
        F.when(recent > units * 0.3, "Trending Up")
        .when(recent > units * 0.1, "Stable")
        .when(recent > 0, "Declining")
        .otherwise("Inactive")
        .alias("trend_status"),
        "mobile_sales",
        "walkin_sales",
        "breakfast_sales",
        "lunch_sales",
        "dinner_sales",
        F.when((b >= lu) & (b >= d), "Breakfast")
        .when(lu >= d, "Lunch")
        .otherwise("Dinner")
        .alias("peak_meal_period"),
        LOAD_TS,
    )


def customer_order_history(orders_enriched: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Per customer id: order count, spend, dates, mean gap, recency and counters.

    ``orders_enriched`` holds one row per order, so plain counts equal the
    distinct order counts and no distinct-aggregate expansion is needed.
    """
    as_of_date = _date(as_of)
    orders = orders_enriched.where(F.col("customer_id").isNotNull()).select(
        "customer_id", "order_id", "order_total", "order_channel", "meal_period",
        "discount_percentage", F.to_date("order_timestamp").alias("order_date"),
    )
    recent = F.col("order_date") >= F.date_sub(as_of_date, 90)
    zero = F.lit(0).cast("decimal(10,2)")
    agg = orders.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("total_orders"),
        F.sum("order_total").alias("_spent"),
        F.min("order_date").alias("first_order_date"),
        F.max("order_date").alias("last_order_date"),
        F.count_if(F.col("order_channel") == "Mobile App").alias("mobile_orders"),
        F.count_if(F.col("meal_period") == "Lunch").alias("lunch_orders"),
        F.count_if(F.col("discount_percentage") > 0).alias("discounted_orders"),
        F.count_if(recent).alias("orders_last_90_days"),
        F.sum(F.when(recent, F.col("order_total")).otherwise(zero)).alias("_spent_90"),
    )
    n = F.col("total_orders")
    return agg.select(
        "customer_id",
        n.cast("bigint").alias("total_orders"),
        F.col("_spent").cast("decimal(20,2)").alias("total_spent"),
        exact_mean(F.col("_spent"), n).alias("avg_order_value"),
        "first_order_date",
        "last_order_date",
        F.when(
            n > 1,
            F.datediff("last_order_date", "first_order_date").cast("double")
            / (n - 1).cast("double"),
        ).alias("avg_days_between_orders"),
        F.datediff(as_of_date, F.col("last_order_date")).alias("days_since_last_order"),
        F.col("mobile_orders").cast("bigint").alias("mobile_orders"),
        F.col("lunch_orders").cast("bigint").alias("lunch_orders"),
        F.col("discounted_orders").cast("bigint").alias("discounted_orders"),
        F.col("orders_last_90_days").cast("bigint").alias("orders_last_90_days"),
        F.col("_spent_90").cast("decimal(20,2)").alias("spent_last_90_days"),
    )


def customer_segment(
    recency: Column, frequency: Column, monetary: Column, days_since_signup: Column
) -> Column:
    """RFM segment by fixed thresholds; first match wins."""
    return (
        F.when((recency <= 30) & (frequency >= 10) & (monetary >= 200), "VIP")
        .when((recency <= 60) & (frequency >= 5) & (monetary >= 100), "Loyal")
        .when((recency <= 90) & (frequency >= 3), "Regular")
        .when((recency > 90) & (frequency >= 3) & (monetary >= 50), "At Risk")
        .when((days_since_signup <= 30) | (frequency <= 2), "New")
        .when(recency > 180, "Churned")
        .otherwise("Occasional")
    )


def engagement_level(mobile: Column, total: Column) -> Column:
    """Share of mobile orders, compared exactly in integers."""
    has = total > 0
    return (
        F.when(has & (mobile * 5 >= total * 4), "Digital Native")
        .when(has & (mobile * 2 >= total), "Digital Friendly")
        .when(has & (mobile * 5 >= total), "Mixed Channel")
        .otherwise("Traditional")
    )


def price_sensitivity(discounted: Column, total: Column) -> Column:
    has = total > 0
    return (
        F.when(has & (discounted * 2 >= total), "High Price Sensitivity")
        .when(has & (discounted * 4 >= total), "Moderate Price Sensitivity")
        .otherwise("Low Price Sensitivity")
    )


def lifetime_value(avg_value: Column, gap: Column, spent: Column, orders: Column) -> Column:
    return (
        F.when(gap > 0, avg_value * 365.0 / gap * 2.0)
        .when(orders > 0, spent.cast("double") * 1.5)
        .otherwise(0.0)
    )


def int_customers_segmented(
    stg_customers: DataFrame, orders_enriched: DataFrame, as_of=DEFAULT_AS_OF
) -> DataFrame:
    """Every loyalty row with its order history, lifetime value and segments.

    Members without orders get zero counts and sums and a recency of 9999.
    """
    history = customer_order_history(orders_enriched, as_of)
    joined = left_lookup(stg_customers, history, "customer_id")
    filled = joined.select(
        *[c for c in stg_customers.columns if c != LOAD_TS],
        F.coalesce("total_orders", F.lit(0).cast("bigint")).alias("total_orders"),
        F.coalesce("total_spent", F.lit(0).cast("decimal(20,2)")).alias("total_spent"),
        F.coalesce("avg_order_value", F.lit(0.0)).alias("avg_order_value"),
        "first_order_date",
        "last_order_date",
        "avg_days_between_orders",
        F.coalesce("days_since_last_order", F.lit(9999)).alias("days_since_last_order"),
        *[
            F.coalesce(c, F.lit(0).cast("bigint")).alias(c)
            for c in ["mobile_orders", "lunch_orders", "discounted_orders", "orders_last_90_days"]
        ],
        F.coalesce("spent_last_90_days", F.lit(0).cast("decimal(20,2)")).alias(
            "spent_last_90_days"
        ),
        LOAD_TS,
    )
    n = F.col("total_orders")
    return filled.select(
        *[c for c in filled.columns if c != LOAD_TS],
        lifetime_value(
            F.col("avg_order_value"), F.col("avg_days_between_orders"), F.col("total_spent"), n
        ).alias("estimated_lifetime_value"),
        customer_segment(
            F.col("days_since_last_order"), n, F.col("total_spent"), F.col("days_since_signup")
        ).alias("customer_segment"),
        engagement_level(F.col("mobile_orders"), n).alias("digital_engagement_level"),
        price_sensitivity(F.col("discounted_orders"), n).alias("price_sensitivity"),
        (F.col("orders_last_90_days") > 0).alias("is_active_customer"),
        LOAD_TS,
    )
