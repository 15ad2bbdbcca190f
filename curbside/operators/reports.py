"""Business reports over the warehouse models.

Each report aggregates before it joins or ranks: per-day, per-location or
per-truck partial results are small, so shares, rolling sums and top-N
windows run over pre-aggregated rows rather than raw orders.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from curbside.functions.keys import UNKNOWN_KEY, left_lookup
from curbside.functions.numeric import exact_mean
from curbside.functions.ranking import positions


def _month(ts: Column) -> Column:
    return F.trunc(F.to_date(ts), "month")


def daily_sales_by_truck(orders: DataFrame) -> DataFrame:
    """Orders, items, revenue, cost and profit per truck and order date."""
    return orders.groupBy("truck_id", F.to_date("order_timestamp").alias("order_date")).agg(
        F.count(F.lit(1)).alias("orders"),
        F.sum("total_items_ordered").cast("bigint").alias("items"),
        F.sum("order_total").cast("decimal(20,2)").alias("revenue"),
        F.sum("total_cost_of_goods").cast("decimal(38,2)").alias("cost"),
        F.sum("order_profit").cast("decimal(38,4)").alias("profit"),
    )


def rolling_7day_revenue_by_truck(orders: DataFrame) -> DataFrame:
    """Per truck and selling day: that day's revenue and the trailing 7-day totals."""
    daily = (
        orders.where(F.col("truck_id").isNotNull())
        .groupBy("truck_id", F.to_date("order_timestamp").alias("order_date"))
        .agg(F.sum("order_total").alias("day_revenue"), F.count(F.lit(1)).alias("day_orders"))
        .withColumn("_day", F.unix_date("order_date"))
    )
    w = Window.partitionBy("truck_id").orderBy("_day").rangeBetween(-6, 0)
    return daily.select(
        "truck_id",
        "order_date",
        F.col("day_revenue").cast("decimal(20,2)").alias("day_revenue"),
        F.sum("day_revenue").over(w).cast("decimal(20,2)").alias("revenue_7d"),
        F.sum("day_orders").over(w).cast("bigint").alias("orders_7d"),
    )


def truck_utilization(trucks: DataFrame, orders: DataFrame, staged_headers: DataFrame) -> DataFrame:
    """Selling days, span, orders per day, locations and shifts for every truck.

    Shifts count the distinct shift ids of every staged header row behind
    the truck's current orders, so a re-delivered version with another shift
    counts too.
    """
    per_truck = orders.where(F.col("truck_id").isNotNull()).groupBy("truck_id").agg(
        F.count_distinct(F.to_date("order_timestamp")).alias("active_days"),
        F.min(F.to_date("order_timestamp")).alias("first_order_date"),
        F.max(F.to_date("order_timestamp")).alias("last_order_date"),
        F.count(F.lit(1)).alias("orders"),
        F.count_distinct("location_id").alias("locations"),
    )
    owners = orders.where(F.col("truck_id").isNotNull()).select("order_id", "truck_id")
    shifts = (
        staged_headers.select("order_id", "shift_id").where(F.col("shift_id").isNotNull())
        .join(owners, "order_id", "inner")
        .groupBy("truck_id")
        .agg(F.count_distinct("shift_id").alias("shifts"))
    )
    joined = trucks.select("truck_id").join(per_truck, "truck_id", "left").join(
        shifts, "truck_id", "left"
    )
    zero = F.lit(0).cast("bigint")
    return joined.select(
        "truck_id",
        F.coalesce("active_days", zero).alias("active_days"),
        "first_order_date",
        "last_order_date",
        F.coalesce("orders", zero).alias("orders"),
        F.coalesce(F.col("orders") / F.col("active_days"), F.lit(0.0)).alias(
            "orders_per_active_day"
        ),
        F.coalesce("locations", zero).alias("locations"),
        F.coalesce("shifts", zero).alias("shifts"),
    )


def discount_effectiveness(orders: DataFrame) -> DataFrame:
    """Monthly ticket, basket and margin of discounted versus full-price orders."""
    return orders.groupBy(
        _month(F.col("order_timestamp")).alias("month"),
        (F.col("discount_percentage") > 0).alias("discounted"),
    ).agg(
        F.count(F.lit(1)).alias("orders"),
        exact_mean(F.sum("order_total"), F.count(F.lit(1))).alias("avg_order_total"),
        F.avg(F.col("total_items_ordered").cast("double")).alias("avg_items"),
        exact_mean(F.sum("order_profit_margin_pct"), F.count(F.lit(1))).alias("avg_margin_pct"),
    )


def hourly_demand_profile(orders: DataFrame) -> DataFrame:
    """Orders, average ticket and share of all orders by weekday and hour."""
    grid = orders.groupBy("order_day_of_week", "order_hour").agg(
        F.count(F.lit(1)).alias("orders"), F.sum("order_total").alias("_total")
    )
    # At most 7 x 24 rows reach this window.
    everything = Window.partitionBy()
    return grid.select(
        "order_day_of_week",
        "order_hour",
        "orders",
        exact_mean(F.col("_total"), F.col("orders")).alias("avg_order_total"),
        (F.col("orders") / F.sum("orders").over(everything)).alias("share"),
    )


def channel_mix_by_month(orders: DataFrame) -> DataFrame:
    """Monthly orders and revenue per channel with the channel's share of the month."""
    grid = orders.groupBy(_month(F.col("order_timestamp")).alias("month"), "order_channel").agg(
        F.count(F.lit(1)).alias("orders"),
        F.sum("order_total").cast("decimal(20,2)").alias("revenue"),
    )
    month = Window.partitionBy("month")
    return grid.withColumn("order_share", F.col("orders") / F.sum("orders").over(month))


def brand_monthly_sales(fact_lines: DataFrame, fact_orders: DataFrame) -> DataFrame:
    """Monthly lines, units, net revenue and profit per truck brand."""
    orders = fact_orders.select("order_sk", F.trunc("order_date", "month").alias("month"))
    # Lines without an order share one key. They match nothing, so they need not meet in one task.
    lines = fact_lines.where(F.col("order_sk") != UNKNOWN_KEY).join(orders, "order_sk", "inner")
    return lines.groupBy("truck_brand_name", "month").agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum("quantity").cast("bigint").alias("units"),
        F.sum("net_line_total").cast("decimal(38,4)").alias("revenue"),
        F.sum("line_profit").cast("decimal(38,4)").alias("profit"),
    )


def brand_yoy_growth(monthly: DataFrame) -> DataFrame:
    """Revenue against the same month a year earlier, per brand."""
    cur = monthly.select("truck_brand_name", "month", "revenue")
    prior = monthly.select(
        F.col("truck_brand_name").alias("_brand"),
        F.add_months("month", 12).alias("_month"),
        F.col("revenue").alias("prior_revenue"),
    )
    joined = cur.join(
        prior,
        cur["truck_brand_name"].eqNullSafe(prior["_brand"]) & (cur["month"] == prior["_month"]),
        "inner",
    )
    rev, pri = F.col("revenue"), F.col("prior_revenue")
    return joined.select(
        "truck_brand_name",
        "month",
        rev.cast("decimal(38,4)").alias("revenue"),
        pri.cast("decimal(38,4)").alias("prior_revenue"),
        F.when(pri != 0, (rev - pri).cast("double") / pri.cast("double") * 100.0).alias(
            "growth_pct"
        ),
    )


def menu_engineering_summary(dim_items: DataFrame, profitability: DataFrame) -> DataFrame:
    """Items, units, revenue and mean list margin per brand and menu class."""
    sales = profitability.select("menu_item_id", "total_quantity_sold", "total_revenue")
    items = dim_items.select(
        "menu_item_id", "truck_brand_name", "menu_matrix_classification", "profit_margin_pct"
    ).join(sales, "menu_item_id", "inner")
    return items.groupBy("truck_brand_name", "menu_matrix_classification").agg(
        F.count(F.lit(1)).alias("items"),
        F.sum("total_quantity_sold").alias("units"),
        F.sum("total_revenue").alias("revenue"),
        exact_mean(F.sum("profit_margin_pct"), F.count(F.lit(1))).alias("avg_margin"),
    )


def segment_value_summary(dim_customers: DataFrame) -> DataFrame:
    """Customer counts, lifetime value and active share per segment and value tier."""
    return dim_customers.groupBy("customer_segment", "customer_value_tier").agg(
        F.count(F.lit(1)).alias("customers"),
        F.avg("estimated_lifetime_value").alias("avg_lifetime_value"),
        F.sum("estimated_lifetime_value").alias("total_lifetime_value"),
        (F.count_if("is_active_customer") / F.count(F.lit(1))).alias("active_share"),
    )


def franchise_performance(
    dim_trucks: DataFrame, dim_franchises: DataFrame, fact_orders: DataFrame
) -> DataFrame:
    """Trucks, orders, revenue and profit of each franchise owner's trucks."""
    per_truck = fact_orders.groupBy("truck_sk").agg(
        F.count(F.lit(1)).alias("_orders"),
        F.sum("order_total").alias("_revenue"),
        F.sum("order_profit").alias("_profit"),
    )
    trucks = dim_trucks.where(F.col("franchise_sk").isNotNull()).select("truck_sk", "franchise_sk")
    owned = trucks.join(
        dim_franchises.select("franchise_sk", "franchise_owner_name"), "franchise_sk", "inner"
    ).join(per_truck, "truck_sk", "left")
    return owned.groupBy("franchise_sk", "franchise_owner_name").agg(
        F.count_distinct("truck_sk").alias("trucks"),
        F.coalesce(F.sum("_orders"), F.lit(0)).cast("bigint").alias("orders"),
        F.coalesce(F.sum("_revenue"), F.lit(0)).cast("decimal(20,2)").alias("revenue"),
        F.coalesce(F.sum("_profit"), F.lit(0)).cast("decimal(38,4)").alias("profit"),
    )


def country_quarterly_sales(orders: DataFrame, dim_locations: DataFrame) -> DataFrame:
    """Quarterly orders, revenue and loyalty share per country of the selling location."""
    ts = F.col("order_timestamp")
    per_location = orders.groupBy(
        "location_id", (F.year(ts) * 10 + F.quarter(ts)).alias("quarter")
    ).agg(
        F.count(F.lit(1)).alias("_orders"),
        F.sum("order_total").alias("_revenue"),
        F.count("customer_id").alias("_loyal"),
    )
    located = left_lookup(
        per_location, dim_locations.select("location_id", "country_name"), "location_id",
        spread_by="quarter",
    )
    agg = located.groupBy("country_name", "quarter").agg(
        F.sum("_orders").alias("orders"),
        F.sum("_revenue").cast("decimal(20,2)").alias("revenue"),
        F.sum("_loyal").alias("_loyal"),
    )
    return agg.select(
        "country_name", F.col("quarter").cast("int").alias("quarter"),
        F.col("orders").cast("bigint").alias("orders"), "revenue",
        (F.col("_loyal") / F.col("orders")).alias("loyalty_share"),
    )


def service_speed_by_location(orders: DataFrame) -> DataFrame:
    """Timed orders, exact lower-median minutes and slow share per location and meal.

    The median comes from a per-minute histogram: service minutes take few
    distinct values, so each group is reduced to one row per value before a
    cumulative count picks the ceil(n/2)-th smallest.
    """
    timed = orders.where(F.col("processing_time_minutes").isNotNull())
    keys = ["location_id", "meal_period"]
    hist = timed.groupBy(*keys, "processing_time_minutes").agg(
        F.count(F.lit(1)).alias("_n"),
        F.count_if(F.col("service_speed_category").isin("Slow", "Very Slow")).alias("_slow"),
    )
    group = Window.partitionBy(*keys)
    running = group.orderBy("processing_time_minutes").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    hist = hist.withColumn("_total", F.sum("_n").over(group)).withColumn(
        "_cum", F.sum("_n").over(running)
    )
    need = F.ceil(F.col("_total") / 2)
    return hist.groupBy(*keys).agg(
        F.first("_total").cast("bigint").alias("timed_orders"),
        F.min(F.when(F.col("_cum") >= need, F.col("processing_time_minutes")))
        .cast("bigint")
        .alias("median_minutes"),
        (F.sum("_slow") / F.first("_total")).alias("slow_share"),
        F.sum(F.when(F.col("processing_time_minutes") < 0, F.col("_n")).otherwise(0))
        .cast("bigint")
        .alias("negative_minutes"),
    )


def top_locations_by_revenue(orders: DataFrame, dim_locations: DataFrame, top: int = 5) -> DataFrame:
    """The highest-revenue locations of each city."""
    per_location = orders.where(F.col("location_id").isNotNull()).groupBy("location_id").agg(
        F.count(F.lit(1)).alias("orders"), F.sum("order_total").alias("revenue")
    )
    located = per_location.join(
        dim_locations.select("location_id", "city_name", "location_name", "location_type"),
        "location_id",
        "inner",
    )
    w = Window.partitionBy("city_name").orderBy(F.col("revenue").desc(), "location_id")
    ranked = located.withColumn("revenue_rank", F.row_number().over(w)).where(
        F.col("revenue_rank") <= top
    )
    return ranked.select(
        "city_name", "revenue_rank", "location_id", "location_name", "location_type",
        F.col("orders").cast("bigint").alias("orders"),
        F.col("revenue").cast("decimal(20,2)").alias("revenue"),
    )


def top_customers_by_country(
    dim_customers: DataFrame, history: DataFrame, top: int = 10
) -> DataFrame:
    """The biggest-spending loyalty customers of each customer country.

    ``row_number() <= top`` is planned as a window group limit that keeps
    ``top`` candidates per country in every task before the shuffle.
    """
    joined = dim_customers.select(
        "customer_id", "customer_name", "country_name", "customer_segment"
    ).join(history.select("customer_id", "total_orders", "total_spent"), "customer_id", "inner")
    w = Window.partitionBy("country_name").orderBy(F.col("total_spent").desc(), "customer_id")
    ranked = joined.withColumn("spend_rank", F.row_number().over(w)).where(
        F.col("spend_rank") <= top
    )
    return ranked.select(
        "country_name", "spend_rank", "customer_id", "customer_name", "total_orders",
        "total_spent", "customer_segment",
    )


def lapsed_high_value_customers(dim_customers: DataFrame, history: DataFrame) -> DataFrame:
    """At Risk or Churned customers who spent at least 50, with contact details."""
    lapsed = dim_customers.where(
        F.col("customer_segment").isin("At Risk", "Churned")
    ).select("customer_id", "customer_name", "email", "customer_segment",
             "estimated_lifetime_value")
    joined = lapsed.join(
        history.select("customer_id", "total_orders", "total_spent", "days_since_last_order"),
        "customer_id",
        "inner",
    ).where(F.col("total_spent") >= 50)
    return joined.select(
        "customer_id", "customer_name", "email", "customer_segment", "total_orders",
        "total_spent", "days_since_last_order", "estimated_lifetime_value",
    )


def price_consistency_by_item(current_lines: DataFrame, current_menu: DataFrame) -> DataFrame:
    """Lines per item charged off the list price or with an inconsistent line total."""
    menu = current_menu.select("menu_item_id", F.col("sale_price_usd").alias("list_price"))
    lines = current_lines.select("menu_item_id", "unit_price", "price_quantity_consistent")
    joined = lines.join(menu, "menu_item_id", "inner")
    return joined.groupBy("menu_item_id", "list_price").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(~F.col("unit_price").eqNullSafe(F.col("list_price"))).alias("off_list_price"),
        F.count_if(~F.col("price_quantity_consistent")).alias("inconsistent"),
    )


def service_time_anomalies(orders: DataFrame, threshold: float = 3.0) -> DataFrame:
    """Orders served more than ``threshold`` standard deviations slower than their truck."""
    timed = orders.where(
        F.col("truck_id").isNotNull() & F.col("processing_time_minutes").isNotNull()
    ).select("order_id", "truck_id", "processing_time_minutes")
    minutes = F.col("processing_time_minutes").cast("double")
    stats = timed.groupBy("truck_id").agg(
        F.avg(minutes).alias("truck_mean"), F.stddev_pop(minutes).alias("truck_stddev")
    )
    joined = timed.join(stats, "truck_id", "inner")
    z = (minutes - F.col("truck_mean")) / F.col("truck_stddev")
    return joined.where(
        (F.col("truck_stddev") > 0)
        & (minutes > F.col("truck_mean") + F.lit(threshold) * F.col("truck_stddev"))
    ).select(
        "order_id", "truck_id", "processing_time_minutes", "truck_mean", "truck_stddev",
        z.alias("z"),
    )


def customer_cohort_retention(orders: DataFrame) -> DataFrame:
    """Share of each first-order-month cohort ordering in each later month."""
    loyal = orders.where(F.col("customer_id").isNotNull()).select(
        "customer_id", _month(F.col("order_timestamp")).alias("month")
    )
    active = loyal.distinct()
    cohorts = active.groupBy("customer_id").agg(F.min("month").alias("cohort_month"))
    sizes = cohorts.groupBy("cohort_month").agg(F.count(F.lit(1)).alias("cohort_size"))
    spans = active.join(cohorts, "customer_id", "inner").withColumn(
        "months_since", F.months_between("month", "cohort_month").cast("int")
    )
    counts = spans.groupBy("cohort_month", "months_since").agg(
        F.count(F.lit(1)).alias("active_customers")
    )
    return counts.join(sizes, "cohort_month", "inner").select(
        "cohort_month", "months_since", "cohort_size", "active_customers",
        (F.col("active_customers") / F.col("cohort_size")).alias("retention"),
    )


def approx_monthly_unique_customers_by_truck(orders: DataFrame, lg_config_k: int = 12) -> DataFrame:
    """Exact order counts and HyperLogLog distinct customers per truck and month.

    DataSketches HLL sketches keep small groups in a compact exact list and
    switch to 2**lg_config_k registers (about 1.6 % error at 12) only when a
    group grows, so memory stays small however many truck-months there are,
    and sketches of days or trucks can be merged later.
    """
    rows = orders.where(F.col("truck_id").isNotNull() & F.col("customer_id").isNotNull())
    return rows.groupBy("truck_id", _month(F.col("order_timestamp")).alias("month")).agg(
        F.count(F.lit(1)).alias("orders"),
        F.hll_sketch_estimate(F.hll_sketch_agg("customer_id", lg_config_k))
        .cast("double")
        .alias("approx_customers"),
    )


def approx_order_total_quantiles_by_truck(orders: DataFrame, accuracy: int = 2000) -> DataFrame:
    """Median, 90th and 99th percentile of order totals per truck from mergeable sketches."""
    rows = orders.where(F.col("truck_id").isNotNull())
    qs = F.percentile_approx(F.col("order_total").cast("double"), [0.5, 0.9, 0.99], accuracy)
    agg = rows.groupBy("truck_id").agg(F.count(F.lit(1)).alias("orders"), qs.alias("_q"))
    return agg.select(
        "truck_id", "orders", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"),
        F.col("_q")[2].alias("p99"),
    )


def rfm_quintile_scores(history: DataFrame) -> DataFrame:
    """Recency, frequency and monetary scores 1-5 by quintile of rank, and the RFM cell."""
    n = history.count()
    h = history.select("customer_id", "days_since_last_order", "total_orders", "total_spent")
    h = positions(h, [F.col("days_since_last_order").asc(), F.col("customer_id").asc()],
                  name="_pr")
    h = positions(h, [F.col("total_orders").desc(), F.col("customer_id").asc()], name="_pf")
    h = positions(h, [F.col("total_spent").desc(), F.col("customer_id").asc()], name="_pm")

    def score(p: str) -> Column:
        return (F.lit(5) - F.floor(F.lit(5) * (F.col(p) - 1) / F.lit(max(n, 1)))).cast("int")

    scored = h.select(
        "customer_id", score("_pr").alias("r_score"), score("_pf").alias("f_score"),
        score("_pm").alias("m_score"),
    )
    return scored.select(
        "customer_id", "r_score", "f_score", "m_score",
        F.concat_ws("", "r_score", "f_score", "m_score").alias("rfm_cell"),
        (F.col("r_score") + F.col("f_score") + F.col("m_score")).alias("rfm_total"),
    )


def sampled_order_audit(orders: DataFrame, fraction: float = 0.01, seed: int = 7) -> DataFrame:
    """Exactly ceil(fraction x n) uniformly drawn orders from each truck's n orders.

    Each order gets a seeded hash as its random draw; a truck keeps its
    orders with the smallest draws. Positions within a truck come from a
    range-partitioned sort, so a truck with a large share of the orders is
    spread over many tasks.
    """
    rows = orders.where(F.col("truck_id").isNotNull()).select(
        "order_id", "truck_id", "order_total", "order_timestamp"
    )
    sizes = rows.groupBy("truck_id").agg(F.count(F.lit(1)).alias("_n"))
    draws = rows.withColumn("_draw", F.xxhash64(F.lit(seed), F.col("order_id")))
    ranked = positions(draws, [F.col("_draw").asc(), F.col("order_id").asc()],
                       groups=["truck_id"], name="_pos")
    exact_fraction = F.lit(Decimal(str(fraction)))
    keep = ranked.join(sizes, "truck_id", "inner").where(
        F.col("_pos") <= F.ceil(F.col("_n") * exact_fraction)
    )
    return keep.select("order_id", "truck_id", "order_total", "order_timestamp")


def order_total_reconciliation(current_headers: DataFrame, current_lines: DataFrame) -> DataFrame:
    """Current orders whose header amount differs from the sum of their lines by over 0.01."""
    lines = current_lines.groupBy("order_id").agg(
        F.sum("line_total").alias("_lines_amount"), F.count(F.lit(1)).alias("_line_count")
    )
    joined = current_headers.select("order_id", "order_amount").join(lines, "order_id", "left")
    lines_amount = F.coalesce(F.col("_lines_amount"), F.lit(0)).cast("decimal(20,2)")
    out = joined.select(
        "order_id",
        F.col("order_amount").alias("header_amount"),
        lines_amount.alias("lines_amount"),
        (F.col("order_amount") - lines_amount).cast("decimal(21,2)").alias("difference"),
        F.coalesce(F.col("_line_count"), F.lit(0)).cast("bigint").alias("line_count"),
    )
    return out.where(F.abs(F.col("difference")) > F.lit(0.01).cast("decimal(3,2)"))


def fact_reconciliation(fact_orders: DataFrame, fact_lines: DataFrame) -> DataFrame:
    """Orders whose fact profit differs from the sum of their line-fact profits."""
    lines = fact_lines.groupBy("order_sk").agg(F.sum("line_profit").alias("_lp"))
    joined = fact_orders.select("order_sk", "order_id", "order_profit").join(
        lines, "order_sk", "left"
    )
    lines_profit = F.coalesce(F.col("_lp"), F.lit(0)).cast("decimal(34,4)")
    out = joined.select(
        "order_sk", "order_id", "order_profit", lines_profit.alias("lines_profit"),
        (F.col("order_profit") - lines_profit).cast("decimal(35,4)").alias("difference"),
    )
    return out.where(F.col("difference") != 0)


def location_hourly_heatmap(orders: DataFrame) -> DataFrame:
    """Orders and revenue per location, weekday and hour, with the share of the location's week.

    Orders are first reduced to one row per location, weekday and hour (at
    most 168 per location), so the per-location share window runs over
    those cells only.
    """
    cells = orders.where(F.col("location_id").isNotNull()).groupBy(
        "location_id", "order_day_of_week", "order_hour"
    ).agg(
        F.count(F.lit(1)).alias("orders"),
        F.sum("order_total").cast("decimal(20,2)").alias("revenue"),
    )
    week = Window.partitionBy("location_id")
    return cells.withColumn("share_of_week", F.col("orders") / F.sum("orders").over(week))


def customer_channel_migration(orders: DataFrame) -> DataFrame:
    """Months in which a loyalty customer's dominant order channel changed.

    The dominant channel of a month is the one with most orders, ties to the
    alphabetically first; each change from the previous active month gives a
    row with both channels. Windows run over one row per customer and month.
    """
    monthly = orders.where(F.col("customer_id").isNotNull()).groupBy(
        "customer_id", _month(F.col("order_timestamp")).alias("month"), "order_channel"
    ).agg(F.count(F.lit(1)).alias("orders"))
    best = Window.partitionBy("customer_id", "month").orderBy(F.col("orders").desc(), "order_channel")
    dominant = monthly.withColumn("_rank", F.row_number().over(best)).where("_rank = 1").select(
        "customer_id", "month", F.col("order_channel").alias("to_channel"),
        F.col("orders").alias("orders_in_channel"),
    )
    history = Window.partitionBy("customer_id").orderBy("month")
    changes = dominant.withColumn("from_channel", F.lag("to_channel").over(history)).withColumn(
        "previous_month", F.lag("month").over(history)
    )
    return changes.where(
        F.col("from_channel").isNotNull() & (F.col("from_channel") != F.col("to_channel"))
    ).select("customer_id", "month", "previous_month", "from_channel", "to_channel",
             "orders_in_channel")
