"""How customers come back, and what all orders add up to on every level."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from curbside.functions.keys import left_lookup
from curbside.functions.literals import date_lit


def days_until_next_order(orders: DataFrame, as_of) -> DataFrame:
    """Per channel, how many customers still wait after each number of days (a product-limit curve).

    Every order of a known customer starts a wait for that customer's next one, counted in days between the
    dates. The last wait of each customer is open and lasts until ``as_of``: it counts among those at risk as
    long as it is known to last. One row per ``order_channel`` and ``days`` that a wait of it lasts.

    Only the last order of a day waits for another day, so customers with very many orders are
    reduced to their days before their orders are put in sequence.
    """
    known = orders.where(F.col("customer_id").isNotNull() & (F.to_date("order_timestamp") < date_lit(as_of)))
    last = F.max(F.struct("order_timestamp", "order_id", "order_channel")).alias("last")
    # Two steps, so that a busy day of one customer is counted in many tasks first.
    counted = known.groupBy("customer_id", F.to_date("order_timestamp").alias("day"), "order_channel").agg(
        F.count(F.lit(1)).alias("orders"), last)
    days = counted.groupBy("customer_id", "day").agg(F.max("last")["order_channel"].alias("order_channel"))
    after = F.lead("day").over(Window.partitionBy("customer_id").orderBy("day"))
    long = days.withColumn("after", after).select(
        "order_channel", F.datediff(F.coalesce("after", date_lit(as_of)), "day").alias("days"),
        F.col("after").isNotNull().cast("bigint").alias("returned"), F.col("after").isNull().cast("bigint").alias("still_open"))
    # All other orders were followed by one on the same day.
    same_day = counted.select("order_channel", "orders").unionByName(
        days.select("order_channel", F.lit(-1).cast("bigint").alias("orders")))
    same_day = same_day.groupBy("order_channel").agg(F.sum("orders").alias("returned")).where("returned > 0").select(
        "order_channel", F.lit(0).alias("days"), "returned", F.lit(0).cast("bigint").alias("still_open"))
    waits = long.unionByName(same_day).groupBy("order_channel", "days").agg(
        F.sum("returned").alias("returned"), F.sum("still_open").alias("still_open"))
    channel = Window.partitionBy("order_channel")
    at_risk = F.sum(F.col("returned") + F.col("still_open")).over(channel.orderBy(F.desc("days")))
    share = F.product(1 - F.col("returned") / F.col("at_risk")).over(channel.orderBy("days"))
    return waits.withColumn("at_risk", at_risk).select(
        "order_channel", "days", "at_risk", "returned", "still_open", share.alias("share_waiting"))


# Columns that each level of subtotals groups by.
LEVELS = {
    "total": [],
    "region": ["region_name"],
    "city": ["region_name", "city_name"],
    "truck": ["region_name", "city_name", "truck_id"],
}


def sales_subtotals(orders: DataFrame, locations: DataFrame) -> DataFrame:
    """Orders, revenue, profit and distinct customers per level, for each month and for all months together.

    ``level`` tells a subtotal from a group whose region or city is null, as for unknown locations. The rows of all
    months have no ``month``; orders without a date count in them only. Orders are first added up per customer,
    truck and month, and all levels are then grouped in one pass.
    """
    places = locations.select("location_id", "region_name", "city_name")
    month = F.trunc("order_timestamp", "month").alias("month")
    placed = left_lookup(orders, places, "location_id", spread_by="order_id")
    finest = placed.groupBy(*LEVELS["truck"], month, "customer_id").agg(
        F.count(F.lit(1)).alias("orders"), F.sum("order_total").alias("revenue"), F.sum("order_profit").alias("profit"))
    sets = [[F.col(c) for c in [*columns, *when]] for columns in LEVELS.values() for when in ([], ["month"])]
    keys = [*LEVELS["truck"], "month"]
    grouped = finest.groupingSets(sets, *keys).agg(
        F.sum("orders").alias("orders"), F.sum("revenue").cast("decimal(20,2)").alias("revenue"),
        F.sum("profit").cast("decimal(38,4)").alias("profit"), F.count_distinct("customer_id").alias("customers"),
        *[F.grouping(c).alias(f"_{c}") for c in keys])
    level = F.when(F.col("_region_name") == 1, "total").when(F.col("_city_name") == 1, "region").when(
        F.col("_truck_id") == 1, "city").otherwise("truck")
    dated = (F.col("_month") == 1) | F.col("month").isNotNull()
    return grouped.where(dated & (F.col("orders") > 0)).select(
        level.alias("level"), *keys, "orders", "revenue", "profit", "customers")
