"""Menu analytics over baskets and daily sales: item affinity and demand forecast."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def basket_items(orders: DataFrame, valid_lines: DataFrame, dim_items: DataFrame) -> DataFrame:
    """Distinct (order, item) pairs of current orders, items limited to the menu dimension."""
    return (
        valid_lines.select("order_id", "menu_item_id")
        .join(orders.select("order_id"), "order_id", "left_semi")
        .join(dim_items.select("menu_item_id"), "menu_item_id", "left_semi")
        .distinct()
    )


def item_pair_affinity(baskets: DataFrame, min_support: int = 20, together: int = 64) -> DataFrame:
    """Support, confidence and lift of items bought together, both directions.

    A pair can only reach ``min_support`` when each item alone does, so
    baskets are first cut to frequent items; each unordered pair is counted
    once (a < b) and mirrored at the end. A basket meets itself in one task
    for every ``together`` of its items, so very large baskets are split. ``baskets``
    is read several times and should be a stored table.
    """
    item_counts = baskets.groupBy("menu_item_id").agg(F.count(F.lit(1)).alias("n"))
    total_baskets = baskets.select("order_id").distinct().count()
    frequent = item_counts.where(F.col("n") >= min_support)
    kept = baskets.join(frequent.select("menu_item_id"), "menu_item_id", "left_semi")
    sizes = kept.groupBy("order_id").agg(F.ceil(F.count(F.lit(1)) / together).cast("int").alias("_parts"))
    split = kept.join(sizes.where("_parts > 1"), "order_id", "left").withColumn("_parts", F.coalesce("_parts", F.lit(1)))
    a = split.select("order_id", F.col("menu_item_id").alias("item_a"),
                     F.pmod(F.xxhash64("menu_item_id"), F.col("_parts")).cast("int").alias("_part"))
    b = split.select("order_id", F.col("menu_item_id").alias("item_b"),
                     F.explode(F.sequence(F.lit(0), F.col("_parts") - 1)).alias("_part"))
    pairs = (
        a.join(b, ["order_id", "_part"])
        .where(F.col("item_a") < F.col("item_b"))
        .groupBy("item_a", "item_b")
        .agg(F.count(F.lit(1)).alias("support"))
        .where(F.col("support") >= min_support)
    )
    both = pairs.unionByName(
        pairs.select(F.col("item_b").alias("item_a"), F.col("item_a").alias("item_b"), "support")
    )
    na = item_counts.select(F.col("menu_item_id").alias("item_a"), F.col("n").alias("n_a"))
    nb = item_counts.select(F.col("menu_item_id").alias("item_b"), F.col("n").alias("n_b"))
    scored = both.join(na, "item_a").join(nb, "item_b")
    return scored.select(
        "item_a",
        "item_b",
        F.col("support").cast("bigint").alias("support"),
        (F.col("support") / F.col("n_a")).alias("confidence"),
        (F.col("support") * F.lit(float(total_baskets)) / (F.col("n_a") * F.col("n_b"))).alias("lift"),
    )


def daily_item_units(
    orders: DataFrame, valid_lines: DataFrame, items: DataFrame
) -> DataFrame:
    """Units and revenue per menu item, brand and order date."""
    dated = valid_lines.select("order_id", "menu_item_id", "quantity", "net_line_total").join(
        orders.select("order_id", F.to_date("order_timestamp").alias("sales_date")), "order_id"
    )
    branded = dated.join(items.select("menu_item_id", "truck_brand_name"), "menu_item_id", "left")
    return branded.groupBy("menu_item_id", "truck_brand_name", "sales_date").agg(
        F.sum("quantity").cast("bigint").alias("units"),
        F.sum("net_line_total").alias("revenue"),
    )


def daily_item_demand_forecast(
    daily: DataFrame, history_end: dt.date, horizon_days: int = 14,
    slow_days: int = 42, fast_days: int = 14, steadying_units: float = 5.0,
) -> DataFrame:
    """Seasonal forecast of daily units per item and brand for the next ``horizon_days``.

    For each weekday the forecast is the item's mean units on that weekday over its
    whole history, in which a day counts half as much as one ``slow_days`` later. It is
    scaled by the trend: the same mean over all weekdays with the shorter half-life
    ``fast_days``, against the slow one. ``steadying_units`` is added to both sides of that
    ratio, which keeps items with few sales near 1. Days without sales since an
    item's first one count as zero.
    """
    end = F.lit(str(history_end)).cast("date")
    sold = daily.where(F.col("sales_date") <= end)
    # Each item has one brand (its current menu row), so the item is the key.
    brands = daily.select("menu_item_id", "truck_brand_name").distinct()
    age = F.datediff(end, F.col("sales_date"))
    slow, fast = (F.pow(F.lit(0.5), age / days) for days in (slow_days, fast_days))
    weekday = F.dayofweek("sales_date").alias("_dow")
    units = sold.groupBy("menu_item_id", weekday).agg(
        F.sum(slow * F.col("units")).alias("_slow"), F.sum(fast * F.col("units")).alias("_fast"))
    # The weights of all days since the first sale, sold or not: one row per item and day.
    days = sold.groupBy("menu_item_id").agg(F.min("sales_date").alias("_first")).select(
        "menu_item_id", F.explode(F.sequence("_first", end)).alias("sales_date"))
    weights = days.groupBy("menu_item_id", weekday).agg(
        F.sum(slow).alias("_slow_days"), F.sum(fast).alias("_fast_days"))
    seasonal = weights.join(units, ["menu_item_id", "_dow"], "left").fillna(0.0, ["_slow", "_fast"])
    total = lambda c: F.sum(c).over(Window.partitionBy("menu_item_id"))
    level = lambda c: total(c) / total(f"{c}_days") * 7 + steadying_units
    seasonal = seasonal.select(
        "menu_item_id", "_dow", (F.col("_slow") / F.col("_slow_days")).alias("weekday_mean_units"),
        (level("_fast") / level("_slow")).alias("trend_factor"))
    future = brands.withColumn(
        "forecast_date", F.explode(F.sequence(F.date_add(end, 1), F.date_add(end, horizon_days)))
    ).withColumn("_dow", F.dayofweek("forecast_date"))
    out = future.join(seasonal, ["menu_item_id", "_dow"], "left")
    # An item first sold less than a week ago has no past day for some weekdays.
    mean = F.coalesce(F.col("weekday_mean_units"), F.lit(0.0))
    factor = F.coalesce(F.col("trend_factor"), F.lit(1.0))
    return out.select(
        "menu_item_id", "truck_brand_name", "forecast_date",
        (mean * factor).alias("forecast_units"),
        mean.alias("weekday_mean_units"),
        factor.alias("trend_factor"),
    )
