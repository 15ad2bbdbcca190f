"""Jobs on how customers return and on subtotals, each with SQL that states its result."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from curbside.operators import discount_effect, location_ranking, order_habits
from curbside.plans.models import Warehouse
from curbside.plans.reference_sql import REFERENCE_SQL
from curbside.session import work_dir
from curbside.sources.tables import publish_table

AS_OF = dt.date(2024, 7, 1)


def days_until_next_order(spark: SparkSession, root: str) -> DataFrame:
    """Share of loyalty customers still waiting after each number of days, per order channel."""
    return order_habits.days_until_next_order(Warehouse.from_folder(spark, root).current_headers, AS_OF)


def sales_subtotals(spark: SparkSession, root: str) -> DataFrame:
    """Sales with subtotals per region, city and truck, monthly and overall."""
    wh = Warehouse.from_folder(spark, root)
    return order_habits.sales_subtotals(wh["int_orders_enriched"], wh["dim_location"])


def rank_locations_by_customer_flow(spark: SparkSession, root: str) -> DataFrame:
    """Locations by how strongly loyalty customers are drawn to them from other locations."""
    wh = Warehouse.from_folder(spark, root)
    orders = wh.current_headers.where("customer_id is not null").join(
        wh.keys_of("dim_location").select("location_id"), "location_id", "left_semi").select(
        "customer_id", "order_id", "order_timestamp", "location_id")
    orders = publish_table(orders, f"{work_dir(spark, 'location-visits')}/orders")
    return location_ranking.rank_locations(orders, location_ranking.customer_moves(orders))


def measure_discount_effect(spark: SparkSession, root: str, days: int = 30) -> DataFrame:
    """Pairs of a discounted and a similar full-price order, and whether each customer came back within ``days``.

    The pairs, the difference in return rates and the balance of the groups are stored as ``pairs``,
    ``effect`` and ``balance`` in one folder.
    """
    folder = work_dir(spark, "discount-effect")
    orders = Warehouse.from_folder(spark, root)["int_orders_enriched"].where("customer_id is not null").select(
        "customer_id", "order_id", "order_timestamp", "discount_percentage", "calculated_order_total", "total_items_ordered")
    traits = publish_table(discount_effect.orders_with_return(
        publish_table(orders, f"{folder}/orders"), AS_OF - dt.timedelta(days=days + 1), days), f"{folder}/traits")
    pairs = publish_table(discount_effect.pair_similar_orders(traits), f"{folder}/pairs")
    publish_table(discount_effect.return_effect(pairs), f"{folder}/effect")
    publish_table(discount_effect.group_balance(traits, pairs), f"{folder}/balance")
    return pairs


WAITS_SQL = f"""
WITH o AS (
  SELECT order_channel, CAST(order_timestamp AS DATE) AS day,
    lead(CAST(order_timestamp AS DATE)) OVER (PARTITION BY customer_id ORDER BY order_timestamp, order_id) AS after
  FROM ({REFERENCE_SQL["int_orders_enriched"]}) e
  WHERE customer_id IS NOT NULL AND order_timestamp < TIMESTAMP '2024-07-01 00:00:00'
),
w AS (
  SELECT order_channel, CAST(coalesce(after, DATE '2024-07-01') - day AS INTEGER) AS days,
    count(after) AS returned, count(*) - count(after) AS still_open
  FROM o GROUP BY ALL
)
SELECT order_channel, days, returned, still_open, at_risk,
  product(1 - returned / at_risk) OVER (PARTITION BY order_channel ORDER BY days) AS share_waiting
FROM (SELECT *, CAST(sum(returned + still_open) OVER (PARTITION BY order_channel ORDER BY days DESC) AS BIGINT) AS at_risk FROM w)
"""

_LEVEL_SQL = """
SELECT '{level}' AS level, {region} AS region_name, {city} AS city_name, {truck} AS truck_id, {month} AS month,
  count(*) AS orders, CAST(sum(order_total) AS DECIMAL(20, 2)) AS revenue,
  CAST(sum(order_profit) AS DECIMAL(38, 4)) AS profit, count(DISTINCT customer_id) AS customers
FROM o GROUP BY ALL
"""
_NO_LEVEL = {"region": "CAST(NULL AS VARCHAR)", "city": "CAST(NULL AS VARCHAR)", "truck": "CAST(NULL AS BIGINT)"}
_GROUPED = {"region": "region_name", "city": "city_name", "truck": "truck_id"}

# Every level is grouped by itself.
SUBTOTALS_SQL = f"""
WITH o AS (
  SELECT e.*, l.region_name, l.city_name, CAST(date_trunc('month', order_timestamp) AS DATE) AS order_month
  FROM ({REFERENCE_SQL["int_orders_enriched"]}) e LEFT JOIN ({REFERENCE_SQL["dim_location"]}) l USING (location_id)
)
""" + " UNION ALL ".join(
    _LEVEL_SQL.format(level=level, month=month, **(_NO_LEVEL | dict(list(_GROUPED.items())[:depth])))
    for depth, level in enumerate(order_habits.LEVELS) for month in ("order_month", "CAST(NULL AS DATE)"))

HABIT_SQL = {"days_until_next_order": WAITS_SQL, "sales_subtotals": SUBTOTALS_SQL}
