"""Jobs that plan ahead or recommend: ``(spark, root) -> DataFrame``."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from curbside.operators import assignment, recommendations
from curbside.plans.models import Warehouse

AS_OF = dt.date(2024, 7, 1)


def assign_trucks_to_locations(spark: SparkSession, root: str) -> DataFrame:
    """One location per truck, for the highest expected daily revenue overall."""
    wh = Warehouse.from_folder(spark, root)
    return assignment.assign_trucks(assignment.expected_daily_revenue(
        wh.current_headers, wh.keys_of("dim_truck"), wh.keys_of("dim_location")))


def recommend_items_to_members(spark: SparkSession, root: str, days: int = 30) -> DataFrame:
    """Five new menu items for every loyalty customer, from purchases up to ``days`` before the clock."""
    wh = Warehouse.from_folder(spark, root)
    items = wh.keys_of("dim_menu_item")
    purchases = recommendations.member_purchases(
        wh.current_headers, wh.valid_lines, items, AS_OF - dt.timedelta(days=days))
    return recommendations.recommend_items(purchases, items)
