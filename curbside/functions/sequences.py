"""Each customer's orders in sequence, also where one customer has very many."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def in_sequence(orders: DataFrame, of_next: Sequence[str]) -> DataFrame:
    """Add ``earlier``, the number of the customer's earlier orders, and ``following``.

    ``following`` holds the columns ``of_next`` of the customer's next order and is null after the last one. Orders
    follow each other by ``order_timestamp``, then ``order_id``, and all have a customer and a time. They are put
    in sequence within each day first and the days after that, so no task sorts all orders of one customer.
    ``orders`` is read twice, so it should be a stored table.
    """
    dated = orders.withColumn("_day", F.to_date("order_timestamp"))
    inside = Window.partitionBy("customer_id", "_day").orderBy("order_timestamp", "order_id")
    placed = dated.withColumn("_place", F.row_number().over(inside) - 1).withColumn(
        "_next", F.lead(F.struct(*of_next)).over(inside))
    days = dated.groupBy("customer_id", "_day").agg(
        F.count(F.lit(1)).alias("_orders"),
        F.min_by(F.struct(*of_next), F.struct("order_timestamp", "order_id")).alias("_first"))
    across = Window.partitionBy("customer_id").orderBy("_day")
    before = F.sum("_orders").over(across.rowsBetween(Window.unboundedPreceding, -1))
    days = days.select(
        "customer_id", "_day", F.coalesce(before, F.lit(0)).alias("_before"), F.lead("_first").over(across).alias("_later"))
    return placed.join(days, ["customer_id", "_day"]).select(
        *orders.columns, (F.col("_before") + F.col("_place")).alias("earlier"),
        F.coalesce("_next", "_later").alias("following"))
