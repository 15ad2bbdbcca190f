"""Menu items that customers typically buy one after another, over several orders.

Sequences grow by one item at a time. For each customer who follows a sequence only the
earliest order that completes it is kept: whatever follows any other way of buying it also follows
this one. Only sequences with enough customers are continued, since longer ones never have more.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from curbside.session import work_dir
from curbside.sources.tables import publish_table


def purchases_in_order(baskets: DataFrame, orders: DataFrame) -> DataFrame:
    """``customer_id``, ``menu_item_id`` and ``bought``, the order's place in time, of all known customers' baskets."""
    known = orders.where("customer_id is not null").select(
        "order_id", "customer_id", F.struct("order_timestamp", "order_id").alias("bought"))
    return baskets.join(known, "order_id").select("customer_id", "menu_item_id", "bought")


def item_sequences(purchases: DataFrame, one_in: int = 10) -> DataFrame:
    """Sequences of two or more items that at least one in ``one_in`` of all customers follow.

    Each item must come from a later order than the one before; other orders may lie between, and an item may
    recur. Returns ``items`` joined by `` > ``, ``length``, ``customers``, their ``share`` of all customers, and
    ``continuation``: their share of those who follow the sequence without its last item.
    """
    folder = work_dir(purchases.sparkSession, "sequences")
    purchases = publish_table(purchases, f"{folder}/purchases")
    total = purchases.select("customer_id").distinct().count()
    enough = F.col("customers") * one_in >= total

    def frequent(reached: DataFrame) -> DataFrame:
        counts = reached.groupBy("items").agg(F.count(F.lit(1)).alias("customers"), F.first("before").alias("before"))
        return counts.where(enough)

    item = F.col("menu_item_id").cast("string")
    reached = publish_table(purchases.groupBy("customer_id", item.alias("items")).agg(
        F.min("bought").alias("done")).withColumn("before", F.lit(total).cast("bigint")), f"{folder}/reached")
    kept = publish_table(frequent(reached), f"{folder}/frequent")
    # Only items that are frequent by themselves can continue a sequence.
    steps = publish_table(purchases.join(
        kept.select(F.col("items").cast("bigint").alias("menu_item_id")), "menu_item_id", "left_semi"), f"{folder}/steps")
    levels, length = [], 1
    while kept.count():
        levels.append(kept.withColumn("length", F.lit(length)))
        now = reached.drop("before").join(kept.select("items", F.col("customers").alias("before")), "items")
        longer = F.concat_ws(" > ", "items", item).alias("items")
        reached = publish_table(now.join(steps, "customer_id").where(F.col("bought") > F.col("done")).groupBy(
            "customer_id", longer).agg(F.min("bought").alias("done"), F.first("before").alias("before")), f"{folder}/reached")
        kept, length = publish_table(frequent(reached), f"{folder}/frequent"), length + 1
    levels.append(kept.withColumn("length", F.lit(length)))
    return reduce(DataFrame.unionByName, levels).where("length > 1").select(
        "items", "length", "customers", (F.col("customers") / F.lit(max(total, 1))).alias("share"),
        (F.col("customers") / F.col("before")).alias("continuation"))
