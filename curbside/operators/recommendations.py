"""Menu items that members are likely to buy next, learned from what they bought.

Purchases are implicit feedback: a bought item is a sign of interest, a missing one is none
of dislike. Alternating least squares learns a few factors for each member and item from it.
A member's preference for an item is the product of their factors. To it comes a share for
how many members buy the item at all, which steadies the choice for members with few orders.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml.recommendation import ALS, ALSModel
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from curbside.functions.literals import ts_lit
from curbside.functions.ranking import positions
from curbside.session import work_dir
from curbside.sources.tables import publish_table


def member_purchases(orders: DataFrame, valid_lines: DataFrame, items: DataFrame, before) -> DataFrame:
    """``customer_id``, ``menu_item_id`` and the number of ``orders`` with it, from orders before ``before``."""
    known = orders.where(F.col("customer_id").isNotNull() & (F.col("order_timestamp") < ts_lit(before)))
    lines = valid_lines.select("order_id", "menu_item_id").join(items.select("menu_item_id"), "menu_item_id", "left_semi")
    return lines.distinct().join(known.select("order_id", "customer_id"), "order_id").groupBy(
        "customer_id", "menu_item_id").agg(F.count(F.lit(1)).alias("orders"))


def numbered(values: DataFrame, key: str) -> DataFrame:
    """Each distinct value of ``key`` with a number from 0, since the learner takes 32-bit ids only."""
    return positions(values.select(key).distinct(), [F.col(key)], name="number").select(
        key, (F.col("number") - 1).cast("int").alias("number"))


def train(purchases: DataFrame, members: DataFrame, items: DataFrame, rank: int, seed: int = 7) -> ALSModel:
    """Factors of all numbered ``members`` and ``items`` that occur in ``purchases``."""
    rated = purchases.join(members.withColumnRenamed("number", "member"), "customer_id").join(
        items.withColumnRenamed("number", "item"), "menu_item_id").select(
        "member", "item", F.log1p("orders").cast("float").alias("interest"))
    learner = ALS(rank=rank, maxIter=8, regParam=0.05, alpha=10.0, implicitPrefs=True, seed=seed,
                  userCol="member", itemCol="item", ratingCol="interest", checkpointInterval=4)
    return learner.fit(rated)


def _best_items(ids: np.ndarray, factors: np.ndarray, share: np.ndarray, count: int):
    """The best ``count`` items of one block for each member, without those bought."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                part = batch.slice(at, 256)
                own = np.array(part.column("features").to_pylist(), np.float32).reshape(part.num_rows, -1)
                score = (own @ factors.T + share).astype(np.float64)
                bought = part.column("bought")
                row = np.repeat(np.arange(part.num_rows), bought.value_lengths().to_numpy())
                item = bought.flatten().to_numpy(zero_copy_only=False)
                place = np.minimum(np.searchsorted(ids, item), len(ids) - 1)
                here = ids[place] == item
                score[row[here], place[here]] = -np.inf
                # A stable order by falling score puts ties in the order of ids.
                best = np.argsort(-score, axis=1, kind="stable")[:, :count]
                row, column = np.repeat(np.arange(part.num_rows), best.shape[1]), best.ravel()
                there = np.isfinite(score[row, column])
                row, column = row[there], column[there]
                yield pa.record_batch({
                    "customer_id": part.column("customer_id").take(pa.array(row)),
                    "menu_item_id": ids[column], "score": score[row, column]})
    return run


def recommend_items(
    purchases: DataFrame, items: DataFrame, count: int = 5, rank: int = 12, popularity: float = 6.0,
    items_together: int = 50_000,
) -> DataFrame:
    """The ``count`` items not bought yet that each member of ``purchases`` is most likely to buy.

    Returns ``customer_id``, ``item_rank`` from 1, ``menu_item_id`` and ``score``, which never rises with the rank. A member
    gets fewer rows only if fewer items are left. ``items`` holds all items on offer, also such that nobody has
    bought. ``popularity`` weighs the share of members who buy an item.

    The model and the recommendations are stored under the job's folder. Members meet ``items_together`` items at a time,
    whose factors every task holds; only each member's best ones of a block are kept.
    """
    folder = work_dir(purchases.sparkSession, "recommendations")
    purchases = publish_table(purchases, f"{folder}/purchases")
    members = publish_table(numbered(purchases, "customer_id"), f"{folder}/members")
    offers = publish_table(numbered(items, "menu_item_id"), f"{folder}/items")
    people, n_items = members.count(), offers.count()
    if not people or not n_items:
        return purchases.sparkSession.createDataFrame([], "customer_id long, item_rank int, menu_item_id long, score double")
    model = train(purchases, members, offers, rank)
    model.write().save(f"{folder}/model")

    bought = purchases.groupBy("customer_id").agg(F.collect_set("menu_item_id").alias("bought"))
    asking = publish_table(members.join(model.userFactors.withColumnRenamed("id", "number"), "number").join(
        bought, "customer_id").select("customer_id", "features", "bought"), f"{folder}/asking")
    buyers = purchases.groupBy("menu_item_id").agg((F.count(F.lit(1)) / F.lit(people)).alias("share"))
    known = publish_table(offers.join(model.itemFactors.withColumnRenamed("id", "number"), "number", "left").join(
        buyers, "menu_item_id", "left").select("number", "menu_item_id", "features", F.coalesce("share", F.lit(0.0)).alias("share")),
        f"{folder}/factors")
    found = None
    for first in range(0, n_items, items_together):
        block = known.where(F.col("number").between(first, first + items_together - 1)).toArrow().sort_by("menu_item_id")
        factors = np.array([f or [0.0] * rank for f in block["features"].to_pylist()], np.float32)
        best = asking.mapInArrow(
            _best_items(block["menu_item_id"].to_numpy(), factors, popularity * block["share"].to_numpy(), count),
            "customer_id long, menu_item_id long, score double")
        found = best if found is None else found.unionByName(best)
    order = Window.partitionBy("customer_id").orderBy(F.desc("score"), "menu_item_id")
    ranked = found.withColumn("item_rank", F.row_number().over(order)).where(F.col("item_rank") <= count)
    return publish_table(ranked.select("customer_id", "item_rank", "menu_item_id", "score"), f"{folder}/recommended")
