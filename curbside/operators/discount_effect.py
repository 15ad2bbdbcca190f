"""Do discounts bring customers back? Discounted orders against similar full-price ones."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from curbside.functions.literals import date_lit
from curbside.functions.sequences import in_sequence
from curbside.session import work_dir
from curbside.sources.tables import publish_table

# What makes two orders similar.
TRAITS = ("calculated_order_total", "total_items_ordered", "order_hour", "earlier")
_RANGES = 16


def orders_with_return(orders: DataFrame, until, days: int = 30) -> DataFrame:
    """Traits of each loyalty customer's orders up to ``until``, and whether the customer ``returned`` within ``days``."""
    date = F.to_date("order_timestamp")
    wait = F.datediff(F.to_date("following.order_timestamp"), date)
    return in_sequence(orders, ["order_timestamp"]).where(date <= date_lit(until)).select(
        "order_id", F.coalesce(F.col("discount_percentage") > 0, F.lit(False)).alias("discounted"),
        F.coalesce(wait <= days, F.lit(False)).alias("returned"),
        F.col("calculated_order_total").cast("double").alias("calculated_order_total"),
        "total_items_ordered", F.hour("order_timestamp").alias("order_hour"), "earlier")


def _with_propensity(orders: DataFrame, traits: Sequence[str]) -> DataFrame:
    """Add ``propensity``: how likely an order with these traits is to be discounted."""
    assembled = VectorAssembler(inputCols=list(traits), outputCol="_traits").transform(
        orders.withColumn("_label", F.col("discounted").cast("double")))
    model = LogisticRegression(featuresCol="_traits", labelCol="_label", maxIter=30).fit(assembled)
    return model.transform(assembled).select(*orders.columns, vector_to_array("probability")[1].alias("propensity"))


def pair_similar_orders(orders: DataFrame, traits: Sequence[str] = TRAITS, together: int = 100_000) -> DataFrame:
    """Pair each discounted order with a similar full-price order; no order is in two pairs.

    Orders are similar if they have similar traits, and above all if they were about as likely to be discounted. Each
    trait and that propensity are cut into 16 ranges with about as many orders each. Orders that share all their
    ranges are paired at random. Those left over try again with wider ranges, first of the traits and then of the
    propensity, until one range holds everything. So all discounted orders find a partner if there
    are enough full-price ones. Whether a customer returned plays no part.

    A cell of ranges with more than ``together`` orders is dealt at random over several groups, which are paired
    on their own; what random dealing leaves over is paired in the next step.
    """
    result = "discounted_order_id long, full_price_order_id long, discounted_returned boolean, full_price_returned boolean"
    if min(orders.agg(F.count_if("discounted"), F.count_if(~F.col("discounted"))).first()) == 0:
        return orders.sparkSession.createDataFrame([], result)
    folder = work_dir(orders.sparkSession, "similar-orders")
    scored = publish_table(_with_propensity(orders, traits), f"{folder}/propensity")
    measures = [*traits, "propensity"]
    cuts = scored.approxQuantile(measures, [i / _RANGES for i in range(1, _RANGES)], 0.001)
    place = lambda name, bounds: sum(((F.col(name) > b).cast("int") for b in sorted(set(bounds))), F.lit(0))
    left = publish_table(scored.select("order_id", "discounted", "returned", *[
        place(name, bounds).alias(f"_{name}") for name, bounds in zip(measures, cuts)]), f"{folder}/ranges")

    found, widths = [], [1 << i for i in range(_RANGES.bit_length())]
    for step, (wide, wide_propensity) in enumerate([(w, 1) for w in widths] + [(_RANGES, w) for w in widths[1:]]):
        cell = F.struct(*[F.floor(F.col(f"_{t}") / wide) for t in traits], F.floor(F.col("_propensity") / wide_propensity))
        celled = left.withColumn("_cell", F.xxhash64(cell))
        groups = celled.groupBy("_cell").agg(F.ceil(F.count(F.lit(1)) / together).alias("_groups"))
        dealt = celled.join(groups, "_cell").withColumn("_group", F.pmod(F.xxhash64("order_id"), F.col("_groups")))
        group = ["_cell", "_group"]
        fits = dealt.groupBy(*group).agg(
            F.least(F.count_if("discounted"), F.count_if(~F.col("discounted"))).alias("_pairs"))
        # Another hash than the one that deals the groups.
        turn = F.row_number().over(
            Window.partitionBy(*group, "discounted").orderBy(F.xxhash64("order_id", F.lit(step)), "order_id"))
        placed = publish_table(dealt.withColumn("_turn", turn).join(fits, group), f"{folder}/step-{step}")
        one = lambda column, side: F.max(F.when(side, F.col(column)))
        discounted, full = F.col("discounted"), ~F.col("discounted")
        found.append(placed.where("_turn <= _pairs").groupBy(*group, "_turn").agg(
            one("order_id", discounted).alias("discounted_order_id"), one("order_id", full).alias("full_price_order_id"),
            one("returned", discounted).alias("discounted_returned"), one("returned", full).alias("full_price_returned"),
        ).drop(*group, "_turn"))
        left = placed.where("_turn > _pairs").select(*left.columns)
    return reduce(DataFrame.unionByName, found)


def return_effect(pairs: DataFrame) -> DataFrame:
    """Return rates of both groups and their difference, with its 95% confidence interval, in one row."""
    a, b = (F.col(c).cast("double") for c in ("discounted_returned", "full_price_returned"))
    margin = 1.96 * F.stddev(a - b) / F.sqrt(F.count(F.lit(1)))
    return pairs.agg(
        F.count(F.lit(1)).alias("pairs"), F.avg(a).alias("discounted_rate"), F.avg(b).alias("full_price_rate"),
        F.avg(a - b).alias("difference"), (F.avg(a - b) - margin).alias("low"), (F.avg(a - b) + margin).alias("high"))


def group_balance(orders: DataFrame, pairs: DataFrame, traits: Sequence[str] = TRAITS) -> DataFrame:
    """Per trait, how far discounted orders lie above full-price ones before and after pairing.

    The unit is the trait's standard deviation over all orders.
    """
    paired = pairs.select(F.explode(F.array("discounted_order_id", "full_price_order_id")).alias("order_id"), F.lit(True).alias("_in"))
    marked = orders.join(paired, "order_id", "left")
    side = lambda trait, own, also: F.avg(F.when(own & also, F.col(trait)))
    gap = lambda trait, also: (
        side(trait, F.col("discounted"), also) - side(trait, ~F.col("discounted"), also)) / F.stddev(trait)
    report = marked.agg(F.array(*[
        F.struct(F.lit(t).alias("trait"), gap(t, F.lit(True)).alias("before"), gap(t, F.col("_in")).alias("after"))
        for t in traits]).alias("rows"))
    return report.select(F.inline("rows"))
