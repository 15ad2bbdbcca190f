"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from curbside.session import ensure_checkpoint_dir


def connected_components(edges: DataFrame) -> DataFrame:
    """``node`` and ``component`` (its smallest node) for every node of ``edges``.

    ``edges`` has two columns of one orderable type; loops, repeats and null
    ends are allowed, and a node whose only edges are loops is left out. Rounds
    alternate two steps. The first links the larger neighbours of each node to
    the smallest one, the second does so with its smaller neighbours. Each
    round shortens paths by about half, so the number of rounds grows with the
    logarithm of the longest one. Rounds end when the edges stay the same. Each
    round's edges are checkpointed, which keeps plans short and lets a round
    survive lost executors.
    """
    ensure_checkpoint_dir(edges.sparkSession)
    a, b = edges.columns
    pairs = _downward(edges.select(F.col(a).alias("u"), F.col(b).alias("v"))).checkpoint()
    state = _fingerprint(pairs)
    while True:
        both = pairs.unionByName(pairs.select(F.col("v").alias("u"), F.col("u").alias("v")))
        least = both.groupBy("u").agg(F.min("v").alias("_m"))
        least = least.select("u", F.least("u", "_m").alias("m"))
        linked = both.where("v > u").join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v"))
        linked = _downward(linked)
        lowest = linked.groupBy("u").agg(F.min("v").alias("m"))
        moved = linked.join(lowest, "u").where("v > m").select(F.col("v").alias("u"), F.col("m").alias("v"))
        pairs = _downward(moved.unionByName(lowest.withColumnRenamed("m", "v"))).checkpoint()
        before, state = state, _fingerprint(pairs)
        if state == before:
            break
    roots = pairs.select("v").distinct().select(F.col("v").alias("node"), F.col("v").alias("component"))
    return pairs.select(F.col("u").alias("node"), F.col("v").alias("component")).unionByName(roots)


def _downward(pairs: DataFrame) -> DataFrame:
    """Distinct edges, each from its larger to its smaller end, without loops."""
    return pairs.where("u <> v").select(
        F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v")
    ).distinct()


def _fingerprint(pairs: DataFrame) -> tuple:
    """A count and an order-free checksum that tell whether two edge tables are the same."""
    return tuple(pairs.agg(F.count(F.lit(1)), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first())
