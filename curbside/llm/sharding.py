"""Balanced shards by longest-processing-time scheduling.

Documents with equal texts form a group that must stay together. Groups are
given out by size, the largest first, each to the shard with the least bytes
so far, which a heap holds on top.

The driver never sees all groups. A group is scheduled by itself only if it
holds at least one part in ``grain`` of a shard's fair share, so there are at
most ``shards * grain`` such groups. All smaller ones are first gathered, by the
hash of their text, into as many bundles, and bundles are scheduled like groups.
"""

from __future__ import annotations

import heapq

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from curbside.functions.ranking import positions


def least_loaded(sizes: list[tuple[int, object]], shards: int) -> dict[object, int]:
    """Give (size, name) units, the largest first, to the shard with the least so far."""
    heap = [(0, shard) for shard in range(shards)]
    placed = {}
    for size, name in sorted(sizes, key=lambda unit: (-unit[0], str(unit[1]))):
        load, shard = heapq.heappop(heap)
        placed[name] = shard
        heapq.heappush(heap, (load + size, shard))
    return placed


def balanced_shards(
    docs: DataFrame, shards: int = 8, grain: int = 1024, doc_id: str = "doc_id", text: str = "text"
) -> DataFrame:
    """Put all documents into ``shards`` of nearly equal size; equal texts share a shard.

    Returns one row per input row: ``doc_id``, ``size`` (UTF-8 bytes and one),
    ``text_crc32``, ``shard`` (from 0) and ``slot`` (the row's place in its shard
    by doc_id, gapless from 0). A null text counts as an empty one, a null
    doc_id comes first, repeated rows each get a slot, and an empty table gives
    an empty result. A group above a shard's fair share has a shard of its own,
    which is then larger than the others.
    """
    body = F.coalesce(F.col(text), F.lit("")).cast("binary")
    sized = docs.select(
        F.col(doc_id).alias("doc_id"), (F.octet_length(body) + 1).cast("long").alias("size"),
        F.crc32(body).alias("text_crc32"), F.md5(body).alias("_group"),
    )
    bundles = shards * grain
    groups = sized.groupBy("_group").agg(F.sum("size").alias("_size"))
    total = sized.agg(F.sum("size")).first()[0] or 0
    own = F.col("_size") * bundles >= total
    units = groups.withColumn("_bundle", _bundle("_group", bundles)).groupBy(
        F.when(own, F.col("_group")).alias("_own"), F.when(~own, F.col("_bundle")).alias("_bundle")
    ).agg(F.sum("_size").alias("_size"))
    # At most shards * grain groups and as many bundles.
    placed = least_loaded([(u["_size"], (u["_own"], u["_bundle"])) for u in units.collect()], shards)
    spark = docs.sparkSession
    alone = spark.createDataFrame(
        [(name, shard) for (name, _), shard in placed.items() if name], "_group string, _alone int")
    together = spark.createDataFrame(
        [(bundle, shard) for (name, bundle), shard in placed.items() if not name], "_bundle long, _with int")
    out = sized.withColumn("_bundle", _bundle("_group", bundles))
    out = out.join(F.broadcast(alone), "_group", "left").join(F.broadcast(together), "_bundle", "left")
    out = out.select("doc_id", "size", "text_crc32", F.coalesce("_alone", "_with").alias("shard"))
    order = [F.col("doc_id").asc_nulls_first(), F.col("text_crc32"), F.col("size")]
    return positions(out, order, ["shard"], "slot").withColumn("slot", F.col("slot") - 1)


def _bundle(group: str, bundles: int):
    return F.pmod(F.xxhash64(group), F.lit(bundles)).cast("long")


def shard_assignment(spark, root: str) -> DataFrame:
    """The documents of ``root`` in eight shards of nearly equal bytes."""
    out = balanced_shards(spark.read.parquet(f"{root}/documents.parquet"))
    return out.select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard",
        F.col("slot").cast("long").alias("slot"), F.lit(None).cast("int").alias("grown_shard"),
    )
