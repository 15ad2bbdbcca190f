"""Near-duplicates by SimHash fingerprints, found with vantage-point trees.

Fingerprints that differ in at most ``distance`` of 64 bits are linked. For
three bits or so in 64, almost all fingerprints lie about half the bits away from
any vantage point, so a tree over the whole corpus would prune next to nothing.
Fingerprints are therefore cut into ``distance + spare`` bands first: two linked
ones agree on at least ``spare`` of them, so the search runs within fingerprints
that share such a choice of bands, and no link is lost. There, shards are
rings of Hamming distance from a fixed vantage point; the fingerprints near
a ring's edge also go to the next ring. Each task then searches its shards with
vantage-point trees, which triangle bounds prune.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from curbside.functions.components import connected_components
from curbside.llm.texts import as_bytes, blocks, few_rows_at_once, lower_ascii, stored, whole_groups

# Any fixed value serves as the vantage point of all rings.
VANTAGE = 0x5A17C3E96B3D0F28
LEAF = 16
_SLICE = 100_000


def fingerprint(text: bytes, words: int) -> int:
    """Majority bits of the XXH64 hashes (seed 42) of all shingles of ``words`` words."""
    found = text.split()
    if not found:
        return 0
    joined = b" ".join(found)
    starts = [0]
    for word in found:
        starts.append(starts[-1] + len(word) + 1)
    last = starts[words:] if len(found) >= words else starts[-1:]
    hashes = np.array([xxhash.xxh64_intdigest(joined[a : b - 1], 42) for a, b in zip(starts, last)], ">u8")
    ones = np.zeros(64, np.int64)
    for at in range(0, len(hashes), _SLICE):
        part = hashes[at : at + _SLICE]
        ones += np.unpackbits(part.view(np.uint8)).reshape(len(part), 64).sum(0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > len(hashes)).tobytes(), "big", signed=True)


def simhash_fingerprints(docs: DataFrame, words: int = 3, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``doc_id`` and the 64-bit ``fingerprint`` (as a signed long) of every row.

    Texts are compared with A-Z in lower case. A text of fewer than ``words``
    words is one shingle; one without words, or null, has fingerprint zero.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches):
            data, at = as_bytes(block.column("text"))
            whole = lower_ascii(data).tobytes()
            marks = [fingerprint(whole[a:b], words) for a, b in zip(at[:-1].tolist(), at[1:].tolist())]
            yield pa.record_batch({"doc_id": block.column("doc_id"), "fingerprint": pa.array(marks, pa.int64())})

    docs = few_rows_at_once(docs).select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.mapInArrow(run, f"doc_id {kind}, fingerprint long")


def _shards(mark: Column, distance: int, spare: int) -> Column:
    """Every shard in which a fingerprint is searched: bands in common, and a ring."""
    bands = distance + spare
    edges = [64 * i // bands for i in range(bands + 1)]
    masks = [sum((1 << edges[i + 1]) - (1 << edges[i]) for i in chosen)
             for chosen in combinations(range(bands), spare)]
    signed = [m - (1 << 64) if m >> 63 else m for m in masks]
    width = 2 * (distance + 1)
    away = F.bit_count(mark.bitwiseXOR(F.lit(VANTAGE)))
    ring = lambda extra: F.floor((away + extra) / width).cast("int")
    keys = [F.xxhash64(F.lit(n), mark.bitwiseAND(F.lit(m)), r)
            for n, m in enumerate(signed) for r in (ring(0), ring(distance))]
    return F.array_distinct(F.array(*keys))


def _near(marks: np.ndarray, distance: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Index pairs within ``distance``: a vantage-point tree with brute force in its leaves.

    Both halves of a split take in the fingerprints near the border, so that each
    pair is together in one of them: by the triangle inequality, the distances of
    two linked fingerprints from the vantage point differ by ``distance`` at most.
    """
    todo = [np.arange(len(marks))]
    while todo:
        own = todo.pop()
        if len(own) > LEAF * 4:
            away = np.bitwise_count(marks[own] ^ marks[own[0]]).astype(np.int64)
            border = int(np.median(away))
            inner, outer = own[away <= border], own[away > border - distance]
            if max(len(inner), len(outer)) < 0.9 * len(own):
                todo += [inner, outer]
                continue
        for at in range(0, len(own), 256):
            i, j = np.nonzero(np.bitwise_count(marks[own[at : at + 256], None] ^ marks[own[at:]]) <= distance)
            yield own[at + i[i < j]], own[at + j[i < j]]


def _forest(marks: np.ndarray, distance: int) -> Iterator[tuple[int, int]]:
    """Links that join what ``distance`` joins, at most one fewer than there are fingerprints."""
    label = np.arange(len(marks))
    for i, j in _near(marks, distance):
        while len(i):
            apart = label[i] != label[j]
            i, j = i[apart], j[apart]
            if len(i):
                yield i[0], j[0]
                label[label == label[j[0]]] = label[i[0]]


def _link(distance: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches, "shard"):
            shard, signed = (table.column(c).to_numpy() for c in ("shard", "fingerprint"))
            marks = signed.view(np.uint64)
            first = np.flatnonzero(np.r_[True, shard[1:] != shard[:-1]])
            size = np.diff(np.r_[first, len(shard)])
            small = np.repeat(size <= LEAF, size)
            pairs = []
            # Shards of a few fingerprints are single leaves, compared all at once.
            for step in range(1, LEAF):
                i = np.flatnonzero(small[:-step] & (shard[:-step] == shard[step:]))
                i = i[np.bitwise_count(marks[i] ^ marks[i + step]) <= distance]
                pairs.append(np.stack([i, i + step], 1))
            for at, n in zip(first[size > LEAF].tolist(), size[size > LEAF].tolist()):
                links = list(_forest(marks[at : at + n], distance))
                pairs.append(np.array(links, int).reshape(-1, 2) + at)
            i, j = np.concatenate(pairs).T
            yield pa.record_batch([pa.array(signed[i]), pa.array(signed[j])], names=["a", "b"])
    return run


def near_duplicate_groups(
    docs: DataFrame, words: int = 3, distance: int = 3, spare: int = 1,
    doc_id: str = "doc_id", text: str = "text",
) -> DataFrame:
    """``doc_id``, ``fingerprint`` and ``component_id`` of every row.

    ``component_id`` is the smallest doc_id that can be reached over links between
    fingerprints with at most ``distance`` differing bits. Equal fingerprints, those
    of empty texts among them, are linked and searched only once. A null doc_id is
    never a component's name unless all of its ids are null. Repeated rows each get
    a row. ``spare`` raises the number of agreeing bands, and with it the selectivity
    and the number of copies of each fingerprint: 1 suits up to some ten million
    fingerprints, 2 and 3 suit far more.
    """
    marked = stored(simhash_fingerprints(docs, words, doc_id, text), "fingerprints")
    distinct = marked.groupBy("fingerprint").agg(F.min("doc_id").alias("first"))
    spread = distinct.select("fingerprint", F.explode(_shards(F.col("fingerprint"), distance, spare)).alias("shard"))
    links = spread.repartition("shard").sortWithinPartitions("shard").mapInArrow(_link(distance), "a long, b long")
    joined = connected_components(links).withColumnRenamed("node", "fingerprint")
    member = distinct.join(joined, "fingerprint", "left").withColumn(
        "component", F.coalesce("component", "fingerprint"))
    named = member.groupBy("component").agg(F.min("first").alias("component_id"))
    names = member.select("fingerprint", "component").join(named, "component").drop("component")
    return marked.join(names, "fingerprint").select("doc_id", "fingerprint", "component_id")


def near_duplicate_components(spark, root: str) -> DataFrame:
    """Fingerprint and near-duplicate component of every document of ``root``."""
    found = near_duplicate_groups(spark.read.parquet(f"{root}/documents.parquet"))
    return found.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))
