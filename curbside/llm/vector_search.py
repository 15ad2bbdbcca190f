"""Exact nearest vectors by inner product, with block-at-a-time pruning.

Vectors are terms with weights: dimension j is a term, its component the weight.
The table is cut into blocks. Each keeps its vectors as a forward index and the
largest and smallest weight of every term. For a query, the sum over terms of the
most that a block can add bounds the score of every vector in it.

Each query visits its blocks in the order of their bounds: first the best ones, which
yields a k-th score, then only those whose bound reaches it. Blocks hold vectors
near one of a sample of pivots, which makes bounds tight, but results never
depend on how vectors are dealt out.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from curbside.llm.texts import stored

_HIT = "query_id long, vec_id long, score long"
_LEAST = np.iinfo(np.int64).min // 2


def scaled(vector: Column, scale: int) -> Column:
    """Components as whole numbers: ``floor(scale * x)`` in double precision."""
    return F.transform(vector, lambda x: F.floor(x.cast("double") * scale).cast("long"))


def _usable(vector: Column) -> Column:
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf"))
    return F.coalesce(F.forall(vector, lambda x: finite(x.cast("double"))), F.lit(False))


def _matrix(column: pa.ChunkedArray | pa.Array, width: int) -> np.ndarray:
    """Lists as rows of one array; shorter lists are filled up with zeros."""
    lists = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    lengths = np.diff(lists.offsets.to_numpy())
    out = np.zeros((len(lists), width), np.int64)
    out[np.arange(width) < lengths[:, None]] = lists.flatten().to_numpy()
    return out


def _products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Exact inner products of all rows: in doubles where every sum fits one, else in integers."""
    most = float(np.abs(a).max(initial=0)) * float(np.abs(b).max(initial=0)) * max(a.shape[1], 1)
    if most < 2**53:
        return (a.astype(np.float64) @ b.T.astype(np.float64)).astype(np.int64)
    return a @ b.T


def _choose_pivot(pivots: np.ndarray):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = _products(_matrix(batch.column("vector"), pivots.shape[1]), pivots)
            found = scores.argmax(1) if len(pivots) else np.zeros(batch.num_rows)
            found = pa.array(found.astype(np.int32))
            yield pa.record_batch([*batch.columns, found], names=[*batch.schema.names, "pivot"])
    return run


def _score_block(k: int, width: int):
    """Each query's best ``k`` of one block's vectors."""
    def run(queries: pa.Table, vectors: pa.Table) -> pa.Table:
        ids = vectors["vec_id"].to_numpy()
        order = np.argsort(ids, kind="stable")
        ids, index = ids[order], _matrix(vectors["vector"], width)[order]
        out = [(np.zeros(0, np.int64),) * 3]
        for at in range(0, len(queries) if len(ids) else 0, 256):
            part = queries.slice(at, 256)
            query, least = part["query_id"].to_numpy(), part["least"].to_numpy()
            scores = _products(_matrix(part["query"], width), index)
            allowed = (ids != query[:, None]) & (scores >= least[:, None])
            ranked = np.where(allowed, scores, _LEAST)
            # Equal scores go by smaller id: a stable sort keeps the ids' order.
            best = np.argsort(-ranked, axis=1, kind="stable")[:, :k]
            row = np.repeat(np.arange(len(query)), best.shape[1])
            best = best.ravel()
            kept = allowed[row, best]
            out.append((query[row[kept]], ids[best[kept]], scores[row[kept], best[kept]]))
        return pa.table(dict(zip(("query_id", "vec_id", "score"), map(np.concatenate, zip(*out)))))
    return run


def _best(hits: DataFrame, k: int) -> DataFrame:
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return hits.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def _choose_blocks(most: np.ndarray, least: np.ndarray, first: int, again: bool):
    """The blocks that a query visits: its ``first`` best ones, or ``again`` all others that can still add."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            query = _matrix(batch.column("query"), most.shape[1])
            bound = _products(np.maximum(query, 0), most) + _products(np.minimum(query, 0), least)
            order = np.argsort(-bound, axis=1, kind="stable")
            kth = batch.column("least").to_numpy()
            wanted = np.zeros(bound.shape, bool)
            if again:
                np.put_along_axis(wanted, order[:, first:], True, 1)
                wanted &= bound >= kth[:, None]
            else:
                np.put_along_axis(wanted, order[:, :first], True, 1)
            row, block = np.nonzero(wanted)
            row = pa.array(row)
            yield pa.record_batch([*(c.take(row) for c in batch.columns), pa.array(block.astype(np.int32))],
                                  names=[*batch.schema.names, "block"])
    return run


def top_k(
    vectors: DataFrame, queries: Column, k: int = 5, scale: int = 256, vec_id: str = "vec_id",
    vector: str = "embedding", pivots: int = 64, block_rows: int = 4096, most_blocks: int = 8192,
    first_blocks: int = 2, queries_together: int = 50_000,
) -> DataFrame:
    """The ``k`` vectors with the highest inner product for every row where ``queries`` holds.

    Components are compared as ``floor(scale * x)``. Returns ``query_id``, ``rank`` (from 1),
    ``vec_id`` and ``score``; equal scores go by smaller id. A query never finds rows with
    its own id, and a query that comes twice is answered once. Vectors that are null or
    hold a null or non-finite component take no part, nor do rows without an id; shorter
    vectors count as filled up with zeros. A repeated row is found once for each copy,
    and an empty table gives an empty result.

    The ``pivots`` vectors with the smallest id hashes shape the blocks. Blocks have
    about ``block_rows`` rows, or more once there would be over ``most_blocks`` of them,
    since every task holds the bounds of all blocks. Each query visits
    ``first_blocks`` of them to begin with. A block meets ``queries_together`` queries at once.
    """
    rows = vectors.where(F.col(vec_id).isNotNull() & _usable(F.col(vector))).select(
        F.col(vec_id).alias("vec_id"), scaled(F.col(vector), scale).alias("vector"), queries.alias("asks"))
    sample = rows.select("vec_id", "vector").orderBy(F.xxhash64("vec_id"), "vec_id").limit(pivots).toArrow()
    width, total, asking = rows.agg(F.max(F.size("vector")), F.count(F.lit(1)), F.count_if("asks")).first()
    width = width or 0
    near = stored(rows.mapInArrow(
        _choose_pivot(_matrix(sample["vector"], width)),
        "vec_id long, vector array<long>, asks boolean, pivot int"), "near-pivots")
    # A pivot with many vectors gets many blocks. There is one count for each pivot.
    size = max(block_rows, -(-total // most_blocks))
    counts = {r["pivot"]: r["count"] for r in near.groupBy("pivot").count().collect()}
    parts = [-(-counts.get(p, 0) // size) for p in range(max(pivots, 1))]
    before = np.cumsum([0, *parts]).tolist()
    per_pivot = lambda values: F.element_at(F.array(*map(F.lit, values)), F.col("pivot") + 1)
    part = F.pmod(F.xxhash64("vec_id"), F.greatest(per_pivot(parts), F.lit(1)))
    near = near.withColumn("block", (per_pivot(before[:-1]) + part).cast("int"))

    term = lambda j: F.coalesce(F.get("vector", F.lit(j)), F.lit(0))
    bounds = near.groupBy("block").agg(
        F.array(*[F.max(term(j)) for j in range(width)]).alias("most"),
        F.array(*[F.min(term(j)) for j in range(width)]).alias("least")).collect() if width else []
    most, least = np.zeros((2, before[-1], width), np.int64)
    for row in bounds:
        most[row["block"]], least[row["block"]] = row["most"], row["least"]

    turns = max(1, -(-asking // queries_together))
    turn = F.pmod(F.xxhash64("query_id"), F.lit(turns)).cast("int").alias("turn")
    index = near.select("vec_id", "vector", "block", F.explode(F.sequence(F.lit(0), F.lit(turns - 1))).alias("turn"))
    asked = near.where("asks").select(F.col("vec_id").alias("query_id"), F.col("vector").alias("query"))
    asked = asked.dropDuplicates(["query_id"])

    def visit(wanting: DataFrame, again: bool) -> DataFrame:
        visits = wanting.mapInArrow(_choose_blocks(most, least, first_blocks, again), (
            "query_id long, query array<long>, least long, block int")).select("*", turn)
        return visits.groupBy("block", "turn").cogroup(index.groupBy("block", "turn")).applyInArrow(
            _score_block(k, width), _HIT)

    found = stored(_best(visit(asked.withColumn("least", F.lit(_LEAST)), False), k), "first-hits")
    kth = found.where(F.col("rank") == k).select("query_id", F.col("score").alias("least"))
    wanting = asked.join(kth, "query_id", "left").withColumn("least", F.coalesce("least", F.lit(_LEAST)))
    hits = found.drop("rank").unionByName(visit(wanting, True))
    return _best(hits, k).select("query_id", F.col("rank").cast("int").alias("rank"), "vec_id", "score")


def nearest_vectors(spark, root: str) -> DataFrame:
    """The five nearest of all vectors of ``root`` for every fiftieth of them."""
    vectors = spark.read.parquet(f"{root}/embeddings.parquet")
    return top_k(vectors, F.col("vec_id") % 50 == 0)
