"""Text quality scores from a linear support vector machine on naive Bayes features.

Features say which byte n-grams a text holds. Each is scaled by its naive Bayes
log-count ratio between good and bad texts, and a linear model with hinge loss is
fitted to the scaled features by dual coordinate descent. A logistic curve, fitted
to texts left aside, turns margins into probabilities.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from curbside.llm.language_id import held_out
from curbside.llm.texts import as_bytes, blocks, documents, extended

BITS = 16
LONGEST = 3
_SLICE = 1 << 20


def _buckets(data: np.ndarray) -> Iterator[np.ndarray]:
    """Bucket of every n-gram of up to ``LONGEST`` bytes, one array for each length."""
    code = np.zeros(len(data), np.uint32)
    for n in range(min(LONGEST, len(data))):
        code = code[: len(data) - n] * np.uint32(257) + data[n:] + np.uint32(1)
        yield (code * np.uint32(2654435761)) >> np.uint32(32 - BITS)


def present(data: np.ndarray) -> np.ndarray:
    """Which of the ``2**BITS`` features a text has. Long texts are read in overlapping parts."""
    found = np.zeros(1 << BITS, bool)
    for at in range(0, len(data), _SLICE):
        for bucket in _buckets(data[at : at + _SLICE + LONGEST - 1]):
            found[bucket] = True
    return found


class QualityModel:
    """Weights for all features, an offset, and the slope and offset of the logistic curve."""

    def __init__(self, weights: np.ndarray, offset: float, curve: tuple[float, float]):
        self.weights, self.offset, self.curve = weights.astype(np.float32), offset, curve

    def scores(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        margins = np.full(len(offsets) - 1, self.offset)
        for row, (a, b) in enumerate(zip(offsets[:-1].tolist(), offsets[1:].tolist())):
            found = np.flatnonzero(present(data[a:b]))
            margins[row] += self.weights[found].sum(dtype=np.float64) / np.sqrt(max(len(found), 1))
        slope, shift = self.curve
        return 1 / (1 + np.exp(-np.clip(slope * margins + shift, -500, 500)))


def dual_coordinate_descent(
    rows: list[tuple[np.ndarray, np.ndarray]], signs: np.ndarray, size: int, cost: np.ndarray, epochs: int = 30
) -> np.ndarray:
    """Weights that minimise half their squared norm plus ``cost`` times the hinge losses.

    A row holds the indices and values of its features. One dual variable at a time is
    moved to its optimum within 0 and its cost.
    """
    weights, dual = np.zeros(size), np.zeros(len(rows))
    square = [float(values @ values) or 1.0 for _, values in rows]
    r = np.random.default_rng(3)
    for _ in range(epochs):
        most = 0.0
        for i in r.permutation(len(rows)):
            index, values = rows[i]
            slope = signs[i] * (weights[index] @ values) - 1
            new = min(max(dual[i] - slope / square[i], 0.0), cost[i])
            if new != dual[i]:
                weights[index] += (new - dual[i]) * signs[i] * values
                most = max(most, abs(new - dual[i]))
                dual[i] = new
        if most < 1e-3:
            break
    return weights


def _logistic_curve(margins: np.ndarray, good: np.ndarray) -> tuple[float, float]:
    """Slope and shift of the likeliest logistic curve, by Newton steps with a little damping."""
    curve, x = np.array([1.0, 0.0]), np.stack([margins, np.ones(len(margins))], 1)
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ curve, -30, 30)))
        slope = x.T @ (p - good) + 1e-2 * (curve - [1, 0])
        curve = curve - np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + 1e-2 * np.eye(2), slope)
    return max(float(curve[0]), 1e-3), float(curve[1])


def fit_quality_model(texts: Sequence[np.ndarray], good: np.ndarray, smoothing: float = 1.0) -> QualityModel:
    """Fit to feature arrays from ``present`` and labels 0 or 1; every fifth text sets the curve."""
    size = 1 << BITS
    if not len(good) or good.min() == good.max():
        share = float(good.mean()) if len(good) else 0.5
        return QualityModel(np.zeros(size), 0.0, (1.0, float(np.log((share + 0.01) / (1.01 - share)))))
    counts = np.full((2, size), smoothing)
    for found, label in zip(texts, good):
        counts[label] += found
    ratio = np.log(counts[1] / counts[1].sum()) - np.log(counts[0] / counts[0].sum())
    rows = []
    for found in texts:
        index = np.flatnonzero(found)
        # The last feature is the offset.
        rows.append((np.r_[index, size], np.r_[ratio[index] / np.sqrt(max(len(index), 1)), 1.0]))
    share = np.bincount(good, minlength=2) / len(good)
    cost = 0.5 / share[good]
    fold = np.arange(len(rows)) % 5 == 0
    fit = np.flatnonzero(~fold)
    weights = dual_coordinate_descent([rows[i] for i in fit], np.where(good[fit] == 1, 1, -1), size + 1, cost[fit])
    margins = np.array([weights[index] @ values for index, values in rows])
    return QualityModel(weights[:size] * ratio, weights[size], _logistic_curve(margins[fold], good[fold]))


def _packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for block in blocks(batches):
        data, offsets = as_bytes(block.column("text"))
        found = [np.packbits(present(data[a:b])).tobytes() for a, b in zip(offsets[:-1], offsets[1:])]
        yield pa.record_batch([block.column("doc_id"), block.column("quality"), pa.array(found, pa.binary())],
                              names=["doc_id", "quality", "found"])


def train_quality_model(docs: DataFrame, labels: DataFrame, sample: int = 4000) -> QualityModel:
    """Fit a model to the ``doc_id`` and ``text`` of ``docs`` and the ``doc_id`` and ``quality`` of ``labels``.

    Reads the whole texts of the ``sample`` labelled ids with the smallest hashes. Each
    reaches the driver as a fixed 8 KB of feature bits. Null labels are left out, and an
    id with several takes their rounded mean.
    """
    chosen = labels.where(F.col("quality").isNotNull() & F.col("doc_id").isNotNull()).groupBy("doc_id").agg(
        F.round(F.avg("quality")).cast("int").alias("quality"))
    trained = docs.select("doc_id").join(chosen, "doc_id").orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample)
    # At most ``sample`` ids.
    rows = docs.select("doc_id", "text").join(F.broadcast(trained.distinct()), "doc_id")
    kind = docs.schema["doc_id"].dataType.simpleString()
    found = rows.select("doc_id", "text", "quality").mapInArrow(
        _packed, f"doc_id {kind}, quality int, found binary").toArrow()
    found = found.sort_by([("doc_id", "ascending"), ("found", "ascending")])
    bits = [np.unpackbits(np.frombuffer(x, np.uint8)).astype(bool) for x in found["found"].to_pylist()]
    return fit_quality_model(bits, found["quality"].to_numpy().astype(np.int64))


def score_quality(
    docs: DataFrame, model: QualityModel, doc_id: str = "doc_id", text: str = "text", carry: Sequence[str] = ()
) -> DataFrame:
    """The probability that a text is good, read from the whole text alone.

    Returns one row per input row: ``doc_id``, ``text``, ``carried`` (a struct of the
    columns in ``carry``) and ``score``. A null text scores like an empty one, which
    has no feature and gets the curve's value at the offset.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches):
            found = model.scores(*as_bytes(block.column("text")))
            yield pa.record_batch([*block.columns, pa.array(found)], names=[*block.schema.names, "score"])

    source = documents(docs, doc_id, text, carry)
    return source.mapInArrow(run, extended(source, "score double"))


def document_quality(spark, root: str) -> DataFrame:
    """Quality of every document of ``root``, learned from the labels of three quarters of them."""
    docs, labels = (spark.read.parquet(f"{root}/{name}.parquet") for name in ("documents", "labels"))
    out = held_out(F.col("doc_id"))
    model = train_quality_model(docs.where(~out), labels.select("doc_id", "quality"))
    return score_quality(docs, model).select(
        "doc_id", out.alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted"))
