"""Language identification with a bidirectional gated recurrent network over bytes.

The network reads windows of ``WIDTH`` bytes forwards and backwards and gives every
position a probability for each language. A document's probabilities are the mean
over all of its positions. Training is plain backpropagation through time in numpy.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from curbside.llm.texts import as_bytes, blocks, documents, extended, few_rows_at_once, steps

WIDTH = 64
UNDETERMINED = "und"
# Windows are run together in groups whose states fit the processor's cache.
_TOGETHER = 2048


def _forward(gates: np.ndarray, state_weights: np.ndarray, codes: np.ndarray, keep: list | None = None) -> np.ndarray:
    """States after each byte of ``codes`` (steps x windows).

    Sigmoids are written as hyperbolic tangents, so one call serves both gates.
    """
    length, n = codes.shape
    size = state_weights.shape[0]
    states = np.zeros((length + 1, n, size), np.float32)
    for t in range(length):
        old = states[t]
        read = gates[codes[t]]
        held = old @ state_weights
        both = np.tanh(0.5 * (read[:, : 2 * size] + held[:, : 2 * size]))
        both += 1
        both *= 0.5
        update, reset = both[:, :size], both[:, size:]
        new = np.tanh(read[:, 2 * size :] + reset * held[:, 2 * size :])
        np.multiply(update, old - new, out=states[t + 1])
        states[t + 1] += new
        if keep is not None:
            keep.append((update, reset, new, held[:, 2 * size :]))
    return states


def _backward(grad: np.ndarray, states: np.ndarray, keep: list, codes: np.ndarray, gates: np.ndarray,
              state_weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Gradients of the byte gates and state weights from those of all states."""
    size = state_weights.shape[0]
    d_gates, d_weights = np.zeros_like(gates), np.zeros_like(state_weights)
    later = np.zeros_like(states[0])
    for t in reversed(range(len(codes))):
        update, reset, new, held = keep[t]
        total = grad[t] + later
        d_new = total * (1 - update) * (1 - new * new)
        d_update = total * (states[t] - new) * update * (1 - update)
        d_reset = d_new * held * reset * (1 - reset)
        read = np.concatenate([d_update, d_reset, d_new], 1)
        held_grad = np.concatenate([d_update, d_reset, d_new * reset], 1)
        np.add.at(d_gates, codes[t], read)
        d_weights += states[t].T @ held_grad
        later = total * update + held_grad @ state_weights.T
    return d_gates, d_weights


def _softmax(x: np.ndarray) -> np.ndarray:
    x = np.exp(x - x.max(-1, keepdims=True))
    return x / x.sum(-1, keepdims=True)


class ByteNetwork:
    """Two recurrent layers, one for each direction, and a linear output at every byte."""

    def __init__(self, languages: Sequence[str], size: int = 8, seed: int = 1):
        r = np.random.default_rng(seed)
        normal = lambda *shape: (r.standard_normal(shape) * 0.3).astype(np.float32)
        self.languages = list(languages)
        self.weights = {
            "gates_f": normal(256, 3 * size), "gates_b": normal(256, 3 * size),
            "state_f": normal(size, 3 * size), "state_b": normal(size, 3 * size),
            "out": normal(2 * size, len(self.languages)), "bias": np.zeros(len(self.languages), np.float32),
        }

    def fit(
        self, windows: np.ndarray, labels: np.ndarray, rounds: int = 500, batch: int = 256, rate: float = 0.02
    ) -> None:
        """Adam steps over random batches of ``windows`` (one per row) and their language numbers."""
        r = np.random.default_rng(2)
        mean = {k: np.zeros_like(v) for k, v in self.weights.items()}
        square = {k: np.zeros_like(v) for k, v in self.weights.items()}
        for step in range(1, rounds + 1):
            chosen = r.integers(0, len(windows), batch)
            for name, grad in self._gradients(windows[chosen].T, labels[chosen]).items():
                mean[name] += 0.1 * (grad - mean[name])
                square[name] += 0.01 * (grad * grad - square[name])
                move = (mean[name] / (1 - 0.9**step)) / (np.sqrt(square[name] / (1 - 0.99**step)) + 1e-8)
                self.weights[name] -= np.float32(rate * (1 - step / (rounds + 1))) * move

    def _gradients(self, codes: np.ndarray, labels: np.ndarray) -> dict[str, np.ndarray]:
        w, keep_f, keep_b = self.weights, [], []
        ahead = _forward(w["gates_f"], w["state_f"], codes, keep_f)
        behind = _forward(w["gates_b"], w["state_b"], codes[::-1], keep_b)
        states = np.concatenate([ahead[1:], behind[1:][::-1]], 2)
        error = _softmax(states @ w["out"] + w["bias"])
        error[:, np.arange(len(labels)), labels] -= 1
        error /= error.shape[0] * error.shape[1]
        below = error @ w["out"].T
        size = below.shape[2] // 2
        out = {"out": np.tensordot(states, error, ((0, 1), (0, 1))), "bias": error.sum((0, 1))}
        out["gates_f"], out["state_f"] = _backward(below[:, :, :size], ahead, keep_f, codes, w["gates_f"], w["state_f"])
        out["gates_b"], out["state_b"] = _backward(
            below[::-1, :, size:], behind, keep_b, codes[::-1], w["gates_b"], w["state_b"])
        return out

    def position_probabilities(self, codes: np.ndarray) -> np.ndarray:
        """Probabilities for each step, window and language."""
        w = self.weights
        size = w["state_f"].shape[0]
        ahead = _forward(w["gates_f"], w["state_f"], codes)[1:]
        behind = _forward(w["gates_b"], w["state_b"], codes[::-1])[1:][::-1]
        return _softmax(ahead @ w["out"][:size] + behind @ w["out"][size:] + w["bias"])

    def document_probabilities(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Mean probabilities over all bytes of each text; zeros for an empty one.

        A text's last window is filled up with zero bytes, whose labels don't count.
        """
        length = np.diff(offsets)
        count = -(-length // WIDTH)
        row = np.repeat(np.arange(len(length)), count)
        begin = offsets[row] + WIDTH * steps(count)
        filled = np.minimum(offsets[row + 1] - begin, WIDTH)
        padded = np.r_[data, np.zeros(WIDTH, np.uint8)]
        total = np.zeros((len(length), len(self.languages)))
        place = np.arange(WIDTH)[:, None]
        for at in range(0, len(row), _TOGETHER):
            part = slice(at, at + _TOGETHER)
            inside = place < filled[part]
            found = self.position_probabilities(padded[begin[part] + place] * inside)
            np.add.at(total, row[part], (found * inside[:, :, None]).sum(0))
        return total / np.maximum(length, 1)[:, None]


def _windows(per_text: int):
    """Windows at even distances over each whole text."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches):
            data, offsets = as_bytes(block.column("text"))
            last = np.maximum(np.diff(offsets) - WIDTH, 0)
            at = (offsets[:-1, None] + (last[:, None] * np.linspace(0, 1, per_text)).astype(np.int64)).ravel()
            padded = np.r_[data, np.zeros(WIDTH, np.uint8)]
            row = np.repeat(np.arange(block.num_rows), per_text)
            ends = np.minimum(at + WIDTH, offsets[row + 1])
            found = [padded[a:b].tobytes().ljust(WIDTH, b"\0") for a, b in zip(at, ends)]
            lang = block.column("lang").take(pa.array(row))
            yield pa.record_batch({"lang": lang, "window": pa.array(found, pa.binary())})
    return run


def train_language_network(
    labelled: DataFrame, texts_per_language: int = 400, windows_per_text: int = 16, rounds: int = 500
) -> ByteNetwork:
    """Fit a network to ``labelled`` rows of ``text``, ``lang`` and a sampling key ``doc_id``.

    For each language, the ``texts_per_language`` texts whose ids have the smallest
    hashes are read, with ``windows_per_text`` windows from each. Rows without text
    or language are left out.
    """
    order = Window.partitionBy("lang").orderBy(F.xxhash64("doc_id"), "doc_id")
    usable = few_rows_at_once(labelled).where(F.col("lang").isNotNull() & has_letter(F.col("text")))
    ranked = usable.select("doc_id", "lang").withColumn("_n", F.row_number().over(order))
    chosen = ranked.where(F.col("_n") <= texts_per_language).select("doc_id").distinct()
    # A few hundred ids for each language.
    sample = usable.join(F.broadcast(chosen), "doc_id").select("lang", "text")
    found = sample.mapInArrow(_windows(windows_per_text), "lang string, window binary").toArrow().sort_by(
        [("lang", "ascending"), ("window", "ascending")])
    if not len(found):
        return ByteNetwork([UNDETERMINED])
    languages, number = np.unique(found["lang"].to_numpy(), return_inverse=True)
    windows = np.frombuffer(b"".join(found["window"].to_pylist()), np.uint8).reshape(-1, WIDTH)
    network = ByteNetwork(languages.tolist())
    # Each language gets the same weight, however many texts it has.
    share = np.bincount(number).max()
    even = np.concatenate([np.resize(np.flatnonzero(number == k), share) for k in range(len(languages))])
    network.fit(windows[even], number[even], rounds)
    return network


def has_letter(text: Column) -> Column:
    return F.coalesce(F.regexp_like(text, F.lit(r"\p{L}")), F.lit(False))


def identify_languages(
    docs: DataFrame, network: ByteNetwork, doc_id: str = "doc_id", text: str = "text", carry: Sequence[str] = ()
) -> DataFrame:
    """The likeliest language of each whole text.

    Returns one row per input row: ``doc_id``, ``text``, ``carried`` (a struct of the
    columns in ``carry``), ``lang_pred`` and ``score``, the language's mean probability.
    A text that is null or has no letter gets ``und`` and score 0.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = np.array(network.languages, object)
        for block in blocks(batches):
            found = network.document_probabilities(*as_bytes(block.column("text")))
            best = pa.array(names[found.argmax(1)], pa.string())
            yield pa.record_batch(
                [*block.columns, best, pa.array(np.minimum(found.max(1), 1.0))],
                names=[*block.schema.names, "lang_pred", "score"],
            )

    source = documents(docs, doc_id, text, carry)
    out = source.mapInArrow(run, extended(source, "lang_pred string, score double"))
    known = has_letter(F.col("text"))
    return out.withColumn("lang_pred", F.when(known, F.col("lang_pred")).otherwise(UNDETERMINED)).withColumn(
        "score", F.when(known, F.col("score")).otherwise(0.0))


def held_out(doc_id: Column, folds: int = 4, fold: int = 2) -> Column:
    """Rows kept out of training: those whose id, as text, has this checksum."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % folds == fold, F.lit(False))


def document_languages(spark, root: str) -> DataFrame:
    """Predicted language of every document of ``root``, learned from three quarters of them."""
    docs = spark.read.parquet(f"{root}/documents.parquet")
    out = held_out(F.col("doc_id"))
    network = train_language_network(docs.where(~out))
    return identify_languages(docs, network).select("doc_id", out.alias("held_out"), "lang_pred", "score")
