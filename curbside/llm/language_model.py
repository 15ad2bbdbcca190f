"""Log probabilities of texts under a unigram base and a model of their context.

The context model starts from a hashed maximum-entropy model of word classes, whose
size is fixed, and a word's share of its class. The counts of all neighbouring words
then pull this towards what followed the word before in training: the more often that
word was seen, the more they weigh. So what context tells grows with the corpus.

Each training task counts its words and makes gradient steps on its own texts. The
counts are summed and the weights averaged, each weight row by how often a task has
used it.

Scoring needs the count of every word and pair, and both grow with the corpus. Only
words that make up at least one in ``FREQUENT`` of all tokens are sent to every task;
there cannot be more than ``FREQUENT`` of them. All other words and all pairs are
spread by hash over buckets, each once for a block of documents and in packed form.
With them go how often the block's training texts hold them, and which of its texts ask
for them. So one shuffle serves to count them and to answer. What comes back are sums
for each document. Pairs that end in a rare word stand in the word's bucket, the others
are spread by both words.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from curbside.llm.language_id import held_out
from curbside.llm.maxent import CLASSES, FEATURES, Tokens, Trainer, class_log_probabilities, new_weights
from curbside.llm.texts import BLOCK_BYTES, blocks, few_rows_at_once, mix, stored

FREQUENT = 1 << 14
# Tokens that a bucket takes in, about.
_BUCKET = 1_000_000
# The context model's start weighs as much as so many sightings of the word before.
PRIOR = 1000
_HALF = np.uint64(32)
# Scoring tells words and pairs apart by 56 bits of their hashes.
_LOW_BITS = np.uint64(0xFF)
# Text bytes that are scored at once. Larger blocks repeat more of their words and pairs.
_SCORED_BYTES = 2 * BLOCK_BYTES
_MOST_WORDS = 600_000
_PARTS = 512
_GATHERED = "word long, kind int, n long, part int, weights binary"


@dataclass
class LanguageModel:
    """Model weights, token totals for each class, the most frequent words, and the training texts, whose pairs scoring counts."""

    weights: np.ndarray
    tokens: np.ndarray
    words: np.ndarray
    frequent: np.ndarray
    frequent_counts: np.ndarray
    texts: DataFrame

    @property
    def total(self) -> int:
        return int(self.tokens.sum())

    @property
    def base_size(self) -> float:
        return self.total + 0.5 * (int(self.words.sum()) + 1)


def pair_keys(before: np.ndarray, word: np.ndarray) -> np.ndarray:
    """Half of each word's hash."""
    return word >> _HALF << _HALF | before >> _HALF


def _summed(word: np.ndarray, kind: np.ndarray, n: np.ndarray) -> tuple[np.ndarray, ...]:
    order = np.argsort(word)
    first = np.flatnonzero(np.r_[True, np.diff(word[order]) != 0][: len(word)])
    return word[order[first]], kind[order[first]], np.add.reduceat(n[order], first) if len(first) else n


def _gathered(**columns: np.ndarray | pa.Array) -> pa.RecordBatch:
    n = len(next(iter(columns.values())))
    kinds = {"word": pa.int64(), "kind": pa.int32(), "n": pa.int64(), "part": pa.int32(), "weights": pa.binary()}
    return pa.record_batch({k: pa.array(columns[k], t) if k in columns else pa.nulls(n, t) for k, t in kinds.items()})


def _gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Count words and train on the task's texts; then give out its counts and weights."""
    trainer, held, size = Trainer(new_weights()), [], 0
    for block in blocks(batches):
        tokens = Tokens(block.column("text"))
        trainer.learn(tokens)
        held.append(_summed(tokens.hash.view(np.int64), tokens.kind, np.ones(len(tokens.row), np.int64)))
        size += len(held[-1][0])
        if size > _MOST_WORDS:
            held = [_summed(*map(np.concatenate, zip(*held)))]
            size = len(held[0][0])
            if size > _MOST_WORDS // 2:
                yield _gathered(**dict(zip(("word", "kind", "n"), held.pop())))
                size = 0
    if held:
        yield _gathered(**dict(zip(("word", "kind", "n"), _summed(*map(np.concatenate, zip(*held))))))
    used = trainer.used - 1
    if used.any():
        both = np.concatenate([trainer.weights * used[:, :, None], used[:, :, None]], 2)
        parts = np.array_split(both.reshape(-1, both.shape[2]), _PARTS)
        yield _gathered(part=np.arange(_PARTS), weights=[p.tobytes() for p in parts])


def _add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sum the counts of each word and each part's weights over all tasks. Rows come in order of parts and words."""
    last, part, total = None, None, None
    for batch in batches:
        counted = batch.filter(batch.column("word").is_valid())
        if counted.num_rows:
            counts = [counted.column(c).to_numpy() for c in ("word", "kind", "n")]
            counts = _summed(*(counts if last is None else map(np.concatenate, zip(last, counts))))
            # More of the last word may follow.
            last = [x[-1:] for x in counts]
            yield _gathered(**dict(zip(("word", "kind", "n"), (x[:-1] for x in counts))))
        weighed = batch.filter(batch.column("part").is_valid())
        for now, weights in zip(weighed.column("part").to_pylist(), weighed.column("weights")):
            found = np.frombuffer(weights.as_py(), np.float32).astype(np.float64)
            if now != part and part is not None:
                yield _gathered(part=[part], weights=[total.tobytes()])
            part, total = now, found if now != part else total + found
    if last is not None:
        yield _gathered(**dict(zip(("word", "kind", "n"), last)))
    if part is not None:
        yield _gathered(part=[part], weights=[total.tobytes()])


def train_language_model(docs: DataFrame) -> LanguageModel:
    """Count all words of the column ``text`` and fit the class model to them.

    Words are runs of bytes other than ASCII white space, with A-Z in lower case. Each
    text, null ones among them, adds one end token.
    """
    docs = few_rows_at_once(docs).select("text")
    gathered = docs.mapInArrow(_gather, _GATHERED).repartition("word", "part").sortWithinPartitions("part", "word")
    gathered = stored(gathered.mapInArrow(_add_up, _GATHERED), "words-and-weights")
    counts = gathered.where("word is not null")
    total = counts.agg(F.sum("n")).first()[0] or 0
    # At most FREQUENT words can reach this share; the others are only summed.
    top = F.when(F.col("n") * FREQUENT >= total, F.col("word")).alias("word")
    sums = counts.groupBy("kind", top).agg(F.sum("n").alias("n"), F.count(F.lit(1)).alias("words")).toArrow()
    tokens, words = (np.bincount(sums["kind"].to_numpy(), sums[c].to_numpy(), CLASSES).astype(np.int64) for c in ("n", "words"))
    top = sums.filter(sums["word"].is_valid())
    frequent = top["word"].to_numpy().view(np.uint64)
    order = np.argsort(frequent)
    found = sorted((r["part"], bytes(r["weights"])) for r in gathered.where("part is not null").collect())
    weights = new_weights()
    if found:
        table = np.frombuffer(b"".join(w for _, w in found)).reshape(FEATURES, weights.shape[1], -1)
        weights = (table[:, :, :-1] / np.maximum(table[:, :, -1:], 1)).astype(np.float32)
    return LanguageModel(weights, tokens, words, frequent[order], top["n"].to_numpy()[order], docs)


def _cuts(bucket: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of the runs of equal values."""
    cut = np.flatnonzero(np.r_[True, np.diff(bucket) != 0][: len(bucket)])
    return cut, np.r_[cut[1:], len(bucket)][: len(cut)]


# For each word: its hash less that of the word above, and its number of pairs. For each pair: a short key of the word
# before, how often it was trained on, and how many tokens ask for it. For each of these: its row and prior.
_WORD, _PAIR, _TOKEN = (np.uint64, np.int32), (np.uint32, np.int32, np.int32), (np.int32, np.float32)
_OWN = ["block", "row", "doc_id", "n_tokens", "n_known", "words_score", "context_score"]
_PACKED = ["rare", "words", "pairs", "tokens", "packed"]


def _packed(columns: list[np.ndarray]) -> bytes:
    """Compressed columns. Bytes of equal weight stand together, as the high ones are mostly alike."""
    return pa.compress(b"".join(c.view(np.uint8).reshape(len(c), c.itemsize).T.tobytes() for c in columns), "zstd", asbytes=True)


def _unpacked(packed: bytes, words: int, pairs: int, tokens: int) -> list[np.ndarray]:
    kinds = [(n, np.dtype(k)) for n, group in ((words, _WORD), (pairs, _PAIR), (tokens, _TOKEN)) for k in group]
    data = pa.decompress(packed, sum(n * k.itemsize for n, k in kinds), "zstd", asbytes=True)
    out, at = [], 0
    for n, kind in kinds:
        planes = np.frombuffer(data, np.uint8, n * kind.itemsize, at).reshape(kind.itemsize, n)
        out.append(np.ascontiguousarray(planes.T).view(kind).ravel())
        at += planes.size
    return [np.cumsum(out[0], dtype=np.uint64), *out[1:]]


def _by_bucket(word, before, row, prior, trained, asked, shift: np.uint64) -> Iterator[tuple]:
    """Bucket, sizes and packed columns of a block's words, their pairs and the tokens that ask for them."""
    word = word & ~_LOW_BITS
    order = np.lexsort((before, word))
    word, before, row = word[order], before[order], row[order]
    new = np.r_[True, word[1:] != word[:-1]][: len(word)]
    pair = np.flatnonzero(new | np.r_[True, before[1:] != before[:-1]][: len(word)])
    if not len(pair):
        return
    times, many = (np.add.reduceat(x[row], pair, dtype=np.int32) for x in (trained, asked))
    first = np.flatnonzero(new[pair])
    word, before = word[pair[first]], before[pair]
    asks = asked[row]
    row, prior = row[asks].astype(np.int32), prior[order[asks]].astype(np.float32)
    pairs_up_to, tokens_up_to = np.r_[first, len(pair)], np.r_[0, np.cumsum(many)]
    bucket = (word >> shift).astype(np.int32)
    for a, b in zip(*_cuts(bucket)):
        p, q = pairs_up_to[a], pairs_up_to[b]
        t, u = tokens_up_to[p], tokens_up_to[q]
        yield bucket[a], b - a, q - p, u - t, _packed([
            np.diff(word[a:b], prepend=np.uint64(0)), np.diff(pairs_up_to[a : b + 1]).astype(np.int32),
            before[p:q], times[p:q], many[p:q], row[t:u], prior[t:u]])


def _score_blocks(model: LanguageModel, buckets: int):
    """What a task can tell of its documents, and the words and pairs that it counts or asks for."""
    shares = np.log10(np.maximum(model.tokens + 0.5 * (model.words + 1), 1))
    weights, frequent, counts = model.weights, model.frequent, model.frequent_counts
    shift = np.uint64(64 - (buckets - 1).bit_length())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = TaskContext.get().partitionId() << 32
        for block in blocks(batches, limit=_SCORED_BYTES):
            number += 1
            tokens = Tokens(block.column("text"))
            rows = block.num_rows
            trained, asked = (block.column(c).to_numpy(zero_copy_only=False) for c in ("trained", "asked"))
            place = np.minimum(np.searchsorted(frequent, tokens.hash), max(len(frequent) - 1, 0))
            known = frequent[place] == tokens.hash if len(frequent) else np.zeros(len(place), bool)
            seen = counts[place[known]] if len(frequent) else np.zeros(0)
            start = np.zeros(len(place))
            if asked.any():
                # What the start gives a word for each of its sightings, times its weight.
                start = PRIOR * np.exp(class_log_probabilities(weights, tokens.features(), tokens.kind))
                start /= 10 ** shares[tokens.kind]
                per_row = lambda values: np.bincount(tokens.row[known], values, rows).astype(np.float64)
                own = [np.full(rows, number), np.arange(rows, dtype=np.int32), block.column("doc_id"), np.diff(tokens.first),
                       per_row(None).astype(np.int64), per_row(np.log10(seen + 0.5)), per_row(-np.log10(seen + PRIOR))]
                yield pa.record_batch([
                    *map(pa.array, own), pa.array(np.full(rows, (number + (number >> 32)) % buckets, np.int32)), pa.nulls(rows, pa.bool_()),
                    *(pa.nulls(rows, pa.int32()) for _ in range(3)), pa.nulls(rows, pa.binary()),
                ], names=[*_OWN, "bucket", *_PACKED]).filter(pa.array(asked))
            rare, often = np.flatnonzero(~known), np.flatnonzero(known)
            pair = mix(pair_keys(tokens.before()[often], tokens.hash[often]))
            # Frequent words have a place in a short list. The last token is an end, as before the first.
            before = np.roll(np.where(known, place.astype(np.uint64), tokens.hash >> _HALF).astype(np.uint32), 1)
            for is_rare, columns in (
                (True, (tokens.hash[rare], before[rare], tokens.row[rare], start[rare])),
                (False, (pair, np.zeros(len(pair), np.uint32), tokens.row[often], start[often] * (seen + 0.5))),
            ):
                found = list(zip(*_by_bucket(*columns, trained, asked, shift)))
                if found:
                    n = len(found[0])
                    yield pa.record_batch([
                        pa.array(np.full(n, number)), pa.nulls(n, pa.int32()), pa.nulls(n, block.column("doc_id").type),
                        *(pa.nulls(n, t) for t in (pa.int64(), pa.int64(), pa.float64(), pa.float64())),
                        pa.array(found[0], pa.int32()), pa.array(np.full(n, is_rare)),
                        *(pa.array(x, pa.int32()) for x in found[1:4]), pa.array(found[4], pa.binary()),
                    ], names=[*_OWN, "bucket", *_PACKED])
    return run


def _counter(keys: np.ndarray, n: np.ndarray):
    """A function that looks up the sum of ``n`` for each key."""
    order = np.argsort(keys)
    keys, n = keys[order], n[order]
    first = np.flatnonzero(np.r_[True, keys[1:] != keys[:-1]][: len(keys)])
    keys, n = keys[first], np.add.reduceat(n, first, dtype=np.int64)
    return lambda wanted: n[np.searchsorted(keys, wanted)]


def _answer(bucket: pa.Table) -> pa.Table:
    """Count the words and pairs of one bucket, and sum up for the documents that ask about them."""
    is_own = pc.is_null(bucket["packed"])
    own = bucket.filter(is_own).select(_OWN)
    out = [own]
    for rare in (True, False):
        asked = bucket.filter(pc.and_(pc.invert(is_own), pc.equal(bucket["rare"], rare)))
        if not asked.num_rows:
            continue
        held = []
        for packed, *sizes in zip(*(asked[c].to_pylist() for c in ("packed", "words", "pairs", "tokens"))):
            word, pairs, before, times, many, row, prior = _unpacked(packed, *sizes)
            pair = np.repeat(word, pairs) + mix(before.astype(np.uint64))
            held.append((word, pairs, pair, times, many, row, prior))
        joined = lambda i: np.concatenate([h[i] for h in held])
        pair_count = _counter(joined(2), joined(3))
        if rare:
            word_count = _counter(np.repeat(joined(0), joined(1)), joined(3))
        for block, (word, pairs, pair, _, many, row, prior) in zip(asked["block"].to_pylist(), held):
            if not len(row):
                continue
            present = np.unique(row)
            total = lambda values: np.bincount(row, values)[present].astype(np.float64)
            seen = np.repeat(pair_count(pair), many)
            if rare:
                found = np.repeat(np.repeat(word_count(word), pairs), many)
                known, base = total(found > 0), total(np.log10(found + 0.5))
                context = total(np.log10(seen + prior.astype(np.float64) * (found + 0.5)) - np.log10(found + PRIOR))
            else:
                known = base = np.zeros(len(present))
                context = total(np.log10(seen + prior.astype(np.float64)))
            n = len(present)
            out.append(pa.table([
                pa.array(np.full(n, block)), pa.array(present), pa.nulls(n, own.schema.field("doc_id").type), pa.nulls(n, pa.int64()),
                pa.array(known.astype(np.int64)), pa.array(base), pa.array(context)], names=_OWN))
    return pa.concat_tables(out)


def score_texts(
    docs: DataFrame, model: LanguageModel, doc_id: str = "doc_id", text: str = "text", trained: Column | None = None
) -> DataFrame:
    """Log10 probability of every whole text.

    Returns one row per input row: ``doc_id``, ``n_tokens`` (its words and the end),
    ``n_known`` (those seen in training), ``base_score`` (each token by its smoothed
    share of all training tokens) and ``score`` (each token by how often it followed the one
    before in training, on top of the probability of its class after the words before it
    and its smoothed share of that class). A null text
    is an empty one and has only its end. Repeated rows each get a row, and an empty
    table gives an empty result.

    The training texts are read again to count their pairs. If ``docs`` holds them all, let
    ``trained`` be true for just these rows; then no text is read twice.
    """
    buckets = 1 << max(6, (model.total // _BUCKET).bit_length())
    kind = docs.select(F.col(doc_id)).schema[0].dataType.simpleString()
    seen = F.lit(False) if trained is None else F.coalesce(trained, F.lit(False))
    docs = few_rows_at_once(docs).select(
        F.col(doc_id).alias("doc_id"), F.col(text).alias("text"), seen.alias("trained"), F.lit(True).alias("asked"))
    if trained is None:
        docs = docs.unionByName(model.texts.select(
            F.lit(None).cast(kind).alias("doc_id"), "text", F.lit(True).alias("trained"), F.lit(False).alias("asked")))
    own = f"block long, row int, doc_id {kind}, n_tokens long, n_known long, words_score double, context_score double"
    scored = docs.mapInArrow(
        _score_blocks(model, buckets), f"{own}, bucket int, rare boolean, words int, pairs int, tokens int, packed binary")
    summed = scored.groupBy("bucket").applyInArrow(_answer, own).groupBy("block", "row").agg(
        F.max("doc_id").alias("doc_id"), F.max("n_tokens").alias("n_tokens"), F.sum("n_known").alias("n_known"),
        F.sum("words_score").alias("_words"), F.sum("context_score").alias("score"))
    return summed.select(
        "doc_id", "n_tokens", "n_known",
        (F.col("_words") - F.col("n_tokens") * float(np.log10(model.base_size))).alias("base_score"),
        "score",
    )


def document_likelihoods(spark, root: str) -> DataFrame:
    """Scores of all documents of ``root`` under a model of four fifths of them."""
    docs = spark.read.parquet(f"{root}/documents.parquet")
    out: Column = held_out(F.col("doc_id"), 5, 1)
    model = train_language_model(docs.where(~out))
    return score_texts(docs, model, trained=~out).select(
        "doc_id", held_out(F.col("doc_id"), 5, 1).alias("held_out"), "n_tokens", "n_known",
        F.lit(model.total).cast("long").alias("train_tokens"), "base_score", "score")
