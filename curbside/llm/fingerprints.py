"""Fingerprints of documents from their most improbable byte windows.

Every window of a text has an entropy. How often each level of entropy occurs is
counted over the whole corpus, and rare levels rank first. In each run of neighbouring
windows the one that ranks first gets a vote; windows with many votes are the text's
features. Their hashes fill a chain of Bloom filters, and two texts are as alike as the bits of
their filters overlap beyond chance.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from curbside.llm.texts import as_bytes, blocks, documents, extended, few_rows_at_once, prefix_hashes, substring_hashes

WINDOW = 32  # bytes of a window, and windows of a run
VOTES = 8  # of 32 that make a window a feature
SHORT = 128  # bytes: below, a text has too few windows to choose from
SHORT_WINDOW = 4
LEVELS = 1000
FILTER_BITS = 2048
FILTER_FEATURES = 160
_HASHES = 5
_NONE = np.iinfo(np.int64).max


def entropy_levels(data: np.ndarray) -> np.ndarray:
    """For the window that starts at each byte (as long as it fits), its entropy as a level from 0 to ``LEVELS``."""
    if len(data) < WINDOW:
        return np.zeros(0, np.int64)
    before, after = np.zeros((2, len(data)), np.uint8)
    for step in range(1, WINDOW):
        same = data[step:] == data[:-step]
        before[step:] += same
        after[:-step] += same
    # A byte that occurs c times in a window takes c * log2(c) from its entropy. Integers add up exactly.
    count = np.arange(WINDOW + 1)
    cost = np.round(count * np.log2(np.maximum(count, 1)) * 2**20).astype(np.int64)
    gain = np.diff(cost)
    total = np.cumsum(gain[before])[WINDOW - 1 :]
    total[1:] -= np.cumsum(gain[after])[: len(data) - WINDOW]
    return LEVELS - total * LEVELS // cost[-1]


def _window_ends(offsets: np.ndarray) -> np.ndarray:
    """One past the last window start of each text; its first byte if it has no window."""
    return np.maximum(offsets[1:] - WINDOW + 1, offsets[:-1])


def _inside(offsets: np.ndarray) -> np.ndarray:
    """Whether a window that starts at each byte stays within its text."""
    edge = np.zeros(offsets[-1] + 1, np.int32)
    np.add.at(edge, offsets[:-1], 1)
    np.add.at(edge, _window_ends(offsets), -1)
    return np.cumsum(edge[:-1]) > 0


def entropy_ranks(docs: DataFrame, text: str = "text") -> np.ndarray:
    """The rank of each entropy level by its number of windows in all texts, the rarest first."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        windows = np.zeros(LEVELS + 1, np.int64)
        for block in blocks(batches):
            data, offsets = as_bytes(block.column("text"))
            levels = entropy_levels(data)
            windows += np.bincount(levels[_inside(offsets)[: len(levels)]], minlength=LEVELS + 1)
        yield pa.record_batch({"level": np.arange(LEVELS + 1), "windows": windows})

    found = few_rows_at_once(docs).select(F.col(text).alias("text")).mapInArrow(run, "level long, windows long")
    windows = np.zeros(LEVELS + 1)
    for row in found.groupBy("level").agg(F.sum("windows").alias("windows")).collect():
        windows[row["level"]] = row["windows"]
    ranks = np.empty(LEVELS + 1, np.int64)
    ranks[np.argsort(windows, kind="stable")] = np.arange(LEVELS + 1)
    return ranks


def features(data: np.ndarray, offsets: np.ndarray, ranks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Feature hashes of all texts in order, and where those of each text begin.

    A text without a chosen window, such as one letter over and over, has the first by rank. A short text has all of
    its windows of four bytes, or is one feature itself if it is shorter than that.
    """
    sizes = np.diff(offsets)
    short = np.repeat(sizes < SHORT, sizes)
    place = np.full(len(data) + WINDOW, _NONE)
    levels = entropy_levels(data)
    place[: len(levels)] = ranks[levels] << 40 | np.arange(len(levels))
    inside = _inside(offsets)
    place[: len(data)][~inside] = _NONE
    first, reach = place, 1
    while reach < WINDOW:
        first, reach = np.minimum(first[:-reach], first[reach:]), 2 * reach
    votes = np.bincount(first[: len(data)][inside] & ((1 << 40) - 1), minlength=len(data))
    starts = np.flatnonzero((votes >= VOTES) & ~short)
    counted = np.searchsorted(starts, offsets)
    bare = np.flatnonzero((counted[1:] == counted[:-1]) & (sizes >= SHORT))
    lone = [a + int(np.argmin(place[a:b])) for a, b in zip(offsets[bare].tolist(), offsets[bare + 1].tolist())]
    left = np.repeat(offsets[1:], sizes) - np.arange(len(data))
    begins = np.zeros(len(data), bool)
    begins[offsets[:-1][sizes > 0]] = True
    starts = np.sort(np.r_[starts, np.array(lone, np.int64), np.flatnonzero(short & (begins | (left >= SHORT_WINDOW)))])
    ends = starts + np.minimum(np.where(short[starts], SHORT_WINDOW, WINDOW), left[starts])
    return substring_hashes(prefix_hashes(data), starts, ends), np.searchsorted(starts, offsets)


def filters(hashes: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Chains of Bloom filters as rows of bits, and where the chain of each text begins."""
    counts = np.diff(first)
    chain = np.r_[0, np.cumsum(-(-counts // FILTER_FEATURES))]
    number = np.arange(len(hashes)) - np.repeat(first[:-1], counts)
    row = np.repeat(chain[:-1], counts) + number // FILTER_FEATURES
    bits = np.zeros((chain[-1], FILTER_BITS), bool)
    for k in range(_HASHES):
        bits[row, (hashes >> np.uint64(11 * k)) % np.uint64(FILTER_BITS)] = True
    return bits, chain


def likeness(a: np.ndarray, b: np.ndarray) -> float:
    """How far two chains of filters overlap: 0 as by chance, 1 for equal ones or where one holds the other.

    Each filter counts by its best partner and its number of bits, in both directions. Two empty
    chains are equal, and an empty one is unlike any other.
    """
    if not len(a) or not len(b):
        return float(len(a) == len(b))
    a, b = a.astype(np.float32), b.astype(np.float32)
    a_bits, b_bits = a.sum(1), b.sum(1)
    chance = np.outer(a_bits, b_bits) / FILTER_BITS
    most = np.minimum.outer(a_bits, b_bits)
    alike = np.clip((a @ b.T - chance) / np.maximum(most - chance, 1e-9), 0, 1)
    both = np.average(alike.max(1), weights=a_bits), np.average(alike.max(0), weights=b_bits)
    return float(np.mean(both))


def _chains(column: pa.Array, ranks: np.ndarray) -> list[np.ndarray]:
    bits, chain = filters(*features(*as_bytes(column), ranks))
    return [bits[a:b] for a, b in zip(chain[:-1].tolist(), chain[1:].tolist())]


def _written(chain: np.ndarray) -> str:
    return np.packbits(chain).tobytes().hex()


def read_fingerprint(fingerprint: str) -> np.ndarray:
    """The chain of filters that a fingerprint stands for."""
    return np.unpackbits(np.frombuffer(bytes.fromhex(fingerprint), np.uint8)).reshape(-1, FILTER_BITS).astype(bool)


def fingerprint_documents(
    docs: DataFrame, ranks: np.ndarray, doc_id: str = "doc_id", text: str = "text", carry: Sequence[str] = ()
) -> DataFrame:
    """``doc_id``, ``carried`` (a struct of the columns in ``carry``) and ``fingerprint`` of every row.

    A fingerprint is a chain of Bloom filters of 256 bytes in hex, one for every 160 features. Equal texts have
    equal fingerprints; that of a null or empty text is empty. ``ranks`` comes from ``entropy_ranks``; only
    fingerprints made with the same ranks can be compared, with ``likeness``.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches):
            kept = {c: block.column(c) for c in ("doc_id", "carried")}
            yield pa.record_batch(kept | {"fingerprint": pa.array(map(_written, _chains(block.column("text"), ranks)), pa.string())})

    source = documents(docs, doc_id, text, carry)
    return source.mapInArrow(run, extended(source, "fingerprint string", drop=["text"]))


def _deal(bounds: np.ndarray, visits: dict[int, int]):
    """Give each row the range of its key; a range's first row also visits the range before it."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            key = batch.column("key").to_numpy()
            part = np.searchsorted(bounds, key)
            guests = np.flatnonzero(np.isin(key, np.fromiter(visits, np.int64, len(visits))))
            rows = pa.array(np.r_[np.arange(len(key)), guests])
            goal = np.r_[part, [visits[k] for k in key[guests].tolist()]].astype(np.int32)
            guest = np.arange(len(rows)) >= len(key)
            yield pa.record_batch({"part": goal, "guest": pa.array(guest)} | dict(zip(batch.schema.names, batch.take(rows).columns)))
    return run


def _compare(ranks: np.ndarray):
    """Edit each text with the one that follows it, and compare the fingerprints."""
    def answer(rows: pa.RecordBatch) -> pa.RecordBatch:
        texts = [t or "" for t in rows.column("text").to_pylist()]
        guest = rows.column("guest").to_pylist()
        own = [i for i in range(len(texts) - 1) if not guest[i]]
        cut = [len(t) // 3 for t in texts]
        edited = [texts[i][: len(texts[i]) - cut[i]] + texts[i + 1][: cut[i]] for i in own]
        plain, changed = _chains(rows.column("text"), ranks), _chains(pa.array(edited, pa.large_string()), ranks)
        at = pa.array(own, pa.int64())
        return pa.record_batch({
            "doc_id": rows.column("doc_id").take(at), "n_chars": pa.array([len(texts[i]) for i in own], pa.int64()),
            "edited_sha256": pa.array([hashlib.sha256(t.encode()).hexdigest() for t in edited], pa.string()),
            "fingerprint": pa.array([_written(plain[i]) for i in own], pa.string()),
            "edited_fingerprint": pa.array(map(_written, changed), pa.string()),
            "near_edited": pa.array([likeness(plain[i], c) for i, c in zip(own, changed)], pa.float64()),
            "near_next": pa.array([likeness(plain[i], plain[i + 1]) for i in own], pa.float64())})

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # The last row of a block waits for the one that follows it.
        last = None
        for block in blocks(batches):
            rows = pa.Table.from_batches([last, block] if last else [block]).combine_chunks().to_batches()[0]
            last = rows.slice(rows.num_rows - 1)
            yield answer(rows)
    return run


def fingerprint_resistance(
    docs: DataFrame, ranks: np.ndarray, doc_id: str = "doc_id", text: str = "text", parts: int = 0
) -> DataFrame:
    """How well each fingerprint withstands an edit, and how well it tells texts apart.

    The edited text has its last third (rounded down, in code points) replaced by the start of the next document,
    by falling id; the first document follows the last one. Returns ``doc_id``, ``n_chars``, ``edited_sha256``,
    ``fingerprint``, ``edited_fingerprint``, and the likeness of the fingerprint to that of the edited text,
    ``near_edited``, and to that of the next document, ``near_next``. A null text counts as an empty one. Ids are
    whole numbers; null ids come last, and rows with equal ids follow each other by a hash of their texts.

    Texts are shuffled once, into ``parts`` ranges of ids (default: four for each shuffle partition).
    """
    few_rows_at_once(docs)
    smallest = -(1 << 63)
    rows = docs.select(
        F.coalesce(F.col(doc_id).cast("long"), F.lit(smallest)).alias("key"), F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    tasks = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    parts = parts or 4 * tasks
    cuts = rows.agg(F.percentile_approx("key", [i / parts for i in range(1, parts + 1)], 10 * parts)).first()[0]
    bounds = np.unique(np.array(cuts or [], np.int64))
    ends = rows.select("key").mapInArrow(_part_of(bounds), "part int, key long").groupBy("part").agg(F.max("key").alias("key"))
    heads = sorted((r["part"], r["key"]) for r in ends.collect())
    # The next smaller range goes on where a range ends, and the largest after the smallest.
    visits = {key: above for (_, key), (above, _) in zip(heads, heads[1:] + heads[:1])}
    schema = StructType(StructType.fromDDL("part int, guest boolean").fields + rows.schema.fields)
    dealt = rows.mapInArrow(_deal(bounds, visits), schema)
    order = ["part", "guest", F.desc("key"), F.xxhash64("text")]
    return dealt.repartition(tasks, "part").sortWithinPartitions(*order).mapInArrow(_compare(ranks), (
        f"doc_id {docs.schema[doc_id].dataType.simpleString()}, n_chars long, edited_sha256 string, fingerprint string, "
        "edited_fingerprint string, near_edited double, near_next double"))


def _part_of(bounds: np.ndarray):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            key = batch.column("key").to_numpy()
            yield pa.record_batch({"part": np.searchsorted(bounds, key).astype(np.int32), "key": key})
    return run


def document_fingerprints(spark, root: str) -> DataFrame:
    """Fingerprints of all documents of ``root``, and how they withstand an edit."""
    docs = spark.read.parquet(f"{root}/documents.parquet")
    return fingerprint_resistance(docs, entropy_ranks(docs))
