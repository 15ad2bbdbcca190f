"""Find and cut benchmark text in training documents with an FM-index per shard.

A shard is one block of documents inside a task. Its words are numbered by the
benchmark's vocabulary. A phrase can only occur where neighbouring words also
stand side by side in the benchmark, so all other words are left out before the
index is built: this loses no occurrence and keeps the index small. All phrases
are then searched backwards at once, their occurrences located through sampled
suffix positions, and the hit words merged into spans. Documents are never
shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from curbside.llm.fm_index import FMIndex
from curbside.llm.texts import (
    as_bytes, blocks, documents, lower_ascii, mix, prefix_hashes, separator_table, steps,
    substring_hashes, words,
)

# Words are runs of ASCII digits and letters and of all characters beyond ASCII.
SEPARATORS = bytes(b for b in range(128) if not chr(b).isalnum())
_TABLE = separator_table(SEPARATORS)
_FOUND = {
    "n_words": "long", "items": "array<string>", "hits": "array<struct<start:long,end:long>>", "n_hit": "long",
}


def _word_hashes(column: pa.Array) -> tuple[np.ndarray, ...]:
    data, offsets = as_bytes(column)
    data = lower_ascii(data)
    starts, ends, first = words(data, offsets, _TABLE)
    return substring_hashes(prefix_hashes(data), starts, ends), starts, ends, first, offsets


def _pairs(hashes: np.ndarray) -> np.ndarray:
    return mix(hashes[:-1] * np.uint64(3) + hashes[1:])


class Phrases:
    """The windows of a block of benchmark items, as rows of numbered words."""

    def __init__(self, items: list[str | None], texts: list[str | None], window: int):
        hashes, _, _, first, _ = _word_hashes(pa.array(texts, pa.string()))
        self.vocabulary, number = np.unique(hashes, return_inverse=True)
        number += 2
        rows: dict[tuple, set] = {}
        pairs = []
        for item, a, b in zip(items, first[:-1].tolist(), first[1:].tolist()):
            pairs.append(_pairs(hashes[a:b]))
            for at in range(a, max(b - window, a) + 1 if b > a else a):
                rows.setdefault(tuple(number[at : min(at + window, b)].tolist()), set()).add(item)
        self.pairs = np.unique(np.concatenate(pairs)) if pairs else np.zeros(0, np.uint64)
        self.items = [sorted(i for i in found if i is not None) for found in rows.values()]
        self.lengths = np.array([len(r) for r in rows], np.int64)
        self.words = np.array([(0,) * (window - len(r)) + r for r in rows], np.int64).reshape(-1, window)

    def occurrences(self, hashes: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Phrase and first word of every occurrence within a document."""
        none = np.zeros(0, np.int64)
        if not len(self.lengths) or not len(hashes):
            return none, none
        number = np.minimum(np.searchsorted(self.vocabulary, hashes), len(self.vocabulary) - 1)
        known = self.vocabulary[number] == hashes
        joined = np.zeros(len(hashes) + 1, bool)
        both = np.flatnonzero(known[:-1] & known[1:]) + 1
        pair = mix(hashes[both - 1] * np.uint64(3) + hashes[both])
        if len(self.pairs):
            found = np.minimum(np.searchsorted(self.pairs, pair), len(self.pairs) - 1)
            joined[both] = self.pairs[found] == pair
        joined[first] = False
        # Runs of words that also follow each other in the benchmark.
        begin = np.flatnonzero(known & ~joined[:-1])
        size = np.diff(np.r_[begin, len(hashes)])
        unknown = np.r_[0, np.cumsum(~known)]
        size -= unknown[begin + size] - unknown[begin]
        begin, size = begin[size >= self.lengths.min()], size[size >= self.lengths.min()]
        if not len(begin):
            return none, none
        # Each run is followed by a mark, so that no phrase crosses its end.
        place = np.repeat(begin, size + 1) + steps(size + 1)
        text = number[np.minimum(place, len(hashes) - 1)] + 2
        text[np.cumsum(size + 1) - 1] = 1
        index = FMIndex(text, len(self.vocabulary) + 1)
        low, high = index.search(self.words, self.lengths)
        count = high - low
        phrase = np.repeat(np.arange(len(count)), count)
        rows = steps(count) + low[phrase]
        return phrase, place[index.locate(rows)]


def _search(phrases: Phrases):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches):
            hashes, starts, ends, first, offsets = _word_hashes(block.column("text"))
            phrase, at = phrases.occurrences(hashes, first)
            change = np.zeros(len(hashes) + 1, np.int64)
            np.add.at(change, at, 1)
            np.add.at(change, at + phrases.lengths[phrase], -1)
            # Words that an earlier block of items has hit stay hit.
            known = block.column("hits").to_pylist()
            for row, spans in enumerate(known):
                for span in spans or ():
                    a, b = np.searchsorted(starts, (offsets[row] + span["start"], offsets[row] + span["end"]))
                    change[a] += 1
                    change[b] -= 1
            hit = np.cumsum(change)[:-1] > 0
            total = np.r_[0, np.cumsum(hit)]
            edge = np.zeros(len(hashes) + 1, bool)
            edge[first] = True
            begin = np.flatnonzero(hit & (edge[:-1] | ~np.r_[False, hit[:-1]]))
            end = np.flatnonzero(hit & (edge[1:] | ~np.r_[hit[1:], False]))
            row_of = np.searchsorted(first, begin, "right") - 1
            spans: list[list] = [[] for _ in range(block.num_rows)]
            for row, a, b in zip(row_of.tolist(), starts[begin].tolist(), ends[end].tolist()):
                spans[row].append({"start": a - int(offsets[row]), "end": b - int(offsets[row])})
            items = [set(found or ()) for found in block.column("items").to_pylist()]
            rows = np.searchsorted(first, at, "right") - 1
            for row, which in set(zip(rows.tolist(), phrase.tolist())):
                items[row].update(phrases.items[which])
            found = {
                "n_words": pa.array(np.diff(first)), "items": pa.array(map(sorted, items), pa.list_(pa.string())),
                "hits": pa.array(spans, block.schema.field("hits").type),
                "n_hit": pa.array(total[first[1:]] - total[first[:-1]]),
            }
            yield pa.record_batch([found.get(n, block.column(n)) for n in block.schema.names], names=block.schema.names)
    return run


def _item_blocks(benchmark: DataFrame, limit: int) -> Iterator[tuple[list, list]]:
    """Benchmark items in blocks of about ``limit`` characters."""
    items, texts, size = [], [], 0
    for item, text in benchmark.toLocalIterator():
        items.append(item)
        texts.append(text)
        size += len(text or "")
        if size >= limit:
            yield items, texts
            items, texts, size = [], [], 0
    yield items, texts


def find_benchmark_text(
    docs: DataFrame, benchmark: DataFrame, window: int = 13, block_chars: int = 16_000_000,
    doc_id: str = "doc_id", text: str = "text", carry: Sequence[str] = (),
) -> DataFrame:
    """Mark the words of each document that lie in a phrase of the benchmark.

    ``benchmark`` has two columns, an item's id and its text. Its phrases are all
    runs of ``window`` words; an item of fewer words is one phrase. Items are sent
    to the tasks in blocks of ``block_chars`` characters, with one pass each.

    Returns one row per input row: ``doc_id``, ``text``, ``carried`` (a struct of the
    columns in ``carry``), ``n_words``, ``items`` (ids, as sorted strings, of items
    with a phrase in the text), ``hits`` (byte ranges of hit words, merged) and
    ``n_hit`` (hit words). Letters A-Z match in either case. A null text has no
    words, nor has a null item; items without an id mark words but aren't listed.
    """
    out = documents(docs, doc_id, text, carry)
    out = out.select("*", *[F.lit(None).cast(kind).alias(name) for name, kind in _FOUND.items()])
    ids, bodies = benchmark.columns
    for items, texts in _item_blocks(benchmark.select(F.col(ids).cast("string"), bodies), block_chars):
        out = out.mapInArrow(_search(Phrases(items, texts, window)), out.schema)
    return out


def contaminated(share: int = 20):
    """Whether at least one word in ``share`` is hit."""
    return (F.col("n_hit") > 0) & (F.col("n_hit") * share >= F.col("n_words"))


def contamination_report(spark, root: str) -> DataFrame:
    """Per document of ``root``: words, hit words, the benchmark items found, and the verdict."""
    read = lambda name: spark.read.parquet(f"{root}/{name}.parquet")
    found = find_benchmark_text(read("documents"), read("benchmark").select("item_id", "text"))
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ",").cast("binary"), 256).alias("items_sha256"),
        contaminated().alias("contaminated"),
    )
