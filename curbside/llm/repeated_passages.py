"""Exact removal of passages that occur more than once in a corpus.

Every string of ``length`` bytes that also starts elsewhere, in the same or in
another document, is a repeat, and all bytes under repeats are removed.

Sorting all suffixes of a large corpus would move each text many times over.
Each string is therefore filed under its *anchor*: the substring of ``length
* 2 // 5`` bytes in it whose hash is smallest. Equal strings have equal anchors
at equal places, and neighbouring strings mostly share one, so a document
becomes a short list of *stretches*, the runs of strings with one anchor.

1. Stretches whose anchor occurs once in the corpus hold no repeat.
2. A stretch that occurs twice as a whole is repeated as a whole.
3. What is left are the edges of repeated passages. One copy of each such
   stretch meets the others of its anchor, where the suffixes before and after
   the anchor are sorted (``suffixes.py``): strings are equal if their parts on
   both sides fall under equal common extensions.

An anchor with more than ``largest_group`` different surroundings is not
brought into one task. Its strings are counted one by one instead, with the
same result.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from curbside.llm.suffixes import Suffixes
from curbside.llm.texts import (
    as_bytes, blocks, distinct_hashes, documents, extended, mix, powers, prefix_hashes, steps, stored, substring_hashes,
    whole_groups,
)

# Positions in a block are kept in the low bits of the hashes that are compared.
_PLACE_BITS = 18
_PLACE = np.uint64((1 << _PLACE_BITS) - 1)
_KEYS = ["anchor", "content"]


def _window_minima(values: np.ndarray, width: int) -> np.ndarray:
    """The smallest value of every ``width`` neighbours."""
    rows = -(-len(values) // width)
    padded = np.full(rows * width, np.iinfo(np.uint64).max, np.uint64)
    padded[: len(values)] = values
    table = padded.reshape(rows, width)
    from_left = np.minimum.accumulate(table, axis=1).ravel()
    to_right = np.minimum.accumulate(table[:, ::-1], axis=1)[:, ::-1].ravel()
    last = len(values) - width + 1
    return np.minimum(to_right[:last], from_left[width - 1 : len(values)])


def _stretches(data: np.ndarray, offsets: np.ndarray, length: int) -> Iterator[tuple]:
    """Row, anchor hash, content hash, first start, last start and anchor of each stretch.

    Periodic text gives the same stretch over and over. Such a run is listed once, with
    the number of stretches and the last start of them all.

    Long blocks are cut where needed. A stretch that is cut has another content
    than its whole copies, and is then settled in the third step.
    """
    part = length * 2 // 5
    width = length - part + 1
    step = (1 << _PLACE_BITS) - length
    for cut in range(0, len(data) - length + 1, step):
        piece = data[cut : cut + step + length - 1]
        prefix = prefix_hashes(piece)
        parts = mix((prefix[part:] - prefix[:-part]) * powers(len(prefix))[0][: len(prefix) - part])
        places = np.arange(len(parts), dtype=np.uint64)
        anchor = (_window_minima((parts & ~_PLACE) | places, width) & _PLACE).astype(np.int64)
        row = np.searchsorted(offsets, np.arange(cut, cut + len(anchor)), "right") - 1
        changed = (anchor[1:] != anchor[:-1]) | (row[1:] != row[:-1])
        fits = np.arange(cut, cut + len(anchor)) + length <= offsets[row + 1]
        changed |= fits[1:] != fits[:-1]
        first = np.flatnonzero(np.r_[True, changed])
        last = np.r_[first[1:], len(anchor)] - 1
        first, last = first[fits[first]], last[fits[first]]
        row, at = row[first], anchor[first]
        content = distinct_hashes(piece, prefix, first, last + length)
        again = (row[1:] == row[:-1]) & (content[1:] == content[:-1]) & (first[1:] == last[:-1] + 1)
        run = np.flatnonzero(np.r_[True, ~again][: len(row)])
        times = np.diff(np.r_[run, len(row)])
        base = cut - offsets[row[run]]
        until = base + last[run + times - 1]
        yield row[run], parts[at[run]], content[run], base + first[run], base + last[run], base + at[run], times, until


def _list_stretches(length: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches):
            rows = block.column("row")
            for row, anchor, content, *numbers in _stretches(*as_bytes(block.column("text")), length):
                yield pa.record_batch(
                    [rows.take(pa.array(row)), *(pa.array(x.view(np.int64)) for x in (anchor, content)),
                     *(pa.array(x.astype(np.int64)) for x in numbers)],
                    names=["row", *_KEYS, "first", "last", "at", "times", "until"],
                )
    return run


def _repeated_starts(
    data: np.ndarray, offsets: np.ndarray, group: np.ndarray,
    first: np.ndarray, last: np.ndarray, at: np.ndarray, length: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Stretch and start of every string that is in two stretches of a group.

    With the anchor at ``at``, the string that starts ``d`` bytes before it is
    ``d`` bytes on the left and ``length - d`` on the right.
    """
    lead = at - first
    right = Suffixes(data, offsets[:-1] + lead, np.diff(offsets) - lead)
    left = Suffixes(data[::-1], len(data) - offsets[:-1] - lead, lead)
    sides = [side.sort(group) for side in (left, right)]
    count = last - first + 1
    stretch = np.repeat(np.arange(len(first)), count)
    start = steps(count) + first[stretch]
    before = at[stretch] - start
    names = [_class_at(order, common, stretch, need)
             for (order, common), need in zip(sides, (before, length - before))]
    key = np.rec.fromarrays([before, *names])
    order = np.lexsort((names[1], names[0], before))
    same = key[order][1:] == key[order][:-1]
    repeated = np.zeros(len(start), bool)
    repeated[order[1:][same]] = True
    repeated[order[:-1][same]] = True
    return stretch[repeated], start[repeated]


def _class_at(order: np.ndarray, common: np.ndarray, item: np.ndarray, depth: np.ndarray) -> np.ndarray:
    """First place, in sorted order, of the items that agree with ``item`` for ``depth`` bytes.

    It is the nearest place at or before the item's own whose common prefix with
    its predecessor is shorter than ``depth``. Minima over runs of 1, 2, 4, ...
    places find it in a logarithmic number of jumps.
    """
    place = np.empty(len(order), np.int64)
    place[order] = np.arange(len(order))
    minima = [common]
    while (1 << len(minima)) <= len(common):
        half, below = 1 << (len(minima) - 1), minima[-1]
        minima.append(np.minimum(below, np.r_[np.full(half, -1), below[:-half]]))
    where = place[item]
    for level in reversed(range(len(minima))):
        whole = minima[level][where] >= depth
        where = np.where(whole, where - (1 << level), where)
    return where


def _settle_edges(length: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches, "anchor", 1024):
            group, first, last, at = (table.column(c).to_numpy() for c in ("anchor", "first", "last", "at"))
            data, offsets = as_bytes(table.column("text").combine_chunks())
            stretch, start = _repeated_starts(data, offsets, group, first, last, at, length)
            new = np.flatnonzero(np.r_[True, (np.diff(start) != 1) | (np.diff(stretch) != 0)][: len(start)])
            end = np.r_[new[1:], len(start)][: len(new)] - 1
            yield pa.record_batch(
                [table.column("row").combine_chunks().take(pa.array(stretch[new])),
                 pa.array(start[new]), pa.array(start[end] + length)],
                names=["row", "start", "end"],
            )
    return run


def _string_hashes(length: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches):
            data, offsets = as_bytes(block.column("text"))
            first, last = (block.column(c).to_numpy() for c in ("first", "last"))
            count = last - first + 1
            stretch = np.repeat(np.arange(len(first)), count)
            step = steps(count)
            begin = offsets[stretch] + step
            prefix = prefix_hashes(data)
            half = begin + length // 2
            yield pa.record_batch(
                [block.column("row").take(pa.array(stretch)),
                 pa.array(distinct_hashes(data, prefix, begin, begin + length).view(np.int64)),
                 pa.array(substring_hashes(prefix, half, begin + length).view(np.int64)),
                 pa.array(first[stretch] + step)],
                names=["row", "whole", "half", "start"],
            )
    return run


def _widened(text: bytes, start: int, end: int) -> tuple[int, int]:
    """The range with the whole of the UTF-8 characters that its edges split."""
    inside = lambda at: at < len(text) and text[at] & 0xC0 == 0x80
    while start and inside(start):
        start -= 1
    while inside(end):
        end += 1
    return start, end


def _cut(batches: Iterator[pa.RecordBatch], whole_characters: bool) -> Iterator[pa.RecordBatch]:
    """Merge each row's spans and take them out of its text."""
    for block in blocks(batches):
        kept, merged = [], []
        for text, spans in zip(block.column("text"), block.column("spans").to_pylist()):
            text, runs = text.as_py() or b"", []
            for start, end in sorted((s["start"], s["end"]) for s in spans or ()):
                if whole_characters:
                    start, end = _widened(text, start, end)
                if runs and start <= runs[-1]["end"]:
                    runs[-1]["end"] = max(runs[-1]["end"], end)
                else:
                    runs.append({"start": start, "end": end})
            edges = [0, *(x for r in runs for x in (r["start"], r["end"])), len(text)]
            kept.append(b"".join(text[a:b] for a, b in zip(edges[::2], edges[1::2])) if runs else text)
            merged.append(runs)
        yield pa.record_batch(
            [block.column("doc_id"), block.column("text"), block.column("carried"),
             pa.array(merged, block.schema.field("spans").type), pa.array(kept, pa.binary())],
            names=["doc_id", "text", "carried", "spans", "kept"],
        )


def remove_repeated_passages(
    docs: DataFrame, length: int = 400, doc_id: str = "doc_id", text: str = "text",
    carry: Sequence[str] = (), largest_group: int = 4096, whole_characters: bool = False,
) -> DataFrame:
    """Take every byte out of ``text`` that a repeated string of ``length`` bytes covers.

    Returns one row per input row: ``doc_id``, ``text`` (the UTF-8 bytes before),
    ``kept`` (the bytes left), ``spans`` (the removed byte ranges, merged and in
    order) and ``carried`` (a struct of the columns named in ``carry``).
    Repeats are judged on the input texts; no copy is spared. A null text is
    empty. A text shorter than ``length`` stays whole. Repeated rows repeat each
    other's text. An empty table gives an empty result. ``length`` must
    lie between 5 and 100,000. With ``whole_characters``, a UTF-8 character goes as a
    whole if a removed range splits it.
    """
    docs = documents(docs, doc_id, text, carry).withColumn(
        "text", F.coalesce(F.col("text").cast("binary"), F.lit(b""))
    ).withColumn("row", F.concat(
        F.unhex(F.md5("text")), F.coalesce(F.col("doc_id").cast("string"), F.lit("")).cast("binary")))
    listed = docs.where(F.octet_length("text") >= length).select("row", "text").mapInArrow(
        _list_stretches(length),
        "row binary, anchor long, content long, first long, last long, at long, times long, until long",
    )
    listed = stored(listed, "stretches")
    # Tables that meet very frequent anchors or contents are stored first: Spark
    # splits a hot key's rows over tasks only if it shuffles both sides as they are.
    anchors = listed.groupBy("anchor").agg(F.sum("times").alias("_n")).where("_n > 1")
    anchors = stored(anchors.select("anchor"), "shared-anchors")
    shared = stored(listed.join(anchors, "anchor", "left_semi"), "shared-stretches")

    contents = stored(shared.groupBy(*_KEYS).agg(
        F.sum("times").alias("copies"), F.min(F.struct("row", "first", "last", "at")).alias("one")
    ), "stretch-contents")
    whole = shared.join(contents.where("copies > 1").select(*_KEYS), _KEYS, "left_semi").select(
        "row", F.col("first").alias("start"), (F.col("until") + length).alias("end")
    )
    # Only anchors with a stretch that has no whole copy need a closer look.
    edges = contents.groupBy("anchor").agg(
        F.count(F.lit(1)).alias("surroundings"), F.min("copies").alias("_fewest")
    ).where("_fewest = 1 and surroundings > 1")
    texts = docs.select("row", F.col("text").alias("_text"))
    open_ = contents.join(edges, "anchor").select("anchor", "surroundings", "one.*")
    begin, size = F.col("first") + 1, F.col("last") - F.col("first") + length
    open_ = open_.join(texts, "row").withColumn(
        "text", F.substring("_text", begin.cast("int"), size.cast("int"))).drop("_text").dropDuplicates(["row", "first", "last"])
    open_ = stored(open_, "open-stretches")
    settled = open_.where(F.col("surroundings") <= largest_group).drop("surroundings").repartition(
        "anchor").sortWithinPartitions("anchor").mapInArrow(
        _settle_edges(length), "row binary, start long, end long")
    strings = open_.where(F.col("surroundings") > largest_group).select(
        "row", "text", "first", "last").mapInArrow(
        _string_hashes(length), "row binary, whole long, half long, start long")
    repeated = strings.groupBy("whole", "half").agg(F.count(F.lit(1)).alias("_n")).where("_n > 1")
    counted = strings.join(repeated, ["whole", "half"], "left_semi").select(
        "row", "start", (F.col("start") + length).alias("end"))

    spans = whole.unionByName(settled).unionByName(counted).groupBy("row").agg(
        F.collect_set(F.struct("start", "end")).alias("spans"))
    found = docs.join(spans, "row", "left").select("doc_id", "text", "carried", "spans")
    return found.mapInArrow(lambda batches: _cut(batches, whole_characters), extended(found, "kept binary"))


def repeated_passage_digest(spark, root: str) -> DataFrame:
    """Per document of ``root``: bytes, removed bytes and runs, and a hash of what stays."""
    docs = spark.read.parquet(f"{root}/documents.parquet")
    cut = remove_repeated_passages(docs)
    removed = F.aggregate("spans", F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["start"])
    return cut.select(
        "doc_id", F.octet_length("text").cast("long").alias("n_bytes"), removed.alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"),
    )
