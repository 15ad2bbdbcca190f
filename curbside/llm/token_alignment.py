"""Alignment of the tokens that two tokenizers make of the same text.

Both id lists are laid over the text's bytes. A dictionary from byte offset to position
is kept for the ends of each list; offsets in both dictionaries are common ends, and
sorted they slice the two lists into groups that cover the same bytes. Links are the
pairs within a group whose bytes overlap.

Neither tokenizer lets a token reach over the space between two words, so such a space
always begins a group. Each distinct piece between two of them is encoded and
aligned once per task, however often it occurs.
"""

from __future__ import annotations

import os
import re
from collections.abc import Callable, Iterator, Sequence
from functools import lru_cache
from itertools import accumulate

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from curbside.llm.texts import blocks, documents, extended, steps, stored

# A single space between two other characters that are not white space.
_GAP = re.compile(r"(?<=\S) (?=\S)")
_KEPT_BYTES = 150_000_000

# Bits of an id: a link is ``a << ID_BITS | b``, and a row number still fits before it.
ID_BITS = 21


def byte_level_alphabet() -> dict[str, int]:
    """The character that stands for each byte in byte-level vocabularies.

    Visible Latin-1 characters stand for themselves, the other bytes for those from U+0100 on.
    """
    shown = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [b for b in range(256) if b not in shown]
    return {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}


def aligned_groups(
    a: Sequence[int], b: Sequence[int], a_sizes: Sequence[int], b_sizes: Sequence[int]
) -> tuple[list[str], list[int]]:
    """Groups as ``a1,a2|b1``, and all links as ``a << ID_BITS | b``, of two id lists over the same bytes."""
    a_at = dict(zip(accumulate(a_sizes), range(1, len(a) + 1)))
    b_at = dict(zip(accumulate(b_sizes), range(1, len(b) + 1)))
    groups, links, i, j = [], [], 0, 0
    for end in sorted(a_at.keys() & b_at.keys()):
        next_i, next_j = a_at[end], b_at[end]
        if next_i == i + 1 and next_j == j + 1:
            groups.append(f"{a[i]}|{b[j]}")
            links.append(a[i] << ID_BITS | b[j])
        else:
            groups.append(f"{','.join(map(str, a[i:next_i]))}|{','.join(map(str, b[j:next_j]))}")
            a_left, b_left, x, y = a_sizes[i], b_sizes[j], i, j
            links.append(a[i] << ID_BITS | b[j])
            while a_left != b_left:
                # Go on behind the token that ends first.
                if a_left < b_left:
                    x, b_left = x + 1, b_left - a_left
                    a_left = a_sizes[x]
                else:
                    y, a_left = y + 1, a_left - b_left
                    b_left = b_sizes[y]
                links.append(a[x] << ID_BITS | b[y])
        i, j = next_i, next_j
    return groups, links


class Aligner:
    """Aligns pieces of text and remembers them by number."""

    def __init__(self, byte_level: str, pieces: bytes, most_bytes: int = _KEPT_BYTES):
        self.first = Tokenizer.from_str(byte_level)
        self.first.encode_special_tokens = True
        self.first.no_truncation()
        self.first.no_padding()
        self.second = sentencepiece.SentencePieceProcessor(model_proto=pieces)
        alphabet = byte_level_alphabet()
        self.a_bytes = {i: bytes(map(alphabet.get, token)) for token, i in self.first.get_vocab().items()
                        if alphabet.keys() >= set(token)}
        model = self.second
        self.b_bytes = [bytes([int(model.id_to_piece(i)[3:5], 16)]) if model.is_byte(i)
                        else model.id_to_piece(i).replace("▁", " ").encode() for i in range(model.get_piece_size())]
        self.most_bytes = most_bytes
        self.forget()

    def forget(self) -> None:
        self.number: dict[str, int] = {}
        self.groups: list[str] = []
        self.sizes = np.zeros((0, 4), np.int64)  # tokens of both kinds, groups, links
        self.links = np.zeros(0, np.int64)
        self.held = 0

    def learn(self, pieces: set[str]) -> None:
        """Align the pieces that are not known yet. A piece that either tokenizer alters has no groups."""
        if self.held > self.most_bytes:
            self.forget()
        new = list(pieces - self.number.keys())
        all_sizes, all_links = [], []
        a_bytes, b_bytes = self.a_bytes.__getitem__, self.b_bytes.__getitem__
        coded = self.first.encode_batch_fast([" " + p for p in new], add_special_tokens=False)
        for piece, found, b in zip(new, coded, self.second.encode(new, num_threads=1)):
            a, whole, groups, links = found.ids, f" {piece}".encode(), [], []
            a_parts, b_parts = list(map(a_bytes, a)), list(map(b_bytes, b))
            if b"".join(a_parts) == whole == b"".join(b_parts):
                groups, links = aligned_groups(a, b, list(map(len, a_parts)), list(map(len, b_parts)))
            self.number[piece] = len(self.number)
            self.groups.append(";".join(groups))
            all_sizes.append((len(a), len(b), len(groups), len(links)))
            all_links += links
            self.held += 8 * len(whole) + 250
        if new:
            self.sizes = np.concatenate([self.sizes, np.array(all_sizes, np.int64)])
            self.links = np.concatenate([self.links, np.array(all_links, np.int64)])


@lru_cache(maxsize=1)
def _aligner(byte_level: str, pieces: bytes) -> Aligner:
    """One aligner for all tasks of a Python worker."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    return Aligner(byte_level, pieces)


def _aligned_block(aligner: Aligner, texts: list[str | None]) -> dict[str, pa.Array | np.ndarray]:
    pieces = [_GAP.split(t) if t else [] for t in texts]
    aligner.learn({p for row in pieces for p in row})
    numbers = [list(map(aligner.number.__getitem__, row)) for row in pieces]
    number = np.array([n for row in numbers for n in row], np.int64)
    row = np.repeat(np.arange(len(texts)), list(map(len, pieces)))
    sizes = aligner.sizes[number]
    altered = np.zeros(len(texts), bool)
    altered[row[sizes[:, 2] == 0]] = True
    keep = ~altered[row]
    number, row, sizes = number[keep], row[keep], sizes[keep]
    sums = np.stack([np.bincount(row, column, len(texts)) for column in sizes.T]).astype(np.int64)

    starts = np.cumsum(aligner.sizes[:, 3]) - aligner.sizes[:, 3]
    links = aligner.links[np.repeat(starts[number], sizes[:, 3]) + steps(sizes[:, 3])]
    owned = np.sort(np.repeat(row << 2 * ID_BITS, sizes[:, 3]) | links)
    first = np.flatnonzero(np.diff(owned, prepend=-1))
    times = np.diff(first, append=len(owned)).astype(np.int32)
    owned = owned[first]
    offsets = np.searchsorted(owned, np.arange(len(texts) + 1) << 2 * ID_BITS).astype(np.int32)
    groups = ["" if bad else ";".join(map(aligner.groups.__getitem__, row)) for row, bad in zip(numbers, altered)]
    return dict(zip(("n_a", "n_b", "n_groups", "n_links"), sums)) | {
        "groups": pa.array(groups, pa.string()),
        "pairs": pa.ListArray.from_arrays(offsets, pa.array(owned & ((1 << 2 * ID_BITS) - 1))),
        "times": pa.ListArray.from_arrays(offsets, pa.array(times))}


def align_documents(
    docs: DataFrame, byte_level: str, pieces: str, doc_id: str = "doc_id", text: str = "text", carry: Sequence[str] = ()
) -> DataFrame:
    """Encode every text with two tokenizers and align their tokens.

    ``byte_level`` is the path of a byte-level definition for the ``tokenizers`` library, which gets a
    space before the text, ``pieces`` that of a ``sentencepiece`` model, which puts one there itself.
    No special tokens are added, and their strings in a text are ordinary text.

    Returns one row per input row: ``doc_id``, ``carried`` (a struct of the columns in ``carry``); ``n_a``,
    ``n_b``, ``n_groups`` and ``n_links``; ``groups`` as ``a1,a2|b1;a3|b2,b3`` in decimal ids; ``pairs``, the distinct
    linked ids as ``a << ID_BITS | b``, and ``times``, the links of each. A null or empty text, and one that either
    tokenizer can't give back byte for byte, has no tokens: zeros and empty values.
    """
    with open(byte_level, encoding="utf-8") as file:
        definition = file.read()
    with open(pieces, "rb") as file:
        model = file.read()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = _aligner(definition, model)
        for block in blocks(batches):
            found = _aligned_block(aligner, block.column("text").to_pylist())
            kept = {c: block.column(c) for c in ("doc_id", "carried")}
            yield pa.record_batch(kept | found)

    source = documents(docs, doc_id, text, carry)
    return source.mapInArrow(run, extended(source, (
        "n_a long, n_b long, n_groups long, n_links long, groups string, pairs array<long>, times array<int>"), drop=["text"]))


def _flat(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All values of a list column, and each row's number of them."""
    return column.flatten().to_numpy(zero_copy_only=False), column.value_lengths().to_numpy(zero_copy_only=False)


def _count_pairs(batches: Iterator[pa.RecordBatch], most: int = 2_000_000) -> Iterator[pa.RecordBatch]:
    """Rows that hold each pair, added up within a task until there are ``most`` pairs."""
    pairs, docs = np.zeros(0, np.int64), np.zeros(0, np.int64)
    for batch in batches:
        new, n = np.unique(_flat(batch.column("pairs"))[0], return_counts=True)
        both, at = np.unique(np.r_[pairs, new], return_inverse=True)
        pairs, docs = both, np.bincount(at, np.r_[docs, n], len(both)).astype(np.int64)
        if len(pairs) >= most:
            yield pa.record_batch({"pair": pairs, "docs": docs})
            pairs, docs = pairs[:0], docs[:0]
    yield pa.record_batch({"pair": pairs, "docs": docs})


def _look_up(pairs: np.ndarray, docs: np.ndarray, tops: tuple[np.ndarray, np.ndarray]) -> Callable:
    """Score the links whose pairs are in the table; list the others with their id's highest count."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            asked, sizes = _flat(batch.column("pairs"))
            times = _flat(batch.column("times"))[0].astype(np.int64)
            row = np.repeat(np.arange(len(sizes)), sizes)
            at = np.minimum(np.searchsorted(pairs, asked), max(len(pairs) - 1, 0))
            known = pairs[at] == asked if len(pairs) else np.zeros(len(asked), bool)
            top = tops[1][np.searchsorted(tops[0], asked >> ID_BITS)]
            n = np.where(known, docs[at], 0) if len(pairs) else np.zeros(len(asked), np.int64)
            sums = np.zeros((2, len(sizes)), np.int64)
            np.add.at(sums[0], row, times * (known & (n == top)))
            np.add.at(sums[1], row, times * n)
            ends = np.r_[0, np.cumsum(np.bincount(row[~known], minlength=len(sizes)))].astype(np.int32)
            rest = pa.StructArray.from_arrays([asked[~known], times[~known], top[~known]], ["pair", "times", "top"])
            kept = {c: batch.column(c) for c in batch.schema.names if c not in ("pairs", "times")}
            yield pa.record_batch(kept | {"n_best": sums[0], "count_sum": sums[1], "rest": pa.ListArray.from_arrays(ends, rest)})
    return run


def link_support(aligned: DataFrame, most_pairs: int = 500_000) -> DataFrame:
    """Tell how well the links of each row are supported by the whole corpus.

    A pair's count is the number of rows that hold it in ``pairs``. This replaces ``pairs`` and ``times``
    by ``n_best``, the links whose count is the highest of their first id, ties included, and ``count_sum``, the
    counts of all links added up. All other columns stay.

    Frequent pairs are looked up in a table that every task holds. A pair is frequent if it makes up at least one in
    ``most_pairs`` of all rows' pairs, so there can't be more of them. The other pairs are joined.
    """
    rows = stored(aligned.withColumn("_row", F.monotonically_increasing_id()), "aligned")
    counts = stored(rows.select("pairs").mapInArrow(_count_pairs, "pair long, docs long").groupBy("pair").agg(
        F.sum("docs").alias("docs")), "link-counts")
    least = -(-(counts.agg(F.sum("docs")).first()[0] or 0) // most_pairs)
    frequent = counts.where(F.col("docs") >= least).toArrow().sort_by("pair")
    tops = counts.groupBy(F.shiftright("pair", ID_BITS).alias("a")).agg(F.max("docs").alias("top")).toArrow().sort_by("a")
    look_up = _look_up(*(frequent[c].to_numpy() for c in ("pair", "docs")), tuple(tops[c].to_numpy() for c in ("a", "top")))
    found = stored(rows.mapInArrow(look_up, extended(
        rows, "n_best long, count_sum long, rest array<struct<pair:long,times:long,top:long>>", drop=["pairs", "times"])), "links")
    rare = found.select("_row", F.inline("rest")).join(counts.where(F.col("docs") < least), "pair")
    more = rare.groupBy("_row").agg(
        F.sum(F.when(F.col("docs") == F.col("top"), F.col("times")).otherwise(0)).alias("_best"),
        F.sum(F.col("times") * F.col("docs")).alias("_sum"))
    kept = [F.col(c) for c in aligned.columns if c not in ("pairs", "times")]
    total = lambda name, part: (F.col(name) + F.coalesce(part, F.lit(0))).alias(name)
    return found.join(more, "_row", "left").select(*kept, total("n_best", "_best"), total("count_sum", "_sum"))


def alignment_digest(spark, root: str) -> DataFrame:
    """Per document of ``root``: its tokens, groups and links, a hash of the groups, and the links' support."""
    folder = os.environ["TOKENIZER_DIR"]
    aligned = align_documents(
        spark.read.parquet(f"{root}/documents.parquet"), f"{folder}/byte_bpe_50k.json", f"{folder}/piece_bpe_32k.model")
    hashed = F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256)).alias("groups_sha256")
    found = link_support(aligned.select("doc_id", "n_a", "n_b", "n_groups", "n_links", hashed, "pairs", "times"))
    return found.select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")
