"""Word counts of a corpus, with misspellings planted by a fixed rule.

Words are runs of Latin letters up to U+00FF. They are kept in Latin-1, where one
byte is one letter, so lengths, edits and code-point order can be read off bytes.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from curbside.llm.texts import as_bytes, blocks, few_rows_at_once, lower_ascii, separator_table, words

_GAP = separator_table(b"\0")
_LONG = 64


def _crc_table() -> np.ndarray:
    """One entry for each byte, from the polynomial of CRC-32."""
    table = np.arange(256, dtype=np.uint32)
    for _ in range(8):
        table = np.where(table & 1, np.uint32(0xEDB88320), np.uint32(0)) ^ (table >> 1)
    return table


_CRC = _crc_table()


def continued_crc32(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, before: np.ndarray) -> np.ndarray:
    """CRC-32 of ``data[start:end]`` behind a prefix whose CRC-32 is ``before``, for all ranges at once."""
    state = before.astype(np.uint32)
    long = np.flatnonzero(ends - starts > _LONG)
    for i in long.tolist():
        state[i] = zlib.crc32(data[starts[i] : ends[i]].tobytes(), int(before[i]))
    size = np.where(ends - starts > _LONG, 0, ends - starts)
    order = np.argsort(-size, kind="stable")
    at, left, now = starts[order], size[order], ~state[order]
    for step in range(int(size.max(initial=0))):
        n = int(np.searchsorted(-left, -step, "left"))  # ranges longer than ``step``
        now[:n] = _CRC[(now[:n] ^ data[at[:n] + step]) & 0xFF] ^ (now[:n] >> 8)
    state[order] = ~now
    return state


def letters(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes with A-Z lowered and all but Latin letters zero, and where a letter takes two bytes."""
    lower = lower_ascii(data)
    lead = data == 0xC3
    second = np.r_[False, lead[:-1]] if len(data) else lead
    ascii_letter = (lower >= 97) & (lower <= 122)
    return np.where(ascii_letter | lead | second, lower, 0), lead


def _block_words(block: pa.RecordBatch, shortest: int, every: int) -> pa.Array:
    """All words of a block in Latin-1, after planting."""
    data, at = as_bytes(block.column("text"))
    clean, lead = letters(data)
    starts, ends, first = words(clean, at, _GAP)
    leads = np.r_[0, np.cumsum(lead)]
    size = ends - starts - (leads[ends] - leads[starts])
    row = np.repeat(np.arange(block.num_rows), np.diff(first))
    use = size >= shortest
    starts, ends, size, row = starts[use], ends[use], size[use], row[use]

    # One letter in Latin-1: its second byte in UTF-8 plus 64.
    latin = clean + np.where(np.r_[False, lead[:-1]], 64, 0).astype(np.uint8) if len(data) else clean
    latin = latin[~lead]
    begin = starts - leads[starts]
    inside = np.zeros(len(latin) + 1, np.int8)
    inside[begin] += 1
    inside[begin + size] -= 1
    keep = np.cumsum(inside[:-1], dtype=np.int8).astype(bool)
    if every:
        names = block.column("doc_id").to_pylist()
        before = np.array([zlib.crc32(f"{name}:".encode()) for name in names], np.uint32)
        mark = continued_crc32(clean, starts, ends, before[row])
        cut = mark % every == 0
        keep[begin[cut] + mark[cut] % size[cut]] = False
        size = size - cut
    offsets = np.r_[0, np.cumsum(size)].astype(np.int64)
    found = pa.LargeBinaryArray.from_buffers(
        pa.large_binary(), len(size), [None, pa.py_buffer(offsets), pa.py_buffer(latin[keep])])
    return found.filter(pa.array(size >= shortest))


def word_counts(
    docs: DataFrame, shortest: int = 7, least: int = 2, every: int = 31, doc_id: str = "doc_id", text: str = "text"
) -> DataFrame:
    """``word`` (Latin-1 bytes), ``size`` (its letters) and ``n`` (its occurrences) over all texts.

    A word is a longest run of A-Z, a-z and U+00C0 to U+00FF, of which A-Z are lowered.
    To measure how well misspellings are found, a word loses one letter wherever the
    CRC-32 of ``<doc_id>:<word>`` is a multiple of ``every``: the letter at that number modulo
    its length. 0 plants none. Words of fewer than ``shortest`` letters or ``least``
    occurrences are left out afterwards. Null and empty texts have no words; a null doc_id counts as an
    empty one; every repeated row counts.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches):
            counts = pc.value_counts(_block_words(block, shortest, every))
            yield pa.record_batch(
                [counts.field("values").cast(pa.binary()), counts.field("counts")], names=["word", "n"])

    name = F.coalesce(F.col(doc_id).cast("string"), F.lit("")).alias("doc_id")
    found = few_rows_at_once(docs).select(name, F.col(text).alias("text")).mapInArrow(run, "word binary, n long")
    counts = found.groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= least)
    return counts.select("word", F.octet_length("word").alias("size"), "n")
