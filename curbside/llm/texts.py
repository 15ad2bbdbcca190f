"""Texts as byte arrays: the shared ground of the vectorised operators.

Spark hands each task Arrow batches. The helpers here cut them into blocks of
a few megabytes, so memory stays bounded however many rows a batch holds, and
view a block's texts as one byte array with row offsets. Words and substrings
are then hashed for a whole block at once with a polynomial hash of prefixes.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from curbside.session import work_dir

BLOCK_BYTES = 2_000_000
BATCH_ROWS = 2_000

# ASCII white space: the bytes that separate words unless an operator says otherwise.
SPACES = b"\t\n\x0b\x0c\r "

_BASE = 0x9E3779B97F4A7C15 | 1
_PRIMES = ((2**31 - 1, 1_103_515_245), (2**31 - 19, 1_664_525_013))
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


def _random_words(n: int, seed: int) -> np.ndarray:
    return np.random.default_rng(seed).integers(1, 2**64 - 1, n, dtype=np.uint64)


_BYTE_VALUE = _random_words(256, 20)
_POWERS = {}


def blocks(
    batches: Iterator[pa.RecordBatch], text: str = "text", limit: int = BLOCK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Cut batches into row ranges of about ``limit`` text bytes (one row at least)."""
    for batch in batches:
        lengths = pc.fill_null(pc.binary_length(batch.column(text)), 0)
        ends = np.cumsum(lengths.to_numpy(zero_copy_only=False), dtype=np.int64)
        first = 0
        while first < batch.num_rows:
            used = int(ends[first - 1]) if first else 0
            last = max(first + 1, int(np.searchsorted(ends, used + limit, "right")))
            yield batch.slice(first, last - first)
            first = last


def as_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """One byte array for all rows, and the rows' offsets into it. A null row is empty."""
    column = pc.fill_null(column.cast(pa.large_binary()), b"")
    _, offsets, data = column.buffers()
    at = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    if data is None or at[-1] == at[0]:
        return np.zeros(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    return np.frombuffer(data, np.uint8)[at[0] : at[-1]], at - at[0]


def lower_ascii(data: np.ndarray) -> np.ndarray:
    """The bytes with A-Z in lower case; all others stay."""
    return _LOWER[data]


def powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the hash base and of its inverse, at least ``n`` of each."""
    if len(_POWERS.get("up", ())) < n:
        size = max(n, BLOCK_BYTES) * 9 // 8
        for name, base in (("up", _BASE), ("down", pow(_BASE, -1, 2**64))):
            table = np.full(size, base, np.uint64)
            table[0] = 1
            _POWERS[name] = np.cumprod(table, out=table)
    return _POWERS["up"], _POWERS["down"]


def prefix_hashes(data: np.ndarray) -> np.ndarray:
    """Polynomial hashes (modulo 2**64) of all prefixes, the empty one first."""
    out = np.zeros(len(data) + 1, np.uint64)
    np.take(_BYTE_VALUE, data, out=out[1:])
    out[1:] *= powers(len(data) + 1)[1][: len(data)]
    return np.cumsum(out, out=out)


def mix(h: np.ndarray) -> np.ndarray:
    """Spread a hash over all 64 bits."""
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    h ^= h >> np.uint64(32)
    h *= np.uint64(0xD6E8FEB86659FD93)
    h ^= h >> np.uint64(32)
    return h


def substring_hashes(prefix: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """64-bit hashes of ``data[start:end]``, equal for equal bytes wherever they stand."""
    up = powers(len(prefix))[0]
    return mix((prefix[ends] - prefix[starts]) * up[starts] + (ends - starts).astype(np.uint64))


def _prime_powers(base: int, prime: int, n: int) -> np.ndarray:
    """Powers of ``base`` modulo a prime below 2**31, at least ``n`` of them."""
    table = _POWERS.get((base, prime), np.ones(1, np.uint64))
    while len(table) < n:
        table = np.concatenate([table, table * np.uint64(pow(base, len(table), prime)) % np.uint64(prime)])
    _POWERS[base, prime] = table
    return table


def distinct_hashes(data: np.ndarray, prefix: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Like ``substring_hashes`` of the data's ``prefix`` hashes, but safe for patterns that a power of two can't tell apart.

    Some long strings of two letters in turns always agree modulo 2**64. Two hashes modulo primes join in here.
    """
    found = np.zeros(len(starts), np.uint64)
    for prime, base in _PRIMES:
        modulus = np.uint64(prime)
        sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum((data + np.uint64(1)) * _prime_powers(pow(base, -1, prime), prime, len(data))[: len(data)] % modulus, out=sums[1:])
        value = (sums[ends] - sums[starts]) % modulus * _prime_powers(base, prime, len(sums))[starts] % modulus
        found = (found << np.uint64(31)) | value
    return substring_hashes(prefix, starts, ends) + mix(found)


def steps(counts: np.ndarray) -> np.ndarray:
    """0, 1, 2, ... up to each count, one after the other."""
    return np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)


def separator_table(separators: bytes) -> np.ndarray:
    table = np.zeros(256, bool)
    table[list(separators)] = True
    return table


def words(
    data: np.ndarray, offsets: np.ndarray, separator: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts and ends of all words, and each row's first word (one more entry at the end).

    A word is a longest run of bytes for which ``separator`` is false; it never
    crosses from one row into the next.
    """
    inside = np.zeros(len(data) + 2, bool)
    inside[1:-1] = ~separator[data]
    begins = inside[1:-1] & ~inside[:-2]
    stops = inside[1:-1] & ~inside[2:]
    edges = offsets[1:-1]
    edges = edges[(edges > 0) & (edges < len(data))]
    begins[edges] = inside[edges + 1]
    stops[edges - 1] = inside[edges]
    starts = np.flatnonzero(begins)
    return starts, np.flatnonzero(stops) + 1, np.searchsorted(starts, offsets)


def whole_groups(
    batches: Iterator[pa.RecordBatch], key: str, limit: int = 200_000
) -> Iterator[pa.Table]:
    """Regroup batches sorted by ``key`` into tables that never split a key's rows.

    A table has about ``limit`` rows, or more if one key has more.
    """
    held: list[pa.RecordBatch] = []
    rows = 0
    for batch in batches:
        if not batch.num_rows:
            continue
        held.append(batch)
        rows += batch.num_rows
        if rows < limit:
            continue
        table = pa.Table.from_batches(held).combine_chunks()
        keys = table.column(key).to_numpy()
        cut = int(np.searchsorted(keys, keys[-1], "left"))
        if cut:
            yield table.slice(0, cut)
        held = pa.Table.from_arrays(
            [c.combine_chunks() for c in table.slice(cut).columns], schema=table.schema
        ).to_batches()
        rows = table.num_rows - cut
    if held:
        yield pa.Table.from_batches(held).combine_chunks()


def few_rows_at_once(df: DataFrame) -> DataFrame:
    """Let Spark hand tasks at most ``BATCH_ROWS`` rows at once, as texts can be long.

    This lowers the session's Arrow batch size if it is larger, since both the executor
    and its Python worker hold whole batches.
    """
    conf, key = df.sparkSession.conf, "spark.sql.execution.arrow.maxRecordsPerBatch"
    if not 0 < int(conf.get(key)) <= BATCH_ROWS:
        conf.set(key, str(BATCH_ROWS))
    return df


def documents(df: DataFrame, doc_id: str, text: str, carry: Sequence[str]) -> DataFrame:
    """``doc_id`` and ``text`` under these names, and the columns to carry along as one struct.

    Further columns of the input, whatever their names, cannot clash with an
    operator's own ones this way.
    """
    columns = [F.col(doc_id).alias("doc_id"), F.col(text).alias("text")]
    return few_rows_at_once(df).select(*columns, F.struct(*[F.col(c) for c in carry], F.lit(0).alias("_")).alias("carried"))


def extended(df: DataFrame, columns: str, drop: Sequence[str] = ()) -> StructType:
    """The schema of ``df`` without ``drop`` and with further ``columns`` (as in DDL)."""
    kept = [f for f in df.schema.fields if f.name not in drop]
    return StructType(kept + StructType.fromDDL(columns).fields)


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write a table to a new folder of the cluster's shared storage and read it back.

    This cuts the lineage: a lost executor costs only tasks that had not ended.
    """
    path = work_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
