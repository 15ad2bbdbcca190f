"""Byte-pair encoding of a corpus with reuse of content-defined chunks.

A rolling hash of the last bytes cuts texts into chunks, so equal passages fall
into equal chunks wherever they stand, and each task encodes such a chunk once.
A cut may fall inside a word. The word at a join is put together again and
encoded anew, back to the nearest white space on both sides. There the pieces
agree exactly with the encoding of the whole text, because the tokenizers this
module accepts never let a token reach over white space.
"""

from __future__ import annotations

import json
import os
import struct
from collections.abc import Iterator, Sequence
from functools import lru_cache
from string import ascii_letters

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from curbside.llm.texts import (
    SPACES, as_bytes, blocks, documents, extended, lower_ascii, mix, powers, prefix_hashes, separator_table,
)

WINDOW = 24
MEAN_CHUNK = 1024
_BATCH = 2000
_WHITE = separator_table(SPACES)


class Coder:
    """Encodes each word and each chunk once, as little-endian 32-bit ids.

    Words are kept in two generations. When the younger one is full it becomes the
    older one, whose words move up again when they are used; the rest is forgotten.
    """

    def __init__(self, definition: str, most_words: int = 250_000, most_chunks: int = 8_000):
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        vocabulary = self.tokenizer.get_vocab(with_added_tokens=True)
        self.names = [""] * (max(vocabulary.values()) + 1)
        for token, i in vocabulary.items():
            self.names[i] = token
        self.words: dict[bytes, bytes] = {}
        self.older: dict[bytes, bytes] = {}
        self.chunks: dict[bytes, tuple[bytes, bytes | None, bytes]] = {}
        self.most_words, self.most_chunks = most_words, most_chunks

    def learn(self, words: set[bytes]) -> None:
        """Encode the words that are not known yet."""
        new = words.difference(self.words)
        if len(self.words) + len(new) > self.most_words:
            self.words, self.older, new = {}, self.words, words
        again = new.intersection(self.older)
        self.words.update((w, self.older[w]) for w in again)
        new = list(new - again)
        for at in range(0, len(new), _BATCH):
            batch = new[at : at + _BATCH]
            found = self.tokenizer.encode_batch_fast([w.decode() for w in batch], add_special_tokens=False)
            for word, coded in zip(batch, found):
                ids = coded.ids
                self.words[word] = struct.pack(f"<{len(ids)}I", *ids)

    def encode(self, texts: list[list[bytes]]) -> list[bytes]:
        """Ids of texts that are given as lists of chunks."""
        if len(self.chunks) > self.most_chunks:
            self.chunks.clear()
        new = {c: _words(c) for text in texts for c in text if c not in self.chunks}
        self.learn({w for _, middle, _ in new.values() for w in middle or ()})
        for chunk, (head, middle, tail) in new.items():
            ids = None if middle is None else b"".join([self.words[w] for w in middle])
            self.chunks[chunk] = head, ids, tail
        rows = []
        for text in texts:
            # Words at joins and the ids between them take turns.
            row, parts = [], []
            for head, ids, tail in map(self.chunks.__getitem__, text):
                parts.append(head)
                if ids is not None:
                    row += [b"".join(parts), ids]
                    parts = [tail]
            rows.append([*row, b"".join(parts)])
        self.learn({w for row in rows for w in row[::2]})
        for row in rows:
            row[::2] = [self.words[w] for w in row[::2]]
        return [b"".join(row) for row in rows]

    def decode(self, ids: bytes) -> str:
        names = self.names
        return " ".join([names[i] for i in memoryview(ids).cast("I")])


def _words(chunk: bytes) -> tuple[bytes, list[bytes] | None, bytes]:
    """A chunk's first word, the words between and its last word; None between if it has no space.

    The first or last is empty where the chunk begins or ends with white space.
    """
    words = chunk.split()
    starts, ends = chunk[:1].isspace(), chunk[-1:].isspace()
    if len(words) == 1 and not starts and not ends:
        return chunk, None, b""
    head = b"" if starts else words.pop(0)
    tail = b"" if ends else words.pop()
    return head, words, tail


@lru_cache(maxsize=1)
def _coder(definition: str) -> Coder:
    """One coder for all tasks of a Python worker."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    return Coder(definition)


def simplified(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Texts with the same tokens, but fewer different words to encode.

    A-Z go to lower case, except before a byte beyond ASCII, which may be an accent
    to be joined with the letter, and except where special tokens may occur. A full
    stop or comma between an ASCII letter and white space gets a space before it.
    """
    if not len(data):
        return data, offsets
    after = np.r_[data[1:], np.uint8(32)]
    lower = lower_ascii(data)
    if b"<|" not in data.tobytes():
        data = np.where(after < 128, lower, data)
    letter = (lower >= 97) & (lower <= 122)
    stop = np.flatnonzero(((data[1:] == 46) | (data[1:] == 44)) & letter[:-1] & _WHITE[after[1:]]) + 1
    return np.insert(data, stop, 32), offsets + np.searchsorted(stop, offsets)


def _may_simplify(definition: str) -> bool:
    """Whether a tokenizer treats ``simplified`` texts as it treats the texts themselves.

    That depends on how it normalizes and splits. A text with each letter, in both cases, before both marks shows it.
    """
    text = "".join(f"{a}{b}{mark} " for a, b in zip(ascii_letters, reversed(ascii_letters)) for mark in ".,")
    data = np.frombuffer(text.encode(), np.uint8)
    simple = simplified(data, np.array([0, len(data)]))[0].tobytes().decode()
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    first, second = (tokenizer.encode(t, add_special_tokens=False).ids for t in (text, simple))
    return first == second


def chunk_ends(data: np.ndarray, offsets: np.ndarray, mean: int = MEAN_CHUNK) -> np.ndarray:
    """Where chunks end: after bytes whose rolling hash is a multiple of ``mean``, and at text ends."""
    if len(data) <= WINDOW:
        return offsets[1:]
    prefix = prefix_hashes(data)
    rolling = mix((prefix[WINDOW:] - prefix[:-WINDOW]) * powers(len(prefix))[0][: len(prefix) - WINDOW])
    ends = np.flatnonzero(rolling % np.uint64(mean) == 0) + WINDOW
    ends = ends[ends < len(data)]
    ends = ends[(data[ends] & 0xC0) != 0x80]  # not inside a character
    return np.union1d(ends, offsets[1:])


def encode_documents(
    docs: DataFrame, tokenizer: str, doc_id: str = "doc_id", text: str = "text", carry: Sequence[str] = ()
) -> DataFrame:
    """Encode every text and decode it again.

    ``tokenizer`` is the path of a definition in the format of the ``tokenizers``
    library, whose pre-tokenizer must drop white space and which must have no decoder; others
    raise a ``ValueError``. Its special tokens are recognised in the text, none are added, and nothing is truncated or padded.

    Returns one row per input row: ``doc_id``, ``carried`` (a struct of the columns in
    ``carry``), ``ids`` (little-endian 32-bit numbers in one binary value)
    and ``decoded``. A null or empty text has no ids and decodes to an empty one.
    Equal rows give equal results, and an empty table an empty one.
    """
    with open(tokenizer, encoding="utf-8") as file:
        definition = file.read()
    if '"invert": true' not in json.dumps(json.loads(definition)["pre_tokenizer"]):
        raise ValueError("the tokenizer must split texts into words and drop white space")
    if json.loads(definition).get("decoder"):
        raise ValueError("the tokenizer must decode by joining its tokens with spaces, without a decoder of its own")
    simplify = simplified if _may_simplify(definition) else lambda data, offsets: (data, offsets)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = _coder(definition)
        for block in blocks(batches):
            data, offsets = simplify(*as_bytes(block.column("text")))
            whole, ends = data.tobytes(), chunk_ends(data, offsets)
            at = np.searchsorted(ends, offsets, "right").tolist()
            starts, ends = [0, *ends.tolist()], ends.tolist()
            ids = coder.encode([[whole[starts[i] : ends[i]] for i in range(a, b) if starts[i] < ends[i]]
                                for a, b in zip(at[:-1], at[1:])])
            yield pa.record_batch(
                [block.column("doc_id"), block.column("carried"), pa.array(ids, pa.binary()),
                 pa.array(map(coder.decode, ids), pa.string())],
                names=["doc_id", "carried", "ids", "decoded"],
            )

    source = documents(docs, doc_id, text, carry)
    return source.mapInArrow(run, extended(source, "ids binary, decoded string", drop=["text"]))


def encoding_digest(spark, root: str) -> DataFrame:
    """Per document of ``root``: the number of tokens and hashes of its ids and decoded text."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    coded = encode_documents(spark.read.parquet(f"{root}/documents.parquet"), path)
    return coded.select(
        "doc_id", F.expr("octet_length(ids) div 4").alias("n_tokens"), F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"),
    )
