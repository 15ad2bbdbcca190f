import random

import numpy as np
import pytest

from curbside.llm.repeated_passages import remove_repeated_passages
from curbside.llm.suffixes import Suffixes


def brute_force(texts: list[bytes], length: int) -> list[bytes]:
    seen = {}
    for text in texts:
        for i in range(len(text) - length + 1):
            seen[text[i : i + length]] = seen.get(text[i : i + length], 0) + 1
    kept = []
    for text in texts:
        gone = [False] * len(text)
        for i in range(len(text) - length + 1):
            if seen[text[i : i + length]] > 1:
                gone[i : i + length] = [True] * length
        kept.append(bytes(b for b, g in zip(text, gone) if not g))
    return kept


def made_up_texts(seed: int) -> list[str]:
    """Random texts that share passages, hold periodic runs, and repeat as a whole."""
    r = random.Random(seed)
    word = lambda: "".join(r.choice("abcdeé") for _ in range(r.randint(1, 7)))
    passages = [" ".join(word() for _ in range(n)) for n in (8, 12, 20, 60)]
    texts = ["", "short", "a" * 90, "ab" * 60, "x" + "a" * 45]
    for _ in range(40):
        bits = [" ".join(word() for _ in range(r.randint(0, 15))) for _ in range(3)]
        texts.append(bits[0] + r.choice(passages) + bits[1] + r.choice(passages)[r.randint(0, 9):] + bits[2])
    return texts + texts[-3:]


@pytest.mark.parametrize("largest_group", [4096, 2])
def test_equals_brute_force(spark, largest_group):
    texts = made_up_texts(3)
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, row string")
    got = remove_repeated_passages(docs, 40, carry=["row"], largest_group=largest_group).collect()
    want = brute_force([t.encode() for t in texts], 40)
    assert {r.doc_id: bytes(r.kept) for r in got} == dict(enumerate(want))
    assert all(len(r.text) - sum(s.end - s.start for s in r.spans) == len(r.kept) for r in got)
    assert all(r.carried.row == "x" for r in got)


def test_nulls_repeated_rows_and_empty_table(spark):
    rows = [(1, "q" * 30 + "rest"), (1, "q" * 30 + "rest"), (None, None), (2, None), (3, "unlike")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = remove_repeated_passages(docs, 20).collect()
    assert sorted((r.doc_id or 0, bytes(r.kept)) for r in got) == [(0, b""), (1, b""), (1, b""), (2, b""), (3, b"unlike")]
    assert remove_repeated_passages(docs.limit(0), 20).count() == 0


@pytest.mark.parametrize("largest_group", [4096, 2])
def test_patterns_that_collide_modulo_powers_of_two_stay(spark, largest_group):
    # Swapping the letters of such a pattern keeps its polynomial hash modulo 2**64, whatever the base.
    pattern = "".join("ab"[i.bit_count() % 2] for i in range(2048))
    swapped = pattern.translate(str.maketrans("ab", "ba"))
    r = random.Random(4)
    texts = []
    for _ in range(6):
        before, after = ("".join(r.choice("cdef") for _ in range(976)) for _ in range(2))
        texts += [before + pattern + after, before + swapped + after]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = remove_repeated_passages(docs, 4000, largest_group=largest_group).collect()
    assert {r.doc_id: r.kept.decode() for r in got} == dict(enumerate(texts))


def test_suffix_order_matches_plain_sorting():
    r = np.random.default_rng(1)
    data = r.integers(97, 99, 3000).astype(np.uint8)
    starts = r.integers(0, 2900, 500)
    group = np.sort(r.integers(0, 9, 500))
    order, common = Suffixes(data, starts, np.full(500, 100)).sort(group)
    text = data.tobytes()
    key = lambda i: (group[i], text[starts[i] : starts[i] + 100])
    assert [key(i) for i in order] == sorted(map(key, range(500)))
    assert all(key(a)[1][:n] == key(b)[1][:n] for a, b, n in zip(order, order[1:], common[1:]) if n > 0)
