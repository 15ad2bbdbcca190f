import hashlib
import math
import random
from collections import Counter

import numpy as np
import pytest

from curbside.llm import fingerprints as P


def made_up_texts():
    """Random words; the last texts are copies, one letter over and over, and texts of a few bytes."""
    r = random.Random(6)
    words = ["".join(r.choice("abcdeéf日 ") for _ in range(r.randint(2, 9))) for _ in range(3000)]
    texts = [" ".join(r.choice(words) for _ in range(r.randint(30, 3000))) for _ in range(60)]
    return texts + [texts[0], "z" * 5000, "", None, "a", "ab", "abcd", "日本", texts[3]]


def as_block(texts):
    parts = [(t or "").encode() for t in texts]
    return np.frombuffer(b"".join(parts), np.uint8), np.cumsum([0, *map(len, parts)])


def plain_votes(data, ranks):
    """Features of one text by counting each window's bytes and each run's votes."""
    def level(window):
        cost = sum(round(c * math.log2(c) * 2**20) for c in Counter(window).values())
        return P.LEVELS - cost * P.LEVELS // round(P.WINDOW * math.log2(P.WINDOW) * 2**20)

    order = [(ranks[level(data[i : i + P.WINDOW])], i) for i in range(len(data) - P.WINDOW + 1)]
    votes = Counter(min(order[i : i + P.WINDOW])[1] for i in range(len(order)))
    return sorted(i for i, n in votes.items() if n >= P.VOTES) or [min(order)[1]]


def test_features_equal_plain_voting():
    texts, ranks = made_up_texts(), np.random.default_rng(1).permutation(P.LEVELS + 1)
    hashes, first = P.features(*as_block(texts), ranks)
    for text, a, b in zip(texts, first, first[1:]):
        data = (text or "").encode()
        if len(data) >= P.SHORT:
            wanted = [data[i : i + P.WINDOW] for i in plain_votes(data, ranks)]
        else:
            wanted = [data[i : i + P.SHORT_WINDOW] for i in range(max(len(data) - P.SHORT_WINDOW + 1, bool(data)))]
        own = np.concatenate([P.substring_hashes(P.prefix_hashes(np.frombuffer(w, np.uint8)), np.array([0]), np.array([len(w)]))
                              for w in wanted] or [np.zeros(0, np.uint64)])
        assert hashes[a:b].tolist() == own.tolist()


def rows_of(texts):
    return [(3 * i, t, "x") for i, t in enumerate(texts)]


@pytest.mark.parametrize("parts", [1, 9, 200])
def test_neighbours_and_likeness(spark, parts):
    rows = rows_of(made_up_texts())
    docs = spark.createDataFrame(rows, "doc_id long, text string, part string").repartition(5)
    ranks = P.entropy_ranks(docs)
    got = {r.doc_id: r for r in P.fingerprint_resistance(docs, ranks, parts=parts).collect()}
    assert len(got) == len(rows)
    plain = {r.doc_id: r.fingerprint for r in P.fingerprint_documents(docs, ranks, carry=["part"]).collect()}
    down = sorted(rows, reverse=True)
    for (i, text, _), (j, after, _) in zip(down, down[1:] + down[:1]):
        text, after, row = text or "", after or "", got[i]
        cut = len(text) // 3
        edited = text[: len(text) - cut] + after[:cut]
        assert (row.n_chars, row.edited_sha256) == (len(text), hashlib.sha256(edited.encode()).hexdigest())
        assert row.fingerprint == plain[i]
        chains = [P.read_fingerprint(f) for f in (plain[i], row.edited_fingerprint, plain[j])]
        assert row.near_edited == pytest.approx(P.likeness(*chains[:2]))
        assert row.near_next == pytest.approx(P.likeness(chains[0], chains[2]))
        if len(text) > 100 and text[0] != "z":
            assert row.near_edited > 0.4 > row.near_next
    assert plain[0] == plain[180] != plain[3] and plain[186] == ""


def test_repeated_ids_and_empty_table(spark):
    docs = spark.createDataFrame([(1, "one"), (1, "one"), (None, "none"), (None, None), (2, "two")], "doc_id long, text string")
    ranks = P.entropy_ranks(docs)
    found = P.fingerprint_resistance(docs, ranks).collect()
    assert sorted((r.doc_id or 0, r.n_chars) for r in found) == [(0, 0), (0, 4), (1, 3), (1, 3), (2, 3)]
    assert P.fingerprint_resistance(docs.limit(0), ranks).count() == 0


def test_likeness_of_empty_chains():
    none, some = P.read_fingerprint(""), P.read_fingerprint("01" * 256)
    assert (P.likeness(none, none), P.likeness(none, some), P.likeness(some, some)) == (1, 0, 1)
