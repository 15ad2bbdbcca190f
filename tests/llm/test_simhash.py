import random

import numpy as np
import xxhash

from curbside.llm.simhash import _forest, near_duplicate_groups, simhash_fingerprints


def plain_fingerprint(text):
    words = bytes(b + 32 if 65 <= b <= 90 else b for b in (text or "").encode()).split()
    if not words:
        return 0
    shingles = [b" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))]
    hashes = [xxhash.xxh64(s, seed=42).intdigest() for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def components(marks, distance):
    """Smallest id reachable, by flooding."""
    left, out = set(marks), {}
    for start in sorted(marks, key=lambda k: (k is None, k)):
        stack = [start] if start in left else []
        left.discard(start)
        while stack:
            x = stack.pop()
            out[x] = start
            near = [y for y in left if bin(marks[x] ^ marks[y]).count("1") <= distance]
            left.difference_update(near)
            stack += near
    return out


def test_components_equal_flooding(spark):
    r = random.Random(4)
    word = lambda: "".join(r.choice("ABcdefé") for _ in range(4))
    texts = ["", None, "  \n", "one", "One two"]
    for _ in range(25):
        base = [word() for _ in range(300)]
        for _ in range(r.randint(1, 8)):
            base[r.randrange(300)] = word()
            texts.append(" ".join(base))
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)], "doc_id long, text string, fingerprint int")
    marks = {i: plain_fingerprint(t) for i, t in enumerate(texts)}
    assert {r.doc_id: r.fingerprint % 2**64 for r in simhash_fingerprints(docs).collect()} == marks
    for spare in (1, 2):
        got = near_duplicate_groups(docs, spare=spare).collect()
        assert {r.doc_id: r.component_id for r in got} == components(marks, 3)
    assert len(set(components(marks, 3).values())) < len(texts) - 40


def test_tree_finds_every_link():
    r = np.random.default_rng(2)
    base = r.integers(0, 2**63, 6, dtype=np.uint64)
    marks = np.unique(base[r.integers(0, 6, 900)] ^ (np.uint64(1) << r.integers(0, 64, 900, dtype=np.uint64))
                      ^ (np.uint64(1) << r.integers(0, 64, 900, dtype=np.uint64)))
    links = list(_forest(marks, 3))
    parent = {i: i for i in range(len(marks))}
    for a, b in links:
        old, new = parent[b], parent[a]
        parent = {k: new if v == old else v for k, v in parent.items()}
    want = components({i: int(m) for i, m in enumerate(marks)}, 3)
    assert len(links) == len(marks) - len(set(want.values()))
    assert len(set(parent.values())) == len(set(want.values()))


def test_repeated_rows_and_empty_table(spark):
    docs = spark.createDataFrame([(5, "a b c d"), (5, "a b c d"), (None, "A b c d")], "doc_id long, text string")
    assert [r.component_id for r in near_duplicate_groups(docs).collect()] == [5, 5, 5]
    assert near_duplicate_groups(docs.limit(0)).count() == 0
