import random

import pytest

from curbside.functions import components


def brute_force(edges):
    label = {n: n for e in edges for n in e}
    changed = True
    while changed:
        changed = False
        for a, b in edges:
            low = min(label[a], label[b])
            if label[a] != low or label[b] != low:
                label[a] = label[b] = low
                changed = True
    return label


@pytest.mark.parametrize("seed", [1, 2])
def test_equals_brute_force(spark, seed):
    r = random.Random(seed)
    edges = [(r.randint(0, 150), r.randint(0, 150)) for _ in range(90)]
    df = spark.createDataFrame([*edges, (None, 5), (7, None)], "a long, b long")
    got = dict(map(tuple, components.connected_components(df).collect()))
    want = brute_force([e for e in edges if e[0] != e[1]])
    assert got == want
    assert components.connected_components(df.limit(0)).count() == 0


def test_long_chain_needs_few_rounds(spark, monkeypatch):
    ids = list(range(2000))
    random.Random(5).shuffle(ids)
    df = spark.createDataFrame(list(zip(ids, ids[1:])), "a long, b long")
    rounds = []
    count = components._fingerprint
    monkeypatch.setattr(components, "_fingerprint", lambda p: rounds.append(1) or count(p))
    assert components.connected_components(df).where("component <> 0").count() == 0
    assert len(rounds) < 20
