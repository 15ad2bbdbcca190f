from collections import defaultdict

from curbside.llm.sharding import balanced_shards, least_loaded


def test_largest_first_to_the_least_loaded():
    placed = least_loaded([(3, "a"), (9, "b"), (5, "c"), (4, "d"), (3, "e")], 2)
    assert placed == {"b": 0, "c": 1, "d": 1, "a": 0, "e": 1}


def test_sizes_groups_and_slots(spark):
    rows = [(i, f"text {i % 700} " * (1 + i % 40)) for i in range(3000)]
    rows += [(None, None), (4000, None), (4001, ""), (4002, "é"), (4002, "é")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = balanced_shards(docs, 4).collect()
    assert len(got) == len(rows)
    load, slots, groups = defaultdict(int), defaultdict(list), defaultdict(set)
    text = dict(rows)
    for r in got:
        load[r.shard] += r["size"]
        slots[r.shard].append(r.slot)
        groups[text[r.doc_id] or ""].add(r.shard)
        assert r["size"] == len((text[r.doc_id] or "").encode()) + 1
    assert max(load.values()) - min(load.values()) < 0.02 * sum(load.values()) / 4
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert all(len(s) == 1 for s in groups.values())
    assert balanced_shards(docs.limit(0)).count() == 0


def test_coarse_bundles_keep_shards_even(spark):
    docs = spark.range(5000).selectExpr("id as doc_id", "repeat('x', cast(id % 90 as int)) || id as text")
    load = defaultdict(int)
    for r in balanced_shards(docs, 4, grain=16).collect():
        load[r.shard] += r["size"]
    assert max(load.values()) - min(load.values()) < 0.05 * sum(load.values()) / 4
