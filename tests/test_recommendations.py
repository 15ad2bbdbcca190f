from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from curbside.operators.recommendations import member_purchases, recommend_items
from curbside.plans.models import Warehouse
from curbside.plans.planning_jobs import AS_OF
from curbside.sources.tables import publish_table

CUTOFF = "2024-06-01 00:00:00"


@pytest.fixture(scope="module")
def history(spark, data_dir, tmp_path_factory):
    """Items, and purchases before the cutoff and before the end, at the middle scale."""
    wh = Warehouse.from_folder(spark, f"{data_dir}/sf0.01")
    items, folder = wh.keys_of("dim_menu_item"), str(tmp_path_factory.mktemp("history"))
    parts = [member_purchases(wh.current_headers, wh.valid_lines, items, t) for t in (CUTOFF, AS_OF)]
    return items, *(publish_table(df, f"{folder}/{i}") for i, df in enumerate(parts))


def by_member(rows):
    found = defaultdict(set)
    for r in rows:
        found[r.customer_id].add(r.menu_item_id)
    return found


def test_later_purchases_are_met_as_often_as_by_the_most_bought_items(spark, history):
    items, before, until_end = history
    rows = recommend_items(before, items).collect()
    old, known = by_member(before.collect()), {r.menu_item_id for r in items.collect()}
    chosen = by_member(rows)
    assert chosen.keys() == old.keys()
    ranked = defaultdict(list)
    for r in sorted(rows, key=lambda r: (r.customer_id, r.item_rank)):
        ranked[r.customer_id].append((r.item_rank, r.score))
    for member, own in ranked.items():
        assert [rank for rank, _ in own] == list(range(1, 6))
        assert all(a[1] >= b[1] for a, b in zip(own, own[1:]))
        assert len(chosen[member]) == 5 and chosen[member] <= known - old[member]
    buyers = before.groupBy("menu_item_id").agg(F.count("*").alias("n")).orderBy(F.desc("n"), "menu_item_id").collect()
    new = {m: bought - old[m] for m, bought in by_member(until_end.collect()).items() if m in old and bought - old[m]}
    popular = {m: set([r.menu_item_id for r in buyers if r.menu_item_id not in old[m]][:5]) for m in new}
    hits = [sum(bool(new[m] & guess[m]) for m in new) for guess in (chosen, popular)]
    assert hits[0] >= 0.9 * hits[1] > 0


def test_few_items_and_blocks_of_items(spark):
    bought = spark.createDataFrame([(1, 10, 2), (1, 11, 1), (2, 10, 1), (3, 12, 4)], "customer_id long, menu_item_id long, orders long")
    items = spark.createDataFrame([(i,) for i in (10, 11, 12, 13)], "menu_item_id long")
    want = {1: {12, 13}, 2: {11, 12, 13}, 3: {10, 11, 13}}
    assert by_member(recommend_items(bought, items, rank=2).collect()) == want
    assert by_member(recommend_items(bought, items, rank=2, items_together=2).collect()) == want
    assert recommend_items(bought.limit(0), items).count() == 0


def test_purchases_from_the_cutoff_on_are_left_out(spark):
    orders = spark.createDataFrame([(1, 5, CUTOFF), (2, 5, "2024-05-31 23:59:59"), (3, None, "2024-01-01 00:00:00")],
                                   "order_id long, customer_id long, t string").withColumn("order_timestamp", F.col("t").cast("timestamp_ntz"))
    lines = spark.createDataFrame([(1, 7), (2, 8), (2, 8), (2, 9), (3, 8)], "order_id long, menu_item_id long")
    items = spark.createDataFrame([(7,), (8,)], "menu_item_id long")
    assert [tuple(r) for r in member_purchases(orders, lines, items, CUTOFF).collect()] == [(5, 8, 1)]
