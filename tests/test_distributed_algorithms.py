"""Distributed algorithms checked against plain-Python brute force on built inputs."""

import datetime as dt
import math
import random
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from curbside.functions.ranking import positions
from curbside.operators import customers as C
from curbside.operators import menu_insights as MI
from curbside.operators import reports as R


def test_positions_match_sorted_order(spark):
    rng = random.Random(3)
    # One group holds most rows so it spans many range partitions.
    rows = [(i, "hot" if i % 3 else f"g{i % 7}", rng.randint(0, 50)) for i in range(2000)]
    df = spark.createDataFrame(rows, "id long, g string, v int")
    got = {r.id: r.position for r in positions(df, [F.col("v").desc(), F.col("id").asc()],
                                                groups=["g"], partitions=16).collect()}
    expected = {}
    by_group = {}
    for r in rows:
        by_group.setdefault(r[1], []).append(r)
    for members in by_group.values():
        for pos, r in enumerate(sorted(members, key=lambda x: (-x[2], x[0])), start=1):
            expected[r[0]] = pos
    assert got == expected
    whole = {r.id: r.position for r in positions(df, [F.col("id").asc()], partitions=8).collect()}
    assert whole == {i: i + 1 for i in range(2000)}


def test_sample_sizes_exact_and_seeded(spark):
    rows = [(i, i % 5 if i % 2 else 0, Decimal("1.00"), dt.datetime(2024, 1, 1)) for i in range(1, 1501)]
    orders = spark.createDataFrame(
        rows, "order_id long, truck_id long, order_total decimal(10,2), order_timestamp timestamp_ntz")
    first = R.sampled_order_audit(orders, 0.01, seed=5).collect()
    again = R.sampled_order_audit(orders, 0.01, seed=5).collect()
    other = R.sampled_order_audit(orders, 0.01, seed=6).collect()
    sizes = {}
    for _, t, *_ in rows:
        sizes[t] = sizes.get(t, 0) + 1
    per_truck = {}
    for r in first:
        per_truck[r.truck_id] = per_truck.get(r.truck_id, 0) + 1
    assert per_truck == {t: math.ceil(n / 100) for t, n in sizes.items()}
    assert sorted(r.order_id for r in first) == sorted(r.order_id for r in again)
    assert sorted(r.order_id for r in first) != sorted(r.order_id for r in other)


def _brute_visits(orders, gap):
    out = []
    by_customer = {}
    for o in orders:
        by_customer.setdefault(o[0], []).append(o)
    for cust, rows in by_customer.items():
        rows.sort(key=lambda r: (r[2], r[1]))
        visit = [rows[0]]
        for prev, cur in zip(rows, rows[1:]):
            if (cur[2] - prev[2]).total_seconds() > gap:
                out.append(visit)
                visit = []
            visit.append(cur)
        out.append(visit)
    return sorted(
        (v[0][0], v[0][2], v[-1][2], len(v), len({r[3] for r in v if r[3] is not None})) for v in out
    )


def test_visit_sessions_match_brute_force(spark):
    rng = random.Random(9)
    base = dt.datetime(2024, 1, 1, 20, 0)
    orders = []
    oid = 0
    for cust in range(1, 6):
        t = base
        for _ in range(60 if cust == 1 else 8):
            # Gaps around the two-hour limit, including exactly 120 minutes and
            # runs that cross midnight.
            t += dt.timedelta(minutes=rng.choice([0, 30, 119, 120, 121, 300, 1440]))
            oid += 1
            orders.append((cust, oid, t, rng.choice([1, 2, None])))
    df = spark.createDataFrame(
        [(c, o, t, k, Decimal("1.00")) for c, o, t, k in orders] + [(None, 999, base, 1, Decimal("1.00"))],
        "customer_id long, order_id long, order_timestamp timestamp_ntz, truck_id long, "
        "order_total decimal(10,2)",
    )
    got = sorted(
        (r.customer_id, r.visit_start, r.visit_end, r.orders, r.trucks)
        for r in C.customer_visit_sessions(df).collect()
    )
    assert got == _brute_visits(orders, 120 * 60)


def _components(members):
    parent = {m[0]: m[0] for m in members}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    owners = {}
    for cid, email, phone in members:
        keys = []
        if email is not None:
            keys.append(("e", email))
        if phone is not None and sum(ch.isdigit() for ch in phone) >= 7:
            keys.append(("p", phone))
        for k in keys:
            if k in owners:
                a, b = find(cid), find(owners[k])
                parent[max(a, b)] = min(a, b)
            else:
                owners[k] = cid
    groups = {}
    for cid in parent:
        groups.setdefault(find(cid), []).append(cid)
    out = {}
    for ids in groups.values():
        for cid in ids:
            out[cid] = (min(ids), len(ids))
    return out


def test_identity_resolution_matches_union_find(spark):
    rng = random.Random(4)
    # Made-up contact details for the test; a chain links members transitively.
    members = []
    for cid in range(1, 120):
        email = f"p{rng.randint(0, 60)}@x.example" if rng.random() < 0.6 else None
        phone = rng.choice([None, "+1555", f"+1555000{rng.randint(0, 40):04d}"])
        members.append((cid, email, phone))
    df = spark.createDataFrame(members, "customer_id long, email string, phone_number string")
    got = {r.customer_id: (r.identity_id, r.identity_size)
           for r in C.customer_identity_resolution(df).collect()}
    assert got == _components(members)


@pytest.mark.parametrize("together", [64, 2])
def test_item_pairs_match_brute_force(spark, together):
    rng = random.Random(5)
    baskets = set()
    for order in range(400):
        for item in rng.sample(range(1, 9), rng.randint(1, 4)):
            baskets.add((order, item))
    df = spark.createDataFrame(sorted(baskets), "order_id long, menu_item_id long")
    got = {(r.item_a, r.item_b): (r.support, round(r.confidence, 9), round(r.lift, 9))
           for r in MI.item_pair_affinity(df, 20, together).collect()}
    per_order = {}
    for o, i in baskets:
        per_order.setdefault(o, set()).add(i)
    n = {}
    for items in per_order.values():
        for i in items:
            n[i] = n.get(i, 0) + 1
    total = len(per_order)
    expected = {}
    for a in n:
        for b in n:
            if a == b:
                continue
            s = sum(1 for items in per_order.values() if a in items and b in items)
            if s >= 20:
                expected[(a, b)] = (s, round(s / n[a], 9), round(s * total / (n[a] * n[b]), 9))
    assert got == expected


def test_lower_median_from_histogram(spark):
    rows = [(1, "Lunch", m, "Slow" if m > 8 else "Fast") for m in [5, 1, 9, 3, -2, 12]]
    rows += [(None, "Lunch", 4, "Fast")]
    df = spark.createDataFrame(
        rows, "location_id long, meal_period string, processing_time_minutes long, "
              "service_speed_category string")
    got = {r.location_id: r for r in R.service_speed_by_location(df).collect()}
    assert got[1].median_minutes == 3
    assert got[1].timed_orders == 6
    assert got[1].negative_minutes == 1
    assert abs(got[1].slow_share - 2 / 6) < 1e-12
    assert got[None].median_minutes == 4
