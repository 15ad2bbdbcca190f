import datetime as dt

import numpy as np
import pytest

from curbside.functions.sequences import in_sequence
from curbside.operators.location_ranking import customer_moves, rank_locations

ORDERS = "customer_id long, order_id long, order_timestamp timestamp_ntz, location_id long"


def made_up_orders(spark, count=400):
    draw = np.random.default_rng(3)
    return [(int(draw.integers(12)), n, dt.datetime(2024, 5, 1) + dt.timedelta(hours=int(draw.integers(300))),
             int(min(draw.integers(9), draw.integers(9)))) for n in range(count)]


def in_order(rows):
    """Every customer's orders, one after another."""
    found = {}
    for customer, number, at, place in sorted(rows, key=lambda r: (r[2], r[1])):
        found.setdefault(customer, []).append((number, place))
    return found


def dense_scores(places, moves):
    """The same shares from the full matrix of probabilities."""
    at = {p: i for i, p in enumerate(places)}
    step = np.zeros((len(places), len(places)))
    for (a, b), n in moves.items():
        step[at[a], at[b]] += n
    leaving = step.sum(1, keepdims=True)
    jump = 1 / len(places)
    step = np.where(leaving > 0, 0.85 * step / np.maximum(leaving, 1) + 0.15 * jump, jump)
    values, vectors = np.linalg.eig(step.T)
    steady = np.real(vectors[:, np.argmax(np.real(values))])
    return dict(zip(places, steady / steady.sum()))


def test_orders_in_sequence(spark):
    rows = made_up_orders(spark)
    got = in_sequence(spark.createDataFrame(rows, ORDERS), ["order_id"]).collect()
    want = {n: (i, mine[i + 1][0] if i + 1 < len(mine) else None)
            for mine in in_order(rows).values() for i, (n, _) in enumerate(mine)}
    assert {r.order_id: (r.earlier, r.following and r.following.order_id) for r in got} == want


def test_ranks_equal_the_dense_solution(spark):
    rows = made_up_orders(spark) + [(50, 1000, dt.datetime(2024, 6, 1), 77), (51, 1001, dt.datetime(2024, 6, 1), 3),
                                    (51, 1002, dt.datetime(2024, 6, 2), 88)]
    moves = {}
    for mine in in_order(rows).values():
        for (_, a), (_, b) in zip(mine, mine[1:]):
            if a != b:
                moves[a, b] = moves.get((a, b), 0) + 1
    orders = spark.createDataFrame(rows, ORDERS)
    got = rank_locations(orders, customer_moves(orders)).collect()
    assert {r.location_id: pytest.approx(r.score, rel=1e-4) for r in got} == dense_scores(
        sorted({r[3] for r in rows}), moves)
    assert {r.location_id: (r.moves_in, r.moves_out) for r in got} == {
        p: (sum(n for (_, b), n in moves.items() if b == p), sum(n for (a, _), n in moves.items() if a == p))
        for p in {r[3] for r in rows}}
    assert rank_locations(orders.limit(0), customer_moves(orders.limit(0))).count() == 0
