import datetime as dt
import math

import numpy as np
import pytest

from curbside.operators.sales_levels import cheapest_split, truck_sales_levels


def cost(values, starts, price):
    parts = np.split(values, starts[1:])
    return sum(((p - p.mean()) ** 2).sum() for p in parts) + price * (len(parts) - 1)


def plain_best(values, price, shortest):
    """The cost of the cheapest split, with every earlier day tried for every day."""
    best = [-price] + [math.inf] * len(values)
    for end in range(shortest, len(values) + 1):
        for start in range(0, end - shortest + 1):
            part = values[start:end]
            best[end] = min(best[end], best[start] + ((part - part.mean()) ** 2).sum() + price)
    return best[-1]


@pytest.mark.parametrize("seed", range(12))
def test_equals_the_search_without_pruning(seed):
    r = np.random.default_rng(seed)
    values = np.concatenate([r.poisson(r.integers(0, 30), r.integers(2, 40)) for _ in range(6)]).astype(float)
    price = float(r.choice([0.5, 20, 300]))
    starts = cheapest_split(values, price)
    assert all(b - a >= 7 for a, b in zip(starts, [*starts[1:], len(values)]))
    assert cost(values, starts, price) == pytest.approx(plain_best(values, price, 7), rel=1e-9, abs=1e-6)


def test_planted_change_and_short_histories(spark):
    first = dt.datetime(2024, 1, 1, 12)
    rows = [(1, first + dt.timedelta(days=d), 10) for d in range(60) for _ in range((3 if d < 30 else 12) + d % 2)]
    rows += [(2, first + dt.timedelta(days=d), 5) for d in (0, 9)] + [(3, first, 7), (None, first, 1), (4, None, 1)]
    df = spark.createDataFrame(rows, "truck_id long, order_timestamp timestamp_ntz, order_total int")
    got = sorted(tuple(r) for r in truck_sales_levels(df).collect())
    day = lambda d: dt.date(2024, 1, 1) + dt.timedelta(days=d)
    assert got == [
        (1, day(0), day(29), 3.5, 35.0, None), (1, day(30), day(59), 12.5, 125.0, 9.0),
        (2, day(0), day(9), 0.2, 1.0, None), (3, day(0), day(0), 1.0, 7.0, None)]
    assert truck_sales_levels(df.limit(0)).count() == 0
