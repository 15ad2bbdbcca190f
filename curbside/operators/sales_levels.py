"""Periods in which a truck's daily orders kept one level, and the dates on which they moved.

The days of a truck are split so that orders differ little from the mean of their period, at a price
for every further period. The cheapest split is found exactly: the best one up to each day extends
the best one up to an earlier day. Earlier days that can't win any more are left out.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SHORTEST = 7


def cheapest_split(values: np.ndarray, price: float, shortest: int = SHORTEST) -> list[int]:
    """Where the periods of the cheapest split begin, the first one at 0.

    A split costs the squared distances of ``values`` from their period's mean, and ``price`` for each period after
    the first. Periods have ``shortest`` values or more, unless there are too few for two of them.
    """
    n = len(values)
    if n < 2 * shortest:
        return [0]
    sums, squares = (np.r_[0.0, np.cumsum(v, dtype=np.float64)] for v in (values, np.square(values, dtype=np.float64)))
    best, came = np.full(n + 1, np.inf), np.zeros(n + 1, int)
    best[0] = -price
    starts = np.zeros(1, int)
    leaving: dict[int, np.ndarray] = {}
    for end in range(shortest, n + 1):
        if end - shortest > 0 and np.isfinite(best[end - shortest]):
            starts = np.r_[starts, end - shortest]
        if end in leaving:
            starts = np.setdiff1d(starts, leaving.pop(end), assume_unique=True)
        total = sums[end] - sums[starts]
        cost = best[starts] + squares[end] - squares[starts] - total * total / (end - starts)
        first = int(np.argmin(cost))
        best[end], came[end] = cost[first] + price, starts[first]
        # A period from here on is cheaper than going on from these, once it is long enough.
        leaving[end + shortest] = starts[cost > best[end] + 1e-6 * abs(best[end])]
    found = [int(came[n])]
    while found[-1]:
        found.append(int(came[found[-1]]))
    return found[::-1]


def _levels(table: pa.Table) -> pa.Table:
    """The levels of one truck from its days with orders."""
    table = table.sort_by("day")
    day = table["day"].to_numpy().astype("datetime64[D]")
    at = (day - day[0]).astype(int)
    orders, cents = (np.bincount(at, table[c].to_numpy(), at[-1] + 1) for c in ("orders", "cents"))
    n = len(orders)
    noise = np.square(np.diff(orders)).mean() / 2 if n > 1 else 0.0
    starts = np.array(cheapest_split(orders, 3 * math.log(n) * noise) if noise else [0])
    ends = np.r_[starts[1:], n]
    level = np.add.reduceat(orders, starts) / (ends - starts)
    change = pa.array([None, *np.diff(level).tolist()], pa.float64())
    return pa.table({
        "truck_id": pa.array([table["truck_id"][0].as_py()] * len(starts), pa.int64()),
        "level_start": day[0] + starts, "level_end": day[0] + ends - 1, "daily_orders": level,
        "daily_revenue": np.add.reduceat(cents, starts) / 100 / (ends - starts), "change": change})


def truck_sales_levels(orders: DataFrame) -> DataFrame:
    """One row per truck and level: first and last date, mean orders and revenue a day, and the change in orders.

    All dates from a truck's first to its last order count, those without orders as 0. A further level costs three
    times the logarithm of the number of dates, times the noise: half the mean squared difference between successive dates.
    Orders without a truck or date are left out. A truck meets in one task as one row per date.
    """
    days = orders.where(F.col("truck_id").isNotNull() & F.col("order_timestamp").isNotNull()).groupBy(
        "truck_id", F.to_date("order_timestamp").alias("day")).agg(
        F.count(F.lit(1)).alias("orders"), F.coalesce((F.sum("order_total") * 100).cast("bigint"), F.lit(0)).alias("cents"))
    # A few bytes of days take long to search, so their number of tasks must not shrink with their size.
    tasks = int(orders.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return days.repartition(tasks, "truck_id").groupBy("truck_id").applyInArrow(_levels, (
        "truck_id long, level_start date, level_end date, daily_orders double, daily_revenue double, change double"))
