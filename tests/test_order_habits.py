import datetime as dt

import duckdb
import pytest

from curbside.operators.order_habits import days_until_next_order, sales_subtotals
from curbside.plans import habit_jobs
from curbside.sources.feeds import FEED_ORDER


def plain(row):
    return tuple(round(v, 9) if isinstance(v, float) else v for v in row)


@pytest.mark.parametrize("name", sorted(habit_jobs.HABIT_SQL))
def test_equals_sql(spark, small_root, name):
    con = duckdb.connect()
    for feed in FEED_ORDER:
        con.execute(f"CREATE VIEW {feed} AS SELECT * FROM read_parquet('{small_root}/{feed}.parquet')")
    got = getattr(habit_jobs, name)(spark, small_root)
    want = con.sql(habit_jobs.HABIT_SQL[name]).select(*got.columns).fetchall()
    assert len(want) > 20
    assert sorted(map(plain, got.collect()), key=str) == sorted(map(plain, want), key=str)


def at(day, hour=9):
    return dt.datetime(2024, 6, day, hour)


ORDERS = "order_id long, customer_id long, order_channel string, order_timestamp timestamp_ntz"


def test_waits_of_few_orders(spark):
    orders = spark.createDataFrame(
        [(1, 7, "Web", at(1)), (2, 7, "App", at(1, 10)), (3, 7, "Web", at(4)), (4, 8, "Web", at(28)), (5, None, "Web", at(2)),
         (6, 8, "Web", dt.datetime(2024, 7, 1))], ORDERS)
    got = {(r.order_channel, r.days): tuple(r)[2:] for r in days_until_next_order(orders, dt.date(2024, 7, 1)).collect()}
    assert got == {("Web", 0): (3, 1, 0, pytest.approx(2 / 3)), ("Web", 3): (2, 0, 1, pytest.approx(2 / 3)),
                   ("Web", 27): (1, 0, 1, pytest.approx(2 / 3)), ("App", 3): (1, 1, 0, 0.0)}
    assert days_until_next_order(orders.limit(0), dt.date(2024, 7, 1)).count() == 0


def test_null_places_are_groups_of_their_own(spark):
    orders = spark.createDataFrame(
        [(1, 7, 1, 5, at(1), 10, 4), (2, 7, None, 5, at(2), 20, 5), (3, 8, 99, 5, None, 1, 1)],
        "order_id long, customer_id long, location_id long, truck_id long, order_timestamp timestamp_ntz, "
        "order_total int, order_profit int")
    places = spark.createDataFrame([(1, "North", None)], "location_id long, region_name string, city_name string")
    rows = sales_subtotals(orders, places).collect()
    overall = {(r.level, r.region_name): (r.orders, int(r.revenue), r.customers) for r in rows if r.month is None}
    unknown, north = (2, 21, 2), (1, 10, 1)
    assert overall == {("total", None): (3, 31, 2)} | {
        (level, name): sums for level in ("region", "city", "truck") for name, sums in ((None, unknown), ("North", north))}
    assert sum(r.orders for r in rows if r.month and r.level == "truck") == 2
