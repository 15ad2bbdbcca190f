"""Truck days are booked once, whatever arrives later."""

import datetime as dt
import tempfile

import duckdb

from curbside.plans import stream_jobs
from curbside.streaming.closed_days import stream_close_truck_days
from curbside.streaming.orders import StreamPaths
from tests.helpers import money, raw_rows


def rows(frame):
    return sorted(map(tuple, frame.collect()), key=str)


def test_equals_sql(spark, small_root):
    con = duckdb.connect()
    con.execute(f"CREATE VIEW raw_order_header AS SELECT * FROM read_parquet('{small_root}/raw_order_header.parquet')")
    got = stream_jobs.stream_close_truck_days(spark, small_root)
    want = con.sql(stream_jobs.CLOSED_DAYS_SQL).select(*got.columns).fetchall()
    assert len(want) > 20
    assert rows(got) == sorted(want, key=str)


def order(order_id, day, load, total=10):
    return {"order_id": order_id, "truck_id": 1, "order_ts": dt.datetime(2024, 5, day, 12), "order_total": total,
            "_ingestion_timestamp": dt.datetime(2024, 5, load, 2)}


def test_later_loads_only_add_bookings(spark):
    feed = tempfile.mkdtemp(prefix="feed-", dir="/tmp")
    paths = StreamPaths(tempfile.mkdtemp(prefix="streams-", dir="/tmp"))
    loads = [
        [order(1, 1, 2), order(2, 2, 3), order(2, 2, 4)],
        # The 1st closes with a load that holds one more of its orders; the 2nd with one that holds a rejected row only.
        [order(3, 1, 8, 5), order(9, 9, 9, -1)],
        [order(4, 1, 10, 7), order(1, 1, 10), order(5, 1, 11, 1), order(6, 10, 11)],
    ]
    first, second = dt.datetime(2024, 5, 8, 2), dt.datetime(2024, 5, 9, 2)
    day = lambda d: dt.date(2024, 5, d)
    closings = [(1, day(1), first, "closing", 2, money(15)), (1, day(2), second, "closing", 1, money(10))]
    corrections = [(1, day(1), dt.datetime(2024, 5, n, 2), "correction", 1, money(m)) for n, m in ((10, 7), (11, 1))]
    for number, (load, want) in enumerate(zip(loads, ([], closings, closings + corrections))):
        raw_rows(spark, "raw_order_header", load).coalesce(1).write.parquet(f"{feed}/part{number}")
        assert rows(stream_close_truck_days(spark, f"{feed}/part*", paths)) == sorted(want, key=str)
