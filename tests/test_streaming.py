"""Streams over loads arriving in two parts equal their batch definitions."""

import tempfile

from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from curbside.functions.keys import LOAD_TS, earliest_per_key
from curbside.functions.literals import ts_lit
from curbside.operators import staging as S
from curbside.sources.feeds import FEEDS, RawTables
from curbside.streaming import orders as O
from curbside.streaming import sinks


def _split_feed(spark, raw, name, folder):
    """Write a raw table as two files: early loads first, later loads after."""
    df = raw.table(name)
    cut = df.select(F.percentile_approx(F.unix_micros(F.col(LOAD_TS).cast("timestamp")), 0.5)).first()[0]
    stamp = F.unix_micros(F.col(LOAD_TS).cast("timestamp"))
    early, late = df.where(stamp <= cut), df.where(stamp > cut)
    early.coalesce(1).write.parquet(f"{folder}/part1")
    return late


def _same(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_order_ingest_resumes_and_keeps_first_passing_delivery(spark, small_root):
    raw = RawTables(spark, small_root)
    feed = tempfile.mkdtemp(prefix="feed-", dir="/tmp")
    late = _split_feed(spark, raw, "raw_order_header", feed)
    paths = O.StreamPaths(tempfile.mkdtemp(prefix="streams-", dir="/tmp"))
    source = f"{feed}/part*"
    O.stream_order_ingest(spark, source, paths)
    late.coalesce(1).write.parquet(f"{feed}/part2")
    sink = O.stream_order_ingest(spark, source, paths)
    got = sink.read().select(*S.STG_ORDER_HEADER_COLUMNS)
    headers = raw.raw_order_header.where(~S.header_rejected())
    raw_cols = [c for c in FEEDS["raw_order_header"].columns if c != "order_id"]
    expected = S.clean_order_headers(earliest_per_key(headers, ["order_id"], raw_cols)).select(
        *S.STG_ORDER_HEADER_COLUMNS)
    assert got.count() == got.select("order_id").distinct().count()
    assert _same(got, expected)
    # A rerun with nothing new appends nothing.
    again = O.stream_order_ingest(spark, source, paths).read()
    assert again.count() == got.count()


def test_downstream_streams_match_batch_definitions(spark, small_root):
    raw = RawTables(spark, small_root)
    paths = O.StreamPaths(tempfile.mkdtemp(prefix="streams-", dir="/tmp"))
    source = f"{small_root}/raw_order_header.parquet*"
    orders = O.stream_order_ingest(spark, source, paths)
    rows = orders.read()

    hourly = O.stream_hourly_truck_sales(spark, orders, paths)
    ts = F.date_trunc("hour", "order_timestamp")
    expected = rows.groupBy("truck_id", ts.alias("window_start")).agg(
        F.count(F.lit(1)).alias("orders"),
        F.sum("order_total").cast("decimal(20,2)").alias("revenue"),
    )
    assert _same(hourly.select("truck_id", "window_start", "orders", "revenue"), expected)

    alerts = O.stream_slow_service_alerts(spark, orders, paths)
    m = F.col("processing_time_minutes")
    assert alerts.count() == rows.where(m.isNull() | (m > 12) | (m < 0)).count()
    assert alerts.select("order_id").distinct().count() == alerts.count()

    sessions = O.stream_truck_operating_sessions(spark, orders, paths)
    w = Window.partitionBy("truck_id").orderBy("order_timestamp", "order_id")
    sec = F.timestamp_diff("SECOND", ts_lit("1970-01-01 00:00:00"), F.col("order_timestamp"))
    gap = sec - F.lag(sec).over(w)
    starts = rows.where(F.col("truck_id").isNotNull()).withColumn(
        "_new", F.lag("order_id").over(w).isNull() | (gap >= 3600))
    assert sessions.count() == starts.where("_new").count()
    assert sessions.agg(F.sum("orders")).first()[0] == starts.count()


def test_a_long_stream_is_read_from_few_folders(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(sinks, "MERGED", 3)
    sink = sinks.BatchSink(spark, str(tmp_path / "sink"), StructType.fromDDL("n long"))
    for batch in range(31):
        if batch != 4:  # a batch without output
            sink.write(spark.createDataFrame([(batch,), (-batch,)], "n long"), batch)
    # Batches 0 to 26 lie in one folder, 27 to 29 in another, and the last one in its own.
    single, merged = sink._cover(0, None)
    assert (len(single), len(merged)) == (1, 2)
    want = sorted((n, abs(n)) for b in range(31) if b != 4 for n in (b, -b))
    assert sorted(map(tuple, sink.read().collect())) == want
    sink.write(spark.createDataFrame([(99,)], "n long"), 26)  # a replay of a committed batch
    assert sink.read().count() == len(want)
