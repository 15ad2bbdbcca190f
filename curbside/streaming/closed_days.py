"""Truck days that are booked once and never change afterwards.

A sales day closes with the first load dated ``grace_days`` after it. The orders that have arrived by then are
booked together. Orders that arrive later are booked with their own load, as corrections.

The ledger of bookings is only appended to. Days still open are kept as one sum per truck and day, so what is
carried from batch to batch covers the last days only, however long the stream runs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from curbside.functions.keys import LOAD_TS
from curbside.streaming.orders import StreamPaths, stream_order_ingest
from curbside.streaming.sinks import BATCH_COL, BatchSink

_SUMS = "orders bigint, revenue decimal(20,2)"
_OPEN = f"truck_id bigint, order_date date, {_SUMS}"
_LEDGER = f"truck_id bigint, order_date date, booked_at timestamp_ntz, kind string, {_SUMS}"
_LOADS = "load_date date, load_ts timestamp_ntz"


def _summed(rows: DataFrame, *keys: str) -> DataFrame:
    return rows.groupBy(*keys).agg(
        F.sum("orders").cast("bigint").alias("orders"), F.sum("revenue").cast("decimal(20,2)").alias("revenue"))


def closing_loads(dates: DataFrame, loads: DataFrame, grace_days: int) -> DataFrame:
    """``order_date`` and ``closed_at``, its closing load, or null for a day still open.

    ``loads`` holds first loads of days. Both inputs have about one row per day, so one task can line them up.
    """
    both = dates.select("order_date", F.date_add("order_date", grace_days).alias("day"),
                        F.lit(None).cast("timestamp_ntz").alias("load_ts")).unionByName(
        loads.select(F.lit(None).cast("date").alias("order_date"), F.col("load_date").alias("day"), "load_ts"))
    # Days as numbers, since equal ones must see each other.
    number = F.datediff("day", F.lit("1970-01-01").cast("date"))
    following = Window.partitionBy().orderBy(number).rangeBetween(Window.currentRow, Window.unboundedFollowing)
    return both.withColumn("closed_at", F.min("load_ts").over(following)).where("order_date is not null").select(
        "order_date", "closed_at")


def stream_close_truck_days(
    spark: SparkSession, source: str, paths: StreamPaths, grace_days: int = 7
) -> DataFrame:
    """Book streamed orders per truck and day; return the ledger.

    One row per ``truck_id``, ``order_date`` and ``booked_at``, with its ``kind`` ('closing' or 'correction'), the
    number of orders and their revenue. Loads must arrive in order. If one load arrives in two batches, its bookings
    are added up in reading. A repeated delivery of an order changes nothing.
    """
    ledger, open_days, first_loads = (
        BatchSink(spark, paths.sink(name), StructType.fromDDL(columns))
        for name, columns in (("day_ledger", _LEDGER), ("open_days", _OPEN), ("first_loads", _LOADS)))

    def book(batch: DataFrame, batch_id: int, orders: BatchSink) -> None:
        # Every load counts, also one whose rows are all rejected or repeated.
        first_loads.write(batch.groupBy(F.to_date(LOAD_TS).alias("load_date")).agg(F.min(LOAD_TS).alias("load_ts")), batch_id)
        arrived = orders.read_batch(batch_id).groupBy(
            "truck_id", F.to_date("order_timestamp").alias("order_date"), F.col(LOAD_TS).alias("arrived_at")).agg(
            F.count(F.lit(1)).alias("orders"), F.sum("order_total").cast("decimal(20,2)").alias("revenue"))
        waiting = open_days.read_batch(batch_id - 1).drop(BATCH_COL).withColumn(
            "arrived_at", F.lit(None).cast("timestamp_ntz"))
        rows = arrived.unionByName(waiting)
        closed = closing_loads(rows.select("order_date").distinct(), first_loads.read(), grace_days)
        dated = rows.join(closed, "order_date")
        late = F.coalesce(F.col("arrived_at") > F.col("closed_at"), F.lit(False))
        booked = dated.where("closed_at is not null").withColumn(
            "booked_at", F.greatest("arrived_at", "closed_at")).withColumn(
            "kind", F.when(late, "correction").otherwise("closing"))
        ledger.write(_summed(booked, "truck_id", "order_date", "booked_at", "kind"), batch_id)
        open_days.write(_summed(dated.where("closed_at is null"), "truck_id", "order_date"), batch_id)

    stream_order_ingest(spark, source, paths, then=book)
    return _summed(ledger.read(), "truck_id", "order_date", "booked_at", "kind")
