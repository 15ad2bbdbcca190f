"""Structured Streaming over the order feeds.

Sources are file streams over the raw header and line feeds with their fixed
schemas; files are taken oldest first, so loads arrive in load order. The
ingest streams clean each row exactly as the staging models do and pass only
the first delivery of each key: within a micro-batch the earliest load wins
(ties to the smallest raw columns), and keys already emitted by earlier
batches are dropped by an anti join against the sink, reading only the
emitted keys within the batch's key range. Downstream streams read the
ingest sinks as streams of their own.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from curbside.functions.keys import LOAD_TS, earliest_per_key
from curbside.operators import staging as S
from curbside.sources.feeds import FEEDS
from curbside.streaming.sinks import BATCH_COL, BatchSink, run_until_caught_up

ORDER_INGEST_COLUMNS = S.STG_ORDER_HEADER_COLUMNS
LINE_INGEST_COLUMNS = S.STG_ORDER_DETAIL_COLUMNS


def feed_stream(spark: SparkSession, source: str, feed: str, max_files: int | None = None) -> DataFrame:
    """A stream of a raw feed's files with the feed's declared schema."""
    reader = spark.readStream.schema(FEEDS[feed].stored_schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(source)


def _schema_of(df: DataFrame, columns: list[str]) -> StructType:
    return StructType([df.schema[c] for c in columns])


@dataclass(frozen=True)
class StreamPaths:
    """Sink and checkpoint folders of the order streams under one root."""

    root: str

    def sink(self, name: str) -> str:
        return f"{self.root}/{name}/data"

    def checkpoint(self, name: str) -> str:
        return f"{self.root}/{name}/checkpoint"


def _first_deliveries(
    spark: SparkSession,
    source: str,
    feed: str,
    passes,
    clean,
    key: str,
    columns: list[str],
    paths: StreamPaths,
    name: str,
    then: Callable[[DataFrame, int, BatchSink], None] | None = None,
) -> BatchSink:
    """Stream a feed and append, per key, the first delivered row that passes the filter.

    ``then`` gets each raw batch, its number and the sink once the batch's rows are in the sink.
    """
    raw_cols = FEEDS[feed].columns
    probe = clean(spark.read.schema(FEEDS[feed].stored_schema).parquet(source).limit(0))
    sink = BatchSink(spark, paths.sink(name), _schema_of(probe, columns + [LOAD_TS]))

    def process(batch: DataFrame, batch_id: int) -> None:
        passing = batch.where(passes)
        first = earliest_per_key(passing, [key], [c for c in raw_cols if c != key])
        cleaned = clean(first)
        lo, hi = passing.agg(F.min(key), F.max(key)).first()
        if lo is None:
            return sink.write(cleaned, batch_id)
        # Only keys in this batch's range can collide; Parquet min/max
        # statistics let the read skip earlier batches outside it.
        emitted = sink.read().select(key).where(F.col(key).between(lo, hi))
        sink.write(cleaned.join(emitted, key, "left_anti"), batch_id)

    def process_all(batch: DataFrame, batch_id: int) -> None:
        process(batch, batch_id)
        if then:
            then(batch, batch_id, sink)

    run_until_caught_up(
        feed_stream(spark, source, feed).writeStream.foreachBatch(process_all),
        paths.checkpoint(name),
    )
    return sink


def stream_order_ingest(
    spark: SparkSession, source: str, paths: StreamPaths,
    then: Callable[[DataFrame, int, BatchSink], None] | None = None,
) -> BatchSink:
    """Clean streamed headers and append the first delivery of each order; ``then`` may follow each batch."""
    return _first_deliveries(
        spark, source, "raw_order_header", ~S.header_rejected(), S.clean_order_headers,
        "order_id", ORDER_INGEST_COLUMNS, paths, "order_ingest", then,
    )


def stream_line_ingest(spark: SparkSession, source: str, paths: StreamPaths) -> BatchSink:
    """Clean streamed lines and append the first delivery of each line id."""
    return _first_deliveries(
        spark, source, "raw_order_detail", S.line_kept(), S.stg_order_details,
        "order_detail_id", LINE_INGEST_COLUMNS, paths, "line_ingest",
    )


def sink_stream(spark: SparkSession, sink: BatchSink) -> DataFrame:
    """Stream the committed output of an upstream sink."""
    return spark.readStream.schema(sink.schema).option("basePath", sink.path).parquet(
        f"{sink.path}/{BATCH_COL}=*"
    )


class UpdateLog:
    """Keyed results written as an append-only log of updates.

    Each batch appends its updated rows; the current value of a key is its
    row from the latest batch, so writes never rewrite earlier output.
    """

    def __init__(self, spark: SparkSession, path: str, schema: StructType, key: list[str]):
        self.sink = BatchSink(spark, path, schema)
        self.key = key

    def write(self, df: DataFrame, batch_id: int) -> None:
        self.sink.write(df, batch_id)

    def read(self) -> DataFrame:
        log = self.sink.read()
        per_key = Window.partitionBy(*self.key)
        return (
            log.withColumn("_latest", F.max(BATCH_COL).over(per_key))
            .where(F.col(BATCH_COL) == F.col("_latest"))
            .select(*self.sink.schema.fieldNames())
        )


def stream_hourly_truck_sales(spark: SparkSession, orders: BatchSink, paths: StreamPaths) -> DataFrame:
    """Hourly tumbling-window orders and revenue per truck over the order stream.

    No watermark: a row arriving after its hour still updates that window.
    """
    agg = (
        sink_stream(spark, orders)
        .groupBy("truck_id", F.window("order_timestamp", "1 hour").alias("w"))
        .agg(
            F.count(F.lit(1)).alias("orders"),
            F.sum("order_total").cast("decimal(20,2)").alias("revenue"),
            F.count_if(F.col("order_channel") == "Mobile App").alias("mobile_orders"),
        )
        .select(
            "truck_id",
            F.col("w.start").cast("timestamp_ntz").alias("window_start"),
            F.col("w.end").cast("timestamp_ntz").alias("window_end"),
            "orders", "revenue", "mobile_orders",
        )
    )
    schema = StructType.fromDDL(
        "truck_id bigint, window_start timestamp_ntz, window_end timestamp_ntz, orders bigint, "
        "revenue decimal(20,2), mobile_orders bigint"
    )
    log = UpdateLog(spark, paths.sink("hourly_truck_sales"), schema, ["truck_id", "window_start"])
    run_until_caught_up(
        agg.writeStream.outputMode("update").foreachBatch(log.write),
        paths.checkpoint("hourly_truck_sales"),
    )
    return log.read()


def stream_slow_service_alerts(spark: SparkSession, orders: BatchSink, paths: StreamPaths) -> DataFrame:
    """One alert per streamed order served slowly, before ordering, or never."""
    minutes = F.col("processing_time_minutes")
    reason = (
        F.when(minutes.isNull(), "not_served").when(minutes > 12, "slow").when(minutes < 0, "negative")
    )
    alerts = (
        sink_stream(spark, orders)
        .withColumn("reason", reason)
        .where(F.col("reason").isNotNull())
        .select("order_id", "truck_id", "location_id", "order_timestamp",
                "processing_time_minutes", "reason")
    )
    schema = StructType.fromDDL(
        "order_id bigint, truck_id bigint, location_id bigint, order_timestamp timestamp_ntz, "
        "processing_time_minutes bigint, reason string"
    )
    sink = BatchSink(spark, paths.sink("slow_service_alerts"), schema)
    run_until_caught_up(alerts.writeStream.foreachBatch(sink.write),
                        paths.checkpoint("slow_service_alerts"))
    return sink.read().drop(BATCH_COL)


# Spark joins events that are exactly a session gap apart, so the gap stops just short of an hour.
SESSION_GAP = "59 minutes 59 seconds 999999 microseconds"


def merged_sessions(parts: DataFrame) -> DataFrame:
    """Join a truck's partial sessions that are less than an hour apart.

    A part has no gap of an hour within it, so a part that starts inside another
    one belongs to the same session.
    """
    truck = Window.partitionBy("truck_id").orderBy("session_start", "session_end")
    reached = F.max("session_end").over(truck.rowsBetween(Window.unboundedPreceding, -1))
    starts = F.coalesce(F.col("session_start") >= reached + F.expr("INTERVAL 60 MINUTES"), F.lit(True))
    numbered = parts.withColumn("_new", starts).withColumn("_session", F.count_if("_new").over(truck))
    return numbered.groupBy("truck_id", "_session").agg(
        F.min("session_start").alias("session_start"), F.max("session_end").alias("session_end"),
        F.sum("orders").alias("orders"), F.sum("revenue").cast("decimal(20,2)").alias("revenue"),
    ).drop("_session")


def stream_truck_operating_sessions(spark: SparkSession, orders: BatchSink, paths: StreamPaths) -> DataFrame:
    """Per-truck sessions of orders less than an hour apart.

    Each batch stores the sessions of its own orders, so its work does not grow with
    the stream. Reading the result merges parts that belong together, also
    where a late order closes a gap.
    """
    parts = lambda batch: (
        batch.where(F.col("truck_id").isNotNull())
        .groupBy("truck_id", F.session_window("order_timestamp", SESSION_GAP).alias("s"))
        .agg(
            F.min("order_timestamp").alias("session_start"),
            F.max("order_timestamp").alias("session_end"),
            F.count(F.lit(1)).alias("orders"),
            F.sum("order_total").cast("decimal(20,2)").alias("revenue"),
        )
        .select("truck_id", "session_start", "session_end", "orders", "revenue")
    )
    schema = StructType.fromDDL(
        "truck_id bigint, session_start timestamp_ntz, session_end timestamp_ntz, "
        "orders bigint, revenue decimal(20,2)"
    )
    sink = BatchSink(spark, paths.sink("truck_sessions"), schema)
    run_until_caught_up(
        sink_stream(spark, orders).writeStream.foreachBatch(lambda batch, n: sink.write(parts(batch), n)),
        paths.checkpoint("truck_sessions"),
    )
    return merged_sessions(sink.read().drop(BATCH_COL))


def stream_item_daily_units(
    spark: SparkSession, orders: BatchSink, lines: BatchSink, paths: StreamPaths
) -> DataFrame:
    """Valid streamed lines joined to streamed orders, as units and revenue per item and day.

    A stream-stream inner join without watermarks keeps both sides in state,
    so a line matches its order whichever arrives first.
    """
    order_side = sink_stream(spark, orders).select(
        F.col("order_id").alias("_order_id"), F.to_date("order_timestamp").alias("order_date")
    )
    line_side = sink_stream(spark, lines).where("is_valid_line_item").select(
        "order_detail_id", "order_id", "menu_item_id", "quantity", "net_line_total"
    )
    joined = line_side.join(order_side, F.col("order_id") == F.col("_order_id"), "inner").select(
        "order_detail_id", "menu_item_id", "order_date", "quantity", "net_line_total"
    )
    schema = StructType.fromDDL(
        "order_detail_id bigint, menu_item_id bigint, order_date date, quantity int, "
        "net_line_total decimal(18,4)"
    )
    sink = BatchSink(spark, paths.sink("item_daily_lines"), schema)
    run_until_caught_up(joined.writeStream.foreachBatch(sink.write),
                        paths.checkpoint("item_daily_lines"))
    return sink.read().groupBy("menu_item_id", "order_date").agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum("quantity").cast("bigint").alias("units"),
        F.sum("net_line_total").cast("decimal(38,4)").alias("revenue"),
    )


def stream_load_quality_monitor(spark: SparkSession, source: str, paths: StreamPaths) -> DataFrame:
    """Per arriving header load: rows, rejected rows, repeated deliveries and late rows."""
    raw_cols = FEEDS["raw_order_header"].columns
    schema = StructType.fromDDL(
        "load_ts timestamp_ntz, row_count bigint, rejected bigint, repeats bigint, late bigint"
    )
    sink = BatchSink(spark, paths.sink("load_monitor"), schema)
    seen = BatchSink(spark, paths.sink("load_monitor_keys"), StructType.fromDDL("order_id bigint"))

    def process(batch: DataFrame, batch_id: int) -> None:
        # Every order id's first delivery is the earliest row of the batch
        # unless an earlier batch delivered it; all other rows carrying an id
        # are repeats.
        firsts = earliest_per_key(
            batch.where(F.col("order_id").isNotNull()), ["order_id"],
            [c for c in raw_cols if c != "order_id"],
        ).select("order_id", LOAD_TS)
        lo, hi = firsts.agg(F.min("order_id"), F.max("order_id")).first()
        earlier = seen.read().select("order_id")
        if lo is not None:
            # Parquet statistics skip earlier batches without ids in this range.
            earlier = earlier.where(F.col("order_id").between(lo, hi))
        new = firsts.join(earlier, "order_id", "left_anti")
        new_per_load = new.groupBy(LOAD_TS).agg(F.count(F.lit(1)).alias("_new"))
        lag = F.datediff(F.to_date(LOAD_TS), F.to_date("order_ts"))
        per_load = batch.groupBy(LOAD_TS).agg(
            F.count(F.lit(1)).alias("row_count"),
            F.count_if(S.header_rejected()).alias("rejected"),
            F.count_if(F.col("order_id").isNotNull()).alias("_with_id"),
            F.count_if(lag > 1).alias("late"),
        )
        stats = per_load.join(new_per_load, LOAD_TS, "left").select(
            F.col(LOAD_TS).alias("load_ts"),
            "row_count",
            "rejected",
            (F.col("_with_id") - F.coalesce(F.col("_new"), F.lit(0))).alias("repeats"),
            "late",
        )
        sink.write(stats, batch_id)
        seen.write(new.select("order_id"), batch_id)

    run_until_caught_up(
        feed_stream(spark, source, "raw_order_header").writeStream.foreachBatch(process),
        paths.checkpoint("load_monitor"),
    )
    return sink.read().groupBy("load_ts").agg(
        *[F.sum(c).cast("bigint").alias(c) for c in ["row_count", "rejected", "repeats", "late"]]
    )
