"""Streaming jobs: ``(spark, root) -> DataFrame`` with each stream's final result.

Each job runs its streams until they have consumed every available file
(``availableNow``) under a fresh folder inside the shared checkpoint folder,
then returns what the sinks hold.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from curbside.plans.reference_sql import REFERENCE_SQL
from curbside.session import work_dir
from curbside.sources.tables import _fs
from curbside.streaming import orders as O
from curbside.streaming.closed_days import stream_close_truck_days as close_truck_days

ORDER_INGEST = [
    "order_id", "truck_id", "customer_id", "order_channel", "order_timestamp", "served_timestamp",
    "order_total", "processing_time_minutes", "meal_period",
]
LINE_INGEST = [
    "order_detail_id", "order_id", "menu_item_id", "quantity", "unit_price", "net_line_total",
    "is_valid_line_item",
]


def feed_source(spark: SparkSession, root: str, name: str) -> str:
    """Stream path of a raw feed: its folder, or a pattern matching its single file."""
    path = f"{root.rstrip('/')}/{name}.parquet"
    fs, p = _fs(spark, path)
    return path if fs.exists(p) and fs.getFileStatus(p).isDirectory() else f"{path}*"


def _paths(spark: SparkSession, name: str) -> O.StreamPaths:
    return O.StreamPaths(work_dir(spark, name))


def _orders(spark: SparkSession, root: str, paths: O.StreamPaths):
    return O.stream_order_ingest(spark, feed_source(spark, root, "raw_order_header"), paths)


def stream_order_ingest(spark: SparkSession, root: str) -> DataFrame:
    """First delivery of each order, cleaned, from the header stream."""
    sink = _orders(spark, root, _paths(spark, "stream_order_ingest"))
    return sink.read().select(*ORDER_INGEST)


def stream_line_ingest(spark: SparkSession, root: str) -> DataFrame:
    """First delivery of each line, cleaned, from the line stream."""
    paths = _paths(spark, "stream_line_ingest")
    sink = O.stream_line_ingest(spark, feed_source(spark, root, "raw_order_detail"), paths)
    return sink.read().select(*LINE_INGEST)


def stream_hourly_truck_sales(spark: SparkSession, root: str) -> DataFrame:
    """Hourly orders and revenue per truck over the order stream."""
    paths = _paths(spark, "stream_hourly_truck_sales")
    return O.stream_hourly_truck_sales(spark, _orders(spark, root, paths), paths)


def stream_slow_service_alerts(spark: SparkSession, root: str) -> DataFrame:
    """Alerts for slow, negative or missing service times."""
    paths = _paths(spark, "stream_slow_service_alerts")
    return O.stream_slow_service_alerts(spark, _orders(spark, root, paths), paths)


def stream_truck_operating_sessions(spark: SparkSession, root: str) -> DataFrame:
    """Operating sessions per truck from the order stream."""
    paths = _paths(spark, "stream_truck_operating_sessions")
    return O.stream_truck_operating_sessions(spark, _orders(spark, root, paths), paths)


def stream_item_daily_units(spark: SparkSession, root: str) -> DataFrame:
    """Daily units and revenue per item from the joined line and order streams."""
    paths = _paths(spark, "stream_item_daily_units")
    orders = _orders(spark, root, paths)
    lines = O.stream_line_ingest(spark, feed_source(spark, root, "raw_order_detail"), paths)
    return O.stream_item_daily_units(spark, orders, lines, paths)


def stream_load_quality_monitor(spark: SparkSession, root: str) -> DataFrame:
    """Per-load row, rejection, repeat and lateness counts of the header stream."""
    paths = _paths(spark, "stream_load_quality_monitor")
    return O.stream_load_quality_monitor(spark, feed_source(spark, root, "raw_order_header"), paths)





def stream_close_truck_days(spark: SparkSession, root: str, grace_days: int = 7) -> DataFrame:
    """Sales days booked once, ``grace_days`` later, with later arrivals as corrections."""
    source = feed_source(spark, root, "raw_order_header")
    return close_truck_days(spark, source, _paths(spark, "stream_close_truck_days"), grace_days)


# Bookings per truck and day: each order counts at the later of its own load and its day's closing load.
CLOSED_DAYS_SQL = f"""
WITH o AS (
  SELECT s.truck_id, CAST(s.order_timestamp AS DATE) AS order_date, s.order_total, a.arrived_at
  FROM ({REFERENCE_SQL["stream_order_ingest"]}) s JOIN (
    SELECT order_id, min(_ingestion_timestamp) AS arrived_at FROM raw_order_header
    WHERE truck_id IS NOT NULL AND order_ts IS NOT NULL AND order_total > 0 GROUP BY order_id) a USING (order_id)
),
c AS (
  SELECT order_date, min(_ingestion_timestamp) AS closed_at
  FROM (SELECT DISTINCT order_date FROM o) JOIN (SELECT DISTINCT _ingestion_timestamp FROM raw_order_header)
    ON CAST(_ingestion_timestamp AS DATE) >= order_date + 7
  GROUP BY order_date
)
SELECT truck_id, order_date, greatest(arrived_at, closed_at) AS booked_at,
  CASE WHEN arrived_at > closed_at THEN 'correction' ELSE 'closing' END AS kind,
  count(*) AS orders, CAST(sum(order_total) AS DECIMAL(20, 2)) AS revenue
FROM o JOIN c USING (order_date) GROUP BY ALL
"""
