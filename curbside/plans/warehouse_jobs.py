"""Jobs that write tables: ``(spark, root) -> DataFrame`` read back from storage.

Each job writes under a fresh folder inside the session's shared checkpoint
folder (``spark.checkpoint.dir``), so reruns never overwrite one another.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from curbside.functions.keys import LOAD_TS
from curbside.plans import warehouse as W
from curbside.plans.incremental import (
    IncrementalState, current_tables, refresh_incremental, repair_facts,
)
from curbside.plans.jobs import MODEL_COLUMNS
from curbside.plans.models import CURRENT_ROWS, Warehouse
from curbside.session import work_dir
from curbside.sources.feeds import RawTables
from curbside.sources.tables import write_clustered

FULL_AS_OF = dt.datetime(2024, 7, 1)

# Columns each incremental job reports (the stored tables keep all model columns).
INCREMENTAL_HEADER_COLUMNS = [
    "order_id", "truck_id", "customer_id", "order_channel", "order_timestamp", "served_timestamp",
    "order_total", "processing_time_minutes", "discount_percentage", "meal_period",
]
INCREMENTAL_LINE_COLUMNS = [
    "order_detail_id", "order_id", "menu_item_id", "quantity", "unit_price", "line_total",
    "net_line_total", "is_valid_line_item", "price_quantity_consistent",
]
INCREMENTAL_ORDER_FACT_COLUMNS = [
    "order_sk", "order_id", "order_total", "line_item_count", "total_items_ordered",
    "order_profit", "order_size_category",
]
INCREMENTAL_LINE_FACT_COLUMNS = [
    "order_detail_sk", "order_detail_id", "order_sk", "menu_item_sk", "quantity",
    "net_line_total", "line_profit",
]


def _incremental(spark: SparkSession, root: str, *tables: str) -> DataFrame:
    """Maintain the given tables over all loads; return the last of them."""
    state = IncrementalState(work_dir(spark, "incremental"))
    refresh_incremental(spark, RawTables(spark, root), state, tables=tables)
    return current_tables(spark, state)[tables[-1]]


def incremental_order_headers(spark: SparkSession, root: str) -> DataFrame:
    """Staged headers after applying every load with the order-time mark."""
    return _incremental(spark, root, "headers").select(*INCREMENTAL_HEADER_COLUMNS)


def incremental_order_details(spark: SparkSession, root: str) -> DataFrame:
    """Staged lines after applying every load with the line-id mark."""
    return _incremental(spark, root, "details").select(*INCREMENTAL_LINE_COLUMNS)


def incremental_fact_order(spark: SparkSession, root: str) -> DataFrame:
    """The order fact maintained load by load."""
    return _incremental(spark, root, "details", "headers", "fact_order").select(*INCREMENTAL_ORDER_FACT_COLUMNS)


def incremental_fact_order_detail(spark: SparkSession, root: str) -> DataFrame:
    """The line fact maintained load by load."""
    return _incremental(spark, root, "details", "headers", "fact_order_detail").select(*INCREMENTAL_LINE_FACT_COLUMNS)


def stale_incremental_facts(spark: SparkSession, root: str) -> DataFrame:
    """Orders whose incremental fact differs from a one-pass rebuild."""
    inc = _incremental(spark, root, "details", "headers", "fact_order").select(
        "order_id",
        F.col("line_item_count").alias("incremental_lines"),
        F.col("total_items_ordered").alias("_inc_items"),
        F.col("order_profit").alias("incremental_profit"),
        F.lit(True).alias("_in_inc"),
    )
    full = Warehouse.from_folder(spark, root, FULL_AS_OF)["fact_order"].select(
        "order_id",
        F.col("line_item_count").alias("full_lines"),
        F.col("total_items_ordered").alias("_full_items"),
        F.col("order_profit").alias("full_profit"),
        F.lit(True).alias("_in_full"),
    )
    both = inc.join(full, "order_id", "full")
    status = (
        F.when(F.col("_in_inc").isNull(), "missing_incremental")
        .when(F.col("_in_full").isNull(), "missing_full")
        .when(
            ~F.col("incremental_lines").eqNullSafe(F.col("full_lines"))
            | ~F.col("_inc_items").eqNullSafe(F.col("_full_items"))
            | ~F.col("incremental_profit").eqNullSafe(F.col("full_profit")),
            "changed",
        )
    )
    return both.withColumn("status", status).where(F.col("status").isNotNull()).select(
        "order_id", "status", "incremental_lines", "full_lines", "incremental_profit",
        "full_profit",
    )


def repair_incremental_facts(spark: SparkSession, root: str) -> DataFrame:
    """Maintain both facts over all loads, repair them from a full rebuild, and list what changed."""
    state = IncrementalState(work_dir(spark, "repair"))
    refresh_incremental(spark, RawTables(spark, root), state)
    full = Warehouse.from_folder(spark, root, FULL_AS_OF)
    # Both facts read these, so each order feed is cleaned and de-duplicated once.
    full.store(CURRENT_ROWS, f"{state.root}/_shared")
    return repair_facts(spark, state, full, MODEL_COLUMNS)


def build_warehouse(spark: SparkSession, root: str) -> DataFrame:
    """Build and store all twenty models; rows per model."""
    return W.build_warehouse(spark, RawTables(spark, root), work_dir(spark, "warehouse"))


def refresh_warehouse(spark: SparkSession, root: str) -> DataFrame:
    """Refresh the warehouse load by load; rows per stored model."""
    return W.refresh_warehouse(spark, RawTables(spark, root), work_dir(spark, "warehouse"))


def write_orders_by_month(spark: SparkSession, root: str) -> DataFrame:
    """Store staged headers by order month, sorted by order id; per-month summary."""
    headers = Warehouse.from_folder(spark, root)["stg_order_headers"].drop(LOAD_TS)
    stored = write_clustered(
        headers.withColumn("order_month", W.order_month()),
        f"{work_dir(spark, 'orders_by_month')}/stg_order_headers",
        "order_month",
        ["order_id"],
    )
    return stored.groupBy("order_month").agg(
        F.count(F.lit(1)).alias("row_count"),
        F.min("order_id").alias("min_order_id"),
        F.max("order_id").alias("max_order_id"),
        F.sum("order_total").cast("decimal(20,2)").alias("total"),
    )
