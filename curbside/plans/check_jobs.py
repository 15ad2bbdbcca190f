"""Quality-check and feed-diagnostic jobs: ``(spark, root) -> DataFrame``."""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from curbside.operators import diagnostics as D
from curbside.operators import quality as Q
from curbside.plans.models import CURRENT_ROWS, MODEL_ORDER, Warehouse
from curbside.session import work_dir
from curbside.sources.feeds import FEED_ORDER, RawTables
from curbside.sources.tables import publish_table

DEFAULT_RUN_DATE = dt.date(2024, 6, 30)


def _wh(spark: SparkSession, root: str) -> Warehouse:
    return Warehouse.from_folder(spark, root)


def _raw(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    raw = RawTables(spark, root)
    return {name: raw.table(name) for name in FEED_ORDER}


def check_not_null(spark: SparkSession, root: str) -> DataFrame:
    """NULL counts of optional header columns."""
    headers = _wh(spark, root)["stg_order_headers"]
    return Q.not_null(
        headers, "stg_order_headers", ["location_id", "customer_id", "served_timestamp", "discount_id"]
    )


def check_unique(spark: SparkSession, root: str) -> DataFrame:
    """Order ids staged more than once."""
    return Q.unique(_wh(spark, root)["stg_order_headers"], "order_id").select(
        "order_id", "occurrences"
    )


def check_accepted_values(spark: SparkSession, root: str) -> DataFrame:
    """Channel, meal-period and language values outside their vocabularies."""
    wh = _wh(spark, root)
    headers = wh["stg_order_headers"]
    out = Q.accepted_values(headers, "stg_order_headers", "order_channel", Q.CHANNELS)
    out = out.unionByName(Q.accepted_values(headers, "stg_order_headers", "meal_period", Q.MEALS))
    return out.unionByName(
        Q.accepted_values(
            wh["stg_customer_loyalty"], "stg_customer_loyalty", "preferred_language",
            ["English", "Spanish", "French", "German", "Japanese"],
        )
    )


def check_accepted_range(spark: SparkSession, root: str) -> DataFrame:
    """Order totals, line quantities and unit prices outside their bounds."""
    wh = _wh(spark, root)
    out = Q.accepted_range(wh["stg_order_headers"], "stg_order_headers", [("order_total", 0, 1000)])
    return out.unionByName(
        Q.accepted_range(
            wh["stg_order_details"], "stg_order_details",
            [("quantity", 1, 99), ("unit_price", 0, 100)],
        )
    )


def check_relationships(spark: SparkSession, root: str) -> DataFrame:
    """Line order ids with no staged header."""
    wh = _wh(spark, root)
    return Q.relationships(
        wh["stg_order_details"], "order_id", wh["stg_order_headers"], "order_id", "line_rows"
    )


def quality_report(spark: SparkSession, root: str) -> DataFrame:
    """Every declared check on the twenty models."""
    wh = _wh(spark, root)
    # Models that others and several checks read, stored once each.
    folder = work_dir(spark, "quality")
    wh.store(["stg_order_headers", "stg_order_details", *CURRENT_ROWS, "int_orders_enriched"], folder)
    return Q.quality_report({m: wh[m] for m in MODEL_ORDER}, Q.DECLARED_RULES)


def duplicate_delivery_report(spark: SparkSession, root: str) -> DataFrame:
    """Re-delivered and conflicting rows per raw feed."""
    return D.duplicate_delivery_report(_raw(spark, root))


def late_arrival_report(spark: SparkSession, root: str) -> DataFrame:
    """Late order headers per load date."""
    return D.late_arrival_report(RawTables(spark, root).raw_order_header)


def unknown_reference_report(spark: SparkSession, root: str) -> DataFrame:
    """Dangling references between raw feeds."""
    return D.unknown_reference_report(_raw(spark, root))


def menu_health_json_quarantine(spark: SparkSession, root: str) -> DataFrame:
    """Menu rows with unusable health JSON, written to a quarantine table."""
    rows = D.menu_health_json_quarantine(RawTables(spark, root).raw_menu)
    target = f"{work_dir(spark, 'menu_health_quarantine')}/quarantine"
    return publish_table(rows, target)


def ingestion_audit(spark: SparkSession, root: str) -> DataFrame:
    """Rows per raw table loaded on the run date."""
    return D.ingestion_audit(spark, _raw(spark, root), DEFAULT_RUN_DATE)


def profile_raw_feeds(spark: SparkSession, root: str) -> DataFrame:
    """Profile of every column of the eight raw feeds."""
    return reduce(DataFrame.unionByName, (D.profile_columns(name, df) for name, df in _raw(spark, root).items()))
