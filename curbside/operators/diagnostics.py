"""Diagnostics of the raw feeds: re-deliveries, lateness, dangling references,
unreadable health JSON and per-day load counts.

These read the raw tables directly, so they describe what the loader
received before any cleaning.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from curbside.functions.keys import LOAD_TS
from curbside.functions.literals import date_lit
from curbside.functions.text import is_json_object
from curbside.sources.feeds import FEEDS


def duplicate_delivery_report(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Per raw table: rows, distinct keys, exact copies and conflicting keys.

    A conflicting key has two or more distinct rows once the load stamp is
    ignored. Each table needs two shuffles: distinct rows (with and without
    the stamp), then one row per key.
    """
    parts = []
    for name, df in tables.items():
        key = list(FEEDS[name].key) if name in FEEDS else [df.columns[0]]
        business = [c for c in df.columns if c != LOAD_TS]
        whole = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_copies"))
        per_key = whole.groupBy(*key).agg(
            F.sum("_copies").alias("_rows"),
            F.count(F.lit(1)).alias("_whole_rows"),
            F.count_distinct(F.struct(*business)).alias("_versions"),
        )
        parts.append(
            per_key.agg(
                F.coalesce(F.sum("_rows"), F.lit(0)).cast("bigint").alias("row_count"),
                F.count(F.lit(1)).cast("bigint").alias("distinct_keys"),
                F.coalesce(F.sum("_rows") - F.sum("_whole_rows"), F.lit(0))
                .cast("bigint")
                .alias("exact_copies"),
                F.count_if(F.col("_versions") >= 2).cast("bigint").alias("conflicting_keys"),
            ).select(F.lit(name).alias("table_name"), "*")
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def late_arrival_report(raw_order_header: DataFrame) -> DataFrame:
    """Per load date: rows, rows without order time, late rows and worst lateness."""
    load_date = F.to_date(LOAD_TS)
    lag = F.datediff(load_date, F.to_date("order_ts"))
    return raw_order_header.groupBy(load_date.alias("load_date")).agg(
        F.count(F.lit(1)).alias("rows_loaded"),
        F.count_if(F.col("order_ts").isNull()).alias("missing_order_ts"),
        F.count_if(lag > 1).alias("late_rows"),
        F.max(F.when(lag > 1, lag - 1)).cast("int").alias("max_days_late"),
    )


# Foreign references between raw feeds: (name, child table, child column,
# parent table, parent column).
RAW_REFERENCES = [
    ("order_header.truck_id", "raw_order_header", "truck_id", "raw_truck", "truck_id"),
    ("order_header.location_id", "raw_order_header", "location_id", "raw_location", "location_id"),
    ("order_header.customer_id", "raw_order_header", "customer_id", "raw_customer_loyalty",
     "customer_id"),
    ("order_detail.order_id", "raw_order_detail", "order_id", "raw_order_header", "order_id"),
    ("order_detail.menu_item_id", "raw_order_detail", "menu_item_id", "raw_menu", "menu_item_id"),
    ("truck.franchise_id", "raw_truck", "franchise_id", "raw_franchise", "franchise_id"),
]


def unknown_reference_report(
    tables: Mapping[str, DataFrame], references: Sequence[tuple] = tuple(RAW_REFERENCES)
) -> DataFrame:
    """Per reference: child rows with a key, orphan rows and distinct orphan keys.

    Child keys are first counted per key value, so the lookup against the
    parent's distinct keys moves one row per key instead of every child row.
    """
    parts = []
    for name, child, ccol, parent, pcol in references:
        per_key = (
            tables[child].where(F.col(ccol).isNotNull())
            .groupBy(F.col(ccol).alias("_k"))
            .agg(F.count(F.lit(1)).alias("_rows"))
        )
        parents = (
            tables[parent].select(F.col(pcol).alias("_k")).where("_k IS NOT NULL").distinct()
            .withColumn("_found", F.lit(True))
        )
        orphan = F.col("_found").isNull()
        parts.append(
            per_key.join(parents, "_k", "left").agg(
                F.coalesce(F.sum("_rows"), F.lit(0)).cast("bigint").alias("child_rows"),
                F.coalesce(F.sum(F.when(orphan, F.col("_rows"))), F.lit(0))
                .cast("bigint")
                .alias("orphan_rows"),
                F.count_if(orphan).cast("bigint").alias("orphan_keys"),
            ).select(F.lit(name).alias("reference"), "*")
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# The health JSON must carry these numbers and booleans as typed JSON values.
HEALTH_NUMBER_KEYS = ["calories", "protein_g", "carbs_g", "fat_g", "sodium_mg"]
HEALTH_BOOLEAN_KEYS = ["vegetarian", "vegan", "gluten_free"]
_TYPED_HEALTH = ", ".join(
    [f"{k} double" for k in HEALTH_NUMBER_KEYS] + [f"{k} boolean" for k in HEALTH_BOOLEAN_KEYS]
)


def menu_health_json_quarantine(raw_menu: DataFrame) -> DataFrame:
    """Menu rows whose health JSON is null, blank, malformed or incomplete.

    A value is malformed unless it parses as one JSON object; it is
    incomplete when any of the eight keys is missing or not of its JSON type
    (a quoted number or boolean counts as missing).
    """
    raw = F.col("menu_item_health_metrics_obj")
    typed = F.from_json(raw, _TYPED_HEALTH, {"allowNonNumericNumbers": "false"})
    # Numbers must be JSON number tokens: a quoted value is rejected even when
    # the parser could coerce it, by checking the raw token after the key.
    number_ok = [
        typed[k].isNotNull()
        & raw.rlike(r'"' + k + r'"\s*:\s*-?[0-9]')
        for k in HEALTH_NUMBER_KEYS
    ]
    bool_ok = [typed[k].isNotNull() for k in HEALTH_BOOLEAN_KEYS]
    complete = F.lit(True)
    for cond in number_ok + bool_ok:
        complete = complete & cond
    reason = (
        F.when(raw.isNull(), "null")
        .when(F.trim(raw) == "", "blank")
        .when(~is_json_object(raw), "malformed")
        .when(~F.coalesce(complete, F.lit(False)), "incomplete")
    )
    return raw_menu.select("menu_id", "menu_item_id", reason.alias("reason")).where(
        F.col("reason").isNotNull()
    )


def ingestion_audit(
    spark: SparkSession, tables: Mapping[str, DataFrame], run_date: dt.date
) -> DataFrame:
    """Per raw table, rows whose load stamp falls on ``run_date`` (0 when none)."""
    parts = []
    for name, df in tables.items():
        parts.append(
            df.agg(F.count_if(F.to_date(LOAD_TS) == date_lit(run_date)).alias("rows_ingested"))
            .select(
                F.lit(name).alias("table_name"),
                F.col("rows_ingested").cast("bigint").alias("rows_ingested"),
                date_lit(run_date).alias("execution_date"),
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def profile_columns(table: str, df: DataFrame) -> DataFrame:
    """Rows, missing and distinct values, range and most common value of every column.

    A column of an empty table has a row with zeros. All columns are counted in one pass, as pairs of column and value that each task sums
    up before they are shuffled. Numbers are compared as numbers, other types by their
    text, which sorts like them.
    """
    cells = []
    for n, field in enumerate(df.schema.fields):
        numeric = field.dataType.typeName() in ("integer", "long", "decimal", "double")
        number = F.col(field.name).cast("decimal(38,2)") if numeric else F.lit(None).cast("decimal(38,2)")
        cells.append(F.struct(F.lit(n).alias("n"), number.alias("number"), F.col(field.name).cast("string").alias("text")))
    counted = df.select(F.explode(F.array(*cells)).alias("c")).groupBy("c.n", "c.number", "c.text").agg(
        F.count(F.lit(1)).alias("rows"))
    there, value = F.col("text").isNotNull(), F.struct("number", "text")
    found = counted.groupBy("n").agg(
        F.sum("rows").alias("row_count"),
        F.coalesce(F.sum(F.when(~there, F.col("rows"))), F.lit(0)).alias("null_count"),
        F.coalesce(F.sum(F.when(F.trim("text") == "", F.col("rows"))), F.lit(0)).alias("blank_count"),
        F.count_if(there).alias("distinct_count"),
        F.min(F.when(there, value)).alias("_min"), F.max(F.when(there, value)).alias("_max"),
        F.min(F.when(there, F.struct((-F.col("rows")).alias("rows"), "number", "text"))).alias("_top"),
    )
    names = df.sparkSession.range(1).select(F.posexplode(F.array(*map(F.lit, df.columns))).alias("n", "column_name"))
    number = lambda name: F.coalesce(name, F.lit(0).cast("bigint")).alias(name)
    return names.join(found, "n", "left").select(
        F.lit(table).alias("table_name"), "column_name",
        *map(number, ("row_count", "null_count", "blank_count", "distinct_count")),
        F.col("_min.text").alias("min_value"), F.col("_max.text").alias("max_value"),
        F.col("_top.text").alias("most_common_value"),
        F.coalesce(-F.col("_top.rows"), F.lit(0)).alias("most_common_count"))
