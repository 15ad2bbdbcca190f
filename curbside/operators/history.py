"""What changed over the loads: versions of master data, and list-price periods."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from curbside.functions.keys import LOAD_TS


def versions(raw: DataFrame, key: str) -> DataFrame:
    """Every version of each id of a raw feed, with its period of validity.

    A load that delivers an id in several rows counts with the one that has the smallest
    remaining columns, nulls last. A version starts where a load's row differs from the
    id's previous one in any column; a load without the id changes nothing. Returns the
    feed's columns with ``version``, ``valid_from``, ``valid_to``, ``is_current`` and
    ``changed_columns``.
    """
    columns = [c for c in raw.columns if c not in (key, LOAD_TS)]
    in_load = Window.partitionBy(key, LOAD_TS).orderBy(*[F.col(c).asc_nulls_last() for c in columns])
    per_load = raw.where(F.col(key).isNotNull()).withColumn("_n", F.row_number().over(in_load)).where("_n = 1").drop("_n")
    in_time = Window.partitionBy(key).orderBy(LOAD_TS)
    before = F.lag(F.struct(*columns)).over(in_time)
    changed = [F.when(~F.col(c).eqNullSafe(F.col("_before")[c]), F.lit(c)) for c in sorted(columns)]
    rows = per_load.withColumn("_before", before).withColumn(
        "changed_columns", F.when(F.col("_before").isNull(), "").otherwise(F.concat_ws(", ", *changed)))
    rows = rows.where(F.col("_before").isNull() | (F.col("changed_columns") != "")).drop("_before")
    return rows.withColumnRenamed(LOAD_TS, "valid_from").select(
        key, F.row_number().over(Window.partitionBy(key).orderBy("valid_from")).alias("version"), "valid_from",
        F.lead("valid_from").over(Window.partitionBy(key).orderBy("valid_from")).alias("valid_to"),
        "changed_columns", *columns,
    ).withColumn("is_current", F.col("valid_to").isNull())


def list_price_periods(archive: DataFrame) -> DataFrame:
    """Per menu item, the periods between changes of its list price.

    Of several prices in one load the smallest counts. Loads without a price for the
    item change nothing, and a price that returns starts a new period.
    """
    prices = archive.where("menu_item_id is not null and sale_price_usd is not null").groupBy(
        "menu_item_id", F.col(LOAD_TS).alias("valid_from")).agg(F.min("sale_price_usd").alias("list_price"))
    item = Window.partitionBy("menu_item_id").orderBy("valid_from")
    starts = prices.withColumn("previous_price", F.lag("list_price").over(item)).where(
        "previous_price is null or previous_price <> list_price")
    return starts.withColumn("valid_to", F.lead("valid_from").over(item))


def menu_item_price_changes(archive: DataFrame, valid_lines: DataFrame, headers: DataFrame) -> DataFrame:
    """List-price periods per menu item with the units sold in each.

    An item has few periods, so each sale meets only these. Sales are summed for each
    item and time first, and sales before an item's first price count nowhere.
    """
    periods = list_price_periods(archive)
    times = headers.select("order_id", "order_timestamp")
    sold = valid_lines.select("order_id", "menu_item_id", "quantity").join(times, "order_id").groupBy(
        F.col("menu_item_id").alias("_item"), "order_timestamp").agg(F.sum("quantity").alias("_units"))
    at = F.col("order_timestamp")
    within = (F.col("_item") == F.col("menu_item_id")) & (at >= F.col("valid_from")) & (
        F.col("valid_to").isNull() | (at < F.col("valid_to")))
    units = sold.join(periods, within).groupBy("menu_item_id", "valid_from").agg(F.sum("_units").alias("_units"))
    return periods.join(units, ["menu_item_id", "valid_from"], "left").select(
        "menu_item_id", "valid_from", "valid_to", "list_price", "previous_price",
        F.coalesce("_units", F.lit(0)).cast("bigint").alias("units_sold"))
