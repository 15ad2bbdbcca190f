"""The eight raw point-of-sale feeds: declared schemas and readers.

A feed arrives as header-less CSV files whose columns bind by position to the
declared schema. Stored raw tables add ``_ingestion_timestamp``, the load
batch that delivered each row.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from curbside.functions.keys import LOAD_TS
from curbside.functions.literals import ts_lit

MONEY = "decimal(10,2)"


@dataclass(frozen=True)
class Feed:
    """A raw feed: table name, business columns (Spark DDL) and its key."""

    name: str
    ddl: str
    key: tuple[str, ...]

    @property
    def schema(self) -> StructType:
        return StructType.fromDDL(self.ddl)

    @property
    def stored_schema(self) -> StructType:
        return StructType.fromDDL(f"{self.ddl}, {LOAD_TS} timestamp_ntz")

    @property
    def columns(self) -> list[str]:
        return self.schema.fieldNames()


FEEDS: dict[str, Feed] = {
    f.name: f
    for f in [
        Feed(
            "raw_country",
            "country_id bigint, country string, iso_currency string, iso_country string, "
            "city_id bigint, city string, city_population bigint",
            ("country_id", "city_id"),
        ),
        Feed(
            "raw_franchise",
            "franchise_id bigint, first_name string, last_name string, city string, "
            "country string, e_mail string, phone_number string",
            ("franchise_id",),
        ),
        Feed(
            "raw_location",
            "location_id bigint, placekey string, location string, city string, "
            "region string, iso_country_code string, country string",
            ("location_id",),
        ),
        Feed(
            "raw_truck",
            "truck_id bigint, menu_type_id bigint, primary_city string, region string, "
            "iso_region string, country string, iso_country_code string, franchise_flag int, "
            "year int, make string, model string, ev_flag int, franchise_id bigint, "
            "truck_opening_date date",
            ("truck_id",),
        ),
        Feed(
            "raw_menu",
            "menu_id bigint, menu_type_id bigint, menu_type string, truck_brand_name string, "
            "menu_item_id bigint, menu_item_name string, item_category string, "
            f"item_subcategory string, cost_of_goods_usd {MONEY}, sale_price_usd {MONEY}, "
            "menu_item_health_metrics_obj string",
            ("menu_id",),
        ),
        Feed(
            "raw_customer_loyalty",
            "customer_id bigint, first_name string, last_name string, city string, "
            "country string, postal_code string, preferred_language string, gender string, "
            "favourite_brand string, marital_status string, children_count int, "
            "sign_up_date date, birthday_date date, e_mail string, phone_number string",
            ("customer_id",),
        ),
        Feed(
            "raw_order_header",
            "order_id bigint, truck_id bigint, location_id bigint, customer_id bigint, "
            "discount_id string, shift_id bigint, shift_start_time string, "
            "shift_end_time string, order_channel string, order_ts timestamp_ntz, "
            f"served_ts timestamp_ntz, order_currency string, order_amount {MONEY}, "
            f"order_tax_amount {MONEY}, order_discount_amount {MONEY}, order_total {MONEY}",
            ("order_id",),
        ),
        Feed(
            "raw_order_detail",
            "order_detail_id bigint, order_id bigint, menu_item_id bigint, discount_id string, "
            f"line_number int, quantity int, unit_price {MONEY}, price {MONEY}, "
            f"order_item_discount_amount {MONEY}",
            ("order_detail_id",),
        ),
    ]
}

FEED_ORDER = list(FEEDS)


class RawTables:
    """Lazy access to the stored raw tables under one folder.

    Each attribute is a Parquet scan, so Catalyst prunes columns and pushes
    filters into it. ``as_of_load`` restricts every table to the loads stamped
    at or before a given time, which is how a historical run sees the data.
    """

    def __init__(self, spark: SparkSession, root: str, loaded_until=None):
        self.spark = spark
        self.root = root.rstrip("/")
        self.loaded_until = loaded_until

    def table(self, name: str) -> DataFrame:
        df = self.spark.read.parquet(f"{self.root}/{name}.parquet")
        if self.loaded_until is not None:
            df = df.where(F.col(LOAD_TS) <= ts_lit(self.loaded_until))
        return df

    def as_of_load(self, ts) -> RawTables:
        return RawTables(self.spark, self.root, ts)

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("raw_"):
            return self.table(name)
        raise AttributeError(name)


# Marks a quoted empty field while parsing, so it stays distinct from an
# empty unquoted field (NULL); it is turned back into '' right after.
_EMPTY_MARK = "\u0001empty\u0001"


def read_feed(spark: SparkSession, path: str, feed: Feed, fmt: str = "csv") -> DataFrame:
    """Read every file of a feed with its declared types, columns by position.

    Text is quoted with '"' and inner quotes doubled, so embedded JSON, commas
    and newlines survive; an empty unquoted field is NULL while a quoted empty
    string stays blank. Malformed records fail the read instead of being
    silently dropped.
    """
    reader = spark.read.format(fmt).schema(feed.schema)
    if fmt != "csv":
        return reader.load(path)
    df = (
        reader.option("header", "false")
        .option("quote", '"')
        .option("escape", '"')
        .option("multiLine", "true")
        .option("mode", "FAILFAST")
        .option("ignoreLeadingWhiteSpace", "false")
        .option("ignoreTrailingWhiteSpace", "false")
        .option("emptyValue", _EMPTY_MARK)
        .load(path)
    )
    cols = []
    for f in feed.schema.fields:
        c = F.col(f.name)
        if f.dataType.typeName() == "string":
            c = F.when(c == _EMPTY_MARK, F.lit("")).otherwise(c)
        cols.append(c.alias(f.name))
    return df.select(*cols)


def stamp_ingestion(df: DataFrame, as_of) -> DataFrame:
    """Add the load time to every row."""
    return df.withColumn(LOAD_TS, ts_lit(as_of))
