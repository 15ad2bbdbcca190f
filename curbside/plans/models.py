"""The model graph: which model is built from which inputs.

``Warehouse`` resolves each of the twenty models lazily from the raw tables.
A resolved model is remembered, so a model used twice in one plan is one
subtree; ``use`` swaps a model for a stored table (the warehouse build does
this after writing each model, so later models read the written result
instead of recomputing its lineage).
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame

from curbside.operators import intermediate as I
from curbside.operators import marts as M
from curbside.operators import staging as S
from curbside.sources.feeds import RawTables
from curbside.sources.tables import publish_table, publish_view, read_table, table_exists

DEFAULT_AS_OF = dt.datetime(2024, 7, 1)

# What several models read of the order feeds: one row per order, and per valid line.
CURRENT_ROWS = ("current_headers", "valid_lines")

MODEL_ORDER = [
    "stg_countries", "stg_franchises", "stg_locations", "stg_menu", "stg_truck",
    "stg_customer_loyalty", "stg_order_headers", "stg_order_details", "int_orders_enriched",
    "int_menu_profitability", "int_customers_segmented", "dim_country", "dim_city",
    "dim_location", "dim_franchise", "dim_truck", "dim_customer", "dim_menu_item",
    "fact_order", "fact_order_detail",
]


class Warehouse:
    """Lazily built models over one set of raw tables and one ``as_of``."""

    def __init__(self, raw: RawTables, as_of=DEFAULT_AS_OF):
        self.raw = raw
        self.as_of = as_of
        self._models: dict[str, DataFrame] = {}
        self._builders: dict[str, Callable[[], DataFrame]] = {
            "stg_countries": lambda: S.stg_countries(raw.raw_country),
            "stg_franchises": lambda: S.stg_franchises(raw.raw_franchise),
            "stg_locations": lambda: S.stg_locations(raw.raw_location),
            "stg_menu": lambda: S.stg_menu(raw.raw_menu),
            "stg_truck": lambda: S.stg_truck(raw.raw_truck, as_of),
            "stg_customer_loyalty": lambda: S.stg_customer_loyalty(
                raw.raw_customer_loyalty, as_of
            ),
            "stg_order_headers": lambda: S.stg_order_headers(raw.raw_order_header),
            "stg_order_details": lambda: S.stg_order_details(raw.raw_order_detail),
            "current_headers": lambda: I.current_headers(self["stg_order_headers"]),
            "valid_lines": lambda: I.valid_current_lines(self["stg_order_details"]),
            "int_orders_enriched": lambda: I.int_orders_enriched_from(
                self["current_headers"], self.order_basket_totals
            ),
            "int_menu_profitability": lambda: I.menu_profitability_of(
                self["stg_menu"], self.item_sales
            ),
            "int_customers_segmented": lambda: I.int_customers_segmented(
                self["stg_customer_loyalty"], self["int_orders_enriched"], as_of
            ),
            "dim_country": lambda: M.dim_country(self["stg_countries"]),
            "dim_city": lambda: M.dim_city(self["stg_countries"]),
            "dim_location": lambda: M.dim_location(self["stg_locations"]),
            "dim_franchise": lambda: M.dim_franchise(self["stg_franchises"]),
            "dim_truck": lambda: M.dim_truck(self["stg_truck"], self["dim_franchise"], as_of),
            "dim_customer": lambda: M.dim_customer(self["int_customers_segmented"]),
            "dim_menu_item": lambda: M.dim_menu_item(self["int_menu_profitability"]),
            "fact_order": lambda: M.fact_order(
                self["int_orders_enriched"], self.keys_of("dim_truck"),
                self.keys_of("dim_location"), self.keys_of("dim_customer"),
            ),
            "fact_order_detail": lambda: M.fact_order_detail(
                self.valid_lines, self["fact_order"], self.keys_of("dim_menu_item")
            ),
        }
        self._stored: set[str] = set()

    @classmethod
    def from_folder(cls, spark, root: str, as_of=DEFAULT_AS_OF) -> Warehouse:
        return cls(RawTables(spark, root), as_of)

    @classmethod
    def from_built(cls, spark, root: str, built: str, as_of=DEFAULT_AS_OF) -> Warehouse:
        """Models read from a warehouse written by ``build_warehouse`` under ``built``.

        Reports then scan the stored tables instead of recomputing lineage.
        """
        wh = cls(RawTables(spark, root), as_of)
        for name in MODEL_ORDER:
            if table_exists(spark, f"{built}/{name}"):
                wh.use(name, read_table(spark, f"{built}/{name}").drop("created_ts", "updated_ts"))
        return wh

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._models:
            self._models[name] = self._builders[name]()
        return self._models[name]

    def use(self, name: str, df: DataFrame) -> None:
        """Replace a model with an already materialised table."""
        self._models[name] = df
        self._stored.add(name)

    def store(self, names: Sequence[str], folder: str) -> None:
        """Write models under ``folder`` and let all others read them from there."""
        for name in names:
            self.use(name, publish_table(self[name], f"{folder}/{name}"))

    def register_views(self, names=None) -> None:
        """Expose models to Spark SQL as temporary views named after them."""
        for name in names or MODEL_ORDER:
            publish_view(self[name], name)

    def keys_of(self, dimension: str) -> DataFrame:
        """What a fact needs from a dimension: its keys (and, for menu items, labels).

        A written dimension is read as is. Otherwise the same rows come
        straight from staging, since a dimension holds exactly the staged ids
        (validly priced ones for menu items) and copies these columns; this
        keeps customer history and item sales out of the fact's plan.
        """
        if dimension in self._stored or dimension in self._models:
            return self[dimension]
        if dimension == "dim_menu_item":
            return M.menu_item_lookup(I.current_menu(self["stg_menu"].where("has_valid_pricing")))
        natural = {"dim_truck": ("stg_truck", "truck_id"),
                   "dim_location": ("stg_locations", "location_id"),
                   "dim_customer": ("stg_customer_loyalty", "customer_id")}[dimension]
        return M.key_lookup(self[natural[0]], natural[1])

    # Shared building blocks, exposed for reports and checks.
    @property
    def current_headers(self) -> DataFrame:
        return self["current_headers"]

    @property
    def current_lines(self) -> DataFrame:
        return I.current_lines(self["stg_order_details"])

    @property
    def valid_lines(self) -> DataFrame:
        return self["valid_lines"]

    @property
    def current_menu(self) -> DataFrame:
        return I.current_menu(self["stg_menu"])

    @property
    def order_basket_totals(self) -> DataFrame:
        return I.priced_baskets(self["valid_lines"], self.current_menu)

    @property
    def item_sales(self) -> DataFrame:
        return I.item_sales_of(self["valid_lines"], self["current_headers"], self.as_of)

    @property
    def customer_order_history(self) -> DataFrame:
        return I.customer_order_history(self["int_orders_enriched"], self.as_of)
