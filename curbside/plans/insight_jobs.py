"""Customer and menu insight jobs: ``(spark, root) -> DataFrame``."""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from curbside.operators import anonymous_members
from curbside.operators import customers as C
from curbside.operators import history as H
from curbside.operators import item_sequences
from curbside.operators import menu_insights as MI
from curbside.operators import record_links as R
from curbside.operators import sales_levels
from curbside.plans.jobs import STG_CUSTOMER_LOYALTY, STG_FRANCHISES
from curbside.plans.models import Warehouse
from curbside.session import work_dir
from curbside.sources.feeds import RawTables
from curbside.sources.tables import publish_table
from curbside.functions.keys import latest_per_key

AS_OF = dt.date(2024, 7, 1)


def _wh(spark: SparkSession, root: str) -> Warehouse:
    return Warehouse.from_folder(spark, root)


def _members(wh: Warehouse) -> DataFrame:
    """One loyalty row per customer id: latest load, then smallest columns."""
    return latest_per_key(wh["stg_customer_loyalty"], ["customer_id"], STG_CUSTOMER_LOYALTY[1:])


def customer_visit_sessions(spark: SparkSession, root: str) -> DataFrame:
    """Visits of loyalty customers: orders at most two hours apart."""
    orders = _wh(spark, root).current_headers.where("customer_id is not null").select(
        "customer_id", "order_id", "truck_id", "order_total", "order_timestamp")
    # Several steps read the orders, by customer, by day and one by one.
    orders = publish_table(orders, f"{work_dir(spark, 'visits')}/orders")
    return C.customer_visit_sessions(orders).select(
        "customer_id", "visit_start", "visit_end", "orders", "spend", "trucks"
    )


def customer_identity_resolution(spark: SparkSession, root: str) -> DataFrame:
    """Loyalty records grouped into people by shared e-mail or phone."""
    return C.customer_identity_resolution(_members(_wh(spark, root)))


def churn_propensity_model(spark: SparkSession, root: str) -> DataFrame:
    """Train on history before the cutoff, store the model and the scores."""
    wh = _wh(spark, root)
    population = C.churn_population(wh["int_orders_enriched"], _members(wh), AS_OF)
    population = publish_table(population, f"{work_dir(spark, 'churn')}/population")
    training = population.where(~C.held_out(F.col("customer_id")))
    model = C.train_churn_model(training)
    base = work_dir(spark, "churn_model")
    model.write().save(f"{base}/model")
    scores = C.score_churn(model, population)
    return publish_table(scores, f"{base}/scores")


def customer_behaviour_clusters(spark: SparkSession, root: str) -> DataFrame:
    """K-means behaviour segments of loyalty customers with orders."""
    wh = _wh(spark, root)
    feats = C.behaviour_features(wh["int_orders_enriched"], wh.customer_order_history)
    # The features are read once for each fit and for the scores.
    return C.customer_behaviour_clusters(publish_table(feats, f"{work_dir(spark, 'behaviour')}/features"))


def item_pair_affinity(spark: SparkSession, root: str) -> DataFrame:
    """Support, confidence and lift of menu items bought together."""
    wh = _wh(spark, root)
    baskets = MI.basket_items(wh["int_orders_enriched"], wh.valid_lines, wh.keys_of("dim_menu_item"))
    return MI.item_pair_affinity(publish_table(baskets, f"{work_dir(spark, 'baskets')}/items"))


def daily_item_demand_forecast(spark: SparkSession, root: str) -> DataFrame:
    """Two-week daily unit forecast per menu item and brand."""
    wh = _wh(spark, root)
    daily = MI.daily_item_units(wh["int_orders_enriched"], wh.valid_lines, wh.current_menu)
    end = daily.agg(F.max("sales_date")).first()[0] or AS_OF
    return MI.daily_item_demand_forecast(daily, end)


def merge_member_records(spark: SparkSession, root: str) -> DataFrame:
    """One profile per person; the map from customers to people is stored beside it."""
    wh = _wh(spark, root)
    folder = work_dir(spark, "people")
    members = publish_table(_members(wh), f"{folder}/members")
    identities = publish_table(C.customer_identity_resolution(members), f"{folder}/customer_to_person")
    return C.merged_member_records(identities, members, wh.current_headers)


def loyalty_signup_funnel(spark: SparkSession, root: str) -> DataFrame:
    """Steps from sign-up to the fifth order, per sign-up month."""
    wh = _wh(spark, root)
    return C.signup_funnel(_members(wh), wh.current_headers, AS_OF)


def menu_item_price_changes(spark: SparkSession, root: str) -> DataFrame:
    """List-price periods of each menu item and the units sold in each."""
    wh = _wh(spark, root)
    archive = spark.read.parquet(f"{root}/menu_price_archive.parquet")
    return H.menu_item_price_changes(archive, wh.valid_lines, wh.current_headers)


TRACKED = {
    "truck": "truck_id", "franchise": "franchise_id", "location": "location_id",
    "menu_item": "menu_item_id", "customer": "customer_id",
}


def track_dimension_history(spark: SparkSession, root: str) -> DataFrame:
    """Versions of all master data; each dimension's history is stored with its raw columns."""
    feeds = {"menu_item": "raw_menu", "customer": "raw_customer_loyalty"}
    raw, folder = RawTables(spark, root), work_dir(spark, "history")
    parts = []
    for name, key in TRACKED.items():
        history = publish_table(H.versions(raw.table(feeds.get(name, f"raw_{name}")), key), f"{folder}/{name}")
        parts.append(history.select(
            F.lit(name).alias("dimension"), F.col(key).alias("natural_id"), "version", "valid_from", "valid_to",
            "is_current", "changed_columns"))
    return reduce(DataFrame.unionByName, parts)


def link_reregistered_people(spark: SparkSession, root: str) -> DataFrame:
    """Members and franchise owners who probably registered again under a new id."""
    wh = _wh(spark, root)
    owners = latest_per_key(wh["stg_franchises"], ["franchise_id"], STG_FRANCHISES[1:])
    return R.link_records(R.people_records(_members(wh), owners))


def truck_sales_levels(spark: SparkSession, root: str) -> DataFrame:
    """Periods in which each truck's daily orders kept one level."""
    return sales_levels.truck_sales_levels(_wh(spark, root).current_headers)


def member_item_sequences(spark: SparkSession, root: str) -> DataFrame:
    """Items that at least a tenth of loyalty customers buy one after another."""
    wh = _wh(spark, root)
    baskets = MI.basket_items(wh.current_headers, wh.valid_lines, wh.keys_of("dim_menu_item"))
    return item_sequences.item_sequences(item_sequences.purchases_in_order(baskets, wh.current_headers))


def publish_anonymous_members(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """Members' segments without ids; every published place, age group and gender is shared by ``k`` members.

    The released rows are stored as ``members``, and what each round released as ``rounds``.
    """
    wh, folder = _wh(spark, root), work_dir(spark, "anonymous")
    segments = ["customer_segment", "digital_engagement_level", "price_sensitivity", "customer_value_tier"]
    members = publish_table(
        _members(wh).select("customer_id", *anonymous_members.KNOWN).join(
            wh["dim_customer"].select("customer_id", *segments), "customer_id", "left"), f"{work_dir(spark, 'known')}/members")
    rounds = anonymous_members.release_rounds(members, k)
    publish_table(anonymous_members.round_report(rounds), f"{folder}/rounds")
    return publish_table(anonymous_members.anonymous_members(members, rounds, segments), f"{folder}/members")
