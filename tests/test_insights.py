"""Held-out quality of the learned and forecasting jobs."""

import datetime as dt

from pyspark.sql import functions as F

from curbside.operators import customers as C
from curbside.operators import menu_insights as MI
from curbside.plans import insight_jobs
from curbside.plans.models import Warehouse


def test_churn_model_ranks_held_out_customers(spark, data_dir):
    root = f"{data_dir}/sf0.01"
    scores = insight_jobs.churn_propensity_model(spark, root)
    wh = Warehouse.from_folder(spark, root)
    population = C.churn_population(wh["int_orders_enriched"], insight_jobs._members(wh),
                                    dt.date(2024, 7, 1))
    assert scores.count() == population.count()
    assert scores.where((F.col("churn_probability") < 0) | (F.col("churn_probability") > 1)).count() == 0
    held = scores.where("held_out").join(population.select("customer_id", "churned"), "customer_id")
    assert C.area_under_roc(held) >= 0.75


def test_forecast_beats_zero_on_held_out_weeks(spark, data_dir):
    wh = Warehouse.from_folder(spark, f"{data_dir}/sf0.01")
    daily = MI.daily_item_units(wh["int_orders_enriched"], wh.valid_lines, wh.current_menu)
    end = daily.agg(F.max("sales_date")).first()[0]
    cut = end - dt.timedelta(days=14)
    forecast = MI.daily_item_demand_forecast(daily.where(F.col("sales_date") <= F.lit(cut)), cut)
    actual = daily.where(F.col("sales_date") > F.lit(cut)).select(
        "menu_item_id", F.col("sales_date").alias("forecast_date"), "units")
    joined = forecast.join(actual, ["menu_item_id", "forecast_date"], "left").fillna(0, ["units"])
    err = joined.agg(
        F.avg(F.abs(F.col("forecast_units") - F.col("units"))).alias("model"),
        F.avg(F.abs(F.col("units"))).alias("zero"),
        F.sum("forecast_units").alias("forecast_total"),
        F.sum("units").alias("actual_total"),
    ).first()
    assert forecast.count() == forecast.select("menu_item_id").distinct().count() * 14
    assert err.model < err.zero
    assert abs(err.forecast_total - err.actual_total) <= 0.25 * err.actual_total


def test_every_customer_in_one_cluster(spark, small_root):
    wh = Warehouse.from_folder(spark, small_root)
    feats = C.behaviour_features(wh["int_orders_enriched"], wh.customer_order_history)
    clusters = C.customer_behaviour_clusters(feats, k=4)
    assert clusters.count() == feats.count() == clusters.select("customer_id").distinct().count()
    assert clusters.select("cluster_id").distinct().count() == 4
