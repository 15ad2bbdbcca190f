"""Approximate aggregates stay within their stated error of the exact answer."""

import math

from pyspark.sql import functions as F

from curbside.operators import reports as R
from curbside.plans.models import Warehouse


def test_distinct_customers_within_ten_percent(spark, small_root):
    orders = Warehouse.from_folder(spark, small_root)["int_orders_enriched"]
    got = R.approx_monthly_unique_customers_by_truck(orders)
    exact = orders.where("truck_id IS NOT NULL AND customer_id IS NOT NULL").groupBy(
        "truck_id", F.trunc(F.to_date("order_timestamp"), "month").alias("month")
    ).agg(F.count(F.lit(1)).alias("n"), F.count_distinct("customer_id").alias("d"))
    joined = got.join(exact, ["truck_id", "month"], "full")
    assert joined.where(F.col("n").isNull() | F.col("orders").isNull()).count() == 0
    assert joined.where(F.col("n") != F.col("orders")).count() == 0
    assert joined.where(F.abs(F.col("approx_customers") - F.col("d")) > 0.1 * F.col("d")).count() == 0


def test_quantiles_within_rank_or_value_error(spark, small_root):
    orders = Warehouse.from_folder(spark, small_root)["int_orders_enriched"]
    values = {}
    for r in orders.where("truck_id IS NOT NULL").select("truck_id", "order_total").collect():
        values.setdefault(r.truck_id, []).append(float(r.order_total))
    for r in R.approx_order_total_quantiles_by_truck(orders).collect():
        vals = sorted(values[r.truck_id])
        n = len(vals)
        assert r.orders == n
        for q, got in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            exact = vals[max(1, math.ceil(q * n)) - 1]
            share_at_or_below = sum(v <= got for v in vals) / n
            share_below = sum(v < got for v in vals) / n
            close = abs(got - exact) <= 0.02 * abs(exact)
            assert close or (share_at_or_below >= q - 0.01 and share_below <= q + 0.01)
