import random

import pytest
from pyspark.sql import functions as F

from curbside.operators.assignment import assign_trucks
from curbside.plans import planning_jobs
from curbside.plans.models import Warehouse


def best_total(pairs):
    """Largest total of any plan: paths that raise the total most, one truck more at a time."""
    trucks = {t for t, _, _ in pairs}
    value = {(t, l): v for t, l, v in pairs}
    holder, best = {}, 0.0
    while True:
        # Longest alternating paths by repeated relaxation; the exchange never lowers earlier trucks' count.
        gain = {("t", t): 0.0 for t in trucks - set(holder.values())}
        came, changed = {}, True
        while changed:
            changed = False
            for (t, l), v in value.items():
                if ("t", t) in gain and holder.get(l) != t and gain["t", t] + v > gain.get(("l", l), -1e18) + 1e-9:
                    gain["l", l], came["l", l], changed = gain["t", t] + v, t, True
            for l, t in holder.items():
                if ("l", l) in gain and gain["l", l] - value[t, l] > gain.get(("t", t), -1e18) + 1e-9:
                    gain["t", t], came["t", t], changed = gain["l", l] - value[t, l], l, True
        ends = {k: g for k, g in gain.items() if (k[0] == "l" and k[1] not in holder) or (k[0] == "t" and k in came)}
        end = max(ends, key=ends.get, default=None)
        if end is None or ends[end] <= 1e-6:
            return best
        best += ends[end]
        kind, node = end
        if kind == "t":
            node = came["t", node]
            del holder[node]
        while True:
            truck = came["l", node]
            before = came.get(("t", truck))
            holder[node] = truck
            if before is None:
                break
            node = before


def made_up_pairs(r, trucks=30, locations=25, each=5):
    """Some values tie and some are negative, and there are more trucks than locations."""
    return [(t, l, float(r.choice([-3, 5, 50, 50, 51, r.randint(1, 100)])))
            for t in range(trucks) for l in r.sample(range(locations), each)]


def check_plan(rows, pairs, tolerance):
    value = {(t, l): v for t, l, v in pairs}
    assert len({r.truck_id for r in rows}) == len({r.location_id for r in rows}) == len(rows)
    assert all(value[r.truck_id, r.location_id] == pytest.approx(r.expected_daily_revenue) for r in rows)
    assert sum(r.expected_daily_revenue for r in rows) >= (1 - tolerance) * best_total(pairs) - 1e-6


SCHEMA = "truck_id long, location_id long, expected_daily_revenue double"


@pytest.mark.parametrize("together, trucks, tolerance", [(200_000, 30, 0.001), (25, 12, 0.02)])
def test_plan_is_near_the_best(spark, together, trucks, tolerance):
    pairs = made_up_pairs(random.Random(trucks), trucks, trucks - 2, 4)
    plan = assign_trucks(spark.createDataFrame(pairs, SCHEMA), tolerance, together)
    check_plan(plan.collect(), pairs, tolerance)


def test_no_pairs(spark):
    assert assign_trucks(spark.createDataFrame([], SCHEMA)).count() == 0


def test_plan_over_raw_tables(spark, small_root):
    wh = Warehouse.from_folder(spark, small_root)
    pairs = [(r.truck_id, r.location_id, r.v) for r in wh["int_orders_enriched"].join(
        wh["dim_truck"].select("truck_id"), "truck_id").join(wh["dim_location"].select("location_id"), "location_id").groupBy(
        "truck_id", "location_id").agg((F.sum("order_total").cast("double") / F.countDistinct(
            F.to_date("order_timestamp"))).alias("v")).collect()]
    check_plan(planning_jobs.assign_trucks_to_locations(spark, small_root).collect(), pairs, 0.001)
