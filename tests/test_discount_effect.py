import datetime as dt

import numpy as np
import pytest

from curbside.operators.discount_effect import TRAITS, group_balance, orders_with_return, pair_similar_orders, return_effect
from curbside.plans import habit_jobs
from curbside.plans.models import Warehouse

SCHEMA = ("order_id long, discounted boolean, returned boolean, calculated_order_total double, "
          "total_items_ordered long, order_hour int, earlier long")


def made_up_orders(spark, count=4000, effect=0.2):
    """Discounts go to small orders of regular customers, who return more often anyway."""
    draw = np.random.default_rng(5)
    earlier = draw.geometric(0.1, count) - 1
    items = draw.integers(1, 9, count)
    total = items * draw.uniform(5, 15, count)
    chance = 1 / (1 + np.exp(2 + 0.01 * total - 0.06 * earlier))
    discounted = draw.random(count) < chance
    returned = draw.random(count) < np.clip(0.2 + 0.02 * np.minimum(earlier, 25) + effect * discounted, 0, 1)
    columns = [range(count), discounted, returned, total, items, draw.integers(7, 22, count), earlier]
    return spark.createDataFrame([tuple(getattr(v, "item", lambda v=v: v)() for v in r) for r in zip(*columns)], SCHEMA)


@pytest.mark.parametrize("together", [100_000, 50])
def test_planted_effect_is_recovered(spark, together):
    orders = made_up_orders(spark)
    pairs = pair_similar_orders(orders, together=together)
    rows = pairs.collect()
    kinds = {r.order_id: (r.discounted, r.returned) for r in orders.collect()}
    assert all(kinds[r[0]] == (True, r[2]) and kinds[r[1]] == (False, r[3]) for r in rows)
    assert len({r[0] for r in rows} | {r[1] for r in rows}) == 2 * len(rows)
    assert len(rows) == sum(d for d, _ in kinds.values())
    balance = {r.trait: r for r in group_balance(orders, pairs).collect()}
    assert set(balance) == set(TRAITS)
    assert balance["earlier"].before > 0.3 and all(abs(r.after) < 0.1 for r in balance.values())
    found = return_effect(pairs).first()
    assert found.pairs == len(rows) and found.low < 0.2 < found.high and found.low > 0.05


def test_few_or_no_orders(spark):
    orders = made_up_orders(spark, 60)
    assert pair_similar_orders(orders.where("discounted")).count() == 0
    assert pair_similar_orders(orders.limit(0)).count() == 0


def test_job_pairs_nearly_all_discounted_orders(spark, data_dir):
    root = f"{data_dir}/sf0.01"
    pairs = habit_jobs.measure_discount_effect(spark, root)
    assert pairs.columns == ["discounted_order_id", "full_price_order_id", "discounted_returned", "full_price_returned"]
    orders = Warehouse.from_folder(spark, root)["int_orders_enriched"].where("customer_id is not null")
    orders = orders_with_return(orders, dt.date(2024, 5, 31)).cache()
    assert pairs.count() >= 0.95 * orders.where("discounted").count() >= 95
    assert all(abs(r.after) < 0.1 for r in group_balance(orders, pairs).collect())
