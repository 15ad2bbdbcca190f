import random
from itertools import product

from curbside.operators.item_sequences import item_sequences, purchases_in_order


def follows(baskets, sequence):
    at = 0
    for basket in baskets:
        if at < len(sequence) and sequence[at] in basket:
            at += 1
    return at == len(sequence)


def plain_sequences(histories, items, one_in):
    """Try every sequence of frequent items, length by length."""
    count = lambda s: sum(follows(h, s) for h in histories)
    found, level, total = {}, [()], len(histories)
    while level:
        longer = [s + (i,) for s, i in product(level, items)]
        level = [s for s in longer if count(s) * one_in >= total]
        found |= {" > ".join(map(str, s)): (len(s), count(s), count(s) / total, count(s) / count(s[:-1]))
                  for s in level if len(s) > 1}
    return found


def test_equals_trying_every_sequence(spark):
    r = random.Random(2)
    histories = [[{r.choice((1, 1, 2, 2, 3, 4, 5, 60)) for _ in range(r.randint(1, 3))} for _ in range(r.randint(1, 7))]
                 for _ in range(40)]
    # Order ids run against time within a customer, and half of the orders share a time with the next.
    orders, baskets, n = [], [], 0
    for customer, history in enumerate(histories):
        for place, basket in enumerate(history):
            order = 1000 * customer + place % 2 + 500 - 10 * (place // 2)
            orders.append((order, customer, f"2024-01-{1 + place // 2:02} 10:00:00"))
            baskets += [(order, item) for item in basket]
    orders.append((99_999, None, "2024-01-01 10:00:00"))
    baskets.append((99_999, 1))
    orders = spark.createDataFrame(orders, "order_id long, customer_id long, t string").selectExpr(
        "order_id", "customer_id", "cast(t as timestamp_ntz) order_timestamp")
    purchases = purchases_in_order(spark.createDataFrame(baskets, "order_id long, menu_item_id long"), orders)
    want = plain_sequences(histories, (1, 2, 3, 4, 5, 60), 4)
    assert len(want) > 10 and max(v[0] for v in want.values()) > 2
    assert {r.items: tuple(r)[1:] for r in item_sequences(purchases, 4).collect()} == want
    assert item_sequences(purchases.limit(0)).count() == 0
