import random

import numpy as np
import pytest

from curbside.functions.keys import latest_per_key
from curbside.operators import record_links as R
from curbside.plans.jobs import STG_CUSTOMER_LOYALTY, STG_FRANCHISES
from curbside.plans.models import Warehouse


def with_twins(rows, share, r):
    """Made-up second registrations: a new id, and one letter of the last name replaced."""
    twins, named = {}, [x for x in rows if len(x["last_name"] or "") >= 4]
    for row in r.sample(named, max(1, int(share * len(named)))):
        new = row["id"] + 10_000_000
        at = r.randrange(len(row["last_name"]))
        letter = r.choice([c for c in "abcdefghijklmnopqrstuvwxyz" if c != row["last_name"][at]])
        rows.append(row | {"id": new, "last_name": row["last_name"][:at] + letter + row["last_name"][at + 1 :]})
        twins[new] = row["id"]
    return twins


def test_twins_are_found(spark, data_dir):
    wh = Warehouse.from_folder(spark, f"{data_dir}/sf0.01")
    members = latest_per_key(wh["stg_customer_loyalty"], ["customer_id"], STG_CUSTOMER_LOYALTY[1:])
    owners = latest_per_key(wh["stg_franchises"], ["franchise_id"], STG_FRANCHISES[1:])
    plain = R.people_records(members, owners)
    rows = [r.asDict() for r in plain.collect()]
    kinds = {k: [x for x in rows if x["record_type"] == k] for k in ("member", "franchise")}
    twins = {(k, new): old for k, own in kinds.items() for new, old in with_twins(own, 0.05, random.Random(4)).items()}
    records = spark.createDataFrame([x for own in kinds.values() for x in own], plain.schema)
    found = R.link_records(records).collect()
    assert all(r.id_a < r.id_b and 0.5 <= r.match_probability <= 1 for r in found)
    held = [r for r in found if (r.record_type, r.id_b) in twins]
    right = sum(twins[r.record_type, r.id_b] == r.id_a for r in held)
    assert right >= 0.9 * len(twins) and right >= 0.9 * len(held)


def test_shortened_names_meet(spark):
    names = ["smith", "smyth", "smit", "smiths", "jones", "a", None]
    df = spark.createDataFrame([(n,) for n in names], "name string")
    parts = {r[0]: set(r[1] or ()) for r in df.select("name", R.shortened(df["name"])).collect()}
    assert all(parts["smith"] & parts[n] for n in ("smyth", "smit", "smiths"))
    assert not parts["smith"] & parts["jones"] and parts["a"] == {"a"} and parts[None] == set()


def test_agreement_beyond_chance_makes_a_match():
    same, differ = [R.NEAR] + [R.SAME] * 7, [R.SAME, R.SAME, R.SAME] + [R.DIFFERENT] * 5
    chance = np.array([0.001, 0.002, 0.02, 0.05, 0.0001, 0.001, 0.4, 0.3, 0.1])
    got = R.match_probabilities(np.array([same, differ]), np.array([50, 50]), 1000, chance)
    assert got[0] > 0.99 and got[1] < 0.1


def test_no_records(spark):
    none = spark.createDataFrame([], "record_type string, id long, last_name string, " + ", ".join(f"{f} string" for f in R.FIELDS))
    assert R.link_records(none).count() == 0


def test_keys_are_not_sent_to_every_task(spark):
    schema = "record_type string, id long, last_name string, first_name string, place string, birthday_date string"
    rows = [("member", i, "benson", "ada", "x", None) for i in (1, 2)] + [("member", 3, "moss", "ada", "x", None)]
    pairs = R.candidate_pairs(spark.createDataFrame(rows, schema))
    assert "Broadcast" not in pairs._jdf.queryExecution().executedPlan().toString()
    assert [tuple(r) for r in pairs.collect()] == [("member", 1, 2)]
