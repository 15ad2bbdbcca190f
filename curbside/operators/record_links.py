"""Pairs of records that probably belong to one person, although names and contacts differ.

Records that share a key are compared field by field: the name without one of its letters
at one place, or the first name and birthday. A field that agrees speaks for one person by
how much more often it agrees within a person than by chance. Chance is known from how often each
value occurs; the rest is learned from the compared pairs by expectation maximisation.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from curbside.session import work_dir
from curbside.sources.tables import publish_table

# Fields that are compared as they stand; a missing value says nothing.
FIELDS = ["first_name", "place", "birthday_date", "sign_up_date", "gender", "marital_status", "favourite_brand"]

DIFFERENT, MISSING, NEAR, SAME = -1, 0, 1, 2


def people_records(members: DataFrame, franchises: DataFrame) -> DataFrame:
    """Members and franchise owners as records of one form: names and places in lower case, without outer spaces."""
    text = lambda name: F.nullif(F.trim(F.lower(F.col(name).cast("string"))), F.lit(""))
    place = F.nullif(F.concat_ws("|", text("city_name"), text("country_name")), F.lit("")).alias("place")

    def records(kind: str, df: DataFrame, key: str) -> DataFrame:
        known = [text(f).alias(f) if f in df.columns else F.lit(None).cast("string").alias(f) for f in FIELDS if f != "place"]
        return df.select(F.lit(kind).alias("record_type"), F.col(key).alias("id"), text("last_name").alias("last_name"), place, *known)

    return records("member", members, "customer_id").unionByName(records("franchise", franchises, "franchise_id"))


def shortened(name: Column) -> Column:
    """The name itself and what is left without each of its letters; names one edit apart share one of these."""
    cut = F.transform(F.sequence(F.lit(1), F.length(name)), lambda i: F.concat(
        F.substring(name, F.lit(1), i - 1), F.substring(name, i + 1, F.length(name))))
    return F.when(name.isNotNull(), F.array_distinct(F.concat(F.array(name), F.when(F.length(name) > 1, cut).otherwise(F.array()))))


def candidate_pairs(records: DataFrame) -> DataFrame:
    """``record_type``, ``id_a`` and ``id_b`` of all records that share a key, each pair once.

    Records without a last name share keys of the second kind only. People who really registered very
    often pair with all of their own records.

    A record has about as many keys as its name has letters. Spark judges their size by the records alone and
    would send all keys to every task, so they are merged in sorted order instead.
    """
    name = F.transform(shortened(F.col("last_name")), lambda part: F.xxhash64(
        F.lit("name"), F.coalesce("first_name", F.lit("")), F.coalesce("place", F.lit("")), part))
    birthday = F.when(F.col("first_name").isNotNull() & F.col("birthday_date").isNotNull(), F.array(
        F.xxhash64(F.lit("birthday"), "first_name", "birthday_date")))
    none = F.array().cast("array<bigint>")
    keyed = records.select("record_type", "id", F.explode(
        F.concat(F.coalesce(name, none), F.coalesce(birthday, none))).alias("key"))
    other = keyed.withColumnRenamed("id", "id_b").hint("merge")
    return keyed.withColumnRenamed("id", "id_a").join(other, ["record_type", "key"]).where("id_a < id_b").select(
        "record_type", "id_a", "id_b").distinct()


def compared(pairs: DataFrame, records: DataFrame) -> DataFrame:
    """The pairs with ``pattern``: how their last names and all other fields compare."""
    side = lambda letter: records.select(
        "record_type", F.col("id").alias(f"id_{letter}"), F.struct("last_name", *FIELDS).alias(letter))
    both = pairs.join(side("a"), ["record_type", "id_a"]).join(side("b"), ["record_type", "id_b"])

    def outcome(field: str, near: Column) -> Column:
        a, b = F.col(f"a.{field}"), F.col(f"b.{field}")
        return F.when(a.isNull() | b.isNull(), MISSING).when(a == b, SAME).when(near, NEAR).otherwise(DIFFERENT)

    last = outcome("last_name", F.levenshtein("a.last_name", "b.last_name") == 1)
    return both.select("record_type", "id_a", "id_b", F.array(last, *[outcome(f, F.lit(False)) for f in FIELDS]).alias("pattern"))


def chance_agreement(records: DataFrame) -> dict[str, tuple[int, np.ndarray]]:
    """Per record type: the number of records, and how often two random ones agree.

    The first two shares are for last names that are near and equal, the others for ``FIELDS``.
    """
    rows = records.groupBy("record_type").count().collect()
    found = {r["record_type"]: (r["count"], np.zeros(len(FIELDS) + 2)) for r in rows}

    def squares(values: DataFrame, place: int) -> None:
        counts = values.groupBy("record_type", "value").agg(F.count(F.lit(1)).cast("double").alias("n"))
        for r in counts.groupBy("record_type").agg(F.sum(F.col("n") * F.col("n")).alias("same"), F.sum("n").alias("all")).collect():
            found[r["record_type"]][1][place] = r["same"] / max(r["all"], 1.0) ** 2

    for place, field in enumerate(["last_name", *FIELDS], 1):
        squares(records.where(F.col(field).isNotNull()).select("record_type", F.col(field).alias("value")), place)
    # Two random names that share a shortened form, equal names left out, are about one edit apart.
    parts = records.where("last_name is not null").select("record_type", "last_name", F.explode(shortened(F.col("last_name"))).alias("value"))
    names = parts.groupBy("record_type", "value", "last_name").agg(F.count(F.lit(1)).cast("double").alias("n"))
    mixed = names.groupBy("record_type", "value").agg((F.sum("n") * F.sum("n") - F.sum(F.col("n") * F.col("n"))).alias("pairs"))
    for r in mixed.groupBy("record_type").agg(F.sum("pairs").alias("pairs")).collect():
        found[r["record_type"]][1][0] = r["pairs"] / found[r["record_type"]][0] ** 2
    return found


def match_probabilities(
    patterns: np.ndarray, pairs: np.ndarray, records: int, chance: np.ndarray, rounds: int = 50
) -> np.ndarray:
    """The probability of each pattern that its pairs belong to one person, by expectation maximisation.

    ``patterns`` has one row for each pattern and ``pairs`` its number of pairs. All pairs that were not compared count as
    different people. Shares start at nine in ten and stay within bounds, so that no single field decides alone.
    """
    by_chance = np.clip(chance, 1.0 / max(records, 2) ** 2, 0.99)
    near, same, rest = by_chance[0], by_chance[1], by_chance[2:]
    every = max(records * (records - 1) / 2.0, 1.0)
    last, others = patterns[:, 0], patterns[:, 1:]
    name_share = np.array([0.5, 0.45])  # near and equal last names within a person
    shares = np.full(others.shape[1], 0.9)
    matches = max(0.01 * records, 1.0)
    for _ in range(rounds):
        odds = np.full(len(patterns), matches / every)
        odds *= np.select([last == SAME, last == NEAR, last == DIFFERENT], [
            name_share[1] / same, name_share[0] / near, (1 - name_share.sum()) / max(1 - same - near, 0.01)], 1.0)
        odds *= np.where(others == SAME, shares / rest, np.where(others == DIFFERENT, (1 - shares) / (1 - rest), 1.0)).prod(1)
        probability = odds / (1 + odds)
        weight = probability * pairs
        matches = max(weight.sum(), 0.5)
        told = weight[last != MISSING].sum() + 10
        name_share = np.array([weight[last == NEAR].sum() + 5, weight[last == SAME].sum() + 4]) / told
        agreeing = (weight[:, None] * (others == SAME)).sum(0) + 9
        shares = np.clip(agreeing / ((weight[:, None] * (others != MISSING)).sum(0) + 10), 0.5, 0.99)
    return probability


def link_records(records: DataFrame, least: float = 0.5) -> DataFrame:
    """Pairs of records of one type that belong to one person with a probability of at least ``least``.

    ``records`` is a table as from ``people_records``, one row per type and id. Returns ``record_type``, ``id_a``, ``id_b`` (the larger id) and
    ``match_probability``, stored as a table for review. Only the counts of distinct patterns reach the driver.
    """
    folder = work_dir(records.sparkSession, "record-links")
    records = publish_table(records, f"{folder}/records")
    pairs = publish_table(compared(candidate_pairs(records), records), f"{folder}/compared")
    counts = pairs.groupBy("record_type", "pattern").count().collect()
    known = []
    for kind, (n, chance) in chance_agreement(records).items():
        own = [r for r in counts if r["record_type"] == kind]
        if own:
            found = match_probabilities(np.array([r["pattern"] for r in own]), np.array([r["count"] for r in own]), n, chance)
            known += [(kind, list(r["pattern"]), float(p)) for r, p in zip(own, found)]
    scores = records.sparkSession.createDataFrame(known, "record_type string, pattern array<int>, match_probability double")
    likely = pairs.join(scores, ["record_type", "pattern"]).where(F.col("match_probability") >= least)
    return publish_table(likely.select("record_type", "id_a", "id_b", "match_probability"), f"{folder}/pairs")
