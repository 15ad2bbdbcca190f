"""Feeds, stored tables, layouts and data-quality checks."""

import datetime as dt
import tempfile
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from curbside.operators import quality as Q
from curbside.sources.tables import (
    SchemaDriftError,
    align_to_batch,
    check_schema,
    publish_table,
    read_table,
    rows_after_mark,
    schema_drift,
    upsert,
)


def _scratch(prefix):
    return tempfile.mkdtemp(prefix=prefix, dir="/tmp")


def test_publish_is_versioned_and_upsert_replaces_keys(spark):
    path = f"{_scratch('table-')}/t"
    first = spark.createDataFrame([(1, "a"), (2, "b")], "k long, v string")
    publish_table(first, path)
    batch = spark.createDataFrame([(2, "c"), (2, "c"), (3, "d")], "k long, v string")
    publish_table(upsert(read_table(spark, path), batch, ["k"]), path)
    rows = sorted(tuple(r) for r in read_table(spark, path).collect())
    assert rows == [(1, "a"), (2, "c"), (2, "c"), (3, "d")]
    marked = rows_after_mark(batch, read_table(spark, path).where("k < 3"), "k", "k")
    assert sorted(r.k for r in marked.collect()) == [3]
    assert rows_after_mark(batch, read_table(spark, path).where("k > 9"), "k", "k").count() == 3


def test_schema_policies(spark):
    target = spark.createDataFrame([(1, "x", Decimal("1.50"))], "a long, b string, c decimal(12,2)")
    batch = spark.createDataFrame([(2, 1.5, None)], "a long, c double, tip decimal(10,2)")
    drift = {d[0]: d[3] for d in schema_drift(target.schema, batch.schema)}
    assert drift == {"a": "keep", "b": "drop", "c": "retype", "tip": "add"}
    with pytest.raises(SchemaDriftError):
        check_schema(target.schema, batch, "fail")
    synced = align_to_batch(target, batch.schema)
    assert synced.schema == batch.schema
    assert synced.collect()[0].c == 1.5 and synced.collect()[0].tip is None


def _planted(spark):
    # A model table with one violation of each check kind.
    return spark.createDataFrame(
        [(1, "Lunch", 5), (2, "Lunch", 5), (2, "Brunch", 500), (None, None, -1), (4, "Brunch", 7)],
        "id long, meal string, qty int",
    )


def test_quality_report_catches_planted_violations(spark):
    model = _planted(spark)
    parent = spark.createDataFrame([(1,), (2,)], "id long")
    rules = [
        Q.Rule("m", "id", "not_null"),
        Q.Rule("m", "id", "unique"),
        Q.Rule("m", "meal", "accepted_values", ("Lunch", "Dinner")),
        Q.Rule("m", "qty", "accepted_range", min_value=1, max_value=99),
        Q.Rule("m", "id", "relationships", parent="p", parent_field="id"),
        Q.Rule("m", "meal", "not_null"),
        Q.Rule("m", "qty", "unique", scope="meal = 'Brunch'"),
    ]
    report = {(r.column_name, r.check_name): (r.failures, r.passed)
              for r in Q.quality_report({"m": model, "p": parent}, rules).collect()}
    assert report == {
        ("id", "not_null"): (1, False),
        ("id", "unique"): (1, False),
        ("meal", "accepted_values"): (1, False),
        ("qty", "accepted_range"): (2, False),
        ("id", "relationships"): (1, False),
        ("meal", "not_null"): (1, False),
        ("qty", "unique"): (0, True),
    }
    clean = spark.createDataFrame([(1, "Lunch", 5)], "id long, meal string, qty int")
    verdicts = Q.quality_report({"m": clean, "p": parent}, rules).collect()
    assert all(r.passed for r in verdicts)


def test_whole_number_keys_are_grouped_as_numbers(spark):
    """Keys become text only where the other side of a relationship is text."""
    model, parent = _planted(spark), spark.createDataFrame([("1",), ("2",)], "id string")
    rules = [Q.Rule("m", "id", "unique"), Q.Rule("m", "id", "relationships", parent="p", parent_field="id")]
    report = Q.quality_report({"m": model, "p": parent}, rules)
    assert [r.failures for r in report.collect()] == [1, 1]
    keys = Q._tagged_rows(model, list(enumerate(rules)), {0}).where("check = 0").collect()
    assert sorted((r.id, r.v) for r in keys) == [(1, None), (2, None), (2, None), (4, None)]


def test_single_checks(spark):
    model = _planted(spark)
    assert [tuple(r) for r in Q.unique(model, "id").collect()] == [(2, 2)]
    values = {r.value: r.failures for r in Q.accepted_values(model, "m", "meal", ["Lunch"]).collect()}
    assert values == {"Brunch": 2}
    rng = Q.accepted_range(model, "m", [("qty", 1, 99)]).collect()[0]
    assert (rng.failures, rng.passed, rng.min_value, rng.max_value) == (2, False, 1.0, 99.0)
    nn = {r.column_name: r.failures for r in Q.not_null(model, "m", ["id", "meal", "qty"]).collect()}
    assert nn == {"id": 1, "meal": 1, "qty": 0}
    parent = spark.createDataFrame([(1,)], "id long")
    orphans = {r.id: r.rows for r in Q.relationships(model, "id", parent, "id").collect()}
    assert orphans == {2: 2, 4: 1}


def test_declared_rules_cover_every_model():
    tables = {r.table for r in Q.DECLARED_RULES}
    assert len(tables) == 20
    assert len(Q.DECLARED_RULES) >= 140
    assert F is not None
