"""Rules at their borders: session gaps, clock changes, and text around JSON."""

import datetime as dt
import hashlib

import pytest
from pyspark.sql import functions as F

from curbside.functions.keys import surrogate_key
from curbside.operators import customers as C
from curbside.operators import staging as S
from curbside.operators.diagnostics import menu_health_json_quarantine, profile_columns
from curbside.streaming.orders import SESSION_GAP, merged_sessions
from tests.helpers import raw_rows


@pytest.fixture
def new_york(spark):
    """A session zone whose clocks go forward at 02:00 on 2024-03-10."""
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    yield spark
    spark.conf.set("spark.sql.session.timeZone", before)


def test_service_minutes_ignore_the_session_zone(new_york):
    row = {"order_id": 1, "truck_id": 1, "order_total": 5, "order_ts": dt.datetime(2024, 3, 10, 1, 55),
           "served_ts": dt.datetime(2024, 3, 10, 2, 5)}
    got = S.stg_order_headers(raw_rows(new_york, "raw_order_header", [row])).first()
    assert got.processing_time_minutes == 10


def test_visit_gaps_ignore_the_session_zone(new_york):
    rows = [(1, i, 5, t, 1) for i, t in enumerate([dt.datetime(2024, 3, 10, 0, 30), dt.datetime(2024, 3, 10, 3, 0)])]
    orders = new_york.createDataFrame(
        rows, "customer_id long, order_id long, order_total int, order_timestamp timestamp_ntz, truck_id long")
    assert C.customer_visit_sessions(orders).count() == 2


FULL = ('{"calories": 5, "protein_g": 1, "carbs_g": 1, "fat_g": 1, "sodium_mg": 1, '
        '"vegetarian": true, "vegan": false, "gluten_free": false}')


def test_json_must_be_one_object_and_nothing_else(spark):
    texts = {1: FULL, 2: FULL + " and more", 3: FULL + "," + FULL, 4: FULL[:-5], 5: '{"calories": "NaN", "extra": {"a": [1]}}', 6: "[1]", 7: "{}", 8: FULL + "] x"}
    rows = [{"menu_id": i, "menu_item_id": i, "menu_item_name": "Tea", "menu_item_health_metrics_obj": t} for i, t in texts.items()]
    raw = raw_rows(spark, "raw_menu", rows)
    reasons = {r.menu_id: r.reason for r in menu_health_json_quarantine(raw).collect()}
    assert reasons == {2: "malformed", 3: "malformed", 4: "malformed", 5: "incomplete", 6: "malformed", 7: "incomplete", 8: "malformed"}
    menu = {r.menu_item_id: (r.calories, r.is_vegetarian) for r in S.stg_menu(raw).collect()}
    assert menu == {1: (5.0, True), **{i: (0.0, False) for i in range(2, 9)}}


def test_a_gap_of_an_hour_starts_a_session(spark):
    at = lambda minutes, seconds=0: dt.datetime(2024, 1, 1, 10) + dt.timedelta(minutes=minutes, seconds=seconds)
    times = [at(0), at(60), at(119, 59), at(300), at(400), at(350)]
    orders = spark.createDataFrame([(1, t, 1) for t in times], "truck_id int, t timestamp_ntz, n int")
    grouped = orders.groupBy("truck_id", F.session_window("t", SESSION_GAP).alias("s")).agg(F.count("*").alias("n"))
    assert sorted(r.n for r in grouped.collect()) == [1, 2, 3]
    # The same orders one by one, as if each had come in a batch of its own.
    parts = orders.select("truck_id", F.col("t").alias("session_start"), F.col("t").alias("session_end"),
                          F.lit(1).alias("orders"), F.lit(2).alias("revenue"))
    got = {(r.session_start, r.session_end, r.orders) for r in merged_sessions(parts).collect()}
    assert got == {(at(0), at(0), 1), (at(60), at(119, 59), 2), (at(300), at(400), 3)}


def test_surrogate_keys_of_several_columns(spark):
    df = spark.createDataFrame([(1, "a"), (1, None), (None, None)], "i long, t string")
    md5 = lambda text: hashlib.md5(text.encode()).hexdigest()
    null = "_dbt_utils_surrogate_key_null_"
    got = df.select(surrogate_key("i"), surrogate_key("i", "t")).collect()
    assert [tuple(r) for r in got] == [
        (md5("1"), md5("1-a")), (md5("1"), md5(f"1-{null}")), (md5(null), md5(f"{null}-{null}"))]


def test_empty_feed_still_has_a_profile(spark):
    rows = profile_columns("feed", spark.createDataFrame([], "a int, b string")).collect()
    assert sorted(tuple(r) for r in rows) == [
        ("feed", name, 0, 0, 0, 0, None, None, None, 0) for name in ("a", "b")]
