"""Incremental maintenance against a plain loop over runs, with stops, merges and late rows."""

import re
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from curbside.functions.keys import LOAD_TS
from curbside.operators import staging as S
from curbside.plans import incremental as N
from curbside.plans.jobs import MODEL_COLUMNS
from curbside.plans.models import Warehouse
from curbside.sources.feeds import RawTables


def smallest(rows, key, columns):
    """One row per key: the smallest remaining columns win, nulls last."""
    best = {}
    order = lambda r: tuple((r[c] is None, r[c] if r[c] is not None else 0) for c in columns)
    for r in sorted(rows, key=order):
        best.setdefault(r[key], r)
    return best


def run_by_run(raw):
    """The staged tables and facts after one run for each load, on plain dictionaries."""
    models = Warehouse(raw)
    cost = {r.menu_item_id: r.cost_of_goods_usd for r in models.current_menu.collect()}
    in_menu = {r.menu_item_id: r.cost_of_goods_usd for r in models.keys_of("dim_menu_item").collect()}
    feeds = {}
    for name, df in (("headers", S.stg_order_headers(raw.raw_order_header)), ("lines", S.stg_order_details(raw.raw_order_detail))):
        for r in df.collect():
            feeds.setdefault(r[LOAD_TS], {"headers": [], "lines": []})[name].append(r)
    lines, headers, facts, line_facts = {}, {}, {}, {}
    line_mark = time_mark = None
    for run in sorted(feeds):
        new_lines = [r for r in feeds[run]["lines"] if line_mark is None or r.order_detail_id > line_mark]
        new_headers = [r for r in feeds[run]["headers"] if time_mark is None or r.order_timestamp > time_mark]
        line_mark = max([r.order_detail_id for r in feeds[run]["lines"]] + ([] if line_mark is None else [line_mark]), default=None)
        time_mark = max([r.order_timestamp for r in feeds[run]["headers"]] + ([] if time_mark is None else [time_mark]), default=None)
        valid = [r for r in new_lines if r.is_valid_line_item]
        current = smallest(valid, "order_detail_id", S.STG_ORDER_DETAIL_COLUMNS[1:])
        lines.update(current)
        headers.update({r.order_id: sum(x.order_id == r.order_id for x in new_headers) for r in new_headers})
        by_order = {}
        for r in lines.values():
            by_order.setdefault(r.order_id, []).append(r)
        for order in {r.order_id for r in new_headers}:
            own = by_order.get(order, [])
            profit = sum((r.net_line_total - r.quantity * cost.get(r.menu_item_id, Decimal(0)) for r in own), Decimal(0))
            facts[order] = (len(own), sum(r.quantity for r in own), profit)
        for i, r in current.items():
            known = r.menu_item_id in in_menu
            profit = r.net_line_total - r.quantity * in_menu.get(r.menu_item_id, Decimal(0))
            line_facts[i] = (r.order_id in headers, known, profit)
    return headers, facts, line_facts


def observed(tables):
    headers = {r.order_id: r["count"] for r in tables["headers"].groupBy("order_id").count().collect()}
    facts = {r.order_id: (r.line_item_count, r.total_items_ordered, r.order_profit) for r in tables["fact_order"].collect()}
    lines = {r.order_detail_id: (r.order_sk != "-1", r.menu_item_sk != "-1", r.line_profit)
             for r in tables["fact_order_detail"].collect()}
    return headers, facts, lines


@pytest.fixture(scope="module")
def raw(spark, data_dir):
    whole = RawTables(spark, f"{data_dir}/sf0.001")
    # Master data arrives with the last loads, so its tables are read whole.
    class Early(RawTables):
        def table(self, name):
            df = super().table(name)
            return df.where(F.col(LOAD_TS) < "2023-05-01") if name.startswith("raw_order") else df
    return Early(spark, whole.root)


@pytest.fixture(scope="module")
def expected(raw):
    return run_by_run(raw)


def test_one_job_equals_run_by_run(spark, raw, expected, tmp_path):
    state = N.IncrementalState(str(tmp_path))
    N.refresh_incremental(spark, raw, state)
    tables = N.current_tables(spark, state)
    assert observed(tables) == expected
    assert tables["fact_order"].count() == len(expected[1])
    assert any(not known for known, _, _ in expected[2].values())


def test_many_jobs_stops_and_merges_equal_run_by_run(spark, raw, expected, tmp_path):
    state = N.IncrementalState(str(tmp_path), most_batches=2)
    runs = len(N.load_times(raw))
    size = runs // 5 + 1
    first = N.refresh_incremental(spark, raw, state, runs_per_job=size, stop_after_jobs=2)
    rest = N.refresh_incremental(spark, raw, state, runs_per_job=size)
    assert len(first) + len(rest) == runs
    assert N.refresh_incremental(spark, raw, state) == []
    tables = N.current_tables(spark, state)
    assert observed(tables) == expected
    stamps = tables["headers"].agg(F.count_if(F.col("created_ts") > F.col("updated_ts")), F.count_if(F.col("created_ts").isNull())).first()
    assert tuple(stamps) == (0, 0)


def test_rows_of_a_stopped_job_stay_unseen(spark, raw, tmp_path, monkeypatch):
    """The second load has no headers; the third job stops before it is recorded."""
    times = N.load_times(raw)[:3]

    class ThreeLoads(RawTables):
        def table(self, name):
            df = raw.table(name)
            if name.startswith("raw_order"):
                df = df.where(F.col(LOAD_TS) <= F.lit(times[2]))
            return df.where(F.col(LOAD_TS) != F.lit(times[1])) if name == "raw_order_header" else df

    some = ThreeLoads(spark, raw.root)
    state, whole = N.IncrementalState(f"{tmp_path}/a"), N.IncrementalState(f"{tmp_path}/b")
    N.refresh_incremental(spark, some, state, runs_per_job=1, stop_after_jobs=2)
    before = observed(N.current_tables(spark, state))
    monkeypatch.setattr(N, "publish_version", lambda *a: (_ for _ in ()).throw(RuntimeError("made-up stop")))
    with pytest.raises(RuntimeError):
        N.refresh_incremental(spark, some, state, runs_per_job=1)
    monkeypatch.undo()
    assert observed(N.current_tables(spark, state)) == before
    N.refresh_incremental(spark, some, state, runs_per_job=1)
    N.refresh_incremental(spark, some, whole)
    assert observed(N.current_tables(spark, state)) == observed(N.current_tables(spark, whole)) != before


def test_a_job_writes_one_file_per_table_at_this_size(spark, raw, tmp_path):
    N.refresh_incremental(spark, raw, N.IncrementalState(str(tmp_path)), tables=["details", "headers", "fact_order"])
    for name in ("details", "headers", "fact_order"):
        assert len(list(tmp_path.glob(f"{name}/_version=*/part-*.parquet"))) == 1
    assert not (tmp_path / "fact_order_detail").exists()


def test_repair_leaves_the_rebuilt_facts(spark, raw, tmp_path):
    state = N.IncrementalState(str(tmp_path))
    N.refresh_incremental(spark, raw, state)
    before, full = N.current_tables(spark, state), Warehouse(raw)
    log = N.repair_facts(spark, state, full, MODEL_COLUMNS).collect()
    now = N.current_tables(spark, state)
    for name, key in (("fact_order", "order_id"), ("fact_order_detail", "order_detail_id")):
        rows = {which: {r[key]: r for r in df[name].select(*MODEL_COLUMNS[name]).collect()}
                for which, df in (("old", before), ("new", now), ("full", full))}
        assert rows["new"] == rows["full"]
        old, new = rows["old"], rows["new"]
        want = {i: "insert" if i not in old else "delete" if i not in new else "update"
                for i in old.keys() | new.keys() if old.get(i) != new.get(i)}
        assert {r.row_id: r.action for r in log if r.fact_name == name} == want != {}
    assert N.repair_facts(spark, state, full, MODEL_COLUMNS).count() == 0


def test_digests_tell_which_value_is_null(spark):
    rows = [("x", None), (None, "x"), ("x", "x"), (None, None), ("x", None)]
    digests = spark.createDataFrame(rows, "a string, b string").select(N.row_digest(["a", "b"]).alias("d")).collect()
    assert len({r.d for r in digests}) == 4 and digests[0] == digests[4]


def test_staged_rows_move_once(spark, raw, tmp_path):
    table = N.IncrementalState(str(tmp_path)).table(spark, "details")
    rows = N.last_run_rows(table.by_range(S.stg_order_details(raw.raw_order_detail)), "order_detail_id")
    plan = rows.sortWithinPartitions("_range", "order_detail_id")._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange ") == 1 and plan.count("Sort [") == 1


def test_whole_headers_move_once_for_their_facts(spark, raw):
    stamped = lambda df: df.withColumns({"created_ts": F.col(LOAD_TS), "updated_ts": F.col(LOAD_TS)})
    facts = N.fact_order_rows(
        stamped(S.stg_order_headers(raw.raw_order_header)), stamped(S.stg_order_details(raw.raw_order_detail)), raw)
    plan = facts._jdf.queryExecution().optimizedPlan().toString()
    assert len(re.findall(r"Window \[row_number\(\) windowspecdefinition\(order_id#", plan)) == 1


def test_facts_stay_in_the_tasks_that_made_them(spark, tmp_path):
    id_ = 7 - F.col("id")
    ids = {f"{x}_{kind}": id_.cast("string") if kind == "sk" else id_
           for x in ("order", "truck", "location", "customer") for kind in ("id", "sk")}
    table = N.IncrementalState(str(tmp_path)).table(spark, "fact_order")
    table.add([], spark.range(8, numPartitions=2).withColumns(ids), 1, "fail")
    files = {}
    for r in table.read([1]).select("order_id", F.input_file_name().alias("file")).collect():
        files.setdefault(r.file, []).append(r.order_id)
    assert sorted(files.values()) == [[0, 1, 2, 3], [4, 5, 6, 7]]
