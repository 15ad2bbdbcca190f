"""Load-by-load maintenance of the staged order tables and the two facts.

Semantics of one run at load time ``T`` (every distinct load stamp of the
header or line feed is one run, in ascending order):

1. staged lines: clean the raw lines loaded at or before ``T``, keep those
   whose ``order_detail_id`` is strictly above the largest id already staged
   (all of them while the table is empty), replace staged rows with the same
   id and append;
2. staged headers: the same with ``order_timestamp`` as the mark and
   ``order_id`` as the key;
3. order fact: recompute the orders whose header was staged in this run from
   the staged tables and the whole master data, and upsert them;
4. line fact: compute the valid lines staged in this run, resolving the order
   key against the orders staged by now and the item against the menu
   dimension, and upsert them.

A catch-up job applies any number of pending runs at once, exactly as if they
ran one by one: the mark a run sees is the larger of the stored mark and the
largest value among the earlier runs' cleaned rows. Each job writes one batch
per table, and records its runs last together with the versions that make up
each table. A job stopped at any point is simply run again: readers ignore what
it left behind, and its version numbers are not used again.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Collection, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from curbside.functions.keys import LOAD_TS, surrogate_key
from curbside.functions.literals import literal, ts_lit
from curbside.operators import intermediate as I
from curbside.operators import marts as M
from curbside.operators import staging as S
from curbside.plans.models import Warehouse
from curbside.sources.feeds import RawTables
from curbside.sources.tables import MaintainedTable, publish_table, publish_version, read_table, table_exists

KEYS = {
    "headers": "order_id", "details": "order_detail_id",
    "fact_order": "order_id", "fact_order_detail": "order_detail_id",
}
TABLES = tuple(KEYS)
FACTS = ("fact_order", "fact_order_detail")
LEDGER_SCHEMA = (
    "run_ts timestamp_ntz, versions map<string,array<int>>, header_mark timestamp_ntz, detail_mark bigint"
)


@dataclass(frozen=True)
class IncrementalState:
    """Folders of the maintained tables and of the ledger of completed runs."""

    root: str
    most_batches: int = 20

    @property
    def ledger(self) -> str:
        return f"{self.root}/completed_runs"

    def table(self, spark: SparkSession, name: str) -> MaintainedTable:
        # Only staged tables are read by ranges of keys.
        return MaintainedTable(spark, f"{self.root}/{name}", KEYS[name], most_batches=self.most_batches,
                               ranged=name not in FACTS)


def load_times(raw: RawTables) -> list[dt.datetime]:
    """Distinct load stamps of the header and line feeds, ascending (one per load)."""
    stamps = (
        raw.raw_order_header.select(LOAD_TS)
        .unionByName(raw.raw_order_detail.select(LOAD_TS))
        .distinct()
        .orderBy(LOAD_TS)
        .collect()
    )
    return [r[0] for r in stamps]


def kept_by_runs(batch: DataFrame, mark, mark_col: str) -> tuple[DataFrame, object]:
    """Rows each run keeps under a strict high-water mark on ``mark_col``, and the new mark.

    ``batch`` holds the cleaned rows of the runs being applied, each stamped
    with its run, and ``mark`` the largest value staged before (None if none).
    There is one mark for each run, so the table of marks is small.
    """
    per_run = batch.groupBy(LOAD_TS).agg(F.max(mark_col).alias("_mark"))
    marks = []
    for run, largest in sorted(map(tuple, per_run.collect())):
        marks.append((run, mark))
        mark = largest if mark is None else max(mark, largest)
    table = batch.sparkSession.createDataFrame(marks, per_run.schema)
    kept = batch.join(F.broadcast(table), LOAD_TS)
    return kept.where(F.col("_mark").isNull() | (F.col(mark_col) > F.col("_mark"))).drop("_mark"), mark


def last_run_rows(kept: DataFrame, key: str) -> DataFrame:
    """For each key, the kept rows of the last run that kept it (copies stay), with both runs.

    ``kept`` is laid out by ``_range``, a range of keys, so no row moves again.
    """
    w = Window.partitionBy("_range", key)
    return (
        kept.withColumn("created_ts", F.min(LOAD_TS).over(w))
        .withColumn("updated_ts", F.max(LOAD_TS).over(w))
        .where(F.col(LOAD_TS) == F.col("updated_ts"))
    )


def _in_runs(df: DataFrame, first, last) -> DataFrame:
    cond = F.col(LOAD_TS) <= ts_lit(last)
    if first is not None:
        cond = cond & (F.col(LOAD_TS) > ts_lit(first))
    return df.where(cond)


def _stamped(rows: DataFrame) -> DataFrame:
    return rows.withColumn("created_ts", F.col(LOAD_TS)).withColumn("updated_ts", F.col(LOAD_TS))


def _range(rows: DataFrame, column: str) -> tuple:
    return tuple(rows.agg(F.min(column), F.max(column)).first())


def fact_order_rows(staged: DataFrame, lines: DataFrame, raw: RawTables) -> DataFrame:
    """The order fact of newly staged headers, with the lines staged by each header's run."""
    # All staged copies of an order come from one run, so any of them tells it.
    runs = staged.groupBy("order_id").agg(F.min("created_ts").alias("created_ts"), F.max(LOAD_TS).alias("_run"))
    in_time = lines.join(runs.select("order_id", "_run"), "order_id").where(F.col(LOAD_TS) <= F.col("_run")).drop("_run")
    models = Warehouse(raw)
    models.use("stg_order_headers", staged)
    models.use("stg_order_details", in_time)
    created = runs.select("order_id", "created_ts")
    return _stamped(models["fact_order"]).drop("created_ts").join(created, "order_id")


def fact_order_detail_rows(staged: DataFrame, headers: DataFrame | None, raw: RawTables) -> DataFrame:
    """The line fact of newly staged lines; only orders staged by a line's run are known to it."""
    lines = I.valid_current_lines(staged)
    if headers is None:
        lines = lines.withColumn("order_sk", F.lit(None).cast("string"))
    else:
        first = headers.groupBy("order_id").agg(F.min("created_ts").alias("_since"))
        known = F.when(F.col("_since") <= F.col(LOAD_TS), surrogate_key("order_id"))
        lines = lines.join(first, "order_id", "left").withColumn("order_sk", known).drop("_since")
    return _stamped(M.line_facts(lines, Warehouse(raw).keys_of("dim_menu_item")))


def apply_runs(
    spark: SparkSession, raw: RawTables, state: IncrementalState, versions: dict[str, list[int]],
    marks: dict[str, object], first, last, tables: Collection[str] = TABLES,
    policy: str = "fail", fact_policy: str = "sync_all_columns",
) -> tuple[dict[str, list[int]], dict[str, object]]:
    """Apply every run with a load stamp in (first, last]; return the new versions and marks."""
    stored = {name: state.table(spark, name) for name in tables}
    # Above all numbers that a recorded job or a stopped one has used for any table.
    version = 1 + max([0, *(v for used in versions.values() for v in used), *(t.last_version() for t in stored.values())])
    now, marks = dict(versions), dict(marks)

    def add(name: str, rows: DataFrame, how: str) -> DataFrame:
        now[name] = stored[name].add(versions.get(name, []), rows, version, how)
        if now[name] == [version]:
            # A merged table also holds older runs.
            return _in_runs(stored[name].read([version]), first, last)
        return stored[name].read([version])

    feeds = {
        "details": (S.stg_order_details, raw.raw_order_detail, "order_detail_id"),
        "headers": (S.stg_order_headers, raw.raw_order_header, "order_timestamp"),
    }
    staged = {}
    for name, (clean, feed, mark_col) in feeds.items():
        if name in stored:
            kept, marks[name] = kept_by_runs(_in_runs(clean(feed), first, last), marks.get(name), mark_col)
            staged[name] = add(name, last_run_rows(stored[name].by_range(kept), KEYS[name]), policy)
    if "fact_order" in stored:
        # Lines arrive with their orders, so most staged lines lie outside the job's range of orders.
        lines = stored["details"].read(now["details"]).where(
            F.col("order_id").between(*map(literal, _range(staged["headers"], "order_id"))))
        add("fact_order", fact_order_rows(staged["headers"], lines, raw), fact_policy)
    if "fact_order_detail" in stored:
        headers = stored["headers"].read(now["headers"], _range(staged["details"], "order_id"))
        add("fact_order_detail", fact_order_detail_rows(staged["details"], headers, raw), fact_policy)
    return now, marks


def recorded_state(spark: SparkSession, state: IncrementalState):
    """Completed runs, the versions that make up each table, and the latest marks."""
    if not table_exists(spark, state.ledger):
        return [], {}, {}
    rows = sorted(read_table(spark, state.ledger).collect(), key=lambda r: r["run_ts"])
    last = rows[-1]
    marks = {"headers": last["header_mark"], "details": last["detail_mark"]}
    return rows, {k: list(v) for k, v in last["versions"].items()}, marks


def current_tables(spark: SparkSession, state: IncrementalState) -> dict[str, DataFrame]:
    """The maintained tables as recorded by the last completed job."""
    _, versions, _ = recorded_state(spark, state)
    return {name: state.table(spark, name).read(used) for name, used in versions.items()}


def refresh_incremental(
    spark: SparkSession, raw: RawTables, state: IncrementalState, until=None,
    runs_per_job: int | None = None, policy: str = "fail", stop_after_jobs: int | None = None,
    tables: Collection[str] = TABLES,
) -> list:
    """Apply all pending runs (up to ``until``) in jobs of ``runs_per_job`` runs.

    Returns the runs applied. ``tables`` are those to maintain, the same ones in
    every refresh of a state; both facts need the two staged tables.
    ``stop_after_jobs`` ends early, as an interruption would.
    """
    times = [t for t in load_times(raw) if until is None or t <= until]
    rows, versions, marks = recorded_state(spark, state)
    done = {r["run_ts"] for r in rows}
    pending = [t for t in times if t not in done]
    last_done = max(done) if done else None
    size = runs_per_job or max(len(pending), 1)
    ledger = [tuple(r) for r in rows]
    applied = []
    for n, i in enumerate(range(0, len(pending), size)):
        if stop_after_jobs is not None and n >= stop_after_jobs:
            break
        chunk = pending[i : i + size]
        versions, marks = apply_runs(
            spark, raw, state, versions, marks, last_done, chunk[-1], tables, policy)
        ledger += [(t, versions, marks.get("headers"), marks.get("details")) for t in chunk]
        publish_version(spark.createDataFrame(ledger, LEDGER_SCHEMA), state.ledger)
        applied.extend(chunk)
        last_done = chunk[-1]
    return applied


def row_digest(columns: Sequence[str]) -> Column:
    """96 bits of hash over the values and over which of them are null; equal rows have equal digests."""
    nulls = F.concat(*[F.when(F.col(c).isNull(), "1").otherwise("0") for c in columns])
    return F.struct(F.xxhash64(nulls, *columns).alias("long"), F.hash(nulls, *columns).alias("short"))


def repair_facts(
    spark: SparkSession, state: IncrementalState, rebuilt: Mapping[str, DataFrame], columns: Mapping[str, Sequence[str]]
) -> DataFrame:
    """Bring both maintained facts in line with ``rebuilt`` ones; return every changed row.

    Rows are compared in ``columns``, two nulls being equal, by digests of their values. The rebuilt rows are written
    beside the maintained ones, and readers see either all earlier rows or all repaired
    ones, since both facts change with one entry of the ledger. A repair that stops
    before is simply run again.
    """
    rows, versions, _ = recorded_state(spark, state)
    now, changes = dict(versions), []
    for name in FACTS:
        table, key = state.table(spark, name), KEYS[name]
        version = 1 + max(table.last_version(), *versions[name])
        table.add([], _stamped(rebuilt[name]), version, "fail")
        digest = row_digest(columns[name])
        old = table.read(versions[name]).select(F.col(key).alias("row_id"), digest.alias("d")).groupBy("row_id").agg(
            F.count(F.lit(1)).alias("_copies"), F.max("d.long").alias("_old_long"), F.max("d.short").alias("_old_short"))
        new = table.read([version]).select(F.col(key).alias("row_id"), digest.alias("d")).select("row_id", "d.long", "d.short")
        same = (F.col("_old_long") == F.col("long")) & (F.col("_old_short") == F.col("short"))
        action = (
            F.when(F.col("_copies").isNull(), "insert").when(F.col("long").isNull(), "delete")
            .when((F.col("_copies") > 1) | ~same, "update")
        )
        changes.append(old.join(new, "row_id", "full").select(
            F.lit(name).alias("fact_name"), "row_id", action.alias("action")).where("action is not null"))
        now[name] = [version]
    log = publish_table(changes[0].unionByName(changes[1]), f"{state.root}/repairs")
    if log.limit(1).count():
        ledger = [(r["run_ts"], now, r["header_mark"], r["detail_mark"]) for r in rows]
        publish_version(spark.createDataFrame(ledger, LEDGER_SCHEMA), state.ledger)
    return log
