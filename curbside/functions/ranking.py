"""Exact positions in a sorted order without funnelling a group into one task.

A window ordered over a whole table (or over one huge group) runs in a single
task. ``positions`` instead range-partitions and sorts the rows across all
tasks, numbers rows inside each task, and adds the number of rows that sort
before the task: a small table with one row per task (and per group present
in it), whose size is bounded by the partition count plus the group count of
each task's range. The numbered rows are checkpointed to the shared
checkpoint folder, which cuts the lineage and fixes the numbering.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from curbside.session import ensure_checkpoint_dir

_LOCAL_BITS = 33


def positions(
    df: DataFrame,
    order: Sequence[Column],
    groups: Sequence[str] = (),
    name: str = "position",
    partitions: int | None = None,
) -> DataFrame:
    """Add a 1-based ``name`` column: the row's place in ``order`` within ``groups``.

    ``order`` must make the order total (end with a unique column) so the
    result is deterministic.
    """
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    sort_cols = [F.col(g).asc_nulls_first() for g in groups] + list(order)
    ranged = df.repartitionByRange(n, *sort_cols).sortWithinPartitions(*sort_cols)
    ided = ranged.withColumn("_row_id", F.monotonically_increasing_id())
    ided = ided.withColumn("_task", F.shiftright("_row_id", _LOCAL_BITS)).withColumn(
        "_local", F.col("_row_id").bitwiseAND(F.lit((1 << _LOCAL_BITS) - 1))
    )
    # Range bounds come from sampling, and every evaluation samples anew; the
    # numbered rows are checkpointed once so the block table and the rows
    # agree on task boundaries, also when a lost task is recomputed.
    ensure_checkpoint_dir(spark)
    ided = ided.checkpoint(eager=True)
    # One row per (task, group): first local index and row count.
    blocks = ided.groupBy("_task", *groups).agg(
        F.min("_local").alias("_first"), F.count(F.lit(1)).alias("_rows")
    )
    spec = Window.partitionBy(*groups) if groups else Window.partitionBy()
    before = spec.orderBy("_task").rowsBetween(Window.unboundedPreceding, -1)
    blocks = blocks.withColumn("_offset", F.coalesce(F.sum("_rows").over(before), F.lit(0)))
    keys = ["_task", *groups]
    renamed = blocks.select(
        *[F.col(k).alias(f"_b{i}") for i, k in enumerate(keys)], "_first", "_offset"
    )
    cond = [ided[k].eqNullSafe(renamed[f"_b{i}"]) for i, k in enumerate(keys)]
    joined = ided.join(renamed, cond, "inner")
    out = joined.withColumn(name, F.col("_offset") + F.col("_local") - F.col("_first") + 1)
    return out.drop("_row_id", "_task", "_local", "_first", "_offset", *[f"_b{i}" for i in range(len(keys))])
