"""Surrogate keys, current-row selection and skew-safe lookups."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

LOAD_TS = "_ingestion_timestamp"
UNKNOWN_KEY = "-1"

# Rows whose lookup key is NULL can never match; they are spread over this many
# hash buckets instead of all landing in the NULL key's single reducer.
NULL_KEY_SPREAD = 1024


# Stands for NULL in surrogate keys.
NULL_KEY_PART = "_dbt_utils_surrogate_key_null_"


def surrogate_key(*parts: Column | str) -> Column:
    """Lower-case hex MD5 of the parts as text, joined by ``-``."""
    columns = [F.col(c) if isinstance(c, str) else c for c in parts]
    return F.md5(F.concat_ws("-", *[F.coalesce(c.cast("string"), F.lit(NULL_KEY_PART)) for c in columns]))


def latest_per_key(df: DataFrame, keys: Sequence[str], tie_columns: Sequence[str]) -> DataFrame:
    """One row per key: the latest load wins, then the smallest tie columns.

    Ties compare ``tie_columns`` in order, ascending with NULLs last. The
    ``row_number() == 1`` filter is planned as a window group limit, which
    keeps only one candidate per key in each map task before the shuffle, so
    a key holding a large share of the rows does not reach one reducer whole.
    """
    order = [F.col(LOAD_TS).desc()] + [F.col(c).asc_nulls_last() for c in tie_columns]
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("_rank", F.row_number().over(w)).where("_rank = 1").drop("_rank")


def earliest_per_key(df: DataFrame, keys: Sequence[str], tie_columns: Sequence[str]) -> DataFrame:
    """One row per key: the earliest load wins, then the smallest tie columns."""
    order = [F.col(LOAD_TS).asc()] + [F.col(c).asc_nulls_last() for c in tie_columns]
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("_rank", F.row_number().over(w)).where("_rank = 1").drop("_rank")


def left_lookup(
    df: DataFrame,
    dim: DataFrame,
    key: str,
    dim_key: str | None = None,
    spread_by: str | None = None,
) -> DataFrame:
    """Left join ``dim`` on ``key`` without piling NULL keys onto one task.

    ``dim`` must hold at most one row per key, so the row count of ``df`` is
    preserved. Rows with a NULL key join on a bucket number derived from
    ``spread_by`` (or the key itself) together with a flag that no ``dim`` row
    carries, so they spread over many reducers and never match. Spark still
    chooses broadcast or sort-merge at run time from the measured sizes.
    """
    dim_key = dim_key or key
    salt = F.abs(F.xxhash64(F.col(spread_by))) % NULL_KEY_SPREAD if spread_by else F.lit(0)
    left = df.withColumn("_lk", F.coalesce(F.col(key), salt)).withColumn(
        "_lk_null", F.col(key).isNull()
    )
    right = dim.withColumnRenamed(dim_key, "_rk").withColumn("_rk_null", F.lit(False))
    joined = left.join(
        right,
        (left["_lk"] == right["_rk"]) & (left["_lk_null"] == right["_rk_null"]),
        "left",
    )
    return joined.drop("_lk", "_lk_null", "_rk", "_rk_null")
