"""Stored tables on any Hadoop file system, published only after a full write.

A table is a folder of numbered versions (``v00000001``, ...). A write goes
to a new version folder; Spark's job commit drops a ``_SUCCESS`` marker only
when every task has committed, and readers take the newest version that has
one. A failed or interrupted write therefore never replaces what readers see,
and a rerun simply writes the next version.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from curbside.functions.literals import literal

_VERSION_PREFIX = "v"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def _versions(spark: SparkSession, path: str) -> list[tuple[int, str, bool]]:
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return []
    out = []
    for status in fs.listStatus(p):
        name = status.getPath().getName()
        if status.isDirectory() and name.startswith(_VERSION_PREFIX) and name[1:].isdigit():
            full = f"{path.rstrip('/')}/{name}"
            done = bool(fs.exists(_fs(spark, f"{full}/_SUCCESS")[1]))
            out.append((int(name[1:]), full, done))
    return sorted(out)


def current_version(spark: SparkSession, path: str) -> str | None:
    """Folder of the newest completely written version, or None."""
    done = [full for _, full, ok in _versions(spark, path) if ok]
    return done[-1] if done else None


def table_exists(spark: SparkSession, path: str) -> bool:
    return current_version(spark, path) is not None


def read_table(spark: SparkSession, path: str) -> DataFrame:
    """The published content of a stored table."""
    version = current_version(spark, path)
    if version is None:
        raise FileNotFoundError(f"no published version under {path}")
    return spark.read.parquet(version)


def publish_version(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> str:
    """Write ``df`` as the next version of the table; return the version folder."""
    spark = df.sparkSession
    versions = _versions(spark, path)
    seq = (versions[-1][0] + 1) if versions else 1
    target = f"{path.rstrip('/')}/{_VERSION_PREFIX}{seq:08d}"
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(target)
    return target


def publish_table(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> DataFrame:
    """Write ``df`` as the next version of the table and return it read back."""
    return df.sparkSession.read.parquet(publish_version(df, path, partition_by))


def create_table(spark: SparkSession, path: str, schema: StructType) -> bool:
    """Create an empty published table with ``schema`` unless one exists; True if created."""
    if table_exists(spark, path):
        return False
    publish_version(spark.createDataFrame([], schema), path)
    return True


def publish_view(df: DataFrame, name: str) -> DataFrame:
    """Expose a result to SQL under ``name`` without storing it."""
    df.createOrReplaceTempView(name)
    return df


def write_clustered(
    df: DataFrame, path: str, partition_col: str, sort_cols: Sequence[str], partitions: int | None = None
) -> DataFrame:
    """Publish ``df`` partitioned by ``partition_col`` and sorted by ``sort_cols``.

    Rows are range-partitioned on (partition value, sort key), so a busy
    partition value is written by several tasks, each holding one contiguous,
    sorted key range: files within a partition folder do not overlap, which
    keeps Parquet min/max statistics selective.
    """
    n = partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    keys = [partition_col, *sort_cols]
    laid_out = df.repartitionByRange(n, *keys).sortWithinPartitions(*keys)
    return publish_table(laid_out, path, partition_by=[partition_col])


def rows_after_mark(src: DataFrame, mark_source: DataFrame | None, src_col: str, mark_col: str) -> DataFrame:
    """Rows of ``src`` strictly above the largest ``mark_col`` of ``mark_source``.

    With no target, or an empty one, the mark is NULL and every row is kept.
    """
    if mark_source is None:
        return src
    mark = mark_source.agg(F.max(mark_col)).first()[0]
    if mark is None:
        return src
    return src.where(F.col(src_col) > literal(mark))


def upsert(target: DataFrame | None, batch: DataFrame, key: Sequence[str]) -> DataFrame:
    """Target rows whose key is absent from the batch, plus every batch row.

    Copies inside the batch all stay, as a keyed replace does.
    """
    if target is None:
        return batch
    keys = batch.select(*key).distinct()
    return target.join(keys, list(key), "left_anti").unionByName(batch)


class SchemaDriftError(RuntimeError):
    """A batch does not have the stored target's columns and types."""


def schema_drift(target: StructType, batch: StructType) -> list[tuple[str, str | None, str | None, str]]:
    """(column, target type, batch type, action) for every column of either schema.

    Actions: keep (same type), retype, add (batch only), drop (target only).
    Columns come in target order, then the batch's new ones.
    """
    t = {f.name: f.dataType.simpleString() for f in target.fields}
    b = {f.name: f.dataType.simpleString() for f in batch.fields}
    out = []
    for name in [f.name for f in target.fields] + [f.name for f in batch.fields if f.name not in t]:
        tt, bt = t.get(name), b.get(name)
        if tt is None:
            action = "add"
        elif bt is None:
            action = "drop"
        elif tt == bt:
            action = "keep"
        else:
            action = "retype"
        out.append((name, tt, bt, action))
    return out


def align_to_batch(target: DataFrame, batch_schema: StructType) -> DataFrame:
    """Target rows reshaped to the batch's columns and types.

    Added columns are NULL in old rows, dropped columns disappear and
    retyped columns are converted (NULL where a value does not convert).
    """
    have = set(target.columns)
    cols: list[Column] = []
    for f in batch_schema.fields:
        if f.name in have:
            cols.append(F.col(f.name).try_cast(f.dataType).alias(f.name))
        else:
            cols.append(F.lit(None).cast(f.dataType).alias(f.name))
    return target.select(*cols)


def check_schema(target_schema: StructType | None, batch: DataFrame, policy: str = "fail") -> None:
    """Raise under policy ``fail`` when the batch schema differs from the target's."""
    if target_schema is None or policy != "fail":
        return
    drift = [d for d in schema_drift(target_schema, batch.schema) if d[3] != "keep"]
    if drift:
        raise SchemaDriftError(f"batch schema differs from target: {drift}")


def sync_columns(path: str, batch: DataFrame, policy: str) -> DataFrame:
    """Compare a batch's columns with a stored table's, and apply the policy.

    Under ``fail`` a difference raises an error before anything is written. Under
    ``sync_all_columns`` the table gets exactly the batch's columns. Returns what
    happens to each column.
    """
    spark = batch.sparkSession
    target = read_table(spark, path)
    check_schema(target.schema, batch, policy)
    report = schema_drift(target.schema, batch.schema)
    if any(action != "keep" for *_, action in report):
        publish_table(align_to_batch(target, batch.schema), path)
    return spark.createDataFrame(report, "column_name string, target_type string, batch_type string, action string")


class MaintainedTable:
    """A keyed table kept as the batches that its jobs have written.

    A job writes its rows once, to ``<path>/_version=<n>/``. Readers name the
    versions that count, and see each key's rows from the newest of these. A
    batch is laid out by ranges of ``width`` keys and sorted, so Parquet
    statistics skip what a range of keys doesn't need. After ``most_batches``
    batches, or when columns change, a job writes the merged table instead.

    ``created_ts`` is the first run that wrote a key and ``updated_ts`` the last.
    A table that nobody reads by ranges of keys need not be ``ranged``. Its rows are
    then written, still sorted, by the tasks that made them, and do not move again.
    """

    def __init__(
        self, spark: SparkSession, path: str, key: str, width: int = 100_000, most_batches: int = 20,
        ranged: bool = True,
    ):
        self.spark = spark
        self.path = path.rstrip("/")
        self.key = key
        self.width = width
        self.most_batches = most_batches
        self.ranged = ranged

    def last_version(self) -> int:
        """The largest version number in use, by finished or stopped jobs; 0 if none."""
        fs, p = _fs(self.spark, self.path)
        if not fs.exists(p):
            return 0
        names = [s.getPath().getName() for s in fs.listStatus(p)]
        return max((int(n.removeprefix("_version=")) for n in names if n.startswith("_version=")), default=0)

    def _rows(self, versions: Sequence[int]) -> DataFrame:
        folders = [f"{self.path}/_version={v}" for v in versions]
        return self.spark.read.option("basePath", self.path).parquet(*folders)

    def _newest(self, rows: DataFrame) -> DataFrame:
        per_key = Window.partitionBy(self.key)
        return (
            rows.withColumn("_last", F.max("_version").over(per_key))
            .withColumn("created_ts", F.min("created_ts").over(per_key))
            .where(F.col("_version") == F.col("_last"))
            .drop("_version", "_last")
        )

    def read(self, versions: Sequence[int], between: tuple | None = None) -> DataFrame | None:
        """Current rows of the given versions, optionally of a range of keys only."""
        if not versions:
            return None
        rows = self._rows(versions)
        if between and between[0] is not None:
            rows = rows.where(F.col(self.key).between(*between))
        return rows.drop("_version") if len(versions) == 1 else self._newest(rows)

    def by_range(self, rows: DataFrame) -> DataFrame:
        """The rows laid out by ranges of keys, with the range as ``_range``."""
        return rows.withColumn("_range", F.floor(F.col(self.key) / self.width)).repartition("_range")

    def add(self, versions: Sequence[int], batch: DataFrame, version: int, policy: str) -> list[int]:
        """Write ``batch`` as ``version``; return the versions that make up the table from now on.

        If its columns differ from the table's, policy ``fail`` raises an error before
        anything is written, and ``sync_all_columns`` gives all rows the batch's columns.
        A batch with a ``_range`` column is laid out already.
        """
        moved = "_range" in batch.columns
        if versions:
            stored, plain = self._rows(versions[-1:]).drop("_version").schema, batch.drop("_range")
            check_schema(stored, plain, policy)
            drifted = any(d[3] != "keep" for d in schema_drift(stored, plain.schema))
            if drifted or len(versions) >= self.most_batches:
                batch, moved = plain, False
                batch = batch.withColumn("_version", F.lit(version))
                batch = self._newest(align_to_batch(self._rows(versions), batch.schema).unionByName(batch))
                versions = []
        if self.ranged and not moved:
            batch = self.by_range(batch)
        order = ["_range", self.key] if "_range" in batch.columns else [self.key]
        laid_out = batch.sortWithinPartitions(*order).drop("_range")
        laid_out.write.mode("errorifexists").option("compression", "zstd").parquet(f"{self.path}/_version={version}")
        return [*versions, version]
