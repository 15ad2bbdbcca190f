"""Exactly-once file sinks for ``foreachBatch`` streams.

Each micro-batch is written to its own folder named by batch id. Spark replays
a batch id after a restart until its progress is committed to the
checkpoint, and a replayed batch overwrites its own folder, so output is
neither lost nor repeated. Readers take only folders whose write committed.

Every ``MERGED`` batches are also merged into one folder, and as many of these
into a larger one. A reader takes the largest folders that cover the stream, so
it opens a number of them that grows with the logarithm of the stream only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from curbside.sources.tables import _fs, path_exists

BATCH_COL = "batch_id"
MERGED = 32


class BatchSink:
    """An append-only table with one committed folder per micro-batch."""

    def __init__(self, spark: SparkSession, path: str, schema: StructType):
        self.spark = spark
        self.path = path.rstrip("/")
        self.schema = schema
        self._full = StructType(self.schema.fields + [StructField(BATCH_COL, LongType())])

    def _folder(self, batch_id: int) -> str:
        return f"{self.path}/{BATCH_COL}={batch_id:012d}"

    def write(self, df: DataFrame, batch_id: int) -> None:
        folder = self._folder(batch_id)
        if not path_exists(self.spark, f"{folder}/_SUCCESS"):
            df.select(*self.schema.fieldNames()).write.mode("overwrite").parquet(folder)
        size = MERGED
        while (batch_id + 1) % size == 0:
            first = batch_id + 1 - size
            target = f"{self.path}-merged/{first}-{batch_id}"
            if not path_exists(self.spark, f"{target}/_SUCCESS"):
                self._rows(first, batch_id).write.mode("overwrite").parquet(target)
            size *= MERGED

    def _committed(self, folder: str) -> list[str]:
        """Names of the completely written folders in ``folder``."""
        fs, marks = _fs(self.spark, f"{folder}/*/_SUCCESS")
        return [s.getPath().getParent().getName() for s in fs.globStatus(marks) or []]

    def _cover(self, first: int, last: int | None) -> tuple[list[str], list[str]]:
        """Batch folders and merged folders that hold the given batches once each."""
        batches = {int(n.split("=")[1]) for n in self._committed(self.path)}
        last = max(batches, default=-1) if last is None else last
        merged: dict[int, int] = {}
        for name in self._committed(f"{self.path}-merged"):
            start, end = map(int, name.split("-"))
            if end <= last:
                merged[start] = max(end, merged.get(start, -1))
        single, large, at = [], [], first
        while at <= last:
            if at in merged:
                large.append(f"{self.path}-merged/{at}-{merged[at]}")
                at = merged[at] + 1
            else:
                if at in batches:
                    single.append(self._folder(at))
                at += 1
        return single, large

    def _rows(self, first: int = 0, last: int | None = None) -> DataFrame:
        single, large = self._cover(first, last)
        out = self.spark.createDataFrame([], self._full)
        if large:
            out = self.spark.read.schema(self._full).parquet(*large)
        if single:
            rows = self.spark.read.schema(self._full).option("basePath", self.path).parquet(*single)
            rows = rows.withColumn(BATCH_COL, F.col(BATCH_COL).cast("long"))
            out = out.unionByName(rows) if large else rows
        return out

    def read(self) -> DataFrame:
        """All committed rows, with the batch id that wrote them."""
        return self._rows()

    def read_batch(self, batch_id: int) -> DataFrame:
        """The rows of one batch; none if it wrote nothing."""
        return self._rows(batch_id, batch_id)


def run_until_caught_up(stream_writer, checkpoint: str) -> None:
    """Process everything available now, then stop (restartable from the checkpoint)."""
    query = stream_writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(str(query.exception()))
