"""Sinks that a replayed micro-batch cannot corrupt.

``foreachBatch`` may run a micro-batch again after a failure. Each batch's
rows are therefore written to their own ``batch_id=<n>`` folder with overwrite,
so a replay replaces exactly what the first attempt wrote. Rows hold what their
micro-batch contributed, and readers add the micro-batches up. Nothing is ever
incremented in place.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

# What reading a sink folder that no micro-batch has written to yet raises.
_NOTHING_WRITTEN = ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA")


def read_written(spark: SparkSession, root: str, empty_schema: str) -> DataFrame:
    """Read a sink folder, or an empty frame with ``empty_schema`` when nothing was written yet.

    Any other failure (unreadable or corrupt files) is raised, not hidden.
    """
    try:
        return spark.read.parquet(root)
    except AnalysisException as exc:
        if exc.getCondition() in _NOTHING_WRITTEN:
            return spark.createDataFrame([], empty_schema)
        raise


class BatchTable:
    """A folder of per-micro-batch Parquet outputs, partitioned by ``batch_id``.

    ``compact`` folds everything written so far into a snapshot, a new folder
    under ``<root>-compacted`` that is listed as finished once its write has
    ended; one that broke off is never read. Readers take the newest snapshot
    plus only the batch folders after it. Batch folders are never removed.
    """

    def __init__(self, root: str, snapshots: str | None = None):
        self.root = root.rstrip("/")
        self.snapshots = (snapshots or f"{self.root}-compacted").rstrip("/")

    def write(self, df: DataFrame, batch_id: int) -> None:
        """Write one micro-batch's rows; writing the same batch again replaces them."""
        df.write.mode("overwrite").parquet(f"{self.root}/batch_id={batch_id}")

    def _newest_snapshot(self, spark: SparkSession) -> Row | None:
        """``upto`` (the last batch id it holds) and ``name`` of the newest finished snapshot."""
        finished = read_written(spark, f"{self.snapshots}/finished", "upto int, name string")
        return finished.orderBy(F.desc("upto"), "name").first()

    def read(self, spark: SparkSession, schema: str) -> DataFrame:
        """Stored rows with their ``batch_id`` (empty with the given schema when nothing was written)."""
        batches = read_written(spark, self.root, f"{schema}, batch_id int")
        newest = self._newest_snapshot(spark)
        if newest is None:
            return batches
        snapshot = spark.read.schema(f"{schema}, batch_id int").parquet(f"{self.snapshots}/{newest.name}")
        return snapshot.unionByName(batches.where(F.col("batch_id") > F.lit(newest.upto)))

    def compact(self, spark: SparkSession, schema: str, fold: Callable[[DataFrame], DataFrame]) -> int | None:
        """Store ``fold`` of every batch written so far as a snapshot; returns its last batch id (None if empty)."""
        rows = self.read(spark, schema)
        upto = rows.agg(F.max("batch_id")).first()[0]
        newest = self._newest_snapshot(spark)
        if upto is None or newest is not None and upto == newest.upto:
            return upto
        name = f"snapshot-{uuid.uuid4().hex}"
        fold(rows.where(F.col("batch_id") <= F.lit(upto))).withColumn("batch_id", F.lit(upto)).write.parquet(f"{self.snapshots}/{name}")
        mark = spark.createDataFrame([(upto, name)], "upto int, name string")
        mark.coalesce(1).write.mode("append").parquet(f"{self.snapshots}/finished")
        return upto


def sum_by_key(rows: DataFrame, keys: list[str], value: str) -> DataFrame:
    """For each key, the sum of what the micro-batches contributed."""
    return rows.groupBy(*keys).agg(F.sum(value).cast("bigint").alias(value))


def run_stream(df: DataFrame, sink: Callable[[DataFrame, int], None], checkpoint: str, output_mode: str = "update",
               name: str | None = None, trigger: dict | None = None) -> StreamingQuery:
    """Start ``df`` into a ``foreachBatch`` sink with a checkpoint.

    The default trigger processes what is available now and stops, which is
    how a scheduled or catch-up run works; pass e.g. ``{"processingTime": "60 seconds"}``
    for a continuously running job.
    """
    writer = df.writeStream.outputMode(output_mode).option("checkpointLocation", checkpoint).foreachBatch(sink)
    if name:
        writer = writer.queryName(name)
    writer = writer.trigger(**(trigger or {"availableNow": True}))
    return writer.start()


def run_to_end(query: StreamingQuery) -> None:
    """Wait until a query started with an ``availableNow`` trigger has processed everything."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
