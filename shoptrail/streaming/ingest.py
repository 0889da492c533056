"""Ingestion: publish dropped history files and the rolled live log to the topic.

Spool part: finished history files (not ``*.tmp``, not live log), blank lines
dropped, each line tagged with its file's base name. Live part: every line of
the live-log segments. Lines are published unchanged and unparsed. The file
sources remember consumed files in the checkpoint and never touch the files,
so each line is published exactly once across restarts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoptrail.operators.parse import drop_blank_lines
from shoptrail.sources import files, topic
from shoptrail.streaming.sinks import BatchTable, read_written, run_stream, run_to_end

STORED_RECORD = "line string, headers array<struct<key: string, value: binary>>"

# Offsets are batch_id * 2^33 plus the row's index within its task, so they
# rise with every micro-batch within a partition and never collide.
_ROWS_PER_TASK_BITS = 33


def ingest_lines(spark: SparkSession, folder: str, streaming: bool = True) -> DataFrame:
    """Lines to publish from a drop folder: (value, filename), filename NULL for live-log lines."""
    spool = drop_blank_lines(files.spool_lines(spark, folder, streaming), line_col="value")
    live = files.live_log_lines(spark, folder, streaming, max_files_per_trigger=None)
    return files.union_history_and_live(spool, live)


def with_filename_header(lines: DataFrame) -> DataFrame:
    """Topic records (key, value, headers): key NULL, the spool file's name as a header, none for live-log lines."""
    header = F.when(
        F.col("filename").isNotNull(),
        F.array(F.struct(F.lit("filename").alias("key"), F.encode("filename", "UTF-8").alias("value"))),
    )
    return lines.select(F.lit(None).cast("binary").alias("key"), F.encode("value", "UTF-8").alias("value"), header.alias("headers"))


def publish_to_kafka(lines: DataFrame, servers: str, checkpoint: str, topic_name: str = topic.TOPIC,
                     trigger: dict | None = None):
    """Publish lines unkeyed to Kafka with the producer settings of ``topic.PRODUCER_OPTIONS``."""
    writer = (
        with_filename_header(lines).writeStream.format("kafka")
        .option("kafka.bootstrap.servers", servers).option("topic", topic_name)
        .option("checkpointLocation", checkpoint)
    )
    for k, v in topic.PRODUCER_OPTIONS.items():
        writer = writer.option(k, v)
    return writer.trigger(**(trigger or {"availableNow": True})).start()


def stream_to_files(rows: DataFrame, path: str, checkpoint: str, trigger: dict | None = None) -> None:
    """Append a stream to Parquet files through the exactly-once file sink, until it is drained by default."""
    q = (
        rows.writeStream.format("parquet").option("path", path).option("checkpointLocation", checkpoint)
        .trigger(**(trigger or {"availableNow": True})).start()
    )
    if trigger is None:
        run_to_end(q)


def topic_records_of(batch: DataFrame, batch_id: int) -> DataFrame:
    """One micro-batch of lines (value, filename) as stored topic records.

    Columns: topic_partition, record_offset, arrival_ts, line, and the key and
    headers of ``with_filename_header``.

    The partition is the writing task; offsets rise with the batch and within
    a task; arrival time is the batch's processing time.
    """
    row_in_task = F.monotonically_increasing_id().bitwiseAND(F.lit((1 << _ROWS_PER_TASK_BITS) - 1))
    return with_filename_header(batch).select(
        F.spark_partition_id().cast("int").alias("topic_partition"),
        (F.lit(batch_id).cast("bigint") * F.lit(1 << _ROWS_PER_TASK_BITS) + row_in_task).alias("record_offset"),
        F.current_timestamp().alias("arrival_ts"),
        F.decode("value", "UTF-8").alias("line"), "key", "headers",
    )


def publish_to_record_store(lines: DataFrame, root: str, checkpoint: str, trigger: dict | None = None):
    """Publish lines to a stored topic that ``topic.subscribe_records`` can stream.

    Each micro-batch is written to its own ``batch_id`` folder. Like a producer
    with leader acknowledgement, a batch replayed after a failure may be seen
    twice by a reader that already consumed it. With the default trigger the
    input is drained and the call returns.
    """
    table = BatchTable(root)

    def sink(batch: DataFrame, batch_id: int) -> None:
        table.write(topic_records_of(batch, batch_id), batch_id)

    query = run_stream(lines, sink, checkpoint, "append", trigger=trigger)
    if trigger is None:
        run_to_end(query)
    return query


def published_lines(spark: SparkSession, root: str) -> DataFrame:
    """The lines of a stored topic with the file name from their headers: (value, filename)."""
    name = F.get(F.filter("headers", lambda h: h["key"] == "filename"), F.lit(0))["value"]
    return read_written(spark, root, STORED_RECORD).select(F.col("line").alias("value"), F.decode(name, "UTF-8").alias("filename"))
