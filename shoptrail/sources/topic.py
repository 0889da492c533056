"""The behaviour topic: publishing lines and subscribing to records.

A Kafka topic is the transport between ingestion, landing and the live
metrics. Every reader projects records to the same columns:
``topic_partition, record_offset, value, arrival_ts`` (the broker's append time).
Offsets are tracked by the streaming checkpoint, never committed to the broker.

Stored topic records (Parquet with ``topic_partition, record_offset,
arrival_ts, line``) can stand in for the broker: ``subscribe_records`` streams
them with the same projection, which is how the jobs run where no broker is
reachable. The Kafka functions need the Spark Kafka connector on the classpath.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoptrail import schema

TOPIC = "user-behavior"
#: Names of the tables that hold stored records.
TABLES = "topic_records*.parquet"

# Producer settings: acknowledgement by the partition leader only, 5 ms linger
# for batching, snappy compression.
PRODUCER_OPTIONS = {
    "kafka.acks": "1",
    "kafka.linger.ms": "5",
    "kafka.compression.type": "snappy",
}

RECORD_COLUMNS = ("topic_partition", "record_offset", "value", "arrival_ts")


def topic_payload(lines: DataFrame, value_col: str = "value") -> DataFrame:
    """Unkeyed records for the topic: ``key`` NULL, ``value`` the line's UTF-8 bytes unchanged."""
    return lines.select(F.lit(None).cast("binary").alias("key"), F.encode(F.col(value_col), "UTF-8").alias("value"))


def _project_kafka(df: DataFrame) -> DataFrame:
    return df.select(
        F.col("partition").alias("topic_partition"),
        F.col("offset").alias("record_offset"),
        F.col("value").cast("string").alias("value"),
        F.col("timestamp").alias("arrival_ts"),
    )


def subscribe_kafka(spark: SparkSession, servers: str, topic: str = TOPIC, start: str = "earliest",
                    max_offsets_per_trigger: int | None = None, min_partitions: int | None = None) -> DataFrame:
    """Stream the topic as text records, from the earliest offset or only new records ('latest').

    A topic with few partitions would make every micro-batch as narrow, so
    offset ranges are split into at least ``min_partitions`` tasks (default:
    the cluster's task slots).
    """
    if start not in ("earliest", "latest"):
        raise ValueError("start must be 'earliest' or 'latest'")
    slots = min_partitions or spark.sparkContext.defaultParallelism
    reader = (
        spark.readStream.format("kafka").option("kafka.bootstrap.servers", servers)
        .option("subscribe", topic).option("startingOffsets", start)
        .option("minPartitions", str(slots))
    )
    if max_offsets_per_trigger:
        reader = reader.option("maxOffsetsPerTrigger", str(max_offsets_per_trigger))
    return _project_kafka(reader.load())


def _start_offsets(spark: SparkSession, records: DataFrame, checkpoint: str) -> DataFrame:
    """Where each topic partition ended when the query first started, kept in a table beside its checkpoint."""
    saved, kept_as = f"{checkpoint.rstrip('/')}-start-offsets", "topic_partition int, first_offset long"
    try:
        return spark.read.schema(kept_as).parquet(saved)
    except AnalysisException as exc:
        if exc.getCondition() != "PATH_NOT_FOUND":
            raise
    ends = records.groupBy("topic_partition").agg((F.max("record_offset") + 1).alias("first_offset"))
    # One file, so that the offsets are there as a whole or not at all.
    ends.coalesce(1).write.mode("errorifexists").parquet(saved)
    return spark.read.schema(kept_as).parquet(saved)


def _stored_now(spark: SparkSession, path: str, file_glob: str) -> DataFrame:
    """The records stored so far; none while no file matches."""
    try:
        return spark.read.schema(schema.TOPIC_RECORD).option("pathGlobFilter", file_glob).parquet(path)
    except AnalysisException as exc:
        if exc.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema.TOPIC_RECORD)


def subscribe_records(spark: SparkSession, folder: str, start: str = "earliest", checkpoint: str | None = None,
                      file_glob: str | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream stored topic records with the Kafka projection.

    By default these are the tables ``topic_records*.parquet`` in ``folder``, each a file
    or a folder of files; with ``file_glob``, the files in ``folder`` of such names. New
    files are picked up as they appear.
    With ``start='latest'`` only records are read that were not in the topic yet
    when the query first started. The offsets at which it started are kept beside
    ``checkpoint``, so a restart goes on and also reads what came while it was stopped.
    """
    if start not in ("earliest", "latest"):
        raise ValueError("start must be 'earliest' or 'latest'")
    if start == "latest" and checkpoint is None:
        raise ValueError("start='latest' needs the query's checkpoint folder")
    spark.read.schema(schema.TOPIC_RECORD).parquet(folder)  # raises if there is no such folder, as a pattern may match nothing
    path, names = (folder, file_glob) if file_glob else (f"{folder.rstrip('/')}/{TABLES}", "*")
    reader = spark.readStream.schema(schema.TOPIC_RECORD).option("pathGlobFilter", names)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    records = reader.parquet(path).select(
        "topic_partition", "record_offset", F.col("line").alias("value"), "arrival_ts")
    if start == "latest":
        starts = _start_offsets(spark, _stored_now(spark, path, names), checkpoint)
        # One row for each topic partition; partitions added later have none and are read from their beginning.
        records = records.join(F.broadcast(starts), "topic_partition", "left").where(
            F.col("record_offset") >= F.coalesce("first_offset", F.lit(0))).select(*RECORD_COLUMNS)
    return records
