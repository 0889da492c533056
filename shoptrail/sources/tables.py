"""Readers for the stored tables the jobs start from.

Each reader takes the folder holding the tables and returns a lazy DataFrame
with a fixed schema, so Catalyst prunes columns and pushes filters into the
Parquet scan. The raw-text tables, whose rows are parsed with regular
expressions, are spread over all task slots when the scan alone is narrower.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shoptrail import schema


def _read(spark: SparkSession, folder: str, name: str, struct) -> DataFrame:
    return spark.read.schema(struct).parquet(f"{folder.rstrip('/')}/{name}.parquet")


def spread_if_narrow(df: DataFrame) -> DataFrame:
    """Round-robin a scan that yields fewer partitions than the cluster has task slots.

    A table stored as one large row group is read by one task, and every
    per-line parse after it would run on one core. A wide scan (the normal
    case for a large table) is returned unchanged, so no shuffle is added.
    """
    slots = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < slots:
        return df.repartition(slots)
    return df


def landed_events(spark: SparkSession, folder: str) -> DataFrame:
    """The landed fact table as a typed scan gives it (``dt`` is the landing folder's day)."""
    return _read(spark, folder, "landed_events", schema.LANDED_EVENT)


def behavior_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Raw lines of history exports and live-log segments: ``file_name, line_no, line``."""
    return spread_if_narrow(_read(spark, folder, "behavior_lines", schema.RAW_LINE))


def topic_records(spark: SparkSession, folder: str) -> DataFrame:
    """The behaviour topic as consumers read it: partition, offset, arrival time and line."""
    return spread_if_narrow(_read(spark, folder, "topic_records", schema.TOPIC_RECORD))


def report_requests(spark: SparkSession, folder: str) -> DataFrame:
    """Report calls with their raw, unchecked parameters."""
    return _read(spark, folder, "report_requests", schema.REPORT_REQUEST)
