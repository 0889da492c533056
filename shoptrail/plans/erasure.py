"""Erase users who asked to be forgotten from the landed events and the marts.

Only the days that hold events of these users are rewritten, and then only their marts.
Replacing a day is not atomic, so the rows that stay are first stored beside the marts.
A run that breaks off before this has changed nothing; after it, the next run
completes the work from the stored rows before it does its own. No events may land
under the affected days meanwhile.
"""

from __future__ import annotations

import uuid

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoptrail.plans import refresh, storage
from shoptrail.streaming.sinks import read_written

REPORT = "dt string, erased_rows bigint, erased_users bigint, rows_left bigint"
_RUN = "folder string"
_NO_DAY = "__HIVE_DEFAULT_PARTITION__"


def _note(spark: SparkSession, log: str, step: str, folder: str) -> None:
    """Record, in one file, that the run in ``folder`` has got to ``step``."""
    spark.createDataFrame([(folder,)], _RUN).coalesce(1).write.mode("append").parquet(f"{log}/{step}")


def _prepare(spark: SparkSession, events_table: str, folder: str, users: DataFrame) -> bool:
    """Store in ``folder`` the report and the rows that stay of each affected day; false if there are none."""
    forget = users.where(F.col("user_id").isNotNull()).select("user_id").distinct().persist(StorageLevel.MEMORY_AND_DISK)
    try:
        forget.count()  # Once its size is known, Spark needs no shuffle of all events to join a short list.
        return _store_kept(spark, spark.table(events_table), folder, forget)
    finally:
        forget.unpersist()


def _store_kept(spark: SparkSession, ev: DataFrame, folder: str, forget: DataFrame) -> bool:
    marked = ev.join(forget.select("user_id", F.col("user_id").alias("erased")), "user_id", "left")
    # One pass counts what goes and what stays; all that stays of a day is summed up under no user.
    per_user = marked.groupBy("dt", "erased").agg(F.count("*").alias("n"))
    goes = F.col("erased").isNotNull()
    report = per_user.groupBy("dt").agg(
        F.sum(F.when(goes, F.col("n"))).alias("erased_rows"), F.count("erased").alias("erased_users"),
        F.coalesce(F.sum(F.when(~goes, F.col("n"))), F.lit(0)).alias("rows_left"),
    ).where("erased_users > 0").collect()  # one row for each day
    days = [row.dt for row in report]
    if not days:
        return False
    affected = F.col("dt").isin([day for day in days if day is not None])
    if None in days:
        affected = F.col("dt").isNull() | affected
    kept = ev.where(affected).join(forget, "user_id", "left_anti").select(*ev.columns)
    kept.write.parquet(f"{folder}/kept")
    spark.createDataFrame(report, REPORT).coalesce(1).write.parquet(f"{folder}/report")
    return True


def _replace(spark: SparkSession, events_table: str, location: str, wh: refresh.Warehouse, folder: str, fmt: str) -> None:
    """Replace the affected days of the event table by the stored rows, then their marts."""
    kept = spark.read.schema(spark.table(events_table).schema).parquet(f"{folder}/kept")
    report = spark.read.schema(REPORT).parquet(f"{folder}/report").collect()
    # Put together by day, large days in parts, so that each day gets few files.
    storage.overwrite_present_days(spark, kept.hint("rebalance", "dt"), events_table, location, fmt)
    for row in report:
        if not row.rows_left:
            storage.overwrite_partition(spark, kept.limit(0), events_table, location, _NO_DAY if row.dt is None else row.dt, fmt)
    refresh.replace_days(spark, events_table, wh, sorted(row.dt for row in report if row.dt is not None))


def _delete(spark: SparkSession, folder: str) -> None:
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
    path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)


def erase_users(spark: SparkSession, events_table: str, location: str, wh: refresh.Warehouse, users: DataFrame,
                fmt: str = "parquet") -> DataFrame:
    """Remove every event of ``users`` (user_id) from the event table at ``location`` and mend the marts.

    Returns one row per day that lost events: dt (NULL for those without a day),
    erased_rows, erased_users, rows_left. Days that a broken run had left to do are
    included; its stored rows stay in their folder under ``erasures`` beside the marts.
    """
    storage.recover_partitions(spark, events_table)
    log = f"{wh.root.rstrip('/')}/erasures"
    prepared, finished = (read_written(spark, f"{log}/{step}", _RUN) for step in ("prepared", "finished"))
    done = [row.folder for row in prepared.join(finished, "folder", "left_anti").collect()]
    for folder in done:
        _replace(spark, events_table, location, wh, folder, fmt)
        _note(spark, log, "finished", folder)
    folder = f"{log}/run-{uuid.uuid4().hex}"
    if _prepare(spark, events_table, folder, users):
        _note(spark, log, "prepared", folder)
        _replace(spark, events_table, location, wh, folder, fmt)
        _note(spark, log, "finished", folder)
        _delete(spark, f"{folder}/kept")
        done.append(folder)
    return spark.read.schema(REPORT).parquet(*[f"{d}/report" for d in done]) if done else spark.createDataFrame([], REPORT)
