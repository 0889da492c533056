"""Mart refresh jobs: rebuild all five marts in full, or replace one day in each.

The marts are day-partitioned ORC tables named ``<prefix>daily_stats``,
``<prefix>hourly_stats``, ``<prefix>funnel_stats``, ``<prefix>top_products``
and ``<prefix>top_categories`` under one warehouse folder.

The full refresh shares work between marts: one per-(day, hour, user)
aggregate of the events feeds the daily, funnel and hourly marts. It is kept
on executor storage (memory, then disk) for those three writes and released
afterwards; it has one row per user and active hour, far fewer than the
events. The two rankings group by other keys and scan the events themselves,
with column pruning, so a full refresh reads the events three times, not five.

Neither job is atomic across the five tables; recovery is to run it again,
which is safe because both jobs are repeatable.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoptrail import schema
from shoptrail.functions import utc_text_epoch
from shoptrail.operators import marts
from shoptrail.operators.filters import filter_day
from shoptrail.operators.params import require_day
from shoptrail.plans import storage

MARTS = ("daily_stats", "hourly_stats", "funnel_stats", "top_products", "top_categories")


@dataclass(frozen=True)
class Warehouse:
    """Where the marts live: a folder and a table-name prefix."""

    root: str
    prefix: str = ""

    def table(self, mart: str) -> str:
        return f"{self.prefix}{mart}"

    def location(self, mart: str) -> str:
        return f"{self.root.rstrip('/')}/{mart}"


def _summary(spark: SparkSession, wh: Warehouse) -> DataFrame:
    """(mart, dt, n_rows) for every mart and day present in it."""
    parts = [
        spark.table(wh.table(m)).groupBy("dt").agg(F.count(F.lit(1)).alias("n_rows")).select(
            F.lit(m).alias("mart"), "dt", "n_rows")
        for m in MARTS
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _one_writer_per_day(mart: DataFrame) -> DataFrame:
    """Route each day's mart rows to one task, so a day partition gets one file.

    A mart holds at most 24 rows per day, so this shuffle is tiny, while
    without it every task would write a small file into every day folder.
    """
    return mart.repartition("dt")


def refresh_all(spark: SparkSession, events_table: str, wh: Warehouse, k: int = schema.TOP_K) -> DataFrame:
    """Discover landed days, then rebuild all five marts in full from the event table.

    Returns (mart, dt, n_rows) for every mart and day written.
    """
    storage.recover_partitions(spark, events_table)
    ev = spark.table(events_table)
    hours = marts.day_hour_user_activity(ev).persist(StorageLevel.MEMORY_AND_DISK)
    totals = marts.day_totals(marts.day_activity_from_hours(hours)).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        results = {
            "daily_stats": marts.daily_from_totals(totals),
            "funnel_stats": marts.funnel_from_totals(totals),
            "hourly_stats": marts.hourly_from_activity(hours),
            "top_products": marts.top_products(ev, k),
            "top_categories": marts.top_categories(ev, k),
        }
        for mart, df in results.items():
            storage.overwrite_table(spark, _one_writer_per_day(df), wh.table(mart), wh.location(mart))
    finally:
        totals.unpersist()
        hours.unpersist()
    return _summary(spark, wh)


def refresh_day(spark: SparkSession, events_table: str, wh: Warehouse, day: str,
                k: int = schema.TOP_K) -> DataFrame:
    """Replace partition ``day`` of all five marts from the events landed under that day.

    The day is validated before anything is written. An empty day still
    replaces the partition: the daily and funnel marts get their one row of
    zeros, the other three lose the day. Returns (mart, dt, n_rows), 0 allowed.
    """
    day = require_day(day, "day")
    storage.recover_partitions(spark, events_table)
    ev = spark.table(events_table)
    hours = marts.day_hour_user_activity(filter_day(ev, day)).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        activity = marts.day_activity_from_hours(hours)
        results = {
            "daily_stats": marts.day_daily_from_activity(activity, day),
            "funnel_stats": marts.day_funnel_from_activity(activity, day),
            "hourly_stats": marts.hourly_from_activity(hours),
            "top_products": marts.day_top_products(ev, day, k),
            "top_categories": marts.day_top_categories(ev, day, k),
        }
        for mart, df in results.items():
            storage.overwrite_day(spark, df.coalesce(1), wh.table(mart), wh.location(mart), day)
    finally:
        hours.unpersist()
    counts = [
        spark.table(wh.table(m)).where(F.col("dt") == F.lit(day)).agg(F.count(F.lit(1)).alias("n_rows"))
        .select(F.lit(m).alias("mart"), F.lit(day).alias("dt"), "n_rows")
        for m in MARTS
    ]
    out = counts[0]
    for c in counts[1:]:
        out = out.unionByName(c)
    return out


def days_to_refresh(ev: DataFrame, since: str = "2017-12-03 00:00:00") -> DataFrame:
    """Landed days that received rows after ``since`` (UTC): dt, late_rows, last_landed_at.

    These are the days a one-day refresh must rebuild after the last full one.
    """
    cutoff = F.timestamp_seconds(F.lit(utc_text_epoch(since)))
    return (
        ev.where(F.col("dt").isNotNull() & (F.col("landed_at") > cutoff))
        .groupBy("dt")
        .agg(F.count(F.lit(1)).alias("late_rows"), F.max("landed_at").alias("last_landed_at"))
    )


def refresh_days(spark: SparkSession, events_table: str, wh: Warehouse, days: list[str],
                 k: int = schema.TOP_K) -> DataFrame:
    """Replace the given days, each of which has landed rows, in all five marts.

    For days with rows the grouped marts equal the one-day forms, so each mart
    is computed once over just those days and written with one dynamic
    partition overwrite; a given day missing from a mart's result (a day
    without views has no ranking rows) is cleared explicitly. Five writes in
    all instead of five per day. Returns (mart, dt, n_rows) for the days given.
    """
    return replace_days(spark, events_table, wh, sorted({require_day(d, "day") for d in days}), k)


def replace_days(spark: SparkSession, events_table: str, wh: Warehouse, days: list[str], k: int = schema.TOP_K) -> DataFrame:
    """``refresh_days`` for day folders as the table holds them, calendar days or not; one left without rows loses its mart rows."""
    if not days:
        return spark.createDataFrame([], "mart string, dt string, n_rows bigint")
    storage.recover_partitions(spark, events_table)
    ev = spark.table(events_table).where(F.col("dt").isin(*days))
    hours = marts.day_hour_user_activity(ev).persist(StorageLevel.MEMORY_AND_DISK)
    totals = marts.day_totals(marts.day_activity_from_hours(hours)).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        results = {
            "daily_stats": marts.daily_from_totals(totals),
            "funnel_stats": marts.funnel_from_totals(totals),
            "hourly_stats": marts.hourly_from_activity(hours),
            "top_products": marts.top_products(ev, k),
            "top_categories": marts.top_categories(ev, k),
        }
        for mart, df in results.items():
            written = _one_writer_per_day(df).persist(StorageLevel.MEMORY_AND_DISK)
            try:
                storage.overwrite_present_days(spark, written, wh.table(mart), wh.location(mart))
                present = {r.dt for r in written.select("dt").distinct().collect()}
                for day in days:
                    if day not in present:
                        storage.overwrite_partition(spark, written.limit(0), wh.table(mart), wh.location(mart), day)
            finally:
                written.unpersist()
    finally:
        totals.unpersist()
        hours.unpersist()
    counts = [
        spark.table(wh.table(m)).where(F.col("dt").isin(*days)).groupBy("dt").agg(F.count(F.lit(1)).alias("n_rows"))
        .select(F.lit(m).alias("mart"), "dt", "n_rows")
        for m in MARTS
    ]
    out = counts[0]
    for c in counts[1:]:
        out = out.unionByName(c)
    return out


def refresh_late_days(spark: SparkSession, events_table: str, wh: Warehouse,
                      since: str = "2017-12-03 00:00:00", k: int = schema.TOP_K) -> DataFrame:
    """Replace every day that received rows after ``since`` (UTC) in all five marts.

    The list of days is one row per day folder, small enough to bring to the
    Spark driver; a folder that is no calendar day is refreshed like the others. Returns (mart, dt, n_rows) for the days replaced.
    """
    storage.recover_partitions(spark, events_table)
    late = [r.dt for r in days_to_refresh(spark.table(events_table), since).select("dt").collect()]
    return replace_days(spark, events_table, wh, sorted(set(late)), k)


def main(argv: list[str] | None = None) -> int:
    """``python -m shoptrail.plans.refresh --table T --warehouse W [--day D] [--prefix P]``.

    Rebuilds all five marts from the day-partitioned event table ``T`` into the
    warehouse folder ``W``, or only day ``D`` when given, and prints the rows
    written per mart and day.
    """
    import argparse

    from shoptrail.session import build_session

    parser = argparse.ArgumentParser(prog="python -m shoptrail.plans.refresh")
    parser.add_argument("--table", required=True, help="day-partitioned event table in the catalog")
    parser.add_argument("--warehouse", required=True, help="folder holding the mart tables")
    parser.add_argument("--prefix", default="", help="prefix of the mart table names")
    parser.add_argument("--day", help="replace only this yyyy-MM-dd day")
    parser.add_argument("--master", help="Spark master, when not set by spark-submit")
    args = parser.parse_args(argv)
    if args.day is not None:
        require_day(args.day, "day")
    spark = build_session("shoptrail-refresh", master=args.master)
    wh = Warehouse(args.warehouse, args.prefix)
    if args.day is None:
        result = refresh_all(spark, args.table, wh)
    else:
        result = refresh_day(spark, args.table, wh, args.day)
    for row in result.orderBy("mart", "dt").toLocalIterator():
        print(row.mart, row.dt, row.n_rows)
    return 0


if __name__ == "__main__":
    raise SystemExit(main())
