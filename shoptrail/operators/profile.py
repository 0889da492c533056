"""Time-coverage profiles of events: totals, first and last instants, rows per UTC day and hour.

Only rows whose ``ts`` names an instant in years 0001-9999 UTC are profiled.
Labels come from epoch arithmetic, so the session time zone never matters.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoptrail.functions import (
    epoch_day_text,
    epoch_hour_label,
    epoch_hour_start,
    epoch_second_label,
    in_calendar_range,
)


def datable(ev: DataFrame, ts_col: str = "ts") -> DataFrame:
    """Rows whose ``ts`` is non-NULL and within years 0001-9999 UTC."""
    return ev.where(in_calendar_range(ts_col))


def profile_time_range(ev: DataFrame, ts_col: str = "ts") -> DataFrame:
    """One row: total, min_ts, max_ts and their UTC 'yyyy-MM-dd HH:mm:ss' labels.

    With no datable row the total is 0 and the rest NULL.
    """
    agg = datable(ev, ts_col).agg(
        F.count(F.lit(1)).alias("total"), F.min(ts_col).alias("min_ts"), F.max(ts_col).alias("max_ts")
    )
    return agg.select(
        "total", "min_ts", "max_ts",
        epoch_second_label("min_ts").alias("min_time"),
        epoch_second_label("max_ts").alias("max_time"),
    )


def profile_daily_counts(ev: DataFrame, ts_col: str = "ts") -> DataFrame:
    """Rows per UTC day of ``ts`` ('yyyy-MM-dd'), ascending by day."""
    return (
        datable(ev, ts_col)
        .groupBy(epoch_day_text(ts_col).alias("day"))
        .agg(F.count(F.lit(1)).alias("n"))
        .orderBy("day")
    )


def hour_counts(ev: DataFrame, ts_col: str = "ts") -> DataFrame:
    """Rows per absolute UTC hour with the hour's first and last ``ts``: (hour_start, n, min_ts, max_ts)."""
    return (
        datable(ev, ts_col)
        .groupBy(epoch_hour_start(ts_col).alias("hour_start"))
        .agg(F.count(F.lit(1)).alias("n"), F.min(ts_col).alias("min_ts"), F.max(ts_col).alias("max_ts"))
    )


def profile_hourly_counts(ev: DataFrame, ts_col: str = "ts") -> DataFrame:
    """Rows per absolute UTC hour, ascending: hour_start, 'yyyy-MM-dd HH:00' label and n."""
    return (
        hour_counts(ev, ts_col)
        .select("hour_start", epoch_hour_label("hour_start").alias("hour_label"), "n")
        .orderBy("hour_start")
    )


def summary_from_hours(hours: DataFrame) -> DataFrame:
    """``profile_time_range`` rebuilt from ``hour_counts`` rows, without another pass over the events."""
    agg = hours.agg(
        F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("total"),
        F.min("min_ts").alias("min_ts"),
        F.max("max_ts").alias("max_ts"),
    )
    return agg.select(
        "total", "min_ts", "max_ts",
        epoch_second_label("min_ts").alias("min_time"),
        epoch_second_label("max_ts").alias("max_time"),
    )


def days_from_hours(hours: DataFrame) -> DataFrame:
    """Rows per UTC day rebuilt from ``hour_counts`` rows, ascending."""
    return (
        hours.groupBy(epoch_day_text("hour_start").alias("day"))
        .agg(F.sum("n").cast("bigint").alias("n"))
        .orderBy("day")
    )
