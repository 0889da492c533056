"""Preparation of history exports: clean, profile and sample headerless CSV records.

The history files are the ``*.csv`` files among the raw lines (in-progress
``*.csv.tmp`` copies and live-log segments are not history). A record is
malformed when it has fewer than five fields or its fifth field is not an
integer; cleaning also drops records outside the analysed period. Cleaned
records are written as headerless CSV and read back from there, so sampling
starts from the written files instead of re-parsing the raw lines.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from shoptrail import schema
from shoptrail.functions import epoch_day_text, epoch_hour_label, in_calendar_range, int64_or_null, strip_control
from shoptrail.operators import profile, sampling
from shoptrail.operators.parse import csv_records, well_formed, with_event_second
from shoptrail.sources.csv_files import read_event_csv, write_event_csv


def history_lines(lines: DataFrame) -> DataFrame:
    """Lines of history exports: files whose name ends in '.csv'."""
    return lines.where(F.col("file_name").endswith(".csv"))


def _ts_value():
    return int64_or_null(strip_control("ts"))


def _parsed(lines: DataFrame) -> DataFrame:
    """Every history line as a CSV record; an empty line has zero fields and is malformed."""
    return csv_records(history_lines(lines))


def _kept(start: int, end: int):
    # An integer ts inside [start, end] is also well formed; only the field count remains.
    in_range = _ts_value().between(F.lit(start), F.lit(end))
    return F.coalesce((F.col("n_fields") >= 5) & in_range, F.lit(False))


def cleaned_records(lines: DataFrame, start: int = schema.SPAN_START, end: int = schema.SPAN_END) -> DataFrame:
    """Well-formed history records with ``ts`` in [start, end], as five untouched text fields."""
    return _parsed(lines).where(_kept(start, end)).select(*schema.RAW_FIELDS)


def clean_report(lines: DataFrame, start: int = schema.SPAN_START, end: int = schema.SPAN_END) -> DataFrame:
    """One row: history lines processed (empty and malformed included) and records kept."""
    return _parsed(lines).agg(
        F.count(F.lit(1)).alias("processed"), F.count_if(_kept(start, end)).alias("kept")
    )


@dataclass
class CleanResult:
    """Outcome of a cleaning run: where the CSV went, the records read back, and the counts."""

    path: str
    records: DataFrame
    processed: int
    kept: int


def clean_history_file(spark: SparkSession, lines: DataFrame, out_path: str,
                       start: int = schema.SPAN_START, end: int = schema.SPAN_END) -> CleanResult:
    """Drop malformed and out-of-period records, write the rest as headerless CSV and count both.

    The counts are observed during the write itself, so the lines are read once.
    """
    obs = Observation("clean_history")
    parsed = _parsed(lines).observe(
        obs, F.count(F.lit(1)).alias("processed"), F.count_if(_kept(start, end)).alias("kept")
    )
    write_event_csv(parsed.where(_kept(start, end)), out_path)
    metrics = obs.get
    return CleanResult(out_path, read_event_csv(spark, out_path), int(metrics["processed"]), int(metrics["kept"]))


@dataclass
class FileProfile:
    """Time coverage of event records: per hour, per day and overall."""

    hours: DataFrame
    days: DataFrame
    summary: DataFrame


def profile_event_file(lines: DataFrame) -> FileProfile:
    """Records per UTC hour and day of the history exports, with first and last timestamps.

    Records with fewer than five fields, a non-integer ``ts`` or one outside
    years 0001-9999 are skipped; there is no period filter. The day and overall
    figures are derived from the hourly aggregate, not from another pass.
    """
    ts = _parsed(lines).where(well_formed()).select(_ts_value().alias("ts")).where(in_calendar_range("ts"))
    hours = profile.hour_counts(ts)
    return FileProfile(
        hours=hours.select(
            "hour_start",
            epoch_hour_label("hour_start").alias("hour_label"),
            epoch_day_text("hour_start").alias("day"),
            "n",
        ).orderBy("hour_start"),
        days=profile.days_from_hours(hours),
        summary=profile.summary_from_hours(hours),
    )


@dataclass
class HistorySample:
    """Outcome of sampling: the written sample, the per-hour plan and the size report."""

    path: str
    sample: DataFrame
    hours: DataFrame
    report: DataFrame


def sample_history_by_hour(spark: SparkSession, cleaned_path: str, out_path: str,
                           target: int = sampling.DEFAULT_TARGET, seed: int = sampling.DEFAULT_SEED) -> HistorySample:
    """Draw an hour-stratified sample of cleaned CSV records and write it in hour order.

    ``hours`` has one row per non-empty hour: hour_start, n, base_quota, quota
    (after balancing) and taken = min(quota, n).
    """
    records = with_event_second(read_event_csv(spark, cleaned_path))
    plan = sampling.quota_plan(sampling.hour_counts(records, "_ts"), target, seed)
    sample = sampling.draw_sample(records, plan, seed, "_ts").select(*schema.RAW_FIELDS)
    write_event_csv(sample, out_path, by_hour=True)
    hours = plan.select("hour_start", "n", "base_quota", "quota", F.least("quota", "n").alias("taken"))
    return HistorySample(out_path, read_event_csv(spark, out_path), hours, sampling.sample_report(plan, target))
