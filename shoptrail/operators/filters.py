"""Row filters over events and raw records. All are stateless, so they serve batch and streaming."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoptrail import schema
from shoptrail.functions import int64_or_null, strip_control
from shoptrail.operators.params import require_day


def filter_behavior(ev: DataFrame, behavior: str = "pv") -> DataFrame:
    """Keep events whose behaviour equals ``behavior`` exactly (case, blanks and Unicode matter).

    NULL never matches. Rows are unchanged and repeats are kept.
    """
    return ev.where(F.col("behavior") == F.lit(behavior))


def filter_day(ev: DataFrame, day: str = schema.DEFAULT_DAY) -> DataFrame:
    """Keep events landed under ``day`` (the ``dt`` column, not the day of ``ts``).

    The day is validated first. On a day-partitioned table the predicate prunes
    partitions; on Parquet it is pushed into the scan.
    """
    return ev.where(F.col("dt") == F.lit(require_day(day, "day")))


def filter_time_range(records: DataFrame, start: int = schema.SPAN_START, end: int = schema.SPAN_END,
                      ts_col: str = "ts") -> DataFrame:
    """Keep raw records whose text ``ts``, stripped and read as an integer, lies in [start, end].

    Both bounds are kept. Records whose ``ts`` is not an integer are dropped.
    Rows are unchanged (``ts`` is not rewritten).
    """
    ts = int64_or_null(strip_control(ts_col))
    return records.where(ts.between(F.lit(start), F.lit(end)))
