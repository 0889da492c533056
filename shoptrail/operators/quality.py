"""Data-quality views of the landed table: repeated rows and landing delay per day.

Events carry no id, so a re-delivered copy and a repeated click look the same;
the marts count both. ``repeated_rows_by_day`` shows how many rows of each day
repeat an earlier one, which tells how much a redelivery burst inflates the
counts. ``landing_delay_by_day`` shows how long after its event time each row
landed, which tells how many days back a one-day refresh must reach.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoptrail.functions import in_calendar_range

EVENT_KEY = ["user_id", "product_id", "category_id", "behavior", "ts"]


def repeated_rows_by_day(ev: DataFrame) -> DataFrame:
    """Per landed day: rows, distinct events (NULLs compare equal) and repeated rows.

    The copies of one event are counted by a grouped count (with map-side
    partial aggregation), so a hot repeated event never lands in one task.
    """
    copies = (
        ev.where(F.col("dt").isNotNull())
        .groupBy("dt", *EVENT_KEY)
        .agg(F.count(F.lit(1)).alias("copies"))
    )
    return copies.groupBy("dt").agg(
        F.sum("copies").cast("bigint").alias("rows"),
        F.count(F.lit(1)).alias("distinct_events"),
        F.sum(F.col("copies") - 1).cast("bigint").alias("repeated_rows"),
    )


def landing_delay_by_day(ev: DataFrame, late_after: int = 3600, accuracy: int = 10000) -> DataFrame:
    """Per landed day, for rows whose ``ts`` is a date (years 0001-9999): how long after it they landed.

    Columns: dt, rows, late_rows (landed more than ``late_after`` seconds
    after the event), max_delay and approximate median and 95th-percentile
    delays in seconds (mergeable sketches, so no day is collected in one place).
    """
    delay = F.unix_seconds(F.col("landed_at")) - F.col("ts")
    q = F.percentile_approx("delay", [0.5, 0.95], accuracy)
    return (
        ev.where(F.col("dt").isNotNull() & in_calendar_range("ts"))
        .select("dt", delay.alias("delay"))
        .groupBy("dt")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.count_if(F.col("delay") > F.lit(late_after)).alias("late_rows"),
            F.max("delay").alias("max_delay"),
            q.alias("_q"),
        )
        .select("dt", "rows", "late_rows", "max_delay",
                F.col("_q")[0].alias("p50_delay"), F.col("_q")[1].alias("p95_delay"))
    )


def drop_redeliveries(ev: DataFrame) -> DataFrame:
    """Each event once, as the row that landed first (then the least ``dt``), with its number of ``deliveries``.

    Rows without a user or time cannot be told from other events, so each is
    kept. Copies are folded before the shuffle, so a hot event costs nothing.
    """
    known = F.col("user_id").isNotNull() & F.col("ts").isNotNull()
    order = F.struct(F.col("landed_at").isNull(), F.col("landed_at").alias("landed_at"), F.col("dt").isNull(), F.col("dt").alias("dt"))
    first = ev.where(known).groupBy(*EVENT_KEY).agg(F.min(order).alias("first"), F.count(F.lit(1)).alias("deliveries"))
    columns = [*EVENT_KEY, "dt", "landed_at", "deliveries"]
    return first.select(*EVENT_KEY, "first.dt", "first.landed_at", "deliveries").unionByName(
        ev.where(~known).withColumn("deliveries", F.lit(1).cast("bigint")).select(*columns))
