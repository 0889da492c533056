"""How users move through the shop: visits, return days and the steps before a purchase.

All jobs read the events of the analysed period (``schema.SPAN_START`` to
``SPAN_END``) by their own time, whatever day they landed under. Repeated rows
are folded into counts before a user's events are put together, except for the
visits of users with no more events than one task can well sort.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.window import WindowSpec

from shoptrail import schema
from shoptrail.functions import half_up_ratio
from shoptrail.operators.params import require_positive

_DAY = 86_400
_HOUR = 3_600
_KINDS = {"views": "pv", "carts": "cart", "favs": "fav", "buys": "buy"}
# A person would have to act every seven seconds, day and night, to make so many events in the period.
_BUSY = 100_000
_MOST_BUSY = 1_000


def _in_period(ev: DataFrame) -> DataFrame:
    return ev.where(F.col("user_id").isNotNull() & F.col("ts").between(schema.SPAN_START, schema.SPAN_END))


def _opened_by(rows: DataFrame, group: WindowSpec, start: str, end: str, gap: int, name: str) -> DataFrame:
    """Add to each row, as ``name``, the start of the first one before it with no silence over ``gap`` seconds since."""
    order = group.orderBy(start)
    before = F.lag(end).over(order)
    opened = F.when(before.isNull() | (F.col(start) - before > gap), F.col(start))
    so_far = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return rows.withColumn("opened", opened).withColumn(name, F.last("opened", ignorenulls=True).over(so_far)).drop("opened")


def _busiest(events: DataFrame) -> DataFrame:
    """Users with more events than a person makes, such as crawlers; no more than ``_MOST_BUSY``, so that the list stays short.

    Any other user then has less than a thousandth of all events, or fewer than a person can make.
    """
    busy = events.groupBy("user_id").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > _BUSY)
    return busy.orderBy(F.desc("n"), "user_id").limit(_MOST_BUSY).select("user_id")


def user_visits(ev: DataFrame, gap: int = 1800) -> DataFrame:
    """One row per visit: a user's events with no more than ``gap`` seconds between one and the next.

    The events of a user are put in order in one task, so that they are shuffled
    once. Only those of the busiest users are spread over tasks by the hour.
    """
    gap = require_positive(gap, "gap")
    events = _in_period(ev).select("user_id", "ts", "product_id", "behavior")
    busiest = F.broadcast(_busiest(events))
    in_visits = _opened_by(events.join(busiest, "user_id", "left_anti"), Window.partitionBy("user_id"), "ts", "ts", gap, "visit_start")
    # Sorted rows are summed up as they pass, while groupBy would hold every visit and product of a task in memory.
    visit = Window.partitionBy("user_id", "visit_start")
    by_product = visit.orderBy(F.desc_nulls_last("product_id"))
    ranked = in_visits.withColumns({"row": F.row_number().over(by_product), "product": F.dense_rank().over(by_product)})
    visits = ranked.select(
        "row", "user_id", "visit_start", F.max("ts").over(visit).alias("visit_end"), F.count(F.lit(1)).over(visit).alias("events"),
        F.coalesce(F.max(F.when(F.col("product_id").isNotNull(), F.col("product"))).over(visit), F.lit(0)).cast("bigint").alias("products"),
        *[F.count_if(F.col("behavior") == b).over(visit).alias(name) for name, b in _KINDS.items()],
    ).where("row = 1").drop("row")
    return visits.unionByName(_visits_by_hour(events.join(busiest, "user_id", "left_semi"), gap))


def _visits_by_hour(events: DataFrame, gap: int) -> DataFrame:
    """The visits of very active users, whose events are spread over tasks.

    Visits are first found within each hour. Those of one user are then put in
    order and joined where one goes on in the next hour; they are bounded by the
    length of the period.
    """
    seconds = events.groupBy("user_id", "ts", "product_id").agg(
        F.count(F.lit(1)).alias("events"), *[F.count_if(F.col("behavior") == b).alias(name) for name, b in _KINDS.items()])
    in_hour = seconds.withColumn("hour", F.floor(F.col("ts") / _HOUR))
    parts = _opened_by(in_hour, Window.partitionBy("user_id", "hour"), "ts", "ts", gap, "part_start")
    counts = [F.sum(c).cast("bigint").alias(c) for c in ("events", *_KINDS)]
    per_product = parts.groupBy("user_id", "part_start", "product_id").agg(F.max("ts").alias("part_end"), *counts)

    ends = parts.groupBy("user_id", "part_start").agg(F.max("ts").alias("part_end"))
    visits = _opened_by(ends, Window.partitionBy("user_id"), "part_start", "part_end", gap, "visit_start").drop("part_end")
    per_product = per_product.join(visits, ["user_id", "part_start"]).groupBy("user_id", "visit_start", "product_id").agg(
        F.max("part_end").alias("visit_end"), *counts)
    return per_product.groupBy("user_id", "visit_start").agg(
        F.max("visit_end").alias("visit_end"), F.count("product_id").alias("products"), *counts,
    ).select("user_id", "visit_start", "visit_end", "events", "products", *_KINDS)


def user_retention(ev: DataFrame) -> DataFrame:
    """Per day of first appearance and later day of the period: users, those active again, and their share in percent."""
    days = _in_period(ev).select("user_id", F.floor(F.col("ts") / _DAY).cast("int").alias("day")).distinct()
    # A user has at most one entry per day of the period.
    users = days.groupBy("user_id").agg(F.collect_set("day").alias("days"))
    active = (users.select(F.array_min("days").alias("first_day"), F.explode("days").alias("day"))
              .groupBy("first_day", "day").agg(F.count(F.lit(1)).alias("active")))
    last_day = schema.SPAN_END // _DAY
    grid = active.where("day = first_day").select(
        "first_day", F.col("active").alias("cohort_users"), F.explode(F.sequence("first_day", F.lit(last_day))).alias("day"))
    back = F.coalesce("active", F.lit(0))
    return grid.join(active, ["first_day", "day"], "left").select(
        F.date_from_unix_date("first_day").cast("string").alias("cohort_day"), (F.col("day") - F.col("first_day")).alias("day_offset"),
        "cohort_users", back.alias("active_users"), half_up_ratio(back, F.col("cohort_users"), 2, scale=100).alias("retention_pct"))


def purchase_paths(ev: DataFrame) -> DataFrame:
    """What buyers did with a product up to first buying it: purchases and mean seconds per combination of steps."""
    first = {b: F.min(F.when(F.col("behavior") == b, F.col("ts"))).alias(b) for b in schema.BEHAVIORS}
    pairs = _in_period(ev).where(F.col("product_id").isNotNull() & F.col("behavior").isin(*schema.BEHAVIORS))
    bought = pairs.groupBy("user_id", "product_id").agg(*first.values()).where(F.col("buy").isNotNull())
    steps = {"viewed": "pv", "carted": "cart", "faved": "fav"}
    flags = [F.coalesce(F.col(b) <= F.col("buy"), F.lit(False)).alias(name) for name, b in steps.items()]
    started = F.least("pv", "cart", "fav")
    waited = F.when(started <= F.col("buy"), F.col("buy") - started)
    return bought.select(*flags, waited.alias("waited")).groupBy(*steps).agg(
        F.count(F.lit(1)).alias("purchases"), F.avg("waited").alias("avg_seconds"))
