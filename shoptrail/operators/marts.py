"""The five result tables ("marts") and their one-day forms.

Grain and meaning:

* ``daily_stats``: per landed day, all events (``pv``), distinct users (``uv``)
  and a count per known behaviour. An unknown behaviour counts in ``pv`` and
  ``uv`` only.
* ``hourly_stats``: per landed day and UTC hour of ``ts``, events and users.
* ``funnel_stats``: per day, distinct viewers, cart adders and buyers with two
  ratios. The stages are independent user sets, so a ratio can exceed 1.
* ``top_products`` / ``top_categories``: per day the k most viewed items.

The day is always ``dt`` as landed. Distinct counts are exact. They are built
from a per-(day, user) pre-aggregation: map-side partial aggregation collapses
hot users and hot days before the shuffle, and a job that builds several marts
can share that one aggregate.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoptrail import schema
from shoptrail.functions import epoch_hour_of_day, half_up_ratio
from shoptrail.operators.filters import filter_day
from shoptrail.operators.params import require_day, require_positive

DAILY_COLUMNS = ["dt", "pv", "uv", "pv_count", "buy_count", "cart_count", "fav_count"]
HOURLY_COLUMNS = ["dt", "hour", "pv", "uv"]
FUNNEL_COLUMNS = ["dt", "pv_uv", "cart_uv", "buy_uv", "pv_to_cart_rate", "cart_to_buy_rate"]


def _is(behavior: str):
    return F.col("behavior") == F.lit(behavior)


def day_user_activity(ev: DataFrame) -> DataFrame:
    """Per (dt, user_id): rows and rows of each known behaviour; NULL users form their own group.

    Rows with NULL ``dt`` are dropped. This is the shared first stage of
    ``daily_stats`` and ``funnel_stats``.
    """
    return (
        ev.where(F.col("dt").isNotNull())
        .groupBy("dt", "user_id")
        .agg(
            F.count(F.lit(1)).alias("n"),
            *[F.count_if(_is(b)).alias(f"n_{b}") for b in schema.BEHAVIORS],
        )
    )


def day_hour_user_activity(ev: DataFrame) -> DataFrame:
    """Per (dt, UTC hour of ts, user_id): rows and rows of each known behaviour.

    ``hour`` is NULL for rows without ``ts``. Rolling it up over hours gives
    ``day_user_activity``, and over users gives ``hourly_stats``, so one pass
    over the events feeds three marts.
    """
    return (
        ev.where(F.col("dt").isNotNull())
        .groupBy("dt", F.when(F.col("ts").isNotNull(), epoch_hour_of_day("ts")).alias("hour"), "user_id")
        .agg(
            F.count(F.lit(1)).alias("n"),
            *[F.count_if(_is(b)).alias(f"n_{b}") for b in schema.BEHAVIORS],
        )
    )


def day_activity_from_hours(hour_activity: DataFrame) -> DataFrame:
    """``day_user_activity`` rows rolled up from ``day_hour_user_activity`` rows."""
    return hour_activity.groupBy("dt", "user_id").agg(
        F.sum("n").cast("bigint").alias("n"),
        *[F.sum(f"n_{b}").cast("bigint").alias(f"n_{b}") for b in schema.BEHAVIORS],
    )


def hourly_from_activity(hour_activity: DataFrame) -> DataFrame:
    """``hourly_stats`` rolled up from ``day_hour_user_activity`` rows."""
    return (
        hour_activity.where(F.col("hour").isNotNull())
        .groupBy("dt", "hour")
        .agg(F.sum("n").cast("bigint").alias("pv"), F.count("user_id").alias("uv"))
        .select(*HOURLY_COLUMNS)
    )


def day_totals(activity: DataFrame) -> DataFrame:
    """One row per day with the figures of both ``daily_stats`` and ``funnel_stats``, from ``day_user_activity`` rows."""
    return activity.groupBy("dt").agg(*_daily_counts(), *_funnel_counts())


def _daily_counts():
    return [
        F.sum("n").alias("pv"),
        F.count("user_id").alias("uv"),
        *[F.sum(f"n_{b}").alias(f"{b}_count") for b in schema.BEHAVIORS],
    ]


def daily_from_activity(activity: DataFrame) -> DataFrame:
    """``daily_stats`` from ``day_user_activity`` rows."""
    return daily_from_totals(activity.groupBy("dt").agg(*_daily_counts()))


def daily_from_totals(totals: DataFrame) -> DataFrame:
    """``daily_stats`` from ``day_totals`` rows."""
    return totals.select(*DAILY_COLUMNS)


def daily_stats(ev: DataFrame) -> DataFrame:
    """Per landed day: events, distinct non-NULL users and the count of each known behaviour."""
    return daily_from_activity(day_user_activity(ev))


def _funnel_counts():
    known = F.col("user_id").isNotNull()
    return [
        F.count_if(known & (F.col("n_pv") > 0)).alias("pv_uv"),
        F.count_if(known & (F.col("n_cart") > 0)).alias("cart_uv"),
        F.count_if(known & (F.col("n_buy") > 0)).alias("buy_uv"),
    ]


def funnel_from_totals(totals: DataFrame) -> DataFrame:
    """``funnel_stats`` from ``day_totals`` rows."""
    return totals.select(
        "dt", "pv_uv", "cart_uv", "buy_uv",
        half_up_ratio("cart_uv", "pv_uv", 4).alias("pv_to_cart_rate"),
        half_up_ratio("buy_uv", "cart_uv", 4).alias("cart_to_buy_rate"),
    )


def funnel_from_activity(activity: DataFrame) -> DataFrame:
    """``funnel_stats`` from ``day_user_activity`` rows."""
    return funnel_from_totals(activity.groupBy("dt").agg(*_funnel_counts()))


def funnel_stats(ev: DataFrame) -> DataFrame:
    """Per landed day: distinct viewers, cart adders and buyers with cart/view and buy/cart ratios.

    Ratios are rounded half up to four places on the exact quotient and are
    NULL when the denominator is 0. A day with none of the three behaviours
    still has a row of zeros.
    """
    return funnel_from_activity(day_user_activity(ev))


def hourly_stats(ev: DataFrame) -> DataFrame:
    """Per landed day and UTC hour of ``ts`` (0-23): events and distinct non-NULL users.

    Rows with NULL ``dt`` or NULL ``ts`` are skipped; empty hours have no row.
    """
    per_user = (
        ev.where(F.col("dt").isNotNull() & F.col("ts").isNotNull())
        .groupBy("dt", epoch_hour_of_day("ts").alias("hour"), "user_id")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    return per_user.groupBy("dt", "hour").agg(F.sum("n").alias("pv"), F.count("user_id").alias("uv")) \
        .select(*HOURLY_COLUMNS)


def _top_viewed(ev: DataFrame, key: str, rank_col: str, k: int) -> DataFrame:
    k = require_positive(k, "k")
    counts = (
        ev.where(F.col("dt").isNotNull() & F.col(key).isNotNull() & (F.col("behavior") == F.lit("pv")))
        .groupBy("dt", key)
        .agg(F.count(F.lit(1)).alias("pv"))
    )
    # A literal rank bound lets Spark insert a partial WindowGroupLimit before the
    # shuffle by day, so each task ships at most k rows per day.
    w = Window.partitionBy("dt").orderBy(F.col("pv").desc(), F.col(key).asc())
    return (
        counts.withColumn(rank_col, F.row_number().over(w))
        .where(F.col(rank_col) <= F.lit(k))
        .select(key, "pv", F.col(rank_col).cast("int").alias(rank_col), "dt")
    )


def top_products(ev: DataFrame, k: int = schema.TOP_K) -> DataFrame:
    """Per landed day, the k products with most 'pv' events; ties by lower product_id."""
    return _top_viewed(ev, "product_id", "product_rank", k)


def top_categories(ev: DataFrame, k: int = schema.TOP_K) -> DataFrame:
    """Per landed day, the k categories with most 'pv' events, from each row's own category_id."""
    return _top_viewed(ev, "category_id", "category_rank", k)


# One-day forms, used by the single-day refresh. They read only the named day,
# which prunes partitions of a day-partitioned table.

def day_daily_stats(ev: DataFrame, day: str = schema.DEFAULT_DAY) -> DataFrame:
    """``daily_stats`` for one day as exactly one row.

    An empty day gives ``pv = uv = 0`` and NULL behaviour counts.
    """
    day = require_day(day, "day")
    return day_daily_from_activity(day_user_activity(filter_day(ev, day)), day)


def day_daily_from_activity(activity: DataFrame, day: str) -> DataFrame:
    """``day_daily_stats`` from the ``day_user_activity`` rows of the day."""
    return activity.agg(
        F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("pv"),
        F.count("user_id").alias("uv"),
        *[F.sum(f"n_{b}").alias(f"{b}_count") for b in schema.BEHAVIORS],
    ).select(F.lit(day).alias("dt"), *DAILY_COLUMNS[1:])


def day_funnel_stats(ev: DataFrame, day: str = schema.DEFAULT_DAY) -> DataFrame:
    """``funnel_stats`` for one day as exactly one row; an empty day gives zeros and NULL rates."""
    day = require_day(day, "day")
    return day_funnel_from_activity(day_user_activity(filter_day(ev, day)), day)


def day_funnel_from_activity(activity: DataFrame, day: str) -> DataFrame:
    """``day_funnel_stats`` from the ``day_user_activity`` rows of the day."""
    return funnel_from_totals(activity.agg(*_funnel_counts()).withColumn("dt", F.lit(day)))


def day_hourly_stats(ev: DataFrame, day: str = schema.DEFAULT_DAY) -> DataFrame:
    """``hourly_stats`` rows of one day; none for an empty day."""
    return hourly_stats(filter_day(ev, require_day(day, "day")))


def day_top_products(ev: DataFrame, day: str = schema.DEFAULT_DAY, k: int = schema.TOP_K) -> DataFrame:
    """The k most viewed products of one day; none for a day without views."""
    return top_products(filter_day(ev, require_day(day, "day")), k)


def day_top_categories(ev: DataFrame, day: str = schema.DEFAULT_DAY, k: int = schema.TOP_K) -> DataFrame:
    """The k most viewed categories of one day; none for a day without views."""
    return top_categories(filter_day(ev, require_day(day, "day")), k)
