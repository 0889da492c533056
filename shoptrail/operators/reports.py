"""Report queries over the marts, as the dashboard and the report endpoints ask for them.

Parameters are validated before planning and enter the plan only as typed
literals. Rankings break ties by ascending id (and by day first where days mix).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoptrail import schema
from shoptrail.functions import half_up_ratio
from shoptrail.operators.params import require_day, require_positive


def report_daily(daily: DataFrame) -> DataFrame:
    """Daily stats in date order (the page-view and visitor trend)."""
    return daily.orderBy("dt")


def report_hourly(hourly: DataFrame, date: str | None = None) -> DataFrame:
    """Hourly stats ordered by day and hour, for one validated day or for all days."""
    if date is not None:
        hourly = hourly.where(F.col("dt") == F.lit(require_day(date, "date")))
    return hourly.orderBy("dt", "hour")


def report_funnel(funnel: DataFrame) -> DataFrame:
    """Funnel rows in date order, NULL rates kept."""
    return funnel.orderBy("dt")


def _report_top(mart: DataFrame, key: str, date: str, top: int) -> DataFrame:
    day = require_day(date, "date")
    top = require_positive(top, "top")
    return (
        mart.where(F.col("dt") == F.lit(day))
        .orderBy(F.col("pv").desc(), F.col(key).asc())
        .limit(top)
        .select(key, "pv")
    )


def report_top_products(top_mart: DataFrame, date: str = schema.DEFAULT_DAY, top: int = schema.TOP_K) -> DataFrame:
    """One day's stored product ranking: (product_id, pv), at most ``top`` rows, best first."""
    return _report_top(top_mart, "product_id", date, top)


def report_top_categories(top_mart: DataFrame, date: str = schema.DEFAULT_DAY, top: int = schema.TOP_K) -> DataFrame:
    """One day's stored category ranking: (category_id, pv), at most ``top`` rows, best first."""
    return _report_top(top_mart, "category_id", date, top)


def _report_best_days(mart: DataFrame, key: str, limit: int) -> DataFrame:
    limit = require_positive(limit, "limit")
    return mart.orderBy(F.col("pv").desc(), F.col("dt").asc(), F.col(key).asc()).limit(limit)


def report_best_product_days(top_mart: DataFrame, limit: int = schema.TOP_K) -> DataFrame:
    """The best stored (product, day) rows across all days; a product may repeat."""
    return _report_best_days(top_mart, "product_id", limit)


def report_best_category_days(top_mart: DataFrame, limit: int = schema.TOP_K) -> DataFrame:
    """The best stored (category, day) rows across all days; a category may repeat."""
    return _report_best_days(top_mart, "category_id", limit)


def newest_day(mart: DataFrame) -> DataFrame:
    """One row (dt) with the greatest day of a mart as text; no row when the mart is empty."""
    return mart.agg(F.max("dt").alias("dt")).where(F.col("dt").isNotNull())


def latest_day_slice(mart: DataFrame, daily: DataFrame) -> DataFrame:
    """The rows of ``mart`` on the newest day of ``daily``; empty when ``daily`` is.

    The newest day is a single-row aggregate, so broadcasting it is always safe.
    """
    return mart.join(F.broadcast(newest_day(daily)), "dt", "left_semi")


def _newest_row(mart: DataFrame) -> DataFrame:
    """The row of the greatest day of a mart with one row per day, found in one pass over it."""
    return mart.where(F.col("dt").isNotNull()).orderBy(F.desc("dt")).limit(1)


def report_behavior_share(daily: DataFrame) -> DataFrame:
    """The newest day's four behaviour counts as rows, with each one's share of their sum.

    ``pct`` is ``100 * n / (pv_count + buy_count + cart_count + fav_count)``
    rounded half up to two places, NULL when the sum is 0.
    """
    latest = _newest_row(daily)
    base = sum((F.col(f"{b}_count") for b in schema.BEHAVIORS), F.lit(0))
    long = latest.withColumn("_base", base).select(
        "dt", "_base",
        F.explode(F.array(*[
            F.struct(F.lit(i).alias("ord"), F.lit(b).alias("behavior"), F.col(f"{b}_count").alias("n"))
            for i, b in enumerate(schema.BEHAVIORS)
        ])).alias("s"),
    )
    return long.orderBy("s.ord").select(
        "dt", "s.behavior", F.col("s.n").cast("bigint").alias("n"),
        half_up_ratio(F.col("s.n"), F.col("_base"), 2, scale=100).alias("pct"),
    )


def report_funnel_stages(funnel: DataFrame) -> DataFrame:
    """The newest funnel day as three rows: (1, 'pv', viewers), (2, 'cart', ...), (3, 'buy', ...)."""
    latest = _newest_row(funnel)
    stages = [(1, "pv", "pv_uv"), (2, "cart", "cart_uv"), (3, "buy", "buy_uv")]
    long = latest.select(
        "dt",
        F.explode(F.array(*[
            F.struct(F.lit(no).alias("stage_no"), F.lit(name).alias("stage"), F.col(c).alias("users"))
            for no, name, c in stages
        ])).alias("s"),
    )
    return long.select(
        "dt", F.col("s.stage_no").cast("int").alias("stage_no"), "s.stage",
        F.col("s.users").cast("bigint").alias("users"),
    ).orderBy("stage_no")
