"""One dashboard load as a single long table.

Panels: the page-view and visitor trend, the newest day's hourly curve, that
day's product and category rankings, the behaviour shares, the funnel stages,
the live metrics and the hot products. Each row is
``(panel, dt, position, label, value)``: ``position`` orders rows inside a
panel, ``label`` names the series point (a day, an hour, an id, a behaviour or
a stage) and ``value`` is the number shown. Every panel is a small query over
the marts or the live tables, so the load is a handful of tiny scans.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoptrail import schema
from shoptrail.functions import utc_text_epoch
from shoptrail.operators import marts, parse, reports

COLUMNS = ["panel", "dt", "position", "label", "value"]


def _rows(df: DataFrame, panel: str, dt, position, label, value) -> DataFrame:
    return df.select(
        F.lit(panel).alias("panel"), dt.cast("string").alias("dt"), position.cast("int").alias("position"),
        label.cast("string").alias("label"), value.cast("double").alias("value"),
    )


def dashboard_snapshot(daily: DataFrame, hourly: DataFrame, funnel: DataFrame, top_products: DataFrame,
                       top_categories: DataFrame, live: DataFrame, hot_scores: DataFrame,
                       hot_top: int = 5) -> DataFrame:
    """All panels of one dashboard load (see module doc)."""
    by_day = Window.orderBy("dt")
    trend = daily.select("dt", "pv", "uv", F.row_number().over(by_day).alias("pos"))
    latest_hours = reports.latest_day_slice(hourly, daily)
    newest = reports.newest_day(daily)
    day_products = top_products.join(F.broadcast(newest), "dt", "left_semi")
    day_categories = top_categories.join(F.broadcast(newest), "dt", "left_semi")
    order = F.array(*[F.lit(b) for b in schema.BEHAVIORS])
    share = reports.report_behavior_share(daily).withColumn("pos", F.array_position(order, F.col("behavior")))
    stages = reports.report_funnel_stages(funnel)
    hot = reports_hot(hot_scores, hot_top)
    parts = [
        _rows(trend, "trend_pv", F.col("dt"), F.col("pos"), F.col("dt"), F.col("pv")),
        _rows(trend, "trend_uv", F.col("dt"), F.col("pos"), F.col("dt"), F.col("uv")),
        _rows(latest_hours, "hourly_pv", F.col("dt"), F.col("hour"), F.col("hour"), F.col("pv")),
        _rows(latest_hours, "hourly_uv", F.col("dt"), F.col("hour"), F.col("hour"), F.col("uv")),
        _rows(day_products, "top_products", F.col("dt"), F.col("product_rank"), F.col("product_id"), F.col("pv")),
        _rows(day_categories, "top_categories", F.col("dt"), F.col("category_rank"), F.col("category_id"), F.col("pv")),
        _rows(share, "behavior_share", F.col("dt"), F.col("pos"), F.col("behavior"), F.col("pct")),
        _rows(stages, "funnel", F.col("dt"), F.col("stage_no"), F.col("stage"), F.col("users")),
        _rows(live, "live", F.lit(None), F.lit(1), F.lit("total_pv"), F.col("total_pv")),
        _rows(live, "live", F.lit(None), F.lit(2), F.lit("minute_pv"), F.col("minute_pv")),
        _rows(live, "live", F.lit(None), F.lit(3), F.lit("minute_uv"), F.col("minute_uv")),
        _rows(hot, "hot_products", F.lit(None), F.col("pos"), F.col("product_id"), F.col("score")),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def reports_hot(scores: DataFrame, top: int) -> DataFrame:
    """The ``top`` best scores with their position."""
    w = Window.orderBy(F.col("score").desc(), F.col("product_id").asc())
    return scores.withColumn("pos", F.row_number().over(w)).where(F.col("pos") <= F.lit(top))


def daily_trend_to_now(daily: DataFrame, records: DataFrame, as_of: str) -> DataFrame:
    """Daily stats of the days before ``as_of`` (UTC text) and, from the topic, of its day so far; by day.

    The running day counts the topic ``records`` that arrived before ``as_of`` and are dated
    to it, typed as the landed table types them, and never what has landed of it. So
    nothing counts twice, and the row is what the day's mart would show at that time.
    """
    today = as_of[:10]
    arrived = records.where(F.col("arrival_ts") < F.timestamp_seconds(F.lit(utc_text_epoch(as_of))))
    events = parse.parse_landed_text(parse.derive_event_date(arrived).where(F.col("dt") == F.lit(today)))
    running = marts.day_daily_stats(events, today).na.fill(0)
    finished = daily.where(F.col("dt") < F.lit(today))
    return finished.withColumn("is_live", F.lit(False)).unionByName(running.withColumn("is_live", F.lit(True))).orderBy("dt")
