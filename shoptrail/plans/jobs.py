"""One function per query, each taking a session and the folder holding the tables.

Every job reads the stored tables (``landed_events``, ``behavior_lines``,
``topic_records``, ``report_requests``) and applies the library with its default
parameters, so its work grows with the tables. Jobs that write put their output
in a fresh folder under the session's shared checkpoint folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoptrail import schema
from shoptrail.operators import (baskets, buyers, filters, journeys, marts, parse, profile, quality, recommendations, reports, requests,
                                 sampling)
from shoptrail.plans import cleaning, dashboard, reconcile, refresh, storage
from shoptrail.session import fresh_folder, unique_name
from shoptrail.sources import csv_files, tables, topic
from shoptrail.streaming import carts, compaction, ingest, landing, live, sinks


def daily_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Per landed day: events, distinct users and the four behaviour counts."""
    return marts.daily_stats(tables.landed_events(spark, folder))


def hourly_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Per landed day and UTC hour: events and distinct users."""
    return marts.hourly_stats(tables.landed_events(spark, folder))


def funnel_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Per landed day: viewers, cart adders, buyers and the two ratios."""
    return marts.funnel_stats(tables.landed_events(spark, folder))


def top_products(spark: SparkSession, folder: str) -> DataFrame:
    """Per landed day, the ten most viewed products."""
    return marts.top_products(tables.landed_events(spark, folder))


def top_categories(spark: SparkSession, folder: str) -> DataFrame:
    """Per landed day, the ten most viewed categories."""
    return marts.top_categories(tables.landed_events(spark, folder))


def day_daily_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Daily stats of the default day as exactly one row."""
    return marts.day_daily_stats(tables.landed_events(spark, folder))


def day_hourly_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Hourly stats of the default day."""
    return marts.day_hourly_stats(tables.landed_events(spark, folder))


def day_funnel_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Funnel stats of the default day as exactly one row."""
    return marts.day_funnel_stats(tables.landed_events(spark, folder))


def day_top_products(spark: SparkSession, folder: str) -> DataFrame:
    """The ten most viewed products of the default day."""
    return marts.day_top_products(tables.landed_events(spark, folder))


def day_top_categories(spark: SparkSession, folder: str) -> DataFrame:
    """The ten most viewed categories of the default day."""
    return marts.day_top_categories(tables.landed_events(spark, folder))


# Filters and raw-line parsing ------------------------------------------------

def filter_behavior(spark: SparkSession, folder: str) -> DataFrame:
    """Landed events whose behaviour is exactly 'pv'."""
    return filters.filter_behavior(tables.landed_events(spark, folder))


def filter_day(spark: SparkSession, folder: str) -> DataFrame:
    """Landed events under the default day folder."""
    return filters.filter_day(tables.landed_events(spark, folder))


def scan_event_csv(spark: SparkSession, folder: str) -> DataFrame:
    """Every non-empty raw line as a CSV record: n_fields and five text fields."""
    return parse.scan_event_csv(tables.behavior_lines(spark, folder))


def drop_malformed_rows(spark: SparkSession, folder: str) -> DataFrame:
    """CSV records with at least five fields and an integer ``ts``."""
    return parse.drop_malformed_rows(parse.scan_event_csv(tables.behavior_lines(spark, folder))).drop("n_fields")


def filter_time_range(spark: SparkSession, folder: str) -> DataFrame:
    """Well-formed CSV records whose ``ts`` lies in the analysed period."""
    return filters.filter_time_range(drop_malformed_rows(spark, folder))


def drop_blank_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Raw lines that hold some character other than ASCII blanks."""
    return parse.drop_blank_lines(tables.behavior_lines(spark, folder))


def derive_event_date(spark: SparkSession, folder: str) -> DataFrame:
    """Each topic record's line with the UTC date of its fifth field (NULL when undatable)."""
    return parse.derive_event_date(tables.topic_records(spark, folder), keep=("topic_partition", "record_offset"))


def quarantine_bad_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Undatable topic records with the reason, written as a quarantine table and read back."""
    bad = parse.quarantine_bad_lines(tables.topic_records(spark, folder), keep=("topic_partition", "record_offset"))
    path = fresh_folder(spark, "quarantine")
    bad.write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


def parse_event_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Typed events from topic records as the live job parses them, bad lines dropped."""
    return parse.parse_event_lines(
        tables.topic_records(spark, folder), keep=("topic_partition", "record_offset", "arrival_ts"))


# History preparation ------------------------------------------------------------

def clean_history_file(spark: SparkSession, folder: str) -> DataFrame:
    """Cleaned history records, written as headerless CSV and read back."""
    return cleaning.clean_history_file(spark, tables.behavior_lines(spark, folder), fresh_folder(spark, "clean")).records


def clean_report(spark: SparkSession, folder: str) -> DataFrame:
    """History lines processed and records kept by cleaning."""
    return cleaning.clean_report(tables.behavior_lines(spark, folder))


def write_event_csv(spark: SparkSession, folder: str) -> DataFrame:
    """Cleaned records written as headerless CSV in hour order, read back from the files."""
    path = fresh_folder(spark, "event-csv")
    csv_files.write_event_csv(cleaning.cleaned_records(tables.behavior_lines(spark, folder)), path, by_hour=True)
    return csv_files.read_event_csv(spark, path)


def profile_event_file(spark: SparkSession, folder: str) -> DataFrame:
    """Records per UTC hour of the history exports, with the hour's day."""
    return cleaning.profile_event_file(tables.behavior_lines(spark, folder)).hours


def sample_history_by_hour(spark: SparkSession, folder: str) -> DataFrame:
    """Per-hour plan of an hour-stratified sample of the cleaned history, which is written in hour order."""
    cleaned = cleaning.clean_history_file(spark, tables.behavior_lines(spark, folder), fresh_folder(spark, "clean"))
    return cleaning.sample_history_by_hour(spark, cleaned.path, fresh_folder(spark, "sample")).hours


def profile_time_range(spark: SparkSession, folder: str) -> DataFrame:
    """Count and first and last ``ts`` of the landed events."""
    return profile.profile_time_range(tables.landed_events(spark, folder))


def profile_daily_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Landed events per UTC day of ``ts``."""
    return profile.profile_daily_counts(tables.landed_events(spark, folder))


def profile_hourly_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Landed events per absolute UTC hour of ``ts``."""
    return profile.profile_hourly_counts(tables.landed_events(spark, folder))


def _in_period(spark: SparkSession, folder: str) -> DataFrame:
    ev = tables.landed_events(spark, folder)
    return ev.where(F.col("ts").between(F.lit(schema.SPAN_START), F.lit(schema.SPAN_END)))


def sample_quota(spark: SparkSession, folder: str) -> DataFrame:
    """Proportional per-hour quotas for sampling the in-period landed events."""
    return sampling.hour_quotas(sampling.hour_counts(_in_period(spark, folder)))


def sample_quota_balance(spark: SparkSession, folder: str) -> DataFrame:
    """Quotas balanced to the target by a seeded shuffle of hours."""
    return sampling.balance_quotas(sampling.hour_quotas(sampling.hour_counts(_in_period(spark, folder))))


def stratified_sample(spark: SparkSession, folder: str) -> DataFrame:
    """Hour-stratified sample of the in-period landed events."""
    rows = _in_period(spark, folder)
    return sampling.draw_sample(rows, sampling.quota_plan(sampling.hour_counts(rows)))


def sample_report(spark: SparkSession, folder: str) -> DataFrame:
    """Source size, target, sample size, ratio and hours of the stratified sample."""
    return sampling.sample_report(sampling.quota_plan(sampling.hour_counts(_in_period(spark, folder))))


# Reports over the marts ------------------------------------------------------------

def report_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Daily stats in date order."""
    return reports.report_daily(daily_stats(spark, folder))


def report_hourly(spark: SparkSession, folder: str) -> DataFrame:
    """Hourly stats of all days in time order."""
    return reports.report_hourly(hourly_stats(spark, folder))


def report_funnel(spark: SparkSession, folder: str) -> DataFrame:
    """Funnel rows in date order."""
    return reports.report_funnel(funnel_stats(spark, folder))


def report_top_products(spark: SparkSession, folder: str) -> DataFrame:
    """The default day's stored product ranking, best first."""
    return reports.report_top_products(top_products(spark, folder))


def report_top_categories(spark: SparkSession, folder: str) -> DataFrame:
    """The default day's stored category ranking, best first."""
    return reports.report_top_categories(top_categories(spark, folder))


def report_best_product_days(spark: SparkSession, folder: str) -> DataFrame:
    """The ten best stored (product, day) rows."""
    return reports.report_best_product_days(top_products(spark, folder))


def report_best_category_days(spark: SparkSession, folder: str) -> DataFrame:
    """The ten best stored (category, day) rows."""
    return reports.report_best_category_days(top_categories(spark, folder))


def _newest_events(spark: SparkSession, folder: str) -> DataFrame:
    """Events of the newest landed day, so that no other day is aggregated to report on it."""
    ev = tables.landed_events(spark, folder)
    return reports.latest_day_slice(ev, ev)


def report_behavior_share(spark: SparkSession, folder: str) -> DataFrame:
    """The newest day's behaviour counts with their shares."""
    return reports.report_behavior_share(marts.daily_stats(_newest_events(spark, folder)))


def report_funnel_stages(spark: SparkSession, folder: str) -> DataFrame:
    """The newest funnel day as three stage rows."""
    return reports.report_funnel_stages(marts.funnel_stats(_newest_events(spark, folder)))


def latest_day_slice(spark: SparkSession, folder: str) -> DataFrame:
    """Hourly stats of the newest day of the daily stats."""
    return marts.hourly_stats(_newest_events(spark, folder))


def validate_report_requests(spark: SparkSession, folder: str) -> DataFrame:
    """Each report call with its validated day and top, or the reason it is refused."""
    return requests.validate_report_requests(tables.report_requests(spark, folder))


# Storage and refresh ----------------------------------------------------------------

def _warehouse(spark: SparkSession) -> refresh.Warehouse:
    return refresh.Warehouse(fresh_folder(spark, "warehouse"), unique_name("marts") + "_")


def days_to_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Days that received rows after the last full refresh."""
    return refresh.days_to_refresh(tables.landed_events(spark, folder))


def overwrite_mart_orc(spark: SparkSession, folder: str) -> DataFrame:
    """Daily stats written twice into an ORC mart table, then read back."""
    daily = daily_stats(spark, folder)
    wh = _warehouse(spark)
    name, location = wh.table("daily_stats"), wh.location("daily_stats")
    storage.overwrite_table(spark, daily, name, location)
    storage.overwrite_table(spark, daily, name, location)
    return spark.table(name).select(*marts.DAILY_COLUMNS)


def reconcile_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Row counts at the source files, in the topic and in the landed table."""
    return reconcile.reconcile_counts(
        tables.behavior_lines(spark, folder), tables.topic_records(spark, folder), tables.landed_events(spark, folder))


# Topic, landing and live metrics ----------------------------------------------------

def _topic_stream(spark: SparkSession, folder: str) -> DataFrame:
    return topic.subscribe_records(spark, folder)


def _run_live(spark: SparkSession, folder: str, which: tuple[str, ...]) -> live.LiveStore:
    store = live.LiveStore(fresh_folder(spark, "live"))
    live.run_live_metrics(live.parse_topic(_topic_stream(spark, folder)), store, which=which)
    return store


def topic_publish(spark: SparkSession, folder: str) -> DataFrame:
    """The records the topic receives for the raw lines: key NULL, value the line's bytes."""
    return topic.topic_payload(tables.behavior_lines(spark, folder), value_col="line")


def topic_subscribe(spark: SparkSession, folder: str) -> DataFrame:
    """Every topic record read from the earliest offset by a checkpointed stream."""
    root = fresh_folder(spark, "subscribe")
    ingest.stream_to_files(_topic_stream(spark, folder), f"{root}/records", f"{root}/checkpoint")
    return spark.read.parquet(f"{root}/records").select(*topic.RECORD_COLUMNS)


def land_by_event_date(spark: SparkSession, folder: str) -> DataFrame:
    """Datable topic lines appended as text under date folders, read back as (value, dt)."""
    root = fresh_folder(spark, "land")
    routed = parse.derive_event_date(_topic_stream(spark, folder), line_col="value")
    sinks.run_to_end(landing.start_land_by_event_date(routed, f"{root}/landed", f"{root}/checkpoint",
                                                      {"availableNow": True}))
    return landing.read_landed_text(spark, f"{root}/landed")


def compact_landed_days(spark: SparkSession, folder: str) -> DataFrame:
    """The topic landed in many small files, then merged: lines, bytes and files of each day."""
    root = fresh_folder(spark, "compact")
    routed = parse.derive_event_date(_topic_stream(spark, folder), line_col="value")
    sinks.run_to_end(landing.start_land_by_event_date(routed, f"{root}/landed", f"{root}/checkpoint", {"availableNow": True}, 500))
    days = compaction.LandedDays(f"{root}/landed", f"{root}/merged")
    days.compact(spark)
    return days.describe(spark)


def land_topic_by_event_date(spark: SparkSession, folder: str) -> DataFrame:
    """The whole topic landed by event date; one routing row per record (dt or reason)."""
    store = landing.LandingStore(fresh_folder(spark, "landing"))
    landing.land_topic(_topic_stream(spark, folder), store)
    return landing.routing_log(spark, store)


def scan_partitioned_text(spark: SparkSession, folder: str) -> DataFrame:
    """Landed topic text read back as typed events with schema on read."""
    store = landing.LandingStore(fresh_folder(spark, "landing"))
    landing.land_topic(_topic_stream(spark, folder), store)
    return parse.parse_landed_text(landing.read_landed_text(spark, store.landed))


def stream_total_pv(spark: SparkSession, folder: str) -> DataFrame:
    """Running count of parsed live events after the whole topic."""
    return live.total_value(spark, _run_live(spark, folder, ("total_pv",)))


def stream_minute_pv(spark: SparkSession, folder: str) -> DataFrame:
    """Live events per one-minute window of arrival time."""
    return live.metric_windows(spark, _run_live(spark, folder, ("minute_pv",)), "minute_pv", "pv")


def stream_minute_uv(spark: SparkSession, folder: str) -> DataFrame:
    """Exact distinct live users per one-minute window of arrival time."""
    return live.metric_windows(spark, _run_live(spark, folder, ("minute_uv",)), "minute_uv", "uv")


def stream_product_views(spark: SparkSession, folder: str) -> DataFrame:
    """Live views per product in five-minute windows sliding every minute."""
    return live.product_window_counts(spark, _run_live(spark, folder, ("product_views",)))


def stream_hot_products(spark: SparkSession, folder: str) -> DataFrame:
    """The ten most viewed products of each five-minute sliding window."""
    return live.hot_products(live.product_window_counts(spark, _run_live(spark, folder, ("product_views",))))


def sink_latest_value(spark: SparkSession, folder: str) -> DataFrame:
    """The metric table (metric, window_end, value) after the whole topic."""
    return live.metric_values(spark, _run_live(spark, folder, ("total_pv", "minute_pv", "minute_uv")))


def sink_accumulated_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Accumulated product scores once every sliding window has closed."""
    return live.accumulated_scores(spark, _run_live(spark, folder, ("product_views",)))


def live_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """The live job over the whole topic: its metric table (the score table is written too)."""
    return live.metric_values(spark, _run_live(spark, folder, live.LIVE_QUERIES))


def report_hot_scores(spark: SparkSession, folder: str) -> DataFrame:
    """The ten products with the highest accumulated live scores."""
    return live.report_hot_scores(live.accumulated_scores(spark, _run_live(spark, folder, ("product_views",))))


def report_live_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Live total and last closed minute's page views and visitors at 2017-12-02 12:00:00 UTC."""
    records = tables.topic_records(spark, folder).withColumnRenamed("line", "value")
    return live.live_snapshot(live.parse_topic(records))


def stream_cumulative_uv(spark: SparkSession, folder: str) -> DataFrame:
    """Exact distinct live users since the start, at the end of each non-empty minute."""
    return live.cumulative_uv(spark, _run_live(spark, folder, ("minute_pv", "first_seen")))


def approx_cumulative_uv(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate distinct live users since the start per non-empty minute, from HLL sketches."""
    return live.approx_cumulative_uv(spark, _run_live(spark, folder, ("sketches",)))


def approx_cumulative_uv_oracle(spark: SparkSession, folder: str) -> DataFrame:
    """The estimate of distinct live users beside the exact count, minute by minute, with its relative error."""
    store = _run_live(spark, folder, ("minute_pv", "first_seen", "sketches"))
    return live.judge_cumulative_uv(live.cumulative_uv(spark, store), live.approx_cumulative_uv(spark, store))


def stream_minute_metrics_event_time(spark: SparkSession, folder: str) -> DataFrame:
    """Per-minute page views and visitors on event time, without events that arrived over ten minutes late."""
    store = live.LiveStore(fresh_folder(spark, "live"))
    ev = live.on_time(live.with_event_time(live.parse_topic(_topic_stream(spark, folder))), "10 minutes")
    live.run_live_metrics(ev, store, "event_time", which=("minute_pv", "minute_uv"))
    pv = live.metric_windows(spark, store, "minute_pv", "pv")
    uv = live.metric_windows(spark, store, "minute_uv", "uv").drop("window_start")
    return pv.join(uv, "window_end", "left").select("window_start", "window_end", "pv", "uv")


def dashboard_snapshot(spark: SparkSession, folder: str) -> DataFrame:
    """One dashboard load over the marts and the live topic at 2017-12-02 12:00:00 UTC."""
    ev = tables.landed_events(spark, folder)
    as_of = "2017-12-02 12:00:00"
    parsed = live.parse_topic(tables.topic_records(spark, folder).withColumnRenamed("line", "value"))
    return dashboard.dashboard_snapshot(
        marts.daily_stats(ev), marts.hourly_stats(ev), marts.funnel_stats(ev),
        marts.top_products(ev), marts.top_categories(ev),
        live.live_snapshot(parsed, as_of), live.scores_at(parsed, as_of),
    )


def daily_trend_to_now(spark: SparkSession, folder: str) -> DataFrame:
    """Daily stats up to 2017-12-02 12:00:00 UTC, those of the running day from the topic."""
    return dashboard.daily_trend_to_now(daily_stats(spark, folder), tables.topic_records(spark, folder), "2017-12-02 12:00:00")


def stream_abandoned_carts(spark: SparkSession, folder: str) -> DataFrame:
    """Products left in a cart for half an hour, found while the topic is read."""
    store = carts.CartStore(fresh_folder(spark, "carts"))
    partitions = tables.topic_records(spark, folder).select("topic_partition").distinct().count()
    carts.find_abandoned_carts(_topic_stream(spark, folder), store, f"{store.root}/checkpoint", partitions)
    return store.reminders(spark, ended=True)


# Data quality of the landed table -----------------------------------------------------

def repeated_rows_by_day(spark: SparkSession, folder: str) -> DataFrame:
    """Per landed day: rows, distinct events and rows repeating an identical earlier one."""
    return quality.repeated_rows_by_day(tables.landed_events(spark, folder))


def landing_delay_by_day(spark: SparkSession, folder: str) -> DataFrame:
    """Per landed day: how long after their event time rows landed, and how many over an hour late."""
    return quality.landing_delay_by_day(tables.landed_events(spark, folder))


def drop_redeliveries(spark: SparkSession, folder: str) -> DataFrame:
    """Landed events without re-delivered copies, each with its number of deliveries."""
    return quality.drop_redeliveries(tables.landed_events(spark, folder))


# How users move through the shop --------------------------------------------------------

def user_visits(spark: SparkSession, folder: str) -> DataFrame:
    """Each user's visits, parted by half an hour of silence."""
    return journeys.user_visits(tables.landed_events(spark, folder))


def user_retention(spark: SparkSession, folder: str) -> DataFrame:
    """How many users came back on each day after they first appeared."""
    return journeys.user_retention(tables.landed_events(spark, folder))


def purchase_paths(spark: SparkSession, folder: str) -> DataFrame:
    """What buyers did with a product before first buying it."""
    return journeys.purchase_paths(tables.landed_events(spark, folder))


def products_bought_together(spark: SparkSession, folder: str) -> DataFrame:
    """For each product, the ten products most often bought by the same user on the same day."""
    return baskets.products_bought_together(tables.landed_events(spark, folder))


def predict_buyers(spark: SparkSession, folder: str) -> DataFrame:
    """How likely each known user is to buy on 2017-12-02, learned from the days before."""
    return buyers.predict_buyers(tables.landed_events(spark, folder))


def recommend_products(spark: SparkSession, folder: str) -> DataFrame:
    """Ten products for each user known before 2017-12-02 that they are likely to want next."""
    return recommendations.recommend_products(tables.landed_events(spark, folder))
