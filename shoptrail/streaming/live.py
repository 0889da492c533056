"""The live job: parse the topic and keep running metrics with Structured Streaming.

Metrics (clock = arrival time by default; event time is available too):

* ``total_pv``: running count of all parsed events since the job first started.
* ``minute_pv`` / ``minute_uv``: events and exact distinct users per one-minute
  tumbling window, epoch-aligned and half-open.
* product views: 'pv' events per product in five-minute windows sliding by one
  minute; their counts accumulate into never-expiring scores.
* cumulative distinct users since the start, exact (one row per user)
  or approximate (a HyperLogLog sketch per minute, bounded memory).

One checkpointed query parses each micro-batch once and feeds it to all metrics.
Each stores what the micro-batch adds under its id, and readers add the
micro-batches up. So an event counts in its window however late its topic
partition is read, a replay changes nothing, and the stream keeps no state.

A minute's visitors are stored as users, since two micro-batches may hold the same
one. ``LiveStore.compact`` turns them into a count once every topic partition has
been read past the minute.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from shoptrail import schema
from shoptrail.functions import to_utc_timestamp_seconds, utc_text_epoch
from shoptrail.operators.params import require_positive
from shoptrail.operators.parse import parse_event_lines
from shoptrail.streaming.sinks import BatchTable, run_stream, run_to_end, sum_by_key

MINUTE = "1 minute"
SLIDING_MINUTES = 5
ARRIVAL = "arrival_ts"
HLL_LG_K = 14  # 2^14 registers: relative standard error about 0.8%

SUMMED_METRICS = ("total_pv", "minute_pv")
METRICS = (*SUMMED_METRICS, "minute_uv")
METRICS_SCHEMA = "window_end timestamp, value bigint"
PRODUCT_MINUTE_SCHEMA = "window_start timestamp, product_id bigint, pv bigint"
SCORE_SCHEMA = "product_id bigint, score bigint"
#: Either a visitor of a minute, or the number ``n`` of its visitors.
VISITOR_SCHEMA = "minute timestamp, user_id bigint, n bigint"
PROGRESS_SCHEMA = "topic_partition int, read_to timestamp"
FIRST_SEEN_SCHEMA = "user_id bigint, first_seen timestamp"
SKETCH_SCHEMA = "window_end timestamp, sketch binary"


def parse_topic(records: DataFrame, on_error: str = "drop") -> DataFrame:
    """Typed live events from topic records (value column), keeping partition, offset and arrival time."""
    return parse_event_lines(records, on_error, line_col="value",
                             keep=("topic_partition", "record_offset", "arrival_ts"))


def with_event_time(ev: DataFrame, col: str = "event_time") -> DataFrame:
    """Add the event time of ``ts`` as a timestamp; events whose ``ts`` cannot be a date are dropped."""
    return ev.withColumn(col, to_utc_timestamp_seconds("ts")).where(F.col(col).isNotNull())


def on_time(ev: DataFrame, delay: str, clock: str = "event_time") -> DataFrame:
    """Events that arrived no more than ``delay`` after ``clock``; each is judged by its own two times alone."""
    return ev.where(F.col(ARRIVAL) <= F.col(clock) + F.expr(f"INTERVAL {delay}"))


# What a micro-batch adds to each metric ----------------------------------------------

def total_pv(ev: DataFrame) -> DataFrame:
    """The number of events, in one row: window_end (NULL), value."""
    return ev.groupBy().agg(F.count(F.lit(1)).alias("value")).select(F.lit(None).cast("timestamp").alias("window_end"), "value")


def minute_counts(rows: DataFrame, clock: str = ARRIVAL) -> DataFrame:
    """Rows per one-minute tumbling window of ``clock``: window_end, value."""
    return rows.groupBy(F.window(clock, MINUTE).end.alias("window_end")).agg(F.count(F.lit(1)).alias("value"))


def minute_users(ev: DataFrame, clock: str = ARRIVAL) -> DataFrame:
    """Each user once per one-minute window of ``clock``: minute, user_id, n (NULL)."""
    return ev.select(F.window(clock, MINUTE).start.alias("minute"), "user_id", F.lit(None).cast("bigint").alias("n")).distinct()


def partition_progress(ev: DataFrame) -> DataFrame:
    """How far each topic partition was read: topic_partition, read_to. Records arrive in order within one."""
    return ev.groupBy("topic_partition").agg(F.max(ARRIVAL).alias("read_to"))


def product_minutes(ev: DataFrame, clock: str = ARRIVAL) -> DataFrame:
    """'pv' events per product and minute: window_start, product_id, pv."""
    views = ev.where(F.col("behavior") == F.lit("pv"))
    return views.groupBy(F.window(clock, MINUTE).start.alias("window_start"), "product_id").agg(F.count(F.lit(1)).alias("pv"))


def user_first_seen(ev: DataFrame, clock: str = ARRIVAL) -> DataFrame:
    """Earliest ``clock`` per user: user_id, first_seen."""
    return ev.groupBy("user_id").agg(F.min(clock).alias("first_seen"))


def minute_user_sketches(ev: DataFrame, clock: str = ARRIVAL, lg_k: int = HLL_LG_K) -> DataFrame:
    """A HyperLogLog sketch of the users of each one-minute window (bounded size per window)."""
    return ev.groupBy(F.window(clock, MINUTE).end.alias("window_end")).agg(F.hll_sketch_agg("user_id", lg_k).alias("sketch"))


def _visitor_counts(rows: DataFrame) -> DataFrame:
    """``minute, n`` from visitors and counts of visitors; users are told apart before any minute is gathered."""
    users = rows.where("n is null").select("minute", "user_id").distinct().select("minute", F.lit(1).cast("bigint").alias("n"))
    return sum_by_key(users.unionByName(rows.where("n is not null").select("minute", "n")), ["minute"], "n")


def _settle_visitors(rows: DataFrame, passed: int | None) -> DataFrame:
    """Count the visitors of minutes that ended by ``passed`` (epoch microseconds); keep those of later minutes, each once."""
    over = F.coalesce(F.col("minute") + F.expr(f"INTERVAL {MINUTE}") <= F.timestamp_micros(F.lit(passed).cast("bigint")), F.lit(False))
    counted = _visitor_counts(rows.where(over)).select("minute", F.lit(None).cast("bigint").alias("user_id"), "n")
    open_minutes = rows.where(~over)
    return counted.unionByName(open_minutes.select("minute", "user_id", "n").where("n is null").distinct()).unionByName(
        open_minutes.select("minute", "user_id", "n").where("n is not null"))


def _earliest(rows: DataFrame) -> DataFrame:
    return rows.groupBy("user_id").agg(F.min("first_seen").alias("first_seen"))


def _furthest(rows: DataFrame) -> DataFrame:
    return rows.groupBy("topic_partition").agg(F.max("read_to").alias("read_to"))


def _union_sketches(rows: DataFrame) -> DataFrame:
    return rows.groupBy("window_end").agg(F.hll_union_agg("sketch").alias("sketch"))


# The job ---------------------------------------------------------------------------

@dataclass(frozen=True)
class LiveStore:
    """Folders of one live job: checkpoints and the sink tables."""

    root: str

    def checkpoint(self, name: str) -> str:
        return f"{self.root.rstrip('/')}/checkpoints/{name}"

    def metric(self, name: str) -> BatchTable:
        base = self.root.rstrip("/")
        return BatchTable(f"{base}/metrics/metric={name}", f"{base}/metric_snapshots/metric={name}")

    def compact(self, spark: SparkSession, topic_partitions: int | None = None, delay: str = "0 seconds") -> None:
        """Fold the micro-batches written so far in every sink table into snapshots (see ``BatchTable``).

        Given the topic's number of partitions, the visitors of each minute that
        all of them have been read past are folded into their count; until then,
        and for minutes still open, the users stay. ``delay`` is how much later
        than its minute an event may arrive, for metrics on event time.
        """
        for m in SUMMED_METRICS:
            self.metric(m).compact(spark, METRICS_SCHEMA, lambda rows: sum_by_key(rows, ["window_end"], "value"))
        # Progress is read first, so it never runs ahead of the visitors.
        read_to = _furthest(self.progress.read(spark, PROGRESS_SCHEMA)).agg(
            F.count("*").alias("partitions"), F.unix_micros(F.min("read_to") - F.expr(f"INTERVAL {delay}")).alias("passed")).first()
        passed = read_to.passed if topic_partitions is not None and read_to.partitions >= topic_partitions else None
        self.visitors.compact(spark, VISITOR_SCHEMA, lambda rows: _settle_visitors(rows, passed))
        self.progress.compact(spark, PROGRESS_SCHEMA, _furthest)
        self.product_minutes.compact(
            spark, PRODUCT_MINUTE_SCHEMA, lambda rows: sum_by_key(rows, ["window_start", "product_id"], "pv"))
        self.scores.compact(spark, SCORE_SCHEMA, lambda rows: sum_by_key(rows, ["product_id"], "score"))
        self.first_seen.compact(spark, FIRST_SEEN_SCHEMA, _earliest)
        self.sketches.compact(spark, SKETCH_SCHEMA, _union_sketches)

    @property
    def visitors(self) -> BatchTable:
        return BatchTable(f"{self.root.rstrip('/')}/minute_visitors")

    @property
    def progress(self) -> BatchTable:
        return BatchTable(f"{self.root.rstrip('/')}/partition_progress")

    @property
    def metrics_root(self) -> str:
        return f"{self.root.rstrip('/')}/metrics"

    @property
    def product_minutes(self) -> BatchTable:
        return BatchTable(f"{self.root.rstrip('/')}/product_minutes")

    @property
    def scores(self) -> BatchTable:
        return BatchTable(f"{self.root.rstrip('/')}/product_scores")

    @property
    def first_seen(self) -> BatchTable:
        return BatchTable(f"{self.root.rstrip('/')}/first_seen")

    @property
    def sketches(self) -> BatchTable:
        return BatchTable(f"{self.root.rstrip('/')}/minute_sketches")


def _write_product_views(store: LiveStore, ev: DataFrame, clock: str, batch_id: int) -> None:
    """Store a micro-batch's views per minute, and what they add to the product scores."""
    views = product_minutes(ev, clock).persist()
    try:
        store.product_minutes.write(views, batch_id)
        # Each view lies in five sliding windows, each of which adds it once.
        store.scores.write(views.groupBy("product_id").agg((F.sum("pv") * SLIDING_MINUTES).alias("score")), batch_id)
    finally:
        views.unpersist()


LIVE_QUERIES = ("total_pv", "minute_pv", "minute_uv", "product_views")


def _write_visitors(store: LiveStore, ev: DataFrame, clock: str, batch_id: int) -> None:
    store.visitors.write(minute_users(ev, clock), batch_id)
    store.progress.write(partition_progress(ev), batch_id)


def start_live_metrics(ev: DataFrame, store: LiveStore, clock: str = ARRIVAL, trigger: dict | None = None,
                       which: tuple[str, ...] = LIVE_QUERIES) -> StreamingQuery:
    """Start one query over parsed events that feeds the metrics in ``which``; returns the running query.

    The events of a micro-batch are read and parsed once and held, on disk where
    memory is short, until every metric has stored its part. A metric that is added
    after a restart counts from then on.
    """
    sinks = {
        "total_pv": lambda df, i: store.metric("total_pv").write(total_pv(df), i),
        "minute_pv": lambda df, i: store.metric("minute_pv").write(minute_counts(df, clock), i),
        "minute_uv": lambda df, i: _write_visitors(store, df, clock, i),
        "product_views": lambda df, i: _write_product_views(store, df, clock, i),
        "first_seen": lambda df, i: store.first_seen.write(user_first_seen(df, clock), i),
        "sketches": lambda df, i: store.sketches.write(minute_user_sketches(df, clock), i),
    }
    wanted = [sinks[name] for name in which]

    def feed_all(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            for sink in wanted:
                sink(batch, batch_id)
        finally:
            batch.unpersist()

    columns = dict.fromkeys(["user_id", "product_id", "behavior", "topic_partition", ARRIVAL, clock])
    return run_stream(ev.select(*columns), feed_all, store.checkpoint("live"), "append", trigger=trigger)


def run_live_metrics(ev: DataFrame, store: LiveStore, clock: str = ARRIVAL, which: tuple[str, ...] = LIVE_QUERIES) -> None:
    """Process everything available now and wait for the end."""
    run_to_end(start_live_metrics(ev, store, clock, None, which))


# Readers ---------------------------------------------------------------------------

def _metric(spark: SparkSession, store: LiveStore, name: str) -> DataFrame:
    """One value per window, all micro-batches added up: window_end (NULL for the total), value."""
    if name == "minute_uv":
        return _visitor_counts(store.visitors.read(spark, VISITOR_SCHEMA)).select(
            (F.col("minute") + F.expr(f"INTERVAL {MINUTE}")).alias("window_end"), F.col("n").alias("value"))
    return sum_by_key(store.metric(name).read(spark, METRICS_SCHEMA), ["window_end"], "value")


def metric_values(spark: SparkSession, store: LiveStore) -> DataFrame:
    """The value of every live metric and window: (metric, window_end, value)."""
    parts = [_metric(spark, store, m).select(F.lit(m).alias("metric"), "window_end", "value") for m in METRICS]
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def metric_windows(spark: SparkSession, store: LiveStore, metric: str, value_name: str) -> DataFrame:
    """One windowed metric as (window_start, window_end, <value_name>)."""
    return _metric(spark, store, metric).select(
        (F.col("window_end") - F.expr("INTERVAL 1 MINUTE")).alias("window_start"), "window_end",
        F.col("value").alias(value_name))


def total_value(spark: SparkSession, store: LiveStore) -> DataFrame:
    """The number of events so far: one row (total_pv)."""
    rows = store.metric("total_pv").read(spark, METRICS_SCHEMA)
    return rows.agg(F.coalesce(F.sum("value"), F.lit(0)).cast("bigint").alias("total_pv"))


def _views_per_minute(spark: SparkSession, store: LiveStore) -> DataFrame:
    return sum_by_key(store.product_minutes.read(spark, PRODUCT_MINUTE_SCHEMA), ["window_start", "product_id"], "pv")


def product_window_counts(spark: SparkSession, store: LiveStore) -> DataFrame:
    """Views per sliding window and product: (window_start, window_end, product_id, pv).

    A window adds up its five minutes, so only counts per minute are repeated, never events.
    """
    start = F.explode(F.expr(f"sequence(window_start - INTERVAL {SLIDING_MINUTES - 1} MINUTES, window_start, INTERVAL 1 MINUTE)"))
    windows = _views_per_minute(spark, store).select(start.alias("window_start"), "product_id", "pv")
    return sum_by_key(windows, ["window_start", "product_id"], "pv").select(
        "window_start", (F.col("window_start") + F.expr(f"INTERVAL {SLIDING_MINUTES} MINUTES")).alias("window_end"),
        "product_id", "pv")


def accumulated_scores(spark: SparkSession, store: LiveStore, as_of: str | None = None) -> DataFrame:
    """Per product, the sum of its counts over closed sliding windows: (product_id, score).

    With no ``as_of`` the stream is taken as finished and every window is
    closed, so a score is five times the product's views and comes straight
    from the score table. Else a window is closed when its end is at or before
    ``as_of`` (a UTC 'yyyy-MM-dd HH:mm:ss').
    """
    if as_of is None:
        return sum_by_key(store.scores.read(spark, SCORE_SCHEMA), ["product_id"], "score")
    past = F.floor((F.lit(utc_text_epoch(as_of)) - F.unix_seconds("window_start")) / 60)
    closed = _views_per_minute(spark, store).withColumn("closed", F.least(past, F.lit(SLIDING_MINUTES))).where("closed > 0")
    return closed.groupBy("product_id").agg(F.sum(F.col("pv") * F.col("closed")).cast("bigint").alias("score"))


def hot_products(windows: DataFrame, top: int = schema.TOP_K) -> DataFrame:
    """The ``top`` most viewed products of each sliding window: window_end, product_id, pv, product_rank."""
    top = require_positive(top, "top")
    w = Window.partitionBy("window_end").orderBy(F.col("pv").desc(), F.col("product_id").asc())
    return (
        windows.withColumn("product_rank", F.row_number().over(w))
        .where(F.col("product_rank") <= F.lit(top))
        .select("window_end", "product_id", "pv", F.col("product_rank").cast("int").alias("product_rank"))
    )


def report_hot_scores(scores: DataFrame, top: int = schema.TOP_K) -> DataFrame:
    """Highest accumulated scores first, ties by lower product_id."""
    top = require_positive(top, "top")
    return scores.orderBy(F.col("score").desc(), F.col("product_id").asc()).limit(top)


def cumulative_uv(spark: SparkSession, store: LiveStore) -> DataFrame:
    """Exact distinct users since the start at the end of each non-empty minute: window_end, uv_total.

    A user first seen in minute m counts from m's end onwards. The running sum
    runs over one row per minute, which is bounded by the time covered.
    """
    first = _earliest(store.first_seen.read(spark, FIRST_SEEN_SCHEMA))
    new_users = first.groupBy(F.window("first_seen", MINUTE).end.alias("window_end")).agg(
        F.count(F.lit(1)).alias("new_users"))
    minutes = metric_windows(spark, store, "minute_pv", "pv").select("window_end")
    running = Window.orderBy("window_end").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (
        minutes.join(new_users, "window_end", "left")
        .select("window_end", F.sum(F.coalesce("new_users", F.lit(0))).over(running).cast("bigint").alias("uv_total"))
    )


def approx_cumulative_uv(spark: SparkSession, store: LiveStore) -> DataFrame:
    """Approximate distinct users since the start per non-empty minute: window_end, uv_estimate.

    The running union of minute sketches is built in two levels so that no
    task holds more than one day of sketches: a running union inside each day
    (days in parallel), unioned with the sketch of all earlier days (one row per
    day). The estimate is kept non-decreasing the same way. Memory per sketch
    is fixed, whatever the number of users.
    """
    sketches = _union_sketches(store.sketches.read(spark, SKETCH_SCHEMA))
    day = F.to_date(F.col("window_end") - F.expr("INTERVAL 1 MINUTE"))
    minutes = sketches.withColumn("day", day)
    in_day = Window.partitionBy("day").orderBy("window_end").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    days_before = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    day_prefix = minutes.select("day", "window_end", F.hll_union_agg("sketch").over(in_day).alias("prefix"))
    earlier = (
        minutes.groupBy("day").agg(F.hll_union_agg("sketch").alias("whole_day"))
        .select(
            "day",
            # An empty frame yields an empty default-size sketch rather than NULL.
            F.when(F.count(F.lit(1)).over(days_before) > 0, F.hll_union_agg("whole_day").over(days_before))
            .alias("earlier"),
        )
    )
    # One row per day, so broadcasting the earlier-days sketches is bounded by the time span.
    cum = day_prefix.join(F.broadcast(earlier), "day").select(
        "day", "window_end",
        F.hll_sketch_estimate(
            F.when(F.col("earlier").isNull(), F.col("prefix")).otherwise(F.hll_union("prefix", "earlier"))
        ).cast("double").alias("e"),
    )
    best_in_day = cum.select("day", "window_end", F.max("e").over(in_day).alias("e"))
    best_before = (
        cum.groupBy("day").agg(F.max("e").alias("day_max"))
        .select("day", F.max("day_max").over(days_before).alias("before"))
    )
    return best_in_day.join(F.broadcast(best_before), "day").select(
        "window_end", F.greatest("e", F.coalesce("before", F.lit(0.0))).alias("uv_estimate"))


def judge_cumulative_uv(exact: DataFrame, estimated: DataFrame) -> DataFrame:
    """How far the estimated distinct users are off at each minute: window_end, uv_exact, uv_estimate, rel_error."""
    both = exact.join(estimated, "window_end").select("window_end", F.col("uv_total").alias("uv_exact"), "uv_estimate")
    return both.withColumn("rel_error", F.abs(F.col("uv_estimate") - F.col("uv_exact")) / F.col("uv_exact"))


def current_live_metrics(spark: SparkSession, store: LiveStore, as_of: str | None = None) -> DataFrame:
    """What the live panel shows, read from the stored metric table: total_pv, minute_pv, minute_uv.

    The minute values come from the latest non-empty window that ended by
    ``as_of`` (by the latest stored window when ``as_of`` is None); an empty
    minute leaves the previous one showing, and a metric never written is 0.
    The total is the running total as last written.
    """
    values = metric_values(spark, store)
    windows = values.where(F.col("metric").isin("minute_pv", "minute_uv"))
    if as_of is not None:
        windows = windows.where(F.col("window_end") <= F.timestamp_seconds(F.lit(utc_text_epoch(as_of))))
    pv_end = F.when(F.col("metric") == "minute_pv", F.col("window_end"))
    uv_end = F.when(F.col("metric") == "minute_uv", F.col("window_end"))
    minute = windows.agg(
        F.max_by(F.when(F.col("metric") == "minute_pv", F.col("value")), pv_end).alias("minute_pv"),
        F.max_by(F.when(F.col("metric") == "minute_uv", F.col("value")), uv_end).alias("minute_uv"),
        F.max(pv_end).alias("_pv_end"), F.max(uv_end).alias("_uv_end"),
    )
    total = values.where(F.col("metric") == "total_pv").agg(F.max("value").alias("total_pv"))
    both = minute.unionByName(total, allowMissingColumns=True).agg(
        F.max("total_pv").alias("total_pv"), F.max("minute_pv").alias("minute_pv"), F.max("minute_uv").alias("minute_uv"))
    return both.select(*[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("total_pv", "minute_pv", "minute_uv")])


def live_snapshot(ev: DataFrame, as_of: str = "2017-12-02 12:00:00", clock: str = "arrival_ts") -> DataFrame:
    """What the live panel shows at ``as_of``: total_pv, minute_pv, minute_uv.

    total_pv counts events with ``clock`` before ``as_of``; the minute values
    come from the latest non-empty one-minute window that ended by ``as_of``
    (an empty minute leaves the previous one showing); 0 when there is none.
    """
    cut = F.timestamp_seconds(F.lit(utc_text_epoch(as_of)))
    per_minute = ev.where(F.col(clock) < cut).groupBy(F.window(clock, MINUTE).alias("w")).agg(F.count(F.lit(1)).alias("n"))
    closed_start = F.when(F.col("w.end") <= cut, F.col("w.start"))
    counts = per_minute.agg(F.sum("n").alias("total"), F.max_by("n", closed_start).alias("pv"),
                            F.unix_micros(F.max(closed_start)).alias("start")).first()
    # Users are told apart for the minute shown only, whose bounds reach the scan as a filter.
    start = F.timestamp_micros(F.lit(counts.start).cast("bigint"))
    shown = ev.where((F.col(clock) >= start) & (F.col(clock) < start + F.expr(f"INTERVAL {MINUTE}")))
    return shown.agg(F.count_distinct("user_id").alias("minute_uv")).select(
        F.lit(counts.total or 0).cast("bigint").alias("total_pv"), F.lit(counts.pv or 0).cast("bigint").alias("minute_pv"), "minute_uv")


def scores_at(ev: DataFrame, as_of: str, clock: str = "arrival_ts") -> DataFrame:
    """Batch form of the accumulated scores at ``as_of``: (product_id, score).

    Each 'pv' event adds one to each of its five sliding windows that has
    closed (ended at or before ``as_of``); this is what the streaming score
    table holds at that moment, recomputed from stored events.
    """
    cut = utc_text_epoch(as_of)
    views = ev.where((F.col("behavior") == F.lit("pv")) & (F.col(clock) < F.timestamp_seconds(F.lit(cut))))
    minute = F.unix_micros(F.window(clock, MINUTE).start) / F.lit(1_000_000)
    ends = F.filter(F.transform(F.sequence(F.lit(1), F.lit(5)), lambda k: minute.cast("bigint") + k * 60),
                    lambda end: end <= F.lit(cut))
    return views.select("product_id", F.size(ends).alias("closed")).groupBy("product_id").agg(
        F.sum("closed").cast("bigint").alias("score")).where(F.col("score") > 0)
