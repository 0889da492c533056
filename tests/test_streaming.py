"""Live metrics on a tiny hand-made topic, across micro-batches and restarts."""

import datetime as dt
import os

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from shoptrail.plans import jobs
from shoptrail.session import fresh_folder
from shoptrail.sources import topic
from shoptrail.streaming import ingest, live
from shoptrail.streaming.sinks import BatchTable, sum_by_key

# Arrival seconds below are relative to T0 (2017-12-02 00:00:00 UTC), a minute
# boundary away from the epoch, where Spark's initial watermark sits.
T0 = 1512172800

# (arrival second, user, product, behavior): five live events, made up for this test.
EVENTS = [(0, 1, 10, "pv"), (30, 1, 10, "pv"), (59, 2, 20, "buy"), (60, 2, 20, "pv"), (200, 3, 20, "pv")]


def _stage(folder, events, start=0, ts_of=lambda e: 1511568000 + e[0], partition=0, name=None):
    """Append records to a topic folder: one file each, or all in one file with the given name."""
    os.makedirs(folder, exist_ok=True)
    numbered = list(enumerate(events, start=start))
    for part in [numbered] if name else [[pair] for pair in numbered]:
        table = pa.table({
            "topic_partition": pa.array([partition] * len(part), pa.int32()),
            "record_offset": pa.array([i for i, _ in part], pa.int64()),
            "arrival_ts": pa.array([dt.datetime.fromtimestamp(T0 + e[0], dt.timezone.utc) for _, e in part], pa.timestamp("us", tz="UTC")),
            "line": pa.array([f"{e[1]},{e[2]},1,{e[3]},{ts_of(e)}" for _, e in part]),
        })
        first = part[0][0]
        path = os.path.join(folder, f"topic_records-{name or format(first, '05d')}.parquet")
        pq.write_table(table, path)
        os.utime(path, (1_700_000_000 + first, 1_700_000_000 + first))


def _secs(ts):
    """Seconds after T0 of a timestamp returned by Spark (naive values are in the session zone)."""
    return int(ts.timestamp()) - T0


def _run(spark, folder, store, which=live.LIVE_QUERIES):
    ev = live.parse_topic(topic.subscribe_records(spark, folder, max_files_per_trigger=1))
    live.run_live_metrics(ev, store, which=which)


def _check_final(spark, store):
    assert live.total_value(spark, store).first().total_pv == 5
    pv = sorted((_secs(r.window_start), r.pv) for r in live.metric_windows(spark, store, "minute_pv", "pv").collect())
    uv = sorted((_secs(r.window_start), r.uv) for r in live.metric_windows(spark, store, "minute_uv", "uv").collect())
    assert pv == [(0, 3), (60, 1), (180, 1)]
    assert uv == [(0, 2), (60, 1), (180, 1)]
    windows = live.product_window_counts(spark, store).collect()
    p10 = [r for r in windows if r.product_id == 10]
    p20 = [r for r in windows if r.product_id == 20]
    assert len(p10) == 5 and {r.pv for r in p10} == {2}
    assert len(p20) == 7
    hot = live.hot_products(live.product_window_counts(spark, store)).collect()
    at300 = [r.product_id for r in sorted(hot, key=lambda r: r.product_rank) if _secs(r.window_end) == 300]
    at360 = [r.product_id for r in sorted(hot, key=lambda r: r.product_rank) if _secs(r.window_end) == 360]
    assert at300 == [10, 20] and at360 == [20]
    scores = {r.product_id: r.score for r in live.accumulated_scores(spark, store).collect()}
    assert scores == {10: 10, 20: 10}
    early = {r.product_id: r.score for r in live.accumulated_scores(spark, store, "2017-12-02 00:04:00").collect()}
    assert early == {10: 8, 20: 4}


def test_live_metrics_over_micro_batches(spark):
    folder, store = fresh_folder(spark, "test-topic"), live.LiveStore(fresh_folder(spark, "test-live"))
    _stage(folder, EVENTS)
    _run(spark, folder, store, live.LIVE_QUERIES + ("first_seen", "sketches"))
    _check_final(spark, store)
    assert spark.read.parquet(store.metrics_root + "/metric=total_pv").select("batch_id").distinct().count() == 5
    cum = sorted((_secs(r.window_end), r.uv_total) for r in live.cumulative_uv(spark, store).collect())
    assert cum == [(60, 2), (120, 2), (240, 3)]
    approx = sorted((_secs(r.window_end), r.uv_estimate) for r in live.approx_cumulative_uv(spark, store).collect())
    assert [round(v) for _, v in approx] == [2, 2, 3]


def test_panel_from_the_metric_table(spark):
    folder, store = fresh_folder(spark, "test-topic"), live.LiveStore(fresh_folder(spark, "test-live"))
    _stage(folder, EVENTS)
    _run(spark, folder, store, ("total_pv", "minute_pv", "minute_uv"))
    now = live.current_live_metrics(spark, store).first()
    assert (now.total_pv, now.minute_pv, now.minute_uv) == (5, 1, 1)
    then = live.current_live_metrics(spark, store, "2017-12-02 00:03:10").first()
    assert (then.minute_pv, then.minute_uv) == (1, 1)
    early = live.current_live_metrics(spark, store, "2017-12-02 00:01:00").first()
    assert (early.minute_pv, early.minute_uv) == (3, 2)
    empty = live.current_live_metrics(spark, live.LiveStore(fresh_folder(spark, "test-none"))).first()
    assert tuple(empty) == (0, 0, 0)


def test_visitors_are_counted_once_all_partitions_have_passed_their_minute(spark):
    folder, store = fresh_folder(spark, "test-topic"), live.LiveStore(fresh_folder(spark, "test-live"))
    day = 86_400
    # Made-up visits of the same 20 users, by two topic partitions; the second is read two days behind.
    visits = [(day * d + 60 * m, u, 10, "pv") for d in range(3) for m in range(2) for u in range(20)]
    _stage(folder, visits, name="a")
    _run(spark, folder, store)
    store.compact(spark, topic_partitions=2)
    rows = store.visitors.read(spark, live.VISITOR_SCHEMA)
    assert rows.count() == len(visits) and rows.where("n is not null").isEmpty()
    late = [(at + 5, u + 10, 10, "pv") for at, u, _, _ in visits]
    half = len(late) // 2
    _stage(folder, late[:half], start=len(visits), partition=1, name="b")
    _run(spark, folder, store)
    store.compact(spark, topic_partitions=2)
    # The second partition has been read into the second minute of the second day's visits or before.
    assert {r.n for r in store.visitors.read(spark, live.VISITOR_SCHEMA).where("n is not null").collect()} == {30}
    _stage(folder, late[half:], start=len(visits) + half, partition=1, name="c")
    _run(spark, folder, store)
    store.compact(spark, topic_partitions=2)
    uv = [r.uv for r in live.metric_windows(spark, store, "minute_uv", "uv").collect()]
    pv = [r.pv for r in live.metric_windows(spark, store, "minute_pv", "pv").collect()]
    assert uv == [30] * 6 and pv == [40] * 6
    rows = store.visitors.read(spark, live.VISITOR_SCHEMA)
    assert rows.where("n is not null").count() == 5 and rows.where("n is null").count() == 30


def test_each_micro_batch_is_parsed_once_for_all_metrics(spark):
    folder, store = fresh_folder(spark, "test-topic"), live.LiveStore(fresh_folder(spark, "test-live"))
    _stage(folder, EVENTS)
    parsed = spark.sparkContext.accumulator(0)

    @F.udf("boolean")
    def seen(_):
        parsed.add(1)
        return True

    ev = live.parse_topic(topic.subscribe_records(spark, folder)).where(seen("user_id"))
    live.run_live_metrics(ev, store, which=live.LIVE_QUERIES + ("first_seen", "sketches"))
    assert parsed.value == len(EVENTS)
    _check_final(spark, store)


def test_restart_continues_without_double_counting(spark):
    folder, store = fresh_folder(spark, "test-topic"), live.LiveStore(fresh_folder(spark, "test-live"))
    _stage(folder, EVENTS[:3])
    _run(spark, folder, store)
    assert live.total_value(spark, store).first().total_pv == 3
    _stage(folder, EVENTS[3:], start=3)
    _run(spark, folder, store)
    _check_final(spark, store)


def test_compaction_keeps_results(spark):
    folder, store = fresh_folder(spark, "test-topic"), live.LiveStore(fresh_folder(spark, "test-live"))
    _stage(folder, EVENTS[:3])
    _run(spark, folder, store, live.LIVE_QUERIES + ("first_seen", "sketches"))
    store.compact(spark)
    assert store.metric("total_pv")._newest_snapshot(spark) is not None
    _stage(folder, EVENTS[3:], start=3)
    _run(spark, folder, store, live.LIVE_QUERIES + ("first_seen", "sketches"))
    _check_final(spark, store)
    store.compact(spark)
    store.compact(spark)  # nothing new: a no-op
    _check_final(spark, store)
    cum = sorted((_secs(r.window_end), r.uv_total) for r in live.cumulative_uv(spark, store).collect())
    assert cum == [(60, 2), (120, 2), (240, 3)]


def test_replayed_batch_changes_nothing(spark):
    table = BatchTable(fresh_folder(spark, "test-batches"))
    rows = spark.createDataFrame([(None, 5)], "window_end timestamp, value long")
    table.write(rows, 0)
    table.write(spark.createDataFrame([(None, 7)], "window_end timestamp, value long"), 1)
    table.write(spark.createDataFrame([(None, 7)], "window_end timestamp, value long"), 1)
    got = table.read(spark, "window_end timestamp, value long")
    assert sorted((r.batch_id, r.value) for r in got.collect()) == [(0, 5), (1, 7)]


def test_live_snapshot_shows_last_non_empty_closed_minute(spark):
    rows = [(0, i, dt.datetime.fromtimestamp(T0 + e[0], dt.timezone.utc), f"{e[1]},{e[2]},1,{e[3]},1")
            for i, e in enumerate(EVENTS)]
    records = spark.createDataFrame(rows, "topic_partition int, record_offset long, arrival_ts timestamp, value string")
    snap = live.live_snapshot(live.parse_topic(records), "2017-12-02 00:03:10").first()
    assert (snap.total_pv, snap.minute_pv, snap.minute_uv) == (4, 1, 1)
    none = live.live_snapshot(live.parse_topic(records), "2017-12-02 00:00:30").first()
    assert (none.total_pv, none.minute_pv, none.minute_uv) == (1, 0, 0)


def test_partitions_read_one_after_the_other_lose_nothing(spark):
    folder, store = fresh_folder(spark, "test-topic"), live.LiveStore(fresh_folder(spark, "test-live"))
    # Two partitions cover the same 20 minutes; the second is read after the first has ended.
    events = [(60 * m + 7 * p, 100 * p + m % 3, 10 + p, "pv") for p in range(2) for m in range(0, 20, 2)]
    _stage(folder, events)
    _run(spark, folder, store, live.LIVE_QUERIES + ("first_seen", "sketches"))
    pv = {_secs(r.window_start): r.pv for r in live.metric_windows(spark, store, "minute_pv", "pv").collect()}
    uv = {_secs(r.window_start): r.uv for r in live.metric_windows(spark, store, "minute_uv", "uv").collect()}
    assert pv == uv == {60 * m: 2 for m in range(0, 20, 2)}
    assert live.total_value(spark, store).first().total_pv == sum(pv.values()) == 20
    assert sum(r.pv for r in live.product_window_counts(spark, store).collect()) == 5 * 20
    assert {r.product_id: r.score for r in live.accumulated_scores(spark, store).collect()} == {10: 50, 11: 50}
    cum = [r.uv_total for r in live.cumulative_uv(spark, store).orderBy("window_end").collect()]
    approx = [round(r.uv_estimate) for r in live.approx_cumulative_uv(spark, store).orderBy("window_end").collect()]
    assert cum == approx == [2, 4] + [6] * 8


def test_event_time_lateness_is_judged_per_event(spark):
    # Arrival and event second of events made up for this test: the third is 200 s late, the fourth a year early.
    times = {0: 0, 60: 10, 300: 100, 310: 31_536_000, 320: 250, 330: 251}
    results = []
    for files_per_batch in (1, 100):
        folder, store = fresh_folder(spark, "test-topic"), live.LiveStore(fresh_folder(spark, "test-live"))
        _stage(folder, [(at, 1, 10, "pv") for at in times], ts_of=lambda e: T0 + times[e[0]])
        ev = live.parse_topic(topic.subscribe_records(spark, folder, max_files_per_trigger=files_per_batch))
        live.run_live_metrics(live.on_time(live.with_event_time(ev), "2 minutes"), store, "event_time",
                              which=("minute_pv", "minute_uv"))
        results.append([sorted((_secs(r.window_start), r.n) for r in live.metric_windows(spark, store, m, "n").collect())
                        for m in ("minute_pv", "minute_uv")])
    assert results[0] == results[1] == [[(0, 2), (240, 2), (31_536_000, 1)], [(0, 1), (240, 1), (31_536_000, 1)]]


def test_a_snapshot_that_broke_off_is_not_read(spark):
    table, schema = BatchTable(fresh_folder(spark, "test-batches")), "product_id long, score long"
    table.write(spark.createDataFrame([(1, 5)], schema), 0)
    table.write(spark.createDataFrame([(1, 10)], schema), 1)
    spark.createDataFrame([(1, 5, 1)], f"{schema}, batch_id int").write.parquet(f"{table.snapshots}/snapshot-unfinished")
    total = lambda: [tuple(r) for r in sum_by_key(table.read(spark, schema), ["product_id"], "score").collect()]
    assert total() == [(1, 15)]
    table.compact(spark, schema, lambda rows: sum_by_key(rows, ["product_id"], "score"))
    assert total() == [(1, 15)] and table.read(spark, schema).count() == 1


def test_approximate_cumulative_users_within_bounds(spark):
    folder, store = fresh_folder(spark, "test-topic"), live.LiveStore(fresh_folder(spark, "test-live"))
    events = [(60 * (u % 20) + u % 60, u, 1, "pv") for u in range(1, 20001)]
    events = [(T0 + e[0],) + e[1:] for e in events]
    os.makedirs(folder, exist_ok=True)
    table = pa.table({
        "topic_partition": pa.array([0] * len(events), pa.int32()),
        "record_offset": pa.array(range(len(events)), pa.int64()),
        "arrival_ts": pa.array([dt.datetime.fromtimestamp(e[0], dt.timezone.utc) for e in events],
                               pa.timestamp("us", tz="UTC")),
        "line": pa.array([f"{e[1]},{e[2]},1,{e[3]},1" for e in events]),
    })
    pq.write_table(table, os.path.join(folder, "topic_records.parquet"))
    _run(spark, folder, store, ("minute_pv", "first_seen", "sketches"))
    exact = {r.window_end: r.uv_total for r in live.cumulative_uv(spark, store).collect()}
    approx = sorted((r.window_end, r.uv_estimate) for r in live.approx_cumulative_uv(spark, store).collect())
    assert len(approx) == 20
    last = 0.0
    for end, est in approx:
        assert abs(est - exact[end]) <= 0.04 * exact[end]
        assert est >= last
        last = est
    assert exact[approx[-1][0]] == 20000


def test_approximate_cumulative_users_across_days(spark):
    folder, store = fresh_folder(spark, "test-topic"), live.LiveStore(fresh_folder(spark, "test-live"))
    os.makedirs(folder, exist_ok=True)
    # 3000 users over three days, each user seen in one minute per day it visits.
    events = [(T0 + 86400 * d + 60 * (u % 30), u, 1, "pv") for d in range(3) for u in range(1, 3001) if (u + d) % 3]
    table = pa.table({
        "topic_partition": pa.array([0] * len(events), pa.int32()),
        "record_offset": pa.array(range(len(events)), pa.int64()),
        "arrival_ts": pa.array([dt.datetime.fromtimestamp(e[0], dt.timezone.utc) for e in events],
                               pa.timestamp("us", tz="UTC")),
        "line": pa.array([f"{e[1]},{e[2]},1,{e[3]},1" for e in events]),
    })
    pq.write_table(table, os.path.join(folder, "topic_records.parquet"))
    _run(spark, folder, store, ("minute_pv", "first_seen", "sketches"))
    exact = {r.window_end: r.uv_total for r in live.cumulative_uv(spark, store).collect()}
    approx = sorted((r.window_end, r.uv_estimate) for r in live.approx_cumulative_uv(spark, store).collect())
    assert len(approx) == len(exact) == 60  # a third of each day's 30 minutes has no visitor
    last = 0.0
    for end, est in approx:
        assert abs(est - exact[end]) <= 0.04 * exact[end]
        assert est >= last
        last = est
    assert exact[approx[-1][0]] == 3000


def test_unreadable_sink_is_not_mistaken_for_empty(spark):
    from shoptrail.streaming.sinks import read_written

    root = fresh_folder(spark, "test-corrupt")
    assert read_written(spark, root, "value long").count() == 0
    os.makedirs(f"{root}/batch_id=0".replace("file:", ""), exist_ok=True)
    with open(f"{root}/batch_id=0/part-00000.parquet".replace("file:", ""), "wb") as fh:
        fh.write(b"not parquet")  # a deliberately corrupted file, made up for this test
    with pytest.raises(Exception):
        read_written(spark, root, "value long").count()


def test_latest_goes_on_from_where_the_topic_ended(spark):
    folder, root = fresh_folder(spark, "test-topic"), fresh_folder(spark, "test-latest")

    def read():
        new = topic.subscribe_records(spark, folder, "latest", f"{root}/checkpoint")
        ingest.stream_to_files(new, f"{root}/rows", f"{root}/checkpoint")
        return sorted(r.record_offset for r in spark.read.schema("record_offset long").parquet(f"{root}/rows").collect())

    _stage(folder, EVENTS[:2])
    assert read() == []
    # One record arrives at the very time of the last one before the start, all while the reader is stopped.
    _stage(folder, [EVENTS[1], EVENTS[2]], start=2)
    assert read() == [2, 3]
    _stage(folder, EVENTS[3:], start=4)
    assert read() == [2, 3, 4, 5]
    assert read() == [2, 3, 4, 5]


@pytest.mark.parametrize("job", ["land_by_event_date", "land_topic_by_event_date", "scan_partitioned_text", "stream_abandoned_carts", "topic_subscribe", "stream_total_pv"])
def test_topic_stored_as_a_folder_of_files(spark, sf0001, job):
    folder = fresh_folder(spark, "test-topic")
    spark.read.parquet(f"{sf0001}/topic_records.parquet").repartition(3).write.parquet(f"{folder}/topic_records.parquet")
    rows = lambda tables: sorted(map(repr, getattr(jobs, job)(spark, tables).collect()))
    assert rows(folder) == rows(sf0001) != []


def test_judge_of_the_estimate(spark, sf001):
    rows = jobs.approx_cumulative_uv_oracle(spark, sf001).orderBy("window_end").collect()
    exact = {r.window_end: r.uv_total for r in jobs.stream_cumulative_uv(spark, sf001).collect()}
    assert {r.window_end: r.uv_exact for r in rows} == exact
    assert all(abs(r.rel_error - abs(r.uv_estimate - r.uv_exact) / r.uv_exact) < 1e-12 and r.rel_error <= 0.04 for r in rows)
    assert all(a.uv_estimate <= b.uv_estimate for a, b in zip(rows, rows[1:]))
