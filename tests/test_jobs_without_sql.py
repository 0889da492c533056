"""Queries whose output is not fixed by SQL, checked against brute-force forms and laws."""

from pyspark.sql import functions as F

from shoptrail.operators import marts, reports
from shoptrail.plans import cleaning, jobs
from shoptrail.session import fresh_folder
from shoptrail.sources import csv_files, tables, topic


def test_dashboard_panels_agree_with_reports(spark, sf001):
    snap = jobs.dashboard_snapshot(spark, sf001).collect()
    panel = lambda name: sorted((r.position, r.label, r.value) for r in snap if r.panel == name)
    ev = tables.landed_events(spark, sf001)
    daily = reports.report_daily(marts.daily_stats(ev)).collect()
    assert panel("trend_pv") == [(i + 1, r.dt, float(r.pv)) for i, r in enumerate(daily)]
    assert panel("trend_uv") == [(i + 1, r.dt, float(r.uv)) for i, r in enumerate(daily)]
    newest = daily[-1].dt
    hourly = reports.report_hourly(marts.hourly_stats(ev), newest).collect()
    assert panel("hourly_pv") == [(r.hour, str(r.hour), float(r.pv)) for r in hourly]
    top = reports.report_top_products(marts.top_products(ev), newest).collect()
    assert [(p, int(lbl), v) for p, lbl, v in panel("top_products")] == [
        (i + 1, r.product_id, float(r.pv)) for i, r in enumerate(top)]
    share = reports.report_behavior_share(marts.daily_stats(ev)).collect()
    assert [(lbl, v) for _, lbl, v in panel("behavior_share")] == [(r.behavior, r.pct) for r in share]
    live = dict((lbl, v) for _, lbl, v in panel("live"))
    want = jobs.report_live_metrics(spark, sf001).first()
    assert live == {"total_pv": want.total_pv, "minute_pv": want.minute_pv, "minute_uv": want.minute_uv}
    assert len(panel("hot_products")) == 5


def test_history_sample_follows_its_plan(spark, sf001):
    lines = tables.behavior_lines(spark, sf001)
    cleaned = cleaning.clean_history_file(spark, lines, fresh_folder(spark, "test-clean"))
    assert (cleaned.processed, cleaned.kept) == tuple(cleaning.clean_report(lines).first())
    target = 3000
    result = cleaning.sample_history_by_hour(spark, cleaned.path, fresh_folder(spark, "test-sample"), target, seed=5)
    hours = {r.hour_start: r for r in result.hours.collect()}
    for r in hours.values():
        assert abs(r.quota - r.base_quota) <= 1 and r.taken == min(r.quota, r.n)
    assert sum(r.taken for r in hours.values()) == target
    sample = result.sample.withColumn("h", (F.col("ts").cast("long") - F.pmod(F.col("ts").cast("long"), 3600)))
    got = {r.h: r["count"] for r in sample.groupBy("h").count().collect()}
    assert got == {h: r.taken for h, r in hours.items()}
    assert result.sample.exceptAll(cleaned.records).count() == 0
    report = result.report.first()
    assert (report.target, report.sampled, report.hours) == (target, target, len(hours))
    # The files, read in name order, list hours in ascending order.
    order = []
    for f in sorted(spark.read.text(result.path).inputFiles()):
        order += [int(r.ts) // 3600 for r in csv_files.read_event_csv(spark, f).collect()]
    assert order == sorted(order)


def test_topic_records_and_producer_settings(spark):
    # Lines made up for this test, one with a byte-order mark and a carriage return.
    lines = spark.createDataFrame([("﻿1,2,3,pv,5\r",), ("x",)], "value string")
    rows = topic.topic_payload(lines).collect()
    assert [(r.key, bytes(r.value)) for r in rows] == [(None, "﻿1,2,3,pv,5\r".encode()), (None, b"x")]
    assert topic.PRODUCER_OPTIONS == {"kafka.acks": "1", "kafka.linger.ms": "5", "kafka.compression.type": "snappy"}
    assert topic.TOPIC == "user-behavior"


def test_subscribe_latest_skips_what_was_there(spark, sf0001):
    ckpt = fresh_folder(spark, "test-latest")
    stream = topic.subscribe_records(spark, sf0001, start="latest", checkpoint=ckpt)
    out = fresh_folder(spark, "test-latest-out")
    q = stream.writeStream.format("parquet").option("path", out).option("checkpointLocation", ckpt) \
        .trigger(availableNow=True).start()
    q.awaitTermination()
    assert spark.read.schema("topic_partition int, record_offset long, value string, arrival_ts timestamp") \
        .parquet(out).count() == 0


def test_file_profile_summaries_agree_with_hours(spark, sf001):
    prof = cleaning.profile_event_file(tables.behavior_lines(spark, sf001))
    hours = prof.hours.collect()
    days = prof.days.collect()
    summary = prof.summary.first()
    assert summary.total == sum(r.n for r in hours) == sum(r.n for r in days)
    assert [r.day for r in days] == sorted({r.day for r in hours})
    assert summary.min_ts // 3600 * 3600 == hours[0].hour_start
    assert summary.max_ts // 3600 * 3600 == hours[-1].hour_start
    assert summary.min_time.startswith(hours[0].hour_label[:13])


def test_landing_delay_exact_parts_and_percentile_bounds(spark, sf001, odd):
    from tests.helpers import duck

    for folder in (sf001, odd):
        got = {r.dt: r for r in jobs.landing_delay_by_day(spark, folder).collect()}
        want = duck(folder).execute("""
            SELECT dt, count(*), count(*) FILTER (WHERE (epoch_us(landed_at) // 1000000) - ts > 3600),
                   max((epoch_us(landed_at) // 1000000) - ts), min((epoch_us(landed_at) // 1000000) - ts)
            FROM landed_events
            WHERE dt IS NOT NULL AND ts BETWEEN -62135596800 AND 253402300799
            GROUP BY dt""").fetchall()
        assert len(got) == len(want)
        for dt_, rows, late, mx, mn in want:
            r = got[dt_]
            assert (r.rows, r.late_rows, r.max_delay) == (rows, late, mx)
            assert mn <= r.p50_delay <= r.p95_delay <= mx
