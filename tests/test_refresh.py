"""Refresh jobs and partition-overwrite modes on a landed event table."""

import os

import pytest
from pyspark.sql import functions as F

from shoptrail.plans import refresh, storage
from shoptrail.session import fresh_folder, unique_name
from shoptrail.sources import tables


def _bag(df):
    return sorted(tuple(r) for r in df.collect())


@pytest.fixture(scope="module")
def event_table(spark, sf0001):
    ev = tables.landed_events(spark, sf0001)
    root = fresh_folder(spark, "test-landed")
    storage.land_event_table(ev, root)
    name = unique_name("ev")
    storage.register_event_table(spark, name, root, ev)
    return name


def _wh(spark):
    return refresh.Warehouse(fresh_folder(spark, "test-wh"), unique_name("m") + "_")


def test_partitions_are_listed_repeatably(spark, event_table, sf0001):
    days = _bag(storage.recover_partitions(spark, event_table))
    assert days == _bag(tables.landed_events(spark, sf0001).where("dt IS NOT NULL").select("dt").distinct())
    assert _bag(storage.recover_partitions(spark, event_table)) == days


def test_day_by_day_refresh_equals_full_refresh(spark, event_table):
    full, by_day = _wh(spark), _wh(spark)
    summary = refresh.refresh_all(spark, event_table, full)
    days = [r.dt for r in storage.recover_partitions(spark, event_table).collect()]
    for day in days:
        refresh.refresh_day(spark, event_table, by_day, day)
    for mart in refresh.MARTS:
        assert _bag(spark.table(full.table(mart))) == _bag(spark.table(by_day.table(mart))), mart
    daily = {r.dt: r.n_rows for r in summary.where("mart = 'daily_stats'").collect()}
    assert set(daily) == set(days) and set(daily.values()) == {1}
    # Hourly page views add up to the daily ones, less rows without ts.
    ev = spark.table(event_table)
    hourly = {r.dt: r.s for r in spark.table(full.table("hourly_stats")).groupBy("dt").agg(F.sum("pv").alias("s")).collect()}
    no_ts = {r.dt: r["count"] for r in ev.where("ts IS NULL AND dt IS NOT NULL").groupBy("dt").count().collect()}
    for r in spark.table(full.table("daily_stats")).collect():
        assert hourly.get(r.dt, 0) == r.pv - no_ts.get(r.dt, 0)


def test_refresh_day_is_repeatable_and_local(spark, event_table):
    wh = _wh(spark)
    refresh.refresh_all(spark, event_table, wh)
    before = {m: _bag(spark.table(wh.table(m))) for m in refresh.MARTS}
    day = "2017-11-28"
    first = _bag(refresh.refresh_day(spark, event_table, wh, day))
    second = _bag(refresh.refresh_day(spark, event_table, wh, day))
    assert first == second
    for m in refresh.MARTS:
        assert _bag(spark.table(wh.table(m))) == before[m], m


def test_refresh_of_an_empty_day_clears_rankings(spark, event_table):
    wh = _wh(spark)
    refresh.refresh_all(spark, event_table, wh)
    day = "2016-02-29"
    out = {r.mart: r.n_rows for r in refresh.refresh_day(spark, event_table, wh, day).collect()}
    assert out == {"daily_stats": 1, "funnel_stats": 1, "hourly_stats": 0, "top_products": 0, "top_categories": 0}
    row = spark.table(wh.table("daily_stats")).where(F.col("dt") == day).first()
    assert (row.pv, row.uv, row.pv_count) == (0, 0, None)


def test_bad_day_fails_before_any_write(spark, event_table):
    wh = _wh(spark)
    with pytest.raises(ValueError):
        refresh.refresh_day(spark, event_table, wh, "2017-11-31")
    assert not os.path.exists(wh.root.replace("file:", ""))


def test_overwrite_modes(spark):
    cols = "product_id long, pv long, product_rank int, dt string"
    old = spark.createDataFrame([(1, 5, 1, "2017-11-25"), (2, 4, 1, "2017-11-26"), (3, 3, 1, "2017-11-27")], cols)
    name, loc = unique_name("t"), fresh_folder(spark, "test-mart")
    storage.overwrite_table(spark, old, name, loc)
    assert _bag(spark.table(name)) == _bag(old)
    new = spark.createDataFrame([(9, 9, 1, "2017-11-26"), (8, 1, 1, "2017-11-28")], cols)
    storage.overwrite_present_days(spark, new, name, loc)
    assert _bag(spark.table(name)) == sorted([(1, 5, 1, "2017-11-25"), (9, 9, 1, "2017-11-26"),
                                             (3, 3, 1, "2017-11-27"), (8, 1, 1, "2017-11-28")])
    storage.overwrite_day(spark, new.limit(0), name, loc, "2017-11-27")
    storage.overwrite_day(spark, new, name, loc, "2017-11-25")
    assert _bag(spark.table(name)) == sorted([(9, 9, 1, "2017-11-26"), (8, 1, 1, "2017-11-28")])
    storage.overwrite_table(spark, old, name, loc)
    assert _bag(spark.table(name)) == _bag(old)


def test_days_to_refresh(spark, sf0001):
    ev = tables.landed_events(spark, sf0001)
    got = {r.dt: r.late_rows for r in refresh.days_to_refresh(ev, "2017-12-03 00:00:00").collect()}
    want = {r.dt: r["count"] for r in ev.where("dt IS NOT NULL AND landed_at > timestamp'2017-12-03 00:00:00+00:00'")
            .groupBy("dt").count().collect()}
    assert got == want and got


def test_refresh_command_line(spark, event_table, capsys):
    wh_root = fresh_folder(spark, "test-cli-wh")
    prefix = unique_name("c") + "_"
    assert refresh.main(["--table", event_table, "--warehouse", wh_root, "--prefix", prefix, "--day", "2017-11-28"]) == 0
    assert "top_products" in capsys.readouterr().out
    assert spark.table(prefix + "daily_stats").where("dt = '2017-11-28'").count() == 1
    with pytest.raises(ValueError):
        refresh.main(["--table", event_table, "--warehouse", wh_root, "--day", "2017-02-30"])


def test_late_days_refresh_matches_full_refresh(spark, event_table):
    full, late = _wh(spark), _wh(spark)
    refresh.refresh_all(spark, event_table, full)
    refresh.refresh_all(spark, event_table, late)
    days = {r.dt for r in refresh.days_to_refresh(spark.table(event_table), "2017-12-03 00:00:00").collect()}
    out = refresh.refresh_late_days(spark, event_table, late, "2017-12-03 00:00:00")
    assert {r.dt for r in out.collect()} == days and days
    for mart in refresh.MARTS:
        assert _bag(spark.table(full.table(mart))) == _bag(spark.table(late.table(mart))), mart
    assert refresh.refresh_late_days(spark, event_table, late, "2030-01-01 00:00:00").count() == 0
