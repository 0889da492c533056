"""Marts and reports on a small hand-made day of events with known results."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from shoptrail import schema
from shoptrail.operators import marts, reports

# Events made up for this test: user, product, category, behavior, ts; the
# landed day is the UTC date of ts.
EVENTS = [
    (1, 10, 100, "pv", 1511568000),
    (1, 10, 100, "pv", 1511568000),
    (2, 20, 100, "pv", 1511571599),
    (3, 20, 200, "pv", 1511571600),
    (1, 10, 100, "cart", 1511571601),
    (1, 10, 100, "buy", 1511571602),
    (4, 30, 200, "buy", 1511571603),
    (2, 20, 100, "fav", 1511654399),
    (5, 30, 200, "share", 1511654399),
    (1, 30, 200, "pv", 1511654400),
    (2, 30, 200, "buy", 1511654401),
]
LANDED = dt.datetime(2017, 12, 3)


@pytest.fixture(scope="module")
def ev(spark):
    rows = [(*e, dt.datetime.fromtimestamp(e[4], dt.timezone.utc).strftime("%Y-%m-%d"), LANDED) for e in EVENTS]
    return spark.createDataFrame(rows, schema.LANDED_EVENT)


def _rows(df, order):
    return [tuple(r) for r in df.orderBy(*order).collect()]


def test_daily_stats(ev):
    assert _rows(marts.daily_stats(ev), ["dt"]) == [
        ("2017-11-25", 9, 5, 4, 2, 1, 1), ("2017-11-26", 2, 2, 1, 1, 0, 0)]


def test_hourly_stats(ev):
    assert _rows(marts.hourly_stats(ev), ["dt", "hour"]) == [
        ("2017-11-25", 0, 3, 2), ("2017-11-25", 1, 4, 3), ("2017-11-25", 23, 2, 2), ("2017-11-26", 0, 2, 2)]


def test_funnel_stats(ev):
    assert _rows(marts.funnel_stats(ev), ["dt"]) == [
        ("2017-11-25", 3, 1, 2, 0.3333, 2.0), ("2017-11-26", 1, 0, 1, 0.0, None)]


def test_rankings_break_ties_by_id(ev):
    assert _rows(marts.top_products(ev), ["dt", "product_rank"]) == [
        (10, 2, 1, "2017-11-25"), (20, 2, 2, "2017-11-25"), (30, 1, 1, "2017-11-26")]
    assert _rows(marts.top_categories(ev), ["dt", "category_rank"]) == [
        (100, 3, 1, "2017-11-25"), (200, 1, 2, "2017-11-25"), (200, 1, 1, "2017-11-26")]


def test_ranking_cut_off(spark):
    rows = [(1, p, 1, "pv", 1511568000, "2017-11-25", LANDED) for p in range(12, 0, -1)]
    got = marts.top_products(spark.createDataFrame(rows, schema.LANDED_EVENT)).orderBy("product_rank").collect()
    assert [r.product_id for r in got] == list(range(1, 11))


def test_one_day_forms_on_a_day_with_rows_equal_the_full_marts(ev):
    day = "2017-11-25"
    assert _rows(marts.day_daily_stats(ev, day), ["dt"]) == _rows(marts.daily_stats(ev).where(F.col("dt") == day), ["dt"])
    assert _rows(marts.day_funnel_stats(ev, day), ["dt"]) == _rows(marts.funnel_stats(ev).where(F.col("dt") == day), ["dt"])
    assert _rows(marts.day_top_products(ev, day), ["product_rank"]) == _rows(
        marts.top_products(ev).where(F.col("dt") == day), ["product_rank"])


def test_one_day_forms_on_an_empty_day(ev):
    day = "2017-11-27"
    assert _rows(marts.day_daily_stats(ev, day), ["dt"]) == [(day, 0, 0, None, None, None, None)]
    assert _rows(marts.day_funnel_stats(ev, day), ["dt"]) == [(day, 0, 0, 0, None, None)]
    assert marts.day_hourly_stats(ev, day).count() == 0
    assert marts.day_top_products(ev, day).count() == 0
    assert marts.day_top_categories(ev, day).count() == 0


@pytest.mark.parametrize("bad", ["2017-11-31", "2017/11/27", " 2017-11-27", "2017-11-27' OR '1'='1", "", None])
def test_one_day_forms_reject_bad_days(ev, bad):
    with pytest.raises(ValueError):
        marts.day_daily_stats(ev, bad)


def test_hourly_sums_to_daily(ev):
    h = {r.dt: r.s for r in marts.hourly_stats(ev).groupBy("dt").agg(F.sum("pv").alias("s")).collect()}
    d = {r.dt: r.pv for r in marts.daily_stats(ev).collect()}
    assert h == d


def test_reports(ev):
    daily = marts.daily_stats(ev)
    share = [tuple(r) for r in reports.report_behavior_share(daily).collect()]
    assert share == [("2017-11-26", "pv", 1, 50.0), ("2017-11-26", "buy", 1, 50.0),
                     ("2017-11-26", "cart", 0, 0.0), ("2017-11-26", "fav", 0, 0.0)]
    stages = [tuple(r) for r in reports.report_funnel_stages(marts.funnel_stats(ev)).collect()]
    assert stages == [("2017-11-26", 1, "pv", 1), ("2017-11-26", 2, "cart", 0), ("2017-11-26", 3, "buy", 1)]
    top = [tuple(r) for r in reports.report_top_products(marts.top_products(ev), "2017-11-25", 1).collect()]
    assert top == [(10, 2)]
    assert reports.report_top_products(marts.top_products(ev), "2017-11-25", 50).count() == 2
    best = [tuple(r) for r in reports.report_best_category_days(marts.top_categories(ev), 2).collect()]
    assert best == [(100, 3, 1, "2017-11-25"), (200, 1, 2, "2017-11-25")]
    hourly = reports.report_hourly(marts.hourly_stats(ev), "2017-11-26").collect()
    assert [(r.dt, r.hour) for r in hourly] == [("2017-11-26", 0)]
    with pytest.raises(ValueError):
        reports.report_hourly(marts.hourly_stats(ev), "2017-11-26 ")
    with pytest.raises(ValueError):
        reports.report_top_products(marts.top_products(ev), "2017-11-25", 0)
    slice_ = reports.latest_day_slice(marts.hourly_stats(ev), daily).collect()
    assert [(r.dt, r.hour) for r in slice_] == [("2017-11-26", 0)]


def test_reports_on_empty_marts(spark, ev):
    empty = marts.daily_stats(ev.limit(0))
    assert reports.report_behavior_share(empty).count() == 0
    assert reports.report_funnel_stages(marts.funnel_stats(ev.limit(0))).count() == 0
    assert reports.latest_day_slice(marts.hourly_stats(ev), empty).count() == 0


def test_landing_delay(spark):
    from shoptrail.operators import quality

    at = dt.datetime(2017, 11, 25, 1, 0, tzinfo=dt.timezone.utc)
    rows = [(1, 1, 1, "pv", 1511568000 + s, "2017-11-25", at) for s in (0, 1800, 3599)] + [
        (1, 1, 1, "pv", None, "2017-11-25", at)]
    got = quality.landing_delay_by_day(spark.createDataFrame(rows, schema.LANDED_EVENT)).first()
    assert (got.rows, got.late_rows, got.max_delay, got.p50_delay) == (3, 0, 3600, 1800)


def test_marts_from_the_shared_hourly_aggregate(spark, sf0001):
    from shoptrail.sources import tables

    ev = tables.landed_events(spark, sf0001)
    hours = marts.day_hour_user_activity(ev)
    day = marts.day_activity_from_hours(hours)
    assert sorted(marts.daily_from_activity(day).collect()) == sorted(marts.daily_stats(ev).collect())
    assert sorted(marts.funnel_from_activity(day).collect()) == sorted(marts.funnel_stats(ev).collect())
    assert sorted(marts.hourly_from_activity(hours).collect()) == sorted(marts.hourly_stats(ev).collect())
    totals = marts.day_totals(day)
    assert sorted(marts.daily_from_totals(totals).collect()) == sorted(marts.daily_stats(ev).collect())
    assert sorted(marts.funnel_from_totals(totals).collect()) == sorted(marts.funnel_stats(ev).collect())
