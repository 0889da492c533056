"""Counts, filters and file rules on a few rows made up for these tests."""

import datetime as dt
import os

from shoptrail import schema
from shoptrail.operators import filters, journeys, profile, quality
from shoptrail.plans.reconcile import reconcile_counts
from shoptrail.session import fresh_folder
from shoptrail.sources import files

AT = dt.datetime(2017, 12, 3)
EVENTS = [
    (1, 10, 100, "pv", 1511568000, "2017-11-25", AT),
    (1, 10, 100, "pv", 1511568000, "2017-11-25", AT),
    (1, 10, 100, "PV", 1511568060, "2017-11-25", AT),
    (None, 10, 100, None, None, "2017-11-26", AT),
    (None, 10, 100, None, None, "2017-11-26", AT),
    (2, 20, 100, " pv", 1511654400, None, AT),
]


def _events(spark):
    return spark.createDataFrame(EVENTS, schema.LANDED_EVENT)


def test_behavior_must_match_exactly(spark):
    assert [r.ts for r in filters.filter_behavior(_events(spark)).collect()] == [1511568000] * 2


def test_time_range_skips_missing_times(spark):
    row = profile.profile_time_range(_events(spark)).first()
    assert tuple(row) == (4, 1511568000, 1511654400, "2017-11-25 00:00:00", "2017-11-26 00:00:00")
    assert tuple(profile.profile_time_range(_events(spark).limit(0)).first()) == (0, None, None, None, None)


def test_repeated_rows_treat_nulls_as_equal(spark):
    rows = {r.dt: tuple(r)[1:4] for r in quality.repeated_rows_by_day(_events(spark)).collect()}
    assert rows == {"2017-11-25": (3, 2, 1), "2017-11-26": (2, 1, 1)}


def test_counts_along_the_way(spark):
    lines = [("a.csv", 1, "x"), ("a.csv", 2, " "), ("b.tmp", 1, "x"), ("user_behavior.log.1", 1, ""), ("user_behavior.log.1", 2, "y")]
    topic = [(0, i, AT, "x") for i in range(2)]
    found = reconcile_counts(spark.createDataFrame(lines, schema.RAW_LINE), spark.createDataFrame(topic, schema.TOPIC_RECORD), _events(spark))
    assert {tuple(r) for r in found.collect()} == {("source", 3, 0), ("topic", 2, -1), ("table", 6, 3)}


def test_files_still_being_written_are_never_opened(spark):
    folder = f"{fresh_folder(spark, 'test-drop')}/user_behavior.log.d"
    local = folder.replace("file:", "")
    os.makedirs(local)
    names = ["a.csv", "p", "tmp", "b.tmp.csv", "xtmp", "c.tmp", ".tmp"]
    for name in names:
        with open(f"{local}/{name}", "w") as out:
            out.write(name + "\n" if "c.tmp" != name else "a line longer than the limit\n")
    key = "spark.sql.sources.binaryFile.maxLength"
    before = spark.conf.get(key)
    spark.conf.set(key, "12")  # a larger file fails the read once it is opened
    try:
        found = {r.value for r in files.spool_lines(spark, folder, streaming=False).collect()}
    finally:
        spark.conf.set(key, before)
    assert found == set(names) - {"c.tmp", ".tmp"}


def test_visits_end_after_silence_beyond_the_gap(spark):
    t = schema.SPAN_START
    rows = [(1, p, 1, b, t + s, None, None) for p, b, s in [(5, "pv", 0), (5, "pv", 0), (None, "cart", 1800), (6, "buy", 3601)]]
    found = journeys.user_visits(spark.createDataFrame(rows, schema.LANDED_EVENT)).orderBy("visit_start").collect()
    assert [tuple(r) for r in found] == [(1, t, t + 1800, 3, 1, 2, 1, 0, 0), (1, t + 3601, t + 3601, 1, 1, 0, 0, 0, 1)]


def test_dropping_redeliveries_twice_removes_nothing_more(spark):
    once = quality.drop_redeliveries(_events(spark))
    assert sorted(r.deliveries for r in once.collect()) == [1, 1, 1, 1, 2]
    again = quality.drop_redeliveries(once.drop("deliveries"))
    assert {r.deliveries for r in again.collect()} == {1} and again.count() == 5
