"""Reading policies for raw lines, on hand-written lines with known outcomes."""

import pytest

from shoptrail.functions import csv_fields, epoch_day_text, epoch_hour_label, epoch_second_label, half_up_ratio
from shoptrail.operators import filters, parse

# Raw lines with deliberate faults, made up for these tests.
DIRTY = [
    "1,2,3,pv,1511568000",
    "1,2,3,pv,1511567999",
    "1,2,3,pv,1512259199",
    "1,2,3,pv,1512259200",
    "1,2,3,pv,-1",
    "1, 2 ,3, pv , 1511568000",
    "1,2,3,pv,1511568000,x",
    "x,2,3,pv,1511568000",
    "1,2,3,pv,1.5",
    '1,2,3,pv,"1511568000"',
    "1,2,3,pv,9223372036854775807",
    "1,2,3,pv,",
    "1,2,3,pv",
    "",
]


def _lines(spark, lines):
    return spark.createDataFrame([(f"f.csv", i + 1, s) for i, s in enumerate(lines)], "file_name string, line_no long, line string")


def test_clean_policy_keeps_in_range_integers(spark):
    csv = parse.scan_event_csv(_lines(spark, DIRTY))
    kept = filters.filter_time_range(parse.drop_malformed_rows(csv)).orderBy("line_no").collect()
    assert [r.line_no for r in kept] == [1, 3, 6, 7, 8, 10]
    spaced = [r for r in kept if r.line_no == 6][0]
    assert (spaced.product_id, spaced.behavior, spaced.ts) == (" 2 ", " pv ", " 1511568000")
    quoted = [r for r in kept if r.line_no == 10][0]
    assert quoted.ts == "1511568000"


def test_malformed_rows_are_short_or_non_integer(spark):
    csv = parse.scan_event_csv(_lines(spark, DIRTY))
    kept = {r.line_no for r in parse.drop_malformed_rows(csv).collect()}
    assert kept == {1, 2, 3, 4, 5, 6, 7, 8, 10, 11}


def test_routing_dates_and_reasons(spark):
    routed = parse.route_by_event_date(_lines(spark, DIRTY), keep=("line_no",)).orderBy("line_no").collect()
    got = [(r.dt, r.reason) for r in routed]
    assert got == [
        ("2017-11-25", None), ("2017-11-24", None), ("2017-12-02", None), ("2017-12-03", None),
        ("1969-12-31", None), ("2017-11-25", None), ("2017-11-25", None), ("2017-11-25", None),
        (None, "bad_timestamp"), (None, "bad_timestamp"), (None, "bad_timestamp"),
        (None, "too_few_fields"), (None, "too_few_fields"), (None, "too_few_fields"),
    ]
    assert [r.value for r in routed] == DIRTY


def test_quarantine_plus_dated_is_everything(spark):
    lines = _lines(spark, DIRTY)
    dated = parse.derive_event_date(lines).where("dt IS NOT NULL").count()
    assert dated + parse.quarantine_bad_lines(lines).count() == len(DIRTY)


def test_live_parser_drops_or_fails(spark):
    parsed = parse.parse_event_lines(_lines(spark, DIRTY), keep=("line_no",)).orderBy("line_no").collect()
    assert [r.line_no for r in parsed] == [1, 2, 3, 4, 5, 6, 7, 11]
    assert [r for r in parsed if r.line_no == 6][0].behavior == "pv"
    with pytest.raises(Exception, match="unparseable event line"):
        parse.parse_event_lines(_lines(spark, DIRTY), on_error="fail").collect()
    # Short lines are dropped even when failing on bad numbers.
    ok = parse.parse_event_lines(_lines(spark, ["1,2,3,pv,", "1,2,3,pv,5"]), on_error="fail").collect()
    assert len(ok) == 1


def test_blank_lines(spark):
    lines = ["", " \t", "\r", " ", "﻿", "​", "a"]
    kept = parse.drop_blank_lines(_lines(spark, lines)).orderBy("line_no").collect()
    assert [r.line for r in kept] == [" ", "﻿", "​", "a"]


@pytest.mark.parametrize("line,fields", [
    ('a,"x,y",b', ["a", "x,y", "b"]),
    ('"ab"c"d,e', ['abc"d', "e"]),
    ('"a"",b', ['a",b']),
    ('"abc', ["abc"]),
    ("a,,b,", ["a", "", "b", ""]),
    ('x"y,z', ['x"y', "z"]),
    ("﻿1,2\r", ["﻿1", "2\r"]),
    ("", []),
])
def test_csv_fields(spark, line, fields):
    row = spark.createDataFrame([(line,)], "l string").select(csv_fields("l").alias("f")).first()
    assert row.f == fields


def test_epoch_labels_ignore_session_time_zone(spark):
    old = spark.conf.get("spark.sql.session.timeZone")
    try:
        for zone in ("UTC", "America/Sao_Paulo", "Asia/Shanghai"):
            spark.conf.set("spark.sql.session.timeZone", zone)
            df = spark.createDataFrame([(-1,), (0,), (1511568000,), (253402300799,), (253402300800,), (None,)], "ts long")
            got = df.select(epoch_day_text("ts"), epoch_hour_label("ts"), epoch_second_label("ts")).collect()
            assert [tuple(r) for r in got] == [
                ("1969-12-31", "1969-12-31 23:00", "1969-12-31 23:59:59"),
                ("1970-01-01", "1970-01-01 00:00", "1970-01-01 00:00:00"),
                ("2017-11-25", "2017-11-25 00:00", "2017-11-25 00:00:00"),
                ("9999-12-31", "9999-12-31 23:00", "9999-12-31 23:59:59"),
                (None, None, None), (None, None, None),
            ]
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)


def test_half_up_ratio_rounds_exact_quotient(spark):
    df = spark.createDataFrame([(57, 800), (1, 3), (2, 1), (0, 5), (1, 0), (5, 8)], "a long, b long")
    got = [r.r for r in df.select(half_up_ratio("a", "b", 4).alias("r")).collect()]
    assert got == [0.0713, 0.3333, 2.0, 0.0, None, 0.625]
    pct = [r.r for r in df.select(half_up_ratio("a", "b", 2, scale=100).alias("r")).collect()]
    assert pct[0] == 7.13 and pct[5] == 62.5


def test_extreme_timestamps_never_raise(spark):
    from shoptrail.functions import epoch_hour_start
    from shoptrail.operators import profile, quality, sampling

    big = [(-9223372036854775808,), (9223372036854775807,), (-62135596801,), (1511568000,)]
    df = spark.createDataFrame(big, "ts long")
    assert [r.h for r in df.select(epoch_hour_start("ts").alias("h")).collect()] == [None, None, None, 1511568000]
    ev = spark.createDataFrame(
        [(1, 1, 1, "pv", t[0], "2017-11-25", __import__("datetime").datetime(2017, 12, 3)) for t in big],
        "user_id long, product_id long, category_id long, behavior string, ts long, dt string, landed_at timestamp")
    assert profile.profile_hourly_counts(ev).count() == 1
    assert quality.landing_delay_by_day(ev).first().rows == 1
    assert sampling.hour_counts(ev).count() == 1
