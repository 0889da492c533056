"""Headerless CSV event files: exact round trip and hour order."""

from shoptrail import schema
from shoptrail.session import fresh_folder
from shoptrail.sources.csv_files import read_event_csv, write_event_csv

# Field values that need care in CSV, made up for this test.
ODD = [
    ("﻿1", "2", "3", "pv", "1511568000"),
    ("a,b", 'say "hi"', "x\r", " pv ", "1511571600"),
    ("", "", "", "", "1511575200"),
    ("ｐｖ", "3", "4", "收藏", "1511568001"),
    ('"', ",", "\r\r", "​", "1511578800"),
]


def test_round_trip_is_exact(spark):
    df = spark.createDataFrame(ODD * 3, ", ".join(f"{c} string" for c in schema.RAW_FIELDS))
    path = fresh_folder(spark, "test-csv")
    write_event_csv(df, path)
    assert sorted(map(tuple, read_event_csv(spark, path).collect())) == sorted(ODD * 3)


def test_hour_order_across_files(spark):
    rows = [(str(i), "1", "1", "pv", str(1511568000 + 3600 * (i % 24) + i)) for i in range(500)]
    df = spark.createDataFrame(rows, ", ".join(f"{c} string" for c in schema.RAW_FIELDS))
    path = fresh_folder(spark, "test-csv")
    write_event_csv(df, path, by_hour=True, partitions=5)
    files = sorted(f for f in spark.read.text(path).inputFiles())
    hours = []
    for f in files:
        hours += [int(r.ts) // 3600 for r in read_event_csv(spark, f).collect()]
    assert hours == sorted(hours) and len(hours) == 500
