"""Merging landed files: nothing is lost or repeated, also when a run breaks off or files land meanwhile."""

import pytest

from shoptrail.session import fresh_folder
from shoptrail.streaming.compaction import LandedDays

# Made-up lines with a byte-order mark, a carriage return, blanks and a repeat.
DAYS = {"2017-12-01": ["﻿1,2,3,pv,5", " a\r", "", "same", "same"], "2017-12-02": ["x" * 40, "é", "7"]}


def _land(spark, days, batch):
    """One small file for each line, as landing minute by minute leaves them."""
    rows = [(line, dt) for dt, lines in batch.items() for line in lines]
    for row in rows:
        spark.createDataFrame([row], "value string, dt string").write.mode("append").partitionBy("dt").text(days.landed)
    return rows


def _lines(spark, days):
    return sorted((r.value, r.dt) for r in days.lines(spark).collect())


def _described(spark, days):
    return sorted(tuple(r) for r in days.describe(spark).collect())


@pytest.fixture()
def days(spark):
    root = fresh_folder(spark, "test-days")
    return LandedDays(f"{root}/landed", f"{root}/merged")


def test_days_become_one_file_each_and_keep_their_lines(spark, days):
    rows = _land(spark, days, DAYS)
    assert _lines(spark, days) == sorted(rows)
    days.compact(spark)
    assert _lines(spark, days) == sorted(rows)
    want = [(dt, len(lines), sum(len(line.encode()) + 1 for line in lines), 1) for dt, lines in DAYS.items()]
    assert _described(spark, days) == want
    days.compact(spark)
    assert _described(spark, days) == want


def test_a_later_run_adds_what_landed_since(spark, days):
    rows = _land(spark, days, DAYS)
    days.compact(spark)
    rows += _land(spark, days, {"2017-12-02": ["late"], "2017-12-03": ["new", "new"]})
    assert _lines(spark, days) == sorted(rows)
    days.compact(spark)
    assert _lines(spark, days) == sorted(rows)
    assert [(dt, n, files) for dt, n, _, files in _described(spark, days)] == [("2017-12-01", 5, 1), ("2017-12-02", 4, 1), ("2017-12-03", 2, 1)]


def test_a_run_that_breaks_off_before_it_counts_changes_nothing(spark, days, monkeypatch):
    rows = _land(spark, days, DAYS)
    days.compact(spark)
    rows += _land(spark, days, {"2017-12-02": ["late"]})

    def lost(*args):
        raise RuntimeError("lost")

    with monkeypatch.context() as patched:
        patched.setattr(LandedDays, "_finish", lost)
        with pytest.raises(RuntimeError, match="lost"):
            days.compact(spark)
    assert _lines(spark, days) == sorted(rows)
    days.compact(spark)
    assert _lines(spark, days) == sorted(rows)
    assert _described(spark, days)[1][1] == 4


def test_large_days_are_split(spark, days):
    _land(spark, days, {"2017-12-01": ["y" * 99] * 12})
    days.compact(spark, size=400)
    ((_, n_lines, n_bytes, n_files),) = _described(spark, days)
    assert (n_lines, n_bytes, n_files) == (12, 1200, 3)


def test_restored_days_hold_what_is_expected(spark, days, monkeypatch):
    _land(spark, days, DAYS)
    days.compact(spark)
    _land(spark, days, {"2017-12-01": ["same", "A"], "2017-12-04": ["1", "1"], "2017-12-05": ["gone"]})
    rows = [(line, dt) for dt, lines in {**DAYS, "2017-12-01": [" a\r", "a", "same", "new", "new"], "2017-12-04": ["1", "1"]}.items() for line in lines]
    expected = spark.createDataFrame(rows, "value string, dt string")
    before = _lines(spark, days)
    with monkeypatch.context() as broken:
        broken.setattr(LandedDays, "_finish", lambda *_: (_ for _ in ()).throw(OSError("stopped")))
        with pytest.raises(OSError):
            days.restore(spark, expected)
    assert _lines(spark, days) == before
    found = sorted(tuple(r) for r in days.restore(spark, expected).collect())
    assert found == [("2017-12-01", 5, 7, 3, 5), ("2017-12-02", 3, 3, 0, 0), ("2017-12-04", 2, 2, 0, 0)]
    assert _lines(spark, days) == sorted(rows)
    assert sorted(tuple(r) for r in days.restore(spark, expected).collect()) == [(dt, n, n, 0, 0) for dt, n, *_ in found]
    days.compact(spark)
    assert _lines(spark, days) == sorted(rows)
