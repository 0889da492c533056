"""Copies of an event are drawn independently of each other."""

from shoptrail.operators import sampling


def test_half_of_doubled_events_keeps_one_copy_of_about_half(spark):
    rows = spark.createDataFrame([(i, 1_511_568_000 + i % 3000) for i in range(2000)] * 2, "user_id long, ts long")
    quotas = spark.createDataFrame([(1_511_568_000, 4000, 2000)], "hour_start long, n long, quota long")
    drawn = sampling.draw_sample(rows, quotas)
    copies = [r["count"] for r in drawn.groupBy("user_id").count().collect()]
    assert sum(copies) == 2000
    assert 850 < sum(c == 1 for c in copies) < 1150
    again = sampling.draw_sample(rows.repartition(5), quotas)
    assert drawn.exceptAll(again).count() == 0


def test_copies_are_numbered_over_several_runs(spark, monkeypatch):
    monkeypatch.setattr(sampling, "_COPIES_AT_ONCE", 3)
    rows = spark.createDataFrame([("a",)] * 7 + [("b",)] + [("c",)] * 3 + [(None,)] * 4, "event string")
    got = sorted(((r.event or "", r._copy) for r in sampling._numbered_copies(rows).collect()))
    assert got == [(event, i + 1) for event, n in (("", 4), ("a", 7), ("b", 1), ("c", 3)) for i in range(n)]
