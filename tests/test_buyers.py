"""Purchase probabilities: learned from earlier days only, and better than chance."""

import pytest
from pyspark.sql import functions as F

from shoptrail import schema
from shoptrail.operators.buyers import predict_buyers
from shoptrail.sources import tables

DAY = 1512172800  # 2017-12-02


def _ranked_right(rows, score):
    """The chance that a buyer scores higher than another user, ties counting half."""
    buyers, others = ([score(r) for r in rows if r.bought is b] for b in (True, False))
    return sum((b > o) + (b == o) / 2 for b in buyers for o in others) / (len(buyers) * len(others))


def test_buyers_are_told_apart(spark, sf001):
    ev = tables.landed_events(spark, sf001)
    rows = predict_buyers(ev).collect()
    known = ev.where(F.col("user_id").isNotNull() & F.col("ts").between(schema.SPAN_START, DAY - 1))
    events = {r.user_id: r["count"] for r in known.groupBy("user_id").count().collect()}
    bought = {r.user_id for r in ev.where(F.col("ts").between(DAY, schema.SPAN_END) & (F.col("behavior") == "buy")).collect()}
    assert {r.user_id: r.bought for r in rows} == {u: u in bought for u in events} and len(rows) == len(events)
    assert _ranked_right(rows, lambda r: r.buy_probability) > _ranked_right(rows, lambda r: events[r.user_id]) - 0.05
    share = sum(r.bought for r in rows) / len(rows)
    assert share / 2 < sum(r.buy_probability for r in rows) / len(rows) < share * 2


def test_the_day_itself_changes_nothing(spark, sf0001):
    ev = tables.landed_events(spark, sf0001)
    more = ev.where("ts < 1511700000").withColumn("ts", F.lit(DAY + 5)).withColumn("behavior", F.lit("buy"))
    found = [{r.user_id: r.buy_probability for r in predict_buyers(e).collect()} for e in (ev, ev.where(F.col("ts") < DAY), ev.union(more))]
    assert found[0] == found[1] == found[2]


@pytest.mark.parametrize("day", ["2017-11-25", "2017-11-26", "2017-12-02", "2018-01-01"])
def test_little_or_no_history(spark, day):
    rows = [(1, 1, 1, "pv", schema.SPAN_START, None, None), (None, 1, 1, "buy", schema.SPAN_START, None, None), (2, 1, 1, "buy", None, None, None)]
    found = predict_buyers(spark.createDataFrame(rows, schema.LANDED_EVENT), day).collect()
    assert [(r.user_id, r.bought) for r in found] == ([] if day == "2017-11-25" else [(1, False)])
    assert all(0 < r.buy_probability < 1 for r in found)
