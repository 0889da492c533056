"""Estimate how likely each known user is to buy on the coming day, so that offers reach the right people.

A logistic regression learns from the days before: how often users bought on a day,
given what they had done until then. It sees three figures per user, in coarse steps:
events a day, purchases a day and events on the last day. So the examples fold into a
table of bounded size, whatever the number of users, and equal input gives an equal model.
"""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoptrail import schema
from shoptrail.functions import utc_text_epoch
from shoptrail.operators.params import require_day, require_positive

_DAY = 86_400
_FIRST_DAY = schema.SPAN_START // _DAY
_FEATURES = ("events_a_day", "buys_a_day", "events_last_day")


def _step(rate: Column) -> Column:
    """The logarithm of one plus a daily figure, in steps of a quarter up to 15."""
    return F.least(F.round(F.log1p(rate) * 4) / 4, F.lit(15.0))


def _histories(days: DataFrame, first: int, last: int) -> DataFrame:
    """What each user had done before each day from ``first`` to ``last``, if anything, and whether they bought on it.

    ``days`` has one row per user and day: user_id, day, events, buys.
    """
    as_of = days.withColumn("as_of", F.explode(F.sequence(F.greatest("day", F.lit(first)), F.lit(last)))) if first <= last else (
        days.withColumn("as_of", F.lit(None).cast("int")).where(F.lit(False)))
    before, length = F.col("day") < F.col("as_of"), F.col("as_of") - F.lit(_FIRST_DAY)
    sums = as_of.groupBy("user_id", "as_of").agg(
        F.sum(F.when(before, F.col("events"))).alias("events"), F.sum(F.when(before, F.col("buys"))).alias("buys"),
        F.sum(F.when(F.col("day") == F.col("as_of") - 1, F.col("events")).otherwise(0)).alias("events_last_day"),
        F.bool_or(~before & (F.col("buys") > 0)).alias("bought"))
    return sums.where(F.col("events").isNotNull()).select(
        "user_id", "bought", _step(F.col("events") / length).alias("events_a_day"),
        # Purchases are rare, so a finer measure tells more.
        _step(F.col("buys") * 10 / length).alias("buys_a_day"), _step(F.col("events_last_day")).alias("events_last_day"))


def predict_buyers(ev: DataFrame, day: str = "2017-12-02", training_days: int = 3) -> DataFrame:
    """One row per user with events before ``day`` (UTC): user_id, buy_probability, bought.

    The model learns from the ``training_days`` before ``day``. Nothing that happened on
    the day itself enters a probability; ``bought`` tells whether the user did buy on it.
    """
    target = utc_text_epoch(f"{require_day(day, 'day')} 00:00:00") // _DAY
    in_period = F.col("user_id").isNotNull() & F.col("ts").between(schema.SPAN_START, schema.SPAN_END) & (F.col("ts") < (target + 1) * _DAY)
    days = ev.where(in_period).groupBy("user_id", F.floor(F.col("ts") / _DAY).cast("int").alias("day")).agg(
        F.count("*").alias("events"), F.count_if(F.col("behavior") == "buy").alias("buys"))

    examples = _histories(days.where(F.col("day") < target), max(target - require_positive(training_days, "training_days"), _FIRST_DAY + 1), target - 1)
    label = F.col("bought").cast("double").alias("label")
    # One buyer and one other user without a history make sure that both kinds occur.
    both = ev.sparkSession.createDataFrame([(0.0, 0.0, 0.0, 0.0, 1), (0.0, 0.0, 0.0, 1.0, 1)], "a double, b double, c double, label double, n long")
    folded = examples.groupBy(*_FEATURES, label).agg(F.count("*").alias("n")).union(both)
    table = folded.coalesce(1).sortWithinPartitions(*_FEATURES, "label", "n").select(
        array_to_vector(F.array(*_FEATURES)).alias("features"), "label", F.col("n").cast("double").alias("n"))
    model = LogisticRegression(weightCol="n", regParam=1e-5, maxIter=50).fit(table)

    odds = F.lit(float(model.intercept))
    for name, weight in zip(_FEATURES, model.coefficients):
        odds = odds + F.col(name) * F.lit(float(weight))
    return _histories(days, target, target).select("user_id", (1 / (1 + F.exp(-odds))).alias("buy_probability"), "bought")
