"""Hour-stratified sampling: quotas, balancing and exact uniform draws."""

import pytest
from pyspark.sql import functions as F

from shoptrail.operators import sampling

H0 = 1511568000


def _rows(spark, sizes, dup_every=0):
    """Events made up for these tests: ``sizes[h]`` rows in hour h, every ``dup_every``-th one a repeat."""
    rows = []
    for h, n in enumerate(sizes):
        for i in range(n):
            uid = 0 if dup_every and i % dup_every == 0 else i
            rows.append((uid, h, i % 7, "pv", H0 + 3600 * h + (0 if dup_every and i % dup_every == 0 else i)))
    return spark.createDataFrame(rows, "user_id long, product_id long, category_id long, behavior string, ts long")


@pytest.mark.parametrize("sizes,target,base,total", [
    ([60, 30, 10], 13, [7, 4, 2], 13),
    ([10, 10, 10], 7, [2, 2, 2], 7),
    ([10, 10], 7, [3, 3], 7),
    ([10, 10, 10], 5, [2, 2, 2], 5),
    ([10, 10, 1], 2, [1, 1, 1], 3),
    ([3, 1], 10, [7, 3], 4),
])
def test_quotas_and_sample_sizes(spark, sizes, target, base, total):
    rows = _rows(spark, sizes)
    base_q = sampling.hour_quotas(sampling.hour_counts(rows), target)
    assert [r.quota for r in base_q.orderBy("hour_start").collect()] == base
    balanced = sampling.balance_quotas(base_q, target, seed=42)
    b = {r.hour_start: r.quota for r in balanced.collect()}
    for r in base_q.collect():
        assert abs(b[r.hour_start] - r.quota) <= 1 and b[r.hour_start] >= 1
    sample = sampling.draw_sample(rows, balanced, seed=42)
    assert sample.count() == total
    report = sampling.sample_report(balanced, target).first()
    assert (report.total, report.target, report.sampled, report.hours) == (sum(sizes), target, total, len(sizes))


def _check_exact(rows, sample, balanced):
    per_hour = {r.h: r.c for r in sample.groupBy(((F.col("ts") - H0) / 3600).cast("int").alias("h")).count()
                .withColumnRenamed("count", "c").collect()}
    for r in balanced.collect():
        assert per_hour.get((r.hour_start - H0) // 3600, 0) == min(r.quota, r.n)
    assert sample.exceptAll(rows).count() == 0


def test_draw_is_exact_sub_bag_and_partitioning_free(spark):
    rows = _rows(spark, [500, 2000, 37, 1, 900], dup_every=5)
    balanced = sampling.balance_quotas(sampling.hour_quotas(sampling.hour_counts(rows), 600), 600, seed=7)
    a = sampling.draw_sample(rows.repartition(1), balanced, seed=7)
    b = sampling.draw_sample(rows.repartition(9, "product_id"), balanced, seed=7)
    _check_exact(rows, a, balanced)
    assert sorted(map(tuple, a.collect())) == sorted(map(tuple, b.collect()))
    c = sampling.draw_sample(rows, balanced, seed=8)
    assert sorted(map(tuple, a.collect())) != sorted(map(tuple, c.collect()))


def test_draw_stays_exact_when_thresholds_miss(spark, monkeypatch):
    # A miss probability near 1 makes the accept/reject band miss most hours,
    # which sends them through the full per-hour ranking.
    monkeypatch.setattr(sampling, "_MISS_PROBABILITY", 0.9)
    rows = _rows(spark, [500, 2000, 37, 1, 900], dup_every=5)
    balanced = sampling.balance_quotas(sampling.hour_quotas(sampling.hour_counts(rows), 600), 600, seed=3)
    _check_exact(rows, sampling.draw_sample(rows, balanced, seed=3), balanced)


def test_draw_is_roughly_uniform(spark):
    # 200 independent hours of 10 rows, 5 drawn from each: every row position
    # should be drawn about 100 times.
    rows = _rows(spark, [10] * 200)
    quotas = spark.createDataFrame([(H0 + 3600 * h, 10, 5) for h in range(200)], "hour_start long, n long, quota long")
    sample = sampling.draw_sample(rows, quotas, seed=11)
    hits = {r.user_id: r["count"] for r in sample.groupBy("user_id").count().collect()}
    assert sum(hits.values()) == 1000
    assert all(65 <= v <= 135 for v in hits.values()), hits
