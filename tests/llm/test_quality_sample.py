"""The sample that the quality classifier is fitted on stays bounded, whatever the rows."""

import numpy as np
import pytest

from shoptrail.llm import quality


@pytest.mark.parametrize("n", [0, 1, quality.FEATURES // 16 - 1, quality.FEATURES // 16, quality.FEATURES])
def test_features_travel_in_few_bytes(n):
    row = np.sort(np.random.default_rng(n).choice(quality.FEATURES, n, replace=False)).astype(np.uint16)
    packed = quality._packed(row)
    assert len(packed) <= quality.FEATURES // 8
    assert quality._unpacked(packed).tolist() == row.tolist()


def test_a_repeated_id_brings_no_more_rows(spark, monkeypatch):
    docs = spark.range(3000).selectExpr("id % 3 as doc_id", "concat('text number ', id) as text")
    labels = spark.createDataFrame([(0, True), (1, False), (2, True)], "doc_id long, good boolean")
    seen = []
    monkeypatch.setattr(quality, "fit_rows", lambda rows, good: seen.append((len(rows), sum(map(len, rows)), len(good))))
    quality.fit_quality(docs, labels, sample=50)
    quality.fit_quality(docs, labels, sample=50, sample_features=200)
    assert seen[0][0] == seen[0][2] == 50
    assert 0 < seen[1][0] == seen[1][2] < 50 and seen[1][1] <= 200


def test_ratios_match_plain_counts():
    rows, good = [np.array([1, 2], np.uint16), np.array([2], np.uint16), np.array([3, 2], np.uint16)], np.array([True, True, False])
    found = quality.log_count_ratios(rows, good)
    share = lambda count, total: (count + 1) / (total + quality.FEATURES)
    for feature, (in_good, in_bad) in {0: (0, 0), 1: (1, 0), 2: (2, 1), 3: (0, 1)}.items():
        assert found[feature] == pytest.approx(np.log(share(in_good, 3) / share(in_bad, 2)))
