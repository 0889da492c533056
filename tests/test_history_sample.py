"""Sampling of written history records; the records are made up for these tests."""

from shoptrail.operators import sampling
from shoptrail.operators.parse import with_event_second
from shoptrail.plans import cleaning
from shoptrail.session import fresh_folder
from shoptrail.sources.csv_files import read_event_csv, write_event_csv

H0 = 1_511_568_000
FIELDS = "user_id string, product_id string, category_id string, behavior string, ts string"


def _written(spark, rows):
    path = fresh_folder(spark, "test-records")
    write_event_csv(spark.createDataFrame(rows, FIELDS), path)
    return path


def test_a_line_is_parsed_once_in_each_pass(spark):
    records = with_event_second(read_event_csv(spark, _written(spark, [("1", "2", "3", "pv", str(H0))])))
    for one_pass in (sampling.hour_counts(records, "_ts"), records.where("_ts > 0").distinct()):
        assert one_pass._jdf.queryExecution().optimizedPlan().toString().count("regexp_extract_all") == 1


def test_repeats_count_and_rows_without_a_date_are_left_out(spark):
    kept = [("1", "2", "3", "pv", str(H0))] * 3 + [(None, "", 'a "b", c', None, f" {H0 + 3600}\t"), ("", None, "", "", f"+{H0 + 3600}")]
    undated = [("1", "2", "3", "pv", ts) for ts in (None, "", "x", "1.5", "999999999999", "99999999999999999999")]
    sampled = cleaning.sample_history_by_hour(spark, _written(spark, kept + undated), fresh_folder(spark, "test-sample"), 100)
    assert sorted((r.hour_start, r.n, r.taken) for r in sampled.hours.collect()) == [(H0, 3, 3), (H0 + 3600, 2, 2)]
    assert sorted(map(tuple, sampled.sample.collect())) == sorted(tuple(field or "" for field in row) for row in kept)
