"""Validation of raw report-call parameters."""

import datetime as dt

from shoptrail.operators.requests import validate_report_requests

AT = dt.datetime(2017, 12, 3, 1, 0, 0)

# Raw calls, made up for this test; some parameters are deliberately hostile or malformed.
CALLS = [
    (1, "daily", "2017-12-02", "20", (True, None, None, None)),
    (2, "Top_Products", "2017-12-01", "5", (False, "unknown_endpoint", None, None)),
    (3, "top_categories", "2017/11/27", "20", (False, "bad_date", None, None)),
    (4, "top_products", "2017-11-31", "20", (False, "bad_date", None, None)),
    (5, "top_products", None, "5", (False, "missing_date", None, None)),
    (6, "top_products", "2017-11-28", None, (True, None, "2017-11-28", 10)),
    (7, "top_products", "2017-11-28", "1e1", (False, "bad_top", None, None)),
    (8, "top_products", "2017-11-28", " 5", (False, "bad_top", None, None)),
    (9, "top_products", "2017-11-28", "0", (False, "bad_top", None, None)),
    (10, "top_products", "2017-11-28", "2147483648", (False, "bad_top", None, None)),
    (11, "top_products", "2017-11-28", "2147483647", (True, None, "2017-11-28", 2147483647)),
    (12, "hourly", None, "abc", (True, None, None, None)),
    (13, "hourly", "２０１７-11-26", None, (False, "bad_date", None, None)),
    (14, "hourly", "2017-11-27' OR '1'='1", None, (False, "bad_date", None, None)),
    (15, "hourly", "", None, (False, "bad_date", None, None)),
    (16, "hourly", "2017-11-27\n", None, (False, "bad_date", None, None)),
    (17, "hot_products", "bogus", "-1", (False, "bad_top", None, None)),
    (18, "hot_products", "bogus", None, (True, None, None, 10)),
    (19, "live", "x", "y", (True, None, None, None)),
    (20, "funnel", "2016-02-29", None, (True, None, None, None)),
    (21, "hourly", "2016-02-29", None, (True, None, "2016-02-29", None)),
    (22, "top_categories", "0000-01-01", "3", (False, "bad_date", None, None)),
    (23, "top_categories", "2017-11-28", "007", (True, None, "2017-11-28", 7)),
]


def test_validation(spark):
    df = spark.createDataFrame(
        [(i, AT, e, d, t) for i, e, d, t, _ in CALLS],
        "request_id long, requested_at timestamp, endpoint string, date_param string, top_param string")
    got = {r.request_id: (r.valid, r.reason, r.dt, r.top_n) for r in validate_report_requests(df).collect()}
    assert got == {i: want for i, _, _, _, want in CALLS}
