"""Every query with reference SQL returns the same bag (or sequence) of rows as that SQL."""

import pytest

from shoptrail.oracle import oracle_queries
from shoptrail.plans import jobs
from tests.helpers import assert_same_bag, duck

NAMES = sorted(oracle_queries())
ORDERED = {
    "report_daily", "report_hourly", "report_funnel", "report_top_products", "report_top_categories",
    "report_best_product_days", "report_best_category_days", "report_behavior_share", "report_funnel_stages",
    "profile_daily_counts", "profile_hourly_counts", "profile_event_file",
    "daily_trend_to_now",
}


def test_every_reference_sql_has_a_job():
    assert all(hasattr(jobs, n) for n in NAMES)


@pytest.mark.parametrize("name", NAMES)
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_job_matches_reference_sql(spark, request, name, which):
    folder = request.getfixturevalue(which)
    df = getattr(jobs, name)(spark, folder)
    assert_same_bag(df, duck(folder), oracle_queries()[name], ordered=name in ORDERED)
