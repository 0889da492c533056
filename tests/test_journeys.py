"""Visits, retention and purchase paths on hand-worked events, made up for the test."""

from shoptrail.operators import journeys
from shoptrail.schema import SPAN_START

EVENT = "user_id long, product_id long, behavior string, ts long"
DAY = 86_400


def _events(spark, rows):
    return spark.createDataFrame([(user, product, behavior, SPAN_START + at) for user, product, behavior, at in rows], EVENT)


def test_visits_go_on_over_full_hours(spark):
    # User 1 acts every 20 minutes for five hours, then after half an hour and a second; user 2 at the border of two hours.
    steady = [(1, at // 1200 % 2, "pv", at) for at in range(0, 5 * 3600, 1200)]
    last = steady[-1][3]
    ev = _events(spark, [*steady, (1, 9, "buy", last + 1801), (1, 9, "cart", last + 1801 + 1800), (2, 5, "fav", 3599), (2, 5, "fav", 3600), (2, None, "pv", 3600)])
    got = sorted((r.user_id, r.visit_start - SPAN_START, r.visit_end - SPAN_START, *r[3:]) for r in journeys.user_visits(ev).collect())
    assert got == [(1, 0, last, 15, 2, 15, 0, 0, 0), (1, last + 1801, last + 3601, 2, 1, 0, 1, 0, 1), (2, 3599, 3600, 3, 1, 1, 0, 2, 0)]


def _odd_events(spark):
    """Repeats, missing products and behaviours, visits over full hours and at the very gap; one user without an id."""
    at = [0, 0, 5, 1800, 3599, 3600, 5400, 7201, 9001, 9001, 10_802, 86_399, 86_400, 90_000]
    rows = [(user, (3, None, 4, 3)[(i + user) % 4], ("pv", "buy", None, "PV", "cart", "fav")[i % 6], t + 7 * user)
            for user in range(4) for i, t in enumerate(at)]
    return _events(spark, [*rows, *rows[:9], (None, 1, "pv", 3), (9, None, "pv", 4), (9, None, None, 4)])


def test_busy_users_have_the_same_visits(spark, monkeypatch):
    ev = _odd_events(spark)
    want = sorted(journeys.user_visits(ev).collect())
    assert len(want) == 21 and sum(r.events for r in want) == 67 and want[-1][3:5] == (2, 0)
    for busy, most in ((0, 1000), (14, 1000), (0, 2)):  # all, some, and only the first two of them
        monkeypatch.setattr(journeys, "_BUSY", busy)
        monkeypatch.setattr(journeys, "_MOST_BUSY", most)
        assert sorted(journeys.user_visits(ev).collect()) == want


def test_events_are_shuffled_once_for_visits(spark):
    visits = journeys.user_visits(_odd_events(spark))
    visits.collect()
    plan = visits._jdf.queryExecution().executedPlan().toString().split("Initial Plan")[0]
    assert plan.count("Exchange hashpartitioning") == 1


def test_retention_by_first_day(spark):
    ev = _events(spark, [(1, 1, "pv", 0), (1, 1, "pv", 9), (1, 1, "pv", 2 * DAY), (2, 1, "buy", DAY - 1), (3, 1, "pv", 7 * DAY), (2, 1, "pv", 8 * DAY)])
    got = {(r.cohort_day, r.day_offset): (r.cohort_users, r.active_users, r.retention_pct) for r in journeys.user_retention(ev).collect()}
    want = {("2017-11-25", day): (2, 0, 0.0) for day in range(8)}
    want |= {("2017-11-25", 0): (2, 2, 100.0), ("2017-11-25", 2): (2, 1, 50.0), ("2017-12-02", 0): (1, 1, 100.0)}
    assert got == want


def test_steps_before_the_first_purchase(spark):
    ev = _events(spark, [
        (1, 1, "pv", 10), (1, 1, "cart", 20), (1, 1, "buy", 50), (1, 1, "fav", 60), (1, 1, "buy", 90),
        (2, 1, "pv", 0), (2, 1, "cart", 5), (2, 1, "buy", 5), (3, 1, "buy", 7), (3, 1, "pv", 8), (4, 1, "pv", 9)])
    got = {(r.viewed, r.carted, r.faved): (r.purchases, r.avg_seconds) for r in journeys.purchase_paths(ev).collect()}
    assert got == {(True, True, False): (2, 22.5), (False, False, False): (1, None)}
