"""Physical plans have the shape the jobs rely on at scale."""

import contextlib
import io

import pytest

from shoptrail.operators import filters, marts, parse, profile
from shoptrail.plans import storage
from shoptrail.session import fresh_folder, unique_name
from shoptrail.sources import tables


def _formatted(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


@pytest.fixture(scope="module")
def ev(spark, sf001):
    return tables.landed_events(spark, sf001)


def test_rankings_limit_each_day_before_the_shuffle(ev):
    plan = _formatted(marts.top_products(ev))
    assert "WindowGroupLimit" in plan and "Partial" in plan


def test_funnel_counts_without_expand(ev):
    assert "Expand" not in _formatted(marts.funnel_stats(ev))


@pytest.mark.parametrize("build", [
    lambda ev, lines: marts.daily_stats(ev),
    lambda ev, lines: marts.hourly_stats(ev),
    lambda ev, lines: marts.funnel_stats(ev),
    lambda ev, lines: profile.profile_hourly_counts(ev),
    lambda ev, lines: parse.scan_event_csv(lines),
    lambda ev, lines: parse.parse_event_lines(lines),
])
def test_no_python_evaluation(ev, spark, sf001, build):
    df = build(ev, tables.behavior_lines(spark, sf001))
    df.collect()  # adaptive execution shows the final, code-generated plan once run
    plan = _formatted(df)
    assert "EvalPython" not in plan and "PythonUDF" not in plan
    # Formatted plans mark operators inside whole-stage code generation with '*'.
    assert "* Project" in plan or "* HashAggregate" in plan or "* Filter" in plan


def test_filters_and_columns_reach_the_scan(ev):
    plan = _formatted(filters.filter_day(ev, "2017-11-28").select("user_id"))
    assert "PushedFilters: [IsNotNull(dt), EqualTo(dt,2017-11-28)]" in plan
    assert "ReadSchema: struct<user_id:bigint,dt:string>" in plan


def test_one_day_jobs_prune_partitions(spark, sf0001):
    ev = tables.landed_events(spark, sf0001)
    root = fresh_folder(spark, "test-plan-landed")
    storage.land_event_table(ev, root)
    name = unique_name("ev")
    storage.register_event_table(spark, name, root, ev)
    storage.recover_partitions(spark, name).collect()
    plan = _formatted(marts.day_daily_stats(spark.table(name), "2017-11-28"))
    assert "PartitionFilters: [(dt#" in plan and " = 2017-11-28)" in plan
    assert "dt=2017-11-28]" in plan
