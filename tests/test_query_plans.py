"""Test the physical plan properties that determine whether a query scales on a large cluster."""

import re

import pytest

from subtide.catalog import QUERIES
from tests.support import get_physical_plan, settings

REPORT_QUERIES = [
    name
    for name, query in QUERIES.items()
    if query.__module__.split(".")[1] in ("model", "quality", "metrics")
]


@pytest.fixture
def plan(spark, samples, no_broadcast):
    with settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        yield lambda name: get_physical_plan(
            QUERIES[name](spark, str(samples / "sf0.001"))
        )


def get_event_scan_columns(plan: str) -> list[set[str]]:
    """Return the columns read by each scan of the events table."""
    scans = re.findall(r"FileScan parquet \[(.*?)\].*raw_events", plan)
    return [set(re.findall(r"(\w+)#", columns)) for columns in scans]


@pytest.mark.parametrize("name", REPORT_QUERIES)
def test_reports_avoid_cross_joins_and_python_execution(plan, name):
    assert not re.search(
        r"CartesianProduct|NestedLoopJoin|EvalPython|InPandas|InArrow|ExistingRDD",
        plan(name),
    )


@pytest.mark.parametrize(
    "name",
    [
        "kpi_daily",
        "retention_cohort_monthly",
        "rolling_active_users",
        "growth_accounting_weekly",
        "customer_360",
    ],
)
def test_events_are_scanned_once_with_column_pruning(plan, name):
    assert get_event_scan_columns(plan(name)) == [{"user_id", "event_time"}]


@pytest.mark.parametrize("name", ["bi_user_daily", "dormant_paying_customers"])
def test_date_filters_are_pushed_down_to_event_scan(plan, name):
    assert re.search(
        r"raw_events.*PushedFilters: \[[^\]]*(GreaterThan|LessThan)\w*\(event_time",
        plan(name),
    )


def test_user_day_grid_is_not_shuffled(plan):
    downstream_plan, explode_node, _ = plan("bi_user_daily").partition(
        "Generate explode"
    )
    assert explode_node and "Exchange" not in downstream_plan


def test_event_properties_are_parsed_once(plan):
    assert plan("feature_adoption_monthly").count("from_json") == 1
