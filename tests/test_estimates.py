"""Tests that compare approximate reports and user sampling against exact results."""

import math
from collections import Counter

import pytest
from pyspark.sql import functions as F

from subtide.metrics import queries, sketches
from subtide.model.queries import sample_users_with_subscriptions
from subtide.model.star import fact_daily_activity
from subtide.sources.folders import open_tables
from subtide.sources.tables import DAILY_USER_SKETCHES, USERS
from tests.support import assert_matches_sql, assert_rows_equal, run_sql


@pytest.fixture(params=["sample", "odd", "empty"])
def folder(request, samples, odd_dir, empty_dir):
    return {"sample": str(samples / "sf0.1"), "odd": odd_dir, "empty": empty_dir}[
        request.param
    ]


@pytest.fixture
def crowd(spark):
    """600,000 skewed events in one month: a third from one user, 0.3% from each of ten, the rest from unique users."""
    row_id = F.col("id")
    user_id = (
        F.when(row_id % 3 == 0, -99)
        .when(row_id % 1500 < 45, -1 - F.floor(row_id / 1500) % 10)
        .otherwise(row_id)
    )
    return spark.range(600_000, numPartitions=8).select(
        user_id.cast("string").alias("user_id"),
        F.make_date(F.lit(2024), F.lit(5), (row_id % 31 + 1).cast("int"))
        .cast("timestamp_ntz")
        .alias("event_time"),
        F.lit("login").alias("event_name"),
    )


def test_approx_active_users_are_within_five_percent(spark, folder, tmp_path):
    sql = """SELECT grain, CAST(date_trunc(grain, event_time) AS DATE), region, count(*), count(DISTINCT user_id)
        FROM (SELECT *, unnest(['day', 'week', 'month', 'quarter']) AS grain FROM raw_events)
        LEFT JOIN raw_users USING (user_id) GROUP BY ALL"""
    exact = {row[:-1]: row[-1] for row in run_sql(sql, folder)[1]}
    result_df = queries.approx_active_users(spark, folder, sketch_store=str(tmp_path))
    estimated = {row[:-1]: row[-1] for row in result_df.collect()}
    assert estimated.keys() == exact.keys()
    assert all(
        abs(estimated[key] - count) <= max(2, 0.05 * count) and estimated[key]
        for key, count in exact.items()
    )
    assert (
        result_df.inputFiles()
        == open_tables(spark, str(tmp_path)).read(DAILY_USER_SKETCHES).inputFiles()
    )


def test_user_sketch_size_is_bounded_at_high_cardinality(spark, crowd):
    daily_sketches_df = sketches.daily_user_sketches(
        fact_daily_activity(crowd), USERS.empty(spark)
    )
    [monthly_row] = sketches.active_users_from_sketches(
        daily_sketches_df, ["month"]
    ).collect()
    assert monthly_row.active_users == pytest.approx(
        crowd.select("user_id").distinct().count(), rel=0.05
    )
    assert daily_sketches_df.agg(F.max(F.length("user_sketch"))).first()[0] < 17_000


def test_weekly_retention_is_exact(spark, folder):
    sql = """WITH members AS (
            SELECT user_id, CAST(date_trunc('week', created_at) AS DATE) AS cohort_week,
                   count(*) OVER (PARTITION BY cohort_week) AS cohort_size FROM raw_users)
        SELECT cohort_week, CAST(date_trunc('week', event_time) AS DATE) AS active_week,
               (active_week - cohort_week) // 7 AS weeks_since_signup, cohort_size,
               count(DISTINCT user_id) AS active_users, active_users / cohort_size AS retention_rate
        FROM members JOIN raw_events USING (user_id) WHERE event_time >= cohort_week
        GROUP BY cohort_week, active_week, cohort_size"""
    assert_matches_sql(queries.approx_weekly_retention(spark, folder), sql, folder)


def test_payment_delay_quantile_rank_error_is_within_half_a_percent(spark, folder):
    sql = """SELECT CAST(date_trunc('month', issued_at) AS DATE), plan_id,
            list_sort(list((epoch_us(paid_at) - epoch_us(issued_at)) / 3.6e9))
        FROM raw_invoices JOIN raw_subscriptions USING (subscription_id) WHERE paid_at IS NOT NULL GROUP BY ALL"""
    exact = {(month, plan): delays for month, plan, delays in run_sql(sql, folder)[1]}
    actual = queries.approx_payment_delay_quantiles(spark, folder).collect()
    assert_rows_equal(
        [row[:3] for row in actual],
        [(*key, len(delays)) for key, delays in exact.items()],
    )
    for month, plan, count, *estimates in actual:
        for quantile, estimate in zip((0.5, 0.9, 0.99), estimates, strict=True):
            min_rank = max(1, math.floor((quantile - 0.005) * count))
            max_rank = min(count, math.ceil((quantile + 0.005) * count) + 1)
            assert (
                exact[month, plan][min_rank - 1] - 1e-6
                <= estimate
                <= exact[month, plan][max_rank - 1] + 1e-6
            )


def assert_heavy_hitters(actual, exact_counts: Counter) -> None:
    monthly_totals = Counter()
    for (month, _), count in exact_counts.items():
        monthly_totals[month] += count
    assert {
        key
        for key, count in exact_counts.items()
        if 500 * count >= monthly_totals[key[0]]
    } <= {row[:2] for row in actual}
    for month, user_id, estimate, month_events in actual:
        assert month_events == monthly_totals[month]
        assert (
            1000 * exact_counts[month, user_id]
            >= month_events
            >= 1000 * abs(estimate - exact_counts[month, user_id])
        )


def test_heavy_accounts_are_within_error_bounds(spark, folder):
    sql = (
        "SELECT CAST(date_trunc('month', event_time) AS DATE), user_id FROM raw_events"
    )
    assert_heavy_hitters(
        queries.approx_heavy_accounts(spark, folder).collect(),
        Counter(run_sql(sql, folder)[1]),
    )


def test_heavy_accounts_are_within_error_bounds_when_sketch_exceeds_capacity(crowd):
    actual = sketches.approx_heavy_accounts(crowd).collect()
    heavy_hitters = crowd.groupBy("user_id").count().where("count > 1").collect()
    exact_counts = Counter(
        {(actual[0].month_start, user_id): count for user_id, count in heavy_hitters}
    )
    exact_counts.update(
        (actual[0].month_start, f"single {i}")
        for i in range(600_000 - exact_counts.total())
    )
    assert len(actual) == len(heavy_hitters) == 11
    assert_heavy_hitters(actual, exact_counts)


def test_user_sample_has_expected_size_and_includes_all_priced_subscriptions(
    spark, folder
):
    sql = """SELECT user_id, subscription_id, plan_id, start_at, end_at, status, price_usd
        FROM raw_users LEFT JOIN (FROM raw_subscriptions JOIN raw_plans USING (plan_id)) USING (user_id)"""
    _, population_rows = run_sql(sql, folder)
    actual = sample_users_with_subscriptions(spark, folder).collect()
    sampled_user_ids = {row.user_id for row in actual}
    assert len(sampled_user_ids) == min(5000, len({row[0] for row in population_rows}))
    assert_rows_equal(
        actual, [row for row in population_rows if row[0] in sampled_user_ids]
    )
