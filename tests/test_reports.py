"""Test reports with non-default parameters and inputs not covered by the shared test tables."""

import json
from datetime import date, datetime

from pyspark.sql import functions as F

from subtide.definitions import load_definition
from subtide.metrics import features, queries
from subtide.model.queries import dim_date, kpi_daily
from subtide.sources import tables
from tests.support import assert_matches_csv, assert_matches_sql, write_tables


def test_feature_affinity_when_user_features_span_multiple_blocks(spark, tmp_path):
    features_by_user = {
        "explorer": range(150),
        "twin": range(150),
        "narrow": range(60, 70),
        "single": [149],
    }
    events = [
        (
            f"{user}{feature_id}",
            user,
            datetime(2024, 1, 1),
            "feature_used",
            json.dumps({"feature": f"f{feature_id}"}),
        )
        for user, feature_ids in features_by_user.items()
        for feature_id in feature_ids
    ]
    folder = write_tables(tmp_path, {tables.EVENTS: events})
    assert_matches_sql(
        queries.feature_affinity(spark, folder),
        load_definition("feature_affinity"),
        folder,
    )


def test_single_user_feature_pairs_are_spread_across_partitions(spark):
    df = spark.range(3000, numPartitions=1).selectExpr(
        "'explorer' AS user_id", "string(id) AS feature"
    )
    pair_counts = [
        count
        for _, count in features.feature_pairs(df)
        .groupBy(F.spark_partition_id())
        .count()
        .collect()
    ]
    assert (
        sum(pair_counts) == 3000 * 2999 // 2 and max(pair_counts) < sum(pair_counts) / 4
    )


def test_mrr_movements_distinguish_plan_changes_from_churn(spark, tmp_path):
    table_data = {
        tables.PLANS: "small,Small,10,monthly\nlarge,Large,30,monthly",
        tables.SUBSCRIPTIONS: """
            first,u,small,2024-01-31,2024-02-10,canceled
            switch,u,large,2024-02-10,2024-03-31,canceled
            again,u,large,2024-05-01,2024-06-01,canceled
            cheaper,u,small,2024-06-01,,active
        """,
    }
    expected = """
        2024-01-01,0,10,0,0,0,0,10,1
        2024-02-01,10,0,0,20,0,0,30,1
        2024-03-01,30,0,0,0,0,-30,0,0
        2024-04-01,0,0,0,0,0,0,0,0
        2024-05-01,0,0,30,0,0,0,30,1
        2024-06-01,30,0,0,0,-20,0,10,1
    """
    folder = write_tables(tmp_path, table_data)
    assert_matches_csv(
        queries.mrr_movements_monthly(spark, folder, as_of=date(2024, 6, 30)), expected
    )


def test_funnel_advances_only_on_strictly_later_events_within_window(spark, tmp_path):
    table_data = {
        tables.USERS: "u,2024-01-01",
        tables.EVENTS: """
            before,u,2023-12-31 23:00:00,login
            a,u,2024-01-01 10:00:00,login
            tie,u,2024-01-01 10:00:00,feature_used
            too_soon,u,2024-01-01 11:00:00,export_report
            b,u,2024-01-02 10:00:00,feature_used
            c,u,2024-01-03 00:00:00,export_report
        """,
    }
    folder = write_tables(tmp_path, table_data)
    assert_matches_csv(
        queries.activation_funnel(spark, folder, days=2), "2024-01-01,1,1,1,0,"
    )
    assert_matches_csv(
        queries.activation_funnel(spark, folder, days=3), "2024-01-01,1,1,1,1,38.0"
    )


def test_single_signup_on_sunday_in_last_iso_week_of_previous_year(spark, tmp_path):
    folder = write_tables(tmp_path, {tables.USERS: "u,2021-01-03"})
    assert_matches_csv(dim_date(spark, folder), "2021-01-03,2021,1,2021-01-01,53,7")
    assert_matches_csv(kpi_daily(spark, folder), "2021-01-03,0,0,1,0,,0,0,0.00")
