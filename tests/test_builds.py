"""Test building, refreshing and exporting the analytics and BI layers on the `small_shop` dataset."""

from datetime import date

import pytest

from subtide.errors import AlreadyBuiltError, DataQualityError
from subtide.model import queries, star
from subtide.plans import analytics, reporting
from subtide.sources import tables
from subtide.sources.csv_files import read_csv
from subtide.sources.folders import create_sandbox
from tests import small_shop
from tests.support import assert_matches_csv, assert_rows_equal, create_df, write_tables

RUN_DAY = date(2024, 2, 4)

EXPECTED_ROWS = {
    tables.KPI_DAILY: small_shop.KPI_DAILY,
    tables.BI_KPI_DAILY: small_shop.KPI_DAILY,
    tables.DIM_PLAN: small_shop.RAW_ROWS[tables.PLANS],
    tables.BI_COHORT_RETENTION: """
        2024-01-01,2024-01-01,0,3,2,0.6666666666666666
        2024-01-01,2024-02-01,1,3,1,0.3333333333333333
        2024-02-01,2024-02-01,0,2,1,0.5
    """,
    tables.FACT_DAILY_SUPPORT: "2024-01-31,c2,2,1.5,3.5\n2024-02-03,c3,1,,",
    tables.FACT_CHURN: "2024-02-01,sub_c2,c2,pro_m\n2024-02-01,sub_c4,c4,basic_m\n2024-06-15,sub_c5,c5,basic_m",
    tables.BI_SUBSCRIPTION_MONTHLY: """
        2024-01-01,sub_c1,c1,pro_m,Pro,1.14,1.14,1,1,0,1.14,0.00,0,
        2024-02-01,sub_c1,c1,pro_m,Pro,1.14,1.14,1,1,0,1.14,0.00,0,
        2024-02-01,sub_c2,c2,pro_m,Pro,1.14,1.14,1,0,1,0.00,1.14,1,2024-02-01
        2024-02-01,sub_c3,c3,basic_m,Basic,20.00,20.00,2,1,0,20.00,0.00,0,
    """,
}


@pytest.fixture(scope="module")
def built(spark, tmp_path_factory):
    warehouse = create_sandbox(
        spark,
        write_tables(tmp_path_factory.mktemp("shop"), small_shop.RAW_ROWS),
        tables.RAW_TABLES,
    )
    assert list(analytics.build_analytics(warehouse, rebuild=False).values()) == [
        5,
        2,
        6,
        6,
        2,
        4,
        3,
        6,
        3,
    ]
    assert list(
        reporting.build_bi_report(
            warehouse, RUN_DAY, days_back=2, rebuild=False
        ).values()
    ) == [15, 4, 6, 3]
    return warehouse


def append(warehouse, table, csv_rows):
    with warehouse.change() as transaction:
        transaction.append(table, create_df(warehouse.spark, table, csv_rows))
    return warehouse.current()


@pytest.mark.parametrize("table", EXPECTED_ROWS, ids=lambda table: table.full_name)
def test_tables_match_hand_computed_rows(built, table):
    assert_matches_csv(built.read(table), EXPECTED_ROWS[table])


def test_queries_accept_warehouse_location(spark, built):
    scores_df = queries.customer_scores(spark, built.root).where(
        "user_id IN ('c2', 'c3', 'c4')"
    )
    expected = "c2,10,1,1.14,0.58,0.35,0.0045,1\nc3,50,7,10.00,2.1,0.05,0.002,4\nc4,50,5,20.00,2.1,0.15,0.0022,2"
    assert_matches_csv(scores_df, expected)


def test_building_existing_layers_raises_when_rebuild_is_disabled(built):
    with pytest.raises(AlreadyBuiltError, match="dim_user"):
        analytics.build_analytics(built, rebuild=False)
    with pytest.raises(AlreadyBuiltError, match="user_daily"):
        reporting.build_bi_report(built, RUN_DAY, rebuild=False)


def test_failed_audit_leaves_existing_tables_unchanged(spark, shop):
    analytics.build_analytics(shop)
    views = ("users", "plans", "subscriptions", "events", "invoices", "tickets")
    assert [spark.table(f"stg_{name}").count() for name in views] == [5, 2, 5, 7, 5, 3]
    snapshot_before = append(shop, tables.USERS, "c1,2020-01-01")
    with pytest.raises(DataQualityError, match="analytics.dim_user"):
        analytics.build_analytics(shop)
    assert shop.current() is snapshot_before
    assert_matches_csv(shop.read(tables.KPI_DAILY), small_shop.KPI_DAILY)


def test_repeated_exports_match_source_tables(spark, built, tmp_path):
    paths = reporting.export_bi_report(built, str(tmp_path / "new"))
    assert sorted(paths) == [
        "bi_report_cohort_retention",
        "bi_report_kpi_daily",
        "bi_report_subscription_monthly",
    ]
    paths = reporting.export_bi_report(
        built, str(tmp_path / "new"), include_user_daily=True, user_daily_limit=0
    )
    for table in tables.BI_TABLES:
        assert_rows_equal(
            read_csv(spark, paths[table.flat_name], table.schema), built.read(table)
        )


def test_positive_row_limit_applies_only_to_user_daily_export(spark, built, tmp_path):
    paths = reporting.export_bi_report(
        built, str(tmp_path), include_user_daily=True, user_daily_limit=2
    )
    preview_df = read_csv(spark, paths["bi_report_user_daily"]).select(
        "date_day", "user_id"
    )
    assert_matches_csv(preview_df, "2024-02-02,c1\n2024-02-02,c2")
    assert read_csv(spark, paths["bi_report_kpi_daily"]).count() == 6


def test_incremental_refresh_matches_rebuild_and_rewrites_only_affected_partitions(
    spark, shop
):
    fact_table = tables.FACT_DAILY_ACTIVITY
    with shop.change() as transaction:
        transaction.replace(
            fact_table, star.fact_daily_activity(transaction.read(tables.EVENTS))
        )
    partitions_before = set(shop.current().folders_of(fact_table))
    csv_rows = "n1,c1,2024-02-01 23:00:00,feature_used,,1,2024-03-09\nn2,c3,2024-03-09 10:00:00,login,,2,2024-03-09"
    incoming_df = create_df(spark, tables.EVENT_ACTIVITY.incoming, csv_rows)
    assert [analytics.refresh_daily_activity(shop, incoming_df) for _ in range(2)] == [
        2,
        0,
    ]
    assert_rows_equal(
        shop.read(fact_table), star.fact_daily_activity(shop.read(tables.EVENTS))
    )
    assert {
        partition.period
        for partition in partitions_before ^ set(shop.current().folders_of(fact_table))
    } == {"2024-02-01", "2024-03-09"}


def test_churn_mart_quarantines_users_that_violate_key_uniqueness(shop):
    mart = tables.CUSTOMER_CHURN_SUMMARY
    assert analytics.build_churn_summary(shop, strict=True) == 5
    append(shop, tables.NPS, "second,c1,2024-03-01,3")
    append(
        shop,
        tables.SUBSCRIPTIONS,
        "more,c2,basic_m,2024-03-01,,active\nunpriced,c3,gone_m,2024-03-01,,active",
    )
    with pytest.raises(
        DataQualityError, match="1 several_subscriptions, 1 several_surveys"
    ):
        analytics.build_churn_summary(shop, strict=True)
    assert shop.read(mart).count() == 5

    assert analytics.build_churn_summary(shop) == 3
    assert_matches_csv(
        shop.read(mart).select("user_id", "is_churned", "nps_score"),
        "c3,1,\nc4,1,5\nc5,1,7",
    )
    assert_matches_csv(
        shop.read(tables.AMBIGUOUS_CUSTOMERS),
        "c1,1,2,several_surveys\nc2,2,1,several_subscriptions",
    )
