"""Test reports on small inputs with hand-computed expected values that are independent of the SQL definitions."""

from datetime import date

import pytest
from pyspark.sql import functions as F

from subtide.metrics import queries
from subtide.quality import queries as quality
from subtide.sources import tables
from tests import small_shop
from tests.support import assert_matches_csv, write_tables


@pytest.fixture
def shop_dir(spark, tmp_path) -> str:
    return write_tables(tmp_path, small_shop.RAW_ROWS | small_shop.DELIVERIES)


def test_customer_360_metrics_are_not_inflated_by_join_fanout(spark, shop_dir):
    expected = """
        c1,Retail,EU,2024-01-30,1,1.14,4,3,2024-02-04 08:00:00,2.28,0,0,0,,9
        c2,Retail,NA,2024-01-30,1,0,1,1,2024-01-31 00:00:00,0,1,2,1,3.5,1
        c3,Health,EU,2024-01-31,1,20,0,0,,20,0,1,1,,
        c4,Health,APAC,2024-02-01,1,0,1,1,2024-01-31 12:00:00,0,0,0,0,,5
        c5,Media,EU,2024-02-02,1,0,1,1,2024-02-01 11:00:00,0,0,0,0,,7
    """
    assert_matches_csv(queries.customer_360(spark, shop_dir), expected)


def test_usage_before_subscription_has_null_plan(spark, shop_dir):
    expected = "2024-01-01,pro_m,3,1,2\n2024-01-01,,1,0,1\n2024-02-01,pro_m,2,0,1\n2024-02-01,,1,1,1"
    assert_matches_csv(queries.usage_by_plan(spark, shop_dir), expected)


def test_regional_churn_rate_uses_opening_customer_count(spark, shop_dir):
    expected = """
        2024-01-01,EU,1,2,0,0,,0,1.14
        2024-01-01,NA,1,1,0,0,,2,0
        2024-01-01,APAC,1,0,0,0,,0,0
        2024-02-01,EU,2,1,2,0,0.0,1,21.14
        2024-02-01,NA,0,0,1,1,1.0,0,0
        2024-02-01,APAC,0,1,0,0,,0,0
    """
    assert_matches_csv(
        queries.kpi_monthly_by_region(spark, shop_dir, as_of=date(2024, 2, 29)),
        expected,
    )


def test_backlog_carries_open_tickets_forward_on_days_without_activity(spark, shop_dir):
    expected = """
        2024-01-31,bug,2,1,1,2024-01-31
        2024-02-01,bug,0,0,1,2024-01-31
        2024-02-02,bug,0,0,1,2024-01-31
        2024-02-03,bug,0,0,1,2024-01-31
        2024-01-31,billing,0,0,0,
        2024-02-01,billing,0,0,0,
        2024-02-02,billing,0,0,0,
        2024-02-03,billing,1,0,1,2024-02-03
    """
    assert_matches_csv(queries.ticket_backlog_daily(spark, shop_dir), expected)


def test_reconciliation_finds_missing_not_due_and_duplicate_invoices(spark, tmp_path):
    invoices = (
        small_shop.RAW_ROWS[tables.INVOICES] + "early,sub_c5,-3.00,2024-01-15 09:00:00"
    )
    folder = write_tables(tmp_path, small_shop.RAW_ROWS | {tables.INVOICES: invoices})
    expected = """
        sub_c2,2024-01-01,missing,0,1.14,0,-1.14
        sub_c3,2024-01-01,missing,0,20,0,-20
        sub_c3,2024-02-01,amount_differs,2,20,40,20
        sub_c4,2024-02-01,missing,0,20,0,-20
        sub_c5,2024-01-01,not_due,1,0,-3,-3
        sub_c5,2024-02-01,missing,0,20,0,-20
    """
    assert_matches_csv(
        queries.invoice_reconciliation(spark, folder, as_of=date(2024, 2, 29)), expected
    )


def test_failed_and_open_invoices_move_through_all_aging_buckets(spark, shop_dir):
    expected = """
        2024-02-29,0-30,2,2,21.14
        2024-03-31,31-60,2,2,21.14
        2024-04-30,61-90,2,2,21.14
        2024-05-31,over_90,2,2,21.14
    """
    assert_matches_csv(
        queries.receivables_aging(spark, shop_dir, as_of=date(2024, 5, 31)), expected
    )


def test_every_delivery_has_one_outcome(spark, shop_dir):
    expected = """
        incoming_events,inserted,4
        incoming_events,repeat,1
        incoming_events,already_stored,1
        incoming_events,missing_event_name,2
        incoming_events,missing_event_time,1
        incoming_events,unknown_user_id,1
        incoming_invoices,inserted,1
        incoming_tickets,inserted,1
    """
    assert_matches_csv(quality.delivery_outcomes(spark, shop_dir), expected)


def test_upgrade_counts_toward_net_but_not_gross_retention(spark, tmp_path):
    table_data = {
        tables.PLANS: "small,Small,10,monthly\nlarge,Large,30,monthly",
        tables.SUBSCRIPTIONS: """
            a,grows,small,2024-01-15,2024-02-10,canceled
            b,grows,large,2024-02-10,,active
            c,pauses,large,2024-01-31,2024-02-29,canceled
            d,pauses,small,2024-03-01,,active
        """,
    }
    expected = """
        2024-01-01,2024-01-01,2,2,40,40,1.0,1.0
        2024-01-01,2024-02-01,2,1,40,30,0.75,0.25
        2024-01-01,2024-03-01,2,2,40,40,1.0,0.5
    """
    folder = write_tables(tmp_path, table_data)
    assert_matches_csv(
        queries.revenue_retention_cohorts(spark, folder, as_of=date(2024, 3, 31)),
        expected,
    )


def test_user_drops_out_of_rolling_windows_after_7_and_30_days(spark, tmp_path):
    events = "1,a,2024-01-01,x\n2,b,2024-01-01,x\n3,b,2024-01-01,x\n4,b,2024-01-08,x\n5,c,2024-01-31,x"
    actual = queries.rolling_active_users(
        spark, write_tables(tmp_path, {tables.EVENTS: events})
    )
    expected = """
        2024-01-01,2,2,2,1.0
        2024-01-07,0,2,2,0.0
        2024-01-08,1,1,2,0.5
        2024-01-30,0,0,2,0.0
        2024-01-31,1,1,2,0.5
    """
    assert actual.count() == 31
    assert_matches_csv(actual.where(F.day("date_day").isin(1, 7, 8, 30, 31)), expected)


def test_win_backs_exclude_plan_changes_and_distinguish_quick_from_late_returns(
    spark, tmp_path
):
    subscriptions = """
        a,switches,p,2024-01-01,2024-02-10,canceled
        b,switches,q,2024-02-10,,active
        c,quick,p,2024-01-01,2024-02-01,canceled
        d,quick,p,2024-02-11,,active
        e,slow,p,2024-01-01,2024-02-01,canceled
        f,slow,p,2024-05-11,,active
        g,gone,p,2024-01-01,2024-02-29,canceled
        h,not_yet,p,2024-01-01,2024-02-15,canceled
        i,not_yet,p,2025-01-01,,active
    """
    folder = write_tables(tmp_path, {tables.SUBSCRIPTIONS: subscriptions})
    assert_matches_csv(
        queries.customer_win_backs(spark, folder), "2024-02-01,4,2,1,0.5,55.0"
    )


def test_duplicate_events_require_same_user_event_name_and_timestamp(spark, tmp_path):
    events = """
        first,u,2024-01-05 10:00:00,login
        retry,u,2024-01-05 10:00:00,login
        later,u,2024-01-05 10:00:00.000001,login
        other_user,v,2024-01-05 10:00:00,login
        other_name,u,2024-01-05 10:00:00,Login
    """
    actual = quality.double_counted_events(
        spark, write_tables(tmp_path, {tables.EVENTS: events})
    )
    assert_matches_csv(
        actual, "2024-01-01,login,4,3,1,0.25\n2024-01-01,Login,1,1,0,0.0"
    )
