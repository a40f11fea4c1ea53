"""Tests for incremental jobs: bookmark-based ingestion, late-arriving batches, upserts and the billing run."""

from datetime import date, datetime

import pytest

from subtide.plans import ingest, queries
from subtide.plans.billing_run import issue_due_invoices
from subtide.plans.bookmarks import (
    ACTIVITY_INGEST,
    BILLING_RUN,
    read_bookmark,
    set_bookmark,
)
from subtide.sources.folders import TableFolder
from subtide.sources.tables import (
    EVENT_ACTIVITY,
    EVENTS,
    INVOICE_ACTIVITY,
    INVOICES,
    TICKETS,
)
from tests.small_shop import DELIVERIES
from tests.support import assert_matches_csv, assert_rows_equal, create_df, write_tables

RUN_DAY = date(2024, 2, 6)
QUARANTINED_EVENTS = "2,missing_event_name\n6,unknown_user_id\n7,missing_event_time"


@pytest.fixture
def inbox(spark, tmp_path):
    return TableFolder(spark, write_tables(tmp_path / "inbox", DELIVERIES))


def commit_bookmark(warehouse, job, bookmark):
    with warehouse.change() as txn:
        set_bookmark(txn, job, bookmark)
    return warehouse.current()


def test_ingest_loads_only_dates_after_bookmark(shop, inbox):
    initial_snapshot = commit_bookmark(
        shop, ACTIVITY_INGEST, datetime(2024, 2, 4, 23, 30)
    )
    assert ingest.ingest_activity(shop, inbox, RUN_DAY) == {
        "raw_events": 2,
        "raw_invoices": 1,
        "raw_tickets": 1,
    }
    appended_df = shop.current().read_unshared(EVENTS, initial_snapshot)
    assert_matches_csv(
        appended_df.select("event_id", "event_name"), "n1,first_sound\nn4,login"
    )
    assert_matches_csv(
        shop.read(EVENT_ACTIVITY.rejected).select("arrival_id", "reason"),
        QUARANTINED_EVENTS,
    )

    for same_or_earlier_day in (RUN_DAY, date(2024, 2, 5)):
        assert set(
            ingest.ingest_activity(shop, inbox, same_or_earlier_day).values()
        ) == {0}
        assert read_bookmark(shop.current(), ACTIVITY_INGEST) == RUN_DAY


def test_ingest_resumes_after_failure_between_writes(spark, shop, inbox):
    class FailingTableFolder(TableFolder):
        def read(self, table):
            if table == INVOICE_ACTIVITY.incoming:
                raise ConnectionError
            return super().read(table)

    commit_bookmark(shop, ACTIVITY_INGEST, date(2024, 2, 4))
    with pytest.raises(ConnectionError):
        ingest.ingest_activity(
            shop, FailingTableFolder(spark, inbox.root), RUN_DAY, parallel=False
        )
    assert [shop.read(table).count() for table in (EVENTS, INVOICES, TICKETS)] == [
        9,
        5,
        3,
    ]
    assert read_bookmark(shop.current(), ACTIVITY_INGEST) == date(2024, 2, 4)

    assert ingest.ingest_activity(shop, inbox, RUN_DAY) == {
        "raw_events": 0,
        "raw_invoices": 1,
        "raw_tickets": 1,
    }
    assert_matches_csv(
        shop.read(EVENT_ACTIVITY.rejected).select("arrival_id", "reason"),
        QUARANTINED_EVENTS,
    )


def test_forced_rebuild_loads_only_lookback_window_and_preserves_other_bookmarks(
    shop, inbox
):
    commit_bookmark(shop, ACTIVITY_INGEST, date(2024, 3, 1))
    commit_bookmark(shop, "other", date(2020, 1, 1))
    for _ in range(2):
        ingest.ingest_activity(
            shop, inbox, RUN_DAY, lookback_days=2, force_rebuild=True
        )
        assert_matches_csv(shop.read(EVENTS).select("event_id"), "late\nn1\ne1\nn4")
    assert [
        read_bookmark(shop.current(), job) for job in (ACTIVITY_INGEST, "other")
    ] == [RUN_DAY, date(2020, 1, 1)]


def test_appending_duplicate_or_empty_batch_is_noop(spark, shop, inbox):
    incoming_df = inbox.read(EVENT_ACTIVITY.incoming)
    assert ingest.append_batch(shop, EVENT_ACTIVITY, incoming_df) == 4
    snapshot = shop.current()
    for batch_df in (incoming_df, EVENT_ACTIVITY.incoming.empty(spark)):
        assert ingest.append_batch(shop, EVENT_ACTIVITY, batch_df) == 0
    assert shop.current() is snapshot


def test_dry_run_returns_result_without_modifying_warehouse(spark, shop, inbox):
    ingest.ingest_activity(shop, inbox, RUN_DAY, lookback_days=0)
    initial_snapshot = shop.current()
    assert queries.append_new_events(spark, shop.root, inbox=inbox.root).count() == 11
    assert shop.current() is initial_snapshot and shop.read(EVENTS).count() == 8


def test_interrupted_upsert_can_be_retried_without_data_loss(spark, shop, monkeypatch):
    updates_csv = """
        i4,sub_c3,20.00,2024-02-01 09:00:00,2024-02-09 09:00:00,,,2,2024-02-09
        i4,sub_c3,20.00,2024-02-01 09:00:00,,2024-02-05 09:00:00,declined,1,2024-02-05
        i4,sub_c3,,2024-02-01 09:00:00,,,,3,2024-02-10
        j1,sub_c1,5.00,2024-03-01 09:00:00,,,,4,2024-03-01
    """
    updates_df = create_df(spark, INVOICE_ACTIVITY.incoming, updates_csv)
    original_df = shop.read(INVOICES)

    def upsert_then_fail(*args, upsert=ingest.upsert):
        upsert(*args)
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(ingest, "upsert", upsert_then_fail)
        ingest.upsert_batch(shop, INVOICE_ACTIVITY, updates_df)
    assert_rows_equal(shop.read(INVOICES), original_df)

    upserted_csv = "i4,sub_c3,20.00,2024-02-01 09:00:00,2024-02-09 09:00:00\nj1,sub_c1,5.00,2024-03-01 09:00:00"
    for _ in range(2):
        assert ingest.upsert_batch(shop, INVOICE_ACTIVITY, updates_df) == 2
        assert_rows_equal(
            shop.read(INVOICES),
            original_df.where("invoice_id != 'i4'").union(
                create_df(spark, INVOICES, upserted_csv)
            ),
        )


class TestBillingRun:
    def test_first_run_bills_from_month_containing_lookback_start(self, shop):
        assert issue_due_invoices(shop, date(2024, 3, 5), lookback_days=24) == 8

    def test_incremental_run_starts_at_next_month_and_skips_existing_invoices(
        self, shop
    ):
        initial_snapshot = commit_bookmark(shop, BILLING_RUN, date(2024, 2, 9))
        assert issue_due_invoices(shop, date(2024, 3, 5)) == 3
        expected_csv = """
            inv_sub_c1_202403,sub_c1,1.14,2024-03-01 09:00:00
            inv_sub_c3_202403,sub_c3,20.00,2024-03-01 09:00:00
            inv_sub_c5_202403,sub_c5,20.00,2024-03-01 09:00:00
        """
        assert_matches_csv(
            shop.current().read_unshared(INVOICES, initial_snapshot), expected_csv
        )
        assert read_bookmark(shop.current(), BILLING_RUN) == date(2024, 3, 5)

        commit_bookmark(shop, BILLING_RUN, date(2024, 2, 29))
        assert issue_due_invoices(shop, date(2024, 3, 31)) == 0
        assert issue_due_invoices(shop, date(2024, 4, 1)) == 3
