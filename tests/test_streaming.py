"""Test that each stream matches a batch query over the same input, regardless of micro-batch boundaries and replays."""

import os
from dataclasses import dataclass
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from subtide.definitions import expand_definitions
from subtide.errors import SubtideError
from subtide.sources import tables
from subtide.sources.folders import create_sandbox
from subtide.sources.warehouse import Warehouse
from subtide.streaming import activity, alerts, ingest, kpis, tickets
from subtide.streaming.runner import Inbox, apply_batch_once, await_streams
from tests.odd_tables import generate_edge_case_tables
from tests.support import assert_matches_csv, assert_matches_sql, create_df, write_table

EVENTS, INVOICES, TICKETS = (kind.incoming for kind in tables.ACTIVITIES)


@dataclass
class DeliveryFileWriter:
    """Writes delivery files to an inbox directory with modification times one second apart."""

    root: Path
    files: int = 0

    def __post_init__(self):
        for table in (EVENTS, INVOICES, TICKETS):
            (self.root / f"{table.name}.parquet").mkdir(parents=True)

    def deliver(self, table, *batches):
        for rows in batches:
            self.files += 1
            path = self.root / f"{self.files}.parquet"
            write_table(path, table, rows)
            os.utime(path, (self.files, 1_700_000_000 + self.files))
            path.rename(self.root / f"{table.name}.parquet" / path.name)

    def run(self, warehouse, start_query):
        """Resume the stream from its checkpoint and process new files, one per micro-batch."""
        await_streams(
            start_query(
                Warehouse(warehouse.spark, warehouse.root),
                Inbox(str(self.root), files_per_batch=1),
            )
        )


@pytest.fixture
def courier(spark, tmp_path):
    return DeliveryFileWriter(tmp_path / "inbox")


def test_streaming_ingest_of_edge_cases_matches_batch_append(spark, odd_dir, courier):
    warehouse = create_sandbox(spark, odd_dir, tables.RAW_TABLES)
    rows = sorted(generate_edge_case_tables()[EVENTS], key=lambda row: row[-2])
    for batch in (rows[:300], rows[200:]):
        courier.deliver(EVENTS, batch[::-1])
        courier.run(warehouse, ingest.start_activity_ingest)
    assert_matches_sql(
        warehouse.read(tables.EVENTS),
        expand_definitions("FROM {{append_new_events}}"),
        odd_dir,
    )
    rejected_sql = """SELECT arrival_id FROM incoming_events
        EXCEPT SELECT arrival_id FROM {{sound_deliveries}} WHERE table_name = 'raw_events'"""
    assert_matches_sql(
        warehouse.read(tables.EVENT_ACTIVITY.rejected).select("arrival_id"),
        expand_definitions(rejected_sql),
        odd_dir,
    )


def test_daily_activity_deduplicates_by_event_id_keeping_first_arrival(
    warehouse, courier
):
    first_batch = """
        a,u,2025-01-02 10:00:00,login,,3,2025-01-02
        a,u,2025-01-01 10:00:00,feature_used,,2,2025-01-02
        b,u,2025-01-01 11:00:00,,,1,2025-01-02
    """
    second_batch = """
        a,other,2025-02-01 10:00:00,login,,4,2025-03-01
        b,u,2025-01-01 11:00:00,login,,5,2025-03-01
        c,u,2019-06-01 00:00:00,login,,6,2025-03-01
    """
    courier.deliver(EVENTS, first_batch)
    courier.run(warehouse, activity.start_daily_activity)
    assert_matches_csv(
        warehouse.read(activity.LIVE_DAILY_ACTIVITY), "2025-01-01,u,1,1,1"
    )
    courier.deliver(EVENTS, second_batch, first_batch)
    courier.run(warehouse, activity.start_daily_activity)
    assert_matches_csv(
        warehouse.read(activity.LIVE_DAILY_ACTIVITY),
        "2025-01-01,u,2,1,1\n2019-06-01,u,1,1,0",
    )


@pytest.mark.parametrize("reaches_warehouse", [False, True])
def test_events_are_processed_exactly_once_despite_crash_before_or_after_publish(
    warehouse, courier, monkeypatch, reaches_warehouse
):
    def failing_publish(self, draft, original_publish=Warehouse._publish):
        if reaches_warehouse or not draft.stream_batches:
            original_publish(self, draft)
        if draft.stream_batches:
            raise InterruptedError

    courier.deliver(EVENTS, "a,u,2025-01-01 10:00:00,login,,1,2025-01-01")
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="InterruptedError"
    ):
        patch.setattr(Warehouse, "_publish", failing_publish)
        courier.run(warehouse, activity.start_daily_activity)
    assert warehouse.read(activity.LIVE_DAILY_ACTIVITY).count() == reaches_warehouse
    courier.deliver(
        EVENTS,
        "a,u,2025-01-01 10:00:00,login,,2,2025-01-01\nb,u,2025-01-01 11:00:00,login,,3,2025-01-01",
    )
    courier.run(warehouse, activity.start_daily_activity)
    assert_matches_csv(
        warehouse.read(activity.LIVE_DAILY_ACTIVITY), "2025-01-01,u,2,1,0"
    )


def test_stream_uses_rocksdb_state_store_and_preserves_session_conf(
    spark, warehouse, courier
):
    original_conf = spark.conf.getAll
    stream = activity.start_daily_activity(
        warehouse, Inbox(str(courier.root), "100 milliseconds", state_partitions=2)
    )
    try:
        courier.deliver(EVENTS, "a,u,2025-01-01 10:00:00,login,,1,2025-01-01")
        stream.processAllAvailable()
    finally:
        stream.stop()
    assert_matches_csv(
        warehouse.read(activity.LIVE_DAILY_ACTIVITY), "2025-01-01,u,1,1,0"
    )
    [state] = [
        progress.stateOperators[0]
        for progress in stream.recentProgress
        if progress.numInputRows
    ]
    assert state.numShufflePartitions == 2 and "rocksdbPutCount" in state.customMetrics
    assert spark.conf.getAll == original_conf


def test_stream_with_lost_checkpoint_is_rejected(spark, warehouse):
    applied = []
    for batch_id in (0, 1, 1):
        apply_batch_once(
            warehouse,
            "test",
            spark.range(1),
            batch_id,
            lambda draft, df: applied.append(df.count()),
        )
    assert applied == [1, 1]
    with pytest.raises(SubtideError, match="at batch 0, but the warehouse has batch 1"):
        apply_batch_once(warehouse, "test", spark.range(1), 0, lambda draft, df: None)


def test_late_event_merges_sessions_across_month_boundary(warehouse, courier):
    initial_events = """
        a,u,2025-01-31 23:30:00,login,,1,2025-02-01
        b,u,2025-02-01 00:30:00,login,,2,2025-02-01
        c,u,2025-02-01 01:00:00.000001,login,,3,2025-02-01
        d,other,2025-01-31 23:45:00,login,,4,2025-02-01
    """
    courier.deliver(EVENTS, initial_events)
    courier.run(warehouse, activity.start_user_sessions)
    assert warehouse.read(activity.LIVE_SESSIONS).count() == 4
    in_gap = "e,u,2025-02-01 00:00:00,login,,5,2025-06-01"
    in_session = "f,u,2025-01-31 23:31:00,login,,6,2025-06-01"
    courier.deliver(EVENTS, in_gap, in_session, initial_events)
    courier.run(warehouse, activity.start_user_sessions)
    expected = """
        u,2025-01-31 23:30:00,2025-02-01 00:30:00,4
        u,2025-02-01 01:00:00.000001,2025-02-01 01:00:00.000001,1
        other,2025-01-31 23:45:00,2025-01-31 23:45:00,1
    """
    assert_matches_csv(warehouse.read(activity.LIVE_SESSIONS), expected)


def test_kpis_are_updated_when_invoices_are_paid_or_change_date(warehouse, courier):
    unpaid = "i,s,10.00,2025-01-01 09:00:00,,2025-01-02,,1,2025-01-02\nj,s,5.00,2024-12-05 09:00:00,,,,2,2025-01-02"
    courier.deliver(INVOICES, unpaid)
    courier.deliver(EVENTS, "x,u,2025-01-01 10:00:00,login,,1,2025-01-01")
    courier.run(warehouse, kpis.start_daily_kpis)
    assert_matches_csv(
        warehouse.read(kpis.LIVE_KPIS),
        "2025-01-01,1,0,1,0.00,1\n2024-12-05,0,0,0,0.00,1",
    )

    paid = """
        i,s,10.00,2025-01-01 09:00:00,2025-01-09,2025-01-02,,3,2025-01-09
        j,s,5.00,2025-01-01 09:00:00,2025-01-09,,,4,2025-01-09
    """
    courier.deliver(INVOICES, paid, unpaid)
    courier.deliver(
        EVENTS,
        "y,u,2025-01-01 12:00:00,login,,2,2025-01-09\nz,v,2025-01-01 12:00:00,login,,3,2025-01-09",
    )
    courier.deliver(
        TICKETS,
        "x,u,2025-01-03 10:00:00,,,,1,2025-01-09",
        "x,u,2025-01-04 10:00:00,,,,2,2025-01-09",
    )
    courier.run(warehouse, kpis.start_daily_kpis)
    assert_matches_csv(
        warehouse.read(kpis.LIVE_KPIS),
        "2025-01-01,2,0,0,15.00,2\n2025-01-03,0,1,0,0.00,0",
    )


def test_ticket_reopens_are_counted_within_and_across_batches(warehouse, courier):
    def build_updates(*resolutions):
        return "\n".join(
            f"t,u,2025-01-01,bug,{day},,{arrival_id},2025-01-09"
            for arrival_id, day in resolutions
        )

    courier.deliver(TICKETS, build_updates((2, "2025-01-02"), (1, ""), (1, "")))
    courier.run(warehouse, tickets.start_ticket_state)
    assert_matches_csv(
        warehouse.read(tickets.LIVE_TICKETS),
        "t,u,2025-01-01,bug,2025-01-02,,resolved,2,0,2",
    )
    courier.deliver(
        TICKETS,
        build_updates(
            (2, "2025-01-02"), (3, ""), (999_999, "2025-01-05"), (1_000_000, "")
        ),
    )
    courier.run(warehouse, tickets.start_ticket_state)
    assert_matches_csv(
        warehouse.read(tickets.LIVE_TICKETS), "t,u,2025-01-01,bug,,,open,5,2,1000000"
    )


def test_payment_alert_is_emitted_once_regardless_of_arrival_order(
    spark, warehouse, courier
):
    with warehouse.change() as draft:
        draft.replace(
            tables.SUBSCRIPTIONS,
            create_df(spark, tables.SUBSCRIPTIONS, "s,u,p,2024-01-01,,active"),
        )
    failed_invoices = """
        i,unknown,1.00,2025-01-01,,2025-01-01 00:00:00,,1,2025-02-05
        i,s,,,,2025-01-30 12:00:00,,2,2025-02-05
        i,s,1.00,2025-01-01,2025-02-04,2025-02-03 00:00:00,,3,2025-02-05
    """
    courier.deliver(
        TICKETS,
        "edge,u,2025-02-02 12:00:00,,,,1,2025-02-02\nover,u,2025-02-02 12:00:01,,,,2,2025-02-02",
    )
    courier.run(warehouse, alerts.start_payment_alerts)
    courier.deliver(INVOICES, failed_invoices, failed_invoices)
    courier.deliver(
        TICKETS,
        "same,u,2025-01-30 12:00:00,,,,3,2025-02-05\nother,v,2025-01-31 00:00:00,,,,4,2025-02-05",
        "after,u,2025-02-01 00:00:00,,,,5,2025-09-01\nedge,u,2025-01-31 00:00:00,,,,6,2025-09-01",
    )
    courier.run(warehouse, alerts.start_payment_alerts)
    alerts_df = warehouse.read(alerts.PAYMENT_ALERTS).select(
        "ticket_id", "ticket_created_at"
    )
    assert_matches_csv(
        alerts_df,
        "edge,2025-02-02 12:00:00\nsame,2025-01-30 12:00:00\nafter,2025-02-01 00:00:00",
    )
