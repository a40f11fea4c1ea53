"""Daily pipeline: load the customer feed and activity, build the raw, analytics and BI layers, and export CSVs."""

from __future__ import annotations

import logging
from dataclasses import dataclass, field
from datetime import date, datetime, time

from subtide.defaults import DAYS_BACK, LOOKBACK_DAYS
from subtide.plans.analytics import build_analytics
from subtide.plans.feed_load import load_customers, open_feed, refresh_attributes
from subtide.plans.ingest import ingest_activity
from subtide.plans.reporting import build_bi_report, export_bi_report
from subtide.sources.folders import TableFolder
from subtide.sources.tables import (
    ANALYTICS_TABLES,
    RAW_TABLES,
    RUN_LOG,
    USER_ATTRIBUTES,
)
from subtide.sources.warehouse import Warehouse

logger = logging.getLogger(__name__)


@dataclass
class RunReport:
    """Summary of a pipeline run: the number of rows written per stage and table, and the export paths."""

    row_counts: dict[str, dict[str, int]] = field(default_factory=dict)
    exports: dict[str, str] = field(default_factory=dict)

    def record(self, stage: str, counts: dict[str, int]) -> None:
        logger.info("%s: %s", stage, counts)
        self.row_counts[stage] = counts


def run_warehouse(
    warehouse: Warehouse,
    *,
    feed_path: str,
    inbox_dir: str,
    export_dir: str,
    run_day: date,
    lookback_days: int | None = LOOKBACK_DAYS,
    days_back: int = DAYS_BACK,
    force_reload: bool = False,
    force_rebuild: bool = False,
    strict: bool = False,
    date_format: str | None = None,
) -> RunReport:
    """Run all stages in order, stopping at the first failure. Safe to rerun at any time, including after a failure.

    `force_reload` replaces existing customers and `force_rebuild` replaces existing activity. `strict` fails on feed
    rows that would otherwise be quarantined. Set `date_format` if the feed's dates are not ISO.
    """
    report = RunReport()
    warehouse.create(*RAW_TABLES, RUN_LOG, *ANALYTICS_TABLES)
    with open_feed(warehouse.spark, feed_path, date_format) as feed:
        report.record(
            "customers",
            load_customers(warehouse, feed, force=force_reload, strict=strict),
        )
        attribute_count = refresh_attributes(
            warehouse, feed, datetime.combine(run_day, time(23, 59, 59)), strict=strict
        )
        report.record("attributes", {USER_ATTRIBUTES.name: attribute_count})
    inbox = TableFolder(warehouse.spark, inbox_dir)
    insert_counts = ingest_activity(
        warehouse,
        inbox,
        run_day,
        lookback_days=lookback_days,
        force_rebuild=force_rebuild,
    )
    report.record("activity", insert_counts)
    report.record("analytics", build_analytics(warehouse))
    report.record("bi_report", build_bi_report(warehouse, run_day, days_back=days_back))
    report.exports = export_bi_report(warehouse, export_dir)
    logger.info("exports: %s", report.exports)
    return report
