"""Shared business constants and predicates. Label comparisons are case- and whitespace-sensitive."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

from subtide.functions.columns import Expression
from subtide.functions.dates import interval_contains

# Subscription statuses.
ACTIVE = "active"
CANCELED = "canceled"

# Standard product event names.
LOGIN = "login"
FEATURE_USED = "feature_used"
DASHBOARD_VIEW = "dashboard_view"
EXPORT_REPORT = "export_report"
SETTINGS_UPDATE = "settings_update"
EVENT_NAMES = (LOGIN, FEATURE_USED, DASHBOARD_VIEW, EXPORT_REPORT, SETTINGS_UPDATE)

# Session timeout: a session ends when a user is inactive for longer than this.
SESSION_GAP = timedelta(minutes=30)

# Score ranges as (min, max). These are not enforced on stored values.
USAGE_SCALE = (0, 100)
NPS_SCALE = (0, 10)
CSAT_SCALE = (1, 5)


def is_canceled() -> Column:
    """Check whether a subscription is canceled, based on status only. Its end date may be null."""
    return F.col("status") == CANCELED


def is_live_on(day: Expression) -> Column:
    """Check whether `day` is in the subscription's half-open interval [start_at, end_at), regardless of status."""
    return interval_contains("start_at", "end_at", day)


def is_feature_use() -> Column:
    """Check whether an event is a feature usage event, based on its name only."""
    return F.col("event_name") == FEATURE_USED


def is_paid() -> Column:
    """Check whether an invoice has been paid, regardless of any failed attempts."""
    return F.isnotnull("paid_at")


def ever_failed() -> Column:
    """Check whether an invoice has a failed payment attempt, even if it was eventually paid."""
    return F.isnotnull("failed_at")


def is_failed() -> Column:
    """Check whether an invoice has a failed payment attempt and is still unpaid."""
    return ever_failed() & ~is_paid()
