"""Staging views bound to a raw table source."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from subtide.model import staging
from subtide.sources.folders import TableSource
from subtide.sources.tables import (
    EVENTS,
    INVOICES,
    PLANS,
    SUBSCRIPTIONS,
    TICKETS,
    USER_ATTRIBUTES,
    USERS,
)


class StagingLayer:
    """The six staging views over a source. Raw tables are read lazily, on first access to a view that needs them."""

    def __init__(self, source: TableSource):
        self._raw = source

    @cached_property
    def users(self) -> DataFrame:
        return staging.stg_users(self._raw.read(USERS), self._raw.read(USER_ATTRIBUTES))

    @cached_property
    def signups(self) -> DataFrame:
        """A projection of `users` to `user_id` and `signup_date` that avoids the join with user attributes."""
        return self._raw.read(USERS).select(
            "user_id", F.col("created_at").alias("signup_date")
        )

    @cached_property
    def plans(self) -> DataFrame:
        return staging.stg_plans(self._raw.read(PLANS))

    @cached_property
    def subscriptions(self) -> DataFrame:
        return staging.stg_subscriptions(
            self._raw.read(SUBSCRIPTIONS), self._raw.read(PLANS)
        )

    @cached_property
    def events(self) -> DataFrame:
        return staging.stg_events(self._raw.read(EVENTS))

    @cached_property
    def invoices(self) -> DataFrame:
        return staging.stg_invoices(self._raw.read(INVOICES))

    @cached_property
    def tickets(self) -> DataFrame:
        return staging.stg_tickets(self._raw.read(TICKETS))

    def register_views(self) -> None:
        """Register the staging views as Spark SQL temporary views named `stg_users`, `stg_plans`, etc."""
        for name in (
            "users",
            "plans",
            "subscriptions",
            "events",
            "invoices",
            "tickets",
        ):
            getattr(self, name).createOrReplaceTempView(f"stg_{name}")
