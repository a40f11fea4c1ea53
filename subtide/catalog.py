"""Registry of the library's queries and tables, keyed by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from subtide.learning import queries as learning
from subtide.metrics import queries as metrics
from subtide.model import queries as model
from subtide.plans import queries as plans
from subtide.quality import queries as quality
from subtide.sources import tables
from subtide.sources.warehouse import Release
from subtide.streaming import activity, alerts, kpis, tickets

QUERIES: dict[str, Callable[..., DataFrame]] = {
    name: member
    for module in (model, quality, plans, metrics, learning)
    for name, member in vars(module).items()
    if inspect.isfunction(member)
    and member.__module__ == module.__name__
    and not name.startswith("_")
}

TABLES: dict[str, tables.Table] = {
    member.full_name: member
    for module in (tables, activity, alerts, kpis, tickets)
    for member in vars(module).values()
    if isinstance(member, tables.Table)
} | {
    activity_type.rejected.full_name: activity_type.rejected
    for activity_type in tables.ACTIVITIES
}


def register_views(snapshot: Release) -> None:
    """Register each table in a snapshot as a temp view named `<layer>_<table>`; raw tables keep their own name."""
    for name in snapshot.folders.keys() & TABLES.keys():
        snapshot.read(TABLES[name]).createOrReplaceTempView(TABLES[name].flat_name)
