"""Data quality checks for incoming events, invoices and tickets."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager, nullcontext

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from subtide.functions.columns import first_matching_label
from subtide.functions.dates import to_day
from subtide.functions.measures import count_sum
from subtide.operators.constraints import find_orphan_keys, get_rejected_rows
from subtide.operators.joins import fits_broadcast, lookup_join
from subtide.operators.keyed import filter_by_batch_keys
from subtide.sources.scratch import materialize, staged
from subtide.sources.tables import ActivityType


@contextmanager
def screened_deliveries(
    activity: ActivityType, deliveries: DataFrame, owners: DataFrame
) -> Iterator[DataFrame]:
    """Yield incoming rows with their first rejection `reason`, if any: a missing value or an orphan foreign key.

    The result is cheap to reread within the `with` block. Orphan keys are far fewer than valid ones and can usually be
    broadcast; otherwise the join runs once and its result is staged.
    """
    foreign_key = activity.owner_column
    checks = {f"missing_{name}": F.isnull(name) for name in activity.stored.required}
    checks[f"unknown_{foreign_key}"] = F.col("_unknown")
    with staged(
        find_orphan_keys(deliveries, owners, foreign_key).select(
            foreign_key, F.lit(True).alias("_unknown")
        )
    ) as orphan_keys_df:
        joined_df = lookup_join(deliveries, orphan_keys_df, foreign_key, "left")
        validated_df = joined_df.select(
            *deliveries.columns, first_matching_label(checks).alias("reason")
        )
        with (
            nullcontext(validated_df)
            if fits_broadcast(orphan_keys_df)
            else staged(validated_df)
        ) as result_df:
            yield result_df


def arrival_delays(activity: ActivityType, deliveries: DataFrame) -> DataFrame:
    """Count rows and new IDs per received date, and how many of the new IDs were late-arriving or future-dated.

    A row is late if it is received after its event date. These are exactly the rows that a bookmark-based daily load
    misses.
    """
    received_df = deliveries.withColumns(
        {
            "received_date": to_day("received_at"),
            "delay": F.datediff(to_day("received_at"), to_day(activity.time_column)),
        }
    )
    volume_df = received_df.groupBy("received_date").agg(
        F.count("*").alias("row_count"),
        F.count_distinct("arrival_id").alias("deliveries"),
    )
    delay_stats_df = (
        received_df.where(F.isnotnull(activity.id_column))
        .groupBy(activity.id_column)
        .agg(
            *(
                F.min_by(name, "arrival_id").alias(name)
                for name in ("received_date", "delay")
            )
        )
        .groupBy("received_date")
        .agg(
            F.count("*").alias("first_deliveries"),
            F.count_if(F.col("delay") > 0).alias("late_rows"),
            F.count_if(F.col("delay") < 0).alias("future_rows"),
            F.max("delay").alias("max_delay_days"),
        )
    )
    return volume_df.join(delay_stats_df, "received_date", "left").fillna(
        0, ["first_deliveries", "late_rows", "future_rows"]
    )


def delivery_outcomes(
    activity: ActivityType,
    deliveries: DataFrame,
    owners: DataFrame,
    existing_df: DataFrame,
) -> DataFrame:
    """Classify incoming rows by how an append would handle them and return the `row_count` per `outcome`.

    An outcome is a rejection reason, 'already_stored', 'inserted', or 'repeat' for duplicates of a newly inserted ID.
    """
    key = activity.id_column
    with screened_deliveries(
        activity, deliveries.select(*activity.stored.required), owners
    ) as validated_df:
        counts_df = materialize(
            validated_df.groupBy(
                F.when(F.isnull("reason"), F.col(key)).alias(key), "reason"
            ).count()
        )
    valid_df = counts_df.where(F.isnull("reason"))
    existing_keys_df = filter_by_batch_keys(
        existing_df.select(key), valid_df, [key]
    ).withColumn("is_stored", F.lit(True))
    is_new = F.isnull("is_stored")
    totals_df = valid_df.join(existing_keys_df, key, "left").agg(
        count_sum("count", ~is_new).alias("already_stored"),
        F.count_if(is_new).alias("inserted"),
        count_sum(F.col("count") - 1, is_new).alias("repeat"),
    )
    outcomes_df = totals_df.unpivot([], totals_df.columns, "outcome", "row_count")
    return outcomes_df.union(
        get_rejected_rows(counts_df).select("reason", "count")
    ).where(F.col("row_count") > 0)
