"""Validate the customer feed and normalize it into raw tables.

The feed is a wide, all-string export with one row per customer. After `with_parsed_feed_dates` parses its dates,
validation adds a rejection `reason`, which is null for valid rows. Valid rows are then parsed into typed `customers`.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from subtide.functions.columns import as_column, first_matching_label
from subtide.functions.measures import MONEY
from subtide.functions.parsing import (
    empty_as_null,
    parse_day,
    parse_integer,
    parse_money,
    strip,
)
from subtide.model.vocabulary import ACTIVE, CANCELED
from subtide.operators.constraints import require_columns
from subtide.operators.joins import lookup_join
from subtide.operators.ranking import exact_quantiles
from subtide.sources.scratch import materialize
from subtide.sources.tables import CUSTOMER_FEED

_CENTS_PER_PRICE_BUCKET = 100_000


def select_feed_columns(df: DataFrame) -> DataFrame:
    """Select the eleven feed columns by exact name, converting empty strings to null.

    Extra columns are collected in the `other_fields` map. For duplicate column names, the first occurrence keeps the
    name and later ones are suffixed with their header position, e.g. `notes#14`.
    """
    require_columns(df, CUSTOMER_FEED.columns)
    # Spark resolves column names case-insensitively, so use positional aliases.
    aliases = {}
    for position, name in enumerate(df.columns, start=1):
        aliases[f"{name}#{position}" if name in aliases else name] = f"field_{position}"
    extras = [name for name in aliases if name not in CUSTOMER_FEED.columns]
    values = [F.col(aliases[name]).cast("string") for name in extras]
    other_fields = F.map_from_arrays(
        F.array(*map(F.lit, extras)), F.array(*values)
    ).cast("map<string,string>")
    return df.toDF(*aliases.values()).select(
        *(empty_as_null(aliases[name]).alias(name) for name in CUSTOMER_FEED.columns),
        other_fields.alias("other_fields"),
    )


def with_parsed_feed_dates(
    feed: DataFrame, date_format: str | None = None
) -> DataFrame:
    """Add `signup_day` and `renewal_day`, parsed with `parse_day`. The source string columns are unchanged."""
    return feed.withColumns(
        {
            f"{name}_day": parse_day(f"{name}_date", date_format)
            for name in ("signup", "renewal")
        }
    )


def plan_id() -> Column:
    """Derive the plan ID from the trimmed, lowercased plan name, or return null if the name is blank."""
    return F.concat(F.lower(empty_as_null(strip("plan_type"))), F.lit("_m"))


def _id_checks() -> dict[str, Column]:
    return {"missing_id": F.isnull("customer_id"), "repeated_id": F.col("_repeated")}


def _numeric_checks() -> dict[str, Column]:
    bad_usage, bad_nps = (
        F.isnotnull(name) & parse_integer(name).isNull()
        for name in ("usage_score", "nps_score")
    )
    return {
        "bad_revenue": F.isnotnull("monthly_revenue")
        & parse_money("monthly_revenue").isNull(),
        "bad_score": bad_usage | bad_nps,
    }


def _with_rejection_reason(feed: DataFrame, checks: dict[str, Column]) -> DataFrame:
    ids = (
        feed.where(F.isnotnull("customer_id"))
        .groupBy("customer_id")
        .agg((F.count("*") > 1).alias("_repeated"))
    )
    flagged = lookup_join(
        feed, materialize(ids.where("_repeated")), "customer_id", "left"
    )
    return flagged.select(*feed.columns, first_matching_label(checks).alias("reason"))


def validate_customers(feed: DataFrame) -> DataFrame:
    """Add `plan_id` and a `reason` column naming the first failed customer check, or null for valid rows.

    All rows with a duplicate ID are rejected, because there is no way to tell which one is correct.
    """
    checks = {
        **_id_checks(),
        "bad_signup_date": F.isnull("signup_day"),
        "missing_plan": F.isnull("plan_id"),
        "bad_churned": parse_integer("churned").isNull(),
        **_numeric_checks(),
    }
    return _with_rejection_reason(feed.withColumn("plan_id", plan_id()), checks)


def validate_plans(validated_feed: DataFrame) -> DataFrame:
    """Mark rows as rejected if their plan cannot be priced because all of its valid rows have null revenue."""
    plans = validated_feed.where(F.isnull("reason")).groupBy("plan_id")
    unpriced = plans.agg((F.count("monthly_revenue") == 0).alias("_unpriced")).where(
        "_unpriced"
    )
    flagged = lookup_join(validated_feed, materialize(unpriced), "plan_id", "left")
    reason = F.coalesce("reason", F.when(F.col("_unpriced"), "unpriced_plan"))
    return flagged.withColumn("reason", reason).drop("_unpriced")


def validate_attributes(feed: DataFrame) -> DataFrame:
    """Add a `reason` column naming the first failed ID, revenue or score check, or null for valid rows."""
    return _with_rejection_reason(feed, {**_id_checks(), **_numeric_checks()})


def parse_feed(feed: DataFrame) -> DataFrame:
    """Convert the feed to warehouse column names and types. Unparseable values become null."""
    return feed.select(
        F.col("customer_id").alias("user_id"),
        "industry",
        "region",
        "sales_rep",
        F.col("signup_day").alias("signup_date"),
        F.col("renewal_day").alias("renewal_date"),
        plan_id().alias("plan_id"),
        F.col("plan_type").alias("plan_name"),
        parse_money("monthly_revenue").alias("monthly_revenue"),
        *(
            parse_integer(name).alias(name)
            for name in ("churned", "usage_score", "nps_score")
        ),
    )


def parse_valid_customers(validated_feed: DataFrame) -> DataFrame:
    """Parse the feed rows that passed validation."""
    return parse_feed(validated_feed.where(F.isnull("reason")))


def raw_users(customers: DataFrame) -> DataFrame:
    """Build one user record per customer."""
    return customers.select(
        "user_id",
        F.col("signup_date").alias("created_at"),
        "industry",
        "region",
        "sales_rep",
    )


def raw_plans(customers: DataFrame) -> DataFrame:
    """Build one monthly plan per `plan_id`, priced at the exact median revenue of its `priced_rows`.

    Prices are rounded half up to the nearest cent.
    """
    priced = customers.select(
        "plan_id",
        "plan_name",
        (F.col("monthly_revenue") * 100).cast("long").alias("cents"),
    )
    # Materialize the counts shared by the aggregations below so the feed is parsed only once.
    counts = materialize(priced.groupBy(*priced.columns).count()).dropna()
    medians = exact_quantiles(
        counts,
        ["plan_id"],
        F.col("cents"),
        {"median_cents": 0.5},
        _CENTS_PER_PRICE_BUCKET,
        frequency=F.col("count"),
    )
    name_counts = counts.groupBy("plan_id", "plan_name").agg(
        F.sum("count").alias("count")
    )
    most_common_name = F.max_by("plan_name", F.struct("count", "plan_name"))
    names = name_counts.groupBy("plan_id").agg(
        most_common_name.alias("plan_name"), F.sum("count").alias("priced_rows")
    )
    return names.join(medians, "plan_id").select(
        "plan_id",
        "plan_name",
        (F.floor(F.col("median_cents") + 0.5).cast("decimal(12,0)") / 100)
        .cast(MONEY)
        .alias("price_usd"),
        F.lit("monthly").alias("billing_period"),
        "priced_rows",
    )


def raw_subscriptions(customers: DataFrame) -> DataFrame:
    """Build one subscription per customer, starting at signup. If churned, it ends on the renewal date, if any."""
    churned = F.col("churned") == 1
    return customers.select(
        F.concat(F.lit("sub_"), "user_id").alias("subscription_id"),
        "user_id",
        "plan_id",
        F.col("signup_date").alias("start_at"),
        F.when(churned, F.col("renewal_date")).alias("end_at"),
        F.when(churned, CANCELED).otherwise(ACTIVE).alias("status"),
        F.lit(None).cast("string").alias("cancel_reason"),
    )


def raw_nps(customers: DataFrame) -> DataFrame:
    """Build one NPS response per customer.

    The feed has no survey date, so the renewal date is used, falling back to the signup date.
    """
    return customers.select(
        F.concat(F.lit("nps_"), "user_id").alias("nps_id"),
        "user_id",
        F.coalesce("renewal_date", "signup_date").alias("survey_at"),
        "nps_score",
    )


def raw_user_attributes(customers: DataFrame, run_time: datetime) -> DataFrame:
    """Select each customer's scores and monthly revenue, with `updated_at` set to `run_time`."""
    return customers.select(
        "user_id",
        "usage_score",
        F.col("monthly_revenue").alias("base_mrr"),
        "nps_score",
        as_column(run_time).alias("updated_at"),
    )
