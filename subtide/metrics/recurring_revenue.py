"""Monthly recurring revenue (MRR) reports: movements, retention, totals by plan and plan migrations.

A user's MRR for a month is the total plan price of their subscriptions that are active at month end. It is computed
only for the months in which it changes, rather than for every user-month.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from subtide.functions.dates import month_from_index, month_index, steps
from subtide.functions.measures import money_sum, as_money_total, safe_divide
from subtide.model.staging import priced_subscriptions
from subtide.operators.joins import union_and_sum
from subtide.operators.timeline import fill_timeline, level_changes, presence_change


def _mrr_changes(subscriptions: DataFrame, plans: DataFrame) -> DataFrame:
    # A subscription is active at each month end from its start month (inclusive) to its end month (exclusive).
    priced = priced_subscriptions(subscriptions, plans)
    return level_changes(
        priced, ["user_id"], month_index("start_at"), month_index("end_at"), "price_usd"
    )


def mrr_movements_monthly(
    subscriptions: DataFrame, plans: DataFrame, as_of: date
) -> DataFrame:
    """Build the opening-to-closing MRR bridge for each month from the first subscription through the month of `as_of`.

    Movements are per user, so a switch between plans is expansion or contraction rather than churn and new business.
    """
    movement_types = (
        "new_mrr",
        "reactivation_mrr",
        "expansion_mrr",
        "contraction_mrr",
        "churned_mrr",
    )
    movement = (
        F.when(
            F.row_number().over(Window.partitionBy("user_id").orderBy("step")) == 1,
            "new_mrr",
        )
        .when(F.col("previous") == 0, "reactivation_mrr")
        .when(F.col("level") == 0, "churned_mrr")
        .when(F.col("delta") > 0, "expansion_mrr")
        .otherwise("contraction_mrr")
    )
    monthly = (
        _mrr_changes(subscriptions, plans)
        .withColumn("movement", movement)
        .groupBy("step")
        .agg(
            *(
                money_sum("delta", F.col("movement") == name).alias(name)
                for name in movement_types
            ),
            money_sum("delta").alias("net"),
            F.sum(presence_change()).alias("payer_gain"),
        )
    )
    first_month = subscriptions.agg(
        month_index(F.min("start_at")).alias("step")
    ).dropna()
    filled = fill_timeline(
        union_and_sum([monthly, first_month], ["step"]),
        "step",
        last=month_index(as_of),
        running={"closing": F.sum("net"), "paying_customers": F.sum("payer_gain")},
    )
    return filled.select(
        month_from_index("step").alias("month_start"),
        as_money_total(F.col("closing") - F.col("net")).alias("opening_mrr"),
        *(as_money_total(name).alias(name) for name in movement_types),
        as_money_total("closing").alias("closing_mrr"),
        "paying_customers",
    )


def revenue_retention_cohorts(
    subscriptions: DataFrame, plans: DataFrame, as_of: date
) -> DataFrame:
    """Compute monthly MRR retention through `as_of` for each cohort of paying users, relative to its first month.

    Net retention includes expansion. Gross retention caps each user at their starting MRR.
    """
    user_window = Window.partitionBy("user_id").orderBy("step")
    first_paid = F.first(
        F.when(F.col("level") > 0, F.struct("step", "level")), ignorenulls=True
    ).over(user_window)
    changes = (
        _mrr_changes(subscriptions, plans)
        .withColumn("start", first_paid)
        .where(F.isnotnull("start"))
    )
    is_cohort_month = F.col("step") == F.col("start.step")
    delta_aggs = {
        "cohort_size": F.count_if(is_cohort_month),
        "paying_customers": F.sum(presence_change()),
        "starting_mrr": money_sum("level", is_cohort_month),
        "current_mrr": money_sum(
            F.when(is_cohort_month, F.col("level")).otherwise(F.col("delta"))
        ),
        "kept_mrr": money_sum(
            F.least("level", "start.level")
            - F.when(is_cohort_month, 0).otherwise(F.least("previous", "start.level"))
        ),
    }
    monthly = changes.groupBy(F.col("start.step").alias("cohort"), "step").agg(
        *(expr.alias(f"{name}_gain") for name, expr in delta_aggs.items())
    )
    running = {name: F.sum(f"{name}_gain") for name in delta_aggs}
    return fill_timeline(
        monthly, "step", "cohort", month_index(as_of), by=["cohort"], running=running
    ).select(
        month_from_index("cohort").alias("cohort_month"),
        month_from_index("step").alias("month_start"),
        "cohort_size",
        "paying_customers",
        as_money_total("starting_mrr").alias("starting_mrr"),
        as_money_total("current_mrr").alias("current_mrr"),
        safe_divide("current_mrr", "starting_mrr").alias("net_retention"),
        safe_divide("kept_mrr", "starting_mrr").alias("gross_retention"),
    )


def active_customers_by_plan(
    subscriptions: DataFrame, plans: DataFrame, as_of: date
) -> DataFrame:
    """Compute active subscriptions, distinct customers and MRR for every plan and day through `as_of`."""
    daily_deltas = (
        level_changes(subscriptions, ["plan_id", "user_id"], "start_at", "end_at")
        .groupBy("plan_id", F.col("step").alias("date_day"))
        .agg(
            F.sum("delta").alias("subscription_gain"),
            F.sum(presence_change()).alias("customer_gain"),
        )
    )
    # The left join keeps a placeholder row for each plan with no subscriptions, so its timeline is still filled.
    plan_deltas = plans.select("plan_id", "price_usd").join(
        daily_deltas, "plan_id", "left"
    )
    filled = fill_timeline(
        plan_deltas.withColumn("date_day", F.coalesce("date_day", F.lit(as_of))),
        "date_day",
        subscriptions.agg(F.min("start_at")).scalar(),
        as_of,
        by=["plan_id", "price_usd"],
        running={
            "active_subscriptions": F.sum("subscription_gain"),
            "active_customers": F.sum("customer_gain"),
        },
    )
    return filled.select(
        "date_day",
        "plan_id",
        "active_subscriptions",
        "active_customers",
        as_money_total(F.col("active_subscriptions") * F.col("price_usd")).alias(
            "mrr_usd"
        ),
    )


def plan_migrations(
    subscriptions: DataFrame, plans: DataFrame, as_of: date
) -> DataFrame:
    """Count transitions (`moves`) from `plan_id` at one month end to `next_plan_id` at the next; null means churn.

    `share` is the fraction of all transitions from the same plan. A user's plan at month end is their highest-priced
    active plan, with ties broken by lowest plan id.
    """
    last_month = month_index(as_of)
    active_months = steps(
        month_index("start_at"), F.least(month_index("end_at") - 1, last_month)
    )
    month_end_plans = (
        priced_subscriptions(subscriptions, plans)
        .withColumn("month", F.explode(active_months))
        .groupBy("user_id", "month")
        .agg(
            F.min(F.struct(-F.col("price_usd"), "plan_id"))["plan_id"].alias("plan_id")
        )
    )
    user_window = Window.partitionBy("user_id").orderBy("month")
    next_plan = F.when(
        F.lead("month").over(user_window) == F.col("month") + 1,
        F.lead("plan_id").over(user_window),
    )
    return (
        month_end_plans.withColumn("next_plan_id", next_plan)
        .where(F.col("month") < last_month)
        .groupBy("plan_id", "next_plan_id")
        .agg(F.count("*").alias("moves"))
        .withColumn(
            "share",
            safe_divide("moves", F.sum("moves").over(Window.partitionBy("plan_id"))),
        )
    )
