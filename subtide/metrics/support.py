"""Support performance and customer satisfaction metrics."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from subtide.functions.dates import to_day, month_of, coalesce_end_date, period_start
from subtide.functions.measures import count_sum, safe_divide
from subtide.model.vocabulary import NPS_SCALE
from subtide.operators.joins import null_safe_join
from subtide.operators.keyed import last_per_key
from subtide.operators.ranking import duration_quantiles
from subtide.operators.timeline import fill_timeline

# Net promoter score categories and their inclusive (min, max) score ranges.
NPS_GROUPS = {"promoters": (9, 10), "passives": (7, 8), "detractors": (0, 6)}


def ticket_resolution_percentiles(stg_tickets: DataFrame) -> DataFrame:
    """Compute ticket counts, exact p50/p90 resolution hours and average CSAT per creation month and category."""
    group_cols = ["month_start", "category"]
    tickets = stg_tickets.withColumn("month_start", month_of("created_date"))
    totals = tickets.groupBy(*group_cols).agg(
        F.count("*").alias("tickets_created"),
        F.count("resolved_at").alias("tickets_resolved"),
        F.count_if(F.col("resolution_hours") <= 24).alias("resolved_within_24h"),
        F.avg("csat").alias("avg_csat"),
    )
    quantiles = {"p50_hours": 0.5, "p90_hours": 0.9}
    resolution_times = duration_quantiles(
        tickets, group_cols, "created_at", "resolved_at", quantiles
    )
    return null_safe_join(totals, resolution_times, group_cols, "left").select(
        *group_cols,
        "tickets_created",
        "tickets_resolved",
        *quantiles,
        "resolved_within_24h",
        "avg_csat",
    )


def ticket_backlog_daily(stg_tickets: DataFrame) -> DataFrame:
    """Compute opened and closed counts, end-of-day backlog and the oldest open ticket's date per category and day.

    A ticket becomes the oldest open ticket once all earlier tickets are closed, provided it is still open. Like the
    backlog, this changes only on dates that can be derived per ticket, so it is forward-filled between those dates.
    """
    closed_on = F.greatest("created_date", coalesce_end_date(to_day("resolved_at")))
    intervals = stg_tickets.groupBy(
        "category", "created_date", closed_on.alias("closed_on")
    ).count()
    preceding = (
        Window.partitionBy("category")
        .orderBy("created_date")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    intervals = intervals.withColumn(
        "oldest_from", F.greatest("created_date", F.max("closed_on").over(preceding))
    )

    def build_event(day: Column, event_type: str) -> Column:
        return F.struct(day.alias("date_day"), F.lit(event_type).alias("what"))

    events = F.array(
        build_event(F.col("created_date"), "opened"),
        build_event(F.col("closed_on"), "closed"),
        build_event(
            F.when(F.col("oldest_from") < F.col("closed_on"), F.col("oldest_from")),
            "oldest",
        ),
    )
    daily = (
        intervals.select("category", "created_date", "count", F.inline(events))
        .where(F.isnotnull("date_day"))
        .groupBy("category", "date_day")
        .agg(
            *(
                count_sum("count", F.col("what") == name).alias(name)
                for name in ("opened", "closed")
            ),
            F.max(F.when(F.col("what") == "oldest", F.col("created_date"))).alias(
                "new_oldest"
            ),
        )
    )
    filled = fill_timeline(
        daily,
        "date_day",
        stg_tickets.agg(F.min("created_date")).scalar(),
        stg_tickets.agg(F.max("created_date")).scalar(),
        by=["category"],
        running={
            "backlog": F.sum(F.col("opened") - F.col("closed")),
            "oldest": F.max("new_oldest"),
        },
    )
    oldest_open_date = F.when(F.col("backlog") > 0, F.col("oldest")).alias(
        "oldest_open_date"
    )
    return filled.select(
        "date_day", "category", "opened", "closed", "backlog", oldest_open_date
    )


def nps_by_industry(nps: DataFrame, users: DataFrame) -> DataFrame:
    """Compute NPS per quarter and industry, using each user's latest valid response in the quarter."""
    score = F.col("nps_score")
    valid = nps.where(score.between(*NPS_SCALE)).withColumn(
        "quarter_start", period_start("survey_at", "quarter")
    )
    return (
        last_per_key(valid, ["user_id", "quarter_start"], ["survey_at", "nps_id"])
        .join(users, "user_id")
        .groupBy("quarter_start", "industry")
        .agg(
            F.count("*").alias("respondents"),
            *(
                F.count_if(score.between(*score_range)).alias(name)
                for name, score_range in NPS_GROUPS.items()
            ),
        )
        .withColumn(
            "nps",
            safe_divide(
                100 * (F.col("promoters") - F.col("detractors")), "respondents"
            ),
        )
    )
