"""Heuristic customer scores derived only from usage score and NPS."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from subtide.functions.measures import clamp
from subtide.model.vocabulary import CSAT_SCALE

# Default values used to impute missing customer attributes.
PROFILE_DEFAULTS = {"usage_score": 50, "nps_score": 7, "base_mrr": 0}


def _coalesce_with_default(col_name: str) -> Column:
    return F.coalesce(col_name, F.lit(PROFILE_DEFAULTS[col_name])).cast("double")


@dataclass(frozen=True)
class RiskRule:
    """A probability that rises linearly from `base`, up to `cap`, as each score falls below its healthy threshold."""

    base: float
    cap: float
    healthy_usage: int
    usage_divisor: int
    healthy_nps: int
    nps_divisor: int

    def risk(self) -> Column:
        """Compute the risk from the `usage_score` and `nps_score` columns."""
        usage_shortfall = F.greatest(
            self.healthy_usage - _coalesce_with_default("usage_score"), F.lit(0)
        )
        nps_shortfall = F.greatest(
            self.healthy_nps - _coalesce_with_default("nps_score"), F.lit(0)
        )
        uncapped = (
            self.base
            + usage_shortfall / self.usage_divisor
            + nps_shortfall / self.nps_divisor
        )
        return F.least(uncapped, F.lit(self.cap))


# Default scoring parameters (heuristics, not fitted values): invoice failure probability, daily ticket probability,
# and the expected events per day at a usage score of 0 plus the additional events at a score of 100.
PAYMENT_FAILURE = RiskRule(
    base=0.05,
    cap=0.35,
    healthy_usage=50,
    usage_divisor=200,
    healthy_nps=7,
    nps_divisor=20,
)
DAILY_TICKET = RiskRule(
    base=0.002,
    cap=0.02,
    healthy_usage=40,
    usage_divisor=20000,
    healthy_nps=6,
    nps_divisor=5000,
)
IDLE_INTENSITY, INTENSITY_RANGE = 0.2, 3.8


def baseline_csat() -> Column:
    """Estimate CSAT as NPS / 2, rounded half to even and clamped to the CSAT scale."""
    return clamp(F.rint(_coalesce_with_default("nps_score") / 2), *CSAT_SCALE).cast(
        "int"
    )


def impute_user_profile(users: DataFrame, attributes: DataFrame) -> DataFrame:
    """Return each user's scores and revenue, filling missing values with defaults. Out-of-range values are kept."""
    return (
        users.join(attributes, "user_id", "left")
        .select("user_id", *PROFILE_DEFAULTS)
        .fillna(PROFILE_DEFAULTS)
    )


def customer_scores(
    profile: DataFrame,
    payment_failure: RiskRule = PAYMENT_FAILURE,
    daily_ticket: RiskRule = DAILY_TICKET,
) -> DataFrame:
    """Add expected events per day, payment failure risk, daily ticket risk and baseline CSAT to each profile."""
    return profile.withColumns(
        {
            "usage_intensity": IDLE_INTENSITY
            + INTENSITY_RANGE * _coalesce_with_default("usage_score") / 100,
            "payment_failure_risk": payment_failure.risk(),
            "daily_ticket_risk": daily_ticket.risk(),
            "baseline_csat": baseline_csat(),
        }
    )
