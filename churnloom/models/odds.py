"""Adjusted churn odds ratios: the effect of each factor, controlling for the others."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnloom.functions.numeric import coalesce_zero
from churnloom.models.logistic import INTERCEPT, fit_logistic
from churnloom.sources.literals import create_literal_df


def churn_odds(master: DataFrame, penalty: float = 1.0) -> DataFrame:
    """Return each term's odds ratio from a logistic regression on churn; null unless both classes are present."""
    factors = {
        "plan_pro": F.col("plan_tier") == "Pro",
        "plan_enterprise": F.col("plan_tier") == "Enterprise",
        "upgraded": F.col("has_upgraded"),
        "downgraded": F.col("has_downgraded"),
        "auto_renew_share": F.try_divide("auto_renew_count", "total_subscriptions"),
        "engagement": F.col("engagement_score") / 100,
        "satisfaction": F.col("avg_satisfaction") - 3,
        "escalation_rate": F.col("escalation_rate"),
    }
    terms = {
        name: coalesce_zero(value.cast("double")) for name, value in factors.items()
    }
    coefficients = fit_logistic(master, "is_churned", terms, penalty)
    odds_ratios = [
        (term, math.exp(coefficients[term]) if coefficients else None)
        for term in (INTERCEPT, *terms)
    ]
    return create_literal_df(
        master.sparkSession, odds_ratios, "term string, odds_ratio double"
    )
