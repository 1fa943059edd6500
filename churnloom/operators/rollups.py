"""Aggregate each cleaned child table to one row per account to avoid join fan-out."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from churnloom.functions.numeric import (
    exact_mean,
    exact_sum,
    ratio,
    rounded,
    sum_or_zero,
)
from churnloom.operators.attribution import (
    aggregate_by_account,
    build_feature_masks,
    usage_by_subscription,
)
from churnloom.sources.scratch import materialize

# Maximum points that usage breadth and volume each contribute to the engagement score.
ENGAGEMENT_WEIGHTS = {"unique_features_used": 50, "total_usage_count": 50}

_USAGE_MEASURES = {
    "usage_count": F.sum,
    "usage_duration_secs": F.sum,
    "timed_events": F.sum,
    "beta_events": F.sum,
    "error_count": exact_sum,
    "feature_mask": F.bit_or,
}


def aggregate_subscriptions(subscriptions: DataFrame) -> DataFrame:
    """Aggregate counts, revenue, tenure and plan changes over each account's full subscription history."""
    totals = (
        subscriptions.dropna(subset="account_id")
        .groupBy("account_id")
        .agg(
            F.count("*").alias("total_subscriptions"),
            F.count_if("churn_flag").alias("churned_subscriptions"),
            exact_sum("mrr_amount").alias("total_mrr"),
            exact_mean("mrr_amount").alias("avg_mrr"),
            exact_sum("arr_amount").alias("total_arr"),
            F.max("tenure_months").alias("max_tenure_months"),
            exact_mean("tenure_months").alias("avg_tenure_months"),
            F.bool_or("upgrade_flag").alias("has_upgraded"),
            F.bool_or("downgrade_flag").alias("has_downgraded"),
            F.bool_or("is_trial").alias("is_trial"),
            F.count_if("auto_renew_flag").alias("auto_renew_count"),
        )
    )
    return totals.withColumn(
        "sub_churn_rate", ratio("churned_subscriptions", "total_subscriptions")
    )


def aggregate_usage_by_subscription(usage: DataFrame) -> DataFrame:
    """Pre-aggregate usage per subscription for the rollup. The result stays valid if subscriptions change accounts."""
    masks = build_feature_masks(usage)
    flagged_usage = masks.usage.withColumns(
        {
            "timed_events": F.isnotnull("usage_duration_secs").cast("int"),
            "beta_events": F.col("is_beta_feature").cast("int"),
        }
    )
    return usage_by_subscription(flagged_usage, masks.by, **_USAGE_MEASURES)


def usage_totals(subscription_usage: DataFrame, subscriptions: DataFrame) -> DataFrame:
    """Roll up the output of :func:`aggregate_usage_by_subscription` to usage totals per account."""
    return (
        aggregate_by_account(subscription_usage, subscriptions, **_USAGE_MEASURES)
        .groupBy("account_id")
        .agg(
            sum_or_zero("usage_events").alias("total_usage_events"),
            sum_or_zero("usage_count").alias("total_usage_count"),
            sum_or_zero("usage_duration_secs").alias("total_usage_duration"),
            F.try_divide(F.sum("usage_duration_secs"), F.sum("timed_events")).alias(
                "avg_usage_duration"
            ),
            exact_sum("error_count").alias("total_errors"),
            sum_or_zero(F.bit_count("feature_mask")).alias("unique_features_used"),
            sum_or_zero("beta_events").alias("beta_feature_usage"),
        )
    )


def engagement_score(
    max_values: Column | Row, weights: Mapping[str, float] = ENGAGEMENT_WEIGHTS
) -> Column:
    """Return the weighted sum of measures, each normalized by its field in ``max_values``; null if any maximum is 0."""
    return rounded(
        sum(
            F.try_divide(measure, F.lit(max_values[measure])) * weight
            for measure, weight in weights.items()
        )
    )


def with_engagement_score(
    totals: DataFrame, weights: Mapping[str, float] = ENGAGEMENT_WEIGHTS
) -> DataFrame:
    """Add ``engagement_score``, normalizing each measure by its maximum across accounts; null if any maximum is 0.

    The totals are materialized first so that computing the maxima does not aggregate the usage log a second time.
    """
    totals = materialize(totals, "usage-totals")
    max_values = totals.agg(
        *[F.max(measure).alias(measure) for measure in weights]
    ).first()
    return totals.withColumn("engagement_score", engagement_score(max_values, weights))


def usage_rollup(usage: DataFrame, subscriptions: DataFrame) -> DataFrame:
    """Return :func:`usage_totals` with an engagement score from 0 to 100."""
    return with_engagement_score(
        usage_totals(aggregate_usage_by_subscription(usage), subscriptions)
    )


def aggregate_engagement(usage: DataFrame, subscriptions: DataFrame) -> DataFrame:
    """Compute only the engagement score and its two inputs, reading three usage columns instead of six."""
    totals = usage_totals(aggregate_usage_by_subscription(usage), subscriptions)
    return with_engagement_score(totals.select("account_id", *ENGAGEMENT_WEIGHTS))


def aggregate_tickets(tickets: DataFrame) -> DataFrame:
    """Aggregate ticket volume, escalations, response times and median-imputed satisfaction per account."""
    totals = (
        tickets.dropna(subset="account_id")
        .groupBy("account_id")
        .agg(
            F.count("*").alias("total_tickets"),
            F.count_if("escalation_flag").alias("escalated_tickets"),
            rounded(exact_mean("resolution_time_hours")).alias("avg_resolution_hours"),
            rounded(F.avg("first_response_time_minutes")).alias(
                "avg_first_response_mins"
            ),
            rounded(exact_mean("satisfaction_score_filled")).alias("avg_satisfaction"),
            F.count_if(F.col("priority") == "urgent").alias("urgent_tickets"),
        )
    )
    # The published rate is rounded to 3 decimals and then to 2, so 5/11 is reported as 0.46.
    return totals.withColumn(
        "escalation_rate", rounded(ratio("escalated_tickets", "total_tickets"))
    )
