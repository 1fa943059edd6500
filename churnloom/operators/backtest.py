"""Point-in-time backtest of the high-risk rule at past month ends.

Subscriptions, usage and cancellations are unioned into one monthly timeline per account, and cumulative aggregates
give a snapshot at each month end. Each table is therefore read once, regardless of the number of months.
"""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from churnloom.functions.billing import high_risk, is_paying_on, tenure_months
from churnloom.functions.dates import (
    explode_range,
    last_full_month,
    month_end,
    month_number,
)
from churnloom.functions.numeric import (
    exact_sum,
    coalesce_zero,
    percent,
    rounded,
    sum_or_zero,
)
from churnloom.operators.attribution import build_feature_masks, usage_by_subscription
from churnloom.operators.joins import join_group_stats
from churnloom.operators.reshape import union_all
from churnloom.operators.rollups import ENGAGEMENT_WEIGHTS, engagement_score
from churnloom.operators.timeline import fill_gaps, ordered_window, cumulative_window
from churnloom.sources.scratch import materialize


def _billing_entries(subscriptions: DataFrame, last_month: Column) -> DataFrame:
    """Return each subscription's tenure and payment per month end, from its start to its end or ``last_month``."""
    start_month = month_number("start_date")
    snapshot_date = month_end("month")
    end_month = F.when(
        F.isnotnull("end_date"), F.greatest(month_number("end_date"), start_month)
    )
    return subscriptions.withColumn(
        "month", explode_range(start_month, F.least(end_month, last_month))
    ).select(
        "account_id",
        "month",
        tenure_months(
            F.col("start_date"), F.least("end_date", snapshot_date), snapshot_date
        ).alias("tenure"),
        F.when(is_paying_on(snapshot_date), F.col("mrr_amount")).alias("payment"),
    )


def _usage_entries(usage: DataFrame, subscriptions: DataFrame) -> DataFrame:
    """Count usage and newly used features per account and month, deferring early usage to the subscription start."""
    masks = build_feature_masks(usage.withColumn("month", month_number("usage_date")))
    monthly = usage_by_subscription(
        masks.usage, ["month", *masks.by], usage_count=F.sum, feature_mask=F.bit_or
    )
    starts = subscriptions.select(
        "subscription_id", "account_id", month_number("start_date").alias("first")
    ).dropna()
    account_usage = (
        monthly.dropna(subset="month")
        .join(starts, "subscription_id")
        .groupBy("account_id", *masks.by, F.greatest("month", "first").alias("month"))
        .agg(
            sum_or_zero("usage_count").alias("uses"),
            F.bit_or("feature_mask").alias("feature_mask"),
        )
    )

    def count_features_through(offset: int) -> Column:
        window = ordered_window(["account_id", *masks.by], "month").rowsBetween(
            Window.unboundedPreceding, offset
        )
        return coalesce_zero(F.bit_count(F.bit_or("feature_mask").over(window)))

    return account_usage.select(
        "account_id",
        "month",
        "uses",
        (count_features_through(0) - count_features_through(-1)).alias("new_features"),
    )


def _outcome_entries(events: DataFrame, horizon_days: int) -> DataFrame:
    """Flag the month ends that fall 1 to ``horizon_days`` days before a cancellation."""
    months = explode_range(
        month_number(F.date_sub("churn_date", horizon_days)),
        month_number("churn_date") - 1,
    )
    return events.select(
        "account_id", months.alias("month"), F.lit(True).alias("cancels")
    )


def _build_monthly_snapshots(entries: DataFrame) -> DataFrame:
    """Build a snapshot per account and month end that has entries. Total usage is null until the first use."""
    monthly = entries.groupBy("account_id", "month").agg(
        rounded(exact_sum("payment")).alias("mrr"),
        F.bool_or("cancels").alias("cancels"),
        F.max("tenure").alias("tenure"),
        F.sum("uses").alias("uses"),
        F.sum("new_features").alias("new_features"),
    )
    history_window = cumulative_window(["account_id"], "month")
    return monthly.select(
        "account_id",
        "month",
        "mrr",
        "cancels",
        F.max("tenure").over(history_window).alias("max_tenure_months"),
        F.sum("uses").over(history_window).alias("total_usage_count"),
        F.sum("new_features").over(history_window).alias("unique_features_used"),
    )


def high_risk_backtest(
    accounts: DataFrame,
    subscriptions: DataFrame,
    usage: DataFrame,
    events: DataFrame,
    as_of: date,
    horizon_days: int = 90,
) -> DataFrame:
    """Return paying accounts, their MRR and how many cancelled within ``horizon_days``, per month end and risk flag.

    Tenure, engagement and the maxima that normalize the score are computed as of each month end. Undated
    subscriptions and usage are ignored. Month ends without a complete outcome window are excluded.
    """
    last_month = last_full_month(as_of - timedelta(horizon_days))
    entries = union_all(
        [
            _billing_entries(subscriptions, last_month),
            _usage_entries(usage, subscriptions),
            _outcome_entries(events, horizon_days),
        ]
    )
    snapshots = materialize(
        _build_monthly_snapshots(entries.filter(F.col("month") <= last_month)),
        "month-end-states",
    )

    active = fill_gaps(
        snapshots.dropna(subset="total_usage_count"),
        ["account_id"],
        "month",
        last_month,
    )
    maxima = active.groupBy("month").agg(
        F.struct(*[F.max(m).alias(m) for m in ENGAGEMENT_WEIGHTS]).alias("highest")
    )
    paying_accounts = (
        snapshots.filter(F.col("mrr") > 0)
        .join(accounts.select("account_id", "plan_tier", "signup_date"), "account_id")
        .filter(month_number("signup_date") <= F.col("month"))
    )
    return (
        join_group_stats(
            paying_accounts, materialize(maxima, "maxima"), "month", how="left"
        )
        .withColumn(
            "engagement_score", coalesce_zero(engagement_score(F.col("highest")))
        )
        .groupBy(month_end("month").alias("month_end"), high_risk().alias("HighRisk"))
        .agg(
            F.count("*").alias("account_count"),
            rounded(exact_sum("mrr")).alias("mrr"),
            F.count_if("cancels").alias("cancelled"),
        )
        .withColumn("cancel_pct", percent("cancelled", "account_count"))
    )
