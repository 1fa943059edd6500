"""Churn event analysis: pre-churn signals, the plan billed at cancellation, and reactivation."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from churnloom.functions.numeric import exact_sum, coalesce_zero, percent, rounded
from churnloom.operators.attribution import usage_by_account
from churnloom.operators.lifecycle import paying_changes
from churnloom.operators.reshape import union_all
from churnloom.operators.timeline import ordered_window, join_as_of, cumulative_window

# The churn reasons after which customers most often reactivate.
RECOVERABLE_REASONS = ("features", "budget")


def _churn_days(events: DataFrame, *extra_cols: str) -> DataFrame:
    return (
        events.select("account_id", F.col("churn_date").alias("day"), *extra_cols)
        .dropna()
        .distinct()
    )


def _lookback_window(min_days_ago: int, max_days_ago: int) -> WindowSpec:
    return ordered_window(["account_id"], "day_number").rangeBetween(
        -max_days_ago, -min_days_ago
    )


def pre_churn_signals(
    events: DataFrame, subscriptions: DataFrame, usage: DataFrame, tickets: DataFrame
) -> DataFrame:
    """Compute, per account and churn date, usage in the last 30 days and the prior 30, days since last use,
    and support metrics for the last 90 days. All windows exclude the churn date itself.
    """
    churn_days = _churn_days(events)
    daily_usage = usage_by_account(
        usage.withColumnRenamed("usage_date", "day"),
        subscriptions,
        ["day"],
        usage_count=F.sum,
    )
    daily_tickets = tickets.groupBy(
        "account_id", F.to_date("submitted_at").alias("day")
    ).agg(
        F.count("*").alias("tickets"),
        F.count_if("escalation_flag").alias("escalations"),
        F.sum("satisfaction_score").alias("score_sum"),
        F.count("satisfaction_score").alias("scores"),
    )
    timeline = (
        union_all(
            [churn_days.withColumn("is_churn", F.lit(True)), daily_usage, daily_tickets]
        )
        .dropna(subset="day")
        .join(churn_days, "account_id", "left_semi")
        .withColumn("day_number", F.unix_date("day"))
    )
    window_90d = _lookback_window(1, 90)
    history_window = ordered_window(["account_id"], "day_number").rangeBetween(
        Window.unboundedPreceding, -1
    )
    last_usage_date = F.max(F.when(F.isnotnull("usage_events"), F.col("day"))).over(
        history_window
    )
    signals = timeline.select(
        "account_id",
        F.col("day").alias("churn_date"),
        coalesce_zero(F.sum("usage_count").over(_lookback_window(1, 30))).alias(
            "recent_usage"
        ),
        coalesce_zero(F.sum("usage_count").over(_lookback_window(31, 60))).alias(
            "earlier_usage"
        ),
        F.datediff("day", last_usage_date).alias("days_since_usage"),
        coalesce_zero(F.sum("tickets").over(window_90d)).alias("recent_tickets"),
        coalesce_zero(F.sum("escalations").over(window_90d)).alias(
            "recent_escalations"
        ),
        F.try_divide(
            F.sum("score_sum").over(window_90d), F.sum("scores").over(window_90d)
        ).alias("recent_satisfaction"),
        "is_churn",
    )
    return signals.filter("is_churn").drop("is_churn")


def billed_plan_at_churn(
    events: DataFrame, subscriptions: DataFrame, accounts: DataFrame
) -> DataFrame:
    """Return the latest subscription started before each account's churn date, along with the plan at signup.

    Ties on start date are broken by highest MRR, then lowest subscription ID.
    """
    billed = F.struct("subscription_id", "plan_tier", "mrr_amount", "start_date")
    precedence = F.struct(
        F.isnull("mrr_amount"), -F.col("mrr_amount"), "subscription_id"
    )
    starts = (
        subscriptions.dropna(subset="start_date")
        .groupBy("account_id", F.col("start_date").alias("day"))
        .agg(F.min_by(billed, precedence).alias("billed"))
    )
    return (
        join_as_of(
            _churn_days(events), starts, "account_id", "day", include_same_day=False
        )
        .join(accounts.select("account_id", "plan_tier"), "account_id", "left")
        .select(
            "account_id",
            F.col("day").alias("churn_date"),
            "billed.subscription_id",
            F.col("billed.plan_tier").alias("billed_plan"),
            "billed.mrr_amount",
            F.datediff("day", "billed.start_date").alias("days_on_plan"),
            F.col("plan_tier").alias("initial_plan"),
        )
    )


def reactivation_by_reason(
    events: DataFrame, subscriptions: DataFrame, as_of: date, horizon_days: int = 180
) -> DataFrame:
    """Return the reactivation rate and median days to reactivate, per reason, for accounts that stopped paying entirely.

    Only reactivations within ``horizon_days`` count. Cancellations without a complete outcome window are excluded.
    """
    cancellations = _churn_days(events, "reason_code").filter(
        F.date_add("day", horizon_days) < as_of
    )
    # The default window frame includes all rows of the current day, so same-day changes are counted.
    paying_count = coalesce_zero(
        F.sum("change").over(ordered_window(["account_id"], "day"))
    )
    next_start = F.min(F.when(F.col("started") > 0, F.col("day"))).over(
        cumulative_window(["account_id"], F.desc("day"))
    )
    full_cancellations = (
        union_all([cancellations, paying_changes(subscriptions)])
        .withColumns({"paying": paying_count, "gap": F.datediff(next_start, "day")})
        .filter(F.isnotnull("reason_code") & (F.col("paying") == 0))
    )
    days_to_reactivate = F.when(F.col("gap") <= horizon_days, F.col("gap"))
    return full_cancellations.groupBy("reason_code").agg(
        F.count("*").alias("departures"),
        F.count(days_to_reactivate).alias("won_back"),
        percent(F.count(days_to_reactivate), F.count("*")).alias("won_back_pct"),
        F.median(days_to_reactivate).alias("median_gap_days"),
    )


def get_churned_accounts_by_reason(
    accounts: DataFrame, events: DataFrame, reasons: Sequence[str]
) -> DataFrame:
    """Return churned accounts whose latest cancellation reason is in ``reasons``, with that reason and date."""
    latest_first = F.struct(
        -F.unix_date("churn_date"),
        "churn_event_id",
        F.isnull("reason_code"),
        "reason_code",
    )
    latest_events = (
        events.dropna(subset="churn_date")
        .groupBy("account_id")
        .agg(
            F.min_by("reason_code", latest_first).alias("reason_code"),
            F.max("churn_date").alias("churn_date"),
        )
        .filter(F.col("reason_code").isin(*reasons))
    )
    return (
        accounts.filter("churn_flag")
        .select("account_id", "account_name")
        .join(latest_events, "account_id")
    )


def winback_targets(
    accounts: DataFrame,
    subscriptions: DataFrame,
    events: DataFrame,
    reasons: Sequence[str] = RECOVERABLE_REASONS,
    top_n: int = 100,
) -> DataFrame:
    """Return the ``top_n`` churned accounts by total MRR for each of ``reasons``, using their latest cancellation."""
    revenue = subscriptions.groupBy("account_id").agg(
        rounded(exact_sum("mrr_amount")).alias("total_mrr")
    )
    targets = (
        get_churned_accounts_by_reason(accounts, events, reasons)
        .join(revenue, "account_id", "left")
        .fillna(0, "total_mrr")
    )
    # Spark pushes the row number limit down to each partition before the shuffle.
    rank_window = Window.partitionBy("reason_code").orderBy(
        F.desc("total_mrr"), "account_id"
    )
    return targets.withColumn("target_rank", F.row_number().over(rank_window)).filter(
        F.col("target_rank") <= top_n
    )
