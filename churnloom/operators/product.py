"""Product usage analytics: feature adoption, activity over time and association with churn."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from churnloom.functions.numeric import coalesce_zero, percent, sum_or_zero
from churnloom.operators.attribution import features_by_account, usage_by_account
from churnloom.operators.timeline import (
    fill_gaps,
    ordered_window,
    compute_period_deltas,
    cumulative_window,
    global_window,
)

# Rolling window lengths, in days, for active account counts.
ACTIVITY_PERIODS = {"active_1d": 1, "active_7d": 7, "active_28d": 28}


def feature_churn_lift(
    accounts: DataFrame, subscriptions: DataFrame, usage: DataFrame
) -> DataFrame:
    """Compare the churn rates of each feature's adopters and non-adopters, using labelled accounts only."""
    labelled_df = accounts.select("account_id", "churn_flag").dropna(
        subset="churn_flag"
    )
    overall = labelled_df.agg(
        F.struct(
            F.count("*").alias("accounts"), F.count_if("churn_flag").alias("churned")
        )
    )
    adoption = (
        features_by_account(usage, subscriptions)
        .join(labelled_df, "account_id")
        .groupBy("feature_name")
        .agg(
            F.count("*").alias("adopters"),
            F.count_if("churn_flag").alias("churned_adopters"),
        )
    )
    adopter_rate = percent("churned_adopters", "adopters")
    non_adopter_rate = percent(
        F.col("overall.churned") - F.col("churned_adopters"),
        F.col("overall.accounts") - F.col("adopters"),
    )
    return adoption.withColumn("overall", overall.scalar()).select(
        *adoption.columns,
        adopter_rate.alias("adopter_churn_pct"),
        non_adopter_rate.alias("other_churn_pct"),
        F.try_divide(adopter_rate, non_adopter_rate).alias("lift"),
    )


def beta_adoption(usage: DataFrame, subscriptions: DataFrame) -> DataFrame:
    """Compute active, new and cumulative account counts and the error rate per beta feature and week."""
    beta_usage = (
        usage.filter("is_beta_feature")
        .dropna(subset=["feature_name", "usage_date"])
        .withColumns(
            {
                "week_start": F.trunc("usage_date", "week"),
                "error_events": (F.col("error_count") > 0).cast("int"),
            }
        )
    )
    is_first_week = (
        F.row_number().over(
            ordered_window(["account_id", "feature_name"], "week_start")
        )
        == 1
    )
    weekly_usage = (
        usage_by_account(
            beta_usage,
            subscriptions,
            ["feature_name", "week_start"],
            error_events=F.sum,
        )
        .withColumn("is_new", is_first_week)
        .groupBy("feature_name", "week_start")
        .agg(
            F.sum("usage_events").alias("usage_events"),
            F.count("*").alias("active_accounts"),
            F.count_if("is_new").alias("new_accounts"),
            sum_or_zero("error_events").alias("error_events"),
        )
    )
    return weekly_usage.withColumns(
        {
            "cumulative_accounts": F.sum("new_accounts").over(
                cumulative_window(["feature_name"], "week_start")
            ),
            "error_event_pct": percent("error_events", "usage_events"),
        }
    ).drop("error_events")


def daily_feature_usage(usage: DataFrame) -> DataFrame:
    """Aggregate events, usage counts, duration and errors per day and feature, for batch or streaming input."""
    return (
        usage.dropna(subset=["usage_date", "feature_name"])
        .groupBy("usage_date", "feature_name")
        .agg(
            F.count("*").alias("usage_events"),
            F.count_if("is_beta_feature").alias("beta_events"),
            sum_or_zero("usage_count").alias("total_usage_count"),
            sum_or_zero("usage_duration_secs").alias("total_duration_secs"),
            sum_or_zero("error_count").alias("total_errors"),
        )
    )


def feature_spikes(
    usage: DataFrame, lookback_days: int = 28, factor: float = 3, min_events: int = 10
) -> DataFrame:
    """Flag spikes in each feature's daily events against its mean over the preceding ``lookback_days``.

    A spike has at least ``min_events`` and exceeds ``factor`` times that mean, with inactive days counted as 0.
    Features with less than ``lookback_days`` of history have no baseline and are not flagged.
    """
    day_window = ordered_window(["feature_name"], "day_number")
    event_count = F.col("usage_events")
    lookback_count = coalesce_zero(
        F.sum(event_count).over(day_window.rangeBetween(-lookback_days, -1))
    )
    feature_age_days = F.col("day_number") - F.min("day_number").over(day_window)
    usage_with_baseline = (
        daily_feature_usage(usage)
        .withColumn("day_number", F.unix_date("usage_date"))
        .select(
            "feature_name",
            "usage_date",
            event_count,
            "beta_events",
            F.when(
                feature_age_days >= lookback_days, lookback_count / lookback_days
            ).alias("baseline"),
        )
    )
    is_spike = (event_count >= min_events) & (event_count > factor * F.col("baseline"))
    return usage_with_baseline.withColumn("is_spike", is_spike.eqNullSafe(True))


def rolling_active_accounts(usage: DataFrame, subscriptions: DataFrame) -> DataFrame:
    """Compute exact rolling 1-, 7- and 28-day active account counts and stickiness for every day.

    Each usage date starts an active interval that ends after the window length or at the account's next usage date,
    whichever is first. An account's intervals never overlap, so counting them gives a distinct account count.
    """
    gap_days = F.datediff(
        F.lead("usage_date").over(ordered_window(["account_id"], "usage_date")),
        "usage_date",
    )
    intervals = (
        usage_by_account(
            usage.dropna(subset="usage_date"), subscriptions, ["usage_date"]
        )
        .withColumn("pause", F.least(gap_days, F.lit(max(ACTIVITY_PERIODS.values()))))
        .groupBy("usage_date", "pause")
        .count()
        .withColumn("period", F.explode(F.lit(list(ACTIVITY_PERIODS.values()))))
    )
    count_cols = {
        name: F.when(F.col("period") == days, F.col("count")).otherwise(0)
        for name, days in ACTIVITY_PERIODS.items()
    }
    end = F.date_add("usage_date", F.least("pause", "period"))
    deltas = compute_period_deltas(
        intervals, [], F.col("usage_date"), end, count_cols, "usage_date"
    )

    totals = deltas.withColumns(
        {
            name: F.sum(name).over(cumulative_window([], "usage_date"))
            for name in count_cols
        }
    )
    last_usage_date = F.max(F.when(F.col("started") > 0, F.col("usage_date"))).over(
        global_window()
    )
    return fill_gaps(totals, [], "usage_date", last_usage_date).select(
        "usage_date",
        *count_cols,
        F.try_divide("active_1d", "active_28d").alias("stickiness"),
    )


def merge_streaks(pieces: DataFrame, max_pause_days: int) -> DataFrame:
    """Merge each account's usage intervals that overlap or are at most ``max_pause_days`` apart.

    Intervals run from ``first_date`` to ``last_date``. The result has the same columns and can be merged
    incrementally with later intervals. Use daily or coarser intervals to bound the row count per account.
    """
    window = ordered_window(["account_id"], "first_date", "last_date")
    prev_max_end = F.max("last_date").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_streak_start = prev_max_end.isNull() | (
        F.datediff("first_date", prev_max_end) > max_pause_days
    )
    return (
        pieces.withColumn("begun_on", F.when(is_streak_start, F.col("first_date")))
        .withColumn("streak", F.max("begun_on").over(window))
        .groupBy("account_id", F.col("streak").alias("first_date"))
        .agg(
            F.max("last_date").alias("last_date"),
            F.sum("usage_events").alias("usage_events"),
            sum_or_zero("total_usage_count").alias("total_usage_count"),
        )
    )
