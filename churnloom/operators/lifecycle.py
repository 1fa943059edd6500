"""Customer lifecycle analysis: trial conversion, upgrades, paying spells and survival to first churn."""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from churnloom.functions.billing import has_paid_days
from churnloom.functions.dates import quarter_label
from churnloom.functions.numeric import percent
from churnloom.operators.timeline import (
    ordered_window,
    compute_period_deltas,
    cumulative_window,
)
from churnloom.schemas import PAID_PLANS


def _start_date_if(condition: Column) -> Column:
    return F.when(condition, F.col("start_date"))


def _first_day_on_or_after(dates_col: str, min_date: Column) -> Column:
    """Return the earliest date on or after ``min_date``. The array holds distinct dates, so its size is bounded."""
    return F.array_min(F.filter(dates_col, lambda day: day >= min_date))


def trial_conversion(
    accounts: DataFrame, subscriptions: DataFrame, as_of: date, window_days: int = 30
) -> DataFrame:
    """Compute the first-trial conversion rate and mean days to convert per referral source and plan.

    Only conversions within ``window_days`` count. Trials whose window has not ended before ``as_of`` are excluded.
    """
    is_paid = (F.col("mrr_amount") > 0) & ~F.col("is_trial").eqNullSafe(True)
    start_dates = subscriptions.groupBy("account_id").agg(
        F.min(_start_date_if(F.col("is_trial"))).alias("trial_day"),
        F.collect_set(_start_date_if(is_paid)).alias("paid_days"),
    )
    days_to_convert = F.datediff(
        _first_day_on_or_after("paid_days", F.col("trial_day")), "trial_day"
    )
    trials = start_dates.filter(F.date_add("trial_day", window_days) < as_of).select(
        "account_id",
        F.when(days_to_convert <= window_days, days_to_convert).alias("wait"),
    )
    group_cols = ["referral_source", "plan_tier"]
    return (
        accounts.dropna(subset=group_cols)
        .join(trials, "account_id")
        .groupBy(group_cols)
        .agg(
            F.count("*").alias("trials"),
            F.count("wait").alias("converted"),
            percent(F.count("wait"), F.count("*")).alias("conversion_pct"),
            F.avg("wait").alias("avg_days_to_convert"),
        )
    )


def upgrade_funnel(accounts: DataFrame, subscriptions: DataFrame) -> DataFrame:
    """Count accounts per industry that signed up, paid, upgraded after first paying, and reached the top plan."""
    is_upgrade = F.col("upgrade_flag")
    start_dates = (
        subscriptions.filter(F.col("mrr_amount") > 0)
        .groupBy("account_id")
        .agg(
            F.min("start_date").alias("first_payment"),
            F.collect_set(_start_date_if(is_upgrade)).alias("upgrade_days"),
            F.max(
                _start_date_if(is_upgrade & (F.col("plan_tier") == PAID_PLANS[-1]))
            ).alias("top_upgrade"),
        )
    )
    first_upgrade = _first_day_on_or_after(
        "upgrade_days", F.date_add("first_payment", 1)
    )
    funnel_progress = start_dates.withColumn(
        "wait", F.datediff(first_upgrade, "first_payment")
    )
    return (
        accounts.dropna(subset="industry")
        .join(funnel_progress, "account_id", "left")
        .groupBy("industry")
        .agg(
            F.count("*").alias("signed_up"),
            F.count("first_payment").alias("paid"),
            F.count("wait").alias("upgraded"),
            F.count_if(F.col("top_upgrade") > F.col("first_payment")).alias(
                "reached_enterprise"
            ),
            # The exact median stores only one counter per distinct day count, so memory use is bounded.
            F.median("wait").alias("median_days_to_upgrade"),
        )
    )


def paying_changes(subscriptions: DataFrame) -> DataFrame:
    """Count paid subscriptions ``started`` and the net ``change`` in active ones per account and ``day``."""
    start = F.col("start_date")
    end = F.col("end_date")
    return compute_period_deltas(
        subscriptions,
        ["account_id"],
        start,
        end,
        {"change": F.lit(1)},
        "day",
        has_paid_days(),
    )


def paying_spells(subscriptions: DataFrame) -> DataFrame:
    """Return each account's contiguous paid periods. ``spell_end`` is the first unpaid day, or null if ongoing."""
    day_window = ordered_window(["account_id"], "day")
    running_window = cumulative_window(["account_id"], "day")
    active_count = F.sum("change").over(running_window)
    daily_status = paying_changes(subscriptions).select(
        "account_id",
        "day",
        (active_count == F.col("change")).alias("opens"),
        (active_count == 0).alias("closes"),
        (F.sum("started").over(running_window) - F.col("started")).alias(
            "started_before"
        ),
        F.sum("started").over(Window.partitionBy("account_id")).alias("started_ever"),
    )
    # Start and end rows alternate, so on a start row, lag is the previous spell's end and lead is this spell's end.
    boundaries = daily_status.filter(F.col("opens") | F.col("closes")).select(
        "account_id",
        F.count_if("opens").over(running_window).cast("int").alias("spell_number"),
        F.col("day").alias("spell_start"),
        F.lead("day").over(day_window).alias("spell_end"),
        (
            F.coalesce(F.lead("started_before").over(day_window), "started_ever")
            - F.col("started_before")
        ).alias("subscription_count"),
        F.datediff("day", F.lag("day").over(day_window)).alias("gap_days"),
        "opens",
    )
    return boundaries.filter("opens").drop("opens")


def account_lifetimes(accounts: DataFrame, events: DataFrame, as_of: date) -> DataFrame:
    """Return accounts signed up by ``as_of``, with ``age_days`` at first churn or right-censored at ``as_of``.

    ``has_churned`` distinguishes the two cases. It is derived from churn events, not the account's churn label.
    """
    cancellations = (
        events.filter(F.col("churn_date") <= as_of)
        .groupBy("account_id")
        .agg(F.collect_set("churn_date").alias("churn_days"))
    )
    accounts_with_churn_date = (
        accounts.filter(F.col("signup_date") <= as_of)
        .join(cancellations, "account_id", "left")
        .withColumn(
            "churned_on", _first_day_on_or_after("churn_days", F.col("signup_date"))
        )
    )
    return accounts_with_churn_date.select(
        *accounts.columns,
        F.datediff(F.coalesce("churned_on", F.lit(as_of)), "signup_date").alias(
            "age_days"
        ),
        F.isnotnull("churned_on").alias("has_churned"),
    )


def life_table(lifetimes: DataFrame, group_col: Column | str) -> DataFrame:
    """Count the ``accounts`` last observed at each ``age_days`` per group, and how many of them ``churned``."""
    return lifetimes.groupBy(group_col, "age_days").agg(
        F.count("*").alias("accounts"), F.count_if("has_churned").alias("churned")
    )


def survival_curves(accounts: DataFrame, events: DataFrame, as_of: date) -> DataFrame:
    """Compute a Kaplan-Meier curve per signup quarter, with one row for each age at which churn occurs."""
    quarter = quarter_label("signup_date").alias("signup_quarter")
    risk_table = (
        life_table(account_lifetimes(accounts, events, as_of), quarter)
        .withColumn(
            "at_risk",
            F.sum("accounts").over(
                cumulative_window(["signup_quarter"], F.desc("age_days"))
            ),
        )
        .filter(F.col("churned") > 0)
    )
    survival = F.product(1 - F.col("churned") / F.col("at_risk")).over(
        cumulative_window(["signup_quarter"], "age_days")
    )
    return risk_table.select(
        "signup_quarter", "age_days", "at_risk", "churned", survival.alias("survival")
    )
