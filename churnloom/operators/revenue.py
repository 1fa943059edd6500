"""Recurring revenue over time. A month's revenue comes from the paid subscriptions active at month end."""

from collections.abc import Mapping
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from churnloom.functions.billing import has_paid_days
from churnloom.functions.dates import (
    explode_range,
    last_full_month,
    month_end,
    month_label,
    month_number,
    quarter_label,
)
from churnloom.functions.numeric import exact_sum, percent, rounded, sum_or_zero
from churnloom.operators.attribution import build_feature_masks, usage_by_account
from churnloom.operators.lifecycle import paying_spells
from churnloom.operators.reshape import union_all
from churnloom.operators.timeline import (
    fill_gaps,
    ordered_window,
    compute_period_deltas,
    cumulative_window,
)

# Running totals use whole microdollars to avoid floating-point drift, so offsetting deltas sum to exactly 0.
_MICROS_PER_DOLLAR = 1_000_000
_MICROS_PER_CENT = 10_000


def _micros_to_cents(micros: Column) -> Column:
    return F.rint(micros / _MICROS_PER_CENT).cast("bigint")


def compute_monthly_deltas(
    subscriptions: DataFrame, amounts: Mapping[str, Column]
) -> DataFrame:
    """Compute the month-over-month change in each amount for paid subscriptions, per account and ``month``."""
    start = month_number("start_date")
    end = month_number("end_date")
    return compute_period_deltas(
        subscriptions, ["account_id"], start, end, amounts, "month", has_paid_days()
    ).drop("started")


def _compute_mrr_deltas(subscriptions: DataFrame) -> DataFrame:
    return compute_monthly_deltas(
        subscriptions, {"change": F.rint(F.col("mrr_amount") * _MICROS_PER_DOLLAR)}
    )


def mrr_bridge(subscriptions: DataFrame, as_of: date) -> DataFrame:
    """Build the monthly bridge from opening to closing MRR, classifying movements at the account level."""
    account_window = cumulative_window(["account_id"], "month")
    mrr_micros = F.sum("change").over(account_window)
    current_mrr = F.col("now")
    previous_mrr = F.col("before")
    movements = (
        _compute_mrr_deltas(subscriptions)
        .withColumns(
            {
                "now": _micros_to_cents(mrr_micros),
                "before": _micros_to_cents(mrr_micros - F.col("change")),
            }
        )
        .filter(current_mrr != previous_mrr)
        .withColumn("paid_before", F.max(previous_mrr).over(account_window) > 0)
    )
    movement_types = {
        "new_mrr": ~F.col("paid_before"),
        "reactivated_mrr": F.col("paid_before") & (previous_mrr == 0),
        "expansion_mrr": (previous_mrr > 0) & (current_mrr > previous_mrr),
        "contraction_mrr": (current_mrr > 0) & (current_mrr < previous_mrr),
        "churned_mrr": current_mrr == 0,
    }
    monthly_totals = movements.groupBy("month").agg(
        F.sum(current_mrr - previous_mrr).alias("net"),
        *[
            sum_or_zero(F.when(condition, F.abs(current_mrr - previous_mrr))).alias(
                name
            )
            for name, condition in movement_types.items()
        ],
    )
    monthly_totals = monthly_totals.withColumn(
        "closing_mrr", F.sum("net").over(cumulative_window([], "month"))
    )
    bridge = fill_gaps(
        monthly_totals,
        [],
        "month",
        last_full_month(as_of),
        flows=["net", *movement_types],
    )

    retained_mrr = F.col("closing_mrr") - F.col("new_mrr") - F.col("reactivated_mrr")
    return bridge.withColumn("opening_mrr", F.col("closing_mrr") - F.col("net")).select(
        month_end("month").alias("month_end"),
        *[
            (F.col(cents_col) / 100).alias(cents_col)
            for cents_col in ("opening_mrr", *movement_types, "closing_mrr")
        ],
        percent(retained_mrr, "opening_mrr").alias("net_retention_pct"),
    )


def _compute_cohort_running_totals(
    members: DataFrame, deltas: DataFrame, as_of: date
) -> DataFrame:
    """Compute each cohort's monthly ``cohort_size`` and ``level``, the running total of its members' deltas.

    Cohorts are keyed by all columns of ``members`` except ``account_id``. These must include ``first_month``.
    """
    cohort_keys = [name for name in members.columns if name != "account_id"]
    entries = union_all(
        [members.withColumn("joined", F.lit(1)), deltas.join(members, "account_id")]
    )
    monthly_totals = entries.groupBy(
        *cohort_keys, F.greatest("month", "first_month").alias("month")
    ).agg(sum_or_zero("joined").alias("joined"), exact_sum("change").alias("change"))
    cohort_window = cumulative_window(cohort_keys, "month")
    running_totals = monthly_totals.select(
        *cohort_keys,
        "month",
        F.sum("joined").over(cohort_window).alias("cohort_size"),
        F.sum("change").over(cohort_window).alias("level"),
    )
    return fill_gaps(running_totals, cohort_keys, "month", last_full_month(as_of))


def cohort_age_retention(
    accounts: DataFrame, subscriptions: DataFrame, as_of: date
) -> DataFrame:
    """Build the retention triangle: the percentage of paying accounts by signup month and age in months."""
    members = accounts.dropna(subset="signup_date").select(
        "account_id", month_number("signup_date").alias("first_month")
    )
    active_count = F.sum("subscriptions").over(
        cumulative_window(["account_id"], "month")
    )
    status_delta = F.signum(active_count) - F.signum(
        active_count - F.col("subscriptions")
    )
    deltas = (
        compute_monthly_deltas(subscriptions, {"subscriptions": F.lit(1)})
        .select("account_id", "month", status_delta.alias("change"))
        .filter(F.col("change") != 0)
    )
    return _compute_cohort_running_totals(members, deltas, as_of).select(
        month_label(month_end("first_month")).alias("signup_month"),
        (F.col("month") - F.col("first_month")).alias("age_months"),
        "cohort_size",
        F.col("level").cast("bigint").alias("paying_accounts"),
        percent("level", "cohort_size").alias("retention_pct"),
    )


def referral_revenue_cohorts(
    accounts: DataFrame, subscriptions: DataFrame, as_of: date
) -> DataFrame:
    """Compute monthly and cumulative revenue by referral source and signup quarter."""
    members = accounts.dropna(subset=["referral_source", "signup_date"]).select(
        "account_id",
        "referral_source",
        month_number(F.trunc("signup_date", "quarter")).alias("first_month"),
    )
    mrr_cents = _micros_to_cents(F.col("level"))
    revenue = _compute_cohort_running_totals(
        members, _compute_mrr_deltas(subscriptions), as_of
    ).select(
        "referral_source",
        quarter_label(month_end("first_month")).alias("signup_quarter"),
        month_end("month").alias("month_end"),
        "cohort_size",
        (mrr_cents / 100).alias("mrr"),
        (
            F.sum(mrr_cents).over(
                cumulative_window(["referral_source", "first_month"], "month")
            )
            / 100
        ).alias("cumulative_revenue"),
    )
    return revenue.withColumn(
        "revenue_per_account", F.try_divide("cumulative_revenue", "cohort_size")
    )


def account_month_history(
    accounts: DataFrame,
    subscriptions: DataFrame,
    usage: DataFrame,
    tickets: DataFrame,
    events: DataFrame,
    as_of: date,
) -> DataFrame:
    """Return one row per account and completed month since signup. No row uses data from a later month."""

    def to_count_rows(
        df: DataFrame, date_col: Column | str, count_col: str
    ) -> DataFrame:
        return df.select(
            "account_id",
            month_number(date_col).alias("month"),
            F.lit(1).alias(count_col),
        )

    masks = build_feature_masks(usage.withColumn("month", month_number("usage_date")))
    monthly_usage = usage_by_account(
        masks.usage,
        subscriptions,
        ["month", *masks.by],
        usage_date=F.max,
        feature_mask=F.bit_or,
    )
    entries = union_all(
        [
            to_count_rows(
                accounts.dropna(subset="signup_date"), "signup_date", "signups"
            ),
            to_count_rows(tickets, F.to_date("submitted_at"), "ticket_count"),
            to_count_rows(events, "churn_date", "churn_event_count"),
            monthly_usage.withColumn("features_used", F.bit_count("feature_mask")),
            _compute_mrr_deltas(subscriptions),
        ]
    )
    flow_cols = ["usage_events", "features_used", "ticket_count", "churn_event_count"]
    monthly_totals = entries.groupBy("account_id", "month").agg(
        *[sum_or_zero(name).alias(name) for name in (*flow_cols, "signups", "change")],
        F.max("usage_date").alias("used"),
    )
    # Rows with a null month sort first, so they are filtered out along with the pre-signup months.
    account_window = cumulative_window(["account_id"], "month")
    snapshots = monthly_totals.withColumns(
        {
            "has_signed_up": F.sum("signups").over(account_window) > 0,
            "mrr": _micros_to_cents(F.sum("change").over(account_window)) / 100,
            "last_used": F.max("used").over(account_window),
        }
    )
    gap_filled = fill_gaps(
        snapshots.filter("has_signed_up"),
        ["account_id"],
        "month",
        last_full_month(as_of),
        flow_cols,
    )
    return gap_filled.withColumn("month_end", month_end("month")).select(
        "account_id",
        "month_end",
        "mrr",
        *flow_cols,
        F.datediff("month_end", "last_used").alias("idle_days"),
    )


def renewals_due(
    subscriptions: DataFrame, tickets: DataFrame, as_of: date, days: int = 90
) -> DataFrame:
    """Return accounts with annual contracts that renew within ``days`` days, starting on ``as_of``.

    Includes the ARR up for renewal and the number of escalated tickets submitted in the previous ``days`` days.
    """

    def get_anniversary(years: Column) -> Column:
        return F.add_months("start_date", 12 * years)

    years = F.greatest(as_of.year - F.year("start_date"), F.lit(1))
    renewal_date = F.when(
        get_anniversary(years) < as_of, get_anniversary(years + 1)
    ).otherwise(get_anniversary(years))
    is_active_annual = (
        (F.col("billing_frequency") == "annual")
        & (F.col("mrr_amount") > 0)
        & F.isnull("end_date")
    )
    is_manual_renewal = ~F.col("auto_renew_flag").eqNullSafe(True)
    upcoming_renewals = (
        subscriptions.filter(is_active_annual)
        .withColumn("renewal", renewal_date)
        .filter(F.col("renewal") < as_of + timedelta(days))
        .groupBy("account_id")
        .agg(
            F.count("*").alias("due_subscriptions"),
            F.min("renewal").alias("next_renewal"),
            rounded(exact_sum("arr_amount")).alias("arr_due"),
            rounded(exact_sum(F.when(is_manual_renewal, F.col("arr_amount")))).alias(
                "arr_without_auto_renew"
            ),
        )
    )
    is_recent = F.datediff(F.lit(as_of), F.to_date("submitted_at")).between(1, days)
    escalations = (
        tickets.filter(F.col("escalation_flag") & is_recent)
        .groupBy("account_id")
        .agg(F.count_distinct("ticket_id").alias("recent_escalations"))
    )
    return upcoming_renewals.join(escalations, "account_id", "left").fillna(
        0, "recent_escalations"
    )


def _compute_renewals(subscriptions: DataFrame, as_of: date, days: int) -> DataFrame:
    """List anniversaries of paid periods active ``days`` earlier; ``is_kept`` means still active ``days`` later."""
    start = F.col("spell_start")
    end = F.col("spell_end")
    renewal_date = F.col("renewal")

    def is_active_on(day: Column) -> Column:
        return end.isNull() | (end > day)

    return (
        paying_spells(subscriptions)
        .withColumn(
            "renewal_number", explode_range(F.lit(1), as_of.year - F.year(start))
        )
        .withColumn("renewal", F.add_months(start, 12 * F.col("renewal_number")))
        .filter(is_active_on(renewal_date - days) & (renewal_date + days < as_of))
        .select(
            "account_id",
            "renewal",
            "renewal_number",
            is_active_on(renewal_date + days).alias("is_kept"),
        )
    )


def renewal_outcomes(
    accounts: DataFrame, subscriptions: DataFrame, as_of: date, days: int = 30
) -> DataFrame:
    """Count, per signup quarter, the continuous paid periods active ``days`` before an anniversary and those still
    active ``days`` after, with MRR on both dates. ``has_annual`` flags an active annual contract on the earlier date.

    Anniversaries whose follow-up window has not ended before ``as_of`` are excluded.
    """
    amounts = {
        "micros": F.rint(F.col("mrr_amount") * _MICROS_PER_DOLLAR),
        "annual": F.col("billing_frequency").eqNullSafe("annual").cast("int"),
    }
    start = F.col("start_date")
    end = F.col("end_date")
    renewal_date = F.col("renewal")
    deltas = compute_period_deltas(
        subscriptions, ["account_id"], start, end, amounts, "day", has_paid_days()
    )
    snapshot_dates = F.explode(F.array(renewal_date - days, renewal_date + days))
    snapshots = _compute_renewals(subscriptions, as_of, days).withColumn(
        "day", snapshot_dates
    )
    # The default RANGE frame covers all rows of the current day, so same-day deltas are included.
    running_totals = {
        name: F.sum(name).over(ordered_window(["account_id"], "day"))
        for name in amounts
    }
    outcomes = (
        union_all([snapshots, deltas])
        .withColumns(running_totals)
        .filter(renewal_date.isNotNull())
        .groupBy("account_id", "renewal", "renewal_number", "is_kept")
        .agg(
            (F.min_by("annual", "day") > 0).alias("has_annual"),
            F.min_by("micros", "day").alias("before"),
            F.max_by("micros", "day").alias("after"),
        )
    )
    cohorts = accounts.select(
        "account_id", quarter_label("signup_date").alias("signup_quarter")
    ).dropna()
    return (
        outcomes.join(cohorts, "account_id")
        .groupBy("signup_quarter", "renewal_number", "has_annual")
        .agg(
            F.count("*").alias("renewals"),
            F.count_if("is_kept").alias("kept"),
            percent(F.count_if("is_kept"), F.count("*")).alias("kept_pct"),
            (_micros_to_cents(sum_or_zero("before")) / 100).alias("mrr_before"),
            (
                _micros_to_cents(sum_or_zero(F.when(F.col("is_kept"), F.col("after"))))
                / 100
            ).alias("mrr_after"),
        )
    )
