"""Signup cohort analysis of the master table, based on current churn status."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from churnloom.functions.bins import TENURE_GROUPS, label_position
from churnloom.functions.numeric import exact_mean, exact_sum
from churnloom.operators.master import UNDATED
from churnloom.operators.metrics import (
    SEGMENTS,
    aggregate_churn,
    drill_down,
    if_churned,
    segment_breakdown,
)
from churnloom.operators.reshape import union_with_label
from churnloom.operators.timeline import global_window
from churnloom.schemas import COHORT_REPORTS

DRILL_DOWN_SEGMENTS = {
    column: SEGMENTS[column] for column in ("industry", "plan_tier", "referral_source")
}


def _aggregate_cohorts(
    master: DataFrame, period_col: str, **extra_aggs: Column
) -> DataFrame:
    return aggregate_churn(
        master,
        [period_col],
        accounts="TotalAccounts",
        AvgTenure=exact_mean("max_tenure_months"),
        TotalMRR=exact_sum("total_mrr"),
        AvgCLV=exact_mean("CLV"),
        **extra_aggs,
    ).orderBy(period_col)


def cohort_retention(master: DataFrame) -> DataFrame:
    """Aggregate retention, revenue, lifetime value and engagement by signup month."""
    return _aggregate_cohorts(
        master,
        "signup_month",
        AvgMRR=exact_mean("avg_mrr"),
        AvgEngagement=exact_mean("engagement_score"),
        MRRLost=exact_sum(if_churned("total_mrr")),
    ).select(COHORT_REPORTS["cohort_retention"].names)


def cohort_by_quarter(master: DataFrame) -> DataFrame:
    """Aggregate retention, revenue and lifetime value by signup quarter. Means are over accounts, not months."""
    return _aggregate_cohorts(master, "signup_quarter").select(
        COHORT_REPORTS["cohort_by_quarter"].names
    )


def churn_heatmap(master: DataFrame) -> DataFrame:
    """Return the churn rate for each non-empty combination of initial plan and tenure group."""
    cells = aggregate_churn(master, ["plan_tier", "TenureGroup"]).select(
        COHORT_REPORTS["churn_heatmap"].names
    )
    return cells.orderBy(
        "plan_tier", label_position(F.col("TenureGroup"), TENURE_GROUPS)
    )


def cohort_drill_down(master: DataFrame) -> DataFrame:
    """Break down each signup month by industry, plan and referral source."""
    return segment_breakdown(master, DRILL_DOWN_SEGMENTS, within=["signup_month"])


def _monthly_retention(accounts: DataFrame) -> DataFrame:
    return aggregate_churn(accounts, ["signup_month"]).select(
        "signup_month", "Total", "RetentionRate_pct"
    )


def _is_comparable() -> Column:
    return (F.col("signup_month") != UNDATED) & F.col("RetentionRate_pct").isNotNull()


def retention_trend(accounts: DataFrame) -> DataFrame:
    """Return retention per signup month, flagging the lowest and highest dated cohorts. Ties go to the earliest."""
    rate = F.col("RetentionRate_pct")
    month = F.col("signup_month")

    def is_first_by(sort_key: Column) -> Column:
        top_month = F.min_by(month, F.when(_is_comparable(), F.struct(sort_key, month)))
        return month.eqNullSafe(top_month.over(global_window()))

    trend = _monthly_retention(accounts).select(
        month,
        rate,
        is_first_by(rate).alias("is_lowest"),
        is_first_by(-rate).alias("is_highest"),
    )
    return trend.orderBy(month)


def weakest_cohort_segments(accounts: DataFrame, master: DataFrame) -> DataFrame:
    """Return the segment summary of the dated signup month with the lowest retention, for root cause analysis.

    The month is selected from the labelled accounts alone, so the master table is computed only once.
    """
    worst_month = F.lit(
        retention_trend(accounts)
        .filter("is_lowest")
        .agg(F.max("signup_month"))
        .first()[0]
    ).cast("string")
    return drill_down(master, F.col("signup_month") == worst_month).select(
        worst_month.alias("signup_month"), "*"
    )


def cohort_extremes(accounts: DataFrame, top_n: int = 3) -> DataFrame:
    """Return the ``top_n`` lowest and ``top_n`` highest dated signup months by retention."""
    cohorts = _monthly_retention(accounts).filter(_is_comparable())
    sort_orders = {
        "lowest": F.asc("RetentionRate_pct"),
        "highest": F.desc("RetentionRate_pct"),
    }
    extremes = {
        label: cohorts.orderBy(order, "signup_month").limit(top_n)
        for label, order in sort_orders.items()
    }
    return union_with_label(extremes, "extreme")
