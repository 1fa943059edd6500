"""KPIs and segment breakdowns from the master table, and churn reason summaries from the event log."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from churnloom.functions.bins import label_position
from churnloom.functions.numeric import (
    exact_mean,
    exact_sum,
    nan_to_null,
    percent,
    rounded,
    sum_or_zero,
)
from churnloom.functions.text import strip
from churnloom.operators.reshape import unpivot_metrics
from churnloom.schemas import CHURN_REPORTS
from churnloom.sources.scratch import materialize

# The master columns that the dashboard segments by, with their headings, in display order.
SEGMENTS = {
    "plan_tier": "By Plan Tier",
    "TenureGroup": "By Tenure Group",
    "industry": "By Industry",
    "country": "By Country",
    "EngagementTier": "By Engagement Tier",
    "RevenueTier": "By Revenue Tier",
    "referral_source": "By Referral Source",
}
# The measures on which retained and churned accounts are compared, in display order.
ENGAGEMENT_MEASURES = (
    "unique_features_used",
    "total_usage_count",
    "engagement_score",
    "total_tickets",
    "avg_satisfaction",
    "escalation_rate",
)
SLICERS = ("plan_tier", "industry", "country", "referral_source", "signup_quarter")

# Report labels for a rolled-up dimension and for a null value.
ALL = "(all)"
NULL_LABEL = "(none)"


def if_churned(measure: str) -> Column:
    """Return the measure for churned accounts, and null otherwise."""
    return F.when(F.col("is_churned"), F.col(measure))


def if_retained(measure: str) -> Column:
    """Return the measure for accounts labelled as not churned, and null otherwise."""
    return F.when(~F.col("is_churned"), F.col(measure))


def with_churn_rates(counts: DataFrame, accounts: str = "Total") -> DataFrame:
    """Add ``Retained`` and rounded churn and retention rates summing to 100, from ``Churned`` and an account count."""
    churn_rate = rounded(percent("Churned", accounts))
    return counts.withColumns(
        {
            "Retained": F.col(accounts) - F.col("Churned"),
            "ChurnRate_pct": churn_rate,
            "RetentionRate_pct": rounded(100 - churn_rate),
        }
    )


def aggregate_churn(
    master: DataFrame, keys: Sequence[str], accounts: str = "Total", **measures: Column
) -> DataFrame:
    """Compute churn counts and rates per group, plus any extra aggregates rounded to 2 decimals.

    Accounts with a null key are excluded. Unlabelled accounts count towards the measures but not the rates.
    """
    counts = (
        master.dropna(subset=list(keys))
        .groupBy(*keys)
        .agg(
            F.count_if("is_churned").alias("Churned"),
            F.count("is_churned").alias(accounts),
            *[rounded(measure).alias(name) for name, measure in measures.items()],
        )
    )
    return with_churn_rates(counts, accounts)


def _aggregate_overall_metrics(master: DataFrame, *extra_aggs: Column) -> DataFrame:
    return master.agg(
        exact_sum("total_mrr").alias("total_mrr"),
        exact_sum(if_churned("total_mrr")).alias("mrr_lost"),
        exact_mean(if_retained("CLV")).alias("avg_clv_retained"),
        exact_mean(if_churned("CLV")).alias("avg_clv_churned"),
        *extra_aggs,
    )


def core_metrics(master: DataFrame) -> DataFrame:
    """Compute the twelve dashboard KPIs in one pass. Unlabelled accounts are included in the retained count."""
    overall = _aggregate_overall_metrics(
        master,
        F.count("*").alias("Total"),
        F.count_if("is_churned").alias("Churned"),
        exact_mean(if_retained("max_tenure_months")).alias("tenure_retained"),
        exact_mean(if_churned("max_tenure_months")).alias("tenure_churned"),
        sum_or_zero("HighRisk").alias("high_risk"),
    )
    # The keys are the card titles that the dashboard looks up.
    kpis = {
        "Total Accounts": F.col("Total"),
        "Churned": F.col("Churned"),
        "Retained": F.col("Retained"),
        "Churn Rate (%)": F.col("ChurnRate_pct"),
        "Retention Rate (%)": F.col("RetentionRate_pct"),
        "Avg Tenure - Active (months)": rounded(F.col("tenure_retained"), 1),
        "Avg Tenure - Churned (months)": rounded(F.col("tenure_churned"), 1),
        "Avg CLV - Active ($)": rounded(F.col("avg_clv_retained")),
        "Avg CLV - Churned ($)": rounded(F.col("avg_clv_churned")),
        "Total MRR ($)": rounded(F.col("total_mrr")),
        "MRR Lost to Churn ($)": rounded(F.col("mrr_lost")),
        "High Risk Accounts": F.col("high_risk"),
    }
    return unpivot_metrics(with_churn_rates(overall), kpis)


def revenue_impact(master: DataFrame, recovery_rate: float = 0.20) -> DataFrame:
    """Return one row with the MRR lost to churn, the MRR recoverable at ``recovery_rate``, and the CLV gap."""
    return _aggregate_overall_metrics(master).select(
        "total_mrr",
        "mrr_lost",
        percent("mrr_lost", "total_mrr").alias("mrr_lost_pct"),
        (F.col("mrr_lost") * recovery_rate).alias("recoverable_mrr"),
        "avg_clv_retained",
        "avg_clv_churned",
        (F.col("avg_clv_retained") - F.col("avg_clv_churned")).alias("clv_gap"),
    )


def segment_breakdown(
    master: DataFrame,
    segments: Mapping[str, str] = SEGMENTS,
    within: Sequence[str] = (),
) -> DataFrame:
    """Compute churn, mean MRR and mean CLV for each value of each segment column, in one scan and one shuffle.

    Columns in ``within`` are used as additional grouping keys.
    """
    id_cols = [*within, "is_churned", "avg_mrr", "CLV"]
    segment_cols = [
        F.col(column).cast("string").alias(heading)
        for column, heading in segments.items()
    ]
    unpivoted_df = master.select(*id_cols, *segment_cols).unpivot(
        id_cols, None, "SegmentType", "SegmentValue"
    )
    keys = [*within, "SegmentType", "SegmentValue"]
    breakdown = aggregate_churn(
        unpivoted_df, keys, AvgMRR=exact_mean("avg_mrr"), AvgCLV=exact_mean("CLV")
    )
    return breakdown.select(*within, *CHURN_REPORTS["segment_summary"].names)


def segment_summary(
    master: DataFrame, segments: Mapping[str, str] = SEGMENTS
) -> DataFrame:
    """Return :func:`segment_breakdown` in display order: by segment type, then by descending churn rate."""
    return segment_breakdown(master, segments).orderBy(
        label_position(F.col("SegmentType"), segments.values()),
        F.desc_nulls_last("ChurnRate_pct"),
        "SegmentValue",
    )


def drill_down(
    master: DataFrame, condition: Column, segments: Mapping[str, str] = SEGMENTS
) -> DataFrame:
    """Return :func:`segment_summary` for accounts matching ``condition``. Tiers are not recomputed for the subset."""
    return segment_summary(master.filter(condition), segments)


def engagement_comparison(
    master: DataFrame, measures: Sequence[str] = ENGAGEMENT_MEASURES
) -> DataFrame:
    """Return one row per measure with its mean for retained and for churned accounts."""
    metric_structs = [
        F.struct(
            F.lit(measure).alias("Metric"),
            rounded(exact_mean(if_retained(measure))).alias("Retained"),
            rounded(exact_mean(if_churned(measure))).alias("Churned"),
        )
        for measure in measures
    ]
    return master.agg(F.array(*metric_structs).alias("rows")).select(F.inline("rows"))


def slicer_cube(master: DataFrame, slicers: Sequence[str] = SLICERS) -> DataFrame:
    """Precompute churn and lost revenue for every slicer combination, so dashboards need not scan accounts.

    Accounts are pre-aggregated at the finest grain, so only aggregated rows are expanded into each grouping set.
    """
    grouped = master.fillna(NULL_LABEL, list(slicers)).groupBy(*slicers)
    base_aggregates = materialize(
        grouped.agg(
            F.count("*").alias("accounts"),
            F.count("is_churned").alias("labelled"),
            F.count_if("is_churned").alias("churned"),
            exact_sum("total_mrr").alias("mrr"),
            exact_sum(if_churned("total_mrr")).alias("lost"),
        ),
        "cube-cells",
    )
    cube = base_aggregates.cube(*slicers).agg(
        F.sum("accounts").alias("account_count"),
        F.sum("churned").alias("churned"),
        percent(F.sum("churned"), F.sum("labelled")).alias("churn_rate_pct"),
        rounded(exact_sum("mrr")).alias("total_mrr"),
        rounded(exact_sum("lost")).alias("mrr_lost"),
    )
    total_mrr_lost = base_aggregates.agg(rounded(exact_sum("lost"))).scalar()
    return cube.fillna(ALL, list(slicers)).withColumn(
        "lost_share_pct", percent("mrr_lost", total_mrr_lost)
    )


def _events_by_reason(raw_events: DataFrame) -> GroupedData:
    reason = F.lower(strip(F.col("reason_code")))
    return raw_events.dropna(subset="reason_code").groupBy(reason.alias("reason_code"))


def churn_reason_summary(raw_events: DataFrame) -> DataFrame:
    """Summarize events, refunds, reactivations and preceding plan changes per reason, most frequent first.

    Expects raw events, because cleaning fills missing refunds with 0, which would lower the mean.
    """
    refund = nan_to_null(F.col("refund_amount_usd"))
    summary = _events_by_reason(raw_events).agg(
        F.count("*").alias("Events"),
        rounded(exact_mean(refund)).alias("AvgRefund"),
        rounded(exact_sum(refund)).alias("TotalRefund"),
        F.count_if("is_reactivation").alias("Reactivations"),
        F.count_if("preceding_upgrade_flag").alias("PrecededByUpgrade"),
        F.count_if("preceding_downgrade_flag").alias("PrecededByDowngrade"),
    )
    return summary.orderBy(F.desc("Events"), "reason_code")


def reason_share(raw_events: DataFrame) -> DataFrame:
    """Compute each reason's percentage of the churn events with a non-null reason code."""
    counts = _events_by_reason(raw_events).agg(F.count("*").alias("Events"))
    return counts.withColumn(
        "share_pct", percent("Events", counts.agg(F.sum("Events")).scalar())
    )
