"""Dashboard reports computed directly from the raw tables."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from churnloom.operators import associations, cohorts, metrics
from churnloom.operators.master import ColumnGroup
from churnloom.plans.inputs import (
    AS_OF,
    load_labelled_accounts,
    build_master_view,
    resolve_output_folder,
)
from churnloom.sources.inputs import read_table


def core_metrics(spark: SparkSession, data_dir: str, as_of: date = AS_OF) -> DataFrame:
    """Compute the 12 KPIs covering churn, retention, tenure, lifetime value, lost MRR and at-risk accounts."""
    return metrics.core_metrics(
        build_master_view(spark, data_dir, ColumnGroup.ENGAGEMENT, as_of)
    )


def segment_summary(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Summarize churn, retention, MRR and lifetime value per segment across seven dimensions."""
    return metrics.segment_summary(
        build_master_view(
            spark, data_dir, ColumnGroup.ENGAGEMENT | ColumnGroup.REVENUE_TIER, as_of
        )
    )


def engagement_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare mean usage and support metrics between retained and churned accounts."""
    return metrics.engagement_comparison(
        build_master_view(spark, data_dir, ColumnGroup.ENGAGEMENT | ColumnGroup.SUPPORT)
    )


def churn_reason_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize events, refunds, reactivations and preceding plan changes per churn reason."""
    return metrics.churn_reason_summary(read_table(spark, data_dir, "churn_events"))


def reason_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each churn reason's share of all churn events."""
    return metrics.reason_share(read_table(spark, data_dir, "churn_events"))


def revenue_impact(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Compute the revenue impact of churn: lost MRR, the value of a 20% recovery and the lifetime value gap."""
    return metrics.revenue_impact(
        build_master_view(spark, data_dir, ColumnGroup.BILLING, as_of)
    )


def cohort_retention(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Summarize retention, revenue, lifetime value and engagement per monthly signup cohort."""
    return cohorts.cohort_retention(
        build_master_view(spark, data_dir, ColumnGroup.ENGAGEMENT, as_of)
    )


def cohort_by_quarter(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Summarize retention, revenue and lifetime value per quarterly signup cohort."""
    return cohorts.cohort_by_quarter(
        build_master_view(spark, data_dir, ColumnGroup.BILLING, as_of)
    )


def churn_heatmap(spark: SparkSession, data_dir: str, as_of: date = AS_OF) -> DataFrame:
    """Compute the churn rate by plan tier and tenure group."""
    return cohorts.churn_heatmap(
        build_master_view(spark, data_dir, ColumnGroup.BILLING, as_of)
    )


def cohort_drill_down(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Break down each monthly signup cohort by industry, plan tier and referral source."""
    return cohorts.cohort_drill_down(
        build_master_view(spark, data_dir, ColumnGroup.BILLING, as_of)
    )


def cohort_extremes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the bottom three and top three monthly signup cohorts by retention."""
    return cohorts.cohort_extremes(load_labelled_accounts(spark, data_dir))


def weakest_cohort_segments(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Break down the monthly signup cohort with the lowest retention by all seven segment dimensions."""
    master = build_master_view(
        spark, data_dir, ColumnGroup.ENGAGEMENT | ColumnGroup.REVENUE_TIER, as_of
    )
    return cohorts.weakest_cohort_segments(
        load_labelled_accounts(spark, data_dir), master
    )


def slicer_cube(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write a cube of churn and lost revenue over the dashboard's five filter dimensions."""
    cube = metrics.slicer_cube(build_master_view(spark, data_dir, ColumnGroup.BILLING))
    return resolve_output_folder(spark, output_dir, "parquet").write(
        "slicer_cube", cube
    )


def segment_churn_tests(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Run a chi-square test of independence between churn and each segment dimension."""
    breakdown = metrics.segment_breakdown(
        build_master_view(
            spark, data_dir, ColumnGroup.ENGAGEMENT | ColumnGroup.REVENUE_TIER, as_of
        )
    )
    return associations.segment_churn_tests(breakdown)


def churn_correlations(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Compute pairwise correlations among nine account metrics and churn."""
    return associations.correlations(
        build_master_view(
            spark, data_dir, ColumnGroup.USAGE | ColumnGroup.SUPPORT, as_of
        )
    )
