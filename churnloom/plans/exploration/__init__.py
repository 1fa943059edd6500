"""Exploratory analysis: data profiling and chart data."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from churnloom.jobs.exploration import run_exploration
from churnloom.operators import charts, cohorts, profiling
from churnloom.operators.master import ColumnGroup
from churnloom.plans.inputs import (
    AS_OF,
    load_labelled_accounts,
    build_master_view,
    resolve_output_folder,
)
from churnloom.sources.inputs import read_tables


def explore_raw_tables(
    spark: SparkSession,
    data_dir: str,
    as_of: date = AS_OF,
    output_dir: str | None = None,
) -> DataFrame:
    """Write the raw tables' column profile, the join and label checks and the chart data; return the profile."""
    folder = resolve_output_folder(spark, output_dir, "parquet")
    return run_exploration(read_tables(spark, data_dir), folder, as_of)[
        "column_profile"
    ]


def table_previews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first three rows of each raw table, ordered by ID."""
    return profiling.profile_tables(read_tables(spark, data_dir), profiling.preview)


def raw_value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count occurrences of each categorical value in the raw tables, keeping spelling variants separate."""
    return profiling.count_category_values(read_tables(spark, data_dir))


def group_size_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the distributions of subscription counts and churn event counts per account."""
    tables = read_tables(spark, data_dir, ["subscriptions", "churn_events"])
    return profiling.profile_tables(tables, profiling.group_size_distribution).orderBy(
        "table_name", "group_size"
    )


def churn_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the distribution of retained and churned accounts."""
    return charts.churn_distribution(load_labelled_accounts(spark, data_dir))


def churn_rate_by_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the churn rate for each initial plan tier."""
    return charts.churn_rate_by(load_labelled_accounts(spark, data_dir), "plan_tier")


def churn_by_tenure(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Compute the churn rate for each of the five tenure groups, including empty groups."""
    return charts.churn_by_tenure(
        build_master_view(spark, data_dir, ColumnGroup.BILLING, as_of)
    )


def engagement_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build separate 30-bin histograms of engagement scores for retained and churned accounts."""
    return charts.engagement_histogram(
        build_master_view(spark, data_dir, ColumnGroup.ENGAGEMENT)
    )


def retention_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the retention rate per signup month, flagging the lowest and highest."""
    return cohorts.retention_trend(load_labelled_accounts(spark, data_dir))
