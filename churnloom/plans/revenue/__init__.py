"""Monthly queries on recurring revenue and paying accounts."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from churnloom.operators import revenue
from churnloom.plans.inputs import (
    AS_OF,
    resolve_output_folder,
    load_standardized_tables,
)
from churnloom.schemas import SOURCE_TABLES


def account_month_history(
    spark: SparkSession,
    data_dir: str,
    as_of: date = AS_OF,
    output_dir: str | None = None,
) -> DataFrame:
    """Write each account's monthly revenue, usage, tickets and churn events, partitioned by month."""
    history = revenue.account_month_history(
        *load_standardized_tables(spark, data_dir, *SOURCE_TABLES), as_of
    )
    folder = resolve_output_folder(spark, output_dir, "parquet")
    return folder.write("account_month_history", history, partition_by=["month_end"])


def mrr_bridge(spark: SparkSession, data_dir: str, as_of: date = AS_OF) -> DataFrame:
    """Break down each month's MRR change into new, reactivation, expansion, contraction and churned MRR."""
    return revenue.mrr_bridge(
        *load_standardized_tables(spark, data_dir, "subscriptions"), as_of
    )


def cohort_age_retention(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Build the retention triangle: the share of each monthly signup cohort that is paying at each cohort age."""
    return revenue.cohort_age_retention(
        *load_standardized_tables(spark, data_dir, "accounts", "subscriptions"), as_of
    )


def referral_revenue_cohorts(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Compute monthly and cumulative revenue by referral channel and signup quarter."""
    return revenue.referral_revenue_cohorts(
        *load_standardized_tables(spark, data_dir, "accounts", "subscriptions"), as_of
    )


def renewals_due(spark: SparkSession, data_dir: str, as_of: date = AS_OF) -> DataFrame:
    """List accounts whose annual contracts renew within 90 days, with revenue at risk and recent escalations."""
    return revenue.renewals_due(
        *load_standardized_tables(spark, data_dir, "subscriptions", "support_tickets"),
        as_of
    )


def renewal_outcomes(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Compare accounts and MRR that reached a 12-month renewal with those that renewed, per signup quarter."""
    return revenue.renewal_outcomes(
        *load_standardized_tables(spark, data_dir, "accounts", "subscriptions"), as_of
    )
