"""Account-level queries: aggregates, segments and the master table."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnloom.functions.numeric import rounded
from churnloom.jobs.cleaning import write_cleaned_tables
from churnloom.jobs.features import FEATURE_INPUTS, run_features
from churnloom.operators import attribution, backtest, cleaning, master, rollups
from churnloom.operators.master import ColumnGroup
from churnloom.plans.inputs import (
    AS_OF,
    build_master_view,
    resolve_output_folder,
    load_standardized_tables,
)
from churnloom.sources.inputs import read_table, read_tables


def subscription_rollup(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Aggregate subscriptions per account: counts, revenue, tenure and plan changes."""
    subscriptions = cleaning.clean_subscriptions(
        read_table(spark, data_dir, "subscriptions"), as_of
    )
    return rollups.aggregate_subscriptions(subscriptions)


def usage_with_account(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each usage row to its account through the subscription; the account is null for unmatched rows."""
    return attribution.usage_with_account(
        *load_standardized_tables(spark, data_dir, "feature_usage", "subscriptions")
    )


def usage_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate product usage per account and compute an engagement score from 0 to 100."""
    usage, subscriptions = read_tables(
        spark, data_dir, ["feature_usage", "subscriptions"]
    ).values()
    return rollups.usage_rollup(
        cleaning.clean_feature_usage(usage), cleaning.standardize(subscriptions)
    )


def ticket_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate support tickets per account: volume, escalations, response times and satisfaction."""
    return rollups.aggregate_tickets(
        cleaning.clean_support_tickets(read_table(spark, data_dir, "support_tickets"))
    )


def revenue_tiers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all accounts by total MRR and split them into four tiers."""
    tiered = master.with_revenue_tier(
        build_master_view(spark, data_dir, ColumnGroup.BILLING).select(
            "account_id", "total_mrr"
        )
    )
    return tiered.withColumn("total_mrr", rounded(F.col("total_mrr")))


def account_segments(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Return each account's tenure group, signup cohort, tiers, lifetime value and high-risk flag."""
    return build_master_view(
        spark, data_dir, ColumnGroup.ENGAGEMENT | ColumnGroup.REVENUE_TIER, as_of
    ).select(
        "account_id",
        "TenureGroup",
        "signup_month",
        "signup_year",
        "signup_quarter",
        "RevenueTier",
        "EngagementTier",
        "CLV",
        "HighRisk",
    )


def high_risk_accounts(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Return high-risk accounts that have not churned yet, for onboarding follow-up."""
    retained = master.filter_by_churn_status(
        build_master_view(spark, data_dir, ColumnGroup.ENGAGEMENT, as_of), churned=False
    )
    return retained.filter(F.col("HighRisk") == 1).select(
        "account_id",
        "account_name",
        "plan_tier",
        "max_tenure_months",
        "engagement_score",
        "total_mrr",
    )


def high_risk_backtest(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Backtest the high-risk rule at each month end, comparing later churn of flagged and unflagged accounts."""
    tables = load_standardized_tables(
        spark, data_dir, "accounts", "subscriptions", "feature_usage", "churn_events"
    )
    return backtest.high_risk_backtest(*tables, as_of)


def master_accounts(
    spark: SparkSession,
    data_dir: str,
    as_of: date = AS_OF,
    output_dir: str | None = None,
) -> DataFrame:
    """Clean and store the source tables, then write the 45-column master table as CSV and return it."""
    cleaned_folder = resolve_output_folder(spark, output_dir, "parquet")
    write_cleaned_tables(
        read_tables(spark, data_dir, ColumnGroup.ALL.sources),
        cleaned_folder,
        as_of,
        FEATURE_INPUTS,
    )
    return run_features(
        cleaned_folder, resolve_output_folder(spark, cleaned_folder.root, "csv"), as_of
    )
