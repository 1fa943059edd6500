"""Queries that clean the source tables."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from churnloom.jobs.cleaning import run_cleaning
from churnloom.operators import cleaning
from churnloom.plans.inputs import AS_OF, resolve_output_folder
from churnloom.sources.inputs import read_table, read_tables


def clean_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean accounts: trim strings, parse the signup date and normalize category casing."""
    return cleaning.clean_accounts(read_table(spark, data_dir, "accounts"))


def account_churn_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean accounts and add ``is_churned``, the label used for all churn rates."""
    return cleaning.account_churn_status(read_table(spark, data_dir, "accounts"))


def clean_subscriptions(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Clean subscriptions and add their tenure in months."""
    return cleaning.clean_subscriptions(
        read_table(spark, data_dir, "subscriptions"), as_of
    )


def clean_feature_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean feature usage, capping error counts at their exact 99th percentile."""
    return cleaning.clean_feature_usage(read_table(spark, data_dir, "feature_usage"))


def clean_support_tickets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean support tickets, flagging missing satisfaction scores and imputing them with the median."""
    return cleaning.clean_support_tickets(
        read_table(spark, data_dir, "support_tickets")
    )


def clean_churn_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean churn events, filling in missing refunds and feedback."""
    return cleaning.clean_churn_events(read_table(spark, data_dir, "churn_events"))


def clean_raw_tables(
    spark: SparkSession,
    data_dir: str,
    as_of: date = AS_OF,
    output_dir: str | None = None,
) -> DataFrame:
    """Write the six cleaned tables as CSV, and report the nulls and duplicates found in them."""
    return run_cleaning(
        read_tables(spark, data_dir),
        resolve_output_folder(spark, output_dir, "csv"),
        as_of,
    )
