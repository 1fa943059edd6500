"""Customer lifecycle queries: conversion, upgrades, churn and reactivation."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from churnloom.operators import departures, feedback, lifecycle
from churnloom.plans.inputs import AS_OF, load_standardized_tables


def trial_conversion(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Compute 30-day trial-to-paid conversion by referral channel and plan."""
    return lifecycle.trial_conversion(
        *load_standardized_tables(spark, data_dir, "accounts", "subscriptions"), as_of
    )


def upgrade_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the upgrade funnel per industry: signup, first payment, upgrade and upgrade to Enterprise."""
    return lifecycle.upgrade_funnel(
        *load_standardized_tables(spark, data_dir, "accounts", "subscriptions")
    )


def paying_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge each account's subscriptions into continuous paid periods."""
    return lifecycle.paying_spells(
        *load_standardized_tables(spark, data_dir, "subscriptions")
    )


def survival_curves(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Compute Kaplan-Meier survival curves per signup quarter to compare cohorts at the same age."""
    return lifecycle.survival_curves(
        *load_standardized_tables(spark, data_dir, "accounts", "churn_events"), as_of
    )


def pre_churn_signals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize account usage and support tickets in the weeks before each churn event."""
    tables = load_standardized_tables(
        spark,
        data_dir,
        "churn_events",
        "subscriptions",
        "feature_usage",
        "support_tickets",
    )
    return departures.pre_churn_signals(*tables)


def billed_plan_at_churn(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each account's last billed plan as of its churn date, along with its signup plan."""
    return departures.billed_plan_at_churn(
        *load_standardized_tables(
            spark, data_dir, "churn_events", "subscriptions", "accounts"
        )
    )


def reactivation_by_reason(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Compute the paid reactivation rate and time to reactivation per churn reason."""
    return departures.reactivation_by_reason(
        *load_standardized_tables(spark, data_dir, "churn_events", "subscriptions"),
        as_of
    )


def winback_targets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 100 highest-value churned accounts for each of two churn reasons: features and budget."""
    return departures.winback_targets(
        *load_standardized_tables(
            spark, data_dir, "accounts", "subscriptions", "churn_events"
        )
    )


def feedback_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 most distinctive exit feedback terms for each churn reason."""
    return feedback.feedback_terms(
        *load_standardized_tables(spark, data_dir, "churn_events")
    )
