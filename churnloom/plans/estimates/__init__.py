"""Approximate queries with quantified error: sketches, sampling and bootstrapping."""

from pyspark.sql import DataFrame, SparkSession

from churnloom.operators import sampling, sketches
from churnloom.operators.reshape import union_with_label
from churnloom.operators.master import ColumnGroup
from churnloom.plans.inputs import (
    build_master_view,
    resolve_output_folder,
    load_standardized_tables,
)
from churnloom.schemas import FOREIGN_KEYS


def approx_active_accounts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write monthly sketches and estimate distinct active accounts per feature by month, quarter and overall."""
    monthly_sketches = sketches.active_account_sketches(
        *load_standardized_tables(spark, data_dir, "feature_usage", "subscriptions")
    )
    stored_sketches = resolve_output_folder(spark, output_dir, "parquet").write(
        "active_account_sketches", monthly_sketches
    )
    return sketches.active_accounts(stored_sketches)


def approx_usage_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate median and tail percentiles of duration, usage and errors per feature, for setting outlier caps."""
    return sketches.estimate_usage_quantiles(
        *load_standardized_tables(spark, data_dir, "feature_usage")
    )


def approx_heavy_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy hitters: subscription and account keys that appear in at least 1% of a table's rows."""
    tables = load_standardized_tables(
        spark, data_dir, *[key.child for key in FOREIGN_KEYS]
    )
    heavy_hitters = {
        key.child: sketches.find_heavy_hitters(df, key.column)
        for key, df in zip(FOREIGN_KEYS, tables, strict=True)
    }
    return union_with_label(heavy_hitters, "table_name")


def stratified_account_sample(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, seed: int = 0
) -> DataFrame:
    """Write a weighted 10% stratified sample of accounts as CSV, preserving each plan's churn rate."""
    sample = sampling.stratified_sample(
        *load_standardized_tables(spark, data_dir, "accounts"), seed=seed
    )
    extract = sample.select("account_id", *sampling.STRATA, "signup_date", "weight")
    return resolve_output_folder(spark, output_dir, "csv").write(
        "account_sample", extract
    )


def mrr_loss_intervals(spark: SparkSession, data_dir: str, seed: int = 0) -> DataFrame:
    """Compute the share of MRR lost to churn with a 95% bootstrap confidence interval, overall and per plan tier."""
    return sampling.bootstrap_mrr_loss_intervals(
        build_master_view(spark, data_dir, ColumnGroup.BILLING), seed=seed
    )
