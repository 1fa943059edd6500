"""Product usage queries, by feature and over time."""

from pyspark.sql import DataFrame, SparkSession

from churnloom.operators import bundles, product, roadmap
from churnloom.plans.inputs import load_standardized_tables


def feature_churn_lift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the churn rates of accounts that did and did not use each feature."""
    return product.feature_churn_lift(
        *load_standardized_tables(
            spark, data_dir, "accounts", "subscriptions", "feature_usage"
        )
    )


def frequent_feature_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find all feature sets used by at least 10% of active accounts, and report churn for each set."""
    return bundles.frequent_feature_sets(
        *load_standardized_tables(
            spark, data_dir, "accounts", "subscriptions", "feature_usage"
        )
    )


def beta_adoption(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute weekly account adoption and error rates for each feature during its beta."""
    return product.beta_adoption(
        *load_standardized_tables(spark, data_dir, "feature_usage", "subscriptions")
    )


def feature_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect daily usage spikes against each feature's baseline over the preceding four weeks."""
    return product.feature_spikes(
        *load_standardized_tables(spark, data_dir, "feature_usage")
    )


def rolling_active_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute rolling 1-, 7- and 28-day active account counts and the stickiness ratio for each day."""
    return product.rolling_active_accounts(
        *load_standardized_tables(spark, data_dir, "feature_usage", "subscriptions")
    )


def feedback_feature_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report features mentioned in exit feedback, with the mentioning accounts' prior usage and revenue."""
    tables = load_standardized_tables(
        spark, data_dir, "churn_events", "feature_usage", "subscriptions"
    )
    return roadmap.feedback_feature_gaps(*tables)


def release_outreach(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the features released since cancellation for each account that churned because of features."""
    tables = load_standardized_tables(
        spark, data_dir, "accounts", "subscriptions", "feature_usage", "churn_events"
    )
    return roadmap.release_outreach(*tables)
