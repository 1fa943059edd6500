"""Support ticket queries: latency and backlog."""

from pyspark.sql import DataFrame, SparkSession

from churnloom.operators import support
from churnloom.plans.inputs import load_standardized_tables


def support_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute median and 90th-percentile response and resolution times by plan tier and account size."""
    return support.support_latency(
        *load_standardized_tables(spark, data_dir, "support_tickets", "accounts")
    )


def support_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count tickets opened, closed and still open, per priority and day."""
    return support.support_backlog(
        *load_standardized_tables(spark, data_dir, "support_tickets")
    )
