"""Data quality checks: duplicates, referential integrity, rule violations and label consistency."""

from pyspark.sql import DataFrame, SparkSession

from churnloom.jobs.validation import run_validation
from churnloom.operators import profiling, validation
from churnloom.plans.inputs import resolve_output_folder, load_standardized_tables
from churnloom.sources.inputs import read_tables


def duplicate_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report duplicate rows, duplicate IDs and IDs with conflicting rows in each raw table."""
    return profiling.profile_tables(
        read_tables(spark, data_dir), profiling.duplicate_audit
    )


def key_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report unreferenced parent rows and orphaned child rows for each foreign key."""
    return profiling.compute_foreign_key_coverage(
        profiling.count_rows_per_foreign_key(read_tables(spark, data_dir))
    )


def join_fanout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the fan-out from joining each child table to its parent table."""
    return profiling.compute_foreign_key_fanout(
        profiling.count_rows_per_foreign_key(read_tables(spark, data_dir))
    )


def churn_label_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the agreement between account churn labels and churn events."""
    return profiling.churn_label_check(
        *read_tables(spark, data_dir, ["accounts", "churn_events"]).values()
    )


def rule_violations(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Quarantine raw rows that violate the data dictionary, and list the violated rules per ID."""
    return run_validation(
        read_tables(spark, data_dir),
        resolve_output_folder(spark, output_dir, "parquet"),
    )


def churn_event_flag_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each churn event's upgrade, downgrade and reactivation flags against the account's history."""
    return validation.churn_event_flag_audit(
        *load_standardized_tables(spark, data_dir, "churn_events", "subscriptions")
    )
