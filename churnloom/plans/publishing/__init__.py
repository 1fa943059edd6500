"""Queries that publish dashboard exports from a stored master table and validate them."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from churnloom.jobs.manifest import check_exports
from churnloom.jobs.refresh import refresh_inventory, run_refresh
from churnloom.jobs.reports import unpivot_reports, run_cohorts, run_metrics
from churnloom.operators.master import ColumnGroup
from churnloom.operators.reshape import union_with_label
from churnloom.plans.inputs import AS_OF, build_master_view, resolve_output_folder
from churnloom.sources.inputs import read_table
from churnloom.sources.outputs import OutputFolder


def _prepare_master_folder(
    spark: SparkSession, data_dir: str, as_of: date, output_dir: str | None
) -> OutputFolder:
    folder = resolve_output_folder(spark, output_dir, "csv")
    folder.write(
        "master_accounts", build_master_view(spark, data_dir, ColumnGroup.ALL, as_of)
    )
    return folder


def publish_churn_reports(
    spark: SparkSession,
    data_dir: str,
    as_of: date = AS_OF,
    output_dir: str | None = None,
) -> DataFrame:
    """Write the KPI, segment, engagement and reason reports as CSV; return their metrics in long format."""
    folder = _prepare_master_folder(spark, data_dir, as_of, output_dir)
    return unpivot_reports(
        run_metrics(read_table(spark, data_dir, "churn_events"), folder)
    )


def publish_cohort_reports(
    spark: SparkSession,
    data_dir: str,
    as_of: date = AS_OF,
    output_dir: str | None = None,
) -> DataFrame:
    """Write the monthly and quarterly cohorts and the heatmap as CSV; return their metrics in long format."""
    return unpivot_reports(
        run_cohorts(_prepare_master_folder(spark, data_dir, as_of, output_dir))
    )


def export_manifest(
    spark: SparkSession,
    data_dir: str,
    as_of: date = AS_OF,
    output_dir: str | None = None,
) -> DataFrame:
    """Write the eight dashboard exports, validating the folder before and after writing the cohort reports."""
    folder = _prepare_master_folder(spark, data_dir, as_of, output_dir)
    run_metrics(read_table(spark, data_dir, "churn_events"), folder)
    partial_manifest = check_exports(folder)
    run_cohorts(folder)
    return union_with_label(
        {"partial": partial_manifest, "complete": check_exports(folder)}, "check_name"
    )


def full_refresh(
    spark: SparkSession,
    data_dir: str,
    as_of: date = AS_OF,
    output_dir: str | None = None,
) -> DataFrame:
    """Refresh all 14 outputs in two runs, tables first and reports second; list what each run wrote."""
    folder = resolve_output_folder(spark, output_dir, "csv")
    run_refresh(data_dir, folder, as_of, stop_after="features")
    run_refresh(data_dir, folder, as_of)
    return refresh_inventory(folder)
