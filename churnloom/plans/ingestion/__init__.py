"""CSV export ingestion. With ``multiline=False``, files without embedded newlines are read in parallel."""

from pyspark.sql import DataFrame, SparkSession

from churnloom.jobs.loading import load_exports, quarantine_name, read_exports
from churnloom.operators.reshape import union_with_label
from churnloom.plans.inputs import resolve_output_folder
from churnloom.schemas import CHURN_EVENTS, SOURCE_TABLES
from churnloom.sources import exports
from churnloom.sources.inputs import read_table


def load_csv_exports(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    multiline: bool = True,
) -> DataFrame:
    """Load CSV exports into typed Parquet tables, quarantine malformed records, and return counts of both."""
    records = read_exports(spark, data_dir, multiline=multiline)
    return load_exports(records, resolve_output_folder(spark, output_dir, "parquet"))


def parse_churn_csv(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Parse the churn event export into typed rows, preserving free text and quarantining overlong records."""
    raw_records = read_table(spark, data_dir, "export_records")
    (records,) = exports.parse_export_records(
        raw_records, {"churn_events": CHURN_EVENTS}
    ).values()
    rejected = exports.rejected_records(records, CHURN_EVENTS)
    resolve_output_folder(spark, output_dir, "parquet").write(
        quarantine_name("churn_events"), rejected
    )
    return exports.loaded_rows(records, CHURN_EVENTS, "record_id")


def infer_csv_types(
    spark: SparkSession, data_dir: str, multiline: bool = True
) -> DataFrame:
    """Compare each exported column's inferred type with its declared type to detect schema drift."""
    records = read_exports(spark, data_dir, multiline=multiline)
    inferred_types = {
        table: exports.infer_column_types(df, SOURCE_TABLES[table])
        for table, df in records.items()
    }
    return union_with_label(inferred_types, "source_table")
