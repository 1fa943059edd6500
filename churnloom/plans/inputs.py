"""Shared inputs for the named queries: a data folder's tables at each stage of processing."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from churnloom.operators.cleaning import account_churn_status, standardize
from churnloom.operators.master import (
    ColumnGroup,
    build_master_from_raw,
    with_signup_periods,
)
from churnloom.sources.inputs import read_table, read_tables
from churnloom.sources.outputs import OutputFolder
from churnloom.sources.scratch import create_scratch_folder

# Default as-of dates: the exclusive end dates of the source tables and the change feeds, respectively.
AS_OF = date(2025, 3, 1)
UPDATED_AS_OF = date(2025, 6, 1)


def load_standardized_tables(
    spark: SparkSession, data_dir: str, *table_names: str
) -> list[DataFrame]:
    """Load the named tables with row-level cleaning only; error counts are not capped and nulls are not imputed."""
    return [
        standardize(df) for df in read_tables(spark, data_dir, table_names).values()
    ]


def load_labelled_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load accounts with the churn label and signup periods, the master columns that need no other table."""
    return with_signup_periods(
        account_churn_status(read_table(spark, data_dir, "accounts"))
    )


def build_master_view(
    spark: SparkSession, data_dir: str, column_groups: ColumnGroup, as_of: date = AS_OF
) -> DataFrame:
    """Build the given column groups of the master table, reading only the source tables they require."""
    return build_master_from_raw(
        read_tables(spark, data_dir, column_groups.sources), as_of, column_groups
    )


def resolve_output_folder(
    spark: SparkSession, output_dir: str | None, file_format: str
) -> OutputFolder:
    """Return the output folder at ``output_dir``, or a new scratch folder if none is given."""
    return OutputFolder(
        spark, output_dir or create_scratch_folder(spark, "outputs"), file_format
    )
