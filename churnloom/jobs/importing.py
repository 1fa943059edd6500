"""Import job: build the cleaned tables and the master table from a folder of CSV exports."""

from datetime import date
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from churnloom.functions.dates import month_label
from churnloom.functions.text import strip_to_null
from churnloom.jobs.cleaning import write_cleaned_tables
from churnloom.jobs.features import run_features
from churnloom.jobs.loading import quarantine_name, read_export_files
from churnloom.operators.cleaning import parse_date_columns
from churnloom.operators.reshape import union_with_label
from churnloom.schemas import SOURCE_TABLES
from churnloom.sources.exports import loaded_rows, rejected_records, with_typed_fields
from churnloom.sources.outputs import OutputFolder

_DATE_ERRORS_COL = "date_faults"


def _parse_records(
    records: DataFrame,
    schema: StructType,
    date_format: str | None,
    time_format: str | None,
) -> DataFrame:
    """Cast fields, parse dates, and add a struct column with the error reason for each null date."""
    date_exprs = parse_date_columns(schema.names, date_format, time_format)
    blank_flags = {
        f"{name}_is_blank": strip_to_null(F.col(name)).isNull() for name in date_exprs
    }
    error_exprs = [
        F.when(F.col(flag_name), "missing")
        .when(F.isnull(name), "unreadable")
        .alias(name)
        for name, flag_name in zip(date_exprs, blank_flags, strict=True)
    ]
    parsed_df = with_typed_fields(records, schema).withColumns(blank_flags | date_exprs)
    return parsed_df.withColumn(_DATE_ERRORS_COL, F.struct(*error_exprs)).drop(
        *blank_flags
    )


def _to_stored_timestamp(value: Column, file_format: str) -> Column:
    """Cast to ``timestamp_ntz`` at the cleaned table's precision (milliseconds for CSV). Dates become midnight."""
    if file_format == "csv":
        value = F.substring(value.cast("string"), 1, len("yyyy-MM-dd HH:mm:ss.SSS"))
    return value.cast("timestamp_ntz")


def _count_rows_by_period(loaded_df: DataFrame, file_format: str) -> DataFrame:
    """Count rows by month for each date column, with separate counts for missing and unparseable dates.

    Cleaning preserves every loaded row and its parsed dates, so one pass over them gives the cleaned table's counts.
    """
    date_cols = loaded_df.schema[_DATE_ERRORS_COL].dataType.names
    stack_args = [
        expr
        for name in date_cols
        for expr in (F.lit(name), F.col(name), F.col(_DATE_ERRORS_COL)[name])
    ]
    bounds = {"earliest": F.min("moment"), "latest": F.max("moment")}
    stored_bounds = [
        _to_stored_timestamp(expr, file_format).alias(name)
        for name, expr in bounds.items()
    ]
    # Format month labels after aggregating, since date formatting costs more than all other per-row work.
    return (
        loaded_df.select(
            F.stack(F.lit(len(date_cols)), *stack_args).alias(
                "column_name", "moment", "fault"
            )
        )
        .groupBy(
            "column_name", "fault", F.trunc(F.to_date("moment"), "month").alias("month")
        )
        .agg(F.count("*").alias("row_count"), *stored_bounds)
        .select(
            "column_name",
            F.coalesce("fault", month_label("month")).alias("period"),
            "row_count",
            *bounds,
        )
    )


def run_import(
    input_dir: str,
    output: OutputFolder,
    as_of: date,
    date_format: str | None = None,
    time_format: str | None = None,
    multiline: bool = True,
) -> DataFrame:
    """Load and clean CSV exports, quarantine records with too many fields, and write the master table.

    The formats are Spark patterns such as ``MM/dd/yyyy`` and default to ISO. An incorrect format silently produces
    nulls, so the returned report covers every date: it gives the row count and the earliest and latest value per
    table, column and ``period`` (a month, ``missing`` or ``unreadable``).
    """
    parse = partial(_parse_records, date_format=date_format, time_format=time_format)
    records_by_table = read_export_files(
        output.spark,
        input_dir,
        multiline=multiline,
        parse=parse,
        count_empty_lines=False,
    )
    output.build_all(
        {
            quarantine_name(table): partial(
                rejected_records, df.drop(_DATE_ERRORS_COL), SOURCE_TABLES[table]
            )
            for table, df in records_by_table.items()
        }
    )
    loaded_tables = {
        table: loaded_rows(df, SOURCE_TABLES[table], _DATE_ERRORS_COL)
        for table, df in records_by_table.items()
    }
    write_cleaned_tables(
        {table: df.drop(_DATE_ERRORS_COL) for table, df in loaded_tables.items()},
        output,
        as_of,
    )
    run_features(output, output, as_of)
    period_counts = {
        table: _count_rows_by_period(df, output.file_format)
        for table, df in loaded_tables.items()
    }
    return union_with_label(period_counts, "table_name")
