"""Load job: convert CSV exports to typed tables and quarantine malformed records."""

from collections.abc import Iterable, Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnloom.operators.profiling import count_nulls
from churnloom.operators.reshape import union_with_label
from churnloom.schemas import SOURCE_TABLES
from churnloom.session import run_concurrently
from churnloom.sources import exports
from churnloom.sources.filesystem import FileSystem
from churnloom.sources.inputs import (
    InputError,
    list_export_paths,
    parse_export_table_name,
    read_table,
)
from churnloom.sources.outputs import OutputFolder


def read_export_files(
    spark: SparkSession,
    input_dir: str,
    tables: Iterable[str] = tuple(SOURCE_TABLES),
    multiline: bool = True,
    parse: exports.FieldParser | None = None,
    count_empty_lines: bool = True,
) -> dict[str, DataFrame]:
    """Read each source table's records from CSV files with headers. File names may have a prefix and a number or date.

    Raises ``InputError`` if a CSV file name matches no table, so that no export is silently skipped.
    """
    names = FileSystem(spark).children(input_dir)
    if unmatched_files := [
        name
        for name in names
        if name.lower().endswith(".csv") and not parse_export_table_name(name)
    ]:
        raise InputError(
            f"{input_dir} holds CSV files that are named after no table: {', '.join(unmatched_files)}"
        )

    readers = {}
    for table in tables:
        paths = list_export_paths(spark, input_dir, table)
        if not paths:
            raise InputError(f"There is no CSV export of {table} in {input_dir}")
        schema = SOURCE_TABLES[table]
        readers[table] = partial(
            exports.records_from_files,
            spark,
            paths,
            schema,
            multiline,
            parse,
            count_empty_lines,
        )
    return dict(zip(readers, run_concurrently(spark, readers.values()), strict=True))


def read_exports(
    spark: SparkSession,
    input_dir: str,
    tables: Iterable[str] = tuple(SOURCE_TABLES),
    multiline: bool = True,
) -> dict[str, DataFrame]:
    """Read each source table's records from the ``export_records`` table if it exists, otherwise from CSV files."""
    if not FileSystem(spark).exists(f"{input_dir}/export_records.parquet"):
        return read_export_files(spark, input_dir, tables, multiline)
    unparsed_df = read_table(spark, input_dir, "export_records")
    return exports.parse_export_records(
        unparsed_df, {table: SOURCE_TABLES[table] for table in tables}
    )


def quarantine_name(table: str) -> str:
    return f"{table}_quarantine"


def load_exports(
    records_by_table: Mapping[str, DataFrame], output: OutputFolder
) -> DataFrame:
    """Write a typed table and a quarantine table for each source table.

    Returns the null count of each column, along with its table's loaded, rejected and skipped record counts.
    """
    builders = {}
    for table, df in records_by_table.items():
        builders[table] = partial(exports.loaded_rows, df, SOURCE_TABLES[table])
        builders[quarantine_name(table)] = partial(
            exports.rejected_records, df, SOURCE_TABLES[table]
        )
    written_tables = output.build_all(builders)

    status_aggs = [
        F.count_if(F.col("status") == status).alias(status)
        for status in exports.STATUSES
    ]
    status_df = union_with_label(
        {table: df.agg(*status_aggs) for table, df in records_by_table.items()},
        "source_table",
    )
    nulls_df = union_with_label(
        {table: count_nulls(written_tables[table]) for table in records_by_table},
        "source_table",
    )
    return nulls_df.join(status_df, "source_table").select(
        "source_table", "column_name", *exports.STATUSES, "null_count"
    )
