"""Read raw tables from a folder of Parquet files or CSV files with headers, enforcing their declared schemas."""

import re
from collections.abc import Iterable
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from churnloom.schemas import RAW_TABLES, SOURCE_TABLES, STORED_TABLES
from churnloom.session import run_concurrently
from churnloom.sources.exports import read_csv_with_header, cast_fields
from churnloom.sources.filesystem import FileSystem

_EXPORT_NAME_PATTERN = re.compile(
    rf"(?:.*[_-])?({'|'.join(RAW_TABLES)})(?:[_-][0-9].*)?\.csv", re.IGNORECASE
)


class InputError(ValueError):
    """Raised when a required table or column is missing."""


def parse_export_table_name(file_name: str) -> str | None:
    """Extract the raw table name, if any, from a file named ``[<prefix>_]<table>[_<number or date>].csv``."""
    match = _EXPORT_NAME_PATTERN.fullmatch(file_name)
    return (
        match[1].lower()
        if match and file_name.removesuffix(".csv") not in STORED_TABLES
        else None
    )


def list_export_paths(spark: SparkSession, folder: str, table: str) -> list[str]:
    """List the paths of a table's CSV exports in ``folder``. Each may be a file or a folder of files."""
    return [
        f"{folder}/{name}"
        for name in FileSystem(spark).children(folder)
        if parse_export_table_name(name) == table
    ]


def locate_table(spark: SparkSession, folder: str, table: str) -> list[str]:
    """Return a table's input paths, preferring ``<table>.parquet`` and falling back to its CSV exports."""
    parquet_path = f"{folder}/{table}.parquet"
    paths = (
        [parquet_path]
        if FileSystem(spark).exists(parquet_path)
        else list_export_paths(spark, folder, table)
    )
    if not paths:
        raise InputError(f"{folder} holds neither {table}.parquet nor {table}.csv")
    return paths


def _cast_to_declared_type(
    field: StructField, source_schema: StructType
) -> Column | str:
    if source_schema[field.name].dataType == field.dataType:
        return field.name
    return F.col(field.name).cast(field.dataType)


def read_table(
    spark: SparkSession, folder: str, table: str, multiline: bool = True
) -> DataFrame:
    """Read a raw table with exactly its declared columns. Raise :class:`InputError` if any are missing.

    Multiline CSV fields require one task per file; ``multiline=False`` lets Spark split large files
    that have none. A record with extra fields is an error; the load job quarantines such records.
    """
    schema = RAW_TABLES[table]
    paths = locate_table(spark, folder, table)
    is_csv = not paths[0].endswith(".parquet")
    source_df = (
        read_csv_with_header(spark, paths, multiline)
        if is_csv
        else spark.read.parquet(*paths)
    )
    missing_columns = [name for name in schema.names if name not in source_df.columns]
    if missing_columns:
        raise InputError(f"{paths[0]} lacks the columns {', '.join(missing_columns)}")
    if is_csv:
        return source_df.select(cast_fields(schema))
    return source_df.select(
        [_cast_to_declared_type(field, source_df.schema) for field in schema]
    )


def read_tables(
    spark: SparkSession,
    folder: str,
    tables: Iterable[str] = tuple(SOURCE_TABLES),
    multiline: bool = True,
) -> dict[str, DataFrame]:
    """Read raw tables by name (default: the five source tables), checking all for missing columns up front."""
    readers = {
        table: partial(read_table, spark, folder, table, multiline) for table in tables
    }
    return dict(zip(readers, run_concurrently(spark, readers.values()), strict=True))
