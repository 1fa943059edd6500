"""Helpers for building small test inputs and comparing Spark results against DuckDB."""

import math
import re
from collections.abc import Sequence
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from churnloom.operators.cleaning import standardize
from churnloom.plans.statements import build_statement
from churnloom.schemas import RAW_TABLES

_DUCKDB_TYPES = {"string": "VARCHAR", "int": "INTEGER", "timestamp_ntz": "TIMESTAMP"}


def make_arrow_table(table: str, rows: Sequence[dict]) -> pa.Table:
    """Build an Arrow table with the raw schema of ``table``. Omitted columns are null."""
    assert all(row.keys() <= set(RAW_TABLES[table].names) for row in rows)
    return pa.Table.from_pylist(list(rows), to_arrow_schema(RAW_TABLES[table]))


def make_raw_df(spark: SparkSession, table: str, *rows: dict) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(table, rows), RAW_TABLES[table])


def make_standardized_df(spark: SparkSession, table: str, *rows: dict) -> DataFrame:
    return standardize(make_raw_df(spark, table, *rows))


def write_tables(data_dir: Path, **tables: Sequence[dict]) -> str:
    """Write all raw tables to ``data_dir`` and return its path. Omitted tables are written empty."""
    data_dir.mkdir(parents=True, exist_ok=True)
    for table in RAW_TABLES:
        pq.write_table(
            make_arrow_table(table, tables.get(table, [])),
            data_dir / f"{table}.parquet",
        )
    return str(data_dir)


def database(data_dir: str) -> duckdb.DuckDBPyConnection:
    connection = duckdb.connect()
    for table in RAW_TABLES:
        connection.execute(f"CREATE TABLE {table} AS FROM '{data_dir}/{table}.parquet'")
    return connection


def run_duckdb_statement(
    data_dir: str, name: str, query: str = "FROM result"
) -> duckdb.DuckDBPyRelation:
    """Run one of the library's ``.sql`` files in DuckDB, optionally querying its output as the ``result`` CTE."""
    return database(data_dir).sql(f"WITH result AS ({build_statement(name)}) {query}")


def collect_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    return [tuple(row) for row in (df.select(*columns) if columns else df).collect()]


def values(df: DataFrame, column: str) -> list:
    return [value for (value,) in collect_tuples(df, column)]


def _sort_key(row: tuple) -> tuple:
    non_floats = [repr(value) for value in row if not isinstance(value, float)]
    return non_floats, [round(value, 6) for value in row if isinstance(value, float)]


def _values_match(left, right) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-10, abs_tol=1e-9)
    return left == right


def assert_same_rows(actual: Sequence[tuple], expected: Sequence[tuple]) -> None:
    """Assert that the rows match in any order, including duplicates, within floating-point tolerance."""
    for actual_row, expected_row in zip(
        sorted(actual, key=_sort_key), sorted(expected, key=_sort_key), strict=False
    ):
        assert len(actual_row) == len(expected_row) and all(
            map(_values_match, actual_row, expected_row)
        ), f"got {actual_row}, wanted {expected_row}"
    assert len(actual) == len(expected)


def assert_matches(actual: DataFrame, expected: duckdb.DuckDBPyRelation) -> None:
    """Assert that the Spark and DuckDB results have the same column names, column types and rows."""
    assert actual.columns == expected.columns
    assert [
        _DUCKDB_TYPES.get(dtype, dtype.upper()) for _, dtype in actual.dtypes
    ] == list(map(str, expected.types))
    assert_same_rows(collect_tuples(actual), expected.fetchall())


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def assert_scalable_plan(plan: str) -> None:
    """Assert that the plan has no Cartesian products, nested loop joins or Python UDFs."""
    assert not re.search(
        r"CartesianProduct|NestedLoopJoin|EvalPython|InPandas|InArrow", plan
    )
