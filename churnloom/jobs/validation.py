"""Validation job that quarantines raw rows that violate the data dictionary."""

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame

from churnloom.operators.profiling import profile_tables
from churnloom.operators.validation import offending_rows, violations_by_id
from churnloom.sources.outputs import OutputFolder


def run_validation(
    raw_tables: Mapping[str, DataFrame], output: OutputFolder
) -> DataFrame:
    """Write ``<table>_violations`` for each table and return the violation counts per ID and rule."""
    violations = output.build_all(
        {
            f"{table}_violations": partial(offending_rows, raw_tables, table)
            for table in raw_tables
        }
    )
    return profile_tables(
        dict(zip(raw_tables, violations.values(), strict=True)), violations_by_id
    )
