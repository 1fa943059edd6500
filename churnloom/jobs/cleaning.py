"""Cleaning job: build six cleaned tables from the five raw tables."""

import logging
from collections.abc import Iterable, Mapping
from datetime import date

from pyspark.sql import DataFrame

from churnloom.operators import cleaning
from churnloom.operators.profiling import (
    count_duplicates,
    count_nulls,
    get_table_shapes,
)
from churnloom.operators.reshape import union_with_label
from churnloom.schemas import CLEANED_TABLES
from churnloom.sources.outputs import OutputFolder

log = logging.getLogger(__name__)

# Duplicates are identified by id in event tables, and by the full row in all other tables.
_EVENT_TABLES = ("feature_usage_clean", "support_tickets_clean", "churn_events_clean")


def write_cleaned_tables(
    raw_tables: Mapping[str, DataFrame],
    output: OutputFolder,
    as_of: date,
    names: Iterable[str] = tuple(CLEANED_TABLES),
) -> dict[str, DataFrame]:
    """Clean and write the named tables (all six by default), and return them read back from storage."""
    builders = {
        "accounts_clean": lambda: cleaning.clean_accounts(raw_tables["accounts"]),
        "subscriptions_clean": lambda: cleaning.clean_subscriptions(
            raw_tables["subscriptions"], as_of
        ),
        "feature_usage_clean": lambda: cleaning.clean_feature_usage(
            raw_tables["feature_usage"]
        ),
        "support_tickets_clean": lambda: cleaning.clean_support_tickets(
            raw_tables["support_tickets"]
        ),
        "churn_events_clean": lambda: cleaning.clean_churn_events(
            raw_tables["churn_events"]
        ),
        "account_churn_status": lambda: cleaning.account_churn_status(
            raw_tables["accounts"]
        ),
    }
    return output.build_all({name: builders[name] for name in names})


def quality_report(cleaned_tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return the null count of each column, along with its table's row and duplicate counts."""
    null_counts = {name: count_nulls(df) for name, df in cleaned_tables.items()}
    dup_counts = {
        name: count_duplicates(
            df, df.columns[:1] if name in _EVENT_TABLES else df.columns
        )
        for name, df in cleaned_tables.items()
    }
    return union_with_label(null_counts, "output_name").join(
        union_with_label(dup_counts, "output_name"), "output_name"
    )


def run_cleaning(
    raw_tables: Mapping[str, DataFrame], output: OutputFolder, as_of: date
) -> DataFrame:
    """Log the shape of each raw table, write the six cleaned tables, and return their quality report."""
    for name, shape in get_table_shapes(raw_tables).items():
        log.info("Raw %s: %d rows, %d columns", name, *shape)
    return quality_report(write_cleaned_tables(raw_tables, output, as_of))
