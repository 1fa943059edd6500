"""Queries that apply the monthly change feeds to stored tables."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from churnloom.jobs.purge import SourceStore, deleted_accounts
from churnloom.jobs.updates import (
    CHANGE_FEEDS,
    MasterTable,
    SubscriptionTable,
    split_into_batches,
)
from churnloom.operators import changes
from churnloom.operators.master import ColumnGroup
from churnloom.plans.inputs import (
    AS_OF,
    UPDATED_AS_OF,
    resolve_output_folder,
    load_standardized_tables,
)
from churnloom.schemas import SOURCE_TABLES
from churnloom.sources.inputs import read_tables


def subscription_upsert(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, batches: int = 3
) -> DataFrame:
    """Upsert the change feed into the stored subscription table in batches, and return the updated table."""
    subscriptions, change_feed = read_tables(
        spark, data_dir, ["subscriptions", "subscription_updates"]
    ).values()
    table = SubscriptionTable(
        spark, resolve_output_folder(spark, output_dir, "parquet").root
    )
    table.create(subscriptions)
    for batch in split_into_batches(change_feed, batches):
        table.merge(batch)
    return table.read()


def account_history(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write an effective-dated history of each account's plan, seats, trial status and churn label."""
    history = changes.account_history(
        *load_standardized_tables(spark, data_dir, "accounts", "account_updates")
    )
    return resolve_output_folder(spark, output_dir, "parquet").write(
        "account_history", history
    )


def master_refresh_changes(
    spark: SparkSession,
    data_dir: str,
    as_of: date = UPDATED_AS_OF,
    output_dir: str | None = None,
    first_as_of: date = AS_OF,
) -> DataFrame:
    """Refresh the stored master table and return the accounts whose label, revenue or segments changed.

    If the output folder has no master table, it is first built from the source tables as of ``first_as_of``.
    """
    raw_tables = read_tables(
        spark, data_dir, [*ColumnGroup.ALL.sources, *CHANGE_FEEDS.values()]
    )
    table = MasterTable(raw_tables, resolve_output_folder(spark, output_dir, "parquet"))
    table.create(first_as_of)
    return table.refresh(as_of)


def purge_deleted_accounts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Purge deleted accounts and all related rows from stored copies of the five tables; return a deletion report.

    The copies are created first if the output folder has none. The tables in ``data_dir`` are never modified.
    """
    raw_tables = read_tables(spark, data_dir, [*SOURCE_TABLES, "account_updates"])
    store = SourceStore(spark, resolve_output_folder(spark, output_dir, "parquet").root)
    store.create(raw_tables)
    return store.purge(deleted_accounts(raw_tables["account_updates"]))
