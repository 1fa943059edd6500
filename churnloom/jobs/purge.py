"""Purge job: remove deleted accounts and their dependent rows from the stored source tables."""

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnloom.functions.text import strip_to_null
from churnloom.operators.changes import latest_changes
from churnloom.operators.cleaning import standardize
from churnloom.operators.joins import join_group_stats
from churnloom.schemas import SOURCE_TABLES
from churnloom.session import run_concurrently
from churnloom.sources.filesystem import FileSystem
from churnloom.sources.inputs import InputError
from churnloom.sources.literals import create_literal_df
from churnloom.sources.outputs import OutputFolder
from churnloom.sources.scratch import materialize

REPORT_SCHEMA = "table_name string, rows_before long, rows_removed long, accounts_removed long, rows_after long"

_REPLACING, _SETTLED = "replacing", "settled"


def deleted_accounts(raw_updates_df: DataFrame) -> DataFrame:
    """Return the ``account_id`` of each account whose latest change is a delete."""
    changes_df = standardize(
        raw_updates_df.select("account_id", "changed_at", "update_id", "is_deleted")
    )
    return (
        latest_changes(changes_df, "account_id")
        .filter("is_deleted")
        .select("account_id")
    )


class SourceStore:
    """Raw Parquet copies of the five source tables, with support for hard deletes.

    Retained rows are staged in a standby copy, which is then used to overwrite the table. During the overwrite,
    :meth:`read` serves the standby copy, so a crash at any point leaves a complete table. Afterwards, neither
    copy contains deleted rows. Tables with no rows to delete are not rewritten.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.files = FileSystem(spark)
        self.tables = OutputFolder(spark, root, "parquet")
        self.standby = OutputFolder(spark, f"{root}/standby", "parquet")

    def create(self, raw_tables: Mapping[str, DataFrame]) -> None:
        """Write any source tables that do not exist yet. Raise if an existing table was written externally."""
        for table in SOURCE_TABLES:
            self.tables.claim(table)
        missing_tables = [
            table for table in SOURCE_TABLES if not self._holder(table).has(table)
        ]
        run_concurrently(
            self.spark,
            [
                partial(self.tables.write, table, raw_tables[table])
                for table in missing_tables
            ],
        )

    def read(self, table: str) -> DataFrame:
        """Read a complete version of a table, from either before or after a purge."""
        active_folder = self._holder(table)
        if not active_folder.has(table):
            raise InputError(
                f"{active_folder.path(table)} is missing or unfinished; run the purge job"
            )
        return self.spark.read.schema(SOURCE_TABLES[table]).parquet(
            active_folder.path(table)
        )

    def purge(self, account_ids_df: DataFrame) -> DataFrame:
        """Delete all rows for the given accounts and return per-table deletion counts for this call.

        Usage is linked to an account only through its subscription. Child tables are therefore purged before
        their parents, so the required join keys are still available after a restart.
        """
        accounts_df = materialize(
            account_ids_df.toDF("key").distinct().withColumn("owner", F.col("key")),
            "deleted",
        )
        subscriptions_df = standardize(self.read("subscriptions")).select(
            "subscription_id", F.col("account_id").alias("key")
        )
        subscription_keys_df = join_group_stats(
            subscriptions_df, accounts_df, "key"
        ).select(F.col("subscription_id").alias("key"), "owner")
        event_purge_tasks = [
            partial(
                self._remove,
                "feature_usage",
                "subscription_id",
                materialize(subscription_keys_df, "deleted"),
            ),
            partial(self._remove, "support_tickets", "account_id", accounts_df),
            partial(self._remove, "churn_events", "account_id", accounts_df),
        ]
        report_rows = list(run_concurrently(self.spark, event_purge_tasks))
        report_rows += [
            self._remove(parent, "account_id", accounts_df)
            for parent in ("subscriptions", "accounts")
        ]
        return create_literal_df(self.spark, report_rows, REPORT_SCHEMA)

    def _remove(
        self, table: str, join_key: str, delete_keys_df: DataFrame
    ) -> tuple[str, int, int, int, int]:
        """Delete rows whose ``join_key`` matches a ``key`` in ``delete_keys_df``, where ``owner`` is the account id."""
        if self._holder(table) is self.standby:
            self._settle(table)
        keyed_df = self.read(table).withColumn("key", strip_to_null(F.col(join_key)))
        joined_df = join_group_stats(keyed_df, delete_keys_df, "key", how="left")
        rows_before, rows_removed, accounts_removed = joined_df.agg(
            F.count("*"), F.count("owner"), F.count_distinct("owner")
        ).first()
        if rows_removed:
            self.standby.write(
                table,
                joined_df.filter(F.isnull("owner")).select(SOURCE_TABLES[table].names),
            )
            self.files.write_text(self._state_path(table), _REPLACING)
            self._settle(table)
        return (
            table,
            rows_before,
            rows_removed,
            accounts_removed,
            self.read(table).count(),
        )

    def _settle(self, table: str) -> None:
        self.tables.write(table, self.read(table))
        self.files.write_text(self._state_path(table), _SETTLED)

    def _holder(self, table: str) -> OutputFolder:
        # The standby copy is complete whenever the state file is written, so a truncated state file also selects it.
        path = self._state_path(table)
        return (
            self.standby
            if self.files.exists(path) and self.files.read_text(path) != _SETTLED
            else self.tables
        )

    def _state_path(self, table: str) -> str:
        return f"{self.standby.root}/{table}.state"
