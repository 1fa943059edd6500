"""Apply change data capture (CDC) feeds to stored tables.

Each update is written alongside the existing data and becomes visible only once complete, so an interruption
at any point leaves the previous state intact.
"""

from collections.abc import Mapping
from datetime import date
from functools import cached_property, partial
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnloom.functions.text import strip_to_null
from churnloom.operators import cleaning
from churnloom.operators.changes import (
    apply_changes,
    latest_changes,
    master_changes,
    merge_changes,
    with_change_header,
)
from churnloom.operators.master import master_accounts
from churnloom.operators.rollups import (
    aggregate_usage_by_subscription,
    aggregate_tickets,
)
from churnloom.schemas import MASTER_ACCOUNTS, SUBSCRIPTION_CHANGES, SUBSCRIPTIONS
from churnloom.session import run_concurrently
from churnloom.sources.batches import BatchLog, MergedTable
from churnloom.sources.filesystem import FileSystem
from churnloom.sources.outputs import OutputFolder
from churnloom.sources.scratch import materialize

# Maps each table that has a change feed to the name of that feed.
CHANGE_FEEDS = {"accounts": "account_updates", "subscriptions": "subscription_updates"}


class SubscriptionTable:
    """Merge-on-read table of cleaned subscriptions. Batches may arrive out of order or more than once.

    The initial snapshot is never rewritten. Each batch stores only its latest change per subscription.
    """

    key = "subscription_id"

    def __init__(self, spark: SparkSession, root: str):
        self.root = f"{root}/subscription_table"
        self.files = FileSystem(spark)
        self.start = BatchLog(spark, f"{self.root}/start", SUBSCRIPTION_CHANGES)
        self.changed = MergedTable(
            spark,
            self.root,
            SUBSCRIPTION_CHANGES,
            partial(latest_changes, key=self.key),
        )

    def create(self, raw_subscriptions: DataFrame) -> None:
        """Write the initial snapshot if it does not already exist."""
        self.start.write(0, with_change_header(cleaning.standardize(raw_subscriptions)))

    def merge(self, raw_changes: DataFrame) -> None:
        """Apply one batch of inserts, updates and deletes, unless a batch with the same rows was applied before.

        A failure just before the marker file is written can store the batch twice, which does not affect results.
        """
        row_hash = F.xxhash64(F.to_json(F.struct("*"))).cast("decimal(38, 0)")
        row_count, checksum = raw_changes.agg(F.count("*"), F.sum(row_hash)).first()
        marker_path = f"{self.root}/receipts/{row_count}_{checksum}"
        if row_count and not self.files.exists(marker_path):
            self.changed.append(self.changed.merge(cleaning.standardize(raw_changes)))
            self.files.write_text(marker_path, "")

    def read(self) -> DataFrame:
        """Return the current subscriptions, each with the ID of its latest change (null if never changed)."""
        current_df = merge_changes(
            self.start.read(), self.changed.unmerged(), self.key
        ).filter(~F.col("is_deleted"))
        return current_df.select(
            *SUBSCRIPTIONS.names, F.col("update_id").alias("last_update_id")
        )


def split_into_batches(changes: DataFrame, num_batches: int) -> list[DataFrame]:
    """Split a change feed into ``num_batches`` consecutive ranges of ``update_id`` (arrival order)."""
    min_id, max_id = changes.agg(F.min("update_id"), F.max("update_id")).first()
    if min_id is None:
        return []
    boundaries = [
        min_id + (max_id + 1 - min_id) * i // num_batches
        for i in range(num_batches + 1)
    ]
    return [
        changes.filter(F.col("update_id").between(start, end - 1))
        for start, end in pairwise(boundaries)
    ]


class MasterTable:
    """Versioned master table, updated from the account and subscription change feeds.

    A single change can shift the tier thresholds and engagement maxima, affecting every account, so each
    version is fully rebuilt. The feeds do not affect the usage and ticket logs, so those are aggregated once,
    on first use, and reused for every version this instance builds.
    """

    def __init__(self, raw_tables: Mapping[str, DataFrame], output: OutputFolder):
        self.raw = raw_tables
        self.output = output
        self.versions = BatchLog(
            output.spark, f"{output.root}/master_versions", MASTER_ACCOUNTS
        )

    def create(self, as_of: date) -> None:
        """Write the initial version from the unchanged source tables, unless a version already exists."""
        if self.versions.last_batch() is None:
            self.versions.append(
                self._build(self.raw["accounts"], self.raw["subscriptions"], as_of)
            )

    def refresh(self, as_of: date) -> DataFrame:
        """Apply all changes and store the result as the next version; write and return the change report.

        The report is written first, so a failure between the two writes loses no data.
        """
        updated_dfs = run_concurrently(
            self.output.spark, [partial(self._updated, table) for table in CHANGE_FEEDS]
        )
        master_df = materialize(self._build(*updated_dfs, as_of), "master")
        report_df = self.output.write(
            "master_changes", master_changes(self.versions.read_last(), master_df)
        )
        self.versions.append(master_df)
        return report_df

    def _updated(self, table: str) -> DataFrame:
        key = self.raw[table].columns[0]
        trimmed_key = {key: strip_to_null(F.col(key))}
        df = self.raw[table].withColumns(trimmed_key)
        changes = self.raw[CHANGE_FEEDS[table]].withColumns(trimmed_key)
        return materialize(apply_changes(df, changes, key), table)

    def _build(
        self, raw_accounts: DataFrame, raw_subscriptions: DataFrame, as_of: date
    ) -> DataFrame:
        status_df = cleaning.account_churn_status(raw_accounts)
        return master_accounts(
            status_df,
            cleaning.clean_subscriptions(raw_subscriptions, as_of),
            *self._log_summaries,
        )

    @cached_property
    def _log_summaries(self) -> list[DataFrame]:
        tasks = [
            lambda: materialize(
                aggregate_usage_by_subscription(
                    cleaning.clean_feature_usage(self.raw["feature_usage"])
                ),
                "usage",
            ),
            lambda: materialize(
                aggregate_tickets(
                    cleaning.clean_support_tickets(self.raw["support_tickets"])
                ),
                "tickets",
            ),
        ]
        return run_concurrently(self.output.spark, tasks)
