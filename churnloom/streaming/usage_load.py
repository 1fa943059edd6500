"""Incremental load of usage events into a month-partitioned table, deduplicating redelivered rows."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from churnloom.functions.dates import month_label
from churnloom.functions.numeric import sum_or_zero
from churnloom.operators.reshape import union_all
from churnloom.schemas import DATE, FEATURE_USAGE, LONG, TEXT, build_schema
from churnloom.sources.filesystem import FileSystem
from churnloom.sources.literals import create_literal_df
from churnloom.streaming.job import ForeachBatchJob

USAGE, QUARANTINE = "usage", "quarantine"

_STORED_SCHEMA = build_schema(
    FEATURE_USAGE,
    usage_date=DATE,
    row_hash=LONG,
    table=TEXT,
    usage_month=TEXT,
    batch=LONG,
)
_PARTITION_COLUMNS = ["table", "usage_month", "batch"]


def _derive_partition_columns() -> list[Column]:
    table = F.when(F.isnull("usage_date"), QUARANTINE).otherwise(USAGE)
    month = F.coalesce(month_label(F.trunc("usage_date", "month")), F.lit(QUARANTINE))
    return [table.alias("table"), month.alias("usage_month")]


@contextmanager
def _persist_temporarily(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist rows to executor disk until the block exits. Scratch tables would accumulate while a stream runs."""
    try:
        yield rows.persist(StorageLevel.DISK_ONLY)
    finally:
        rows.unpersist()


class UsageLoad(ForeachBatchJob):
    """Appends each distinct row once to ``table=usage`` or, if it has no valid date, ``table=quarantine``.

    Duplicates can arrive arbitrarily late, so no watermark could bound the deduplication state. Instead, rows
    are stored sorted by date, with a row hash. Each batch looks up the stored hashes for its dates, reads full
    rows only for dates with a hash match, and compares only the rows whose hashes match.
    """

    logs = ("feature_usage",)

    def __init__(self, spark: SparkSession, root: str):
        super().__init__(spark, root)
        self.tables = f"{root}/tables"

    def process(self, rows: DataFrame, batch_id: int) -> None:
        hashed_df = rows.withColumn("row_hash", F.xxhash64(*rows.columns))
        if batch_id == 0:
            # There is no earlier batch to deduplicate against.
            self._append(hashed_df.distinct(), batch_id)
            return
        with _persist_temporarily(hashed_df), _persist_temporarily(
            self._hits(hashed_df, batch_id)
        ) as matches_df:
            candidates_df = self._stored_on(matches_df, batch_id).join(
                matches_df, "row_hash", "left_semi"
            )
            new_df = (
                union_all(
                    [hashed_df, candidates_df.select(*hashed_df.columns, "batch")]
                )
                .groupBy(*hashed_df.columns)
                .agg(F.min("batch").alias("stored_by"))
                .filter(F.isnull("stored_by"))
            )
            self._append(new_df.drop("stored_by"), batch_id)

    def rows(self) -> DataFrame:
        """Return all stored rows. Quarantined rows have ``usage_month`` set to ``quarantine``."""
        return self._read([self.tables]).drop("table", "batch", "row_hash")

    def result(self) -> DataFrame:
        return (
            self.rows()
            .groupBy("usage_month")
            .agg(
                F.count("*").alias("row_count"),
                F.count_distinct("usage_id").alias("distinct_ids"),
                sum_or_zero("usage_count").alias("total_usage_count"),
            )
        )

    def _append(self, new_df: DataFrame, batch_id: int) -> None:
        output_df = new_df.select(
            "*", *_derive_partition_columns(), F.lit(batch_id).alias("batch")
        )
        sorted_df = output_df.hint("rebalance", "usage_month").sortWithinPartitions(
            *_PARTITION_COLUMNS, "usage_date"
        )
        sorted_df.write.option("partitionOverwriteMode", "dynamic").parquet(
            self.tables, "overwrite", _PARTITION_COLUMNS
        )

    def _hits(self, hashed_df: DataFrame, batch_id: int) -> DataFrame:
        """Return the date and hash of stored rows whose hash matches an incoming row."""
        incoming_df = hashed_df.select("row_hash").distinct()
        return (
            self._stored_on(hashed_df, batch_id)
            .select("usage_date", "row_hash")
            .join(incoming_df, "row_hash", "left_semi")
        )

    def _stored_on(self, df: DataFrame, batch_id: int) -> DataFrame:
        """Read earlier batches' rows for the dates in ``df``, excluding output from an interrupted run of this batch."""
        partition_path = F.format_string(
            "table=%s/usage_month=%s", *_derive_partition_columns()
        )
        date_paths = (
            df.select("usage_date")
            .distinct()
            .select(F.col("usage_date").cast("string"), partition_path)
            .collect()
        )
        date_literals = (
            ", ".join(f"DATE '{day}'" for day, _ in date_paths if day) or "NULL"
        )
        stored_df = self._read(
            sorted(
                {f"{self.tables}/{partition_path}" for _, partition_path in date_paths}
            )
        )
        return stored_df.filter(
            f"batch < {batch_id} AND (usage_date IS NULL OR usage_date IN ({date_literals}))"
        )

    def _read(self, paths: list[str]) -> DataFrame:
        existing_paths = list(filter(FileSystem(self.spark).exists, paths))
        if not existing_paths:
            return create_literal_df(self.spark, [], _STORED_SCHEMA)
        return (
            self.spark.read.schema(_STORED_SCHEMA)
            .option("basePath", self.tables)
            .parquet(*existing_paths)
        )
