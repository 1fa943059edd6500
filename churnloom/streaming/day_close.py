"""Publish each day's usage total once after a grace period, and retain late-arriving events."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnloom.functions.numeric import sum_or_zero
from churnloom.operators.reshape import union_all
from churnloom.operators.timeline import global_window
from churnloom.schemas import DATE, FEATURE_USAGE, BOOLEAN, LONG, build_schema
from churnloom.session import run_concurrently
from churnloom.sources.batches import BatchLog
from churnloom.streaming.job import ForeachBatchJob

GRACE_DAYS = 7

_DAY_TOTALS_SCHEMA = build_schema(usage_date=DATE, events=LONG)


class UsageDayClose(ForeachBatchJob):
    """Closes each day after the first batch containing a date more than ``grace_days`` later.

    A watermark would close days in the same way, but it drops late rows, which must be retained. Instead, the
    job writes its state to a ledger after each batch: the event count of every open day, and whether it closes.
    Batch n is stored as entry 2n of each table, which reserves the odd IDs for :meth:`close_all`.
    """

    logs = ("feature_usage",)

    def __init__(self, spark: SparkSession, root: str, grace_days: int = GRACE_DAYS):
        super().__init__(spark, root)
        self.grace_days = grace_days
        self.ledger = BatchLog(
            spark, f"{root}/ledger", build_schema(_DAY_TOTALS_SCHEMA, closes=BOOLEAN)
        )
        self.published = BatchLog(spark, f"{root}/published", _DAY_TOTALS_SCHEMA)
        self.late = BatchLog(
            spark, f"{root}/late", build_schema(FEATURE_USAGE, usage_date=DATE)
        )

    def process(self, df: DataFrame, batch_id: int) -> None:
        entry_id, day = 2 * batch_id, F.col("usage_date")
        state_df = self.ledger.read_last(before=entry_id)
        cutoffs_df = state_df.withColumn(
            "usage_date", F.date_sub(day, self.grace_days + 1)
        )
        (last_closed_day,) = (
            union_all([cutoffs_df, self.published.read_last(before=entry_id)])
            .agg(F.max(day))
            .first()
        )
        is_late = F.lit(False) if last_closed_day is None else day <= last_closed_day

        def count_and_publish() -> None:
            counts_df = union_all([state_df, df.withColumn("events", F.lit(1))]).filter(
                day.isNotNull() & ~is_late
            )
            age_days = F.datediff(F.max(day).over(global_window()), day)
            totals_df = counts_df.groupBy(day).agg(F.sum("events").alias("events"))
            self.ledger.write(
                entry_id, totals_df.withColumn("closes", age_days > self.grace_days)
            )
            self._publish(entry_id, self.ledger.read_batch(entry_id).filter("closes"))

        run_concurrently(
            self.spark,
            [count_and_publish, lambda: self.late.write(entry_id, df.filter(is_late))],
        )

    def close_all(self) -> None:
        """Publish all remaining open days. Call this once the input has ended and the job has caught up."""
        entry_id = self.ledger.last_batch()
        if entry_id is not None:
            self._publish(
                entry_id + 1, self.ledger.read_batch(entry_id).filter("NOT closes")
            )

    def result(self) -> DataFrame:
        published = sum_or_zero("events")
        late = sum_or_zero("is_late")
        counts_df = union_all(
            [
                self.published.read(),
                self.late.read().select("usage_date", F.lit(1).alias("is_late")),
            ]
        )
        return counts_df.groupBy("usage_date").agg(
            published.alias("published_events"),
            late.alias("late_events"),
            (published + late).alias("total_events"),
        )

    def _publish(self, entry_id: int, totals_df: DataFrame) -> None:
        """Publish daily totals, skipping empty writes so the latest entry always holds the last published day."""
        if not totals_df.isEmpty():
            self.published.write(entry_id, totals_df)
