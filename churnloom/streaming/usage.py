"""Running totals over the usage stream: per feature and day, per account, and per usage streak."""

from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from churnloom.functions.numeric import sum_or_zero
from churnloom.operators.attribution import build_feature_masks, usage_by_account
from churnloom.operators.product import daily_feature_usage, merge_streaks
from churnloom.operators.rollups import with_engagement_score
from churnloom.schemas import DATE, LONG, TEXT, build_schema
from churnloom.sources.batches import MergedTable
from churnloom.streaming.job import AggregationJob, ForeachBatchJob

MAX_GAP_DAYS = 7

_ACCOUNT_TOTALS_SCHEMA = build_schema(
    account_id=TEXT,
    total_usage_events=LONG,
    total_usage_count=LONG,
    features=ArrayType(TEXT),
    last_usage_date=DATE,
)
_STREAKS_SCHEMA = build_schema(
    account_id=TEXT,
    first_date=DATE,
    last_date=DATE,
    usage_events=LONG,
    total_usage_count=LONG,
)


class DailyFeatureUsage(AggregationJob):
    """Usage and error totals per day and feature."""

    logs = ("feature_usage",)
    key = ("usage_date", "feature_name")

    def aggregate(self, df: DataFrame) -> DataFrame:
        return daily_feature_usage(df)


class AccountEngagement(ForeachBatchJob):
    """Usage totals and distinct features used per account.

    The engagement score is computed on read: it is relative to the most active account, so storing it would
    mean rewriting every account in every batch.
    """

    logs = ("feature_usage",)

    def __init__(self, spark: SparkSession, root: str, subscriptions: DataFrame):
        super().__init__(spark, root)
        self.subscriptions = subscriptions
        self.totals = MergedTable(
            spark, f"{root}/totals", _ACCOUNT_TOTALS_SCHEMA, self._add_up
        )

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        masks = build_feature_masks(batch_df)
        partial_totals_df = usage_by_account(
            masks.usage,
            self.subscriptions,
            masks.by,
            usage_count=F.sum,
            usage_date=F.max,
            feature_mask=F.bit_or,
        )
        account_totals_df = partial_totals_df.groupBy("account_id").agg(
            F.sum("usage_events").alias("total_usage_events"),
            sum_or_zero("usage_count").alias("total_usage_count"),
            F.flatten(F.collect_list(masks.names)).alias("features"),
            F.max("usage_date").alias("last_usage_date"),
        )
        self.totals.update(batch_id, account_totals_df)

    def result(self) -> DataFrame:
        totals_df = self.totals.read().withColumn(
            "features", F.size("features").cast("bigint")
        )
        return with_engagement_score(
            totals_df.withColumnRenamed("features", "unique_features_used")
        )

    @staticmethod
    def _add_up(partial_totals_df: DataFrame) -> DataFrame:
        """Merge partial aggregates by account. Each account has at most one per batch since the last compaction."""
        return partial_totals_df.groupBy("account_id").agg(
            F.sum("total_usage_events").alias("total_usage_events"),
            F.sum("total_usage_count").alias("total_usage_count"),
            F.array_distinct(F.flatten(F.collect_list("features"))).alias("features"),
            F.max("last_usage_date").alias("last_usage_date"),
        )


class UsageStreaks(ForeachBatchJob):
    """Sessionizes each account's usage into streaks with no gap longer than ``max_pause_days``.

    Session windows would need a watermark to close a streak. This job retains all streaks instead, so a row
    that arrives months late can still extend a streak or merge two.
    """

    logs = ("feature_usage",)

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        subscriptions: DataFrame,
        as_of: date,
        max_pause_days: int = MAX_GAP_DAYS,
    ):
        super().__init__(spark, root)
        self.subscriptions = subscriptions
        self.as_of = as_of
        self.max_pause_days = max_pause_days
        merge_fn = partial(merge_streaks, max_pause_days=max_pause_days)
        self.streaks = MergedTable(spark, f"{root}/streaks", _STREAKS_SCHEMA, merge_fn)

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        daily_df = usage_by_account(
            batch_df.dropna(subset="usage_date"),
            self.subscriptions,
            ["usage_date"],
            usage_count=F.sum,
        )
        single_day_streaks_df = daily_df.withColumn(
            "last_date", F.col("usage_date")
        ).withColumnsRenamed(
            {"usage_date": "first_date", "usage_count": "total_usage_count"}
        )
        self.streaks.update(batch_id, self.streaks.merge(single_day_streaks_df))

    def result(self) -> DataFrame:
        gap_days = F.datediff(F.lit(self.as_of), "last_date")
        return self.streaks.read().withColumn(
            "went_quiet", gap_days > self.max_pause_days
        )
