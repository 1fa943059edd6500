"""Current monthly recurring revenue (MRR) per plan, updated incrementally from the subscription change stream."""

import math
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnloom.functions.billing import is_paying_on
from churnloom.functions.numeric import exact_sum, rounded, sum_or_zero
from churnloom.operators.changes import (
    apply_changes,
    latest_changes,
    net_changes,
    with_change_header,
)
from churnloom.operators.metrics import NULL_LABEL
from churnloom.schemas import (
    DATE,
    DOUBLE,
    LONG,
    SUBSCRIPTION_CHANGES,
    TEXT,
    build_schema,
)
from churnloom.session import run_concurrently
from churnloom.sources.batches import BatchLog, MergedTable
from churnloom.streaming.job import ForeachBatchJob

_MERGE_KEY = "subscription_id"
_TOTALS_SCHEMA = build_schema(
    as_of=DATE, plan_tier=TEXT, paying_subscriptions=LONG, total_seats=LONG, mrr=DOUBLE
)


class CurrentMrr(ForeachBatchJob):
    """Publishes totals for the subscriptions paying on ``as_of`` after every batch.

    The base table is never rewritten; only the latest change for each changed subscription is stored.
    Each batch subtracts the affected subscriptions' old rows from the totals and adds their new rows.
    """

    logs = ("subscription_updates",)

    def __init__(
        self, spark: SparkSession, root: str, subscriptions: DataFrame, as_of: date
    ):
        super().__init__(spark, root)
        self.subscriptions = subscriptions
        self.as_of = as_of
        self.changed = MergedTable(
            spark,
            f"{root}/changed",
            SUBSCRIPTION_CHANGES,
            partial(latest_changes, key=_MERGE_KEY),
        )
        self.totals = BatchLog(spark, f"{root}/totals", _TOTALS_SCHEMA)

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        def publish_totals() -> None:
            history_df = with_change_header(self.subscriptions).unionByName(
                self.changed.unmerged(before=batch_id)
            )
            deltas_df = self._amounts(net_changes(history_df, batch_df, _MERGE_KEY))
            self.totals.write(
                batch_id,
                self._add_up(self._amounts_before(batch_id).unionByName(deltas_df)),
            )

        run_concurrently(
            self.spark,
            [
                publish_totals,
                lambda: self.changed.update(batch_id, self.changed.merge(batch_df)),
            ],
        )

    def result(self) -> DataFrame:
        return (
            self._add_up(self._amounts_before(math.inf))
            .drop("as_of")
            .withColumn("mrr", rounded(F.col("mrr")))
        )

    def _amounts_before(self, batch_id: float) -> DataFrame:
        """Return the last totals before ``batch_id``, or per-subscription amounts if there are none for ``as_of``."""
        published_df = self.totals.read_last(before=batch_id).filter(
            F.col("as_of") == self.as_of
        )
        if not published_df.isEmpty():
            return published_df
        current_df = apply_changes(
            self.subscriptions, self.changed.unmerged(before=batch_id), _MERGE_KEY
        )
        return self._amounts(current_df.withColumn("sign", F.lit(1)))

    def _amounts(self, signed_df: DataFrame) -> DataFrame:
        sign = F.col("sign")
        return signed_df.filter(is_paying_on(self.as_of)).select(
            F.lit(self.as_of).alias("as_of"),
            F.coalesce("plan_tier", F.lit(NULL_LABEL)).alias("plan_tier"),
            sign.alias("paying_subscriptions"),
            (sign * F.col("seats")).alias("total_seats"),
            (sign * F.col("mrr_amount")).alias("mrr"),
        )

    @staticmethod
    def _add_up(amounts_df: DataFrame) -> DataFrame:
        totals_df = amounts_df.groupBy("as_of", "plan_tier").agg(
            F.sum("paying_subscriptions").alias("paying_subscriptions"),
            sum_or_zero("total_seats").alias("total_seats"),
            exact_sum("mrr").alias("mrr"),
        )
        return totals_df.filter(F.col("paying_subscriptions") > 0)
