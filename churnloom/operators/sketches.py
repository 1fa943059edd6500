"""Approximate aggregations using bounded-size sketches, for logs too large to shuffle for exact results."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from churnloom.functions.dates import month_label, quarter_label
from churnloom.operators.attribution import (
    get_subscription_accounts,
    usage_by_subscription,
)
from churnloom.operators.metrics import ALL

# 2^14 registers give a standard error of 0.8% in at most 16 KB.
_SKETCH_BITS = 14

USAGE_MEASURES = ("usage_duration_secs", "usage_count", "error_count")
USAGE_PERCENTILES = (50, 90, 99)


def active_account_sketches(usage: DataFrame, subscriptions: DataFrame) -> DataFrame:
    """Compute exact ``usage_events`` and a HyperLogLog ``sketch`` of account IDs per feature and month."""
    group_keys = ["feature_name", "month_start"]
    dated_usage = usage.withColumn(
        "month_start", F.trunc("usage_date", "month")
    ).dropna(subset=group_keys)
    return (
        usage_by_subscription(dated_usage, group_keys)
        .join(get_subscription_accounts(subscriptions), "subscription_id")
        .groupBy(group_keys)
        .agg(
            F.sum("usage_events").alias("usage_events"),
            F.hll_sketch_agg("account_id", _SKETCH_BITS).alias("sketch"),
        )
    )


def active_accounts(sketches: DataFrame) -> DataFrame:
    """Merge sketches to estimate distinct accounts by month, quarter and all time, per feature and overall."""
    periods = F.array(
        month_label("month_start"), quarter_label("month_start"), F.lit(ALL)
    )
    return (
        sketches.withColumn(
            "feature_name", F.explode(F.array("feature_name", F.lit(ALL)))
        )
        .withColumn("period", F.explode(periods))
        .groupBy("feature_name", "period")
        .agg(
            F.sum("usage_events").alias("usage_events"),
            F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("active_accounts"),
        )
    )


def estimate_usage_quantiles(
    usage: DataFrame,
    percentiles: Sequence[int] = USAGE_PERCENTILES,
    rank_error: float = 0.0005,
) -> DataFrame:
    """Estimate percentiles per feature and measure, with a relative rank error of at most ``rank_error``."""
    quantiles = [percentile / 100 for percentile in percentiles]
    summaries = [
        F.struct(
            F.lit(measure).alias("measure"),
            F.count(measure).alias("value_count"),
            F.percentile_approx(measure, quantiles, int(1 / rank_error)).alias(
                "estimates"
            ),
        )
        for measure in USAGE_MEASURES
    ]
    return (
        usage.dropna(subset="feature_name")
        .groupBy("feature_name")
        .agg(F.array(*summaries).alias("summaries"))
        .select("feature_name", F.inline("summaries"))
        .select("*", F.posexplode("estimates").alias("place", "estimate"))
        .withColumn("pct", F.lit(list(percentiles))[F.col("place")])
        .select("feature_name", "measure", "pct", "value_count", "estimate")
    )


def find_heavy_hitters(df: DataFrame, key: str, one_in_n: int = 100) -> DataFrame:
    """Find keys that occur in at least ``1 / one_in_n`` of the rows, using two scans and no full shuffle.

    A frequent-items sketch finds candidate keys with no false negatives; the second scan counts them.
    """
    keys = df.select(key)
    frequent_items = keys.freqItems([key], support=0.5 / one_in_n)
    candidates = frequent_items.select(
        F.explode(frequent_items.columns[0]).alias("key_value")
    )
    # The sketch holds at most 2 * one_in_n keys, which bounds the size of both the broadcast and the window.
    counts = (
        keys.join(F.broadcast(candidates), F.col(key) == F.col("key_value"), "left")
        .groupBy("key_value")
        .agg(F.count("*").alias("estimated_rows"))
        .withColumn("table_rows", F.sum("estimated_rows").over(Window.partitionBy()))
    )
    return counts.filter(
        F.isnotnull("key_value")
        & (F.col("estimated_rows") * one_in_n >= F.col("table_rows"))
    )
