"""Sampling and resampling accounts.

Randomness comes from a seeded hash of the account ID, so samples are deterministic regardless of row
order, partitioning or task retries.
"""

import math
from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from churnloom.functions.numeric import exact_sum, coalesce_zero
from churnloom.operators.metrics import ALL, if_churned
from churnloom.operators.reshape import union_all
from churnloom.sources.literals import create_literal_df

STRATA = ("plan_tier", "churn_flag")

_BUCKET_BITS = 14
_MAX_POISSON_DRAW = 12


def stratified_sample(
    accounts: DataFrame,
    strata: Sequence[str] = STRATA,
    one_in_n: int = 10,
    seed: int = 0,
) -> DataFrame:
    """Sample exactly ``1 / one_in_n`` of the accounts in each stratum, rounded up, and add a sampling ``weight``.

    The accounts with the lowest hashes are selected. Leading hash bits split each stratum into uniform buckets,
    and only the buckets needed to fill the quota are sorted, each independently.
    """
    account_hash = F.xxhash64(F.lit(seed), "account_id")
    hashed_accounts = accounts.withColumns(
        {
            "stratum": F.struct(*strata),
            "ticket": account_hash,
            "bucket": F.shiftright(account_hash, 64 - _BUCKET_BITS),
        }
    )
    stratum_window = Window.partitionBy("stratum")
    stratum_size = F.sum("count").over(stratum_window)
    buckets = (
        hashed_accounts.groupBy("stratum", "bucket")
        .count()
        .select(
            "stratum",
            "bucket",
            stratum_size.alias("size"),
            F.ceil(stratum_size / one_in_n).alias("quota"),
            (
                F.sum("count").over(stratum_window.orderBy("bucket")) - F.col("count")
            ).alias("ahead"),
        )
        .filter(F.col("ahead") < F.col("quota"))
    )
    rank_in_bucket = F.row_number().over(
        Window.partitionBy("stratum", "bucket").orderBy("ticket", "account_id")
    )
    return (
        hashed_accounts.join(buckets, ["stratum", "bucket"])
        .withColumn("is_drawn", F.col("ahead") + rank_in_bucket <= F.col("quota"))
        .filter("is_drawn")
        .select(*accounts.columns, (F.col("size") / F.col("quota")).alias("weight"))
    )


def _draw_poisson(uniform_hash: Column) -> Column:
    """Map a uniformly distributed 64-bit hash to a Poisson(1) draw using the inverse CDF."""
    draw = F.lit(_MAX_POISSON_DRAW)
    cdf = list(
        accumulate(
            math.exp(-1) / math.factorial(count) for count in range(_MAX_POISSON_DRAW)
        )
    )
    for count, cumulative_prob in reversed(list(enumerate(cdf))):
        draw = F.when(
            uniform_hash < int((cumulative_prob - 0.5) * 2**64), count
        ).otherwise(draw)
    return draw


def bootstrap_mrr_loss_intervals(
    master: DataFrame, resamples: int = 400, confidence: float = 0.95, seed: int = 0
) -> DataFrame:
    """Compute the share of MRR lost to churn with a bootstrap confidence interval, per plan and overall.

    The Poisson bootstrap weights each account independently in each resample, so all resamples are
    aggregated in one pass and only their totals are shuffled. Resample 0 is the original data.
    """
    resample_id = F.col("resample")
    is_original = resample_id == 0
    weight = F.when(is_original, 1).otherwise(
        _draw_poisson(F.xxhash64("account_hash", resample_id))
    )
    plan_totals = (
        master.select(
            "plan_tier",
            F.xxhash64(F.lit(seed), "account_id").alias("account_hash"),
            coalesce_zero("total_mrr").alias("mrr"),
            coalesce_zero(if_churned("total_mrr")).alias("lost"),
        )
        .withColumn("resample", F.explode(F.sequence(F.lit(0), F.lit(resamples))))
        .withColumn("copies", weight)
        .groupBy("plan_tier", resample_id)
        .agg(
            F.count("*").alias("accounts"),
            exact_sum(F.col("copies") * F.col("mrr")).alias("mrr"),
            exact_sum(F.col("copies") * F.col("lost")).alias("lost"),
        )
    )
    # Add a placeholder so the overall row is reported even when there are no accounts.
    placeholder = create_literal_df(
        master.sparkSession, [(0, 0)], "resample int, accounts bigint"
    )
    loss_shares = (
        union_all([plan_totals, placeholder])
        .withColumn(
            "plan_tier", F.explode(F.array_compact(F.array("plan_tier", F.lit(ALL))))
        )
        .groupBy("plan_tier", resample_id)
        .agg(
            F.sum("accounts").alias("accounts"),
            F.try_divide(exact_sum("lost"), exact_sum("mrr")).alias("share"),
        )
    )
    observed_share = F.max(F.when(is_original, F.col("share")))

    def compute_bound(quantile: float) -> Column:
        return F.when(
            observed_share.isNotNull(),
            F.percentile(F.when(~is_original, F.col("share")), quantile),
        )

    return loss_shares.groupBy("plan_tier").agg(
        F.max("accounts").alias("account_count"),
        observed_share.alias("lost_share"),
        compute_bound((1 - confidence) / 2).alias("share_low"),
        compute_bound((1 + confidence) / 2).alias("share_high"),
    )
