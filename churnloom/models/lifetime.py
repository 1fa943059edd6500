"""Weibull models of customer lifetime, treating accounts that have not churned as right-censored."""

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from churnloom.operators.lifecycle import life_table

MIN_DISTINCT_LIFETIMES = 5

# Step sizes for bisecting log(shape) over the range -16 to 16, down to double precision.
_BISECTION_STEPS = [8 / 2**i for i in range(55)]


def _sum_over_ages(summand: Callable[[Column], Column]) -> Column:
    return F.aggregate("ages", F.lit(0.0), lambda acc, age: acc + summand(age))


def fit_weibull_lifetimes(lifetimes: DataFrame, group_col: str) -> DataFrame:
    """Estimate ``shape``, ``scale_days`` and ``median_days`` for each non-null group by maximum likelihood.

    Lifetimes include the signup day. All three estimates are null for a group whose churned accounts have
    fewer than five distinct lifetimes. The likelihood depends only on the counts per day of age, so each fit
    runs over an array whose size is bounded by the date range.
    """
    log_days = F.log(F.col("age_days") + 1)
    group_stats = (
        life_table(lifetimes.dropna(subset=group_col), group_col)
        .groupBy(group_col)
        .agg(
            F.sum("accounts").alias("account_count"),
            F.sum("churned").alias("churned"),
            (F.count_if(F.col("churned") > 0) >= MIN_DISTINCT_LIFETIMES).alias(
                "can_fit"
            ),
            F.try_divide(F.sum(F.col("churned") * log_days), F.sum("churned")).alias(
                "mean_log_days"
            ),
            F.max(log_days).alias("longest"),
            F.sort_array(
                F.collect_list(F.struct(log_days.alias("log_days"), "accounts"))
            ).alias("ages"),
        )
    )

    def exposure(age: Column, shape: Column) -> Column:
        """Return ``accounts * days ** shape``, with days normalized by the longest lifetime to avoid overflow."""
        return age.accounts * F.exp(shape * (age.log_days - F.col("longest")))

    def log_likelihood_gradient(shape: Column) -> Column:
        weighted_log_days = _sum_over_ages(
            lambda age: exposure(age, shape) * age.log_days
        )
        total_exposure = _sum_over_ages(lambda age: exposure(age, shape))
        return 1 / shape + F.col("mean_log_days") - weighted_log_days / total_exposure

    log_shape = F.aggregate(
        F.lit(_BISECTION_STEPS),
        F.lit(0.0),
        lambda estimate, step: estimate
        + step * F.signum(log_likelihood_gradient(F.exp(estimate))),
    )
    shape = F.col("shape")
    exposure_per_churn = F.try_divide(
        _sum_over_ages(lambda age: exposure(age, shape)), "churned"
    )
    return (
        group_stats.withColumn("shape", F.when(F.col("can_fit"), F.exp(log_shape)))
        .withColumn("scale_days", F.exp("longest") * exposure_per_churn ** (1 / shape))
        .withColumn("median_days", F.col("scale_days") * math.log(2) ** (1 / shape))
        .select(
            group_col, "account_count", "churned", "shape", "scale_days", "median_days"
        )
    )
