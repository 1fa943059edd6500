"""Exact quantiles, outlier clipping and median imputation.

Quantile q of n values is the value at 0-based position q * (n - 1) in ascending order,
with linear interpolation. Nulls are ignored.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from churnloom.operators.joins import join_group_stats
from churnloom.operators.ordering import with_cumulative_sum

# Cardinality limit for using Spark's ``percentile``, which holds every distinct value in a single task.
MAX_VALUES_PER_TASK = 100_000


def compute_grouped_quantiles(
    df: DataFrame, keys: Sequence[str], value_col: str, quantiles: Mapping[str, float]
) -> DataFrame:
    """Return each group's ``row_count`` and a column per named quantile (null if it has no non-null values).

    Rows are pre-aggregated into value counts and ranked across partitions, so neither a very large
    group nor a high-cardinality one ends up in a single task.
    """
    counts = df.groupBy(*keys, value_col).agg(
        F.count("*").alias("rows"), F.count(value_col).alias("copies")
    )
    ranked_df, _ = with_cumulative_sum(
        counts, [*keys, value_col], F.col("copies"), "through"
    )
    ranked_df = ranked_df.withColumn("group", F.struct(F.lit(0), *keys))
    group_stats = ranked_df.groupBy("group").agg(
        F.min(F.col("through") - F.col("copies")).alias("before"),
        F.sum("copies").alias("size"),
    )

    def get_value_at(index: Column) -> Column:
        return F.min(
            F.when(F.col("through") - F.col("before") > index, F.col(value_col))
        ).cast("double")

    def interpolate_quantile(probability: float) -> Column:
        position = (F.col("size") - 1) * probability
        lower = get_value_at(F.floor(position))
        upper = get_value_at(F.ceil(position))
        return lower + (upper - lower) * F.max(position - F.floor(position))

    aggs = [
        interpolate_quantile(probability).alias(name)
        for name, probability in quantiles.items()
    ]
    return (
        join_group_stats(ranked_df, group_stats, "group")
        .groupBy(*keys)
        .agg(F.sum("rows").alias("row_count"), *aggs)
    )


def compute_exact_quantile(
    df: DataFrame,
    value_col: str,
    probability: float,
    max_distinct: int = MAX_VALUES_PER_TASK,
) -> float | None:
    """Return an exact quantile of a column, or ``None`` if it has no non-null values.

    Low-cardinality columns such as counts and scores need only one pass. If that pass finds more than
    ``max_distinct`` distinct values, the computation falls back to distributed ranking.
    """
    counts = (
        df.filter(F.col(value_col).isNotNull())
        .groupBy(value_col)
        .agg(F.count("*").alias("copies"))
    )
    probe = counts.limit(max_distinct + 1).agg(
        F.count("*"), F.percentile(value_col, probability, F.col("copies"))
    )
    distinct_count, quantile = probe.first()
    if distinct_count <= max_distinct:
        return quantile
    return compute_grouped_quantiles(
        df, [], value_col, {"quantile": probability}
    ).first()["quantile"]


def clip_upper(df: DataFrame, value_col: str, probability: float) -> DataFrame:
    """Cap a column at its own quantile, which may be fractional. Nulls stay null."""
    cap = F.lit(compute_exact_quantile(df, value_col, probability)).cast("double")
    return df.withColumn(
        value_col, F.when(F.col(value_col) > cap, cap).otherwise(F.col(value_col))
    )


def impute_median(
    df: DataFrame, value_col: str, output_col: str, indicator_col: str
) -> DataFrame:
    """Add a copy of a column with nulls replaced by the median, and a 0/1 indicator for imputed rows."""
    median = F.lit(compute_exact_quantile(df, value_col, 0.5)).cast("double")
    return df.withColumns(
        {
            output_col: F.coalesce(value_col, median),
            indicator_col: F.isnull(value_col).cast("int"),
        }
    )
