"""Associations between account attributes and churn: independence tests and correlations."""

from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from churnloom.sources.literals import create_literal_df

CORRELATED_MEASURES = (
    "is_churned",
    "seats",
    "total_mrr",
    "max_tenure_months",
    "unique_features_used",
    "engagement_score",
    "total_errors",
    "total_tickets",
    "avg_satisfaction",
    "escalation_rate",
)


def segment_churn_tests(breakdown: DataFrame) -> DataFrame:
    """Compute Pearson's chi-square and Cramer's V for each segment type in a segment breakdown.

    Both are null when there is only one segment or only one outcome.
    """
    segment_type_window = Window.partitionBy("SegmentType")
    pooled_rate = F.try_divide(
        F.sum("Churned").over(segment_type_window),
        F.sum("Total").over(segment_type_window),
    )
    expected = F.col("Total") * pooled_rate
    # A segment's churned and retained cells deviate from their expected counts by the same amount.
    contribution = F.try_divide(
        (F.col("Churned") - expected) ** 2, expected * (1 - pooled_rate)
    )
    segment_count = F.count_if(F.col("Total") > 0)
    test_stats = (
        breakdown.withColumn("contribution", contribution)
        .groupBy("SegmentType")
        .agg(
            segment_count.alias("segment_count"),
            F.sum("Total").alias("account_count"),
            F.greatest(segment_count - 1, F.lit(0)).alias("degrees_of_freedom"),
            F.when(segment_count > 1, F.sum("contribution")).alias("chi_square"),
        )
    )
    return test_stats.withColumn(
        "cramers_v", F.sqrt(F.try_divide("chi_square", "account_count"))
    )


def correlations(
    master: DataFrame, measures: Sequence[str] = CORRELATED_MEASURES
) -> DataFrame:
    """Compute pairwise Pearson correlations in one pass, over the accounts that have both measures.

    The correlation is null if either measure is constant among those accounts.
    """
    pairs = list(combinations(range(len(measures)), 2))
    values = F.array(*[F.col(measure).cast("double") for measure in measures])
    index_a, index_b = (
        F.lit(list(indices))[F.col("pair")] for indices in zip(*pairs, strict=True)
    )
    observations = (
        master.select(values.alias("values"))
        .withColumn("pair", F.explode(F.sequence(F.lit(0), F.lit(len(pairs) - 1))))
        .select(
            "pair",
            F.col("values")[index_a].alias("a"),
            F.col("values")[index_b].alias("b"),
        )
        .dropna()
    )
    both_vary = (F.min("a") < F.max("a")) & (F.min("b") < F.max("b"))
    coefficient = F.try_divide(
        F.covar_pop("a", "b"), F.stddev_pop("a") * F.stddev_pop("b")
    )
    pair_stats = observations.groupBy("pair").agg(
        F.count("*").alias("account_count"),
        F.when(both_vary, coefficient).alias("correlation"),
    )
    pair_names = create_literal_df(
        master.sparkSession,
        [(pair_id, measures[a], measures[b]) for pair_id, (a, b) in enumerate(pairs)],
        "pair int, measure_a string, measure_b string",
    )
    return (
        pair_names.join(pair_stats, "pair", "left")
        .fillna(0, "account_count")
        .drop("pair")
    )
