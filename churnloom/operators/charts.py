"""Aggregations for the exploratory charts."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from churnloom.functions.bins import TENURE_GROUPS
from churnloom.functions.numeric import coalesce_zero, percent, rounded
from churnloom.operators.joins import join_group_stats
from churnloom.operators.reshape import reindex_by_labels
from churnloom.sources.scratch import materialize

HISTOGRAM_BINS = 30


def churn_distribution(accounts: DataFrame) -> DataFrame:
    """Return the count and share of ``Retained`` and ``Churned`` accounts. A null label counts as retained."""
    total = F.count("*")
    churned = F.count_if("is_churned")
    counts = accounts.agg(
        total.alias("all"),
        (total - churned).alias("Retained"),
        churned.alias("Churned"),
    )
    return counts.unpivot("all", None, "status", "account_count").select(
        "status",
        "account_count",
        rounded(percent("account_count", "all"), 1).alias("share_pct"),
    )


def churn_rate_by(accounts: DataFrame, column: str) -> DataFrame:
    """Return the unrounded churn rate for each non-null value of a column, sorted by ascending rate."""
    rate = percent(F.count_if("is_churned"), F.count("is_churned"))
    rates = (
        accounts.dropna(subset=column).groupBy(column).agg(rate.alias("churn_rate_pct"))
    )
    return rates.orderBy(F.asc_nulls_last("churn_rate_pct"), column)


def churn_by_tenure(master: DataFrame) -> DataFrame:
    """Return the churn rate for all five tenure groups. An empty group has a null rate rather than 0."""
    return reindex_by_labels(
        churn_rate_by(master, "TenureGroup"), "TenureGroup", TENURE_GROUPS
    )


def histogram(
    df: DataFrame, column: str, group_col: str, bins: int = HISTOGRAM_BINS
) -> DataFrame:
    """Count rows in equal-width bins over each group's range, including empty bins.

    Bins are half-open, ``[start, end)``, except the last, which is closed. A zero-width range is padded by 0.5 per side.
    """
    value = F.col(column)
    low = F.col("low")
    high = F.col("high")
    counts = materialize(
        df.dropna(subset=[group_col, column]).groupBy(group_col, column).count(),
        "value-counts",
    )
    padding = F.when(F.min(value) == F.max(value), 0.5).otherwise(0.0)
    ranges = counts.groupBy(group_col).agg(
        (F.min(value) - padding).alias("low"), (F.max(value) + padding).alias("high")
    )

    def bin_edge(index: Column) -> Column:
        return F.when(index == bins, high).otherwise(
            low + index * ((high - low) / bins)
        )

    # Floating-point division can be off by one bin for a value on an edge, so correct it against the output edges.
    raw_bin = F.floor((value - low) / (high - low) * bins).cast("int")
    corrected_bin = (
        F.when(value < bin_edge(raw_bin), raw_bin - 1)
        .when(value >= bin_edge(raw_bin + 1), raw_bin + 1)
        .otherwise(raw_bin)
    )
    bin_counts = (
        join_group_stats(counts, ranges, group_col)
        .groupBy(group_col, F.least(corrected_bin, F.lit(bins - 1)).alias("bin_index"))
        .agg(F.sum("count").alias("count"))
    )
    index = F.col("bin_index")
    return (
        ranges.withColumn("bin_index", F.explode(F.sequence(F.lit(0), F.lit(bins - 1))))
        .join(bin_counts, [group_col, "bin_index"], "left")
        .select(
            group_col,
            index,
            bin_edge(index).alias("bin_start"),
            bin_edge(index + 1).alias("bin_end"),
            coalesce_zero("count").alias("account_count"),
        )
    )


def engagement_histogram(master: DataFrame) -> DataFrame:
    """Return the distribution of engagement scores for retained and for churned accounts."""
    return histogram(master, "engagement_score", "is_churned")
