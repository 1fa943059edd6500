"""K-means clustering of accounts by their feature usage distribution."""

from typing import NamedTuple

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from churnloom.functions.numeric import percent
from churnloom.models.clustering import assign_clusters, build_sparse_vectors
from churnloom.operators.attribution import usage_by_account
from churnloom.sources.scratch import materialize


class Personas(NamedTuple):
    """Account assignments, size and churn rate per persona, and centroids (mean usage share per feature)."""

    members: DataFrame
    summary: DataFrame
    centres: DataFrame


def usage_personas(
    accounts: DataFrame,
    subscriptions: DataFrame,
    usage: DataFrame,
    num_personas: int = 5,
    restarts: int = 4,
    seed: int = 0,
) -> Personas:
    """Cluster known accounts with usage into ``num_personas`` personas. Churn is not a clustering input."""
    labels = accounts.select("account_id", F.col("churn_flag").alias("is_churned"))
    by_feature = usage_by_account(
        usage.dropna(subset="feature_name"), subscriptions, ["feature_name"]
    )
    with_totals = by_feature.join(labels, "account_id").withColumn(
        "all_events", F.sum("usage_events").over(Window.partitionBy("account_id"))
    )
    shares = materialize(
        with_totals.withColumn("share", F.col("usage_events") / F.col("all_events")),
        "account-features",
    )
    vectors = build_sparse_vectors(shares, "account_id", "feature_name", "share")
    assignments = materialize(
        assign_clusters(vectors, "persona", num_personas, restarts, seed), "personas"
    )
    active_accounts = shares.groupBy("account_id").agg(
        F.max("all_events"), F.max("is_churned")
    )
    members = active_accounts.toDF("account_id", "usage_events", "is_churned").join(
        assignments, "account_id"
    )

    summary = members.groupBy("persona").agg(
        F.count("*").alias("account_count"),
        percent(F.count_if("is_churned"), F.count("is_churned")).alias(
            "churn_rate_pct"
        ),
    )
    centroids = (
        shares.join(assignments, "account_id")
        .groupBy("persona", "feature_name")
        .agg(F.sum("share").alias("shares"))
        .join(summary, "persona")
        .select(
            "persona",
            "feature_name",
            (F.col("shares") / F.col("account_count")).alias("mean_share"),
        )
    )
    return Personas(members, summary, centroids)
