"""Attribution of the usage log, by far the largest table, to accounts through their subscriptions."""

from collections import Counter
from collections.abc import Callable, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from churnloom.operators.joins import salted_join

# An aggregate function that can merge its own partial results, such as sum or max.
Combiner = Callable[[str], Column]

FEATURES_PER_MASK = 64

_GLANCE_ROWS = 4000


def get_subscription_accounts(subscriptions: DataFrame) -> DataFrame:
    """Return the subscription-to-account mapping, excluding null account IDs."""
    return subscriptions.select("subscription_id", "account_id").dropna(
        subset="account_id"
    )


def usage_with_account(usage: DataFrame, subscriptions: DataFrame) -> DataFrame:
    """Add the subscription's ``account_id`` to every usage row, or null if there is no match."""
    return salted_join(
        usage, get_subscription_accounts(subscriptions), ["subscription_id"]
    ).select(*usage.columns, "account_id")


def _build_aggregations(measures: Mapping[str, Combiner]) -> list[Column]:
    return [agg_func(name).alias(name) for name, agg_func in measures.items()]


def usage_by_subscription(
    usage: DataFrame, group_cols: Sequence[str], **measures: Combiner
) -> DataFrame:
    """Count ``usage_events`` and aggregate each measure by subscription and ``group_cols``."""
    return usage.groupBy("subscription_id", *group_cols).agg(
        F.count("*").alias("usage_events"), *_build_aggregations(measures)
    )


def aggregate_by_account(
    partial_aggs: DataFrame, subscriptions: DataFrame, **measures: Combiner
) -> DataFrame:
    """Roll up the output of :func:`usage_by_subscription` by account, dropping unmatched subscriptions."""
    measures = {"usage_events": F.sum} | measures
    group_cols = [
        name
        for name in partial_aggs.columns
        if name not in ("subscription_id", *measures)
    ]
    return (
        partial_aggs.join(get_subscription_accounts(subscriptions), "subscription_id")
        .groupBy("account_id", *group_cols)
        .agg(*_build_aggregations(measures))
    )


def usage_by_account(
    usage: DataFrame,
    subscriptions: DataFrame,
    group_cols: Sequence[str],
    **measures: Combiner
) -> DataFrame:
    """Count ``usage_events`` and aggregate each measure by account and ``group_cols``.

    Usage is pre-aggregated before the join to subscriptions to avoid skew: even the busiest subscription
    contributes only one row per group.
    """
    return aggregate_by_account(
        usage_by_subscription(usage, group_cols, **measures), subscriptions, **measures
    )


class FeatureMasks(NamedTuple):
    """Usage with a ``feature_mask`` bitmask to aggregate with ``bit_or``, grouped by the ``by`` columns.

    ``names`` decodes an aggregated bitmask into an array of feature names.
    """

    usage: DataFrame
    by: list[str]
    names: Column


def build_feature_masks(usage: DataFrame) -> FeatureMasks:
    """Encode features as bitmasks so that a regular aggregation can collect exact feature sets.

    Up to 64 common features get a bit each, so a subscription's rows usually aggregate to one. Any other feature
    is grouped by name, as ``rare_feature``. Common features are chosen from a sample of the first rows to avoid a
    full scan; the sample affects only how a feature is encoded, and every feature is still counted.
    """
    sample_counts = Counter(
        name
        for (name,) in usage.select("feature_name").take(_GLANCE_ROWS)
        if name is not None
    )
    common_features = [name for name, _ in sample_counts.most_common(FEATURES_PER_MASK)]
    common_names = F.lit(common_features).cast("array<string>")
    name = F.col("feature_name")
    indexed = usage.withColumn(
        "place", F.array_position(common_names, name).cast("int")
    )
    bit_index = F.when(name.isNotNull(), F.greatest(F.col("place") - 1, F.lit(0)))
    encoded = indexed.withColumns(
        {
            "feature_mask": F.call_function(
                "shiftleft", F.lit(1).cast("bigint"), bit_index
            ),
            "rare_feature": F.when(F.col("place") == 0, name),
        }
    )
    decoded_names = F.filter(
        common_names, lambda _, index: F.bit_get("feature_mask", index) == 1
    )
    feature_names = F.when(F.isnull("rare_feature"), decoded_names).otherwise(
        F.array("rare_feature")
    )
    return FeatureMasks(encoded.drop("place"), ["rare_feature"], feature_names)


def features_by_account(usage: DataFrame, subscriptions: DataFrame) -> DataFrame:
    """Return one row per account and feature that it has used."""
    masks = build_feature_masks(usage)
    account_masks = usage_by_account(
        masks.usage, subscriptions, masks.by, feature_mask=F.bit_or
    )
    return account_masks.select(
        "account_id", F.explode(masks.names).alias("feature_name")
    )
