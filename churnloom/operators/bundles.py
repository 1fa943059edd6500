"""Frequent itemset mining over the features that accounts use.

Implements Eclat (Zaki, 2000) level by level. Accounts are packed into *blocks* of 64, and each *level* is a
materialized table with one bitmask per itemset and block, marking the accounts that use the whole itemset. Itemsets
with the same prefix are joined to generate the next level's candidates. No itemset is collected to the driver.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from churnloom.operators.attribution import features_by_account
from churnloom.operators.joins import join_group_stats
from churnloom.operators.reshape import union_all
from churnloom.sources.scratch import materialize

# An itemset is keyed by its last feature in code point order and the array of preceding features.
_ITEMSET_KEY = ["prefix", "last"]


def frequent_feature_sets(
    accounts: DataFrame,
    subscriptions: DataFrame,
    usage: DataFrame,
    support_divisor: int = 10,
) -> DataFrame:
    """Return the feature sets used by at least ``1 / support_divisor`` of active accounts, with churn counts."""
    account_features = materialize(
        features_by_account(usage, subscriptions)
        .join(accounts, "account_id")
        .select(
            "account_id",
            "feature_name",
            F.col("churn_flag").eqNullSafe(True).alias("is_churned"),
        ),
        "account-features",
    )
    min_support = -(
        -account_features.select("account_id").distinct().count() // support_divisor
    )
    frequent_items = (
        account_features.groupBy("feature_name")
        .count()
        .filter(F.col("count") >= min_support)
        .drop("count")
    )

    candidates = _build_singleton_itemsets(
        join_group_stats(account_features, frequent_items, "feature_name")
    )
    frequent_itemsets = []
    while True:
        counts = candidates.groupBy(_ITEMSET_KEY).agg(
            F.sum(F.bit_count("users")).alias("account_count"),
            F.sum(F.bit_count("churners")).alias("churned"),
        )
        frequent_itemsets.append(
            materialize(
                counts.filter(F.col("account_count") >= min_support), "feature-sets"
            )
        )
        if frequent_itemsets[-1].count() < 2:
            break
        candidates = _extend_itemsets(
            materialize(
                candidates.join(frequent_itemsets[-1], _ITEMSET_KEY, "left_semi"),
                "level",
            )
        )

    itemset_cols = [
        F.array_join(_itemset_features(), "+").alias("feature_set"),
        F.size(_itemset_features()).alias("set_size"),
    ]
    return union_all(frequent_itemsets).select(
        *itemset_cols, "account_count", "churned"
    )


def _itemset_features() -> Column:
    return F.array_append("prefix", F.col("last"))


def _build_singleton_itemsets(account_features: DataFrame) -> DataFrame:
    """Build the 1-itemsets, with ``users`` and ``churners`` bitmasks per feature and block."""
    # Sort so that the generated IDs are deterministic across task retries.
    indexed = (
        account_features.groupBy("account_id", "is_churned")
        .agg(F.collect_list("feature_name").alias("features"))
        .sortWithinPartitions("account_id")
        .withColumn("number", F.monotonically_increasing_id())
        .withColumns(
            {
                "bit": F.expr("shiftleft(1L, int(number & 63))"),
                "last": F.explode("features"),
            }
        )
    )
    masks = indexed.groupBy("last", F.shiftright("number", 6).alias("block")).agg(
        F.bit_or("bit").alias("users"),
        F.bit_or(F.when(F.col("is_churned"), F.col("bit")).otherwise(0)).alias(
            "churners"
        ),
    )
    return materialize(
        masks.withColumn("prefix", F.array().cast("array<string>")), "level"
    )


def _extend_itemsets(itemsets: DataFrame) -> DataFrame:
    right = itemsets.withColumnsRenamed(
        {name: f"later_{name}" for name in ("last", "users", "churners")}
    )
    pairs = itemsets.join(right, ["prefix", "block"]).filter(
        F.col("last") < F.col("later_last")
    )
    intersections = [
        F.col(mask).bitwiseAND(F.col(f"later_{mask}")).alias(mask)
        for mask in ("users", "churners")
    ]
    candidates = pairs.select(
        _itemset_features().alias("prefix"),
        F.col("later_last").alias("last"),
        "block",
        *intersections,
    )
    return candidates.filter(F.col("users") != 0)
