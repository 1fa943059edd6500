"""Distributed operators must return the same result as a single task, regardless of partitioning."""

import random
from datetime import date

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from churnloom.operators import attribution, bundles
from churnloom.operators.joins import salted_join, join_group_stats
from churnloom.operators.master import REVENUE_TIERS
from churnloom.operators.ordering import (
    SLICE_COL,
    quantile_tier,
    with_row_number,
    range_partition_and_sort,
)
from churnloom.operators.quantiles import compute_exact_quantile
from churnloom.operators.rollups import aggregate_usage_by_subscription, usage_totals
from churnloom.operators.support import find_escalations_before_churn
from churnloom.plans import get_query_catalog
from churnloom.sources.literals import create_literal_df
from tests.helpers import (
    assert_matches,
    assert_same_rows,
    get_physical_plan,
    run_duckdb_statement,
    make_standardized_df,
    collect_tuples,
    values,
    write_tables,
)
from tests.messy import generate_messy_tables

pytestmark = pytest.mark.usefixtures("many_partitions")


@pytest.fixture(scope="module")
def tied_amounts(spark):
    choice = random.Random(0).choice
    rows = [(f"A-{i}", choice([0.0, 0.0, 0.0, None, -1.5, i / 7])) for i in range(3000)]
    return create_literal_df(spark, rows, "id string, amount double")


def test_row_numbers_have_no_gaps_or_duplicates_across_partitions(tied_amounts):
    ranked_df, count = with_row_number(tied_amounts, "amount", "id")
    sorted_rows = sorted(
        (amount, key)
        for key, amount in collect_tuples(tied_amounts)
        if amount is not None
    )
    ranks = {key: rank for rank, (_, key) in enumerate(sorted_rows, start=1)}
    assert count == len(ranks)
    assert dict(collect_tuples(ranked_df, "id", "rank")) == {
        key: ranks.get(key) for key in values(tied_amounts, "id")
    }


def test_range_partitioning_distributes_skewed_value(tied_amounts):
    partition_sizes = values(
        range_partition_and_sort(tied_amounts, ["amount", "id"])
        .groupBy(SLICE_COL)
        .count(),
        "count",
    )
    assert max(partition_sizes) < sum(partition_sizes) / 4


@pytest.mark.parametrize("count", [2, 3, 5, 6, 7, 150, 500])
def test_quantile_tier_matches_pandas_qcut(spark, count):
    tiers_df = spark.range(1, count + 1).select(
        quantile_tier(F.col("id"), count, REVENUE_TIERS).alias("tier")
    )
    assert values(tiers_df, "tier") == list(
        pd.qcut(range(1, count + 1), 4, labels=REVENUE_TIERS)
    )


@pytest.mark.parametrize("max_values", [10, 10_000])
@pytest.mark.parametrize("fraction", [0.0, 0.99, 1.0])
def test_quantile_is_exact_at_low_and_high_cardinality(
    tied_amounts, fraction, max_values
):
    expected = np.quantile(values(tied_amounts.dropna(), "amount"), fraction)
    assert compute_exact_quantile(
        tied_amounts, "amount", fraction, max_values
    ) == pytest.approx(expected, rel=1e-12)


def test_salted_join_distributes_hot_key_and_matches_left_join(spark):
    join_key = F.when(F.col("id") < 20_000, 0).when(
        F.col("id") < 39_990, F.pmod("id", 900)
    )
    events_df = spark.range(40_000).withColumn("key", join_key)
    lookup_df = spark.range(800).select(
        F.col("id").alias("key"), (-F.col("id")).alias("detail")
    )
    joined_df = salted_join(events_df, lookup_df, ["key"])
    assert_same_rows(
        collect_tuples(joined_df),
        collect_tuples(events_df.join(lookup_df, "key", "left")),
    )
    assert (
        max(values(joined_df.groupBy(F.spark_partition_id()).count(), "count")) < 10_000
    )


def test_salted_join_distributes_duplicate_rows(spark):
    duplicates_df = spark.range(0, 40_000, numPartitions=40).select(
        F.least("id", F.lit(1)).alias("key")
    )
    joined_df = salted_join(
        duplicates_df, spark.range(2).withColumnRenamed("id", "key"), ["key"]
    )
    partition_sizes = values(joined_df.groupBy(F.spark_partition_id()).count(), "count")
    assert sum(partition_sizes) == 40_000 and max(partition_sizes) < 15_000


def test_salted_join_distributes_every_hot_key(spark, many_partitions):
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", "64")
    for setting in (
        "spark.sql.autoBroadcastJoinThreshold",
        "spark.sql.adaptive.coalescePartitions.enabled",
    ):
        session.conf.set(setting, spark.conf.get(setting))
    events_df = session.range(400_000).withColumn("key", F.pmod("id", 60))
    joined_df = salted_join(
        events_df,
        session.range(60)
        .withColumnRenamed("id", "key")
        .withColumn("detail", -F.col("key")),
        ["key"],
    )
    partitions_per_key_df = (
        joined_df.select("detail", F.spark_partition_id())
        .distinct()
        .groupBy("detail")
        .count()
    )
    assert (
        len(values(partitions_per_key_df, "count")) == 60
        and min(values(partitions_per_key_df, "count")) > 4
    )


def test_escalation_join_distributes_skewed_week_without_losing_matches(spark):
    account_id = (
        F.when(F.col("id") < 1200, "busy")
        .otherwise(F.col("id").cast("string"))
        .alias("account_id")
    )
    tickets_df = spark.range(1210).select(
        account_id,
        F.col("id").alias("ticket_id"),
        F.lit("2024-01-01").alias("submitted_at"),
    )
    churn_date = F.lit(date(2024, 1, 9)).alias("churn_date")
    events_df = spark.range(1205).select(
        account_id, F.col("id").alias("churn_event_id"), churn_date
    )
    pairs_df = find_escalations_before_churn(tickets_df, events_df)
    partition_sizes = values(pairs_df.groupBy(F.spark_partition_id()).count(), "count")
    assert (
        sum(partition_sizes)
        == pairs_df.select("ticket_id", "churn_event_id").distinct().count()
        == 1200 * 1200 + 5
    )
    assert max(partition_sizes) < sum(partition_sizes) / 3


def test_all_itemsets_of_eighteen_shared_features_are_mined_on_executors(spark):
    keys = [f"A-{i}" for i in range(10)]
    usage_rows = [
        {"subscription_id": key, "feature_name": f"f{i}"}
        for key in keys
        for i in range(18)
    ]
    itemsets_df = bundles.frequent_feature_sets(
        make_standardized_df(
            spark,
            "accounts",
            *[{"account_id": key, "churn_flag": key < "A-3"} for key in keys],
        ),
        make_standardized_df(
            spark,
            "subscriptions",
            *[{"subscription_id": key, "account_id": key} for key in keys],
        ),
        make_standardized_df(spark, "feature_usage", *usage_rows),
    )
    assert "LocalTableScan" not in get_physical_plan(itemsets_df)
    counts_df = itemsets_df.groupBy("account_count", "churned").agg(
        F.count("*"), F.count_distinct("feature_set")
    )
    assert collect_tuples(counts_df) == [(10, 3, 2**18 - 1, 2**18 - 1)]


@pytest.mark.parametrize("glance_rows", [3, 1000])
@pytest.mark.parametrize(
    "features", [attribution.FEATURES_PER_MASK, attribution.FEATURES_PER_MASK + 1]
)
def test_feature_sets_are_exact_at_and_above_bitmask_capacity(
    spark, features, glance_rows, monkeypatch
):
    monkeypatch.setattr(attribution, "_GLANCE_ROWS", glance_rows)
    names = [f"f{i}" for i in range(features)]
    usage_rows = [("S1", name) for name in [*names, None]] + [
        ("S2", names[0]),
        ("S3", max(names)),
        ("S4", None),
    ]
    usage_df = make_standardized_df(
        spark,
        "feature_usage",
        *[{"subscription_id": key, "feature_name": name} for key, name in usage_rows],
    )
    subscriptions_df = create_literal_df(
        spark,
        [("S1", "A"), ("S2", "A"), ("S3", "B"), ("S4", "C")],
        "subscription_id string, account_id string",
    )
    counts = collect_tuples(
        usage_totals(aggregate_usage_by_subscription(usage_df), subscriptions_df),
        "account_id",
        "unique_features_used",
    )
    assert dict(counts) == {"A": features, "B": 1, "C": 0}
    expected = [("A", name) for name in names] + [("B", max(names))]
    assert_same_rows(
        collect_tuples(attribution.features_by_account(usage_df, subscriptions_df)),
        expected,
    )


@pytest.mark.parametrize(("max_groups", "is_broadcast"), [(3, True), (2, False)])
def test_group_stats_are_broadcast_only_within_group_limit(
    spark, max_groups, is_broadcast
):
    df = spark.range(3000).withColumn("group", F.least("id", F.lit(2)))
    joined_df = join_group_stats(df, df.groupBy("group").count(), "group", max_groups)
    assert ("BroadcastExchange" in get_physical_plan(joined_df)) == is_broadcast
    assert sorted(values(joined_df, "count")) == [1, 1] + [2998] * 2998


@pytest.mark.parametrize(
    "name",
    [
        "account_history",
        "revenue_tiers",
        "support_latency",
        "churn_event_flag_audit",
        "frequent_feature_sets",
    ],
)
def test_range_partitioned_and_salted_queries_match_reference_sql(
    spark, tmp_path, name
):
    data_dir = write_tables(tmp_path, **generate_messy_tables(seed=2))
    assert_matches(
        get_query_catalog()[name](spark, data_dir), run_duckdb_statement(data_dir, name)
    )
