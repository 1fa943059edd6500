"""Tests that compare sketch and sampling estimates with exact results."""

import math
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from churnloom.operators import sampling, sketches
from churnloom.plans import estimates
from churnloom.plans.inputs import load_standardized_tables
from churnloom.sources.literals import create_literal_df
from tests.helpers import run_duckdb_statement, collect_tuples, values


@pytest.fixture(params=["large_dir", "messy_dir", "empty_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def test_approx_distinct_accounts_are_within_five_percent(spark, data_dir):
    exact_sql = """
        SELECT feature, period, count(*), count(DISTINCT account_id)
        FROM result,
             unnest([feature_name, '(all)']) features(feature),
             unnest([strftime(usage_date, '%Y-%m'), year(usage_date) || 'Q' || quarter(usage_date), '(all)']) p(period)
        WHERE feature_name IS NOT NULL AND usage_date IS NOT NULL AND account_id IS NOT NULL
        GROUP BY ALL
    """
    expected = {
        row[:3]: row[3]
        for row in run_duckdb_statement(
            data_dir, "usage_with_account", exact_sql
        ).fetchall()
    }
    estimated = {
        row[:3]: row[3]
        for row in collect_tuples(estimates.approx_active_accounts(spark, data_dir))
    }
    assert estimated == pytest.approx(expected, rel=0.05, abs=2)


def test_approx_quantiles_are_observed_values_within_rank_error(spark, data_dir):
    exact_sql = f"""
        SELECT feature_name, measure, list(amount ORDER BY amount)
        FROM (UNPIVOT result ON {", ".join(sketches.USAGE_MEASURES)} INTO NAME measure VALUE amount)
        WHERE feature_name IS NOT NULL
        GROUP BY ALL
    """
    amounts = {
        row[:2]: np.array(row[2])
        for row in run_duckdb_statement(data_dir, "usage_rows", exact_sql).fetchall()
    }
    rows = collect_tuples(estimates.approx_usage_quantiles(spark, data_dir))
    assert sorted(row[:3] for row in rows) == sorted(
        (*key, pct) for key in amounts for pct in (50, 90, 99)
    )
    for feature, measure, pct, count, estimate in rows:
        observed = amounts[feature, measure]
        assert count == len(observed) and estimate in observed
        assert (observed <= estimate).sum() >= (pct / 100 - 0.002) * count - 1
        assert (observed < estimate).sum() <= (pct / 100 + 0.002) * count + 1


def test_finds_heavy_hitter_at_exactly_one_percent(spark):
    key = (
        F.when(F.pmod("id", 100) == 0, -1)
        .when(F.pmod("id", 201) == 1, -2)
        .otherwise(F.col("id"))
    )
    df = spark.range(0, 100_000, numPartitions=8).select(key.alias("key"))
    assert collect_tuples(sketches.find_heavy_hitters(df, "key")) == [
        (-1, 1000, 100_000)
    ]


def test_stratified_sample_draws_ten_percent_per_stratum_with_weights(spark, data_dir):
    accounts = run_duckdb_statement(data_dir, "clean_accounts").select(
        "account_id, plan_tier, churn_flag, signup_date"
    )
    stratum_sizes = Counter(account[1:3] for account in accounts.fetchall())
    sampled_rows = collect_tuples(estimates.stratified_account_sample(spark, data_dir))
    assert len({row[:4] for row in sampled_rows} & set(accounts.fetchall())) == len(
        sampled_rows
    )
    sample_sizes = {
        stratum: math.ceil(size / 10) for stratum, size in stratum_sizes.items()
    }
    assert Counter(row[1:3] for row in sampled_rows) == sample_sizes
    assert all(
        row[4] == stratum_sizes[row[1:3]] / sample_sizes[row[1:3]]
        for row in sampled_rows
    )


def test_stratified_sample_depends_on_seed_not_partitioning(spark, large_dir):
    (accounts_df,) = load_standardized_tables(spark, large_dir, "accounts")

    def sample_account_ids(df, seed):
        return set(values(sampling.stratified_sample(df, seed=seed), "account_id"))

    baseline_ids = sample_account_ids(accounts_df, seed=1)
    assert sample_account_ids(accounts_df.repartition(5), seed=1) == baseline_ids
    assert (
        len(sample_account_ids(accounts_df, seed=2) & baseline_ids)
        < len(baseline_ids) / 5
    )


def test_bootstrap_bounds_are_about_two_standard_errors_from_estimate(spark, data_dir):
    amounts_sql = """
        SELECT plan, list(coalesce(total_mrr, 0)), list(if(is_churned, coalesce(total_mrr, 0), 0))
        FROM result, unnest([plan_tier, '(all)']) plans(plan)
        WHERE plan IS NOT NULL
        GROUP BY plan
    """
    mrr_by_plan = {
        plan: (mrr, lost_mrr)
        for plan, mrr, lost_mrr in run_duckdb_statement(
            data_dir, "master_accounts", amounts_sql
        ).fetchall()
    }
    mrr_by_plan.setdefault("(all)", ([], []))
    rows = collect_tuples(estimates.mrr_loss_intervals(spark, data_dir))
    assert {row[0]: row[1] for row in rows} == {
        plan: len(mrr) for plan, (mrr, _) in mrr_by_plan.items()
    }
    for plan, count, loss_rate, lower, upper in rows:
        mrr, lost_mrr = map(np.array, mrr_by_plan[plan])
        if not mrr.sum():
            assert (loss_rate, lower, upper) == (None, None, None)
            continue
        assert loss_rate == pytest.approx(lost_mrr.sum() / mrr.sum()) and lower <= upper
        if count >= 2000:
            std_error = math.sqrt(((lost_mrr - loss_rate * mrr) ** 2).sum()) / mrr.sum()
            assert (
                1.1 < (loss_rate - lower) / std_error < 3.4
                and 1.1 < (upper - loss_rate) / std_error < 3.4
            )


def test_bootstrap_bounds_are_independent_of_partitioning(spark):
    accounts = [(f"A-{i}", "Pro", i / 7, i < 30) for i in range(100)] + [
        ("A", "Free", None, True)
    ]
    master_df = create_literal_df(
        spark,
        accounts,
        "account_id string, plan_tier string, total_mrr double, is_churned boolean",
    )
    bounds = sorted(collect_tuples(sampling.bootstrap_mrr_loss_intervals(master_df)))
    assert (
        sorted(
            collect_tuples(
                sampling.bootstrap_mrr_loss_intervals(master_df.repartition(3))
            )
        )
        == bounds
    )
    assert ("Free", 1, None, None, None) in bounds
