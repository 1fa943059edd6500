"""Exploration job: profile the raw tables, check their join keys and churn label, and write the chart data."""

from collections.abc import Mapping
from datetime import date
from functools import partial

from pyspark.sql import DataFrame

from churnloom.operators import charts, profiling
from churnloom.operators.cleaning import (
    account_churn_status,
    clean_subscriptions,
    standardize,
)
from churnloom.operators.cohorts import retention_trend
from churnloom.operators.master import with_billing, with_rollup, with_signup_periods
from churnloom.operators.rollups import aggregate_engagement
from churnloom.session import run_concurrently
from churnloom.sources.outputs import OutputFolder
from churnloom.sources.scratch import materialize


def run_exploration(
    raw_tables: Mapping[str, DataFrame], output: OutputFolder, as_of: date
) -> dict[str, DataFrame]:
    """Write five data quality reports and six chart tables, and return them read back from storage."""
    accounts_df = account_churn_status(raw_tables["accounts"])
    subscriptions_df = clean_subscriptions(raw_tables["subscriptions"], as_of)
    counts = profiling.count_rows_per_foreign_key(raw_tables)
    materialized = run_concurrently(
        output.spark, [partial(materialize, df, "key-counts") for df in counts.values()]
    )
    key_counts = dict(zip(counts, materialized, strict=True))

    def score_accounts() -> DataFrame:
        return with_rollup(
            accounts_df,
            aggregate_engagement(
                standardize(raw_tables["feature_usage"]), subscriptions_df
            ),
        )

    return output.build_all(
        {
            "column_profile": lambda: profiling.profile_tables(
                raw_tables, profiling.column_profile
            ),
            "duplicate_audit": lambda: profiling.profile_tables(
                raw_tables, profiling.duplicate_audit
            ),
            "key_coverage": lambda: profiling.compute_foreign_key_coverage(key_counts),
            "join_fanout": lambda: profiling.compute_foreign_key_fanout(key_counts),
            "churn_label_check": lambda: profiling.churn_label_check(
                raw_tables["accounts"], raw_tables["churn_events"]
            ),
            "raw_value_counts": lambda: profiling.count_category_values(raw_tables),
            "churn_distribution": lambda: charts.churn_distribution(accounts_df),
            "churn_rate_by_plan": lambda: charts.churn_rate_by(
                accounts_df, "plan_tier"
            ),
            "churn_by_tenure": lambda: charts.churn_by_tenure(
                with_billing(accounts_df, subscriptions_df)
            ),
            "engagement_histogram": lambda: charts.engagement_histogram(
                score_accounts()
            ),
            "retention_trend": lambda: retention_trend(
                with_signup_periods(accounts_df)
            ),
        }
    )
