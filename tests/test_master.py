"""Tests for cleaning, rollups and the master table against hand-calculated values."""

import pytest

from churnloom.operators import cleaning, master, rollups
from churnloom.operators.master import ColumnGroup
from churnloom.plans.inputs import AS_OF, build_master_view
from churnloom.schemas import MASTER_ACCOUNTS
from churnloom.sources.inputs import read_table
from churnloom.sources.literals import create_literal_df
from tests.helpers import (
    assert_same_rows,
    make_raw_df,
    make_standardized_df,
    collect_tuples,
    values,
    write_tables,
)


def test_clean_accounts_is_idempotent(spark, messy_dir):
    cleaned_df = cleaning.clean_accounts(read_table(spark, messy_dir, "accounts"))
    assert_same_rows(
        collect_tuples(cleaning.clean_accounts(cleaned_df)), collect_tuples(cleaned_df)
    )


def test_error_count_is_capped_at_interpolated_percentile(spark):
    usage_df = make_raw_df(
        spark,
        "feature_usage",
        *[{"error_count": count} for count in (0, 0, 1, 2, 100, None)]
    )
    assert values(cleaning.clean_feature_usage(usage_df), "error_count") == [
        0,
        0,
        1,
        2,
        pytest.approx(96.08),
        None,
    ]


def test_missing_scores_are_imputed_with_median_and_flagged(spark):
    scores = (3.0, 4.0, None, float("nan"))
    tickets_df = make_raw_df(
        spark, "support_tickets", *[{"satisfaction_score": score} for score in scores]
    )
    cleaned_rows = collect_tuples(
        cleaning.clean_support_tickets(tickets_df),
        "satisfaction_score_filled",
        "satisfaction_missing_flag",
    )
    assert cleaned_rows == [(3.0, 0), (4.0, 0), (3.5, 1), (3.5, 1)]


def test_missing_feedback_gets_placeholder_and_whitespace_becomes_null(spark):
    events_df = make_raw_df(
        spark,
        "churn_events",
        *[{"feedback_text": text} for text in (None, "", " \n", " Too\ndear ")]
    )
    cleaned_df = cleaning.clean_churn_events(events_df)
    assert values(cleaned_df, "feedback_text") == [
        "no feedback",
        "no feedback",
        None,
        "Too\ndear",
    ]
    assert set(collect_tuples(cleaned_df, "refund_amount_usd", "reason_code")) == {
        (0.0, None)
    }


def test_escalation_rate_is_rounded_twice(spark):
    rows = [
        {"account_id": "A", "escalation_flag": i < 5, "priority": " URGENT"}
        for i in range(11)
    ]
    rollup_df = rollups.aggregate_tickets(
        cleaning.clean_support_tickets(make_raw_df(spark, "support_tickets", *rows))
    )
    assert collect_tuples(
        rollup_df, "escalation_rate", "urgent_tickets", "avg_satisfaction"
    ) == [(0.46, 11, None)]


def test_engagement_score_is_null_when_all_usage_is_zero(spark):
    usage_df = make_standardized_df(
        spark,
        "feature_usage",
        {"subscription_id": "S", "feature_name": "chat", "usage_count": 0},
    )
    subscriptions_df = make_standardized_df(
        spark, "subscriptions", {"subscription_id": "S", "account_id": "A"}
    )
    assert collect_tuples(
        rollups.usage_rollup(usage_df, subscriptions_df),
        "account_id",
        "engagement_score",
    ) == [("A", None)]


@pytest.mark.parametrize(
    ("totals", "tiers"),
    [
        (
            [5.0] * 6 + [None],
            ["Low", "Low", "Medium", "High", "Very High", "Very High", None],
        ),
        ([5.0], ["Low"]),
        ([0.304, 0.3], ["Low", "Very High"]),
    ],
)
def test_revenue_tier_rounds_to_cents_and_breaks_ties_by_account_id(
    spark, totals, tiers
):
    revenue_df = create_literal_df(
        spark, enumerate(totals), "account_id bigint, total_mrr double"
    )
    assert (
        values(
            master.with_revenue_tier(revenue_df).orderBy("account_id"), "RevenueTier"
        )
        == tiers
    )


@pytest.fixture(scope="module")
def small_master(spark, tmp_path_factory):
    def make_usage_row(subscription_id, feature, count):
        return {
            "usage_id": "U",
            "subscription_id": subscription_id,
            "feature_name": feature,
            "usage_count": count,
        }

    data_dir = write_tables(
        tmp_path_factory.mktemp("small"),
        accounts=[
            {"account_id": "idle", "plan_tier": "basic"},
            {"account_id": "busy", "signup_date": "2023-05-04"},
        ],
        subscriptions=[
            {
                "subscription_id": "S1",
                "account_id": " busy",
                "start_date": "2025-01-30",
                "mrr_amount": 10.0,
            },
            {
                "subscription_id": "S2",
                "account_id": "busy",
                "start_date": "2024-12-31",
                "mrr_amount": 20.0,
            },
            {"subscription_id": "S3", "account_id": "gone"},
        ],
        feature_usage=[
            make_usage_row("S1", "chat", 1),
            make_usage_row("S2\t", "CHAT", 1),
            make_usage_row("S3", "chat", 4),
            make_usage_row("S3", "board", 4),
            make_usage_row("unknown", "chat", 99),
        ],
    )
    master_df = build_master_view(spark, data_dir, ColumnGroup.ALL, AS_OF)
    assert master_df.schema.simpleString() == MASTER_ACCOUNTS.simpleString()
    return {row.account_id: row.asDict() for row in master_df.collect()}


def test_account_without_child_rows_gets_zero_filled_metrics_and_default_segments(
    small_master,
):
    assert {
        name: value for name, value in small_master["idle"].items() if value is not None
    } == {
        "account_id": "idle",
        "plan_tier": "Basic",
        "total_usage_events": 0,
        "total_errors": 0,
        "unique_features_used": 0,
        "engagement_score": 0,
        "total_tickets": 0,
        "TenureGroup": "24+ Months",
        "signup_month": "NaT",
        "signup_quarter": "NaT",
        "EngagementTier": "Very Low",
        "HighRisk": 0,
    }


def test_unknown_account_affects_engagement_normalization_but_is_excluded(small_master):
    assert small_master.keys() == {"idle", "busy"}
    assert small_master["busy"]["engagement_score"] == 1 / 2 * 50 + 2 / 8 * 50


def test_lifetime_value_is_mean_tenure_times_mean_mrr(small_master):
    account = small_master["busy"]
    assert (account["CLV"], account["total_mrr"], account["signup_quarter"]) == (
        1.5 * 15,
        30,
        "2023Q2",
    )
