"""Boundary-case tests for each query, using small tables and hand-computed expected results."""

import itertools
from datetime import date, datetime, timedelta

import pytest

from churnloom.plans import get_query_catalog
from tests.helpers import assert_same_rows, collect_tuples, write_tables

_id_counter = itertools.count(100)


def day(start: str, offset_days: int = 0) -> str:
    return str(date.fromisoformat(start) + timedelta(offset_days))


def account(key: str, **more) -> dict:
    return {"account_id": key, **more}


def term(
    owner: str,
    start: str | None = None,
    end: str | None = None,
    mrr: float | None = 10.0,
    **more,
) -> dict:
    dates = {"start_date": start, "end_date": end}
    return (
        {
            "subscription_id": f"S{next(_id_counter)}",
            "account_id": owner,
            "mrr_amount": mrr,
        }
        | dates
        | more
    )


def make_owner_subscriptions(account_ids: str) -> list[dict]:
    """Build one subscription per account, reusing the account ID as the subscription ID."""
    return [term(account_id, subscription_id=account_id) for account_id in account_ids]


def make_usage_event(
    subscription_id: str, when: str | None = None, feature: str | None = "chat", **more
) -> dict:
    return {
        "usage_id": "U",
        "subscription_id": subscription_id,
        "usage_date": when,
        "feature_name": feature,
    } | more


def ticket(owner: str, when: str | None = None, **more) -> dict:
    return {
        "ticket_id": f"T{next(_id_counter)}",
        "account_id": owner,
        "submitted_at": when,
    } | more


def make_churn_event(
    owner: str, when: str | None = None, reason: str | None = None, **more
) -> dict:
    return (
        account(
            owner,
            churn_event_id=f"C{next(_id_counter)}",
            churn_date=when,
            reason_code=reason,
        )
        | more
    )


@pytest.fixture
def check(spark, tmp_path):
    """Run a query on the given tables and check the rows matching ``where``, with dates and timestamps as strings."""

    def assert_query_result(
        query_name: str,
        expected: list[tuple],
        where: str = "true",
        **tables: list[dict],
    ) -> None:
        rows = collect_tuples(
            get_query_catalog()[query_name](
                spark, write_tables(tmp_path / query_name, **tables)
            ).filter(where)
        )
        actual = [
            tuple(str(value) if isinstance(value, date) else value for value in row)
            for row in rows
        ]
        assert_same_rows(actual, expected)

    return assert_query_result


def test_mrr_bridge(check):
    subscriptions = [
        *[
            term("A", "2024-11-30", "2024-12-31", 100.0),
            term("A", "2025-02-01", None, 30.0),
        ],
        *[
            term("B", "2024-11-05", None, 50.0),
            term("B", "2024-12-01", "2025-01-01", 25.0),
        ],
        *[
            term("C", "2025-01-31", None, 7.0),
            term("C", "2024-01-01", None, -5.0),
            term("D", "2025-03-01"),
        ],
    ]
    expected = [
        ("2024-11-30", 0.0, 150.0, 0.0, 0.0, 0.0, 0.0, 150.0, None),
        ("2024-12-31", 150.0, 0.0, 0.0, 25.0, 0.0, 100.0, 75.0, 50.0),
        ("2025-01-31", 75.0, 7.0, 0.0, 0.0, 25.0, 0.0, 57.0, 200 / 3),
        ("2025-02-28", 57.0, 0.0, 30.0, 0.0, 0.0, 0.0, 87.0, 100.0),
    ]
    check("mrr_bridge", expected, subscriptions=subscriptions)


def test_account_month_history(check):
    check(
        "account_month_history",
        [
            ("A", "2025-01-31", 10.0, 0, 0, 1, 0, 32),
            ("A", "2025-02-28", 0.0, 3, 1, 0, 1, 0),
        ],
        accounts=[
            account("A", signup_date="2025-01-31"),
            account("B", signup_date="soon"),
        ],
        subscriptions=[term("A", "2025-01-31", "2025-02-28", subscription_id="S")],
        feature_usage=[
            *[make_usage_event("S", "2024-12-30"), make_usage_event("S", "2025-03-01")],
            *[
                make_usage_event("S", "2025-02-01"),
                make_usage_event("S", "2025-02-02", "CHAT"),
                make_usage_event("S", "2025-02-28", None),
            ],
        ],
        support_tickets=[ticket("A", "2025-01-31 23:59:59")],
        churn_events=[make_churn_event("A", "2025-02-01")],
    )


def test_cohort_age_retention_and_revenue(check):
    tables = {
        "accounts": [
            account(key, signup_date="2024-12-15", referral_source="Ads")
            for key in "ABCD"
        ]
        + [account("E")],
        "subscriptions": [
            *[
                term("A", "2024-12-31"),
                term("A", "2024-12-01", mrr=2.0),
                term("E", "2024-12-01"),
            ],
            *[
                term("B", "2024-12-20", "2025-01-31"),
                term("B", "2025-02-28"),
                term("C", "2024-12-20", mrr=0.0),
            ],
        ],
    }
    expected_retention = [
        ("2024-12", 0, 4, 2, 50.0),
        ("2024-12", 1, 4, 1, 25.0),
        ("2024-12", 2, 4, 2, 50.0),
    ]
    check("cohort_age_retention", expected_retention, **tables)
    expected_revenue = [
        ("2024-10-31", 4, 0.0, 0.0, 0.0),
        ("2024-11-30", 4, 0.0, 0.0, 0.0),
        ("2024-12-31", 4, 22.0, 22.0, 5.5),
        ("2025-01-31", 4, 12.0, 34.0, 8.5),
        ("2025-02-28", 4, 22.0, 56.0, 14.0),
    ]
    check(
        "referral_revenue_cohorts",
        [("ads", "2024Q4", *row) for row in expected_revenue],
        **tables,
    )


def test_renewals_due(check):
    annual = {"billing_frequency": "Annual", "arr_amount": 120.0}
    check(
        "renewals_due",
        [("A", 2, "2025-03-01", 240.0, 120.0, 2)],
        subscriptions=[
            *[
                term("A", "2024-03-01", auto_renew_flag=True, **annual),
                term("A", "2023-05-29", **annual),
            ],
            *[
                term("B", start, **annual)
                for start in ("2024-02-29", "2024-05-30", "2025-03-01")
            ],
            *[
                term("B", "2024-04-01", "2025-04-01", **annual),
                term("B", "2024-04-01", mrr=0.0, **annual),
            ],
            term("B", "2024-04-01", billing_frequency="monthly"),
        ],
        support_tickets=[
            *[
                ticket("A", submitted_at, escalation_flag=True)
                for submitted_at in ("2024-11-30 23:59:59", "2024-12-01", "2025-03-01")
            ],
            *[ticket("A", "2025-02-28 23:59:59", escalation_flag=True)] * 2,
            ticket("A", "2025-01-01"),
        ],
    )


def test_plan_state_forecast(check):
    # Observed state transitions: one of two from Basic goes to Pro, the only one from Pro to Lapsed, none from Lapsed.
    subscriptions = [
        term("A", "2025-01-01", plan_tier="Basic"),
        *[
            term("B", "2025-01-01", plan_tier="Basic"),
            term("B", "2025-02-01", plan_tier="Pro"),
        ],
        *[
            term("C", "2025-01-31", "2025-02-28", plan_tier="Pro"),
            term("D", "2025-01-01", plan_tier="Free"),
        ],
    ]
    forecast = [(1.0, 1.0, 0.0, 1.0), (0.5, 0.5, 0.0, 2.0), (0.25, 0.25, 0.0, 2.5)]
    states = ("Basic", "Pro", "Enterprise", "Lapsed")
    expected = [
        (horizon, *pair)
        for horizon, counts in enumerate(forecast)
        for pair in zip(states, counts, strict=True)
    ]
    check(
        "plan_state_forecast", expected, "months_ahead < 3", subscriptions=subscriptions
    )


def test_paying_spells(check):
    periods = [
        ("01", "10"),
        ("02", "03"),
        ("10", "12"),
        ("12", "12"),
        ("13", "20"),
        ("25", "21"),
        ("30", None),
    ]
    expected = [
        ("A", 1, "2024-01-01", "2024-01-12", 3, None),
        ("A", 2, "2024-01-13", "2024-01-20", 1, 1),
        ("A", 3, "2024-01-30", None, 1, 10),
    ]
    paid_subscriptions = [
        term("A", f"2024-01-{start}", end and f"2024-01-{end}")
        for start, end in periods
    ]
    check(
        "paying_spells",
        expected,
        subscriptions=[
            *paid_subscriptions,
            term("A", "2024-01-01", mrr=0.0),
            term("A"),
        ],
    )


def test_survival_curves(check):
    signups = {
        "A": "2025-01-01",
        "B": "2025-01-01",
        "C": "2025-02-19",
        "D": "2025-02-20",
        "E": "2025-01-30",
    }
    check(
        "survival_curves",
        [
            ("2025Q1", 0, 5, 1, 0.8),
            ("2025Q1", 10, 3, 1, 0.8 * 2 / 3),
            ("2025Q1", 30, 1, 1, 0.0),
        ],
        accounts=[
            account(key, signup_date=signup)
            for key, signup in (signups | {"F": "2025-03-02"}).items()
        ],
        churn_events=[
            *[
                make_churn_event("A", "2025-01-01"),
                make_churn_event("A", "2025-01-05"),
                make_churn_event("B", "2024-12-31"),
            ],
            *[
                make_churn_event("B", "2025-01-11"),
                make_churn_event("D", "2025-03-02"),
                make_churn_event("E", "2025-03-01"),
            ],
        ],
    )


def test_trial_conversion(check):
    trial_starts = dict.fromkeys("ABCD", "2025-01-29") | {"E": "2025-01-30"}
    days_to_paid = {"A": 0, "B": 30, "C": 31, "D": -1, "E": 1}
    check(
        "trial_conversion",
        [("ads", "Pro", 4, 2, 50.0, 15.0)],
        accounts=[
            account(key, referral_source="ads", plan_tier="pro") for key in trial_starts
        ],
        subscriptions=[
            *[term(key, start, is_trial=True) for key, start in trial_starts.items()],
            *[
                term(key, day(trial_starts[key], days))
                for key, days in days_to_paid.items()
            ],
        ],
    )


def test_upgrade_funnel(check):
    upgrades = [
        ("A", 0, "Enterprise"),
        ("B", 1, "Pro"),
        ("C", 4, "Pro"),
        ("C", 9, "Enterprise"),
    ]
    check(
        "upgrade_funnel",
        [("Retail", 4, 3, 2, 1, 2.5), ("Media", 1, 0, 0, 0, None)],
        accounts=[
            *[account(key, industry="retail") for key in "ABCD"],
            account("E", industry="media"),
            account("F"),
        ],
        subscriptions=[
            *[term(key, "2024-01-01") for key in "ABC"],
            *[
                term(key, day("2024-01-01", days), upgrade_flag=True, plan_tier=plan)
                for key, days, plan in upgrades
            ],
            term("D", "2024-01-01", mrr=0.0),
        ],
    )


def test_pre_churn_signals(check):
    counts = {0: 1, 2: 2, 30: 4, 31: 8, 60: 16, 61: 32}
    scores = {0: 1.0, 1: 2.0, 2: None, 90: 5.0, 91: 1.0}
    check(
        "pre_churn_signals",
        [
            ("A", "2024-06-01", 6, 24, 2, 3, 1, 3.5),
            ("B", "2024-06-01", 0, 0, None, 0, 0, None),
        ],
        subscriptions=make_owner_subscriptions("A"),
        churn_events=[make_churn_event(key, "2024-06-01") for key in "AAB"]
        + [make_churn_event("A")],
        feature_usage=[
            make_usage_event("A", day("2024-06-01", -days_before), usage_count=count)
            for days_before, count in counts.items()
        ],
        support_tickets=[
            ticket(
                "A",
                day("2024-06-01", -days_before),
                satisfaction_score=score,
                escalation_flag=days_before >= 90 or None,
            )
            for days_before, score in scores.items()
        ],
    )


def test_billed_plan_at_churn(check):
    one_day_period = ("2024-02-28", "2024-02-29")
    tied = [
        ("S0", None, "Basic"),
        ("S1", 5.0, "Basic"),
        ("S2", 9.0, "Pro"),
        ("S3", 9.0, "Enterprise"),
    ]
    check(
        "billed_plan_at_churn",
        [
            ("A", "2024-03-01", "S2", "Pro", 9.0, 2, "Basic"),
            ("B", "2024-03-01", None, None, None, None, None),
        ],
        accounts=[account("A", plan_tier="basic")],
        churn_events=[make_churn_event(key, "2024-03-01") for key in "AAB"],
        subscriptions=[
            *[
                term("A", *one_day_period, mrr, subscription_id=key, plan_tier=plan)
                for key, mrr, plan in tied
            ],
            *[
                term("A", "2024-01-01", mrr=99.0),
                term("A", "2024-03-01"),
                term("B", "2024-03-01"),
            ],
        ],
    )


def test_reactivation_by_reason(check):
    days_to_reactivation = {"A": 1, "B": 180, "C": 181, "still paying": 0}
    check(
        "reactivation_by_reason",
        [("budget", 4, 2, 50.0, 90.5)],
        churn_events=[
            *[
                make_churn_event(key, "2024-09-01", "Budget")
                for key in [*days_to_reactivation, "A", "D"]
            ],
            *[
                make_churn_event("E", "2024-09-02", "budget"),
                make_churn_event("F", "2024-09-01"),
            ],
        ],
        subscriptions=[
            *[
                term(key, day("2024-09-01", days))
                for key, days in days_to_reactivation.items()
            ],
            *[
                term("D", "2024-01-01", "2024-09-01"),
                term("D", "2024-10-01", "2024-10-01"),
            ],
        ],
    )


def test_winback_targets(check):
    expected = [
        ("B", None, "budget", "2024-02-01", 30.0, 1),
        ("A", None, "budget", "2024-02-01", 0.0, 2),
        ("Z097", None, "budget", "2024-02-01", 0.0, 100),
        ("C", None, "features", "2024-02-01", 0.0, 1),
    ]
    filler_ids = [f"Z{i:03}" for i in range(100)]
    check(
        "winback_targets",
        expected,
        "account_id NOT BETWEEN 'Z000' AND 'Z096'",
        accounts=[
            *[account(key, churn_flag=True) for key in [*"ABCD", *filler_ids]],
            account("E"),
        ],
        subscriptions=[term("B"), term("B", "2023-01-01", "2023-02-01", 20.0)],
        churn_events=[
            *[
                make_churn_event(key, "2024-02-01", "budget")
                for key in [*"ABCDE", *filler_ids]
            ],
            *[
                make_churn_event("C", "2024-02-01", "features", churn_event_id="C0"),
                make_churn_event("D", "2024-02-02", "support"),
            ],
            make_churn_event("A", "pending", "support"),
        ],
    )


def test_feedback_terms(check):
    # The feedback comments are synthetic.
    comments = [
        ("budget", "Too dear, too DEAR"),
        (" Budget", "dear"),
        ("support", "too slów"),
        ("support", "so so"),
    ]
    expected = [("budget", "dear", 2, 2 / 3, 1), ("budget", "too", 1, -1 / 3, 2)]
    expected += [("support", "slów", 1, 2 / 3, 1), ("support", "too", 1, 1 / 3, 2)]
    events = [
        make_churn_event("A", reason=reason, feedback_text=text)
        for reason, text in [*comments, (" ", "dear")]
    ]
    check("feedback_terms", expected, churn_events=events)


def test_account_history(check):
    changes = [(1, 2, "PRO ", False), (3, 3, "Basic", False), (2, 3, "Free", False)]
    changes += [(5, 5, "Basic", False), (4, 4, None, True), (3, 3, "Basic", False)]
    check(
        "account_history",
        [
            ("A", 1, "Pro", None, None, None, None, "2025-03-03 00:00:00", False),
            (
                "A",
                2,
                "Basic",
                None,
                None,
                None,
                "2025-03-03 00:00:00",
                "2025-03-04 00:00:00",
                False,
            ),
            ("A", 3, "Basic", None, None, None, "2025-03-05 00:00:00", None, True),
        ],
        accounts=[account("A", plan_tier="pro")],
        account_updates=[
            account(
                "A",
                update_id=update_id,
                changed_at=datetime(2025, 3, day_of_month),
                plan_tier=plan,
                is_deleted=is_deleted,
            )
            for update_id, day_of_month, plan, is_deleted in changes
        ],
    )


def test_feature_churn_lift_and_frequent_feature_sets(check):
    labels = {"A": True, "B": False, "C": True, "D": False, "E": False, "F": None}
    usage = [
        ("A", "chat"),
        ("A", "CHAT"),
        ("B", "chat"),
        ("A", "api"),
        ("C", "api"),
        ("F", "wiki"),
        ("D", None),
    ]
    check(
        "feature_churn_lift",
        [("chat", 2, 1, 50.0, 100 / 3, 1.5), ("api", 2, 2, 100.0, 0.0, None)],
        accounts=[account(key, churn_flag=label) for key, label in labels.items()],
        subscriptions=make_owner_subscriptions("ABCDEF"),
        feature_usage=[
            make_usage_event(key, feature=feature) for key, feature in usage
        ],
    )
    # With 11 active accounts, the 10% minimum support requires at least two accounts.
    active_ids = "ABCDEFGHIJK"
    accounts_by_feature = {"chat": active_ids, "api": "AB", "wiki": "AZ"}
    check(
        "frequent_feature_sets",
        [("chat", 1, 11, 2), ("api", 1, 2, 1), ("api+chat", 2, 2, 1)],
        accounts=[
            account(key, churn_flag=labels.get(key))
            for key in active_ids + "LMNOPQRSTUV"
        ],
        subscriptions=make_owner_subscriptions(active_ids + "Z"),
        feature_usage=[
            make_usage_event(key, feature=feature)
            for feature, keys in accounts_by_feature.items()
            for key in keys
        ],
    )


def test_beta_adoption(check):
    usage = [
        ("A", "07", 3),
        ("A", "01", None),
        ("A", "08", 0),
        ("B", "14", 0),
        ("unknown", "08", 1),
    ]
    check(
        "beta_adoption",
        [
            ("chat", "2024-01-01", 2, 1, 1, 1, 50.0),
            ("chat", "2024-01-08", 2, 2, 1, 2, 0.0),
        ],
        subscriptions=make_owner_subscriptions("AB"),
        feature_usage=[
            *[
                make_usage_event(
                    key,
                    f"2024-01-{day_of_month}",
                    error_count=errors,
                    is_beta_feature=True,
                )
                for key, day_of_month, errors in usage
            ],
            make_usage_event("B", "2024-01-01"),
        ],
    )


def test_feature_spikes(check):
    counts = {"chat": {0: 100, 27: 12, 28: 12, 29: 10}, "api": {0: 1, 29: 9}}
    expected = [
        ("chat", "2024-01-01", 100, 0, None, False),
        ("chat", "2024-01-28", 12, 0, None, False),
        ("chat", "2024-01-29", 12, 0, 4.0, False),
        ("chat", "2024-01-30", 10, 0, 24 / 28, True),
        ("api", "2024-01-01", 1, 0, None, False),
        ("api", "2024-01-30", 9, 0, 0.0, False),
    ]
    daily_counts = [
        (feature, day("2024-01-01", offset), count)
        for feature in counts
        for offset, count in counts[feature].items()
    ]
    usage = [
        make_usage_event("S", usage_date, feature)
        for feature, usage_date, count in daily_counts
        for _ in range(count)
    ]
    check("feature_spikes", expected, feature_usage=usage)


def test_rolling_active_accounts(check):
    expected = [
        ("2024-01-07", 0, 2, 2, 0.0),
        ("2024-01-08", 0, 1, 2, 0.0),
        ("2024-01-28", 0, 0, 2, 0.0),
        ("2024-01-29", 0, 0, 1, 0.0),
        ("2024-01-30", 0, 0, 0, None),
        ("2024-01-31", 1, 1, 1, 1.0),
    ]
    usage = [
        ("A", "01-01"),
        ("B", "01-01"),
        ("B", "01-02"),
        ("A", "01-31"),
        ("A", "01-31"),
        ("unknown", "02-01"),
    ]
    check(
        "rolling_active_accounts",
        expected,
        "day(usage_date) IN (7, 8) OR usage_date >= '2024-01-28'",
        subscriptions=make_owner_subscriptions("AB"),
        feature_usage=[
            make_usage_event(key, f"2024-{month_day}") for key, month_day in usage
        ],
    )


def test_support_latency(check):
    seats = {"A": 10, "B": 11, "C": 200, "D": 201, "E": None}
    latencies = [(10, 1.0), (20, float("nan")), (40, 2.0), (None, None)]
    null_latency_rows = [
        ("Pro", band, 1, None, None, None, None) for band in ("11-50", "51-200", "201+")
    ]
    check(
        "support_latency",
        [("Pro", "1-10", 4, 20.0, 36.0, 1.5, 1.9), *null_latency_rows],
        accounts=[
            account(key, plan_tier="pro", seats=count) for key, count in seats.items()
        ],
        support_tickets=[
            *[
                ticket(
                    "A",
                    first_response_time_minutes=response,
                    resolution_time_hours=resolution,
                )
                for response, resolution in latencies
            ],
            *map(ticket, "BCDEF"),
        ],
    )


def test_support_backlog(check):
    daily_counts = {
        "low": [(2, 1, 1), (0, 0, 1), (0, 1, 0)],
        "high": [(0, 0, 0), (1, 0, 1), (0, 0, 1)],
    }
    check(
        "support_backlog",
        [
            (priority, day("2024-01-01", offset), *row)
            for priority in daily_counts
            for offset, row in enumerate(daily_counts[priority])
        ],
        support_tickets=[
            *[
                ticket(
                    "A", "2024-01-01 23:00:00", closed_at="2024-01-03", priority="low"
                )
            ]
            * 2,
            ticket("A", "2024-01-01", closed_at="2024-01-01", priority="low"),
            ticket("A", "2024-01-02", closed_at="pending", priority="high"),
            ticket("A", "2024-01-09 10:00:00", closed_at="2024-01-09", priority="high"),
            ticket("A", "2024-01-09"),
        ],
    )


def test_raw_table_checks(check):
    duplicate = make_churn_event("A", churn_event_id="C")
    tables = {
        "accounts": [
            account("A", churn_flag=True),
            account("B", churn_flag=True),
            account("C"),
        ],
        "churn_events": [
            *[
                duplicate,
                duplicate,
                duplicate | {"refund_amount_usd": float("nan")},
                duplicate | {"account_id": "A "},
            ],
            *[make_churn_event("a"), make_churn_event("a"), make_churn_event("C")],
        ],
    }
    check(
        "duplicate_audit",
        [("churn_events", 7, 2, 3, 1)],
        "duplicate_keys > 0",
        **tables,
    )
    check(
        "key_coverage",
        [("churn_events", "accounts", 4, 3, 3, 1, 2, 1)],
        "child_keys > 0",
        **tables,
    )
    fanouts = [("churn_events", 3, 5, 1.67, 1.75), ("feature_usage", 0, 0, None, None)]
    fanouts += [
        ("subscriptions", 3, 3, 1.0, None),
        ("support_tickets", 3, 3, 1.0, None),
    ]
    check("join_fanout", fanouts, **tables)
    check("churn_label_check", [(2, 4, 7, 2, 1, 3)], **tables)


def test_churn_event_flag_audit(check):
    first = make_churn_event(
        "A", "2024-03-31", churn_event_id="C1", preceding_upgrade_flag=True
    )
    second = make_churn_event(
        "A", "2024-04-01", churn_event_id="C2", preceding_downgrade_flag=True
    )
    consistent_row = ("C1", "A", "2024-03-31", True, False, False, True)
    check(
        "churn_event_flag_audit",
        [
            consistent_row,
            consistent_row,
            ("C2", "A", "2024-04-01", False, True, True, False),
        ],
        subscriptions=[
            term("A", "2024-01-01", upgrade_flag=True),
            term("A", "2024-04-01", downgrade_flag=True),
        ],
        churn_events=[first, first, second, make_churn_event("A", "pending")],
    )


def test_infer_csv_types(check):
    # Synthetic CSV records; the last one is ignored because it has too many fields.
    csv_lines = [
        "churn_event_id",
        '1,A,"-7",NA,4.0,TRUE,true, true',
        "2,A,9223372036854775808,,3,false,1",
        "x" + ",x" * 9,
    ]
    expected = [
        ("churn_event_id", 2, "bigint", "string"),
        ("account_id", 2, "string", "string"),
        ("churn_date", 2, "double", "string"),
        ("reason_code", 0, "string", "string"),
        ("refund_amount_usd", 2, "double", "double"),
        ("preceding_upgrade_flag", 2, "boolean", "boolean"),
        ("preceding_downgrade_flag", 2, "string", "boolean"),
        ("is_reactivation", 1, "string", "boolean"),
        ("feedback_text", 0, "string", "string"),
    ]
    check(
        "infer_csv_types",
        [("churn_events", *row) for row in expected],
        "source_table = 'churn_events'",
        export_records=[
            {"source_table": "churn_events", "csv_text": line} for line in csv_lines
        ],
    )


def test_revenue_impact(check):
    specs = {"A": (True, 60, 100.0), "B": (False, 90, 250.0), "C": (None, 30, 50.0)}
    check(
        "revenue_impact",
        [(400.0, 100.0, 25.0, 20.0, 750.0, 200.0, 550.0)],
        accounts=[
            *[account(key, churn_flag=spec[0]) for key, spec in specs.items()],
            account("D", churn_flag=True),
        ],
        subscriptions=[
            term(key, "2024-01-01", day("2024-01-01", days), mrr)
            for key, (_, days, mrr) in specs.items()
        ],
    )


def test_cohort_extremes_and_weakest_cohort_segments(check):
    labels_by_month = {
        "01": [False],
        "02": [True, False],
        "03": [False, True],
        "04": [False, False],
        "05": [None],
        "13": [True],
    }
    accounts = [
        account(
            f"{month}-{i}",
            signup_date=f"2024-{month}-01",
            churn_flag=label,
            country=("US", "DE")[i],
        )
        for month, labels in labels_by_month.items()
        for i, label in enumerate(labels)
    ]
    lowest = [("2024-02", 2, 50.0), ("2024-03", 2, 50.0), ("2024-01", 1, 100.0)]
    highest = [("2024-01", 1, 100.0), ("2024-04", 2, 100.0), ("2024-02", 2, 50.0)]
    extremes = [("lowest", *row) for row in lowest] + [
        ("highest", *row) for row in highest
    ]
    check("cohort_extremes", extremes, accounts=accounts)
    countries = [("US", 1, 1, 0, 100.0, 0.0), ("DE", 0, 1, 1, 0.0, 100.0)]
    expected = [("2024-02", *row, None, None, "By Country") for row in countries]
    check(
        "weakest_cohort_segments",
        expected,
        "SegmentType = 'By Country'",
        accounts=accounts,
    )


def test_high_risk_backtest(check):
    accounts = [
        account(key, signup_date="2024-01-01", plan_tier="basic") for key in "ABCD"
    ]
    subscriptions = [
        # On November 30, A has a tenure of 91 days and B of 92.
        *[
            term("A", "2024-08-31", "2025-06-01", subscription_id="A"),
            term("B", "2024-08-30", mrr=20.0),
        ],
        *[
            term("C", "2024-11-01", mrr=40.0, subscription_id="C"),
            term("D", "2024-11-30", mrr=80.0),
        ],
        *[
            term("D", "2024-12-01", subscription_id="later"),
            term("X", "2023-01-01", "2023-02-01", subscription_id="X"),
        ],
    ]
    usage = [
        *[
            make_usage_event("X", "2023-01-05", feature, usage_count=25)
            for feature in ("chat", "mail", "docs", "maps")
        ],
        *[
            make_usage_event("A", "2024-11-30", usage_count=24),
            make_usage_event("A", "2024-12-01", usage_count=900),
            make_usage_event("A", usage_count=900),
        ],
        *[
            make_usage_event("C", "2024-10-01", usage_count=25),
            make_usage_event("later", "2024-11-01", usage_count=900),
        ],
    ]
    events = [make_churn_event("A", "2025-02-28"), make_churn_event("A", "2024-12-01")]
    events += [make_churn_event("B", "2025-03-01"), make_churn_event("C", "2024-11-30")]
    check(
        "high_risk_backtest",
        [("2024-11-30", 1, 2, 90.0, 1, 50.0), ("2024-11-30", 0, 2, 60.0, 0, 0.0)],
        "month_end >= '2024-11-30'",
        accounts=accounts,
        subscriptions=subscriptions,
        feature_usage=usage,
        churn_events=events,
    )


def test_renewal_outcomes(check):
    subscriptions = [
        # The 2024-03-01 renewal is evaluated by comparing MRR on January 31 and March 31.
        *[
            term("A", "2023-03-01", "2024-03-01", billing_frequency="Annual"),
            term("A", "2024-03-01", None, 15.0),
        ],
        *[
            term("B", "2023-03-01", "2024-03-31", 20.0),
            term("C", "2023-03-01", "2024-01-31"),
        ],
        *[
            term("D", "2023-01-29", None, 40.0),
            term("E", "2024-01-30"),
            term("unknown", "2023-03-01"),
        ],
        term("F", "2020-02-29", "2021-03-31", 80.0),
    ]
    expected = [
        ("2023Q1", 1, True, 1, 1, 100.0, 10.0, 15.0),
        ("2023Q1", 1, False, 3, 2, 200 / 3, 140.0, 120.0),
        ("2023Q1", 2, False, 1, 1, 100.0, 40.0, 40.0),
    ]
    accounts = [account(key, signup_date="2023-01-01") for key in "ABCDEF"]
    check("renewal_outcomes", expected, accounts=accounts, subscriptions=subscriptions)


def test_feedback_feature_gaps(check):
    events = [
        *[
            make_churn_event(
                "A",
                "2024-05-01",
                "Features",
                feedback_text="Task Board! The task-board, and chat.",
            )
        ]
        * 2,
        make_churn_event("B", "2024-04-30", "features", feedback_text="task\nboard"),
        make_churn_event(
            "B", "2024-06-01", "features", feedback_text="task boards, chat2"
        ),
        *[
            make_churn_event("unknown", feedback_text="CHAT"),
            make_churn_event("A", "2024-05-01", "budget"),
        ],
    ]
    usage = [make_usage_event(key, "2024-05-01", "Task_Board") for key in "AB"]
    usage += [
        make_usage_event("A"),
        make_usage_event("A", feature="feedback"),
        make_usage_event("A", feature="--"),
    ]
    check(
        "feedback_feature_gaps",
        [
            ("task_board", "features", 3, 2, 1, 20.0),
            ("chat", "features", 2, 1, 0, 10.0),
            ("chat", "(none)", 1, 1, 0, 0.0),
        ],
        churn_events=events,
        feature_usage=usage,
        subscriptions=make_owner_subscriptions("AB"),
    )


def test_release_outreach(check):
    usage = [
        make_usage_event("A", day("2024-01-01", offset), is_beta_feature=True)
        for offset in (0, 0, 1, 2)
    ]
    usage += [
        make_usage_event("A", "2024-01-03", is_beta_feature=False),
        make_usage_event("A", "2024-01-04"),
    ]
    usage += [make_usage_event("unknown", "2024-01-05", is_beta_feature=False)]
    usage += [make_usage_event("A", "2024-02-01", "mail", is_beta_feature=True)]
    usage += [make_usage_event("A", "2024-02-01", "docs", is_beta_feature=False)]
    events = [
        make_churn_event(key, f"2024-01-0{day_of_month}", "Features")
        for key, day_of_month in zip("ABCDE", "24511", strict=True)
    ]
    check(
        "release_outreach",
        [
            ("A", None, "2024-01-02", "chat", "2024-01-05", 2),
            ("B", None, "2024-01-04", "chat", "2024-01-05", 0),
        ],
        accounts=[account(key, churn_flag=key != "E") for key in "ABCDE"],
        subscriptions=make_owner_subscriptions("A"),
        feature_usage=usage,
        churn_events=[*events, make_churn_event("D", "2024-01-02", "budget")],
    )
