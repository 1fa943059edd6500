"""Model tests: optimality where the optimum is unique, otherwise holdout quality and absence of data leakage."""

import math
from datetime import date
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from churnloom.models import (
    personas,
    prediction,
    reasons,
    satisfaction,
    topics,
    workload,
)
from churnloom.models.logistic import fit_logistic
from churnloom.plans import get_query_catalog, modelling
from churnloom.plans.inputs import load_standardized_tables
from churnloom.schemas import KNOWN_REASONS
from churnloom.sources.literals import create_literal_df
from tests.helpers import (
    assert_matches,
    assert_same_rows,
    run_duckdb_statement,
    make_standardized_df,
    collect_tuples,
    values,
    write_tables,
)
from tests.messy import generate_messy_tables

TRAIN_CUTOFF = date(2024, 11, 1)


def read_report(spark, output_dir, name: str):
    return spark.read.parquet(str(output_dir / f"{name}.parquet"))


@pytest.mark.parametrize(
    "name",
    [
        "churn_prediction",
        "churn_score_explanations",
        "feedback_topics",
        "lifetime_model",
        "satisfaction_estimates",
        "support_forecast",
        "unknown_reason_classifier",
        "usage_personas",
    ],
)
def test_empty_input_returns_no_rows(spark, empty_dir, name):
    assert get_query_catalog()[name](spark, empty_dir).isEmpty()


def test_odds_ratios_maximize_penalized_likelihood(spark, messy_dir):
    features_sql = """
        SELECT is_churned, 1, plan_tier = 'Pro', plan_tier = 'Enterprise', has_upgraded, has_downgraded,
               auto_renew_count / total_subscriptions, engagement_score / 100, avg_satisfaction - 3, escalation_rate
        FROM result WHERE is_churned IS NOT NULL
    """
    training_data = np.nan_to_num(
        np.array(
            run_duckdb_statement(messy_dir, "master_accounts", features_sql).fetchall(),
            dtype=float,
        )
    )
    labels = training_data[:, 0]
    design = training_data[:, 1:]
    coefficients = np.log(
        values(modelling.churn_odds_model(spark, messy_dir), "odds_ratio")
    )
    gradient = (
        design.T @ (1 / (1 + np.exp(-design @ coefficients)) - labels)
        + np.r_[0, coefficients[1:]]
    )
    assert np.abs(gradient).max() < 1e-7


def test_odds_ratios_are_null_for_single_class_input(spark, tmp_path):
    data_dir = write_tables(
        tmp_path,
        accounts=[{"account_id": "A-1", "churn_flag": True}, {"account_id": "A-2"}],
    )
    assert (
        values(modelling.churn_odds_model(spark, data_dir), "odds_ratio") == [None] * 9
    )


def test_logistic_fit_converges_on_imbalanced_separable_data(spark):
    training_df = create_literal_df(
        spark, [(i < 3,) for i in range(3000)], "label boolean"
    )
    coefficients = fit_logistic(
        training_df, "label", {"x": F.col("label").cast("int") * 10}, penalty=1.0
    )
    residual = 1 / (1 + math.exp(coefficients["intercept"] + 10 * coefficients["x"]))
    assert 3 * 10 * residual == pytest.approx(coefficients["x"])


@pytest.mark.parametrize("tables", ["sample_dir", "messy_dir"])
def test_weibull_parameters_solve_likelihood_equations(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    lifetimes = (
        run_duckdb_statement(data_dir, "account_lifetimes")
        .df()
        .groupby("referral_source")
    )
    fits = modelling.lifetime_model(spark, data_dir).collect()
    assert {fit.referral_source for fit in fits} == lifetimes.groups.keys()
    for fit in fits:
        group = lifetimes.get_group(fit.referral_source)
        assert (fit.account_count, fit.churned) == (len(group), group.has_churned.sum())
        scaled = (group.age_days + 1) / fit.scale_days
        hazard = scaled**fit.shape
        assert hazard.sum() == pytest.approx(fit.churned)
        log_scaled = np.log(scaled)
        assert (1 / fit.shape + log_scaled)[group.has_churned].sum() == pytest.approx(
            (hazard * log_scaled).sum()
        )
        assert math.exp(
            -((fit.median_days / fit.scale_days) ** fit.shape)
        ) == pytest.approx(0.5)


def test_channel_with_too_few_lifetimes_is_not_fitted(spark, tmp_path):
    accounts = [
        {"account_id": f"A-{n}", "referral_source": "ads", "signup_date": "2024-01-01"}
        for n in range(6)
    ]
    events = [
        {"account_id": f"A-{n}", "churn_date": f"2024-02-0{min(n, 3) + 1}"}
        for n in range(5)
    ]
    data_dir = write_tables(tmp_path, accounts=accounts, churn_events=events)
    assert collect_tuples(modelling.lifetime_model(spark, data_dir)) == [
        ("ads", 6, 5, None, None, None)
    ]


def test_churn_prediction_auc_exceeds_threshold(spark, large_dir, tmp_path):
    scores = modelling.churn_prediction(
        spark, large_dir, output_dir=str(tmp_path)
    ).toPandas()
    churned, retained = (
        scores.churn_probability[scores.churned_later == label].to_numpy()
        for label in (True, False)
    )
    auc = (np.sign(churned[:, None] - retained).mean() + 1) / 2
    assert auc > 0.68
    assert read_report(spark, tmp_path, "churn_prediction_quality").first()[
        0
    ] == pytest.approx(auc, abs=1e-12)


@pytest.fixture(scope="module")
def messy_scores(spark, messy_dir):
    return modelling.churn_prediction(spark, messy_dir)


def test_every_known_paying_account_has_score_and_label(messy_scores, messy_dir):
    def get_account_ids(name: str, condition: str = "true") -> set[str]:
        return set(
            run_duckdb_statement(messy_dir, name).filter(condition).df().account_id
        )

    paying = get_account_ids(
        "month_end_payments", "month_end = '2024-08-31'"
    ) & get_account_ids("clean_accounts")
    churned = get_account_ids(
        "clean_churn_events", "churn_date BETWEEN '2024-09-01' AND '2025-02-28'"
    )
    assert_same_rows(
        collect_tuples(messy_scores, "account_id", "churned_later"),
        [(key, key in churned) for key in paying],
    )
    assert all(
        0 < probability < 1 for probability in values(messy_scores, "churn_probability")
    )


def test_post_cutoff_data_does_not_leak_into_predictions(spark, messy_scores, tmp_path):
    def is_after_cutoff(date_str: str | None) -> bool:
        return "2024-09" <= (date_str or "").strip() < "2030"

    tables = generate_messy_tables(seed=1)
    date_columns = {"subscriptions": "start_date", "feature_usage": "usage_date"}
    for table, column in (
        date_columns | {"support_tickets": "submitted_at", "churn_events": "churn_date"}
    ).items():
        tables[table] = [
            row for row in tables[table] if not is_after_cutoff(row[column])
        ]
    for account in tables["accounts"]:
        account |= {"churn_flag": None} | (
            {"referral_source": "event"}
            if is_after_cutoff(account["signup_date"])
            else {}
        )
    for subscription in tables["subscriptions"]:
        subscription |= {"churn_flag": True} | (
            {"end_date": None} if is_after_cutoff(subscription["end_date"]) else {}
        )
    for ticket in tables["support_tickets"]:
        if is_after_cutoff(ticket["closed_at"]):
            ticket |= {
                "closed_at": None,
                "satisfaction_score": 1.0,
                "escalation_flag": True,
            }

    masked_scores = modelling.churn_prediction(spark, write_tables(tmp_path, **tables))
    assert_same_rows(
        *(
            collect_tuples(scores, "account_id", "churn_probability")
            for scores in (masked_scores, messy_scores)
        )
    )


@pytest.mark.parametrize("cutoff", [None, date(2024, 8, 31)])
def test_explanations_list_top_factors_for_highest_risk_accounts(
    spark, messy_dir, messy_scores, cutoff
):
    scores_df = (
        messy_scores if cutoff else modelling.current_churn_risk(spark, messy_dir)
    )
    scores = dict(collect_tuples(scores_df, "account_id", "churn_probability"))
    factors = (
        modelling.churn_score_explanations(spark, messy_dir, cutoff=cutoff)
        .toPandas()
        .sort_values("factor_rank")
    )
    assert set(factors.scored_on) == {cutoff or date(2025, 2, 28)}
    assert set(factors.account_id) == {
        key for key in scores if scores[key] > factors.churn_probability.min() - 1e-12
    }
    for account_id, account_factors in factors.groupby("account_id"):
        assert list(account_factors.churn_probability) == pytest.approx(
            [scores[account_id]] * len(account_factors)
        )
        assert list(account_factors.factor_rank) == [1, 2, 3][: len(account_factors)]
        assert (
            account_factors.odds_ratio.is_monotonic_decreasing
            and account_factors.odds_ratio.min() > 1
        )


def test_explanations_identify_synthetic_churn_factor(spark):
    noise = [
        F.rand(seed).alias(name) for seed, name in enumerate(prediction.PREDICTORS)
    ]
    accounts = spark.range(0, 2000, numPartitions=2).select(
        F.col("id").alias("account_id"), *noise
    )
    accounts = accounts.withColumn("churned_later", F.col("escalation_share") > 0.7)
    top_factors = (
        prediction.ChurnModel.fit(accounts)
        .explain(accounts, factors=1, min_odds_ratio=3)
        .collect()
    )
    assert {row.factor for row in top_factors} == {"escalation_share"}
    assert all(row.account_value > row.typical_value for row in top_factors)


def test_current_risk_covers_currently_paying_accounts(spark, messy_dir):
    paying_sql = """
        SELECT account_id, sum(amount)::DOUBLE AS mrr FROM result SEMI JOIN accounts USING (account_id)
        WHERE month_end = '2025-02-28' GROUP BY account_id
    """
    risks = modelling.current_churn_risk(spark, messy_dir).where(
        "churn_probability BETWEEN 0 AND 1"
    )
    assert_matches(
        risks.drop("churn_probability"),
        run_duckdb_statement(messy_dir, "month_end_payments", paying_sql),
    )


def test_current_risk_and_explanations_detect_synthetic_signal(spark, tmp_path):
    renews = {f"A-{i}": i % 3 > 0 for i in range(300)}
    active_fields = {"start_date": "2024-01-01", "mrr_amount": 10.0}
    data_dir = write_tables(
        tmp_path,
        accounts=[{"account_id": key} for key in renews],
        subscriptions=[
            {"subscription_id": key, "account_id": key, "auto_renew_flag": renews[key]}
            | active_fields
            for key in renews
        ],
        churn_events=[
            {"account_id": f"A-{i}", "churn_date": "2024-10-01"}
            for i in range(0, 300, 6)
        ],
    )
    risks = dict(
        collect_tuples(
            modelling.current_churn_risk(spark, data_dir),
            "account_id",
            "churn_probability",
        )
    )
    assert min(risks[key] for key in renews if not renews[key]) > 2 * max(
        risks[key] for key in renews if renews[key]
    )
    explanations = collect_tuples(
        modelling.churn_score_explanations(spark, data_dir), "account_id", "factor"
    )
    assert_same_rows(
        explanations, [(key, "auto_renew_share") for key in renews if not renews[key]]
    )


def test_ticket_forecast_beats_four_week_mean_baseline(spark, large_dir):
    forecast = modelling.support_forecast(spark, large_dir).toPandas()
    assert len(forecast) == 4 * 28
    forecast_error = (forecast.forecast_tickets - forecast.actual_tickets).abs().sum()
    baseline_error = (forecast.baseline - forecast.actual_tickets).abs().sum()
    assert forecast_error < 0.75 * baseline_error


def test_ticket_forecast_uses_only_historical_data(spark, messy_dir):
    counts_sql = """
        SELECT priority, day::DATE AS forecast_date, count(*) FILTER (submitted_at::DATE = day) AS actual_tickets,
               count(*) FILTER (submitted_at::DATE BETWEEN '2025-01-04' AND '2025-01-31') / 28 AS baseline
        FROM result, range(DATE '2025-02-01', DATE '2025-03-01', INTERVAL 1 DAY) days(day)
        WHERE priority IS NOT NULL
        GROUP BY ALL
    """
    (tickets,) = load_standardized_tables(spark, messy_dir, "support_tickets")
    forecast_start = date(2025, 2, 1)
    forecast = workload.support_forecast(tickets, forecast_start)
    assert_matches(
        forecast.drop("forecast_tickets"),
        run_duckdb_statement(messy_dir, "clean_support_tickets", counts_sql),
    )
    masked_priority = F.when(
        F.to_date("submitted_at") < forecast_start, F.col("priority")
    ).otherwise("new")
    masked_forecast = workload.support_forecast(
        tickets.withColumn("priority", masked_priority), forecast_start
    )
    assert_same_rows(
        collect_tuples(masked_forecast.drop("actual_tickets")),
        collect_tuples(forecast.drop("actual_tickets")),
    )


def test_reason_classifier_accuracy_exceeds_threshold(spark, sample_dir, tmp_path):
    suggestions = modelling.unknown_reason_classifier(
        spark, sample_dir, output_dir=str(tmp_path)
    ).collect()
    assert {row.predicted_reason for row in suggestions} == set(KNOWN_REASONS)
    holdout = [row for row in suggestions if row.reason_code in KNOWN_REASONS]
    accuracy = np.mean([row.predicted_reason == row.reason_code for row in holdout])
    assert accuracy > 0.7
    assert read_report(
        spark, tmp_path, "suggested_reasons_quality"
    ).first().accuracy == pytest.approx(accuracy)


def test_reason_classifier_ignores_case_whitespace_and_holdout_labels(spark):
    # The feedback text is synthetic.
    columns = ("churn_event_id", "churn_date", "reason_code", "feedback_text")
    training = [
        ("1", "2024-01-01", "Support", "große wait"),
        *[("2", "2024-10-31", "pricing", "too dear")] * 2,
    ]
    holdout = [
        ("3", "2024-11-01", "budget", " GROSSE\n"),
        ("4", None, "pricing", "große"),
        ("5", "2024-01-01", None, "🙂"),
    ]
    rows = [
        dict(zip(columns, row, strict=True))
        for row in [*holdout, ("6", None, None, " "), *training]
    ]

    def predict_reasons(events: list[dict]) -> list[str | None]:
        suggestions = reasons.suggest_reasons(
            make_standardized_df(spark, "churn_events", *events), TRAIN_CUTOFF
        )
        return values(suggestions, "predicted_reason")

    assert predict_reasons(rows) == ["support", "support", "pricing"]
    assert predict_reasons(rows[:5]) == ["support"] * 3
    assert predict_reasons(rows[:4]) == [None] * 3


def test_satisfaction_estimates_beat_median_baseline(spark, sample_dir, tmp_path):
    is_training = "submitted_at < '2024-11-01' AND satisfaction_score BETWEEN 1 AND 5"
    tickets = run_duckdb_statement(sample_dir, "clean_support_tickets")
    [(median,)] = (
        tickets.filter(is_training).aggregate("median(satisfaction_score)").fetchall()
    )
    estimates = modelling.satisfaction_estimates(
        spark, sample_dir, output_dir=str(tmp_path)
    )
    holdout = tickets.filter(f"({is_training}) IS NOT TRUE").select(
        "ticket_id, satisfaction_score"
    )
    assert_matches(
        estimates.where("estimated_score BETWEEN 1 AND 5").drop("estimated_score"),
        holdout,
    )

    labelled = estimates.where("satisfaction_score BETWEEN 1 AND 5").toPandas()
    predictions = (labelled.estimated_score, median)
    rmses = [
        math.sqrt(((predicted - labelled.satisfaction_score) ** 2).mean())
        for predicted in predictions
    ]
    assert rmses[0] < 0.8 * rmses[1]
    assert list(
        read_report(spark, tmp_path, "satisfaction_estimates_quality").first()[1:]
    ) == pytest.approx(rmses)


def test_satisfaction_model_trains_on_single_ticket_and_ignores_holdout_scores(spark):
    training = {"submitted_at": "2024-10-31 23:59:59", "satisfaction_score": 4.0}
    holdout = [
        {
            "submitted_at": "2024-11-01",
            "satisfaction_score": 1.0,
            "resolution_time_hours": -5.0,
        },
        {
            "submitted_at": "2024-01-01",
            "satisfaction_score": 0.0,
            "resolution_time_hours": math.inf,
        },
        {"satisfaction_score": 2.0, "priority": "urgent"},
    ]
    for rows, expected in (([training, *holdout], 4.0), (holdout, None)):
        estimates = satisfaction.estimate_satisfaction(
            make_standardized_df(spark, "support_tickets", *rows), TRAIN_CUTOFF
        )
        assert values(estimates, "estimated_score") == [expected] * 3


def test_persona_clusters_are_compact_and_centroids_are_reported(
    spark, sample_dir, tmp_path
):
    members = (
        modelling.usage_personas(spark, sample_dir, str(tmp_path))
        .toPandas()
        .set_index("account_id")
        .sort_index()
    )
    usage = run_duckdb_statement(sample_dir, "account_features").df()
    counts = usage.pivot(
        index="account_id", columns="feature_name", values="usage_events"
    ).fillna(0)
    assert members.usage_events.to_dict() == counts.sum(axis=1).to_dict()

    profiles = counts.div(members.usage_events, axis=0)
    centroids = profiles.groupby(members.persona).mean()
    assert list(centroids.index) == [0, 1, 2, 3, 4]
    distances = ((profiles.to_numpy()[:, None] - centroids.to_numpy()) ** 2).sum(axis=2)
    assert (distances.argmin(axis=1) == members.persona).mean() > 0.97
    total_sum_of_squares = ((profiles - profiles.mean()) ** 2).sum().sum()
    assert (
        distances[range(len(members)), members.persona].sum()
        < 0.82 * total_sum_of_squares
    )

    reported = {
        row[:2]: row[2]
        for row in collect_tuples(read_report(spark, tmp_path, "persona_centres"))
    }
    assert reported == pytest.approx(
        {key: share for key, share in centroids.stack().items() if share}
    )
    sizes = collect_tuples(
        read_report(spark, tmp_path, "persona_summary"), "persona", "account_count"
    )
    assert dict(sizes) == members.persona.value_counts().to_dict()


def get_personas_by_account(spark, features: dict[str, list]) -> dict[str, int]:
    accounts = make_standardized_df(
        spark, "accounts", *[{"account_id": key} for key in features]
    )
    subscription_rows = [
        {"subscription_id": key, "account_id": key} for key in features
    ]
    usage_rows = [
        {"subscription_id": key, "feature_name": name}
        for key in features
        for name in features[key]
    ]
    subscriptions = make_standardized_df(spark, "subscriptions", *subscription_rows)
    usage = make_standardized_df(spark, "feature_usage", *usage_rows)
    return dict(
        collect_tuples(
            personas.usage_personas(accounts, subscriptions, usage).members,
            "account_id",
            "persona",
        )
    )


def test_identical_usage_profiles_get_same_persona(spark):
    assignments = get_personas_by_account(
        spark,
        {"A": ["chat", "api"], "B": ["CHAT", "api"] * 3, "C": ["board"], "D": [None]},
    )
    assert (
        assignments.keys() == {"A", "B", "C"}
        and assignments["A"] == assignments["B"] != assignments["C"]
    )


def test_recovers_five_synthetic_personas_from_600_features(spark):
    features = {f"{i % 5}-{i}": [f"main{i % 5}"] * 9 + [f"rare{i}"] for i in range(595)}
    pairs = {
        (key[0], persona)
        for key, persona in get_personas_by_account(spark, features).items()
    }
    assert len(pairs) == len({persona for _, persona in pairs}) == 5


def test_detects_rare_word_topic_in_large_vocabulary(spark):
    # The feedback text is synthetic. Each of the 20,000+ filler words is more frequent than the rare topic's words.
    filler = [
        "zz" + "".join(letters) for letters in combinations("abcdefghijklmnopqrstu", 5)
    ]
    texts = [" ".join(filler)] * 3 + [
        "der Drucker ist kaputt",
        "el Drucker y la Kaputt",
    ]
    rows = [
        {"churn_event_id": f"C-{i}", "feedback_text": text}
        for i, text in enumerate(texts)
    ]
    topics_df = topics.feedback_topics(
        make_standardized_df(spark, "churn_events", *rows), count=2
    )
    assert collect_tuples(topics_df, "comments", "typical_words")[1] == (
        2,
        "drucker, kaputt",
    )


def test_recovers_synthetic_topics_and_preserves_refund_totals(spark):
    # The feedback text is synthetic.
    keywords = {
        "pricing": ["invoice", "expensive", "fees", "quote"],
        "support": ["ticket", "slow", "agent", "reply"],
    }
    comments = [
        (reason, " and the ".join(words))
        for reason in keywords
        for words in combinations(keywords[reason], 3)
    ]
    rows = [
        {
            "churn_event_id": f"C-{i}",
            "reason_code": reason,
            "feedback_text": text,
            "refund_amount_usd": 1.5,
        }
        for i, (reason, text) in enumerate([*comments * 10, (None, "🙂")])
    ]
    events = make_standardized_df(
        spark, "churn_events", *rows, rows[0], {"churn_event_id": "silent"}
    )
    topic_rows = topics.feedback_topics(events, count=2, words_shown=4).collect()
    summary = {
        row.leading_reason: (row.comments, row.total_refund, row.leading_reason_pct)
        for row in topic_rows
    }
    assert summary == {
        "pricing": (40, 60, 100),
        "support": (40, 60, 100),
        None: (1, 1.5, None),
    }
    assert all(
        set(row.typical_words.split(", ")) == set(keywords[row.leading_reason])
        for row in topic_rows[:2]
    )
