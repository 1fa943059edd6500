"""Model training and scoring. Predictive models run as backtests so that they can be evaluated."""

import logging
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession

from churnloom.models import (
    lifetime,
    odds,
    personas,
    plan_states,
    prediction,
    reasons,
    satisfaction,
    topics,
    workload,
)
from churnloom.operators.lifecycle import account_lifetimes
from churnloom.operators.master import ColumnGroup
from churnloom.plans.inputs import (
    AS_OF,
    build_master_view,
    resolve_output_folder,
    load_standardized_tables,
)
from churnloom.schemas import SOURCE_TABLES
from churnloom.sources.literals import create_literal_df
from churnloom.sources.outputs import OutputFolder

log = logging.getLogger(__name__)

# Number of most recent months held out from training to evaluate the text and satisfaction models.
HOLDOUT_MONTHS = 4


def _get_holdout_start(as_of: date) -> date:
    return prediction.months_before(as_of - timedelta(1), HOLDOUT_MONTHS) + timedelta(1)


def _write_model_metrics(folder: OutputFolder, name: str, metrics: DataFrame) -> None:
    """Write and log a single-row DataFrame of model evaluation metrics."""
    log.info("%s: %s", name, folder.write(name, metrics).first().asDict())


def _train_churn_model(
    spark: SparkSession, data_dir: str, as_of: date, cutoff: date | None = None
) -> tuple[prediction.ChurnModel, DataFrame]:
    """Train a point-in-time churn model and return it with the accounts paying at ``cutoff``.

    ``cutoff`` defaults to the day before ``as_of``.
    """
    tables = dict(
        zip(
            SOURCE_TABLES,
            load_standardized_tables(spark, data_dir, *SOURCE_TABLES),
            strict=True,
        )
    )
    last_day = as_of - timedelta(1)
    return prediction.train_at_cutoff(tables, cutoff or last_day, last_day)


def churn_prediction(
    spark: SparkSession,
    data_dir: str,
    as_of: date = AS_OF,
    output_dir: str | None = None,
) -> DataFrame:
    """Backtest the churn model on accounts paying six months ago; return probabilities and actual outcomes."""
    cutoff = prediction.months_before(as_of - timedelta(1), prediction.HORIZON_MONTHS)
    model, accounts = _train_churn_model(spark, data_dir, as_of, cutoff)
    folder = resolve_output_folder(spark, output_dir, "parquet")
    scores = model.score(accounts).select(
        "account_id", "churned_later", "churn_probability"
    )
    stored_scores = folder.write("churn_prediction", scores)
    roc_auc = create_literal_df(
        spark, [(prediction.area_under_roc(stored_scores),)], "area_under_roc double"
    )
    _write_model_metrics(folder, "churn_prediction_quality", roc_auc)
    return stored_scores


def churn_score_explanations(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF, cutoff: date | None = None
) -> DataFrame:
    """Return the three factors that most increase each at-risk account's current churn probability.

    Probabilities match :func:`current_churn_risk` unless ``cutoff`` selects an earlier scoring date.
    """
    model, accounts = _train_churn_model(spark, data_dir, as_of, cutoff)
    scoring_input = accounts.withColumnRenamed("cutoff", "scored_on")
    return model.explain(
        scoring_input, keep=["account_id", "account_name", "scored_on", "mrr"]
    )


def current_churn_risk(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Return the six-month churn probability and MRR at risk for each currently paying account."""
    model, accounts = _train_churn_model(spark, data_dir, as_of)
    return model.score(accounts).select("account_id", "mrr", "churn_probability")


def churn_odds_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the effects of plan, plan changes, renewal, engagement and support on the odds of churn."""
    return odds.churn_odds(
        build_master_view(spark, data_dir, ColumnGroup.ENGAGEMENT | ColumnGroup.SUPPORT)
    )


def lifetime_model(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Estimate the typical customer lifetime per referral channel with a censored Weibull model."""
    lifetimes = account_lifetimes(
        *load_standardized_tables(spark, data_dir, "accounts", "churn_events"), as_of
    )
    return lifetime.fit_weibull_lifetimes(lifetimes, "referral_source")


def plan_state_forecast(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Forecast monthly account counts per plan state, including lapsed, for the next 24 months."""
    return plan_states.plan_state_forecast(
        *load_standardized_tables(spark, data_dir, "subscriptions"), as_of
    )


def support_forecast(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Backtest the daily ticket forecast per priority against actuals for the last four weeks."""
    forecast_start = as_of - timedelta(workload.FORECAST_DAYS)
    return workload.support_forecast(
        *load_standardized_tables(spark, data_dir, "support_tickets"), forecast_start
    )


def unknown_reason_classifier(
    spark: SparkSession,
    data_dir: str,
    as_of: date = AS_OF,
    output_dir: str | None = None,
) -> DataFrame:
    """Predict the churn reason from exit feedback for events that are in the holdout period or lack a reason."""
    suggestions = reasons.suggest_reasons(
        *load_standardized_tables(spark, data_dir, "churn_events"),
        _get_holdout_start(as_of)
    )
    folder = resolve_output_folder(spark, output_dir, "parquet")
    stored_suggestions = folder.write("suggested_reasons", suggestions)
    _write_model_metrics(
        folder,
        "suggested_reasons_quality",
        reasons.suggestion_accuracy(stored_suggestions),
    )
    return stored_suggestions


def satisfaction_estimates(
    spark: SparkSession,
    data_dir: str,
    as_of: date = AS_OF,
    output_dir: str | None = None,
) -> DataFrame:
    """Estimate satisfaction from handling metrics for tickets that are in the holdout period or lack a score."""
    (tickets,) = load_standardized_tables(spark, data_dir, "support_tickets")
    holdout_start = _get_holdout_start(as_of)
    estimates = satisfaction.estimate_satisfaction(tickets, holdout_start)
    error_metrics = satisfaction.evaluate_estimates(estimates, tickets, holdout_start)
    _write_model_metrics(
        resolve_output_folder(spark, output_dir, "parquet"),
        "satisfaction_estimates_quality",
        error_metrics,
    )
    return estimates


def usage_personas(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, seed: int = 0
) -> DataFrame:
    """Cluster accounts into five personas by feature mix, and write each persona's centroid, size and churn."""
    tables = load_standardized_tables(
        spark, data_dir, "accounts", "subscriptions", "feature_usage"
    )
    clusters = personas.usage_personas(*tables, seed=seed)
    reports = {
        "persona_summary": lambda: clusters.summary,
        "persona_centres": lambda: clusters.centres,
    }
    resolve_output_folder(spark, output_dir, "parquet").build_all(reports)
    return clusters.members


def feedback_topics(spark: SparkSession, data_dir: str, seed: int = 0) -> DataFrame:
    """Extract topics from exit feedback, with each topic's top terms and associated refunds."""
    return topics.feedback_topics(
        *load_standardized_tables(spark, data_dir, "churn_events"), seed=seed
    )
