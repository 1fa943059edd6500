"""Imputation of satisfaction scores from ticket handling features, to improve on the global median."""

import math
from datetime import date

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from churnloom.functions.numeric import coalesce_zero
from churnloom.operators.quantiles import compute_exact_quantile
from churnloom.schemas import PRIORITIES, SATISFACTION_RANGE

# Just enough regularization to handle constant predictors and collinear ones that sum to one.
_RIDGE_PENALTY = 1e-3


def _is_scored() -> Column:
    return F.col("satisfaction_score").between(*SATISFACTION_RANGE)


def _is_training(train_before: date) -> Column:
    return (_is_scored() & (F.to_date("submitted_at") < train_before)).eqNullSafe(True)


def _ticket_handling_features() -> list[Column]:
    durations = [F.col("first_response_time_minutes"), F.col("resolution_time_hours")]
    flags = [
        F.col("escalation_flag"),
        *[F.col("priority") == priority for priority in PRIORITIES],
    ]
    log_durations = [
        F.when((duration >= 0) & (duration < math.inf), F.log1p(duration))
        for duration in durations
    ]
    return log_durations + [flag.cast("double") for flag in flags]


def estimate_satisfaction(tickets: DataFrame, train_before: date) -> DataFrame:
    """Return a linear regression ``estimated_score`` for every ticket outside the training set.

    The training set is the tickets with a valid score submitted before ``train_before``; if it is empty, the
    estimates are null. A null predictor is imputed with its training mean.
    """
    train_df = tickets.filter(_is_training(train_before))
    scoring_df = tickets.filter(~_is_training(train_before))
    predictors = _ticket_handling_features()
    train_count, *means = train_df.agg(F.count("*"), *map(F.avg, predictors)).first()

    estimate = F.lit(None).cast("double")
    if train_count:
        centred = [
            coalesce_zero(predictor - mean)
            for predictor, mean in zip(predictors, means, strict=True)
        ]
        regression = LinearRegression(
            labelCol="satisfaction_score", solver="normal", regParam=_RIDGE_PENALTY
        )
        model = regression.fit(
            train_df.withColumn("features", array_to_vector(F.array(*centred)))
        )
        weights = model.coefficients.toArray().tolist()
        effects = [term * weight for term, weight in zip(centred, weights, strict=True)]
        min_score, max_score = map(F.lit, SATISFACTION_RANGE)
        estimate = F.greatest(
            min_score, F.least(max_score, sum(effects, F.lit(model.intercept)))
        )
    return scoring_df.select(
        "ticket_id", "satisfaction_score", estimate.alias("estimated_score")
    )


def evaluate_estimates(
    estimates: DataFrame, tickets: DataFrame, train_before: date
) -> DataFrame:
    """Return one row with the holdout RMSE of the estimates and of the training median baseline."""
    median = compute_exact_quantile(
        tickets.filter(_is_training(train_before)), "satisfaction_score", 0.5
    )

    def rmse(prediction: Column) -> Column:
        return F.sqrt(F.avg((prediction - F.col("satisfaction_score")) ** 2))

    return estimates.filter(_is_scored()).agg(
        F.count("*").alias("held_back_rows"),
        rmse(F.col("estimated_score")).alias("model_rmse"),
        rmse(F.lit(median).cast("double")).alias("median_rmse"),
    )
