"""Text classification of exit feedback, to suggest a churn reason where none was logged."""

from datetime import date

from pyspark.ml import Pipeline
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from churnloom.functions.bins import label_position
from churnloom.functions.text import words
from churnloom.schemas import KNOWN_REASONS

# Feature hashing bounds the model size regardless of vocabulary size.
_NUM_HASH_FEATURES = 2**16


def _has_known_reason() -> Column:
    return F.col("reason_code").isin(*KNOWN_REASONS)


def suggest_reasons(events: DataFrame, train_before: date) -> DataFrame:
    """Return a naive Bayes ``predicted_reason`` for every comment outside the training set.

    The training set is the comments with a known reason dated before ``train_before``; if it is empty, the
    predictions are null. Pass standardized events, in which a missing comment is still null.
    """
    # Uppercasing first also case-folds characters such as the German sharp s.
    comments = events.dropna(subset="feedback_text").withColumn(
        "words", words(F.upper("feedback_text"), 2)
    )
    is_training = (
        _has_known_reason() & (F.col("churn_date") < train_before)
    ).eqNullSafe(True)
    train_df = comments.filter(is_training)
    scoring_df = comments.filter(~is_training)

    reasons = sorted(
        row.reason_code for row in train_df.select("reason_code").distinct().collect()
    )
    if not reasons:
        return scoring_df.select(
            "churn_event_id",
            "reason_code",
            F.lit(None).cast("string").alias("predicted_reason"),
        )
    vectorizer = HashingTF(
        inputCol="words",
        outputCol="features",
        numFeatures=_NUM_HASH_FEATURES,
        binary=True,
    )
    labeled_df = train_df.withColumn(
        "label", label_position(F.col("reason_code"), reasons) - 1
    )
    model = Pipeline(stages=[vectorizer, NaiveBayes(smoothing=0.1)]).fit(labeled_df)
    predicted = F.lit(reasons)[F.col("prediction").cast("int")]
    return model.transform(scoring_df).select(
        "churn_event_id", "reason_code", predicted.alias("predicted_reason")
    )


def suggestion_accuracy(suggestions: DataFrame) -> DataFrame:
    """Return one row with the count and prediction accuracy of holdout comments that have a known reason."""
    is_correct = F.col("predicted_reason") == F.col("reason_code")
    return suggestions.filter(_has_known_reason()).agg(
        F.count("*").alias("held_back_rows"),
        F.avg(is_correct.cast("int")).alias("accuracy"),
    )
