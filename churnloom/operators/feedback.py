"""Term frequency analysis of cancellation feedback."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from churnloom.functions.text import words
from churnloom.operators.joins import join_group_stats
from churnloom.sources.scratch import materialize


def _exact_product(left: str, right: str) -> Column:
    return F.col(left).cast("decimal(19)") * F.col(right)


def feedback_terms(events: DataFrame, top_n: int = 20) -> DataFrame:
    """Return the ``top_n`` words per churn reason, ranked by observed minus expected comment count.

    Expects standardized events, in which missing feedback is still null.
    """
    tokens = events.dropna(subset="reason_code").select(
        "reason_code",
        F.posexplode(F.array_distinct(words(F.col("feedback_text")))).alias(
            "place", "word"
        ),
    )
    # Each comment has exactly one token at position 0, so counting those gives comment totals in the same pass.
    counts = materialize(
        tokens.groupBy("reason_code", "word").agg(
            F.count("*").alias("comments"),
            F.count_if(F.col("place") == 0).alias("comments_begun"),
        ),
        "word-counts",
    )
    reason_totals = counts.groupBy("reason_code").agg(
        F.sum("comments_begun").alias("reason_comments")
    )
    word_totals = counts.groupBy("word").agg(F.sum("comments").alias("word_comments"))
    term_stats = join_group_stats(
        counts.join(word_totals, "word"), reason_totals, "reason_code"
    )
    term_stats = term_stats.withColumn(
        "all_comments", counts.agg(F.sum("comments_begun")).scalar()
    )
    # Scale the excess by the total comment count so that ranking uses integer arithmetic and ties are exact.
    observed = _exact_product("comments", "all_comments")
    expected = _exact_product("reason_comments", "word_comments")
    rank_window = Window.partitionBy("reason_code").orderBy(
        F.desc("scaled_excess"), "word"
    )
    ranked = term_stats.withColumn("scaled_excess", observed - expected).select(
        "reason_code",
        "word",
        "comments",
        (F.col("scaled_excess").cast("double") / F.col("all_comments")).alias("excess"),
        F.row_number().over(rank_window).alias("word_rank"),
    )
    return ranked.filter(F.col("word_rank") <= top_n)
