"""Topic clustering of exit feedback, using spherical k-means over the words of every comment."""

from collections.abc import Sequence

from pyspark.ml.feature import StopWordsRemover
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from churnloom.functions.numeric import exact_sum, percent, rounded
from churnloom.functions.text import words
from churnloom.models.clustering import assign_clusters, build_sparse_vectors
from churnloom.operators.joins import join_group_stats
from churnloom.sources.scratch import materialize

# Languages whose stop words are removed.
LANGUAGES = ("english", "german", "french", "spanish", "portuguese", "italian", "dutch")


def _compute_word_idf(comments: DataFrame, languages: Sequence[str]) -> DataFrame:
    """Return one row per comment and distinct non-stop word, with its inverse document frequency as ``rarity``."""
    stop_words = " ".join(
        word
        for language in languages
        for word in StopWordsRemover.loadDefaultStopWords(language)
    )
    stop_words_df = comments.sparkSession.range(1).select(
        F.explode(F.split(F.lit(stop_words), " ")).alias("word")
    )
    tokens = comments.select("comment", F.explode("words").alias("word")).join(
        F.broadcast(stop_words_df), "word", "left_anti"
    )
    idf = tokens.groupBy("word").agg(
        F.log1p(comments.count() / F.count("*")).alias("rarity")
    )
    return join_group_stats(tokens, materialize(idf, "rarities"), "word")


def _get_top_topic_words(
    tokens: DataFrame, assignments: DataFrame, words_shown: int
) -> DataFrame:
    counts = (
        tokens.join(assignments, "comment").groupBy("topic", "word", "rarity").count()
    )
    rank_window = Window.partitionBy("topic").orderBy(
        (F.col("count") * F.col("rarity")).desc(), "word"
    )
    top_words = counts.withColumn("place", F.row_number().over(rank_window)).filter(
        F.col("place") <= words_shown
    )
    sorted_words = F.sort_array(F.collect_list(F.struct("place", "word")))["word"]
    return top_words.groupBy("topic").agg(
        F.array_join(sorted_words, ", ").alias("typical_words")
    )


def feedback_topics(
    events: DataFrame,
    count: int = 12,
    words_shown: int = 8,
    languages: Sequence[str] = LANGUAGES,
    restarts: int = 4,
    seed: int = 0,
) -> DataFrame:
    """Return one row per topic with its top words, comment count, refunds and most frequent logged reason.

    Each distinct comment is assigned to one topic. Comments containing only stop words are grouped under a null
    topic. Pass standardized events, in which a missing comment is still null.
    """
    feedback = events.dropna(subset="feedback_text").distinct()
    distinct_words = F.array_distinct(words(F.col("feedback_text"))).alias("words")
    comment_id = F.monotonically_increasing_id().alias("comment")
    comments = materialize(
        feedback.select(comment_id, "reason_code", "refund_amount_usd", distinct_words),
        "comments",
    )
    tokens = materialize(_compute_word_idf(comments, languages), "words")
    vectors = build_sparse_vectors(tokens, "comment", "word", "rarity")
    assignments = materialize(
        assign_clusters(vectors, "topic", count, restarts, seed, "cosine"), "topics"
    )

    by_reason = (
        comments.join(assignments, "comment", "left")
        .groupBy("topic", "reason_code")
        .agg(
            F.count("*").alias("comments"),
            exact_sum("refund_amount_usd").alias("refunds"),
        )
    )
    top_reason = F.min(
        F.when(
            F.isnotnull("reason_code"),
            F.struct(-F.col("comments"), "reason_code", "comments"),
        )
    )
    topic_stats = by_reason.groupBy("topic").agg(
        F.sum("comments").alias("comments"),
        rounded(exact_sum("refunds")).alias("total_refund"),
        rounded(exact_sum("refunds") / F.sum("comments")).alias("refund_per_comment"),
        top_reason.reason_code.alias("leading_reason"),
        percent(top_reason.comments, F.sum("comments")).alias("leading_reason_pct"),
    )
    summary = _get_top_topic_words(tokens, assignments, words_shown).join(
        topic_stats, "topic", "right"
    )
    return summary.orderBy(F.desc("comments"), "topic")
