import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from churnloom.llm.quality import (
    STATISTICS,
    Gaussian,
    fit_quality,
    score_quality,
    text_statistics,
)
from churnloom.llm.queries import quality_scores, read_corpus_table
from churnloom.sources.literals import create_literal_df
from tests.helpers import collect_tuples, values
from tests.llm.corpus import (
    assert_columns_preserved,
    documents,
    make_edge_case_documents,
    prose,
    with_conflicting_columns,
    write_folder,
)

EXAMPLES_SCHEMA = "statistics array<double>, quality int"


def junk(seed: int) -> str:
    # Generate synthetic low-quality text using one of three corruption patterns.
    words = prose(seed, 60 + seed % 90).split()
    return [
        "!! ".join(words).upper(),
        " ### ".join(words),
        " ".join(sorted(words[:4] * 30)),
    ][seed % 3]


def test_log_density_with_cached_factor_matches_closed_form():
    rng = np.random.default_rng(0)
    points = rng.normal(size=(50, 4))
    mean = rng.normal(size=4)
    covariance = np.cov(rng.normal(size=(4, 9)))
    squared_distances = np.einsum(
        "ij,jk,ik->i", points - mean, np.linalg.inv(covariance), points - mean
    )
    expected = -(squared_distances + np.linalg.slogdet(covariance)[1]) / 2
    assert Gaussian.of(mean, covariance).log_density(points) == pytest.approx(expected)


def test_separates_classes_with_equal_means_by_variance(spark):
    rng = np.random.default_rng(1)
    positives, negatives = (
        rng.normal(scale=scale, size=(400, len(STATISTICS))) for scale in (1, 4)
    )
    examples = [
        (row.tolist(), label)
        for label, rows in ((1, positives), (0, negatives))
        for row in rows[:300]
    ]
    model = fit_quality(
        create_literal_df(spark, examples, EXAMPLES_SCHEMA).repartition(5)
    )
    assert model.good.mean == pytest.approx(positives[:300].mean(axis=0))
    assert (model.probability(positives[300:]) > 0.5).mean() > 0.95
    assert (model.probability(negatives[300:]) < 0.5).mean() > 0.95


@pytest.mark.parametrize(
    ("labels", "expected"),
    [([], 0.5), ([1, 1, None, 7], 0.75), ([0], 1 / 3), ([0, 1], 0.5)],
)
def test_uninformative_features_yield_smoothed_prior(spark, labels, expected):
    model = fit_quality(
        create_literal_df(
            spark,
            [([0.0] * len(STATISTICS), label) for label in labels],
            EXAMPLES_SCHEMA,
        )
    )
    assert model.probability(np.ones((1, len(STATISTICS)))) == pytest.approx([expected])


def test_unseen_junk_scores_low_and_edge_case_rows_get_valid_scores(spark):
    labelled_rows = [(prose(seed, 30 + 7 * seed), 1) for seed in range(60)] + [
        (junk(seed), 0) for seed in range(30)
    ]
    train_df = create_literal_df(spark, labelled_rows, "text string, quality int")
    model = fit_quality(train_df.withColumn("statistics", text_statistics()))
    test_df = documents(
        spark,
        [(seed, prose(seed) if seed % 2 else junk(seed)) for seed in range(100, 130)],
    )
    assert all(
        (score > 0.7) == doc_id % 2
        for doc_id, score in collect_tuples(
            score_quality(test_df, model), "doc_id", "score"
        )
    )

    edge_case_df = with_conflicting_columns(make_edge_case_documents(spark)).withColumn(
        "score", F.lit("mine")
    )
    scored_df = score_quality(edge_case_df, model)
    assert_columns_preserved(scored_df, edge_case_df, "score")
    scores = collect_tuples(scored_df, "doc_id", "score")
    assert len(scores) == edge_case_df.count() and all(
        0 <= score <= 1 for _, score in scores
    )
    assert dict(scores)[0] == dict(scores)[1]


def test_predicts_held_out_labels_without_leakage(spark, sample_dir, tmp_path):
    labels_df = read_corpus_table(spark, sample_dir, "labels")
    rows_by_id = {
        row.doc_id: row for row in quality_scores(spark, sample_dir).collect()
    }
    assert all(
        row.held_out == (zlib.crc32(str(doc_id).encode()) % 4 == 2)
        for doc_id, row in rows_by_id.items()
    )
    assert all(row.predicted == (row.score >= 0.7) for row in rows_by_id.values())
    is_correct = [
        rows_by_id[doc_id].predicted == label
        for doc_id, label in collect_tuples(labels_df, "doc_id", "quality")
        if rows_by_id[doc_id].held_out
    ]
    assert np.mean(is_correct) > 0.97

    is_held_out = F.col("doc_id").isin(
        [doc_id for doc_id, row in rows_by_id.items() if row.held_out]
    )
    flipped_df = labels_df.withColumn(
        "quality", F.when(is_held_out, 1 - F.col("quality")).otherwise(F.col("quality"))
    )
    data_dir = write_folder(
        tmp_path,
        labels=flipped_df,
        documents=read_corpus_table(spark, sample_dir, "documents"),
    )
    retrained_scores = dict(
        collect_tuples(quality_scores(spark, data_dir), "doc_id", "score")
    )
    assert retrained_scores == pytest.approx(
        {doc_id: row.score for doc_id, row in rows_by_id.items()}
    )
