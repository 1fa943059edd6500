from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from churnloom.llm import neighbours
from churnloom.llm.forest import Forest
from churnloom.llm.neighbours import nearest_neighbours
from churnloom.llm.queries import embedding_neighbours, read_corpus_table
from churnloom.sources.literals import create_literal_df
from tests.helpers import assert_same_rows, collect_tuples
from tests.llm.corpus import with_conflicting_columns

EMBEDDINGS_SCHEMA = "vec_id long, embedding array<float>"


def brute_force_knn(vectors: dict[int, np.ndarray], k: int = 20) -> list[tuple]:
    ids = np.array(list(vectors))
    matrix = np.array(list(vectors.values()), np.float32).astype(float)
    rows = []
    for query_id, vector in zip(ids.tolist(), matrix, strict=True):
        if query_id % 20 == 0:
            scores = (matrix * vector).sum(axis=1)
            top_indices = [
                idx
                for idx in np.lexsort((ids, -scores))[: k + 1]
                if ids[idx] != query_id
            ][:k]
            rows += [
                (query_id, rank, int(ids[idx]), float(scores[idx]))
                for rank, idx in enumerate(top_indices, start=1)
            ]
    return rows


def search(spark, vectors: dict[int, np.ndarray], **search_options) -> list[tuple]:
    embeddings_df = create_literal_df(
        spark,
        [(vec_id, vector.tolist()) for vec_id, vector in vectors.items()],
        EMBEDDINGS_SCHEMA,
    )
    return collect_tuples(
        nearest_neighbours(
            embeddings_df,
            embeddings_df.filter(F.col("vec_id") % 20 == 0),
            **search_options,
        )
    )


def assert_recall(actual: list[tuple], vectors: dict[int, np.ndarray]) -> None:
    expected = {
        (query_id, neighbour_id): score
        for query_id, _, neighbour_id, score in brute_force_knn(vectors)
    }
    hits = {
        (query_id, neighbour_id): score
        for query_id, _, neighbour_id, score in actual
        if (query_id, neighbour_id) in expected
    }
    assert len(actual) == len(expected) and len(hits) >= 0.9 * len(expected)
    assert hits == pytest.approx({pair: expected[pair] for pair in hits}, rel=1e-12)
    rankings = defaultdict(list)
    for query_id, _, neighbour_id, score in sorted(actual):
        rankings[query_id].append((-score, neighbour_id))
    assert all(ranking == sorted(set(ranking)) for ranking in rankings.values())


def test_search_order_starts_at_query_leaves_and_visits_each_leaf_once():
    points = np.random.default_rng(0).normal(size=(100, 8))
    points /= np.linalg.norm(points, axis=1, keepdims=True)
    forest = Forest.fit(points[1:], radius=1.0, trees=3, depth=6, seed=0)
    order = list(forest.search_order(5 * points[0]))
    assert sorted(order) == list(range(3 * 2**6))
    assert order[:3] == forest.leaves(points)[0].tolist()


def test_recall_on_sample_embeddings(spark, large_dir):
    vectors = dict(
        collect_tuples(
            read_corpus_table(spark, large_dir, "embeddings"), "vec_id", "embedding"
        )
    )
    assert_recall(collect_tuples(embedding_neighbours(spark, large_dir)), vectors)


def test_recall_when_norms_differ_widely(spark):
    rng = np.random.default_rng(1)
    vectors = dict(
        enumerate(
            rng.normal(size=(4000, 12)) * rng.lognormal(sigma=0.7, size=(4000, 1))
        )
    )
    assert_recall(search(spark, vectors), vectors)


def test_exhaustive_search_in_small_blocks_is_exact_with_ties_and_duplicates(
    spark, many_partitions, monkeypatch
):
    monkeypatch.setattr(neighbours, "_BLOCK_VALUES", 40)
    points = np.random.default_rng(2).integers(1, 5, size=(600, 4)) * [1.0, -1, 1, -1]
    points[::3] = points[0]
    vectors = dict(enumerate(points))
    assert_same_rows(
        search(spark, vectors, probes=10**6, trees=2), brute_force_knn(vectors)
    )


def test_samples_requested_number_of_distinct_vectors_despite_duplicates(spark):
    vectors_df = spark.range(20_000).select(
        F.array(F.least("id", F.lit(2000)).cast("float")).alias("vector")
    )
    lowest_hash_rows = vectors_df.distinct().orderBy(F.xxhash64("vector")).take(300)
    assert neighbours._sample_vectors(vectors_df, 300).tolist() == [
        row.vector for row in lowest_hash_rows
    ]


def test_search_expands_when_query_has_too_few_candidates(spark):
    vectors = dict(enumerate(np.random.default_rng(3).normal(size=(100, 6))))
    assert len(search(spark, vectors, probes=2, leaf_size=2)) == 5 * 20


def test_ignores_invalid_rows(spark):
    valid_rows = [
        (0, [1.0, 0.0]),
        (0, [1.0, 0.0]),
        (1, [2.0, 1.0]),
        (1, [3.0, 1.0]),
        (-20, [-1.0, 4.0]),
        (2, [2.0, 9.0]),
    ]
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [float("nan"), 1.0],
        [float("inf"), 1.0],
        [1.0, 1.0, 1.0],
    ]
    rows = (
        valid_rows
        + [(20 * i, vector) for i, vector in enumerate(invalid_vectors, start=1)]
        + [(None, [1.0, 1.0])]
    )
    embeddings_df = with_conflicting_columns(
        create_literal_df(spark, rows, EMBEDDINGS_SCHEMA)
    ).withColumn("id", F.lit("mine"))
    neighbours_df = nearest_neighbours(
        embeddings_df, embeddings_df.filter(F.col("vec_id") % 20 == 0)
    )
    expected = [(-20, 1, 2, 34.0), (-20, 2, 1, 2.0), (-20, 3, 0, -1.0)]
    expected += [(0, 1, 1, 2.0), (0, 2, 2, 2.0), (0, 3, -20, -1.0)]
    assert sorted(collect_tuples(neighbours_df)) == expected
    assert nearest_neighbours(embeddings_df, embeddings_df.limit(0)).isEmpty()
