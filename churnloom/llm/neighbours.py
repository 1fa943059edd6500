"""Approximate nearest neighbour search by inner product, using a random-projection forest and exact reranking.

Each vector is indexed by its leaf in every tree. Each query probes the first leaves in its priority queue and is
joined to their vectors. The join key is the *cell*, a subtree of neighbouring leaves, so a query is shuffled once
per cell rather than once per leaf. Cells with too many vectors or queries are split into tiles.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from itertools import groupby, islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, GroupedData, PandasCogroupedOps, Window
from pyspark.sql import functions as F

from churnloom.llm.forest import Forest
from churnloom.operators.joins import shuffle_partitions, join_group_stats
from churnloom.sources.literals import create_literal_df
from churnloom.sources.scratch import materialize

NEIGHBOURS_SCHEMA = "query_id long, rank int, vec_id long, score double"

# Maximum number of vector components in one side of a tile or in the forest's training sample: 8 MB each.
_BLOCK_VALUES = 2**20
# The sampling rate is based on an approximate count, so oversample and then limit to the requested size.
_DRAWN_PER_KEPT, _SPARE_DRAWS = 1.2, 100


def _to_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    values = pc.list_flatten(vectors).to_numpy()
    return np.ascontiguousarray(values, np.float64).reshape(len(vectors), -1)


def _squared_norm() -> Column:
    return F.aggregate("vector", F.lit(0.0), lambda acc, x: acc + x.cast("double") * x)


def _clean_vectors(vectors: DataFrame, key: str, vector: str) -> DataFrame:
    rows = vectors.select(
        F.col(key).cast("long").alias("id"), F.col(vector).alias("vector")
    )
    valid = rows.dropna().where(
        _squared_norm().between(np.finfo(float).tiny, np.finfo(float).max)
    )
    # Checking for duplicate ids first usually avoids shuffling all the vectors.
    if rows.groupBy("id").count().where(F.col("count") > 1).isEmpty():
        return valid
    return valid.groupBy("id").agg(F.min("vector").alias("vector"))


def _limit_duplicates(rows: DataFrame, keep: int) -> DataFrame:
    """Materialize the rows with the ``keep`` smallest ids per distinct vector. Only frequent vectors are shuffled."""
    hashed = materialize(rows.withColumn("digest", F.xxhash64("vector")), "vectors")
    frequent = hashed.groupBy("digest").count().where(F.col("count") > keep)
    if frequent.isEmpty():
        return hashed.select(rows.columns)
    with_counts = join_group_stats(
        hashed, materialize(frequent, "common"), "digest", how="left", spread_by=["id"]
    )
    duplicate_rank = F.row_number().over(Window.partitionBy("vector").orderBy("id"))
    capped = (
        with_counts.where(F.isnotnull("count"))
        .withColumn("copy", duplicate_rank)
        .where(F.col("copy") <= keep)
    )
    infrequent = with_counts.where(F.isnull("count"))
    return materialize(
        infrequent.select(rows.columns).union(capped.select(rows.columns)), "vectors"
    )


def _sample_vectors(rows: DataFrame, size: int) -> np.ndarray:
    """Sample up to ``size`` distinct vectors with the smallest hashes, filtering out most others during the scan."""
    unit_hash = F.xxhash64("vector") / 2.0**64 + 0.5
    num_distinct = rows.agg(F.approx_count_distinct(unit_hash, rsd=0.03)).first()[0]
    sampled = (
        rows.where(unit_hash <= (_DRAWN_PER_KEPT * size + _SPARE_DRAWS) / num_distinct)
        .select("vector")
        .distinct()
    )
    return _to_matrix(sampled.orderBy(unit_hash).limit(size).toArrow()["vector"])


def _rerank(queries: pa.Table, candidates: pa.Table, k: int) -> pa.Table:
    """Return the top ``k`` candidates for each query in a tile, considering only the leaves that the query probes."""
    query_ids = queries["id"].to_numpy()
    candidate_ids = candidates["id"].to_numpy()
    probed_leaves = pc.list_flatten(queries["leaves"]).to_numpy()
    candidate_leaves = candidates["leaf"].to_numpy()
    query_indices = pc.list_parent_indices(queries["leaves"]).to_numpy()
    probe_order = np.argsort(probed_leaves)
    candidate_order = np.argsort(candidate_leaves)
    leaves = np.intersect1d(probed_leaves, candidate_leaves)
    sorted_leaves = (probed_leaves[probe_order], candidate_leaves[candidate_order])
    ranges = [
        np.searchsorted(leaf_ids, leaves, side)
        for leaf_ids in sorted_leaves
        for side in ("left", "right")
    ]

    top_scores = np.full((len(queries), k), -np.inf)
    hits = [(np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0))]
    if len(leaves):
        query_vectors = _to_matrix(queries["vector"])
        candidate_vectors = _to_matrix(candidates["vector"])
    for probe_start, probe_end, candidate_start, candidate_end in zip(
        *ranges, strict=True
    ):
        columns = candidate_order[candidate_start:candidate_end]
        batch_size = max(1, _BLOCK_VALUES // len(columns))
        for start in range(probe_start, probe_end, batch_size):
            rows = query_indices[
                probe_order[start : min(start + batch_size, probe_end)]
            ]
            # Unlike matmul, einsum uses the same summation order for every pair, so identical vectors tie exactly.
            scores = np.einsum(
                "qd,md->qm", query_vectors[rows], candidate_vectors[columns]
            )
            scores[query_ids[rows, None] == candidate_ids[columns]] = -np.inf
            top_scores[rows] = np.partition(
                np.hstack([top_scores[rows], scores]), -k, axis=1
            )[:, -k:]
            row, column = np.nonzero(
                (scores >= top_scores[rows, :1]) & (scores > -np.inf)
            )
            hits.append(
                (rows[row], candidate_ids[columns[column]], scores[row, column])
            )

    rows, ids, scores = map(np.concatenate, zip(*hits, strict=True))
    order = np.flatnonzero(scores >= top_scores[rows, 0])
    order = order[np.lexsort((ids[order], -scores[order], rows[order]))]
    order = order[np.arange(len(order)) - np.searchsorted(rows[order], rows[order]) < k]
    neighbours = pa.StructArray.from_arrays(
        [-scores[order], ids[order]], ["distance", "vec_id"]
    )
    offsets = np.searchsorted(rows[order], np.arange(len(queries) + 1)).astype(np.int32)
    return pa.table(
        {"id": query_ids, "found": pa.ListArray.from_arrays(offsets, neighbours)}
    )


@dataclass(frozen=True)
class VectorIndex:
    """A forest and the materialized ``entries`` (id, vector, leaves) that can appear in a top-``k`` result."""

    forest: Forest
    entries: DataFrame
    size: int
    dimension: int
    k: int

    @classmethod
    def build(
        cls, rows: DataFrame, k: int, trees: int, leaf_size: int, seed: int
    ) -> "VectorIndex | None":
        # Ties break on the smaller id, so only the first k + 1 identical vectors are needed (one may be the query).
        candidates = _limit_duplicates(rows, k + 1)
        by_dimension = candidates.groupBy(F.size("vector").alias("dimension"))
        dimension_stats = by_dimension.agg(
            F.count("*").alias("size"), F.sqrt(F.max(_squared_norm())).alias("radius")
        )
        stats = dimension_stats.orderBy(F.desc("size"), "dimension").first()
        if stats is None:
            return None
        candidates = candidates.where(F.size("vector") == stats.dimension)
        depth = max(1, ((stats.size - 1) // leaf_size).bit_length())
        forest = Forest.fit(
            _sample_vectors(candidates, 1 + _BLOCK_VALUES // stats.dimension),
            stats.radius,
            trees,
            depth,
            seed,
        )

        def assign_leaves(vectors: pa.Array) -> pa.Array:
            return pa.array(list(forest.leaves(_to_matrix(vectors))))

        entries = materialize(
            candidates.withColumn(
                "leaves", F.arrow_udf(assign_leaves, "array<long>")("vector")
            ),
            "index",
        )
        return cls(forest, entries, stats.size, stats.dimension, k)

    def probes_for(self, queries: DataFrame, recall: float, sample_queries: int) -> int:
        """Estimate how many leaves to probe to reach ``recall``, using brute-force search as the ground truth."""
        sample = _sample_vectors(queries, sample_queries)
        forest = self.forest
        k = self.k

        def brute_force_knn(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            scores = np.empty((len(sample), 0))
            leaves = np.empty((len(sample), 0, forest.trees), np.int64)
            for batch in batches:
                batch_scores = sample @ _to_matrix(batch["vector"]).T
                top = np.argpartition(-batch_scores, min(k, len(batch) - 1), axis=1)[
                    :, : k + 1
                ]
                scores = np.hstack(
                    [scores, np.take_along_axis(batch_scores, top, axis=1)]
                )
                leaves = np.hstack(
                    [
                        leaves,
                        batch["leaves"]
                        .flatten()
                        .to_numpy()
                        .reshape(len(batch), -1)[top],
                    ]
                )
                top = np.argsort(-scores, axis=1)[:, : k + 1]
                scores = np.take_along_axis(scores, top, 1)
                leaves = np.take_along_axis(leaves, top[..., None], 1)
            if scores.size:
                query_indices = np.repeat(np.arange(len(sample)), scores.shape[1])
                neighbour_leaves = pa.array(list(leaves.reshape(-1, forest.trees)))
                yield pa.record_batch(
                    [query_indices, scores.ravel(), neighbour_leaves],
                    ["number", "score", "leaves"],
                )

        def count_required_probes(nearest: pa.Table) -> pa.Table:
            search_order = forest.search_order(sample[nearest["number"][0].as_py()])
            leaf_ranks = {}
            required_probes = []
            for neighbour_leaves in map(set, nearest["leaves"].to_pylist()):
                while leaf_ranks.keys().isdisjoint(neighbour_leaves):
                    leaf_ranks[next(search_order)] = len(leaf_ranks) + 1
                required_probes.append(
                    min(
                        leaf_ranks[leaf]
                        for leaf in neighbour_leaves & leaf_ranks.keys()
                    )
                )
            return pa.table({"visits": required_probes})

        scored = self.entries.mapInArrow(
            brute_force_knn, "number long, score double, leaves array<long>"
        )
        rank = F.row_number().over(
            Window.partitionBy("number").orderBy(F.desc("score"), "leaves")
        )
        nearest = (
            scored.withColumn("rank", rank)
            .where(F.col("rank") <= k + 1)
            .groupBy("number")
        )
        probe_counts = nearest.applyInArrow(count_required_probes, "visits long")
        return max(
            forest.trees,
            probe_counts.agg(
                F.ceil(F.percentile("visits", (recall * k + 1) / (k + 1)))
            ).first()[0],
        )

    def search(self, queries: DataFrame, probes: int) -> DataFrame:
        """Return each query's ``id`` and the neighbours ``found`` in its first ``probes`` leaves, nearest first."""
        forest, k = self.forest, self.k
        tile_rows = 1 + _BLOCK_VALUES // self.dimension
        cell_bits = max(0, forest.depth - (4 * self.size // tile_rows).bit_length())

        def plan_probes_by_cell(vectors: pa.Array) -> pa.Array:
            probed = (
                sorted(islice(forest.search_order(query), probes))
                for query in _to_matrix(vectors)
            )
            grouped = (
                [
                    list(cell)
                    for _, cell in groupby(leaves, lambda leaf: leaf >> cell_bits)
                ]
                for leaves in probed
            )
            return pa.concat_arrays([pa.array([cells]) for cells in grouped])

        def rerank(tile_queries: pa.Table, tile_candidates: pa.Table) -> pa.Table:
            return _rerank(tile_queries, tile_candidates, k)

        plan = F.arrow_udf(plan_probes_by_cell, "array<array<long>>")("vector")
        planned = materialize(
            queries.repartition(shuffle_partitions(queries), "id").withColumn(
                "plan", plan
            ),
            "probes",
        )
        cell_queries = planned.select("id", "vector", F.explode("plan").alias("leaves"))
        cell_queries = cell_queries.withColumn(
            "cell", F.shiftright(F.col("leaves")[0], cell_bits)
        )
        candidates = self.entries.select(
            "id", "vector", F.explode("leaves").alias("leaf")
        )
        candidates = candidates.withColumn("cell", F.shiftright("leaf", cell_bits))

        tile_results = _cogroup_tiles(cell_queries, candidates, tile_rows).applyInArrow(
            rerank, "id long, found array<struct<distance: double, vec_id: long>>"
        )
        merged = F.slice(
            F.sort_array(F.flatten(F.collect_list("found"))), 1, k * forest.trees
        )
        return tile_results.groupBy("id").agg(
            F.slice(F.array_distinct(merged), 1, k).alias("found")
        )


def _cogroup_tiles(
    queries: DataFrame, candidates: DataFrame, tile_rows: int
) -> PandasCogroupedOps:
    """Cogroup into tiles of up to roughly ``tile_rows`` rows per side, covering each pair in a cell exactly once."""

    def count_parts(df: DataFrame, part_col: str) -> DataFrame:
        return df.groupBy("cell").agg(
            F.ceil(F.count("*") / tile_rows).alias(f"{part_col}s")
        )

    cells = materialize(
        count_parts(queries, "query_part").join(
            count_parts(candidates, "member_part"), "cell"
        ),
        "cells",
    )

    def group_by_tile(df: DataFrame, part_col: str, other_col: str) -> GroupedData:
        with_counts = join_group_stats(df, cells, "cell", spread_by=["id"])
        salted = with_counts.withColumn(
            part_col, F.pmod(F.xxhash64("id"), f"{part_col}s")
        )
        replicated = salted.withColumn(
            other_col,
            F.explode(F.sequence(F.lit(0).cast("long"), F.col(f"{other_col}s") - 1)),
        )
        return replicated.select(*df.columns, part_col, other_col).groupBy(
            "cell", "query_part", "member_part"
        )

    return group_by_tile(queries, "query_part", "member_part").cogroup(
        group_by_tile(candidates, "member_part", "query_part")
    )


def nearest_neighbours(
    vectors: DataFrame,
    queries: DataFrame,
    k: int = 20,
    key: str = "vec_id",
    vector: str = "embedding",
    recall: float = 0.95,
    probes: int | None = None,
    trees: int = 8,
    leaf_size: int = 64,
    sample_queries: int = 256,
    seed: int = 0,
) -> DataFrame:
    """Return each query's approximate top ``k``: ``query_id``, 1-based ``rank``, ``vec_id`` and exact ``score``.

    Neighbours are ranked by descending double-precision inner product, then by ascending id. The vector with the
    query's own id is excluded. Each query searches ``probes`` leaves, tuned by default to reach ``recall`` on a
    sample of ``sample_queries`` queries. Queries with fewer than ``k`` results are retried with more probes until
    all leaves have been searched. The forest's splits are fitted on an 8 MB sample, then used to index every vector.

    Rows are dropped if their id is null or their vector is null, zero, has a null or non-finite component, or does
    not have the most common dimension. Rows are deduplicated by id, keeping the lexicographically smallest vector.
    The result is empty if there are no vectors or no queries. Other input columns are not preserved.
    """
    empty_df = create_literal_df(vectors.sparkSession, [], NEIGHBOURS_SCHEMA)
    index = VectorIndex.build(
        _clean_vectors(vectors, key, vector), k, trees, leaf_size, seed
    )
    if index is None:
        return empty_df
    pending = materialize(
        _clean_vectors(queries, key, vector).where(F.size("vector") == index.dimension),
        "queries",
    )
    results = [empty_df]
    while not pending.isEmpty():
        probes = probes or index.probes_for(pending, recall, sample_queries)
        is_exhaustive = probes >= trees << index.forest.depth
        is_complete = F.lit(is_exhaustive) | (F.size("found") == k)
        completed = materialize(
            index.search(pending, probes).where(is_complete), "found"
        )
        ranked = completed.select("id", F.posexplode("found").alias("place", "hit"))
        results.append(
            ranked.select(
                "id", F.col("place") + 1, "hit.vec_id", 0 - F.col("hit.distance")
            )
        )
        if is_exhaustive:
            break
        pending = pending.join(completed, "id", "left_anti")
        probes = 8 * probes
    return reduce(DataFrame.union, results)
