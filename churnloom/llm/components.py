"""Distributed connected components for graphs too large for one machine.

Edges always point from a child to a smaller parent. Nodes are partitioned into buckets, and each iteration relinks
a bucket's edges to the smallest locally reachable node: the small-star and large-star steps of Kiveris et al.
(2014), with a union-find per bucket. Each node links to the smallest node of its component in its own bucket, and
only that node links to the root (Park et al., 2016), so a giant component does not skew the root's bucket.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnloom.sources.scratch import materialize

EDGE_SCHEMA = "child long, parent long"

_EDGES_PER_BUCKET = 250_000
_MIN_BUCKETS = 17


def find_local_roots(
    left: np.ndarray, right: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted nodes of the given edges and the smallest node reachable from each."""
    nodes, node_indices = np.unique(np.concatenate([left, right]), return_inverse=True)
    endpoints = node_indices.reshape(2, -1)
    roots = np.arange(len(nodes))
    while endpoints.size:
        np.minimum.at(roots, endpoints.max(axis=0), endpoints.min(axis=0))
        while not np.array_equal(roots[roots], roots):
            roots = roots[roots]
        endpoints = roots[endpoints]
        endpoints = endpoints[:, endpoints[0] != endpoints[1]]
    return nodes, nodes[roots]


def _assign_parents(
    nodes: np.ndarray, roots: np.ndarray, num_buckets: int
) -> np.ndarray:
    group_keys = (
        np.unique(roots, return_inverse=True)[1] * num_buckets + nodes % num_buckets
    )
    _, first_indices, group_indices = np.unique(
        group_keys, return_index=True, return_inverse=True
    )
    group_minima = nodes[first_indices][group_indices]
    return np.where(group_minima == nodes, roots, group_minima)


def _relink_edges(edges: DataFrame, num_buckets: int) -> DataFrame:
    def small_star(edges: pa.Table) -> pa.Table:
        nodes, roots = find_local_roots(
            edges["child"].to_numpy(), edges["parent"].to_numpy()
        )
        return pa.table(
            {"child": nodes, "parent": _assign_parents(nodes, roots, num_buckets)}
        ).filter(nodes != roots)

    def large_star(edges: pa.Table) -> pa.Table:
        bucket = edges["bucket"][0].as_py()
        distinct_edges = edges.group_by(
            ["child", "parent"], use_threads=False
        ).aggregate([])
        child = distinct_edges["child"].to_numpy()
        parent = distinct_edges["parent"].to_numpy()
        is_local = child % num_buckets == bucket
        # Local roots are the global roots once no node has two parents and only roots have children in other buckets.
        converged = (
            len(np.unique(child[is_local])) == is_local.sum()
            and not np.isin(parent[~is_local], child[is_local]).any()
        )
        nodes, roots = find_local_roots(child, parent)
        relink_mask = (nodes != roots) & (
            (nodes % num_buckets == bucket) | np.isin(nodes, child)
        )
        nodes = nodes[relink_mask]
        roots = roots[relink_mask]
        status_cols = {
            "root": roots,
            "at_home": nodes % num_buckets == bucket,
            "settled": np.full(len(nodes), converged),
        }
        return pa.table(
            {
                "child": nodes,
                "parent": _assign_parents(nodes, roots, num_buckets),
                **status_cols,
            }
        )

    bucket_cols = [F.pmod(endpoint, num_buckets) for endpoint in ("child", "parent")]
    by_child_bucket = edges.select(
        "child", "parent", bucket_cols[0].alias("bucket")
    ).groupBy("bucket")
    small_star_df = by_child_bucket.applyInArrow(small_star, EDGE_SCHEMA)
    by_endpoint_bucket = small_star_df.withColumn(
        "bucket", F.explode(F.array_distinct(F.array(*bucket_cols)))
    ).groupBy("bucket")
    return by_endpoint_bucket.applyInArrow(
        large_star, f"{EDGE_SCHEMA}, root long, at_home boolean, settled boolean"
    )


def connected_components(pairs: DataFrame) -> DataFrame:
    """Map each ``node`` in a two-column integer edge list to its ``root``, the smallest node in its component.

    Roots themselves get no row. Pairs are undirected and may be duplicated; those with a null are ignored. Each
    iteration is materialized in the shared folder, and the iteration count is logarithmic in the longest path.
    """
    valid_pairs = pairs.toDF("left", "right").filter(F.col("left") != F.col("right"))
    directed_edges = valid_pairs.select(
        F.greatest("left", "right").cast("long"), F.least("left", "right").cast("long")
    )
    edges = materialize(directed_edges.toDF("child", "parent").distinct(), "links")
    num_buckets = max(_MIN_BUCKETS, edges.count() // _EDGES_PER_BUCKET) | 1
    while True:
        edges = materialize(_relink_edges(edges, num_buckets), "links")
        if edges.filter(~F.col("settled")).isEmpty():
            return edges.filter("at_home").select(F.col("child").alias("node"), "root")
