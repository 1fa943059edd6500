from collections import Counter
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from churnloom.llm.sharding import (
    HASH_BITS,
    SHARD_COLUMNS,
    assign_shards,
    row_hash,
    write_shards,
)
from tests.helpers import (
    assert_same_rows,
    assert_scalable_plan,
    get_physical_plan,
    collect_tuples,
)
from tests.llm.corpus import (
    assert_columns_preserved,
    documents,
    make_edge_case_documents,
    with_conflicting_columns,
)


def compute_reference_shards(
    rows: list[tuple[int, int, int]], max_bytes: int, shard_id: int = 1
) -> dict[int, int]:
    """Assign each (id, hash, bytes) row to a shard by recursively splitting oversized buckets."""
    if sum(size for *_, size in rows) <= max_bytes or len(rows) == 1:
        return {doc_id: shard_id for doc_id, *_ in rows}
    child_buckets = [
        [
            row
            for row in rows
            if row[1] >> (HASH_BITS - shard_id.bit_length()) & 1 == bit
        ]
        for bit in (0, 1)
    ]
    return compute_reference_shards(
        child_buckets[0], max_bytes, 2 * shard_id
    ) | compute_reference_shards(child_buckets[1], max_bytes, 2 * shard_id + 1)


def make_variable_size_documents(spark, count: int):
    return documents(
        spark,
        [
            (doc_id, "é" * (900 if doc_id % 50 == 0 else doc_id % 97))
            for doc_id in range(count)
        ],
    )


@pytest.mark.parametrize("limit", [200, 5000, 10**9])
def test_splits_only_oversized_buckets(spark, many_partitions, limit):
    docs = make_variable_size_documents(spark, 400)
    sharded_df = assign_shards(docs, limit)
    assert_scalable_plan(get_physical_plan(sharded_df))
    # Expect one shuffle for the rows, one for the shard directory, and no broadcast.
    assert get_physical_plan(sharded_df).count("Exchange") == 2
    hashed_rows = collect_tuples(
        docs.select("doc_id", row_hash(["doc_id", "text"]), F.octet_length("text"))
    )
    expected = [
        (doc_id, shard_id, shard_id.bit_length() - 1, 0)
        for doc_id, shard_id in compute_reference_shards(hashed_rows, limit).items()
    ]
    assert_same_rows(collect_tuples(sharded_df, "doc_id", *SHARD_COLUMNS), expected)


def test_adding_documents_only_splits_existing_shards(spark):
    before_df, after_df = (
        assign_shards(make_variable_size_documents(spark, count), 3000)
        for count in (300, 400)
    )
    new_shard_ids = dict(collect_tuples(after_df, "doc_id", "shard_id"))
    assert all(
        bin(new_shard_ids[doc_id]).startswith(bin(shard_id))
        for doc_id, shard_id in collect_tuples(before_df, "doc_id", "shard_id")
    )


def test_respects_size_limit_with_edge_case_and_duplicate_rows(spark, many_partitions):
    docs = with_conflicting_columns(
        make_edge_case_documents(spark).union(documents(spark, [(7, "x" * 100)] * 900))
    )
    sharded_df = assign_shards(docs, 4000)
    assert_columns_preserved(sharded_df, docs, *SHARD_COLUMNS)
    rows = collect_tuples(
        sharded_df,
        "shard_id",
        "shard_page",
        F.coalesce(F.octet_length("text"), F.lit(0)),
    )
    assert len(rows) == docs.count()
    row_counts = Counter(row[:2] for row in rows)
    shard_sizes = Counter()
    for *shard_key, size in rows:
        shard_sizes[tuple(shard_key)] += size
    assert all(
        size <= 4000 or row_counts[shard_key] == 1
        for shard_key, size in shard_sizes.items()
    )


def test_writes_one_file_per_shard_and_preserves_all_rows(spark, tmp_path):
    docs = make_variable_size_documents(spark, 300)
    written_df = write_shards(
        assign_shards(docs.repartition(5), 6000), str(tmp_path / "shards")
    )
    assert_same_rows(collect_tuples(written_df, *docs.columns), collect_tuples(docs))
    assert (
        len(list(Path(tmp_path).rglob("*.parquet")))
        == written_df.select("shard_id").distinct().count()
        > 4
    )


def test_rejects_zero_size_limit(spark):
    with pytest.raises(ValueError, match="one byte"):
        assign_shards(make_variable_size_documents(spark, 1), 0)
