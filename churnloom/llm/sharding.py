"""Size-bounded sharding by extendible hashing (Fagin et al., 1979), using only DataFrame operations.

A bucket holds the rows whose hash begins with its prefix. Starting from one bucket, only those over the byte
limit split on their next bit, so corpus growth affects only the shards that overflow. Splits are computed from
row sizes alone, several bits per pass. The texts are then shuffled once, partitioned by directory slot.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from churnloom.llm.columns import nest_columns, unnest_columns
from churnloom.operators.joins import join_group_stats
from churnloom.operators.ordering import (
    POSITION_COL,
    SLICE_COL,
    range_partition_and_sort,
)
from churnloom.operators.reshape import union_all
from churnloom.sources.scratch import materialize

HASH_BITS = 62
SHARD_COLUMNS = ("shard_id", "shard_depth", "shard_page")

# Extra hash bits per pass, beyond what uniformly distributed rows would need, so that one pass is usually enough.
_SPARE_BITS = 2


def row_hash(key: Sequence[Column | str]) -> Column:
    return F.shiftrightunsigned(F.xxhash64(*key), 64 - HASH_BITS)


def _hash_prefix(num_bits: Column | int) -> Column:
    """Return the top ``num_bits`` of ``hash`` after a leading 1 bit, so prefixes of different lengths never collide."""
    return F.call_function(
        "shiftright", F.col("hash") + 2**HASH_BITS, HASH_BITS - F.lit(num_bits)
    )


def _split_buckets(
    sizes: DataFrame, min_depth: int, max_depth: int, max_bytes: int
) -> DataFrame:
    """Split buckets down to ``max_depth`` and return the leaves; those at that depth may still be ``oversized``."""
    size_aggs = [F.sum("bytes").alias("bytes"), F.max("row_bytes").alias("row_bytes")]
    hash_aggs = [F.min("hash").alias("hash"), F.max("last_hash").alias("last_hash")]
    row_stats = sizes.withColumns(
        {"row_bytes": F.col("bytes"), "last_hash": F.col("hash")}
    )
    max_depth_stats = row_stats.groupBy(_hash_prefix(max_depth)).agg(
        *size_aggs, *hash_aggs
    )
    depths = max_depth_stats.withColumn(
        "shard_depth", F.explode(F.sequence(F.lit(min_depth), F.lit(max_depth)))
    )
    prefixes = depths.groupBy(
        _hash_prefix(F.col("shard_depth")).alias("shard_id"), "shard_depth"
    ).agg(*size_aggs, *hash_aggs)

    def must_split(size: Column, first_hash: Column, last_hash: Column) -> Column:
        return (size > max_bytes) & (first_hash != last_hash)

    siblings = Window.partitionBy(F.shiftright("shard_id", 1))
    parent_stats = [
        F.sum("bytes").over(siblings),
        F.min("hash").over(siblings),
        F.max("last_hash").over(siblings),
    ]
    node_stats = map(F.col, ("bytes", "hash", "last_hash"))
    flagged_df = prefixes.withColumns(
        {
            "oversized": must_split(*node_stats),
            "parent_split": must_split(*parent_stats),
        }
    )
    is_bucket = F.col("parent_split") | (F.col("shard_depth") == 0)
    return flagged_df.filter(
        is_bucket & (~F.col("oversized") | (F.col("shard_depth") == max_depth))
    )


def find_buckets(sizes: DataFrame, max_bytes: int) -> DataFrame:
    """Return the non-empty buckets for rows of ``hash`` and ``bytes``. Each fits the limit or holds a single hash."""
    pending_df = materialize(sizes.select("hash", "bytes"), "sizes")
    final_buckets = []
    depth = 0
    largest_bytes = pending_df.agg(F.sum("bytes")).first()[0] or 0
    while largest_bytes is not None:
        prev_depth = depth
        depth = min(
            HASH_BITS, depth + (largest_bytes // max_bytes).bit_length() + _SPARE_BITS
        )
        buckets = materialize(
            _split_buckets(pending_df, prev_depth, depth, max_bytes), "buckets"
        )
        final_buckets.append(buckets.filter(~F.col("oversized")))
        oversized = buckets.filter("oversized")
        pending_df = pending_df.join(
            oversized.select("shard_id"),
            _hash_prefix(depth) == F.col("shard_id"),
            "left_semi",
        )
        largest_bytes = oversized.agg(F.max("bytes")).first()[0]
    return union_all(final_buckets).select(
        "shard_id", "shard_depth", "bytes", "row_bytes", "hash"
    )


def _join_bucket_directory(df: DataFrame, buckets: DataFrame) -> DataFrame:
    """Look up each row's bucket in a directory keyed by the minimum-depth hash prefix; each slot lists its buckets."""
    slot = _hash_prefix(buckets.agg(F.min("shard_depth")).first()[0] or 0).alias("slot")
    directory = buckets.groupBy(slot).agg(
        F.collect_list(F.struct("shard_id", "shard_depth")).alias("buckets")
    )
    joined_df = (
        df.select("*", slot)
        .repartition("slot")
        .join(directory.hint("shuffle_hash"), "slot", "left")
    )
    shard = F.filter(
        "buckets", lambda bucket: _hash_prefix(bucket.shard_depth) == bucket.shard_id
    )[0]
    return joined_df.withColumn("home", shard).select(
        *df.columns, "home.*", F.lit(0).cast("long").alias("shard_page")
    )


def _assign_overflow_pages(overflow_df: DataFrame, max_bytes: int) -> DataFrame:
    """Assign page numbers to the rows of overflowing buckets, spreading large buckets across multiple tasks."""
    indexed_df = materialize(
        overflow_df.withColumn("serial", F.monotonically_increasing_id()), "copies"
    )
    rows_per_page = F.greatest(F.lit(1), F.floor(max_bytes / F.col("row_bytes")))
    page = F.shiftleft(F.col(SLICE_COL).cast("long"), 33) + F.floor(
        F.col(POSITION_COL) / rows_per_page
    )
    return (
        range_partition_and_sort(indexed_df, ["hash", "serial"])
        .withColumn("shard_page", page)
        .repartition("hash", "shard_page")
    )


def assign_shards(
    docs: DataFrame,
    max_bytes: int,
    text: str = "text",
    key: Sequence[str] = ("doc_id", "text"),
) -> DataFrame:
    """Assign rows to shards of at most ``max_bytes`` of UTF-8 text. Each shard is contained in one partition.

    ``shard_depth`` is the length of the bucket's prefix, and ``shard_id`` is that prefix after a leading 1 bit.
    Rows with the same ``key`` share a hash and a bucket, so if they alone exceed the limit they overflow onto
    multiple values of ``shard_page``, which is otherwise 0. A shard is identified by its id and page.

    A text that exceeds the limit by itself gets its own shard. Null text counts as zero bytes, and null keys are
    hashed like any other value. Every row appears exactly once; empty input produces empty output.
    """
    if max_bytes < 1:
        raise ValueError("A shard must be able to hold at least one byte")
    hashed_df = nest_columns(
        docs,
        hash=row_hash(key),
        bytes=F.coalesce(F.octet_length(text), F.lit(0)).cast("long"),
    )
    buckets = find_buckets(hashed_df, max_bytes)
    overflow_buckets = buckets.filter(
        F.col("bytes") > F.greatest("row_bytes", F.lit(max_bytes))
    ).drop("bytes")
    if overflow_buckets.isEmpty():
        return unnest_columns(
            _join_bucket_directory(hashed_df, buckets), *SHARD_COLUMNS
        )

    joined_df = join_group_stats(
        hashed_df, overflow_buckets, "hash", how="left", spread_by=["hash"]
    )
    regular_df = _join_bucket_directory(
        joined_df.filter(F.isnull("shard_id")).select(hashed_df.columns), buckets
    )
    overflow_df = _assign_overflow_pages(
        joined_df.filter(F.isnotnull("shard_id")), max_bytes
    )
    return unnest_columns(
        regular_df.unionByName(overflow_df.select(regular_df.columns)), *SHARD_COLUMNS
    )


def write_shards(sharded_df: DataFrame, output_dir: str) -> DataFrame:
    """Write the result of :func:`assign_shards` to a new directory, one Parquet file per shard, and read it back."""
    sharded_df.write.partitionBy("shard_id", "shard_page").parquet(output_dir)
    return sharded_df.sparkSession.read.schema(sharded_df.schema).parquet(output_dir)
