"""Near-duplicate detection using 64-bit SimHash fingerprints (Charikar, 2002) and deletion-variant signatures.

When split into ``max_distance // 2 + 1`` segments, two fingerprints within that Hamming distance have a segment
that differs by at most one bit. Each distinct segment value is indexed by all its single-position deletion variants,
and an equi-join on those finds the values that are one bit apart. A variant belongs to at most two values, so the
join has no hot keys. Fingerprints with equal or neighbouring values are then verified in tiles of bounded size,
each of which emits a spanning forest of its edges rather than every matching pair.
"""

from collections.abc import Iterator
from functools import partial
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from churnloom.llm.columns import nest_columns, map_texts, unnest_columns
from churnloom.llm.components import EDGE_SCHEMA, connected_components, find_local_roots
from churnloom.operators.joins import salted_join, join_group_stats
from churnloom.sources.scratch import materialize

BITS = 64
HASH_SEED = 42

_SHINGLE_BATCH_SIZE = 2**16 - 1
_TILE_SIDE = 512


def _compute_fingerprint(shingle_words: int, text: str) -> int:
    words = text.encode().lower().split()
    shifted_words = [
        islice(words, offset, None) for offset in range(min(shingle_words, len(words)))
    ]
    shingles = map(b" ".join, zip(*shifted_words, strict=False))
    hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(HASH_SEED)), "<u8")
    bit_counts = np.zeros(BITS, np.int64)
    for start in range(0, len(hashes), _SHINGLE_BATCH_SIZE):
        bits = np.unpackbits(hashes[start : start + _SHINGLE_BATCH_SIZE].view(np.uint8))
        bit_counts += bits.reshape(-1, BITS).sum(axis=0, dtype=np.uint16)
    return int.from_bytes(
        np.packbits(2 * bit_counts > len(hashes)).tobytes(), "little", signed=True
    )


def simhash(text: Column | str = "text", shingle_words: int = 3) -> Column:
    """Compute the full text's SimHash as a signed long: the bits set in over half of its shingles' XXH64 hashes.

    Words are split on ASCII whitespace, and only A-Z are lower-cased. Shingles are not deduplicated. A text with
    fewer than ``shingle_words`` words forms one shingle, and null or blank text has fingerprint 0.
    """
    return map_texts(lambda: partial(_compute_fingerprint, shingle_words), "long", text)


def _split_fingerprint(max_distance: int) -> Column:
    """Explode a fingerprint into rows of ``segment`` index and ``value``, with the bits masked but not shifted."""
    num_segments = max_distance // 2 + 1
    masks = [
        sum(1 << bit for bit in range(BITS) if bit * num_segments // BITS == i)
        for i in range(num_segments)
    ]
    values = [
        F.col("fingerprint").bitwiseAND(mask)
        for mask in np.array(masks, np.uint64).view(np.int64).tolist()
    ]
    return F.posexplode(F.array(*values)).alias("segment", "value")


def _blocks(fingerprints: DataFrame, max_distance: int, tile_side: int) -> DataFrame:
    """Group fingerprints by segment value into numbered blocks of up to roughly ``tile_side`` members."""
    segments = fingerprints.select("fingerprint", _split_fingerprint(max_distance))
    hot_keys = (
        segments.groupBy("value")
        .agg(F.ceil(F.count("*") / tile_side).alias("ways"))
        .filter(F.col("ways") > 1)
    )
    joined_df = join_group_stats(
        segments, materialize(hot_keys, "crowded"), "value", how="left"
    )
    block = F.pmod(F.xxhash64("fingerprint"), F.coalesce("ways", F.lit(1))).alias(
        "block"
    )
    return joined_df.groupBy("segment", "value", block).agg(
        F.collect_list("fingerprint").alias("members")
    )


def _find_neighbour_pairs(values: DataFrame, max_distance: int) -> DataFrame:
    """Pair segment values that share a deletion variant: the first has 0 at the deleted position, the second 1."""
    num_segments = max_distance // 2 + 1
    start_bit, end_bit = (
        F.ceil((F.col("segment") + offset) * BITS / num_segments).cast("int")
        for offset in (0, 1)
    )
    positions = values.withColumn(
        "position", F.explode(F.sequence(start_bit, end_bit - 1))
    )
    bit_mask = F.call_function("shiftleft", F.lit(1).cast("long"), F.col("position"))
    variants = positions.withColumn(
        "variant", F.col("value").bitwiseAND(F.bitwise_not(bit_mask))
    )
    has_zero_bit = F.col("variant") == F.col("value")
    zeros = variants.filter(has_zero_bit).select("variant", "position", "last_block")
    ones = variants.filter(~has_zero_bit).select(
        "variant", "position", F.col("last_block").alias("other_last_block")
    )
    pairs = zeros.join(ones.hint("merge"), ["variant", "position"])
    segment = F.floor(F.col("position") * num_segments / BITS).cast("int")
    return pairs.select(
        segment,
        "variant",
        "last_block",
        F.col("variant").bitwiseOR(bit_mask),
        "other_last_block",
    )


def _build_tiles(blocks: DataFrame, max_distance: int) -> DataFrame:
    """Return every pair of blocks (``members``, ``others``) whose segment values are equal or one bit apart.

    Each join key includes a block number, which spreads the tiles of a skewed value across multiple tasks.
    """
    block_aggs = [
        F.max("block").alias("last_block"),
        F.sum(F.size("members")).alias("fingerprints"),
    ]
    values = blocks.groupBy("segment", "value").agg(*block_aggs)
    self_pairs = values.filter(F.col("fingerprints") > 1).select(
        "segment", "value", "last_block", "value", "last_block"
    )
    pairs = (
        _find_neighbour_pairs(values, max_distance)
        .union(self_pairs)
        .toDF("segment", "value", "last", "other", "other_last")
    )
    left_df = pairs.withColumn("block", F.explode(F.sequence(F.lit(0), "last"))).join(
        blocks, blocks.columns[:3]
    )
    first_other_block = F.when(
        F.col("value") == F.col("other"), F.col("block")
    ).otherwise(0)
    block_pairs = left_df.withColumn(
        "other_block", F.explode(F.sequence(first_other_block, "other_last"))
    )
    right_df = blocks.toDF("segment", "other", "other_block", "others")
    return block_pairs.join(right_df, right_df.columns[:3]).select("members", "others")


def find_similarity_edges(
    fingerprints: DataFrame, max_distance: int = 3, tile_side: int = _TILE_SIDE
) -> DataFrame:
    """Return edges with the same connectivity as all pairs of distinct fingerprints within ``max_distance`` bits."""
    if not 0 <= max_distance < BITS:
        raise ValueError(f"The distance must be from 0 to {BITS - 1} bits")

    def verify_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            forests = []
            for members, others in zip(*batch.columns, strict=True):
                left = members.values.to_numpy()
                right = others.values.to_numpy()
                distances = np.bitwise_count((left[:, None] ^ right).view(np.uint64))
                left_indices, right_indices = np.nonzero(
                    (distances <= max_distance) & (distances > 0)
                )
                if len(left_indices):
                    forests.append(
                        find_local_roots(left[left_indices], right[right_indices])
                    )
            if forests:
                yield pa.record_batch(
                    list(np.concatenate(forests, axis=1)), ["child", "parent"]
                )

    blocks = materialize(_blocks(fingerprints, max_distance, tile_side), "blocks")
    return _build_tiles(blocks, max_distance).mapInArrow(verify_tiles, EDGE_SCHEMA)


def _assign_component_roots(df: DataFrame, max_distance: int, key: str) -> DataFrame:
    """Deduplicate fingerprints before comparison and return each with its ``smallest`` key and component ``root``."""
    distinct_df = materialize(
        df.groupBy("fingerprint").agg(F.min(key).alias("smallest")), "fingerprints"
    )
    roots = connected_components(
        find_similarity_edges(distinct_df, max_distance)
    ).withColumnRenamed("node", "fingerprint")
    return distinct_df.join(roots, "fingerprint", "left").withColumn(
        "root", F.coalesce("root", "fingerprint")
    )


def near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 3,
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Return one row per document with its key, :func:`simhash` ``fingerprint`` and ``component_id``.

    Documents are connected if their fingerprints differ in at most ``max_distance`` bits, and a component's id is
    its smallest key. Null and blank texts share fingerprint 0 and are matched as usual. Duplicate rows are preserved.
    Rows with null keys are also matched, but do not determine the component id. Other columns are dropped.
    """
    fingerprints = materialize(
        docs.select(key, simhash(text, shingle_words).alias("fingerprint")), "simhashes"
    )
    roots = materialize(
        _assign_component_roots(fingerprints, max_distance, key), "roots"
    )
    component_ids = roots.groupBy("root").agg(F.min("smallest").alias("component_id"))
    groups = salted_join(roots.drop("smallest"), component_ids, ["root"]).drop("root")
    return salted_join(fingerprints, groups, ["fingerprint"]).select(
        key, "fingerprint", "component_id"
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 3,
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Keep the row with the smallest key, unchanged, from each of the :func:`near_duplicate_groups`.

    Exactly one row is kept per group, even with duplicate rows or keys. Null keys are ranked last.
    """
    hash_cols = {"key_hash": F.xxhash64(key), "text_hash": F.xxhash64(text)}
    sort_cols = {"keyless": F.isnull(key), "key": F.col(key), **hash_cols}
    sort_key = F.struct(*(expr.alias(name) for name, expr in sort_cols.items()))
    fingerprints = docs.select(
        sort_key.alias("claim"), simhash(text, shingle_words).alias("fingerprint")
    )
    roots = _assign_component_roots(
        materialize(fingerprints, "simhashes"), max_distance, "claim"
    )
    canonical_keys = (
        roots.groupBy("root").agg(F.min("smallest").alias("winner")).select("winner.*")
    )
    # The window is partitioned by the join key, so the texts are shuffled only once.
    window = Window.partitionBy(*hash_cols).orderBy(*hash_cols)
    deduped_df = (
        nest_columns(docs, **hash_cols)
        .withColumn("repeat", F.row_number().over(window))
        .filter(F.col("repeat") == 1)
    )
    return unnest_columns(deduped_df.join(canonical_keys, list(hash_cols), "left_semi"))
