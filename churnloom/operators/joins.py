"""Join strategies for skewed keys."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from churnloom.sources.scratch import materialize

MAX_BROADCAST_GROUPS = 100_000

_SALT_COL = "_salt"
_SKEW_SAMPLE_FRACTION = 0.01
_SALT_BUCKETS_PER_TASK = 4


def shuffle_partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def _estimate_salt_buckets(df: DataFrame, on: Sequence[str]) -> Column:
    """Estimate the number of salt buckets per join key: 1, unless the key would fill over a quarter of a task.

    This threshold bounds the number of hot keys at four times the number of shuffle partitions.
    """
    key_hash = F.xxhash64(*on)
    total_buckets = _SALT_BUCKETS_PER_TASK * shuffle_partitions(df)
    sample_counts = (
        df.select(*on)
        .sample(_SKEW_SAMPLE_FRACTION, seed=0)
        .groupBy(key_hash.alias("key_hash"))
        .count()
    )
    loads = sample_counts.withColumn(
        "load",
        F.col("count") * total_buckets / sample_counts.agg(F.sum("count")).scalar(),
    )
    hot_keys = loads.filter((F.col("count") > 1) & (F.col("load") > 1))
    tiers = (
        hot_keys.groupBy(F.ceil(F.log2("load")))
        .agg(F.collect_list("key_hash"))
        .collect()
    )
    return F.coalesce(
        *(
            F.when(key_hash.isin(keys), _SALT_BUCKETS_PER_TASK << tier)
            for tier, keys in tiers
        ),
        F.lit(1),
    )


def salted_join(
    df: DataFrame,
    lookup: DataFrame,
    on: Sequence[str],
    how: str = "left",
    spread_by: Sequence[Column | str] = (),
) -> DataFrame:
    """Perform a salted many-to-one ``left`` or ``inner`` join, for rows that cannot be pre-aggregated.

    Hot keys are salted in proportion to their frequency, and only their lookup rows are replicated. They are
    detected by sampling, which affects partitioning but never the result. The salt is derived from a hash of
    ``spread_by``, or of all columns by default.
    """
    num_buckets = _estimate_salt_buckets(df, on)
    # Include the partition ID in the hash so that exact duplicates are also spread across buckets.
    salted = df.withColumn(
        _SALT_COL,
        F.pmod(F.hash(*(spread_by or df.columns), F.spark_partition_id()), num_buckets),
    )
    replicated = lookup.withColumn(
        _SALT_COL, F.explode(F.sequence(F.lit(0), num_buckets - 1))
    )
    return salted.join(replicated, [*on, _SALT_COL], how).drop(_SALT_COL)


def join_group_stats(
    df: DataFrame,
    group_stats: DataFrame,
    on: str,
    max_groups: int = MAX_BROADCAST_GROUPS,
    how: str = "inner",
    spread_by: Sequence[Column | str] = (),
) -> DataFrame:
    """Join one narrow row of statistics per group onto a DataFrame that may be heavily skewed.

    Counts ``group_stats`` and broadcasts it if it has at most ``max_groups`` rows; otherwise uses a salted join.
    """
    if group_stats.limit(max_groups + 1).count() <= max_groups:
        return df.join(F.broadcast(group_stats), on, how)
    return salted_join(df, group_stats, [on], how, spread_by)


def tiled_join(
    left: DataFrame, right: DataFrame, on: Sequence[str], tile_rows: int = 250
) -> DataFrame:
    """Perform a many-to-many inner join where a single key may produce a very large number of pairs.

    Each side's rows for a key are hashed into buckets of about ``tile_rows``, and each pair of buckets is joined
    independently. Only rows of keys with multiple buckets are replicated.
    """
    sides = {"_left": left, "_right": right}
    tagged_keys = [
        side.select(*on, F.lit(name).alias("side")).dropna()
        for name, side in sides.items()
    ]
    bucket_aggs = [
        F.ceil(F.count_if(F.col("side") == name) / tile_rows).alias(f"{name}_parts")
        for name in sides
    ]
    bucket_counts = (
        tagged_keys[0]
        .union(tagged_keys[1])
        .groupBy(F.xxhash64(*on).alias("_key"))
        .agg(*bucket_aggs)
    )
    hot_keys = bucket_counts.filter(F.col("_left_parts") * F.col("_right_parts") > 1)
    # Small inputs can produce a very large output, so the partition count must not be derived from input size.
    num_partitions = shuffle_partitions(left)
    if hot_keys.isEmpty():
        return left.repartition(num_partitions, *on).join(
            right.repartition(num_partitions, *on), list(on)
        )
    hot_keys = materialize(hot_keys, "busy-keys")

    def salt_and_replicate(side: str, other_side: str) -> DataFrame:
        with_counts = join_group_stats(
            sides[side].withColumn("_key", F.xxhash64(*on)),
            hot_keys,
            "_key",
            how="left",
        )
        num_buckets, other_num_buckets = (
            F.coalesce(f"{name}_parts", F.lit(1)) for name in (side, other_side)
        )
        salt = F.pmod(F.xxhash64(*sides[side].columns), num_buckets).alias(side)
        other_salts = F.explode(F.sequence(F.lit(0), other_num_buckets - 1)).alias(
            other_side
        )
        return with_counts.select(*sides[side].columns, salt, other_salts).repartition(
            num_partitions, *on, *sides
        )

    return (
        salt_and_replicate("_left", "_right")
        .join(salt_and_replicate("_right", "_left"), [*on, *sides])
        .drop(*sides)
    )
