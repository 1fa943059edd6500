"""Mix sources to target weights using systematic sampling.

Within each source, a cumulative sum of expected copies is computed over the documents, starting at a random offset.
A document is emitted once for each integer boundary the sum crosses at its row. Documents are ordered by ascending
size, so the sampled total differs from the target by less than roughly the source's largest document.

Each source is partitioned into *ranges* (the ``stretch`` column) by size and hash. Each range is summed separately,
starting from the total of the preceding ranges, so no task processes a whole source and the text is shuffled once.
"""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from churnloom.llm.columns import nest_columns, unnest_columns
from churnloom.operators.ordering import with_row_number
from churnloom.sources.scratch import materialize

# Fixed-point scale for expected copy counts, so that their sums are exact.
_PARTS = 2**22
_SIZE_CLASSES_PER_DOUBLING = 16


@dataclass(frozen=True)
class MixConfig:
    """Settings to allocate ``budget`` times the corpus size by weight, with at most ``max_epochs`` epochs per source.

    ``weights`` either maps source names to weights (0 if missing) or is a sequence cycled over the sources in code
    point order, nulls last. Any allocation above a source's cap is redistributed to the others by weight.
    """

    weights: Mapping[str | None, float] | Sequence[float]
    budget: float = 1.0
    max_epochs: float = 2.0
    seed: int = 0


def word_count(text: Column | str = "text") -> Column:
    """Count words delimited by ASCII whitespace, returning 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast(
        "long"
    )


def _source_key(source: Column) -> Column:
    """Build a non-null key that sorts by source name, nulls last."""
    return F.coalesce(F.concat(F.lit("0"), source.cast("string")), F.lit("1"))


def _with_weights(
    sources: DataFrame, weights: Mapping[str | None, float] | Sequence[float]
) -> DataFrame:
    if isinstance(weights, Mapping):
        pairs = [
            expr
            for name, weight in weights.items()
            for expr in (_source_key(F.lit(name)), F.lit(float(weight)))
        ]
        return sources.withColumn(
            "weight", F.coalesce(F.create_map(*pairs)[F.col("source")], F.lit(0.0))
        )
    ranked, _ = with_row_number(sources, "source", "source_size")
    weight_index = ((F.col("rank") - 1) % len(weights)).cast("int")
    return ranked.withColumn(
        "weight", F.lit([float(weight) for weight in weights])[weight_index]
    )


def _allocate_targets(sources: DataFrame, config: MixConfig) -> DataFrame:
    """Allocate the budget by water-filling: raise the size per unit of weight until no more sources hit their cap."""
    weighted = _with_weights(sources, config.weights)
    cap = F.col("source_size") * float(config.max_epochs)
    size_per_weight, prev_uncapped_count = 0.0, None
    while True:
        is_uncapped = F.col("weight") * size_per_weight < cap
        corpus_size, capped_size, uncapped_weight, uncapped_count = weighted.agg(
            F.sum("source_size"),
            F.sum(F.when(is_uncapped, 0).otherwise(F.col("source_size"))),
            F.sum(F.when(is_uncapped, F.col("weight"))),
            F.count_if(is_uncapped),
        ).first()
        if not uncapped_weight or uncapped_count == prev_uncapped_count:
            return weighted.select(
                "source",
                "source_size",
                F.least(F.col("weight") * size_per_weight, cap).alias("target"),
            )
        size_per_weight = max(
            size_per_weight,
            (config.budget * corpus_size - config.max_epochs * capped_size)
            / uncapped_weight,
        )
        prev_uncapped_count = uncapped_count


def _assign_ranges(df: DataFrame, row_count: int) -> tuple[DataFrame, DataFrame]:
    """Return the rows with a range id (``stretch``), and the ``docs`` and ``words`` totals per range.

    Both the number of ranges and their size grow only with the square root of the row count.
    """
    num_buckets = 1 + math.isqrt(row_count) // 16
    size_class = F.coalesce(
        F.floor(F.log2(F.col("size") + 1) * _SIZE_CLASSES_PER_DOUBLING), F.lit(0)
    )

    def compute_range_stats(assigned: DataFrame) -> DataFrame:
        by_range = assigned.groupBy("source", "stretch")
        return materialize(
            by_range.agg(F.count("*").alias("docs"), F.sum("size").alias("words")),
            "stretches",
        )

    assigned = df.withColumn(
        "stretch", size_class * num_buckets + F.pmod("draw", num_buckets)
    )
    range_stats = compute_range_stats(assigned)
    if range_stats.filter(F.col("docs") > 2 * row_count / num_buckets).isEmpty():
        return assigned, range_stats
    # Hashing cannot fix skew from duplicate rows. Assign round-robin, and materialize to keep the assignment stable.
    round_robin = F.pmod(F.monotonically_increasing_id(), num_buckets)
    assigned = materialize(
        df.withColumn("stretch", size_class * num_buckets + round_robin), "dealt"
    )
    return assigned, compute_range_stats(assigned)


def plan_mix(
    docs: DataFrame,
    config: MixConfig,
    size: Column,
    source: str = "source",
    key: str = "doc_id",
    tie_break: Column | None = None,
) -> DataFrame:
    """Add each row's ``size``, its source's ``source_size`` and ``target``, and the number of ``copies`` to sample.

    ``copies`` is the source's target divided by its size, rounded down or up, and 0 for a source of size 0. Null is
    treated as a separate source, null sizes count as 0, and empty input returns no rows. Duplicate rows are sampled
    as separate rows. The result depends only on the rows and the seed, except that rows with the same key and size
    are ordered by ``tie_break``. If such rows cause heavy skew, the result also depends on physical row order.
    """
    size = F.coalesce(size, F.lit(0)).cast("long")
    tie_break_cols = {} if tie_break is None else {"tie_break": tie_break}
    nested = nest_columns(
        docs,
        source=_source_key(F.col(source)),
        key=F.col(key),
        size=size,
        **tie_break_cols,
    )
    hashed = nested.withColumn("draw", F.xxhash64(F.lit(config.seed), "key", "size"))
    assigned, range_stats = _assign_ranges(hashed, docs.count())

    targets = _allocate_targets(
        range_stats.groupBy("source").agg(F.sum("words").alias("source_size")), config
    )
    rate = F.coalesce(F.try_divide("target", "source_size"), F.lit(0))
    range_rates = range_stats.join(
        targets.withColumn("expected", F.round(rate * _PARTS).cast("long")), "source"
    )
    offset = F.pmod(F.xxhash64(F.lit(config.seed), "source"), _PARTS)
    preceding_window = (
        Window.partitionBy("source")
        .orderBy("stretch")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    start = offset + F.coalesce(
        F.sum(F.col("docs") * F.col("expected")).over(preceding_window), F.lit(0)
    )
    range_starts = materialize(
        range_rates.withColumn("start", start).drop("docs", "words"), "starts"
    )

    range_window = Window.partitionBy("source", "stretch").orderBy(
        "size", "draw", *tie_break_cols
    )
    cumsum = F.col("start") + F.sum("expected").over(
        range_window.rowsBetween(Window.unboundedPreceding, 0)
    )
    summed = assigned.join(
        range_starts.hint("shuffle_hash"), ["source", "stretch"], "left"
    ).withColumn("reached", cumsum)
    copies = F.expr(f"reached div {_PARTS} - (reached - expected) div {_PARTS}").cast(
        "int"
    )
    return unnest_columns(
        summed.withColumn("copies", copies), "size", "source_size", "target", "copies"
    )


def mix_sources(
    docs: DataFrame,
    config: MixConfig,
    text: str = "text",
    source: str = "source",
    key: str = "doc_id",
) -> DataFrame:
    """Return the mixed corpus: each row, unchanged, repeated according to :func:`plan_mix` with sizes in words."""
    nested = nest_columns(
        docs,
        source=F.col(source),
        key=F.col(key),
        size=word_count(text),
        text_hash=F.xxhash64(text),
    )
    planned = plan_mix(
        nested, config, F.col("size"), key="key", tie_break=F.col("text_hash")
    )
    return unnest_columns(
        planned.withColumn("copy", F.explode(F.array_repeat(F.lit(0), F.col("copies"))))
    )
