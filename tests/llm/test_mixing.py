import math
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from churnloom.llm.mixing import MixConfig, mix_sources, plan_mix, word_count
from churnloom.llm.queries import MIX_CONFIG, source_mix
from churnloom.sources.literals import create_literal_df
from tests.helpers import assert_same_rows, collect_tuples, values
from tests.llm.corpus import (
    assert_columns_preserved,
    documents,
    make_edge_case_documents,
    with_conflicting_columns,
)

DOCUMENT_SIZES_SCHEMA = "doc_id long, source string, words long"


def compute_mix_targets(spark, sizes: dict[str | None, int], config: MixConfig) -> dict:
    sizes_df = create_literal_df(
        spark,
        [(0, source, size) for source, size in sizes.items()],
        DOCUMENT_SIZES_SCHEMA,
    )
    return dict(
        collect_tuples(plan_mix(sizes_df, config, F.col("words")), "source", "target")
    )


def assert_near_targets(plan_rows: list) -> None:
    by_source = defaultdict(list)
    for row in plan_rows:
        by_source[row.source].append(row)
    for rows in by_source.values():
        assert {row.source_size for row in rows} == {sum(row.size for row in rows)}
        rate = rows[0].target / rows[0].source_size
        assert {row.copies for row in rows} <= {math.floor(rate), math.ceil(rate)}
        assert abs(sum(row.copies for row in rows) - rate * len(rows)) < 1.01
        assert abs(sum(row.copies * row.size for row in rows) - rows[0].target) <= max(
            row.size for row in rows
        )


def test_word_count_splits_on_ascii_whitespace(spark):
    docs = documents(spark, enumerate([None, "", " a\tb\x0bc\r\n", "a\xa0b\u3000c"]))
    assert values(docs.select(word_count().alias("words")), "words") == [0, 0, 3, 1]


def test_redistributes_excess_budget_from_capped_sources(spark):
    # In code point order the weights are Z 3, a 1, b 2, é 3 and null 1. The total budget is 1,500 words.
    targets = compute_mix_targets(
        spark, {"a": 400, "é": 290, None: 300, "Z": 10, "b": 0}, MIX_CONFIG
    )
    assert targets == pytest.approx({"Z": 20, "a": 450, "b": 0, "é": 580, None: 450})


def test_targets_with_named_weights_and_infeasible_budget(spark):
    sizes = {"a": 100, "b": 100, None: 100}
    assert compute_mix_targets(
        spark, sizes, MixConfig({"a": 2, None: 1}, budget=0.5)
    ) == pytest.approx({"a": 100, "b": 0, None: 50})
    assert compute_mix_targets(spark, sizes, MixConfig({"a": 1}, budget=9)) == {
        "a": 200,
        "b": 0,
        None: 0,
    }


def test_skewed_source_is_balanced_and_near_target_regardless_of_partitioning(
    spark, many_partitions
):
    source = F.when(F.col("id") % 3 > 0, "hot").otherwise(
        F.concat(F.lit("s"), F.col("id") % 4)
    )
    docs = spark.range(9000).select(F.col("id").alias("doc_id"), source.alias("source"))
    size = F.pmod(F.hash("doc_id"), 500)
    plan_rows = (
        plan_mix(docs, MIX_CONFIG, size)
        .withColumn("task", F.spark_partition_id())
        .collect()
    )
    assert_near_targets(plan_rows)
    assert max(Counter(row.task for row in plan_rows).values()) < 2000
    repartitioned_plan_df = plan_mix(docs.repartition(3), MIX_CONFIG, size)
    assert_same_rows(
        collect_tuples(repartitioned_plan_df, "doc_id", "copies"),
        [(row.doc_id, row.copies) for row in plan_rows],
    )


def test_duplicate_rows_do_not_skew_partitions(spark, many_partitions):
    docs = spark.range(40_000).select(
        F.least("id", F.lit(20_000)).alias("doc_id"), F.lit("web").alias("source")
    )
    plan_rows = (
        plan_mix(docs, MIX_CONFIG, F.col("doc_id") % 7)
        .withColumn("task", F.spark_partition_id())
        .collect()
    )
    assert (
        len(plan_rows) == 40_000
        and max(Counter(row.task for row in plan_rows).values()) < 12_000
    )
    assert_near_targets(plan_rows)


def test_seed_determines_sampled_documents(spark):
    docs = documents(spark, [(doc_id, "a b c") for doc_id in range(200)])
    first_ids, second_ids = (
        set(values(mix_sources(docs, MixConfig([1], 0.25, seed=seed)), "doc_id"))
        for seed in (1, 2)
    )
    assert len(first_ids) == len(second_ids) == 50 and first_ids != second_ids


def test_emits_planned_copies_of_edge_case_rows_unchanged(spark):
    edge_case_df = with_conflicting_columns(make_edge_case_documents(spark))
    mixed_df = mix_sources(edge_case_df, MIX_CONFIG)
    assert_columns_preserved(mixed_df, edge_case_df)
    plan_rows = plan_mix(
        edge_case_df, MIX_CONFIG, word_count(), tie_break=F.xxhash64("text")
    ).collect()
    assert len(plan_rows) == edge_case_df.count()
    assert_near_targets(plan_rows)
    expected = [(row.doc_id, row.text) for row in plan_rows for _ in range(row.copies)]
    assert Counter(collect_tuples(mixed_df, "doc_id", "text")) == Counter(expected)


def test_allocates_full_budget_on_sample_data(spark, sample_dir):
    rows = source_mix(spark, sample_dir).collect()
    assert_near_targets(rows)
    assert all(row.taken == row.copies * row.size <= 2 * row.size for row in rows)
    assert sum({row.source: row.target for row in rows}.values()) == pytest.approx(
        1.5 * sum(row.size for row in rows)
    )
