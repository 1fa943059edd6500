import random
import re
from itertools import combinations

import pytest
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from churnloom.llm.components import connected_components
from churnloom.llm.queries import near_duplicates, read_corpus_table
from churnloom.llm.simhash import (
    find_similarity_edges,
    drop_near_duplicates,
    near_duplicate_groups,
    simhash,
)
from churnloom.sources.literals import create_literal_df
from tests.helpers import get_physical_plan, collect_tuples, values
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_columns_preserved,
    documents,
    make_edge_case_documents,
    prose,
    with_conflicting_columns,
    write_folder,
)


def plain_simhash(text: str | None) -> int:
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingles = [
        " ".join(words[start : start + 3])
        for start in range(max(len(words) - 2, bool(words)))
    ]
    bit_columns = zip(
        *(f"{xxh64_intdigest(shingle.encode(), 42):064b}" for shingle in shingles),
        strict=True,
    )
    return int(
        "0"
        + "".join("01"[2 * bits.count("1") > len(shingles)] for bits in bit_columns),
        2,
    )


def compute_reference_components(edges) -> dict[int, int]:
    components: dict[int, set[int]] = {}
    for left, right in edges:
        if right not in components.get(left, ()):
            merged = components.get(left, {left}) | components.get(right, {right})
            components |= dict.fromkeys(merged, merged)
    return {
        node: min(component)
        for node, component in components.items()
        if node != min(component)
    }


def test_simhash_matches_reference_implementation(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        "One",
        "one TWO",
        "a b c",
        "a b c d",
        "É é\x1cx\x0by\x85z w",
        "a b " * 9,
    ]
    fingerprints = values(
        documents(spark, enumerate(texts)).select(simhash().alias("own")), "own"
    )
    assert [fingerprint % 2**64 for fingerprint in fingerprints] == list(
        map(plain_simhash, texts)
    )


@pytest.mark.parametrize("max_distance", [1, 3, 4])
def test_similarity_edges_yield_same_components_as_brute_force(
    spark, many_partitions, max_distance
):
    rng, fingerprints = random.Random(max_distance), {0, 2**63, 2**64 - 1}
    for centre in [rng.getrandbits(64) for _ in range(120)]:
        for _ in range(4):
            fingerprints.add(
                centre
                ^ sum(1 << bit for bit in rng.sample(range(64), rng.randint(0, 4)))
            )
    # Add skew: many fingerprints share one of two adjacent segment values.
    fingerprints |= {
        high_bits << 32 | rng.getrandbits(14) for high_bits in (6, 7) for _ in range(90)
    }
    signed = {value: (value + 2**63) % 2**64 - 2**63 for value in fingerprints}
    reference_edges = [
        (signed[a], signed[b])
        for a, b in combinations(fingerprints, 2)
        if (a ^ b).bit_count() <= max_distance
    ]

    fingerprints_df = create_literal_df(
        spark, [(value,) for value in signed.values()], "fingerprint long"
    )
    assert compute_reference_components(
        collect_tuples(
            find_similarity_edges(fingerprints_df, max_distance, tile_side=16)
        )
    ) == compute_reference_components(reference_edges)


def test_connected_components_on_chain_star_and_random_graphs(spark):
    rng = random.Random(0)
    shuffled_nodes = rng.sample(range(-500, 0), 300)
    edges = [
        *zip(shuffled_nodes, shuffled_nodes[1:], strict=False),
        *((node, node + 1) for node in range(200)),
    ]
    edges += [(1500, node) for node in range(1000, 2000)] * 2
    edges += [
        (rng.randrange(3000, 4000), rng.randrange(3000, 4000)) for _ in range(500)
    ]
    actual = collect_tuples(
        connected_components(
            create_literal_df(spark, [*edges, (None, 1)], "a long, b long")
        )
    )
    assert sorted(actual) == sorted(compute_reference_components(edges).items())


def test_near_duplicate_groups_match_brute_force_on_sample_data(
    spark, sample_dir, tmp_path
):
    docs = collect_tuples(
        read_corpus_table(spark, sample_dir, "documents"), "doc_id", "text"
    )
    docs += [(-1 - doc_id, f"{text} More.") for doc_id, text in docs[:100]]
    data_dir = write_folder(tmp_path, documents=documents(spark, docs))
    fingerprints = {doc_id: plain_simhash(text) for doc_id, text in docs}
    roots = compute_reference_components(
        (a, b)
        for a, b in combinations(fingerprints, 2)
        if (fingerprints[a] ^ fingerprints[b]).bit_count() <= 3
    )
    expected = [
        (doc_id, f"{fingerprint:016x}", roots.get(doc_id, doc_id))
        for doc_id, fingerprint in fingerprints.items()
    ]
    assert sorted(collect_tuples(near_duplicates(spark, data_dir))) == sorted(expected)
    assert any(
        fingerprints[doc_id] != fingerprints[root] for doc_id, root in roots.items()
    )


def test_duplicate_texts_do_not_skew_partitions(spark, many_partitions):
    text = F.when(F.col("id") % 2 == 1, "the same words").otherwise(
        F.col("id").cast("string")
    )
    groups_df = near_duplicate_groups(
        spark.range(12_000).select(F.col("id").alias("doc_id"), text.alias("text"))
    )
    partition_counts = collect_tuples(
        groups_df.groupBy(F.spark_partition_id()).agg(
            F.count_if(F.col("component_id") == 1)
        )
    )
    assert (
        sum(count for _, count in partition_counts)
        == 6000
        > 3 * max(count for _, count in partition_counts)
    )


def test_groups_edge_case_rows(spark):
    rows = collect_tuples(
        near_duplicate_groups(
            with_conflicting_columns(make_edge_case_documents(spark))
        ),
        "doc_id",
        "component_id",
    )
    assert len(rows) == make_edge_case_documents(spark).count()
    assert {row for row in rows if row[0] != row[1]} == {(1, 0), (2, 0), (None, 0)}


def test_deduplication_keeps_one_row_per_group_and_shuffles_text_once(
    spark, many_partitions
):
    original = prose(9, 6000)
    duplicates_df = documents(
        spark, [(202, original), (201, f"{original} More."), (None, original.upper())]
    )
    docs = with_conflicting_columns(
        make_edge_case_documents(spark).union(duplicates_df)
    )
    deduplicated_df = drop_near_duplicates(docs)
    assert_columns_preserved(deduplicated_df, docs)
    # One shuffle on these keys is for the documents; the other is for the group representatives.
    assert (
        get_physical_plan(deduplicated_df).count("Exchange hashpartitioning(key_hash")
        == 2
    )
    assert sorted(values(deduplicated_df, "doc_id"), key=str) == sorted(
        [0, 3, 4, 5, 6, 7, 100, 101, 101, 102, 201, None], key=str
    )
