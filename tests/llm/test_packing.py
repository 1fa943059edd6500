import os
import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from churnloom.llm.packing import (
    assemble_sequences,
    best_fit,
    improve_packing,
    pack_lengths,
    pack_pieces,
)
from churnloom.llm.queries import packed_documents, read_corpus_table
from churnloom.llm.tokens import (
    DEFAULT_VOCABULARY,
    TOKEN_TYPE,
    Encoder,
    tokenize_documents,
)
from churnloom.sources.literals import create_literal_df
from tests.helpers import collect_tuples
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_columns_preserved,
    documents,
    make_edge_case_documents,
    with_conflicting_columns,
)


def vocabulary_path(name: str = DEFAULT_VOCABULARY) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def validate_and_count_sequences(rows: list, capacity: int) -> int:
    """Assert that every sequence is contiguous and within capacity, then return the sequence count."""
    sequence_lengths = Counter()
    for row in sorted(rows, key=lambda row: row.offset):
        assert row.offset == sequence_lengths[row.sequence_id]
        sequence_lengths[row.sequence_id] += row.length
    assert max(sequence_lengths.values()) <= capacity
    return len(sequence_lengths)


@pytest.mark.parametrize("name", [DEFAULT_VOCABULARY, "word_bpe_49k.json"])
def test_token_ids_match_tokenizers_library(name):
    parts = [
        "a",
        "B",
        "é",
        "工",
        "🙂",
        "1",
        "'s",
        "'",
        " ",
        "  ",
        "\n",
        "\t",
        "\x1c",
        "\x85",
        "\xa0",
        ".",
        "<|",
        "the",
    ]
    texts = ["".join(random.Random(seed).choices(parts, k=40)) for seed in range(300)]
    texts += [
        *EDGE_CASE_TEXTS[1:],
        "".join(texts) * 9,
        "a <|endoftext|> b",
        " " * 200_000,
    ]
    encoder = Encoder(*Encoder.arguments(vocabulary_path(name)))
    tokenizer = Tokenizer.from_file(vocabulary_path(name))
    assert (encoder.merger is not None) == (name == DEFAULT_VOCABULARY)
    for text in texts:
        assert (
            sum(encoder.stretches(text), [])
            == tokenizer.encode(text, add_special_tokens=False).ids
        )


def test_splits_only_oversized_documents_with_remainder_first(spark):
    docs = documents(
        spark, [(0, None), (1, ""), (2, " a" * 3), (3, " a" * 4), (4, " a" * 7)]
    )
    pieces = collect_tuples(
        tokenize_documents(docs, max_tokens=4), "doc_id", "piece", "start", "length"
    )
    assert pieces == [
        (0, 0, 0, 1),
        (1, 0, 0, 1),
        (2, 0, 0, 4),
        (3, 0, 0, 1),
        (3, 1, 1, 4),
        (4, 0, 0, 4),
        (4, 1, 4, 4),
    ]


@pytest.mark.parametrize(
    ("bins", "fewest"),
    [
        ([[5], [3], [2]], 1),
        ([[4, 4], [3, 3, 3], [3]], 2),
        ([[3, 3, 3], [7, 2], [5], [5], [2]], 3),
    ],
    ids=["moves", "one for one", "two for one"],
)
def test_moves_and_swaps_reduce_bin_count(bins, fewest):
    assert len(improve_packing(bins, 10)) == fewest


def test_local_search_outperforms_best_fit_decreasing():
    lengths = random.Random(0).choices(range(400, 900), k=1500)
    baseline_bins = best_fit(sorted(lengths, reverse=True), 2048)
    lower_bound = sum(lengths) / 2048
    assert len(baseline_bins) > 1.04 * lower_bound
    assert len(pack_lengths(lengths, 2048)) < 1.02 * lower_bound


@settings(database=None, deadline=None)
@given(st.lists(st.integers(1, 30), max_size=60))
def test_local_search_preserves_pieces_and_never_reduces_sum_of_squared_loads(lengths):
    initial_bins = best_fit(lengths, 30)
    bins = improve_packing(initial_bins, 30)
    assert sorted(sum(bins, [])) == sorted(lengths) and all(
        0 < sum(items) <= 30 for items in bins
    )
    assert sum(sum(items) ** 2 for items in bins) >= sum(
        sum(items) ** 2 for items in initial_bins
    )


def test_duplicate_rows_are_distributed_evenly_across_groups(spark):
    pieces_df = with_conflicting_columns(
        spark.range(4000).select(F.lit(25).alias("length"))
    )
    packed_df = pack_pieces(pieces_df, capacity=100, group_sequences=100)
    assert_columns_preserved(packed_df, pieces_df, "sequence_id", "offset")
    rows = packed_df.withColumn("task", F.spark_partition_id()).collect()
    assert len(rows) == 4000 and 1000 <= validate_and_count_sequences(rows, 100) <= 1011
    assert max(Counter(row.task for row in rows).values()) < 1500


@pytest.mark.parametrize("length", [None, 0, 11])
def test_rejects_invalid_piece_length(spark, length):
    with pytest.raises(ValueError, match="1 pieces"):
        pack_pieces(
            create_literal_df(spark, [(length,), (3,)], "length long"), capacity=10
        )


def test_edge_case_rows_round_trip_through_assembled_sequences(spark):
    edge_case_df = with_conflicting_columns(make_edge_case_documents(spark)).withColumn(
        "number", F.monotonically_increasing_id()
    )
    packed_df = pack_pieces(tokenize_documents(edge_case_df, key="number"))
    sequences = {
        row.sequence_id: np.frombuffer(row.ids, TOKEN_TYPE)
        for row in assemble_sequences(packed_df).collect()
    }
    tokens_by_doc = defaultdict(list)
    for row in packed_df.orderBy("piece").collect():
        tokens_by_doc[row.number] += sequences[row.sequence_id][
            row.offset : row.offset + row.length
        ].tolist()
    tokenizer = Tokenizer.from_file(vocabulary_path())
    assert all(token_ids[-1] == 0 for token_ids in tokens_by_doc.values())
    decoded = {
        row_id: tokenizer.decode(token_ids[:-1])
        for row_id, token_ids in tokens_by_doc.items()
    }
    assert decoded == {row.number: row.text or "" for row in edge_case_df.collect()}


def test_packs_all_sample_tokens_with_near_optimal_sequence_count(spark, sample_dir):
    tokenizer = Tokenizer.from_file(vocabulary_path())
    docs = read_corpus_table(spark, sample_dir, "documents").collect()
    tokens_by_doc = {
        row.doc_id: [*tokenizer.encode(row.text, add_special_tokens=False).ids, 0]
        for row in docs
    }
    rows = packed_documents(spark, sample_dir).collect()
    for row in rows:
        assert row.ids_crc32 == zlib.crc32(
            np.array(
                tokens_by_doc[row.doc_id][row.start : row.start + row.length], "<u4"
            )
        )
    total_tokens = sum(map(len, tokens_by_doc.values()))
    assert sum(row.length for row in rows) == total_tokens
    assert validate_and_count_sequences(rows, 2048) <= 1.005 * total_tokens / 2048 + 1
