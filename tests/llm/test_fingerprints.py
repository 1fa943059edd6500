import random

import pytest
from pyspark.sql import functions as F

from churnloom.llm.fingerprints import (
    GEAR_TABLE,
    Chunker,
    chunk_fingerprint,
    containment,
    fingerprint_to_hex,
)
from churnloom.sources.literals import create_literal_df
from tests.helpers import collect_tuples, values
from tests.llm.corpus import make_edge_case_documents, prose, with_conflicting_columns


def chunk_bytewise(data: bytes, chunker: Chunker) -> list[bytes]:
    chunks, start, rolling_hash = [], 0, 0
    for end, byte in enumerate(data, start=1):
        rolling_hash = (2 * rolling_hash + int(GEAR_TABLE[byte])) % 2**16
        length = end - start
        cut_probability = (
            chunker.normalisation ** (1 if length > chunker.usual else -1)
            / chunker.usual
        )
        if (
            length == chunker.largest
            or end == len(data)
            or length >= chunker.smallest
            and rolling_hash < int(cut_probability * 2**16)
        ):
            chunks.append(data[start:end])
            start = end
    return chunks


def compute_containment_scores(
    spark, *pairs: tuple[str | None, str | None]
) -> list[float]:
    texts_df = create_literal_df(spark, pairs, "part string, whole string")
    fingerprints_df = texts_df.withColumns(
        {name: chunk_fingerprint(name) for name in texts_df.columns}
    )
    return values(
        fingerprints_df.select(containment("part", "whole").alias("share")), "share"
    )


@pytest.mark.parametrize("size", [0, 1, 7, 16, 17, 20_000])
def test_chunks_match_reference_rolling_hash(size):
    for data in (
        random.Random(size).randbytes(size),
        bytes(size),
        prose(1, size).encode()[:size],
    ):
        assert Chunker().chunks(data) == chunk_bytewise(data, Chunker())


def test_normalisation_narrows_chunk_size_distribution():
    data = random.Random(0).randbytes(200_000)
    baseline_sizes, normalised_sizes = (
        [len(chunk) for chunk in Chunker(normalisation=level).chunks(data)]
        for level in (1, 4)
    )
    assert (
        sum(30 < size < 70 for size in normalised_sizes) / len(normalised_sizes) > 0.8
    )
    assert sum(30 < size < 70 for size in baseline_sizes) / len(baseline_sizes) < 0.5


def test_containment_measures_shared_bytes_regardless_of_offset(spark):
    first, second = prose(1, 1500), prose(2, 3000)
    scores = compute_containment_scores(
        spark,
        (first, "x" + first),
        (first, second + first),
        (first + second, first),
        (first + second, second + first),
    )
    assert scores == pytest.approx([1, 1, 1 / 3, 1], abs=0.04)
    assert compute_containment_scores(spark, (first, first), (first, second)) == [1, 0]


def test_empty_texts_match_only_other_empty_texts(spark):
    assert compute_containment_scores(
        spark, (None, ""), ("", "a"), ("a", None), ("a", "a")
    ) == [1, 0, 0, 1]
    assert compute_containment_scores(spark) == []


def test_edge_case_rows_have_one_fingerprint_per_text(spark):
    edge_case_df = with_conflicting_columns(make_edge_case_documents(spark)).withColumn(
        "own", chunk_fingerprint()
    )
    pairs = set(
        collect_tuples(
            edge_case_df, F.coalesce("text", F.lit("")), fingerprint_to_hex("own")
        )
    )
    assert (
        len(pairs)
        == len({text for text, _ in pairs})
        == len({fingerprint for _, fingerprint in pairs})
    )
    assert ("", "") in pairs and all(
        len(fingerprint) % 16 == 0 for _, fingerprint in pairs
    )


def test_rejects_invalid_chunk_sizes():
    with pytest.raises(ValueError, match="must rise"):
        Chunker(smallest=50, usual=40)
