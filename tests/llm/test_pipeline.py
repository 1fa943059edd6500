from collections import Counter

import pytest

import corpus_pipeline
from churnloom.llm import queries
from churnloom.sources.scratch import materialize
from tests.helpers import values
from tests.llm.corpus import (
    documents,
    make_edge_case_documents,
    prose,
    with_conflicting_columns,
    write_folder,
)

QUERIES = [
    queries.quality_scores,
    queries.page_texts,
    queries.document_shards,
    queries.secret_findings,
    queries.embedding_neighbours,
    queries.document_languages,
    queries.source_mix,
    queries.near_duplicates,
    queries.packed_documents,
    corpus_pipeline.run,
]


def test_each_stage_processes_previous_stage_output(spark):
    clean_rows = [
        (doc_id, prose(doc_id, 300, lang), lang, f"s{doc_id % 3}")
        for doc_id, lang in enumerate(["en", "de"] * 30, start=200)
    ]
    # The password is a fake test value.
    dirty_rows = [
        (300, clean_rows[0][1]),
        (301, clean_rows[0][1].upper()),
        (302, f"{prose(302)} password=not-a-real-one"),
    ]
    docs = with_conflicting_columns(
        documents(spark, clean_rows + dirty_rows).union(make_edge_case_documents(spark))
    )

    results = {}
    for name, stage in corpus_pipeline.STAGES:
        input_df = docs
        docs = materialize(stage(spark, docs, "unused"), name)
        assert name == "packing" or docs.dtypes == input_df.dtypes
        results[name] = docs.collect()
    id_counts = {
        name: Counter(row.doc_id for row in rows) for name, rows in results.items()
    }

    assert set(id_counts["language_id"]) >= {*range(200, 260), 300, 301, 302}
    assert id_counts["language_id"].keys().isdisjoint([0, 1, 2, 4])
    assert id_counts["language_id"] - id_counts["near_dedup"] == {
        100: 2,
        300: 1,
        301: 1,
    }
    assert id_counts["secret_scan"] == id_counts["near_dedup"]
    redacted_texts = {row.text for row in results["secret_scan"]} - {
        row.text for row in results["near_dedup"]
    }
    assert redacted_texts == {f"{prose(302)} password=[REDACTED]"}
    assert all(row.n_chars == len(row.text) for row in results["secret_scan"])
    assert id_counts["source_mixing"] != id_counts["secret_scan"]
    assert (
        id_counts["source_mixing"]
        <= id_counts["secret_scan"] + id_counts["secret_scan"]
    )
    assert (
        Counter(row.doc_id for row in results["packing"] if row.piece == 0)
        == id_counts["source_mixing"]
    )


def test_pipeline_runs_end_to_end_on_sample_data(spark, sample_dir):
    first_pieces_df = corpus_pipeline.run(spark, sample_dir).filter("piece = 0")
    copy_counts = Counter(values(first_pieces_df, "doc_id"))
    assert set(copy_counts.values()) == {1, 2}
    assert (
        len(copy_counts)
        > 0.7 * queries.read_corpus_table(spark, sample_dir, "documents").count()
    )


@pytest.fixture(scope="module")
def no_rows(spark, sample_dir, tmp_path_factory):
    tables = ("documents", "labels", "pages", "embeddings")
    empty_tables = {
        table: queries.read_corpus_table(spark, sample_dir, table).limit(0)
        for table in tables
    }
    return write_folder(tmp_path_factory.mktemp("no-rows"), **empty_tables)


@pytest.mark.parametrize("query", QUERIES)
def test_empty_input_returns_no_rows(spark, no_rows, query):
    assert query(spark, no_rows).collect() == []
