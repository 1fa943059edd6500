import numpy as np
import pytest
from pyspark.sql import functions as F

from churnloom.llm.language import (
    MAX_LANGUAGES,
    identify_language,
    filter_by_language_confidence,
    learn_dictionaries,
)
from churnloom.llm.queries import document_languages, read_corpus_table
from tests.helpers import collect_tuples
from tests.llm.corpus import (
    SYLLABLES,
    assert_columns_preserved,
    documents,
    make_edge_case_documents,
    prose,
    with_conflicting_columns,
)

PREDICTION_COLUMNS = ("lang_pred", "score", "margin", "rejected")


@pytest.fixture(scope="module")
def dictionaries(spark):
    rows = [
        (seed, prose(seed, lang=lang), lang)
        for lang in SYLLABLES
        for seed in range(60 if lang == "en" else 40)
    ]
    rows += [(None, None, "xx"), (1, "123", "yy"), (2, prose(2), None)]
    return learn_dictionaries(documents(spark, rows), dictionary_bytes=8000)


def test_dictionaries_are_size_bounded_and_ordered_by_frequency(dictionaries):
    assert set(dictionaries) == set(SYLLABLES) and next(iter(dictionaries)) == "en"
    assert all(7900 < len(content) <= 8001 for content in dictionaries.values())


def test_sample_is_bounded_deduplicated_and_independent_of_partitioning(spark):
    texts = [first + second for first in "abcdefghij" for second in "klmnopqrst"] + [
        "copy"
    ] * 300
    docs = documents(spark, enumerate(texts))
    learned_dictionaries = learn_dictionaries(docs, sample_docs=20)
    assert 10 <= len(learned_dictionaries["en"].split()) <= 20
    assert (
        learn_dictionaries(docs.repartition(7), sample_docs=20) == learned_dictionaries
    )


def test_identifies_unseen_documents_using_full_text(spark, dictionaries):
    rows = [
        (0, prose(seed, 30, lang).upper(), lang)
        for lang in SYLLABLES
        for seed in range(100, 110)
    ]
    rows.append((0, prose(1, 4000, "en") + prose(2, 20_000, "de"), "de"))
    predictions_df = identify_language(documents(spark, rows), dictionaries)
    assert all(
        row.lang_pred == row.lang and row.score > 0.9 and not row.rejected
        for row in predictions_df.collect()
    )


def test_rejects_low_margin_and_breaks_ties_by_dictionary_order(spark, dictionaries):
    docs = documents(spark, [(0, prose(7))])
    identical_dictionaries = {"b": dictionaries["en"], "a": dictionaries["en"]}
    assert collect_tuples(
        identify_language(docs, identical_dictionaries), *PREDICTION_COLUMNS
    ) == [("b", 0.5, 0.0, True)]
    unknown_script_df = documents(
        spark, [(0, "αυτό δεν είναι καμία από τις γνωστές γλώσσες")]
    )
    assert identify_language(unknown_script_df, dictionaries).first().rejected


def test_handles_one_or_zero_languages(spark, dictionaries):
    docs = documents(spark, [(0, prose(7)), (1, prose(7, lang="ru"))])
    predictions_df = identify_language(docs, {"en": dictionaries["en"]})
    assert collect_tuples(predictions_df, "lang_pred", "rejected") == [
        ("en", False),
        ("en", True),
    ]
    assert learn_dictionaries(docs.limit(0)) == {}
    assert set(collect_tuples(identify_language(docs, {}), *PREDICTION_COLUMNS)) == {
        ("und", 0.0, 0.0, True)
    }


def test_rejects_too_many_distinct_labels(spark):
    docs = spark.range(MAX_LANGUAGES + 1).select(
        F.col("id").cast("string").alias("lang"), F.lit("a").alias("text")
    )
    with pytest.raises(ValueError, match="too many"):
        learn_dictionaries(docs)


def test_handles_edge_case_rows(spark, dictionaries):
    edge_case_df = with_conflicting_columns(make_edge_case_documents(spark)).withColumn(
        "score", F.lit("mine")
    )
    predictions_df = identify_language(edge_case_df, dictionaries)
    assert_columns_preserved(predictions_df, edge_case_df, *PREDICTION_COLUMNS)
    rows = predictions_df.collect()
    assert len(rows) == edge_case_df.count() and all(
        0 <= row.score <= 1 for row in rows
    )
    assert all(
        (row.lang_pred == "und") == (not any(map(str.isalpha, row.text or "")))
        for row in rows
    )

    filtered_df = filter_by_language_confidence(edge_case_df, dictionaries)
    assert filtered_df.columns == edge_case_df.columns
    assert sorted(
        collect_tuples(filtered_df.filter("doc_id >= 100"), "doc_id", "lang")
    ) == [(doc_id, "en") for doc_id in (100, 100, 100, 101, 101, 102)]


def test_identifies_held_out_documents(spark, sample_dir):
    labels = dict(
        collect_tuples(
            read_corpus_table(spark, sample_dir, "documents"), "doc_id", "lang"
        )
    )
    rows = document_languages(spark, sample_dir).collect()
    assert len(rows) == len(labels)
    assert (
        np.mean([row.lang_pred == labels[row.doc_id] for row in rows if row.held_out])
        > 0.98
    )
    assert np.mean([row.rejected for row in rows]) < 0.02
