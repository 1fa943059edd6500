"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)``, processes the full output of the previous stage, and fits any model it
needs on those documents. All stages except the last preserve their input columns. Null, empty and duplicate rows are
handled as documented by the operators in :mod:`churnloom.llm`, and empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession

from churnloom.llm.language import filter_by_language_confidence, learn_dictionaries
from churnloom.llm.mixing import mix_sources
from churnloom.llm.queries import (
    MAX_BIT_DISTANCE,
    MIX_CONFIG,
    SHINGLE_WORDS,
    read_corpus_table,
    sequence_layout,
)
from churnloom.llm.secret_scan import learn_identifiers, redact_secrets
from churnloom.llm.simhash import drop_near_duplicates
from churnloom.sources.scratch import materialize


def language_id(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with low language confidence, including null or non-alphabetic text, and fill in missing ``lang``.

    Candidate languages come from the documents' labels, so every row is dropped if there are no labels.
    """
    return filter_by_language_confidence(docs, learn_dictionaries(docs))


def near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop exact and near duplicates, keeping the smallest id per group. Texts with no words form a single group."""
    return drop_near_duplicates(docs, SHINGLE_WORDS, MAX_BIT_DISTANCE)


def secret_scan(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact secrets and update ``n_chars``. No rows are dropped, and rows without secrets are unchanged."""
    return redact_secrets(docs, learn_identifiers(docs), length="n_chars")


def source_mixing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample sources to their target weights, using each row at most twice. Duplicates keep their ``doc_id``."""
    return mix_sources(docs, MIX_CONFIG)


def packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize every row, including duplicates, and return each segment's position in the training sequences."""
    return sequence_layout(docs)


STAGES = [
    ("language_id", language_id),
    ("near_dedup", near_dedup),
    ("secret_scan", secret_scan),
    ("source_mixing", source_mixing),
    ("packing", packing),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``, materializing each result to shared storage."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs
