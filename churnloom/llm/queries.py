"""Queries that run the corpus operators with production settings, as functions of ``(spark, data_dir)``.

``data_dir`` contains ``documents`` (doc_id, text, lang, source, n_chars), ``labels`` (doc_id, quality), ``pages``
(page_id, url, html) and ``embeddings`` (vec_id, embedding), each stored as ``<table>.parquet``.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from churnloom.llm.columns import in_fold
from churnloom.llm.extraction import extract_main_text
from churnloom.llm.language import identify_language, learn_dictionaries
from churnloom.llm.mixing import MixConfig, plan_mix, word_count
from churnloom.llm.neighbours import nearest_neighbours
from churnloom.llm.packing import pack_pieces
from churnloom.llm.quality import fit_quality, text_statistics
from churnloom.llm.secret_scan import PATTERN_KINDS, find_secrets, learn_identifiers
from churnloom.llm.sharding import SHARD_COLUMNS, assign_shards, write_shards
from churnloom.llm.simhash import near_duplicate_groups
from churnloom.llm.tokens import tokenize_documents
from churnloom.sources.scratch import materialize, create_scratch_folder

MIN_QUALITY_SCORE = 0.7
SHARD_BYTES = 16 * 2**20
SHINGLE_WORDS, MAX_BIT_DISTANCE = 3, 3
MIX_CONFIG = MixConfig(weights=(3, 1, 2), budget=1.5, max_epochs=2)
SEQUENCE_TOKENS = 2048


def read_corpus_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{table}.parquet")


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the quality of every document, holding out a quarter of the documents from training."""
    docs = read_corpus_table(spark, data_dir, "documents")
    held_out = in_fold("doc_id", folds=4, fold=2)
    labels = (
        read_corpus_table(spark, data_dir, "labels")
        .filter(~held_out)
        .select("doc_id", "quality")
        .distinct()
    )
    features_df = materialize(
        docs.select("doc_id", text_statistics().alias("statistics")), "statistics"
    )
    model = fit_quality(features_df.join(labels, "doc_id"))
    scored_df = features_df.select(
        "doc_id", held_out.alias("held_out"), model.score().alias("score")
    )
    return scored_df.withColumn(
        "predicted", (F.col("score") >= MIN_QUALITY_SCORE).cast("int")
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of every web page."""
    extracted_df = extract_main_text(
        read_corpus_table(spark, data_dir, "pages").select("page_id", "url", "html")
    )
    return extracted_df.select(
        "page_id", "url", "text", F.length("text").cast("long").alias("n_chars")
    )


def document_shards(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the documents as shards of at most 16 MiB of text and return each document's shard assignment."""
    sharded_df = assign_shards(
        read_corpus_table(spark, data_dir, "documents"), SHARD_BYTES
    )
    written_df = write_shards(
        sharded_df, output_dir or f"{create_scratch_folder(spark, 'outputs')}/shards"
    )
    text_bytes = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long")
    return written_df.select("doc_id", *SHARD_COLUMNS, text_bytes.alias("n_bytes"))


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's secret spans, counts by kind and a SHA-256 digest of the pattern-matched spans."""
    docs = read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda span: span.kind.isin(*kinds))

    def format_spans(spans: Column) -> Column:
        return F.array_join(
            F.transform(
                spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    return find_secrets(docs, learn_identifiers(docs)).select(
        "doc_id",
        *(
            F.size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in PATTERN_KINDS
        ),
        F.sha2(format_spans(filter_by_kind(*PATTERN_KINDS)), 256).alias("base_sha256"),
        format_spans(F.col("secrets")).alias("spans"),
        F.size(filter_by_kind("novel")).cast("long").alias("n_novel"),
    )


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the 20 nearest neighbours of every twentieth embedding by inner product, searching all embeddings."""
    embeddings = read_corpus_table(spark, data_dir, "embeddings")
    return nearest_neighbours(
        embeddings, embeddings.filter(F.col("vec_id") % 20 == 0), k=20
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict every document's language, holding out a fifth of the documents from dictionary training."""
    docs = read_corpus_table(spark, data_dir, "documents")
    held_out = in_fold("doc_id", folds=5, fold=0)
    dictionaries = learn_dictionaries(docs.filter(~held_out))
    return identify_language(
        docs.select("doc_id", held_out.alias("held_out"), "text"), dictionaries
    ).drop("text")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the word count each document contributes to the training mix, with its source's size and target."""
    docs = read_corpus_table(spark, data_dir, "documents")
    sizes = materialize(
        docs.select("doc_id", "source", word_count().alias("size")), "sizes"
    )
    sampled_words = (F.col("copies") * F.col("size")).alias("taken")
    mix_plan = plan_mix(sizes, MIX_CONFIG, F.col("size"))
    return mix_plan.select(
        "doc_id", "size", "source_size", "target", sampled_words, "source", "copies"
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and the smallest id in its near-duplicate group."""
    groups = near_duplicate_groups(
        read_corpus_table(spark, data_dir, "documents"), SHINGLE_WORDS, MAX_BIT_DISTANCE
    )
    return groups.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def sequence_layout(docs: DataFrame, vocabulary: str | None = None) -> DataFrame:
    """Return the position of each document piece in the training sequences, with a checksum of its token ids."""
    pieces = tokenize_documents(docs, SEQUENCE_TOKENS, vocabulary)
    return pack_pieces(
        pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"), SEQUENCE_TOKENS
    )


def packed_documents(
    spark: SparkSession, data_dir: str, vocabulary: str | None = None
) -> DataFrame:
    """Tokenize and pack all documents into sequences of at most 2,048 tokens, returning one row per piece."""
    return sequence_layout(read_corpus_table(spark, data_dir, "documents"), vocabulary)
