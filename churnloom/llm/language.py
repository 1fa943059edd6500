"""Compression-based language identification.

Each language has a zstandard raw-content dictionary of its most frequent words. A text is compressed with every
dictionary and assigned the language with the smallest output. It is rejected when the runner-up is nearly as small.
"""

import math
from collections.abc import Mapping

import regex
import zstandard
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from churnloom.llm.columns import (
    nest_columns,
    map_texts,
    own,
    unnest_columns,
    with_struct_fields,
)

UNDETERMINED = "und"
MAX_LANGUAGES = 500

_NON_WORD = regex.compile(r"[^\p{L}\p{M} ]+")
_LETTER = regex.compile(r"\p{L}")
_MAX_ENTRY_LENGTH = 32
# Oversample, since deduplication will remove some of the sampled rows.
_OVERSAMPLING_FACTOR = 3
_PREDICTION_SCHEMA = "lang_pred string, score double, margin double, rejected boolean"

# The difference in compressed bytes that makes one language e times as likely as another.
_BYTES_PER_NAT = 1.5


def _tokenize(text: str) -> list[str]:
    """Split text into lowercase runs of letters, since digits, punctuation and case do not indicate the language."""
    return _NON_WORD.sub(" ", text.lower()).split()


def _extract_dictionary_entries(text: str) -> list[str]:
    """Return a text's distinct words, splitting the long tokens found in scripts without spaces."""
    words = set(_tokenize(text))
    return list(
        {
            word[i : i + _MAX_ENTRY_LENGTH]
            for word in words
            for i in range(0, len(word), _MAX_ENTRY_LENGTH)
        }
    )


def _sample_training_texts(
    labelled_df: DataFrame, doc_counts: Mapping[str, int], sample_docs: int
) -> DataFrame:
    """Sample up to ``sample_docs`` distinct texts per language, shuffling only a small multiple of that many rows."""
    sampling_rates = F.map_from_arrays(
        F.lit(list(doc_counts)).cast("array<string>"),
        F.lit(
            [
                _OVERSAMPLING_FACTOR * sample_docs / count
                for count in doc_counts.values()
            ]
        ).cast("array<double>"),
    )
    oversampled_df = labelled_df.filter(
        F.col("draw") < sampling_rates[F.col("lang")]
    ).distinct()
    rank = F.row_number().over(Window.partitionBy("lang").orderBy("draw"))
    return oversampled_df.withColumn("place", rank).filter(
        F.col("place") <= sample_docs
    )


def learn_dictionaries(
    docs: DataFrame,
    text: str = "text",
    lang: str = "lang",
    sample_docs: int = 1000,
    dictionary_bytes: int = 2**16,
) -> dict[str, bytes]:
    """Build one dictionary per language from a hash-based sample of up to ``sample_docs`` of its documents.

    Languages are ordered by descending document count. Each dictionary holds the words with the highest document
    frequency, most frequent last, where back-references are cheapest. Rows with no label or no letters contribute
    no words, and duplicate texts count once. An empty table yields no dictionaries; more than ``MAX_LANGUAGES``
    distinct labels raises ``ValueError``.
    """
    doc_counts = dict(
        docs.select(lang).dropna().groupBy(lang).count().take(MAX_LANGUAGES + 1)
    )
    if len(doc_counts) > MAX_LANGUAGES:
        raise ValueError(
            f"The label has over {MAX_LANGUAGES} values, which is too many for languages"
        )
    sample_key = F.shiftrightunsigned(F.xxhash64(text), 11) / 2.0**53
    labelled_df = docs.select(
        F.col(lang).alias("lang"), F.col(text).alias("text"), sample_key.alias("draw")
    ).dropna()
    sample_df = _sample_training_texts(labelled_df, doc_counts, sample_docs)
    entries_df = sample_df.select(
        "lang",
        map_texts(lambda: _extract_dictionary_entries, "array<string>", "text").alias(
            "words"
        ),
    )
    word_counts_df = (
        entries_df.select("lang", F.explode("words").alias("word"))
        .groupBy("lang", "word")
        .count()
    )

    frequency_window = Window.partitionBy("lang").orderBy(
        F.desc("count"), F.xxhash64("word"), "word"
    )
    offsets_df = word_counts_df.withColumn(
        "end", F.sum(F.octet_length("word") + 1).over(frequency_window)
    )
    sorted_words = F.sort_array(F.collect_list(F.struct("end", "word")), asc=False)[
        "word"
    ]
    contents_df = (
        offsets_df.filter(F.col("end") <= dictionary_bytes)
        .groupBy("lang")
        .agg(F.array_join(sorted_words, " "))
    )
    sorted_rows = sorted(
        contents_df.collect(), key=lambda row: (-doc_counts[row.lang], row.lang)
    )
    return {language: f" {content} ".encode() for language, content in sorted_rows}


def _build_compressor(content: bytes) -> zstandard.ZstdCompressor:
    params = zstandard.ZstdCompressionParameters(
        window_log=18,
        hash_log=16,
        chain_log=16,
        search_log=3,
        min_match=4,
        strategy=zstandard.STRATEGY_LAZY,
    )
    dictionary = zstandard.ZstdCompressionDict(
        content.rjust(16), dict_type=zstandard.DICT_TYPE_RAWCONTENT
    )
    dictionary.precompute_compress(compression_params=params)
    return zstandard.ZstdCompressor(dict_data=dictionary, compression_params=params)


class _Classifier:
    # Compress long texts in chunks so the dictionary always stays within the compression window.
    piece_bytes = 2**13
    # Pad the input because the compressor skips matching on its final bytes, which may be all of a short text.
    padding = b" " + bytes(16)

    def __init__(self, dictionaries: Mapping[str, bytes], min_margin: float):
        self.languages = list(dictionaries)
        self.min_margin = min_margin
        # With only one language, use compression without a dictionary as the baseline.
        baselines = [b""] if len(dictionaries) == 1 else []
        self.compressors = [
            _build_compressor(content)
            for content in [*dictionaries.values(), *baselines]
        ]

    def __call__(self, text: str) -> tuple[str, float, float, bool]:
        if not self.languages or not _LETTER.search(text):
            return UNDETERMINED, 0.0, 0.0, True
        data = " ".join(["", *_tokenize(text)]).encode()
        chunks = [
            data[i : i + self.piece_bytes] + self.padding
            for i in range(0, len(data), self.piece_bytes)
        ]
        sizes = [
            sum(len(compressor.compress(chunk)) for chunk in chunks)
            for compressor in self.compressors
        ]
        best_index = min(range(len(self.languages)), key=sizes.__getitem__)
        runner_up_size = min(
            size for index, size in enumerate(sizes) if index != best_index
        )
        margin = max(0.0, 1 - sizes[best_index] / runner_up_size)
        weights = [math.exp((min(sizes) - size) / _BYTES_PER_NAT) for size in sizes]
        return (
            self.languages[best_index],
            weights[best_index] / sum(weights),
            margin,
            margin < self.min_margin,
        )


def _predict_language(
    docs: DataFrame, dictionaries: Mapping[str, bytes], text: str, min_margin: float
) -> Column:
    if len(dictionaries) > MAX_LANGUAGES:
        raise ValueError(
            f"At most {MAX_LANGUAGES} dictionaries can be sent to the executors"
        )
    broadcast_dictionaries = docs.sparkSession.sparkContext.broadcast(
        dict(dictionaries)
    )
    return map_texts(
        lambda: _Classifier(broadcast_dictionaries.value, min_margin),
        _PREDICTION_SCHEMA,
        text,
    )


def identify_language(
    docs: DataFrame,
    dictionaries: Mapping[str, bytes],
    text: str = "text",
    min_margin: float = 0.01,
) -> DataFrame:
    """Add language prediction columns based on each row's full text, without a shuffle.

    ``lang_pred`` is the language that compresses the text best, with ties broken by dictionary order, and ``score``
    is its confidence, from 0 to 1. ``margin`` is the fraction of bytes saved relative to the runner-up; below
    ``min_margin`` the text is ``rejected`` and ``lang_pred`` is unreliable. If the text is null or has no letters,
    or there are no dictionaries, the row is rejected as ``und`` with score 0. Duplicate rows are preserved.
    """
    return with_struct_fields(
        docs, _predict_language(docs, dictionaries, text, min_margin)
    )


def filter_by_language_confidence(
    docs: DataFrame,
    dictionaries: Mapping[str, bytes],
    text: str = "text",
    lang: str = "lang",
    min_margin: float = 0.01,
) -> DataFrame:
    """Keep the rows that :func:`identify_language` does not reject, filling null labels with the prediction."""
    accepted_df = nest_columns(
        docs, finding=_predict_language(docs, dictionaries, text, min_margin)
    ).filter(~F.col("finding.rejected"))
    return unnest_columns(
        accepted_df.withColumn(lang, F.coalesce(own(lang), "finding.lang_pred")), lang
    )
