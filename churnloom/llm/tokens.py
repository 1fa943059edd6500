"""Tokenize documents with a ``tokenizers`` vocabulary file and split the token ids into pieces."""

import json
import os
import re
from collections.abc import Iterator
from functools import cached_property
from itertools import islice
from pathlib import Path

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructField, StructType
from tokenizers import Tokenizer

from churnloom.llm.columns import decode_utf8, encode_utf8

DEFAULT_VOCABULARY = "byte_bpe_50k.json"
TOKEN_TYPE = np.dtype("<u4")

# Pre-tokenization regex that byte-level tokenizers use to split text into words.
_WORD_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
# Safe chunk boundaries: no _WORD_PATTERN match crosses these positions.
_WORD_END = re.compile(r"(?<=\S)[ \n]")
_TEXT_CHUNK_SIZE = 2**16
_PIECES_PER_BATCH = 1024


def _merge_ranks(config: dict) -> dict[bytes, int] | None:
    """Map token bytes to ids for a plain byte-level BPE tokenizer with ids in merge order; otherwise return None."""
    model = config["model"]
    pre_tokenizer = config.get("pre_tokenizer") or {}
    unsupported = [config.get(step) for step in ("normalizer", "truncation", "padding")]
    unsupported += [
        model.get(option)
        for option in ("dropout", "continuing_subword_prefix", "end_of_word_suffix")
    ]
    unsupported += [
        pre_tokenizer.get("add_prefix_space"),
        not pre_tokenizer.get("use_regex", True),
    ]
    if (
        model.get("type") != "BPE"
        or pre_tokenizer.get("type") != "ByteLevel"
        or any(unsupported)
    ):
        return None
    merged_ids = [
        model["vocab"]["".join(merge).replace(" ", "")] for merge in model["merges"]
    ]
    if merged_ids != sorted(set(merged_ids)):
        return None

    # In the vocabulary, printable bytes map to themselves and the rest map to code points starting at U+0100.
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    byte_decoder = dict(enumerate(sorted(set(range(256)) - set(printable)), start=256))
    reachable_ids = set(merged_ids)
    return {
        token.translate(byte_decoder).encode("latin-1"): token_id
        for token, token_id in model["vocab"].items()
        if len(token) == 1 or token_id in reachable_ids
    }


class Encoder:
    """Encoder that produces the same ids as ``tokenizers`` with ``add_special_tokens=False``.

    Uses ``tiktoken`` for ordinary text with a plain byte-level BPE vocabulary, where it is about four times as
    fast. Falls back to ``tokenizers`` for everything else, such as text that contains a special token.
    """

    def __init__(
        self, definition: str, ranks: dict[bytes, int] | None, added_tokens: list[str]
    ):
        self.definition = definition
        self.added_tokens = added_tokens
        self.merger = None
        if ranks:
            self.merger = tiktoken.Encoding(
                "bpe", pat_str=_WORD_PATTERN, mergeable_ranks=ranks, special_tokens={}
            )

    @staticmethod
    def arguments(vocabulary: str | None = None) -> tuple:
        """Load the constructor arguments from a file, by default ``DEFAULT_VOCABULARY`` in ``$TOKENIZER_DIR``."""
        definition = Path(
            vocabulary or Path(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY)
        ).read_text("utf-8")
        config = json.loads(definition)
        return (
            definition,
            _merge_ranks(config),
            [token["content"] for token in config.get("added_tokens", [])],
        )

    @cached_property
    def tokenizer(self) -> Tokenizer:
        return Tokenizer.from_str(self.definition)

    def _general(self, text: str) -> list[int]:
        return self.tokenizer.encode(text, add_special_tokens=False).ids

    def stretches(self, text: str) -> Iterator[list[int]]:
        """Yield the token ids of the full text in chunks, to limit memory use on long texts."""
        if not self.merger or any(token in text for token in self.added_tokens):
            yield self._general(text)
            return
        start = 0
        while start < len(text):
            boundary = _WORD_END.search(text, start + _TEXT_CHUNK_SIZE)
            chunk = text[start : boundary.start() if boundary else len(text)]
            yield (
                self.merger.encode_ordinary(chunk)
                if len(chunk) < 2 * _TEXT_CHUNK_SIZE
                else self._general(chunk)
            )
            start += len(chunk)


def tokenize_documents(
    docs: DataFrame,
    max_tokens: int = 2048,
    vocabulary: str | None = None,
    eos_token_id: int = 0,
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Tokenize documents into one row per piece: the key, ``piece`` (zero-based), ``start``, ``length`` and ``ids``.

    Each text is encoded in full and followed by ``eos_token_id``; null or empty text yields only that id. Documents
    longer than ``max_tokens`` are split into pieces of that length, except that the first may be shorter. ``ids``
    holds little-endian unsigned 32-bit integers. Duplicate rows and null keys are processed as usual, and other
    columns are dropped. The vocabulary file is read once and broadcast to the executors.
    """
    broadcast_args = docs.sparkSession.sparkContext.broadcast(
        Encoder.arguments(vocabulary)
    )
    piece_fields = StructType.fromDDL("piece int, start long, length long, ids binary")
    schema = StructType([StructField(key, docs.schema[key].dataType), *piece_fields])
    arrow_schema = to_arrow_schema(schema)

    def generate_pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        encoder = Encoder(*broadcast_args.value)
        for batch in batches:
            for doc_key, content in zip(
                batch.column(0).to_pylist(), decode_utf8(batch.column(1)), strict=True
            ):
                chunks = [
                    np.array(ids, TOKEN_TYPE) for ids in encoder.stretches(content)
                ]
                ids = np.concatenate([*chunks, np.array([eos_token_id], TOKEN_TYPE)])
                for piece, end in enumerate(
                    range((len(ids) - 1) % max_tokens + 1, len(ids) + 1, max_tokens)
                ):
                    start = max(0, end - max_tokens)
                    yield doc_key, piece, start, end - start, ids[start:end].tobytes()

    def tokenize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = generate_pieces(batches)
        while batch_rows := list(islice(rows, _PIECES_PER_BATCH)):
            yield pa.record_batch(
                list(zip(*batch_rows, strict=True)), schema=arrow_schema
            )

    return docs.select(key, encode_utf8(text).alias(text)).mapInArrow(tokenize, schema)
