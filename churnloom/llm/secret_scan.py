"""Credential detection and redaction using regex patterns and a compression-based novelty score.

The patterns match well-known secret formats. Any other long string in a sensitive context is a candidate, scored
by its zstandard-compressed size using a dictionary of identifier words and the surrounding code. Names, paths and
placeholders share substrings with that dictionary and compress well, whereas random keys do not.
"""

import re
from collections.abc import Iterator
from typing import NamedTuple

import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnloom.llm.columns import nest_columns, map_texts, own, unnest_columns

PATTERN_KINDS = ("assign", "access", "hex")
KINDS = (*PATTERN_KINDS, "novel")
PLACEHOLDER = "[REDACTED]"
# Random strings score about 0.9 or higher; identifiers made of known words score well below that.
MIN_NOVELTY = 0.87

# Identifier substrings that mark the following string as sensitive, plus common access token prefixes.
SECRET_KEYWORDS = (
    "passw",
    "passphrase",
    "pwd",
    "secret",
    "token",
    "key",
    "auth",
    "bearer",
    "credential",
    "private",
    "signature",
    "session",
    "cookie",
    "ghp_",
    "github_pat_",
    "glpat-",
    "xoxb-",
    "xoxp-",
    "sk_live_",
    "sk-",
    "aiza",
)

# Words commonly used in identifiers and placeholders.
COMMON_WORDS = """
access account address admin algorithm api application args attribute auth authentication authorization backend
base bearer bucket buffer build cache callback certificate change class client cloud code config configuration
connection console content context controller cookie create credentials current customer data database decode
default delete description development directory docker document domain dummy encode encryption endpoint
environment error event example exception expiration factory file filename format from function generate global
handler hash header here host http identifier import index information initialize input insert instance interface
internal json key length library load local location login manager message method middleware model module name
network number object options output package parameter password path placeholder private process production
profile project property provider public random read redacted reference refresh replace repository request required
resource response result return sample schema secret security server service session settings signature storage
store string system template test timeout timestamp token type update user username validate value variable verify
version with write your
""".split()

_ASSIGN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
    re.I | re.A,
)
_ACCESS = re.compile(r"AKIA[A-Z0-9]{12,}")
_HEX = re.compile(r"[0-9a-f]{32,}")
_MIN_VALUE_LENGTH = 8

_CANDIDATE = re.compile(r"[A-Za-z0-9+/_-]{16,}={0,2}")
_QUOTED_PASSWORD = re.compile(
    r"""(?:password|passwd|passphrase|pwd|secret|secret_?key)["']? *+(?:=>|[:=]) *+["']([!#-&(-~]{16,}+)["']""",
    re.I | re.A,
)
_PLAIN_WORDS = re.compile(r"(?:(?:[A-Z]?[a-z]++|[A-Z]++|[0-9]++)?(?:[^A-Za-z0-9]|$))++")
_SECRET_KEYWORD = re.compile("|".join(map(re.escape, SECRET_KEYWORDS)), re.I | re.A)
_URL_USER = re.compile(r"://[^\s/:@]*:$")
_KEYWORD_WINDOW = 48
_CONTEXT_WINDOW = 512
# The compressor does not search for matches in the last bytes of its input, so pad after the candidate.
_PADDING = bytes(16)
# Past this length the compressor has adapted to the string's alphabet, so even random characters cost fewer bytes.
_FULL_COST_CHARACTERS, _ADAPTED_COST = 40, 0.55

_IDENTIFIER = r"(?<![A-Za-z0-9])[A-Za-z][a-z]{2,20}+(?:(?:_[a-z]|[A-Z])[a-z]{2,20}+){1,8}+(?![A-Za-z0-9])"


class Span(NamedTuple):
    """A finding's kind and code point offsets in the text; ``end`` is exclusive."""

    kind: str
    start: int
    end: int


def _build_dictionary(words: list[str]) -> bytes:
    """Build a compression dictionary of the words in snake_case, UPPER_SNAKE_CASE and CamelCase."""
    return " ".join(
        ["_".join(words), "_".join(words).upper(), "".join(map(str.capitalize, words))]
    ).encode()


def learn_identifiers(
    docs: DataFrame, text: str = "text", max_words: int = 2000
) -> bytes:
    """Build a compression dictionary from ``COMMON_WORDS`` and the corpus's top ``max_words`` identifier words.

    A word must appear in at least two distinct identifiers, so a secret is not included just because it is repeated.
    """
    identifiers = docs.select(
        F.explode(F.regexp_extract_all(text, F.lit(_IDENTIFIER), 0)).alias("name")
    ).distinct()
    words = F.split(F.lower(F.regexp_replace("name", "(?<=[a-z])(?=[A-Z])", "_")), "_")
    word_counts = (
        identifiers.select(F.explode(F.array_distinct(words)).alias("word"))
        .groupBy("word")
        .count()
    )
    top_words = (
        word_counts.filter(F.col("count") > 1)
        .orderBy(F.desc("count"), "word")
        .take(max_words)
    )
    return _build_dictionary(
        [*(row.word for row in reversed(top_words)), *COMMON_WORDS]
    )


def _find_candidate_spans(text: str) -> Iterator[tuple[int, int]]:
    """Yield candidate spans: first quoted passwords, which may contain symbols, then base64-like strings."""
    yield from (match.span(1) for match in _QUOTED_PASSWORD.finditer(text))
    yield from (match.span() for match in _CANDIDATE.finditer(text))


class _Scanner:
    def __init__(self, identifiers: bytes | None, min_novelty: float):
        self.identifiers = identifiers or _build_dictionary(COMMON_WORDS)
        self.min_novelty = min_novelty
        self.settings = zstandard.ZstdCompressionParameters(
            window_log=17,
            hash_log=16,
            chain_log=16,
            search_log=4,
            min_match=4,
            strategy=zstandard.STRATEGY_LAZY2,
        )

    def novelty(self, text: str, start: int, end: int) -> float:
        """Return the candidate's compressed size, given the identifiers and its context, relative to a random string.

        Other occurrences of the candidate are masked in the context, so a repeated secret is still detected.
        """
        candidate = text[start:end]
        window_size = _CONTEXT_WINDOW + len(candidate)
        mask = " " * len(candidate)
        before = text[max(0, start - window_size) : start].replace(candidate, mask)[
            -_CONTEXT_WINDOW:
        ]
        after = text[end : end + window_size].replace(candidate, mask)[:_CONTEXT_WINDOW]
        dict_content = self.identifiers + (after + before).encode() + _PADDING
        dictionary = zstandard.ZstdCompressionDict(
            dict_content, dict_type=zstandard.DICT_TYPE_RAWCONTENT
        )
        compress = zstandard.ZstdCompressor(
            dict_data=dictionary, compression_params=self.settings
        ).compress
        compressed_size = len(compress(candidate.encode() + _PADDING)) - len(
            compress(_PADDING)
        )
        discounted_chars = max(0, len(candidate) - _FULL_COST_CHARACTERS)
        return compressed_size / (
            len(candidate) - discounted_chars * (1 - _ADAPTED_COST)
        )

    def _novel(self, text: str, known_spans: list[Span]) -> Iterator[Span]:
        covered = bytearray(len(text))
        for span in known_spans:
            covered[span.start : span.end] = b"\1" * (span.end - span.start)
        last_end = None
        for start, end in _find_candidate_spans(text):
            if covered.find(0, start, end) < 0 or _PLAIN_WORDS.fullmatch(
                text, start, end
            ):
                continue
            window_start = max(0, start - _KEYWORD_WINDOW)
            is_continuation = (
                last_end is not None
                and 0 < start - last_end <= 2
                and text[start - 1] == "\n"
            )
            sensitive = (
                _SECRET_KEYWORD.search(text, window_start, start)
                or _SECRET_KEYWORD.match(text, start)
                or _URL_USER.search(text, window_start, start)
            )
            if (sensitive or is_continuation) and self.novelty(
                text, start, end
            ) >= self.min_novelty:
                covered[start:end], last_end = b"\1" * (end - start), end
                yield Span("novel", start, end)

    def spans(self, text: str, values_only: bool = False) -> list[Span]:
        """Return all findings sorted by offset. Assignment spans include the keyword unless ``values_only`` is set."""
        findings = [Span("access", *match.span()) for match in _ACCESS.finditer(text)]
        findings += [Span("hex", *match.span()) for match in _HEX.finditer(text)]
        lower_text = text.lower()
        if "://" in text or any(keyword in lower_text for keyword in SECRET_KEYWORDS):
            assignments = (
                match
                for match in _ASSIGN.finditer(text)
                if len(match[2]) >= _MIN_VALUE_LENGTH
            )
            findings += [
                Span("assign", *match.span(2 if values_only else 0))
                for match in assignments
            ]
            findings += list(self._novel(text, findings))
        return sorted(findings, key=lambda span: (span.start, KINDS.index(span.kind)))

    def redacted(self, text: str) -> str | None:
        """Return the redacted text, or None if it has no secrets, to avoid sending unchanged text back to the JVM."""
        clean_parts, position = [], 0
        for span in self.spans(text, values_only=True):
            if span.start > position or not clean_parts:
                clean_parts.append(text[position : span.start])
            position = max(position, span.end)
        return (
            PLACEHOLDER.join([*clean_parts, text[position:]]) if clean_parts else None
        )


def find_secrets(
    docs: DataFrame,
    identifiers: bytes | None = None,
    text: str = "text",
    min_novelty: float = MIN_NOVELTY,
) -> DataFrame:
    """Add a ``secrets`` array with the (kind, start, end) of each finding in the full text, sorted by start and kind.

    - ``assign``: a password, secret, token or API key assigned a value of 8 or more characters, spanning from the
      keyword to the end of the value;
    - ``access``: an access key id of 16 or more characters that begins with AKIA;
    - ``hex``: 32 or more lower-case hexadecimal digits;
    - ``novel``: any other string of 16 or more characters, excluding plain words, that scores at least
      ``min_novelty`` and either follows one of the ``SECRET_KEYWORDS``, is a URL password or continues such a
      finding on the next line. Quoted password and secret values are scored in full, including symbols.

    Findings of different kinds may overlap. Null and empty texts have no findings, and duplicate rows are preserved.
    ``identifiers`` is a dictionary from :func:`learn_identifiers`; if omitted, only ``COMMON_WORDS`` are used.
    """
    span_schema = "array<struct<kind: string, start: long, end: long>>"
    return docs.withColumn(
        "secrets",
        map_texts(lambda: _Scanner(identifiers, min_novelty).spans, span_schema, text),
    )


def redact_secrets(
    docs: DataFrame,
    identifiers: bytes | None = None,
    text: str = "text",
    length: str | None = None,
    min_novelty: float = MIN_NOVELTY,
) -> DataFrame:
    """Replace each secret detected by :func:`find_secrets` with ``PLACEHOLDER``, merging overlapping findings.

    For assignments, only the value is replaced. The ``length`` column, if given, is set to the new character count.
    All rows are preserved, and rows without findings, including those with null text, are unchanged.
    """
    df = nest_columns(
        docs,
        redacted=map_texts(
            lambda: _Scanner(identifiers, min_novelty).redacted, "string", text
        ),
    )
    updates = {text: F.col("redacted")} | (
        {length: F.length("redacted")} if length else {}
    )
    return unnest_columns(
        df.withColumns(
            {name: F.coalesce(expr, own(name)) for name, expr in updates.items()}
        ),
        *updates
    )
