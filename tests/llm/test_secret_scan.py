import hashlib
import random
import re
import string

import pytest

from churnloom.llm.queries import secret_findings
from churnloom.llm.secret_scan import find_secrets, learn_identifiers, redact_secrets
from tests.helpers import collect_tuples, values
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_columns_preserved,
    documents,
    make_edge_case_documents,
    prose,
    with_conflicting_columns,
    write_folder,
)


def make_fake_key(
    seed: int, length: int = 32, alphabet: str = string.ascii_letters + string.digits
) -> str:
    # All credentials in this file are fake test values.
    return "".join(random.Random(seed).choices(alphabet, k=length))


def collect_detected_secrets(
    spark, texts: list[str], identifiers: bytes | None = None
) -> list[list[tuple[str, str]]]:
    rows = find_secrets(documents(spark, enumerate(texts)), identifiers).collect()
    return [
        [(span.kind, row.text[span.start : span.end]) for span in row.secrets]
        for row in rows
    ]


def find_regex_spans(text: str) -> list[tuple[str, int, int]]:
    rules = [
        (
            "assign",
            r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
            2,
            8,
        ),
        ("access", "AKIA[A-Z0-9]+", 0, 16),
        ("hex", "[0-9a-f]+", 0, 32),
    ]
    spans = [
        (kind, *match.span())
        for kind, pattern, group, min_length in rules
        for match in re.finditer(pattern, text)
        if len(match[group]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])


def test_pattern_findings_match_reference_regexes(spark, tmp_path):
    parts = ["Token", "api_key", "PASSWD", "ſecret", '"', "=", " : ", " ", "\n", "🙂İ"]
    parts += ["AKIA", "1234567", "abcdef01" * 2]
    texts = [
        "".join(random.Random(seed).choices(parts, k=60)) for seed in range(400)
    ] + EDGE_CASE_TEXTS
    rows = secret_findings(
        spark, write_folder(tmp_path, documents=documents(spark, enumerate(texts)))
    ).collect()
    assert len(rows) == len(texts)
    for row in rows:
        expected = find_regex_spans(texts[row.doc_id] or "")
        formatted_spans = [":".join(map(str, span)) for span in expected]
        assert (
            row.base_sha256
            == hashlib.sha256(",".join(formatted_spans).encode()).hexdigest()
        )
        assert [
            span
            for span in row.spans.split(",")
            if span and not span.startswith("novel")
        ] == formatted_spans
        for kind in ("assign", "access", "hex"):
            assert row[f"n_{kind}"] == sum(span[0] == kind for span in expected)
    assert all(
        sum(row[f"n_{kind}"] for row in rows) > 20
        for kind in ("assign", "access", "hex")
    )


def test_assignment_span_starts_at_keyword_and_only_value_is_redacted(spark):
    # The credentials are fake test values.
    digest = "0123456789abcdef" * 2
    texts = ["🙂 DB_Password : 'hunter22'", f'token = "{digest}"', "password=1234567"]
    assert collect_detected_secrets(spark, texts) == [
        [("assign", "Password : 'hunter22")],
        [("assign", f'token = "{digest}'), ("hex", digest)],
        [],
    ]
    redacted = values(redact_secrets(documents(spark, enumerate(texts))), "text")
    assert redacted == [
        "🙂 DB_Password : '[REDACTED]'",
        'token = "[REDACTED]"',
        "password=1234567",
    ]


@pytest.mark.parametrize(
    "line",
    [
        "Authorization: Bearer {0}",
        "signing_key => '{0}'",
        "db://app:{0}@host",
        "key {0}, again key {0}",
    ],
)
def test_flags_random_strings_in_sensitive_context_as_novel(spark, line):
    keys = [
        make_fake_key(seed, length) for seed in range(5) for length in (20, 40, 400)
    ]
    findings = collect_detected_secrets(
        spark,
        [
            f"{prose(seed)}\n{line.format(key)}\n{prose(-seed)}"
            for seed, key in enumerate(keys)
        ],
    )
    assert findings == [[("novel", key)] * line.count("{0}") for key in keys]


def test_fully_redacts_quoted_password_with_symbols(spark):
    templates = ['DB_PWD = "{0}"', "password: '{0}'", '{{"secret_key":"{0}"}}']
    keys = [
        f"{make_fake_key(seed, 9)}#!{make_fake_key(seed + 9, 4 * seed)}$%7q"
        for seed in range(1, 7)
    ]
    texts = [template.format(key) for template in templates for key in keys]
    redacted = values(redact_secrets(documents(spark, enumerate(texts))), "text")
    assert redacted == [
        template.format("[REDACTED]") for template in templates for _ in keys
    ]


def test_ignores_quoted_password_placeholders(spark):
    placeholders = [
        "${DB_PASSWORD_MAIN}",
        "{{vault.databasePassword}}",
        "<your-password-here>",
        "*" * 20,
    ]
    assert collect_detected_secrets(
        spark, [f'password = "{placeholder}"' for placeholder in placeholders]
    ) == [[]] * len(placeholders)


def test_detects_every_line_of_private_key_block(spark):
    lines = [make_fake_key(seed, 64) for seed in range(12)]
    (findings,) = collect_detected_secrets(
        spark,
        [
            "\n".join(
                ["-----BEGIN PRIVATE KEY-----", *lines, "-----END PRIVATE KEY-----"]
            )
        ],
    )
    assert findings == [("novel", line) for line in lines]


def test_ignores_identifiers_placeholders_and_strings_without_sensitive_context(spark):
    texts = [
        "auth = getUserAccountSettings()",
        "key: YOUR_API_KEY_GOES_HERE",
        "key xxxxxxxxxxxx1xxxxxxxxx",
        "private /usr/local/share/certificates",
        f"picture {make_fake_key(1)}",
        prose(1, 5000),
    ]
    assert collect_detected_secrets(spark, texts) == [[]] * len(texts)


def test_identifiers_from_surrounding_code_and_corpus_suppress_false_positives(spark):
    line = "auth = zebraQuokkaWombatJaguar"
    assert collect_detected_secrets(
        spark, [line, f"zebraQuokka(); makeWombatJaguar()\n{line}"]
    ) == [[("novel", line[7:])], []]
    code = [
        f"{animal}_{suffix}"
        for animal in ("zebra", "quokka", "wombat", "jaguar")
        for suffix in ("pen", "food")
    ]
    identifiers = learn_identifiers(
        documents(spark, enumerate(code + [f"key {make_fake_key(1)}"] * 50))
    )
    assert collect_detected_secrets(
        spark, [line, f"key {make_fake_key(1)}"], identifiers
    ) == [[], [("novel", make_fake_key(1))]]


def test_redaction_merges_overlapping_spans_and_preserves_other_text(spark):
    digest = make_fake_key(1, 40, "0123456789abcdef")
    texts = [
        f'🙂 token = "x{digest}" and Bearer {make_fake_key(2)}.',
        digest,
        f"{digest} {digest}",
        *EDGE_CASE_TEXTS,
    ]
    redacted_df = redact_secrets(documents(spark, enumerate(texts)))
    expected = [
        '🙂 token = "[REDACTED]" and Bearer [REDACTED].',
        "[REDACTED]",
        "[REDACTED] [REDACTED]",
    ]
    # One edge-case text is a long run of "a", which matches the hex rule.
    expected += [
        "[REDACTED]" if text and set(text) == {"a"} else text
        for text in EDGE_CASE_TEXTS
    ]
    assert values(redacted_df, "text") == expected
    assert not any(values(find_secrets(redacted_df), "secrets"))


def test_find_secrets_handles_edge_case_rows(spark):
    edge_case_df = with_conflicting_columns(make_edge_case_documents(spark))
    scanned_df = find_secrets(edge_case_df, learn_identifiers(edge_case_df))
    assert_columns_preserved(scanned_df, edge_case_df, "secrets")
    assert [
        row for row in collect_tuples(scanned_df, "doc_id", "secrets") if row[1]
    ] == [(6, [("hex", 0, 300_000)])]
    assert scanned_df.count() == edge_case_df.count()
