"""Small test corpora. All text is synthetic."""

import random
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnloom.sources.literals import create_literal_df

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
SYLLABLES = {
    "en": "th he in er an re on at nd ing ou ed".split(),
    "de": "sch ung ei ch ge ü keit ver zu pf ä tz".split(),
    "ru": "ст но то на ен ов ни ра во ко ый ет".split(),
}


def prose(seed: int, num_words: int = 200, lang: str = "en") -> str:
    """Generate sentences of synthetic words, deterministic for a given seed."""
    rng = random.Random(seed)
    tokens = [
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4)))
        for _ in range(num_words)
    ]
    sentences = [
        " ".join(tokens[start : start + 11]).capitalize() + "."
        for start in range(0, num_words, 11)
    ]
    return "\n".join(
        " ".join(sentences[start : start + 4]) for start in range(0, len(sentences), 4)
    )


EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n",
    "x",
    "123 456",
    "🙂 İß\xa0ǅ\x00\uffff",
    "a" * 300_000,
    prose(0, 120_000),
]


def documents(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    """Build a documents DataFrame from rows of (doc_id, text), optionally followed by lang and source."""
    padded_rows = [(*row, *(None, None, "en", "web")[len(row) :]) for row in rows]
    return create_literal_df(
        spark,
        [(*row, row[1] and len(row[1]) or 0) for row in padded_rows],
        DOCUMENTS_SCHEMA,
    )


def make_edge_case_documents(spark: SparkSession) -> DataFrame:
    """Build documents with edge-case texts, three identical rows, an id with two texts, and null fields."""
    duplicate_rows = [(100, prose(1))] * 3 + [(101, prose(2)), (101, prose(3))]
    null_rows = [
        (None, prose(4)),
        (102, prose(5), None, None),
        (None, None, None, None),
    ]
    return documents(spark, [*enumerate(EDGE_CASE_TEXTS), *duplicate_rows, *null_rows])


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add columns whose names collide with the operators' intermediate columns or require quoting."""
    names = "_row record hash bytes slot host paths size draw start group serial identity repeat _salt a.b".split()
    return df.withColumns(
        dict.fromkeys(names, F.lit("mine"))
        | {"a map": F.create_map(F.lit(1), F.lit(2))}
    )


def assert_columns_preserved(
    result_df: DataFrame, input_df: DataFrame, *added_cols: str
) -> None:
    """Assert that the result has exactly the input and added columns, and that conflicting columns keep their values."""
    assert sorted(result_df.columns) == sorted({*input_df.columns, *added_cols})
    sentinel_cols = [
        name
        for name, value in input_df.first().asDict().items()
        if value == "mine" and name not in added_cols
    ]
    assert {
        tuple(row)
        for row in result_df.select([f"`{name}`" for name in sentinel_cols]).collect()
    } == {("mine",) * len(sentinel_cols)}


def write_folder(data_dir, **tables: DataFrame) -> str:
    for name, df in tables.items():
        df.write.parquet(f"{data_dir}/{name}.parquet")
    return str(data_dir)
