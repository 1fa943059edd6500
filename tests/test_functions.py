import math
import random
from datetime import date, datetime, timedelta
from decimal import Decimal

import numpy as np
import pytest
from pyspark.sql import functions as F

from churnloom.functions import billing, bins, dates, fields, numeric, text
from churnloom.schemas import DOUBLE, BOOLEAN, LONG, TEXT
from churnloom.sources.literals import create_literal_df
from tests.helpers import values


@pytest.fixture
def check(spark):
    """Assert that a column function maps each key of a dict to its value."""

    def assert_mapping(column_fn, input_type: str, expected: dict) -> None:
        input_df = create_literal_df(
            spark, [(value,) for value in expected], f"x {input_type}"
        )
        assert (
            dict(
                zip(
                    expected,
                    values(input_df.withColumn("y", column_fn(F.col("x"))), "y"),
                    strict=True,
                )
            )
            == expected
        )

    return assert_mapping


def test_strip_to_null_trims_only_surrounding_unicode_whitespace(check):
    padded = {f"{space}a b{space}": "a b" for space in text.WHITE_SPACE}
    blank = {"": None, " \t\xa0": None, None: None}
    unchanged = {
        value: value
        for value in ("a\nb", "é", "~x~", "工房", "🙂", "\N{ZERO WIDTH SPACE}a")
    }
    check(
        text.strip_to_null,
        "string",
        padded | blank | unchanged | {"a\n": "a", "\N{IDEOGRAPHIC SPACE}a": "a"},
    )


def test_title_case_starts_a_word_after_any_uncased_character(check):
    samples = [
        "DevTools",
        "e-commerce",
        "b2b saas",
        "o'neil",
        "ÉNERGIE",
        "a  b\tc",
        "工房abc",
        "x_y",
        "Pro",
        "$1 a",
        "",
    ]
    check(
        text.title_case,
        "string",
        {sample: sample.title() for sample in samples} | {None: None},
    )


def test_words_extracts_tokens_of_at_least_three_letters(check):
    check(
        text.words,
        "string",
        {
            "Très CHER, no api2go 別の製品": ["très", "cher", "api", "別の製品"],
            "a 12": [],
        },
    )


def test_parse_date_accepts_only_valid_iso_dates(check):
    invalid = [
        "junk",
        "2024-02-30",
        "2023-02-29",
        "2024-1-02",
        "2024-01",
        "17/03/2024",
        "2024-01-02T",
        "0000-01-01",
    ]
    valid = {
        day: date.fromisoformat(day.strip())
        for day in (" 2024-01-02\xa0\n", "2024-02-29", "1582-10-10")
    }
    check(
        dates.parse_date,
        "string",
        dict.fromkeys([*invalid, "2024-01-02 03:04:05", "", None]) | valid,
    )


def test_parse_timestamp_is_timezone_naive_and_ignores_dst_gap(check):
    invalid = [
        "2024-03-10 24:00:00",
        "2024-03-10 02:30",
        "2024-03-10 02:30:00Z",
        "2024-03-10 02:30:60",
    ]
    valid = {
        "2024-03-10 02:30:00": datetime(2024, 3, 10, 2, 30),
        "\t2024-03-10T23:59:59 ": datetime(2024, 3, 10, 23, 59, 59),
        "2024-03-10": datetime(2024, 3, 10),
    }
    check(dates.parse_timestamp, "string", dict.fromkeys(invalid) | valid)


def test_quarter_label_and_month_end(check):
    check(
        dates.quarter_label,
        "date",
        {date(2023, 5, 4): "2023Q2", date(2024, 12, 31): "2024Q4"},
    )
    month_ends = {
        date(2024, 2, 1): date(2024, 2, 29),
        date(1969, 11, 30): date(1969, 11, 30),
    }
    check(lambda day: dates.month_end(dates.month_number(day)), "date", month_ends)


def test_rounding_matches_numpy_near_ties(check):
    check(
        numeric.rounded, "double", {0.125: 0.12, 1.015: 1.01, 2.675: 2.68, None: None}
    )
    samples = np.arange(-5000, 5000) / 1000
    check(
        numeric.rounded,
        "double",
        dict(zip(samples.tolist(), samples.round(2).tolist(), strict=True)),
    )


def test_nan_becomes_null(check):
    check(numeric.nan_to_null, "double", {math.nan: None, 1.5: 1.5})


@pytest.mark.parametrize("partitions", [1, 7])
def test_exact_sum_matches_decimal_sum_regardless_of_partitioning(spark, partitions):
    cents = [random.Random(seed).randrange(-(10**6), 10**7) for seed in range(5000)]
    amounts_df = create_literal_df(
        spark, [(amount / 100,) for amount in cents] + [(None,)], "x double"
    )
    total, mean = (
        amounts_df.repartition(partitions)
        .agg(numeric.exact_sum("x"), numeric.exact_mean("x"))
        .first()
    )
    assert total == float(Decimal(sum(cents)) / 100)
    assert mean == total / len(cents)


def test_all_null_column_has_zero_sum_and_null_mean(spark):
    null_df = create_literal_df(spark, [(None,)], "x double")
    assert tuple(
        null_df.agg(numeric.exact_sum("x"), numeric.exact_mean("x")).first()
    ) == (0.0, None)


def test_tenure_is_rounded_before_binning(check):
    as_of = date(2025, 3, 1)

    def compute_tenure(start):
        return billing.tenure_months(start, F.lit(None), as_of)

    start_dates = [as_of - timedelta(days) for days in (-30, 91, 92, 721, 722)] + [None]
    check(
        compute_tenure,
        "date",
        dict(zip(start_dates, [-1.0, 3.0, 3.1, 24.0, 24.1, None], strict=True)),
    )
    groups = [
        "0-3 Months",
        "0-3 Months",
        "4-6 Months",
        "13-24 Months",
        "24+ Months",
        "24+ Months",
    ]
    check(
        lambda start: bins.tenure_group(compute_tenure(start)),
        "date",
        dict(zip(start_dates, groups, strict=True)),
    )


def test_engagement_tier_upper_bounds_are_inclusive(check):
    tiers = {
        -1.0: None,
        0.0: "Very Low",
        25.0: "Very Low",
        25.01: "Low",
        75.0: "Medium",
        100.0: "High",
        100.01: None,
    }
    check(bins.engagement_tier, "double", tiers)


def test_high_risk_requires_all_three_conditions(spark):
    cases = [
        (24.99, "Basic", 3.0),
        (0.0, "Free", 0.0),
        (25.0, "Basic", 3.0),
        (0.0, "Pro", 1.0),
        (0.0, "Basic", None),
    ]
    accounts_df = create_literal_df(
        spark,
        cases,
        "engagement_score double, plan_tier string, max_tenure_months double",
    )
    assert values(accounts_df.withColumn("risk", billing.high_risk()), "risk") == [
        1,
        1,
        0,
        0,
        0,
    ]


@pytest.mark.parametrize(
    ("data_type", "expected"),
    [
        (TEXT, {"NA": None, "#N/A N/A": None, "": None, " NA": " NA", "na": "na"}),
        (
            LONG,
            {
                "4.0": 4,
                "-7": -7,
                "4.5": None,
                " 4": None,
                "9223372036854775808": None,
                "four": None,
            },
        ),
        (DOUBLE, {"1e3": 1000.0, ".5": 0.5, "nan": None, "Infinity": None, "1d": None}),
        (BOOLEAN, {"TRUE": True, "false": False, "1": None, "yes": None}),
    ],
)
def test_parse_field_returns_null_on_type_mismatch(check, data_type, expected):
    check(lambda field: fields.parse_field(field, data_type), "string", expected)


def test_parse_timestamp_strict_accepts_only_years_1_to_9999(check):
    # Synthetic data: the min and max supported timestamps, values just out of range, and non-timestamp text.
    in_range = {
        "01/01/0001 00:00:00.000000": datetime.min,
        " 12/31/9999 23:59:59.999999 ": datetime.max,
    }
    out_of_range = [
        "12/31/0000 23:59:59.999999",
        "01/01/+10000 00:00:00.000000",
        "01/01/-0001 00:00:00.000000",
    ]
    expected = in_range | dict.fromkeys([*out_of_range, "soon", "", None])
    check(
        lambda value: dates.parse_timestamp_strict(value, "MM/dd/yyyy HH:mm:ss.SSSSSS"),
        "string",
        expected,
    )


def test_parse_timestamp_strict_parses_each_value_once(spark, capsys):
    spark.range(1).select(
        dates.parse_timestamp_strict(F.col("id").cast("string"), "MM/dd/yyyy")
    ).explain("codegen")
    assert capsys.readouterr().out.count(".parse(") == 1
