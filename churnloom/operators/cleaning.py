"""Cleaning transformations for the five source tables. Rows are never dropped or merged."""

from collections.abc import Iterable
from datetime import date
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from churnloom.functions.billing import tenure_months
from churnloom.functions.dates import (
    parse_date,
    parse_timestamp_strict,
    parse_timestamp,
    to_iso,
)
from churnloom.functions.numeric import nan_to_null
from churnloom.functions.text import strip_to_null, title_case
from churnloom.operators.quantiles import clip_upper, impute_median

ERROR_CAP_QUANTILE = 0.99
NO_FEEDBACK = "no feedback"

# Rules are keyed by column name, since a name has the same meaning in every table.
DATE_PARSERS = {
    "signup_date": parse_date,
    "start_date": parse_date,
    "end_date": parse_date,
    "usage_date": parse_date,
    "churn_date": parse_date,
    "submitted_at": parse_timestamp,
    "closed_at": parse_timestamp,
}
CATEGORY_CASES = {
    "industry": title_case,
    "country": F.upper,
    "referral_source": F.lower,
    "plan_tier": title_case,
    "billing_frequency": F.lower,
    "feature_name": F.lower,
    "priority": F.lower,
    "reason_code": F.lower,
}


@cache
def _standardize_column(name: str, type_name: str) -> Column:
    value = F.col(name)
    if type_name == "double":
        value = nan_to_null(value)
    elif type_name == "string" and name in DATE_PARSERS:
        value = DATE_PARSERS[name](value)
    elif type_name == "string" and name in CATEGORY_CASES:
        value = CATEGORY_CASES[name](strip_to_null(value))
    elif type_name == "string":
        value = strip_to_null(value)
    return value.alias(name)


def with_iso_dates(raw: DataFrame, date_format: str | None) -> DataFrame:
    """Convert date strings from a pattern such as ``MM/dd/yyyy`` to ISO before cleaning; ``None`` means already ISO."""
    date_cols = [
        name
        for name, dtype in raw.dtypes
        if date_format and name in DATE_PARSERS and dtype == "string"
    ]
    return raw.withColumns(
        {name: to_iso(F.col(name), date_format) for name in date_cols}
    )


def parse_date_columns(
    columns: Iterable[str],
    date_format: str | None = None,
    time_format: str | None = None,
) -> dict[str, Column]:
    """Return parsing expressions for the date and timestamp columns. Formats are strict; ``None`` means ISO."""

    def parse_column(name: str) -> Column:
        parse_iso = DATE_PARSERS[name]
        pattern, dtype = (
            (date_format, "date")
            if parse_iso is parse_date
            else (time_format, "timestamp_ntz")
        )
        return (
            parse_timestamp_strict(F.col(name), pattern).cast(dtype)
            if pattern
            else parse_iso(F.col(name))
        )

    return {name: parse_column(name) for name in columns if name in DATE_PARSERS}


def standardize(raw: DataFrame) -> DataFrame:
    """Apply row-level cleaning to any raw table, change feed or stream.

    Trims strings, parses dates and normalizes the case of categorical columns. Blank strings, unparseable
    dates and NaN become null. The operation is idempotent.
    """
    return raw.select(
        [_standardize_column(name, type_name) for name, type_name in raw.dtypes]
    )


def clean_accounts(raw: DataFrame) -> DataFrame:
    """Clean accounts, which only require :func:`standardize`."""
    return standardize(raw)


def with_tenure(subscriptions: DataFrame, as_of: date) -> DataFrame:
    """Set ``tenure_months``, measured up to ``as_of`` for active subscriptions."""
    return subscriptions.withColumn(
        "tenure_months", tenure_months(F.col("start_date"), F.col("end_date"), as_of)
    )


def clean_subscriptions(raw: DataFrame, as_of: date) -> DataFrame:
    """Standardize subscriptions and add their tenure."""
    return with_tenure(standardize(raw), as_of)


def clean_feature_usage(
    raw: DataFrame, cap_quantile: float = ERROR_CAP_QUANTILE
) -> DataFrame:
    """Standardize usage and cap error counts so that a few crash loops do not dominate totals."""
    return clip_upper(standardize(raw), "error_count", cap_quantile)


def clean_support_tickets(raw: DataFrame) -> DataFrame:
    """Standardize tickets. Most lack a satisfaction score, so add a median-imputed copy and a missing-value flag."""
    return impute_median(
        standardize(raw),
        "satisfaction_score",
        "satisfaction_score_filled",
        "satisfaction_missing_flag",
    )


def clean_churn_events(raw: DataFrame) -> DataFrame:
    """Standardize churn events, filling missing refunds with 0 and missing feedback with a placeholder.

    The placeholder is applied before trimming, so whitespace-only feedback becomes null.
    """
    feedback = F.when(F.col("feedback_text") != "", F.col("feedback_text")).otherwise(
        NO_FEEDBACK
    )
    return standardize(raw.withColumn("feedback_text", feedback)).fillna(
        {"refund_amount_usd": 0.0}
    )


def account_churn_status(raw: DataFrame) -> DataFrame:
    """Return cleaned accounts with ``is_churned``, the label for all churn rates. It is sourced, never derived."""
    return clean_accounts(raw).withColumnRenamed("churn_flag", "is_churned")
