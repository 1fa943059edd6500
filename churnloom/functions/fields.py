"""Parsing of CSV string fields into typed values."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

from churnloom.functions.text import first_match

# Missing-value tokens written by spreadsheets, databases and dataframe libraries.
MISSING_TOKENS = (
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)

_BOOLEAN = r"(?i)^(true|false)\z"
_INTEGER = r"^([+-]?[0-9]+)\z"
_DECIMAL = r"^([+-]?(?:[0-9]++\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)\z"

# Regex for each type, ordered from the narrowest type to the widest.
TYPE_PATTERNS = {"boolean": _BOOLEAN, "bigint": _INTEGER, "double": _DECIMAL}

# Tools without nullable integers export 4 as 4.0, so a declared integer column accepts that too.
_WHOLE_NUMBER = r"^([+-]?[0-9]+)(?:\.0+)?\z"


def missing_to_null(field: Column) -> Column:
    """Replace exact matches of ``MISSING_TOKENS`` with null."""
    return F.when(~field.isin(*MISSING_TOKENS), field)


def _extract_boolean_text(field: Column) -> Column:
    return F.when(F.lower(field).isin("true", "false"), field)


def _extract_integer_text(field: Column) -> Column:
    # Fast path: nearly all values contain only digits, which is much cheaper to check than a regex match.
    is_digits = (field != "") & (F.ltrim(field, F.lit("0123456789")) == "")
    return F.when(is_digits, field).otherwise(first_match(field, _WHOLE_NUMBER))


def _extract_decimal_text(field: Column) -> Column:
    return F.when(field.rlike(_DECIMAL), field)


_TEXT_EXTRACTORS = {
    "boolean": _extract_boolean_text,
    "bigint": _extract_integer_text,
    "double": _extract_decimal_text,
}


def parse_field(field: Column, data_type: DataType) -> Column:
    """Cast the field to ``data_type``, returning null if it is missing or invalid. Whitespace is not trimmed."""
    return _TEXT_EXTRACTORS.get(data_type.simpleString(), missing_to_null)(
        field
    ).try_cast(data_type)


def matches_type(field: Column, type_name: str) -> Column:
    """Check whether the field matches ``TYPE_PATTERNS[type_name]`` and is within that type's range."""
    return first_match(field, TYPE_PATTERNS[type_name]).try_cast(type_name).isNotNull()
