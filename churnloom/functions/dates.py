"""Date parsing and calendar period helpers, all independent of the session time zone."""

from datetime import date, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

from churnloom.functions.text import first_match, strip_to_null

_DATE_PATTERN = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
_TIME_PATTERN = r"[0-9]{2}:[0-9]{2}:[0-9]{2}"
_EPOCH = date(1970, 1, 1)


def parse_date(text: Column) -> Column:
    """Parse ``yyyy-MM-dd``, ignoring surrounding whitespace. Other formats and invalid dates return null."""
    return first_match(text, rf"(?U)^\s*({_DATE_PATTERN})\s*\z").try_cast("date")


def parse_timestamp(text: Column) -> Column:
    """Parse ``yyyy-MM-dd HH:mm:ss`` (space or ``T`` separator) as ``timestamp_ntz``. The time defaults to midnight."""
    return first_match(
        text, rf"(?U)^\s*({_DATE_PATTERN}(?:[ T]{_TIME_PATTERN})?)\s*\z"
    ).try_cast("timestamp_ntz")


def parse_timestamp_strict(text: Column, pattern: str) -> Column:
    """Read a zoneless time, padded or not, in one pattern such as ``MM/dd/yyyy HH:mm:ss``. Anything else is null."""
    # Parse as UTC, since the time may fall in a daylight saving gap in the session time zone.
    utc_ts = F.try_to_timestamp(
        F.concat(strip_to_null(text), F.lit(" Z")), F.lit(f"{pattern} X")
    )
    ntz_ts = F.timestamp_add(
        "MICROSECOND", F.unix_micros(utc_ts), F.lit(_EPOCH).cast("timestamp_ntz")
    )
    # Range-check the timestamp rather than its year so Spark parses the text once for both the condition and result.
    min_ts, max_ts = (
        F.lit(str(bound)).cast("timestamp_ntz")
        for bound in (datetime.min, datetime.max)
    )
    return F.when(ntz_ts.between(min_ts, max_ts), ntz_ts)


def to_iso(text: Column, date_format: str) -> Column:
    """Convert a date in a format such as ``MM/dd/yyyy`` to ISO, keeping any time suffix. Other text is unchanged."""
    pattern = rf"(?Us)^\s*(.*?)([ T]{_TIME_PATTERN})?\s*\z"
    parsed_date = F.try_to_date(F.regexp_extract(text, pattern, 1), date_format)
    return F.coalesce(
        F.concat(parsed_date.cast("string"), F.regexp_extract(text, pattern, 2)), text
    )


def month_label(day: Column | str) -> Column:
    """Format a date as a month label, such as ``2023-05``."""
    return F.date_format(day, "yyyy-MM")


def quarter_label(day: Column | str) -> Column:
    """Format a date as a quarter label, such as ``2023Q2``."""
    return F.date_format(day, "yyyy'Q'Q")


def month_number(day: Column | str) -> Column:
    """Return the number of months since January 1970, allowing integer arithmetic on months."""
    return (F.year(day) - _EPOCH.year) * 12 + F.month(day) - 1


def month_end(month: Column | str) -> Column:
    """Return the last day of the month with the given :func:`month_number`."""
    return F.last_day(F.add_months(F.lit(_EPOCH), month))


def last_full_month(as_of: date) -> Column:
    """Return the :func:`month_number` of the latest month that ended before ``as_of``."""
    return month_number(F.lit(as_of)) - 1


def explode_range(start: Column, end: Column) -> Column:
    """Generate one row per date or integer from ``start`` to ``end`` inclusive, or no rows if ``start > end``."""
    return F.explode(F.when(start <= end, F.sequence(start, end)))
