"""Rounding, safe division and order-independent aggregations."""

from pyspark.sql import Column
from pyspark.sql import functions as F

_FRACTION_SCALE = 1e9


def nan_to_null(value: Column) -> Column:
    """Replace NaN with null, since Spark sorts NaN above every number and propagates it through sums."""
    return F.nanvl(value, F.lit(None))


def rounded(value: Column, digits: int = 2) -> Column:
    """Round a double as NumPy does: scale it, round half to even, and scale back.

    Spark's ``round`` and ``bround`` use a double's decimal representation and give different results near ties.
    """
    scale = 10.0**digits
    return F.rint(value * scale) / scale


def ratio(
    numerator: Column | str, denominator: Column | str, digits: int = 3
) -> Column:
    """Return ``numerator / denominator``, rounded, or null if ``denominator`` is 0."""
    return rounded(F.try_divide(numerator, denominator), digits)


def percent(numerator: Column | str, denominator: Column | str) -> Column:
    """Return ``numerator / denominator * 100``, unrounded, or null if ``denominator`` is 0."""
    return F.try_divide(numerator, denominator) * 100


def coalesce_zero(value: Column | str) -> Column:
    """Replace null with 0."""
    return F.coalesce(value, F.lit(0))


def sum_or_zero(value: Column | str) -> Column:
    """Sum an integer column, returning 0 if there are no non-null values."""
    return coalesce_zero(F.sum(value))


def exact_sum(value: Column | str) -> Column:
    """Sum doubles to nine decimal places, independent of row order. Return 0 if there are no non-null values.

    The last digits of a plain floating-point sum vary with partitioning, which can change a rounded mean
    or a rank. Instead, the integer part and the scaled fractional part are summed separately. Both are
    integers, which doubles add exactly, and this runs about twice as fast as summing decimals.
    """
    value = F.col(value) if isinstance(value, str) else value
    integer_part = F.rint(value)
    scaled_fraction = F.rint((value - integer_part) * _FRACTION_SCALE)
    return coalesce_zero(
        (F.sum(integer_part) * _FRACTION_SCALE + F.sum(scaled_fraction))
        / _FRACTION_SCALE
    )


def exact_mean(value: Column | str) -> Column:
    """Average the non-null values using :func:`exact_sum`, returning null if there are none."""
    return F.try_divide(exact_sum(value), F.count(value))
