"""Binning of numeric values into ordered, labelled groups."""

from collections.abc import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

# Bin labels mapped to their inclusive upper bounds, in ascending order.
TENURE_GROUPS = {
    "0-3 Months": 3,
    "4-6 Months": 6,
    "7-12 Months": 12,
    "13-24 Months": 24,
    "24+ Months": float("inf"),
}
ENGAGEMENT_TIERS = {"Very Low": 25, "Low": 50, "Medium": 75, "High": 100}
SEAT_BANDS = {"1-10": 10, "11-50": 50, "51-200": 200, "201+": float("inf")}


def assign_bin(value: Column, upper_bounds: Mapping[str, float]) -> Column:
    """Return the first label whose upper bound is at least ``value``, or null if it is null or above all bounds."""
    return F.coalesce(
        *[F.when(value <= bound, label) for label, bound in upper_bounds.items()]
    )


def tenure_group(months: Column) -> Column:
    """Return the tenure group for a number of months. Null tenure is assigned to the last group."""
    return F.coalesce(assign_bin(months, TENURE_GROUPS), F.lit(list(TENURE_GROUPS)[-1]))


def engagement_tier(score: Column) -> Column:
    """Return the tier for an engagement score, or null if the score is outside (-1, 100]."""
    return F.when(score > -1, assign_bin(score, ENGAGEMENT_TIERS))


def seat_band(seats: Column) -> Column:
    """Return the account size band for a seat count."""
    return assign_bin(seats, SEAT_BANDS)


def label_position(label: Column, labels: Iterable[str]) -> Column:
    """Return the 1-based index of ``label`` in ``labels`` for use as a sort key, or 0 if not found."""
    return F.array_position(F.lit(list(labels)), label).cast("int")
