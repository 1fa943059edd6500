"""Business rules for subscriptions and accounts."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

from churnloom.functions.numeric import rounded

DAYS_PER_MONTH = 30


def tenure_months(start_date: Column, end_date: Column, as_of: Column | date) -> Column:
    """Return subscription tenure in 30-day months, rounded to 1 decimal. A null end date defaults to ``as_of``."""
    return rounded(
        F.datediff(F.coalesce(end_date, F.lit(as_of)), start_date) / DAYS_PER_MONTH, 1
    )


def is_paying_on(day: Column | date) -> Column:
    """Check whether a cleaned subscription generates revenue on ``day``. The end date is exclusive."""
    end_date = F.col("end_date")
    return (
        (F.col("mrr_amount") > 0)
        & (F.col("start_date") <= day)
        & (end_date.isNull() | (end_date > day))
    )


def has_paid_days() -> Column:
    """Check whether a cleaned subscription generates revenue on at least one day."""
    return is_paying_on(F.col("start_date"))


def lifetime_value(avg_tenure_months: Column, avg_mrr: Column) -> Column:
    """Return undiscounted customer lifetime value: mean tenure times mean MRR, rounded to the cent."""
    return rounded(avg_tenure_months * avg_mrr)


def high_risk(
    score_threshold: float = 25,
    plans: Sequence[str] = ("Basic", "Free"),
    max_tenure: float = 3,
) -> Column:
    """Return 1 for a new, low-engagement account on an entry-level plan, otherwise 0 (including for null inputs)."""
    at_risk = (
        (F.col("engagement_score") < score_threshold)
        & F.col("plan_tier").isin(*plans)
        & (F.col("max_tenure_months") <= max_tenure)
    )
    return F.when(at_risk, 1).otherwise(0)
