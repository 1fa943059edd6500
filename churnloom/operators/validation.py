"""Validate raw rows against the data dictionary and audit logged flags against account history."""

from collections.abc import Mapping
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from churnloom.functions.text import strip_to_null
from churnloom.operators.cleaning import DATE_PARSERS, standardize
from churnloom.operators.joins import salted_join
from churnloom.operators.timeline import ordered_window, join_as_of
from churnloom.schemas import (
    BILLING_FREQUENCIES,
    FOREIGN_KEYS,
    PAID_PLANS,
    PRIORITIES,
    SATISFACTION_RANGE,
)

PLAN_CHANGE_LOOKBACK_DAYS = 90

# Parent table columns referenced by the validation rules of child tables.
_PARENT_DATES = {
    "accounts": ["signup_date"],
    "subscriptions": ["start_date", "end_date"],
}


def _is_disallowed_value(column: str, allowed: tuple[str, ...]) -> Column:
    return ~F.col(column).isin(*allowed)


def _build_table_specific_rules(table: str) -> dict[str, Column]:
    """Return table-specific violation predicates over the cleaned columns and a ``parent`` struct."""
    signup_date = F.col("parent.signup_date")
    match table:
        case "accounts":
            return {"bad_category": _is_disallowed_value("plan_tier", PAID_PLANS)}
        case "subscriptions":
            return {
                "before_signup": F.col("start_date") < signup_date,
                "ends_before_start": F.col("end_date") < F.col("start_date"),
                "bad_category": _is_disallowed_value("plan_tier", PAID_PLANS)
                | _is_disallowed_value("billing_frequency", BILLING_FREQUENCIES),
            }
        case "feature_usage":
            subscription_period = F.col("parent.start_date"), F.col("parent.end_date")
            return {
                "outside_subscription": ~F.col("usage_date").between(
                    *subscription_period
                )
            }
        case "support_tickets":
            return {
                "before_signup": F.to_date("submitted_at") < signup_date,
                "ends_before_start": F.col("closed_at") < F.col("submitted_at"),
                "bad_category": _is_disallowed_value("priority", PRIORITIES),
                "bad_score": ~F.col("satisfaction_score").between(*SATISFACTION_RANGE),
            }
        case "churn_events":
            return {"before_signup": F.col("churn_date") < signup_date}
    raise ValueError(f"There are no rules for {table!r}")


def offending_rows(raw_tables: Mapping[str, DataFrame], table: str) -> DataFrame:
    """Return the raw rows of ``table`` that fail validation, with the failed rule names in ``broken_rules``.

    Rules run on cleaned values, so padding and case are ignored. A comparison with null is not a violation.
    """
    raw_df = raw_tables[table]
    cleaned_df = standardize(raw_df.withColumn("raw", F.struct(*raw_df.columns)))
    date_parse_failures = [
        F.isnull(name) & strip_to_null(F.col(f"raw.{name}")).isNotNull()
        for name in raw_df.columns
        if name in DATE_PARSERS
    ]
    rules = {
        "bad_date": reduce(or_, date_parse_failures)
    } | _build_table_specific_rules(table)
    for child, parent, key in FOREIGN_KEYS:
        if child == table:
            parent_dates = F.struct(*_PARENT_DATES[parent]).alias("parent")
            cleaned_df = salted_join(
                cleaned_df,
                standardize(raw_tables[parent]).select(key, parent_dates),
                [key],
            )
            rules["unknown_parent"] = F.isnotnull(key) & F.isnull("parent")

    failed_rules = F.array_compact(
        F.array(*[F.when(is_violated, name) for name, is_violated in rules.items()])
    )
    return cleaned_df.filter(reduce(or_, rules.values())).select(
        "raw.*", failed_rules.alias("broken_rules")
    )


def violations_by_id(offending: DataFrame) -> DataFrame:
    """Count violations per row ID and rule in the output of :func:`offending_rows`."""
    row_id = F.col(offending.columns[0]).alias("row_id")
    violations = offending.select(row_id, F.explode("broken_rules").alias("rule_name"))
    return violations.groupBy("row_id", "rule_name").agg(F.count("*").alias("bad_rows"))


def churn_event_flag_audit(events: DataFrame, subscriptions: DataFrame) -> DataFrame:
    """Check each dated churn event for a preceding upgrade, downgrade and churn event, and report whether
    its three logged flags match. Null flags are treated as false.
    """
    dated_events = events.dropna(subset="churn_date").drop(
        "reason_code", "refund_amount_usd", "feedback_text"
    )
    start = F.col("start_date")
    plan_changes = (
        subscriptions.filter(
            start.isNotNull() & (F.col("upgrade_flag") | F.col("downgrade_flag"))
        )
        .groupBy("account_id", start.alias("churn_date"))
        .agg(
            F.max(F.when(F.col("upgrade_flag"), start)).alias("upgraded_on"),
            F.max(F.when(F.col("downgrade_flag"), start)).alias("downgraded_on"),
        )
    )

    def is_recent(date_col: str) -> Column:
        return (
            F.datediff("churn_date", date_col) <= PLAN_CHANGE_LOOKBACK_DAYS
        ).eqNullSafe(True)

    join_keys = ["account_id", "churn_date"]
    churn_dates = dated_events.select(join_keys).distinct()
    derived_flags = join_as_of(
        churn_dates, plan_changes, *join_keys, include_same_day=True
    ).select(
        *join_keys,
        is_recent("upgraded_on").alias("upgrade_found"),
        is_recent("downgraded_on").alias("downgrade_found"),
        (F.row_number().over(ordered_window(["account_id"], "churn_date")) > 1).alias(
            "earlier_churn_found"
        ),
    )
    derived_cols = ["upgrade_found", "downgrade_found", "earlier_churn_found"]
    logged_cols = [
        "preceding_upgrade_flag",
        "preceding_downgrade_flag",
        "is_reactivation",
    ]
    audited = salted_join(
        dated_events.fillna(False, logged_cols), derived_flags, join_keys
    )
    return audited.select(
        "churn_event_id",
        *join_keys,
        *derived_cols,
        (F.array(*derived_cols) == F.array(*logged_cols)).alias("flags_agree"),
    )
