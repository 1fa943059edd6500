"""Markov chain forecast of current accounts' plans, based on historical transition rates."""

from datetime import date

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnloom.functions.dates import last_full_month
from churnloom.operators.revenue import compute_monthly_deltas
from churnloom.operators.timeline import ordered_window, cumulative_window
from churnloom.schemas import PAID_PLANS
from churnloom.sources.literals import create_literal_df

PLAN_STATES = (*PAID_PLANS, "Lapsed")


def count_plan_transitions(subscriptions: DataFrame, as_of: date) -> DataFrame:
    """Count account state intervals by ``state`` and ``next_state``, which is null for intervals still open.

    An account's state is its highest paying plan at month end, tracked from its first payment.
    ``months_held`` counts the month-to-month self-transitions within the intervals.
    """
    plan_indicators = {
        plan: (F.col("plan_tier") == plan).cast("int") for plan in PAID_PLANS
    }
    last_month = last_full_month(as_of)
    history_window = cumulative_window(["account_id"], "month")
    month_window = ordered_window(["account_id"], "month")
    highest_plan = F.coalesce(
        *[
            F.when(F.sum(plan).over(history_window) > 0, plan)
            for plan in reversed(PAID_PLANS)
        ]
    )
    states = (
        compute_monthly_deltas(subscriptions, plan_indicators)
        .filter(F.col("month") <= last_month)
        .withColumn("plan", highest_plan)
        .withColumn("has_paid", F.count("plan").over(history_window) > 0)
        .filter("has_paid")
        .withColumn("state", F.coalesce("plan", F.lit(PLAN_STATES[-1])))
    )
    intervals = states.select(
        "state",
        F.lead("state").over(month_window).alias("next_state"),
        (
            F.coalesce(F.lead("month").over(month_window) - 1, last_month)
            - F.col("month")
        ).alias("months_held"),
    )
    return intervals.groupBy("state", "next_state").agg(
        F.count("*").alias("stays"), F.sum("months_held").alias("months_held")
    )


def plan_state_forecast(
    subscriptions: DataFrame, as_of: date, months: int = 24
) -> DataFrame:
    """Return the expected account count per state, now and for each of the next ``months`` months."""
    state_index = PLAN_STATES.index
    account_counts = np.zeros(len(PLAN_STATES))
    transition_counts = np.zeros((len(PLAN_STATES), len(PLAN_STATES)))
    for row in count_plan_transitions(subscriptions, as_of).collect():
        transition_counts[
            state_index(row.state), state_index(row.state)
        ] += row.months_held
        if row.next_state is None:
            account_counts[state_index(row.state)] = row.stays
        else:
            transition_counts[
                state_index(row.state), state_index(row.next_state)
            ] += row.stays

    # Treat a state with no observed outgoing or self-transitions as absorbing.
    transition_counts += np.diag(transition_counts.sum(axis=1) == 0)
    transition_probs = transition_counts / transition_counts.sum(axis=1, keepdims=True)
    forecast = [
        (step, state, expected)
        for step in range(months + 1)
        for state, expected in zip(
            PLAN_STATES,
            account_counts @ np.linalg.matrix_power(transition_probs, step),
            strict=True,
        )
    ]
    schema = "months_ahead int, plan_state string, expected_accounts double"
    return create_literal_df(subscriptions.sparkSession, forecast, schema)
