"""Support ticket latency and volume metrics."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from churnloom.functions.bins import seat_band
from churnloom.functions.dates import explode_range
from churnloom.operators.joins import salted_join, tiled_join
from churnloom.operators.quantiles import compute_grouped_quantiles
from churnloom.operators.timeline import (
    fill_gaps,
    compute_period_deltas,
    cumulative_window,
    global_window,
)

LATENCY_COLUMNS = {
    "response": "first_response_time_minutes",
    "resolution": "resolution_time_hours",
}
LATENCY_QUANTILES = {"p50": 0.5, "p90": 0.9}

# Attribution window for linking a churn event to an earlier escalated ticket.
ESCALATION_DAYS = 30


def support_latency(tickets: DataFrame, accounts: DataFrame) -> DataFrame:
    """Compute the exact median and 90th percentile of response and resolution time, per plan and seat band."""
    group_keys = ["plan_tier", "seat_band"]
    segments = accounts.select(
        "account_id", "plan_tier", seat_band(F.col("seats")).alias("seat_band")
    ).dropna()
    ticket_times = tickets.select(
        "ticket_id",
        "account_id",
        *[
            F.col(column).cast("double").alias(name)
            for name, column in LATENCY_COLUMNS.items()
        ],
    )
    latencies = salted_join(ticket_times, segments, ["account_id"], "inner").unpivot(
        group_keys, list(LATENCY_COLUMNS), "latency", "wait"
    )
    pivot_exprs = [
        F.max(F.when(F.col("latency") == latency, F.col(quantile))).alias(
            f"{latency}_{quantile}"
        )
        for latency in LATENCY_COLUMNS
        for quantile in LATENCY_QUANTILES
    ]
    quantiles = compute_grouped_quantiles(
        latencies, [*group_keys, "latency"], "wait", LATENCY_QUANTILES
    )
    return quantiles.groupBy(group_keys).agg(
        F.max("row_count").alias("ticket_count"), *pivot_exprs
    )


def support_backlog(tickets: DataFrame) -> DataFrame:
    """Count opened, closed and still-open tickets per priority and day. Redelivered tickets are deduplicated."""
    deduplicated = (
        tickets.select("ticket_id", "submitted_at", "closed_at", "priority")
        .dropna(subset="priority")
        .distinct()
    )
    has_valid_dates = F.coalesce("closed_at", "submitted_at") >= F.col("submitted_at")
    opened_on = F.to_date("submitted_at")
    closed_on = F.to_date("closed_at")
    deltas = compute_period_deltas(
        deduplicated,
        ["priority"],
        opened_on,
        closed_on,
        {"change": F.lit(1)},
        "report_date",
        has_valid_dates,
    )
    report_window = global_window()
    deltas_with_bounds = deltas.withColumns(
        {
            "first_day": F.min("report_date").over(report_window),
            "last_day": F.max("report_date").over(report_window),
        }
    )
    daily_deltas = fill_gaps(
        deltas_with_bounds,
        ["priority"],
        "report_date",
        F.col("last_day"),
        ["started", "change"],
        F.col("first_day"),
    )
    return daily_deltas.select(
        "priority",
        "report_date",
        F.col("started").alias("opened"),
        (F.col("started") - F.col("change")).alias("closed"),
        F.sum("change")
        .over(cumulative_window(["priority"], "report_date"))
        .alias("backlog"),
    )


def ticket_load(
    tickets: DataFrame,
    window_duration: str = "24 hours",
    slide_duration: str = "6 hours",
) -> DataFrame:
    """Aggregate tickets, escalations and mean response time per priority and sliding window (batch or streaming)."""
    return (
        tickets.dropna(subset="priority")
        .groupBy(
            F.window("submitted_at", window_duration, slide_duration).start.alias(
                "window_start"
            ),
            "priority",
        )
        .agg(
            F.count("*").alias("ticket_count"),
            F.count_if("escalation_flag").alias("escalated"),
            F.avg("first_response_time_minutes").alias("avg_first_response_mins"),
        )
    )


def find_escalations_before_churn(
    escalations: DataFrame, events: DataFrame, days: int = ESCALATION_DAYS
) -> DataFrame:
    """Join each escalated ticket to its account's churn events up to ``days`` later. Null dates never match.

    The join key includes the churn week to avoid comparing rows that are months apart. Skewed account-week
    keys are spread across multiple tasks.
    """

    def to_epoch_week(day: Column) -> Column:
        return F.floor(F.unix_date(day) / 7)

    submitted_on = F.to_date("submitted_at")
    candidate_weeks = explode_range(
        to_epoch_week(submitted_on), to_epoch_week(F.date_add(submitted_on, days))
    )
    tickets = escalations.select(
        "account_id", "ticket_id", "submitted_at", candidate_weeks.alias("week")
    )
    churn_events = events.select(
        "account_id",
        "churn_event_id",
        "churn_date",
        to_epoch_week(F.col("churn_date")).alias("week"),
    )
    pairs = tiled_join(tickets, churn_events, ["account_id", "week"]).drop("week")
    pairs_with_lag = pairs.withColumn(
        "days_to_churn", F.datediff("churn_date", submitted_on)
    )
    return pairs_with_lag.filter(F.col("days_to_churn").between(0, days))
