"""Streaming support ticket jobs: ticket volume, and alerts for escalations followed by a cancellation."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnloom.operators.support import (
    ESCALATION_DAYS,
    find_escalations_before_churn,
    ticket_load,
)
from churnloom.schemas import DATE, INT, TEXT, TIMESTAMP, build_schema
from churnloom.sources.batches import BatchLog, MergedTable
from churnloom.streaming.job import AggregationJob, ForeachBatchJob

_ALERT_SCHEMA = build_schema(
    account_id=TEXT,
    ticket_id=TEXT,
    submitted_at=TIMESTAMP,
    churn_event_id=TEXT,
    churn_date=DATE,
)


class TicketLoad(AggregationJob):
    """Ticket volume per priority over a 24-hour window that slides every six hours."""

    logs = ("support_tickets",)
    key = ("window_start", "priority")

    def aggregate(self, df: DataFrame) -> DataFrame:
        return ticket_load(df)


class EscalationAlerts(ForeachBatchJob):
    """Appends one alert for each pair of an escalated ticket and a cancellation that follows within ``days``.

    Either side can arrive arbitrarily late, so a stream-stream join could never evict its state. Instead,
    distinct escalations and cancellations (the *signals*) are stored in a table sorted by day. Each batch reads
    only the signals within ``days`` of its date range, and whichever side arrives second triggers the alert.
    """

    logs = ("support_tickets", "churn_events")

    def __init__(self, spark: SparkSession, root: str, days: int = ESCALATION_DAYS):
        super().__init__(spark, root)
        self.days = days
        self.signals = MergedTable(
            spark,
            f"{root}/signals",
            build_schema(_ALERT_SCHEMA, day=DATE),
            lambda df: df.sort("day"),
        )
        self.alerts = BatchLog(
            spark, f"{root}/alerts", build_schema(_ALERT_SCHEMA, days_to_churn=INT)
        )

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        event_date = F.coalesce(
            "churn_date", F.when(F.col("escalation_flag"), F.to_date("submitted_at"))
        )
        incoming_df = batch_df.select(
            *_ALERT_SCHEMA.names, event_date.alias("day")
        ).dropna(subset="day")
        min_date, max_date = map(
            F.lit, incoming_df.agg(F.min("day"), F.max("day")).first()
        )
        is_in_range = F.col("day").between(
            F.date_sub(min_date, self.days), F.date_add(max_date, self.days)
        )
        existing_df = self.signals.unmerged(before=batch_id).filter(is_in_range)

        self.signals.update(batch_id, incoming_df.distinct().subtract(existing_df))
        new_df = self.signals.changes.read_batch(batch_id)
        ticket_alerts_df = find_escalations_before_churn(
            new_df, existing_df.unionByName(new_df), self.days
        )
        cancellation_alerts_df = find_escalations_before_churn(
            existing_df, new_df, self.days
        )
        self.alerts.write(
            batch_id, ticket_alerts_df.unionByName(cancellation_alerts_df)
        )

    def result(self) -> DataFrame:
        return self.alerts.read()
