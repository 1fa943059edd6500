"""Streaming jobs, backfilled from the stored logs.

The logs are replayed in batches. After each batch arrives, the job starts, processes all available data and stops.
If ``output_dir`` is set, the job can later resume with new files that arrive in its ``landing`` folder.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from churnloom.plans.inputs import AS_OF, UPDATED_AS_OF, load_standardized_tables
from churnloom.sources.scratch import create_scratch_folder
from churnloom.streaming.backfill import backfill
from churnloom.streaming.day_close import UsageDayClose
from churnloom.streaming.job import StreamJob
from churnloom.streaming.revenue import CurrentMrr
from churnloom.streaming.support import EscalationAlerts, TicketLoad
from churnloom.streaming.usage import AccountEngagement, DailyFeatureUsage, UsageStreaks
from churnloom.streaming.usage_load import UsageLoad


def _run_backfill(
    job_class: type[StreamJob],
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None,
    *job_args,
) -> StreamJob:
    job = job_class(
        spark, output_dir or create_scratch_folder(spark, "stream"), *job_args
    )
    backfill(job, data_dir, f"{job.root}/landing")
    return job


def stream_usage_load(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Stream usage into a table partitioned by month, deduplicating redelivered rows; return monthly summaries."""
    return _run_backfill(UsageLoad, spark, data_dir, output_dir).result()


def stream_daily_feature_usage(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Incrementally update daily usage and error totals per feature from the usage stream."""
    return _run_backfill(DailyFeatureUsage, spark, data_dir, output_dir).result()


def stream_usage_day_close(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish each day's usage total once, after a week of allowed lateness, and store later arrivals separately."""
    job = _run_backfill(UsageDayClose, spark, data_dir, output_dir)
    job.close_all()
    return job.result()


def stream_account_engagement(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Incrementally update each account's usage totals and engagement score from the usage stream."""
    (subscriptions,) = load_standardized_tables(spark, data_dir, "subscriptions")
    return _run_backfill(
        AccountEngagement, spark, data_dir, output_dir, subscriptions
    ).result()


def stream_usage_streaks(
    spark: SparkSession,
    data_dir: str,
    as_of: date = AS_OF,
    output_dir: str | None = None,
) -> DataFrame:
    """Track each account's usage streaks and detect inactivity gaps longer than a week."""
    (subscriptions,) = load_standardized_tables(spark, data_dir, "subscriptions")
    return _run_backfill(
        UsageStreaks, spark, data_dir, output_dir, subscriptions, as_of
    ).result()


def stream_ticket_load(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Aggregate the ticket stream per priority over a 24-hour window that slides every six hours."""
    return _run_backfill(TicketLoad, spark, data_dir, output_dir).result()


def stream_escalation_churn(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Join the ticket and churn event streams to alert on churn within 30 days of an escalation."""
    return _run_backfill(EscalationAlerts, spark, data_dir, output_dir).result()


def stream_current_mrr(
    spark: SparkSession,
    data_dir: str,
    as_of: date = UPDATED_AS_OF,
    output_dir: str | None = None,
) -> DataFrame:
    """Incrementally update current MRR per plan from the subscription change stream."""
    (subscriptions,) = load_standardized_tables(spark, data_dir, "subscriptions")
    return _run_backfill(
        CurrentMrr, spark, data_dir, output_dir, subscriptions, as_of
    ).result()
