"""Tests for the streaming jobs with late-arriving data, restarts and replayed batches."""

import itertools
from datetime import date, datetime
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from churnloom.plans import streams
from churnloom.plans.inputs import AS_OF, UPDATED_AS_OF, load_standardized_tables
from churnloom.streaming.backfill import backfill
from churnloom.streaming.day_close import UsageDayClose
from churnloom.streaming.revenue import CurrentMrr
from churnloom.streaming.support import EscalationAlerts, TicketLoad
from churnloom.streaming.usage import AccountEngagement, DailyFeatureUsage, UsageStreaks
from churnloom.streaming.usage_load import UsageLoad
from tests.helpers import (
    make_arrow_table,
    assert_matches,
    database,
    run_duckdb_statement,
    make_standardized_df,
    collect_tuples,
    values,
    write_tables,
)
from tests.messy import generate_messy_tables

_file_counter = itertools.count()


def write_landing_file(landing_dir: Path, table_name: str, rows: list[dict]) -> None:
    (landing_dir / table_name).mkdir(parents=True, exist_ok=True)
    pq.write_table(
        make_arrow_table(table_name, rows),
        landing_dir / table_name / f"{next(_file_counter)}.parquet",
    )


def delete_last_commit(job_dir: Path) -> None:
    """Simulate a crash after the last batch was written but before it was committed to the checkpoint."""
    last_commit = max(
        job_dir.glob("checkpoint/commits/[0-9]*"), key=lambda path: int(path.name)
    )
    last_commit.unlink()
    last_commit.with_name(f".{last_commit.name}.crc").unlink()


def make_usage_rows(*days: str) -> list[dict]:
    return [
        {"usage_id": "U", "subscription_id": "S", "usage_date": day, "usage_count": 2}
        for day in days
    ]


@pytest.mark.parametrize(
    ("name", "make"),
    [
        (
            "stream_usage_load",
            lambda spark, job_dir, subscriptions: UsageLoad(spark, job_dir),
        ),
        (
            "stream_daily_feature_usage",
            lambda spark, job_dir, subscriptions: DailyFeatureUsage(spark, job_dir),
        ),
        (
            "stream_account_engagement",
            lambda spark, job_dir, subscriptions: AccountEngagement(
                spark, job_dir, subscriptions
            ),
        ),
        (
            "stream_usage_streaks",
            lambda spark, job_dir, subscriptions: UsageStreaks(
                spark, job_dir, subscriptions, AS_OF
            ),
        ),
        (
            "stream_ticket_load",
            lambda spark, job_dir, subscriptions: TicketLoad(spark, job_dir),
        ),
        (
            "stream_escalation_churn",
            lambda spark, job_dir, subscriptions: EscalationAlerts(spark, job_dir),
        ),
        (
            "stream_current_mrr",
            lambda spark, job_dir, subscriptions: CurrentMrr(
                spark, job_dir, subscriptions, UPDATED_AS_OF
            ),
        ),
    ],
)
def test_batch_replay_after_crash_is_idempotent(spark, messy_dir, tmp_path, name, make):
    tables = generate_messy_tables(seed=1)
    job_dir = tmp_path / "job"
    landing_dir = tmp_path / "landing"
    (subscriptions,) = load_standardized_tables(spark, messy_dir, "subscriptions")
    job = make(spark, str(job_dir), subscriptions)
    for table_name in job.logs:
        write_landing_file(landing_dir, table_name, tables[table_name][200:])
    job.catch_up(str(landing_dir))
    delete_last_commit(job_dir)

    for table_name in job.logs:
        write_landing_file(landing_dir, table_name, tables[table_name][:200])
    restarted_job = make(spark, str(job_dir), subscriptions)
    restarted_job.catch_up(str(landing_dir))
    assert_matches(restarted_job.result(), run_duckdb_statement(messy_dir, name))


def test_running_job_processes_new_files(spark, tmp_path):
    job = TicketLoad(spark, str(tmp_path / "job"))
    landing_dir = tmp_path / "landing"
    write_landing_file(
        tmp_path,
        "support_tickets",
        [{"submitted_at": "2024-03-10 06:00:00", "priority": "LOW"}],
    )
    query = job.start(str(landing_dir), every="1 second")
    try:
        (tmp_path / "support_tickets").rename(landing_dir / "support_tickets/today")
        query.processAllAvailable()
    finally:
        query.stop()
    window_starts = [
        datetime(2024, 3, 9, 12),
        datetime(2024, 3, 9, 18),
        datetime(2024, 3, 10, 0),
        datetime(2024, 3, 10, 6),
    ]
    assert sorted(collect_tuples(job.result())) == [
        (start, "low", 1, 0, None) for start in window_starts
    ]


def test_late_row_merges_two_streaks(spark, tmp_path):
    subscriptions = make_standardized_df(
        spark, "subscriptions", {"subscription_id": "S", "account_id": "A"}
    )
    job = UsageStreaks(spark, str(tmp_path / "job"), subscriptions, AS_OF)
    landing_dir = tmp_path / "landing"
    write_landing_file(landing_dir, "feature_usage", make_usage_rows("2025-02-08"))
    write_landing_file(landing_dir, "feature_usage", make_usage_rows("2025-02-22"))
    job.catch_up(str(landing_dir), max_files_per_batch=1)
    assert job.streaks.changes.last_batch() == 1
    assert sorted(values(job.result(), "went_quiet")) == [False, True]
    write_landing_file(landing_dir, "feature_usage", make_usage_rows("2025-02-15"))
    job.catch_up(str(landing_dir))
    assert collect_tuples(job.result()) == [
        ("A", date(2025, 2, 8), date(2025, 2, 22), 3, 6, False)
    ]


def test_alert_is_emitted_once_regardless_of_arrival_order(spark, tmp_path):
    job = EscalationAlerts(spark, str(tmp_path / "job"))
    landing_dir = tmp_path / "landing"
    job.signals.compact_every = 1

    def ingest_events(escalated: str, churned: str) -> list[tuple]:
        ticket = {
            "ticket_id": "T",
            "submitted_at": "2024-01-01 23:00:00",
            "escalation_flag": True,
        }
        event = {"churn_event_id": "C", "churn_date": "2024-01-31"}
        write_landing_file(
            landing_dir,
            "support_tickets",
            [ticket | {"account_id": account} for account in escalated],
        )
        write_landing_file(
            landing_dir,
            "churn_events",
            [event | {"account_id": account} for account in churned],
        )
        job.catch_up(str(landing_dir))
        return sorted(collect_tuples(job.result(), "account_id", "days_to_churn"))

    assert ingest_events(escalated="A", churned="B") == []
    assert ingest_events(escalated="", churned="AA") == [("A", 30)]
    assert ingest_events(escalated="AB", churned="") == [("A", 30), ("B", 30)]


def test_current_mrr_reflects_plan_changes_and_later_as_of_date(spark, tmp_path):
    open_ended = {
        "subscription_id": "S1",
        "start_date": "2025-01-01",
        "plan_tier": "basic",
        "mrr_amount": 10.0,
    }
    expiring = open_ended | {
        "subscription_id": "S2",
        "end_date": "2025-04-01",
        "plan_tier": None,
    }
    subscriptions = make_standardized_df(spark, "subscriptions", open_ended, expiring)
    landing_dir = tmp_path / "landing"

    def ingest_update(
        update_id: int, day: int, plan: str, as_of: date
    ) -> dict[str, float]:
        cdc_metadata = {
            "update_id": update_id,
            "changed_at": datetime(2025, 3, day),
            "is_deleted": False,
        }
        write_landing_file(
            landing_dir,
            "subscription_updates",
            [cdc_metadata | open_ended | {"plan_tier": plan}],
        )
        job = CurrentMrr(spark, str(tmp_path / "job"), subscriptions, as_of)
        job.catch_up(str(landing_dir))
        return dict(collect_tuples(job.totals.read_last(), "plan_tier", "mrr"))

    assert ingest_update(1, 10, "pro", AS_OF) == {"Pro": 10, "(none)": 10}
    assert ingest_update(2, 5, "enterprise", AS_OF) == {"Pro": 10, "(none)": 10}
    assert ingest_update(3, 20, "basic", UPDATED_AS_OF) == {"Basic": 10}


def test_day_is_published_once_and_never_reopened(spark, tmp_path):
    job_dir = tmp_path / "job"
    landing_dir = tmp_path / "landing"

    def ingest_usage(*days: str) -> dict[int, tuple[int, int]]:
        write_landing_file(landing_dir, "feature_usage", make_usage_rows(*days))
        job = UsageDayClose(spark, str(job_dir))
        job.catch_up(str(landing_dir))
        return {
            row.usage_date.day: (row.published_events, row.late_events)
            for row in job.result().collect()
        }

    assert ingest_usage("2025-01-01", "2025-01-08", "pending") == {}
    assert ingest_usage("2025-01-01", "2025-01-09") == {1: (2, 0)}
    delete_last_commit(job_dir)
    assert ingest_usage("2025-01-01", "2025-01-02", "2024-12-31") == {
        1: (2, 1),
        31: (0, 1),
    }
    UsageDayClose(spark, str(job_dir)).close_all()
    assert ingest_usage("2025-01-09", "2025-01-20") == {
        1: (2, 1),
        31: (0, 1),
        2: (1, 0),
        8: (1, 0),
        9: (1, 1),
    }


@pytest.mark.parametrize("in_date_order", [False, True])
def test_published_and_late_counts_sum_to_dated_row_count(
    spark, tmp_path, in_date_order
):
    usage = generate_messy_tables(seed=1)["feature_usage"]
    if in_date_order:
        usage.sort(key=lambda row: (row["usage_date"] or "").strip())
    data_dir = write_tables(tmp_path, feature_usage=usage)
    daily_df = streams.stream_usage_day_close(spark, data_dir)
    totals_sql = "SELECT usage_date, count(*) AS total_events FROM result WHERE usage_date IS NOT NULL GROUP BY 1"
    assert_matches(
        daily_df.select("usage_date", "total_events"),
        run_duckdb_statement(data_dir, "usage_rows", totals_sql),
    )
    assert (sum(values(daily_df, "late_events")) == 0) == in_date_order


def test_interrupted_csv_backfill_can_be_rerun(spark, data_root, tmp_path):
    class InterruptedTicketLoad(TicketLoad):
        def catch_up(self, landing_dir):
            super().catch_up(landing_dir)
            raise InterruptedError

    data_dir = str(data_root / "sf0.001")
    database(data_dir).execute(
        f"COPY support_tickets TO '{tmp_path}/support_tickets.csv'"
    )
    job_dir = str(tmp_path / "job")
    landing_dir = str(tmp_path / "landing")
    with pytest.raises(InterruptedError):
        backfill(InterruptedTicketLoad(spark, job_dir), str(tmp_path), landing_dir)
    backfill(TicketLoad(spark, job_dir), str(tmp_path), landing_dir)
    assert_matches(
        TicketLoad(spark, job_dir).result(),
        run_duckdb_statement(data_dir, "stream_ticket_load"),
    )


def test_backfill_rejects_landing_dir_with_existing_files(spark, messy_dir, tmp_path):
    write_landing_file(
        tmp_path / "landing", "feature_usage", make_usage_rows("2025-01-01")
    )
    with pytest.raises(FileExistsError):
        backfill(
            UsageLoad(spark, str(tmp_path / "job")),
            messy_dir,
            str(tmp_path / "landing"),
        )


def test_job_leaves_session_config_unchanged(spark, empty_dir):
    original_conf = spark.conf.getAll
    streams.stream_escalation_churn(spark, empty_dir)
    streams.stream_ticket_load(spark, empty_dir)
    assert spark.conf.getAll == original_conf


def test_aggregation_sets_state_partitions_in_isolated_session(
    spark, tmp_path, many_partitions
):
    job = TicketLoad(spark, str(tmp_path / "job"), state_partitions=3)
    assert job.stream_session().conf.getAll == spark.conf.getAll | {
        "spark.sql.shuffle.partitions": "3"
    }
    write_landing_file(
        tmp_path / "landing",
        "support_tickets",
        [{"submitted_at": "2024-03-10", "priority": "low"}],
    )
    job.catch_up(str(tmp_path / "landing"))
    assert len(list(tmp_path.glob("job/checkpoint/state/0/[0-9]*"))) == 3


def test_usage_load_keeps_distinct_rows_on_hash_collision(spark, tmp_path):
    # Spark's hash skips nulls, so these two rows collide.
    first, second = (
        {"usage_id": "U", "usage_date": "2025-01-01", column: 5}
        for column in ("usage_count", "error_count")
    )
    job = UsageLoad(spark, str(tmp_path))
    job.process(make_standardized_df(spark, "feature_usage", first), 0)
    job.process(make_standardized_df(spark, "feature_usage", first, second), 1)
    assert collect_tuples(job.result()) == [("2025-01", 2, 1, 5)]


def test_usage_load_reads_input_once_and_leaves_no_persisted_rdds(spark, tmp_path):
    job = UsageLoad(spark, str(tmp_path / "job"))
    landing_dir = tmp_path / "landing"
    persisted_before = set(spark.sparkContext._jsc.getPersistentRDDs())
    write_landing_file(
        landing_dir, "feature_usage", make_usage_rows("2025-01-01", "2025-01-02")
    )
    write_landing_file(
        landing_dir, "feature_usage", make_usage_rows("2025-01-02", "2025-02-01")
    )
    query = job.start(str(landing_dir), max_files_per_batch=1)
    query.awaitTermination()
    assert [progress.numInputRows for progress in query.recentProgress] == [2, 2]
    assert sorted(collect_tuples(job.result())) == [
        ("2025-01", 2, 1, 4),
        ("2025-02", 1, 1, 2),
    ]
    assert set(spark.sparkContext._jsc.getPersistentRDDs()) <= persisted_before


def test_usage_load_deduplicates_null_undated_and_repeated_rows_across_replays(
    spark, tmp_path, many_partitions
):
    # Synthetic edge cases: an all-null row, a row without an ID, and two that match once their dates parse to null.
    edge_cases = [
        {},
        {"usage_date": "2025-01-01"},
        *make_usage_rows("2025-01-01", "soon", " "),
    ]
    job = UsageLoad(spark, str(tmp_path))
    for batch_id, rows in enumerate(
        [edge_cases * 2, [], edge_cases + make_usage_rows("2025-01-02") * 2, edge_cases]
    ):
        for _ in range(2):
            job.process(make_standardized_df(spark, "feature_usage", *rows), batch_id)
    assert sorted(collect_tuples(job.result())) == [
        ("2025-01", 3, 1, 4),
        ("quarantine", 2, 1, 2),
    ]
