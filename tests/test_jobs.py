"""Tests for batch job outputs, failure recovery and idempotent reruns."""

import csv
import json
import shutil
from datetime import date
from pathlib import Path

import pytest
from pyspark.errors import PySparkException
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import functions as F

from churnloom.jobs import refresh
from churnloom.jobs.features import run_features
from churnloom.jobs.manifest import check_exports
from churnloom.jobs.refresh import Progress, refresh_inventory, run_refresh
from churnloom.jobs.updates import CHANGE_FEEDS, SubscriptionTable, split_into_batches
from churnloom.operators.metrics import segment_summary
from churnloom.plans import exploration, ingestion, publishing, quality, updates
from churnloom.plans.inputs import AS_OF, UPDATED_AS_OF
from churnloom.plans.statements import build_statement
from churnloom.schemas import SOURCE_TABLES, STORED_TABLES
from churnloom.sources.inputs import InputError, read_table
from churnloom.sources.outputs import OutputFolder
from tests.helpers import (
    assert_matches,
    assert_same_rows,
    database,
    run_duckdb_statement,
    collect_tuples,
    values,
    write_tables,
)
from tests.messy import generate_messy_tables


def build_master_sql(as_of: date) -> str:
    return build_statement("master_accounts").replace(
        f"DATE '{AS_OF}'", f"DATE '{as_of}'"
    )


@pytest.fixture(scope="module")
def refreshed(spark, messy_dir, tmp_path_factory):
    """Return an output folder refreshed over two runs and the inventory of its outputs."""
    output = OutputFolder(spark, str(tmp_path_factory.mktemp("refreshed")))
    return (
        output,
        publishing.full_refresh(spark, messy_dir, output_dir=output.root).collect(),
    )


@pytest.fixture
def refreshed_copy(spark, refreshed, tmp_path):
    return OutputFolder(
        spark, str(shutil.copytree(refreshed[0].root, tmp_path / "copy"))
    )


def test_inventory_does_not_rescan_outputs(spark, refreshed):
    output, expected_inventory = refreshed
    get_job_ids = spark.sparkContext.statusTracker().getJobIdsForGroup
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", "inventory")
    try:
        inventory_df = refresh_inventory(OutputFolder(spark, output.root))
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert get_job_ids("inventory") == []
    assert inventory_df.collect() == expected_inventory


@pytest.mark.parametrize("counts_noted", [True, False])
def test_inventory_recounts_outputs_with_stale_or_missing_row_counts(
    refreshed, refreshed_copy, counts_noted
):
    (Path(refreshed_copy.path("core_metrics")) / "part-added.csv").write_text(
        "Metric,Value\nAdded,1.0\n"
    )
    if not counts_noted:
        progress_path = Path(refreshed_copy.root) / refresh.PROGRESS_FILE
        progress_path.with_name(f".{progress_path.name}.crc").unlink()
        progress_path.write_text(
            json.dumps(
                {
                    key: json.loads(progress_path.read_text())[key]
                    for key in ("request", "runs", "finished")
                }
            )
        )
    expected = {row.output_name: row.row_count for row in refreshed[1]} | {
        "core_metrics": 13
    }
    assert (
        dict(
            collect_tuples(
                refresh_inventory(refreshed_copy), "output_name", "row_count"
            )
        )
        == expected
    )


def test_inventory_counts_match_files_with_nulls_duplicates_and_empty_tables(
    spark, tmp_path
):
    # Synthetic data: all-null rows, a duplicate id and a name with line breaks. The other tables are empty.
    accounts = [{}, {"account_id": "A", "account_name": 'a\n\n"b"'}] * 2
    input_dir = write_tables(
        tmp_path / "input", accounts=accounts, feature_usage=[{}] * 3
    )
    output = OutputFolder(spark, str(tmp_path / "output"))
    counts = dict(
        collect_tuples(
            publishing.full_refresh(spark, input_dir, output_dir=output.root),
            "output_name",
            "row_count",
        )
    )
    assert counts == {name: output.read(name).count() for name in STORED_TABLES}
    assert (
        counts["master_accounts"],
        counts["feature_usage_clean"],
        counts["churn_reason_summary"],
    ) == (4, 3, 0)


def test_ml_models_run_in_same_session_after_refresh(spark, refreshed):
    training_df = spark.range(4).select(
        array_to_vector(F.array("id")).alias("features"),
        (F.col("id") % 2).alias("label"),
    )
    assert (
        len(
            LogisticRegression(maxIter=1)
            .fit(training_df)
            .transform(training_df)
            .collect()
        )
        == 4
    )


def test_report_files_preserve_row_order(refreshed):
    output, _ = refreshed
    part_files = sorted(Path(output.path("segment_summary")).glob("part-*"))
    written_segments = [
        row["SegmentValue"]
        for part_file in part_files
        for row in csv.DictReader(part_file.read_text().splitlines())
    ]
    assert written_segments == values(
        segment_summary(output.read("master_accounts")), "SegmentValue"
    )


def test_partial_output_reruns_its_stage_and_downstream_stages(
    refreshed_copy, messy_dir
):
    (Path(refreshed_copy.path("core_metrics")) / "_SUCCESS").unlink()
    assert values(
        check_exports(refreshed_copy).filter("NOT present"), "export_name"
    ) == ["core_metrics"]
    manifest_df = run_refresh(messy_dir, refreshed_copy, AS_OF)
    assert set(values(manifest_df, "all_present")) == {True}
    assert Progress.load(refreshed_copy).finished == {
        "clean": 1,
        "features": 1,
        "metrics": 3,
        "cohorts": 3,
    }


@pytest.mark.parametrize("change", ["as-of date", "inputs", "torn note"])
def test_changed_request_or_corrupt_progress_file_resets_all_stages(
    refreshed_copy, messy_dir, tmp_path, monkeypatch, change
):
    def raise_interrupted(*args):
        raise InterruptedError

    monkeypatch.setattr(refresh, "write_cleaned_tables", raise_interrupted)
    if change == "torn note":
        (Path(refreshed_copy.root) / f".{refresh.PROGRESS_FILE}.crc").unlink()
        (Path(refreshed_copy.root) / refresh.PROGRESS_FILE).write_text('{"request": ')
    input_dir = write_tables(tmp_path / "other") if change == "inputs" else messy_dir
    with pytest.raises(InterruptedError):
        run_refresh(
            input_dir,
            refreshed_copy,
            UPDATED_AS_OF if change == "as-of date" else AS_OF,
        )
    assert Progress.load(refreshed_copy).finished == {}


def test_refresh_writes_nothing_when_input_column_is_missing(spark, tmp_path):
    input_dir = write_tables(tmp_path / "input")
    (tmp_path / "input/churn_events.parquet").unlink()
    (tmp_path / "input/churn_events.csv").write_text("churn_event_id\n")
    with pytest.raises(InputError):
        run_refresh(input_dir, OutputFolder(spark, str(tmp_path / "output")), AS_OF)
    assert not (tmp_path / "output").exists()


def test_master_is_rebuilt_for_new_as_of_date_without_recleaning(
    refreshed_copy, messy_dir
):
    master_df = run_features(refreshed_copy, refreshed_copy, UPDATED_AS_OF)
    assert_matches(master_df, database(messy_dir).sql(build_master_sql(UPDATED_AS_OF)))


def test_manifest_reflects_file_contents_not_declared_schemas(spark, tmp_path):
    (tmp_path / "core_metrics.csv").write_bytes(b'a,b,c\r\n1,"two\r\nlines",3\r\n')
    (tmp_path / "unrelated.csv").write_text("a\n")
    present_df = check_exports(OutputFolder(spark, str(tmp_path))).filter("present")
    assert collect_tuples(present_df, "export_name", "row_count", "column_names") == [
        ("core_metrics", 1, "a, b, c")
    ]


def test_exploration_writes_every_check_and_chart(spark, messy_dir, tmp_path):
    exploration.explore_raw_tables(spark, messy_dir, output_dir=str(tmp_path))
    side_outputs = [
        path for path in tmp_path.glob("*.parquet") if path.stem != "column_profile"
    ]
    assert len(side_outputs) == 10
    for path in side_outputs:
        assert_matches(
            spark.read.parquet(str(path)), run_duckdb_statement(messy_dir, path.stem)
        )


def test_invalid_rows_are_quarantined_unmodified(spark, tmp_path):
    invalid_row = {"account_id": "A-1", "signup_date": " soon", "plan_tier": "FREE"}
    valid_row = {"account_id": "A-2", "signup_date": " ", "plan_tier": " PRO"}
    quality.rule_violations(
        spark,
        write_tables(tmp_path / "raw", accounts=[invalid_row, valid_row]),
        str(tmp_path),
    )
    quarantine_df = spark.read.parquet(str(tmp_path / "accounts_violations.parquet"))
    assert collect_tuples(quarantine_df, *invalid_row, "broken_rules") == [
        (*invalid_row.values(), ["bad_date", "bad_category"])
    ]


def test_churn_records_with_extra_fields_are_quarantined(spark, messy_dir, tmp_path):
    ingestion.parse_churn_csv(spark, messy_dir, str(tmp_path))
    rejected_sql = "SELECT DISTINCT record_id FROM result WHERE source_table = 'churn_events' AND status = 'rejected'"
    quarantine_df = spark.read.parquet(
        str(tmp_path / "churn_events_quarantine.parquet")
    )
    assert not quarantine_df.isEmpty()
    assert_matches(
        quarantine_df.select("record_id"),
        run_duckdb_statement(messy_dir, "export_fields", rejected_sql),
    )


def test_merge_handles_out_of_order_batches_replays_and_failure(
    spark, messy_dir, tmp_path
):
    first_batch, second_batch, third_batch = split_into_batches(
        read_table(spark, messy_dir, "subscription_updates"), 3
    )
    table = SubscriptionTable(spark, str(tmp_path))
    table.create(read_table(spark, messy_dir, "subscriptions"))
    table.merge(third_batch)
    rows_before_failure = collect_tuples(table.read())
    with pytest.raises(PySparkException):
        table.merge(
            first_batch.withColumn(
                "seats", F.raise_error(F.lit("stopped")).cast("bigint")
            )
        )
    assert_same_rows(collect_tuples(table.read()), rows_before_failure)

    reopened_table = SubscriptionTable(spark, str(tmp_path))
    reopened_table.create(read_table(spark, messy_dir, "subscriptions"))
    for batch in (first_batch, second_batch, first_batch):
        reopened_table.merge(batch)
    assert_matches(
        reopened_table.read(), run_duckdb_statement(messy_dir, "subscription_upsert")
    )


def test_merge_writes_only_changed_rows_and_replay_is_noop(spark, messy_dir, tmp_path):
    for _ in range(2):
        updates.subscription_upsert(spark, messy_dir, str(tmp_path))
    table = SubscriptionTable(spark, str(tmp_path))
    assert table.changed.changes.last_batch() == 2
    table.merge(
        read_table(spark, messy_dir, "subscription_updates")
        .orderBy("update_id")
        .limit(1)
    )
    assert table.changed.changes.read_batch(3).count() == 1


def test_account_history_write_is_idempotent(spark, messy_dir, tmp_path):
    updates.account_history(spark, messy_dir, str(tmp_path))
    assert_matches(
        updates.account_history(spark, messy_dir, str(tmp_path)),
        run_duckdb_statement(messy_dir, "account_history"),
    )


def test_master_refresh_matches_full_rebuild_and_reports_changes(
    spark, messy_dir, tmp_path
):
    tables = generate_messy_tables(seed=1)
    for table, feed in CHANGE_FEEDS.items():
        key_col, *value_cols = SOURCE_TABLES[table].names
        rows_by_key = {row[key_col]: row for row in tables[table]}
        for change in sorted(
            tables.pop(feed),
            key=lambda change: (change["changed_at"], change["update_id"]),
        ):
            row = {key_col: change[key_col].strip()} | {
                name: change[name] for name in value_cols
            }
            rows_by_key[row[key_col]] = None if change["is_deleted"] else row
        tables[table] = list(filter(None, rows_by_key.values()))
    old_master = database(messy_dir).sql(build_master_sql(AS_OF))
    new_master = database(write_tables(tmp_path / "updated", **tables)).sql(
        build_master_sql(UPDATED_AS_OF)
    )

    report_df = updates.master_refresh_changes(
        spark, messy_dir, output_dir=str(tmp_path)
    )

    for version, master in enumerate((old_master, new_master)):
        assert_matches(
            spark.read.parquet(f"{tmp_path}/master_versions/batch={version}"), master
        )
    tracked_cols = "account_id, is_churned, total_mrr, TenureGroup, RevenueTier, EngagementTier, HighRisk"
    old, new = (
        {row[0]: row[1:] for row in master.select(tracked_cols).fetchall()}
        for master in (old_master, new_master)
    )
    null_row, expected = (None,) * 6, []
    for account_id in old.keys() | new.keys():
        if old.get(account_id) != new.get(account_id):
            change_type = (
                "added"
                if account_id not in old
                else "removed" if account_id not in new else "changed"
            )
            pairs = zip(
                old.get(account_id, null_row),
                new.get(account_id, null_row),
                strict=True,
            )
            expected.append(
                (account_id, change_type, *[value for pair in pairs for value in pair])
            )
    assert_same_rows(collect_tuples(report_df), expected)
