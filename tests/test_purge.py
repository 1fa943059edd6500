"""Tests that the purge removes exactly the deleted accounts' rows from all stored files, even after an interruption."""

import duckdb
import pytest

from churnloom.jobs.purge import SourceStore
from churnloom.plans.updates import purge_deleted_accounts
from churnloom.sources.outputs import OutputFolder
from tests.helpers import collect_tuples, values, write_tables


def change(update_id: int, key: str, changed_at: int, is_deleted: bool) -> dict:
    return {
        "update_id": update_id,
        "account_id": key,
        "changed_at": changed_at,
        "is_deleted": is_deleted,
    }


@pytest.fixture
def data_dir(tmp_path) -> str:
    return write_tables(
        tmp_path / "raw",
        accounts=[{"account_id": key} for key in ("gone", "back", "GONE")],
        subscriptions=[
            {"subscription_id": "S1", "account_id": "gone "},
            {"subscription_id": "S2", "account_id": "back"},
        ],
        feature_usage=[
            {"usage_id": "U", "subscription_id": key}
            for key in ("S1", "\u3000S1", " S2", " S2", "S3")
        ],
        support_tickets=[
            {"ticket_id": "T", "account_id": key} for key in ("gone", "stranger")
        ],
        account_updates=[
            *[
                change(1, " gone", 9, True),
                change(2, "gone", 5, False),
                change(3, "stranger", 1, True),
            ],
            *[change(4, "back", 7, True), change(5, "back", 7, False)],
        ],
    )


def assert_purged(spark, root) -> None:
    store = SourceStore(spark, str(root))
    assert sorted(values(store.read("feature_usage"), "subscription_id")) == [
        " S2",
        " S2",
        "S3",
    ]
    assert sorted(values(store.read("accounts"), "account_id")) == ["GONE", "back"]
    file_contents = str(
        [
            duckdb.read_parquet(str(part)).fetchall()
            for part in root.rglob("part-*.parquet")
        ]
    )
    assert not [key for key in ("gone", "stranger", "S1") if key in file_contents]


def test_purge_removes_rows_from_all_files_and_is_idempotent(spark, data_dir, tmp_path):
    report = sorted(
        collect_tuples(purge_deleted_accounts(spark, data_dir, str(tmp_path / "store")))
    )
    assert report == [
        ("accounts", 3, 1, 1, 2),
        ("churn_events", 0, 0, 0, 0),
        ("feature_usage", 5, 2, 1, 3),
        ("subscriptions", 2, 1, 1, 1),
        ("support_tickets", 2, 2, 2, 0),
    ]
    assert_purged(spark, tmp_path / "store")
    rerun_report = sorted(
        collect_tuples(purge_deleted_accounts(spark, data_dir, str(tmp_path / "store")))
    )
    assert rerun_report == [
        (table, remaining, 0, 0, remaining) for table, *_, remaining in report
    ]


@pytest.mark.parametrize(
    ("stopped", "rows_left"), [("feature_usage", 3), ("subscriptions", 1)]
)
def test_restart_completes_purge_interrupted_during_table_write(
    spark, data_dir, tmp_path, monkeypatch, stopped, rows_left
):
    root = tmp_path / "store"
    original_write = OutputFolder.write

    def interrupt_write(folder, table, df):
        if folder.root == str(root) and table == stopped and folder.has(table):
            original_write(folder, table, df.limit(0))
            raise InterruptedError
        return original_write(folder, table, df)

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(OutputFolder, "write", interrupt_write)
        purge_deleted_accounts(spark, data_dir, str(root))
    assert SourceStore(spark, str(root)).read(stopped).count() == rows_left
    purge_deleted_accounts(spark, data_dir, str(root))
    assert_purged(spark, root)


def test_purge_refuses_to_overwrite_tables_it_did_not_write(spark, data_dir, tmp_path):
    original_paths = sorted((tmp_path / "raw").rglob("*"))
    with pytest.raises(FileExistsError):
        purge_deleted_accounts(spark, data_dir, data_dir)
    assert sorted((tmp_path / "raw").rglob("*")) == original_paths
