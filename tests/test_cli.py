import shutil

import pytest

from churnloom.cli import build_parser, main
from churnloom.operators.cleaning import DATE_PARSERS
from churnloom.plans import get_query_catalog
from churnloom.schemas import SOURCE_TABLES
from churnloom.sources.outputs import OutputFolder
from tests.helpers import assert_matches, database, run_duckdb_statement

pytestmark = pytest.mark.usefixtures("spark")


def test_refresh_with_custom_date_format_produces_same_master_table(
    spark, data_root, tmp_path
):
    data_dir = str(data_root / "sf0.001")
    raw_dir = str(tmp_path)
    output_dir = str(tmp_path / "out")
    connection = database(data_dir)
    for table, schema in SOURCE_TABLES.items():
        date_cols = [name for name in schema.names if name in DATE_PARSERS]
        # Dates that already contain slashes are invalid in the source data and must stay invalid.
        reformat_sql = r"regexp_replace(replace({0}, '/', '?'), '(\d+)-(\d+)-(\d+)', '\2/\3/\1') AS {0}"
        query = f"SELECT * REPLACE ({', '.join(map(reformat_sql.format, date_cols))}) FROM {table}"
        connection.execute(f"COPY ({query}) TO '{raw_dir}/{table}.csv'")

    path_args = ["--input", raw_dir, "--output", output_dir]
    assert (
        main(
            [
                "refresh",
                *path_args,
                "--as-of",
                "2025-03-01",
                "--date-format",
                "MM/dd/yyyy",
            ]
        )
        == 0
    )
    for output_name, statement_name in (
        ("master_accounts", "master_accounts"),
        ("support_tickets_clean", "clean_support_tickets"),
    ):
        assert_matches(
            OutputFolder(spark, output_dir).read(output_name),
            run_duckdb_statement(data_dir, statement_name),
        )


def test_loaded_exports_can_be_refreshed_and_validated(sample_dir, tmp_path):
    loaded_dir = str(tmp_path / "loaded")
    output_dir = str(tmp_path / "out")
    assert main(["load", "--input", sample_dir, "--output", loaded_dir]) == 0
    assert (
        main(
            [
                "refresh",
                "--input",
                loaded_dir,
                "--output",
                output_dir,
                "--format",
                "parquet",
            ]
        )
        == 0
    )
    assert main(["validate", "--input", loaded_dir, "--output", output_dir]) == 0


def test_query_prints_and_writes_result(spark, sample_dir, tmp_path, capsys):
    assert (
        main(
            [
                "query",
                "churn_distribution",
                "--input",
                sample_dir,
                "--output",
                str(tmp_path),
            ]
        )
        == 0
    )
    assert "Retained" in capsys.readouterr().out
    assert (
        OutputFolder(spark, str(tmp_path)).inspect("churn_distribution_result").count()
        == 2
    )


def test_stream_processes_backlog(sample_dir, tmp_path, capsys):
    feed_dir = tmp_path / "landing/subscription_updates"
    feed_dir.mkdir(parents=True)
    shutil.copyfile(
        f"{sample_dir}/subscription_updates.parquet", feed_dir / "first.parquet"
    )
    path_args = [
        "--input",
        sample_dir,
        "--landing",
        str(feed_dir.parent),
        "--output",
        str(tmp_path / "job"),
    ]
    assert main(["stream", "current_mrr", *path_args]) == 0
    assert "Enterprise" in capsys.readouterr().out


def test_missing_input_is_reported_without_traceback(tmp_path, capsys):
    with pytest.raises(SystemExit, match="2"):
        main(["cohorts", "--output", str(tmp_path)])
    assert "master_accounts.csv is missing" in capsys.readouterr().err


def test_help_lists_every_query(capsys):
    with pytest.raises(SystemExit):
        build_parser().parse_args(["query", "--help"])
    assert get_query_catalog().keys() <= set(capsys.readouterr().out.split())
