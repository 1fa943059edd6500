"""Tests that the import job parses dates strictly with the given formats and counts every value in its report."""

import re
from datetime import date, datetime

import pytest

from churnloom.cli import main
from churnloom.jobs.importing import run_import
from churnloom.schemas import SOURCE_TABLES
from churnloom.sources.inputs import InputError
from churnloom.sources.outputs import OutputFolder
from tests.helpers import assert_same_rows, get_physical_plan, collect_tuples

AS_OF = date(2025, 3, 1)

# Synthetic data, including the invalid dates and the record with too many fields.
SIGNUP_DATES = [
    "03/04/2024",
    " 03/31/2024\u3000",
    "17/03/2024",
    "02/30/2024",
    "3/4/2024",
    "2024-03-04",
    "NA",
    " ",
]
RECORDS = {
    "accounts": [
        *(f"A{i},,,,{day}" for i, day in enumerate(SIGNUP_DATES)),
        "long" + "," * 10,
    ],
    # The first timestamp falls in a DST gap in the test session's time zone.
    "support_tickets": [
        "T,A0,03/10/2024 02:30:00,03/10/2024",
        "T,A0,03/10/2024 02:30:00,03/10/2024 24:00:00",
    ],
}


def write_exports(export_dir, tables=tuple(SOURCE_TABLES)) -> str:
    for table in tables:
        lines = [",".join(SOURCE_TABLES[table].names), *RECORDS.get(table, [])]
        (export_dir / f"crm_{table}_2025-01.csv").write_text(
            "\n".join(lines) + "\n", encoding="utf-8"
        )
    return str(export_dir)


def test_month_first_dates_are_parsed_and_reported(spark, tmp_path):
    output = OutputFolder(spark, str(tmp_path / "out"), "parquet")
    periods_df = run_import(
        write_exports(tmp_path), output, AS_OF, "MM/dd/yyyy", "MM/dd/yyyy HH:mm:ss"
    )
    submitted_at = datetime(2024, 3, 10, 2, 30)
    expected = [
        (
            "accounts",
            "signup_date",
            "2024-03",
            2,
            datetime(2024, 3, 4),
            datetime(2024, 3, 31),
        ),
        ("accounts", "signup_date", "unreadable", 4, None, None),
        ("accounts", "signup_date", "missing", 2, None, None),
        ("support_tickets", "submitted_at", "2024-03", 2, submitted_at, submitted_at),
        ("support_tickets", "closed_at", "unreadable", 2, None, None),
    ]
    assert_same_rows(collect_tuples(periods_df), expected)
    assert (
        output.read("master_accounts").filter("signup_month = '2024-03'").count() == 2
    )
    assert collect_tuples(
        output.inspect("accounts_quarantine"), "file_name", "csv_text", "reason"
    ) == [
        (
            "crm_accounts_2025-01.csv",
            "long" + "," * 10,
            "11 fields where 10 are declared",
        )
    ]


@pytest.fixture
def plans(spark, monkeypatch) -> list[str]:
    """Capture the physical plan of every DataFrame collected, counted or written during a test."""
    plans, df_class = [], type(spark.range(0))

    def capture_plan(action):
        def wrapper(df):
            plans.append(get_physical_plan(df))
            return action(df)

        return wrapper

    monkeypatch.setattr(df_class, "collect", capture_plan(df_class.collect))
    monkeypatch.setattr(df_class, "count", capture_plan(df_class.count))
    monkeypatch.setattr(df_class, "write", property(capture_plan(df_class.write.fget)))
    return plans


def test_fields_are_parsed_only_during_csv_scan(spark, tmp_path, plans):
    output = OutputFolder(spark, str(tmp_path / "out"), "parquet")
    run_import(
        write_exports(tmp_path), output, AS_OF, "MM/dd/yyyy", "MM/dd/yyyy HH:mm:ss"
    ).collect()
    for parse_marker in ("MM/dd/yyyy", "try_cast", "regexp_extract_all"):
        assert ["FileScan csv" in plan for plan in plans if parse_marker in plan] == [
            True
        ] * len(SOURCE_TABLES)
    assert output.inspect("accounts_quarantine").columns == [
        "csv_text",
        "file_name",
        "reason",
    ]


def test_files_are_scanned_once_and_dates_counted_in_one_pass(spark, tmp_path, plans):
    periods_df = run_import(
        write_exports(tmp_path),
        OutputFolder(spark, str(tmp_path / "out"), "parquet"),
        AS_OF,
    )
    assert re.findall(r"FileScan (csv|text)", "".join(plans)) == ["csv"] * len(
        SOURCE_TABLES
    )
    assert get_physical_plan(periods_df).count("FileScan") == len(SOURCE_TABLES)


@pytest.mark.parametrize(
    ("file_format", "microseconds"), [("parquet", 123999), ("csv", 123000)]
)
def test_date_report_matches_stored_rows_for_malformed_input(
    spark, tmp_path, file_format, microseconds
):
    # Synthetic data: empty lines, a duplicate header and record, null ids, and records with too few or too many fields.
    header = ",".join(SOURCE_TABLES["support_tickets"].names)
    duplicate_line = "T,A0,03/10/2024 02:30:00.123999,soon"
    lines = [
        header,
        "",
        duplicate_line,
        "",
        "",
        header,
        duplicate_line,
        ",,,",
        'U,,"a\n\nb"',
        duplicate_line + "," * 9,
        "",
    ]
    input_dir = write_exports(tmp_path)
    output = OutputFolder(spark, str(tmp_path / "out"), file_format)
    (tmp_path / "crm_support_tickets_2025-01.csv").write_text("\n".join(lines) + "\n")
    periods_df = run_import(
        input_dir, output, AS_OF, "MM/dd/yyyy", "MM/dd/yyyy HH:mm:ss.SSSSSS"
    )
    submitted_at = datetime(2024, 3, 10, 2, 30, 0, microseconds)
    expected = [
        ("submitted_at", "2024-03", 2, submitted_at, submitted_at),
        ("submitted_at", "missing", 1, None, None),
        ("submitted_at", "unreadable", 1, None, None),
        ("closed_at", "missing", 2, None, None),
        ("closed_at", "unreadable", 2, None, None),
    ]
    assert_same_rows(
        collect_tuples(
            periods_df.filter("table_name = 'support_tickets'").drop("table_name")
        ),
        expected,
    )
    stored_rows = collect_tuples(
        output.read("support_tickets_clean"), "ticket_id", "submitted_at"
    )
    assert_same_rows(
        stored_rows,
        [("T", submitted_at), ("T", submitted_at), (None, None), ("U", None)],
    )
    assert output.inspect("support_tickets_quarantine").count() == 1


def test_ingest_command_parses_iso_dates_by_default(spark, tmp_path):
    assert (
        main(
            [
                "ingest",
                "--input",
                write_exports(tmp_path),
                "--output",
                str(tmp_path / "out"),
            ]
        )
        == 0
    )
    master_df = OutputFolder(spark, str(tmp_path / "out")).read("master_accounts")
    assert collect_tuples(
        master_df.dropna(subset="signup_date"), "account_id", "signup_date"
    ) == [("A5", date(2024, 3, 4))]


def test_missing_table_or_unrecognized_file_raises_input_error(spark, tmp_path):
    output = OutputFolder(spark, str(tmp_path / "out"))
    with pytest.raises(InputError, match="no CSV export of subscriptions"):
        run_import(write_exports(tmp_path, ["accounts"]), output, AS_OF)
    (tmp_path / "crm_invoices.csv").write_text("invoice_id\n")
    with pytest.raises(InputError, match="crm_invoices.csv"):
        run_import(write_exports(tmp_path), output, AS_OF)
