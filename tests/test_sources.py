import csv
from datetime import date, datetime
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from churnloom.jobs.loading import load_exports, read_exports
from churnloom.schemas import CHURN_EVENTS, LONG, SOURCE_TABLES, build_schema
from churnloom.sources.batches import BatchLog, MergedTable
from churnloom.sources.exports import (
    loaded_rows,
    parse_export_records,
    rejected_records,
)
from churnloom.sources.inputs import InputError, read_table
from churnloom.sources.literals import create_literal_df
from churnloom.sources.outputs import RowCountingOutputFolder, OutputFolder
from churnloom.sources.scratch import create_scratch_folder
from tests.helpers import assert_same_rows, collect_tuples, values

# Synthetic strings that CSV writers and readers often corrupt.
EDGE_CASE_STRINGS = ["NA", "null", "", None, " padded ", "#", "工房 🙂"]
EDGE_CASE_STRINGS += ['a,"b"', '"', '""', "\\", 'x\\"', "a\nb", "a\r\nb", "a\rb"]

# Synthetic export covering every kind of malformed record.
EXPORT_CSV = f"""{",".join(CHURN_EVENTS.names)}
C-1,A-1,2024-01-02,budget,1.5,TRUE,false,NA," two, ""quoted""
lines\\"

C-2,"NULL", pending
C-3,A-3,,,lots,1,,,"a,b",extra
C-4,A-4,,,,,,,,
C-5,A-5,,,lots,1,,,
"""


@pytest.mark.parametrize("file_format", ["csv", "parquet"])
def test_tables_round_trip_unchanged(spark, tmp_path, file_format):
    timestamp = datetime(2024, 3, 10, 2, 30)
    rows = [
        (text, 0.1 + 0.2, 1e-7, date(1500, 2, 1), timestamp, True, text)
        for text in [*EDGE_CASE_STRINGS, "x" * 50_000]
    ]
    rows.append((None,) * 7)
    schema = (
        "a string, b double, c double, d date, e timestamp_ntz, f boolean, g string"
    )
    stored_df = OutputFolder(spark, str(tmp_path), file_format).write(
        "table", create_literal_df(spark, rows, schema)
    )
    assert_same_rows(collect_tuples(stored_df), rows)


def test_csv_output_is_compatible_with_standard_csv_reader(spark, tmp_path):
    df = create_literal_df(
        spark, enumerate(EDGE_CASE_STRINGS), "place int, text string"
    ).coalesce(1)
    OutputFolder(spark, str(tmp_path)).write("table", df)
    with next(tmp_path.glob("table.csv/part-*")).open(
        newline="", encoding="utf-8"
    ) as file:
        assert [record["text"] for record in csv.DictReader(file)] == [
            text or "" for text in EDGE_CASE_STRINGS
        ]


def test_output_folder_refuses_to_overwrite_table_it_did_not_write(spark, tmp_path):
    spark.range(3).write.parquet(str(tmp_path / "accounts.parquet"))
    with pytest.raises(FileExistsError):
        OutputFolder(spark, str(tmp_path), "parquet").write("accounts", spark.range(1))
    assert spark.read.parquet(str(tmp_path / "accounts.parquet")).count() == 3


def test_counts_rows_on_session_configured_after_startup(spark, tmp_path):
    settings = {"spark.executor.memory": "7g", "spark.sql.shuffle.partitions": "3"}
    session = SparkSession(
        spark.sparkContext, spark._jsparkSession.newSession(), settings
    )
    folder = RowCountingOutputFolder(OutputFolder(session, str(tmp_path)))
    assert folder.spark.conf.get("spark.sql.shuffle.partitions") == "3"
    folder.write("table", folder.spark.range(5).orderBy(F.desc("id")))
    assert folder.row_count("table") == 5


def test_missing_table_or_column_raises(spark, tmp_path):
    with pytest.raises(InputError, match="accounts"):
        read_table(spark, str(tmp_path), "accounts")
    (tmp_path / "accounts.csv").write_text("account_id,seats\nA-1,3\n")
    with pytest.raises(InputError, match="signup_date"):
        read_table(spark, str(tmp_path), "accounts")
    with pytest.raises(InputError, match="master_accounts"):
        OutputFolder(spark, str(tmp_path)).read("master_accounts")


def test_resolves_prefixed_csv_file_and_columns_by_name(spark, tmp_path):
    header = ",".join([*reversed(CHURN_EVENTS.names), "unknown"])
    (tmp_path / "acme_churn_events.csv").write_text(
        f'{header}\r\n"a, ""b""",True,,NA,4,budget,soon,A-1,C-1,x\r\n'
    )
    events = read_table(spark, str(tmp_path), "churn_events")
    assert events.schema.simpleString() == CHURN_EVENTS.simpleString()
    assert collect_tuples(events) == [
        ("C-1", "A-1", "soon", "budget", 4.0, None, None, True, 'a, "b"')
    ]


def test_loads_exports_and_quarantines_records_with_extra_fields(spark, tmp_path):
    (tmp_path / "churn_events_00001.csv").write_text(EXPORT_CSV)
    output = OutputFolder(spark, str(tmp_path / "loaded"), "parquet")
    for _ in range(2):
        report = load_exports(
            read_exports(spark, str(tmp_path), ["churn_events"]), output
        )
    assert set(collect_tuples(report, "loaded", "rejected", "skipped")) == {(3, 2, 2)}
    assert sorted(collect_tuples(read_table(spark, output.root, "churn_events"))) == [
        (
            "C-1",
            "A-1",
            "2024-01-02",
            "budget",
            1.5,
            True,
            False,
            None,
            ' two, "quoted"\nlines\\',
        ),
        ("C-2", None, " pending", None, None, None, None, None, None),
        ("C-5", "A-5", None, None, None, None, None, None, None),
    ]
    assert sorted(
        collect_tuples(
            output.inspect("churn_events_quarantine"), "file_name", "csv_text", "reason"
        )
    ) == [
        (
            "churn_events_00001.csv",
            'C-3,A-3,,,lots,1,,,"a,b",extra',
            "10 fields where 9 are declared",
        ),
        ("churn_events_00001.csv", "C-4,A-4,,,,,,,,", "10 fields where 9 are declared"),
    ]


def test_large_csv_files_load_same_rows_as_export_records_table(
    spark, large_dir, tmp_path
):
    tables, copies = ["accounts", "churn_events"], 20
    raw_records = (
        read_table(spark, large_dir, "export_records").orderBy("record_id").collect()
    )
    for table in tables:
        text = "".join(
            f"{record.csv_text or ''}\n"
            for record in raw_records
            if record.source_table == table
        )
        (tmp_path / f"{table}.csv").write_bytes(text.encode() * copies)
    from_files = read_exports(spark, str(tmp_path), tables)
    from_table = read_exports(spark, large_dir, tables)
    for table in tables:
        schema = SOURCE_TABLES[table]
        for select_rows, columns in (
            (loaded_rows, schema.names),
            (rejected_records, ["csv_text", "reason"]),
        ):
            expected = (
                collect_tuples(select_rows(from_table[table], schema), *columns)
                * copies
            )
            assert_same_rows(
                collect_tuples(select_rows(from_files[table], schema), *columns),
                expected,
            )
        statuses = [
            sorted(values(records[table], "status"))
            for records in (from_files, from_table)
        ]
        assert statuses[0] == sorted(statuses[1] * copies)


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_preserves_special_characters_without_corrupting_next_record(
    spark, tmp_path, line_end
):
    # Synthetic feedback containing characters that CSV parsers often use as sentinels or delimiters.
    comments = {
        "x\uffffy": "x\uffffy",
        "plain": "plain",
        '"a\0b"': "a\0b",
        '"\0"""': '\0"',
        '5" disk': '5" disk',
    }
    comments |= {
        f'"a{line_end * 3}b"': f"a{line_end * 3}b",
        '""""""': '""',
        '"a"",""b"': 'a","b',
    }
    texts = [f"C-{i},A,2024-01-01,,,,,,{field}" for i, field in enumerate(comments)] + [
        "",
        "",
    ]
    (tmp_path / "churn_events.csv").write_bytes(
        "".join(text + line_end for text in texts).encode()
    )
    raw_df = create_literal_df(
        spark,
        [("churn_events", text) for text in texts],
        "source_table string, csv_text string",
    )
    from_table = parse_export_records(
        raw_df.coalesce(1), {"churn_events": CHURN_EVENTS}
    )
    for records, line_break in (
        (from_table, line_end),
        (read_exports(spark, str(tmp_path), ["churn_events"]), "\n"),
    ):
        loaded_df = loaded_rows(records["churn_events"], CHURN_EVENTS).orderBy(
            "churn_event_id"
        )
        expected = [
            ("A", text.replace(line_end, line_break)) for text in comments.values()
        ]
        assert collect_tuples(loaded_df, "account_id", "feedback_text") == expected
        assert values(records["churn_events"], "status").count("skipped") == 2


def test_reads_prefixed_and_dated_exports_and_raises_on_unrecognized_file(
    spark, tmp_path
):
    names = [
        "churn_events",
        "churn_events_00000",
        "churn_events_2025-01",
        "acme_churn_events",
        "eu-churn_events-2",
    ]
    for name in names:
        (tmp_path / f"{name}.csv").write_text(
            f"{','.join(CHURN_EVENTS.names)}\n{name},A\n"
        )
    loaded_df = loaded_rows(
        read_exports(spark, str(tmp_path), ["churn_events"])["churn_events"],
        CHURN_EVENTS,
    )
    for df in (loaded_df, read_table(spark, str(tmp_path), "churn_events")):
        assert sorted(values(df, "churn_event_id")) == sorted(names)
    (tmp_path / "churn_evnts.csv").write_text("")
    with pytest.raises(InputError, match="churn_evnts.csv"):
        read_exports(spark, str(tmp_path), ["churn_events"])


@pytest.mark.parametrize("multiline", [True, False])
def test_raw_record_with_extra_fields_raises_regardless_of_column_pruning(
    spark, tmp_path, multiline
):
    (tmp_path / "churn_events.csv").write_text(
        f"{','.join(CHURN_EVENTS.names)}\nC-1,A\nC-2,Acme, Inc,,,,,,,\n"
    )
    events = read_table(spark, str(tmp_path), "churn_events", multiline)
    for action in (events.collect, events.count, events.select("reason_code").collect):
        with pytest.raises(PySparkException, match="C-2 has 10 fields"):
            action()


def test_scratch_folders_are_unique_and_under_checkpoint_dir(spark):
    first = create_scratch_folder(spark, "test")
    second = create_scratch_folder(spark, "test")
    assert first != second
    assert Path(first).parent == Path(spark.conf.get("spark.checkpoint.dir"))


def test_scratch_folder_requires_checkpoint_dir_on_cluster():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        create_scratch_folder(cluster_session, "test")


def test_batch_log_ignores_replayed_and_uncommitted_batches(spark, tmp_path):
    log = BatchLog(spark, str(tmp_path), build_schema(id=LONG))
    log.write(9, spark.range(1))
    log.write(9, spark.range(5))
    log.append(spark.range(1, 2))
    (Path(log.path(10)) / "_SUCCESS").unlink()
    assert values(log.read(), "id") == values(log.read_last(), "id") == [0]
    log.append(spark.range(2, 3))
    assert sorted(values(log.read(), "id")) == [0, 2]
    assert values(log.read_last(), "id") == [2]


def test_compaction_preserves_data_and_bounds_read_amplification(spark, tmp_path):
    def sum_ids(df):
        return df.agg(F.sum("id").alias("id"))

    table = MergedTable(
        spark, str(tmp_path), build_schema(id=LONG), sum_ids, compact_every=2
    )
    for batch_id in (0, 1, 2, 2, 3, 4, 5):
        table.update(batch_id, spark.range(batch_id, batch_id + 1))
        assert values(table.read(), "id") == [sum(range(batch_id + 1))]
        assert table.unmerged().count() <= 2
