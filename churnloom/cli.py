"""The command line: ``python -m churnloom <command>``."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnloom.jobs.cleaning import run_cleaning
from churnloom.jobs.exploration import run_exploration
from churnloom.jobs.features import run_features
from churnloom.jobs.importing import run_import
from churnloom.jobs.loading import load_exports, read_exports
from churnloom.jobs.manifest import check_exports
from churnloom.jobs.refresh import STAGE_OUTPUTS, run_refresh
from churnloom.jobs.reports import run_cohorts, run_metrics
from churnloom.jobs.validation import run_validation
from churnloom.operators.cleaning import standardize, with_iso_dates
from churnloom.plans import get_query_catalog
from churnloom.schemas import SOURCE_TABLES
from churnloom.session import build_session
from churnloom.sources.inputs import InputError, read_tables
from churnloom.sources.outputs import FORMATS, OutputFolder
from churnloom.streaming.day_close import UsageDayClose
from churnloom.streaming.job import STATE_PARTITIONS
from churnloom.streaming.revenue import CurrentMrr
from churnloom.streaming.support import EscalationAlerts, TicketLoad
from churnloom.streaming.usage import AccountEngagement, DailyFeatureUsage, UsageStreaks
from churnloom.streaming.usage_load import UsageLoad

STREAM_JOBS = {
    "usage_load": UsageLoad,
    "daily_feature_usage": DailyFeatureUsage,
    "usage_day_close": UsageDayClose,
    "account_engagement": AccountEngagement,
    "usage_streaks": UsageStreaks,
    "ticket_load": TicketLoad,
    "escalation_churn": EscalationAlerts,
    "current_mrr": CurrentMrr,
}

_MAX_DISPLAY_ROWS = 100


def _show(rows: DataFrame) -> None:
    rows.show(_MAX_DISPLAY_ROWS, truncate=60)


def _get_output_folder(spark: SparkSession, args: argparse.Namespace) -> OutputFolder:
    return OutputFolder(spark, args.output, args.format)


def _read_sources(
    spark: SparkSession, args: argparse.Namespace, *tables: str
) -> dict[str, DataFrame]:
    raw = read_tables(spark, args.input, tables or SOURCE_TABLES, args.multiline)
    return {
        table: with_iso_dates(rows, args.date_format) for table, rows in raw.items()
    }


def _get_exit_code(manifest: DataFrame) -> int:
    _show(manifest)
    return 0 if manifest.first().all_present else 1


def refresh(spark: SparkSession, args: argparse.Namespace) -> int:
    """Run clean, features, metrics, cohorts and check, skipping the stages that are already done."""
    output = _get_output_folder(spark, args)
    manifest = run_refresh(
        args.input,
        output,
        args.as_of,
        args.stop_after,
        args.multiline,
        args.date_format,
    )
    return 0 if manifest is None else _get_exit_code(manifest)


def load(spark: SparkSession, args: argparse.Namespace) -> None:
    """Turn CSV exports into typed Parquet tables, and quarantine malformed records."""
    records = read_exports(spark, args.input, multiline=args.multiline)
    _show(load_exports(records, OutputFolder(spark, args.output, "parquet")))


def ingest(spark: SparkSession, args: argparse.Namespace) -> None:
    """Take a folder of CSV exports through to the master table, and account for every date."""
    output = _get_output_folder(spark, args)
    periods = run_import(
        args.input,
        output,
        args.as_of,
        args.date_format,
        args.time_format,
        args.multiline,
    )
    _show(
        periods.orderBy(F.isnotnull("earliest"), "table_name", "column_name", "period")
    )


def clean(spark: SparkSession, args: argparse.Namespace) -> None:
    """Write the six cleaned tables, and report their nulls and duplicates."""
    _show(
        run_cleaning(
            _read_sources(spark, args), _get_output_folder(spark, args), args.as_of
        )
    )


def features(spark: SparkSession, args: argparse.Namespace) -> None:
    """Write the master table from the cleaned tables in the output folder."""
    run_features(
        _get_output_folder(spark, args), _get_output_folder(spark, args), args.as_of
    )


def metrics(spark: SparkSession, args: argparse.Namespace) -> None:
    """Write the KPI, segment, engagement and reason reports."""
    (raw_events,) = _read_sources(spark, args, "churn_events").values()
    _show(run_metrics(raw_events, _get_output_folder(spark, args))["core_metrics"])


def cohorts(spark: SparkSession, args: argparse.Namespace) -> None:
    """Write the monthly and quarterly cohort tables and the heatmap."""
    _show(run_cohorts(_get_output_folder(spark, args))["cohort_by_quarter"])


def check(spark: SparkSession, args: argparse.Namespace) -> int:
    """List the dashboard's exports, and exit with 1 if any is missing."""
    return _get_exit_code(check_exports(_get_output_folder(spark, args)))


def explore(spark: SparkSession, args: argparse.Namespace) -> None:
    """Profile the raw tables, verify their joins and label, and write the chart data."""
    _show(
        run_exploration(
            _read_sources(spark, args), _get_output_folder(spark, args), args.as_of
        )["column_profile"]
    )


def validate(spark: SparkSession, args: argparse.Namespace) -> None:
    """Quarantine the raw rows that break the data dictionary, and count them by rule."""
    violations = run_validation(
        _read_sources(spark, args), OutputFolder(spark, args.output, "parquet")
    )
    _show(
        violations.groupBy("table_name", "rule_name")
        .sum("bad_rows")
        .orderBy("table_name", "rule_name")
    )


def stream(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a streaming job over the Parquet files that arrive in <landing>/<table>/."""
    kind = STREAM_JOBS[args.job]
    needs = inspect.signature(kind).parameters
    extras = {}
    if "subscriptions" in needs:
        extras["subscriptions"] = standardize(
            _read_sources(spark, args, "subscriptions")["subscriptions"]
        )
    extras |= {
        name: getattr(args, name)
        for name in ("as_of", "state_partitions")
        if name in needs
    }
    job = kind(spark, args.output, **extras)
    job.start(
        args.landing, args.every, args.max_files, args.date_format
    ).awaitTermination()
    _show(job.result())


def query(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a named query, and show its first rows or store them all."""
    function = get_query_catalog()[args.name]
    offered = {"as_of": args.as_of, "output_dir": args.output}
    taken = {
        key: value
        for key, value in offered.items()
        if value and key in inspect.signature(function).parameters
    }
    rows = function(spark, args.input, **taken)
    _show(
        _get_output_folder(spark, args).write(f"{args.name}_result", rows)
        if args.output
        else rows
    )


def _format_query_list() -> str:
    return "\n".join(
        f"  {name:28}{inspect.getdoc(function).splitlines()[0]}"
        for name, function in get_query_catalog().items()
    )


def build_parser() -> argparse.ArgumentParser:
    finds, writes, formats, dated = (
        argparse.ArgumentParser(add_help=False) for _ in range(4)
    )
    finds.add_argument(
        "--input",
        required=True,
        help="folder of raw tables, as <table>.parquet or <table>.csv",
    )
    finds.add_argument(
        "--single-line-csv",
        dest="multiline",
        action="store_false",
        help="no CSV input has a line break inside a field, so large files can be read in parallel",
    )
    reads = argparse.ArgumentParser(add_help=False, parents=[finds])
    reads.add_argument(
        "--date-format",
        help="pattern of the input's dates, such as MM/dd/yyyy (default: yyyy-MM-dd)",
    )
    writes.add_argument("--output", required=True, help="folder of the job's tables")
    formats.add_argument(
        "--format",
        choices=FORMATS,
        default="csv",
        help="format of those tables (default: csv)",
    )
    dated.add_argument(
        "--as-of",
        type=date.fromisoformat,
        default=date.today(),
        help="yyyy-mm-dd (default: today)",
    )

    parser = argparse.ArgumentParser(
        prog="churnloom", description="Subscription churn and retention analytics."
    )
    parser.add_argument(
        "--master",
        help="Spark master, such as local[8]; left to spark-submit by default",
    )
    commands = parser.add_subparsers(required=True, metavar="command")

    def command(
        run: Callable, *parents: argparse.ArgumentParser, **more
    ) -> argparse.ArgumentParser:
        added = commands.add_parser(
            run.__name__,
            parents=parents,
            help=run.__doc__,
            description=run.__doc__,
            **more,
        )
        added.set_defaults(run=run)
        return added

    command(refresh, reads, writes, formats, dated).add_argument(
        "--stop-after", choices=STAGE_OUTPUTS
    )
    command(load, finds, writes)
    ingesting = command(ingest, reads, writes, formats, dated)
    ingesting.add_argument(
        "--time-format",
        help="pattern of its times, such as 'MM/dd/yyyy HH:mm:ss' (default: ISO)",
    )
    command(clean, reads, writes, formats, dated)
    command(features, writes, formats, dated)
    command(metrics, reads, writes, formats)
    command(cohorts, writes, formats)
    command(check, writes, formats)
    command(explore, reads, writes, formats, dated)
    command(validate, reads, writes)

    streaming = command(stream, reads, writes, dated)
    streaming.add_argument("job", choices=STREAM_JOBS)
    streaming.add_argument(
        "--landing", required=True, help="folder in which files arrive"
    )
    streaming.add_argument(
        "--every", help="keep running, with a batch at an interval such as '5 minutes'"
    )
    streaming.add_argument(
        "--max-files", type=int, help="the most files of one log to take per batch"
    )
    streaming.add_argument(
        "--state-partitions",
        type=int,
        default=STATE_PARTITIONS,
        help="for a new aggregation (default: %(default)s)",
    )

    querying = command(
        query,
        formats,
        epilog=f"queries:\n{_format_query_list()}",
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    querying.add_argument("name", choices=get_query_catalog(), metavar="name")
    querying.add_argument("--input", required=True, help="folder of raw tables")
    querying.add_argument(
        "--output", help="folder for the result, and for whatever else the query stores"
    )
    querying.add_argument(
        "--as-of", type=date.fromisoformat, help="yyyy-mm-dd (default: the query's own)"
    )
    return parser


def main(arguments: Sequence[str] | None = None) -> int:
    parser = build_parser()
    args = parser.parse_args(arguments)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("churnloom").setLevel(logging.INFO)
    try:
        return args.run(build_session(args.master), args) or 0
    except (InputError, FileExistsError) as error:
        parser.exit(2, f"churnloom: {error}\n")
