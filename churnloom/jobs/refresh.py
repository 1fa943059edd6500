"""Resumable full refresh: cleaning, features, metrics, cohorts and the export check.

Progress is checkpointed to a small file in the output folder. A stage is skipped only if the checkpoint shows
that it finished for the same inputs and as-of date, its outputs are all still complete, and no upstream stage
had to be rerun.
"""

import json
import logging
from dataclasses import asdict, dataclass, field
from datetime import date
from itertools import takewhile

from pyspark.sql import DataFrame

from churnloom.jobs.cleaning import write_cleaned_tables
from churnloom.jobs.features import run_features
from churnloom.jobs.manifest import check_exports
from churnloom.jobs.reports import run_cohorts, run_metrics
from churnloom.operators.cleaning import with_iso_dates
from churnloom.operators.profiling import TableShape, get_table_shapes
from churnloom.schemas import (
    CHURN_REPORTS,
    CLEANED_TABLES,
    COHORT_REPORTS,
    SOURCE_TABLES,
)
from churnloom.sources.filesystem import FileSystem
from churnloom.sources.inputs import locate_table, read_tables
from churnloom.sources.literals import create_literal_df
from churnloom.sources.outputs import RowCountingOutputFolder, OutputFolder

log = logging.getLogger(__name__)

STAGE_OUTPUTS = {
    "clean": tuple(CLEANED_TABLES),
    "features": ("master_accounts",),
    "metrics": tuple(CHURN_REPORTS),
    "cohorts": tuple(COHORT_REPORTS),
}
PROGRESS_FILE = "_refresh_progress.json"


@dataclass
class Progress:
    """Refresh checkpoint: the last request's fingerprint, the run count, and the run that finished each stage.

    ``written`` maps each output to its row count and the fingerprint of its files.
    """

    request: str = ""
    runs: int = 0
    finished: dict[str, int] = field(default_factory=dict)
    written: dict[str, dict] = field(default_factory=dict)

    @classmethod
    def load(cls, output: OutputFolder) -> "Progress":
        """Load the checkpoint, or return an empty one if the file is missing or was only partially written."""
        fs = FileSystem(output.spark)
        path = f"{output.root}/{PROGRESS_FILE}"
        try:
            return cls(**json.loads(fs.read_text(path))) if fs.exists(path) else cls()
        except json.JSONDecodeError:
            return cls()

    def save(self, output: OutputFolder) -> None:
        FileSystem(output.spark).write_text(
            f"{output.root}/{PROGRESS_FILE}", json.dumps(asdict(self), indent=2)
        )

    def finish(self, stage: str, output: OutputFolder) -> None:
        """Mark a stage as finished in this run and record its outputs' row counts and fingerprints."""
        self.finished[stage] = self.runs
        for name in STAGE_OUTPUTS[stage]:
            self.written[name] = {
                "rows": output.row_count(name),
                "files": _fingerprint_output(output, name),
            }

    def is_as_written(self, name: str, output: OutputFolder) -> bool:
        """Return whether an output has a recorded row count and its files have not changed since."""
        return name in self.written and self.written[name][
            "files"
        ] == _fingerprint_output(output, name)


def _fingerprint_output(output: OutputFolder, name: str) -> str:
    return str(FileSystem(output.spark).fingerprint(output.path(name)))


def _fingerprint_request(
    input_dir: str, output: OutputFolder, as_of: date, date_format: str | None
) -> str:
    fs = FileSystem(output.spark)
    paths = [
        path
        for table in SOURCE_TABLES
        for path in locate_table(output.spark, input_dir, table)
    ]
    input_fingerprints = "; ".join(f"{path} {fs.fingerprint(path)}" for path in paths)
    return f"{output.file_format} as of {as_of} with {date_format or 'ISO'} dates from {input_fingerprints}"


def run_refresh(
    input_dir: str,
    output: OutputFolder,
    as_of: date,
    stop_after: str | None = None,
    multiline: bool = True,
    date_format: str | None = None,
) -> DataFrame | None:
    """Refresh all 14 outputs and return the export check, or ``None`` if ``stop_after`` is set."""
    if stop_after not in (None, *STAGE_OUTPUTS):
        raise ValueError(f"There is no stage named {stop_after!r}")
    base_output, output = output, RowCountingOutputFolder(output)
    source_tables = read_tables(output.spark, input_dir, multiline=multiline)
    raw_tables = {
        table: with_iso_dates(df, date_format) for table, df in source_tables.items()
    }
    stages = {
        "clean": lambda: write_cleaned_tables(raw_tables, output, as_of),
        "features": lambda: run_features(output, output, as_of),
        "metrics": lambda: run_metrics(raw_tables["churn_events"], output),
        "cohorts": lambda: run_cohorts(output),
    }

    previous = Progress.load(output)
    progress = Progress(
        _fingerprint_request(input_dir, output, as_of, date_format), previous.runs + 1
    )
    if previous.request == progress.request:
        reusable_stages = takewhile(
            lambda stage: all(map(output.has, STAGE_OUTPUTS[stage])), previous.finished
        )
        progress.finished = {
            stage: previous.finished[stage] for stage in reusable_stages
        }
        progress.written = previous.written
    # Save before overwriting anything, so the checkpoint never marks another request's outputs as complete.
    progress.save(output)

    for stage, run_stage in stages.items():
        if stage in progress.finished:
            log.info("Keeping stage %s from run %d", stage, progress.finished[stage])
        else:
            log.info("Running stage %s", stage)
            run_stage()
            progress.finish(stage, output)
            progress.save(output)
        if stage == stop_after:
            return None
    return check_exports(base_output)


def refresh_inventory(output: OutputFolder) -> DataFrame:
    """Return one row per output of a finished stage, with its shape and the number of the run that wrote it.

    Row counts are recorded at write time. Only outputs that have changed since are scanned and recounted.
    """
    progress = Progress.load(output)
    stage_by_output = {
        name: stage for stage in progress.finished for name in STAGE_OUTPUTS[stage]
    }
    tables = {name: output.read(name) for name in stage_by_output}
    shapes = get_table_shapes(
        {
            name: df
            for name, df in tables.items()
            if not progress.is_as_written(name, output)
        }
    )
    for name in tables.keys() - shapes.keys():
        shapes[name] = TableShape(
            progress.written[name]["rows"], len(tables[name].columns)
        )
    return create_literal_df(
        output.spark,
        [
            (name, stage, *shapes[name], progress.finished[stage])
            for name, stage in stage_by_output.items()
        ],
        "output_name string, stage string, row_count bigint, column_count int, written_in_run int",
    )
