"""Export check: verify that the dashboard's tables exist and report their row counts and columns."""

import logging
from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame

from churnloom.operators.profiling import get_table_shapes
from churnloom.schemas import BOOLEAN, INT, LONG, TEXT, build_schema
from churnloom.session import run_concurrently
from churnloom.sources.literals import create_literal_df
from churnloom.sources.outputs import OutputFolder

log = logging.getLogger(__name__)

DASHBOARD_EXPORTS = {
    "master_accounts": "Account detail behind every filter",
    "core_metrics": "Headline figures on the summary page",
    "segment_summary": "Churn compared across customer segments",
    "cohort_retention": "Retention over signup months",
    "cohort_by_quarter": "Retention over signup quarters",
    "churn_heatmap": "Grid of churn by plan and tenure",
    "engagement_comparison": "Usage and support of retained beside churned accounts",
    "churn_reason_summary": "Cancellations and refunds by reason",
}

_MANIFEST_SCHEMA = build_schema(
    export_name=TEXT,
    present=BOOLEAN,
    row_count=LONG,
    column_count=INT,
    column_names=TEXT,
    all_present=BOOLEAN,
    used_for=TEXT,
)


def check_exports(
    folder: OutputFolder, expected: Mapping[str, str] = DASHBOARD_EXPORTS
) -> DataFrame:
    """Return one row per expected export from its current files. Missing or incomplete exports do not raise."""
    present = [name for name in expected if folder.has(name)]
    export_dfs = run_concurrently(
        folder.spark, [partial(folder.inspect, name) for name in present]
    )
    tables = dict(zip(present, export_dfs, strict=True))
    table_stats = {
        name: (*shape, ", ".join(tables[name].columns))
        for name, shape in get_table_shapes(tables).items()
    }
    all_present = len(present) == len(expected)
    log.info("%d of %d exports are in %s", len(present), len(expected), folder.root)
    manifest_rows = [
        (
            name,
            name in table_stats,
            *table_stats.get(name, (None, None, None)),
            all_present,
            used_for,
        )
        for name, used_for in expected.items()
    ]
    return create_literal_df(folder.spark, manifest_rows, _MANIFEST_SCHEMA)
