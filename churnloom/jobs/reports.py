"""Metrics and cohort jobs that build the dashboard reports from the stored master table."""

from collections.abc import Mapping

from pyspark.sql import DataFrame

from churnloom.operators import cohorts, metrics
from churnloom.operators.reshape import unpivot_numeric_columns, union_with_label
from churnloom.sources.outputs import OutputFolder

# Reports with a composite key. All others are keyed by their first column.
_REPORT_KEY_COLUMNS = {
    "segment_summary": ["SegmentType", "SegmentValue"],
    "churn_heatmap": ["plan_tier", "TenureGroup"],
}


def run_metrics(raw_events: DataFrame, output: OutputFolder) -> dict[str, DataFrame]:
    """Write the KPI, segment, engagement and reason reports to the master table's folder and read them back."""
    master_df = output.read("master_accounts")
    return output.build_all(
        {
            "core_metrics": lambda: metrics.core_metrics(master_df),
            "segment_summary": lambda: metrics.segment_summary(master_df),
            "engagement_comparison": lambda: metrics.engagement_comparison(master_df),
            "churn_reason_summary": lambda: metrics.churn_reason_summary(raw_events),
        }
    )


def run_cohorts(output: OutputFolder) -> dict[str, DataFrame]:
    """Write the monthly and quarterly cohorts and the heatmap to the master table's folder and read them back."""
    master_df = output.read("master_accounts")
    return output.build_all(
        {
            "cohort_retention": lambda: cohorts.cohort_retention(master_df),
            "cohort_by_quarter": lambda: cohorts.cohort_by_quarter(master_df),
            "churn_heatmap": lambda: cohorts.churn_heatmap(master_df),
        }
    )


def unpivot_reports(reports: Mapping[str, DataFrame]) -> DataFrame:
    """Unpivot reports into one table with a row per numeric cell, so two runs are easy to compare."""
    unpivoted = {
        name: unpivot_numeric_columns(df, _REPORT_KEY_COLUMNS.get(name, df.columns[:1]))
        for name, df in reports.items()
    }
    return union_with_label(unpivoted, "report")
