"""Tests for report operators: row ordering, reconciliation of totals across reports, and edge cases."""

import json

import numpy as np
import pytest
from pyspark.sql import functions as F

from churnloom.functions.bins import TENURE_GROUPS
from churnloom.operators import associations, charts, cohorts, metrics, profiling
from churnloom.operators.master import ColumnGroup, filter_by_churn_status
from churnloom.plans.exploration import table_previews
from churnloom.plans.inputs import build_master_view
from churnloom.schemas import SOURCE_TABLES
from churnloom.sources.inputs import read_table
from churnloom.sources.literals import create_literal_df
from churnloom.sources.scratch import materialize
from tests.helpers import make_raw_df, collect_tuples, values, write_tables
from tests.messy import generate_messy_tables


@pytest.fixture(scope="module")
def master(spark, sample_dir):
    return materialize(build_master_view(spark, sample_dir, ColumnGroup.ALL), "master")


def test_segments_are_sorted_by_display_order_then_descending_churn_rate(master):
    rows = metrics.segment_summary(master).collect()
    headings = list(metrics.SEGMENTS.values())
    assert rows == sorted(
        rows,
        key=lambda row: (
            headings.index(row.SegmentType),
            -row.ChurnRate_pct,
            row.SegmentValue,
        ),
    )


def test_heatmap_is_sorted_by_plan_tier_and_tenure_group(master):
    cells = collect_tuples(cohorts.churn_heatmap(master), "plan_tier", "TenureGroup")
    assert cells == sorted(
        cells, key=lambda cell: (cell[0], list(TENURE_GROUPS).index(cell[1]))
    )


def test_summary_reports_have_expected_row_order(spark, sample_dir, master):
    metric_names = values(metrics.core_metrics(master), "Metric")
    assert metric_names[:3] + metric_names[-1:] == [
        "Total Accounts",
        "Churned",
        "Retained",
        "High Risk Accounts",
    ]
    assert values(metrics.engagement_comparison(master), "Metric") == list(
        metrics.ENGAGEMENT_MEASURES
    )
    months = values(cohorts.cohort_retention(master), "signup_month")
    assert (
        months
        == sorted(months)
        == values(cohorts.retention_trend(master), "signup_month")
    )
    rates = values(charts.churn_rate_by(master, "plan_tier"), "churn_rate_pct")
    assert rates == sorted(rates)
    event_counts = values(
        metrics.churn_reason_summary(read_table(spark, sample_dir, "churn_events")),
        "Events",
    )
    assert event_counts == sorted(event_counts, reverse=True)


def test_cohort_and_cube_totals_reconcile_with_core_metrics(master):
    kpis = dict(collect_tuples(metrics.core_metrics(master)))
    expected = pytest.approx([kpis["Churned"], kpis["Total MRR ($)"]])
    for report in (cohorts.cohort_retention(master), cohorts.cohort_by_quarter(master)):
        assert list(report.agg(F.sum("Churned"), F.sum("TotalMRR")).first()) == expected
    grand_total = metrics.slicer_cube(master).orderBy(F.desc("account_count")).first()
    assert [grand_total.churned, grand_total.total_mrr] == expected
    assert (grand_total.mrr_lost, grand_total.lost_share_pct) == (
        kpis["MRR Lost to Churn ($)"],
        100,
    )


def test_drill_down_preserves_global_revenue_tiers(master):
    top_tier_df = metrics.drill_down(
        master, F.col("RevenueTier") == "Very High", {"RevenueTier": "By Revenue Tier"}
    )
    labelled_count = master.filter(
        "RevenueTier = 'Very High' AND is_churned IS NOT NULL"
    ).count()
    assert collect_tuples(top_tier_df, "SegmentValue", "Total") == [
        ("Very High", labelled_count)
    ]


def test_retained_only_slice_has_null_churn_statistics(master):
    retained = filter_by_churn_status(master, churned=False)
    assert values(metrics.engagement_comparison(retained), "Churned") == [None] * 6
    assert set(
        collect_tuples(
            cohorts.cohort_retention(retained), "MRRLost", "RetentionRate_pct"
        )
    ) == {(0, 100)}
    assert set(
        values(
            associations.segment_churn_tests(metrics.segment_breakdown(retained)),
            "chi_square",
        )
    ) == {None}
    assert values(
        associations.correlations(retained, ["is_churned", "seats"]), "correlation"
    ) == [None]


def test_retention_trend_breaks_ties_by_earliest_month(master):
    trend = cohorts.retention_trend(filter_by_churn_status(master, churned=False))
    assert collect_tuples(trend.filter("is_lowest OR is_highest")) == [
        ("2023-01", 100, True, True)
    ]


def test_mean_refund_ignores_nulls(spark):
    with_refund = {"reason_code": "Budget ", "refund_amount_usd": 10.0}
    null_refund = {"reason_code": "budget"}
    events = make_raw_df(spark, "churn_events", with_refund, null_refund)
    assert collect_tuples(metrics.churn_reason_summary(events)) == [
        ("budget", 2, 10.0, 10.0, 0, 0, 0)
    ]


def test_empty_tenure_group_has_null_churn_rate(spark):
    rows = [("4-6 Months", True), ("24+ Months", False)]
    accounts = create_literal_df(spark, rows, "TenureGroup string, is_churned boolean")
    assert values(charts.churn_by_tenure(accounts), "churn_rate_pct") == [
        None,
        100,
        None,
        None,
        0,
    ]


def test_histogram_matches_numpy_for_bin_edges_and_constant_groups(spark):
    groups = {
        "constant": [5.0] * 3,
        "on edges": np.linspace(0.1, 97.3, 31),
        "cents": np.arange(3, 304) / 100,
    }
    df = create_literal_df(
        spark,
        [(name, x) for name, sample in groups.items() for x in sample],
        "name string, x double",
    )
    bins = charts.histogram(df, "x", "name").orderBy("bin_index").collect()
    for name, sample in groups.items():
        counts, edges = np.histogram(sample, bins=30)
        group_bins = [
            (row.bin_start, row.bin_end, row.account_count)
            for row in bins
            if row.name == name
        ]
        assert group_bins == list(zip(edges[:-1], edges[1:], counts, strict=True))


def test_previews_return_lowest_ids_regardless_of_input_order(
    spark, messy_dir, tmp_path
):
    tables = generate_messy_tables(seed=1)
    reversed_dir = write_tables(
        tmp_path, **{name: rows[::-1] for name, rows in tables.items()}
    )
    previews = sorted(table_previews(spark, messy_dir).collect())
    assert previews == sorted(table_previews(spark, reversed_dir).collect())
    for name, schema in SOURCE_TABLES.items():
        preview_rows = [row for row in previews if row.table_name == name]
        assert [row.row_id for row in preview_rows] == sorted(
            row[schema.names[0]] for row in tables[name]
        )[:3]
        assert all(
            list(json.loads(row.row_text)) == schema.names for row in preview_rows
        )


def test_preview_returns_all_rows_of_small_table(spark):
    events = make_raw_df(
        spark, "churn_events", {"churn_event_id": "C"}, {"churn_event_id": "C"}
    )
    assert collect_tuples(profiling.preview(events), "row_position", "row_id") == [
        (1, "C"),
        (2, "C"),
    ]
    assert profiling.preview(events.limit(0)).isEmpty()
