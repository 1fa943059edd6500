"""Tests for physical plan properties that affect cluster performance but go unnoticed on small tables."""

import re

import pytest

from churnloom.plans import get_query_catalog
from tests.helpers import assert_scalable_plan, get_physical_plan


@pytest.fixture
def plans_of(spark, sample_dir, many_partitions, monkeypatch):
    """Run a query and return the physical plans of its intermediate actions and writes, then its executed plan."""

    def capture_plans(name: str) -> list[str]:
        plans, df_class = [], type(spark.range(0))

        def with_plan_capture(action):
            def wrapper(df, *args):
                plans.append(get_physical_plan(df))
                return action(df, *args)

            return wrapper

        with monkeypatch.context() as patch:
            # take(), head() and first() all delegate to collect().
            for action in ("collect", "count", "isEmpty", "toArrow", "toPandas"):
                patch.setattr(
                    df_class, action, with_plan_capture(getattr(df_class, action))
                )
            patch.setattr(
                df_class, "write", property(with_plan_capture(df_class.write.fget))
            )
            result = get_query_catalog()[name](spark, sample_dir)
        result.collect()
        return [*plans, get_physical_plan(result)]

    return capture_plans


def find_full_scans(plans: list[str], *columns: str) -> list[set[str]]:
    """Return the column set of each Parquet scan that reads any of the given columns, excluding CollectLimit plans."""
    final_plans = [
        plan.partition("== Initial Plan ==")[0]
        for plan in plans
        if not plan.startswith("CollectLimit")
    ]
    scans = [
        set(re.findall(r"(\w+)#", scan))
        for scan in re.findall(r"FileScan parquet \[(.*?)\]", "".join(final_plans))
    ]
    return [scan for scan in scans if scan.intersection(columns)]


def find_usage_scans(plans: list[str]) -> list[set[str]]:
    return find_full_scans(
        plans, "usage_id", "feature_name", "usage_count", "usage_date", "error_count"
    )


@pytest.mark.parametrize(
    "name",
    ["master_accounts", "rule_violations", "account_history", "account_month_history"],
)
def test_row_level_jobs_never_broadcast_or_shuffle_table_to_single_partition(
    plans_of, name
):
    for plan in plans_of(name):
        assert_scalable_plan(plan)
        assert "BroadcastExchange" not in plan
        single_partition_inputs = re.findall(
            r"Exchange SinglePartition.*\n\W*(?:\(\d+\) )?(\w+)", plan
        )
        assert all(
            child.endswith(("Aggregate", "LocalLimit"))
            for child in single_partition_inputs
        )


def test_engagement_score_scans_usage_once_and_reads_three_columns(plans_of):
    assert find_usage_scans(plans_of("core_metrics")) == [
        {"subscription_id", "feature_name", "usage_count"}
    ]


def test_usage_rollup_scans_once_for_error_cap_and_once_for_totals(plans_of):
    cap_scan, totals_scan = find_usage_scans(plans_of("usage_rollup"))
    assert cap_scan == {"error_count"} and len(totals_scan) == 6


@pytest.mark.parametrize(
    "name", ["load_csv_exports", "infer_csv_types", "parse_churn_csv"]
)
def test_exported_records_are_scanned_once(plans_of, name):
    scans = find_full_scans(plans_of(name), "csv_text")
    assert len([scan for scan in scans if "status" not in scan]) == 1


@pytest.mark.parametrize("name", ["winback_targets", "feedback_terms"])
def test_top_n_queries_apply_partial_limit_before_shuffle(plans_of, name):
    assert re.search(r"WindowGroupLimit.*Partial", plans_of(name)[-1])


def test_source_column_filter_is_pushed_down(plans_of):
    assert re.search(
        r"PushedFilters: \[[^]]*is_beta_feature", plans_of("beta_adoption")[-1]
    )
