"""Change data capture (CDC) operators. The latest change per key wins, regardless of arrival order or duplicates."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from churnloom.functions.numeric import coalesce_zero, rounded
from churnloom.operators.ordering import SLICE_COL, range_partition_and_sort
from churnloom.operators.reshape import union_all

# The account columns whose changes start a new version in the history.
TRACKED_ACCOUNT_COLUMNS = ("plan_tier", "seats", "is_trial", "churn_flag")


def latest_changes(changes: DataFrame, key: str) -> DataFrame:
    """Return the latest change per key, ordered by ``changed_at`` and then ``update_id``. Nulls rank lowest."""
    latest = F.max_by(F.struct(*changes.columns), F.struct("changed_at", "update_id"))
    return changes.groupBy(key).agg(latest.alias("latest")).select("latest.*")


def with_change_header(snapshot: DataFrame) -> DataFrame:
    """Add CDC metadata columns to a snapshot. Rows are not deleted and have no version, so any change overrides them."""
    return snapshot.select(
        F.lit(None).cast("bigint").alias("update_id"),
        F.lit(None).cast("timestamp_ntz").alias("changed_at"),
        F.lit(False).alias("is_deleted"),
        "*",
    )


def merge_changes(target: DataFrame, changes: DataFrame, key: str) -> DataFrame:
    """Upsert a batch of changes into a table with CDC metadata columns. Only keys in the batch are re-aggregated.

    Deletes are kept as tombstones so that a late-arriving older change cannot restore the key.
    """
    changed_keys = changes.select(key).distinct()
    existing = target.dropna(subset="update_id").join(changed_keys, key, "left_semi")
    latest = latest_changes(changes.unionByName(existing), key)
    return latest.unionByName(target.join(changed_keys, key, "left_anti"))


def apply_changes(snapshot: DataFrame, changes: DataFrame, key: str) -> DataFrame:
    """Apply a change feed's inserts, updates and deletes to a snapshot without CDC metadata columns."""
    merged = merge_changes(with_change_header(snapshot), changes, key)
    return merged.filter(~F.col("is_deleted")).select(snapshot.columns)


def net_changes(target: DataFrame, changes: DataFrame, key: str) -> DataFrame:
    """Return the before image (``sign`` -1) and after image (``sign`` 1) of each key in the batch.

    ``target`` has CDC metadata columns and may hold several rows per key. An absent or deleted key has no image.
    """
    existing = target.join(changes.select(key).distinct(), key, "left_semi").withColumn(
        "is_known", F.lit(True)
    )
    row = F.struct(*changes.columns)
    version = F.struct("changed_at", "update_id")
    before = F.max_by(row, F.when(F.col("is_known"), version)).withField(
        "sign", F.lit(-1)
    )
    after = F.max_by(row, version).withField("sign", F.lit(1))
    images = (
        union_all([existing, changes])
        .groupBy(key)
        .agg(F.array(before, after).alias("sides"))
    )
    return images.select(F.inline("sides")).filter(~F.col("is_deleted"))


def build_scd2_history(
    snapshot: DataFrame, changes: DataFrame, key: str, tracked_cols: Sequence[str]
) -> DataFrame:
    """Build a type 2 slowly changing dimension (SCD2) history of the tracked columns.

    Returns one row per key and run of equal values; a delete ends a run. Snapshot rows have a null ``valid_from``.

    A key may have any number of changes, so no window covers all of them. The timeline is range-partitioned into
    slices, runs are detected within each, and a summary row per key and slice merges them across boundaries.
    """
    tracked_values = F.when(~F.col("is_deleted"), F.struct(*tracked_cols))
    states = (
        union_all([with_change_header(snapshot), changes])
        .groupBy(key, "changed_at")
        .agg(F.max_by(tracked_values, F.struct("update_id")).alias("state"))
    )
    state = F.col("state")
    slice_keys = [key, SLICE_COL]
    slice_window = Window.partitionBy(slice_keys).orderBy("changed_at")
    transitions = (
        range_partition_and_sort(states, [key, "changed_at"])
        .withColumns(
            {
                "is_head": F.row_number().over(slice_window) == 1,
                "is_repeat": state.eqNullSafe(F.lag(state).over(slice_window)),
            }
        )
        .filter(F.col("is_head") | ~F.col("is_repeat"))
    )
    valid_to = F.coalesce(F.lead("changed_at").over(slice_window), "next_turn")
    versions = (
        transitions.join(_resolve_slice_boundaries(transitions, key), slice_keys)
        .filter(~(F.col("is_head") & F.col("continues")))
        .select(
            key,
            (F.col("versions_before") + F.count(state).over(slice_window))
            .cast("int")
            .alias("version_number"),
            state,
            F.col("changed_at").alias("valid_from"),
            valid_to.alias("valid_to"),
        )
    )
    return versions.dropna(subset="state").select(
        key,
        "version_number",
        "state.*",
        "valid_from",
        "valid_to",
        F.isnull("valid_to").alias("is_current"),
    )


def _resolve_slice_boundaries(transitions: DataFrame, key: str) -> DataFrame:
    """Return, per key and slice, whether its first state ``continues`` the previous slice's run, the number of
    earlier versions (``versions_before``), and the time of the first transition after it (``next_turn``).
    """
    is_first_row = F.col("is_head")
    state = F.col("state")
    slices = transitions.groupBy(key, SLICE_COL).agg(
        F.max(F.when(is_first_row, state)).alias("first_state"),
        F.max_by(state, F.struct("changed_at")).alias("last_state"),
        F.min("changed_at").alias("first_turn"),
        F.min(F.when(~is_first_row, F.col("changed_at"))).alias("second_turn"),
        F.count(state).alias("runs"),
        F.count(F.when(~is_first_row, state)).alias("later_runs"),
    )
    key_window = Window.partitionBy(key).orderBy(SLICE_COL)
    slices = slices.withColumn(
        "continues",
        F.col("first_state").eqNullSafe(F.lag("last_state").over(key_window)),
    )
    continues = F.col("continues")
    version_count = F.when(continues, F.col("later_runs")).otherwise(F.col("runs"))
    first_transition_at = F.when(continues, F.col("second_turn")).otherwise(
        F.col("first_turn")
    )
    return slices.select(
        key,
        SLICE_COL,
        continues,
        coalesce_zero(
            F.sum(version_count).over(
                key_window.rowsBetween(Window.unboundedPreceding, -1)
            )
        ).alias("versions_before"),
        F.min(first_transition_at)
        .over(key_window.rowsBetween(1, Window.unboundedFollowing))
        .alias("next_turn"),
    )


def account_history(accounts: DataFrame, changes: DataFrame) -> DataFrame:
    """Build the SCD2 history of each account's plan, seats, trial state and churn label."""
    return build_scd2_history(accounts, changes, "account_id", TRACKED_ACCOUNT_COLUMNS)


def master_changes(old: DataFrame, new: DataFrame) -> DataFrame:
    """Diff two master tables, labelling each differing account as ``added``, ``removed`` or ``changed``."""
    compared_cols = {
        "is_churned": F.col("is_churned"),
        "total_mrr": rounded(F.col("total_mrr")),
        "tenure_group": F.col("TenureGroup"),
        "revenue_tier": F.col("RevenueTier"),
        "engagement_tier": F.col("EngagementTier"),
        "high_risk": F.col("HighRisk"),
    }
    values = F.struct(*[value.alias(name) for name, value in compared_cols.items()])
    joined = old.select("account_id", values.alias("old")).join(
        new.select("account_id", values.alias("new")), "account_id", "full"
    )
    change_type = (
        F.when(F.isnull("old"), "added")
        .when(F.isnull("new"), "removed")
        .otherwise("changed")
    )
    return joined.filter(~F.col("old").eqNullSafe(F.col("new"))).select(
        "account_id",
        change_type.alias("change_type"),
        *[
            F.col(f"{side}.{name}").alias(f"{side}_{name}")
            for name in compared_cols
            for side in ("old", "new")
        ],
    )
