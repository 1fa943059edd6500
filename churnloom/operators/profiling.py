"""Data profiling: table shapes, nulls, duplicates, foreign key coverage and join fan-out."""

from collections.abc import Callable, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from churnloom.functions.numeric import nan_to_null, ratio, sum_or_zero
from churnloom.functions.text import strip_to_null
from churnloom.operators.cleaning import CATEGORY_CASES
from churnloom.operators.reshape import union_with_label, union_all
from churnloom.schemas import FOREIGN_KEYS
from churnloom.sources.literals import create_literal_df

Tables = Mapping[str, DataFrame]


class TableShape(NamedTuple):
    row_count: int
    column_count: int


def get_table_shapes(tables: Tables) -> dict[str, TableShape]:
    """Return the row and column counts of each table, computed eagerly in one job."""
    if not tables:
        return {}
    row_counts = dict(
        profile_tables(tables, lambda rows: rows.agg(F.count("*"))).collect()
    )
    return {
        name: TableShape(row_counts[name], len(df.columns))
        for name, df in tables.items()
    }


def profile_tables(
    tables: Tables, profile_fn: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Apply ``profile_fn`` to each table and union the results, labelled by ``table_name``."""
    return union_with_label(
        {name: profile_fn(df) for name, df in tables.items()}, "table_name"
    )


def _replace_nan_with_null(rows: DataFrame) -> DataFrame:
    return rows.withColumns(
        {
            name: nan_to_null(F.col(name))
            for name, dtype in rows.dtypes
            if dtype == "double"
        }
    )


def column_profile(rows: DataFrame) -> DataFrame:
    """Return each column's position, data type and exact null and distinct counts, along with the table's shape."""
    normalized_df = _replace_nan_with_null(rows)
    names_by_type: dict[str, list[str]] = {}
    for name, dtype in rows.dtypes:
        names_by_type.setdefault(dtype, []).append(name)
    # Columns of the same type share one shuffle of narrow (column, value) pairs, and each column is read once.
    counts = union_all(
        normalized_df.unpivot([], names, "column_name", "value")
        .groupBy("column_name", "value")
        .count()
        .select("column_name", "count", F.isnull("value").alias("is_null"))
        for names in names_by_type.values()
    )
    column_stats = counts.groupBy("column_name").agg(
        F.sum("count").alias("row_count"),
        F.sum(F.when(F.col("is_null"), F.col("count"))).alias("null_count"),
        F.count_if(~F.col("is_null")).alias("distinct_values"),
    )
    schema_df = create_literal_df(
        rows.sparkSession,
        [
            (name, position, dtype)
            for position, (name, dtype) in enumerate(rows.dtypes, start=1)
        ],
        "column_name string, column_position int, data_type string",
    )
    column_count = F.lit(len(rows.columns)).alias("column_count")
    profile = schema_df.join(column_stats, "column_name", "left").fillna(0)
    return profile.select(
        *schema_df.columns, "row_count", column_count, "null_count", "distinct_values"
    )


def count_nulls(rows: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Compute each column's ``null_count`` and the table's ``row_count`` in one pass."""
    null_counts = [
        (F.count("*") - F.count(name)).alias(name) for name in columns or rows.columns
    ]
    counts = rows.agg(F.count("*").alias("row_count"), *null_counts)
    counts_by_column = counts.unpivot("row_count", None, "column_name", "null_count")
    return counts_by_column.select("column_name", "row_count", "null_count")


def count_duplicates(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return a one-row count of duplicates on ``columns``, excluding first occurrences. Nulls compare equal."""
    return (
        rows.groupBy(*columns)
        .count()
        .agg(sum_or_zero(F.col("count") - 1).alias("duplicates"))
    )


def duplicate_audit(rows: DataFrame) -> DataFrame:
    """Return one row counting duplicate rows, duplicate keys (the first column) and keys with conflicting rows."""
    distinct_rows = (
        _replace_nan_with_null(rows)
        .groupBy(*rows.columns)
        .agg(F.count("*").alias("copies"))
    )
    counts = distinct_rows.groupBy(rows.columns[0]).agg(
        F.sum("copies").alias("copies"), F.count("*").alias("variants")
    )
    return counts.agg(
        sum_or_zero("copies").alias("row_count"),
        sum_or_zero(F.col("copies") - F.col("variants")).alias("duplicate_rows"),
        sum_or_zero(F.col("copies") - 1).alias("duplicate_keys"),
        F.count_if(F.col("variants") > 1).alias("conflicting_keys"),
    )


def value_counts(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Count occurrences of each raw value in the given string columns, including nulls."""
    values = rows.unpivot([], list(columns), "column_name", "raw_value")
    return values.groupBy("column_name", "raw_value").agg(
        F.count("*").alias("row_count")
    )


def count_category_values(tables: Tables) -> DataFrame:
    """Compute :func:`value_counts` for every categorical column in the source tables, most frequent value first."""
    counts = profile_tables(
        tables,
        lambda rows: value_counts(
            rows, sorted(CATEGORY_CASES.keys() & set(rows.columns))
        ),
    )
    return counts.orderBy("table_name", "column_name", F.desc("row_count"), "raw_value")


def preview(rows: DataFrame, count: int = 3) -> DataFrame:
    """Return the rows with the lowest IDs as JSON. Sorting on all columns makes the result deterministic."""
    first_rows = rows.orderBy(*rows.columns).limit(count)
    indexed_df = first_rows.agg(
        F.sort_array(F.collect_list(F.struct("*"))).alias("rows")
    ).select(F.posexplode("rows"))
    return indexed_df.select(
        (F.col("pos") + 1).alias("row_position"),
        F.col("col")[rows.columns[0]].cast("string").alias("row_id"),
        F.to_json("col", {"ignoreNullFields": "false"}).alias("row_text"),
    )


def group_size_distribution(rows: DataFrame, key: str = "account_id") -> DataFrame:
    """Compute the distribution of row counts per non-null key."""
    sizes = rows.dropna(subset=key).groupBy(key).agg(F.count("*").alias("group_size"))
    return sizes.groupBy("group_size").agg(F.count("*").alias("account_count"))


def count_rows_per_key(parent: DataFrame, child: DataFrame, key: str) -> DataFrame:
    """Count ``parents`` and ``children`` for every key in either table, using a union instead of a join."""
    all_keys = union_all(
        [parent.select(key, F.lit(True).alias("is_parent")), child.select(key)]
    )
    parent_count = F.count("is_parent")
    return all_keys.groupBy(key).agg(
        parent_count.alias("parents"), (F.count("*") - parent_count).alias("children")
    )


def _parent_child_count_columns() -> tuple[Column, Column]:
    return F.col("parents"), F.col("children")


def key_coverage(key_counts: DataFrame) -> DataFrame:
    """Summarize :func:`count_rows_per_key` in one row: distinct and unmatched keys on each side, after trimming."""
    key, (parent_count, child_count) = (
        key_counts.columns[0],
        _parent_child_count_columns(),
    )
    trimmed_key_counts = (
        key_counts.dropna(subset=key)
        .withColumn(key, strip_to_null(F.col(key)))
        .groupBy(key)
        .agg(
            F.sum(parent_count).alias("parents"),
            F.sum(child_count).alias("children"),
            F.count_if(child_count > 0).alias("spellings"),
        )
    )
    return trimmed_key_counts.agg(
        sum_or_zero("spellings").alias("raw_child_keys"),
        F.count_if(child_count > 0).alias("child_keys"),
        F.count_if(parent_count > 0).alias("parent_keys"),
        F.count_if(parent_count == 0).alias("orphan_keys"),
        sum_or_zero(F.when(parent_count == 0, child_count)).alias("orphan_rows"),
        F.count_if(child_count == 0).alias("childless_parents"),
    )


def join_fanout(key_counts: DataFrame) -> DataFrame:
    """Summarize left-join fan-out on raw keys in one row from :func:`count_rows_per_key`, without running the join."""
    parent_count, child_count = _parent_child_count_columns()
    joined_rows = sum_or_zero(parent_count * F.greatest(child_count, F.lit(1)))
    return key_counts.agg(
        sum_or_zero(parent_count).alias("parent_rows"),
        joined_rows.alias("joined_rows"),
        ratio(joined_rows, sum_or_zero(parent_count), 2).alias("ratio"),
        ratio(sum_or_zero(child_count), F.count_if(child_count > 0), 2).alias(
            "mean_children"
        ),
    )


def count_rows_per_foreign_key(tables: Tables) -> Tables:
    """Return :func:`count_rows_per_key` for every foreign key in the source tables, keyed by child table."""
    return {
        child: count_rows_per_key(tables[parent], tables[child], key)
        for child, parent, key in FOREIGN_KEYS
    }


def compute_foreign_key_coverage(key_counts: Tables) -> DataFrame:
    """Compute :func:`key_coverage` for each result of :func:`count_rows_per_foreign_key`."""
    return union_all(
        key_coverage(key_counts[child]).select(
            F.lit(child).alias("child_table"), F.lit(parent).alias("parent_table"), "*"
        )
        for child, parent, _ in FOREIGN_KEYS
    )


def compute_foreign_key_fanout(key_counts: Tables) -> DataFrame:
    """Compute :func:`join_fanout` for each result of :func:`count_rows_per_foreign_key`."""
    return union_with_label(
        {child: join_fanout(counts) for child, counts in key_counts.items()},
        "child_table",
    )


def churn_label_check(raw_accounts: DataFrame, raw_events: DataFrame) -> DataFrame:
    """Reconcile account churn labels with the churn event log in a one-row summary."""
    flagged_count, event_count = _parent_child_count_columns()
    return count_rows_per_key(
        raw_accounts.filter("churn_flag"), raw_events, "account_id"
    ).agg(
        sum_or_zero(flagged_count).alias("flagged_accounts"),
        F.count_if(event_count > 0).alias("logged_accounts"),
        sum_or_zero(event_count).alias("log_rows"),
        F.count_if(event_count > 1).alias("repeat_accounts"),
        F.count_if(event_count == 0).alias("flagged_not_logged"),
        F.count_if(flagged_count == 0).alias("logged_not_flagged"),
    )
