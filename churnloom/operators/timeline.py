"""Time series operators that represent periods as deltas.

Each period emits a positive delta at its start and a negative delta at its end, so a running sum gives
the total at any time without exploding to daily rows or self-joining periods. Deltas are aggregated per
key and time before windowing, so window size is bounded by the number of dates regardless of how many
rows a key has.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from churnloom.functions.dates import explode_range
from churnloom.operators.reshape import union_all


def ordered_window(partition_by: Sequence[str], *order_by: str | Column) -> WindowSpec:
    """Return a time-ordered window per key. Use only on data already aggregated to a few rows per day or month."""
    return Window.partitionBy(*partition_by).orderBy(*order_by)


def cumulative_window(
    partition_by: Sequence[str], *order_by: str | Column
) -> WindowSpec:
    """Return an ordered window from the start of the partition through the current row."""
    return ordered_window(partition_by, *order_by).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )


def global_window() -> WindowSpec:
    """Return an unpartitioned window. Use only on a fully aggregated series with a few rows per day or month."""
    return Window.partitionBy()


def compute_period_deltas(
    periods: DataFrame,
    group_keys: Sequence[str],
    start: Column,
    end: Column,
    amounts: Mapping[str, Column],
    time_col: str,
    condition: Column | None = None,
) -> DataFrame:
    """Compute the net change in each amount and the number of periods ``started``, per key and ``time_col``.

    Periods are start-inclusive and end-exclusive; a null end is open-ended. Pass date predicates as ``condition``
    rather than filtering beforehand, which makes Spark re-parse the dates for every reference.
    """
    start_event = F.struct(start.alias(time_col), F.lit(1).alias("sign"))
    end_event = F.struct(end.alias(time_col), F.lit(-1).alias("sign"))
    boundaries = F.array(start_event, end_event)
    sign = F.col("sign")
    return (
        periods.withColumns(dict(amounts))
        .select(
            *group_keys,
            *amounts,
            F.inline(boundaries if condition is None else F.when(condition, boundaries))
        )
        .filter(F.col(time_col).isNotNull())
        .groupBy(*group_keys, time_col)
        .agg(
            F.count_if(sign > 0).alias("started"),
            *[F.sum(sign * F.col(name)).alias(name) for name in amounts]
        )
    )


def fill_gaps(
    df: DataFrame,
    group_keys: Sequence[str],
    time_col: str,
    end: Column,
    flows: Sequence[str] = (),
    start: Column | None = None,
) -> DataFrame:
    """Fill missing days or months from each key's earliest row through ``end``. Expects one row per key and time.

    Added rows are forward-filled, except for the ``flows`` columns, which are set to 0. If ``start`` is given,
    the earliest row is backfilled in the same way. Both bounds may be window expressions.
    """
    row_time = F.col(time_col)
    window = ordered_window(group_keys, time_col)
    span_start = (
        row_time
        if start is None
        else F.when(F.lag(row_time).over(window).isNull(), start).otherwise(row_time)
    )
    spans = df.withColumns(
        {"since": span_start, "until": F.least(F.lead(row_time).over(window) - 1, end)}
    )
    exploded = spans.withColumn("filled", explode_range(F.col("since"), F.col("until")))
    zero_filled_flows = {
        name: F.when(F.col("filled") == row_time, F.col(name)).otherwise(0)
        for name in flows
    }
    return exploded.withColumns(zero_filled_flows | {time_col: F.col("filled")}).drop(
        "since", "until", "filled"
    )


def join_as_of(
    anchors: DataFrame,
    facts: DataFrame,
    key: str,
    date_col: str,
    include_same_day: bool,
) -> DataFrame:
    """As-of join each anchor row to the latest preceding non-null value of every column in ``facts``.

    Both inputs must contain ``key`` and ``date_col``, with few rows per key and day. They are unioned and
    forward-filled per key, which avoids generating anchor-fact pairs.
    """
    value_cols = [name for name in facts.columns if name not in (key, date_col)]
    timeline = union_all([anchors.withColumn("is_anchor", F.lit(True)), facts])
    same_day_order = (
        F.asc_nulls_first("is_anchor")
        if include_same_day
        else F.asc_nulls_last("is_anchor")
    )
    window = cumulative_window([key], date_col, same_day_order)
    forward_filled = timeline.withColumns(
        {name: F.last(name, ignorenulls=True).over(window) for name in value_cols}
    )
    return forward_filled.filter("is_anchor").drop("is_anchor")
