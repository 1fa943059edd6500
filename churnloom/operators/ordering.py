"""Global ranks and cumulative sums that avoid shuffling the table into a single partition.

The table is range-partitioned by its sort keys. Values are computed within each partition, then
offset by the total of the preceding partitions. Only one total per partition is collected to the driver.
"""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from churnloom.functions.bins import assign_bin
from churnloom.sources.scratch import materialize

SLICE_COL = "_slice"
POSITION_COL = "_place"

# monotonically_increasing_id() stores the row index within a partition in its lower 33 bits.
_POSITION_MASK = 2**33 - 1


def range_partition_and_sort(
    df: DataFrame, order_by: Sequence[Column | str]
) -> DataFrame:
    """Range-partition and sort, adding the partition ID (``SLICE_COL``) and 0-based index in it (``POSITION_COL``).

    Spark picks range boundaries by sampling, so the result is materialized to keep them consistent across reads.
    """
    index_cols = {
        SLICE_COL: F.spark_partition_id(),
        POSITION_COL: F.monotonically_increasing_id().bitwiseAND(_POSITION_MASK),
    }
    sorted_df = df.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    return materialize(sorted_df.withColumns(index_cols), "slices")


def _compute_partition_offsets(
    sorted_df: DataFrame, weight: Column
) -> tuple[Column, int]:
    """Return a column with the total weight of all preceding partitions, and the grand total."""
    totals = dict(sorted_df.groupBy(SLICE_COL).agg(F.sum(weight)).collect())
    offsets = [0]
    for partition_id in range(max(totals, default=0) + 1):
        offsets.append(offsets[-1] + totals.get(partition_id, 0))
    return F.lit(np.array(offsets, dtype=np.int64))[F.col(SLICE_COL)], offsets[-1]


def with_cumulative_sum(
    df: DataFrame, order_by: Sequence[str], weight: Column, output_col: str
) -> tuple[DataFrame, int]:
    """Add the cumulative sum of a non-null integer ``weight`` in ascending sort order; also return its total."""
    sorted_df = range_partition_and_sort(df, order_by)
    offset, total = _compute_partition_offsets(sorted_df, weight)
    window = (
        Window.partitionBy(SLICE_COL)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        sorted_df.withColumn(output_col, offset + F.sum(weight).over(window)).drop(
            SLICE_COL, POSITION_COL
        ),
        total,
    )


def with_row_number(
    df: DataFrame, value_col: str, tie_break_col: str, output_col: str = "rank"
) -> tuple[DataFrame, int]:
    """Number the n rows with non-null values from 1 to n, ascending; also return n. Null values get a null rank.

    The tie-breaker is part of the partitioning key, so even heavily skewed values are spread across partitions.
    """
    has_value = F.col(value_col).isNotNull()
    sorted_df = range_partition_and_sort(
        df, [F.asc_nulls_last(value_col), tie_break_col]
    )
    offset, ranked_count = _compute_partition_offsets(sorted_df, has_value.cast("int"))
    return (
        sorted_df.withColumn(
            output_col, F.when(has_value, offset + F.col(POSITION_COL) + 1)
        ).drop(SLICE_COL, POSITION_COL),
        ranked_count,
    )


def quantile_tier(rank: Column, ranked_count: int, labels: Sequence[str]) -> Column:
    """Assign a tier label by splitting the rank range into equal-width, right-closed bins.

    Unlike ``ntile``, six rows in four tiers give sizes 2, 1, 1 and 2. A single row goes in the first tier.
    """
    span = ranked_count - 1
    upper_bounds = {
        label: 1 + span * tier // len(labels)
        for tier, label in enumerate(labels, start=1)
    }
    return assign_bin(rank, upper_bounds)
