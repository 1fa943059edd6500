"""Helpers to union, unpivot and reindex DataFrames."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from churnloom.sources.literals import create_literal_df


def union_all(tables: Iterable[DataFrame]) -> DataFrame:
    """Union all tables by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), tables)


def union_with_label(tables: Mapping[str, DataFrame], label_col: str) -> DataFrame:
    """Apply :func:`union_all`, prepending a ``label_col`` column with each row's source table name."""
    return union_all(
        df.select(F.lit(name).alias(label_col), "*") for name, df in tables.items()
    )


def unpivot_metrics(summary: DataFrame, metrics: Mapping[str, Column]) -> DataFrame:
    """Unpivot a one-row summary into (``Metric``, ``Value``) rows, in the order given."""
    values = summary.select(
        [value.cast("double").alias(label) for label, value in metrics.items()]
    )
    return values.unpivot([], None, "Metric", "Value")


def reindex_by_labels(
    df: DataFrame, label_col: str, labels: Iterable[str]
) -> DataFrame:
    """Return one row per label, numbered by ``sort_order``. Missing labels get nulls; unlisted ones are dropped."""
    indexed_labels = [
        (label, position) for position, label in enumerate(labels, start=1)
    ]
    labels_df = create_literal_df(
        df.sparkSession, indexed_labels, f"{label_col} string, sort_order int"
    )
    return labels_df.join(df, label_col, "left").orderBy("sort_order")


def unpivot_numeric_columns(report: DataFrame, label_cols: Sequence[str]) -> DataFrame:
    """Unpivot a report to long format, with one (``row_label``, ``measure``, ``value``) row per numeric cell."""
    measures = [
        field.name for field in report.schema if isinstance(field.dataType, NumericType)
    ]
    wide_df = report.select(
        F.concat_ws("|", *label_cols).alias("row_label"),
        *[F.col(measure).cast("double") for measure in measures],
    )
    return wide_df.unpivot("row_label", measures, "measure", "value")
