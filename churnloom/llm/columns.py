"""Column helpers shared by the corpus operators."""

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

_ROW_COL = "_row"


def encode_utf8(text: Column | str) -> Column:
    """Encode a text column as UTF-8 bytes, treating null as empty."""
    return F.coalesce(text, F.lit("")).cast("binary")


def decode_utf8(texts: pa.Array) -> Iterator[str]:
    """Lazily decode the values of an :func:`encode_utf8` column. Malformed bytes become U+FFFD."""
    return (text.as_py().decode(errors="replace") for text in texts)


def map_texts(
    func_factory: Callable[[], Callable],
    result_type: str,
    text: Column | str,
    *extra_cols: Column | str
) -> Column:
    """Apply a Python function to each full text (null is treated as empty) and any extra columns.

    ``func_factory`` creates the function on the executor, once per Arrow batch, so it may hold objects that
    cannot be pickled. Only the specified columns are transferred out of the JVM.
    """
    spark_type = DataType.fromDDL(result_type)
    arrow_type = to_arrow_type(spark_type)

    def process_batch(*columns: pa.Array) -> pa.Array:
        extra_values = [column.to_pylist() for column in columns[1:]]
        return pa.array(
            list(map(func_factory(), decode_utf8(columns[0]), *extra_values)),
            arrow_type,
        )

    # Mark the UDF nondeterministic so the optimizer does not inline it into a downstream filter and run it twice.
    return F.arrow_udf(process_batch, spark_type).asNondeterministic()(
        encode_utf8(text), *extra_cols
    )


def nest_columns(rows: DataFrame, **working_cols: Column) -> DataFrame:
    """Nest the input columns in a struct and add the working columns alongside it, avoiding name collisions."""
    return rows.select(
        F.struct("*").alias(_ROW_COL),
        *(column.alias(name) for name, column in working_cols.items())
    )


def own(name: str) -> Column:
    """Return an original input column from the struct created by :func:`nest_columns`."""
    return F.col(_ROW_COL)[name]


def unnest_columns(rows: DataFrame, *added_cols: str) -> DataFrame:
    """Restore the columns nested by :func:`nest_columns` and add ``added_cols``, replacing any of the same name."""
    selected_df = rows.select(_ROW_COL, *added_cols)
    pending_cols = {name.lower(): name for name in selected_df.columns[1:]}
    columns = [
        pending_cols.pop(name.lower(), own(name).alias(name))
        for name in rows.schema[_ROW_COL].dataType.names
    ]
    return selected_df.select(*columns, *pending_cols.values())


def with_struct_fields(rows: DataFrame, struct_col: Column) -> DataFrame:
    """Add each field of a struct as a column."""
    return unnest_columns(nest_columns(rows, record=struct_col), "record.*")


def in_fold(key: Column | str, folds: int, fold: int) -> Column:
    """Return whether the CRC-32 of the key as a string, modulo ``folds``, equals ``fold``. Null keys match no fold."""
    key = F.col(key) if isinstance(key, str) else key
    return (F.crc32(key.cast("string").cast("binary")) % folds).eqNullSafe(fold)
