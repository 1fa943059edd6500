"""Parse CSV exports of the source tables, supplied as files or as a table with one unparsed record per row.

Either form is first split into *records*: the table's fields as strings, plus ``file_name``, ``csv_text``,
``field_count`` and ``status``. Headers and empty records are ``skipped``, records with too many fields
are ``rejected``, and the rest are ``loaded``, with nulls for missing fields.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from churnloom.functions.fields import (
    TYPE_PATTERNS,
    matches_type,
    missing_to_null,
    parse_field,
)
from churnloom.functions.numeric import sum_or_zero
from churnloom.schemas import TEXT, build_schema
from churnloom.sources.literals import create_literal_df
from churnloom.sources.scratch import materialize

LOADED, REJECTED, SKIPPED = STATUSES = ("loaded", "rejected", "skipped")

# RFC 4180 quoting: a quote inside a field is doubled, and a backslash is an ordinary character.
CSV_DIALECT = {"quote": '"', "escape": '"'}

# Matches a comma and the next field: either quoted segments spanning the whole field, or text up to the next comma.
_FIELD_PATTERN = r',((?:"[^"]*+")++(?![^,])|[^,]*+)'
# Matches the line break that ends an empty line.
_EMPTY_LINE_PATTERN = r"(?<=\n)[\r\n]|(?<=\r)\r"

# A row-level transform that takes records and their table's schema, and parses string fields into typed values.
FieldParser = Callable[[DataFrame, StructType], DataFrame]


def _build_string_schema(column_names: Sequence[str]) -> StructType:
    return build_schema(**dict.fromkeys(column_names, TEXT))


def _unquote(field: Column) -> Column:
    unquoted = F.replace(
        F.substring(field, 2, F.length(field) - 2), F.lit('""'), F.lit('"')
    )
    return F.when(field.like('"%"'), unquoted).otherwise(field)


def _split_record(record: Column) -> Column:
    """Split a CSV record into fields. Unlike ``from_csv``, this treats only commas and quotes as special."""
    raw_fields = F.regexp_extract_all(
        F.concat(F.lit(","), record), F.lit(_FIELD_PATTERN), 1
    )
    return F.when(record.contains('"'), F.transform(raw_fields, _unquote)).otherwise(
        F.split(record, ",")
    )


def _classify_record(is_skipped: Column, expected_count: Column | int) -> Column:
    return (
        F.when(is_skipped, SKIPPED)
        .when(F.col("field_count") > expected_count, REJECTED)
        .otherwise(LOADED)
    )


def parse_export_records(
    export_records: DataFrame, schemas: Mapping[str, StructType]
) -> dict[str, DataFrame]:
    """Parse rows of ``source_table`` and ``csv_text`` into one DataFrame of records per source table.

    The input is read and split once, then materialized with partitions by source table and status.
    Only rejected records keep their raw text.
    """

    def lookup_by_table(getter: Callable[[StructType], object]) -> Column:
        return F.coalesce(
            *[
                F.when(F.col("source_table") == name, getter(schema))
                for name, schema in schemas.items()
            ]
        )

    text, fields = F.col("csv_text"), F.col("fields")
    is_skipped = (
        text.isNull()
        | (text == "")
        | (fields[0] == lookup_by_table(lambda schema: schema.names[0]))
    )
    records = (
        export_records.filter(F.col("source_table").isin(*schemas))
        .withColumn("fields", _split_record(text))
        .withColumn("field_count", F.array_size(fields))
        .withColumn("status", _classify_record(is_skipped, lookup_by_table(len)))
        .withColumn("csv_text", F.when(F.col("status") == REJECTED, text))
    )
    materialized_df = materialize(
        records, "records", partition_by=["source_table", "status"]
    )

    def select_table_records(table: str) -> DataFrame:
        cols = [
            F.get(fields, index).alias(name)
            for index, name in enumerate(schemas[table].names)
        ]
        return (
            materialized_df.filter(F.col("source_table") == table)
            .select("*", *cols)
            .drop("source_table", "fields")
        )

    return {table: select_table_records(table) for table in schemas}


def _read_fields(
    spark: SparkSession, paths: list[str], column_names: Sequence[str], **options
) -> DataFrame:
    """Read CSV fields as strings, populating ``csv_text`` and ``field_count`` on a field count mismatch."""
    schema = build_schema(_build_string_schema(column_names), csv_text=TEXT)
    # Column pruning would skip the reader's field count check, and by default it treats NUL as an escape character.
    options |= {
        "columnPruning": False,
        "charToEscapeQuoteEscaping": '"',
        "columnNameOfCorruptRecord": "csv_text",
    }
    text = F.btrim("csv_text", F.lit("\r\n"))
    records = spark.read.load(paths, "csv", schema, **options, **CSV_DIALECT)
    return records.withColumns(
        {"csv_text": text, "field_count": F.array_size(_split_record(text))}
    )


def _count_empty_lines(record: Column) -> Column:
    """Count the empty lines inside a record. The regex only runs on the few records with a line break."""
    has_line_break = record.contains("\n") | record.contains("\r")
    return F.when(
        has_line_break, F.regexp_count(record, F.lit(_EMPTY_LINE_PATTERN))
    ).otherwise(0)


def records_from_files(
    spark: SparkSession,
    paths: list[str],
    schema: StructType,
    multiline: bool = True,
    parse: FieldParser | None = None,
    count_empty_lines: bool = True,
) -> DataFrame:
    """Read records from CSV files with a header and columns in schema order. Empty lines become skipped records.

    A file with multiline fields must be read by a single task. Pass ``multiline=False`` for large files
    without them so that Spark can split the files. With CRLF line endings, a CRLF inside a field is read as LF.
    ``parse`` runs before the records are materialized, so it is not recomputed on later reads.
    Counting empty lines requires a second scan of the files; ``count_empty_lines=False`` omits them.
    """

    def parse_and_materialize(df: DataFrame) -> DataFrame:
        return materialize(parse(df, schema) if parse else df, "records")

    status = _classify_record(F.col(schema.names[0]) == schema.names[0], len(schema))
    raw_df = _read_fields(spark, paths, schema.names, multiLine=multiline).withColumns(
        {"file_name": F.col("_metadata.file_name"), "status": status}
    )
    if not count_empty_lines:
        return parse_and_materialize(raw_df)

    record_text = F.coalesce("csv_text", F.concat_ws(",", *schema.names))
    materialized_df = parse_and_materialize(
        raw_df.withColumn("empty_lines", _count_empty_lines(record_text))
    )
    records = materialized_df.drop("empty_lines")

    # The CSV reader drops empty lines. Recover their count as all empty lines minus those embedded in fields.
    embedded_count = materialized_df.agg(sum_or_zero("empty_lines")).first()[0]
    empty_lines = spark.range(
        spark.read.text(paths).filter(F.col("value") == "").count() - embedded_count
    )
    return records.unionByName(
        empty_lines.select(F.lit(SKIPPED).alias("status")), allowMissingColumns=True
    )


def read_csv_with_header(
    spark: SparkSession, paths: list[str], multiline: bool = True
) -> DataFrame:
    """Read CSV files as string columns named by the header.

    The read fails if a record has more fields than the header, since its values would be in the wrong columns.
    """
    options = {"header": True, "multiLine": multiline, "enforceSchema": False}
    columns = spark.read.load(paths, "csv", **options, **CSV_DIALECT).columns
    if not columns:
        return create_literal_df(spark, [], "no_header string")
    message = f"Record %s has %d fields but its header has {len(columns)}; the load job quarantines such records"
    error_expr = F.raise_error(
        F.format_string(message, F.col(f"`{columns[0]}`"), "field_count")
    ).isNull()
    field_count_check = F.when(
        F.col("field_count") > len(columns), error_expr
    ).otherwise(True)
    return (
        _read_fields(spark, paths, columns, **options)
        .filter(field_count_check)
        .drop("csv_text", "field_count")
    )


def cast_fields(schema: StructType) -> list[Column]:
    """Cast string fields to their declared types. Missing-value tokens and invalid values become null."""
    return [
        parse_field(F.col(field.name), field.dataType).alias(field.name)
        for field in schema
    ]


def with_typed_fields(records: DataFrame, schema: StructType) -> DataFrame:
    """Apply :func:`cast_fields` to the fields that are still strings. This is idempotent."""
    unparsed = StructType(
        [field for field in schema if records.schema[field.name].dataType == TEXT]
    )
    return records.withColumns(
        dict(zip(unparsed.names, cast_fields(unparsed), strict=True))
    )


def loaded_rows(records: DataFrame, schema: StructType, *also: str) -> DataFrame:
    """Return the loaded records as typed rows, with any extra columns named in ``also`` first."""
    return with_typed_fields(records.filter(F.col("status") == LOADED), schema).select(
        *also, *schema.names
    )


def rejected_records(records: DataFrame, schema: StructType) -> DataFrame:
    """Return the rejected records with their source metadata, raw text and rejection reason."""
    reason = F.format_string(
        f"%d fields where {len(schema)} are declared", "field_count"
    )
    rejected_df = records.filter(F.col("status") == REJECTED).withColumn(
        "reason", reason
    )
    return rejected_df.drop(*schema.names, "status", "field_count")


def infer_column_types(records: DataFrame, schema: StructType) -> DataFrame:
    """Infer the narrowest type that fits each column's non-missing values, and report it with the declared type."""
    fields_df = records.filter(F.col("status") == LOADED).unpivot(
        [], schema.names, "column_name", "field"
    )
    field = F.col("field")
    narrowest_type = F.coalesce(
        *[F.when(F.bool_and(matches_type(field, name)), name) for name in TYPE_PATTERNS]
    )
    inferred_df = (
        fields_df.filter(missing_to_null(field).isNotNull())
        .groupBy("column_name")
        .agg(F.count("*").alias("filled_values"), narrowest_type.alias("inferred_type"))
    )
    declared_df = create_literal_df(
        records.sparkSession,
        [(column.name, column.dataType.simpleString()) for column in schema],
        "column_name string, declared_type string",
    )
    return (
        declared_df.join(inferred_df, "column_name", "left")
        .fillna({"filled_values": 0, "inferred_type": "string"})
        .select("column_name", "filled_values", "inferred_type", "declared_type")
    )
