"""Read and write named output tables, as Parquet or as CSV with headers for dashboards."""

from collections.abc import Callable, Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from churnloom.schemas import STORED_TABLES
from churnloom.session import clone_session, run_concurrently
from churnloom.sources.exports import CSV_DIALECT
from churnloom.sources.filesystem import SUCCESS_MARKER_OPTIONS, FileSystem
from churnloom.sources.inputs import InputError

FORMATS = ("csv", "parquet")

# Subfolder of ownership markers: one empty file per table written to the output folder.
_CLAIMS = "_outputs"

_WRITE_OPTIONS = {
    "parquet": {},
    "csv": {
        **CSV_DIALECT,
        "header": True,
        "lineSep": "\n",
        "ignoreLeadingWhiteSpace": False,
        "ignoreTrailingWhiteSpace": False,
        # Multiline CSV files are not splittable, so cap each at a size that one task can read.
        "maxRecordsPerFile": 1_000_000,
    },
}
_READ_OPTIONS = {
    "parquet": {},
    "csv": {
        **CSV_DIALECT,
        "header": True,
        "multiLine": True,
        "enforceSchema": False,
        "mode": "FAILFAST",
        # With a Unicode noncharacter as the null marker, an empty field is null but "" stays an empty string.
        "nullValue": chr(0xFFFE),
    },
}


class OutputFolder:
    """Stores each table as a folder of part files named ``<table>.<format>``, overwritten on each write."""

    def __init__(self, spark: SparkSession, root: str, file_format: str = "csv"):
        if file_format not in FORMATS:
            raise ValueError(
                f"The format must be one of {FORMATS}, not {file_format!r}"
            )
        self.spark = spark
        self.root = root
        self.file_format = file_format

    def path(self, table: str) -> str:
        return f"{self.root}/{table}.{self.file_format}"

    def has(self, table: str) -> bool:
        """Return whether the table exists and is fully written."""
        return FileSystem(self.spark).is_complete(self.path(table))

    def write(
        self, table: str, df: DataFrame, partition_by: Sequence[str] = ()
    ) -> DataFrame:
        """Write a table and read it back. Sort order is preserved across the part files."""
        self.claim(table)
        writer = df.write.options(
            **_WRITE_OPTIONS[self.file_format],
            **SUCCESS_MARKER_OPTIONS,
            partitionOverwriteMode="static",
        )
        writer.save(
            self.path(table),
            self.file_format,
            mode="overwrite",
            partitionBy=list(partition_by),
        )
        return self._load(table, df.schema).select(df.columns)

    def build_all(
        self, builders: Mapping[str, Callable[[], DataFrame]]
    ) -> dict[str, DataFrame]:
        """Build and write independent tables concurrently, then read them back."""

        def build_and_write(table: str) -> tuple[str, DataFrame]:
            return table, self.write(table, builders[table]())

        return dict(
            run_concurrently(
                self.spark, [partial(build_and_write, table) for table in builders]
            )
        )

    def read(self, table: str) -> DataFrame:
        """Read an upstream job's output table with its declared schema. A CSV header mismatch is an error."""
        if not self.has(table):
            raise InputError(
                f"{self.path(table)} is missing or unfinished; run the job that writes it"
            )
        return self._load(table, STORED_TABLES[table])

    def row_count(self, table: str) -> int:
        """Return the number of rows in a stored table."""
        return self.read(table).count()

    def inspect(self, table: str) -> DataFrame:
        """Read a table using the schema of its files instead of the declared one. CSV columns are strings."""
        return self._load(table, None)

    def claim(self, table: str) -> None:
        """Mark the table as this library's output, so that unrelated data at its path is never overwritten."""
        fs = FileSystem(self.spark)
        marker_path = f"{self.root}/{_CLAIMS}/{table}.{self.file_format}"
        if not fs.exists(marker_path):
            if fs.exists(self.path(table)):
                raise FileExistsError(
                    f"{self.path(table)} is not an earlier output and will not be replaced"
                )
            fs.write_text(marker_path, "")

    def _load(self, table: str, schema: StructType | None) -> DataFrame:
        options = _READ_OPTIONS[self.file_format]
        return self.spark.read.load(
            self.path(table), self.file_format, schema, **options
        )


class RowCountingOutputFolder(OutputFolder):
    """An output folder that records row counts during writes to avoid an extra scan.

    Build DataFrames on this folder's ``spark``, which is a cloned session: a session that has observed a query
    can no longer be serialized, which breaks some MLlib models.
    """

    def __init__(self, folder: OutputFolder):
        super().__init__(clone_session(folder.spark), folder.root, folder.file_format)
        self._row_counts: dict[str, int] = {}

    def write(
        self, table: str, df: DataFrame, partition_by: Sequence[str] = ()
    ) -> DataFrame:
        observation = Observation()
        written_df = super().write(
            table, df.observe(observation, F.count("*").alias("rows")), partition_by
        )
        self._row_counts[table] = observation.get["rows"]
        return written_df

    def row_count(self, table: str) -> int:
        return (
            self._row_counts[table]
            if table in self._row_counts
            else super().row_count(table)
        )
