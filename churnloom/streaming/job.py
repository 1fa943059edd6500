"""Base classes for streaming jobs: file ingestion, checkpointing and backlog processing."""

from abc import ABC, abstractmethod
from collections.abc import Sequence
from typing import ClassVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from churnloom.operators.cleaning import standardize, with_iso_dates
from churnloom.operators.reshape import union_all
from churnloom.schemas import LONG, RAW_TABLES, build_schema
from churnloom.session import clone_session
from churnloom.sources.batches import MergedTable
from churnloom.sources.filesystem import FileSystem
from churnloom.sources.literals import create_literal_df

# Rows are pre-aggregated map-side. The remaining state is small, so only a few state stores need checkpointing.
STATE_PARTITIONS = 4


class StreamJob(ABC):
    """A job that streams raw Parquet files from ``<landing directory>/<log name>``.

    The checkpoint and all tables are stored under ``root``. A new instance with the same root resumes
    from the last checkpoint.
    """

    logs: ClassVar[tuple[str, ...]]

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    @abstractmethod
    def writer(self, *streams: DataFrame) -> DataStreamWriter:
        """Build the stream writer from the standardized input streams, passed in the order of ``logs``."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the output stored so far."""

    def stream_session(self) -> SparkSession:
        """Return the session whose configuration the streaming query uses."""
        return self.spark

    def start(
        self,
        landing_dir: str,
        every: str | None = None,
        max_files_per_batch: int | None = None,
        date_format: str | None = None,
    ) -> StreamingQuery:
        """Start the query with a trigger interval such as ``"5 minutes"``. Without one, process the backlog and stop."""
        session = self.stream_session()
        # Without a long maxFileAge, Spark ignores files modified more than a week before the newest file.
        options = {"recursiveFileLookup": True, "maxFileAge": "36500d"}
        if max_files_per_batch:
            options["maxFilesPerTrigger"] = max_files_per_batch

        def read_stream(log_name: str) -> DataFrame:
            FileSystem(session).make_folder(f"{landing_dir}/{log_name}")
            raw_df = session.readStream.load(
                f"{landing_dir}/{log_name}", "parquet", RAW_TABLES[log_name], **options
            )
            return standardize(with_iso_dates(raw_df, date_format))

        writer = self.writer(*map(read_stream, self.logs)).option(
            "checkpointLocation", f"{self.root}/checkpoint"
        )
        return (
            writer.trigger(processingTime=every)
            if every
            else writer.trigger(availableNow=True)
        ).start()

    def catch_up(
        self, landing_dir: str, max_files_per_batch: int | None = None
    ) -> None:
        """Process everything that has arrived since the last run, then return."""
        self.start(
            landing_dir, max_files_per_batch=max_files_per_batch
        ).awaitTermination()


class ForeachBatchJob(StreamJob):
    """A job that stores its state in tables and merges each micro-batch into them using batch queries.

    Unlike stateful streaming operators, batch queries can pre-aggregate before joining and adapt to skew.
    """

    def writer(self, *streams: DataFrame) -> DataStreamWriter:
        return union_all(streams).writeStream.foreachBatch(self.process)

    @abstractmethod
    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        """Process one micro-batch of all logs. Must be idempotent: the last batch may be replayed after a restart."""


class AggregationJob(StreamJob):
    """A streaming aggregation by time and category, whose changed rows are upserted into a stored table.

    There is no watermark, so late data is never dropped. The state has one row per period and category, so it
    grows with the time range rather than the input volume. ``state_partitions`` is fixed by the first run.
    """

    key: ClassVar[Sequence[str]]

    def __init__(
        self, spark: SparkSession, root: str, state_partitions: int = STATE_PARTITIONS
    ):
        super().__init__(spark, root)
        self.state_partitions = state_partitions
        totals_df = self.aggregate(
            standardize(create_literal_df(spark, [], RAW_TABLES[self.logs[0]]))
        )
        self.totals = MergedTable(
            spark,
            f"{root}/totals",
            build_schema(totals_df.schema, revision=LONG),
            self._newest,
        )

    @abstractmethod
    def aggregate(self, df: DataFrame) -> DataFrame:
        """Aggregate the input to one row per ``key``."""

    def stream_session(self) -> SparkSession:
        """Clone the job's session so that the state partition count does not affect other queries."""
        session = clone_session(self.spark)
        session.conf.set("spark.sql.shuffle.partitions", self.state_partitions)
        return session

    def writer(self, stream_df: DataFrame) -> DataStreamWriter:
        return (
            self.aggregate(stream_df)
            .writeStream.outputMode("update")
            .foreachBatch(self._upsert)
        )

    def result(self) -> DataFrame:
        return self.totals.read().drop("revision")

    def _upsert(self, updates_df: DataFrame, batch_id: int) -> None:
        if self.totals.changes.has(batch_id):
            # The rows are already stored, but Spark only commits its state store when the batch is executed.
            updates_df.write.format("noop").mode("append").save()
        self.totals.update(batch_id, updates_df.withColumn("revision", F.lit(batch_id)))

    def _newest(self, revisions_df: DataFrame) -> DataFrame:
        latest_record = F.max_by(F.struct(*revisions_df.columns), "revision")
        return (
            revisions_df.groupBy(*self.key)
            .agg(latest_record.alias("newest"))
            .select("newest.*")
        )
