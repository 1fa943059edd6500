"""Incrementally updated Parquet tables that are safe to read, interrupt or replay at any time.

Each batch has its own folder, becomes visible once Spark commits it, and is immutable afterwards.
Readers therefore see only complete batches, and writes are idempotent.
"""

import math
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from churnloom.sources.filesystem import SUCCESS_MARKER_OPTIONS, FileSystem
from churnloom.sources.literals import create_literal_df

_BATCH_PREFIX = "batch="


class BatchLog:
    """A log of numbered batches, read together as an append-only table or individually as table versions."""

    def __init__(self, spark: SparkSession, root: str, schema: StructType):
        self.spark = spark
        self.root = root
        self.schema = schema
        self._files = FileSystem(spark)

    def path(self, batch_id: int) -> str:
        return f"{self.root}/{_BATCH_PREFIX}{batch_id}"

    def has(self, batch_id: int) -> bool:
        return self._files.is_complete(self.path(batch_id))

    def write(self, batch_id: int, df: DataFrame) -> None:
        """Write a batch unless it is already committed."""
        if not self.has(batch_id):
            df.to(self.schema).write.options(**SUCCESS_MARKER_OPTIONS).parquet(
                self.path(batch_id), mode="overwrite"
            )

    def append(self, df: DataFrame) -> None:
        """Write ``df`` under the next batch ID."""
        last_id = self.last_batch()
        self.write(0 if last_id is None else last_id + 1, df)

    def last_batch(self, before: float = math.inf) -> int | None:
        """Return the latest committed batch ID below ``before``, if any."""
        return next(filter(self.has, reversed(self._started(-math.inf, before))), None)

    def read(self, after: float = -math.inf, before: float = math.inf) -> DataFrame:
        """Read all committed batches with IDs strictly between ``after`` and ``before``."""
        return self._load(list(filter(self.has, self._started(after, before))))

    def read_batch(self, batch_id: int | None) -> DataFrame:
        """Read one batch, or return an empty DataFrame if ``batch_id`` is ``None``."""
        return self._load([] if batch_id is None else [batch_id])

    def read_last(self, before: float = math.inf) -> DataFrame:
        """Read the latest committed batch below ``before``, or return an empty DataFrame if there is none."""
        return self.read_batch(self.last_batch(before))

    def _started(self, after: float, before: float) -> list[int]:
        names = [
            name
            for name in self._files.children(self.root)
            if name.startswith(_BATCH_PREFIX)
        ]
        batch_ids = sorted(int(name.removeprefix(_BATCH_PREFIX)) for name in names)
        return [batch_id for batch_id in batch_ids if after < batch_id < before]

    def _load(self, batch_ids: list[int]) -> DataFrame:
        if not batch_ids:
            return create_literal_df(self.spark, [], self.schema)
        return self.spark.read.schema(self.schema).parquet(*map(self.path, batch_ids))


class MergedTable:
    """A keyed merge-on-read table whose update cost scales with batch size rather than table size.

    Each batch stores only its own rows. ``merge`` reduces rows from any number of batches to the table's
    rows, and must accept its own output. A full snapshot is written every ``compact_every`` batches,
    so a reader never merges more than that many batches.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        schema: StructType,
        merge: Callable[[DataFrame], DataFrame],
        compact_every: int = 16,
    ):
        self.changes = BatchLog(spark, f"{root}/changes", schema)
        self.snapshots = BatchLog(spark, f"{root}/snapshots", schema)
        self.merge = merge
        self.compact_every = compact_every

    def update(self, batch_id: int, df: DataFrame) -> None:
        """Write a batch idempotently, compacting when due. Batch IDs must arrive in ascending order."""
        self.changes.write(batch_id, df)
        if batch_id > 0 and batch_id % self.compact_every == 0:
            self.snapshots.write(
                batch_id, self.merge(self.unmerged(before=batch_id + 1))
            )

    def append(self, df: DataFrame) -> None:
        """Write ``df`` under the next batch ID."""
        last_id = self.changes.last_batch()
        self.update(0 if last_id is None else last_id + 1, df)

    def unmerged(self, before: float = math.inf) -> DataFrame:
        """Read the latest snapshot and later changes below ``before``, so callers can filter by key, then merge."""
        snapshot_id = self.snapshots.last_batch(before)
        if snapshot_id is None:
            return self.changes.read(before=before)
        return self.snapshots.read_batch(snapshot_id).unionByName(
            self.changes.read(snapshot_id, before)
        )

    def read(self) -> DataFrame:
        """Return the current merged state of the table."""
        return self.merge(self.unmerged())
