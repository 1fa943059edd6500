"""Working space in the shared folder named by ``spark.checkpoint.dir``."""

import tempfile
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from churnloom.sources.filesystem import FileSystem


def _get_shared_folder(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if sc.master.startswith("local"):
        return f"file://{tempfile.gettempdir()}"
    raise RuntimeError(
        "Set spark.checkpoint.dir to a folder that every executor can reach"
    )


def create_scratch_folder(spark: SparkSession, label: str) -> str:
    """Create an empty folder that is shared by all executors and removed when the application ends."""
    shared_folder = _get_shared_folder(spark)
    return FileSystem(spark).make_temporary_folder(shared_folder, f"churnloom-{label}")


def materialize(
    rows: DataFrame,
    label: str,
    schema: StructType | None = None,
    partition_by: Sequence[str] = (),
) -> DataFrame:
    """Write ``rows`` to a scratch Parquet table and read it back, using ``schema`` if given.

    Unlike cached blocks, the table survives executor loss, and each reader scans only the columns it needs.
    """
    spark = rows.sparkSession
    path = f"{create_scratch_folder(spark, label)}/rows"
    rows.write.parquet(path, partitionBy=list(partition_by))
    return spark.read.schema(schema or rows.schema).parquet(path)
