"""Backfill a streaming job from historical data so that it starts up to date."""

from functools import partial

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from churnloom.operators.joins import join_group_stats
from churnloom.session import run_concurrently
from churnloom.sources.filesystem import FileSystem
from churnloom.sources.inputs import locate_table, read_table
from churnloom.sources.scratch import materialize
from churnloom.streaming.job import StreamJob

NUM_CHUNKS = 3

# Small row groups let multiple tasks read a landed file in parallel.
_ROW_GROUP_BYTES = 4 * 1024 * 1024


def _with_chunk_id(df: DataFrame, num_chunks: int) -> DataFrame:
    """Assign the rows of a Parquet table to evenly sized, contiguous chunks, ordered by file path and row index."""
    indexed_df = df.select("*", "_metadata.file_path", "_metadata.row_index")
    # One row per file, so this is no larger than the file listing Spark already holds to plan the scan.
    counts_df = indexed_df.groupBy("file_path").count()
    offsets_df = counts_df.select(
        "file_path",
        (F.sum("count").over(Window.orderBy("file_path")) - F.col("count")).alias(
            "rows_before"
        ),
        F.sum("count").over(Window.partitionBy()).alias("all_rows"),
    )
    chunk_id = F.floor(
        (F.col("rows_before") + F.col("row_index")) * num_chunks / F.col("all_rows")
    )
    return join_group_stats(indexed_df, offsets_df, "file_path").select(
        *df.columns, chunk_id.alias("instalment")
    )


def backfill(
    job: StreamJob, data_dir: str, landing_dir: str, num_chunks: int = NUM_CHUNKS
) -> None:
    """Replay the job's logs from ``data_dir`` into ``landing_dir`` in chunks, running the job after each.

    Every row is delivered exactly once, unchanged and in stored order, so late-arriving rows are still late.
    An interrupted backfill can be rerun. It fails if a log's landing folder holds other files, as they may
    contain the same rows.
    """
    spark, fs = job.spark, FileSystem(job.spark)
    staging_dir = fs.make_temporary_folder(job.root, "_staging")

    def stage_chunks(log: str) -> list[tuple[str, str]]:
        """Write one log's chunks to staging and return their (staged path, target path) pairs."""
        paths = locate_table(spark, data_dir, log)
        chunks_dir = f"{staging_dir}/{log}"
        dest_dir = f"{landing_dir}/{log}"
        total_bytes = sum(fs.fingerprint(path).size for path in paths)
        chunk_names = [
            f"backfill-{total_bytes}-bytes-{index + 1}-of-{num_chunks}"
            for index in range(num_chunks)
        ]
        if not set(fs.children(dest_dir)) <= set(chunk_names):
            raise FileExistsError(f"{dest_dir} already holds other arrivals")
        fs.make_folder(dest_dir)

        df = read_table(spark, data_dir, log)
        chunked_df = _with_chunk_id(
            df if paths[0].endswith(".parquet") else materialize(df, log), num_chunks
        )
        chunked_df.write.option("parquet.block.size", _ROW_GROUP_BYTES).partitionBy(
            "instalment"
        ).parquet(chunks_dir)
        return [
            (f"{chunks_dir}/instalment={index}", f"{dest_dir}/{name}")
            for index, name in enumerate(chunk_names)
        ]

    for moves in zip(
        *run_concurrently(spark, [partial(stage_chunks, log) for log in job.logs]),
        strict=True,
    ):
        for staged_path, target_path in moves:
            if fs.exists(staged_path) and not fs.exists(target_path):
                fs.move(staged_path, target_path)
        job.catch_up(landing_dir)
