"""Helpers for running streaming jobs on available input or backfilling from a stored table."""

from collections.abc import Callable, Sequence
from typing import Protocol

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import current_timestamp, lit, percentile_approx, when
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from farelake.sources.folders import Folder
from farelake.sources.scratch import cached, new_scratch_folder

# Larger backlogs are split into multiple micro-batches. No streaming table depends on their order.
MAX_BATCH_BYTES = 256 * 2**30


class StreamingTable(Protocol):
    """A table maintained incrementally from a stream."""

    def follow(self, stream_df: DataFrame, /) -> DataStreamWriter:
        """Return an unstarted writer that applies the stream to the table."""

    def read(self) -> DataFrame:
        """Return the table's current contents."""


def foreach_batch(
    stream_df: DataFrame, batch_fn: Callable[[DataFrame, int], None]
) -> DataStreamWriter:
    """Return a writer that caches each micro-batch and passes it to `batch_fn` with its batch id."""

    def process_cached_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df):
            batch_fn(batch_df, batch_id)

    return stream_df.writeStream.foreachBatch(process_cached_batch)


def foreach_deduplicated_batch(
    stream_df: DataFrame,
    batch_fn: Callable[[DataFrame, int], None],
    without: Sequence[str] = (),
) -> DataStreamWriter:
    """Like `foreach_batch`, but deduplicate rows within and across micro-batches.

    Seen rows are tracked in Spark's state store. Unlike `dropDuplicates`, an aggregation combines
    duplicates map-side first, so a heavily duplicated row does not skew a single task.

    Columns in `without` are used only for deduplication and are dropped before `batch_fn` runs.
    Specify at least one if `batch_fn` references the batch twice in a query plan. A batch that keeps
    all columns is treated as partitioned by them, and Spark then uses the cache only for the first
    reference; the others re-execute the stateful aggregation.
    """
    new_rows_df = (
        stream_df.withColumn("batch_time", current_timestamp())
        .groupBy(*stream_df.columns)
        .agg((F.min("batch_time") == F.max("batch_time")).alias("is_new"))
        .filter("is_new")
        .drop("is_new", *without)
    )
    return foreach_batch(new_rows_df, batch_fn).outputMode("update")


def stream_parquet(folder: Folder, schema: StructType) -> DataFrame:
    """Read the Parquet files under a folder, such as the raw table's, as a stream."""
    reader = folder.spark.readStream.schema(schema).option(
        "maxBytesPerTrigger", MAX_BATCH_BYTES
    )
    return reader.parquet(folder.path).select(*schema.names)


def run_available_now(writer: DataStreamWriter, checkpoint: Folder) -> None:
    """Resume a job from its checkpoint, process all available input, and stop."""
    query = (
        writer.option("checkpointLocation", checkpoint.path)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def start_periodic_stream(
    writer: DataStreamWriter, checkpoint: Folder, seconds: int
) -> StreamingQuery:
    """Resume a job from its checkpoint with a processing-time trigger interval of `seconds`."""
    periodic_writer = writer.trigger(processingTime=f"{seconds} seconds")
    return periodic_writer.option("checkpointLocation", checkpoint.path).start()


def replay(
    df: DataFrame,
    arrival_col: Column,
    build_writer: Callable[[Folder], DataStreamWriter],
    line_col: Column | None = None,
    num_chunks: int = 3,
) -> None:
    """Replay all stored rows through a streaming job, in chunks of ascending `arrival_col`.

    Rows are written to the folder passed to `build_writer`, as Parquet or, if set, as the text in
    `line_col`. The job stops after each chunk and restarts using only its checkpoint.
    """
    work_dir = new_scratch_folder(df.sparkSession, "replay")
    staging_dir = work_dir / "held"
    landing_dir = work_dir / "landing"
    quantiles = [i / num_chunks for i in range(1, num_chunks)]
    boundaries = df.agg(percentile_approx(arrival_col, quantiles)).first()[0] or []
    chunk_id = sum(
        (when(arrival_col <= boundary, 0).otherwise(1) for boundary in boundaries),
        lit(0),
    )
    output_cols = df.columns if line_col is None else [line_col]
    writer = df.select(*output_cols, chunk_id.alias("wave")).write.partitionBy("wave")
    writer.save(staging_dir.path, format="parquet" if line_col is None else "text")
    for partition in staging_dir.names("wave="):
        (staging_dir / partition).rename_if_free(landing_dir / partition)
        run_available_now(build_writer(landing_dir), work_dir / "checkpoint")
