"""Helpers for materializing intermediate results on storage shared by all executors."""

import atexit
import functools
import shutil
import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from farelake.sources.folders import Folder

CHECKPOINT_DIR_SETTING = "spark.checkpoint.dir"


@functools.cache
def _get_local_temp_dir() -> str:
    temp_dir = tempfile.mkdtemp(prefix="farelake-")
    atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
    return Path(temp_dir).as_uri()


def new_scratch_folder(spark: SparkSession, label: str) -> Folder:
    """Return a unique path in the cluster's checkpoint directory.

    If none is configured, local sessions use a temporary directory and others raise `ValueError`.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_DIR_SETTING, None) or sc.getCheckpointDir()
    )
    if not checkpoint_dir and not sc.master.startswith("local"):
        raise ValueError(
            f"Set {CHECKPOINT_DIR_SETTING} to a folder that all executors share"
        )
    return Folder(spark, checkpoint_dir or _get_local_temp_dir()).fresh(
        f"farelake-{label}"
    )


def _materialize(rows: DataFrame, folder: Folder, *partition_by: str) -> DataFrame:
    rows.write.parquet(folder.path, partitionBy=list(partition_by))
    return rows.sparkSession.read.schema(rows.schema).parquet(folder.path)


def materialize(rows: DataFrame) -> DataFrame:
    """Write rows to Parquet and read them back, to reuse them or truncate lineage in a loop.

    The files survive executor loss, support column pruning and give the planner accurate sizes.
    """
    return _materialize(rows, new_scratch_folder(rows.sparkSession, "rows"))


class Scratch:
    """A context manager that deletes its materialized data on exit, even after an error."""

    def __init__(self) -> None:
        self._made: list[Folder] = []
        self._folder_of: dict[DataFrame, Folder] = {}

    def __enter__(self) -> "Scratch":
        return self

    def __exit__(self, *_: object) -> None:
        for folder in self._made:
            folder.delete()

    def materialize(self, rows: DataFrame, *partition_by: str) -> DataFrame:
        folder = new_scratch_folder(rows.sparkSession, "rows")
        self._made.append(folder)
        materialized_df = _materialize(rows, folder, *partition_by)
        self._folder_of[materialized_df] = folder
        return materialized_df

    def release(self, rows: DataFrame) -> None:
        """Delete a DataFrame's files early. No-op if this context did not materialize it."""
        if rows in self._folder_of:
            self._folder_of.pop(rows).delete()


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache rows for the duration of the block. Lost partitions are recomputed from lineage."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()
