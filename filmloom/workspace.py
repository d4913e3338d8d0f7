"""Helpers for materializing intermediate results on shared storage so that they survive executor loss."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from typing import Self

from pyspark.sql import DataFrame, SparkSession

from filmloom.location import ManagedFolder
from filmloom.session import is_local, settings

# Shuffle files are no longer needed once a result is materialized on shared storage.
_SHUFFLE_CLEANUP_CONFIG = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


def shared_folder(spark: SparkSession) -> str:
    """The folder named by `spark.checkpoint.dir`. Only a local session may go without that setting."""
    context = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not is_local(spark):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that all executors can reach"
        )
    context.setCheckpointDir(tempfile.mkdtemp(prefix="filmloom-"))
    return context.getCheckpointDir()


def resolve_output_folder(spark: SparkSession, output_dir: str | None = None) -> str:
    """Return `output_dir` if given, otherwise a unique output path that is retained after the run.

    On a cluster the default is under the warehouse directory, since a checkpoint directory may be cleared at any time.
    """
    if output_dir or is_local(spark):
        return output_dir or _unique_path(shared_folder(spark), "output")
    return _unique_path(spark.conf.get("spark.sql.warehouse.dir").rstrip("/"), "output")


def create_scratch_folder(spark: SparkSession) -> str:
    """Create an empty directory on shared storage that is deleted when the application exits."""
    path = _unique_path(shared_folder(spark), "scratch")
    ManagedFolder(spark, path).remove_at_exit()
    return path


def materialize(table: DataFrame) -> DataFrame:
    """Materialize a DataFrame to Parquet so that it is computed only once.

    Downstream steps benefit from column pruning, and Spark picks join strategies based on its actual size.
    """
    return _materialize(table, create_scratch_folder(table.sparkSession))


class ScratchSpace:
    """Temporary storage for a job's intermediate results, each deleted on release or when the `with` block exits.

    The job's output must not depend on these files, so pass it through `materialize` before returning it.
    """

    def __init__(self) -> None:
        self._stored: list[tuple[DataFrame, ManagedFolder]] = []

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *_: object) -> None:
        self.release(*(table for table, _ in self._stored))

    def store(self, table: DataFrame) -> DataFrame:
        """Materialize an intermediate result to Parquet and clean up its shuffle files."""
        spark = table.sparkSession
        path = _unique_path(shared_folder(spark), "scratch")
        folder = ManagedFolder(spark, path)
        folder.remove_at_exit()
        with settings(spark, _SHUFFLE_CLEANUP_CONFIG):
            materialized_df = _materialize(table, path)
        self._stored.append((materialized_df, folder))
        return materialized_df

    def release(self, *tables: DataFrame) -> None:
        """Delete the files backing the given DataFrames, ignoring any that were not returned by `store`."""
        released_ids = {id(table) for table in tables}
        for table, folder in self._stored:
            if id(table) in released_ids:
                folder.remove()
        self._stored = [
            entry for entry in self._stored if id(entry[0]) not in released_ids
        ]


def checkpoint(table: DataFrame) -> DataFrame:
    """Materialize a DataFrame to a reliable checkpoint, preserving its partitioning and ordering."""
    context = table.sparkSession.sparkContext
    if context.getCheckpointDir() is None:
        context.setCheckpointDir(shared_folder(table.sparkSession))
    return table.checkpoint()


@contextmanager
def cached(table: DataFrame) -> Iterator[DataFrame]:
    """Cache a DataFrame for repeated reads within a `with` block. Lost partitions are recomputed."""
    try:
        yield table.persist()
    finally:
        table.unpersist()


def _unique_path(folder: str, kind: str) -> str:
    return f"{folder}/filmloom-{kind}-{uuid.uuid4().hex}"


def _materialize(table: DataFrame, path: str) -> DataFrame:
    table.write.parquet(path, mode="append")
    return table.sparkSession.read.schema(table.schema).parquet(path)
