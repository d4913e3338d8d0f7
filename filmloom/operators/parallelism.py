"""Repartitioning to increase parallelism on small inputs."""

from pyspark.sql import DataFrame

from filmloom.location import input_files, total_bytes

_MIN_BYTES_PER_TASK = 256 * 2**10
_MAX_BYTES_PER_CORE = 32 * 2**20


def repartition_small_table(df: DataFrame) -> DataFrame:
    """Repartition a table stored in a few small files to parallelise expensive per-row work.

    Such files often contain a single row group, which only one task can read. Other tables are returned
    unchanged, so large tables never incur an extra shuffle.
    """
    if df.isStreaming:
        return df
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    files = input_files(df)
    if 2 * len(files) > num_cores:
        return df
    size_bytes = total_bytes(df.sparkSession, files)
    num_tasks = min(num_cores, size_bytes // _MIN_BYTES_PER_TASK)
    return (
        df.repartition(num_tasks)
        if num_tasks > len(files) and size_bytes <= num_cores * _MAX_BYTES_PER_CORE
        else df
    )
