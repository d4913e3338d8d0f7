"""Concurrent writes of independent tables derived from one catalogue."""

import logging
from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from filmloom.sources.csv_tables import write_and_read_back

log = logging.getLogger(__name__)

_MAX_CONCURRENT_WRITES = 6
_MANIFEST_SCHEMA = pa.schema(
    {
        "name": pa.string(),
        "status": pa.string(),
        "row_count": pa.int64(),
        "path": pa.string(),
    }
)


@dataclass(frozen=True)
class Output:
    """A table to write. If `optional`, a failure is logged and recorded in the manifest instead of failing the job."""

    name: str
    build: Callable[[], DataFrame]
    optional: bool = False


def write_outputs(
    spark: SparkSession, outputs: Sequence[Output], folder: str
) -> DataFrame:
    """Write each table as CSV to `<folder>/<name>`; return a manifest of `name`, `status`, `row_count` and `path`.

    Row counts come from reading the files back. Tables are written concurrently so that the cluster
    doesn't sit idle during the small final stages of each job.
    """
    with ThreadPoolExecutor(_MAX_CONCURRENT_WRITES) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(_write), output, folder)
            for output in outputs
        ]
    return spark.createDataFrame(
        pa.Table.from_pylist([future.result() for future in futures], _MANIFEST_SCHEMA)
    )


def _write(output: Output, folder: str) -> dict[str, object]:
    entry = {"name": output.name, "path": f"{folder}/{output.name}"}
    try:
        row_count = write_and_read_back(output.build(), folder, output.name).count()
    except Exception:
        if not output.optional:
            raise
        log.exception(
            "Could not write %s; carrying on with the other outputs", output.name
        )
        return {**entry, "status": "failed", "row_count": None}
    log.info("Wrote %d rows to %s", row_count, entry["path"])
    return {**entry, "status": "written", "row_count": row_count}
