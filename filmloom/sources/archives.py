"""Extract files from archive tables, which store one CSV file per row."""

import uuid
from collections.abc import Iterable, Iterator
from functools import partial

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame

from filmloom.location import Location

# Maps the Hadoop URI schemes that PyArrow can write to onto their PyArrow equivalents.
_SCHEMES = {
    "file": "file",
    "hdfs": "hdfs",
    "viewfs": "viewfs",
    "s3": "s3",
    "s3a": "s3",
    "s3n": "s3",
    "gs": "gs",
}


def extract_archive_files(archive: DataFrame, folder: str) -> str:
    """Write each `file_text` byte for byte to `file_<file_id>.csv` on the executors and return the output directory.

    Each run uses a new subdirectory of `folder`, so files from earlier runs are never loaded with these. Spark's
    writers can't be used, since they append a separator to every row and choose the file names. PyArrow is used
    instead, with credentials from the executors' environment rather than from Spark's Hadoop configuration.
    """
    landing_dir = f"{folder}/{uuid.uuid4().hex}"
    target = Location(archive.sparkSession, landing_dir)
    scheme, _, address = target.uri.partition(":")
    if scheme not in _SCHEMES:
        raise ValueError(
            f"Can't unpack files to {folder}: the scheme must be one of {', '.join(_SCHEMES)}"
        )
    target.make_folder()
    write_partition = partial(_write_files, f"{_SCHEMES[scheme]}:{address}")
    archive.select("file_id", "file_text").mapInArrow(
        write_partition, "file_id bigint"
    ).write.format("noop").save(mode="append")
    return landing_dir


def _write_files(
    uri: str, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    filesystem, folder = FileSystem.from_uri(uri)
    for batch in batches:
        for file_id, text in zip(
            batch["file_id"].to_pylist(), batch["file_text"].fill_null("")
        ):
            # Readers skip hidden files, so a failed or duplicate task attempt never exposes a partial file.
            temp_path = f"{folder}/.{uuid.uuid4().hex}"
            with filesystem.open_output_stream(temp_path) as stream:
                stream.write(text.as_buffer())
            filesystem.move(temp_path, f"{folder}/file_{file_id:011d}.csv")
        yield batch.select(["file_id"])
