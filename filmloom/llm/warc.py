"""Read and write WARC archives with per-record Zstandard dictionary compression.

An archive starts with a skippable frame containing a dictionary trained on the archive's own records. Each record
is a separate frame, which allows random access by offset while compressing about as well as a single stream.
"""

import base64
import hashlib
import struct
import uuid
from collections.abc import Iterable, Iterator
from datetime import UTC, datetime
from functools import partial
from itertools import chain
from urllib.parse import quote

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    isnotnull,
    length,
    lit,
    sha2,
    unhex,
    when,
)
from pyspark.sql.pandas.types import from_arrow_schema

from filmloom.llm.batches import iter_chunks
from filmloom.location import Location, ManagedFolder
from filmloom.operators.joins import KeySalter
from filmloom.workspace import ScratchSpace

RECORD_SCHEMA = pa.schema(
    {
        "page_id": pa.int64(),
        "url": pa.string(),
        "record_type": pa.string(),
        "refers_to": pa.int64(),
        "payload": pa.binary(),
        "payload_bytes": pa.int64(),
        "payload_digest": pa.string(),
        "archive": pa.string(),
        "offset": pa.int64(),
        "frame_bytes": pa.int64(),
    }
)

# Magic numbers for Zstandard skippable frames; the WARC Zstandard format reserves one for the dictionary.
_SKIPPABLE_MAGIC_RANGE = range(0x184D2A50, 0x184D2A60)
_DICTIONARY_MAGIC = 0x184D2A5D
_FRAME_HEAD, _FRAME_HEAD_BYTES = "<II", 8

_SUFFIX = ".warc.zst"
_DICTIONARY_BYTES = 112 * 2**10
_TRAINING_BYTES = 4 * 2**20
_MIN_SAMPLES = 16
_READ_BYTES = 8 * 2**10
_BATCH_BYTES = 4 * 2**20
_URI_PUNCTUATION = "%!#$&'()*+,/:;=?@[]~"


def write_archives(
    pages: DataFrame,
    folder: str,
    captured_at: datetime | None = None,
    revisit_from_bytes: int = 0,
    archive_bytes: int = 32 * 2**20,
    level: int = 3,
) -> None:
    """Write `pages` (`page_id`, `url`, `html`) to a new `folder` as WARC files of about `archive_bytes` each.

    Payloads of at least `revisit_from_bytes` are deduplicated: the page with the lowest `page_id` is stored as a
    `response` and the others as `revisit` records that refer to it. Files go through Spark's output committer, so
    task retries leave no partial output.

    Null `html` becomes an empty payload, and a null or empty `url` becomes `about:blank`; invalid URI characters
    are percent-encoded. A null `page_id` sorts last. Duplicate rows produce duplicate records, and rows that tie
    for the lowest id are all responses. A page larger than `archive_bytes` is not split. Other columns are
    ignored, and empty input produces a folder with no archives.
    """
    spark = pages.sparkSession
    payload = coalesce("html", lit("")).cast("binary")
    pages = pages.select(
        col("page_id").cast("bigint"),
        col("url").cast("string"),
        payload.alias("payload"),
    )
    pages = pages.withColumn("content", unhex(sha2("payload", 256)))
    date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    target = ManagedFolder(spark, folder)
    with ScratchSpace() as scratch:
        page_hashes = scratch.store(
            pages.where(length("payload") >= revisit_from_bytes).drop("payload")
        )
        first_page = F.min(
            when(isnotnull("page_id"), F.struct("page_id", "url"))
        ).alias("original")
        originals = page_hashes.groupBy("content").agg(
            first_page, count("*").alias("pages")
        )
        originals = scratch.store(originals.where("pages > 1").drop("pages"))
        salter = KeySalter(page_hashes, ["content"])
        joined_df = salter.join(
            salter.spread(pages, "page_id"), originals, "left"
        ).drop("content")
        archives = joined_df.mapInArrow(
            partial(_compress_archives, date=date, limit=archive_bytes, level=level),
            "archive binary",
        )
        # The text writer preserves raw bytes but requires a line separator, so use an empty skippable frame.
        closing_frame = struct.pack(_FRAME_HEAD, _SKIPPABLE_MAGIC_RANGE[0], 0).decode(
            "ascii"
        )
        writer = archives.select(col("archive").cast("string")).write.mode("append")
        writer.options(
            maxRecordsPerFile=1, compression="none", lineSep=closing_frame
        ).text(folder)
    for name in target.names():
        # The first task writes a file even for an empty partition; skip it, as it isn't a valid archive.
        if (
            name.startswith("part-")
            and (file := Location(spark, f"{folder}/{name}")).size()
        ):
            file.rename(name.removesuffix(".txt") + _SUFFIX)


def read_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Read the output of `write_archives` into a DataFrame with `RECORD_SCHEMA`, one row per record.

    A response's size and digest are computed from its payload; a digest mismatch or truncated file raises an
    error. A revisit has a null `payload`, and the size and digest of the payload it refers to.
    """
    files = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", f"*{_SUFFIX}")
        .load(folder)
    )
    return files.select("path", "content").mapInArrow(
        _decompress_archives, from_arrow_schema(RECORD_SCHEMA)
    )


def _compress_archives(
    batches: Iterable[pa.RecordBatch], date: str, limit: int, level: int
) -> Iterator[pa.RecordBatch]:
    records = (
        _serialize_record(**page, date=date)
        for chunk in iter_chunks(batches, "payload")
        for page in chunk.to_pylist()
    )
    while samples := _take_bytes(records, min(limit, _TRAINING_BYTES)):
        dictionary = _train_dictionary(samples)
        compressor = zstandard.ZstdCompressor(level, dictionary, write_checksum=True)
        compressed_dict = zstandard.compress(dictionary.as_bytes())
        frames = [
            struct.pack(_FRAME_HEAD, _DICTIONARY_MAGIC, len(compressed_dict)),
            compressed_dict,
            *map(compressor.compress, samples),
        ]
        frames += _take_bytes(
            map(compressor.compress, records), limit - sum(map(len, frames))
        )
        yield pa.record_batch({"archive": [b"".join(frames)]})


def _take_bytes(items: Iterator[bytes], size: int) -> list[bytes]:
    """Consume and return items until they total at least `size` bytes or the iterator is exhausted."""
    result = []
    while size > 0 and (item := next(items, None)) is not None:
        result.append(item)
        size -= len(item)
    return result


def _train_dictionary(records: list[bytes]) -> zstandard.ZstdCompressionDict:
    # Dictionary training fails with too few samples, so repeat the records of a very small archive.
    samples = records * -(-_MIN_SAMPLES // len(records))
    dict_size = min(_DICTIONARY_BYTES, max(1024, sum(map(len, records)) // 20))
    return zstandard.train_dictionary(dict_size, samples, k=256, d=8, split_point=1.0)


def _serialize_record(
    page_id: int | None,
    url: str | None,
    payload: bytes,
    original: dict | None,
    date: str,
) -> bytes:
    digest = _digest(payload)
    block = (
        b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
        % len(payload)
    )
    headers = {
        "WARC-Type": "response",
        "WARC-Record-ID": _record_id(page_id, url, digest),
        "WARC-Date": date,
        "WARC-Target-URI": _encode_uri(url),
        "WARC-Payload-Digest": f"sha1:{digest}",
        "Page-ID": page_id,
    }
    if original is None or original["page_id"] == page_id:
        block += payload
    else:
        headers |= {
            "WARC-Type": "revisit",
            "WARC-Profile": "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
            "WARC-Refers-To": _record_id(**original, digest=digest),
            "WARC-Refers-To-Target-URI": _encode_uri(original["url"]),
            "WARC-Refers-To-Date": date,
            "Refers-To-Page-ID": original["page_id"],
        }
    headers |= {
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    header_text = "".join(
        f"{name}: {value}\r\n" for name, value in headers.items() if value is not None
    )
    return b"WARC/1.1\r\n%b\r\n%b\r\n\r\n" % (header_text.encode(), block)


def _digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def _encode_uri(url: str | None) -> str:
    return quote(url or "about:blank", safe=_URI_PUNCTUATION)


def _record_id(page_id: int | None, url: str | None, digest: str) -> str:
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'{_encode_uri(url)} {page_id} {digest}').urn}>"


def _decompress_archives(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    files = chain.from_iterable(
        zip(batch["path"].to_pylist(), batch["content"]) for batch in batches
    )
    for path, content in files:
        rows, buffered_bytes = [], 0
        for offset, frame_bytes, record in _iter_frames(
            memoryview(content.as_buffer()), path
        ):
            rows.append(
                _parse_record(record, path)
                | {"archive": path, "offset": offset, "frame_bytes": frame_bytes}
            )
            buffered_bytes += len(record)
            if buffered_bytes >= _BATCH_BYTES:
                yield pa.RecordBatch.from_pylist(rows, RECORD_SCHEMA)
                rows, buffered_bytes = [], 0
        yield pa.RecordBatch.from_pylist(rows, RECORD_SCHEMA)


def _iter_frames(archive: memoryview, path: str) -> Iterator[tuple[int, int, bytes]]:
    """Yield the offset, compressed size and decompressed content of each non-skippable frame."""
    decompressor = zstandard.ZstdDecompressor()
    offset = 0
    while offset + _FRAME_HEAD_BYTES <= len(archive):
        magic, size = struct.unpack_from(_FRAME_HEAD, archive, offset)
        if magic in _SKIPPABLE_MAGIC_RANGE:
            offset += _FRAME_HEAD_BYTES + size
            if magic == _DICTIONARY_MAGIC:
                dictionary = zstandard.decompress(archive[offset - size : offset])
                decompressor = zstandard.ZstdDecompressor(
                    zstandard.ZstdCompressionDict(dictionary)
                )
            continue
        decoder = decompressor.decompressobj()
        chunks = []
        end = offset
        while not decoder.eof and end < len(archive):
            chunks.append(decoder.decompress(archive[end : end + _READ_BYTES]))
            end = min(end + _READ_BYTES, len(archive))
        if not decoder.eof:
            break
        end -= len(decoder.unused_data)
        yield offset, end - offset, b"".join(chunks)
        offset = end
    if offset != len(archive):
        raise ValueError(f"{path} is cut off in the frame at byte {offset}")


def _parse_record(record: bytes, path: str) -> dict:
    headers, body = _parse_headers(record)
    http_headers, payload = _parse_headers(body[: int(headers["Content-Length"])])
    digest = headers["WARC-Payload-Digest"].removeprefix("sha1:")
    is_response = headers["WARC-Type"] == "response"
    if is_response and _digest(payload) != digest:
        raise ValueError(
            f"{path}: the payload of {headers['WARC-Record-ID']} doesn't have its digest"
        )
    page_id, refers_to = (
        int(headers[name]) if name in headers else None
        for name in ("Page-ID", "Refers-To-Page-ID")
    )
    return {
        "page_id": page_id,
        "url": headers["WARC-Target-URI"],
        "record_type": headers["WARC-Type"],
        "refers_to": refers_to,
        "payload": payload if is_response else None,
        "payload_bytes": (
            len(payload) if is_response else int(http_headers["Content-Length"])
        ),
        "payload_digest": digest,
    }


def _parse_headers(message: bytes) -> tuple[dict[str, str], bytes]:
    """Split a WARC or HTTP message into its headers and body, skipping the start line."""
    header_bytes, _, body = message.partition(b"\r\n\r\n")
    return (
        dict(line.split(": ", 1) for line in header_bytes.decode().split("\r\n")[1:]),
        body,
    )
