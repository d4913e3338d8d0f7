import base64
import hashlib
import random
import struct
from collections import Counter
from pathlib import Path
from urllib.parse import urlparse

import pytest
import zstandard
from pyspark.errors import PythonException

from filmloom.llm import queries
from filmloom.llm.__main__ import main
from filmloom.llm.warc import read_archives, write_archives
from tests.llm.corpus import EDGE_CASE_TEXTS, data_dir, make_df, generate_text
from tests.support import collect_sorted_values

PAGES_SCHEMA = "page_id bigint, url string, html string"


def test_pages_round_trip_as_responses_or_revisits_of_lowest_id(
    spark, tmp_path, as_if_large
):
    rng = random.Random(1)
    # The last body deliberately mimics a WARC record boundary.
    bodies = [
        *EDGE_CASE_TEXTS,
        generate_text(rng, 300_000),
        "\r\n\r\nWARC/1.1\r\nContent-Length: 5\r\n\r\n",
    ]
    pages = [
        (100 - n, f"http://a.example/{n}", html)
        for n, html in enumerate(bodies * 2 + ["<p>same</p>"] * 40)
    ]
    pages += [
        pages[-1],
        (None, None, "<p>same</p>"),
        (None, "", "alone"),
        (-1, "http://a.example/ü\r\nX: y", "odd"),
    ]
    result = queries.archived_pages(
        spark,
        data_dir(tmp_path, pages=make_df(spark, pages, PAGES_SCHEMA, clashing=True)),
    )

    expected = Counter()
    for page_id, _, html in pages:
        payload = (html or "").encode()
        canonical_id = min(
            (
                other_id
                for other_id, _, other_html in pages
                if other_id is not None and (other_html or "") == (html or "")
            ),
            default=None,
        )
        type_and_ref = (
            ("response", None) if canonical_id == page_id else ("revisit", canonical_id)
        )
        expected[
            page_id,
            len(payload),
            base64.b32encode(hashlib.sha1(payload).digest()).decode(),
            *type_and_ref,
        ] += 1
    rows = result.collect()
    assert Counter(tuple(row)[:5] for row in rows) == expected
    assert {row.url for row in rows if row.page_id in (None, -1)} == {
        "about:blank",
        "http://a.example/%C3%BC%0D%0AX:%20y",
    }


def test_record_decompresses_from_its_frame_and_archive_dictionary(spark, tmp_path):
    rng = random.Random(2)
    template = f"<html><nav>{generate_text(rng, 200)}</nav><p>{{}}</p></html>"
    bodies = [template.format(generate_text(rng, 30)) for _ in range(900)]
    pages = make_df(
        spark,
        [(n, f"http://a.example/{n}", html) for n, html in enumerate(bodies)],
        PAGES_SCHEMA,
    )
    write_archives(pages, str(tmp_path / "warc"), archive_bytes=60_000)
    records = read_archives(spark, str(tmp_path / "warc")).collect()

    assert {record.page_id: record.payload.decode() for record in records} == dict(
        enumerate(bodies)
    )
    assert len({record.archive for record in records}) > 3
    size_with_dict = size_without_dict = 0
    for record in records:
        content = Path(urlparse(record.archive).path).read_bytes()
        magic, dict_size = struct.unpack_from("<II", content)
        dictionary = zstandard.ZstdCompressionDict(
            zstandard.decompress(content[8 : 8 + dict_size])
        )
        frame = content[record.offset : record.offset + record.frame_bytes]
        decompressed = zstandard.ZstdDecompressor(dictionary).decompress(frame)
        assert (
            magic == 0x184D2A5D
            and zstandard.get_frame_parameters(frame).dict_id
            == dictionary.dict_id()
            != 0
        )
        assert decompressed.startswith(b"WARC/1.1\r\n") and decompressed.endswith(
            record.payload + b"\r\n\r\n"
        )
        size_with_dict = size_with_dict + len(frame)
        size_without_dict = size_without_dict + len(zstandard.compress(decompressed))
    assert size_with_dict < size_without_dict / 2


def test_rejects_truncated_archive_and_existing_output_dir(spark, tmp_path):
    pages = make_df(spark, [(1, "http://a.example/", "some text")], PAGES_SCHEMA)
    write_archives(pages, str(tmp_path / "whole"))
    with pytest.raises(FileExistsError):
        write_archives(pages, str(tmp_path / "whole"))
    (archive,) = (tmp_path / "whole").glob("*.warc.zst")
    # Deliberately truncate a copy of the archive.
    (tmp_path / "cut").mkdir()
    (tmp_path / "cut" / archive.name).write_bytes(archive.read_bytes()[:-12])
    with pytest.raises(PythonException, match="cut off"):
        read_archives(spark, str(tmp_path / "cut")).collect()


def test_small_payloads_can_skip_dedup_and_empty_input_writes_no_archives(
    spark, tmp_path
):
    pages = [(1, "u", "ab"), (2, "u", "ab"), (3, "u", "abc"), (4, "u", "abc")]
    write_archives(
        make_df(spark, pages, PAGES_SCHEMA),
        str(tmp_path / "some"),
        revisit_from_bytes=3,
    )
    records = read_archives(spark, str(tmp_path / "some"))
    assert collect_sorted_values(records, "page_id", "refers_to") == [
        (1, None),
        (2, None),
        (3, None),
        (4, 3),
    ]
    write_archives(make_df(spark, [], PAGES_SCHEMA), str(tmp_path / "none"))
    assert read_archives(spark, str(tmp_path / "none")).count() == 0
    assert not list((tmp_path / "none").glob("*.warc.zst"))


def test_cli_writes_archives_and_manifest(spark, data_root, tmp_path):
    main(["archived_pages", str(data_root / "sf0.001"), str(tmp_path)])
    pages = spark.read.parquet(str(data_root / "sf0.001" / "pages.parquet"))
    manifest = spark.read.parquet(str(tmp_path / "archived_pages.parquet"))
    assert collect_sorted_values(manifest, "page_id", "url") == collect_sorted_values(
        pages, "page_id", "url"
    )
    assert list((tmp_path / "archives").glob("*.warc.zst"))
