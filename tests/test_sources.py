"""Tests for CSV I/O, sectioned reports, versioned tables and scratch space."""

import csv
import random
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from pyspark.errors import SparkRuntimeException

from filmloom import schemas, workspace
from filmloom.location import ManagedFolder
from filmloom.session import settings
from filmloom.sources import saved_files
from filmloom.sources.archives import extract_archive_files
from filmloom.sources.csv_records import fields, read_records
from filmloom.sources.csv_tables import write_csv
from filmloom.sources.report_file import read_report, write_report
from filmloom.sources.versioned import VersionedTable
from tests.support import make_catalog_df, table, collect_sorted_values

CSV_EDGE_CASES = [
    "plain",
    " padded ",
    "a,b",
    '"',
    'say "hi"',
    "a\nb",
    "a\r\nb",
    "ends\r",
    '"\n"\n\n,',
    "back\\",
    '\\"',
    "ルカ🎞",
]


def read_csv_rows(file: Path) -> list[list[str]]:
    with file.open(newline="", encoding="utf-8") as stream:
        return list(csv.reader(stream))


def test_write_csv_produces_standard_csv_and_overwrites_previous_output(
    spark, tmp_path
):
    unrelated_file = tmp_path / "notes.txt"
    unrelated_file.write_text("keep me")
    films_df = make_catalog_df(
        spark, [{"title": title, "budget_musd": 0.1 + 0.2} for title in CSV_EDGE_CASES]
    ).repartition(3)
    write_csv(films_df, str(tmp_path), "films")
    parsed_files = [
        read_csv_rows(file)
        for file in Path(write_csv(films_df, str(tmp_path), "films")).glob("*.csv")
    ]

    assert all(header == list(schemas.CATALOG_SCHEMA) for header, *_ in parsed_files)
    records = [
        dict(zip(header, record)) for header, *body in parsed_files for record in body
    ]
    assert sorted(record["title"] for record in records) == sorted(CSV_EDGE_CASES)
    assert {
        (float(record["budget_musd"]), record["tagline"]) for record in records
    } == {(0.1 + 0.2, "")}
    assert unrelated_file.read_text() == "keep me"


def test_write_csv_does_not_overwrite_directory_with_unrelated_files(spark, tmp_path):
    unrelated_file = tmp_path / "raw" / "films.csv"
    unrelated_file.parent.mkdir()
    unrelated_file.write_text("id\n1\n")
    with pytest.raises(FileExistsError, match="films.csv"):
        write_csv(spark.range(1), str(tmp_path), "raw")
    assert unrelated_file.exists()


def test_archive_extraction_preserves_file_contents(spark, tmp_path):
    contents_by_id = {-1: "", 2: "id\r\n1", 30: 'title\n"é\r\n"\n'}
    archive_df = table(
        spark,
        "raw_csv_files",
        [{"file_id": n, "file_text": text} for n, text in contents_by_id.items()],
    )
    output_dir = Path(extract_archive_files(archive_df, str(tmp_path / "with space é")))
    assert {
        int(file.stem.split("_")[1]): file.read_bytes().decode()
        for file in output_dir.iterdir()
    } == contents_by_id


@pytest.mark.parametrize(
    "large_file_bytes", [10**9, 2000], ids=["whole files", "large files split by lines"]
)
def test_read_records_matches_csv_module(spark, tmp_path, large_file_bytes):
    rng = random.Random(5)
    expected = []
    for name, line_ending, num_records in [
        ("a.csv", "\r\n", 400),
        ("b.csv", "\n", 300),
        ("c.csv", "\n", 2),
    ]:
        records = [
            ["x", "y\nz", "last"],
            *(rng.choices(CSV_EDGE_CASES, k=3) for _ in range(num_records)),
        ]
        with (tmp_path / name).open("w", newline="", encoding="utf-8-sig") as stream:
            csv.writer(stream, lineterminator=line_ending).writerows(records)
        expected += [
            (name, record_no, record, records[0])
            for record_no, record in enumerate(records)
        ]

    with settings(
        spark,
        {
            "spark.sql.files.maxPartitionBytes": "700",
            "spark.sql.files.openCostInBytes": "1",
        },
    ):
        records_df = read_records(spark, str(tmp_path), large_file_bytes).withColumn(
            "fields", fields("record")
        )
        rows = collect_sorted_values(
            records_df, "file_path", "record_no", "fields", "header"
        )
    assert [(Path(path).name, *rest) for path, *rest in rows] == expected


@pytest.mark.parametrize(
    "large_file_bytes", [10**9, 0], ids=["whole files", "large files split by lines"]
)
def test_mixed_line_endings_and_malformed_quotes_are_handled_regardless_of_file_size(
    spark, tmp_path, large_file_bytes
):
    (tmp_path / "odd.csv").write_bytes(b'a\rb\r\r\n\n"",""""\r')
    records_df = read_records(spark, str(tmp_path / "odd.csv"), large_file_bytes)
    assert collect_sorted_values(records_df, "record_no", "record") == [
        (0, "a\rb\r"),
        (1, ""),
        (2, '"",""""'),
    ]
    # These records are intentionally malformed.
    for name, malformed_text in {
        "stray.csv": '1,5" x\n2,y\n3,6" z',
        "open.csv": '1,"never closed\n2,y',
    }.items():
        (tmp_path / name).write_text(f"id,title\n{malformed_text}\n")
        with pytest.raises(
            SparkRuntimeException, match=f"quote in record 1 of .*{name}"
        ):
            read_records(spark, str(tmp_path / name), large_file_bytes).count()


def test_extracting_smaller_archive_to_same_directory_does_not_load_stale_files(
    spark, tmp_path
):
    for file_ids in ([1, 2], [2]):
        archive_df = table(
            spark,
            "raw_csv_files",
            [{"file_id": n, "file_text": f"id\n{n}\n"} for n in file_ids],
        )
        assert collect_sorted_values(
            saved_files.load_raw(
                spark, extract_archive_files(archive_df, str(tmp_path))
            ),
            "file_id",
        ) == list(zip(file_ids))


def test_header_aliases_are_opt_in(spark, tmp_path):
    (tmp_path / "1.csv").write_text("id,cast\n1,Abe\n")
    (tmp_path / "2.csv").write_text("id,cast,cast_names\n2,Other,Bo\n")
    for aliases, expected_cast in [(None, None), ({"cast": "cast_names"}, "Abe")]:
        catalog_df = saved_files.load_catalog(spark, str(tmp_path), aliases)
        assert collect_sorted_values(catalog_df, "id", "cast_names") == [
            (1, expected_cast),
            (2, "Bo"),
        ]


def test_loads_single_file_with_blank_lines_and_missing_fields(spark, tmp_path):
    file = tmp_path / "films.csv"
    file.write_text("title,id,vote_count\nNA,1,12.0\n\nShort,2\n")
    catalog_df = saved_files.load_catalog(spark, str(file))
    assert collect_sorted_values(catalog_df, "id", "title", "vote_count") == [
        (1, None, 12),
        (2, "Short", None),
    ]


@pytest.mark.parametrize("load", [saved_files.load_raw, saved_files.load_catalog])
def test_missing_input_raises_file_not_found(spark, tmp_path, load):
    with pytest.raises(FileNotFoundError, match="nowhere"):
        load(spark, str(tmp_path / "nowhere"))


def test_report_format_and_round_trip(spark, tmp_path):
    sections = {
        "best": spark.createDataFrame(
            [(2, "b,\nc", None), (1, " a", 1.5)],
            "place int, title string, score double",
        ),
        "nothing": spark.createDataFrame([], "a int, b int"),
        "lookalikes": spark.createDataFrame(
            [("=== BEST ===",), (None,)], "title string"
        ),
        "total": 12,
    }
    write_report(spark, {"earlier": 1}, str(tmp_path), "report")
    path = write_report(spark, sections, str(tmp_path), "report")
    (file,) = Path(path).glob("*.txt")
    assert file.read_text() == (
        '\n=== BEST ===\ntitle,score\n a,1.5\n"b,\nc",\n'
        "\n=== NOTHING ===\na,b\n"
        '\n=== LOOKALIKES ===\ntitle\n"=== BEST ==="\n""\n'
        "\n=== TOTAL ===\n12\n"
    )
    assert collect_sorted_values(read_report(spark, path)) == [
        ("BEST", 0, ["title", "score"]),
        ("BEST", 1, [" a", "1.5"]),
        ("BEST", 2, ["b,\nc", ""]),
        ("LOOKALIKES", 0, ["title"]),
        ("LOOKALIKES", 1, ["=== BEST ==="]),
        ("LOOKALIKES", 2, [""]),
        ("NOTHING", 0, ["a", "b"]),
        ("TOTAL", 1, ["12"]),
    ]


@pytest.mark.parametrize("keys", [["key"], []])
def test_versioned_table_handles_retries_restarts_and_compaction(spark, tmp_path, keys):
    def make_batch(version):
        return spark.range(version, version + 2, numPartitions=1).selectExpr(
            "id AS key", f"{version} AS version"
        )

    def get_expected_rows(num_versions):
        written_rows = [
            (key, version)
            for version in range(num_versions)
            for key in (version, version + 1)
        ]
        return sorted(dict(written_rows).items() if keys else written_rows)

    for versions in ([0, 1, 1], [1, 2, 3, 4, 5, 6]):
        existing_dirs = set(tmp_path.iterdir())
        versioned_table = VersionedTable(spark, str(tmp_path), keys, compact_every=2)
        for version in versions:
            versioned_table.upsert(make_batch(version), version)
            assert collect_sorted_values(versioned_table.read()) == get_expected_rows(
                version + 1
            )
    assert collect_sorted_values(versioned_table.read(before=6)) == get_expected_rows(6)
    assert existing_dirs <= set(tmp_path.iterdir())
    assert not list(tmp_path.glob("000000002-*"))


def test_version_that_fails_validation_is_not_committed(spark, tmp_path):
    def fail_validation(_):
        raise ValueError("refused")

    versioned_table = VersionedTable(spark, str(tmp_path))
    with pytest.raises(FileNotFoundError):
        versioned_table.read()
    versioned_table.replace(spark.range(2), 0)
    with pytest.raises(ValueError, match="refused"):
        versioned_table.replace(spark.range(5), 1, fail_validation)
    assert (versioned_table.latest_version(), versioned_table.read().count()) == (0, 2)


def test_managed_folder_rejects_existing_directory(spark, tmp_path):
    with pytest.raises(FileExistsError):
        ManagedFolder(spark, str(tmp_path))


def test_scratch_space_deletes_only_its_own_tables_on_release_or_exit(spark):
    def exists(df):
        return Path(urlparse(df.inputFiles()[0]).path).exists()

    materialized_df = workspace.materialize(spark.range(1))
    with workspace.ScratchSpace() as scratch:
        first_df = scratch.store(spark.range(2))
        second_df = scratch.store(spark.range(3))
        scratch.release(first_df, materialized_df)
        assert (exists(first_df), exists(second_df)) == (False, True)
    assert (exists(second_df), exists(materialized_df)) == (False, True)


def make_fake_session(master: str, **conf: str) -> SimpleNamespace:
    return SimpleNamespace(
        conf=conf,
        sparkContext=SimpleNamespace(master=master, getCheckpointDir=lambda: None),
    )


def test_shared_folder_on_cluster_requires_configured_checkpoint_dir():
    configured_session = make_fake_session(
        "yarn", **{"spark.checkpoint.dir": "hdfs:///shared/"}
    )
    assert workspace.shared_folder(configured_session) == "hdfs:///shared"
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        workspace.shared_folder(make_fake_session("yarn"))
