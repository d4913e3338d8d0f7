"""Tests for cleaning tables with non-standard schemas and upserting into the stored catalog."""

import logging
from datetime import date

import pyarrow.parquet as pq
import pytest

from filmloom import schemas
from filmloom.cleaning import jobs, merging, rules
from filmloom.cleaning.nested import NESTED_COLUMNS
from filmloom.ingest.services import load_recorded_run
from filmloom.plans.runs import fetch_and_clean
from filmloom.quality.validation import find_rule_violations
from filmloom.sources.csv_tables import nested_to_json
from filmloom.sources.saved_files import MISSING_TOKENS
from tests.support import (
    assert_same_rows,
    make_catalog_df,
    collect_rows,
    table,
    collect_sorted_values,
)

# Together with an ID and a title, these fields give a row exactly the ten required non-null values.
MINIMAL_VALID_FIELDS = {
    **dict.fromkeys(["budget", "revenue", "runtime", "popularity"], "5"),
    **{
        "status": "Released",
        "vote_count": "0",
        "poster_path": "",
        "director": "Ada Reel",
    },
}


def make_raw_films_df(spark, *films):
    return table(
        spark,
        "raw_films",
        (
            {"row_id": n, "title": "T", **MINIMAL_VALID_FIELDS, **film}
            for n, film in enumerate(films)
        ),
    )


def test_deduplicates_before_validation_and_reports_rejection_reasons(spark):
    raw = make_raw_films_df(
        spark,
        *(
            {"id": "1", "title": None},
            {"id": "1.0"},
            {"id": "2", "title": ""},
            {"id": "3", "budget": "0"},
        ),
        *({"id": "4", "status": "released"}, {"id": "5.5"}),
    )
    assert collect_sorted_values(rules.clean(raw), "id") == [(2,)]
    assert collect_sorted_values(rules.clean(raw, min_filled=9), "id") == [(2,), (3,)]
    assert collect_sorted_values(
        rules.get_rejected_rows(raw), "row_id", "reason", "raw.id"
    ) == [
        (0, "missing_title", "1"),
        (1, "duplicate", "1.0"),
        (3, "too_sparse", "3"),
        (4, "not_released", "4"),
        (5, "missing_id", "5.5"),
    ]


def test_skips_missing_columns_and_appends_unknown_columns(spark, tmp_path, caplog):
    schema = "`age.label` string, seq int, budget int, genres array<struct<name:string>>, release_date date, id double"
    rows = [
        ("12+", 2, 5, [("Drama",)], None, 1.0),
        ("6+", 1, 2_500_000, [("War",), None], date(2020, 1, 2), 1.0),
    ]
    with caplog.at_level(logging.INFO, "filmloom"):
        catalog = jobs.clean_and_save(
            spark.createDataFrame(rows, schema),
            str(tmp_path),
            min_filled=5,
            order=["seq"],
        )
    assert catalog.columns == [
        "id",
        "release_date",
        "genres",
        "budget_musd",
        "age.label",
    ]
    assert catalog.collect() == [(1, date(2020, 1, 2), "War", 2.5, "6+")]
    assert (
        "'rows_in': 2" in caplog.text
        and "'removed_duplicate_or_invalid': 1" in caplog.text
    )


def test_skips_deduplication_without_id_column(spark):
    raw = spark.createDataFrame([("Same",), ("Same",), (None,)], "title string")
    assert collect_sorted_values(rules.clean(raw, min_filled=1)) == [
        ("Same",),
        ("Same",),
    ]


def test_recleaning_saved_raw_table_reproduces_catalog(spark, data_root, tmp_path):
    _, original = fetch_and_clean(
        *load_recorded_run(spark, str(data_root / "sf0.01")), str(tmp_path)
    )
    recleaned = jobs.reclean(
        spark, str(tmp_path / "raw"), str(tmp_path / "again"), order_column="request_id"
    )
    # Values matching a missing-value token become null in a CSV round trip; names in nested columns are preserved.
    expected = [
        film
        | {
            name: None
            for name, value in film.items()
            if value in MISSING_TOKENS and name not in NESTED_COLUMNS
        }
        for film in collect_rows(nested_to_json(original))
        if film["title"] not in MISSING_TOKENS
    ]
    assert recleaned.columns == list(schemas.CATALOG_SCHEMA)
    assert_same_rows(collect_rows(recleaned), expected)


def test_recleaning_saves_unknown_columns_last(spark, tmp_path):
    (tmp_path / "raw_1.csv").write_text("age_label,id,Title,title\n6+,1,other,Kept\n")
    catalog = jobs.reclean(
        spark, str(tmp_path / "raw_1.csv"), str(tmp_path / "out"), min_filled=4
    )
    (csv_path,) = (tmp_path / "out" / "clean").glob("*.csv")
    assert csv_path.read_text().splitlines()[0] == ",".join(
        [*schemas.CATALOG_SCHEMA, "Title_", "age_label"]
    )
    assert collect_sorted_values(catalog, "title", "Title_", "age_label") == [
        ("Kept", "other", "6+")
    ]


def test_upsert_is_idempotent_and_atomic(spark, tmp_path, monkeypatch):
    output_dir = str(tmp_path)
    target = make_catalog_df(spark, [{"tagline": "old"}, {"tagline": "stays"}])
    batch = make_raw_films_df(spark, {"id": "1"}, {"id": "3"})
    with monkeypatch.context() as patch, pytest.raises(
        ValueError, match=r"unique.*\[1\]"
    ):
        patch.setattr(
            merging,
            "changed_rows",
            lambda old, new: old.select(*schemas.CATALOG_SCHEMA).unionByName(new),
        )
        merging.upsert(batch, output_dir, target)
    assert collect_sorted_values(
        merging.get_catalog_table(spark, output_dir).read(), "id", "tagline"
    ) == [(1, "old"), (2, "stays")]

    first_result = merging.upsert(batch, output_dir, target)
    expected = [(1, None, "updated"), (2, "stays", "kept"), (3, None, "inserted")]
    assert collect_sorted_values(first_result, "id", "tagline", "action") == expected
    assert collect_sorted_values(
        merging.upsert(batch, output_dir), *schemas.CATALOG_SCHEMA
    ) == collect_sorted_values(first_result, *schemas.CATALOG_SCHEMA)


def test_single_film_upsert_writes_one_row(spark, tmp_path):
    for film_id in ("7", "900"):
        merged = merging.upsert(
            make_raw_films_df(spark, {"id": film_id}),
            str(tmp_path),
            make_catalog_df(spark, [{}] * 500),
        )
    assert collect_sorted_values(merged.groupBy("action").count()) == [
        ("inserted", 1),
        ("kept", 500),
    ]
    assert (
        sum(pq.read_metadata(file).num_rows for file in tmp_path.rglob("*.parquet"))
        == 500 + 2
    )


def test_upsert_into_empty_catalog(spark, tmp_path):
    assert collect_sorted_values(
        merging.upsert(make_raw_films_df(spark, {"id": "1"}), str(tmp_path)),
        "id",
        "action",
    ) == [(1, "inserted")]


def test_validation_reports_all_schema_mismatches(spark):
    catalog = make_catalog_df(spark, [])
    with pytest.raises(
        ValueError, match="tagline is missing; runtime is bigint instead of double"
    ):
        find_rule_violations(catalog.drop("tagline").withColumn("runtime", catalog.id))
