"""Test query results and job side outputs against hand-computed values, independently of the reference SQL."""

import csv
import json
from datetime import date, datetime, timedelta

import pytest

from filmloom import schemas
from filmloom.cleaning import merging
from filmloom.cleaning import queries as cleaning
from filmloom.ingest import queries as ingest
from filmloom.plans import queries as plans
from filmloom.plans.migration import migrate_archives
from filmloom.quality import history, spellings
from filmloom.quality import queries as quality
from filmloom.reports import charts, franchises, markets, rankings, returns, summary
from tests.support import make_catalog_df, table, collect_sorted_values, write_data_dir

FETCHED_AT = datetime(2025, 3, 1)


def rows(columns: str, *values: tuple) -> list[dict]:
    return [dict(zip(columns.split(), row)) for row in values]


@pytest.fixture
def catalog(spark):
    films = rows(
        "title release_date genres belongs_to_collection budget_musd revenue_musd vote_average vote_count popularity",
        (
            "A Title of More Than Twenty Letters",
            date(1994, 5, 1),
            "Drama|War",
            "Saga",
            10.0,
            30.0,
            9.0,
            100,
            4.0,
        ),
        ("Two", date(1994, 5, 15), "Drama| War", None, 20.0, 10.0, 8.0, 900, 6.0),
        ("Three", date(1994, 5, 16), "Drama", None, None, 60.0, 1.0, 100, 2.0),
        ("Four", date(2001, 1, 1), None, None, 30.0, 20.0, None, None, None),
    )
    return make_catalog_df(spark, films)


@pytest.fixture
def run(spark, tmp_path):
    """Provide a function that runs a query on the given tables and returns its result and a side-output reader."""

    def run_query(query, **tables):
        result = query(
            spark, str(write_data_dir(tmp_path / "data", **tables)), str(tmp_path)
        )
        return result, lambda name: spark.read.parquet(
            str(tmp_path / f"{name}.parquet")
        )

    return run_query


def test_summary(catalog):
    date_range = "1994-05-01 00:00:00 to 2001-01-01 00:00:00"
    assert collect_sorted_values(summary.summary_statistics(catalog)) == [
        (4, date_range, 120.0, 60.0, 30.0, 20.0, 6.0, 4.0, 3, 1, 3)
    ]


def test_roi_by_genre_and_yearly_box_office(catalog):
    assert collect_sorted_values(returns.roi_by_genre(catalog)) == [
        (1, "Drama", 75.0, 2, False),
        (2, "War", 75.0, 2, False),
    ]
    expected_yearly = [(1994, 15.0, 30.0, 20.0, 40.0), (2001, 30.0, 30.0, 20.0, 20.0)]
    assert collect_sorted_values(markets.yearly_box_office(catalog)) == expected_yearly


def test_chart_labels(catalog):
    assert collect_sorted_values(charts.top_labels(catalog, per_chart=1)) == [
        ("popularity_vs_rating", 1, 2, "Two", 8.0, 6.0),
        ("revenue_vs_budget", 1, 1, "A Title of More Than", 10.0, 30.0),
    ]


def test_ranking_weights_ratings_by_vote_count(catalog):
    ranked = collect_sorted_values(
        rankings.best_rated_per_decade(catalog),
        "decade",
        "place",
        "id",
        "weighted_rating",
    )
    assert ranked == [
        (1990, 1, 2, pytest.approx(7.8)),
        (1990, 2, 1, 7.5),
        (1990, 3, 3, 3.5),
    ]


def test_release_competition_counts_films_within_14_days(catalog):
    assert collect_sorted_values(markets.release_competition(catalog)) == [
        (1, "Drama", 1, 0, 0.75),
        (1, "War", 1, 0, 0.75),
        (2, "Drama", 2, 0, 0.1),
        (2, "War", 1, 0, 0.25),
        (3, "Drama", 1, 0, 6 / 7),
    ]


def test_compares_sequels_with_previous_installment(spark):
    films = rows(
        "belongs_to_collection release_date cast_names director vote_average revenue_musd",
        ("Saga", date(2003, 1, 1), "Cy", "Eli", 5.0, 15.0),
        ("Saga", date(2001, 1, 1), "Abe|Bo", "Di", 7.0, 10.0),
        ("Saga", date(2002, 1, 1), "Bo|Abe", "Di", 8.0, 20.0),
    )
    expected = [(0, False, 1, -3.0, 0.0), (2, True, 1, 1.0, 1.0)]
    assert (
        collect_sorted_values(
            franchises.sequel_continuity(make_catalog_df(spark, films))
        )
        == expected
    )


def test_merge_impact(spark):
    target = make_catalog_df(
        spark, rows("tagline runtime", ("old", None), ("same", 90.0))
    )
    batch = make_catalog_df(
        spark, rows("tagline runtime", (None, 80.0), ("same", 91.0), ("new film", 1.0))
    )
    impact = merging.compute_merge_impact(target, batch).filter(
        "filled + cleared + altered > 0"
    )
    assert collect_sorted_values(impact) == [
        ("runtime", 2, 1, 0, 1),
        ("tagline", 2, 0, 1, 0),
    ]


def test_trending_films(spark):
    fetches = [
        ("1", 0, "10"),
        ("1", 48, "50"),
        ("2", 24, "35"),
        ("2", 0, "5"),
        ("3", 0, "1"),
        ("3", 23, "999"),
    ]
    raw = [
        dict(
            row_id=n,
            id=film_id,
            fetched_at=FETCHED_AT + timedelta(hours=hours),
            vote_count=votes,
            title="T",
            status="Released",
        )
        for n, (film_id, hours, votes) in enumerate(fetches)
    ]
    expected = [(1, 2, "T", 30, 1.0, 30.0), (2, 1, "T", 40, 2.0, 20.0)]
    assert (
        collect_sorted_values(history.trending_films(table(spark, "raw_films", raw)))
        == expected
    )


def test_name_variants_differ_only_by_case_or_unicode_normalization(spark):
    names = [
        "Niño",
        "Niño",
        "NIÑO",
        "Nin\N{COMBINING TILDE}o",
        "Nino",
        "Ni\N{ZWSP}ño",
        "ルカ",
        "るか",
    ]
    variants = spellings.find_name_variants(
        make_catalog_df(spark, [{"director": name} for name in names])
    )
    assert collect_sorted_values(variants, "name", "usual_name", "usual_count") == [
        (names[2], "Niño", 2),
        (names[3], "Niño", 2),
    ]


CREDITS = rows(
    "film_id fetched_at cast_members crew_members",
    (
        1,
        FETCHED_AT,
        rows("id name", *enumerate(["A", None, "C", "D", "E", "F"])),
        rows("id name job", (0, "a", "Director")),
    ),
    (
        2,
        FETCHED_AT,
        None,
        rows(
            "id name job",
            (0, "A", "director"),
            (7, "G", "Director"),
            (8, "H", "Director"),
        ),
    ),
    (3, FETCHED_AT, [], None),
)


def test_refresh_updates_credits_and_preserves_other_columns(run):
    films = [
        {
            "id": n,
            "title": "T",
            "tagline": "stays",
            "budget_musd": 2.5,
            "director": "Old",
        }
        for n in range(1, 5)
    ]
    result, read_output = run(
        ingest.refresh_catalog_credits, film_catalog=films, film_credits=CREDITS
    )
    assert collect_sorted_values(result, "id", *schemas.CREDIT_COLUMNS) == [
        (1, "A|C|D|E", 6, "a", 1),
        (2, None, 0, "G|H", 3),
        (3, None, 0, None, 0),
        (4, None, None, "Old", None),
    ]
    other_columns = [
        name for name in schemas.CATALOG_SCHEMA if name not in schemas.CREDIT_COLUMNS
    ]
    assert collect_sorted_values(read_output("refreshed_catalog"), *other_columns) == [
        tuple(map(film.get, other_columns)) for film in films
    ]


def test_person_directory(run):
    _, read_output = run(ingest.person_directory, film_credits=CREDITS)
    assert collect_sorted_values(read_output("people"))[:2] == [
        (0, "A", 2, 2, 1, 2, 1),
        (1, None, 0, 1, 1, 0, 0),
    ]


def test_writes_request_queues_and_quarantined_payloads(run):
    calls = rows(
        "request_id film_id endpoint attempt sent_at status_code body",
        (1, 5, "details", 1, FETCHED_AT, 404, ""),
        (2, 6, "details", 1, FETCHED_AT, 200, '{"cut off on purpose'),
    )
    requests = rows("request_id film_id", (1, 5), (2, 6))
    films = rows("id title", (5, "Gone"), (6, "Due"))
    for query in (
        ingest.resume_extract,
        ingest.refetch_plan,
        ingest.parse_detail_payloads,
    ):
        _, read_output = run(
            query, api_responses=calls, fetch_requests=requests, film_catalog=films
        )
    assert collect_sorted_values(read_output("pending_requests")) == [
        (2, 6, "pending", "details", 2, 1)
    ]
    assert collect_sorted_values(
        read_output("refetch_requests"), "request_id", "film_id"
    ) == [(1, 6)]
    assert collect_sorted_values(
        read_output("quarantined_payloads"), "request_id", "body"
    ) == [(2, calls[1]["body"])]


def test_writes_quarantined_rows_and_film_company_bridge_table(run):
    companies = "[{'id': 3, 'name': 'Co'}, {'id': 4}]"
    columns = "row_id fetched_at id production_companies homepage"
    raw = rows(
        columns,
        (1, FETCHED_AT, "7.0", companies, "a"),
        (2, FETCHED_AT, "7", companies, "b"),
    )
    for query in (cleaning.quarantine_rejected_rows, cleaning.company_directory):
        _, read_output = run(query, raw_films=raw)
    quarantined = collect_sorted_values(
        read_output("quarantined_rows"), "row_id", "reason", "raw.id", "raw.homepage"
    )
    assert quarantined == [(1, "missing_title", "7.0", "a"), (2, "duplicate", "7", "b")]
    assert collect_sorted_values(read_output("film_companies")) == [(7, 3), (7, 4)]


def test_merges_transitive_duplicates_into_one_film(run):
    films = rows(
        "id title director release_date tagline runtime",
        (4, "Salt Road", "Di", date(2020, 1, 1), None, float("nan")),
        (9, "Salt Toad", "Di", date(2020, 2, 1), "late", 90.0),
        (6, "Malt Toad!", "Di", date(2020, 3, 1), "", None),
        (1, "Malt Toad", "Di", date(2020, 4, 2), None, None),
    )
    merged, read_output = run(quality.merge_duplicate_listings, film_catalog=films)
    expected = [(1, "Malt Toad", None, None, []), (4, "Salt Road", "", 90.0, [6, 9])]
    assert (
        collect_sorted_values(merged, "id", "title", "tagline", "runtime", "merged_ids")
        == expected
    )
    assert collect_sorted_values(read_output("retired_ids")) == [(6, 4), (9, 4)]


def test_new_fields_propagate_to_both_outputs_and_count_toward_completeness(
    run, tmp_path
):
    film = {"id": 1, "title": "T", "status": "Released"}
    new_fields = {"Title": "", "a.b`": [1, {"x": None}], "é\n,": 'say "hi"\r\n'}
    new_fields |= {"": 1.5, "request_id": "12", "Z": {}, "z": False}
    bodies = [
        film | new_fields | {"gone": None, "cast": []},
        film | new_fields,
        film | {"id": 2, "z": "null"},
        {},
    ]
    calls = [(n, "details", 1, 200, json.dumps(body)) for n, body in enumerate(bodies)]
    calls += [(n, "credits", 1, 404) for n in range(4)]
    result, _ = run(
        plans.carry_new_fields,
        api_responses=rows("request_id endpoint attempt status_code body", *calls),
        fetch_requests=rows("request_id", *zip(range(4))),
    )
    assert [
        (*row[:3], json.loads(row[3]), row[4]) for row in collect_sorted_values(result)
    ] == [
        (0, 1, sorted(new_fields), new_fields, True),
        (1, 1, sorted(new_fields), new_fields, False),
        (2, 2, ["z"], {"z": "null"}, False),
        (3, None, [], {}, False),
    ]
    with next((tmp_path / "clean").glob("*.csv")).open(newline="") as csv_file:
        assert next(csv.reader(csv_file)) == [
            *schemas.CATALOG_SCHEMA,
            "_",
            "Title_",
            "Z",
            "a.b`",
            "request_id_",
            "z_",
            "é\n,",
        ]


def test_migration_reconciles_every_cell(spark, tmp_path):
    files = {
        "raw/f_1.csv": "cast,cast_names\nA,\n",
        "catalog/f_1.csv": "id,cast,ID\n7.0,Abe,x\n7.5,NA,\n",
        "catalog/f_2.csv": "title\n",
    }
    for name, text in files.items():
        (tmp_path / name).parent.mkdir(exist_ok=True)
        (tmp_path / name).write_text(text)
    report = migrate_archives(
        spark, str(tmp_path / "raw"), str(tmp_path / "catalog"), str(tmp_path)
    )
    assert collect_sorted_values(report) == [
        ("catalog", 1, "ID", None, 2, 1, 0, 1),
        ("catalog", 1, "cast", "cast_names", 2, 1, 0, 1),
        ("catalog", 1, "id", "id", 2, 0, 1, 1),
        ("catalog", 2, "title", "title", 0, 0, 0, 0),
        ("raw", 1, "cast", None, 1, 0, 0, 1),
        ("raw", 1, "cast_names", "cast_names", 1, 1, 0, 0),
    ]
    migrated = spark.read.parquet(str(tmp_path / "migrated_catalog.parquet"))
    assert collect_sorted_values(migrated, "record_no", "id", "cast_names", "ID_") == [
        (1, 7, "Abe", "x"),
        (2, None, None, None),
    ]
    with pytest.raises(FileNotFoundError, match="nowhere"):
        migrate_archives(
            spark, str(tmp_path / "raw"), str(tmp_path / "nowhere"), str(tmp_path)
        )
