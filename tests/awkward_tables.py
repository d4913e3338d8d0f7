"""Small random tables with frequent edge cases: nulls, NaN, ties, duplicates and skewed keys.

All names, titles and documents are synthetic, and malformed values are intentional.
"""

import csv
import io
import json
import math
import random
from datetime import date, datetime, timedelta

from filmloom import schemas

START_TIME = datetime(2025, 3, 9, 1, 30)

PEOPLE = [
    *(
        "Torvin Quellmark",
        "TORVIN QUELLMARK",
        "Ysmera Vrañik",
        "YSMERA VRAÑIK",
        "Ysmera Vran\N{COMBINING TILDE}ik",
    ),
    *(
        "Caspel O'Dravenne",
        " Caspel O'Dravenne\xa0",
        "Brel Niño",
        "Gül Ammer",
        "",
        "\t",
        "ルカ",
        'Ed "Q" Back\\slash',
    ),
    *(f"Person {number}" for number in range(12)),
]
GENRES = [
    "Drama",
    "Drama",
    "Romance",
    "Crime",
    "Action",
    "Science Fiction",
    " Action\xa0",
    "drama",
    "",
    "(all)",
]
TITLES = [
    *(
        "Salt Road",
        "salt road!",
        "Salt Roads",
        "Salt Toad",
        "Sált Road",
        "Alt Road",
        "NA",
        "None",
        "",
        " ",
        "A",
        "B",
    ),
    *(
        '"Quoted", he said',
        "Two\r\nlines",
        "Ends in CR\r",
        "=== A HEADING ===",
        "🎞🌙" * 12,
        "𐐀lt Road",
        "#1\\",
    ),
]
FRANCHISES = ["Road Saga", "Road Saga", "road saga", "", " ", "B"]
AMOUNTS = [0, 1, 2_500_000, 90_000_000]
TEXT_SAMPLES = [
    "A long road.",
    "N/A",
    " N/A ",
    "No Data",
    "Unknown",
    "unknown",
    "",
    "\N{EM SPACE}\t",
    'One, "two",\n\nthree',
]
EDGE_CASE_NUMBERS = [
    "0",
    "-0",
    " 0.0 ",
    "NaN",
    "3d",
    "1,000",
    "1e999",
    "",
    "+.5",
    "1e3",
    "-5",
    "7.",
    "٣",
    "1\n",
]
EDGE_CASE_DATES = [
    "2020-2-29",
    "2021-02-29",
    "2020",
    "0000-01-01",
    " 2020-01-01",
    "1500-1-1",
    "2020-01-01T00:00:00",
    "",
]
SEARCH_PATTERNS = {
    "genre": ["drama", "^Action$", "crime|romance", "", None, "(unclosed"],
    "person": ["quellmark", "VRAÑIK", "[ñü]", r"person 1\d?", "", None, None, None],
}


class _RowFactory(random.Random):
    def maybe(self, value: object, null_rate: float = 0.12) -> object:
        return None if self.random() < null_rate else value

    def some(self, pool: list, max_size: int) -> list:
        """Sample up to `max_size` values with replacement, weighted towards the start of the pool."""
        return self.choices(
            pool,
            [1 / (rank + 2) for rank in range(len(pool))],
            k=self.randint(0, max_size),
        )

    def film_id(self) -> int:
        return 7 if self.random() < 0.33 else self.randint(-3, 260)

    def moment(self) -> datetime:
        return START_TIME + timedelta(
            days=self.choice([0, 0, 0, 1, 9]), seconds=30 * self.randint(0, 200)
        )

    def figure(self, *typical_values: float) -> float | None:
        return self.maybe(
            self.choice(
                [
                    *typical_values,
                    *typical_values,
                    round(self.uniform(0, 2 * max(typical_values)), 3),
                    0.0,
                    -0.5,
                    math.nan,
                ]
            )
        )

    def joined(self, pool: list[str], max_size: int) -> str | None:
        return self.maybe("|".join(self.some(pool, max_size)))

    def catalog_row(self, film_id: int) -> dict:
        base_date = date(self.choice([1969, 1994, 1995, 1999, 2021]), 12, 1)
        release_date = base_date + timedelta(days=self.choice([0, 0, 1, 31, 32, 63]))
        return {
            "id": film_id,
            "title": self.choice(TITLES),
            "release_date": self.maybe(release_date),
            "genres": self.joined(GENRES, 6),
            "belongs_to_collection": self.maybe(self.choice(FRANCHISES), 0.4),
            "budget_musd": self.figure(10.0, 9.99, 40.0, 1e-6),
            "revenue_musd": self.figure(10.0, 120.5, 33.333333),
            "production_companies": self.joined(
                ["Big Studio", "Small & Co", " Big Studio", ""], 3
            ),
            "production_countries": self.joined(
                ["Morholia", "Pelnulia", "(unknown)", ""], 2
            ),
            "vote_count": self.maybe(self.choice([0, 9, 10, 100, 5000, -1])),
            "vote_average": self.figure(6.5, 7.125, 9.0),
            "popularity": self.figure(1.5, 40.25),
            "runtime": self.figure(90.0, 121.0),
            "cast_names": self.joined(PEOPLE, 9),
            "director": self.joined(PEOPLE[5:], 2),
            **{
                name: self.maybe(self.choice(TEXT_SAMPLES))
                for name in ("overview", "tagline", "spoken_languages")
            },
            **{
                name: self.maybe(self.randint(0, 6))
                for name in ("cast_size", "crew_size")
            },
            "origin_country": self.maybe(self.choice(["['XA']", *TITLES])),
        }

    def details(self, film_id: int | None) -> dict:
        def make_items(**fields: list) -> list:
            candidates = (
                {key: self.maybe(self.choice(pool)) for key, pool in fields.items()}
                for _ in range(3)
            )
            return [self.maybe(item) for item in candidates][: self.randint(0, 3)]

        names = [
            "None the Wiser, True & False",
            "O'Hara's \"Big\" Films",
            "Back\\xa0slant",
            "Zero\N{ZWSP}\xa0",
            "",
        ]
        document = {
            "id": film_id,
            "title": self.choice(TITLES),
            "status": self.choice(["Released"] * 8 + ["released", "Planned"]),
            "release_date": self.choice(
                ["1994-05-01", "1995-06-02", "2021-01-01", self.choice(EDGE_CASE_DATES)]
            ),
            "belongs_to_collection": self.choice(
                [{"id": 1, "name": self.choice(names)}, {"id": 2}, None]
            ),
            "genres": make_items(id=[1, 2], name=GENRES),
            "production_companies": make_items(
                id=[1, 1, 2, 3],
                name=names,
                logo_path=["/a.png", ""],
                origin_country=["XA"],
            ),
            "production_countries": make_items(name=["Île d'Orvesk", ""]),
            "spoken_languages": make_items(
                name=["ルカ", ""], english_name=["Balithish", ""]
            ),
            "origin_country": self.some(["XA"], 1),
            "adult": False,
            **{
                name: self.choice(AMOUNTS)
                for name in ("budget", "revenue", "runtime", "vote_count")
            },
            **{
                name: self.choice([0, 6.5, 7, 8.25])
                for name in ("popularity", "vote_average")
            },
            **{name: self.choice(TEXT_SAMPLES) for name in ("overview", "tagline")},
        }
        missing_rate = self.choice([0.03, 0.03, 0.3])
        return {
            key: self.maybe(value, missing_rate)
            for key, value in document.items()
            if self.random() > missing_rate
        }

    def members(self, *fields: str) -> list | None:
        pools = {
            "name": PEOPLE,
            "job": ["Director", "Director", "director", "Art Director"],
            "role_name": TITLES,
        }
        base_id = self.randint(0, 150)
        entries = (
            {
                "id": self.maybe(
                    self.choice(
                        [
                            base_id,
                            base_id + 1,
                            base_id + 2,
                            0 if base_id % 3 == 0 else -base_id,
                        ]
                    )
                )
            }
            | {field: self.maybe(self.choice(pools[field])) for field in fields}
            for _ in range(self.randint(0, 7))
        )
        return self.maybe([self.maybe(entry, 0.05) for entry in entries])

    def raw_row(self) -> dict:
        film = self.details(self.film_id()) | {
            "cast_names": self.joined(PEOPLE, 5),
            "director": self.joined(PEOPLE, 2),
        }
        row = {
            name: None if film.get(name) is None else str(film[name])
            for name in schemas.RAW_COLUMNS
        }
        row["id"] = self.choice(
            [row["id"]] * 6
            + [f"{row['id']}.0", f" {row['id']} ", f"{row['id']}.5", "1e2"]
        )
        row[
            self.choice(["budget", "revenue", "runtime", "vote_count", "cast_size"])
        ] = self.choice(EDGE_CASE_NUMBERS)
        corrupt_column = self.choice(
            ["genres", "belongs_to_collection", "production_companies", "homepage"]
        )
        text = row[corrupt_column] or ""
        first_item = text[1:-1].split("}, ")[0] + "}"
        row[corrupt_column] = self.choice(
            [text[:-1], f"{text}]", f"[3, 'x', {text}]", first_item, "nan"]
        )
        return row

    def calls(self, request: dict) -> list[dict]:
        responses = []
        for endpoint in ("details", "credits", "images"):
            for attempt in self.sample(
                range(6), self.randint(0, 5 if endpoint != "images" else 1)
            ):
                document = self.details(request["film_id"]) | self.choice(
                    [{}, {"age_label": None}, {"Title": "x"}]
                )
                if endpoint != "details":
                    document = {
                        "cast": self.members("name"),
                        "crew": self.members("name", "job"),
                    }
                body = json.dumps(
                    document,
                    indent=self.choice([None, 1]),
                    ensure_ascii=self.random() < 0.5,
                )
                invalid_bodies = [
                    body[:-1],
                    f"{body}x",
                    body * 2,
                    f"[{body}]",
                    "{'id': 1}",
                    "null",
                    "",
                    "{}",
                    None,
                ]
                response = {
                    "endpoint": endpoint,
                    "attempt": attempt,
                    "sent_at": self.moment()
                    + timedelta(microseconds=self.choice([0, 0, 1])),
                    "elapsed_ms": self.maybe(self.randint(1, 999)),
                    "status_code": self.choice([200] * 7 + [404, 401, 429, 503, None]),
                    "body": self.choice(
                        [body, body, body, self.choice(invalid_bodies)]
                    ),
                }
                responses += [request | response] * self.choice([1, 1, 1, 3])
        return responses

    def csv_file(self, file_id: int, columns: list[str], rows: list[dict]) -> dict:
        header = [
            name
            for name in columns
            if self.random() > (0.4 if name == "status" else 0.05)
        ]
        header += self.sample(
            ["age_label", "Title", "a.b", "record_no", "two\nlines"], self.randint(0, 2)
        )
        self.shuffle(header)
        lines = []
        for fields in [
            header,
            *(
                [row.get(name, self.choice(["x", "NA"])) for name in header]
                for row in rows
            ),
        ]:
            line = io.StringIO()
            csv.writer(
                line, quoting=self.choice([csv.QUOTE_MINIMAL, csv.QUOTE_ALL])
            ).writerow(fields)
            lines.append(line.getvalue().removesuffix("\r\n"))
        line_ending = self.choice(["\n", "\r\n"])
        return {
            "file_id": file_id,
            "file_text": line_ending.join(lines) + self.choice([line_ending, ""]),
        }

    def search(self, search_id: int) -> dict:
        return {
            "search_id": search_id,
            "genre_patterns": self.maybe(self.some(SEARCH_PATTERNS["genre"], 2)),
            "cast_pattern": self.choice(SEARCH_PATTERNS["person"]),
            "director_pattern": self.choice([None, None, "dravenne", ""]),
            "min_rating": self.choice([None, None, 0.0, 7.0, math.nan]),
            "sort_by": self.choice(
                [
                    None,
                    "title",
                    "release_date",
                    "vote_count",
                    "runtime",
                    "id",
                    "TITLE",
                    "",
                ]
            ),
            "sort_ascending": self.choice([None, True, False]),
        }


def make_edge_case_tables(seed: int) -> dict[str, list[dict]]:
    """Generate rows for all eight tables, keyed by table name."""
    factory = _RowFactory(seed)
    requests = [
        {
            "request_id": n,
            "film_id": factory.maybe(factory.film_id()),
            "queued_at": START_TIME,
        }
        for n in range(-2, 150)
    ]
    responses = [
        response for request in requests for response in factory.calls(request)
    ]
    raw_rows = [
        factory.raw_row() | {"row_id": n, "fetched_at": factory.moment()}
        for n in range(-5, 400)
    ]
    documents = {
        (factory.film_id(), factory.moment()): (
            factory.members("name", "role_name"),
            factory.members("name", "job"),
        )
        for _ in range(220)
    }
    credits = [
        dict(zip(schemas.TABLE_SCHEMAS["film_credits"], (*key, *cast_and_crew)))
        for key, cast_and_crew in documents.items()
    ]
    rows_per_file = {-2: 9, 1: 0, 2: 30, 10: 1, 11: 25, 300: 20}
    return {
        "fetch_requests": requests[:-5],
        "api_responses": factory.sample(responses, len(responses)),
        "raw_films": factory.sample(raw_rows, len(raw_rows)),
        "film_catalog": [
            factory.catalog_row(film_id)
            for film_id in factory.sample(range(-3, 200), 190)
        ],
        "film_credits": credits + credits[:30],
        "raw_csv_files": [
            factory.csv_file(
                n,
                list(schemas.RAW_COLUMNS),
                [factory.raw_row() for _ in range(row_count)],
            )
            for n, row_count in rows_per_file.items()
        ],
        "catalog_csv_files": [
            factory.csv_file(
                n,
                list(schemas.CATALOG_SCHEMA),
                [factory.catalog_row(factory.film_id()) for _ in range(row_count)],
            )
            for n, row_count in rows_per_file.items()
        ],
        "saved_searches": [
            factory.search(search_id) for search_id in (*range(-1, 24), 2**40)
        ],
    }
