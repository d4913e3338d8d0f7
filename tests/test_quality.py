"""Tests for duplicate listing detection across title lengths."""

import random
from datetime import date
from itertools import combinations

from filmloom.quality.duplicates import find_duplicate_listings
from tests.support import make_catalog_df, collect_sorted_values


def within_one_edit(title_a: str, title_b: str) -> bool:
    shorter, longer = sorted((title_a, title_b), key=len)
    prefix_length = next(
        (i for i, (a, b) in enumerate(zip(shorter, longer)) if a != b), len(shorter)
    )
    return (
        longer[prefix_length + 1 :]
        == shorter[prefix_length + (len(shorter) == len(longer)) :]
    )


def test_finds_duplicates_within_one_edit_at_any_position_and_title_length(spark):
    rng = random.Random(9)
    titles = []
    for length in (2, 63, 64, 65, 66, 128, 129, 193, 3000):
        title = "".join(rng.choices("abcéルz7", k=length))
        titles.append(title)
        for pos in {0, 1, 2, length // 2, length - 1, length}:
            titles += [
                title[:pos] + "q" + title[pos:],
                title[:pos] + "x" + title[pos + 1 :],
                title[:pos] + title[pos + 1 :],
            ]
    expected = [
        (id_a, id_b, int(title_a != title_b))
        for (id_a, title_a), (id_b, title_b) in combinations(enumerate(titles, 1), 2)
        if within_one_edit(title_a, title_b)
    ]
    films = [
        {"title": title, "director": "Ada Reel", "release_date": date(2020, 1, 1)}
        for title in titles
    ]
    assert (
        collect_sorted_values(
            find_duplicate_listings(make_catalog_df(spark, films)),
            "id_a",
            "id_b",
            "title_edits",
        )
        == expected
    )
