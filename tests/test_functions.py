"""Tests for column expressions, using plain Python as the reference where possible. Malformed inputs are synthetic."""

import ast
import json
import sys
import warnings
from datetime import date

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import HealthCheck, Phase, given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, expr

from filmloom import session
from filmloom.cleaning.nested import flatten_nested
from filmloom.functions import text, values
from filmloom.functions.documents import is_json_object


def evaluate(spark, expression, inputs, data_type=pa.string()) -> list:
    df = spark.createDataFrame(pa.table({"value": pa.array(inputs, data_type)}))
    return [row[0] for row in df.select(expression(col("value"))).collect()]


def assert_expression_results(spark, expression, cases: dict) -> None:
    assert dict(zip(cases, evaluate(spark, expression, list(cases)))) == cases


@pytest.fixture(params=["true", "false"])
def any_ansi_mode(spark, request):
    with session.settings(spark, {"spark.sql.ansi.enabled": request.param}):
        yield


def test_parse_number(spark, any_ansi_mode):
    valid = {" 12 ": 12.0, "1e3": 1000.0, "+.5": 0.5, "7.": 7.0, "-1.25E-2": -0.0125}
    invalid = [
        "abc",
        "NaN",
        "Infinity",
        "1d",
        "1f",
        "1,000",
        "0x10",
        "1e999",
        ".",
        "",
        "1\n",
        "\t1",
        "٣",
        None,
    ]
    assert_expression_results(
        spark, values.parse_number, valid | dict.fromkeys(invalid)
    )


def test_parse_whole_number_preserves_64_bit_precision(spark, any_ansi_mode):
    max_int64 = 2**63 - 1
    valid = {"007": 7, "7.0": 7, " +0.7e1 ": 7, "-0.0": 0, "0e999999": 0}
    valid |= {f"{max_int64}.0": max_int64, f"{-max_int64}": -max_int64}
    invalid = [
        "7.5",
        "0.5",
        "1e-30",
        "7.0000000000000001",
        f"{max_int64 + 1}",
        "1e19",
        "1e999999999",
        "7L",
        "",
        None,
    ]
    valid |= {
        "700e-2": 7,
        "7." + "0" * 60: 7,
        "0." + "0" * 50 + "7e51": 7,
        "0e-400": 0,
        "1e3 ": 1000,
    }
    invalid += ["6.99999999999999999999", "1e-400", "7." + "0" * 60 + "1", "701e-2"]
    assert_expression_results(
        spark, values.parse_whole_number, valid | dict.fromkeys(invalid)
    )


def test_parse_date(spark, any_ansi_mode):
    valid = {
        "2023-1-5": date(2023, 1, 5),
        "2020-02-29": date(2020, 2, 29),
        "1500-01-01": date(1500, 1, 1),
    }
    invalid = [
        "2023-02-30",
        "2023",
        "2023-01",
        "0000-01-01",
        " 2023-01-05",
        "2023-01-05T00:00:00",
        "23-1-5",
        "",
        None,
    ]
    assert_expression_results(spark, values.parse_date, valid | dict.fromkeys(invalid))


def test_rounding_matches_numpy(spark):
    numbers = np.arange(-3000, 9000) / 1000
    assert (
        evaluate(spark, values.two_places, numbers, pa.float64())
        == numbers.round(2).tolist()
    )


def test_precise_sum_avoids_accumulated_rounding_error(spark):
    amounts_df = spark.range(100_001, numPartitions=1).select(
        expr("if(id = 0, 4e9, 0.000001D) AS amount")
    )
    assert amounts_df.agg(values.precise_sum(col("amount"))).first()[0] == 4e9 + 0.1


def test_strip_matches_python(spark):
    spaces = [
        character
        for character in map(chr, range(sys.maxunicode))
        if character.isspace()
    ]
    names = [
        "",
        "a",
        "é",
        "\N{ZWSP}a\x7f",
        *(f"{space}a b" for space in spaces),
        *(f"é{space}" for space in spaces),
    ]
    assert evaluate(spark, text.strip, [*names, None]) == [
        *(name.strip() for name in names),
        None,
    ]


def test_splits_pipe_delimited_names(spark):
    assert_expression_results(
        spark, text.distinct_names, {"B| A\xa0||A|a": ["B", "A", "a"], "": [], None: []}
    )
    assert_expression_results(
        spark, text.stripped_names, {"B| A||": ["B", "A", "", ""], "": [""], None: None}
    )


def test_is_json_object_accepts_only_a_single_valid_object(spark):
    valid = ["{}", ' {"a": [1, {"b": "}"}]}\n', '{"a": null}']
    invalid = [
        '{"a":1',
        '{"a":1}x',
        '{"a":1}{}',
        '{"a":1},{}',
        '{"a":1}]',
        "[{}]",
        "null",
        '""',
        "3",
        "",
        None,
    ]
    nonstandard = [
        "{'a': 1}",
        '{"a": NaN}',
        '{"a": 01}',
        '{"a": 1,}',
        '{"a": "x\ny"}',
        "<html>",
    ]
    assert_expression_results(
        spark,
        is_json_object,
        dict.fromkeys(valid, True) | dict.fromkeys(invalid + nonstandard, False),
    )


def parse_names_with_python(cell: str | None) -> tuple[str | None, str | None]:
    """Parse a Python literal and return its collection name (if a dict) and pipe-delimited names (if a list)."""
    try:
        with warnings.catch_warnings(action="ignore"):
            value = ast.literal_eval(cell)
    except (SyntaxError, ValueError):
        value = None
    items = (
        [item for item in value if isinstance(item, dict)]
        if isinstance(value, list)
        else []
    )
    names = filter(
        None, (item.get("name") or item.get("english_name") for item in items)
    )
    return value.get("name") if isinstance(value, dict) else None, "|".join(
        names
    ) or None


def parse_names_with_spark(spark, cells: list[str | None]) -> list[tuple]:
    column = pa.array(cells, pa.string())
    films_df = spark.createDataFrame(
        pa.table({"belongs_to_collection": column, "genres": column})
    )
    return [tuple(row) for row in flatten_nested(films_df).collect()]


def test_flatten_nested_matches_python_on_edge_case_literals(spark):
    escapes = [
        r"\xa0",
        r"\\xa0",
        r"\\\xa0",
        r"\'\"",
        r"\a\b\f\v\t",
        r"\0\101\1012",
        r"\U0001F39E\U000e0067",
        r"\d\/\8",
    ]
    invalid_escapes = [r"\x4", r"\u12", r"\U00110000", "line\nbreak", "back\\"]
    cells = [
        *(
            f"[{{'name': '{name}'}}]"
            for name in (*escapes, *invalid_escapes, "a\tb", "a\\\nb")
        ),
        """[{'name': "O'Hara: None, True", 'x': None, 'y': [True, False]}]""",
        "[3, 'x', None, ['y'], {'name': 'A'}, {}, {'name': '', 'english_name': 'B'}, {'name': 'A'}]",
        """['{"name": "only text"}']""",
        "[\n  {'name': 'A'},\n  {'name': ' B '}\n]",
        *(
            "{'name': ''}",
            "{'name': None}",
            "{}",
            "[]",
            "None",
            "nan",
            "",
            None,
            "Drama|Comedy",
            "'text'",
        ),
        *(
            "[{'name': 'A'}]]",
            "{'name': 'A'}}",
            "{'name': 'A'} x",
            "{'name': 'A'}, 3",
            "[{'name': 'A'}",
            "[Nonesuch]",
        ),
        *(
            "[{u'name': U\"u'A' +5. .5\"}]",
            "[{'name':'A'}],'end of cell'] junk",
            "[{uu'name': 'A'}]",
        ),
        *(
            f"[{{'id': {number}, 'name': 'A'}}]"
            for number in (".5", "5.", "+5", "-.5e+3", "5.e3", "+.5", ".", "5..")
        ),
        *(
            f"{{{key}: 1, 'name' : 'A'}}"
            for key in ("3", "-2.5", ".5", "None", "True", "word")
        ),
    ]
    assert parse_names_with_spark(spark, cells) == [
        parse_names_with_python(cell) for cell in cells
    ]


def test_flatten_nested_parses_very_long_literal(spark):
    cell = repr([{"name": f"O'Name \\ {n}\xa0", "logo": None} for n in range(20_000)])
    assert parse_names_with_spark(spark, [cell]) == [parse_names_with_python(cell)]


_NAME_STRATEGY = (
    st.none()
    | st.text()
    | st.lists(st.sampled_from([*"'\"\\x0[]{},: ", "None", "True"])).map("".join)
)
_ITEM_STRATEGY = st.fixed_dictionaries(
    {},
    optional={
        "id": st.integers(),
        "name": _NAME_STRATEGY,
        "english_name": _NAME_STRATEGY,
    },
)
_VALUE_STRATEGY = _ITEM_STRATEGY | st.lists(
    _ITEM_STRATEGY | _NAME_STRATEGY | st.booleans(), max_size=4
)


@settings(
    max_examples=8,
    deadline=None,
    database=None,
    phases=[Phase.generate],
    suppress_health_check=list(HealthCheck),
)
@given(
    st.lists(st.tuples(_VALUE_STRATEGY, st.integers(1, 30)), min_size=40, max_size=40)
)
def test_flatten_nested_matches_python_on_random_complete_truncated_and_json_literals(
    spark, samples
):
    complete_cells = [repr(value) for value, _ in samples]
    cells = complete_cells + [
        repr(value)[:-chars_to_drop] for value, chars_to_drop in samples
    ]
    json_cells = [json.dumps(value) for value, _ in samples]
    assert parse_names_with_spark(spark, cells + json_cells) == [
        parse_names_with_python(cell) for cell in cells + complete_cells
    ]
