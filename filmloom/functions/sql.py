"""DuckDB equivalents of the column expressions, shared by the `sql` modules of the other packages.

Those modules provide single-node reference SQL for each query. Tests compare the Spark results against
them; they are never run by the jobs.
"""

_SPACE = r"[\s\x0b\x1c-\x1f\x85\p{Z}]"
_DOUBLE_COLUMNS = (
    "budget_musd",
    "revenue_musd",
    "vote_average",
    "popularity",
    "runtime",
)

CATALOG_SQL = f"""
SELECT * REPLACE ({", ".join(f"if(isnan({name}), NULL, {name}) AS {name}" for name in _DOUBLE_COLUMNS)}) FROM film_catalog
"""

LATEST_CREDITS_SQL = """
SELECT * FROM film_credits QUALIFY row_number() OVER (PARTITION BY film_id ORDER BY fetched_at DESC) = 1
"""


def strip(text: str) -> str:
    return f"regexp_replace({text}, '^{_SPACE}+|{_SPACE}+$', '', 'g')"


def stripped_names(cell: str) -> str:
    return f"list_transform(string_split({cell}, '|'), lambda piece: {strip('piece')})"


def distinct_names(cell: str) -> str:
    return f"coalesce(list_distinct(list_filter({stripped_names(cell)}, lambda piece: piece != '')), [])"


def joined(names: str) -> str:
    return f"list_aggregate({names}, 'string_agg', '|')"


def number(text: str) -> str:
    pattern = r" *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *"
    value = f"try_cast({text} AS DOUBLE)"
    return f"CASE WHEN regexp_full_match({text}, '{pattern}') AND isfinite({value}) THEN {value} END"


def whole_number(text: str) -> str:
    return f"CASE WHEN {number(text)} % 1 = 0 THEN try_cast({text} AS BIGINT) END"


def date(text: str) -> str:
    has_date_format = rf"regexp_full_match({text}, '\d{{4}}-\d\d?-\d\d?') AND NOT starts_with({text}, '0000')"
    return f"CASE WHEN {has_date_format} THEN try_cast({text} AS DATE) END"


def round_two_decimals(value: str) -> str:
    return f"round_even(({value}) * 100, 0) / 100"


def is_json_object(body: str) -> str:
    return (
        f"CASE WHEN json_valid({body}) THEN json_type({body}) = 'OBJECT' ELSE false END"
    )


def literal_as_json(cell: str) -> str:
    """Build SQL that converts a Python literal to JSON token by token, yielding null for malformed input."""
    tokens = rf"""regexp_extract_all({cell}, $$(?s)'(?:[^'\\]|\\.)*'|"(?:[^"\\]|\\.)*"|\w+|.$$)"""
    text = "token[2:-2]"
    for old, new in (
        (r"\\", r"\u005c"),
        (r"\'", "'"),
        (r"\"", '"'),
        ('"', r"\""),
        (r"\x", r"\u00"),
    ):
        text = f"replace({text}, $${old}$$, $${new}$$)"
    as_json = f"""CASE
        WHEN length(token) > 1 AND token[1] IN ('''', '"') THEN '"' || {text} || '"'
        WHEN token IN ('None', 'True', 'False') THEN 'null' ELSE token END"""
    return f"try_cast(array_to_string(list_transform({tokens}, lambda token: {as_json}), '') AS JSON)"
