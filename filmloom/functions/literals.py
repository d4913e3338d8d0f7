"""Parse nested values serialized as Python literals, such as `[{'id': 5, 'logo': None}]`.

Python-specific syntax is rewritten and passed to Spark's JSON parser, so values serialized as JSON also parse.
Tuples, trailing commas, duplicate keys, and raw, triple-quoted or implicitly concatenated strings are treated
as malformed, as are numbers that aren't plain decimals. Named Unicode escapes are left undecoded.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    concat,
    conv,
    decode,
    encode,
    from_json,
    get,
    lit,
    lpad,
    regexp_extract,
    regexp_replace,
    size,
    split,
    transform,
    try_variant_get,
    unhex,
    when,
    xxhash64,
)

from filmloom.functions.columns import evaluate_once

_QUOTED = r"""'(?:[^'\\\n]++|\\.)*+'|"(?:[^"\\\n]++|\\.)*+\""""
_UP_TO_KEYWORD = rf"""(?s)\G((?:{_QUOTED}|[^'"NTF]++)*+)(?:None|True|False)"""
_SINGLE_LINE_QUOTES_PATTERN = rf"""(?s)\A(?:{_QUOTED}|[^'"]++)*+\z"""

# Python escape sequences mapped to their JSON equivalents. Escaped backslashes are replaced first so that
# every remaining backslash starts an escape. Python preserves the backslash in unrecognized escapes.
_ESCAPES = {
    r"\\\\": r"\\u005c",
    r"""\\(?![\n'"abfnrtuUvx0-7])""": r"\\u005c",
    r"\\x": r"\\u00",
    r"\\a": r"\\u0007",
    r"\\v": r"\\u000b",
    r"\\\n": "",
}
_NUMERIC_ESCAPE = r"\\(?:([0-7]{1,3})|U(\p{XDigit}{8}))"

# Python-only syntax outside quotes: `u` prefixes, unary plus, leading or trailing decimal points, and non-string keys.
_RARE_SYNTAX_REWRITES = {
    r"""(?<![\w'"])[uU](?=['"])""": "",
    r"(?<![\w.])\+(?=[\d.])": "",
    r"(?<![\w.])\.(?=\d)": r"\0.",
    r"(?<=\d)\.(?!\d)": ".0",
    r"(?<=[{,\s])(?:-?\d[\d.eE+-]*+|null)(?=\s*+:)": '"$2"',
}
_COMMON_SYNTAX_PATTERN = rf"""(?s)\A(?:(?:{_QUOTED}):?|null|[^'"uU+.:]++)*+\z"""

_JSON_OPTIONS = {
    "allowSingleQuotes": "true",
    "allowUnquotedControlChars": "true",
    "allowNonNumericNumbers": "false",
}


def parse_literal(text: Column) -> Column:
    """Parse a Python literal into a variant, returning null for truncated or otherwise malformed input.

    `True` and `False` are parsed as null, like `None`, because no nested film field is a boolean.
    """
    as_json = evaluate_once(
        when(text.contains("\\"), _rewrite_escapes(text)).otherwise(text),
        _rewrite_keywords,
    )
    # The JSON parser stops after one value, so append a sentinel to detect trailing content. The sentinel is
    # the input's own hash, which prevents the input from spoofing it.
    sentinel = xxhash64(text).cast("string")
    wrapped = concat(
        lit("["),
        evaluate_once(as_json, _rewrite_rare_syntax),
        lit(","),
        sentinel,
        lit("]"),
    )
    value = evaluate_once(
        from_json(wrapped, "array<variant>", _JSON_OPTIONS),
        lambda values: _value_before_sentinel(values, sentinel),
    )
    return when(~text.contains("\n") | text.rlike(_SINGLE_LINE_QUOTES_PATTERN), value)


def _value_before_sentinel(values: Column, sentinel: Column) -> Column:
    is_valid = (size(values) == 2) & (
        try_variant_get(get(values, 1), "$", "string") == sentinel
    )
    return when(is_valid, get(values, 0))


def _rewrite_rare_syntax(text: Column) -> Column:
    rewritten = text
    for pattern, replacement in _RARE_SYNTAX_REWRITES.items():
        unquoted_pattern = rf"""(?s)\G((?:{_QUOTED}|(?!{pattern})[^'"])*+)({pattern})"""
        rewritten = regexp_replace(rewritten, unquoted_pattern, f"$1{replacement}")
    return when(text.rlike(_COMMON_SYNTAX_PATTERN), text).otherwise(rewritten)


def _rewrite_keywords(text: Column) -> Column:
    may_contain_keyword = (
        text.contains("None") | text.contains("True") | text.contains("False")
    )
    return when(
        may_contain_keyword, regexp_replace(text, _UP_TO_KEYWORD, "$1null")
    ).otherwise(text)


def _rewrite_escapes(text: Column) -> Column:
    for python_escape, json_escape in _ESCAPES.items():
        text = regexp_replace(text, python_escape, json_escape)
    segments = split(text, f"(?={_NUMERIC_ESCAPE})")
    return array_join(transform(segments, _rewrite_numeric_escape), "")


def _rewrite_numeric_escape(piece: Column) -> Column:
    """Convert a leading octal or eight-digit hex escape to UTF-16 escapes."""
    octal, long_hex = (
        regexp_extract(piece, _NUMERIC_ESCAPE, group) for group in (1, 2)
    )
    code_point = lpad(coalesce(conv(octal, 8, 16), conv(long_hex, 16, 16)), 8, "0")
    is_unicode_scalar = code_point.rlike("^(?!0000D[89A-F])00(0.|10)")
    code_units = F.hex(encode(decode(unhex(code_point), "UTF-32"), "UTF-16BE"))
    suffix = regexp_replace(piece, _NUMERIC_ESCAPE, "")
    return when(
        is_unicode_scalar, concat(regexp_replace(code_units, "....", r"\\u$0"), suffix)
    ).otherwise(piece)
