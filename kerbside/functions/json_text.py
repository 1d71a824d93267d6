"""Strict parsing of untrusted JSON strings.

By default ``from_json`` accepts single quotes, NaN, trailing garbage and some truncated input, and
it cannot distinguish the number 7 from the string "7" in a string field. Validation needs both
strict syntax checks and that type distinction.
"""

import secrets

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    array_position,
    col,
    concat,
    from_json,
    get,
    least,
    lit,
    map_keys,
    map_values,
    octet_length,
    regexp_extract_all,
    regexp_replace,
    reverse,
    size,
    when,
)

from kerbside.functions.frames import build_struct, with_column_evaluated_once

_UNLIMITED = str(2**31 - 1)
STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "maxNestingDepth": _UNLIMITED,
    "maxNumLen": _UNLIMITED,
    "maxStringLen": _UNLIMITED,
}
FIELD_MAP_TYPE = "map<string, string>"

# The input is parsed inside an envelope, followed by a sentinel element. Trailing content or a
# truncated object then either corrupts the envelope or displaces the sentinel. The sentinel key is
# random so that the input cannot forge it.
_SENTINEL_KEY = f"_end_{secrets.token_hex(12)}"
_SENTINEL_SUFFIX = f',{{"{_SENTINEL_KEY}":""}}]}}'

# No option lets the parser read a 50,000-byte key or return a value nested 1000 levels deep. Only
# input longer than this threshold can hit either limit.
_PLAIN_BYTES = 1900
_STRING_PATTERN = r'"(?:[^"\\\x00-\x1F]++|\\["\\/bfnrt]|\\u\p{XDigit}{4})*+"'
_SHORT_STRING_PATTERN = rf'"(?:[^"\\]|\\.){{0,{_PLAIN_BYTES}}}+"'
_LONG_KEY_PATTERN = rf'\G((?:[^"]++|{_STRING_PATTERN}(?!\s*+:)|{_SHORT_STRING_PATTERN})*+){_STRING_PATTERN}'
_BRACKET_OR_CONTENT_PATTERN = r'(?s)[\[\]{}]|(?:[^"\[\]{}]++|"(?:[^"\\]++|\\.)*+"?)++'


def _with_parsed_object(
    df: DataFrame, output_col: str, text: Column, data_type: str, flat: bool = False
) -> DataFrame:
    raw_json = col(output_col)
    is_long = octet_length(raw_json) > _PLAIN_BYTES
    sanitized_json = when(
        is_long, regexp_replace(raw_json, _LONG_KEY_PATTERN, '$1"_"')
    ).otherwise(raw_json)
    df = df.withColumn(output_col, text).withColumn(output_col, sanitized_json)
    envelope_prefix = concat(lit('{"_envelope_":['), raw_json)
    if flat:
        # The parser still validates the syntax of skipped fields, at any nesting depth.
        flat_prefix = concat(
            lit('{"_skipped_":['),
            raw_json,
            lit('],"_envelope_":['),
            _strip_nested_content(raw_json),
        )
        envelope_prefix = when(is_long, flat_prefix).otherwise(envelope_prefix)
    envelope = from_json(
        concat(envelope_prefix, lit(_SENTINEL_SUFFIX)),
        f"_envelope_ array<{data_type}>, _broken_ string",
        STRICT_JSON_OPTIONS | {"columnNameOfCorruptRecord": "_broken_"},
    )
    items = col(output_col)["_envelope_"]
    is_valid = (
        col(output_col)["_broken_"].isNull()
        & (size(items) == 2)
        & get(items, 1)[_SENTINEL_KEY].isNotNull()
    )
    return with_column_evaluated_once(df, output_col, envelope).withColumn(
        output_col, when(is_valid, get(items, 0))
    )


def _strip_nested_content(text: Column) -> Column:
    """Replace the arrays and objects nested in a JSON object string with empty ones."""

    def consume_token(state: Column, token: Column) -> Column:
        depth = (
            state.depth
            + token.isin("[", "{").cast("int")
            - token.isin("]", "}").cast("int")
        )
        is_nested = least(depth, state.depth) > 1
        output = when(is_nested, state.kept).otherwise(concat(state.kept, token))
        return build_struct(depth=depth, kept=output)

    tokens = regexp_extract_all(text, lit(_BRACKET_OR_CONTENT_PATTERN), 0)
    return aggregate(tokens, build_struct(depth=0, kept=""), consume_token).kept


def with_json_struct(
    df: DataFrame, output_col: str, text: Column, fields_ddl: str
) -> DataFrame:
    """Add selected JSON fields as a struct; null unless the input is one object of that schema."""
    return _with_parsed_object(
        df, output_col, text, f"struct<{fields_ddl}, {_SENTINEL_KEY} string>"
    )


def with_json_fields(
    df: DataFrame, output_col: str, text: Column, flat: bool = False
) -> DataFrame:
    """Add the top-level JSON fields as a map; null unless the input is exactly one object.

    Strings are decoded, other values remain JSON text, and duplicate keys are preserved. Keys that
    are thousands of characters long are replaced with ``_``. Set ``flat`` if only scalar values are
    needed: arrays and objects can then be nested to any depth, but may be returned empty.
    """
    return _with_parsed_object(df, output_col, text, FIELD_MAP_TYPE, flat)


def get_json_field(map_col: str, key: str) -> Column:
    """Look up a key in a :func:`with_json_fields` map, using the last value for duplicate keys."""
    position = array_position(reverse(map_keys(map_col)), key).cast("int")
    return get(map_values(map_col), size(map_col) - position)


def prefix_ambiguous_strings(text: Column | str) -> Column:
    """Prepend ``_`` to string values that could be mistaken for a number, array or object.

    None of the matched characters can follow a closing quote, so the prefix is always inserted
    inside a string and never changes whether the JSON is well-formed.
    """
    return regexp_replace(text, r':\s*+"(?=[-0-9\[{\\])', "$0_")
