"""Strict parsing of JSON object members that preserves the source text of their values.

Spark's built-in readers accept single quotes and trailing text, and normalize numbers and escapes.
This module tokenizes the text itself and uses Spark's parser to validate the structure.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_join,
    array_position,
    col,
    concat,
    element_at,
    from_json,
    get,
    json_object_keys,
    lit,
    map_from_entries,
    regexp_extract_all,
    reverse,
    sequence,
    size,
    struct,
    transform,
    try_element_at,
    when,
)

# A JSON string, number, literal name or structural character, as defined in RFC 8259.
_TOKEN = (
    r'"(?:[^"\\\x00-\x1F]++|\\["\\/bfnrt]|\\u[0-9a-fA-F]{4})*+"'
    r"|-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?(?:[eE][+-]?[0-9]++)?"
    r"|true|false|null|[{}\[\]:,]"
)
_ONLY_TOKENS = rf"\A(?:[ \t\r\n]++|{_TOKEN})*+\z"


def with_json_members(df: DataFrame, json_col: str, output_col: str) -> DataFrame:
    """Add a map of the top-level members of ``json_col``, empty unless it is one valid JSON object.

    Strings are unescaped, JSON nulls become SQL nulls, and other values keep their source text
    without whitespace between tokens. For duplicate keys, the last value is kept.
    """
    is_valid = (
        col(json_col).rlike(_ONLY_TOKENS) & json_object_keys(json_col).isNotNull()
    )
    tokens = when(is_valid, regexp_extract_all(json_col, lit(_TOKEN), 0))
    delims = col("_cuts")
    members = col("_members")
    can_split = (try_element_at(delims, lit(-1)) == size("_tokens")) & (
        size("_tokens") > 2
    )
    starts = F.slice(delims, 1, size(delims) - 1)
    reversed_members = reverse(
        transform(starts, lambda pos, i: _parse_member(pos, delims[i + 1]))
    )
    deduped = F.filter(
        members, lambda m, i: array_position(members["key"], m["key"]) == i + 1
    )
    return (
        df.withColumn("_tokens", tokens)
        .withColumn("_cuts", _top_level_delimiters())
        .withColumn("_members", when(can_split, reversed_members).otherwise(array()))
        .withColumn(output_col, map_from_entries(deduped))
        .drop("_tokens", "_cuts", "_members")
    )


def _top_level_delimiters() -> Column:
    """Return the 1-based token positions of the first object's braces and top-level commas."""

    def make_state(pos: Column, depth: Column, delims: Column) -> Column:
        return struct(pos.alias("place"), depth.alias("depth"), delims.alias("cuts"))

    def scan_token(acc: Column, token: Column) -> Column:
        pos = acc["place"] + 1
        depth_delta = (
            when(token.isin("{", "["), 1).when(token.isin("}", "]"), -1).otherwise(0)
        )
        depth = acc["depth"] + depth_delta
        is_delim = (pos == 1) | (depth == 0) | ((depth == 1) & (token == ","))
        delims = when(is_delim, array_append(acc["cuts"], pos)).otherwise(acc["cuts"])
        is_closed = (pos > 1) & (acc["depth"] == 0)
        return when(is_closed, acc).otherwise(make_state(pos, depth, delims))

    initial_state = make_state(lit(0), lit(0), array().cast("array<int>"))
    return aggregate("_tokens", initial_state, scan_token, lambda acc: acc["cuts"])


def _parse_member(start: Column, end: Column) -> Column:
    first_token = element_at("_tokens", start + 3)
    value_tokens = transform(
        sequence(start + 3, end - 1), lambda i: element_at("_tokens", i)
    )
    value = when(first_token.startswith('"'), _unescape(first_token)).when(
        first_token != "null", array_join(value_tokens, "")
    )
    return struct(
        _unescape(element_at("_tokens", start + 1)).alias("key"), value.alias("value")
    )


def _unescape(token: Column) -> Column:
    return get(from_json(concat(lit("["), token, lit("]")), "array<string>"), 0)
