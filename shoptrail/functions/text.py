"""Helpers for comma-separated lists, numbers and JSON objects in string columns."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_join,
    array_remove,
    coalesce,
    concat,
    from_json,
    get,
    lit,
    nullif,
    regexp_extract_all,
    regexp_replace,
    split,
    when,
    xxhash64,
)

_LIST_ID_PATTERN = r"(?:\A|,) *+(\d{1,18}) *+(?=,|\z)"
_SMALL_INTEGER_PATTERN = r"\A-?\d{1,9}\z"
_JSON_NUMBER_PATTERN = r'\G((?:[^"\d-]++|"(?:[^"\\]++|\\.)*+")*+)(-?\d[\d.eE+-]*+)'
_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def null_if(column: Column, sentinel: str | int) -> Column:
    """Replace a source's missing-value sentinel with null."""
    return nullif(column, lit(sentinel))


def parse_id_list(text: Column) -> Column:
    """Parse comma-separated ids, preserving order and duplicates and dropping invalid entries."""
    ids = regexp_extract_all(text, lit(_LIST_ID_PATTERN), 1).cast("array<bigint>")
    return coalesce(ids, array().cast("array<bigint>"))


def parse_text_list(text: Column) -> Column:
    """Split on commas and drop empty entries, without trimming. Null yields an empty array."""
    return array_remove(split(coalesce(text, lit("")), ","), "")


def join_with_commas(values: Column) -> Column:
    """Format an array as a comma-separated string."""
    return array_join(values.cast("array<string>"), ",")


def small_integer(text: Column) -> Column:
    """Parse one to nine digits with an optional minus sign as an int; otherwise return null."""
    return when(text.rlike(_SMALL_INTEGER_PATTERN), text.try_cast("int"))


def quote_json_numbers(json: Column) -> Column:
    """Quote the numbers in JSON text so that values like ``1.50`` or ``-0`` are read verbatim."""
    return regexp_replace(json, _JSON_NUMBER_PATTERN, '$1"$2"')


def parse_json_object(text: Column, fields_ddl: str) -> Column:
    """Parse ``text`` using ``fields_ddl``; return null unless it is exactly one valid JSON object.

    Spark's parser ignores trailing content after the first value. To detect it, the text is wrapped
    in an array followed by a sentinel object, which parses as the second element only if the text
    is well-formed.
    """
    sentinel = xxhash64(text)
    wrapped = concat(
        lit("["), text, lit(',{"_seal":'), sentinel.cast("string"), lit("}]")
    )
    parsed = from_json(
        wrapped, f"array<struct<{fields_ddl}, _seal bigint>>", _STRICT_JSON_OPTIONS
    )
    return when(get(parsed, 1)["_seal"] == sentinel, get(parsed, 0))
