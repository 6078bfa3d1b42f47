"""Parse and serialize packed records: delimited ``key=value`` pairs with no escaping.

The format is only for data exchange with other systems. Analyses use typed columns.
"""

import re
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    concat,
    concat_ws,
    lit,
    regexp_extract,
    regexp_replace,
)

from shoptrail.functions.text import join_with_commas, null_if, small_integer
from shoptrail.functions.times import format_timestamp, parse_time


class Field(NamedTuple):
    """Mapping from a record key to a column name and data type."""

    key: str
    column: str
    kind: str


# Schema of a packed session record, in serialization order.
SESSION_FIELDS = (
    Field("sessionid", "session_id", "string"),
    Field("searchKeywords", "search_keywords", "string"),
    Field("clickCategoryIds", "click_category_ids", "string"),
    Field("visitLength", "visit_length", "bigint"),
    Field("stepLength", "step_length", "bigint"),
    Field("startTime", "start_time", "timestamp"),
    Field("age", "age", "int"),
    Field("professional", "professional", "string"),
    Field("sex", "sex", "string"),
    Field("city", "city", "string"),
)
DELIMITER = "|"

_PARSERS = {
    "string": lambda text: null_if(text, ""),
    "int": small_integer,
    "bigint": lambda text: small_integer(text).cast("bigint"),
    "timestamp": parse_time,
}


def unpack_records(
    records: DataFrame, column: str, fields: Sequence[Field], delimiter: str = DELIMITER
) -> DataFrame:
    """Replace the packed ``column`` with one typed column per field.

    Each value comes from the first pair with an exact key match, a single ``=`` and a non-empty
    value. It is null if no pair matches or the value cannot be parsed as the field's type.
    """
    sep = _delimiter_pattern(delimiter)
    other_columns = [name for name in records.columns if name != column]
    record = concat(lit(delimiter), column)

    def extract_value(field: Field) -> Column:
        pattern = f"{sep}{re.escape(field.key)}=([^{sep}=]++)(?!=)"
        return regexp_extract(record, pattern, 1).alias(field.column)

    return records.select(*other_columns, *map(extract_value, fields)).withColumns(
        {field.column: _PARSERS[field.kind](col(field.column)) for field in fields}
    )


def update_packed_records(
    records: DataFrame, column: str, key: str, value: str, delimiter: str = DELIMITER
) -> DataFrame:
    """Set ``value`` on every pair that matches ``key`` exactly. A missing key is not added."""
    sep = _delimiter_pattern(delimiter)
    if not key or {delimiter, "="} & set(key + value):
        raise ValueError(
            f"The key must not be empty, and neither may hold '=' or {delimiter!r}"
        )
    pattern = f"(?<![^{sep}]){re.escape(key)}(?:=[^{sep}]*+)?(?![^{sep}])"
    replacement = re.sub(r"[\\$]", r"\\\g<0>", f"{key}={value}")
    return records.withColumn(column, regexp_replace(column, pattern, replacement))


def _delimiter_pattern(delimiter: str) -> str:
    if len(delimiter) != 1 or delimiter == "=":
        raise ValueError("The delimiter must be one character other than '='")
    return re.escape(delimiter)


def pack_sessions(enriched_sessions: DataFrame) -> DataFrame:
    """Serialize each session and its user profile to ``packed``; line breaks become spaces."""
    formatted = enriched_sessions.withColumns(
        {
            "search_keywords": join_with_commas(col("search_keywords")),
            "click_category_ids": join_with_commas(col("click_category_ids")),
            "start_time": format_timestamp("start_time"),
        }
    )
    pairs = [
        concat_ws("", lit(f"{field.key}="), field.column) for field in SESSION_FIELDS
    ]
    line = regexp_replace(concat_ws(DELIMITER, *pairs), "[\r\n]", " ")
    return formatted.select("session_id", line.alias("packed"))
