"""Helpers to build small tables and to compare results."""

import math
import os
from collections import Counter
from contextlib import contextmanager
from datetime import datetime, timezone
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq

from shoptrail.operators.cleaning import normalize_actions
from shoptrail.sources.schemas import TABLE_SCHEMAS

ARROW_TYPES = {
    "string": pa.string(),
    "bigint": pa.int64(),
    "int": pa.int32(),
    "timestamp": pa.timestamp("us", tz="UTC"),
}


def utc(text):
    return datetime.fromisoformat(text).replace(tzinfo=timezone.utc)


def make_action(session, time, page=1, user=1, **overrides):
    """Build a raw action log row. ``date`` defaults to the date part of ``time``."""
    time = time.strftime("%Y-%m-%d %H:%M:%S") if isinstance(time, datetime) else time
    row = {
        "date": time and time[:10],
        "user_id": user,
        "session_id": session,
        "page_id": page,
    }
    null_sentinels = {"click_category_id": -1, "click_product_id": -1, "city_id": -1}
    return {**row, "action_time": time, **null_sentinels, **overrides}


def make_arrow_table(table_name, rows):
    schema = pa.schema(
        [
            (name, ARROW_TYPES[dtype])
            for name, dtype in TABLE_SCHEMAS[table_name].items()
        ]
    )
    return pa.Table.from_pylist(rows, schema)


def make_df(spark, table_name, rows):
    """Create a DataFrame from dict rows using the named input table's schema."""
    return spark.createDataFrame(make_arrow_table(table_name, rows))


def make_typed_actions(spark, rows):
    return normalize_actions(make_df(spark, "user_visit_action", rows))


def append_rows(data_dir, **tables):
    """Append one Parquet file to each named input table under ``data_dir``."""
    for table_name, rows in tables.items():
        table_dir = Path(data_dir) / f"{table_name}.parquet"
        table_dir.mkdir(parents=True, exist_ok=True)
        file_index = len(list(table_dir.iterdir()))
        pq.write_table(
            make_arrow_table(table_name, rows), table_dir / f"{file_index}.parquet"
        )
        # The streaming file source orders files by modification time, so mtimes must be distinct.
        os.utime(
            table_dir / f"{file_index}.parquet", (1e9 + file_index, 1e9 + file_index)
        )
    return str(data_dir)


def connect_duckdb(data_dir):
    """Open a DuckDB connection with a view for each input table under ``data_dir``."""
    connection = duckdb.connect()
    connection.sql("SET TimeZone = 'UTC'")
    for table_name in TABLE_SCHEMAS:
        path = Path(data_dir) / f"{table_name}.parquet"
        if path.exists():
            pattern = path / "**" / "*.parquet" if path.is_dir() else path
            connection.read_parquet(str(pattern)).create_view(table_name)
    return connection


def run_sql(data_dir, sql):
    with connect_duckdb(data_dir) as connection:
        return connection.sql(sql).to_arrow_table()


def _normalize_value(value):
    if isinstance(value, datetime):
        return value.replace(tzinfo=None).isoformat(" ")
    if isinstance(value, list):
        return tuple(map(_normalize_value, value))
    if isinstance(value, dict):
        return tuple(map(_normalize_value, value.values()))
    return value


def _sort_key(row):
    non_floats = [value for value in row if not isinstance(value, float)]
    return repr(non_floats), [
        f"{value:.6e}" for value in row if isinstance(value, float)
    ]


def collect_rows(result):
    """Collect a DataFrame or Arrow table as tuples, formatting timestamps as UTC strings."""
    table = result if isinstance(result, pa.Table) else result.toArrow()
    return [
        tuple(map(_normalize_value, row))
        for row in zip(*(column.to_pylist() for column in table))
    ]


def assert_rows(result, expected):
    """Assert that rows match in any order, comparing floats within a tolerance."""
    actual, expected = sorted(collect_rows(result), key=_sort_key), sorted(
        expected, key=_sort_key
    )

    def values_match(a, b):
        both_floats = isinstance(a, float) and isinstance(b, float)
        return (
            math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-15) if both_floats else a == b
        )

    if len(actual) != len(expected) or not all(
        len(a) == len(b) and all(map(values_match, a, b))
        for a, b in zip(actual, expected)
    ):
        extra = Counter(actual) - Counter(expected)
        missing = Counter(expected) - Counter(actual)
        raise AssertionError(
            f"{len(actual)} rows for {len(expected)}; "
            f"unexpected: {list(extra)[:4]}; missing: {list(missing)[:4]}"
        )


def _normalize_arrow_type(arrow_type):
    if pa.types.is_timestamp(arrow_type):
        return "timestamp"
    if pa.types.is_list(arrow_type):
        return f"list<{_normalize_arrow_type(arrow_type.value_type)}>"
    return str(arrow_type)


def assert_matches_sql(result, data_dir, sql):
    """Assert that a job's column names, types and rows match its reference SQL."""
    actual = result.toArrow()
    expected = run_sql(data_dir, sql)
    schemas = [
        [(f.name, _normalize_arrow_type(f.type)) for f in table.schema]
        for table in (actual, expected)
    ]
    assert schemas[0] == schemas[1], schemas
    assert_rows(actual, collect_rows(expected))


def executed_plan(result):
    """Execute ``result`` and return its final physical plan."""
    result.collect()
    return (
        result._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


@contextmanager
def settings(spark, values):
    """Temporarily override Spark session configuration."""
    original_conf = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
