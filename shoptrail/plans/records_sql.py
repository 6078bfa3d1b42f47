"""DuckDB reference queries for the packed-record jobs."""

from shoptrail.plans.inputs_sql import (
    DEFAULT_TASK_SESSIONS_CTE,
    histogram_sql,
    time_sql,
)


def _string_field_sql(key: str) -> str:
    return f"[pair[2] FOR pair IN pairs IF len(pair) = 2 AND pair[1] = '{key}' AND pair[2] <> ''][1]"


def _integer_field_sql(key: str) -> str:
    return rf"try_cast(regexp_extract({_string_field_sql(key)}, '^-?\d{{1,9}}$') AS BIGINT)"


_RECORDS_CTE = f"""records AS (
    SELECT record_id, {_string_field_sql("sessionid")} AS session_id,
        {_string_field_sql("searchKeywords")} AS search_keywords,
        {_string_field_sql("clickCategoryIds")} AS click_category_ids,
        {_integer_field_sql("visitLength")} AS visit_length, {_integer_field_sql("stepLength")} AS step_length,
        {time_sql(_string_field_sql("startTime"))} AS start_time, {_integer_field_sql("age")}::INTEGER AS age,
        {_string_field_sql("professional")} AS professional, {_string_field_sql("sex")} AS sex, {_string_field_sql("city")} AS city
    FROM (
        SELECT record_id, [string_split(piece, '=') FOR piece IN string_split(packed, '|')] AS pairs
        FROM session_archive))"""

UNPACK_SESSION_RECORDS = f"WITH {_RECORDS_CTE} FROM records"

UPDATE_PACKED_RECORDS = """
    SELECT record_id, array_to_string(
        [CASE WHEN split_part(piece, '=', 1) = 'city' THEN 'city=undisclosed' ELSE piece END
            FOR piece IN string_split(packed, '|')], '|') AS packed
    FROM session_archive"""

ARCHIVED_SESSION_COUNTERS = f"""
    WITH {_RECORDS_CTE}, kept AS MATERIALIZED (FROM records WHERE age BETWEEN 20 AND 50)
    FROM (
        SELECT 'session_count' AS counter, count(*) AS total FROM kept
        UNION ALL {histogram_sql("kept", "visit_length")}
        UNION ALL {histogram_sql("kept", "step_length")})
    WHERE total > 0"""

PACK_SESSIONS = f"""
    WITH {DEFAULT_TASK_SESSIONS_CTE}
    SELECT session_id, translate(concat(
        'sessionid=', session_id, '|searchKeywords=', array_to_string(search_keywords, ','),
        '|clickCategoryIds=', array_to_string(click_category_ids, ','),
        '|visitLength=', visit_length, '|stepLength=', step_length, '|startTime=', start_time,
        '|age=', age, '|professional=', professional, '|sex=', sex, '|city=', city),
        chr(13) || chr(10), '  ') AS packed
    FROM kept"""
