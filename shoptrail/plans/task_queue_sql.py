"""DuckDB reference queries for the task queue jobs."""

from shoptrail.plans.inputs_sql import (
    ACTIONS_CTE,
    REPORT_COLUMNS,
    day_sql,
    sessions_sql,
)


def _split_param_sql(param_name: str) -> str:
    return f"[p FOR p IN string_split(coalesce(body ->> '{param_name}', ''), ',') IF p <> '']"


_TASKS_CTE = rf"""
    members AS (
        SELECT task_id, json_type(body) AS kind,
            {day_sql("(body ->> 'startDate')")} AS start_date,
            {day_sql("(body ->> 'endDate')")} AS end_date,
            [a FOR a IN [body ->> 'startAge', body ->> 'endAge'] IF a <> ''] AS ages,
            {_split_param_sql("professionals")} AS professionals, {_split_param_sql("cities")} AS cities,
            nullif(body ->> 'sex', '') AS sex, {_split_param_sql("keywords")} AS keywords,
            {_split_param_sql("categoryIds")} AS categories
        FROM (SELECT task_id, try_cast(task_params AS JSON) AS body FROM analysis_tasks)),
    problems AS (
        SELECT task_id, CASE WHEN kind IS DISTINCT FROM 'OBJECT' THEN 'bad_json'
            WHEN start_date IS NULL OR end_date IS NULL THEN 'bad_date'
            WHEN len([n FOR n IN ages || categories IF NOT regexp_full_match(n, '\d{{1,9}}')]) > 0
                THEN 'bad_number' END AS problem
        FROM members),
    tasks AS (
        SELECT task_id, start_date, end_date,
            CASE WHEN len(ages) = 2 THEN try_cast(ages[1] AS INTEGER) END AS start_age,
            try_cast(ages[2] AS INTEGER) AS end_age, professionals, cities, sex, keywords,
            try_cast(categories AS BIGINT[]) AS category_ids
        FROM members JOIN problems USING (task_id) WHERE problem IS NULL)"""

_SELECTED_SESSIONS_CTE = f"""{ACTIONS_CTE}, {_TASKS_CTE},
    in_range AS (
        SELECT task_id, a.* FROM tasks JOIN actions a ON date BETWEEN start_date AND end_date),
    selected AS (
        SELECT task_id, session_id, user_id, visit_length, step_length
        FROM ({sessions_sql("in_range", "task_id")})
        JOIN user_info u USING (user_id) JOIN tasks t USING (task_id)
        WHERE (start_age IS NULL OR age BETWEEN start_age AND end_age)
            AND (professionals = [] OR list_contains(professionals, professional))
            AND (cities = [] OR list_contains(cities, city))
            AND (t.sex IS NULL OR t.sex = u.sex)
            AND (keywords = [] OR list_has_any(keywords, search_keywords))
            AND (category_ids = [] OR list_has_any(category_ids, click_category_ids)))"""

VALIDATE_TASKS = f"WITH {_TASKS_CTE} FROM problems LEFT JOIN tasks USING (task_id)"

FILTER_SESSIONS_PER_TASK = f"WITH {_SELECTED_SESSIONS_CTE} FROM selected"

SESSION_AGGR_STAT_PER_TASK = f"""
    WITH {_SELECTED_SESSIONS_CTE}
    SELECT task_id, {REPORT_COLUMNS}
    FROM tasks LEFT JOIN selected USING (task_id) GROUP BY task_id"""
