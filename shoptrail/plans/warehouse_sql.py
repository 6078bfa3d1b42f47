"""DuckDB SQL queries that reproduce the results of the warehouse jobs."""

from shoptrail.plans.inputs_sql import (
    ACTIONS_CTE,
    CHANGES_CTE,
    PRODUCTS_CTE,
    day_sql,
    time_sql,
)
from shoptrail.sources.schemas import TABLE_SCHEMAS

LOAD_WAREHOUSE_TABLES = " UNION ALL ".join(
    f"""
    SELECT '{table}' AS table_name, '{column}' AS column_name, count(*) AS row_count,
        count(*) - count({column}) AS null_count,
        coalesce(sum(length({column}::VARCHAR)), 0)::BIGINT AS total_length
    FROM {table}"""
    for table in ("user_visit_action", "user_info", "product_info")
    for column in TABLE_SCHEMAS[table]
)

SCAN_ACTIONS = (
    f"WITH {ACTIONS_CTE} FROM actions WHERE date BETWEEN '2019-09-01' AND '2019-09-30'"
)

SCAN_USERS = (
    "SELECT user_id, username, name, age, professional, city, sex FROM user_info"
)

NORMALIZE_ACTIONS = f"WITH {ACTIONS_CTE} FROM actions"

NORMALIZE_PRODUCTS = f"WITH {PRODUCTS_CTE} FROM products"

ACTION_QUALITY_REPORT = f"""
    WITH checked AS (
        SELECT *, CASE WHEN coalesce(session_id, '') = '' THEN 'no_session'
            WHEN {day_sql("date")} IS NULL THEN 'bad_date'
            WHEN {time_sql("action_time")} IS NULL THEN 'bad_time'
            ELSE 'valid' END AS outcome
        FROM user_visit_action),
    valid AS (FROM checked WHERE outcome = 'valid')
    SELECT 'valid' AS check_name, count(*) AS row_count FROM valid
    UNION ALL SELECT 'no_session', count(*) FROM checked WHERE outcome = 'no_session'
    UNION ALL SELECT 'bad_date', count(*) FROM checked WHERE outcome = 'bad_date'
    UNION ALL SELECT 'bad_time', count(*) FROM checked WHERE outcome = 'bad_time'
    UNION ALL SELECT 'repeated', (SELECT count(*) FROM valid) - count(*)
        FROM (SELECT DISTINCT * FROM valid)
    UNION ALL SELECT 'filed_late', count(*) FROM valid WHERE date > split_part(action_time, ' ', 1)
    UNION ALL SELECT 'unknown_user', count(*) FROM valid
        WHERE user_id <> -1 AND user_id NOT IN (SELECT user_id FROM user_info)
    UNION ALL SELECT 'unknown_product', count(*) FROM valid
        WHERE click_product_id <> -1
            AND click_product_id NOT IN (SELECT product_id FROM product_info)
    UNION ALL SELECT 'unknown_city', count(*) FROM valid
        WHERE city_id <> -1 AND city_id NOT IN (SELECT city_id FROM city_info)"""

DEDUPLICATE_ACTIONS = "SELECT *, count(*) AS copies FROM user_visit_action GROUP BY ALL"

MERGE_DAILY_SESSIONS = f"""
    WITH {ACTIONS_CTE}
    SELECT session_id, min(user_id) AS user_id,
        min(action_time) AS start_time, max(action_time) AS end_time,
        date_diff('second', min(action_time), max(action_time)) AS visit_length,
        count(*) AS step_length, max(date) AS last_date
    FROM actions GROUP BY session_id"""

ERASE_DELETED_USERS = f"""
    WITH {CHANGES_CTE},
    erased AS (SELECT user_id FROM last_changes WHERE change_type = 'delete' AND user_id <> -1),
    theirs AS (FROM user_visit_action SEMI JOIN erased USING (user_id) WHERE session_id <> '')
    SELECT a.* FROM user_visit_action a ANTI JOIN erased USING (user_id)
    WHERE a.user_id <> -1 OR NOT EXISTS (FROM theirs t WHERE t.session_id = a.session_id)"""
