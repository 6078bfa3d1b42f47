"""DuckDB reference queries for the session jobs."""

from shoptrail.plans.inputs_sql import ACTIONS_CTE, SEPTEMBER_SESSIONS_CTE, SESSIONS_CTE

_SESSION_COLUMNS = "session_id, user_id, start_time, visit_length, step_length"
_AUDIENCE_FILTER = """age BETWEEN 20 AND 50 AND professional IN ('student', 'clerk', 'teacher')
    AND city IN ('Varnoth', 'Quillmere', 'Ostrevel') AND sex = 'female'"""
_MATCHED_KEYWORDS = "list_sort(list_intersect(search_keywords, ['zorvik', '岚壶']))"
_MATCHED_CATEGORIES = "list_sort(list_intersect(click_category_ids, [5, 53]))"

SESSION_SUMMARY = f"WITH {SESSIONS_CTE} FROM sessions"

SESSION_KEYWORDS = f"""
    WITH {ACTIONS_CTE}
    SELECT session_id, search_keyword, count(*) AS searches, min(action_time) AS first_time
    FROM actions WHERE search_keyword IS NOT NULL GROUP BY ALL"""

SESSION_CATEGORIES = f"""
    WITH {ACTIONS_CTE}
    SELECT session_id, click_category_id, count(*) AS clicks, min(action_time) AS first_time
    FROM actions WHERE click_category_id IS NOT NULL GROUP BY ALL"""

JOIN_USER_PROFILE = f"""
    WITH {SESSIONS_CTE}
    SELECT {_SESSION_COLUMNS}, age, professional, sex, city FROM sessions JOIN user_info USING (user_id)"""

FILTER_SESSIONS = f"""
    WITH {SEPTEMBER_SESSIONS_CTE}
    SELECT {_SESSION_COLUMNS}, age, professional, sex, city,
        {_MATCHED_KEYWORDS} AS matched_keywords, {_MATCHED_CATEGORIES} AS matched_categories
    FROM profiled WHERE {_AUDIENCE_FILTER} AND matched_keywords <> [] AND matched_categories <> []"""

FILTER_SESSIONS_BY_PROFILE = f"""
    WITH {SEPTEMBER_SESSIONS_CTE}
    SELECT {_SESSION_COLUMNS}, age, professional, sex, city FROM profiled WHERE {_AUDIENCE_FILTER}"""

FILTER_SESSIONS_BY_KEYWORD = f"""
    WITH {SEPTEMBER_SESSIONS_CTE}
    SELECT {_SESSION_COLUMNS}, len({_MATCHED_KEYWORDS})::INTEGER AS matched_keywords
    FROM profiled WHERE matched_keywords > 0"""

FILTER_SESSIONS_BY_CATEGORY = f"""
    WITH {SEPTEMBER_SESSIONS_CTE}
    SELECT {_SESSION_COLUMNS}, len({_MATCHED_CATEGORIES})::INTEGER AS matched_categories
    FROM profiled WHERE matched_categories > 0"""

SPLIT_SESSIONS_BY_GAP = f"""
    WITH {ACTIONS_CTE},
    marked AS (
        SELECT session_id, action_time,
            coalesce(date_diff('second', lag(action_time) OVER w, action_time) > 1800, true)
                AS opens
        FROM actions WINDOW w AS (PARTITION BY session_id ORDER BY action_time)),
    numbered AS (
        SELECT *, sum(opens::INTEGER) OVER (PARTITION BY session_id ORDER BY action_time) AS visit
        FROM marked)
    SELECT session_id, visit::INTEGER AS visit_no, min(action_time) AS start_time,
        max(action_time) AS end_time, count(*) AS step_length
    FROM numbered GROUP BY session_id, visit"""

ROBOT_SESSIONS = f"""
    WITH {ACTIONS_CTE},
    paced AS (
        SELECT *, count(*) OVER (PARTITION BY session_id ORDER BY action_time
            RANGE BETWEEN CURRENT ROW AND INTERVAL 59 SECONDS FOLLOWING) AS in_minute
        FROM actions)
    SELECT session_id, min(user_id) AS user_id, count(*) AS step_length,
        max(in_minute) AS peak_actions, count(DISTINCT page_id) AS distinct_pages
    FROM paced GROUP BY session_id HAVING peak_actions >= 40 OR step_length >= 1000"""

PEAK_CONCURRENT_SESSIONS = f"""
    WITH {SESSIONS_CTE},
    hours AS (
        FROM range(TIMESTAMP '2019-09-01', TIMESTAMP '2019-10-01', INTERVAL 1 HOUR) h(hour_start)),
    present AS (
        SELECT hour_start, session_id, greatest(start_time, hour_start) AS since, end_time
        FROM hours JOIN sessions
            ON start_time < hour_start + INTERVAL 1 HOUR AND end_time >= hour_start),
    crowds AS (
        SELECT a.hour_start, count(*) AS crowd
        FROM present a JOIN present b
            ON a.hour_start = b.hour_start AND a.since BETWEEN b.since AND b.end_time
        GROUP BY a.hour_start, a.session_id)
    SELECT hour_start, coalesce(max(crowd), 0) AS peak_sessions, count(crowd) AS open_sessions
    FROM hours LEFT JOIN crowds USING (hour_start) GROUP BY hour_start"""
