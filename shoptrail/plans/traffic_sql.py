"""DuckDB reference queries for the traffic jobs."""

from shoptrail.plans.inputs_sql import (
    ACTIONS_CTE,
    DEFAULT_TASK_SESSIONS_CTE,
    SESSION_WINDOW_SPEC,
)

ACTIVITY_BY_PERIOD = f"WITH {ACTIONS_CTE} " + " UNION ALL ".join(
    f"""
    SELECT '{grain}' AS grain, strftime(action_time, '{pattern}') AS period_key,
        count(*) AS action_count, count(DISTINCT session_id) AS session_count
    FROM actions GROUP BY period_key"""
    for grain, pattern in (
        ("day", "%Y-%m-%d"),
        ("day_key", "%Y%m%d"),
        ("hour", "%Y-%m-%d_%H"),
        ("minute", "%Y%m%d%H%M"),
    )
)

SLICE_BY_TIME = f"""
    WITH {ACTIONS_CTE},
    slices(slice_name, day) AS (
        VALUES ('between', DATE '2019-09-15'), ('day_key', DATE '2019-09-01'),
            ('today', DATE '2019-10-01'), ('yesterday', DATE '2019-09-30'))
    SELECT slice_name, session_id, user_id, page_id, action_time,
        date_diff('second', day::TIMESTAMP, action_time) AS elapsed_seconds
    FROM actions JOIN slices ON action_time::DATE = day
    WHERE slice_name <> 'between' OR elapsed_seconds > 0"""

PAGE_TRANSITIONS = f"""
    WITH {ACTIONS_CTE},
    moves AS (
        SELECT session_id, page_id AS from_page, lead(page_id) OVER {SESSION_WINDOW_SPEC} AS to_page
        FROM actions)
    SELECT from_page, to_page, count(*) AS transitions, count(DISTINCT session_id) AS session_count,
        count(*) / sum(count(*)) OVER (PARTITION BY from_page) AS share
    FROM moves WHERE to_page IS NOT NULL GROUP BY from_page, to_page"""

PAGE_FLOW_FUNNEL = f"""
    WITH {DEFAULT_TASK_SESSIONS_CTE},
    trails AS (
        SELECT string_agg(page_id, '' ORDER BY action_time, page_id) AS trail
        FROM kept_actions WHERE page_id BETWEEN 1 AND 7 GROUP BY session_id),
    reached AS (
        SELECT n, count(trail) AS session_count
        FROM range(1, 8) flow(n)
        LEFT JOIN trails ON regexp_matches(trail, array_to_string(range(1, n + 1), '.*'))
        GROUP BY n)
    SELECT n::INTEGER AS step, n AS page_id, session_count,
        session_count / nullif(max(session_count) OVER (), 0) AS share
    FROM reached"""

TOP_PAGE_PATHS = f"""
    WITH {ACTIONS_CTE},
    stops AS (FROM actions QUALIFY page_id IS DISTINCT FROM lag(page_id) OVER {SESSION_WINDOW_SPEC}),
    paths AS (
        SELECT session_id, page_id || ',' || lead(page_id, 1) OVER w
            || ',' || lead(page_id, 2) OVER w || ',' || lead(page_id, 3) OVER w AS page_path
        FROM stops WINDOW w AS {SESSION_WINDOW_SPEC})
    SELECT page_path, count(DISTINCT session_id) AS session_count, count(*) AS occurrences
    FROM paths WHERE page_path IS NOT NULL GROUP BY page_path
    ORDER BY session_count DESC, occurrences DESC, page_path LIMIT 100"""

PAGE_ENGAGEMENT = f"""
    WITH {ACTIONS_CTE},
    placed AS (
        SELECT page_id, row_number() OVER w AS place,
            date_diff('second', action_time, lead(action_time) OVER w) AS dwell
        FROM actions WINDOW w AS {SESSION_WINDOW_SPEC})
    SELECT page_id, count(*) AS view_count, count(*) FILTER (place = 1) AS entries,
        count(*) FILTER (dwell IS NULL) AS exits,
        count(*) FILTER (place = 1 AND dwell IS NULL) AS bounces,
        avg(dwell) FILTER (dwell <= 1800) AS avg_dwell
    FROM placed GROUP BY page_id"""
