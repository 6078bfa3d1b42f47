"""DuckDB reference queries for the default task's session reports."""

from shoptrail.plans.inputs_sql import (
    DEFAULT_TASK_SESSIONS_CTE,
    SESSION_WINDOW_SPEC,
    REPORT_COLUMNS,
    category_counts_sql,
    histogram_sql,
    ratio_sql,
    sessions_sql,
)

# Reports must use this run ID for their output to match the reference queries.
DEFAULT_TASKID = "adhoc"

_TASKID_COLUMN = f"'{DEFAULT_TASKID}' AS taskid"

_RANKINGS_CTE = f"""{DEFAULT_TASK_SESSIONS_CTE},
    top AS (
        FROM ({category_counts_sql("kept_actions")})
        ORDER BY click_count DESC, order_count DESC, pay_count DESC, category_id LIMIT 10),
    leaders AS (
        SELECT category_id, session_id, count(*) AS clicks
        FROM kept_actions JOIN top ON click_category_id = category_id
        GROUP BY category_id, session_id
        QUALIFY row_number() OVER (
            PARTITION BY category_id ORDER BY clicks DESC, session_id) <= 10),
    detail AS (FROM september SEMI JOIN leaders USING (session_id))"""

SESSION_AGGR_STAT = f"WITH {DEFAULT_TASK_SESSIONS_CTE} SELECT {_TASKID_COLUMN}, {REPORT_COLUMNS} FROM kept"

TOP_CATEGORIES = f"""
    WITH {_RANKINGS_CTE}
    SELECT {_TASKID_COLUMN}, category_id AS categoryid, click_count AS clickcount,
        order_count AS ordercount, pay_count AS paycount
    FROM top"""

TOP_SESSIONS_PER_CATEGORY = f"""
    WITH {_RANKINGS_CTE}
    SELECT {_TASKID_COLUMN}, category_id AS categoryid, session_id AS sessionid, clicks AS clickcount
    FROM leaders"""

SESSION_DETAIL = f"""
    WITH {_RANKINGS_CTE}
    SELECT {_TASKID_COLUMN}, user_id AS userid, session_id AS sessionid, page_id AS pageid,
        action_time::VARCHAR AS actiontime, search_keyword AS searchkeyword,
        click_category_id AS clickcategoryid, click_product_id AS clickproductid,
        nullif(array_to_string(order_category_ids, ','), '') AS ordercategoryids,
        nullif(array_to_string(order_product_ids, ','), '') AS orderproductids,
        nullif(array_to_string(pay_category_ids, ','), '') AS paycategoryids,
        nullif(array_to_string(pay_product_ids, ','), '') AS payproductids
    FROM detail"""

PAGE_CONVERSION = f"""
    WITH {DEFAULT_TASK_SESSIONS_CTE},
    moves AS (SELECT page_id, lead(page_id) OVER {SESSION_WINDOW_SPEC} AS next_page FROM kept_actions)
    SELECT {_TASKID_COLUMN}, n::INTEGER AS step, n AS from_page, n + 1 AS to_page,
        count(page_id) AS visits, count(*) FILTER (next_page = n + 1) AS transitions,
        {ratio_sql("transitions", "visits")} AS rate
    FROM range(1, 7) flow(n) LEFT JOIN moves ON page_id = n GROUP BY n"""

SESSION_ANALYSIS_RUN = f"""
    WITH {_RANKINGS_CTE}
    SELECT table_name, {_TASKID_COLUMN}, row_count::BIGINT AS row_count FROM (
        SELECT 'session_aggr_stat' AS table_name, 1 AS row_count
        UNION ALL SELECT 'session_random_extract', coalesce(sum(drawn), 0)
            FROM (SELECT least(20, count(*)) AS drawn FROM kept GROUP BY start_time::DATE)
        UNION ALL SELECT 'session_detail', count(*) FROM detail
        UNION ALL SELECT 'top_categories', count(*) FROM top
        UNION ALL SELECT 'top_sessions_per_category', count(*) FROM leaders)"""

BACKFILL_DAILY_SESSION_STAT = f"""
    WITH {DEFAULT_TASK_SESSIONS_CTE},
    daily AS (
        FROM ({sessions_sql("september", "date")}) JOIN user_info USING (user_id)
        WHERE age BETWEEN 20 AND 50),
    days AS (SELECT DATE '2019-09-01' + n::INTEGER AS report_date FROM range(30) offsets(n))
    SELECT report_date, {REPORT_COLUMNS}
    FROM days LEFT JOIN daily ON date = report_date GROUP BY report_date"""

VISIT_LENGTH_HISTOGRAM = (
    f"WITH {DEFAULT_TASK_SESSIONS_CTE} {histogram_sql('kept', 'visit_length')}"
)

STEP_LENGTH_HISTOGRAM = (
    f"WITH {DEFAULT_TASK_SESSIONS_CTE} {histogram_sql('kept', 'step_length')}"
)

COUNT_BY_KEY = f"""
    WITH {DEFAULT_TASK_SESSIONS_CTE}
    FROM (
        SELECT 'session_count' AS counter, count(*) AS total FROM kept
        UNION ALL {histogram_sql("kept", "visit_length")}
        UNION ALL {histogram_sql("kept", "step_length")})
    WHERE total > 0"""

SESSION_STAT_BY_SEGMENT = f"""
    WITH {DEFAULT_TASK_SESSIONS_CTE},
    filled AS (
        SELECT *, coalesce(sex, '') AS s, coalesce(professional, '') AS p, coalesce(city, '') AS c
        FROM kept)
    SELECT ['sex,professional,city', 'sex,professional', 'sex,city', 'sex', 'professional,city',
            'professional', 'city', 'all'][grouping(s, p, c) + 1] AS grouped_by,
        coalesce(s, '') AS sex, coalesce(p, '') AS professional, coalesce(c, '') AS city,
        count(*) AS session_count, count(DISTINCT user_id) AS user_count,
        avg(visit_length) AS avg_visit_length, avg(step_length) AS avg_step_length
    FROM filled GROUP BY CUBE (s, p, c) HAVING count(*) > 0"""
