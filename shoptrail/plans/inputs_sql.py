"""DuckDB CTEs for the cleaned inputs, shared by the jobs' reference queries.

The queries are deliberately naive, using whole-session windows and nested loops, to stay
independent of the Spark implementations. They expect each input table as a view of the same name.
"""


def day_sql(expr: str) -> str:
    """Build SQL that parses ``expr`` as a date, returning NULL if it is invalid."""
    pattern = r"\d{4}-\d\d-\d\d"
    return (
        f"CASE WHEN regexp_full_match({expr}, '{pattern}') AND {expr} >= '0001' "
        f"THEN try_cast({expr} AS DATE) END"
    )


def time_sql(expr: str) -> str:
    """Build SQL that parses ``expr`` as a timestamp, returning NULL if it is invalid."""
    pattern = r"\d{4}-\d\d-\d\d ([01]?\d|2[0-3]):[0-5]\d:[0-5]\d"
    return (
        f"CASE WHEN regexp_full_match({expr}, '{pattern}') AND {expr} >= '0001' "
        f"THEN try_cast({expr} AS TIMESTAMP) END"
    )


def ids_sql(expr: str) -> str:
    """Build SQL that parses a comma-separated string into a list of IDs."""
    return (
        f"coalesce([trim(piece)::BIGINT FOR piece IN string_split({expr}, ',') "
        r"IF regexp_full_match(piece, ' *\d{1,18} *')], [])"
    )


def ratio_sql(numerator: str, denominator: str) -> str:
    """Build SQL for a ratio rounded half up to two decimal places using integer arithmetic.

    The result is NULL if the denominator is zero.
    """
    return (
        f"((200 * {numerator} + {denominator}) // nullif(2 * {denominator}, 0)) / 100"
    )


def sessions_sql(source: str, *group_cols: str) -> str:
    """Build a query that aggregates the actions in ``source`` into session summaries."""
    keys = ", ".join([*group_cols, "session_id"])
    return f"""
        SELECT {keys}, min(user_id) AS user_id,
            min(action_time) AS start_time, max(action_time) AS end_time,
            date_diff('second', min(action_time), max(action_time)) AS visit_length,
            count(*) AS step_length,
            list_sort(list_distinct(list(search_keyword))) AS search_keywords,
            list_sort(list_distinct(list(click_category_id))) AS click_category_ids
        FROM {source} GROUP BY {keys}"""


ACTIONS_CTE = f"""actions AS MATERIALIZED (
    SELECT * FROM (
        SELECT {day_sql("date")} AS date, nullif(user_id, -1) AS user_id, session_id, page_id,
            {time_sql("action_time")} AS action_time,
            nullif(search_keyword, '') AS search_keyword,
            nullif(click_category_id, -1) AS click_category_id,
            nullif(click_product_id, -1) AS click_product_id,
            {ids_sql("order_category_ids")} AS order_category_ids,
            {ids_sql("order_product_ids")} AS order_product_ids,
            {ids_sql("pay_category_ids")} AS pay_category_ids,
            {ids_sql("pay_product_ids")} AS pay_product_ids,
            nullif(city_id, -1) AS city_id
        FROM user_visit_action)
    WHERE session_id <> '' AND date IS NOT NULL AND action_time IS NOT NULL)"""

SESSIONS_CTE = f"{ACTIONS_CTE}, sessions AS ({sessions_sql('actions')})"

SEPTEMBER_SESSIONS_CTE = f"""{ACTIONS_CTE},
    september AS (FROM actions WHERE date BETWEEN '2019-09-01' AND '2019-09-30'),
    profiled AS (
        SELECT s.*, age, professional, sex, city
        FROM ({sessions_sql("september")}) s JOIN user_info USING (user_id))"""

DEFAULT_TASK_SESSIONS_CTE = f"""{SEPTEMBER_SESSIONS_CTE},
    kept AS (FROM profiled WHERE age BETWEEN 20 AND 50),
    kept_actions AS (FROM september SEMI JOIN kept USING (session_id))"""

AD_CLICKS_CTE = r"""clicks AS MATERIALIZED (
    SELECT message_id, make_timestamp(epoch_us(received_at)) AS received_at,
        epoch_ms(n[1]) AS event_time, n[2] AS province, n[3] AS city, n[4] AS user_id, n[5] AS ad_id
    FROM (
        SELECT *, try_cast(string_split(line, ' ') AS BIGINT[]) AS n FROM ad_click_log
        WHERE regexp_full_match(line, '-?\d{1,18}( -?\d{1,18}){4}'))
    WHERE n[1] BETWEEN 0 AND 253402300799999)"""

PRODUCTS_CTE = """products AS (
    SELECT product_id, product_name,
        CASE WHEN json_type(details, '$.product_status') IN ('BIGINT', 'UBIGINT')
            THEN try_cast(details ->> '$.product_status' AS INTEGER) END AS product_status
    FROM (SELECT *, try_cast(extend_info AS JSON) AS details FROM product_info))"""

CHANGES_CTE = """changes AS (
        SELECT DISTINCT * REPLACE (make_timestamp(epoch_us(changed_at)) AS changed_at)
        FROM user_changes WHERE change_type IN ('insert', 'update', 'delete')),
    last_changes AS (
        FROM changes
        QUALIFY row_number() OVER (
            PARTITION BY user_id ORDER BY changed_at DESC, change_id DESC) = 1)"""

SESSION_WINDOW_SPEC = "(PARTITION BY session_id ORDER BY action_time, page_id)"

# Report buckets as (label, condition), defined independently of those used by the Spark jobs.
VISIT_CONDITIONS = (
    ("1s_3s", "BETWEEN 1 AND 3"),
    ("4s_6s", "BETWEEN 4 AND 6"),
    ("7s_9s", "BETWEEN 7 AND 9"),
    ("10s_30s", "BETWEEN 10 AND 30"),
    ("30s_60s", "BETWEEN 31 AND 60"),
    ("1m_3m", "BETWEEN 61 AND 180"),
    ("3m_10m", "BETWEEN 181 AND 600"),
    ("10m_30m", "BETWEEN 601 AND 1800"),
    ("30m", "> 1800"),
)
STEP_CONDITIONS = (
    ("1_3", "BETWEEN 1 AND 3"),
    ("4_6", "BETWEEN 4 AND 6"),
    ("7_9", "BETWEEN 7 AND 9"),
    ("10_30", "BETWEEN 10 AND 30"),
    ("30_60", "BETWEEN 31 AND 60"),
    ("60", "> 60"),
)
BUCKET_CONDITIONS = {"visit_length": VISIT_CONDITIONS, "step_length": STEP_CONDITIONS}

REPORT_COLUMNS = "count(step_length) AS session_count, " + ", ".join(
    f"coalesce({ratio_sql(f'count(*) FILTER ({measure} {condition})', 'count(step_length)')}, 0)"
    f" AS {measure}_{label}_ratio"
    for measure, buckets in BUCKET_CONDITIONS.items()
    for label, condition in buckets
)


def histogram_sql(source: str, measure: str) -> str:
    """Build a query that counts the sessions in ``source`` per ``measure`` bucket."""
    return " UNION ALL ".join(
        f"SELECT '{label}' AS bucket, count(*) AS session_count "
        f"FROM {source} WHERE {measure} {condition}"
        for label, condition in BUCKET_CONDITIONS[measure]
    )


def category_counts_sql(source: str, *group_cols: str) -> str:
    """Build a query that counts clicks, orders and payments per category in ``source``."""
    return f"""
        SELECT {", ".join([*group_cols, "category_id"])},
            count(*) FILTER (kind = 'click') AS click_count,
            count(*) FILTER (kind = 'order') AS order_count,
            count(*) FILTER (kind = 'pay') AS pay_count
        FROM (
            SELECT *, 'click' AS kind, click_category_id AS category_id FROM {source}
            UNION ALL SELECT *, 'order', unnest(order_category_ids) FROM {source}
            UNION ALL SELECT *, 'pay', unnest(pay_category_ids) FROM {source})
        WHERE category_id IS NOT NULL GROUP BY ALL"""
