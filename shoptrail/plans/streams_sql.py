"""DuckDB reference queries for the streaming jobs' output after all input is processed."""

from shoptrail.plans.inputs_sql import (
    ACTIONS_CTE,
    AD_CLICKS_CTE,
    CHANGES_CTE,
    DEFAULT_TASK_SESSIONS_CTE,
    SESSION_WINDOW_SPEC,
    REPORT_COLUMNS,
    category_counts_sql,
    day_sql,
    ratio_sql,
    time_sql,
)

_TIMELY = f"""{AD_CLICKS_CTE},
    timely AS (FROM clicks WHERE abs(epoch_us(event_time) - epoch_us(received_at)) <= 600000000)"""

_LISTED = f"""{AD_CLICKS_CTE},
    listed AS (
        SELECT user_id, min(day) AS first_day, max(n) AS peak_clicks
        FROM (SELECT user_id, ad_id, event_time::DATE AS day, count(*) AS n
            FROM clicks GROUP BY ALL)
        WHERE n >= 20 GROUP BY user_id)"""

_PUBLISHED = """published AS (
    SELECT *, (micros - (micros % 1000 + 1000) % 1000) // 1000 || ' ' || province || ' ' || city
        || ' ' || user_id || ' ' || ad_id AS line
    FROM (SELECT *, epoch_us(event_time) AS micros FROM ad_click_outbox) WHERE line IS NOT NULL)"""

PUBLISH_AD_CLICKS = f"WITH {_PUBLISHED} SELECT line FROM published"

INGEST_AD_CLICKS = f"WITH {AD_CLICKS_CTE} FROM clicks"

AD_CLICKS_PER_MINUTE = f"""
    WITH {_TIMELY}
    SELECT strftime(event_time, '%Y%m%d%H%M') AS minute_key, ad_id, count(*) AS click_count
    FROM timely GROUP BY ALL"""

PUBLISH_AND_COUNT_AD_CLICKS = rf"""
    WITH {_PUBLISHED}
    SELECT strftime(make_timestamp(micros), '%Y%m%d%H%M') AS minute_key, ad_id,
        count(*) AS click_count
    FROM published
    WHERE year(make_timestamp(micros)) BETWEEN 1970 AND 9999
        AND NOT regexp_matches(line, '\d{{19}}')
    GROUP BY ALL"""

STREAM_AD_HOUR_TREND = f"""
    WITH {_TIMELY}
    SELECT time_bucket(INTERVAL 10 MINUTES, event_time) - to_minutes(10 * back) AS window_start,
        ad_id, count(*) AS click_count, count(DISTINCT user_id) AS user_count
    FROM (SELECT *, unnest(range(6)) AS back FROM timely) GROUP BY ALL"""

STREAM_UNIQUE_AD_CLICKS = f"""
    WITH {_TIMELY} SELECT DISTINCT event_time, province, city, user_id, ad_id FROM timely"""

STREAM_AD_CLICK_BURSTS = f"""
    WITH {_TIMELY},
    marked AS (
        SELECT *, coalesce(epoch_ms(event_time) - lag(epoch_ms(event_time)) OVER w > 300000, true)
            AS opens
        FROM timely WINDOW w AS (PARTITION BY user_id ORDER BY event_time)),
    numbered AS (
        SELECT *, sum(opens::INTEGER) OVER (PARTITION BY user_id ORDER BY event_time) AS burst
        FROM marked)
    SELECT user_id, min(event_time) AS first_click, max(event_time) AS last_click,
        count(*) AS click_count, count(DISTINCT ad_id) AS ad_count
    FROM numbered GROUP BY user_id, burst"""

STREAM_AD_BLOCKLIST = f"WITH {_LISTED} FROM listed"

STREAM_AD_CITY_COUNTS = f"""
    WITH {AD_CLICKS_CTE}
    SELECT event_time::DATE AS click_day, province, city, ad_id, city_name, area,
        count(*) AS click_count
    FROM clicks LEFT JOIN city_info ON city = city_id GROUP BY ALL"""

STREAM_PROVINCE_TOP_ADS = f"""
    WITH {_LISTED},
    totals AS (
        SELECT event_time::DATE AS click_day, province, ad_id, count(*) AS click_count
        FROM clicks ANTI JOIN listed USING (user_id) GROUP BY ALL)
    SELECT click_day, province, row_number() OVER (
            PARTITION BY click_day, province ORDER BY click_count DESC, ad_id)::INTEGER AS rank_no,
        ad_id, click_count
    FROM totals QUALIFY rank_no <= 3"""

STREAM_AD_CLICK_ORDERS = f"""
    WITH {_TIMELY}, {ACTIONS_CTE}
    SELECT message_id, user_id, ad_id, event_time AS click_time, session_id,
        action_time AS order_time
    FROM timely JOIN actions USING (user_id)
    WHERE len(order_product_ids) > 0
        AND action_time BETWEEN event_time AND event_time + INTERVAL 30 MINUTES"""

STREAM_SESSION_AGGR_STAT = (
    f"WITH {DEFAULT_TASK_SESSIONS_CTE} SELECT {REPORT_COLUMNS} FROM kept"
)

STREAM_HOURLY_TOP_CATEGORIES = f"""
    WITH {ACTIONS_CTE}, hourly AS (SELECT *, date_trunc('hour', action_time) AS hour_start FROM actions)
    SELECT hour_start, row_number() OVER (PARTITION BY hour_start
            ORDER BY click_count DESC, order_count DESC, pay_count DESC, category_id)::INTEGER
            AS rank_no,
        category_id, click_count, order_count, pay_count
    FROM ({category_counts_sql("hourly", "hour_start")}) QUALIFY rank_no <= 10"""

STREAM_PAGE_CONVERSION = f"""
    WITH {ACTIONS_CTE},
    moves AS (SELECT *, lead(page_id) OVER {SESSION_WINDOW_SPEC} AS next_page FROM actions)
    SELECT action_time::DATE AS action_day, page_id AS from_page, page_id + 1 AS to_page,
        count(*) AS visits, count(*) FILTER (next_page = page_id + 1) AS transitions,
        {ratio_sql("transitions", "visits")} AS rate
    FROM moves WHERE page_id BETWEEN 1 AND 6 GROUP BY action_day, page_id"""

STREAM_USER_PROFILE_MERGE = f"""
    WITH {CHANGES_CTE}
    SELECT *, NULL::BIGINT AS last_change_id FROM user_info ANTI JOIN last_changes USING (user_id)
    UNION ALL
    SELECT user_id, username, name, age, professional, city, sex, change_id
    FROM last_changes WHERE change_type <> 'delete'"""

STREAM_ACTION_QUALITY = f"""
    WITH checked AS (
        SELECT *, if({day_sql("date")} IS NULL, 'unknown', date) AS filed_day,
            CASE WHEN coalesce(session_id, '') = '' THEN 'no_session'
                WHEN filed_day = 'unknown' THEN 'bad_date'
                WHEN {time_sql("action_time")} IS NULL THEN 'bad_time' END AS reason
        FROM user_visit_action),
    days AS (
        SELECT filed_day,
            count(*) FILTER (reason = 'no_session') AS no_session,
            count(*) FILTER (reason = 'bad_date') AS bad_date,
            count(*) FILTER (reason = 'bad_time') AS bad_time,
            count(*) FILTER (reason IS NULL) AS valid,
            valid - count(DISTINCT checked) FILTER (reason IS NULL) AS repeated,
            count(*) FILTER (reason IS NULL AND date > action_time[:10]) AS filed_late,
            count(*) FILTER (reason IS NULL AND user_id <> -1
                AND user_id NOT IN (SELECT user_id FROM user_info)) AS unknown_user,
            count(*) FILTER (reason IS NULL AND click_product_id <> -1
                AND click_product_id NOT IN (SELECT product_id FROM product_info))
                AS unknown_product,
            count(*) FILTER (reason IS NULL AND city_id <> -1
                AND city_id NOT IN (SELECT city_id FROM city_info)) AS unknown_city
        FROM checked GROUP BY filed_day)
    UNPIVOT days ON COLUMNS(* EXCLUDE filed_day) INTO NAME check_name VALUE row_count"""
