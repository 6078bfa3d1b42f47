"""DuckDB reference queries for the sales jobs."""

from shoptrail.plans.inputs_sql import (
    ACTIONS_CTE,
    AD_CLICKS_CTE,
    PRODUCTS_CTE,
    SESSIONS_CTE,
    category_counts_sql,
)


def _funnel_step_sql(previous_cte: str, condition: str) -> str:
    return f"""
        SELECT session_id, min(action_time) AS start_time
        FROM actions JOIN {previous_cte} p USING (session_id)
        WHERE {condition} AND action_time >= p.start_time GROUP BY session_id"""


PURCHASE_FUNNEL = f"""
    WITH {SESSIONS_CTE},
    s AS ({_funnel_step_sql("sessions", "search_keyword IS NOT NULL")}),
    c AS ({_funnel_step_sql("s", "click_product_id IS NOT NULL")}),
    o AS ({_funnel_step_sql("c", "len(order_product_ids) > 0")}),
    p AS ({_funnel_step_sql("o", "len(pay_product_ids) > 0")})
    SELECT sessions.start_time::DATE AS start_day, count(*) AS session_count,
        count(s.start_time) AS searched, count(c.start_time) AS clicked,
        count(o.start_time) AS ordered, count(p.start_time) AS paid
    FROM sessions LEFT JOIN s USING (session_id) LEFT JOIN c USING (session_id)
        LEFT JOIN o USING (session_id) LEFT JOIN p USING (session_id)
    GROUP BY start_day"""

TOP_KEYWORDS_PER_DAY = f"""
    WITH {ACTIONS_CTE},
    counts AS (
        SELECT date, search_keyword AS keyword, count(DISTINCT session_id) AS session_count,
            count(*) AS searches
        FROM actions WHERE search_keyword IS NOT NULL GROUP BY ALL)
    SELECT date, row_number() OVER (
            PARTITION BY date ORDER BY session_count DESC, searches DESC, keyword)::INTEGER
            AS rank_no,
        keyword, session_count, searches
    FROM counts QUALIFY rank_no <= 10"""

SEARCH_CLICK_THROUGH = f"""
    WITH {ACTIONS_CTE},
    searched AS (FROM actions WHERE search_keyword IS NOT NULL),
    clicked AS (FROM actions WHERE click_product_id IS NOT NULL)
    SELECT s.search_keyword AS keyword, count(*) AS searches,
        count(*) FILTER (
            c.action_time <= least(s.action_time + INTERVAL 300 SECONDS, n.action_time))
            AS successes,
        successes / searches AS click_rate
    FROM searched s
    ASOF LEFT JOIN clicked c ON s.session_id = c.session_id AND s.action_time < c.action_time
    ASOF LEFT JOIN searched n ON s.session_id = n.session_id AND s.action_time < n.action_time
    GROUP BY keyword"""

AREA_TOP_PRODUCTS = f"""
    WITH {ACTIONS_CTE}, {PRODUCTS_CTE}
    SELECT area,
        row_number() OVER (
            PARTITION BY area ORDER BY count(*) DESC, product_id)::INTEGER AS rank_no,
        product_id, count(*) AS click_count,
        string_agg(DISTINCT city_name, ',' ORDER BY city_name) AS city_names,
        product_name, product_status
    FROM actions JOIN city_info USING (city_id) JOIN products ON product_id = click_product_id
    WHERE date BETWEEN '2019-09-01' AND '2019-09-30' AND area IS NOT NULL
    GROUP BY area, product_id, product_name, product_status QUALIFY rank_no <= 3"""

CATEGORY_DAILY_TREND = f"""
    WITH {ACTIONS_CTE}, daily AS ({category_counts_sql("actions", "date")})
    SELECT d.*,
        coalesce(sum(e.click_count) FILTER (e.date = d.date - 1), 0)::BIGINT AS clicks_day_before,
        sum(e.click_count)::BIGINT AS clicks_7_days
    FROM daily d JOIN daily e
        ON d.category_id = e.category_id AND e.date BETWEEN d.date - 6 AND d.date
    GROUP BY ALL"""

UNPAID_ORDERS = f"""
    WITH {ACTIONS_CTE},
    ordered AS (
        SELECT DISTINCT * FROM (
            SELECT user_id, session_id, action_time AS order_time,
                unnest(order_product_ids) AS product_id
            FROM actions WHERE user_id IS NOT NULL)),
    paid AS (SELECT user_id, action_time, unnest(pay_product_ids) AS product_id FROM actions)
    FROM ordered o ANTI JOIN paid p ON o.user_id = p.user_id AND o.product_id = p.product_id
        AND p.action_time BETWEEN o.order_time AND o.order_time + INTERVAL 1800 SECONDS"""

AD_CLICK_ATTRIBUTION = f"""
    WITH {ACTIONS_CTE}, {AD_CLICKS_CTE},
    payments AS (
        SELECT row_number() OVER () AS payment, user_id, action_time
        FROM actions WHERE len(pay_product_ids) > 0),
    credited AS (
        FROM payments JOIN clicks USING (user_id)
        WHERE event_time BETWEEN action_time - INTERVAL 24 HOURS AND action_time
        QUALIFY row_number() OVER (PARTITION BY payment ORDER BY event_time DESC, ad_id) = 1)
    SELECT ad_id, click_count,
        count(payment) AS payment_count, count(DISTINCT user_id) AS paying_users
    FROM (SELECT ad_id, count(*) AS click_count FROM clicks GROUP BY ad_id)
    LEFT JOIN credited USING (ad_id) GROUP BY ad_id, click_count"""

WRITE_BACK_PRODUCT_COUNTS = f"""
    WITH {ACTIONS_CTE},
    counts AS (
        SELECT product_id, count(*) FILTER (kind = 'click') AS click_count,
            count(*) FILTER (kind = 'order') AS order_count,
            count(*) FILTER (kind = 'pay') AS pay_count
        FROM (
            SELECT 'click' AS kind, click_product_id AS product_id FROM actions
            UNION ALL SELECT 'order', unnest(order_product_ids) FROM actions
            UNION ALL SELECT 'pay', unnest(pay_product_ids) FROM actions)
        GROUP BY product_id)
    FROM product_info LEFT JOIN counts USING (product_id)"""
