"""DuckDB reference queries for the discovery jobs."""

from shoptrail.plans.inputs_sql import ACTIONS_CTE, SESSION_WINDOW_SPEC

PRODUCTS_ORDERED_TOGETHER = f"""
    WITH {ACTIONS_CTE},
    baskets AS MATERIALIZED (
        SELECT row_number() OVER () AS basket, list_distinct(order_product_ids) AS products
        FROM actions WHERE len(order_product_ids) > 0),
    members AS (
        SELECT *, count(*) OVER (PARTITION BY product) AS n
        FROM (SELECT basket, unnest(products) AS product FROM baskets))
    SELECT a.product AS product_a, b.product AS product_b, count(*) AS basket_count,
        count(*) / a.n AS confidence_a, count(*) / b.n AS confidence_b,
        count(*) * (SELECT count(*) FROM baskets) / (a.n * b.n) AS lift
    FROM members a JOIN members b ON a.basket = b.basket AND a.product < b.product
    GROUP BY a.product, b.product, a.n, b.n HAVING count(*) >= 3"""

_RANK_STEPS = ", ".join(f"""scores_{step + 1} AS MATERIALIZED (
        SELECT product_id, 0.15 / n + 0.85 * (coalesce(received, 0) + (
            SELECT coalesce(sum(score), 0) FROM scores_{step}
            WHERE product_id NOT IN (SELECT source FROM shares)) / n) AS score
        FROM nodes LEFT JOIN (
            SELECT target, sum(score * share) AS received
            FROM shares JOIN scores_{step} ON product_id = source GROUP BY target)
        ON target = product_id)""" for step in range(20))

PRODUCT_CLICK_RANK = f"""
    WITH {ACTIONS_CTE},
    hops AS MATERIALIZED (
        SELECT click_product_id AS source, lead(click_product_id) OVER (
            PARTITION BY session_id ORDER BY action_time, click_product_id) AS target
        FROM actions WHERE click_product_id IS NOT NULL),
    shares AS MATERIALIZED (
        SELECT source, target, count(*) / sum(count(*)) OVER (PARTITION BY source) AS share
        FROM hops WHERE source <> target GROUP BY source, target),
    nodes AS MATERIALIZED (
        SELECT source AS product_id, count(*) OVER () AS n FROM hops GROUP BY source),
    scores_0 AS (SELECT product_id, 1 / n AS score FROM nodes), {_RANK_STEPS}
    FROM scores_20"""

LINKED_ACCOUNTS = f"""
    WITH RECURSIVE {ACTIONS_CTE},
    members AS (SELECT DISTINCT session_id, user_id FROM actions WHERE user_id IS NOT NULL),
    links AS MATERIALIZED (
        SELECT DISTINCT a.user_id, b.user_id AS other
        FROM members a JOIN members b USING (session_id)),
    reachable AS (
        FROM links
        UNION SELECT r.user_id, l.other FROM reachable r JOIN links l ON r.other = l.user_id)
    SELECT user_id, min(other) AS group_id, count(*) AS group_size
    FROM reachable GROUP BY user_id"""

PAGE_PAYMENT_PROBABILITY = f"""
    WITH RECURSIVE {ACTIONS_CTE},
    timed AS (
        SELECT *, min(action_time) FILTER (len(pay_product_ids) > 0) OVER (PARTITION BY session_id)
            AS paid_at
        FROM actions),
    chain AS MATERIALIZED (
        SELECT page_id, next_page, pays, count(*) AS n FROM (
            SELECT page_id, lead(page_id) OVER {SESSION_WINDOW_SPEC} AS next_page,
                paid_at IS NOT NULL AS pays
            FROM timed WHERE paid_at IS NULL OR action_time < paid_at)
        GROUP BY ALL),
    chances(step, page_id, moves, pay_probability) AS (
        SELECT 0, page_id, sum(n)::BIGINT, 0::DOUBLE FROM chain GROUP BY page_id
        UNION ALL
        SELECT v.step + 1, c.page_id, sum(n)::BIGINT,
            sum(n * CASE WHEN next_page IS NULL THEN pays::INTEGER ELSE v.pay_probability END)
                / sum(n)
        FROM chain c JOIN chances v ON v.page_id = coalesce(next_page, c.page_id)
        WHERE v.step < 30 GROUP BY v.step, c.page_id)
    SELECT page_id, moves, pay_probability FROM chances WHERE step = 30"""


def _patterns_sql(support_divisor: int) -> str:
    """Build CTEs that mine frequent patterns up to length 4 from ``items(session_id, item, place)``."""
    min_support = f"(SELECT greatest(count(DISTINCT session_id) / {support_divisor}, 10) FROM items)"
    level_ctes = ", ".join(
        f"""level_{length} AS MATERIALIZED (
            FROM (
                SELECT session_id, concat_ws(',', p.pattern, item) AS pattern, min(i.place) AS place
                FROM level_{length - 1} p JOIN items i USING (session_id)
                WHERE p.place IS NULL OR i.place > p.place GROUP BY 1, 2)
            QUALIFY count(*) OVER (PARTITION BY pattern) >= {min_support})"""
        for length in range(1, 5)
    )
    union_query = " UNION ALL ".join(
        f"SELECT pattern, {length} AS size, count(*) AS sessions FROM level_{length} GROUP BY 1"
        for length in range(1, 5)
    )
    return f"""level_0 AS (
        SELECT DISTINCT session_id, NULL::VARCHAR AS pattern, NULL::BIGINT AS place FROM items),
        {level_ctes}, patterns AS ({union_query})"""


FREQUENT_CATEGORY_SETS = f"""
    WITH {ACTIONS_CTE},
    items AS MATERIALIZED (
        SELECT DISTINCT session_id, click_category_id AS item, click_category_id AS place
        FROM actions WHERE click_category_id IS NOT NULL),
    {_patterns_sql(500)}
    SELECT pattern AS category_ids, size AS set_size, sessions AS session_count FROM patterns"""

FREQUENT_PAGE_SEQUENCES = f"""
    WITH {ACTIONS_CTE},
    items AS MATERIALIZED (
        SELECT session_id, page_id AS item, row_number() OVER {SESSION_WINDOW_SPEC} AS place
        FROM actions),
    {_patterns_sql(50)}
    SELECT pattern AS page_ids, size AS page_count, sessions AS session_count
    FROM patterns WHERE size > 1"""

SIMILAR_SESSIONS = f"""
    WITH {ACTIONS_CTE},
    members AS MATERIALIZED (
        SELECT session_id, click_product_id, count(*) OVER (PARTITION BY session_id) AS size
        FROM actions WHERE click_product_id IS NOT NULL
        GROUP BY session_id, click_product_id QUALIFY size >= 10)
    SELECT a.session_id AS session_a, b.session_id AS session_b,
        count(*) / (a.size + b.size - count(*)) AS similarity
    FROM members a JOIN members b USING (click_product_id) WHERE a.session_id < b.session_id
    GROUP BY a.session_id, b.session_id, a.size, b.size HAVING similarity >= 0.7::DOUBLE"""
