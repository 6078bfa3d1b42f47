"""DuckDB reference queries for the user jobs."""

from shoptrail.plans.inputs_sql import ACTIONS_CTE, CHANGES_CTE, SESSIONS_CTE

_HISTORY_CTE = f"""{CHANGES_CTE},
    periods AS (
        SELECT *, changed_at AS valid_from, lead(changed_at) OVER (
            PARTITION BY user_id ORDER BY changed_at NULLS FIRST, change_id) AS valid_to
        FROM (FROM user_info UNION ALL BY NAME FROM changes)),
    history AS (
        SELECT user_id,
            row_number() OVER (PARTITION BY user_id ORDER BY valid_from NULLS FIRST)::INTEGER
                AS version_no,
            valid_from, valid_to, age, professional, city, sex
        FROM periods
        WHERE change_type IS DISTINCT FROM 'delete' AND coalesce(valid_from <> valid_to, true))"""

DATABASE_USER_QUERY = "FROM user_info WHERE age BETWEEN 20 AND 50"

APPLY_USER_CHANGES = f"""
    WITH {CHANGES_CTE}
    FROM user_info ANTI JOIN last_changes USING (user_id)
    UNION ALL
    SELECT user_id, username, name, age, professional, city, sex
    FROM last_changes WHERE change_type <> 'delete'"""

USER_PROFILE_HISTORY = f"WITH {_HISTORY_CTE} FROM history"

SESSIONS_WITH_PROFILE_AS_OF = f"""
    WITH {SESSIONS_CTE}, {_HISTORY_CTE}
    SELECT session_id, user_id, start_time, age, professional, city, sex
    FROM sessions JOIN history USING (user_id)
    WHERE coalesce(valid_from <= start_time, true) AND coalesce(valid_to > start_time, true)"""

USER_ACTIVITY_PROFILE = f"""
    WITH {ACTIONS_CTE},
    favorites AS (
        SELECT user_id, click_category_id AS favorite FROM actions
        WHERE click_category_id IS NOT NULL GROUP BY user_id, click_category_id
        QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY count(*) DESC, favorite) = 1)
    SELECT user_id, count(DISTINCT session_id) AS session_count,
        count(DISTINCT action_time::DATE) AS active_days,
        count(search_keyword) AS search_count, count(click_product_id) AS click_count,
        count(*) FILTER (len(order_product_ids) > 0) AS order_count,
        count(*) FILTER (len(pay_product_ids) > 0) AS pay_count,
        max(action_time) AS last_action_time, min(favorite) AS top_category_id
    FROM user_info LEFT JOIN actions USING (user_id) LEFT JOIN favorites USING (user_id)
    GROUP BY user_id"""

WEEKLY_RETENTION = f"""
    WITH {ACTIONS_CTE},
    weeks AS (
        SELECT DISTINCT user_id, date_trunc('week', action_time)::DATE AS week
        FROM actions WHERE user_id IS NOT NULL),
    cohorts AS (
        SELECT user_id, min(week) AS cohort_week,
            count(*) OVER (PARTITION BY min(week)) AS cohort_users
        FROM weeks GROUP BY user_id)
    SELECT cohort_week, ((week - cohort_week) // 7)::INTEGER AS week_offset, cohort_users,
        count(*) AS active_users, count(*) / cohort_users AS retention
    FROM weeks JOIN cohorts USING (user_id) GROUP BY cohort_week, week, cohort_users"""

ROLLING_ACTIVE_USERS = f"""
    WITH {ACTIONS_CTE}, active AS (SELECT DISTINCT date AS day, user_id FROM actions)
    SELECT date, count(DISTINCT user_id) FILTER (day = date) AS users_1_day,
        count(DISTINCT user_id) FILTER (date - day < 7) AS users_7_days,
        count(DISTINCT user_id) AS users_28_days
    FROM (SELECT DISTINCT date FROM actions) JOIN active ON day BETWEEN date - 27 AND date
    GROUP BY date"""

TIME_TO_FIRST_PAYMENT = f"""
    WITH {ACTIONS_CTE},
    waits AS (
        SELECT min(action_time) FILTER (len(pay_product_ids) > 0) AS paid_at,
            coalesce(paid_at, (SELECT max(action_time) FROM actions))::DATE
                - min(action_time)::DATE AS wait
        FROM actions WHERE user_id IS NOT NULL GROUP BY user_id),
    days AS (
        SELECT wait::INTEGER AS wait_days,
            (SELECT count(*) FROM waits longer WHERE longer.wait >= w.wait) AS users_waiting,
            count(paid_at) AS first_payers, count(*) - count(paid_at) AS still_unpaid
        FROM waits w GROUP BY wait)
    SELECT *, 1 - product(1 - first_payers / users_waiting) OVER (ORDER BY wait_days) AS paid_share
    FROM days"""
