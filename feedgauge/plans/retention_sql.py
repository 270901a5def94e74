"""DuckDB SQL equivalents of the retention and audience jobs."""

from feedgauge.plans.shared_sql import BOTH_ARMS, FEED_CTE, LOG_CTES, by_dimension


def _retention_matrix_ctes(relation: str, segment_columns: str) -> str:
    return f"""
    members AS (SELECT user_id, {segment_columns}, min(event_date) AS start_dt FROM {relation} GROUP BY ALL),
    activity AS (SELECT DISTINCT user_id, event_date AS action_dt FROM {relation}),
    matrix AS (
        SELECT {segment_columns}, start_dt, cohort_size, action_dt, (action_dt - start_dt)::INT AS days,
               count(*) AS retained_users, count(*) / cohort_size AS retention_rate
        FROM (SELECT *, count(*) OVER (PARTITION BY {segment_columns}, start_dt) AS cohort_size FROM members)
        JOIN activity USING (user_id)
        GROUP BY {segment_columns}, start_dt, cohort_size, action_dt)"""


_WEIGHTED_RETENTION = """sum(retained_users)::BIGINT AS retained, sum(cohort_size)::BIGINT AS weight,
    round_even(100 * sum(retained_users) / sum(cohort_size), 0)::INT AS retention_pct"""
_RECENT_MATRIX = _retention_matrix_ctes(
    "(FROM feed WHERE event_date >= '2024-07-15')", "source"
)
_COHORT_WEEK_FILTER = (
    "days BETWEEN 1 AND 7 AND start_dt BETWEEN '2024-07-29' AND '2024-08-04'"
)
_WEEK_START = "date_trunc('week', event_date)::DATE AS week_dt"
_WEEKS_CTE = f"weeks AS (SELECT DISTINCT user_id, {_WEEK_START} FROM feed)"

RETENTION_BY_SOURCE = f"""
WITH {FEED_CTE}, {_RECENT_MATRIX}
SELECT source, {_WEIGHTED_RETENTION} FROM matrix WHERE {_COHORT_WEEK_FILTER} GROUP BY source"""

RETENTION_COHORT_WEEK = f"""
WITH {FEED_CTE}, {_RECENT_MATRIX}
SELECT * FROM matrix WHERE {_COHORT_WEEK_FILTER} AND source IN ('ads', 'organic')"""

RETENTION_MATRIX = (
    f"WITH {FEED_CTE}, {_retention_matrix_ctes('feed', 'source')} SELECT * FROM matrix"
)

RETENTION_CURVE_DENSE = f"""
WITH {FEED_CTE}, {_retention_matrix_ctes("(FROM feed WHERE event_date <= '2024-08-14')", "source")}
SELECT source, days::INT AS days, count(*) AS observable_users, count(action_dt) AS retained_users,
       count(action_dt) / count(*) AS retention_rate
FROM (SELECT *, unnest(range(DATE '2024-08-14' - start_dt + 1)) AS days FROM members) m
LEFT JOIN activity a ON a.user_id = m.user_id AND action_dt = start_dt + days::INT
GROUP BY ALL"""

RETENTION_BY_SEGMENT = f"""
WITH {FEED_CTE}, {_retention_matrix_ctes(by_dimension("feed", "os", "gender", "age"), "dimension, dimension_value")}
SELECT dimension, dimension_value, date_trunc('week', start_dt)::DATE AS cohort_week, {_WEIGHTED_RETENTION}
FROM matrix WHERE days BETWEEN 1 AND 7 GROUP BY ALL"""

CAMPAIGN_COHORT_RETENTION = f"""
WITH {FEED_CTE}, {_retention_matrix_ctes("feed", "source")},
arrivals AS (
    SELECT user_id, source, start_dt, count(*) FILTER (action_dt - start_dt BETWEEN 1 AND 7) AS active
    FROM members JOIN activity USING (user_id) GROUP BY ALL),
periods AS (
    SELECT campaign_id, 'baseline' AS period, baseline_start AS first_day, start_date - 1 AS last_day FROM campaigns
    UNION ALL SELECT campaign_id, 'campaign', start_date, end_date FROM campaigns
    UNION ALL SELECT campaign_id, 'followup', end_date + 1, followup_end FROM campaigns)
SELECT campaign_id, period, source, count(*) AS new_users, sum(active)::BIGINT AS retained_days,
       avg(active) / 7 AS retention_rate
FROM arrivals JOIN periods ON start_dt BETWEEN first_day AND last_day GROUP BY ALL"""

EXPERIMENT_RETENTION = f"""
WITH {FEED_CTE},
entrants AS (
    SELECT experiment_id, arm, user_id, min(event_date) AS entered
    FROM (SELECT *, {BOTH_ARMS} FROM experiments)
    JOIN feed USING (exp_group) WHERE event_date BETWEEN start_date AND end_date GROUP BY ALL)
SELECT experiment_id, arm, days, count(*) AS arm_users, count(event_date) AS retained_users,
       count(event_date) / count(*) AS retention_rate
FROM (SELECT *, unnest(range(1, 8))::INT AS days FROM entrants) e
LEFT JOIN (SELECT DISTINCT user_id, event_date FROM feed) a ON a.user_id = e.user_id AND event_date = entered + days
GROUP BY ALL"""

COHORT_TABLE = f"""
WITH {FEED_CTE}
SELECT *, count(*) OVER (PARTITION BY source, start_dt) AS cohort_size
FROM (SELECT user_id, source, min(event_date) AS start_dt, max(event_date) AS last_dt FROM feed GROUP BY ALL)"""

WEEKLY_AUDIENCE = f"""
WITH {FEED_CTE}, {_WEEKS_CTE}
SELECT coalesce(now.week_dt, earlier.week_dt + 7) AS week_dt,
       CASE WHEN now.user_id IS NULL THEN 'gone' WHEN earlier.user_id IS NULL THEN 'new' ELSE 'retained' END AS status,
       sum(CASE WHEN now.user_id IS NULL THEN -1 ELSE 1 END)::BIGINT AS cnt_users
FROM weeks now FULL JOIN weeks earlier ON now.user_id = earlier.user_id AND now.week_dt = earlier.week_dt + 7
WHERE now.user_id IS NOT NULL OR earlier.week_dt < '2024-08-12'
GROUP BY 1, 2"""

WEEKLY_AUDIENCE_BY_PRODUCT = f"""
WITH {LOG_CTES},
weeks AS (
    SELECT *, week_dt = min(week_dt) OVER (PARTITION BY product, user_id) AS is_first FROM (
        SELECT unnest(['feed', 'app']) AS product, user_id, {_WEEK_START} FROM feed
        UNION SELECT unnest(['messenger', 'app']), user_id, {_WEEK_START} FROM messages))
SELECT coalesce(now.product, earlier.product) AS product, coalesce(now.week_dt, earlier.week_dt + 7) AS week_dt,
       CASE WHEN now.user_id IS NULL THEN 'gone' WHEN now.is_first THEN 'new'
            WHEN earlier.user_id IS NULL THEN 'returning' ELSE 'retained' END AS status,
       sum(CASE WHEN now.user_id IS NULL THEN -1 ELSE 1 END)::BIGINT AS cnt_users
FROM weeks now FULL JOIN weeks earlier
    ON now.product = earlier.product AND now.user_id = earlier.user_id AND now.week_dt = earlier.week_dt + 7
WHERE now.user_id IS NOT NULL OR earlier.week_dt < '2024-08-12'
GROUP BY 1, 2, 3"""

USER_WEEK_CALENDAR = f"""
WITH {FEED_CTE}, {_WEEKS_CTE}
SELECT user_id, own.week_dt, list(other.week_dt ORDER BY other.week_dt) AS weeks,
       CASE WHEN bool_or(other.week_dt = own.week_dt - 7) THEN 'retained' ELSE 'new' END AS status,
       bool_or(other.week_dt = own.week_dt + 7) AS active_next_week
FROM weeks own JOIN weeks other USING (user_id) GROUP BY 1, 2"""

LAPSED_USERS = f"""
WITH {LOG_CTES}, {_WEEKS_CTE},
gone AS (SELECT user_id, week_dt + 7 AS gone_week FROM weeks WHERE week_dt < '2024-08-12' EXCEPT FROM weeks)
SELECT *,
       (SELECT min(week_dt) FROM weeks w WHERE w.user_id = gone.user_id AND week_dt > gone_week) AS return_week,
       EXISTS (FROM (SELECT user_id, {_WEEK_START} FROM messages) m
               WHERE m.user_id = gone.user_id AND week_dt = gone_week) AS still_messaging
FROM gone"""
