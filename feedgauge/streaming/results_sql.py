"""DuckDB SQL for the expected output of each streaming job after it has processed all available input."""

from feedgauge.plans.alerts_sql import alert_checks_sql
from feedgauge.plans.experiments_sql import EXPERIMENT_T_TESTS
from feedgauge.plans.ingest_sql import validated_lines_ctes
from feedgauge.plans.metrics_sql import INTRADAY_METRICS, QUARTER_HOUR, intraday_sql
from feedgauge.plans.shared_sql import FEED_CTE, LOG_CTES

_BUCKET_CLOSE_TIME = f"{QUARTER_HOUR} + INTERVAL 75 MINUTE"
_LAST_LOAD_TIME = """(
    SELECT make_timestamp(epoch_us(max(loaded_at)))
    FROM (SELECT loaded_at FROM feed_actions UNION ALL SELECT loaded_at FROM message_actions))"""
_CLOSED_BUCKETS = intraday_sql(
    condition=f"loaded_at <= {_BUCKET_CLOSE_TIME} AND {_BUCKET_CLOSE_TIME} < {_LAST_LOAD_TIME}"
)

FEED_INTRADAY = f"SELECT * EXCLUDE (message_users, messages) FROM ({INTRADAY_METRICS}) WHERE feed_users IS NOT NULL"

CLOSED_INTRADAY = f"WITH {LOG_CTES} SELECT * FROM {_CLOSED_BUCKETS}"

CLOSED_BUCKET_ALERTS = f"WITH {LOG_CTES} SELECT metric, ts, value, low, up, deviation FROM {alert_checks_sql(_CLOSED_BUCKETS)} WHERE is_alert"

CLOSED_BUCKET_ALERT_CHARTS = f"""
WITH {LOG_CTES}, closed AS MATERIALIZED {_CLOSED_BUCKETS},
alerts AS MATERIALIZED (SELECT metric, ts AS alert_ts FROM {alert_checks_sql("closed")} WHERE is_alert),
shown AS (
    SELECT * FROM (SELECT DISTINCT alert_ts FROM alerts)
    JOIN closed ON ts > alert_ts - INTERVAL 24 HOUR AND ts <= alert_ts)
SELECT metric, alert_ts, ts, value, low, up
FROM {alert_checks_sql("shown", "alert_ts", frame="3 PRECEDING AND CURRENT ROW")} JOIN alerts USING (metric, alert_ts)"""

EXPERIMENT_MONITOR = f"""
SELECT * EXCLUDE (method, t, df) FROM ({EXPERIMENT_T_TESTS}) WHERE method = 'welch' AND n_test + n_control > 0"""

FIRST_WEEK_RETENTION = f"""
WITH {FEED_CTE},
members AS (
    SELECT *, count(*) OVER (PARTITION BY start_dt) AS cohort_size
    FROM (SELECT user_id, min(event_date) AS start_dt FROM feed GROUP BY ALL))
SELECT start_dt, (event_date - start_dt)::INT AS days, cohort_size, count(DISTINCT user_id) AS retained_users,
       retained_users / cohort_size AS retention_rate
FROM members JOIN feed USING (user_id) WHERE event_date <= start_dt + 7 GROUP BY 1, 2, 3"""

MESSAGE_EXPORT_ACCOUNT = (
    validated_lines_ctes(
        "messages",
        user_id="BIGINT",
        receiver_id="BIGINT",
        time="TIMESTAMP",
        gender="INT",
        age="INT",
    )
    + """
SELECT export_id, coalesce(list_has_all(names, ['user_id', 'time']), false) AS readable,
       count(*) FILTER (good) AS good_lines, count(*) FILTER (NOT good) AS bad_lines
FROM headed LEFT JOIN checked USING (export_id) WHERE log_name = 'messages' GROUP BY ALL"""
)
