"""DuckDB reference queries for the alert jobs."""

from feedgauge.functions.messages import ALERT_FORMAT
from feedgauge.plans.metrics_sql import intraday_sql
from feedgauge.plans.shared_sql import LOG_CTES


def alert_checks_sql(
    buckets_sql: str,
    *segment_cols: str,
    a: float = 4,
    frame: str = "3 PRECEDING AND 1 PRECEDING",
) -> str:
    """Build a subquery that checks each bucket's metric values against IQR bands computed over the window `frame`."""
    partition_keys = ", ".join([*segment_cols, "metric"])
    return f"""(
    SELECT *, CASE WHEN abs(q25 - {a} * (q75 - q25)) <= 1e-12 THEN 0 ELSE q25 - {a} * (q75 - q25) END AS low,
           q75 + {a} * (q75 - q25) AS up, value < low - 1e-9 AS is_drop, value > up + 1e-9 AS is_spike,
           coalesce(is_drop OR is_spike, false) AS is_alert, abs(1 - value / nullif(previous, 0)) AS deviation
    FROM (
        SELECT *, lag(value) OVER (PARTITION BY {partition_keys} ORDER BY ts) AS previous,
               quantile_cont(framed, 0.25) OVER frame AS q25, quantile_cont(framed, 0.75) OVER frame AS q75
        FROM (
            SELECT *, CASE WHEN ts < max(ts) OVER (PARTITION BY {partition_keys}) THEN value END AS framed
            FROM (SELECT *, unnest(['feed_users', 'views', 'likes', 'ctr', 'message_users', 'messages']) AS metric,
                         unnest([feed_users, views, likes, ctr, message_users, messages]) AS value
                  FROM {buckets_sql}))
        WINDOW frame AS (PARTITION BY {partition_keys} ORDER BY ts ROWS BETWEEN {frame})))"""


def _format_two_decimals(value: str) -> str:
    return f"printf('%.2f', round_even(round(100 * {value}, 8), 0) / 100)"


LATEST_ALERT_CHECKS = f"""
WITH {LOG_CTES}
SELECT metric, ts, value, previous, low, up, is_alert, deviation,
       CASE WHEN is_alert THEN printf('{ALERT_FORMAT}', metric, {_format_two_decimals("value")},
                                      coalesce({_format_two_decimals("100 * deviation")} || '%', 'n/a'))
       END AS message
FROM {alert_checks_sql(intraday_sql(condition="time >= '2024-08-04 23:00:00' AND time < '2024-08-05 23:00:00'"))}
QUALIFY ts = max(ts) OVER ()"""

ANOMALY_BANDS = f"""
WITH {LOG_CTES}
SELECT metric, ts, value, q25, q75, low, up FROM {alert_checks_sql(intraday_sql(), a=3, frame="3 PRECEDING AND 1 FOLLOWING")}"""

ALERT_REPLAY = f"""
WITH {LOG_CTES} SELECT metric, ts, value, previous, low, up, deviation FROM {alert_checks_sql(intraday_sql())} WHERE is_alert"""

SEGMENT_ALERTS = f"""
WITH {LOG_CTES}
SELECT os, gender, metric, ts::DATE AS event_date, count(*) AS n_checked, count(*) FILTER (is_drop) AS n_drops,
       count(*) FILTER (is_spike) AS n_spikes
FROM {alert_checks_sql(intraday_sql("os", "gender"), "os", "gender")} WHERE is_drop IS NOT NULL GROUP BY ALL"""

ALERT_THRESHOLD_SWEEP = f"WITH {LOG_CTES}, buckets AS MATERIALIZED {intraday_sql()}" + " UNION ALL ".join(
    f"""
    SELECT metric, {a}::DOUBLE AS a, {n} AS n, count(is_drop) AS n_checked, count(*) FILTER (is_alert) AS n_alerts
    FROM {alert_checks_sql("buckets", a=a, frame=f"{n // 2 + 1} PRECEDING AND 1 PRECEDING")} GROUP BY metric"""
    for a in (1.5, 3, 4, 6)
    for n in (4, 8, 16, 96)
)
