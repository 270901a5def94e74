"""DuckDB SQL equivalents of the metric and digest jobs."""

from feedgauge.functions.messages import DIGEST_FORMAT
from feedgauge.plans.shared_sql import (
    CTR,
    FEED_CTE,
    LIKES,
    LOG_CTES,
    VIEWS,
    by_dimension,
)

QUARTER_HOUR = "time_bucket(INTERVAL 15 MINUTE, time)"
ENGAGEMENT_AGGREGATES = f"""{LIKES} AS likes, {VIEWS} AS views, count(DISTINCT user_id) AS dau, {CTR} AS ctr,
    count(*) / count(DISTINCT user_id) AS actions_per_user,
    count(DISTINCT post_id) FILTER (action = 'view') AS viewed_posts,
    count(DISTINCT post_id) FILTER (action = 'like') AS liked_posts"""
_KPIS = (
    f"count(DISTINCT user_id) AS dau, {VIEWS} AS views, {LIKES} AS likes, {CTR} AS ctr"
)
_CTR_TEXT = "coalesce(printf('%.1f%%', round_even(1000 * likes / nullif(views, 0), 0) / 10), 'n/a')"
_DIGEST = f"printf('{DIGEST_FORMAT}', strftime(event_date, '%d.%m.%Y'), dau, views, likes, {_CTR_TEXT})"


def intraday_sql(*segment_columns: str, condition: str = "true") -> str:
    """Build a subquery of the six metrics per segment and 15-minute bucket `ts`, over log rows matching `condition`."""
    group_keys = ", ".join([*segment_columns, f"{QUARTER_HOUR} AS ts"])
    return f"""(
    SELECT {", ".join([*segment_columns, "ts"])}, max(feed_users) AS feed_users, max(views) AS views, max(likes) AS likes,
           max(ctr) AS ctr, max(message_users) AS message_users, max(messages) AS messages
    FROM (
        SELECT {group_keys}, count(DISTINCT user_id) AS feed_users, {VIEWS} AS views, {LIKES} AS likes, {CTR} AS ctr
        FROM feed WHERE {condition} GROUP BY ALL
        UNION ALL BY NAME
        SELECT {group_keys}, count(DISTINCT user_id) AS message_users, count(*) AS messages
        FROM messages WHERE {condition} GROUP BY ALL)
    GROUP BY ALL)"""


DAILY_DIGEST = f"""
WITH {FEED_CTE}
SELECT *, CASE WHEN event_date = max(event_date) OVER () THEN {_DIGEST} END AS message
FROM (SELECT event_date, strftime(event_date, '%d.%m') AS day_label, {_KPIS}
      FROM feed WHERE event_date BETWEEN '2024-08-07' AND '2024-08-13' GROUP BY ALL)"""

SEGMENT_DIGESTS = f"""
WITH {FEED_CTE}
SELECT *, {_DIGEST} AS message
FROM (SELECT source, os, gender, event_date, {_KPIS} FROM feed WHERE event_date < '2024-08-14' GROUP BY ALL)
QUALIFY event_date = max(event_date) OVER (PARTITION BY source, os, gender)"""

KPI_CHART_SERIES = f"""
WITH {FEED_CTE}, kpis AS (SELECT source, os, event_date, {_KPIS} FROM feed GROUP BY ALL)
SELECT source, os, metric, count(*)::INT AS n_points, list(event_date ORDER BY event_date) AS dates,
       list(strftime(event_date, '%d.%m') ORDER BY event_date) AS day_labels, list(value ORDER BY event_date) AS points
FROM (SELECT *, unnest(['dau', 'views', 'likes', 'ctr']) AS metric, unnest([dau, views, likes, ctr]) AS value FROM kpis)
GROUP BY ALL"""

DAILY_ENGAGEMENT = f"""
WITH {FEED_CTE}
SELECT event_date, dimension, dimension_value, {ENGAGEMENT_AGGREGATES}
FROM {by_dimension("feed", "all", "source", "os", "gender")} GROUP BY ALL"""

INTRADAY_METRICS = f"""
WITH {LOG_CTES} SELECT ts, strftime(ts, '%H:%M') AS hm, ts::DATE AS event_date, * EXCLUDE (ts) FROM {intraday_sql()}"""
