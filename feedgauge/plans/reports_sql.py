"""DuckDB SQL equivalents of the report jobs."""

from feedgauge.operators.report import COUNTERS
from feedgauge.plans.shared_sql import LIKES, LOG_CTES, VIEWS, by_dimension

_COUNTER_COLUMNS = ", ".join(COUNTERS)
_COUNTER_SUMS = ", ".join(
    f"coalesce(sum({name}), 0)::BIGINT AS {name}" for name in COUNTERS
)
_PROFILE_KEY = "event_date, user_id, os, gender, age"
_REPORT_KEY = "event_date, dimension, dimension_value"


def _received_messages_sql(condition: str = "true") -> str:
    return f"""(
    SELECT event_date, receiver_id AS user_id, count(*) AS messages_received,
           count(DISTINCT messages.user_id) AS users_received
    FROM messages WHERE receiver_id IS NOT NULL AND {condition} GROUP BY 1, 2)"""


def _user_activity_sql(condition: str = "true") -> str:
    return f"""(
    SELECT {_PROFILE_KEY}, {_COUNTER_SUMS} FROM (
        SELECT {_PROFILE_KEY}, {VIEWS} AS views, {LIKES} AS likes FROM feed WHERE {condition} GROUP BY ALL
        UNION ALL BY NAME
        FROM (SELECT {_PROFILE_KEY}, count(*) AS messages_sent, count(DISTINCT receiver_id) AS users_sent
              FROM messages WHERE {condition} GROUP BY ALL)
        LEFT JOIN {_received_messages_sql(condition)} USING (event_date, user_id))
    GROUP BY ALL)"""


def _report_sql(condition: str = "true") -> str:
    return f"(SELECT {_REPORT_KEY}, {_COUNTER_SUMS} FROM {by_dimension(_user_activity_sql(condition), 'os', 'gender', 'age')} GROUP BY ALL)"


DAILY_REPORT = f"WITH {LOG_CTES} SELECT * FROM {_report_sql()}"

REPORT_AFTER_NIGHTLY_LOAD = f"""
WITH {LOG_CTES}
SELECT * FROM stored_report WHERE event_date <> '2024-08-13' UNION ALL FROM {_report_sql("event_date = '2024-08-13'")}"""

RESTATED_REPORT_ROWS = f"""
WITH {LOG_CTES}, first_version AS {_report_sql("loaded_at <= event_date + INTERVAL 47 HOUR")}
SELECT changed.*, CASE WHEN first_version.views IS NULL THEN 'insert' ELSE 'update' END AS change_type
FROM (FROM {_report_sql()} EXCEPT FROM first_version) changed LEFT JOIN first_version USING ({_REPORT_KEY})"""

REPAIRED_REPORT = f"""
WITH best AS (
    SELECT *, count(*) OVER slice AS copies, count(DISTINCT [{_COUNTER_COLUMNS}]) OVER slice AS versions
    FROM stored_report WINDOW slice AS (PARTITION BY {_REPORT_KEY})
    QUALIFY row_number() OVER (PARTITION BY {_REPORT_KEY} ORDER BY [{_COUNTER_COLUMNS}] DESC) = 1),
totals AS (SELECT event_date, dimension, {_COUNTER_SUMS} FROM best WHERE dimension IN ('os', 'gender', 'age') GROUP BY ALL)
SELECT *, event_date IN (
    SELECT event_date FROM totals GROUP BY ALL HAVING count(*) = 3 AND count(DISTINCT [{_COUNTER_COLUMNS}]) = 1
) AS date_complete
FROM best"""

USER_ACTIVITY_DAILY = f"WITH {LOG_CTES} SELECT * FROM {_user_activity_sql()}"

USER_MESSAGES_DAILY = f"""
WITH {LOG_CTES}
SELECT event_date, user_id, coalesce(sent, 0) AS messages_sent, coalesce(contacts, 0) AS users_sent,
       coalesce(messages_received, 0) AS messages_received, coalesce(users_received, 0) AS users_received
FROM (SELECT event_date, user_id, count(*) AS sent, count(DISTINCT receiver_id) AS contacts FROM messages GROUP BY ALL)
FULL JOIN {_received_messages_sql()} USING (event_date, user_id)"""
