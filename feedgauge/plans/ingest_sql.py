"""DuckDB SQL equivalents of the ingestion jobs."""

_DATE_PATTERN = "[0-9]{4}-[0-9]{2}-[0-9]{2}"


def _parse_integer_sql(expr: str, sql_type: str) -> str:
    return f"CASE WHEN regexp_full_match({expr}, '-?[0-9]+') THEN TRY_CAST({expr} AS {sql_type}) END"


def _parse_timestamp_sql(expr: str) -> str:
    matches_format = f"regexp_full_match({expr}, '{_DATE_PATTERN} ([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]')"
    return f"CASE WHEN {matches_format} AND {expr} NOT LIKE '0000%' THEN TRY_CAST({expr} AS TIMESTAMP) END"


def _nullable_field_sql(position: str) -> str:
    return rf"nullif(nullif(fields[{position}], ''), '\N')"


_EXPORT_LINES_CTES = r"""
headed AS (
    SELECT export_id, log_name, string_split_regex(body, '\r?\n') AS texts, string_split(texts[1], chr(9)) AS names
    FROM log_exports),
lines AS (
    SELECT *, string_split(line, chr(9)) AS fields
    FROM (SELECT export_id, log_name, names, texts[1] AS header, unnest(texts) AS line,
                 generate_subscripts(texts, 1)::INT AS line_no
          FROM headed)
    WHERE line NOT IN ('', header))"""


def validated_lines_ctes(log_name: str, **column_types: str) -> str:
    """Build the CTEs `headed` (one row per export) and `checked` (one log's typed lines, with a validity flag)."""
    typed_columns = []
    conditions = ["len(fields) = len(names)", "user_id IS NOT NULL", "time IS NOT NULL"]
    for name, sql_type in column_types.items():
        raw = _nullable_field_sql(f"list_position(names, '{name}')")
        parsed = {"VARCHAR": raw, "TIMESTAMP": _parse_timestamp_sql(raw)}.get(
            sql_type, _parse_integer_sql(raw, sql_type)
        )
        typed_columns.append(f"{parsed} AS {name}")
        conditions.append(f"({raw} IS NULL OR {name} IS NOT NULL)")
    return f"""
WITH {_EXPORT_LINES_CTES},
checked AS (
    SELECT export_id, line_no, {", ".join(typed_columns)}, {" AND ".join(conditions)} AS good
    FROM lines WHERE log_name = '{log_name}' AND list_has_all(names, ['user_id', 'time']))"""


def _load_audit_sql(log_name: str, table: str, dedup_columns: str) -> str:
    return f"""
SELECT '{log_name}' AS log_name, make_timestamp(epoch_us(time))::DATE AS event_date,
       count(*) FILTER (kept) AS kept_rows, count(*) FILTER (NOT kept) AS rejected_rows,
       kept_rows - count(DISTINCT ({dedup_columns})) FILTER (kept) AS repeated_rows,
       count(*) FILTER (kept AND epoch_us(loaded_at) - epoch_us(time) > 3600000000) AS late_rows,
       count(DISTINCT user_id) FILTER (kept) AS users
FROM (SELECT *, user_id IS NOT NULL AND time IS NOT NULL AS kept FROM {table}) GROUP BY 2"""


LOG_LOAD_ACCOUNT = f"""
{_load_audit_sql("feed", "feed_actions", "user_id, post_id, action, time, source, exp_group, os, gender, age")}
UNION ALL {_load_audit_sql("messages", "message_actions", "user_id, receiver_id, time, os, gender, age")}"""

EXPORTED_FEED_ROWS = (
    validated_lines_ctes(
        "feed",
        user_id="BIGINT",
        post_id="BIGINT",
        action="VARCHAR",
        time="TIMESTAMP",
        source="VARCHAR",
        exp_group="INT",
        os="VARCHAR",
        gender="INT",
        age="INT",
    )
    + " SELECT * EXCLUDE (good) FROM checked WHERE good"
)

EXPORT_COLUMN_TYPES = rf"""
WITH {_EXPORT_LINES_CTES},
header_fields AS (
    SELECT export_id, generate_subscripts(names, 1)::INT AS column_no, unnest(names) AS column_name
    FROM headed WHERE list_contains(names, 'user_id')),
cells AS (
    SELECT export_id, column_no, column_name, line_no, {_nullable_field_sql("column_no")} AS value
    FROM header_fields LEFT JOIN (FROM lines WHERE len(fields) = len(names)) USING (export_id))
SELECT export_id, column_no, column_name,
       CASE count(value)
           WHEN 0 THEN 'string'
           WHEN count({_parse_integer_sql("value", "BIGINT")}) THEN 'bigint'
           WHEN count(*) FILTER (regexp_full_match(value, '-?[0-9]+(\.[0-9]+)?')) THEN 'double'
           WHEN count({_parse_timestamp_sql("(value || ' 00:00:00')")}) THEN 'date'
           WHEN count(coalesce({_parse_timestamp_sql("value")}, {_parse_timestamp_sql("(value || ' 00:00:00')")})) THEN 'timestamp'
           ELSE 'string'
       END AS inferred_type,
       count(value) AS n_values, count(line_no) - count(value) AS n_nulls
FROM cells GROUP BY ALL"""

USER_TOTALS = """
SELECT user_id, coalesce(views, 0) AS views, coalesce(likes, 0) AS likes, coalesce(sent, 0) AS messages_sent
FROM (SELECT user_id, count(*) FILTER (action = 'view') AS views, count(*) FILTER (action = 'like') AS likes
      FROM feed_actions GROUP BY ALL)
FULL JOIN (SELECT user_id, count(*) AS sent FROM message_actions GROUP BY ALL) USING (user_id)
WHERE user_id IS NOT NULL"""
