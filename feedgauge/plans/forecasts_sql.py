"""DuckDB SQL equivalents of the hourly load series and the forecast jobs that need no fitted model."""

from feedgauge.plans.shared_sql import FEED_CTE, by_dimension

_HOUR_TIME = "TIMESTAMP '2024-06-01' + to_hours({})"
_HOURLY_ROWS_CTES = f"""{FEED_CTE},
hourly_rows AS (
    SELECT *, date_diff('hour', TIMESTAMP '2024-06-01', time) AS hour_no
    FROM feed WHERE event_date BETWEEN '2024-06-01' AND '2024-08-10')"""
_SERIES_CTES = f"""{_HOURLY_ROWS_CTES},
counts AS (
    SELECT CASE WHEN dimension = 'all' THEN 'all' ELSE dimension || '=' || dimension_value END AS segment, hour_no,
           count(*) AS actions
    FROM {by_dimension("hourly_rows", "all", "os", "source")} GROUP BY ALL),
series AS MATERIALIZED (
    SELECT segment, hour_no, coalesce(actions, 0) AS actual
    FROM (SELECT segment, unnest(range(1704)) AS hour_no FROM (SELECT segment FROM counts UNION SELECT 'all'))
    LEFT JOIN counts USING (segment, hour_no))"""


def _baseline_scores_sql(train_hours: str, test_hours: int) -> str:
    return f"""
WITH {_SERIES_CTES},
folded AS (
    SELECT *, unnest({train_hours}) AS train_hours
    FROM (SELECT *, actual - lag(actual) OVER (PARTITION BY segment ORDER BY hour_no) AS change FROM series)),
training AS (FROM folded WHERE hour_no < train_hours),
predictions AS (
    SELECT f.segment, f.actual, unnest(['mean', 'seasonal_naive']) AS model,
           unnest([mean, last_day.actual]) AS predicted
    FROM folded f
    JOIN (SELECT segment, train_hours, avg(actual) AS mean FROM training GROUP BY ALL) USING (segment, train_hours)
    JOIN series last_day ON last_day.segment = f.segment AND last_day.hour_no = train_hours - 24 + f.hour_no % 24
    WHERE f.hour_no >= train_hours AND f.hour_no < train_hours + {test_hours}),
scores AS (
    SELECT segment, model, avg(coalesce(2 * miss / nullif(actual + predicted, 0), 0)) AS smape,
           sum(miss) / nullif(sum(actual), 0) AS wmape, avg(miss / nullif(actual, 0)) AS mape,
           avg(miss * miss) AS mse, avg(miss) AS mae, sqrt(mse / nullif(any_value(scale), 0)) AS rmsse
    FROM (SELECT *, abs(actual - predicted) AS miss FROM predictions)
    JOIN (SELECT segment, avg(change * change) AS scale FROM training GROUP BY ALL) USING (segment)
    GROUP BY segment, model)"""


LOAD_SERIES = f"WITH {_SERIES_CTES} SELECT * FROM series"

HOURLY_ACTIVITY = f"""
WITH {_HOURLY_ROWS_CTES}
SELECT source, os, {_HOUR_TIME.format("hour_no")} AS hour_time, count(user_id) AS actions,
       count(DISTINCT user_id) AS users, CASE WHEN hour_time < '2024-07-30' THEN 'train' ELSE 'test' END AS period
FROM (FROM hourly_rows
      UNION ALL BY NAME SELECT *, unnest(range(1704)) AS hour_no FROM (SELECT DISTINCT source, os FROM hourly_rows))
GROUP BY source, os, hour_no"""

HOURLY_CORRELATION = f"""
WITH {FEED_CTE}
SELECT dimension, dimension_value, count(*) AS n_hours,
       CASE WHEN min(actions) < max(actions) AND min(users) < max(users) THEN corr(actions, users) END AS correlation
FROM (SELECT dimension, dimension_value, date_trunc('hour', time), count(*) AS actions, count(DISTINCT user_id) AS users
      FROM {by_dimension("feed", "all", "source", "os", "gender", "age")} GROUP BY ALL)
GROUP BY ALL"""

DAMPED_TREND_SMOOTHING = f"""
WITH RECURSIVE {_SERIES_CTES},
first_day AS (
    SELECT segment, avg(actual) AS level, list(actual ORDER BY hour_no) AS actuals
    FROM series WHERE hour_no < 24 GROUP BY ALL),
states AS (
    SELECT segment, 23::BIGINT AS hour_no, NULL::BIGINT AS actual, NULL::DOUBLE AS fitted, level, 0::DOUBLE AS slope,
           [value - level FOR value IN actuals] AS season
    FROM first_day
    UNION ALL
    SELECT segment, hour_no, actual, fitted, level + 0.8 * slope + 0.3 * (actual - fitted),
           0.8 * slope + 0.03 * (actual - fitted), list_append(season[2:], season[1] + 0.1 * (actual - fitted))
    FROM (SELECT series.*, level + 0.8 * slope + season[1] AS fitted, level, slope, season
          FROM states JOIN series ON series.segment = states.segment AND series.hour_no = states.hour_no + 1))
SELECT segment, {_HOUR_TIME.format("hour_no")} AS hour_time, actual, fitted, level FROM states WHERE hour_no >= 24"""

FORECAST_BASELINE_SCORES = f"{_baseline_scores_sql('[1416]', 288)} SELECT segment, model, rmsse, smape FROM scores"

BACKTEST_BASELINE_SCORES = (
    f"{_baseline_scores_sql('range(336, 336 + 28 * 24, 24)', 720)} SELECT * FROM scores"
)

BACKTEST_FOLDS = f"""
WITH {_HOURLY_ROWS_CTES},
spans AS (SELECT source, os, min(hour_no) AS first_no, max(hour_no) AS last_no FROM hourly_rows GROUP BY ALL),
folds AS (
    SELECT *, first_no + 336 + 24 * fold AS test_no FROM (SELECT *, unnest(range(28))::INT AS fold FROM spans)
    WHERE test_no + 719 <= last_no)
SELECT f.source, f.os, fold, {_HOUR_TIME.format("first_no")} AS train_start,
       {_HOUR_TIME.format("test_no")} AS test_start, {_HOUR_TIME.format("test_no + 719")} AS test_end,
       count(*) FILTER (hour_no < test_no) AS train_actions,
       count(*) FILTER (hour_no BETWEEN test_no AND test_no + 719) AS test_actions
FROM folds f JOIN hourly_rows r ON f.source IS NOT DISTINCT FROM r.source AND f.os IS NOT DISTINCT FROM r.os
GROUP BY ALL"""
