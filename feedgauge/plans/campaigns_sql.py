"""DuckDB reference queries for campaign effects that do not require a fitted model."""

from feedgauge.operators.engagement import ENGAGEMENT_METRICS
from feedgauge.plans.metrics_sql import ENGAGEMENT_AGGREGATES
from feedgauge.plans.shared_sql import FEED_CTE, normal_tail


def daily_values_sql(*segment_cols: str) -> str:
    """Build a subquery with the non-null `value` of each engagement `metric` per segment and `event_date`."""
    keys = ", ".join([*segment_cols, "event_date"])
    metric_cols = ", ".join(ENGAGEMENT_METRICS)
    return f"""(
    WITH {FEED_CTE}
    FROM (SELECT {keys}, unnest({list(ENGAGEMENT_METRICS)}) AS metric, unnest([{metric_cols}]) AS value
          FROM (SELECT {keys}, {ENGAGEMENT_AGGREGATES} FROM feed GROUP BY ALL))
    WHERE value IS NOT NULL)"""


CAMPAIGN_MEAN_BASELINE_IMPACT = f"""
WITH periods AS (
    SELECT campaign_id, metric, CASE WHEN event_date BETWEEN baseline_start AND start_date - 1 THEN value END AS before,
           CASE WHEN event_date BETWEEN start_date AND end_date THEN value END AS during
    FROM campaigns JOIN {daily_values_sql()} ON event_date >= least(baseline_start, start_date)),
effects AS (
    SELECT campaign_id, metric, count(before)::INT AS n_baseline, count(during)::INT AS n_days,
           avg(during) AS actual_avg, avg(before) AS predicted_avg, actual_avg - predicted_avg AS effect,
           sqrt(var_samp(before) * (1 / n_baseline + 1 / n_days)) AS s
    FROM periods GROUP BY campaign_id, metric HAVING n_baseline >= 2 AND n_days >= 1),
tails AS (SELECT *, CASE WHEN s >= 1e-12 THEN {normal_tail("abs(effect) / s")} END AS tail FROM effects)
SELECT * EXCLUDE (s, tail), n_days * effect AS total_effect, effect / nullif(predicted_avg, 0) AS rel_effect,
       effect - 1.959964 * s AS effect_low, effect + 1.959964 * s AS effect_high,
       CASE WHEN tail < 1e-300 THEN 0 ELSE tail END AS tail_prob
FROM tails"""
