"""DuckDB reference queries for the A/B study scorecards."""

from feedgauge.plans.experiments_sql import metric_tests_sql, unit_ctes


def _registry_sql(pairs: str) -> str:
    return f"""(
    SELECT *, DATE '2024-06-28' AS start_date, DATE '2024-07-04' AS end_date
    FROM (VALUES {pairs}) pairs(experiment_id, test_group, control_group))"""


AB_CTR_ANALYSIS = f"""{unit_ctes(_registry_sql("(1, 2, 1)"))}
SELECT metric, n_test, n_control, welch_p, levene_p, rank_p, superiority
FROM {metric_tests_sql("ctr", "smoothed_ctr", "bucket_ctr")}"""

AB_LINEARIZED_ANALYSIS = f"""{unit_ctes(_registry_sql("(1, 3, 0), (2, 2, 1)"))}
SELECT test_group, control_group, metric, n_test, n_control, mean_diff, levene_p, method, t_test_p, rank_p, superiority
FROM {metric_tests_sql("ctr", "linearized_likes")} JOIN arms USING (experiment_id) WHERE arm = 'test'"""
