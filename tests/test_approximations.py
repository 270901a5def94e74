from datetime import date

import numpy as np
import pytest
from pyspark.sql.functions import col, floor, timestamp_seconds

from feedgauge.functions.calendar import DateRange
from feedgauge.operators import sketches
from feedgauge.plans import experiments_sql
from feedgauge.plans.experiments import approx_ctr_quantiles
from feedgauge.plans.metrics import approx_active_users, approx_daily_engagement
from feedgauge.plans.metrics_sql import ENGAGEMENT_AGGREGATES
from feedgauge.plans.shared_sql import FEED_CTE
from tests.support import make_action, collect_sorted_rows, run_sql, write_tables


def join_exact_results(approx_df, location, exact_sql, join_keys):
    exact = run_sql(location, exact_sql).to_pandas()
    rows = approx_df.toPandas().merge(
        exact, on=join_keys, how="outer", suffixes=("", "_exact"), indicator=True
    )
    assert set(rows["_merge"]) == {"both"}
    return rows


def assert_close_to_exact(rows, *columns):
    for column in columns:
        exact = rows[f"{column}_exact"]
        assert ((rows[column] - exact).abs() <= np.maximum(0.05 * exact, 2)).all()
        assert ((rows[column] == 0) == (exact == 0)).all()


def test_approx_active_users_are_close_to_exact_counts(spark, tables):
    exact_sql = f"""
    WITH {FEED_CTE}, visits AS (SELECT DISTINCT source, event_date, user_id FROM feed)
    SELECT d.source, d.event_date, count(DISTINCT user_id) FILTER (v.event_date = d.event_date) AS dau,
           count(DISTINCT user_id) FILTER (v.event_date > d.event_date - 7) AS wau, count(DISTINCT user_id) AS mau
    FROM (SELECT DISTINCT source, event_date FROM visits) d
    JOIN visits v ON d.source IS NOT DISTINCT FROM v.source AND v.event_date BETWEEN d.event_date - 29 AND d.event_date
    GROUP BY ALL"""
    rows = join_exact_results(
        approx_active_users(spark, tables), tables, exact_sql, ["source", "event_date"]
    )
    assert_close_to_exact(rows, "dau", "wau", "mau")


def test_approx_engagement_is_close_to_exact_counts(spark, tables):
    exact_sql = f"WITH {FEED_CTE} SELECT event_date, source, os, gender, {ENGAGEMENT_AGGREGATES} FROM feed GROUP BY ALL"
    join_keys = ["event_date", "source", "os", "gender", "views", "likes"]
    rows = join_exact_results(
        approx_daily_engagement(spark, tables), tables, exact_sql, join_keys
    )
    assert_close_to_exact(rows, "dau", "viewed_posts", "liked_posts")


def test_high_cardinality_sketches_merge_over_date_range(spark):
    day = col("id") % 3
    events = spark.range(900_000).select(
        (floor(col("id") / 3) + day * 100_000).alias("user_id"),
        timestamp_seconds(day * 86_400).alias("time"),
    )
    users = sketches.estimate_users_in_range(
        sketches.daily_user_sketches(events), DateRange(first=date(1970, 1, 2))
    )
    assert users.first().users == pytest.approx(400_000, rel=0.03)


def test_incremental_run_reuses_stored_sketches(spark, tmp_path):
    target = str(tmp_path / "out")
    approx_active_users(
        spark,
        write_tables(tmp_path / "old", feed_actions=[make_action(1, "2024-01-01")]),
        target=target,
    )
    location = write_tables(
        tmp_path / "new", feed_actions=[make_action(2, "2024-01-02")]
    )
    result = approx_active_users(
        spark, location, dates=DateRange(first=date(2024, 1, 2)), target=target
    )
    assert collect_sorted_rows(result) == [
        ("ads", date(2024, 1, 1), 1, 1, 1),
        ("ads", date(2024, 1, 2), 1, 2, 2),
    ]


def test_approx_ctr_quantiles_are_within_rank_error_bound(spark, tables):
    user_metrics = (
        run_sql(tables, experiments_sql.EXPERIMENT_USER_METRICS).to_pandas().dropna()
    )
    ctr_by_arm = {
        key: np.sort(ctr)
        for key, ctr in user_metrics.groupby(["experiment_id", "arm"])["ctr"]
    }
    results = approx_ctr_quantiles(spark, tables).collect()
    assert {(row.experiment_id, row.arm): row.n_units for row in results} == {
        key: len(v) for key, v in ctr_by_arm.items()
    }
    for row in results:
        for p, estimate in (
            (0.25, row.q25),
            (0.5, row.q50),
            (0.75, row.q75),
            (0.9, row.q90),
        ):
            ranks = (
                np.flatnonzero(ctr_by_arm[row.experiment_id, row.arm] == estimate) + 1
            )
            assert np.abs(ranks - p * row.n_units).min() <= 0.001 * row.n_units + 1
