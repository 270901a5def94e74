from datetime import date, timedelta

import numpy as np
import pandas as pd
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from feedgauge.models import local_level
from feedgauge.operators import impact
from feedgauge.plans import campaigns
from feedgauge.plans.campaigns_sql import daily_values_sql
from feedgauge.sources.tables import SnapshotTable
from tests.support import run_sql

BASELINE_FILTER = "event_date BETWEEN baseline_start AND start_date - 1"
CAMPAIGN_FILTER = "event_date BETWEEN start_date AND end_date"
FOLLOWUP_FILTER = "event_date BETWEEN end_date + 1 AND followup_end"


def first_difference_covariance(n, level_var, noise_var):
    return (level_var + 2 * noise_var) * np.eye(n) - noise_var * (
        np.eye(n, k=1) + np.eye(n, k=-1)
    )


def log_likelihood(values, level_var, noise_var):
    diffs = np.diff(values)
    covariance = first_difference_covariance(len(diffs), level_var, noise_var)
    return (
        -(
            np.linalg.slogdet(2 * np.pi * covariance)[1]
            + diffs @ np.linalg.solve(covariance, diffs)
        )
        / 2
    )


def max_log_likelihood(values):
    diffs, candidates = np.diff(values), []
    for level_share in [0, *np.geomspace(1e-5, 1, 120)]:
        scale = (
            diffs
            @ np.linalg.solve(
                first_difference_covariance(len(diffs), level_share, 1 - level_share),
                diffs,
            )
            / len(diffs)
        )
        candidates.append(
            log_likelihood(values, scale * level_share, scale * (1 - level_share))
        )
    return max(candidates)


def compute_period_stats(
    location, train_filter, eval_filter, *segment_columns, periods="campaigns"
):
    """Return training values and evaluation stats for series with at least 3 training days and 1 evaluation day."""
    query = f"""
    SELECT {", ".join(["campaign_id", *segment_columns])}, metric,
           list(value ORDER BY event_date) FILTER ({train_filter}) AS learned,
           max(event_date) FILTER ({train_filter}) + 1 AS next_day,
           count(*) FILTER ({eval_filter}) AS true_days, avg(value) FILTER ({eval_filter}) AS true_avg
    FROM {periods} JOIN {daily_values_sql(*segment_columns)} ON {train_filter} OR {eval_filter}
    GROUP BY ALL HAVING len(learned) >= 3 AND true_days >= 1"""
    return run_sql(location, query).to_pandas()


def join_period_stats(result, period_stats):
    merged = result.merge(period_stats, how="outer", indicator=True)
    assert set(merged["_merge"]) == {"both"}
    return merged.assign(
        lowest=merged["learned"].map(min), highest=merged["learned"].map(max)
    )


def assert_valid_averages(rows):
    assert (rows["n_days"] == rows["true_days"]).all()
    assert np.allclose(rows["actual_avg"], rows["true_avg"])
    assert rows["predicted_avg"].between(rows["lowest"], rows["highest"]).all()
    assert rows["predicted_avg"].between(rows["pred_low"], rows["pred_high"]).all()
    assert np.allclose(rows["effect"], rows["actual_avg"] - rows["predicted_avg"])


def summarise_impact(spark, series, learning_days):
    """Return the impact summary indexed by series position. Each input series maps day offsets to values."""
    rows = [
        (
            series_id,
            date(2024, 1, 1) + timedelta(day),
            float(value),
            day < learning_days,
        )
        for series_id, values in enumerate(series)
        for day, value in values.items()
    ]
    daily_df = spark.createDataFrame(
        rows, "series int, event_date date, value double, learning boolean"
    )
    effects = impact.predict_counterfactual(
        impact.fit_local_level(daily_df, ["series"]), ["series"]
    )
    return (
        impact.summarize_impact(effects, ["series"])
        .toPandas()
        .set_index("series")
        .sort_index()
    )


@settings(deadline=None, max_examples=150, derandomize=True, database=None)
@given(
    st.lists(st.integers(0, 30), min_size=3, max_size=40).filter(
        lambda values: len(set(values)) > 1
    )
)
def test_fit_maximizes_likelihood(values):
    model = local_level.most_likely_variances(np.array(values, dtype=float))
    assert model.log_lik == pytest.approx(
        log_likelihood(values, model.level_var, model.noise_var)
    )
    assert model.log_lik >= max_log_likelihood(values) - 0.002


@settings(deadline=None, max_examples=500, derandomize=True, database=None)
@given(st.lists(st.integers(-5, 9), min_size=2, max_size=12).filter(any))
def test_one_step_forecast_is_in_observed_range_with_bounded_interval_width(diffs):
    values = np.cumsum([0.0, *diffs])
    model = local_level.fit(values)
    width = (
        2
        * model.critical
        * np.sqrt(model.level_uncertainty + model.level_var + model.noise_var)
    )
    assert values.min() <= model.level <= values.max()
    assert 1 <= width / np.sqrt(np.square(diffs).mean()) <= 8


def test_critical_values_match_published_t_table():
    critical_values = [
        local_level.student_t_critical_value(dof) for dof in (1, 2, 5, 6, 20, 120)
    ]
    assert critical_values == pytest.approx(
        [12.706, 4.303, 2.571, 2.447, 2.086, 1.980], abs=5e-4
    )


@pytest.mark.parametrize(("learning_days", "scored_days"), [(7, 7), (7, 14), (21, 7)])
def test_false_positive_rate_is_controlled_with_short_baselines(
    spark, learning_days, scored_days
):
    rng = np.random.default_rng(1)
    shape = (600, learning_days + scored_days)
    paths = 100 + rng.normal(0, 0.5, shape).cumsum(axis=1) + rng.normal(0, 1, shape)
    summary = summarise_impact(
        spark, [dict(enumerate(path)) for path in paths], learning_days
    )
    assert 0.01 <= (summary["tail_prob"] < 0.025).mean() <= 0.08


def test_intervals_cover_untreated_series_and_injected_lift_is_detected(spark):
    rng = np.random.default_rng(0)
    paths = (
        100 + rng.normal(0, 0.5, (400, 67)).cumsum(axis=1) + rng.normal(0, 1, (400, 67))
    )
    paths[0, 60:] += 25
    summary = summarise_impact(
        spark, [dict(enumerate(path)) for path in paths], learning_days=60
    )
    assert summary.loc[0, "effect"] == pytest.approx(25, abs=3)
    assert summary.loc[0, "tail_prob"] < 1e-6
    assert (summary.loc[1:, "tail_prob"] >= 0.025).mean() == pytest.approx(
        0.94, abs=0.04
    )


def test_standard_error_accounts_for_covariance_across_date_gaps(spark):
    training = np.array([3.0, 5, 4, 8, 7, 9, 8, 12, 10, 11])
    horizons = np.array([1, 2, 6, 7, 20])
    values = dict(enumerate(training)) | {
        9 + int(horizon): 10.0 for horizon in horizons
    }
    model = local_level.fit(training)
    shared_steps = np.minimum.outer(horizons, horizons)
    covariance = (
        model.level_uncertainty
        + model.level_var * shared_steps
        + model.noise_var * np.eye(5)
    )
    assert min(model.level_var, model.noise_var) > 0
    assert summarise_impact(spark, [values], 10).loc[
        0, "standard_error"
    ] == pytest.approx(np.sqrt(covariance.mean()))


def test_constant_series_has_zero_effect_and_step_change_is_significant(spark):
    summary = summarise_impact(
        spark,
        [dict(enumerate([0.1] * 6)), dict(enumerate([0.1] * 5 + [0.2]))],
        learning_days=3,
    )
    assert list(summary["tail_prob"]) == [0.5, 0.0]
    assert summary.loc[0, "total_effect"] == 0


def test_local_level_fit(spark, tables):
    series_sql = f"""SELECT source, os, metric, list(value ORDER BY event_date) AS learned
                 FROM {daily_values_sql("source", "os")} GROUP BY ALL HAVING count(*) >= 3"""
    fits = join_period_stats(
        campaigns.local_level_fit(spark, tables).toPandas(),
        run_sql(tables, series_sql).to_pandas(),
    )
    for fit in fits.itertuples():
        assert fit.n_days == len(fit.learned)
        if fit.lowest == fit.highest:
            assert (fit.level_var, fit.noise_var, pd.isna(fit.log_lik)) == (0, 0, True)
        else:
            assert fit.log_lik == pytest.approx(
                log_likelihood(fit.learned, fit.level_var, fit.noise_var)
            )
            assert fit.log_lik >= max_log_likelihood(fit.learned) - 0.002


def test_campaign_counterfactual(spark, tables):
    result = campaigns.campaign_counterfactual(spark, tables).toPandas()
    rows = join_period_stats(
        result, compute_period_stats(tables, BASELINE_FILTER, CAMPAIGN_FILTER)
    ).sort_values("event_date")
    assert rows["predicted"].between(rows["lowest"], rows["highest"]).all()
    for _, days in rows.groupby(["campaign_id", "metric"]):
        first_day = days.iloc[0]
        widths = days["pred_high"] - days["pred_low"]
        assert (len(days), days["predicted"].nunique()) == (first_day["true_days"], 1)
        assert widths.is_monotonic_increasing
        assert np.allclose(
            days["cumulative_effect"], (days["actual"] - days["predicted"]).cumsum()
        )
        if first_day["event_date"] == first_day["next_day"]:
            rms_diff = np.sqrt(np.square(np.diff(first_day["learned"])).mean())
            assert rms_diff <= widths.iloc[0] <= 8 * rms_diff


def test_campaign_persistence(spark, tables):
    period_stats = pd.concat(
        compute_period_stats(tables, train_filter, FOLLOWUP_FILTER).assign(
            learned_from=name
        )
        for name, train_filter in (
            ("campaign", CAMPAIGN_FILTER),
            ("baseline", BASELINE_FILTER),
        )
    )
    rows = join_period_stats(
        campaigns.campaign_persistence(spark, tables).toPandas(), period_stats
    )
    assert_valid_averages(rows)
    assert (
        (rows["verdict"] == "higher") == (rows["actual_avg"] > rows["pred_high"])
    ).all()
    assert (
        (rows["verdict"] == "lower") == (rows["actual_avg"] < rows["pred_low"])
    ).all()


def test_campaign_segment_impact(spark, tables):
    period_stats = compute_period_stats(
        tables, BASELINE_FILTER, CAMPAIGN_FILTER, "source", "os", "gender"
    )
    rows = join_period_stats(
        campaigns.campaign_segment_impact(spark, tables).toPandas(), period_stats
    )
    assert np.allclose(rows["actual_total"], rows["true_avg"] * rows["true_days"])
    assert (
        (rows["predicted_total"] / rows["n_days"])
        .between(rows["lowest"] - 1e-9, rows["highest"] + 1e-9)
        .all()
    )
    assert np.allclose(rows["effect"], rows["actual_total"] - rows["predicted_total"])
    assert rows["effect"].between(rows["effect_low"], rows["effect_high"]).all()
    assert (
        (rows["effect_high"] > rows["effect_low"]) == (rows["highest"] > rows["lowest"])
    ).all()
    assert (
        rows["significant"] == ((rows["effect_low"] > 0) | (rows["effect_high"] < 0))
    ).all()


def test_campaign_impact_study(spark, tables, tmp_path):
    periods = """(SELECT 1 AS campaign_id, DATE '2024-06-21' AS baseline_start, DATE '2024-07-12' AS start_date,
                         DATE '2024-07-18' AS end_date, DATE '2024-08-01' AS followup_end)"""
    period_stats = pd.concat(
        compute_period_stats(tables, train_filter, eval_filter, periods=periods).assign(
            phase=phase
        )
        for phase, train_filter, eval_filter in (
            ("campaign", BASELINE_FILTER, CAMPAIGN_FILTER),
            ("followup", CAMPAIGN_FILTER, FOLLOWUP_FILTER),
        )
    )
    rows = join_period_stats(
        campaigns.campaign_impact_study(spark, tables, target=str(tmp_path)).toPandas(),
        period_stats,
    )
    assert_valid_averages(rows)
    assert (
        (rows["tail_prob"] >= 0.025)
        == rows["actual_avg"].between(rows["pred_low"], rows["pred_high"])
    ).all()
    days, totals = (
        SnapshotTable(spark, f"{tmp_path}/impact_{name}").read().toPandas()
        for name in ("days", "totals")
    )
    keys = ["phase", "metric"]
    assert np.allclose(
        days.groupby(keys)["effect"].sum(), totals.groupby(keys)["total_effect"].sum()
    )
