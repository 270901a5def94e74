from datetime import date

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from pyspark.errors import SparkRuntimeException

from feedgauge.functions.calendar import DateRange
from feedgauge.models import damped_trend, regression
from feedgauge.models.damped_trend import Variant
from feedgauge.models.regression import Prior
from feedgauge.operators import backtest, forecast
from feedgauge.operators.backtest import FoldConfig, build_full_training_split
from feedgauge.operators.events import filter_date_range
from feedgauge.plans import defaults, forecasts, forecasts_sql
from feedgauge.plans.forecasts import SERIES_KEY, USER_REGRESSORS, VARIANTS
from feedgauge.plans.shared_sql import FEED_CTE
from feedgauge.sources.inputs import read_feed
from feedgauge.sources.tables import SnapshotTable
from tests.support import assert_same_rows, collect_sorted_rows, run_sql

HOURS = np.arange(30 * 24)
DAILY_CYCLE = 40 * np.sin(2 * np.pi * HOURS / 24)
TRAIN_HOURS = 59 * 24


def rms(values):
    return np.sqrt(np.square(values).mean())


def make_hourly_series_df(spark, **columns):
    length = len(columns["actions"])
    hours = pd.date_range("2024-01-01", periods=length, freq="h", tz="UTC", unit="us")
    return spark.createDataFrame(
        pa.table({"segment": ["all"] * length, "hour_time": hours, **columns})
    )


def fit_variants(actions, variants=VARIANTS, **regressors):
    return {
        model["variant"]: model
        for model in damped_trend.fit(actions, regressors, variants, 24)
    }


def get_actual_hourly_load(location):
    """Return hourly action counts, pivoted to one column per segment."""
    series = run_sql(location, forecasts_sql.LOAD_SERIES).to_pandas()
    return series.pivot(index="hour_no", columns="segment", values="actual")


def test_fit_recovers_known_trend_seasonality_and_coefficient(spark):
    rng = np.random.default_rng(0)
    users = rng.poisson(30, len(HOURS))
    signal = 200 + 0.05 * HOURS + DAILY_CYCLE + 3 * users
    series = make_hourly_series_df(
        spark, actions=signal + rng.normal(0, 2, len(HOURS)), users=users
    )
    # Training ends partway through a day, so the forecast must resume at the correct seasonal phase.
    models = forecast.fit_models(
        build_full_training_split(series.limit(500), SERIES_KEY),
        [Variant("regressor", USER_REGRESSORS)],
    )
    assert models.first().betas["users"] == pytest.approx(3, abs=0.05)
    predicted = [
        value
        for _, value in collect_sorted_rows(
            forecast.predict(models, series, SERIES_KEY, USER_REGRESSORS),
            "horizon",
            "predicted",
        )
    ]
    assert rms(predicted - signal[500:]) < 1


def test_regularization_shrinks_coefficient_towards_prior():
    rng = np.random.default_rng(1)
    users = rng.normal(10, 1, len(HOURS))
    models = fit_variants(
        100 + DAILY_CYCLE + 2 * users + rng.normal(0, 8, len(HOURS)), users=users
    )
    beta = {name: model["betas"].get("users") for name, model in models.items()}
    assert beta["no_regressor"] is None
    assert 0.6 < beta["prior"] < 0.9
    assert 1 < beta["lasso"] < beta["auto_ridge"] < beta["regressor"]


def test_non_negative_constraint_clips_coefficient_to_zero():
    users = np.random.default_rng(2).normal(100, 20, len(HOURS))
    models = fit_variants(500 - 0.5 * users, users=users)
    assert models["prior"]["betas"]["users"] == 0
    assert models["regressor"]["betas"]["users"] == pytest.approx(-0.5)


def test_lasso_drops_irrelevant_regressor_and_keeps_correlated_predictors():
    shared, independent, noise, irrelevant = np.random.default_rng(3).normal(
        0, 1, (4, len(HOURS))
    )
    regressors = {
        "first": 10 * shared,
        "second": 10 * shared + 5 * independent,
        "useless": irrelevant / 100,
    }
    actions = 300 + 2 * regressors["first"] - regressors["second"] + noise
    model = fit_variants(
        actions, [Variant("lasso", tuple(regressors), Prior("lasso"))], **regressors
    )["lasso"]
    assert model["betas"] == pytest.approx(
        {"first": 2, "second": -1, "useless": 0}, abs=0.03
    )


@pytest.mark.parametrize(
    "actions", [np.zeros(100), np.full(100, 0.7), np.arange(100.0) % 24]
)
def test_perfect_fit_has_null_likelihood_and_zero_width_intervals(spark, actions):
    series = make_hourly_series_df(spark, actions=actions, users=np.zeros(100))
    models = forecast.fit_models(
        build_full_training_split(series.limit(72), SERIES_KEY), VARIANTS
    )
    assert set(collect_sorted_rows(models, "train_rmse", "log_lik", "bic")) == {
        (0.0, None, None)
    }
    predictions = forecast.predict(
        forecast.with_prediction_intervals(models, SERIES_KEY, 28),
        series,
        SERIES_KEY,
        USER_REGRESSORS,
    ).toPandas()
    for column in forecasts.FORECAST_COLUMNS:
        assert np.allclose(predictions[column], predictions["actions"])


def test_missing_regressor_raises_instead_of_defaulting_to_zero(spark):
    series = make_hourly_series_df(
        spark, actions=DAILY_CYCLE[:72] + HOURS[:72] % 5, users=HOURS[:72] % 5
    )
    with pytest.raises(SparkRuntimeException, match="regressor"):
        forecast.predict_ahead(
            forecast.fit_models(
                build_full_training_split(series, SERIES_KEY), VARIANTS
            ),
            3,
        ).collect()


def test_forecast_horizons_are_contiguous_across_dst_transition(spark_far_from_utc):
    series = build_full_training_split(
        make_hourly_series_df(spark_far_from_utc, actions=HOURS[:48]), SERIES_KEY
    )
    predictions = forecast.predict_ahead(
        forecast.fit_baseline_models(series), 120 * 24
    ).where("variant = 'mean'")
    assert collect_sorted_rows(predictions, "horizon") == [
        (horizon,) for horizon in range(1, 120 * 24 + 1)
    ]


def test_short_series_raises_on_fit_and_yields_no_folds(spark):
    series = make_hourly_series_df(spark, actions=HOURS[:47], users=HOURS[:47])
    with pytest.raises(
        SparkRuntimeException, match="47 training hours, but its model needs 48"
    ):
        forecast.fit_models(
            build_full_training_split(series, SERIES_KEY), VARIANTS
        ).collect()
    with pytest.raises(
        SparkRuntimeException, match="23 training hours, but its model needs 24"
    ):
        forecast.fit_baseline_models(
            build_full_training_split(series.limit(23), SERIES_KEY)
        ).collect()
    assert backtest.split_folds(series, SERIES_KEY, FoldConfig(24, 24, 24)).isEmpty()


@pytest.mark.parametrize(
    "weights", [(0.05, 0, 0), (0.6, 0, 0), (0.95, 0, 0), (0.4, 0.2, 0), (0.2, 0, 0.4)]
)
def test_fit_recovers_smoothing_weights_across_their_range(weights):
    process = damped_trend.ExponentialSmoother(1000.0, DAILY_CYCLE[:24], weights)
    actions = []
    for error in np.random.default_rng(5).normal(0, 5, 3000):
        actions.append(process.forecast() + error)
        process.advance(error)
    assert fit_variants(np.array(actions), VARIANTS[:1])["no_regressor"][
        "weights"
    ] == pytest.approx(weights, abs=0.06)


def test_fit_reports_non_convergence(monkeypatch):
    users = HOURS + np.random.default_rng(6).normal(0, 5, len(HOURS))
    actions = 3 * users + np.random.default_rng(7).normal(0, 5, len(HOURS))
    assert fit_variants(actions, users=users)["regressor"]["converged"]
    monkeypatch.setattr(regression, "_MAX_SWEEPS", 1)
    assert not fit_variants(actions, users=users)["regressor"]["converged"]


def test_high_volume_segments_beat_mean_baseline_with_informative_intervals(
    spark, large_sample
):
    load = get_actual_hourly_load(large_sample)
    means = load[:TRAIN_HOURS].mean().loc[lambda mean: mean >= 50]
    holdout = (
        forecasts.forecast_holdout(spark, large_sample)
        .toPandas()
        .query("segment in @means.index")
    )
    in_interval = holdout["actual"].between(holdout["pred_low"], holdout["pred_high"])
    assert len(means) >= 5 and 0.85 <= in_interval.mean() <= 0.96
    for (segment, _), rows in holdout.groupby(["segment", "variant"]):
        assert rms(rows["actual"] - rows["predicted"]) < 0.9 * rms(
            rows["actual"] - means[segment]
        )
        assert in_interval[rows.index].mean() >= 0.8

    month_ahead = (
        forecasts.forecast_month_ahead(spark, large_sample)
        .toPandas()
        .query("segment in @means.index")
    )
    assert (month_ahead["pred_low"] > 0).mean() > 0.95
    evaluation_dates = DateRange(date(2024, 8, 11), date(2024, 8, 14))
    actuals = forecasts.build_hourly_load_series(
        read_feed(spark, large_sample), evaluation_dates, forecasts.DIMENSIONS
    ).toPandas()
    for segment, rows in month_ahead.merge(actuals).groupby("segment"):
        assert rms(rows["actions"] - rows["predicted"]) < rms(
            rows["actions"] - load[segment].mean()
        )

    backtested = (
        forecasts.backtest_model_selection(spark, large_sample)
        .toPandas()
        .query("segment in @means.index")
    )
    assert (backtested["mae"] < 0.9 * backtested["baseline_mae"]).all()


def test_new_session_forecasts_from_stored_models_without_training_data(
    spark, sample, tmp_path, monkeypatch
):
    initial_forecast = forecasts.forecast_from_stored_models(
        spark, sample, target=str(tmp_path)
    ).toArrow()
    assert (
        initial_forecast.num_rows == 5 * 360 * get_actual_hourly_load(sample).shape[1]
    )
    model_files = set(tmp_path.glob("load_models/*/*"))

    recent_feed = filter_date_range(
        read_feed(spark, sample), DateRange(defaults.HOLDOUT_START)
    )
    recent_feed.write.parquet(f"{tmp_path}/feed_actions.parquet")
    monkeypatch.delattr(forecast, "fit_models")
    options = {"models": f"{tmp_path}/load_models", "target": str(tmp_path)}
    assert_same_rows(
        forecasts.forecast_with_models(spark.newSession(), str(tmp_path), **options),
        initial_forecast,
    )
    assert_same_rows(
        SnapshotTable(spark, f"{tmp_path}/load_forecasts").read(), initial_forecast
    )
    assert set(tmp_path.glob("load_models/*/*")) == model_files
    with pytest.raises(FileNotFoundError):
        forecasts.forecast_with_models(spark, sample, models=f"{tmp_path}/absent")


def test_future_actions_do_not_leak_into_folds(spark):
    def predict_folds(actions):
        splits = backtest.split_folds(
            make_hourly_series_df(spark, actions=actions, users=users),
            SERIES_KEY,
            FoldConfig(96, 24, 48),
        )
        rows = forecast.predict_test_hours(
            forecast.fit_models(splits, VARIANTS), USER_REGRESSORS
        )
        return (
            rows.toPandas()
            .set_index(["fold", "variant", "horizon"])
            .sort_index()["predicted"]
        )

    actions, users = np.random.default_rng(4).poisson(50, (2, 200))
    original = predict_folds(actions)
    perturbed = predict_folds(np.where(HOURS[:200] < 120, actions, 9_999))
    assert list(original.groupby("fold").size()) == [5 * 48] * 3
    assert original[[0, 1]].equals(perturbed[[0, 1]])
    assert not np.allclose(original[2], perturbed[2])


def test_error_metrics_match_hand_computed_values(spark):
    splits = backtest.split_folds(
        make_hourly_series_df(spark, actions=[1, 2, 4, 5, 6]),
        SERIES_KEY,
        FoldConfig(3, 1, 2),
    )
    predictions = forecast.predict_test_hours(
        forecast.fit_baseline_models(splits, season=1)
    )
    scores = backtest.compute_error_metrics(
        predictions.withColumn("predicted", predictions["horizon"] * 4.0), SERIES_KEY
    ).first()
    expected = {
        "mse": 2.5,
        "mae": 1.5,
        "rmsse": 1,
        "smape": 0.253968,
        "wmape": 3 / 11,
        "mape": (1 / 5 + 2 / 6) / 2,
    }
    assert {name: scores[name] for name in expected} == pytest.approx(
        expected, abs=1e-6
    )


def test_stored_models_are_overwritten_on_rerun_and_forecast_without_refitting(
    spark, sample, tmp_path
):
    forecasts.forecast_model_fit(
        spark, sample, cutoff=date(2024, 7, 1), target=str(tmp_path)
    )
    report = forecasts.forecast_model_fit(
        spark, sample, target=str(tmp_path)
    ).toPandas()
    training = get_actual_hourly_load(sample)[:TRAIN_HOURS]
    assert len(report) == 5 * training.shape[1]
    assert np.allclose(report["mean_actions"], training.mean()[report["segment"]])
    assert (report["beta"].isna() == (report["variant"] == "no_regressor")).all()
    assert np.allclose(
        report["bic"],
        report["n_params"] * np.log(TRAIN_HOURS) - 2 * report["log_lik"],
        equal_nan=True,
    )
    assert (
        report.query("segment == 'all'")["train_rmse"].max()
        < 0.9 * training["all"].std()
    )

    series = forecasts.build_hourly_load_series(
        read_feed(spark, sample), defaults.LOAD_DATES, forecasts.DIMENSIONS
    )
    predictions = forecast.predict(
        SnapshotTable(spark, f"{tmp_path}/load_models").read(),
        series,
        SERIES_KEY,
        USER_REGRESSORS,
    )
    columns = ["segment", "variant", "hour_time", "predicted"]
    assert_same_rows(
        predictions.select(columns),
        forecasts.forecast_holdout(spark, sample).select(columns),
    )


def test_holdout_forecasts_are_complete_within_intervals_and_deterministic(
    spark, spark_far_from_utc, tables
):
    result = forecasts.forecast_holdout(spark, tables).toArrow()
    assert_same_rows(forecasts.forecast_holdout(spark_far_from_utc, tables), result)
    rows = result.to_pandas()
    holdout = get_actual_hourly_load(tables)[TRAIN_HOURS:]
    assert len(rows) == 5 * holdout.size
    assert (
        rows.pivot_table("actual", "hour_time", "segment").to_numpy()
        == holdout.to_numpy()
    ).all()
    assert np.isfinite(rows[list(forecasts.FORECAST_COLUMNS)]).all(axis=None)
    assert rows["predicted"].between(rows["pred_low"], rows["pred_high"]).all()


def test_month_ahead_forecast_beats_mean_baseline_out_of_sample(spark, sample):
    rows = forecasts.forecast_month_ahead(spark, sample).toPandas()
    load = get_actual_hourly_load(sample)
    assert len(rows) == 720 * load.shape[1]
    assert rows["predicted"].between(rows["pred_low"], rows["pred_high"]).all()
    future_events_sql = f"""WITH {FEED_CTE} SELECT date_diff('hour', TIMESTAMP '2024-08-11', time) AS hour FROM feed WHERE hour >= 0"""
    actual = np.bincount(run_sql(sample, future_events_sql)["hour"], minlength=96)[:96]
    predicted = (
        rows.query("segment == 'all'")
        .sort_values("horizon")["predicted"]
        .to_numpy()[:96]
    )
    assert rms(predicted - actual) < 0.9 * rms(load["all"].mean() - actual)


def test_forecast_study_scores_match_predictions_and_beat_mean_baseline(
    spark, sample, tmp_path
):
    study = (
        forecasts.activity_forecast_study(spark, sample, target=str(tmp_path))
        .toPandas()
        .set_index("variant")
    )
    training, holdout = np.split(
        get_actual_hourly_load(sample)["all"].to_numpy(), [TRAIN_HOURS]
    )
    assert set(zip(study["train_hours"], study["test_hours"], strict=True)) == {
        (TRAIN_HOURS, 288)
    }
    predictions = (
        SnapshotTable(spark, f"{tmp_path}/holdout_predictions").read().toPandas()
    )
    for variant, rows in predictions.groupby("variant"):
        rmse = rms(rows["actions"] - rows["predicted"])
        assert study.loc[variant, "rmsse"] == pytest.approx(
            rmse / rms(np.diff(training))
        )
        assert rmse < 0.9 * rms(holdout - training.mean())
        assert rows["actions"].between(rows["pred_low"], rows["pred_high"]).mean() > 0.8

    folds = forecasts.backtest_predictions(spark, sample).toPandas()
    assert len(folds) == 3 * 28 * 720
    assert (
        folds["actual"]
        == np.append(training, holdout)[335 + 24 * folds["fold"] + folds["horizon"]]
    ).all()
    smape_terms = (
        2
        * (folds["actual"] - folds["predicted"]).abs()
        / (folds["actual"] + folds["predicted"].abs())
    ).fillna(0)
    smape = smape_terms.groupby(folds["variant"]).mean()
    assert study["backtest_smape"].dropna().to_dict() == pytest.approx(smape.to_dict())
    assert list(study.index[study["chosen"]]) == [smape.idxmin()]
    assert (
        SnapshotTable(spark, f"{tmp_path}/load_correlation").read().first().correlation
        > 0.7
    )


def test_model_selection_ranks_by_backtest_scores(spark, tables):
    selection = forecasts.backtest_model_selection(spark, tables).toPandas()
    scores = forecasts.backtest_model_scores(spark, tables).toPandas()
    baselines = (
        run_sql(tables, forecasts_sql.BACKTEST_BASELINE_SCORES)
        .to_pandas()
        .query("model == 'mean'")
    )
    rows = selection.merge(scores, on=["segment", "variant"], suffixes=("", "_scored"))
    assert len(rows) == 3 * len(baselines)
    assert set(rows["n_predictions"]) == {28 * 720}
    assert np.allclose(rows[["mae", "smape"]], rows[["mae_scored", "smape_scored"]])
    assert np.allclose(
        rows["baseline_mae"], baselines.set_index("segment")["mae"][rows["segment"]]
    )
    assert list(rows.sort_values(["segment", "smape", "variant"])["model_rank"]) == [
        1,
        2,
        3,
    ] * len(baselines)
    overall_scores = rows.query("segment == 'all'")
    assert (overall_scores["mae"] < 0.9 * overall_scores["baseline_mae"]).all()
