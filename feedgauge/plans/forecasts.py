"""Jobs that forecast the feed's hourly load for capacity planning, and evaluate and select the models."""

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    concat_ws,
    count,
    lit,
    substring_index,
    try_element_at,
    when,
)

from feedgauge.functions.calendar import (
    SECONDS_PER_HOUR,
    DateRange,
    add_seconds,
    to_epoch_seconds,
    timestamp_literal,
    utc_date,
)
from feedgauge.functions.numbers import sum_columns
from feedgauge.models.damped_trend import DAMPING, Variant
from feedgauge.models.regression import Prior
from feedgauge.operators import backtest, engagement, forecast
from feedgauge.operators.backtest import ERROR_METRICS, FoldConfig
from feedgauge.operators.events import ALL_SEGMENT, SEGMENT_KEYS, filter_date_range
from feedgauge.operators.series import correlation
from feedgauge.plans import defaults
from feedgauge.runtime import repartition_across_cores, checkpoint, resolve_output_dir
from feedgauge.sources.inputs import parameter_table, read_feed
from feedgauge.sources.tables import SnapshotTable, publish_results

USER_REGRESSORS = ("users",)
NO_REGRESSOR = Variant("no_regressor")
PRIOR_VARIANT = Variant(
    "prior", USER_REGRESSORS, Prior("normal", mean=0.6, scale=0.1, non_negative=True)
)
BACKTESTED_VARIANTS = (
    Variant("regressor", USER_REGRESSORS),
    Variant("auto_ridge", USER_REGRESSORS, Prior("auto_ridge")),
    Variant("lasso", USER_REGRESSORS, Prior("lasso")),
)
VARIANTS = (NO_REGRESSOR, PRIOR_VARIANT, *BACKTESTED_VARIANTS)
DIMENSIONS = ("os", "source")
SERIES_KEY = ("segment",)
FORECAST_COLUMNS = ("predicted", "pred_low", "pred_high")


def build_hourly_load_series(
    feed: DataFrame,
    dates: DateRange,
    dimensions: Sequence[str] = (),
    expected: DataFrame | None = None,
) -> DataFrame:
    """Return gap-filled hourly `actions` and `users` per `segment`: 'all' plus one per dimension value, e.g. 'os=iOS'.

    Segments in `expected` (only 'all' by default) get a series even if they have no rows.
    """
    dates.require_both_ends()
    feed = filter_date_range(feed, dates)
    if dimensions:
        label = when(col("dimension") == ALL_SEGMENT, ALL_SEGMENT).otherwise(
            concat_ws("=", *SEGMENT_KEYS)
        )
        load = (
            engagement.compute_hourly_load_by_dimension(feed, dimensions)
            .withColumn("segment", label)
            .drop(*SEGMENT_KEYS)
        )
    else:
        load = engagement.compute_hourly_load(feed).withColumn(
            "segment", lit(ALL_SEGMENT)
        )
    if expected is None:
        expected = parameter_table(feed.sparkSession, [{"segment": ALL_SEGMENT}])
    placeholder_columns = {
        "hour_time": timestamp_literal(to_epoch_seconds(dates.first)),
        "actions": lit(0),
        "users": lit(0),
    }
    load = repartition_across_cores(
        load.unionByName(expected.select(*SERIES_KEY).withColumns(placeholder_columns)),
        *SERIES_KEY,
    )
    return engagement.fill_missing_hours(
        load.groupBy(*SERIES_KEY, "hour_time").agg(*sum_columns("actions", "users")),
        SERIES_KEY,
        dates,
    )


def _holdout_predictions(series: DataFrame, cutoff: date, seed: int) -> DataFrame:
    models = forecast.fit_models(
        backtest.split_holdout(series, SERIES_KEY, cutoff), VARIANTS
    )
    return forecast.predict_test_hours(
        forecast.with_prediction_intervals(models, SERIES_KEY, seed=seed),
        USER_REGRESSORS,
    )


def _backtest_predictions(series: DataFrame, folds: FoldConfig) -> DataFrame:
    models = forecast.fit_models(
        backtest.split_folds(series, SERIES_KEY, folds), BACKTESTED_VARIANTS
    )
    return forecast.predict_test_hours(models, USER_REGRESSORS)


def _baseline_scores(splits: DataFrame) -> DataFrame:
    scores = backtest.compute_error_metrics(
        forecast.predict_test_hours(forecast.fit_baseline_models(splits)), SERIES_KEY
    )
    return scores.withColumnRenamed("variant", "model")


def _load_correlation(load: DataFrame, by: Sequence[str]) -> DataFrame:
    return load.groupBy(*by).agg(
        count("*").alias("n_hours"),
        correlation("actions", "users").alias("correlation"),
    )


def hourly_activity(
    spark: SparkSession,
    location: str,
    *,
    dates: DateRange = defaults.LOAD_DATES,
    cutoff: date = defaults.HOLDOUT_START,
    by: Sequence[str] = ("source", "os"),
) -> DataFrame:
    """Build each segment's gap-filled hourly load and label each hour as train or test."""
    load = engagement.compute_hourly_load(
        filter_date_range(read_feed(spark, location), dates), by
    )
    period = when(backtest.is_training(cutoff), "train").otherwise("test")
    return engagement.fill_missing_hours(load, by, dates).withColumn("period", period)


def hourly_correlation(
    spark: SparkSession,
    location: str,
    *,
    dimensions: Sequence[str] = ("source", "os", "gender", "age"),
) -> DataFrame:
    """Compute the correlation between hourly actions and users per segment, to assess `users` as a regressor."""
    return _load_correlation(
        engagement.compute_hourly_load_by_dimension(
            read_feed(spark, location), dimensions
        ),
        SEGMENT_KEYS,
    )


def activity_forecast_study(
    spark: SparkSession,
    location: str,
    *,
    dates: DateRange = defaults.LOAD_DATES,
    cutoff: date = defaults.HOLDOUT_START,
    folds: FoldConfig = FoldConfig(),
    seed: int = 0,
    target: str | None = None,
) -> DataFrame:
    """Fit five models to total feed load, score them on a holdout set, backtest three, and select the best by sMAPE.

    Also writes the `load_correlation`, `holdout_predictions` and `backtest_scores` tables.
    """
    series = checkpoint(build_hourly_load_series(read_feed(spark, location), dates))
    outputs = publish_results(
        spark,
        resolve_output_dir(spark, target),
        load_correlation=_load_correlation(series, SERIES_KEY),
        holdout_predictions=_holdout_predictions(series, cutoff, seed),
        backtest_scores=backtest.compute_error_metrics(
            _backtest_predictions(series, folds), SERIES_KEY
        ),
    )
    backtest_scores = outputs["backtest_scores"].selectExpr(
        *SERIES_KEY, "variant", "smape AS backtest_smape"
    )
    is_best_model = (backtest.model_rank(SERIES_KEY, "backtest_smape") == 1) & col(
        "backtest_smape"
    ).isNotNull()
    return (
        backtest.compute_error_metrics(
            outputs["holdout_predictions"], [*SERIES_KEY, "n_hours", "bic"]
        )
        .join(backtest_scores, [*SERIES_KEY, "variant"], "left")
        .select(
            "variant",
            col("n_hours").alias("train_hours"),
            col("n_predictions").cast("int").alias("test_hours"),
            "bic",
            "rmsse",
            "smape",
            "backtest_smape",
            is_best_model.alias("chosen"),
        )
    )


def forecast_model_fit(
    spark: SparkSession,
    location: str,
    *,
    dates: DateRange = defaults.LOAD_DATES,
    cutoff: date = defaults.HOLDOUT_START,
    dimensions: Sequence[str] = DIMENSIONS,
    target: str | None = None,
) -> DataFrame:
    """Fit five models per segment on the hours before the cutoff, save them, and return goodness-of-fit metrics.

    Overwrites the `load_models` table, which `forecast_with_models` reads.
    """
    train = build_hourly_load_series(
        read_feed(spark, location), dates, dimensions
    ).filter(backtest.is_training(cutoff))
    table = SnapshotTable(spark, f"{resolve_output_dir(spark, target)}/load_models")
    return table.publish(
        forecast.fit_models(
            backtest.build_full_training_split(train, SERIES_KEY), VARIANTS
        )
    ).select(
        *SERIES_KEY,
        "variant",
        "n_hours",
        col("train_mean").alias("mean_actions"),
        try_element_at("betas", lit("users")).alias("beta"),
        "train_rmse",
        "n_params",
        "log_lik",
        "bic",
    )


def forecast_with_models(
    spark: SparkSession,
    location: str,
    *,
    models: str,
    run_date: date = defaults.RUN_DATE,
    seed: int = 0,
    target: str | None = None,
) -> DataFrame:
    """Forecast each hour after the training period and before `run_date`, using the model table at the path `models`.

    Does not refit the models, and reads only those hours of the feed. Overwrites the `load_forecasts` table.
    """
    stored_models = SnapshotTable(spark, models).read()
    dimension = when(col("segment") != ALL_SEGMENT, substring_index("segment", "=", 1))
    first_hour = add_seconds("trained_until", SECONDS_PER_HOUR)
    start_date, dimensions = stored_models.agg(
        F.min(utc_date(first_hour)), collect_set(dimension)
    ).first()
    if start_date is None or start_date >= run_date:
        raise ValueError(
            f"the models at {models} leave no hour before {run_date} to forecast"
        )
    dates = DateRange(start_date, run_date - timedelta(1))
    actuals = build_hourly_load_series(
        read_feed(spark, location), dates, sorted(dimensions), expected=stored_models
    )
    models_with_intervals = forecast.with_prediction_intervals(
        repartition_across_cores(stored_models, *SERIES_KEY),
        SERIES_KEY,
        24 * (run_date - start_date).days,
        seed,
    )
    forecasts = forecast.predict(
        models_with_intervals, actuals, SERIES_KEY, USER_REGRESSORS
    ).select(
        *SERIES_KEY,
        "variant",
        "hour_time",
        "horizon",
        "users",
        col("actions").alias("actual"),
        *FORECAST_COLUMNS,
    )
    return SnapshotTable(
        spark, f"{resolve_output_dir(spark, target)}/load_forecasts"
    ).publish(forecasts)


def forecast_from_stored_models(
    spark: SparkSession,
    location: str,
    *,
    dates: DateRange = defaults.LOAD_DATES,
    cutoff: date = defaults.HOLDOUT_START,
    run_date: date = defaults.RUN_DATE,
    seed: int = 0,
    target: str | None = None,
) -> DataFrame:
    """Fit and save the models with `forecast_model_fit`, then run `forecast_with_models` on the saved table."""
    output_dir = resolve_output_dir(spark, target)
    forecast_model_fit(spark, location, dates=dates, cutoff=cutoff, target=output_dir)
    models_path = f"{output_dir}/load_models"
    return forecast_with_models(
        spark,
        location,
        models=models_path,
        run_date=run_date,
        seed=seed,
        target=output_dir,
    )


def forecast_holdout(
    spark: SparkSession,
    location: str,
    *,
    dates: DateRange = defaults.LOAD_DATES,
    cutoff: date = defaults.HOLDOUT_START,
    dimensions: Sequence[str] = DIMENSIONS,
    seed: int = 0,
) -> DataFrame:
    """Return holdout forecasts and prediction intervals for five models per segment, using observed regressors."""
    predictions = _holdout_predictions(
        build_hourly_load_series(read_feed(spark, location), dates, dimensions),
        cutoff,
        seed,
    )
    return predictions.select(
        *SERIES_KEY,
        "variant",
        "hour_time",
        col("actions").alias("actual"),
        *FORECAST_COLUMNS,
    )


def forecast_month_ahead(
    spark: SparkSession,
    location: str,
    *,
    dates: DateRange = defaults.LOAD_DATES,
    hours: int = 30 * 24,
    dimensions: Sequence[str] = DIMENSIONS,
    seed: int = 0,
) -> DataFrame:
    """Forecast each segment's hourly load after `dates`. Uses no regressors because future user counts are unknown."""
    series = backtest.build_full_training_split(
        build_hourly_load_series(read_feed(spark, location), dates, dimensions),
        SERIES_KEY,
    )
    models = forecast.with_prediction_intervals(
        forecast.fit_models(series, [NO_REGRESSOR]), SERIES_KEY, hours, seed
    )
    return forecast.predict_ahead(models, hours).select(
        *SERIES_KEY, "hour_time", "horizon", *FORECAST_COLUMNS
    )


def damped_trend_smoothing(
    spark: SparkSession,
    location: str,
    *,
    dates: DateRange = defaults.LOAD_DATES,
    dimensions: Sequence[str] = DIMENSIONS,
    weights: tuple[float, float, float] = (0.3, 0.03, 0.1),
    damping: float = DAMPING,
) -> DataFrame:
    """Compute one-step-ahead load forecasts per segment with the given level, trend and seasonal smoothing weights."""
    series = build_hourly_load_series(read_feed(spark, location), dates, dimensions)
    return forecast.compute_one_step_forecasts(
        backtest.build_full_training_split(series, SERIES_KEY),
        SERIES_KEY,
        weights,
        damping,
    )


def forecast_baseline_scores(
    spark: SparkSession,
    location: str,
    *,
    dates: DateRange = defaults.LOAD_DATES,
    cutoff: date = defaults.HOLDOUT_START,
    dimensions: Sequence[str] = DIMENSIONS,
) -> DataFrame:
    """Score the mean and seasonal naive baselines on the holdout set, as benchmarks for the fitted models."""
    series = build_hourly_load_series(read_feed(spark, location), dates, dimensions)
    return _baseline_scores(backtest.split_holdout(series, SERIES_KEY, cutoff)).select(
        *SERIES_KEY, "model", "rmsse", "smape"
    )


def backtest_folds(
    spark: SparkSession,
    location: str,
    *,
    dates: DateRange = defaults.LOAD_DATES,
    folds: FoldConfig = FoldConfig(),
    by: Sequence[str] = ("source", "os"),
) -> DataFrame:
    """Summarize the backtest folds that fit between each segment's first and last active hour."""
    load = engagement.compute_hourly_load(
        filter_date_range(read_feed(spark, location), dates), by
    )
    return backtest.summarize_folds(engagement.fill_missing_hours(load, by), by, folds)


def backtest_predictions(
    spark: SparkSession,
    location: str,
    *,
    dates: DateRange = defaults.LOAD_DATES,
    folds: FoldConfig = FoldConfig(),
) -> DataFrame:
    """Refit three models to total feed load on each fold and return all their predictions."""
    predictions = _backtest_predictions(
        build_hourly_load_series(read_feed(spark, location), dates), folds
    )
    return predictions.selectExpr(
        "variant",
        "fold",
        "hour_time",
        "horizon",
        "actions AS actual",
        "users",
        "predicted",
    )


def backtest_baseline_scores(
    spark: SparkSession,
    location: str,
    *,
    dates: DateRange = defaults.LOAD_DATES,
    folds: FoldConfig = FoldConfig(),
    dimensions: Sequence[str] = DIMENSIONS,
) -> DataFrame:
    """Compute six backtest error metrics per segment for the mean and seasonal naive baselines."""
    series = build_hourly_load_series(read_feed(spark, location), dates, dimensions)
    return _baseline_scores(backtest.split_folds(series, SERIES_KEY, folds)).select(
        *SERIES_KEY, "model", *ERROR_METRICS
    )


def backtest_model_scores(
    spark: SparkSession,
    location: str,
    *,
    dates: DateRange = defaults.LOAD_DATES,
    folds: FoldConfig = FoldConfig(),
    dimensions: Sequence[str] = DIMENSIONS,
) -> DataFrame:
    """Compute six backtest error metrics for the three refitted models, comparable to `backtest_baseline_scores`."""
    predictions = _backtest_predictions(
        build_hourly_load_series(read_feed(spark, location), dates, dimensions), folds
    )
    return backtest.compute_error_metrics(predictions, SERIES_KEY).select(
        *SERIES_KEY, "variant", *ERROR_METRICS
    )


def backtest_model_selection(
    spark: SparkSession,
    location: str,
    *,
    dates: DateRange = defaults.LOAD_DATES,
    folds: FoldConfig = FoldConfig(),
    dimensions: Sequence[str] = DIMENSIONS,
) -> DataFrame:
    """Rank three models per segment by backtest sMAPE, including the training-mean baseline's MAE for comparison."""
    predictions = _backtest_predictions(
        build_hourly_load_series(read_feed(spark, location), dates, dimensions), folds
    )
    ranked = backtest.compute_error_metrics(predictions, SERIES_KEY).withColumn(
        "model_rank", backtest.model_rank(SERIES_KEY, "smape")
    )
    return ranked.select(
        *SERIES_KEY,
        "variant",
        "n_predictions",
        "baseline_mae",
        "mae",
        "smape",
        "model_rank",
    )
