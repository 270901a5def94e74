"""Seasonal models of hourly series, fitted for many series at once and stored as rows of a model table.

Models are fitted to splits (see `backtest`): one row per series or fold, with its hourly points in the arrays `train`
and `test`. Training data must have no gaps, since seasonality is indexed by position. Each model row contains all the
state needed to forecast, so predictions are computed with column expressions.
"""

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    col,
    collect_list,
    explode,
    inline,
    lit,
    pandas_udf,
    sequence,
    size,
    struct,
)

from feedgauge.functions.calendar import SECONDS_PER_HOUR, add_seconds
from feedgauge.functions.hashing import deterministic_random_bigint
from feedgauge.models import damped_trend, regression
from feedgauge.models.damped_trend import DAMPING, Variant
from feedgauge.operators.joins import join_null_safe
from feedgauge.runtime import pickle_modules_by_value

SEASONAL_PERIOD = 24
INTERVAL = (0.05, 0.95)
INTERVAL_DRAWS = 1_000
_MODEL_SCHEMA = (
    "struct<variant string, level double, slope double, trend double, season array<double>, betas map<string, double>, "
    "weights array<double>, residuals array<double>, train_rmse double, n_params int, converged boolean>"
)
_STATE_COLUMNS = (
    "level",
    "slope",
    "trend",
    "season",
    "betas",
    "weights",
    "residuals",
    "margins",
)

pickle_modules_by_value(damped_trend.__name__, regression.__name__)


def _with_training_stats(splits: DataFrame, response: str, min_hours: int) -> DataFrame:
    """Add `n_hours`, `trained_until`, `train_mean` and `squared_changes`, the sum of the squared hourly changes."""
    values = f"train.{response}"
    error_message = f"concat('a series has ', size(train), ' training hours, but its model needs {min_hours}')"
    hourly_diffs = f"zip_with({values}, slice({values}, 2, size(train)), (a, b) -> coalesce(b - a, 0))"
    return splits.where(
        f"assert_true(size(train) >= {min_hours}, {error_message}) IS NULL"
    ).selectExpr(
        "*",
        "size(train) AS n_hours",
        "array_max(train.hour_time) AS trained_until",
        f"aggregate({values}, 0D, (total, value) -> total + value) / size(train) AS train_mean",
        f"aggregate({hourly_diffs}, 0D, (total, change) -> total + pow(change, 2)) AS squared_changes",
    )


def fit_models(
    splits: DataFrame,
    variants: Sequence[Variant],
    response: str = "actions",
    season: int = SEASONAL_PERIOD,
) -> DataFrame:
    """Fit a damped local trend model per split and variant, with the fit statistics `train_rmse`, `log_lik` and `bic`.

    `log_lik` and `bic` are null for a perfect fit, and `converged` indicates whether the coefficients converged. A
    split with fewer than two seasonal periods of training data raises an error.
    """
    regressors = sorted({name for variant in variants for name in variant.regressors})

    @pandas_udf(f"array<{_MODEL_SCHEMA}>")
    def fit(*columns: pd.Series) -> pd.Series:
        return pd.Series(
            damped_trend.fit(
                response_values,
                dict(zip(regressors, regressor_values, strict=True)),
                variants,
                season,
            )
            for response_values, *regressor_values in zip(*columns, strict=True)
        )

    train_arrays = [
        col(f"train.{name}").cast("array<double>") for name in (response, *regressors)
    ]
    return (
        _with_training_stats(splits, response, min_hours=2 * season)
        .select("*", inline(fit(*train_arrays)))
        .drop("train")
        .withColumn(
            "log_lik",
            F.expr(
                "-n_hours / 2 * (ln(2 * pi() * pow(nullifzero(train_rmse), 2)) + 1)"
            ),
        )
        .withColumn("bic", F.expr("n_params * ln(n_hours) - 2 * log_lik"))
    )


def fit_baseline_models(
    splits: DataFrame, response: str = "actions", season: int = SEASONAL_PERIOD
) -> DataFrame:
    """Fit the two baseline variants: 'mean', and 'seasonal_naive', which repeats the last seasonal period."""
    last_season = f"CAST(slice(train.{response}, -{season}, {season}) AS ARRAY<DOUBLE>)"
    return (
        _with_training_stats(splits, response, min_hours=season)
        .selectExpr(
            "*",
            f"stack(2, 'mean', array(train_mean), 'seasonal_naive', {last_season}) AS (variant, season)",
            *[f"0D AS {name}" for name in ("level", "slope", "trend")],
            "CAST(map() AS MAP<STRING, DOUBLE>) AS betas",
        )
        .drop("train")
    )


def with_prediction_intervals(
    models: DataFrame, by: Sequence[str], hours: int | None = None, seed: int = 0
) -> DataFrame:
    """Add `margins` so forecasts include `pred_low` and `pred_high`, for a split's test hours or up to `hours` ahead.

    The margins are the 5th and 95th percentiles of the error at each horizon, simulated from the training residuals.
    """

    def compute_margins(model: dict) -> tuple[np.ndarray, np.ndarray]:
        period = len(model["season"])
        shape = (model["hours"], INTERVAL_DRAWS)
        simulated_errors = damped_trend.simulate_forecast_errors(
            model["residuals"], period, model["weights"], shape, model["seed"]
        )
        lower, upper = np.sort(simulated_errors)[
            :, [int(p * INTERVAL_DRAWS) for p in INTERVAL]
        ].T
        return np.minimum(lower, 0), np.maximum(upper, 0)

    @pandas_udf("below array<double>, above array<double>")
    def compute_margins_udf(batch: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame(
            map(compute_margins, batch.to_dict("records")), columns=["below", "above"]
        )

    max_horizon = size("test") if hours is None else lit(hours)
    model_seed = deterministic_random_bigint(seed, *by, "variant")
    inputs = struct(
        "residuals",
        "season",
        "weights",
        max_horizon.alias("hours"),
        model_seed.alias("seed"),
    )
    return models.withColumn("margins", compute_margins_udf(inputs))


def _forecast(
    model_hours: DataFrame, regressors: Sequence[str], floor: float | None
) -> DataFrame:
    """Given one row per model and hour, add `horizon` and the forecast, and drop the model state columns."""
    effects = [f"try_element_at(betas, '{name}') * {name}" for name in regressors]
    terms = [
        "level + trend * horizon",
        f"slope * {DAMPING / (1 - DAMPING)}D * (1 - pow({DAMPING}, horizon))",
        "season[(horizon - 1) % size(season)]",
        *[f"coalesce({effect}, 0)" for effect in effects],
    ]
    non_null_effect_count = " + ".join(
        ["0", *[f"int({effect} IS NOT NULL)" for effect in effects]]
    )
    point_forecast = f"IF({non_null_effect_count} = size(betas), {' + '.join(terms)}, raise_error('an hour to forecast lacks a regressor'))"

    outputs = {"predicted": "_point"}
    if "margins" in model_hours.columns:
        outputs["pred_low"] = "_point + get(margins.below, horizon - 1)"
        outputs["pred_high"] = "_point + get(margins.above, horizon - 1)"
    if floor is not None:
        outputs = {
            name: f"IF({expr} < {floor}D, {floor}D, {expr})"
            for name, expr in outputs.items()
        }
    return (
        model_hours.selectExpr(
            "*",
            f"int((unix_seconds(hour_time) - unix_seconds(trained_until)) / {SECONDS_PER_HOUR}) AS horizon",
        )
        .where("horizon >= 1")
        .selectExpr("*", f"{point_forecast} AS _point")
        .selectExpr("*", *[f"{expr} AS {name}" for name, expr in outputs.items()])
        .drop("_point", "test", *_STATE_COLUMNS)
    )


def predict_test_hours(
    models: DataFrame, regressors: Sequence[str] = (), floor: float | None = 0.0
) -> DataFrame:
    """Forecast each model's test hours, adding `horizon` and `predicted`, which is clipped to a minimum of `floor`.

    Only each test hour's timestamp and the named `regressors` are used as inputs.
    """
    return _forecast(models.select("*", inline("test")), regressors, floor)


def predict(
    models: DataFrame,
    future: DataFrame,
    by: Sequence[str],
    regressors: Sequence[str] = (),
    floor: float | None = 0.0,
) -> DataFrame:
    """Forecast any hours after training using stored models. `future` has one row per series and `hour_time`."""
    future_hours = future.groupBy(*by).agg(
        collect_list(struct(*future.drop(*by).columns)).alias("test")
    )
    return predict_test_hours(
        join_null_safe(models.drop("test"), future_hours, by), regressors, floor
    )


def predict_ahead(
    models: DataFrame, hours: int, floor: float | None = 0.0
) -> DataFrame:
    """Forecast the given number of `hours` after the end of training, for models without regressors."""
    steps = models.withColumn("_step", explode(sequence(lit(1), lit(hours))))
    future_hours = steps.withColumn(
        "hour_time", add_seconds("trained_until", col("_step") * SECONDS_PER_HOUR)
    )
    return _forecast(future_hours.drop("_step"), (), floor)


def compute_one_step_forecasts(
    splits: DataFrame,
    by: Sequence[str],
    weights: tuple[float, float, float],
    damping: float = DAMPING,
    response: str = "actions",
    season: int = SEASONAL_PERIOD,
) -> DataFrame:
    """Return `actual`, `fitted` and the updated `level` for each training hour after the first seasonal period.

    No parameters are fitted. `weights` are the smoothing parameters: the fraction of each error applied to the level,
    slope and seasonal component.
    """

    @pandas_udf("fitted array<double>, level array<double>")
    def smooth(batch: pd.Series) -> pd.DataFrame:
        results = [
            damped_trend.smooth(values, season, weights, damping) for values in batch
        ]
        return pd.DataFrame(results, columns=["fitted", "level"])

    smoothed = splits.withColumn(
        "path", smooth(col(f"train.{response}").cast("array<double>"))
    )
    post_warmup_hours = F.slice("train", season + 1, size("train")).alias("hour")
    steps = smoothed.select(
        *by, inline(arrays_zip(post_warmup_hours, "path.fitted", "path.level"))
    )
    return steps.select(
        *by,
        "hour.hour_time",
        col(f"hour.{response}").alias("actual"),
        "fitted",
        "level",
    )
