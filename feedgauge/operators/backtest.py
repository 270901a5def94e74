"""Holdout splits, expanding-window backtest folds, and forecast error metrics.

A split is one row that stores a series' hourly points, in time order, in the arrays `train` and `test`. A backtest has
one split per fold, so the fit and predict operators work on it unchanged, and scoring it requires no join.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, first, lead, row_number

from feedgauge.functions.calendar import to_epoch_seconds, timestamp_literal
from feedgauge.operators.series import collect_sorted_points
from feedgauge.runtime import repartition_across_cores

ERROR_METRICS = ("smape", "wmape", "mape", "mse", "mae", "rmsse")


@dataclass(frozen=True)
class FoldConfig:
    """Fold j trains on a series' first `first_hours + j * step_hours` hours, and tests on the next `test_hours`."""

    first_hours: int = 14 * 24
    step_hours: int = 24
    test_hours: int = 30 * 24


def is_training(cutoff: date) -> Column:
    """Return whether `hour_time` is before the start of the cutoff date."""
    return col("hour_time") < timestamp_literal(to_epoch_seconds(cutoff))


def build_full_training_split(series: DataFrame, by: Sequence[str]) -> DataFrame:
    """Collect each series into one row with all its hours in `train`, repartitioned across cores for fitting."""
    value_columns = [name for name in series.columns if name not in (*by, "hour_time")]
    return (
        repartition_across_cores(series, *by)
        .groupBy(*by)
        .agg(collect_sorted_points("hour_time", *value_columns).alias("train"))
    )


def split_holdout(series: DataFrame, by: Sequence[str], cutoff: date) -> DataFrame:
    """Return one split per series, with the hours before the cutoff date in `train` and the rest in `test`."""
    test_start = timestamp_literal(to_epoch_seconds(cutoff))
    return build_full_training_split(series, by).withColumns(
        {
            "train": F.filter("train", lambda point: point.hour_time < test_start),
            "test": F.filter("train", lambda point: point.hour_time >= test_start),
        }
    )


def split_folds(
    series: DataFrame, by: Sequence[str], fold_config: FoldConfig = FoldConfig()
) -> DataFrame:
    """Return one split per series and `fold`, omitting folds with an incomplete test window."""
    last_fold = f"int(floor((size(train) - {fold_config.first_hours + fold_config.test_hours}) / {fold_config.step_hours}))"
    train_hours = f"{fold_config.first_hours} + fold * {fold_config.step_hours}"
    splits = (
        build_full_training_split(series, by)
        .filter(f"{last_fold} >= 0")
        .selectExpr("*", f"explode(sequence(0, {last_fold})) AS fold")
        .selectExpr(
            *by,
            "fold",
            f"slice(train, 1, {train_hours}) AS train",
            f"slice(train, {train_hours} + 1, {fold_config.test_hours}) AS test",
        )
    )
    return repartition_across_cores(splits, *by, "fold")


def summarize_folds(
    series: DataFrame,
    by: Sequence[str],
    fold_config: FoldConfig = FoldConfig(),
    response: str = "actions",
) -> DataFrame:
    """Return each complete fold's `train_start`, `test_start`, `test_end`, and train and test response totals."""
    series_window = Window.partitionBy(*by).orderBy("hour_time")
    indexed_series = series.withColumns(
        {
            "_extra_hours": row_number().over(series_window)
            - 1
            - fold_config.first_hours,
            "_so_far": F.sum(response).over(series_window),
        }
    )
    preceding_total = col("_so_far") - col(response)
    candidates = indexed_series.select(
        *by,
        "_extra_hours",
        (col("_extra_hours") / fold_config.step_hours).cast("int").alias("fold"),
        first("hour_time").over(series_window).alias("train_start"),
        col("hour_time").alias("test_start"),
        lead("hour_time", fold_config.test_hours - 1)
        .over(series_window)
        .alias("test_end"),
        preceding_total.alias(f"train_{response}"),
        (
            lead("_so_far", fold_config.test_hours - 1).over(series_window)
            - preceding_total
        ).alias(f"test_{response}"),
    )
    is_test_start = (col("_extra_hours") >= 0) & (
        col("_extra_hours") % fold_config.step_hours == 0
    )
    return candidates.filter(is_test_start & col("test_end").isNotNull()).drop(
        "_extra_hours"
    )


def compute_error_metrics(
    predictions: DataFrame, by: Sequence[str], response: str = "actions"
) -> DataFrame:
    """Compute `n_predictions` and the six `ERROR_METRICS` per series and `variant`, pooled across any folds.

    sMAPE ranges from 0 to 2. RMSSE is the square root of the ratio of the MSE to the mean squared hourly change in the
    training data. `baseline_mae` is the MAE of always predicting the training mean.
    """
    abs_error = f"abs({response} - predicted)"
    metrics = {
        "n_predictions": f"count({abs_error})",
        "smape": f"avg(IF({abs_error} = 0, 0, 2 * {abs_error} / (abs({response}) + abs(predicted))))",
        "wmape": f"try_divide(sum({abs_error}), sum(abs({response})))",
        "mape": f"avg(try_divide({abs_error}, abs({response})))",
        "mse": f"avg({abs_error} * {abs_error})",
        "mae": f"avg({abs_error})",
        "rmsse": f"sqrt(try_divide(avg({abs_error} * {abs_error}) * sum(n_hours - 1), sum(squared_changes)))",
        "baseline_mae": f"avg(abs({response} - train_mean))",
    }
    return predictions.groupBy(*by, "variant").agg(
        *[F.expr(f"{expr} AS {name}") for name, expr in metrics.items()]
    )


def model_rank(by: Sequence[str], metric: str) -> Column:
    """Rank each series' variants from 1 by ascending `metric`, with nulls last and ties broken by variant name."""
    return row_number().over(
        Window.partitionBy(*by).orderBy(col(metric).asc_nulls_last(), "variant")
    )
