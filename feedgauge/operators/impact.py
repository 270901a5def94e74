"""Campaign impact on daily metrics: fit a level model on a training period and score another period against it.

Any number of campaigns, segments and metrics are analyzed in one job. `by` lists the key columns that identify a
study's series; each series has one `event_date` and `value` per day.
"""

from collections.abc import Callable, Mapping, Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    collect_list,
    count,
    count_if,
    date_add,
    date_sub,
    datediff,
    greatest,
    inline,
    least,
    lit,
    pandas_udf,
    sort_array,
    sqrt,
    struct,
    var_samp,
    when,
)

from feedgauge.functions.distributions import normal_sf, student_t_two_sided_p_value
from feedgauge.functions.numbers import zero_if_null, safe_divide
from feedgauge.models import local_level
from feedgauge.operators.joins import join_periods
from feedgauge.runtime import repartition_across_cores, pickle_modules_by_value

Z_95 = 1.959964
MIN_TRAINING_DAYS = 3
MODEL_STATS_COLUMNS = ("n_learned", "df", "critical")

pickle_modules_by_value(local_level.__name__)


def get_campaign_periods(campaigns: DataFrame) -> DataFrame:
    """Return a row per campaign and `period` (baseline, campaign, followup), from `first_day` through `last_day`."""
    bounds = {
        "baseline": (col("baseline_start"), date_sub("start_date", 1)),
        "campaign": (col("start_date"), col("end_date")),
        "followup": (date_add("end_date", 1), col("followup_end")),
    }
    periods = [
        struct(
            lit(name).alias("period"),
            first_day.alias("first_day"),
            last_day.alias("last_day"),
        )
        for name, (first_day, last_day) in bounds.items()
    ]
    return campaigns.select("campaign_id", inline(array(*periods)))


def select_study_days(
    series: DataFrame, periods: DataFrame, studies: Mapping[str, tuple[str, str]]
) -> DataFrame:
    """Select the daily rows for each `study`, flagging training rows with `learning`.

    `studies` maps each study name to its (training period, scoring period).
    """
    study_roles = [
        struct(
            lit(study).alias("study"),
            lit(period).alias("_period"),
            lit(is_training).alias("learning"),
        )
        for study, period_pair in studies.items()
        for period, is_training in zip(period_pair, (True, False), strict=True)
    ]
    study_periods = periods.select("*", inline(array(*study_roles))).where(
        col("period") == col("_period")
    )
    return join_periods(series, study_periods.drop("period", "_period"), "event_date")


def _clamped_mean(value: Column) -> Column:
    """Return the mean clamped to [min, max], so rounding error cannot give a constant series a nonzero effect."""
    return least(greatest(avg(value), F.min(value)), F.max(value))


def _aggregate_series(
    study_days: DataFrame, by: Sequence[str], *aggregates: Column
) -> DataFrame:
    is_training = col("learning")
    point = struct("event_date", "value")
    return (
        study_days.dropna(subset="value")
        .groupBy(*by)
        .agg(
            count_if(is_training).cast("int").alias("n_learned"),
            F.max(when(is_training, col("event_date"))).alias("learned_until"),
            collect_list(when(~is_training, point)).alias("scored"),
            *aggregates,
        )
    )


def _fit_per_series(
    study_days: DataFrame, by: Sequence[str], fit_fn: Callable, fields: Sequence[str]
) -> DataFrame:
    @pandas_udf(", ".join(f"{name} double" for name in fields))
    def fit_all(series: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([fit_fn(values) for values in series], columns=fields)

    training_points = sort_array(
        collect_list(when(col("learning"), struct("event_date", "value")))
    )
    series = _aggregate_series(
        repartition_across_cores(study_days, *by),
        by,
        training_points["value"].alias("values"),
    )
    fitted = series.where(col("n_learned") >= MIN_TRAINING_DAYS).withColumn(
        "model", fit_all("values")
    )
    return fitted.select("*", "model.*").drop("model", "values")


def fit_local_level(study_days: DataFrame, by: Sequence[str]) -> DataFrame:
    """Fit a random walk plus noise model to each series with at least three training days, ignoring date gaps."""
    return _fit_per_series(
        study_days, by, local_level.fit, local_level.LocalLevel._fields
    )


def estimate_mle_variances(study_days: DataFrame, by: Sequence[str]) -> DataFrame:
    """Return maximum likelihood `level_var`, `noise_var` and `log_lik` per series with at least three training days."""
    return _fit_per_series(
        study_days, by, local_level.most_likely_variances, local_level.Variances._fields
    )


def fit_constant_level(study_days: DataFrame, by: Sequence[str]) -> DataFrame:
    """Fit a constant level (the training mean) with normal errors to each series with at least two training days."""
    training_value = when(col("learning"), col("value"))
    return _aggregate_series(
        study_days,
        by,
        _clamped_mean(training_value).alias("level"),
        safe_divide(var_samp(training_value), count(training_value)).alias(
            "level_uncertainty"
        ),
        lit(0.0).alias("level_var"),
        var_samp(training_value).alias("noise_var"),
        lit(None).cast("double").alias("df"),
        lit(Z_95).alias("critical"),
    ).where(col("n_learned") >= 2)


def predict_counterfactual(models: DataFrame, by: Sequence[str]) -> DataFrame:
    """Return `actual`, `predicted` with its 95% interval, and the pointwise and cumulative effect per scored day.

    The random walk advances on every calendar day after the last training day, so intervals widen with the horizon.
    It also correlates errors across days, which `cumulative_error`, the standard error of the cumulative effect,
    accounts for.
    """
    window = Window.partitionBy(*by).orderBy("event_date")
    horizon = datediff("event_date", "learned_until")
    n_days = count("*").over(window)
    prior_horizon_sum = zero_if_null(
        F.sum(horizon).over(window.rowsBetween(Window.unboundedPreceding, -1))
    )
    level, uncertainty, level_var, noise_var = (
        col(n) for n in ("level", "level_uncertainty", "level_var", "noise_var")
    )
    margin = col("critical") * sqrt(uncertainty + horizon * level_var + noise_var)
    total_variance = (
        n_days**2 * uncertainty
        + F.sum("shared_steps").over(window) * level_var
        + n_days * noise_var
    )
    return (
        models.select("*", inline("scored"))
        .withColumn("shared_steps", horizon + 2 * prior_horizon_sum)
        .select(
            *by,
            *MODEL_STATS_COLUMNS,
            "event_date",
            col("value").alias("actual"),
            level.alias("predicted"),
            (level - margin).alias("pred_low"),
            (level + margin).alias("pred_high"),
            (col("value") - level).alias("effect"),
            F.sum(col("value") - level).over(window).alias("cumulative_effect"),
            sqrt(total_variance).alias("cumulative_error"),
        )
    )


def summarize_impact(effects: DataFrame, by: Sequence[str]) -> DataFrame:
    """Summarize `predict_counterfactual` output per series: daily average and total of actual, predicted and effect.

    `pred_low` and `pred_high` bound the predicted average, `effect_low` and `effect_high` the average effect, and
    `total_effect_low` and `total_effect_high` the total effect. `tail_prob` is the effect's one-sided tail probability.
    """
    averages = effects.groupBy(*by, *MODEL_STATS_COLUMNS).agg(
        count("*").cast("int").alias("n_days"),
        _clamped_mean(col("actual")).alias("actual_avg"),
        F.max("predicted").alias("predicted_avg"),
        (F.max("cumulative_error") / count("*")).alias("standard_error"),
    )
    n_days = col("n_days")
    predicted = col("predicted_avg")
    std_error = col("standard_error")
    effect = col("actual_avg") - predicted
    margin = col("critical") * std_error
    tail_prob = when(col("df").isNull(), normal_sf("z")).otherwise(
        student_t_two_sided_p_value("z", "df") / 2
    )
    return averages.withColumn("z", safe_divide(F.abs(effect), std_error)).withColumns(
        {
            "pred_low": predicted - margin,
            "pred_high": predicted + margin,
            "effect": effect,
            "effect_low": effect - margin,
            "effect_high": effect + margin,
            "rel_effect": safe_divide(effect, predicted),
            "tail_prob": when(effect == 0, 0.5)
            .when(std_error == 0, 0.0)
            .otherwise(tail_prob),
            "actual_total": n_days * col("actual_avg"),
            "predicted_total": n_days * predicted,
            "total_effect": n_days * effect,
            "total_effect_low": n_days * (effect - margin),
            "total_effect_high": n_days * (effect + margin),
        }
    )
