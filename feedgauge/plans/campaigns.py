"""Marketing campaign impact and its persistence, measured on seven daily engagement metrics."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when

from feedgauge.functions.calendar import DateRange
from feedgauge.functions.distributions import MIN_STANDARD_ERROR, flush_underflow
from feedgauge.operators import impact
from feedgauge.operators.engagement import ENGAGEMENT_METRICS, compute_daily_engagement
from feedgauge.operators.events import filter_date_range
from feedgauge.operators.series import melt_metrics
from feedgauge.plans import defaults
from feedgauge.runtime import checkpoint, resolve_output_dir
from feedgauge.sources.inputs import parameter_table, read_feed, read_table
from feedgauge.sources.tables import publish_results

# Each study maps to a (training period, evaluation period) pair.
LIFT_STUDIES = {"campaign": ("baseline", "campaign")}
LIFT_AND_FOLLOWUP_STUDIES = {**LIFT_STUDIES, "followup": ("campaign", "followup")}
PERSISTENCE_STUDIES = {
    "campaign": ("campaign", "followup"),
    "baseline": ("baseline", "followup"),
}
CAMPAIGN_METRIC_KEY = ("campaign_id", "metric")
AVERAGE_COLUMNS = (
    "n_days",
    "actual_avg",
    "predicted_avg",
    "pred_low",
    "pred_high",
    "effect",
)


def _build_daily_series(feed: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    return melt_metrics(
        compute_daily_engagement(feed, by), ["event_date", *by], ENGAGEMENT_METRICS
    )


def _build_study_days(
    feed: DataFrame,
    periods: DataFrame,
    studies: Mapping[str, tuple[str, str]],
    by: Sequence[str] = (),
) -> DataFrame:
    """Build each study's daily series, collecting the date bounds first so the scan can prune all other dates."""
    study_periods = periods.filter(
        col("period").isin([period for pair in studies.values() for period in pair])
    )
    date_range = DateRange(
        *study_periods.agg(F.min("first_day"), F.max("last_day")).first()
    )
    return impact.select_study_days(
        _build_daily_series(filter_date_range(feed, date_range), by),
        study_periods,
        studies,
    )


def _read_campaign_days(
    spark: SparkSession,
    location: str,
    studies: Mapping[str, tuple[str, str]],
    by: Sequence[str] = (),
) -> DataFrame:
    periods = impact.get_campaign_periods(read_table(spark, location, "campaigns"))
    return _build_study_days(read_feed(spark, location), periods, studies, by)


def _local_level_summary(days: DataFrame, by: Sequence[str]) -> DataFrame:
    return impact.summarize_impact(
        impact.predict_counterfactual(impact.fit_local_level(days, by), by), by
    )


def campaign_impact_study(
    spark: SparkSession,
    location: str,
    *,
    baseline: DateRange = defaults.BASELINE_DATES,
    campaign: DateRange = defaults.CAMPAIGN_DATES,
    followup: DateRange = defaults.FOLLOWUP_DATES,
    target: str | None = None,
) -> DataFrame:
    """Estimate one campaign's effect on each metric relative to its baseline, and whether the effect persisted.

    Also writes `impact_days`, with daily predictions and effects, and `impact_totals`, which contains the period
    totals in addition to the returned averages.
    """
    period_dates = {"baseline": baseline, "campaign": campaign, "followup": followup}
    for date_range in period_dates.values():
        date_range.require_both_ends()
    periods = parameter_table(
        spark,
        [
            {"period": name, "first_day": date_range.first, "last_day": date_range.last}
            for name, date_range in period_dates.items()
        ],
    )
    by = ("phase", "metric")
    days = _build_study_days(
        read_feed(spark, location), periods, LIFT_AND_FOLLOWUP_STUDIES
    ).withColumnRenamed("study", "phase")
    effects = checkpoint(
        impact.predict_counterfactual(impact.fit_local_level(days, by), by)
    )
    published_tables = publish_results(
        spark,
        resolve_output_dir(spark, target),
        impact_days=effects,
        impact_totals=impact.summarize_impact(effects, by),
    )
    return published_tables["impact_totals"].select(
        *by, *AVERAGE_COLUMNS, "rel_effect", "tail_prob"
    )


def campaign_counterfactual(spark: SparkSession, location: str) -> DataFrame:
    """Predict the daily counterfactual for each campaign and metric: its value had the campaign not run."""
    models = impact.fit_local_level(
        _read_campaign_days(spark, location, LIFT_STUDIES), CAMPAIGN_METRIC_KEY
    )
    return impact.predict_counterfactual(models, CAMPAIGN_METRIC_KEY).drop(
        *impact.MODEL_STATS_COLUMNS, "cumulative_error"
    )


def campaign_mean_baseline_impact(spark: SparkSession, location: str) -> DataFrame:
    """Estimate each campaign's average, total and relative effect against its baseline mean."""
    models = impact.fit_constant_level(
        _read_campaign_days(spark, location, LIFT_STUDIES), CAMPAIGN_METRIC_KEY
    )
    has_variance = col("standard_error") >= MIN_STANDARD_ERROR
    return impact.summarize_impact(
        impact.predict_counterfactual(models, CAMPAIGN_METRIC_KEY), CAMPAIGN_METRIC_KEY
    ).select(
        *CAMPAIGN_METRIC_KEY,
        col("n_learned").alias("n_baseline"),
        "n_days",
        "actual_avg",
        "predicted_avg",
        "effect",
        "total_effect",
        "rel_effect",
        "effect_low",
        "effect_high",
        when(has_variance, flush_underflow("tail_prob")).alias("tail_prob"),
    )


def campaign_segment_impact(
    spark: SparkSession,
    location: str,
    *,
    by: Sequence[str] = ("source", "os", "gender"),
) -> DataFrame:
    """Estimate each campaign's total effect on each metric for every audience segment."""
    keys = ["campaign_id", *by, "metric"]
    lower_bound = col("total_effect_low")
    upper_bound = col("total_effect_high")
    return _local_level_summary(
        _read_campaign_days(spark, location, LIFT_STUDIES, by), keys
    ).select(
        *keys,
        "n_days",
        "actual_total",
        "predicted_total",
        col("total_effect").alias("effect"),
        lower_bound.alias("effect_low"),
        upper_bound.alias("effect_high"),
        ((lower_bound > 0) | (upper_bound < 0)).alias("significant"),
    )


def campaign_persistence(spark: SparkSession, location: str) -> DataFrame:
    """Check whether each campaign's lift persisted by comparing its follow-up with the campaign and baseline periods."""
    days = _read_campaign_days(spark, location, PERSISTENCE_STUDIES).withColumnRenamed(
        "study", "learned_from"
    )
    keys = [*CAMPAIGN_METRIC_KEY, "learned_from"]
    actual = col("actual_avg")
    verdict = (
        when(actual > col("pred_high"), "higher")
        .when(actual < col("pred_low"), "lower")
        .otherwise("same")
    )
    return _local_level_summary(days, keys).select(
        *keys, *AVERAGE_COLUMNS, verdict.alias("verdict")
    )


def local_level_fit(
    spark: SparkSession, location: str, *, by: Sequence[str] = ("source", "os")
) -> DataFrame:
    """Estimate level and noise variances per segment and daily metric, to separate persistent drift from noise."""
    days = _build_daily_series(read_feed(spark, location), by).withColumn(
        "learning", lit(True)
    )
    models = impact.estimate_mle_variances(days, [*by, "metric"])
    return models.select(
        *by,
        "metric",
        col("n_learned").alias("n_days"),
        "level_var",
        "noise_var",
        "log_lik",
    )
