"""Anomaly alerts for six feed and messenger metrics aggregated into 15-minute buckets."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if, max_by, struct

from feedgauge.functions.calendar import utc_date
from feedgauge.operators import anomalies
from feedgauge.operators.anomalies import ALERT_RULE, CHART_RULE, BandRule
from feedgauge.operators.engagement import INTRADAY_METRICS, compute_intraday_metrics
from feedgauge.operators.events import filter_complete_buckets
from feedgauge.operators.series import melt_metrics, collect_sorted_points
from feedgauge.plans import defaults
from feedgauge.runtime import repartition_across_cores, checkpoint, resolve_output_dir
from feedgauge.sources.inputs import read_feed, read_messages
from feedgauge.sources.outbox import Outbox, build_outbox_entries


def _build_intraday_series(
    feed: DataFrame, messages: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    return melt_metrics(
        compute_intraday_metrics(feed, messages, by), [*by, "ts"], INTRADAY_METRICS
    )


def _read_metric_history(
    spark: SparkSession, location: str, by: Sequence[str] = ()
) -> DataFrame:
    return repartition_across_cores(
        _build_intraday_series(
            read_feed(spark, location), read_messages(spark, location), by
        ),
        *by,
        "metric",
    )


def anomaly_alert_run(
    spark: SparkSession,
    location: str,
    *,
    run_time: datetime = defaults.RUN_TIME,
    from_days: int = 10,
    to_days: int = 9,
    rule: BandRule = ALERT_RULE,
    only_alerts: bool = True,
    outbox: str | None = None,
) -> DataFrame:
    """Check each metric's latest 15-minute bucket against its anomaly band, and enqueue alerts with their charts.

    The window runs from `from_days` to `to_days` before `run_time`; use 1 and 0 to monitor current data. Returns
    the checks for all metrics, and enqueues them all if `only_alerts` is false. Enqueueing is idempotent.
    """
    event_logs = (read_feed(spark, location), read_messages(spark, location))
    series = _build_intraday_series(
        *(
            filter_complete_buckets(events, run_time, from_days, to_days)
            for events in event_logs
        )
    )
    check_struct = struct(
        "ts", "value", "previous", "low", "up", "is_alert", "deviation", "message"
    )
    latest_checks = checkpoint(
        anomalies.flag_alerts(anomalies.with_centred_bands(series, rule))
        .groupBy("metric")
        .agg(
            max_by(check_struct, "ts").alias("check"),
            collect_sorted_points("ts", "value", "low", "up").alias("chart"),
        )
        .select("metric", "check.*", "chart")
    )
    notifications = (
        latest_checks.filter("is_alert")
        if only_alerts
        else latest_checks.withColumn("message", anomalies.message())
    )
    Outbox(spark, resolve_output_dir(spark, outbox)).add(
        build_outbox_entries(
            notifications, "alert", col("ts"), "metric", "message", "chart"
        )
    )
    return latest_checks.drop("chart")


def anomaly_bands(
    spark: SparkSession, location: str, *, rule: BandRule = CHART_RULE
) -> DataFrame:
    """Compute anomaly bands for charts over the full metric history."""
    bands = anomalies.with_centred_bands(_read_metric_history(spark, location), rule)
    return bands.select("metric", "ts", "value", "q25", "q75", "low", "up")


def alert_replay(
    spark: SparkSession, location: str, *, rule: BandRule = ALERT_RULE
) -> DataFrame:
    """Backtest `rule`, returning the alerts it would have raised by checking each 15-minute bucket on arrival."""
    checks = anomalies.flag_alerts(
        anomalies.with_trailing_bands(_read_metric_history(spark, location), rule)
    )
    return checks.filter("is_alert").select(
        "metric", "ts", "value", "previous", "low", "up", "deviation"
    )


def segment_alerts(
    spark: SparkSession,
    location: str,
    *,
    by: Sequence[str] = ("os", "gender"),
    rule: BandRule = ALERT_RULE,
) -> DataFrame:
    """Count daily drops and spikes per segment to detect incidents that are not visible in the overall metrics."""
    return (
        anomalies.with_trailing_bands(
            _read_metric_history(spark, location, by), rule, by
        )
        .filter(anomalies.has_value_and_band())
        .groupBy(*by, "metric", utc_date("ts").alias("event_date"))
        .agg(
            count("*").alias("n_checked"),
            count_if(anomalies.is_drop()).alias("n_drops"),
            count_if(anomalies.is_spike()).alias("n_spikes"),
        )
    )


def alert_threshold_sweep(
    spark: SparkSession,
    location: str,
    *,
    multipliers: Sequence[float] = (1.5, 3, 4, 6),
    windows: Sequence[int] = (4, 8, 16, 96),
) -> DataFrame:
    """Count the alerts each combination of IQR multiplier and window size would have raised, for rule tuning."""
    return anomalies.sweep_rules(
        _read_metric_history(spark, location), multipliers, windows
    )
