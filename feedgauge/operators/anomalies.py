"""Anomaly detection and alerting for metric series using interquartile range (IQR) bands.

A series is a long-format table of `metric`, `ts` and `value`, plus any segment columns in `by`. Window frames are
row-based rather than time-based, so they span gaps caused by outages.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    count_if,
    explode,
    inline,
    lag,
    lit,
    sort_array,
    struct,
    when,
)

from feedgauge.functions.calendar import SECONDS_PER_QUARTER_HOUR, add_seconds
from feedgauge.functions.messages import format_alert
from feedgauge.functions.numbers import interpolated_quantile, safe_divide, snap_to_zero
from feedgauge.operators.series import collect_sorted_points

ALERT_MARGIN = 1e-9
_ZERO_TOLERANCE = 1e-12


@dataclass(frozen=True)
class BandRule:
    """Parameters of a band that extends `a` IQRs beyond the quartiles of a window of `n` buckets."""

    a: float
    n: int

    @property
    def lookback(self) -> int:
        """The number of preceding buckets in the window."""
        return self.n // 2 + 1


CHART_RULE = BandRule(a=3, n=5)
ALERT_RULE = BandRule(a=4, n=4)


def _metric_window(by: Sequence[str]) -> WindowSpec:
    return Window.partitionBy(*by, "metric").orderBy("ts")


def _preceding_values(by: Sequence[str], n_buckets: int) -> Column:
    return collect_list("value").over(_metric_window(by).rowsBetween(-n_buckets, -1))


def _with_quartiles(df: DataFrame) -> DataFrame:
    frame = col("_frame")
    quartiles = {
        "q25": interpolated_quantile(frame, 0.25),
        "q75": interpolated_quantile(frame, 0.75),
    }
    return (
        df.withColumn("_frame", sort_array(frame)).withColumns(quartiles).drop("_frame")
    )


def _with_band(quartiles: DataFrame, multiplier: Column | float) -> DataFrame:
    scaled_iqr = (col("q75") - col("q25")) * multiplier
    lower = snap_to_zero(col("q25") - scaled_iqr, _ZERO_TOLERANCE)
    upper = col("q75") + scaled_iqr
    return quartiles.withColumns({"low": lower, "up": upper})


def with_centred_bands(
    series: DataFrame, rule: BandRule = CHART_RULE, by: Sequence[str] = ()
) -> DataFrame:
    """Add `q25`, `q75`, `low` and `up` for charts, using a window centred on the previous bucket.

    Historical bands therefore look ahead. The latest value is excluded from every window, so it has a trailing band.
    """
    window = _metric_window(by).rowsBetween(-(rule.n // 2), (rule.n - 1) // 2)
    lagged = series.withColumn("_frame", lag("value").over(_metric_window(by)))
    return _with_band(
        _with_quartiles(
            lagged.withColumn("_frame", collect_list("_frame").over(window))
        ),
        rule.a,
    )


def with_trailing_bands(
    series: DataFrame, rule: BandRule = ALERT_RULE, by: Sequence[str] = ()
) -> DataFrame:
    """Add each bucket's point-in-time band, computed from preceding buckets only."""
    return _with_band(
        _with_quartiles(
            series.withColumn("_frame", _preceding_values(by, rule.lookback))
        ),
        rule.a,
    )


def has_value_and_band() -> Column:
    """Return whether a bucket has both a value and a band."""
    return col("value").isNotNull() & col("up").isNotNull()


def is_drop() -> Column:
    """Return whether the value is below the band's lower bound."""
    return has_value_and_band() & (col("low") - col("value") > ALERT_MARGIN)


def is_spike() -> Column:
    """Return whether the value is above the band's upper bound."""
    return has_value_and_band() & (col("value") - col("up") > ALERT_MARGIN)


def message() -> Column:
    """Format the alert message for a bucket's value and `deviation`."""
    return format_alert("metric", "value", "deviation")


def flag_alerts(bands: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Add `is_alert`, the `previous` value, the relative `deviation` from it, and a `message` for alert rows."""
    return (
        bands.withColumns(
            {
                "previous": lag("value").over(_metric_window(by)),
                "is_alert": is_drop() | is_spike(),
            }
        )
        .withColumn("deviation", F.abs(1 - safe_divide("value", "previous")))
        .withColumn("message", when(col("is_alert"), message()))
    )


def build_alert_charts(
    alerts: DataFrame, series: DataFrame, n_buckets: int, rule: BandRule = ALERT_RULE
) -> DataFrame:
    """Build a `chart` of the metric over the 15-minute buckets ending at each alert. Bands use only those buckets."""
    offsets = alerts.select(
        "metric", col("ts").alias("alert_ts"), explode(lit(list(range(n_buckets))))
    )
    time_spine = offsets.select(
        "metric",
        "alert_ts",
        add_seconds("alert_ts", -col("col") * SECONDS_PER_QUARTER_HOUR).alias("ts"),
    )
    points = with_centred_bands(
        time_spine.join(series.select("metric", "ts", "value"), ["metric", "ts"]),
        rule,
        ["alert_ts"],
    )
    charts = points.groupBy("metric", "alert_ts").agg(
        collect_sorted_points("ts", "value", "low", "up").alias("chart")
    )
    return charts.withColumnRenamed("alert_ts", "ts")


def sweep_rules(
    series: DataFrame,
    multipliers: Sequence[float],
    window_sizes: Sequence[int],
    by: Sequence[str] = (),
) -> DataFrame:
    """Compute `n_checked` and `n_alerts` per metric, multiplier `a` and window size `n`, sorting the series once."""
    frames = [
        struct(
            lit(n).alias("n"),
            _preceding_values(by, BandRule(0, n).lookback).alias("_frame"),
        )
        for n in window_sizes
    ]
    windowed = series.withColumn("_frames", array(*frames)).select(
        *by, "metric", "value", inline("_frames")
    )
    candidates = _with_quartiles(windowed).withColumn(
        "a", explode(lit([float(a) for a in multipliers]))
    )
    return (
        _with_band(candidates, col("a"))
        .groupBy(*by, "metric", "a", "n")
        .agg(
            count_if(has_value_and_band()).alias("n_checked"),
            count_if(is_drop() | is_spike()).alias("n_alerts"),
        )
    )
