"""Helpers for reshaping aggregated time series.

A series has one row per time bucket, so its length is bounded by the date range, regardless of log volume. That
makes it safe to sort a series in one window partition or collect it into one array; different series run in parallel.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    covar_samp,
    explode,
    lag,
    lead,
    max_by,
    sequence,
    sort_array,
    stddev_samp,
    struct,
    try_divide,
    when,
)


def melt_metrics(
    wide_df: DataFrame, keys: Sequence[str], metrics: Sequence[str]
) -> DataFrame:
    """Unpivot to one row per key and metric, as `metric` and a double `value`, preserving nulls."""
    as_doubles = wide_df.withColumns(
        {metric: col(metric).cast("double") for metric in metrics}
    )
    return as_doubles.unpivot(list(keys), list(metrics), "metric", "value")


def collect_sorted_points(order_by: str, *value_cols: str) -> Column:
    """Aggregate a series into an array of structs, sorted ascending by `order_by`."""
    return sort_array(collect_list(struct(order_by, *value_cols)))


def get_latest_rows(series: DataFrame, by: Sequence[str], order_by: str) -> DataFrame:
    """Return the latest row of each series according to `order_by`."""
    non_key_struct = struct(*[name for name in series.columns if name not in by])
    return (
        series.groupBy(*by)
        .agg(max_by(non_key_struct, order_by).alias("_latest"))
        .select(*by, "_latest.*")
    )


def fill_gaps(
    series: DataFrame,
    by: Sequence[str],
    index_col: str,
    counters: Sequence[str],
    first: Column | None = None,
    last: Column | None = None,
) -> DataFrame:
    """Add a row with zero counters for each integer `index_col` value missing from a series.

    The index runs from `first` through `last`, which must enclose the series and default to its own min and max.
    """
    window = Window.partitionBy(*by).orderBy(index_col)
    index = col(index_col)
    spans = series.withColumns(
        {
            "_from": (
                index
                if first is None
                else when(lag(index_col).over(window).isNull(), first).otherwise(index)
            ),
            "_to": coalesce(
                lead(index_col).over(window) - 1, index if last is None else last
            ),
        }
    )
    exploded = spans.withColumn("_slot", explode(sequence("_from", "_to")))
    zero_filled = [
        when(col("_slot") == index, col(name)).otherwise(0).alias(name)
        for name in counters
    ]
    return exploded.select(*by, col("_slot").alias(index_col), *zero_filled)


def correlation(first: str, second: str) -> Column:
    """Return a Pearson correlation aggregate that yields null instead of raising if either column is constant."""
    return try_divide(
        covar_samp(first, second), stddev_samp(first) * stddev_samp(second)
    )
