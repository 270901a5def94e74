"""Approximate distinct counts using fixed-size, mergeable HyperLogLog sketches."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    col,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    unix_date,
    when,
)

from feedgauge.functions.calendar import DateRange
from feedgauge.functions.numbers import sum_columns
from feedgauge.operators.events import with_action_counts, prepare_events

# 2^14 registers take at most 8 KB and give a relative standard error of 0.8%.
REGISTER_BITS = 14


def _hll_sketch(id_col: Column | str) -> Column:
    return hll_sketch_agg(id_col, REGISTER_BITS)


def daily_user_sketches(events: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Build one `sketch` of active users per segment and `event_date`."""
    return (
        prepare_events(events)
        .groupBy(*by, "event_date")
        .agg(_hll_sketch("user_id").alias("sketch"))
    )


def estimate_users_in_range(
    sketches: DataFrame, dates: DateRange, by: Sequence[str] = ()
) -> DataFrame:
    """Estimate distinct `users` in a date range by merging daily sketches, optionally rolling up to coarser segments."""
    user_count = hll_sketch_estimate(hll_union_agg("sketch"))
    return (
        sketches.filter(dates.contains("event_date"))
        .groupBy(*by)
        .agg(user_count.alias("users"))
    )


def estimate_rolling_users(
    sketches: DataFrame, window_days: Mapping[str, int], by: Sequence[str] = ()
) -> DataFrame:
    """Estimate distinct users in windows ending on each date; `window_days` maps output columns to calendar day counts."""
    date_window = Window.partitionBy(*by).orderBy("_day")
    estimates = [
        hll_sketch_estimate(
            hll_union_agg("sketch").over(date_window.rangeBetween(1 - days, 0))
        ).alias(name)
        for name, days in window_days.items()
    ]
    return sketches.withColumn("_day", unix_date("event_date")).select(
        *by, "event_date", *estimates
    )


def approximate_engagement(feed: DataFrame, by: Sequence[str]) -> DataFrame:
    """Count views and likes exactly and estimate users and posts per `event_date` and segment, without shuffling IDs."""

    def estimate_distinct_posts(count_col: str) -> Column:
        return hll_sketch_estimate(
            _hll_sketch(when(col(count_col) > 0, col("post_id")))
        )

    return (
        with_action_counts(prepare_events(feed))
        .groupBy("event_date", *by)
        .agg(
            *sum_columns("views", "likes"),
            hll_sketch_estimate(_hll_sketch("user_id")).alias("dau"),
            estimate_distinct_posts("views").alias("viewed_posts"),
            estimate_distinct_posts("likes").alias("liked_posts"),
        )
    )
