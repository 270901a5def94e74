"""Row-level preparation of the feed and message logs: filters, event dates, counters and segments."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, coalesce, col, inline, lit, struct, when

from feedgauge.functions.calendar import (
    SECONDS_PER_DAY,
    SECONDS_PER_QUARTER_HOUR,
    DateRange,
    to_epoch_seconds,
    timestamp_literal,
    utc_date,
)

UNKNOWN = "unknown"
ALL_SEGMENT = "all"
SEGMENT_KEYS = ("dimension", "dimension_value")


def has_user_and_time() -> Column:
    """Return whether `user_id` and `time` are both non-null. Other rows are excluded from all metrics."""
    return col("user_id").isNotNull() & col("time").isNotNull()


def prepare_events(events: DataFrame) -> DataFrame:
    """Drop rows with a null `user_id` or `time`, and add the UTC `event_date` column if it is missing."""
    events = events.filter(has_user_and_time())
    return (
        events
        if "event_date" in events.columns
        else events.withColumn("event_date", utc_date("time"))
    )


def filter_time_range(
    events: DataFrame, start: int | None, end: int | None
) -> DataFrame:
    """Filter to rows with `time` in [`start`, `end`), given in epoch seconds.

    Raw columns are compared with literals to allow predicate pushdown and, if partitioned by date, partition pruning.
    """
    has_event_date = "event_date" in events.columns
    if start is not None:
        events = events.filter(col("time") >= timestamp_literal(start))
        if has_event_date:
            events = events.filter(
                col("event_date") >= utc_date(timestamp_literal(start))
            )
    if end is not None:
        events = events.filter(col("time") < timestamp_literal(end))
        if has_event_date:
            events = events.filter(
                col("event_date") <= utc_date(timestamp_literal(end - 1))
            )
    return events


def filter_date_range(events: DataFrame, dates: DateRange) -> DataFrame:
    """Filter to rows whose `time` falls within the date range."""
    return filter_time_range(events, *dates.seconds())


def filter_complete_buckets(
    events: DataFrame, run_time: datetime, start_days_ago: int, end_days_ago: int
) -> DataFrame:
    """Filter to rows from `start_days_ago` until `end_days_ago`, relative to `run_time` floored to a quarter-hour."""
    current_bucket_start = (
        to_epoch_seconds(run_time)
        // SECONDS_PER_QUARTER_HOUR
        * SECONDS_PER_QUARTER_HOUR
    )
    return filter_time_range(
        events,
        current_bucket_start - start_days_ago * SECONDS_PER_DAY,
        current_bucket_start - end_days_ago * SECONDS_PER_DAY,
    )


def with_action_counts(feed: DataFrame) -> DataFrame:
    """Add `actions`, `views` and `likes` counters, so raw rows and partial sums can be aggregated the same way."""
    action = col("action")
    return feed.withColumns(
        {
            "actions": lit(1),
            "views": when(action == "view", 1).otherwise(0),
            "likes": when(action == "like", 1).otherwise(0),
        }
    )


def with_message_counts(messages: DataFrame) -> DataFrame:
    """Add a `messages` counter to each message row."""
    return messages.withColumn("messages", lit(1))


def unpivot_dimensions(
    df: DataFrame, dimensions: Sequence[str], with_total: bool = False
) -> DataFrame:
    """Unpivot the dimension columns into `dimension` and `dimension_value`, with one row per input row and dimension.

    Values are cast to string, and null becomes 'unknown'. `with_total` adds a copy for the 'all' segment. Since this
    multiplies rows, aggregate to the finest grain needed first. Partitioning is preserved, so input that is
    partitioned by user can still be grouped by user without another shuffle.
    """
    values = {
        name: coalesce(col(name).cast("string"), lit(UNKNOWN)) for name in dimensions
    }
    if with_total:
        values[ALL_SEGMENT] = lit(ALL_SEGMENT)
    segments = [
        struct(lit(name).alias(SEGMENT_KEYS[0]), value.alias(SEGMENT_KEYS[1]))
        for name, value in values.items()
    ]
    return df.select("*", inline(array(*segments))).drop(*dimensions)
