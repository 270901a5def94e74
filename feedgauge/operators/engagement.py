"""Activity metrics by day, hour and quarter-hour.

Distinct counts are exact. They use a two-stage aggregation, first per user or post and then per time bucket, so the
shuffle is distributed by id and a skewed date or segment never ends up in a single task.
"""

from collections.abc import Iterator, Sequence
from functools import partial

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    isnull,
    lit,
    nullifzero,
    timestamp_seconds,
    when,
)

from feedgauge.functions.calendar import (
    SECONDS_PER_HOUR,
    SECONDS_PER_QUARTER_HOUR,
    DateRange,
    bucket_index,
    bucket_start,
    format_time_of_day,
    utc_date,
)
from feedgauge.functions.numbers import safe_divide, sum_columns
from feedgauge.operators.events import (
    SEGMENT_KEYS,
    with_action_counts,
    unpivot_dimensions,
    prepare_events,
    with_message_counts,
)
from feedgauge.operators.series import fill_gaps
from feedgauge.runtime import pickle_modules_by_value

pickle_modules_by_value(__name__)

FEED_COUNTERS = ("actions", "views", "likes")
KPI_METRICS = ("dau", "views", "likes", "ctr")
ENGAGEMENT_METRICS = (
    "likes",
    "views",
    "dau",
    "ctr",
    "actions_per_user",
    "viewed_posts",
    "liked_posts",
)
INTRADAY_METRICS = ("feed_users", "views", "likes", "ctr", "message_users", "messages")
CHUNK_ROWS = 1_000_000
TASKS_PER_SPLIT = 16
_ID_COLUMNS = ("user_id", "post_id")


def compute_feed_kpis(
    counts: DataFrame, keys: Sequence[str], user_count_alias: str
) -> DataFrame:
    """Aggregate raw or summed counts into distinct users (`user_count_alias`), `views`, `likes` and `ctr` per key."""
    totals = counts.groupBy(*keys).agg(
        count_distinct("user_id").alias(user_count_alias),
        *sum_columns("views", "likes"),
    )
    return totals.withColumn("ctr", safe_divide("likes", "views"))


def compute_daily_kpis(feed: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute DAU, views, likes and CTR per segment and `event_date`."""
    return compute_feed_kpis(
        with_action_counts(prepare_events(feed)), [*by, "event_date"], "dau"
    )


def _iter_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    buffer, row_count = [], 0
    for batch in batches:
        buffer.append(batch)
        row_count += batch.num_rows
        if row_count >= CHUNK_ROWS:
            yield pa.Table.from_batches(buffer)
            buffer, row_count = [], 0
    if buffer:
        yield pa.Table.from_batches(buffer)


def _aggregate_chunks(
    keys: Sequence[str], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Aggregate chunk by chunk to bound memory; Spark's partial aggregation would retain every key the task reads."""
    aggregations = [([], "count_all"), ("views", "sum"), ("likes", "sum")]
    for chunk in _iter_chunks(batches):
        for id_column, null_id_column in (_ID_COLUMNS, _ID_COLUMNS[::-1]):
            aggregated = chunk.group_by(
                [*keys, id_column], use_threads=False
            ).aggregate(aggregations)
            columns = dict(
                zip([*keys, id_column, *FEED_COUNTERS], aggregated.columns, strict=True)
            )
            columns[null_id_column] = pa.nulls(
                aggregated.num_rows, chunk[null_id_column].type
            )
            yield from pa.table(columns).select(
                [*keys, *_ID_COLUMNS, *FEED_COUNTERS]
            ).to_batches()


def _preaggregate_users_and_posts(feed: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute partial counts per key and user, and per key and post, in one scan. Post rows have a null `user_id`.

    The output is partitioned by date and id. The partition count scales with the number of input splits, whose size is
    capped, so a larger feed produces more tasks rather than larger ones.
    """
    counts = with_action_counts(prepare_events(feed)).select(
        *keys, *_ID_COLUMNS, *FEED_COUNTERS
    )
    schema = (
        counts.groupBy(*keys, *_ID_COLUMNS)
        .agg(*sum_columns(*FEED_COUNTERS))
        .schema.toNullable()
    )
    num_partitions = TASKS_PER_SPLIT * max(counts.rdd.getNumPartitions(), 1)
    return (
        counts.drop("actions")
        .mapInArrow(partial(_aggregate_chunks, keys), schema)
        .repartition(num_partitions, "event_date", *_ID_COLUMNS)
    )


def _aggregate_engagement(partial_counts: DataFrame, keys: Sequence[str]) -> DataFrame:
    def sum_user_rows(counter: str) -> Column:
        return F.sum(when(col("user_id").isNotNull(), col(counter)))

    def count_posts_with(counter: str) -> Column:
        return count(when(col(counter) > 0, col("post_id")))

    totals_by_id = partial_counts.groupBy(*keys, *_ID_COLUMNS).agg(
        *sum_columns(*FEED_COUNTERS)
    )
    return totals_by_id.groupBy(*keys).agg(
        sum_user_rows("likes").alias("likes"),
        sum_user_rows("views").alias("views"),
        count("user_id").alias("dau"),
        safe_divide(sum_user_rows("likes"), sum_user_rows("views")).alias("ctr"),
        safe_divide(sum_user_rows("actions"), count("user_id")).alias(
            "actions_per_user"
        ),
        count_posts_with("views").alias("viewed_posts"),
        count_posts_with("likes").alias("liked_posts"),
    )


def compute_daily_engagement(feed: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute the `ENGAGEMENT_METRICS`, grouped by `event_date` and the `by` columns."""
    keys = ["event_date", *by]
    return _aggregate_engagement(_preaggregate_users_and_posts(feed, keys), keys)


def compute_engagement_by_dimension(
    feed: DataFrame, dimensions: Sequence[str]
) -> DataFrame:
    """Compute the `ENGAGEMENT_METRICS` per `event_date`, for the whole feed and for each value of each dimension."""
    partial_counts = _preaggregate_users_and_posts(feed, ["event_date", *dimensions])
    return _aggregate_engagement(
        unpivot_dimensions(partial_counts, dimensions, with_total=True),
        ["event_date", *SEGMENT_KEYS],
    )


def _count_hourly_user_actions(feed: DataFrame, attributes: Sequence[str]) -> DataFrame:
    hour_time = bucket_start("time", SECONDS_PER_HOUR).alias("hour_time")
    return (
        prepare_events(feed)
        .groupBy(*attributes, hour_time, "user_id")
        .agg(count("*").alias("actions"))
    )


def compute_hourly_load(feed: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Count `actions` and distinct `users` per segment and `hour_time`. Hours without events are omitted."""
    return (
        _count_hourly_user_actions(feed, by)
        .groupBy(*by, "hour_time")
        .agg(*sum_columns("actions"), count("*").alias("users"))
    )


def compute_hourly_load_by_dimension(
    feed: DataFrame, dimensions: Sequence[str]
) -> DataFrame:
    """Compute the hourly load for the whole feed and for each value of each dimension.

    Most users have a single combination of attributes within an hour, so a row count is enough. Only the few with
    several, who could be double-counted in a segment, keep their ids for a distinct count.
    """
    has_multiple_attribute_sets = (
        count("*").over(Window.partitionBy("user_id", "hour_time")) > 1
    )
    user_actions = _count_hourly_user_actions(feed, dimensions).withColumn(
        "user_id", when(has_multiple_attribute_sets, col("user_id"))
    )
    user_count = count_if(isnull("user_id")) + count_distinct("user_id")
    unpivoted = unpivot_dimensions(user_actions, dimensions, with_total=True)
    return unpivoted.groupBy(*SEGMENT_KEYS, "hour_time").agg(
        *sum_columns("actions"), user_count.alias("users")
    )


def fill_missing_hours(
    hourly_load: DataFrame, by: Sequence[str], dates: DateRange = DateRange()
) -> DataFrame:
    """Zero-fill the missing hours within `dates`. An open bound defaults to each series' first or last hour."""
    start, end = dates.seconds()
    filled = fill_gaps(
        hourly_load.withColumn(
            "hour_time", bucket_index("hour_time", SECONDS_PER_HOUR)
        ),
        by,
        "hour_time",
        ["actions", "users"],
        first=None if start is None else lit(start // SECONDS_PER_HOUR),
        last=None if end is None else lit(end // SECONDS_PER_HOUR - 1),
    )
    return filled.withColumn(
        "hour_time", timestamp_seconds(col("hour_time") * SECONDS_PER_HOUR)
    )


def union_app_counts(
    feed: DataFrame, messages: DataFrame, keep: Sequence[str]
) -> DataFrame:
    """Union the feed and message logs. Each row has its source log's counters, and nulls for the other log's."""
    feed_counts = with_action_counts(feed).select(*keep, "views", "likes")
    return feed_counts.unionByName(
        with_message_counts(messages).select(*keep, "messages"),
        allowMissingColumns=True,
    )


def compute_app_metrics(counts: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute the `INTRADAY_METRICS` per key, null where the source log has no rows. Also supports streaming input."""
    user_totals = counts.groupBy(*keys, "user_id").agg(
        *sum_columns("views", "likes", "messages")
    )
    return user_totals.groupBy(*keys).agg(
        nullifzero(count("views")).alias("feed_users"),
        *sum_columns("views", "likes"),
        safe_divide(F.sum("likes"), F.sum("views")).alias("ctr"),
        nullifzero(count("messages")).alias("message_users"),
        *sum_columns("messages"),
    )


def compute_intraday_metrics(
    feed: DataFrame,
    messages: DataFrame,
    by: Sequence[str] = (),
    seconds: int = SECONDS_PER_QUARTER_HOUR,
) -> DataFrame:
    """Compute feed and messenger metrics for each segment and time bucket `ts` that has rows in either log."""
    counts = union_app_counts(
        prepare_events(feed), prepare_events(messages), [*by, "user_id", "time"]
    )
    return compute_app_metrics(
        counts.withColumn("ts", bucket_start("time", seconds)), [*by, "ts"]
    )


def with_time_labels(buckets: DataFrame) -> DataFrame:
    """Add each bucket's time of day (`hm`) and `event_date` after the `ts` column."""
    metrics = [name for name in buckets.columns if name != "ts"]
    return buckets.select(
        "ts",
        format_time_of_day("ts").alias("hm"),
        utc_date("ts").alias("event_date"),
        *metrics,
    )
