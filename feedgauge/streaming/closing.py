"""Closes 15-minute buckets of the feed and message streams using load-time watermarks."""

import logging
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    struct,
    timestamp_micros,
    unix_micros,
    unix_seconds,
    when,
)
from pyspark.sql.types import DoubleType, LongType, TimestampType

from feedgauge.functions.calendar import (
    SECONDS_PER_MINUTE,
    SECONDS_PER_QUARTER_HOUR,
    add_seconds,
    bucket_start,
    timestamp_literal,
)
from feedgauge.operators import engagement
from feedgauge.operators.engagement import INTRADAY_METRICS
from feedgauge.operators.events import has_user_and_time
from feedgauge.runtime import checkpoint
from feedgauge.sources.inputs import stream_table
from feedgauge.sources.schemas import columns
from feedgauge.streaming.run import BatchTable, CarryoverState, run_stream

CLOSED_BUCKET_SCHEMA = columns(
    ts=TimestampType(),
    **dict.fromkeys(INTRADAY_METRICS, LongType()) | {"ctr": DoubleType()},
)

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class BucketClosePolicy:
    """Controls when a 15-minute bucket is final. Rows are included if loaded within `wait_minutes` of its end.

    A long-running stream waits until both logs have a later load time, so either can lag indefinitely. A one-off run
    must publish every bucket that is due, so it uses the latest load time across both logs. `lag_minutes` delays
    results further to allow for out-of-order files.
    """

    wait_minutes: int = 60
    lag_minutes: int = 0

    @property
    def seconds_open(self) -> int:
        """Seconds from the start of a bucket until it closes."""
        return SECONDS_PER_QUARTER_HOUR + self.wait_minutes * SECONDS_PER_MINUTE


def build_closed_bucket_stream(
    feed: DataFrame,
    messages: DataFrame,
    closing: BucketClosePolicy,
    by_slower_log: bool,
) -> DataFrame:
    """Build a stream that emits the metrics of each bucket `ts` when it closes, and each on-time `event` on arrival.

    State is kept for open buckets only. The latest closed bucket is always emitted, with null metrics if it is
    empty, so consumers can tell which events arrived behind the watermark.
    """
    if (
        feed.sparkSession.conf.get("spark.sql.streaming.multipleWatermarkPolicy")
        != "min"
    ):
        raise ValueError(
            "closing by the loads' clock needs the default watermark policy, 'min'"
        )
    counts = engagement.union_app_counts(
        feed, messages, ["user_id", "time", "loaded_at"]
    )
    event_bucket = bucket_start("time", SECONDS_PER_QUARTER_HOUR)
    is_on_time = has_user_and_time() & (
        col("loaded_at") <= add_seconds(event_bucket, closing.seconds_open)
    )
    delay_seconds = closing.seconds_open + closing.lag_minutes * SECONDS_PER_MINUTE
    last_closed_bucket = bucket_start(
        timestamp_micros(unix_micros("loaded_at") - delay_seconds * 1_000_000 - 1),
        SECONDS_PER_QUARTER_HOUR,
    )

    # Spark uses the minimum watermark. The event-time watermark never lags the load-time ones, so a client clock
    # that runs ahead cannot close a bucket early. Late or invalid rows only advance the watermark.
    watermarked = counts.select(
        when(is_on_time, event_bucket).otherwise(last_closed_bucket).alias("ts"),
        *[
            when(is_on_time, col(name)).alias(name)
            for name in ("user_id", "views", "likes", "messages")
        ],
    ).withWatermark("ts", "0 seconds")
    for log_df in (
        [counts.filter("messages IS NULL"), counts.filter("messages IS NOT NULL")]
        if by_slower_log
        else [counts]
    ):
        heartbeats = log_df.select(last_closed_bucket.alias("ts")).withWatermark(
            "ts", "0 seconds"
        )
        watermarked = watermarked.unionByName(heartbeats, allowMissingColumns=True)

    events = counts.filter(is_on_time).select(
        event_bucket.alias("ts"), struct("*").alias("event")
    )
    return engagement.compute_app_metrics(watermarked, ["ts"]).unionByName(
        events, allowMissingColumns=True
    )


def run_on_closed_buckets(
    spark: SparkSession,
    location: str,
    closing: BucketClosePolicy,
    handle: Callable[[DataFrame, int], None],
    folder: str,
    name: str,
    every: str | None,
) -> None:
    """Pass newly closed buckets to `handle`, and write on-time rows that arrive after closing to `<name>_missed`.

    Each micro-batch reads all available files from both logs, so one log's watermark cannot pass the other's backlog.
    """
    feed, messages = (
        stream_table(spark, location, table)
        for table in ("feed_actions", "message_actions")
    )
    stream = build_closed_bucket_stream(
        feed, messages, closing, by_slower_log=every is not None
    )
    progress = CarryoverState(
        spark, f"{folder}/{name}_progress", columns(closed_through=LongType())
    )
    missed_table = BatchTable(
        spark, f"{folder}/{name}_missed", stream.select("ts", "event.*").schema
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        previous_state = progress.left_for(batch_id)
        is_bucket = col("event").isNull()
        closed_through = previous_state.agg(F.max("closed_through")).first()[0]
        df = checkpoint(
            batch_df.filter(
                is_bucket | (col("ts") <= timestamp_literal(closed_through))
            )
        )
        new_state = previous_state.union(df.select(unix_seconds("ts"))).agg(
            F.max("closed_through").alias("closed_through")
        )
        progress.leave(new_state, batch_id)
        if n_missed := df.filter(~is_bucket).count():
            logger.warning(
                "%s: %d rows were loaded in time, but came after their quarter-hour closed",
                name,
                n_missed,
            )
            missed_table.write(df.filter(~is_bucket).select("ts", "event.*"), batch_id)
        handle(
            df.dropna(how="all", subset=INTRADAY_METRICS).select(
                CLOSED_BUCKET_SCHEMA.names
            ),
            batch_id,
        )

    run_stream(stream.writeStream.foreachBatch(process_batch), folder, name, every)
