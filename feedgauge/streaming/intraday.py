"""Streaming 15-minute metrics and alerts from the event logs."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, desc, inline, lit

from feedgauge.functions.calendar import (
    SECONDS_PER_DAY,
    SECONDS_PER_QUARTER_HOUR,
    bucket_start,
    utc_date,
)
from feedgauge.functions.numbers import safe_divide
from feedgauge.operators import anomalies, engagement
from feedgauge.operators.anomalies import ALERT_RULE, BandRule
from feedgauge.operators.engagement import FEED_COUNTERS, INTRADAY_METRICS
from feedgauge.operators.events import with_action_counts, prepare_events
from feedgauge.operators.series import melt_metrics
from feedgauge.runtime import checkpoint, run_concurrently, resolve_output_dir
from feedgauge.sources.inputs import stream_table
from feedgauge.sources.outbox import Outbox, build_outbox_entries
from feedgauge.sources.tables import PartitionedTable, empty_dataframe
from feedgauge.streaming.closing import (
    CLOSED_BUCKET_SCHEMA,
    BucketClosePolicy,
    run_on_closed_buckets,
)
from feedgauge.streaming.run import (
    BatchTable,
    CarryoverState,
    RunningTotalsTable,
    aggregate_changed_keys,
    run_stream,
    with_running_totals,
)

CHART_BUCKETS = SECONDS_PER_DAY // SECONDS_PER_QUARTER_HOUR
_USER_BUCKET_KEY = ("ts", "user_id")


def stream_feed_intraday(
    spark: SparkSession,
    location: str,
    *,
    target: str | None = None,
    files_per_batch: int | None = None,
    every: str | None = None,
) -> DataFrame:
    """Incrementally update the 15-minute feed metrics in `feed_intraday`, with no cutoff for late events.

    Each micro-batch adds its views, likes and new users. A user is new to a bucket if their running total for that
    bucket comes entirely from the current batch.
    """
    output_dir = resolve_output_dir(spark, target)
    feed = with_action_counts(
        prepare_events(stream_table(spark, location, "feed_actions", files_per_batch))
    )
    counts = feed.withColumn("ts", bucket_start("time", SECONDS_PER_QUARTER_HOUR))
    running_totals = RunningTotalsTable(
        spark, f"{output_dir}/feed_intraday_sums", ["event_date", "ts"]
    )
    schema = engagement.with_time_labels(
        engagement.compute_feed_kpis(counts, ["ts"], "feed_users")
    ).schema
    table = PartitionedTable(spark, f"{output_dir}/feed_intraday", schema)

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        is_new_user = (
            (col("actions") == col("actions_total")).cast("int").alias("feed_users")
        )
        user_counts = aggregate_changed_keys(
            batch_df, _USER_BUCKET_KEY, FEED_COUNTERS
        ).withColumn("event_date", utc_date("ts"))
        totals = running_totals.add(
            user_counts.select("event_date", "ts", is_new_user, "views", "likes"),
            batch_id,
        )
        metrics = totals.drop("event_date").withColumn(
            "ctr", safe_divide("likes", "views")
        )
        table.replace_partitions(engagement.with_time_labels(metrics))

    writer = with_running_totals(
        counts, _USER_BUCKET_KEY, FEED_COUNTERS
    ).writeStream.outputMode("update")
    run_stream(writer.foreachBatch(upsert_batch), output_dir, "feed_intraday", every)
    return table.read()


def stream_intraday_closed(
    spark: SparkSession,
    location: str,
    *,
    closing: BucketClosePolicy = BucketClosePolicy(),
    target: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Append each 15-minute bucket's feed and messenger metrics to `closed_intraday` once, when the bucket closes.

    Buckets close after a grace period for late events. Rows that were loaded on time but delivered after their bucket
    was published are written to `closed_intraday_missed`.
    """
    output_dir = resolve_output_dir(spark, target)
    with_event_date = partial(
        DataFrame.withColumn, colName="event_date", col=utc_date("ts")
    )
    table = PartitionedTable(
        spark,
        f"{output_dir}/closed_intraday",
        with_event_date(empty_dataframe(spark, CLOSED_BUCKET_SCHEMA)).schema,
    )

    def append_batch(closed_buckets: DataFrame, _batch_id: int) -> None:
        if not closed_buckets.isEmpty():
            table.append_new(with_event_date(closed_buckets), ["ts"])

    run_on_closed_buckets(
        spark, location, closing, append_batch, output_dir, "closed_intraday", every
    )
    return table.read().drop("event_date")


def _build_alerts(
    previous_buckets: DataFrame, closed_buckets: DataFrame, rule: BandRule
) -> DataFrame:
    """Build alerts for newly closed buckets, using `previous_buckets` as the lookback for bands and charts."""
    buckets = previous_buckets.withColumn("is_new", lit(False)).unionByName(
        closed_buckets.withColumn("is_new", lit(True))
    )
    series = melt_metrics(buckets, ["ts", "is_new"], INTRADAY_METRICS)
    alerts = anomalies.flag_alerts(anomalies.with_trailing_bands(series, rule)).filter(
        col("is_alert") & col("is_new")
    )
    alerts_with_charts = alerts.join(
        anomalies.build_alert_charts(alerts, series, CHART_BUCKETS, rule),
        ["metric", "ts"],
    )
    return alerts_with_charts.select(
        "metric", "ts", "value", "low", "up", "deviation", "message", "chart"
    )


def stream_alerts(
    spark: SparkSession,
    location: str,
    *,
    closing: BucketClosePolicy = BucketClosePolicy(),
    rule: BandRule = ALERT_RULE,
    target: str | None = None,
    outbox: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Check each bucket for anomalies as it closes, write the alerts to `alerts` and enqueue them with their charts.

    Each micro-batch saves the latest buckets to `alert_history` for the next batch's bands and charts. The outbox
    defaults to the `outbox` table in the target directory. Rows that were loaded on time but delivered too late to be
    checked are written to `alerts_missed`.
    """
    output_dir = resolve_output_dir(spark, target)
    empty_buckets = empty_dataframe(spark, CLOSED_BUCKET_SCHEMA)
    history = CarryoverState(spark, f"{output_dir}/alert_history", CLOSED_BUCKET_SCHEMA)
    table = BatchTable(
        spark,
        f"{output_dir}/alerts",
        _build_alerts(empty_buckets, empty_buckets, rule).drop("chart").schema,
    )
    queue = Outbox(spark, outbox or f"{output_dir}/outbox")

    def process_batch(closed_buckets: DataFrame, batch_id: int) -> None:
        previous_buckets = history.left_for(batch_id)
        newest_first = previous_buckets.unionByName(closed_buckets).orderBy(desc("ts"))
        history.leave(newest_first.limit(max(rule.lookback, CHART_BUCKETS)), batch_id)
        if closed_buckets.isEmpty():
            return
        alerts = checkpoint(_build_alerts(previous_buckets, closed_buckets, rule))
        run_concurrently(
            spark,
            partial(table.write, alerts, batch_id),
            partial(
                queue.add,
                build_outbox_entries(
                    alerts, "alert", col("ts"), "metric", "message", "chart"
                ),
            ),
        )

    run_on_closed_buckets(
        spark, location, closing, process_batch, output_dir, "alerts", every
    )
    return table.read().drop("message", "batch_id")


def stream_alert_charts(
    spark: SparkSession,
    location: str,
    *,
    closing: BucketClosePolicy = BucketClosePolicy(),
    rule: BandRule = ALERT_RULE,
    target: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Run the alert stream and return the queued chart points: the last 24 hours of values and bands per alert."""
    output_dir = resolve_output_dir(spark, target)
    stream_alerts(
        spark, location, closing=closing, rule=rule, target=output_dir, every=every
    )
    queued_alerts = (
        Outbox(spark, f"{output_dir}/outbox").read().filter(col("kind") == "alert")
    )
    return queued_alerts.select("metric", col("ts").alias("alert_ts"), inline("chart"))
