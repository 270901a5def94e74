"""Jobs that build metric tables and enqueue KPI digests."""

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, inline, size, struct, to_json, transform, when

from feedgauge.functions.calendar import DateRange, day_label, utc_day_start
from feedgauge.functions.messages import format_digest
from feedgauge.operators import engagement, sketches
from feedgauge.operators.engagement import KPI_METRICS
from feedgauge.operators.events import filter_date_range
from feedgauge.operators.series import (
    get_latest_rows,
    melt_metrics,
    collect_sorted_points,
)
from feedgauge.plans import defaults
from feedgauge.runtime import checkpoint, resolve_output_dir
from feedgauge.sources.inputs import read_feed, read_messages
from feedgauge.sources.outbox import Outbox, build_outbox_entries
from feedgauge.sources.tables import PartitionedTable

AUDIENCE_DIMENSIONS = ("source", "os", "gender")
ACTIVE_USER_SPANS = {"dau": 1, "wau": 7, "mau": 30}


def _digest_message() -> Column:
    return format_digest("event_date", "dau", "views", "likes")


def daily_digest(
    spark: SparkSession,
    location: str,
    *,
    run_date: date = defaults.RUN_DATE,
    days: int = 7,
    outbox: str | None = None,
) -> DataFrame:
    """Enqueue the morning digest with the latest complete day's DAU, views, likes and CTR, plus a chart per metric.

    Returns the charted daily KPIs, with `message` set on the latest date only. Reruns enqueue no duplicates.
    """
    feed = filter_date_range(
        read_feed(spark, location), DateRange.days_before(run_date, days)
    )
    kpi_series = engagement.compute_daily_kpis(feed).agg(
        collect_sorted_points("event_date", *KPI_METRICS).alias("days"),
        F.max("event_date").alias("latest"),
    )
    kpis = checkpoint(kpi_series.select("latest", inline("days")))
    kpis = kpis.withColumn(
        "message", when(col("event_date") == col("latest"), _digest_message())
    )
    charts = (
        melt_metrics(
            kpis.withColumn("ts", utc_day_start("event_date")),
            ["latest", "ts"],
            KPI_METRICS,
        )
        .groupBy("latest", "metric")
        .agg(collect_sorted_points("ts", "value").alias("chart"))
    )
    message_entry = build_outbox_entries(
        kpis.dropna(subset="message"), "digest", utc_day_start("latest"), "message"
    )
    chart_entries = build_outbox_entries(
        charts, "digest_chart", utc_day_start("latest"), "metric", "chart"
    )
    Outbox(spark, resolve_output_dir(spark, outbox)).add(
        message_entry.unionByName(chart_entries)
    )
    return kpis.select(
        "event_date",
        day_label("event_date").alias("day_label"),
        *KPI_METRICS,
        "message",
    )


def segment_digests(
    spark: SparkSession,
    location: str,
    *,
    run_date: date = defaults.RUN_DATE,
    by: Sequence[str] = AUDIENCE_DIMENSIONS,
    outbox: str | None = None,
) -> DataFrame:
    """Upsert one digest per audience segment into the outbox, covering its latest complete day with activity."""
    feed = filter_date_range(
        read_feed(spark, location), DateRange(last=run_date - timedelta(1))
    )
    latest_kpis = get_latest_rows(
        engagement.compute_daily_kpis(feed, by), by, "event_date"
    )
    digests = checkpoint(latest_kpis.withColumn("message", _digest_message()))
    keyed_digests = digests.withColumn(
        "segment", to_json(struct(*by), {"ignoreNullFields": "false"})
    )
    entries = build_outbox_entries(
        keyed_digests,
        "segment_digest",
        utc_day_start("event_date"),
        "segment",
        "message",
    )
    Outbox(spark, resolve_output_dir(spark, outbox)).upsert(entries)
    return digests


def kpi_chart_series(
    spark: SparkSession, location: str, *, by: Sequence[str] = ("source", "os")
) -> DataFrame:
    """Return date-ordered chart series of DAU, views, likes and CTR for each segment."""
    series = melt_metrics(
        engagement.compute_daily_kpis(read_feed(spark, location), by),
        [*by, "event_date"],
        KPI_METRICS,
    )
    points = collect_sorted_points("event_date", "value")
    return series.groupBy(*by, "metric").agg(
        size(points).alias("n_points"),
        points["event_date"].alias("dates"),
        transform(points["event_date"], day_label).alias("day_labels"),
        points["value"].alias("points"),
    )


def daily_engagement(
    spark: SparkSession,
    location: str,
    *,
    dimensions: Sequence[str] = AUDIENCE_DIMENSIONS,
) -> DataFrame:
    """Compute seven daily engagement metrics for the feed overall and for each dimension value."""
    return engagement.compute_engagement_by_dimension(
        read_feed(spark, location), dimensions
    )


def intraday_metrics(spark: SparkSession, location: str) -> DataFrame:
    """Compute feed and messenger metrics, with one row per 15-minute bucket."""
    return engagement.with_time_labels(
        engagement.compute_intraday_metrics(
            read_feed(spark, location), read_messages(spark, location)
        )
    )


def approx_daily_engagement(
    spark: SparkSession, location: str, *, by: Sequence[str] = AUDIENCE_DIMENSIONS
) -> DataFrame:
    """Estimate daily distinct users, viewed posts and liked posts per fine-grained segment without shuffling IDs."""
    return sketches.approximate_engagement(read_feed(spark, location), by)


def approx_active_users(
    spark: SparkSession,
    location: str,
    *,
    dates: DateRange = DateRange(),
    target: str | None = None,
) -> DataFrame:
    """Estimate each source's daily, 7-day and 30-day active users from the `daily_user_sketches` table.

    Only the sketches for `dates` are rebuilt from the log, so a daily run only needs to read one day of events.
    """
    daily_sketches = sketches.daily_user_sketches(
        filter_date_range(read_feed(spark, location), dates), ["source"]
    )
    table = PartitionedTable(
        spark,
        f"{resolve_output_dir(spark, target)}/daily_user_sketches",
        daily_sketches.schema,
    )
    table.replace_partitions(daily_sketches)
    return sketches.estimate_rolling_users(table.read(), ACTIVE_USER_SPANS, ["source"])
