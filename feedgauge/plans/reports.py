"""Jobs that build and maintain the `daily_report` table and its underlying per-user aggregates."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, unix_micros

from feedgauge.functions.calendar import (
    SECONDS_PER_DAY,
    SECONDS_PER_HOUR,
    DateRange,
    add_seconds,
    utc_day_start,
)
from feedgauge.operators import report
from feedgauge.operators.events import (
    with_action_counts,
    prepare_events,
    filter_date_range,
    with_message_counts,
)
from feedgauge.plans import defaults
from feedgauge.runtime import checkpoint, run_concurrently, resolve_output_dir
from feedgauge.sources.inputs import read_feed, read_messages, read_table
from feedgauge.sources.schemas import REPORT_SCHEMA
from feedgauge.sources.tables import PartitionedTable, SnapshotTable

# Each date is loaded at 23:00 on the following day.
NIGHTLY_RUN_DELAY = SECONDS_PER_DAY + 23 * SECONDS_PER_HOUR


def report_table(spark: SparkSession, folder: str) -> PartitionedTable:
    """Return the report table under the output directory `folder`, partitioned by `event_date`."""
    return PartitionedTable(spark, f"{folder}/daily_report", REPORT_SCHEMA)


def _read_report_facts(
    spark: SparkSession, location: str, dates: DateRange, keep: Sequence[str] = ()
) -> DataFrame:
    feed = read_feed(spark, location)
    messages = read_messages(spark, location)
    return report.build_report_facts(
        filter_date_range(feed, dates), filter_date_range(messages, dates), keep
    )


def _nightly_run_time() -> Column:
    return add_seconds(utc_day_start("event_date"), NIGHTLY_RUN_DELAY)


def load_incomplete_dates(
    table: PartitionedTable,
    facts: DataFrame,
    only: Column | None = None,
    rebuild: bool = False,
) -> None:
    """Write missing or incomplete date partitions from `facts`, optionally filtered by the `only` predicate.

    Each partition is written atomically. A date is incomplete if, when it was written, no data had been loaded after
    its nightly run time. Incomplete dates are tracked in a separate state table and recorded before the data is
    written, so an interrupted run cannot leave one looking complete. `rebuild` also rewrites complete dates.
    """
    state_table = SnapshotTable(table.spark, f"{table.path}_filling_dates")
    tracked_dates = (
        set(table.partitions_of(state_table.read())) if state_table.exists() else set()
    )
    pending_facts = (
        facts
        if rebuild
        else facts.filter(
            ~col("event_date").isin(set(table.partitions()) - tracked_dates)
        )
    )

    def save_incomplete_dates(dates: set[str]) -> None:
        state_table.publish(
            table.spark.tvf.explode(lit(sorted(dates)).cast("array<date>")).toDF(
                "event_date"
            )
        )

    time_exprs = unix_micros(F.max("loaded_at")).alias("last_load"), unix_micros(
        _nightly_run_time()
    ).alias("nightly_run")
    load_times = pending_facts.groupBy("event_date").agg(*time_exprs).collect()
    watermark = max((row.last_load for row in load_times), default=0)
    incomplete_dates = {
        str(row.event_date) for row in load_times if watermark <= row.nightly_run
    }
    completed_dates = (
        tracked_dates.intersection(str(row.event_date) for row in load_times)
        - incomplete_dates
    )
    if incomplete_dates - tracked_dates:
        save_incomplete_dates(tracked_dates | incomplete_dates)
    filtered_facts = pending_facts if only is None else pending_facts.filter(only)
    existing_dates = [] if rebuild else table.partitions()
    table.replace_partitions(
        report.build_dimension_report(
            filtered_facts.filter(~col("event_date").isin(existing_dates))
        )
    )
    if dates_to_restate := tracked_dates.intersection(existing_dates):
        restate_dates(table, filtered_facts, sorted(dates_to_restate))
    if completed_dates:
        save_incomplete_dates((tracked_dates | incomplete_dates) - completed_dates)


def restate_dates(
    table: PartitionedTable, facts: DataFrame, dates: list[str]
) -> DataFrame:
    """Recompute `dates` from `facts`, upsert the changes, and return the inserted or updated rows."""
    recomputed_report = report.build_dimension_report(
        facts.filter(col("event_date").isin(dates))
    )
    changes = checkpoint(
        report.detect_report_changes(table.read(dates), recomputed_report)
    )
    table.upsert(changes, report.REPORT_KEY)
    return changes


def daily_report_load(
    spark: SparkSession,
    location: str,
    *,
    run_date: date = defaults.RUN_DATE,
    target: str | None = None,
    append: bool = False,
    include_receive_only: bool = False,
    catalog_name: str | None = None,
) -> DataFrame:
    """Load yesterday's six counters by OS, gender and age into the report table, and return the full table.

    A missing table is initialized from `stored_report`. Yesterday's partition is overwritten, making the job
    idempotent; `append` appends to it instead. Messages received by users who sent none are counted only with
    `include_receive_only`. If `catalog_name` is set, the table is registered under that name for dashboards to query.
    """
    table = report_table(spark, resolve_output_dir(spark, target))
    if not table.exists():
        table.create(read_table(spark, location, "stored_report"))
    yesterday = DateRange.days_before(run_date, 1)
    daily_report = report.build_dimension_report(
        _read_report_facts(spark, location, yesterday), include_receive_only
    )
    if append:
        table.append(daily_report)
    else:
        table.replace_partition(yesterday.last.isoformat(), checkpoint(daily_report))
    if catalog_name:
        table.register(catalog_name)
    return table.read()


def daily_report_backfill(
    spark: SparkSession,
    location: str,
    *,
    dates: DateRange = DateRange(),
    rebuild: bool = False,
    target: str | None = None,
) -> DataFrame:
    """Backfill the report for `dates` (by default, every date in the logs) in one run, and return the full table.

    Existing complete partitions are skipped unless `rebuild` is set, so rerunning resumes an interrupted backfill.
    Partitions written before their nightly run time are refreshed.
    """
    table = report_table(spark, resolve_output_dir(spark, target))
    facts = _read_report_facts(spark, location, dates, keep=["loaded_at"])
    load_incomplete_dates(table, facts, rebuild=rebuild)
    return table.read()


def daily_report_late_restatement(
    spark: SparkSession,
    location: str,
    *,
    dates: DateRange = DateRange(),
    target: str | None = None,
) -> DataFrame:
    """Restate the report for events loaded after their date's nightly run, and return the changed rows.

    Missing or incomplete partitions are first written as of their nightly run time. Only dates with late-arriving
    events are then restated. A nightly run can limit `dates` to those that may still receive late events.
    """
    table = report_table(spark, resolve_output_dir(spark, target))
    facts = _read_report_facts(spark, location, dates, keep=["loaded_at"])
    facts = checkpoint(
        report.aggregate_facts(
            facts.withColumn("late", col("loaded_at") > _nightly_run_time())
        )
    )
    load_incomplete_dates(table, facts, only=~col("late"))
    return restate_dates(table, facts, table.partitions_of(facts.filter("late")))


def stored_report_repair(
    spark: SparkSession, location: str, *, target: str | None = None
) -> DataFrame:
    """Remove duplicates caused by retried appends from `stored_report`, and flag dates that need reloading.

    Writes the deduplicated table to `repaired_report` and the removed rows to `removed_report_rows`.
    """
    output_dir = resolve_output_dir(spark, target)
    stored_report = read_table(spark, location, "stored_report").select(
        REPORT_SCHEMA.names
    )
    deduplicated = checkpoint(report.deduplicate_report(stored_report))
    repaired = deduplicated.select(REPORT_SCHEMA.names)
    run_concurrently(
        spark,
        lambda: PartitionedTable(
            spark, f"{output_dir}/repaired_report", REPORT_SCHEMA
        ).replace_partitions(repaired),
        lambda: SnapshotTable(spark, f"{output_dir}/removed_report_rows").publish(
            stored_report.exceptAll(repaired)
        ),
    )
    return deduplicated.join(report.check_date_completeness(repaired), "event_date")


def user_activity_daily(
    spark: SparkSession, location: str, *, include_receive_only: bool = False
) -> DataFrame:
    """Return the six zero-filled feed and messenger counters per date, user and combination of dimension values."""
    feed = with_action_counts(prepare_events(read_feed(spark, location)))
    messages = with_message_counts(prepare_events(read_messages(spark, location)))
    return report.compute_activity_totals(
        feed,
        messages,
        ["event_date", "user_id", *report.DIMENSIONS],
        include_receive_only,
    )


def user_messages_daily(spark: SparkSession, location: str) -> DataFrame:
    """Count sent and received messages and distinct contacts per user and day, including receive-only users."""
    return report.compute_message_degrees(
        with_message_counts(prepare_events(read_messages(spark, location))),
        include_receive_only=True,
    )
