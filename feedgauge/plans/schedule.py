"""Orchestration of the three daily scheduled jobs, with an audit record of each job's inputs and outputs."""

import logging
from collections.abc import Sequence
from datetime import date, datetime, time
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col
from pyspark.sql.types import ArrayType, DateType, LongType, StringType, TimestampType

from feedgauge.functions.calendar import (
    SECONDS_PER_DAY,
    DateRange,
    to_epoch_seconds,
    timestamp_literal,
    utc_date,
)
from feedgauge.operators.events import prepare_events, filter_time_range
from feedgauge.plans import alerts, metrics, reports
from feedgauge.runtime import resolve_output_dir
from feedgauge.sources.inputs import parameter_table, read_feed, read_messages
from feedgauge.sources.schemas import columns
from feedgauge.sources.tables import empty_dataframe

DIGEST_DAYS = 7
ALERT_TIME = time(23)
ALERT_DAYS_BACK = {"from_days": 10, "to_days": 9}
RUN_AUDIT_SCHEMA = columns(
    job=StringType(),
    run_date=DateType(),
    window_start=TimestampType(),
    window_end=TimestampType(),
    feed_rows=LongType(),
    message_rows=LongType(),
    n_outputs=LongType(),
    messages=ArrayType(StringType()),
)

logger = logging.getLogger(__name__)


class _DailyRun:
    """Job runner for one date. Each public method runs the job of the same name and returns its audit record."""

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        run_date: date,
        folder: str,
        outbox: str,
    ) -> None:
        self._inputs = (spark, location)
        self._date = run_date
        self._folder = folder
        self._outbox = outbox

    def daily_report_load(self) -> dict[str, object]:
        """Load yesterday's partition of the report table."""
        report = reports.daily_report_load(
            *self._inputs, run_date=self._date, target=self._folder
        )
        yesterday = DateRange.days_before(self._date, 1)
        rows_written = report.filter(yesterday.contains("event_date")).count()
        return self._account(yesterday.seconds(), []) | {"n_outputs": rows_written}

    def daily_digest(self) -> dict[str, object]:
        """Enqueue the past week's digest in the outbox."""
        kpis = metrics.daily_digest(
            *self._inputs, run_date=self._date, days=DIGEST_DAYS, outbox=self._outbox
        )
        messages = [row.message for row in kpis.dropna(subset="message").collect()]
        return self._account(
            DateRange.days_before(self._date, DIGEST_DAYS).seconds(),
            messages,
            reads_messages=False,
        )

    def anomaly_alert_run(self) -> dict[str, object]:
        """Enqueue anomaly alerts in the outbox, at most one per metric."""
        run_time = datetime.combine(self._date, ALERT_TIME)
        checks = alerts.anomaly_alert_run(
            *self._inputs, run_time=run_time, outbox=self._outbox, **ALERT_DAYS_BACK
        )
        messages = [
            row.message for row in checks.filter("is_alert").orderBy("metric").collect()
        ]
        return self._account(
            [
                to_epoch_seconds(run_time) - days * SECONDS_PER_DAY
                for days in ALERT_DAYS_BACK.values()
            ],
            messages,
        )

    def _account(
        self,
        window: Sequence[int],
        output_messages: list[str],
        reads_messages: bool = True,
    ) -> dict[str, object]:
        def count_input_rows(events: DataFrame) -> int:
            return prepare_events(filter_time_range(events, *window)).count()

        return {
            "run_date": self._date,
            "window_start": timestamp_literal(window[0]),
            "window_end": timestamp_literal(window[1]),
            "feed_rows": count_input_rows(read_feed(*self._inputs)),
            "message_rows": (
                count_input_rows(read_messages(*self._inputs))
                if reads_messages
                else None
            ),
            "n_outputs": len(output_messages),
            "messages": output_messages,
        }


def _last_load_date(spark: SparkSession, location: str) -> date | None:
    load_times = (
        read_feed(spark, location)
        .select("loaded_at")
        .union(read_messages(spark, location).select("loaded_at"))
    )
    return load_times.agg(utc_date(F.max("loaded_at"))).first()[0]


def scheduled_jobs_today(
    spark: SparkSession,
    location: str,
    *,
    run_date: date | None = None,
    target: str | None = None,
    outbox: str | None = None,
) -> DataFrame:
    """Run the report load, digest and alert check for one date, and return an audit record for each job.

    The CLI defaults `run_date` to today. If it is None, the latest load date is used, and no jobs run when the logs
    are empty. A failed job does not stop the others; all failures are raised together at the end. Every job is
    idempotent. `outbox` defaults to the `outbox` table under `target`.
    """
    run_date = run_date or _last_load_date(spark, location)
    if run_date is None:
        return empty_dataframe(spark, RUN_AUDIT_SCHEMA)
    output_dir = resolve_output_dir(spark, target)
    run = _DailyRun(
        spark, location, run_date, output_dir, outbox or f"{output_dir}/outbox"
    )
    audit_records, failures = [], {}
    for job in (run.daily_report_load, run.daily_digest, run.anomaly_alert_run):
        try:
            audit_records.append({"job": job.__name__, **job()})
        except Exception as error:
            logger.error("%s failed for %s", job.__name__, run_date)
            failures[job.__name__] = error
    if failures:
        raise ExceptionGroup(
            f"failed for {run_date}: {', '.join(failures)}", list(failures.values())
        )
    typed_columns = [col(field.name).cast(field.dataType) for field in RUN_AUDIT_SCHEMA]
    return reduce(
        DataFrame.union,
        [
            parameter_table(spark, [record]).select(typed_columns)
            for record in audit_records
        ],
    )
