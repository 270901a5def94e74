from datetime import date, datetime

import pytest

from feedgauge.plans.reports import report_table
from feedgauge.plans.schedule import scheduled_jobs_today
from feedgauge.sources.outbox import Outbox
from feedgauge.sources.schemas import REPORT_SCHEMA
from tests.support import make_action, message, collect_sorted_rows, write_tables

EARLIER_SLICE = (date(2024, 1, 1), "os", "iOS", 1, 2, 3, 4, 5, 6)
# The latest load is on 20 March. Nine days earlier, views triple in the last 15-minute bucket before 23:00.
FEED = [
    *[
        make_action(1, f"2024-03-11 22:{minute}")
        for minute in ("00", "15", "30", "45", "46", "59")
    ],
    *[
        make_action(1, event_time)
        for event_time in (
            "2024-03-11 23:00",
            "2024-03-13",
            "2024-03-19 23:59",
            "2024-03-20 08:00",
        )
    ],
    make_action(None, "2024-03-19"),
]
MESSAGES = [message(1, 2, "2024-03-19"), message(1, 2, "2024-03-19")]


def test_scheduled_run_returns_job_summary_and_is_idempotent(spark, tmp_path):
    stored_rows = [dict(zip(REPORT_SCHEMA.names, EARLIER_SLICE, strict=True))]
    location = write_tables(
        tmp_path, feed_actions=FEED, message_actions=MESSAGES, stored_report=stored_rows
    )
    first_run, second_run = (
        collect_sorted_rows(scheduled_jobs_today(spark, location, target=location))
        for _ in range(2)
    )
    assert first_run == second_run
    assert [row[:-1] for row in first_run] == [
        (
            "anomaly_alert_run",
            date(2024, 3, 20),
            datetime(2024, 3, 10, 23),
            datetime(2024, 3, 11, 23),
            6,
            0,
            1,
        ),
        (
            "daily_digest",
            date(2024, 3, 20),
            datetime(2024, 3, 13),
            datetime(2024, 3, 20),
            2,
            None,
            1,
        ),
        (
            "daily_report_load",
            date(2024, 3, 20),
            datetime(2024, 3, 19),
            datetime(2024, 3, 20),
            1,
            2,
            3,
        ),
    ]
    queued_rows = collect_sorted_rows(
        Outbox(spark, f"{location}/outbox").read().dropna(subset="message"),
        "kind",
        "message",
    )
    assert queued_rows == [("alert", *first_run[0][-1]), ("digest", *first_run[1][-1])]
    report_rows = collect_sorted_rows(report_table(spark, location).read())
    assert len(report_rows) == 4 and report_rows[0] == EARLIER_SLICE


def test_job_failure_is_raised_after_remaining_jobs_run(spark, tmp_path):
    location = write_tables(tmp_path, feed_actions=FEED, message_actions=MESSAGES)
    with pytest.raises(
        ExceptionGroup, match="failed for 2024-03-20: daily_report_load"
    ):
        scheduled_jobs_today(
            spark, location, run_date=date(2024, 3, 20), target=location
        )
    kinds = {
        kind
        for (kind,) in collect_sorted_rows(
            Outbox(spark, f"{location}/outbox").read(), "kind"
        )
    }
    assert kinds == {"alert", "digest", "digest_chart"}
