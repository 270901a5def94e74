"""Test that streams with state bucketed by user bound their state row count and keep per-user results correct."""

import random
from datetime import date, timedelta

import pytest
from pyspark.sql.streaming import DataStreamWriter

from feedgauge.plans import reports_sql
from feedgauge.streaming import reports, results_sql, users
from tests.support import (
    make_action,
    assert_same_rows,
    parse_utc,
    message,
    collect_sorted_rows,
    run_sql,
    write_tables,
)

IDS = [-(2**63), 2**63 - 2, 2**63 - 1, *range(-3, 17)]


@pytest.fixture
def state_rows(monkeypatch):
    """Return a function that lists (total, updated) state row counts for each micro-batch of the latest query."""
    original_start = DataStreamWriter.start
    queries = []

    def start_and_record_query(writer):
        queries.append(original_start(writer))
        return queries[-1]

    def get_state_row_counts():
        operators_by_batch = [
            progress.stateOperators for progress in queries[-1].recentProgress
        ]
        return [
            (sum(op.numRowsTotal for op in ops), sum(op.numRowsUpdated for op in ops))
            for ops in operators_by_batch
        ]

    monkeypatch.setattr(DataStreamWriter, "start", start_and_record_query)
    return get_state_row_counts


@pytest.fixture
def in_small_pieces(spark):
    """Return a session that splits each group's rows into small Arrow batches."""
    session = spark.newSession()
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "7")
    session.conf.set("spark.sql.shuffle.partitions", "2")
    return session


def test_cohort_retention_bounds_state_row_count(spark, tmp_path, state_rows):
    location = write_tables(
        tmp_path,
        feed_actions=[make_action(user << 20, "2024-06-02") for user in range(40_000)],
    )
    users.stream_cohort_retention(spark, location, target=location)
    ((total_state_rows, _),) = state_rows()
    assert total_state_rows <= 16_384

    write_tables(tmp_path, feed_actions=[make_action(0, "2024-06-01")])
    rows = collect_sorted_rows(
        users.stream_cohort_retention(spark, location, target=location),
        "start_dt",
        "days",
        "cohort_size",
    )
    assert rows == [
        (date(2024, 6, 1), 0, 1),
        (date(2024, 6, 1), 1, 1),
        (date(2024, 6, 2), 0, 39_999),
    ]
    assert state_rows() == [(total_state_rows, 1)]


def test_users_sharing_state_row_change_cohorts_independently(
    in_small_pieces, tmp_path, monkeypatch
):
    monkeypatch.setattr(users, "_USER_GROUPS", 2)
    rng = random.Random(1)
    for _ in range(3):
        feed = [
            make_action(
                rng.choice(IDS), parse_utc("1969-12-25") + timedelta(rng.randrange(20))
            )
            for _ in range(50)
        ]
        location = write_tables(tmp_path, feed_actions=feed)
    result_df = users.stream_cohort_retention(
        in_small_pieces, location, files_per_batch=1
    )
    assert_same_rows(result_df, run_sql(location, results_sql.FIRST_WEEK_RETENTION))


def test_daily_report_bounds_state_row_count(spark, tmp_path, state_rows):
    messages = [
        message(user, receiver, "2024-06-01")
        for user in range(1, 2_001)
        for receiver in (0, user + 1)
    ]
    location = write_tables(tmp_path, feed_actions=[], message_actions=messages)
    reports.stream_daily_report(spark, location, target=location)
    ((total_state_rows, _),) = state_rows()
    assert total_state_rows <= 256

    write_tables(tmp_path, message_actions=[message(0, None, "2024-06-01")])
    report_df = reports.stream_daily_report(spark, location, target=location).filter(
        "dimension = 'os'"
    )
    assert collect_sorted_rows(report_df) == [
        (date(2024, 6, 1), "os", "iOS", 0, 0, 3_999, 4_001, 3_999, 4_000)
    ]
    assert state_rows() == [(total_state_rows, 1)]


def test_users_sharing_state_row_keep_separate_profiles_and_contacts(
    in_small_pieces, tmp_path, monkeypatch
):
    monkeypatch.setattr(reports, "_MAILBOX_GROUPS", 2)
    rng = random.Random(1)

    def make_random_message():
        profile = {
            "os": rng.choice([None, "", "unknown", "null", 'é"\\\0']),
            "age": rng.choice([None, 2**31 - 1]),
        }
        day = rng.choice(["1969-12-31", "2024-06-01"])
        return message(
            rng.choice(IDS), rng.choice([None, *IDS[:6]]), day, gender=None, **profile
        )

    for _ in range(3):
        location = write_tables(
            tmp_path,
            feed_actions=[],
            message_actions=[make_random_message() for _ in range(150)],
        )
    result_df = reports.stream_daily_report(
        in_small_pieces, location, files_per_batch=1
    )
    assert_same_rows(result_df, run_sql(location, reports_sql.DAILY_REPORT))
