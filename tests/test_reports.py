from datetime import date
from pathlib import Path

import pytest

from feedgauge.functions.calendar import DateRange
from feedgauge.plans import reports, reports_sql
from feedgauge.sources.inputs import read_table
from feedgauge.sources.schemas import REPORT_SCHEMA
from feedgauge.sources.tables import PartitionedTable, SnapshotTable
from tests.support import (
    make_action,
    assert_same_rows,
    message,
    collect_sorted_rows,
    run_sql,
    write_tables,
)

MESSAGE_COUNTERS = (
    "messages_sent",
    "users_sent",
    "messages_received",
    "users_received",
)


def list_partition_files(base_path, event_date):
    return set(Path(base_path, "daily_report", f"event_date={event_date}").iterdir())


@pytest.fixture
def one_day(tmp_path):
    messages = [
        message(sender, receiver, "2024-08-13")
        for sender, receiver in [(1, 2), (1, 2), (1, 3), (2, 1)]
    ]
    return write_tables(
        tmp_path,
        feed_actions=[make_action(1, "2024-08-13")],
        message_actions=messages,
        stored_report=[],
    )


def test_receive_only_users_are_included_when_enabled(spark, one_day):
    sender_rows = [(1, 3, 2, 1, 1), (2, 1, 1, 2, 1)]
    assert (
        collect_sorted_rows(
            reports.user_activity_daily(spark, one_day), "user_id", *MESSAGE_COUNTERS
        )
        == sender_rows
    )
    all_users_df = reports.user_activity_daily(
        spark, one_day, include_receive_only=True
    )
    assert collect_sorted_rows(all_users_df, "user_id", *MESSAGE_COUNTERS) == [
        *sender_rows,
        (3, 0, 0, 1, 1),
    ]


def test_daily_load_is_idempotent_except_in_append_mode(spark, one_day):
    initial_rows = collect_sorted_rows(
        reports.daily_report_load(spark, one_day, target=one_day)
    )
    assert [row[1:] for row in initial_rows] == [
        ("age", "30", 1, 0, 3, 4, 2, 3),
        ("gender", "1", 1, 0, 3, 4, 2, 3),
        ("os", "iOS", 1, 0, 3, 4, 2, 3),
    ]
    assert (
        collect_sorted_rows(reports.daily_report_load(spark, one_day, target=one_day))
        == initial_rows
    )
    assert collect_sorted_rows(
        reports.daily_report_load(spark, one_day, target=one_day, append=True)
    ) == sorted(initial_rows * 2)


def test_report_is_queryable_by_catalog_name_after_each_load(spark, one_day):
    write_tables(one_day, feed_actions=[make_action(1, "2024-08-14")])
    for load_count, day in enumerate([14, 15], start=1):
        reports.daily_report_load(
            spark,
            one_day,
            run_date=date(2024, 8, day),
            target=one_day,
            catalog_name="report",
        )
        assert (
            spark.sql("SELECT sum(views) FROM report WHERE dimension = 'os'").first()[0]
            == load_count
        )


def test_loading_date_without_events_clears_stale_rows(spark, tmp_path):
    stored_rows = [
        dict(
            zip(
                REPORT_SCHEMA.names,
                (date(2024, 8, day), "os", "iOS", *[1] * 6),
                strict=True,
            )
        )
        for day in (12, 13)
    ]
    location = write_tables(
        tmp_path, feed_actions=[], message_actions=[], stored_report=stored_rows
    )
    for _ in range(2):
        assert collect_sorted_rows(
            reports.daily_report_load(spark, location, target=location), "event_date"
        ) == [(date(2024, 8, 12),)]


def test_backfill_resumes_without_rewriting_completed_partitions(
    spark, awkward, tmp_path
):
    expected = run_sql(awkward, reports_sql.DAILY_REPORT)
    reports.report_table(spark, tmp_path).append(
        spark.createDataFrame(expected).filter("day(event_date) = 1")
    )
    files_before = list_partition_files(tmp_path, "2024-07-01")
    for _ in range(2):
        assert_same_rows(
            reports.daily_report_backfill(spark, awkward, target=str(tmp_path)),
            expected,
        )
    assert list_partition_files(tmp_path, "2024-07-01") == files_before


def test_backfill_with_rebuild_overwrites_existing_partitions(spark, one_day):
    reports.daily_report_backfill(spark, one_day, target=one_day)
    write_tables(
        one_day,
        feed_actions=[make_action(2, "2024-08-13"), make_action(2, "2024-08-14")],
    )
    dates = DateRange(last=date(2024, 8, 13))
    report_df = reports.daily_report_backfill(
        spark, one_day, dates=dates, rebuild=True, target=one_day
    )
    assert (
        collect_sorted_rows(report_df, "event_date", "views")
        == [(date(2024, 8, 13), 2)] * 3
    )


def test_restatement_matches_full_recompute_and_is_idempotent(spark, awkward, tmp_path):
    assert not reports.daily_report_late_restatement(
        spark, awkward, target=str(tmp_path)
    ).isEmpty()
    assert reports.daily_report_late_restatement(
        spark, awkward, target=str(tmp_path)
    ).isEmpty()
    assert_same_rows(
        reports.report_table(spark, tmp_path).read(),
        run_sql(awkward, reports_sql.DAILY_REPORT),
    )


def test_restatement_skips_partitions_without_late_events(spark, one_day):
    write_tables(
        one_day,
        feed_actions=[make_action(1, "2024-08-10", loaded_at="2024-08-11 23:00:00")],
    )
    assert reports.daily_report_late_restatement(
        spark, one_day, target=one_day
    ).isEmpty()
    files_before = list_partition_files(one_day, "2024-08-13")
    write_tables(
        one_day,
        feed_actions=[
            make_action(2, "2024-08-10", age=None, loaded_at="2024-08-11 23:00:01")
        ],
    )
    changes_df = reports.daily_report_late_restatement(spark, one_day, target=one_day)
    assert collect_sorted_rows(
        changes_df, "dimension", "dimension_value", "views", "change_type"
    ) == [
        ("age", "unknown", 1, "insert"),
        ("gender", "1", 2, "update"),
        ("os", "iOS", 2, "update"),
    ]
    assert list_partition_files(one_day, "2024-08-13") == files_before


@pytest.mark.parametrize(
    "job", [reports.daily_report_backfill, reports.daily_report_late_restatement]
)
def test_partial_day_partition_is_recomputed_until_complete(spark, tmp_path, job):
    def load_event_and_get_views(event_time):
        location = write_tables(
            tmp_path, feed_actions=[make_action(1, event_time)], message_actions=[]
        )
        job(spark, location, target=location)
        return collect_sorted_rows(
            reports.report_table(spark, location)
            .read(["2024-08-13"])
            .filter("dimension = 'os'"),
            "views",
        )

    assert load_event_and_get_views("2024-08-13 10:00") == [(1,)]
    assert load_event_and_get_views("2024-08-13 20:00") == [(2,)]
    files_before = list_partition_files(tmp_path, "2024-08-13")
    assert load_event_and_get_views("2024-08-15 10:00") == [(2,)]
    assert list_partition_files(tmp_path, "2024-08-13") == files_before
    assert collect_sorted_rows(
        SnapshotTable(spark, f"{tmp_path}/daily_report_filling_dates").read()
    ) == [(date(2024, 8, 15),)]


def test_repaired_and_removed_rows_reconcile_with_stored_report(
    spark, awkward, tmp_path
):
    reports.stored_report_repair(spark, awkward, target=str(tmp_path))
    repaired_df = PartitionedTable(
        spark, f"{tmp_path}/repaired_report", REPORT_SCHEMA
    ).read()
    removed_df = SnapshotTable(spark, f"{tmp_path}/removed_report_rows").read()
    assert_same_rows(
        repaired_df.unionByName(removed_df), read_table(spark, awkward, "stored_report")
    )
    rerun_df = reports.stored_report_repair(
        spark, write_tables(tmp_path, stored_report=repaired_df.toArrow().to_pylist())
    )
    assert_same_rows(rerun_df.select(REPORT_SCHEMA.names), repaired_df)
