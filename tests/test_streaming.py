"""Test that streaming results match batch results regardless of micro-batch boundaries and restarts."""

from datetime import date, datetime, timedelta

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.streaming import DataStreamWriter

from feedgauge.jobs import JOBS, STREAMING_MODULES, discover_jobs
from feedgauge.sources.outbox import Outbox
from feedgauge.streaming import closing, run
from feedgauge.streaming.closing import BucketClosePolicy
from feedgauge.streaming.exports import stream_message_exports
from feedgauge.streaming.intraday import (
    stream_alert_charts,
    stream_alerts,
    stream_intraday_closed,
)
from feedgauge.streaming.reports import stream_daily_report
from feedgauge.streaming.users import stream_cohort_retention, stream_experiment_monitor
from tests.awkward_tables import generate_edge_case_tables
from tests.support import (
    make_action,
    assert_same_rows,
    parse_utc,
    make_experiment,
    message,
    collect_sorted_rows,
    run_sql,
    write_tables,
)
from tests.test_jobs_against_sql import REFERENCE_QUERIES

BATCH_CUTOFFS = [
    parse_utc("2024-07-01 00:00:30"),
    parse_utc("2024-08-05 23:15"),
    parse_utc("2030-01-01"),
]
JOBS_ACCEPTING_LATE_DATA = [
    "stream_feed_intraday",
    "stream_daily_report",
    "stream_experiment_monitor",
    "stream_cohort_retention",
]


def make_input_batches():
    """Yield the edge-case tables in three batches, splitting the logs chronologically by load time."""
    tables, start = generate_edge_case_tables(), parse_utc("2000-01-01")
    for batch_index, end in enumerate(BATCH_CUTOFFS):
        logs = {
            name: [row for row in tables[name] if start < row["loaded_at"] <= end]
            for name in ("feed_actions", "message_actions")
        }
        experiments = tables["experiments"] if batch_index == 0 else []
        yield logs | {
            "log_exports": tables["log_exports"][batch_index::3],
            "experiments": experiments,
        }
        start = end


@pytest.fixture
def stop_before_commit(monkeypatch):
    """Return a job runner that fails the first non-empty micro-batch after its writes but before its commit."""
    original_foreach_batch = DataStreamWriter.foreachBatch

    def failing_foreach_batch(writer, handler):
        def process_then_fail(batch_df, batch_id):
            handler(batch_df, batch_id)
            if not batch_df.isEmpty():
                raise RuntimeError("stopped")

        return original_foreach_batch(writer, process_then_fail)

    def run_until_failure(job, spark, location):
        with monkeypatch.context() as patch, pytest.raises(
            StreamingQueryException, match="stopped"
        ):
            patch.setattr(DataStreamWriter, "foreachBatch", failing_foreach_batch)
            job(spark, location, target=location)

    return run_until_failure


@pytest.mark.parametrize("name", discover_jobs(*STREAMING_MODULES))
def test_restart_and_replay_do_not_drop_or_duplicate_rows(
    spark_far_from_utc, tmp_path, stop_before_commit, name
):
    job = JOBS[name]
    for batch_index, tables in enumerate(make_input_batches()):
        location = write_tables(tmp_path, **tables)
        if batch_index == 1:
            stop_before_commit(job, spark_far_from_utc, location)
        result_df = job(spark_far_from_utc, location, target=location)
        assert_same_rows(result_df, run_sql(location, REFERENCE_QUERIES[name]))

    if job is stream_alerts:
        queued_df = (
            Outbox(spark_far_from_utc, f"{location}/outbox")
            .read()
            .where("message LIKE 'Метрика %'")
        )
        assert collect_sorted_rows(queued_df, "metric", "ts") == collect_sorted_rows(
            result_df, "metric", "ts"
        )
    if job is stream_message_exports:
        summary = result_df.toPandas()
        stored_count = spark_far_from_utc.read.parquet(
            f"{location}/exported_messages"
        ).count()
        quarantined_count = spark_far_from_utc.read.parquet(
            f"{location}/quarantined_messages"
        ).count()
        assert stored_count == summary["good_lines"].sum()
        assert (
            quarantined_count
            == summary["bad_lines"].sum() + (~summary["readable"]).sum()
        )


@pytest.mark.parametrize("name", JOBS_ACCEPTING_LATE_DATA)
def test_jobs_accepting_late_data_are_order_independent(
    spark_far_from_utc, tmp_path, name
):
    tables = generate_edge_case_tables(seed=1)
    location = write_tables(tmp_path, experiments=tables["experiments"])
    for batch_index in range(2):
        write_tables(
            tmp_path,
            **{
                log: tables[log][batch_index::2]
                for log in ("feed_actions", "message_actions")
            },
        )
    assert_same_rows(
        JOBS[name](spark_far_from_utc, location, files_per_batch=1),
        run_sql(location, REFERENCE_QUERIES[name]),
    )


def test_bucket_closes_only_after_load_time_passes_cutoff(spark, tmp_path):
    def ingest_and_collect(feed=(), messages=()):
        location = write_tables(tmp_path, feed_actions=feed, message_actions=messages)
        return collect_sorted_rows(
            stream_intraday_closed(spark, location, target=location),
            "ts",
            "feed_users",
            "messages",
        )

    clock_skewed_action = make_action(
        2, "2024-06-01 13:00", loaded_at="2024-06-01 11:15"
    )
    assert (
        ingest_and_collect([make_action(1, "2024-06-01 10:00"), clock_skewed_action])
        == []
    )
    assert (
        ingest_and_collect(
            [make_action(3, "2024-06-01 10:14:59", loaded_at="2024-06-01 11:15")]
        )
        == []
    )
    null_time_message = message(None, None, None, loaded_at="2024-06-01 11:15:01")
    closed_buckets = [(datetime(2024, 6, 1, 10), 2, None)]
    assert ingest_and_collect(messages=[null_time_message]) == closed_buckets
    assert (
        ingest_and_collect(
            [make_action(4, "2024-06-01 10:05", loaded_at="2024-06-01 11:20")]
        )
        == closed_buckets
    )


def test_lagging_source_loses_no_rows_within_allowed_lag(spark, tmp_path):
    location = write_tables(
        tmp_path, feed_actions=[make_action(1, "2024-06-01 11:19")], message_actions=[]
    )
    stream_intraday_closed(
        spark, location, closing=BucketClosePolicy(lag_minutes=10), target=location
    )
    on_time_message = message(1, 2, "2024-06-01 10:00", loaded_at="2024-06-01 11:15")
    write_tables(
        tmp_path,
        feed_actions=[make_action(1, "2024-06-01 11:29")],
        message_actions=[on_time_message],
    )
    published_df = stream_intraday_closed(
        spark, location, closing=BucketClosePolicy(lag_minutes=10), target=location
    )
    assert collect_sorted_rows(published_df, "ts", "messages") == [
        (datetime(2024, 6, 1, 10), 1)
    ]


def test_cohort_emptied_by_late_event_is_removed(spark, tmp_path):
    location = write_tables(
        tmp_path,
        feed_actions=[make_action(1, "2024-06-20"), make_action(1, "2024-06-21")],
    )
    assert stream_cohort_retention(spark, location, target=location).count() == 2
    write_tables(
        tmp_path, feed_actions=[make_action(1, "2024-06-01", loaded_at="2024-06-22")]
    )
    assert collect_sorted_rows(
        stream_cohort_retention(spark, location, target=location)
    ) == [(date(2024, 6, 1), 0, 1, 1, 1.0)]


@pytest.mark.parametrize("name", JOBS_ACCEPTING_LATE_DATA)
def test_batch_size_and_storage_stay_constant_across_batches(
    spark_far_from_utc, tmp_path, monkeypatch, name
):
    location = write_tables(tmp_path / "logs", experiments=[make_experiment()])
    for batch_index in range(6):
        users = range(10 * batch_index, 10 * batch_index + 10)
        write_tables(
            location,
            feed_actions=[
                make_action(user, "2024-06-01 10:00", exp_group=1 + user % 2)
                for user in users
            ],
            message_actions=[
                message(user, user ^ 1, "2024-06-01 10:00") for user in users
            ],
        )
    original_foreach_batch = DataStreamWriter.foreachBatch
    batch_metrics = []

    def instrumented_foreach_batch(writer, handler):
        def process_and_record_metrics(batch_df, batch_id):
            handler(batch_df, batch_id)
            files = list(tmp_path.glob("results/**/*.parquet"))
            batch_metrics.append(
                (
                    batch_df.count(),
                    len(files),
                    sum(pq.read_metadata(file).num_rows for file in files),
                )
            )

        return original_foreach_batch(writer, process_and_record_metrics)

    monkeypatch.setattr(DataStreamWriter, "foreachBatch", instrumented_foreach_batch)
    result_df = JOBS[name](
        spark_far_from_utc, location, files_per_batch=1, target=f"{tmp_path}/results"
    )
    assert_same_rows(result_df, run_sql(location, REFERENCE_QUERIES[name]))
    assert len(batch_metrics) == 6 and len(set(batch_metrics[1:])) == 1


def test_received_counts_apply_to_each_user_profile_regardless_of_arrival_order(
    spark, tmp_path
):
    def ingest_and_collect(*messages):
        location = write_tables(tmp_path, feed_actions=[], message_actions=messages)
        report_df = stream_daily_report(spark, location, target=location).where(
            "dimension = 'os'"
        )
        return collect_sorted_rows(
            report_df, "dimension_value", "messages_received", "users_received"
        )

    day = "2024-06-01"
    assert ingest_and_collect(message(2, 1, day), message(2, 1, day)) == [("iOS", 0, 0)]
    assert ingest_and_collect(message(1, None, day, os=None)) == [
        ("iOS", 0, 0),
        ("unknown", 2, 1),
    ]
    later_messages = [
        message(2, 1, day),
        message(3, 1, day),
        message(1, 9, day, os="Android"),
    ]
    assert ingest_and_collect(*later_messages) == [
        ("Android", 4, 2),
        ("iOS", 0, 0),
        ("unknown", 4, 2),
    ]


def test_p_value_becomes_null_when_arm_variances_drop_to_zero(spark, tmp_path):
    def make_actions(action_type, users):
        return [
            make_action(user, "2024-06-01", action_type, exp_group=1 + user % 2)
            for user in users
        ]

    feed = make_actions("view", range(14)) * 3 + make_actions("like", range(5))
    location = write_tables(
        tmp_path, experiments=[make_experiment()], feed_actions=feed
    )
    assert (
        stream_experiment_monitor(spark, location, target=location).first().p_value
        > 0.1
    )
    write_tables(tmp_path, feed_actions=make_actions("like", range(5, 14)))
    expected_ctr = pytest.approx(1 / 3)
    assert collect_sorted_rows(
        stream_experiment_monitor(spark, location, target=location)
    ) == [(1, 7, 7, expected_ctr, expected_ctr, None)]


@pytest.mark.parametrize(
    ("every", "counted", "missed"), [("1 minute", 2, []), (None, 1, [(2,)])]
)
def test_lagging_source_rows_are_counted_or_stored_as_missed(
    spark, tmp_path, monkeypatch, every, counted, missed
):
    # Each call simulates one trigger of a long-running stream.
    monkeypatch.setattr(
        closing, "run_stream", lambda *args: run.run_stream(*args[:-1], None)
    )
    feed = [make_action(1, "2024-06-01 10:00"), make_action(1, "2024-06-01 15:00")]
    location = write_tables(
        tmp_path, feed_actions=feed, message_actions=[message(1, 2, "2024-06-01 10:00")]
    )
    stream_intraday_closed(spark, location, target=location, every=every)

    delayed_messages = [
        message(2, 1, "2024-06-01 10:10"),
        message(3, 1, "2024-06-01 14:00"),
    ]
    write_tables(
        tmp_path,
        feed_actions=[make_action(1, "2024-06-01 15:05")],
        message_actions=delayed_messages,
    )
    published_df = stream_intraday_closed(spark, location, target=location, every=every)
    assert collect_sorted_rows(published_df, "ts", "messages") == [
        (datetime(2024, 6, 1, 10), counted)
    ]
    missed_rows_by_file = [
        pq.read_table(file).to_pylist()
        for file in tmp_path.glob("closed_intraday_missed/*/*.parquet")
    ]
    assert [(row["user_id"],) for rows in missed_rows_by_file for row in rows] == missed


def test_alert_chart_covers_trailing_day_and_ignores_later_buckets(spark, tmp_path):
    def ingest_and_collect(buckets):
        times = [
            parse_utc("2024-06-01") + bucket * timedelta(minutes=15)
            for bucket in buckets
        ]
        location = write_tables(
            tmp_path,
            feed_actions=[],
            message_actions=[message(1, 2, time) for time in times],
        )
        return collect_sorted_rows(
            stream_alert_charts(spark, location, target=location)
        )

    assert ingest_and_collect(bucket for bucket in range(100) if bucket != 50) == []
    chart = ingest_and_collect([100, 100, *range(101, 106)])
    assert {point[:2] for point in chart} == {("messages", datetime(2024, 6, 2, 1))}
    assert chart[0][2] == datetime(2024, 6, 1, 1, 15)
    assert [point[3:] for point in chart] == [(1, 1, 1)] * 94 + [(2, 1, 1)]
    assert ingest_and_collect(range(106, 120)) == chart
