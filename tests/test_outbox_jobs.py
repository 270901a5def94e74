from datetime import date, datetime, timedelta

import pytest

from feedgauge.plans.alerts import anomaly_alert_run
from feedgauge.plans.metrics import daily_digest, segment_digests
from feedgauge.sources.outbox import Outbox
from tests.support import make_action, parse_utc, collect_sorted_rows, write_tables


def test_spike_alert_is_queued_once_with_message_and_chart(spark, tmp_path):
    feed = [
        make_action(1, parse_utc("2024-03-01 10:00") + timedelta(minutes=15 * bucket))
        for bucket, views in enumerate([10, 12, 11, 13, 50, 3])
        for _ in range(views)
    ]
    location = write_tables(tmp_path, feed_actions=feed, message_actions=[])
    outbox = f"{tmp_path}/outbox"
    # At 11:20 the 15-minute bucket with three views is still open, so it is not checked.
    window_kwargs = {
        "run_time": datetime(2024, 3, 1, 11, 20),
        "from_days": 1,
        "to_days": 0,
    }
    for _ in range(2):
        checks_df = anomaly_alert_run(spark, location, outbox=outbox, **window_kwargs)
    assert checks_df.count() == 6
    ((*alert_fields, deviation),) = collect_sorted_rows(
        checks_df.filter("is_alert"), "metric", "value", "low", "up", "deviation"
    )
    assert (alert_fields, deviation) == (
        ["views", 50, 7.5, 16.5],
        pytest.approx(37 / 13),
    )

    (entry,) = Outbox(spark, outbox).read().collect()
    assert (entry.kind, entry.metric) == ("alert", "views")
    assert (
        entry.message
        == "Метрика views\nТекущее значение 50.00\nОтклонение от предыдущего 284.62%."
    )
    assert [point.value for point in entry.chart] == [10, 12, 11, 13, 50]
    assert (entry.chart[-1].low, entry.chart[-1].up) == (7.5, 16.5)

    anomaly_alert_run(
        spark, location, only_alerts=False, outbox=outbox, **window_kwargs
    )
    messages_by_metric = dict(
        collect_sorted_rows(Outbox(spark, outbox).read(), "metric", "message")
    )
    assert len(messages_by_metric) == Outbox(spark, outbox).read().count() == 6
    assert (
        messages_by_metric["messages"]
        == "Метрика messages\nТекущее значение n/a\nОтклонение от предыдущего n/a."
    )


def test_digest_and_four_charts_are_queued_once(spark, tmp_path):
    feed = [
        make_action(1, "2024-08-13"),
        make_action(1, "2024-08-13", "like"),
        make_action(2, "2024-08-07", "like"),
    ]
    location = write_tables(tmp_path, feed_actions=feed)
    outbox = f"{tmp_path}/outbox"
    for _ in range(2):
        daily_digest(spark, location, outbox=outbox)
    queued_df = Outbox(spark, outbox).read()
    assert collect_sorted_rows(queued_df, "kind", "metric", "chart.value") == [
        ("digest", None, None),
        ("digest_chart", "ctr", [None, 1]),
        ("digest_chart", "dau", [1, 1]),
        ("digest_chart", "likes", [1, 1]),
        ("digest_chart", "views", [0, 1]),
    ]
    assert queued_df.filter("kind = 'digest'").first().message.endswith("-CTR: 100.0%")


def test_segment_digests_are_upserted_by_segment_and_date(spark, tmp_path):
    feed = [make_action(1, "2024-08-13", source=source) for source in (None, "null")]
    location = write_tables(tmp_path, feed_actions=feed)
    outbox = f"{tmp_path}/outbox"
    segment_digests(spark, location, outbox=outbox)
    write_tables(
        tmp_path,
        feed_actions=[
            make_action(2, "2024-08-13", source=None),
            make_action(1, "2024-08-14", source="null"),
        ],
    )
    segment_digests(spark, location, run_date=date(2024, 8, 15), outbox=outbox)
    queued_rows = collect_sorted_rows(
        Outbox(spark, outbox).read(), "event_date", "segment", "message"
    )
    assert [
        (day.day, segment.split(",")[0], text.splitlines()[2])
        for day, segment, text in queued_rows
    ] == [
        (13, '{"source":"null"', "-DAU: 1"),
        (13, '{"source":null', "-DAU: 2"),
        (14, '{"source":"null"', "-DAU: 1"),
    ]
