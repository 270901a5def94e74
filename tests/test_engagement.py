"""Test that daily engagement is exact and partition size stays bounded as the feed grows."""

from datetime import date

import pytest
from pyspark.sql import functions as F

from feedgauge.operators import engagement
from feedgauge.plans import metrics_sql
from feedgauge.plans.metrics import daily_engagement
from tests.support import assert_same_rows, collect_sorted_rows, run_sql


def views(spark, num_rows, num_partitions, user="id", post="id"):
    columns = [
        f"{user} AS user_id",
        f"{post} AS post_id",
        "'view' AS action",
        "TIMESTAMP '2024-06-01 10:00:00Z' time",
    ]
    return spark.range(0, num_rows, 1, num_partitions).selectExpr(*columns)


@pytest.fixture
def in_small_chunks(spark, monkeypatch):
    monkeypatch.setattr(engagement, "CHUNK_ROWS", 100)
    session = spark.newSession()
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "50")
    return session


def test_partition_size_stays_bounded_as_feed_grows(spark):
    def max_partition_rows(num_partitions):
        preaggregated = engagement._preaggregate_users_and_posts(
            views(spark, 8_000 * num_partitions, num_partitions), ["event_date"]
        )
        return max(preaggregated.rdd.glom().map(len).collect())

    assert max_partition_rows(8) < 1.25 * max_partition_rows(1)


def test_hot_user_key_is_deduplicated_per_chunk_and_counted_once(in_small_chunks):
    feed = views(in_small_chunks, 1_030, 1, user="7L", post="id % 3")
    assert (
        engagement._preaggregate_users_and_posts(feed, ["event_date"])
        .filter("user_id = 7")
        .count()
        == 11
    )
    assert collect_sorted_rows(engagement.compute_daily_engagement(feed)) == [
        (date(2024, 6, 1), 0, 1_030, 1, 0.0, 1_030.0, 3, 0)
    ]


def test_chunking_does_not_change_metrics(in_small_chunks, awkward):
    assert_same_rows(
        daily_engagement(in_small_chunks, awkward),
        run_sql(awkward, metrics_sql.DAILY_ENGAGEMENT),
    )
