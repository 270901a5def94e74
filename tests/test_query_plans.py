"""Check physical plan properties that only matter at scale and cannot be verified from results alone."""

import re

import pytest
from pyspark.sql.functions import col, spark_partition_id, when

from feedgauge.jobs import JOBS
from feedgauge.operators.events import prepare_events
from feedgauge.operators.joins import join_group_summary
from feedgauge.sources.inputs import read_feed

# These jobs neither write nor checkpoint, so the result's query plan covers the entire job.
SINGLE_PLAN_JOBS = [
    "retention_by_segment",
    "campaign_cohort_retention",
    "experiment_retention",
    "weekly_audience_by_product",
    "experiment_rank_test",
    "experiment_balance_check",
    "metric_sensitivity",
    "bucket_ctr_metrics",
    "experiment_daily_progress",
    "arm_user_sample",
    "aa_subsample_tests",
    "bootstrap_ctr_difference",
    "user_activity_daily",
    "daily_engagement",
    "alert_threshold_sweep",
    "campaign_persistence",
    "forecast_month_ahead",
]


def get_executed_plan(df, capsys):
    df.collect()
    df.explain()
    return capsys.readouterr().out.split("== Initial Plan ==")[0]


@pytest.fixture(scope="module")
def session(spark_far_from_utc):
    spark_far_from_utc.conf.set("spark.sql.maxMetadataStringLength", "1000")
    return spark_far_from_utc


@pytest.mark.parametrize("name", SINGLE_PLAN_JOBS)
def test_plan_scans_feed_once_and_avoids_unscalable_operators(
    session, awkward, capsys, name
):
    plan = get_executed_plan(JOBS[name](session, awkward), capsys)
    assert len(re.findall("FileScan.*feed_actions", plan)) == 1
    assert not re.search(
        "CartesianProduct|NestedLoopJoin|SinglePartition|BatchEvalPython", plan
    )
    assert set(re.findall(r"BroadcastHashJoin [^#]*?(\w+)#", plan)) <= {
        "exp_group",
        "experiment_id",
    }


@pytest.mark.parametrize(
    "name", ["lapsed_users", "user_activity_daily", "cohort_table_upsert"]
)
def test_user_tables_are_not_broadcast_even_when_files_are_small(
    spark, awkward, capsys, name
):
    assert "Broadcast" not in get_executed_plan(JOBS[name](spark, awkward), capsys)


def test_scan_pushes_down_date_and_group_filters_and_prunes_columns(
    session, awkward, capsys
):
    plan = get_executed_plan(JOBS["aa_subsample_tests"](session, awkward), capsys)
    (scan,) = re.findall("FileScan.*feed_actions.*", plan)
    for pushed_filter in (
        "GreaterThanOrEqual(time,",
        "LessThan(time,",
        "GreaterThanOrEqual(exp_group,2)",
    ):
        assert pushed_filter in scan
    assert (
        "ReadSchema: struct<user_id:bigint,action:string,time:timestamp,exp_group:int>"
        in scan
    )


def test_date_partitioned_log_uses_partition_pruning(
    session, awkward, tmp_path, capsys
):
    prepare_events(read_feed(session, awkward)).write.partitionBy("event_date").parquet(
        f"{tmp_path}/feed_actions.parquet"
    )
    plan = get_executed_plan(
        JOBS["retention_by_source"](session, str(tmp_path)), capsys
    )
    assert re.search(r"PartitionFilters: \[[^]]*event_date#\d+ >= 2024-07-15", plan)


def test_join_group_summary_distributes_skewed_key_across_partitions(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", "false")
    session.conf.set("spark.sql.shuffle.partitions", "200")
    skewed_df = session.range(40_000).withColumn(
        "key", when(col("id") % 100 == 0, col("id"))
    )
    joined_df = join_group_summary(
        skewed_df, skewed_df.groupBy("key").count(), ["key"], spread_by="id"
    ).filter("count > 0")
    partition_sizes = [
        row[1] for row in joined_df.groupBy(spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == 40_000
    assert max(partition_sizes) < 1_500
    assert sum(size > 100 for size in partition_sizes) > 100


@pytest.mark.parametrize(
    "name",
    [
        "smoothed_user_ctr",
        "linearized_user_likes",
        "ctr_histogram",
        "experiment_scorecard",
        "bucket_tests",
    ],
)
def test_summary_join_is_not_salted_for_small_registry(session, awkward, capsys, name):
    assert "_salt" not in get_executed_plan(JOBS[name](session, awkward), capsys)


def test_sample_limit_is_applied_before_shuffle(session, awkward, capsys):
    assert re.search(
        "WindowGroupLimit.*500, Partial",
        get_executed_plan(JOBS["arm_user_sample"](session, awkward), capsys),
    )


@pytest.mark.parametrize(
    "name", ["retention_by_source", "retention_cohort_week", "experiment_retention"]
)
def test_retention_scans_push_down_lower_and_upper_time_bounds(
    session, awkward, capsys, name
):
    (scan,) = re.findall(
        "FileScan.*feed_actions.*",
        get_executed_plan(JOBS[name](session, awkward), capsys),
    )
    assert "GreaterThanOrEqual(time," in scan and "LessThan(time," in scan
