import uuid
from datetime import date, datetime

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, lit

from feedgauge.functions.calendar import DateRange
from feedgauge.plans import ingest, ingest_sql, metrics_sql
from feedgauge.plans.metrics import daily_digest
from feedgauge.plans.retention import weekly_audience
from feedgauge.sources.inputs import SchemaError, read_feed, read_table, read_tsv
from feedgauge.streaming import results_sql
from feedgauge.streaming.users import stream_cohort_retention
from tests.support import (
    make_action,
    assert_same_rows,
    parse_utc,
    collect_sorted_rows,
    run_sql,
    write_tables,
)


def make_export(export_id, body):
    return {
        "export_id": export_id,
        "log_name": "feed",
        "exported_at": parse_utc("2024-06-02"),
        "body": body,
    }


def test_log_load_is_lossless_idempotent_and_readable_downstream(
    spark, awkward, tmp_path
):
    target = str(tmp_path)
    for _ in range(2):
        full_load_rows = collect_sorted_rows(
            ingest.event_logs_load(spark, awkward, target=target)
        )
    day = date(2024, 8, 13)
    reload_rows = collect_sorted_rows(
        ingest.event_logs_load(spark, awkward, dates=DateRange(day, day), target=target)
    )
    assert reload_rows == [row for row in full_load_rows if row[1] == day]
    rejected_df = spark.read.parquet(f"{target}/rejected_feed_actions")
    assert collect_sorted_rows(rejected_df.select("reason").distinct()) == [
        ("no_time",),
        ("no_user_id",),
        ("no_user_id_or_time",),
    ]
    stored_df = (
        read_feed(spark, target)
        .unionByName(rejected_df.drop("reason"))
        .drop("event_date")
    )
    assert_same_rows(stored_df, read_feed(spark, awkward))
    assert_same_rows(
        daily_digest(spark, target), run_sql(awkward, metrics_sql.DAILY_DIGEST)
    )
    assert_same_rows(
        stream_cohort_retention(spark, target),
        run_sql(awkward, results_sql.FIRST_WEEK_RETENTION),
    )


@pytest.mark.parametrize(
    ("damage", "complaint"),
    [
        (lambda df: df.drop("age"), "age is missing"),
        (
            lambda df: df.withColumn("user_id", col("user_id").cast("string")),
            "user_id is string, expected bigint",
        ),
    ],
)
def test_schema_mismatch_fails_before_any_write(
    spark, awkward, tmp_path, damage, complaint
):
    location = write_tables(tmp_path, feed_actions=[make_action(1, "2024-06-01")])
    damage(read_table(spark, awkward, "message_actions")).write.parquet(
        f"{location}/message_actions.parquet"
    )
    with pytest.raises(SchemaError, match=complaint):
        ingest.event_logs_load(spark, location, target=f"{location}/out")
    assert not (tmp_path / "out").exists()


@pytest.mark.parametrize("column", ["user_id", "action", "time", "age"])
def test_missing_column_in_later_file_fails_load(spark, tmp_path, column):
    location = write_tables(
        tmp_path / "raw logs",
        feed_actions=[make_action(1, "2024-06-01")],
        message_actions=[],
    )
    pq.write_table(
        read_feed(spark, location).drop(column).toArrow(),
        f"{location}/feed_actions.parquet/z.parquet",
    )
    with pytest.raises(SchemaError, match=f"z.parquet: {column} is missing"):
        ingest.event_logs_load(spark, location)


def test_load_accepts_nulls_and_extreme_values_but_rejects_narrower_type_in_later_file(
    spark, tmp_path
):
    location = write_tables(
        tmp_path,
        feed_actions=[make_action(1, "2024-06-01", None, age=1 - 2**31)],
        message_actions=[],
    )
    assert collect_sorted_rows(
        ingest.event_logs_load(spark, location), "kept_rows"
    ) == [(1,)]
    narrowed_df = read_feed(spark, location).withColumn("user_id", lit(1))
    pq.write_table(narrowed_df.toArrow(), f"{location}/feed_actions.parquet/z.parquet")
    with pytest.raises(SchemaError, match="different types"):
        ingest.event_logs_load(spark, location)


def test_query_templating_preserves_literal_braces(spark, tmp_path):
    location = write_tables(
        tmp_path,
        feed_actions=[
            make_action(1, "2024-06-01"),
            make_action(2, "2024-06-01", os="Android"),
        ],
    )
    query = "SELECT user_id, '{{a}} {} {b' FROM {feed_actions} WHERE os RLIKE '^[a-zA-Z]{3}$'"
    assert collect_sorted_rows(
        ingest.warehouse_query_read(spark, location, query=query)
    ) == [(1, "{{a}} {} {b")]
    assert collect_sorted_rows(
        ingest.warehouse_query_read(spark, location, query="SELECT '{0}'")
    ) == [("{0}",)]


def test_log_load_rejects_source_path_as_target(spark, awkward):
    with pytest.raises(ValueError, match="target"):
        ingest.event_logs_load(spark, awkward, target=f"{awkward}/")


def test_exported_since_skips_older_exports(spark, awkward):
    ingested_df = ingest.feed_exports_ingest(
        spark, awkward, exported_since=datetime(2024, 6, 3)
    )
    assert {
        export_id % 3 for (export_id,) in collect_sorted_rows(ingested_df, "export_id")
    } == {2}


def test_export_ingest_is_idempotent_and_quarantines_malformed_records(spark, tmp_path):
    # The malformed lines and the error text are synthetic test data.
    lines = [
        "time\tuser_id\tage",
        "2024-06-01 10:00:00\t1\t\\N",
        "",
        "2024-02-30 10:00:00\t2\t3",
        "\t2\t3",
        "cut off",
    ]
    location = write_tables(
        tmp_path,
        log_exports=[
            make_export(1, "\r\n".join(lines)),
            make_export(2, "error:\nno data"),
        ],
    )
    ingest.feed_exports_ingest(spark, location, target=location)
    write_tables(
        tmp_path, log_exports=[make_export(3, "user_id\ttime\n5\t2024-06-01 11:00:00")]
    )
    assert collect_sorted_rows(
        ingest.feed_exports_ingest(spark, location, target=location),
        "export_id",
        "user_id",
        "time",
    ) == [
        (1, 1, datetime(2024, 6, 1, 10)),
        (3, 5, datetime(2024, 6, 1, 11)),
    ]
    assert collect_sorted_rows(
        spark.read.parquet(f"{location}/quarantined_feed"),
        "export_id",
        "line_no",
        "reason",
        "text",
    ) == [
        (1, 4, "bad time", lines[3]),
        (1, 5, "no time", lines[4]),
        (1, 6, "wrong number of fields", lines[5]),
        (2, 1, "unreadable export", "error:\nno data"),
    ]


def test_large_export_is_fully_read_with_correct_line_numbers(spark, tmp_path):
    lines = [
        "user_id\ttime",
        *(f"{line_no}\t2024-06-01 10:00:00" for line_no in range(2, 3_001)),
        "1.5\t2024-06-01",
    ]
    location = write_tables(tmp_path, log_exports=[make_export(1, "\n".join(lines))])
    ingested_rows = collect_sorted_rows(
        ingest.feed_exports_ingest(spark, location), "line_no", "user_id"
    )
    assert ingested_rows == [(line_no, line_no) for line_no in range(2, 3_001)]
    inferred_types = collect_sorted_rows(
        ingest.export_type_inference(spark, location), "inferred_type", "n_values"
    )
    assert inferred_types == [("double", 3_000), ("timestamp", 3_000)]


def test_read_tsv_infers_schema(spark_far_from_utc, tmp_path):
    (tmp_path / "rows.tsv").write_text(
        'user_id\tos\ttime\n5000000000\t"iOS\t2024-06-01 10:00:00\n2\t\\N\t\\N\n'
    )
    assert collect_sorted_rows(read_tsv(spark_far_from_utc, str(tmp_path))) == [
        (2, None, None),
        (5_000_000_000, '"iOS', datetime(2024, 6, 1, 10)),
    ]


def test_reads_tables_from_catalog(spark, awkward):
    read_feed(spark, awkward).createOrReplaceGlobalTempView("feed_actions")
    assert_same_rows(
        weekly_audience(spark, "catalog:global_temp"), weekly_audience(spark, awkward)
    )


def test_jdbc_read_is_partitioned_and_returns_all_rows(spark, awkward, tmp_path):
    # Spark bundles Derby, which runs embedded in the test JVM and opens no port.
    spark.sparkContext.setSystemProperty(
        "derby.stream.error.file", f"{tmp_path}/derby.log"
    )
    url = f"jdbc:derby:memory:logs{uuid.uuid4().hex}"
    feed_df = (
        read_feed(spark, awkward)
        .select("user_id", "action")
        .dropna(subset="action")
        .toDF("USER_ID", "ACTION")
    )
    feed_df.write.option("createTableColumnTypes", "ACTION VARCHAR(20)").jdbc(
        f"{url};create=true", "feed_actions"
    )
    read_table(spark, awkward, "message_actions").select("user_id").toDF(
        "USER_ID"
    ).write.jdbc(url, "message_actions")

    totals_df = ingest.warehouse_query_read(
        spark, url, partition_column="views", partitions=4
    )
    assert totals_df.rdd.getNumPartitions() == 4
    assert collect_sorted_rows(totals_df) == collect_sorted_rows(
        run_sql(awkward, ingest_sql.USER_TOTALS)
    )
    raw_df = ingest.warehouse_query_read(
        spark, url, query="SELECT user_id FROM {feed_actions}", partitions=3
    )
    assert collect_sorted_rows(raw_df) == collect_sorted_rows(feed_df, "USER_ID")
    assert ingest.warehouse_query_read(
        spark, url, query="SELECT user_id FROM {feed_actions} WHERE 1 = 0"
    ).isEmpty()
