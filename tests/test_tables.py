from datetime import date
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, raise_error, when
from pyspark.sql.types import DateType, IntegerType, StringType

from feedgauge.runtime import resolve_output_dir, get_shared_dir
from feedgauge.sources.inputs import parameter_table
from feedgauge.sources.schemas import columns
from feedgauge.sources.tables import PartitionedTable, SnapshotTable
from tests.support import collect_sorted_rows

SCHEMA = columns(event_date=DateType(), key=StringType(), n=IntegerType())


def make_df(spark, *rows):
    return parameter_table(
        spark,
        [
            {"event_date": date(2024, 1, day), "key": key, "n": n}
            for day, key, n in rows
        ],
    )


def read_rows(table):
    return [
        (event_date.day, key, n)
        for event_date, key, n in collect_sorted_rows(table.read())
    ]


def inject_failure(df):
    return df.withColumn(
        "n", when(col("n") < 9, col("n")).otherwise(raise_error("executor lost"))
    )


@pytest.fixture
def table(spark, tmp_path):
    table = PartitionedTable(spark, f"{tmp_path}/table", SCHEMA)
    assert read_rows(table) == []
    return table


def test_replace_partitions_preserves_other_partitions_and_files(spark, table):
    table.append(make_df(spark, (1, "a", 1), (2, "a", 1), (2, "b", 1)))
    unrelated_file = Path(table.path, "_note.txt")
    unrelated_file.write_text("kept")
    table.replace_partitions(make_df(spark, (2, "c", 2)))
    assert read_rows(table) == [(1, "a", 1), (2, "c", 2)]
    assert unrelated_file.exists()


def test_upsert_and_append_new_match_null_keys(spark, table):
    keys = ["event_date", "key"]
    table.upsert(make_df(spark, (1, None, 1), (1, "a", 1), (2, "a", 1)), keys)
    table.append_new(make_df(spark, (1, None, 2), (1, "b", 2)), keys)
    assert read_rows(table) == [(1, None, 1), (1, "a", 1), (1, "b", 2), (2, "a", 1)]
    table.upsert(make_df(spark, (1, None, 3), (3, "a", 3)), keys)
    assert read_rows(table) == [
        (1, None, 3),
        (1, "a", 1),
        (1, "b", 2),
        (2, "a", 1),
        (3, "a", 3),
    ]


def test_create_is_atomic_and_skips_existing_table(spark, table):
    with pytest.raises(PySparkException):
        table.create(inject_failure(make_df(spark, (1, "a", 1), (2, "a", 9))))
    assert not table.exists()
    table.create(make_df(spark, (1, "a", 2)))
    table.create(make_df(spark, (1, "a", 3)))
    assert read_rows(table) == [(1, "a", 2)]


def test_snapshot_publish_is_atomic(spark, tmp_path):
    snapshot = SnapshotTable(spark, str(tmp_path))
    assert not snapshot.exists()
    snapshot.publish(make_df(spark, (1, "a", 1)))
    with pytest.raises(PySparkException):
        snapshot.publish(inject_failure(make_df(spark, (1, "a", 2), (2, "a", 9))))
    assert read_rows(snapshot) == [(1, "a", 1)]
    snapshot.publish(snapshot.read().filter("n > 1"))
    assert read_rows(snapshot) == []


def test_output_dir_defaults_to_unique_path_in_shared_storage(spark):
    first_dir = resolve_output_dir(spark, None)
    second_dir = resolve_output_dir(spark, None)
    assert first_dir != second_dir
    assert first_dir.startswith(get_shared_dir(spark))


def test_shared_dir_requires_checkpoint_dir_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_dir(SimpleNamespace(conf={}, sparkContext=spark_context))
