"""Shared streaming utilities: a query runner and idempotent sinks that apply each micro-batch exactly once."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import any_value, col, lit
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import LongType, StructField, StructType

from feedgauge.functions.numbers import zero_if_null, sum_columns
from feedgauge.runtime import checkpoint
from feedgauge.sources.tables import PartitionedTable


def run_stream(
    writer: DataStreamWriter, output_dir: str, name: str, trigger_interval: str | None
) -> None:
    """Run a streaming query from its checkpoint under `output_dir`.

    The query runs indefinitely if `trigger_interval` is set. Otherwise it processes all available data and stops.
    """
    trigger = (
        {"processingTime": trigger_interval}
        if trigger_interval
        else {"availableNow": True}
    )
    query = (
        writer.option("checkpointLocation", f"{output_dir}/checkpoints/{name}")
        .trigger(**trigger)
        .start()
    )
    try:
        query.awaitTermination()
    finally:
        query.stop()


class BatchTable:
    """A table partitioned by batch ID. Writes are idempotent because a replayed batch overwrites its own rows."""

    def __init__(
        self, spark: SparkSession, path: str, schema: StructType, by_date: bool = False
    ) -> None:
        table_schema = StructType([*schema, StructField("batch_id", LongType())])
        partition_by = ("event_date", "batch_id") if by_date else ("batch_id",)
        self._table = PartitionedTable(
            spark, path, table_schema, partition_by, large=True
        )

    def write(self, df: DataFrame, batch_id: int) -> None:
        """Write the rows of a micro-batch."""
        self._table.replace_partitions(df.withColumn("batch_id", lit(batch_id)))

    def read(self) -> DataFrame:
        """Return the rows of all batches, including their `batch_id`."""
        return self._table.read()


class RunningTotalsTable:
    """A small table of running totals by key that applies each micro-batch's deltas exactly once.

    The table is partitioned by the first key, and a batch reads and writes only the partitions it changes. Writes to
    each partition alternate between two directories (double buffering), so the previous totals survive a mid-batch
    failure and old versions do not accumulate.
    """

    def __init__(self, spark: SparkSession, path: str, keys: Sequence[str]) -> None:
        self._spark = spark
        self._path = path
        self._keys = keys

    def add(self, deltas: DataFrame, batch_id: int) -> DataFrame:
        """Apply a batch's deltas, evaluating them only once, and return all totals in the affected partitions."""
        partition_col = self._keys[0]
        counter_cols = deltas.drop(*self._keys).columns
        deltas = checkpoint(
            deltas.groupBy(*self._keys).agg(*sum_columns(*counter_cols))
        )
        schema = StructType(
            [
                *deltas.schema,
                StructField("batch_id", LongType()),
                StructField("turn", LongType()),
            ]
        )
        table = PartitionedTable(
            self._spark, self._path, schema, (partition_col, "turn")
        )

        previous_versions = table.read(table.partitions_of(deltas)).filter(
            col("batch_id") < batch_id
        )
        partition_window = Window.partitionBy(partition_col)
        previous_totals = previous_versions.withColumn(
            "latest", F.max("batch_id").over(partition_window)
        ).filter("batch_id = latest")
        updated_totals = checkpoint(
            previous_totals.unionByName(deltas, allowMissingColumns=True)
            .withColumn("turn", 1 - zero_if_null(F.max("turn").over(partition_window)))
            .groupBy(*self._keys, "turn")
            .agg(*sum_columns(*counter_cols))
        )
        table.replace_partitions(
            updated_totals.withColumn("batch_id", lit(batch_id).cast("bigint"))
        )
        return updated_totals.drop("turn")


def with_running_totals(
    counts: DataFrame, keys: Sequence[str], counter_cols: Sequence[str]
) -> DataFrame:
    """Union each micro-batch's `counts` with the updated totals of its keys, for use in update output mode.

    Spark keeps the totals, named `<counter>_total`, as keyed state. It partially aggregates each batch within its tasks
    first, so hot keys do not skew the aggregation.
    """
    totals = counts.groupBy(*keys).agg(
        *[F.sum(name).alias(f"{name}_total") for name in counter_cols]
    )
    return totals.unionByName(
        counts.select(*keys, *counter_cols), allowMissingColumns=True
    )


def aggregate_changed_keys(
    batch_df: DataFrame, keys: Sequence[str], counter_cols: Sequence[str]
) -> DataFrame:
    """Aggregate a micro-batch from `with_running_totals` to one row per key, with batch sums and running totals."""
    total_exprs = [
        any_value(name, True).alias(name)
        for name in batch_df.drop(*keys, *counter_cols).columns
    ]
    return batch_df.groupBy(*keys).agg(*sum_columns(*counter_cols), *total_exprs)


class CarryoverState:
    """A small set of rows persisted from one micro-batch to the next.

    Batches alternate between two partitions, so a replayed batch can still read the previous batch's state.
    """

    def __init__(self, spark: SparkSession, path: str, schema: StructType) -> None:
        self._table = PartitionedTable(
            spark,
            path,
            StructType([*schema, StructField("turn", LongType())]),
            ("turn",),
        )

    def left_for(self, batch_id: int) -> DataFrame:
        """Return the state saved by the batch preceding `batch_id`."""
        return self._table.read([str((batch_id - 1) % 2)]).drop("turn")

    def leave(self, df: DataFrame, batch_id: int) -> None:
        """Save state for the next batch. Once a batch has saved non-empty state, every later batch must do so too."""
        self._table.replace_partitions(df.withColumn("turn", lit(batch_id % 2)))
