"""Parquet result tables with retry-safe writes.

Writes never clear the table's root directory. Partitioned tables use dynamic partition overwrite, and snapshot
tables write a new version.
"""

import uuid
from collections.abc import Collection, Sequence
from dataclasses import dataclass, replace
from functools import partial

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructType

from feedgauge.operators.joins import join_null_safe, never_broadcast
from feedgauge.runtime import repartition_across_cores, run_concurrently
from feedgauge.sources import files


def empty_dataframe(spark: SparkSession, schema: StructType) -> DataFrame:
    """Return a DataFrame with `schema` that the optimizer recognises as empty."""
    return (
        spark.range(1)
        .select([lit(None).cast(field.dataType).alias(field.name) for field in schema])
        .limit(0)
    )


@dataclass(frozen=True)
class PartitionedTable:
    """A Parquet table with Hive-style partitioning.

    By default each write produces one file per partition, which suits aggregates. Set `large` if partitions grow
    with log volume: they are then rebalanced by size, so a skewed date is not written by a single task.
    """

    spark: SparkSession
    path: str
    schema: StructType
    partition_by: Sequence[str] = ("event_date",)
    large: bool = False

    def exists(self) -> bool:
        """Return whether the table directory exists."""
        return files.exists(self.spark, self.path)

    def partitions(self) -> list[str]:
        """List the stored values of the first partition column as strings."""
        return files.list_partition_values(self.spark, self.path, self.partition_by[0])

    def has_partition(self, *values: str) -> bool:
        """Return whether a directory exists for these values of the leading partition columns."""
        return files.exists(self.spark, self._folder(*values))

    def partitions_of(self, df: DataFrame) -> list[str]:
        """List the distinct values of the first partition column in `df` as strings."""
        values = (
            df.select(self.partition_by[0])
            .distinct()
            .select(col(self.partition_by[0]).cast("string"))
        )
        return [row[0] for row in values.collect()]

    def read(self, partitions: Collection[str] | None = None) -> DataFrame:
        """Read all rows, or only the given values of the first partition column. A missing table reads as empty."""
        if partitions is None:
            paths = [self.path] if self.exists() else []
        else:
            paths = [
                self._folder(value)
                for value in sorted(set(partitions))
                if self.has_partition(value)
            ]
        if not paths:
            return empty_dataframe(self.spark, self.schema)
        reader = self.spark.read.schema(self.schema).option("basePath", self.path)
        return reader.parquet(*paths).select(self.schema.names)

    def create(self, df: DataFrame) -> None:
        """Atomically create the table from `df` if it does not exist."""
        if not self.exists():
            staging_table = replace(
                self, path=f"{self.path.rstrip('/')}.draft-{uuid.uuid4().hex}"
            )
            staging_table.append(df)
            files.rename(self.spark, staging_table.path, self.path)

    def register(self, name: str) -> None:
        """Register the table in the catalog if needed, and recover its partitions."""
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS IDENTIFIER(:name) ({self.schema.toDDL()}) USING parquet "
            f"PARTITIONED BY ({', '.join(self.partition_by)}) LOCATION :path",
            args={"name": name, "path": self.path},
        )
        self.spark.catalog.recoverPartitions(name)

    def append(self, df: DataFrame) -> None:
        """Append `df` without checking for duplicates."""
        self._writer(df).mode("append").parquet(self.path)

    def replace_partitions(self, df: DataFrame) -> None:
        """Overwrite only the partitions present in `df`."""
        self._writer(df).mode("overwrite").option(
            "partitionOverwriteMode", "dynamic"
        ).parquet(self.path)

    def replace_partition(self, value: str, df: DataFrame) -> None:
        """Overwrite one partition with `df`, clearing it if `df` is empty. `df` should be materialised."""
        if not df.isEmpty():
            self.replace_partitions(df)
        elif self.has_partition(value):
            df.drop(*self.partition_by).write.mode("overwrite").parquet(
                self._folder(value)
            )

    def append_new(self, df: DataFrame, keys: Sequence[str]) -> None:
        """Append the rows whose keys are not already stored. `df` is read twice, so it should be materialised."""
        if self.exists():
            existing_keys = self.read(self.partitions_of(df)).select(*keys)
            df = join_null_safe(df, never_broadcast(existing_keys), keys, "left_anti")
        self.append(df)

    def upsert(self, df: DataFrame, keys: Sequence[str]) -> None:
        """Upsert `df` on `keys`. `df` is read multiple times, so it should be materialised."""
        if self.exists():
            existing_df = self.read(self.partitions_of(df))
            affected_df = join_null_safe(
                existing_df,
                df.select(*self.partition_by).distinct(),
                self.partition_by,
                "left_semi",
            )
            unchanged_df = join_null_safe(
                affected_df, never_broadcast(df.select(*keys)), keys, "left_anti"
            )
            df = unchanged_df.unionByName(df.select(self.schema.names))
        self.replace_partitions(df)

    def _folder(self, *values: str) -> str:
        return "/".join([self.path, *map("{}={}".format, self.partition_by, values)])

    def _writer(self, df: DataFrame) -> DataFrameWriter:
        df = df.select(self.schema.names)
        repartitioned_df = (
            df.hint("rebalance", *self.partition_by)
            if self.large
            else repartition_across_cores(df, *self.partition_by)
        )
        return repartitioned_df.write.partitionBy(*self.partition_by)


@dataclass(frozen=True)
class SnapshotTable:
    """A versioned table of full snapshots. Reads use the latest `version=N` directory with a `_SUCCESS` marker.

    A failed write leaves the previous version current, and a new version can safely be derived from the old one.
    """

    spark: SparkSession
    path: str

    def version(self) -> int | None:
        """Return the latest committed version number, or None if there is none."""
        versions_desc = sorted(self._versions(), reverse=True)
        return next(
            (
                n
                for n in versions_desc
                if files.exists(self.spark, f"{self.path}/version={n}/_SUCCESS")
            ),
            None,
        )

    def exists(self) -> bool:
        """Return whether a committed version exists."""
        return self.version() is not None

    def read(self) -> DataFrame:
        """Read the latest committed version."""
        version = self.version()
        if version is None:
            raise FileNotFoundError(f"no complete version under {self.path}")
        return self.spark.read.parquet(f"{self.path}/version={version}")

    def publish(self, df: DataFrame) -> DataFrame:
        """Write `df` as a new version and return a DataFrame that reads from it."""
        version_path = f"{self.path}/version={max(self._versions(), default=0) + 1}"
        df.write.option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", True
        ).parquet(version_path)
        return self.spark.read.schema(df.schema).parquet(version_path)

    def _versions(self) -> list[int]:
        return [
            int(value)
            for value in files.list_partition_values(self.spark, self.path, "version")
        ]


def publish_results(
    spark: SparkSession, output_dir: str, **results: DataFrame
) -> dict[str, DataFrame]:
    """Publish a study's results concurrently, one snapshot table per name, and return the published DataFrames."""
    writes = [
        partial(SnapshotTable(spark, f"{output_dir}/{name}").publish, df)
        for name, df in results.items()
    ]
    return dict(zip(results, run_concurrently(spark, *writes), strict=True))
