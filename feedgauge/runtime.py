"""Spark session setup and runtime helpers shared by the jobs."""

import re
import sys
import tempfile
import uuid
from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor
from typing import Any

from pyspark import cloudpickle, inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"
SESSION_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Capturing the call site of every column expression doubles plan construction time.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # No job adds classes to its session. With isolation, executors do a remote lookup for each name in generated code.
    "spark.sql.artifact.isolation.enabled": "false",
    # A single study generates more classes than the default cache size of 100, which would force recompilation.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Lets a sort-merge join reuse the ordering of a sorted table that has one file per bucket.
    "spark.sql.legacy.bucketedTableScan.outputOrdering": "true",
}
# Streaming state grows with the number of users, so keep it off-heap unless the cluster config overrides this.
STATE_STORE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}
_LOCAL_MASTER = re.compile(r"local(\[.*\])?")


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session. If `master` is omitted, it comes from the cluster configuration."""
    builder = SparkSession.builder.appName("feedgauge").config(
        map={**SESSION_SETTINGS, **(settings or {})}
    )
    spark = (builder.master(master) if master else builder).getOrCreate()
    for key, value in STATE_STORE_DEFAULTS.items():
        spark.conf.set(key, spark.conf.get(key, value))
    return spark


def get_shared_dir(spark: SparkSession) -> str:
    """Return the durable checkpoint directory shared by all executors. It must be configured except in local mode."""
    sc = spark.sparkContext
    shared_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if shared_dir is None:
        if not _LOCAL_MASTER.fullmatch(sc.master):
            raise RuntimeError(
                f"set {CHECKPOINT_DIR_KEY} to a folder that every executor can reach"
            )
        shared_dir = tempfile.mkdtemp(prefix="feedgauge-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(shared_dir)
    return shared_dir


def resolve_output_dir(spark: SparkSession, target: str | None) -> str:
    """Return `target`, defaulting to a unique path in shared storage."""
    return target or f"{get_shared_dir(spark).rstrip('/')}/feedgauge-{uuid.uuid4().hex}"


def checkpoint(df: DataFrame) -> DataFrame:
    """Checkpoint `df` to shared storage, so downstream steps avoid rescanning the logs and survive executor loss."""
    get_shared_dir(df.sparkSession)
    return df.checkpoint()


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def repartition_across_cores(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition by `keys` across all cores, so small but compute-heavy data is not coalesced into one task."""
    return df.repartition(df.sparkSession.sparkContext.defaultParallelism, *keys)


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently and return their results in order."""
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]


def pickle_modules_by_value(*module_names: str) -> None:
    """Register modules to be pickled by value, so executors do not need the package installed."""
    for name in module_names:
        cloudpickle.register_pickle_by_value(sys.modules[name])
