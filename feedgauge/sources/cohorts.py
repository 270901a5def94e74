"""Incrementally updated table of each user's first and last active dates."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, count, expr

from feedgauge.operators import joins
from feedgauge.operators.joins import (
    join_group_summary,
    join_null_safe,
    never_broadcast,
)
from feedgauge.operators.retention import compute_activity_spans, merge_spans
from feedgauge.runtime import checkpoint
from feedgauge.sources import files
from feedgauge.sources.tables import SnapshotTable

MAX_CHANGE_SHARE = 0.5


class CohortTable:
    """A merge-on-read table made of a snapshot and a change log of new or extended activity spans.

    Spans are merged by min and max date, so duplicate or partial writes to the change log are harmless. The log is
    compacted into a new snapshot once it exceeds `MAX_CHANGE_SHARE` of the current snapshot's row count, which
    bounds write amplification.
    """

    def __init__(self, spark: SparkSession, path: str, by: Sequence[str]) -> None:
        self._spark = spark
        self._snapshots = SnapshotTable(spark, path)
        self._by = by

    def exists(self) -> bool:
        """Return whether the initial load has completed."""
        return self._snapshots.exists()

    def read(self) -> DataFrame:
        """Return one row per user and segment. `cohort_size` is computed on read, as one late row can affect many."""
        members = merge_spans(self._stored(), self._by)
        cohort_keys = [*self._by, "start_dt"]
        return join_group_summary(
            members,
            members.groupBy(cohort_keys).agg(count("last_dt").alias("cohort_size")),
            cohort_keys,
            "user_id",
        )

    def merge(self, batch_df: DataFrame) -> None:
        """Upsert a batch of feed events: insert new (user, segment) pairs and extend the spans of existing ones."""
        if not self.exists():
            self._snapshots.publish(compute_activity_spans(batch_df, self._by))
            return
        spans = checkpoint(compute_activity_spans(batch_df, self._by))
        join_hint = (
            broadcast if spans.count() <= joins.MAX_BROADCAST_ROWS else never_broadcast
        )
        existing = self._stored().join(
            join_hint(spans.select("user_id")), "user_id", "left_semi"
        )
        existing = merge_spans(existing, self._by).withColumnsRenamed(
            {"start_dt": "known_start", "last_dt": "known_last"}
        )
        is_covered = expr("known_start <= start_dt AND last_dt <= known_last")
        changes = checkpoint(
            join_null_safe(
                spans,
                never_broadcast(existing),
                ["user_id", *self._by],
                "anti",
                is_covered,
            )
        )
        if changes.isEmpty():
            return
        changes.write.mode("append").parquet(self._changes_path())
        if (
            self._spark.read.parquet(self._changes_path()).count()
            > MAX_CHANGE_SHARE * self._snapshots.read().count()
        ):
            self._snapshots.publish(merge_spans(self._stored(), self._by))

    def _changes_path(self) -> str:
        return f"{self._snapshots.path}/changes_since={self._snapshots.version()}"

    def _stored(self) -> DataFrame:
        snapshot = self._snapshots.read()
        changes_path = self._changes_path()
        if not files.exists(self._spark, changes_path):
            return snapshot
        return snapshot.unionByName(
            self._spark.read.schema(snapshot.schema).parquet(changes_path)
        )
