"""Exact deduplication against a persistent index of the SHA-256 digests of all previously loaded texts.

The index is a table bucketed and sorted by digest. A load shuffles only its own digests into those buckets, finds the
new ones with a sort-merge anti-join, and appends them. This shuffles neither the index nor the document text.
Each load adds a sorted file to every bucket. Compaction writes a new index version with one file per bucket.
"""

import hashlib
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    lit,
    lower,
    monotonically_increasing_id,
    pmod,
    sha2,
    struct,
    unhex,
)

from feedgauge.llm.rows import (
    document_key,
    select_id_and_text,
    salted_join,
    filter_by_document_keys,
)
from feedgauge.operators.joins import never_broadcast
from feedgauge.runtime import checkpoint, get_shuffle_partitions
from feedgauge.sources import files

_INITIAL_VERSION = 1


class DigestIndex:
    """A digest index stored at `path`. Created if missing, with `buckets` defaulting to the shuffle partition count.

    The bucket count is encoded in the directory layout, so any later session can open the index. Loads must not run
    concurrently. They are idempotent: an interrupted load can be retried, and a repeated load returns the same result
    without appending anything.
    """

    def __init__(self, spark: SparkSession, path: str, buckets: int | None = None):
        self.spark = spark
        self.path = unquote(files.qualify_path(spark, path))
        version = max(
            filter(self._is_complete, self._versions()), default=_INITIAL_VERSION
        )
        stored_buckets = self._stored_buckets(version)
        if stored_buckets and buckets not in (None, stored_buckets):
            raise ValueError(
                f"the index at {path} has {stored_buckets} buckets; compact it to change that"
            )
        self.buckets = stored_buckets or buckets or get_shuffle_partitions(spark)
        self.table = self._declare(version, self.buckets)

    def read(self) -> DataFrame:
        """Return each `digest` with the id of its canonical document as `keep_id`."""
        self.spark.catalog.refreshTable(self.table)
        return self.spark.table(self.table)

    def unseen(self, entries: DataFrame) -> DataFrame:
        """Return the entries whose `digest` is not in the index, partitioned to match its buckets."""
        return entries.repartition(self.buckets, "digest").join(
            never_broadcast(self.read()), "digest", "left_anti"
        )

    def load(self, docs: DataFrame) -> DataFrame:
        """Index the documents and return `doc_id`, `keep_id`, `group_size`, `kept` and `text_sha256` for each row.

        Texts are compared exactly, with null treated as empty. A previously indexed text keeps its canonical document.
        Otherwise the highest id is chosen, with null ids last. `group_size` is the number of rows with that text in
        this load. If rows share both id and text, at most one is marked `kept`. Other columns are ignored, and an
        empty load is a no-op.
        """
        row_digests, groups = self._add(docs)
        return salted_join(row_digests, groups.drop("key"), "digest", "row_no").select(
            "key.doc_id",
            "keep_id",
            "group_size",
            col("row_no").eqNullSafe(col("kept_row_no")).alias("kept"),
            lower(F.hex("digest")).alias("text_sha256"),
        )

    def drop_copies(self, docs: DataFrame) -> DataFrame:
        """Index and deduplicate the documents, returning all columns of the rows that `load` would mark `kept`."""
        return filter_by_document_keys(
            docs, self._add(docs)[1].filter("kept_row_no IS NOT NULL")
        )

    def compact(self, buckets: int | None = None) -> None:
        """Rewrite the index with one sorted file per bucket. Pass `buckets` to change the bucket count as it grows.

        The new version becomes active only once fully written, so an interrupted compaction leaves the current version
        in use. Old versions are not deleted.
        """
        version = max(self._versions()) + 1
        buckets = buckets or self.buckets
        table = self._declare(version, buckets)
        bucket_id = pmod(F.hash("digest"), lit(buckets))
        writer = self.read().repartitionById(buckets, bucket_id).write
        writer.option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", True
        ).insertInto(table)
        self.buckets, self.table = buckets, table

    def _versions(self) -> list[int]:
        return [
            int(value)
            for value in files.list_partition_values(self.spark, self.path, "version")
        ]

    def _stored_buckets(self, version: int) -> int | None:
        return next(
            map(
                int,
                files.list_partition_values(
                    self.spark, f"{self.path}/version={version}", "buckets"
                ),
            ),
            None,
        )

    def _folder(self, version: int, buckets: int | None) -> str:
        return f"{self.path}/version={version}/buckets={buckets}"

    def _is_complete(self, version: int) -> bool:
        return files.exists(
            self.spark,
            f"{self._folder(version, self._stored_buckets(version))}/_SUCCESS",
        )

    def _declare(self, version: int, buckets: int) -> str:
        """Register a version in the catalog, where Spark reads bucketing metadata, and return the table name."""
        if buckets < 1:
            raise ValueError("buckets must be positive")
        location = self._folder(version, buckets)
        table = f"digest_index_{hashlib.sha256(location.encode()).hexdigest()[:24]}"
        files.make_directory(self.spark, location)
        self.spark.sql(
            "CREATE TABLE IF NOT EXISTS IDENTIFIER(:name) (digest BINARY, keep_id BIGINT) USING parquet "
            f"CLUSTERED BY (digest) SORTED BY (digest) INTO {buckets} BUCKETS LOCATION :location",
            args={"name": table, "location": location},
        )
        return table

    def _add(self, docs: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Append new digests. Returns the per-row digests, and the group size and canonical row for each digest."""
        digest = unhex(sha2(coalesce("text", lit("")), 256))
        columns = document_key(), digest, monotonically_increasing_id()
        row_digests = checkpoint(
            select_id_and_text(docs).select(*columns).toDF("key", "digest", "row_no")
        )
        # Checkpoint the groups, or Spark may push the anti-join below the aggregate, where duplicates would skew it.
        canonical_row = F.max(struct("key", "row_no")).alias("best")
        groups = checkpoint(
            row_digests.groupBy("digest").agg(canonical_row, count("*").alias("n"))
        )
        self.unseen(groups.select("digest", "best.key.doc_id")).write.insertInto(
            self.table
        )
        indexed = groups.repartition(self.buckets, "digest").join(
            never_broadcast(self.read()), "digest"
        )
        return row_digests, indexed.selectExpr(
            "digest",
            "keep_id",
            "n AS group_size",
            "best.key",
            "IF(best.key.doc_id <=> keep_id, best.row_no, NULL) AS kept_row_no",
        )
