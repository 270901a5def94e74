"""Placement of documents in shards through a permutation-filled lookup table (Eisenbud et al., 2016).

Shards get equal shares of the table to within one slot, and adding or removing a shard moves few other documents.
The table depends only on its size and the number of shards. Documents pass through built-in functions alone.
"""

import hashlib
import json
import math
from collections.abc import Iterator, Sequence
from itertools import count, cycle, islice

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, from_json, lit, pmod, posexplode, xxhash64

from feedgauge.llm.rows import unused_column_name

TABLE_SIZE = 65_537
MAX_TABLE_SIZE = 1 << 22


def _iter_slot_permutation(shard: int, size: int) -> Iterator[int]:
    """All slots, in the order in which a shard wants them. As the size is prime, any stride reaches every slot."""
    drawn, offset = divmod(
        int.from_bytes(hashlib.sha256(b"shard %d" % shard).digest()), size
    )
    return (place % size for place in count(offset, drawn % (size - 1) + 1))


def build_lookup_table(shards: int, size: int = TABLE_SIZE) -> list[int]:
    """The owner of each slot, after the shards took turns to claim the first free slot of their preferences."""
    if not 2 <= size <= MAX_TABLE_SIZE or any(
        size % factor == 0 for factor in range(2, math.isqrt(size) + 1)
    ):
        raise ValueError(
            f"the table's size must be a prime of at most {MAX_TABLE_SIZE}"
        )
    if not 1 <= shards <= size:
        raise ValueError("shards must be from 1 to the table's size")
    wishes = [_iter_slot_permutation(shard, size) for shard in range(shards)]
    owners = [-1] * size
    for shard in islice(cycle(range(shards)), size):
        owners[next(slot for slot in wishes[shard] if owners[slot] < 0)] = shard
    return owners


def assign_shards(
    docs: DataFrame,
    shards: int,
    keys: Sequence[str] = ("doc_id",),
    table_size: int = TABLE_SIZE,
) -> DataFrame:
    """Add `shard`, from 0, by hashing `keys` to a slot of the broadcast table. Nothing is shuffled.

    Rows with equal keys, null ones included, share a shard. Keep `table_size` fixed between runs, and at least a
    hundred times the number of shards for shares within 1%. Every row stays, and an existing `shard` is replaced.
    """
    slot = unused_column_name(docs, "slot")
    owners = from_json(
        lit(json.dumps(build_lookup_table(shards, table_size))), "array<int>"
    )
    table = docs.sparkSession.range(1, numPartitions=1).select(
        posexplode(owners).alias(slot, "shard")
    )
    slotted = docs.withColumn(slot, pmod(xxhash64(*keys), table_size).cast("int")).drop(
        "shard"
    )
    return slotted.join(broadcast(table), slot, "left").drop(slot)


def write_shards(placed: DataFrame, path: str) -> DataFrame:
    """Store rows in a new folder with one subfolder per `shard`, and return them as read back.

    A shard that is large, for instance from a hot key, is written by several tasks.
    """
    placed.hint("rebalance", "shard").write.partitionBy("shard").parquet(
        path, compression="zstd"
    )
    return placed.sparkSession.read.schema(placed.schema).parquet(path)
