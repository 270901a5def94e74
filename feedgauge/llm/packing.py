"""Best-fit decreasing bin packing of documents into training sequences of several allowed capacities.

A document is split only if it exceeds the maximum capacity (Ding et al., 2024). Each chunk goes into the open sequence
with the tightest fit. If none has room, a new one is opened at the lowest cost-per-token capacity that fits the chunk.
Finally, each sequence is resized to the lowest-cost capacity that fits its contents (after Friesen and Langston, 1986).
"""

import math
from bisect import bisect_left, insort
from collections.abc import Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    ceil,
    col,
    collect_list,
    concat,
    count,
    expr,
    flatten,
    inline,
    lit,
    monotonically_increasing_id,
    sort_array,
    struct,
    transform,
)

from feedgauge.llm.words import concat_ranges
from feedgauge.operators.joins import never_broadcast
from feedgauge.runtime import checkpoint, pickle_modules_by_value

pickle_modules_by_value(__name__)

SEQUENCE_CAPACITIES = (512, 1024, 2048, 4096, 8192)
CHUNKS_PER_GROUP = 10_000
_COPIES_PER_ROW = 1024
_PLAN_SCHEMA = (
    "doc_id bigint, doc_length bigint, copy_no bigint, token_start bigint, n_tokens bigint, "
    "bin_id bigint, bin_offset bigint, bin_capacity bigint"
)


def compute_sequence_costs(
    capacities: Sequence[int] = SEQUENCE_CAPACITIES,
    overhead: float = 128,
    attention_parity: float = 32_768,
) -> dict[int, float]:
    """Return the training cost, in tokens, of a sequence of each capacity.

    The cost is a fixed overhead, plus the token count, plus a quadratic attention term that equals the token count at
    length `attention_parity`.
    """
    return {
        capacity: overhead + capacity + capacity**2 / attention_parity
        for capacity in capacities
    }


def pack_best_fit(
    sizes: Sequence[int], costs: Mapping[int, float]
) -> tuple[list[int], list[int], list[int]]:
    """Pack chunks by best fit in the given order. Return each chunk's bin and offset, and each bin's final capacity."""
    by_unit_cost = sorted(
        costs, key=lambda capacity: (costs[capacity] / capacity, -capacity)
    )
    by_total_cost = sorted(costs, key=lambda capacity: (costs[capacity], capacity))
    bins, offsets, bin_loads = [], [], []
    open_bins: list[tuple[int, int]] = []
    for size in sizes:
        best_fit_index = bisect_left(open_bins, (size, 0))
        if best_fit_index < len(open_bins):
            free_space, bin_id = open_bins.pop(best_fit_index)
        else:
            free_space = next(capacity for capacity in by_unit_cost if capacity >= size)
            bin_id = len(bin_loads)
            bin_loads.append(0)
        bins.append(bin_id)
        offsets.append(bin_loads[bin_id])
        bin_loads[bin_id] += size
        if free_space > size:
            insort(open_bins, (free_space - size, bin_id))
    return (
        bins,
        offsets,
        [
            next(capacity for capacity in by_total_cost if capacity >= load)
            for load in bin_loads
        ],
    )


def plan_sequence_packing(
    lengths: DataFrame,
    costs: Mapping[int, float] | None = None,
    pieces_per_group: int = CHUNKS_PER_GROUP,
) -> DataFrame:
    """Build a packing plan from `doc_id` and `n_tokens`, given the cost of each allowed sequence capacity.

    Returns one row per chunk: `n_tokens` tokens of `doc_id`, starting at `token_start`, are assigned to `bin_offset`
    in sequence `bin_id` of length `bin_capacity`. Every token is assigned exactly once. Rows with duplicate ids are all
    packed, and are distinguished by `doc_length` and then by a zero-based `copy_no`. Rows with a null or non-positive
    length are skipped. Other columns are ignored.

    Chunks are hash-partitioned into groups of about `pieces_per_group`, which are packed independently. Ties are broken
    by id, so the plan is independent of input order and partitioning.
    """
    costs = dict(compute_sequence_costs() if costs is None else costs)
    if not costs or min(costs) < 1:
        raise ValueError("there must be permitted lengths, and all must be positive")
    max_capacity = max(costs)

    def pack_group(group: pa.Table) -> pa.Table:
        group = group.sort_by(
            [
                ("n_tokens", "descending"),
                *[(name, "ascending") for name in group.column_names],
            ]
        )
        copies = group["copies"].to_numpy()
        chunks = group.take(np.repeat(np.arange(len(group)), copies))
        bins, offsets, capacities = map(
            np.array, pack_best_fit(chunks["n_tokens"].to_pylist(), costs)
        )
        plan = {
            "doc_id": chunks["doc_id"],
            "doc_length": chunks["length"],
            "copy_no": concat_ranges(group["first_copy"].to_numpy(), copies),
            "token_start": chunks["token_start"],
            "n_tokens": chunks["n_tokens"],
            "bin_id": (chunks["group"].to_numpy() << 32) + bins,
            "bin_offset": offsets,
            "bin_capacity": capacities[bins],
        }
        return pa.table(plan)

    doc_lengths = lengths.select(
        col("doc_id").cast("bigint"), col("n_tokens").cast("bigint").alias("length")
    )
    row_counts = checkpoint(
        doc_lengths.filter("length > 0")
        .groupBy("doc_id", "length")
        .agg(count("*").alias("n_rows"))
    )
    n_chunks = (
        row_counts.agg(
            F.sum(col("n_rows") * ceil(col("length") / max_capacity))
        ).first()[0]
        or 1
    )
    return (
        row_counts.withColumn(
            "token_start", expr(f"explode(sequence(0L, length - 1, {max_capacity}L))")
        )
        .withColumn(
            "first_copy", expr(f"explode(sequence(0L, n_rows - 1, {_COPIES_PER_ROW}L))")
        )
        .selectExpr(
            f"pmod(xxhash64(doc_id, length, token_start, first_copy), {math.ceil(n_chunks / pieces_per_group)}) group",
            "doc_id",
            "token_start",
            "first_copy",
            f"least(n_rows - first_copy, {_COPIES_PER_ROW}) AS copies",
            f"least(length - token_start, {max_capacity}) AS n_tokens",
            "length",
        )
        .groupBy("group")
        .applyInArrow(pack_group, _PLAN_SCHEMA)
    )


def build_packed_sequences(
    encoded_docs: DataFrame,
    costs: Mapping[int, float] | None = None,
    pad_id: int = 0,
    pieces_per_group: int = CHUNKS_PER_GROUP,
) -> DataFrame:
    """Build padded training sequences from `doc_id` and `input_ids`, using `plan_sequence_packing`.

    Returns one row per sequence: `bin_id`, `bin_capacity`, `n_tokens`, `input_ids` right-padded to capacity with
    `pad_id`, and the ordered `pieces`, whose offsets mark attention boundaries. Rows are packed regardless of `doc_id`;
    those with null or empty `input_ids` are skipped. Other columns are ignored.

    Rows get a unique id, checkpointed to shared storage, that serves as the join key to the plan. This avoids hot keys
    and limits each aggregation group to one sequence, but which documents share a sequence then depends on the input
    partitioning.
    """
    costs = compute_sequence_costs() if costs is None else costs
    columns = (
        col("doc_id").cast("bigint"),
        col("input_ids").cast("array<int>"),
        monotonically_increasing_id(),
    )
    indexed_docs = checkpoint(
        encoded_docs.filter(F.size("input_ids") > 0)
        .select(*columns)
        .toDF("doc_id", "ids", "row_no")
    )
    plan = plan_sequence_packing(
        indexed_docs.selectExpr("row_no AS doc_id", "size(ids) AS n_tokens"),
        costs,
        pieces_per_group,
    )

    max_capacity = max(costs)
    chunks = transform(
        expr(f"sequence(0L, size(ids) - 1L, {max_capacity}L)"),
        lambda start: struct(
            start.alias("token_start"),
            F.slice("ids", start + 1, max_capacity).alias("ids"),
        ),
    )
    chunk_metadata = struct("bin_offset", "n_tokens", "doc_id", "token_start").alias(
        "piece"
    )
    padding = array_repeat(
        lit(pad_id), (col("bin_capacity") - col("n_tokens")).cast("int")
    )
    return (
        indexed_docs.select("doc_id", "row_no", inline(chunks))
        .join(
            never_broadcast(plan.withColumnRenamed("doc_id", "row_no")),
            ["row_no", "token_start"],
        )
        .repartition("bin_id")
        .groupBy("bin_id", "bin_capacity")
        .agg(
            F.sum("n_tokens").alias("n_tokens"),
            sort_array(collect_list(struct(chunk_metadata, "ids"))).alias("parts"),
        )
        .withColumns(
            {
                "input_ids": concat(flatten("parts.ids"), padding),
                "pieces": col("parts.piece"),
            }
        )
        .drop("parts")
    )
