"""Hamming-distance search over 64-bit fingerprints, using the general pigeonhole principle (Qin et al., 2018).

Split the bits into m parts and assign each a threshold >= -1 so that the thresholds sum to distance - m + 1. Every
neighbour is then within the threshold in at least one part. For each fingerprint, choose the thresholds with the lowest
estimated cost, probe the buckets within them, and verify the candidates. Estimates affect performance, not correctness.

Oversized buckets are never scanned. Fingerprints that do not probe one find all their neighbours directly, so an edge
can only be missed if both endpoints probe an oversized bucket. These are connected through shared midpoints instead.
"""

import math
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, expr, posexplode

from feedgauge.llm.rows import salted_join
from feedgauge.llm.words import combine_hashes
from feedgauge.operators.joins import never_broadcast
from feedgauge.runtime import checkpoint, pickle_modules_by_value

pickle_modules_by_value(__name__)

FINGERPRINT_BITS = 64
MAX_DISTANCE = 6
MAX_BUCKET_SIZE = 128
# Cost of verifying one candidate, relative to shuffling one probe.
_CANDIDATE_COST = 0.25
_HISTOGRAM_BINS = 1 << 12
_ROWS_PER_BATCH = 1 << 18


def _unpack_bits(batch: pa.RecordBatch) -> np.ndarray:
    values = batch["fingerprint"].to_numpy().astype("<i8")
    return np.unpackbits(values.view(np.uint8), bitorder="little").reshape(
        -1, FINGERPRINT_BITS
    )


def _build_bitmasks(bit_sets: Sequence[Sequence[int]]) -> np.ndarray:
    return np.array(
        [sum(1 << bit for bit in bits) for bits in bit_sets], np.uint64
    ).view(np.int64)


def _build_flip_masks(bits: Sequence[int], radius: int) -> np.ndarray:
    """Return a bitmask for every subset of `bits` with at most `radius` elements."""
    return _build_bitmasks(
        [subset for size in range(radius + 1) for subset in combinations(bits, size)]
    )


def _iter_flipped_variants(
    values: np.ndarray, flip_masks: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield aligned arrays of values and their bit-flipped variants, in batches of bounded size."""
    for chunk in np.array_split(
        values, len(values) * len(flip_masks) // _ROWS_PER_BATCH + 1
    ):
        yield np.repeat(chunk, len(flip_masks)), (chunk[:, None] ^ flip_masks).ravel()


def _uniform_probe_cost(width: int, threshold: int, n_fingerprints: int) -> float:
    """Estimate the cost of probing one part, assuming uniformly distributed fingerprints."""
    n_probes = sum(math.comb(width, n_flipped) for n_flipped in range(threshold + 1))
    return n_probes * (1 + _CANDIDATE_COST * n_fingerprints / 2**width)


def number_of_parts(n_fingerprints: int, distance: int) -> int:
    """Return the lowest-cost part count. Narrow parts need fewer probes, while wide parts keep buckets small."""

    def estimate_cost(n_parts: int) -> float:
        thresholds = [(distance - part) // n_parts for part in range(n_parts)]
        return n_parts + sum(
            _uniform_probe_cost(FINGERPRINT_BITS // n_parts, threshold, n_fingerprints)
            for threshold in thresholds
        )

    return min(range(1, distance + 2), key=estimate_cost)


def partition_correlated_bits(
    cooccurrences: np.ndarray, n_fingerprints: int, n_parts: int
) -> list[list[int]]:
    """Group correlated bits into parts of near-equal width, using pairwise co-occurrence counts of set bits.

    This confines skew to a few parts, which fingerprints with a frequent value in those parts can skip.
    """
    joint_probs = cooccurrences / max(n_fingerprints, 1)
    abs_covariance = np.abs(
        joint_probs - np.outer(joint_probs.diagonal(), joint_probs.diagonal())
    )
    np.fill_diagonal(abs_covariance, 0)
    unassigned = list(range(FINGERPRINT_BITS))
    parts = []
    for parts_left in range(n_parts, 0, -1):
        part: list[int] = []
        for _ in range(len(unassigned) // parts_left):
            part.append(
                unassigned.pop(
                    abs_covariance[np.ix_(unassigned, part or unassigned)]
                    .sum(axis=1)
                    .argmax()
                )
            )
        parts.append(sorted(part))
    return parts


def _bin_xor_masks(part: Sequence[int]) -> np.ndarray:
    """Return each bit's XOR mask for the histogram bin index, so variants' bins can be derived from a value's bin."""
    return (combine_hashes(np.array(part, np.uint64), 1) % _HISTOGRAM_BINS).astype(
        np.int64
    )


def _compute_bin_indices(bits: np.ndarray, part: Sequence[int]) -> np.ndarray:
    return np.bitwise_xor.reduce(bits[:, part] * _bin_xor_masks(part), axis=1)


def _build_cost_table(
    histogram: np.ndarray, part: Sequence[int], distance: int
) -> np.ndarray:
    """Estimate the cost per bin and threshold (starting at -1) as the uniform cost plus skew within the threshold."""
    excess_counts = np.zeros((distance + 1, _HISTOGRAM_BINS))
    excess_counts[0] = np.maximum(
        histogram - histogram.mean() - 4 * math.sqrt(histogram.mean()), 0
    )
    for mask in _bin_xor_masks(part):
        excess_counts[1:] += excess_counts[:-1, np.arange(_HISTOGRAM_BINS) ^ mask]
    uniform_costs = [
        _uniform_probe_cost(len(part), threshold, int(histogram.sum()))
        for threshold in range(distance + 1)
    ]
    return np.pad(
        uniform_costs + _CANDIDATE_COST * excess_counts.cumsum(axis=0).T,
        [(0, 0), (1, 0)],
    )


def allocate_thresholds(costs: np.ndarray) -> np.ndarray:
    """Return the minimum-cost thresholds, indexed by part and fingerprint.

    `costs` is indexed by part, fingerprint and threshold (starting at -1). Dynamic programming allocates a budget of
    distance + 1 units across the parts, where a threshold t uses t + 1 units.
    """
    n_parts, n_rows, n_thresholds = costs.shape
    min_costs, choices = costs[0], []
    for part_costs in costs[1:]:
        totals = [
            part_costs[:, : units + 1] + min_costs[:, units::-1]
            for units in range(n_thresholds)
        ]
        choices.append(np.column_stack([total.argmin(axis=1) for total in totals]))
        min_costs = np.column_stack([total.min(axis=1) for total in totals])
    units = np.full((n_parts, n_rows), n_thresholds - 1)
    for part in range(n_parts - 1, 0, -1):
        units[part] = choices[part - 1][np.arange(n_rows), units[0]]
        units[0] -= units[part]
    return units - 1


@dataclass(frozen=True)
class ProbePlan:
    """Bit positions and estimated cost table for each part. The plan's size is independent of the corpus."""

    parts: list[list[int]]
    costs: list[np.ndarray]

    def probes(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield the bucket keys to probe for each fingerprint."""
        for batch in batches:
            values, bits = batch["fingerprint"].to_numpy(), _unpack_bits(batch)
            costs = [
                table[_compute_bin_indices(bits, part)]
                for part, table in zip(self.parts, self.costs, strict=True)
            ]
            for part_index, thresholds in enumerate(
                allocate_thresholds(np.array(costs))
            ):
                mask = _build_bitmasks(self.parts)[part_index]
                for threshold in np.unique(thresholds[thresholds >= 0]):
                    flip_masks = _build_flip_masks(self.parts[part_index], threshold)
                    for originals, variants in _iter_flipped_variants(
                        values[thresholds == threshold], flip_masks
                    ):
                        part = np.full(len(originals), part_index, np.int32)
                        yield pa.record_batch(
                            {
                                "part": part,
                                "value": variants & mask,
                                "fingerprint": originals,
                            }
                        )


def _aggregate_bit_counts(
    fingerprints: DataFrame,
    count_fn: Callable[[np.ndarray], np.ndarray],
    shape: tuple[int, int],
) -> np.ndarray:
    """Apply `count_fn` to each batch's unpacked bits and sum the resulting count arrays."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = sum(
            (count_fn(_unpack_bits(batch)) for batch in batches),
            np.zeros(shape, np.int64),
        ).ravel()
        yield pa.record_batch({"cell": np.flatnonzero(counts), "n": counts[counts > 0]})

    totals = (
        fingerprints.mapInArrow(count_partition, "cell bigint, n bigint")
        .groupBy("cell")
        .sum("n")
        .toArrow()
    )
    return np.bincount(
        totals[0].to_numpy(), totals[1].to_numpy(), math.prod(shape)
    ).reshape(shape)


def plan_probes(fingerprints: DataFrame, distance: int) -> ProbePlan:
    """Partition the bits by their correlation across all fingerprints, and estimate costs from per-part histograms."""

    def count_cooccurrences(bits: np.ndarray) -> np.ndarray:
        return (bits.T.astype(float) @ bits.astype(float)).astype(np.int64)

    def build_histograms(bits: np.ndarray) -> np.ndarray:
        return np.array(
            [
                np.bincount(_compute_bin_indices(bits, part), minlength=_HISTOGRAM_BINS)
                for part in parts
            ]
        )

    n_fingerprints = fingerprints.count()
    coalesced = fingerprints.coalesce(n_fingerprints // _ROWS_PER_BATCH + 1)
    parts = partition_correlated_bits(
        _aggregate_bit_counts(
            coalesced, count_cooccurrences, (FINGERPRINT_BITS, FINGERPRINT_BITS)
        ),
        n_fingerprints,
        number_of_parts(n_fingerprints, distance),
    )
    histograms = _aggregate_bit_counts(
        coalesced, build_histograms, (len(parts), _HISTOGRAM_BINS)
    )
    return ProbePlan(
        parts,
        [
            _build_cost_table(*pair, distance)
            for pair in zip(histograms, parts, strict=True)
        ],
    )


def _build_bucket_index(
    fingerprints: DataFrame, plan: ProbePlan, max_bucket_size: int
) -> DataFrame:
    """Return one row per `bucket` and member fingerprint (`other`). Oversized buckets get one row with null `other`."""
    values = array(
        *[
            col("fingerprint").bitwiseAND(mask)
            for mask in _build_bitmasks(plan.parts).tolist()
        ]
    )
    entries = fingerprints.select(
        posexplode(values).alias("part", "value"), "fingerprint"
    )
    entries = entries.selectExpr(
        "struct(part, value) AS bucket", "fingerprint AS other"
    )
    oversized = (
        entries.groupBy("bucket")
        .count()
        .filter(col("count") > max_bucket_size)
        .select("bucket")
    )
    indexed_entries = salted_join(entries, oversized, "bucket", "other", "left_anti")
    return indexed_entries.unionByName(oversized, allowMissingColumns=True)


def _link_via_midpoints(fingerprints: DataFrame, distance: int) -> DataFrame:
    """Return edges that produce the same connected components as all pairs within `distance`.

    Any two neighbours share a midpoint within floor(distance / 2) of one and ceil(distance / 2) of the other. Each
    fingerprint around a midpoint is linked to the minimum fingerprint within the smaller radius. Window partitions
    are bounded, since few fingerprints can be that close to a single point.
    """

    def generate_midpoints(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for originals, midpoints in _iter_flipped_variants(
                batch["fingerprint"].to_numpy(),
                _build_flip_masks(range(FINGERPRINT_BITS), (distance + 1) // 2),
            ):
                yield pa.record_batch({"fingerprint": originals, "midpoint": midpoints})

    link_candidate = expr(
        f"IF(bit_count(fingerprint ^ midpoint) <= {distance // 2}, fingerprint, NULL)"
    )
    midpoint_pairs = fingerprints.mapInArrow(
        generate_midpoints, "fingerprint bigint, midpoint bigint"
    )
    return midpoint_pairs.select(
        "fingerprint",
        F.min(link_candidate).over(Window.partitionBy("midpoint")).alias("other"),
    )


def find_hamming_edges(
    df: DataFrame, distance: int, max_bucket_size: int = MAX_BUCKET_SIZE
) -> DataFrame:
    """Return (`fingerprint`, `other`) edges between distinct non-null fingerprints at most `distance` bits apart.

    The edges produce the same connected components as the full set of such pairs, but edge count and work stay linear
    even in dense clusters. The result may contain duplicate edges.
    """
    if not 0 <= distance <= MAX_DISTANCE:
        raise ValueError(f"distance must be from 0 to {MAX_DISTANCE}")
    fingerprints = checkpoint(df.select("fingerprint").dropna().distinct())
    plan = plan_probes(fingerprints, distance)
    probes = fingerprints.mapInArrow(
        plan.probes, "part int, value bigint, fingerprint bigint"
    )
    matches = checkpoint(
        probes.selectExpr("struct(part, value) AS bucket", "fingerprint")
        .join(
            never_broadcast(_build_bucket_index(fingerprints, plan, max_bucket_size)),
            "bucket",
        )
        .filter(
            f"other IS NULL OR bit_count(fingerprint ^ other) BETWEEN 1 AND {distance}"
        )
        .select("fingerprint", "other")
    )
    fallback_fingerprints = (
        matches.filter("other IS NULL").select("fingerprint").distinct()
    )
    return matches.union(_link_via_midpoints(fallback_fingerprints, distance)).filter(
        "fingerprint != other"
    )
