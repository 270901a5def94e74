import itertools
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
import xxhash

from feedgauge.llm import hamming, jobs, simhash
from feedgauge.llm.components import connected_components
from tests.llm.corpus import EDGE_CASE_ROWS, to_row_multiset, documents, generate_text


def compute_simhash(text):
    words = (text or "").encode().lower().split()
    shingles = [
        b" ".join(words[start : start + 3])
        for start in range(max(len(words) - 2, bool(words)))
    ]
    hashes = np.array(
        [xxhash.xxh64_intdigest(shingle, 42) for shingle in shingles], np.uint64
    )
    return sum(
        1 << bit for bit in range(64) if 2 * ((hashes >> bit) & 1).sum() > len(hashes)
    )


def find_connected_components(nodes, edges):
    """Map each node to the smallest node in its connected component."""
    components = {node: {node} for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            merged = components[a] | components[b]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}


def hamming_distance(a, b):
    return ((a ^ b) % 2**64).bit_count()


def cluster_by_hamming_distance(fingerprints, max_distance):
    return find_connected_components(
        fingerprints,
        [
            pair
            for pair in itertools.combinations(set(fingerprints), 2)
            if hamming_distance(*pair) <= max_distance
        ],
    )


def compute_expected_rows(rows):
    fingerprints = [compute_simhash(text) for _, text in rows]
    cluster_roots = cluster_by_hamming_distance(fingerprints, 2)
    doc_ids_by_root = {}
    for (doc_id, _), fingerprint in zip(rows, fingerprints, strict=True):
        doc_ids_by_root.setdefault(cluster_roots[fingerprint], set()).add(doc_id)
    min_doc_ids = {
        root: min(doc_ids - {None}, default=None)
        for root, doc_ids in doc_ids_by_root.items()
    }
    return Counter(
        (row[0], f"{fingerprint:016x}", min_doc_ids[cluster_roots[fingerprint]])
        for row, fingerprint in zip(rows, fingerprints, strict=True)
    )


def generate_clustered_fingerprints(seed):
    """Generate a mix of uniform random fingerprints, random walks, a dense cluster and values sharing 32 high bits."""
    rng = random.Random(seed)
    fingerprints = [rng.getrandbits(64) for _ in range(100)] + [
        rng.getrandbits(32) for _ in range(150)
    ]
    for _ in range(300):
        origin = fingerprints[0] if rng.random() < 0.5 else rng.choice(fingerprints)
        fingerprints.append(
            origin ^ sum(1 << bit for bit in rng.sample(range(64), rng.randint(1, 4)))
        )
    return np.array(fingerprints, np.uint64).view(np.int64)


@pytest.mark.parametrize(
    ("bits", "parts", "max_bucket"),
    [(2, 3, 10_000), (2, 3, 4), (2, 2, 4), (2, 1, 4), (3, 4, 4), (1, 2, 0), (0, 1, 4)],
)
def test_hamming_edges_produce_same_components_as_brute_force(
    spark, monkeypatch, bits, parts, max_bucket
):
    monkeypatch.setattr(hamming, "number_of_parts", lambda *_: parts)
    fingerprints = generate_clustered_fingerprints(bits + parts)
    edges = hamming.find_hamming_edges(
        spark.createDataFrame(pa.table({"fingerprint": fingerprints})), bits, max_bucket
    ).collect()
    assert all(1 <= hamming_distance(*edge) <= bits for edge in edges)
    assert find_connected_components(
        fingerprints.tolist(), edges
    ) == cluster_by_hamming_distance(fingerprints.tolist(), bits)


def test_thresholds_minimize_cost_under_pigeonhole_constraint():
    costs = np.random.default_rng(0).exponential(size=(3, 50, 5)).cumsum(axis=2)
    valid_allocations = [
        allocation
        for allocation in itertools.product(range(-1, 4), repeat=3)
        if sum(allocation) == 3 - 3 + 1
    ]
    for row, thresholds in enumerate(hamming.allocate_thresholds(costs).T):
        assert tuple(thresholds) == min(
            valid_allocations,
            key=lambda allocation: costs[range(3), row, np.add(allocation, 1)].sum(),
        )


def test_probe_plan_groups_correlated_bits_into_unprobed_part(spark):
    rng = np.random.default_rng(1)
    correlated_mask = sum(1 << bit for bit in range(0, 63, 3))
    fingerprints = (
        rng.integers(-(2**63), 2**63, 5000) & ~correlated_mask
    ) | rng.choice([0, correlated_mask], 5000)
    batch = pa.record_batch({"fingerprint": fingerprints})
    plan = hamming.plan_probes(spark.createDataFrame(pa.table(batch)), distance=2)
    assert plan.parts[0] == list(range(0, 63, 3))
    assert sorted(itertools.chain(*plan.parts)) == list(range(64))
    assert set(pa.Table.from_batches(plan.probes([batch]))["part"].to_pylist()) == {
        1,
        2,
    }


def test_part_count_decreases_as_corpus_grows():
    assert [
        hamming.number_of_parts(corpus_size, 2)
        for corpus_size in (0, 10**6, 3 * 10**10)
    ] == [3, 3, 2]


def test_connected_components_handles_long_chains_and_hubs_with_small_blocks(spark):
    nodes = random.Random(0).sample(range(-1000, 1000), 300)
    edges = [
        *itertools.pairwise(nodes[:120]),
        *[(nodes[120], leaf) for leaf in nodes[120:]],
        (nodes[1], nodes[0]),
    ]
    components_df = connected_components(
        spark.createDataFrame(edges, "a bigint, b bigint"), links_per_block=40
    )
    assert sorted(map(tuple, components_df.collect())) == sorted(
        (a, b) for a, b in find_connected_components(nodes, edges).items() if a != b
    )


def make_near_duplicates():
    original = generate_text("original", 800).split()
    return [
        (doc_id, " ".join([*original[: 20 * doc_id], "EDIT", *original[20 * doc_id :]]))
        for doc_id in range(40)
    ]


def test_clustering_matches_brute_force_on_edge_case_rows(spark):
    rows = [*EDGE_CASE_ROWS, *make_near_duplicates()]
    assert to_row_multiset(
        simhash.cluster_near_duplicates(documents(spark, rows)), "*"
    ) == compute_expected_rows(rows)


def test_deduplication_keeps_exactly_one_row_per_cluster(spark):
    rows = [*EDGE_CASE_ROWS, *make_near_duplicates()]
    cluster_roots = cluster_by_hamming_distance(
        [compute_simhash(text) for _, text in rows], 2
    )
    deduplicated_rows = simhash.drop_near_duplicates(documents(spark, rows)).collect()
    assert sorted(
        cluster_roots[compute_simhash(row.text)] for row in deduplicated_rows
    ) == sorted(set(cluster_roots.values()))
    assert {row.doc_id for row in deduplicated_rows} == {
        component_id for _, _, component_id in compute_expected_rows(rows)
    }
    assert len(deduplicated_rows) < len(rows) - 30


def test_job_matches_brute_force_on_sample(spark, sample):
    rows = jobs.read_documents(spark, sample).select("doc_id", "text").collect()
    assert to_row_multiset(
        jobs.simhash_near_dedup(spark, sample), "*"
    ) == compute_expected_rows(rows)
