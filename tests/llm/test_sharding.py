from collections import Counter

import pytest
import xxhash

from feedgauge.llm import jobs
from feedgauge.llm.sharding import (
    TABLE_SIZE,
    assign_shards,
    build_lookup_table,
    write_shards,
)
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    to_row_multiset,
    documents,
    get_physical_plan,
)


@pytest.mark.parametrize(
    ("shards", "size"), [(1, 2), (7, 7), (10, 101), (64, TABLE_SIZE)]
)
def test_lookup_table_distributes_all_slots_evenly(shards, size):
    slots_per_shard = Counter(build_lookup_table(shards, size))
    assert sorted(slots_per_shard) == list(range(shards))
    assert (
        slots_per_shard.total() == size
        and max(slots_per_shard.values()) - min(slots_per_shard.values()) <= 1
    )


def test_adding_shard_reassigns_few_slots_between_existing_shards():
    reassignments = [
        new
        for old, new in zip(build_lookup_table(64), build_lookup_table(65), strict=True)
        if old != new
    ]
    assert reassignments.count(64) == TABLE_SIZE // 65
    assert len(reassignments) < 2 * TABLE_SIZE / 65


@pytest.mark.parametrize(
    ("shards", "size"), [(4, 100), (4, 49), (1, 1), (0, 7), (8, 7)]
)
def test_rejects_invalid_shard_count_or_table_size(shards, size):
    with pytest.raises(ValueError):
        build_lookup_table(shards, size)


def test_shard_assignment_matches_lookup_table(spark):
    def compute_slot(doc_id):
        digest = xxhash.xxh64_digest(doc_id.to_bytes(8, "little", signed=True), 42)
        return int.from_bytes(digest, signed=True) % 101

    lookup_table = build_lookup_table(5, 101)
    sharded_df = assign_shards(spark.range(-500, 500).toDF("doc_id"), 5, table_size=101)
    assert to_row_multiset(sharded_df, "doc_id", "shard") == Counter(
        (doc_id, lookup_table[compute_slot(doc_id)]) for doc_id in range(-500, 500)
    )


def test_written_shards_contain_each_row_exactly_once(spark, tmp_path):
    sharded_df = assign_shards(documents(spark, EDGE_CASE_ROWS), 4)
    written_df = write_shards(sharded_df, str(tmp_path / "shards"))
    assert to_row_multiset(written_df, "doc_id", "text") == Counter(EDGE_CASE_ROWS)
    assert to_row_multiset(written_df, "doc_id", "shard") == to_row_multiset(
        sharded_df, "doc_id", "shard"
    )
    assert {path.name for path in tmp_path.glob("shards/shard=*")} == {
        f"shard={shard}" for shard in range(4)
    }


def test_shard_assignment_avoids_python_udfs_and_shuffles(spark, sample):
    plan = get_physical_plan(assign_shards(jobs.read_documents(spark, sample), 8))
    assert "BroadcastHashJoin" in plan
    assert not any(
        node in plan
        for node in (
            "Python",
            "Arrow",
            "Pandas",
            "ExistingRDD",
            "Exchange hashpartitioning",
        )
    )
