import random
from collections import Counter
from itertools import accumulate, groupby

import pytest

from feedgauge.llm.packing import (
    pack_best_fit,
    build_packed_sequences,
    plan_sequence_packing,
    compute_sequence_costs,
)
from feedgauge.llm.tokens import count_tokens, encode_documents
from tests.llm.corpus import EDGE_CASE_ROWS, to_row_multiset, documents

COSTS = {4: 6, 10: 11, 20: 30}
ENCODED_SCHEMA = "doc_id bigint, input_ids array<int>"


def make_token_counts_df(spark, rows, partitions=3):
    return spark.createDataFrame(rows, "doc_id bigint, n_tokens bigint").repartition(
        partitions
    )


def test_best_fit_matches_worked_example():
    # Size 15 needs the largest bin, 7 opens the bin with the lowest cost per token, and each 3 is placed by best fit.
    bins, offsets, capacities = pack_best_fit([15, 7, 3, 3, 3], COSTS)
    assert list(zip(bins, offsets, strict=True)) == [
        (0, 0),
        (1, 0),
        (1, 7),
        (0, 15),
        (2, 0),
    ]
    assert capacities == [20, 10, 4]


def test_mixed_sequence_lengths_cost_less_than_fixed_max_length():
    rng = random.Random(0)
    costs = compute_sequence_costs()
    sizes = sorted(
        (min(8192, int(rng.lognormvariate(6.5, 1)) + 1) for _ in range(3000)),
        reverse=True,
    )
    mixed_capacities, fixed_capacities = (
        pack_best_fit(sizes, bin_costs)[2] for bin_costs in (costs, {8192: costs[8192]})
    )
    assert sum(map(costs.get, mixed_capacities)) < 0.95 * sum(
        map(costs.get, fixed_capacities)
    )
    assert sum(sizes) > 0.99 * sum(mixed_capacities)


def test_plan_assigns_each_token_once_with_minimal_bin_capacities(spark):
    rng = random.Random(1)
    rows = [(doc_id, rng.randint(1, 25)) for doc_id in range(500)]
    rows += [
        (None, 7),
        (None, 7),
        (600, None),
        (601, 0),
        (602, -3),
        (603, 1234),
        (604, 40),
        *[(605, 3)] * 2500,
    ]
    plan_df = plan_sequence_packing(
        make_token_counts_df(spark, rows), COSTS, pieces_per_group=200
    )
    pieces = plan_df.orderBy("bin_id", "bin_offset").collect()

    assigned_tokens = Counter(
        (row.doc_id, row.token_start + offset)
        for row in pieces
        for offset in range(row.n_tokens)
    )
    assert assigned_tokens == Counter(
        (doc_id, position) for doc_id, size in rows for position in range(size or 0)
    )
    assert all(row.token_start % 20 == 0 for row in pieces)
    assert len({(row.doc_id, row.copy_no, row.token_start) for row in pieces}) == len(
        pieces
    )
    for _, group in groupby(pieces, lambda row: row.bin_id):
        bin_pieces = list(group)
        *offsets, used_capacity = accumulate(
            (row.n_tokens for row in bin_pieces), initial=0
        )
        assert [row.bin_offset for row in bin_pieces] == offsets
        assert {row.bin_capacity for row in bin_pieces} == {
            min(size for size in COSTS if size >= used_capacity)
        }

    reordered_plan_df = plan_sequence_packing(
        make_token_counts_df(spark, rows[::-1], partitions=5),
        COSTS,
        pieces_per_group=200,
    )
    assert to_row_multiset(reordered_plan_df, "*") == to_row_multiset(plan_df, "*")


def test_plan_distinguishes_documents_with_duplicate_ids(spark):
    plan_df = plan_sequence_packing(
        make_token_counts_df(spark, [(1, 25), (1, 30), (1, 30)]), COSTS
    )
    expected = [
        (length, copy_no, start)
        for length, copy_no in [(25, 0), (30, 0), (30, 1)]
        for start in (0, 20)
    ]
    assert to_row_multiset(plan_df, "doc_length", "copy_no", "token_start") == Counter(
        expected
    )


@pytest.mark.parametrize("costs", [{}, {0: 1}])
def test_rejects_missing_or_non_positive_sequence_lengths(spark, costs):
    with pytest.raises(ValueError, match="lengths"):
        plan_sequence_packing(make_token_counts_df(spark, []), costs)


def test_packed_sequences_preserve_all_document_pieces(spark):
    rng = random.Random(2)
    rows = [
        (doc_id, rng.choices(range(99), k=rng.randint(1, 45))) for doc_id in range(200)
    ]
    rows += [
        (None, [1, 2]),
        (None, [3, 4]),
        (7, [5]),
        (300, None),
        (301, []),
        (302, list(range(999))),
    ]
    rows += [(303, [6, 7, 8])] * 150
    encoded_df = spark.createDataFrame(rows, ENCODED_SCHEMA).selectExpr(
        "*", "1 AS ids", "2 AS row_no", "3 AS bin_id"
    )
    actual = Counter()
    for sequence in build_packed_sequences(
        encoded_df, COSTS, pad_id=-1, pieces_per_group=100
    ).collect():
        *offsets, used_capacity = accumulate(
            (piece.n_tokens for piece in sequence.pieces), initial=0
        )
        assert [
            piece.bin_offset for piece in sequence.pieces
        ] == offsets and used_capacity == sequence.n_tokens
        assert (
            len(sequence.input_ids)
            == sequence.bin_capacity
            == min(size for size in COSTS if size >= used_capacity)
        )
        assert set(sequence.input_ids[used_capacity:]) <= {-1}
        for offset, size, doc_id, start in sequence.pieces:
            actual[doc_id, start, *sequence.input_ids[offset : offset + size]] += 1
    expected = [
        (doc_id, start, *ids[start : start + 20])
        for doc_id, ids in rows
        for start in range(0, len(ids or []), 20)
    ]
    assert actual == Counter(expected)


def test_packing_preserves_token_counts_for_edge_case_rows(spark):
    docs = documents(spark, EDGE_CASE_ROWS)
    pieces_df = build_packed_sequences(encode_documents(docs)).selectExpr(
        "inline(pieces)"
    )
    actual_df, expected_df = (
        df.groupBy("doc_id").sum("n_tokens") for df in (pieces_df, count_tokens(docs))
    )
    assert to_row_multiset(actual_df, "*") == to_row_multiset(expected_df, "*")


def test_empty_input_produces_no_sequences(spark):
    packed_df = build_packed_sequences(spark.createDataFrame([], ENCODED_SCHEMA))
    assert packed_df.isEmpty() and packed_df.columns == [
        "bin_id",
        "bin_capacity",
        "n_tokens",
        "input_ids",
        "pieces",
    ]
