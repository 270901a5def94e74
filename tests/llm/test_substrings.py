import random
import re
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from feedgauge.llm import jobs
from feedgauge.llm.recompression import find_window_anchors
from feedgauge.llm.substrings import remove_repeated_passages
from feedgauge.llm.words import combine_hashes, run_start_mask
from tests.llm.corpus import EDGE_CASE_ROWS, documents, generate_text, write_corpus


def tokenize(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def deduplicate_substrings_brute_force(rows, window_size):
    tokenized_docs = [tokenize(text) for _, text in rows]
    windows = [
        [
            tuple(words[start : start + window_size])
            for start in range(len(words) - window_size + 1)
        ]
        for words in tokenized_docs
    ]
    window_counts = Counter(window for doc_windows in windows for window in doc_windows)
    for (doc_id, _), words, doc_windows in zip(
        rows, tokenized_docs, windows, strict=True
    ):
        removed_positions = {
            start + offset
            for start, window in enumerate(doc_windows)
            if window_counts[window] > 1
            for offset in range(window_size)
        }
        yield doc_id, len(words), len(removed_positions), tuple(
            word
            for position, word in enumerate(words)
            if position not in removed_positions
        )


@settings(deadline=None, max_examples=300)
@given(
    *[
        st.lists(st.integers(0, 3), min_size=min_size, max_size=40)
        for min_size in (3, 0, 0, 0)
    ]
)
def test_identical_windows_have_same_anchor_regardless_of_context(
    passage, prefix, separator, suffix
):
    word_hashes = combine_hashes(
        np.array([*prefix, *passage, *separator, *passage, *suffix], np.uint64), 0
    )
    starts = np.array([len(prefix), len(prefix) + len(passage) + len(separator)])
    anchor_hashes, positions = find_window_anchors(word_hashes, starts, len(passage))
    assert anchor_hashes[0] == anchor_hashes[1]
    assert 0 <= positions[0] - starts[0] == positions[1] - starts[1] < len(passage)


def test_anchors_are_sparse_and_unique_for_non_repeating_text():
    anchor_hashes, positions = find_window_anchors(
        combine_hashes(np.arange(20_000, dtype=np.uint64), 0),
        np.arange(20_000 - 34),
        35,
    )
    assert run_start_mask(anchor_hashes).sum() < 20_000 / 5
    assert len(set(anchor_hashes)) == len(
        set(zip(anchor_hashes, positions, strict=True))
    )


@pytest.mark.parametrize("size", [3, 8, 35])
def test_removal_matches_brute_force(spark, size):
    rng = random.Random(size)
    shared_words = generate_text("shared", 200).split()
    rows = [
        *EDGE_CASE_ROWS,
        *[(doc_id, " ".join(rng.choices("ab", k=80))) for doc_id in range(100, 110)],
    ]
    for doc_id in range(60):
        start = rng.randrange(150)
        length = rng.choice([size - 1, size, size + 1, 50])
        rows.append(
            (
                doc_id,
                f"{generate_text(doc_id, rng.randrange(50))}\n{'  '.join(shared_words[start : start + length])} end",
            )
        )
    result = remove_repeated_passages(documents(spark, rows), size).collect()
    actual = Counter(
        (row.doc_id, row.n_words, row.n_removed, tuple(tokenize(row.text)))
        for row in result
    )
    assert actual == Counter(deduplicate_substrings_brute_force(rows, size))
    assert all(
        sum(span.stop - span.start for span in row.removed_spans) == row.n_removed
        for row in result
    )


def test_removal_handles_whitespace_case_and_document_boundaries(spark):
    rows = [
        (1, "Top\n\na b\tc d\nend"),
        (2, "a  b c d"),
        (3, "A b C d"),
        (4, "x a b"),
        (5, "c d y"),
        (6, None),
    ]
    result = (
        remove_repeated_passages(documents(spark, rows, partitions=1), window=4)
        .orderBy("doc_id")
        .collect()
    )
    assert [row.text for row in result] == [
        "Top\n\n\nend",
        "",
        "A b C d",
        "x a b",
        "c d y",
        "",
    ]
    assert [tuple(span) for span in result[0].removed_spans] == [(1, 5)]


def test_text_column_is_shuffled_only_once(spark, tmp_path, capsys):
    result_df = jobs.substring_dedup(spark, write_corpus(tmp_path, EDGE_CASE_ROWS))
    result_df.collect()
    result_df.explain("formatted")
    final_plan, details = capsys.readouterr().out.split("== Initial Plan ==")
    text_exchange_ids = re.findall(r"\((\d+)\) Exchange\nInput .*\btext#", details)
    assert (
        sum(f" Exchange ({node_id})" in final_plan for node_id in text_exchange_ids)
        == 1
    )


def test_rejects_window_below_minimum_size(spark):
    with pytest.raises(ValueError, match="window"):
        remove_repeated_passages(documents(spark, []), window=2)
