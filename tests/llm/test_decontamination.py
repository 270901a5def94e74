import re
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from feedgauge.llm import decontamination
from feedgauge.llm.decontamination import (
    remove_contaminated_spans,
    drop_contaminated,
    find_contamination,
)
from feedgauge.llm.fm_index import FmIndex, build_suffix_array
from tests.llm.corpus import EDGE_CASE_ROWS, to_row_multiset, documents, generate_text

SYMBOL_LISTS = st.lists(st.integers(0, 2), min_size=3, max_size=150)
# Synthetic benchmark items.
QUESTION = generate_text("question", 25, "bb")
BENCHMARK_ITEMS = [
    (2, QUESTION),
    (10, QUESTION),
    (10, "Two words"),
    (3, "again " * 12),
    (4, "x"),
    (None, "straße İstanbul"),
    (5, None),
    (6, "?!"),
    (2, QUESTION),
]
ROWS = [
    *EDGE_CASE_ROWS,
    (
        1,
        f"{generate_text(1)} {QUESTION.replace(' ', ',\n').replace('ein', 'EIN')} {generate_text(2)}",
    ),
    (2, " ".join(QUESTION.split()[3:12])),
    (3, " ".join(QUESTION.split()[12:22])),
    (4, "two-WORDS, two words; two swords"),
    (5, "two"),
    (6, "words"),
]


def make_benchmark_df(spark, items=BENCHMARK_ITEMS):
    return spark.createDataFrame(items, "item_id bigint, text string")


def tokenize(text):
    return re.findall(
        rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower()
    )


def find_contamination_brute_force(text):
    words = tokenize(text)
    hit_positions = set()
    matched_item_ids = set()
    for item_id, item_words in (
        (item_id, tokenize(item_text))
        for item_id, item_text in BENCHMARK_ITEMS
        if tokenize(item_text)
    ):
        ngram_size = min(10, len(item_words))
        ngrams = {
            tuple(item_words[start : start + ngram_size])
            for start in range(len(item_words) - ngram_size + 1)
        }
        for start in (
            start
            for start in range(len(words))
            if tuple(words[start : start + ngram_size]) in ngrams
        ):
            hit_positions.update(range(start, start + ngram_size))
            matched_item_ids.add(item_id)
    return (
        len(words),
        len(hit_positions),
        tuple(sorted(hit_positions)),
        tuple(sorted(map(str, matched_item_ids - {None}))),
    )


@settings(deadline=None)
@given(SYMBOL_LISTS)
def test_suffixes_are_sorted(symbols):
    text = [*symbols, 3]
    assert build_suffix_array(np.array(text)).tolist() == sorted(
        range(len(text)), key=lambda start: text[start:]
    )


@settings(deadline=None, max_examples=300)
@given(SYMBOL_LISTS, st.lists(st.integers(-1, 2), min_size=1, max_size=5))
def test_fm_index_locates_all_occurrences(symbols, pattern):
    index = FmIndex(np.array([*symbols, 3]))
    (first,), (count,) = index.search(
        np.array(pattern), np.array([0]), np.array([len(pattern)])
    )
    expected = [
        start
        for start in range(len(symbols))
        if symbols[start : start + len(pattern)] == pattern
    ]
    assert sorted(index.locate(np.arange(first, first + count))) == expected


@pytest.mark.parametrize(
    ("shard_bytes", "block_bytes"), [(1 << 20, 1 << 20), (500, 1 << 20), (1 << 20, 200)]
)
def test_contamination_matches_brute_force_across_shard_and_block_sizes(
    spark, monkeypatch, shard_bytes, block_bytes
):
    monkeypatch.setattr(decontamination, "SHARD_BYTES", shard_bytes)
    actual = Counter()
    for row in find_contamination(
        documents(spark, ROWS, 1), make_benchmark_df(spark), block_bytes=block_bytes
    ).collect():
        hit_positions = tuple(
            position for span in row.hit_spans for position in range(*span)
        )
        actual[
            row.doc_id, row.n_words, row.n_hit, hit_positions, tuple(row.item_ids)
        ] += 1
    assert actual == Counter(
        (doc_id, *find_contamination_brute_force(text)) for doc_id, text in ROWS
    )


def test_adjacent_matches_are_merged_and_removed_as_one_span(spark):
    contamination_df = find_contamination(
        documents(spark, [(1, "Keep: two words, TWO words. End")]),
        make_benchmark_df(spark),
    )
    assert [tuple(span) for span in contamination_df.first().hit_spans] == [(1, 5)]
    assert remove_contaminated_spans(contamination_df).first().text == "Keep: . End"


def test_drop_contaminated_keeps_exactly_the_clean_rows(spark):
    clean_rows = Counter(
        row for row in ROWS if not find_contamination_brute_force(row[1])[1]
    )
    assert (
        to_row_multiset(
            drop_contaminated(documents(spark, ROWS), make_benchmark_df(spark)),
            "doc_id",
            "text",
        )
        == clean_rows
    )
    assert to_row_multiset(
        drop_contaminated(documents(spark, ROWS), make_benchmark_df(spark, [])),
        "doc_id",
        "text",
    ) == Counter(ROWS)
