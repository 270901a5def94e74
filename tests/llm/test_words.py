import re

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from feedgauge.llm.words import NON_SPACE, Words, iter_batch_slices

TEXTS = st.lists(
    st.none() | st.text("aBé漢 \t\n\x0b\u00a0\x00", max_size=25), min_size=1, max_size=6
)


def words_of(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


@settings(deadline=None)
@given(TEXTS, st.integers(1, 4), st.booleans())
def test_phrases_match_ngrams_of_each_text(texts, ngram_size, keep_short):
    words = Words.split(pa.array(["skipped", *texts], pa.string())[1:], NON_SPACE)
    expected = []
    for tokens in map(words_of, texts):
        starts = range(len(tokens) - ngram_size + 1) or range(
            keep_short and bool(tokens)
        )
        expected += [
            " ".join(tokens[start : start + ngram_size]).encode() for start in starts
        ]
    assert list(words.phrases(*words.windows(ngram_size, keep_short))) == expected
    assert list(words.counts) == [len(words_of(text)) for text in texts]


@settings(deadline=None)
@given(TEXTS, st.randoms())
def test_cut_out_removes_masked_words_and_spans_locate_them(texts, rng):
    array = pa.array(texts, pa.string())
    words = Words.split(array, NON_SPACE)
    mask = np.array([rng.random() < 0.5 for _ in range(len(words))], bool)
    results = zip(
        words.cut_out(array, mask).to_pylist(),
        words.spans(mask).to_pylist(),
        strict=True,
    )
    for text, row_mask, (remaining_text, spans) in zip(
        texts, np.split(mask, words.first[1:-1]), results, strict=True
    ):
        assert words_of(remaining_text) == [
            word
            for word, masked in zip(words_of(text), row_mask, strict=True)
            if not masked
        ]
        assert [
            index for span in spans for index in range(span["start"], span["stop"])
        ] == list(np.flatnonzero(row_mask))
        assert row_mask.any() or remaining_text == (text or "")


@settings(deadline=None)
@given(TEXTS, st.integers(1, 8))
def test_stems_are_word_byte_prefixes(texts, prefix_bytes):
    expected = [
        int.from_bytes(word.encode()[:prefix_bytes], "little")
        for text in texts
        for word in words_of(text)
    ]
    assert (
        Words.split(pa.array(texts, pa.string()), NON_SPACE)
        .stems(prefix_bytes)
        .tolist()
        == expected
    )


def test_batch_slices_cover_all_rows_within_byte_and_row_limits():
    texts = pa.array(["a" * 4, None, "b" * 6, "c" * 50, "", "", "", "d"])
    assert [(batch.start, batch.stop) for batch in iter_batch_slices(texts, 10, 3)] == [
        (0, 3),
        (3, 4),
        (4, 7),
        (7, 8),
    ]
