import re
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from feedgauge.llm import jobs, language
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    SYLLABLES,
    to_row_multiset,
    documents,
    get_physical_plan,
    generate_text,
    write_corpus,
)

LABELLED_ROWS = [
    (doc_id, generate_text(doc_id, 40, lang), lang)
    for doc_id, lang in enumerate(list(SYLLABLES) * 20)
]


@pytest.fixture(scope="module")
def profiles(spark):
    return language.fit_language_profiles(documents(spark, LABELLED_ROWS))


def pack_trigram(trigram):
    return sum(
        ord(char) << shift for char, shift in zip(trigram, (42, 21, 0), strict=True)
    )


def test_profile_is_weighted_sum_of_trigram_vectors():
    texts = ["Kalo, KALO... über 12 kalo", "Жаро!", ""]
    text_profiles = language.bundle_trigram_vectors(
        *language.count_trigrams(pa.array(texts), np.arange(3)), 3, 128, seed=5
    )
    for text, profile in zip(texts, text_profiles, strict=True):
        normalized = re.sub(r"[\W\d]+", " ", f" {text.lower()} ")
        expected = np.zeros(128)
        for trigram, count in Counter(
            normalized[start : start + 3] for start in range(len(normalized) - 2)
        ).items():
            signs = 1 - 2.0 * np.unpackbits(
                language.encode_trigrams(np.array([pack_trigram(trigram)]), 128, seed=5)
            )
            expected += round(4 * count**0.5) * signs
        assert (profile == expected).all()


def test_reordered_trigrams_have_nearly_orthogonal_vectors():
    trigrams = np.array(
        [pack_trigram(letters) for letters in ("abc", "acb", "cba", "abd", "aaa")]
    )
    signs = 1 - 2.0 * np.unpackbits(
        language.encode_trigrams(trigrams, 4096, seed=0), axis=1
    )
    assert np.abs(signs @ signs.T / 4096 - np.eye(5)).max() < 0.06


def test_identifies_language_of_unseen_texts_regardless_of_label(spark, profiles):
    rows = [
        (doc_id, generate_text(-doc_id, 8, lang), "wrong", lang)
        for doc_id, lang in enumerate(list(SYLLABLES) * 10, 1)
    ]
    predictions = language.identify_languages(
        documents(spark, rows), profiles
    ).collect()
    assert all(
        row.lang_pred == row.source and 0.3 < row.score <= 1 for row in predictions
    )


def test_language_is_undetermined_iff_text_has_no_letters(spark, profiles):
    for row in language.identify_languages(
        documents(spark, EDGE_CASE_ROWS), profiles
    ).collect():
        has_letter = any(map(str.isalpha, row.text or ""))
        assert row.lang_pred in (SYLLABLES if has_letter else ["und"])
        assert 0 <= row.score <= has_letter


def test_profiles_do_not_depend_on_partitioning_or_on_unlabelled_rows(spark, profiles):
    refitted = language.fit_language_profiles(
        documents(spark, [*reversed(LABELLED_ROWS), *EDGE_CASE_ROWS], partitions=7)
    )
    assert refitted.languages == ("aa", "bb", "cc")
    assert (refitted.prototypes == profiles.prototypes).all()


def test_breaks_ties_alphabetically_by_language(spark):
    docs = documents(spark, [(1, "same words", "zz"), (2, "same words", "yy")])
    assert to_row_multiset(
        language.identify_languages(docs, language.fit_language_profiles(docs)),
        "lang_pred",
        "score",
    ) == {("yy", 1): 2}


def test_filter_rejects_unknown_scripts_and_texts_without_letters(spark, profiles):
    docs = documents(
        spark,
        [
            (1, generate_text("new")),
            (2, "αβγ δεζ ηθι κλμ νξο πρσ"),
            (3, "42"),
            (4, None),
        ],
    )
    filtered_df = language.filter_by_language_score(docs, profiles)
    assert get_physical_plan(filtered_df).count("ArrowEvalPython") == 1
    assert to_row_multiset(filtered_df, "doc_id") == {(1,): 1}
    assert to_row_multiset(
        language.filter_by_language_score(docs, language.fit_language_profiles(docs)),
        "doc_id",
    ) == {(1,): 1, (2,): 1}


def test_held_out_labels_do_not_leak_into_training(spark, tmp_path):
    def is_held_out(doc_id):
        return zlib.crc32(str(doc_id).encode()) % 4 == 2

    rows = [
        (doc_id, text, "leaked" if is_held_out(doc_id) else lang)
        for doc_id, text, lang in LABELLED_ROWS
    ]
    predictions = to_row_multiset(
        jobs.language_id(spark, write_corpus(tmp_path, rows)),
        "doc_id",
        "held_out",
        "lang_pred",
    )
    assert predictions == Counter(
        (doc_id, is_held_out(doc_id), lang) for doc_id, _, lang in LABELLED_ROWS
    )


def test_held_out_accuracy_on_sample(spark, sample):
    held_out_df = (
        jobs.language_id(spark, sample)
        .filter("held_out")
        .join(jobs.read_documents(spark, sample), "doc_id")
    )
    assert held_out_df.selectExpr("avg(int(lang = lang_pred))").first()[0] >= 0.99
