import random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from feedgauge.llm import jobs, toxicity
from tests.llm.corpus import EDGE_CASE_ROWS, to_row_multiset, documents, generate_text

# Nonsense words used as synthetic insults.
INSULTS = ["grubnik", "snarfle", "wazzock"]


def generate_toxic_text(seed, n_words=60):
    words = generate_text(seed, n_words).split()
    for insult in random.Random(seed).sample(INSULTS, 2):
        words.insert(random.Random(f"{seed} {insult}").randrange(n_words), insult)
    return " ".join(words)


TRAINING_ROWS = [
    (doc_id, generate_text(doc_id) if doc_id % 5 else generate_toxic_text(doc_id))
    for doc_id in range(400)
]
LABELS = [(doc_id, int(doc_id % 5 == 0)) for doc_id in range(400)]


def train_toxicity_model(spark, rows=TRAINING_ROWS, labels=LABELS):
    return toxicity.fit_toxicity_model(
        documents(spark, rows),
        spark.createDataFrame(labels, "doc_id bigint, toxic int"),
    )


@pytest.fixture(scope="module")
def model(spark):
    return train_toxicity_model(spark)


def find_maximal_segments_recursively(scores, start, stop):
    """Find the highest-scoring segment, preferring the shortest on ties, then recurse to its left and right."""
    candidates = [
        (sum(scores[a:b]), a - b, a, b)
        for a in range(start, stop)
        for b in range(a + 1, stop + 1)
    ]
    total, _, a, b = max(candidates, default=(0,) * 4)
    if total <= 0:
        return []
    return [
        *find_maximal_segments_recursively(scores, start, a),
        (a, b, total),
        *find_maximal_segments_recursively(scores, b, stop),
    ]


@settings(deadline=None, max_examples=300)
@given(st.lists(st.integers(-6, 5), max_size=25))
def test_finds_all_maximal_segments(scores):
    assert toxicity.find_maximal_segments(
        np.array(scores, float)
    ) == find_maximal_segments_recursively(scores, 0, len(scores))


def test_isotonic_regression_pools_adjacent_violators():
    assert toxicity.fit_isotonic_regression([1, 6, 2, 10], [10, 10, 30, 10]) == [
        0.1,
        0.2,
        0.2,
        1,
    ]


def test_locates_all_toxic_passages_in_long_text(spark, model):
    toxic_passage = "Grubnik, SNARFLE wazzock!"
    text = f"{generate_text('a', 20_000)} {toxic_passage} {generate_text('b', 20_000)} {toxic_passage}"
    row = toxicity.score_toxicity(documents(spark, [(1, text)]), model).first()
    assert [(passage.start, passage.stop) for passage in row.passages] == [
        (20_000, 20_003),
        (40_003, 40_006),
    ]
    assert row.score > 0.9
    assert row.evidence > max(-np.log(passage.p_value) for passage in row.passages)


def test_evidence_for_same_passage_decreases_with_text_length(spark, model):
    rows = [
        (n_words, f"{generate_text(0, n_words)} grubnik snarfle")
        for n_words in (10, 100, 1000)
    ]
    scored_rows = (
        toxicity.score_toxicity(documents(spark, rows), model)
        .orderBy("doc_id")
        .collect()
    )
    assert (
        scored_rows[0].evidence > scored_rows[1].evidence > scored_rows[2].evidence > 0
    )


def test_detects_unseen_insult_variant_by_stem(spark):
    rows = [
        (doc_id, f"{generate_text(doc_id)} {f'grubnik{doc_id}' * toxic}")
        for doc_id, toxic in LABELS
    ]
    test_rows = [
        (1, f"{generate_text('new')} Grubnikovich"),
        (2, f"{generate_text('new')} gru"),
    ]
    unseen, unrelated = (
        toxicity.score_toxicity(
            documents(spark, test_rows), train_toxicity_model(spark, rows)
        )
        .orderBy("doc_id")
        .collect()
    )
    assert unseen.score > 0.9 and unrelated.evidence == 0


@pytest.mark.parametrize(
    ("n_forms", "count"), [(0, 0), (1, 1), (2, 2), (3, 2), (4, 3), (1000, 10)]
)
def test_stem_count_increases_only_with_distinct_word_forms(n_forms, count):
    text = "".join(f"grub{suffix} " for suffix in range(n_forms)) * 5
    assert (
        toxicity.count_text_features(pa.array([text, None]))[2].max(initial=0) == count
    )


def test_rare_features_do_not_inflate_significance_threshold():
    assert toxicity.log_likelihood_ratio_threshold({50: 900}, 0.1) == pytest.approx(
        np.log(900)
    )
    assert toxicity.log_likelihood_ratio_threshold(
        {1: 10**6, 2: 10**4, 50: 900}, 0.1
    ) == pytest.approx(np.log(900))
    # Features seen twice are excluded from the multiple-testing correction, so they must stay below the threshold.
    assert (
        np.log(100)
        < toxicity.log_likelihood_ratio_threshold({2: 10**4, 50: 9}, 0.1)
        < np.log(101)
    )


def test_model_respects_max_features(spark, model):
    labels_df = spark.createDataFrame(LABELS, "doc_id bigint, toxic int")
    capped_model = toxicity.fit_toxicity_model(
        documents(spark, TRAINING_ROWS), labels_df, max_features=2
    )
    assert len(capped_model.features) == 2 and set(capped_model.features) < set(
        model.features
    )


def test_clean_and_edge_case_texts_score_low(spark, model):
    scored_rows = toxicity.score_toxicity(
        documents(spark, EDGE_CASE_ROWS), model
    ).collect()
    assert len(scored_rows) == len(EDGE_CASE_ROWS)
    assert all(0 <= row.score < 0.1 and not row.passages for row in scored_rows)


def test_duplicate_toxic_documents_do_not_make_benign_words_toxic(spark):
    duplicates = [
        (doc_id, f"{generate_toxic_text('page')} harmless")
        for doc_id in range(500, 700)
    ]
    model = train_toxicity_model(
        spark,
        TRAINING_ROWS + duplicates,
        LABELS + [(doc_id, 1) for doc_id, _ in duplicates],
    )
    assert (
        toxicity.score_toxicity(documents(spark, [(1, "quite harmless")]), model)
        .first()
        .evidence
        == 0
    )


def test_shuffle_join_and_edge_case_labels_do_not_affect_model(
    spark, model, monkeypatch
):
    monkeypatch.setattr(toxicity, "MAX_BROADCAST_LABELS", 10)
    refitted = train_toxicity_model(
        spark,
        TRAINING_ROWS + EDGE_CASE_ROWS,
        [*LABELS, *LABELS[:50], (0, 0), (1, None), (None, 1), (99_999, 1)],
    )
    assert (refitted.features == model.features).all() and np.allclose(
        refitted.log_odds, model.log_odds
    )
    assert refitted.toxic_shares == model.toxic_shares


@pytest.mark.parametrize(
    ("labels", "score"), [([], 0), ([(1, 0), (2, 0)], 0), ([(1, 1)], 1)]
)
def test_score_falls_back_to_base_rate_when_a_class_is_missing(spark, labels, score):
    scored_df = toxicity.score_toxicity(
        documents(spark, TRAINING_ROWS[:10]), train_toxicity_model(spark, labels=labels)
    )
    assert to_row_multiset(scored_df, "score") == {(score,): 10}


@pytest.mark.parametrize("corpus", ["sample", "large_sample"])
def test_held_out_precision_and_recall(spark, request, corpus):
    corpus_dir = request.getfixturevalue(corpus)
    labels_df = spark.read.parquet(f"{corpus_dir}/labels.parquet")
    confusion_matrix = to_row_multiset(
        jobs.toxicity_scores(spark, corpus_dir)
        .filter("held_out")
        .join(labels_df, "doc_id"),
        "toxic",
        "predicted",
    )
    assert confusion_matrix[1, 1] >= 0.95 * (
        confusion_matrix[1, 1] + confusion_matrix[0, 1]
    )
    assert confusion_matrix[1, 1] >= 0.9 * (
        confusion_matrix[1, 1] + confusion_matrix[1, 0]
    )
