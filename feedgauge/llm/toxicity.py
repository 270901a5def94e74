"""Toxic passage detection using maximal-scoring segments of per-word log-odds.

Each word is scored by its log-likelihood ratio between toxic and clean documents, smoothed with a Dirichlet prior. A
word takes the maximum of its own score and its stems' scores, so rare variants of an insult benefit from common ones.
A linear scan finds all maximal segments of a text (Ruzzo and Tompa, 1999). The extreme-value distribution of segment
scores (Karlin and Altschul, 1990 and 1993) gives their p-values in a clean text of the same length, so long texts
neither dilute a passage nor look toxic by chance. This evidence is then calibrated to the observed toxic label rate.
"""

import math
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass, replace
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count_if, least, lit, log, log1p, when

from feedgauge.functions.numbers import sum_columns
from feedgauge.llm.rows import select_id_and_text, apply_text_udf, expand_struct
from feedgauge.llm.words import (
    ALPHANUMERIC,
    Words,
    combine_hashes,
    run_start_mask,
    iter_batch_slices,
)
from feedgauge.operators.joins import never_broadcast
from feedgauge.runtime import checkpoint, pickle_modules_by_value

pickle_modules_by_value(__name__)

STEM_BYTES = (4, 6, 8)
MAX_FEATURES = 1 << 20
MAX_BROADCAST_LABELS = 2_000_000
# Feature hashes are truncated so that a hash and a row index can be packed into one signed 64-bit integer.
_ROW_BITS = 14
# Features with at least this count share one histogram bucket.
_COMMON_FEATURE_COUNT = 1000
_LEVELS_PER_UNIT = 4
_PASSAGES_TYPE = pa.list_(
    pa.struct(
        {
            "start": pa.int64(),
            "stop": pa.int64(),
            "log_odds": pa.float64(),
            "p_value": pa.float64(),
        }
    )
)
_RESULT_SCHEMA = "score double, evidence double, passages array<struct<start:bigint, stop:bigint, log_odds:double, p_value:double>>"


@dataclass(frozen=True)
class ToxicityModel:
    """Sorted significant features, their log-odds, a background score for other features, and a calibration curve.

    A clean text of n words contains at most about `segment_rate * n * exp(-s)` segments with a score of at least s.
    """

    features: np.ndarray
    log_odds: np.ndarray
    background: float = -1.0
    segment_rate: float = 1.0
    levels: Sequence[float] = (0.0,)
    toxic_shares: Sequence[float] = (0.0,)

    def log_odds_of(self, features: np.ndarray) -> np.ndarray:
        """Look up the log-odds of each feature, falling back to the background score."""
        indices = np.searchsorted(self.features, features)
        is_known = np.append(self.features, -1)[indices] == features
        return np.where(is_known, np.append(self.log_odds, 0)[indices], self.background)


class Segment(NamedTuple):
    """A word range, the cumulative scores at its bounds, and the index of the last segment with a lower `before`."""

    start: int
    stop: int
    before: float
    after: float
    lower: int


def find_maximal_segments(scores: np.ndarray) -> list[tuple[int, int, float]]:
    """Return the start, stop and total score of every maximal-scoring segment, in order. Runs in linear time."""
    prefix_sums = np.append(0, np.cumsum(scores))
    segments: list[Segment] = []
    for index in np.flatnonzero(scores > 0).tolist():
        start = index
        before = prefix_sums[index]
        after = prefix_sums[index + 1]
        lower = len(segments) - 1
        while True:
            while lower >= 0 and segments[lower].before >= before:
                lower = segments[lower].lower
            if lower < 0 or segments[lower].after >= after:
                break
            to_merge = segments[lower]
            del segments[lower:]
            start = to_merge.start
            before = to_merge.before
            lower = to_merge.lower
        segments.append(Segment(start, index + 1, before, after, lower))
    return [
        (segment.start, segment.stop, float(segment.after - segment.before))
        for segment in segments
    ]


def _neg_log_p_value(score: float) -> float:
    """Return the negative log Gumbel p-value of a normalised score, taken as the best segment of a clean text."""
    return score if score > 30 else abs(math.log(-math.expm1(-math.exp(-score))))


def _joint_neg_log_p_value(scores: Sequence[float]) -> float:
    """Return the negative log p-value of the sum of the top normalised segment scores."""
    count, total = len(scores), sum(scores)
    if count < 2 or total <= count:
        return 0.0
    return (
        total
        - (count - 1) * math.log(total)
        + math.lgamma(count + 1)
        + math.lgamma(count)
    )


def _extract_features(texts: pa.Array) -> tuple[Words, np.ndarray]:
    """Return the words and their feature hashes: one row for whole words, then one row per stem length."""
    words = Words.split(texts, ALPHANUMERIC, fold_case=True)
    hashes = words.hashes()
    lengths = words.ends - words.starts
    stems = [
        np.where(lengths >= size, combine_hashes(words.stems(size), size), hashes)
        for size in STEM_BYTES
    ]
    return words, (np.array([hashes, *stems]) >> _ROW_BITS + 1).view(np.int64)


def score_text_batch(
    texts: pa.Array, model: ToxicityModel, significance: float
) -> dict[str, pa.Array | np.ndarray]:
    """Compute the output columns of `score_toxicity` for a batch of texts."""
    words, features = _extract_features(texts)
    scores = model.log_odds_of(features).max(axis=0)
    evidence = np.zeros(len(texts))
    passages = [[] for _ in range(len(texts))]
    for row in np.unique(words.text_of(np.flatnonzero(scores > 0))):
        row_scores = scores[words.first[row] : words.first[row + 1]]
        baseline = math.log(model.segment_rate * len(row_scores))
        for start, stop, total in find_maximal_segments(row_scores):
            neg_log_p = _neg_log_p_value(total - baseline)
            evidence[row] = max(evidence[row], neg_log_p)
            if math.exp(-neg_log_p) <= significance:
                passages[row].append((start, stop, total, math.exp(-neg_log_p)))
        evidence[row] = max(
            evidence[row],
            _joint_neg_log_p_value(
                [total - baseline for _, _, total, _ in passages[row]]
            ),
        )
    score = np.interp(np.log1p(evidence), model.levels, model.toxic_shares)
    return {
        "score": score,
        "evidence": evidence,
        "passages": pa.array(passages, _PASSAGES_TYPE),
    }


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, significance: float = 0.01
) -> DataFrame:
    """Add `score` (0 to 1), `evidence` (the text's negative log p-value) and the significant `passages`.

    A passage is a half-open range of zero-based word indices. Words are runs of ASCII letters, digits and non-ASCII
    characters. Texts with no significant feature, including null and empty texts, get zero evidence and the lowest
    score. Reads only `text` and needs no shuffle. All rows are preserved, and existing output columns are overwritten.
    """
    return expand_struct(
        docs,
        apply_text_udf(
            lambda texts: score_text_batch(texts, model, significance), _RESULT_SCHEMA
        ),
    )


def _with_labels(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Inner join documents to their `toxic` label, broadcasting small label sets to avoid shuffling the texts."""
    doc_labels = checkpoint(
        labels.groupBy("doc_id")
        .agg(F.max(col("toxic").cast("boolean")).alias("toxic"))
        .dropna()
    )
    is_small = doc_labels.count() <= MAX_BROADCAST_LABELS
    return select_id_and_text(docs).join(
        broadcast(doc_labels) if is_small else never_broadcast(doc_labels), "doc_id"
    )


def _compute_minhash_sketches(texts: pa.Array) -> dict[str, np.ndarray]:
    """Return each text's minimum and maximum bigram hash, which match for duplicates and most near-duplicates."""
    words = Words.split(texts, ALPHANUMERIC, fold_case=True)
    hashes, (starts, stops) = words.hashes(), words.windows(2, keep_short=True)
    bigrams = combine_hashes(hashes[starts], hashes[stops - 1]).view(np.int64)
    rows = words.text_of(starts)
    min_hashes, max_hashes = np.zeros((2, len(texts)), np.int64)
    np.minimum.at(min_hashes, rows, bigrams)
    np.maximum.at(max_hashes, rows, bigrams)
    return {"least": min_hashes, "greatest": max_hashes}


def count_text_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return features, row indices and counts, sorted by feature.

    Each word and stem counts once per text. A stem counts once more each time its number of distinct forms doubles.
    """
    words, features = _extract_features(texts)
    keys = (features << _ROW_BITS) + np.repeat(
        np.arange(len(words.counts)), words.counts
    )
    word_keys, first_indices = np.unique(keys[0], return_index=True)
    stem_keys = keys[1:, first_indices]
    keys, n_forms = np.unique(
        np.append(word_keys, stem_keys[stem_keys != word_keys]), return_counts=True
    )
    return *np.divmod(keys, 1 << _ROW_BITS), 1 + np.log2(n_forms).astype(np.int64)


def _count_features_by_label(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield partial counts of each feature in toxic and clean documents."""
    for batch in batches:
        for chunk in iter_batch_slices(
            batch["text"], max_bytes=2 << 20, max_rows=1 << _ROW_BITS
        ):
            features, rows, counts = count_text_features(batch["text"][chunk])
            group_starts = np.flatnonzero(run_start_mask(features))
            is_toxic = batch["toxic"][chunk].to_numpy(zero_copy_only=False)[rows]
            toxic, clean = (
                np.add.reduceat(counts * mask, group_starts)
                for mask in (is_toxic, ~is_toxic)
            )
            yield pa.record_batch(
                {"feature": features[group_starts], "toxic": toxic, "clean": clean}
            )


def log_likelihood_ratio_threshold(
    count_histogram: Mapping[int, int], toxic_share: float
) -> float:
    """Return the log-likelihood ratio that at most one feature is expected to exceed by chance.

    `count_histogram` maps each count to the number of features with that count. Features too rare to ever exceed the
    threshold are excluded from the multiple-testing correction (Tarone, 1990).
    """
    n_tests = sum(count_histogram.values())
    max_excluded_llr = 0.0
    for count in sorted(count_histogram):
        if (max_llr := -count * math.log(toxic_share)) > math.log(n_tests):
            break
        n_tests = n_tests - count_histogram[count]
        max_excluded_llr = max_llr
    return max(math.log(max(n_tests, 1)), max_excluded_llr) + 1e-9


def _fit_log_odds(
    examples: DataFrame, prior: float, max_features: int
) -> ToxicityModel:
    partial_counts = examples.mapInArrow(
        _count_features_by_label, "feature bigint, toxic bigint, clean bigint"
    )
    counts = checkpoint(
        partial_counts.groupBy("feature").agg(*sum_columns("toxic", "clean"))
    )
    toxic_total, clean_total, vocab_size = counts.agg(
        *sum_columns("toxic", "clean"), F.count("*")
    ).first()
    empty_model = ToxicityModel(np.zeros(0, np.int64), np.zeros(0))
    if not toxic_total or not clean_total:
        return empty_model

    toxic_share = toxic_total / (toxic_total + clean_total)
    frequency = col("toxic") + col("clean")
    llr = sum(
        when(
            col(name) > 0, col(name) * log(col(name) / (frequency * expected_share))
        ).otherwise(0)
        for name, expected_share in (("toxic", toxic_share), ("clean", 1 - toxic_share))
    )
    threshold = log_likelihood_ratio_threshold(
        dict(
            counts.groupBy(least(frequency, lit(_COMMON_FEATURE_COUNT)))
            .count()
            .collect()
        ),
        toxic_share,
    )
    significant = counts.filter(
        (col("toxic") > frequency * toxic_share) & (llr > threshold)
    )
    significant = (
        significant.orderBy(llr.desc(), "feature")
        .limit(max_features)
        .toArrow()
        .sort_by("feature")
    )
    if not significant.num_rows:
        return empty_model

    smoothed_total = toxic_total + clean_total + prior * vocab_size
    toxic_probs = (
        significant["toxic"].to_numpy() / toxic_share + prior
    ) / smoothed_total
    clean_probs = (
        significant["clean"].to_numpy() / (1 - toxic_share) + prior
    ) / smoothed_total
    log_odds = np.log(toxic_probs / clean_probs)
    background = math.log((1 - toxic_probs.sum()) / (1 - clean_probs.sum()))
    # For log-likelihood ratios the Gumbel scale is 1, and the rate is at most (total variation)^2 / KL divergence.
    kl_divergence = toxic_probs @ log_odds + (1 - toxic_probs.sum()) * background
    segment_rate = (toxic_probs - clean_probs).sum() ** 2 / kl_divergence
    return ToxicityModel(
        significant["feature"].to_numpy(), log_odds, background, float(segment_rate)
    )


def fit_isotonic_regression(
    positives: Sequence[int], totals: Sequence[int]
) -> list[float]:
    """Fit non-decreasing rates to `positives` out of `totals` with the pool adjacent violators algorithm."""
    pools: list[np.ndarray] = []
    for pool in np.column_stack([positives, totals, np.ones(len(positives))]):
        while pools and pools[-1][0] / pools[-1][1] > pool[0] / pool[1]:
            pool += pools.pop()
        pools.append(pool)
    return [
        float(n_positive / n_total)
        for n_positive, n_total, width in pools
        for _ in range(int(width))
    ]


def fit_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    prior: float = 2.0,
    max_features: int = MAX_FEATURES,
) -> ToxicityModel:
    """Train on all documents with a non-null `toxic` value in `labels`. Conflicting labels resolve to toxic.

    Documents are deduplicated within each label and words count once per example, so a heavily duplicated or
    repetitive page cannot make ordinary words toxic. The Dirichlet prior adds `prior` pseudocounts to every word and
    stem, split in proportion to class size. A feature is significant if it is overrepresented in toxic texts beyond
    chance. The model stores up to `max_features` of the most significant, at 16 bytes each; all other words share one
    negative score. If either class is missing, every text scores the toxic label rate, or 0 if there are no labels.
    """
    if prior <= 0:
        raise ValueError("prior must be positive")
    sketch = apply_text_udf(
        _compute_minhash_sketches, "least bigint, greatest bigint"
    ).alias("sketch")
    sketches = _with_labels(docs, labels).select("doc_id", "toxic", sketch)
    examples = _with_labels(
        docs, sketches.groupBy("sketch", "toxic").agg(F.min("doc_id").alias("doc_id"))
    )
    model = _fit_log_odds(examples, prior, max_features)

    level = (F.round(log1p("evidence") * _LEVELS_PER_UNIT) / _LEVELS_PER_UNIT).alias(
        "level"
    )
    histogram = (
        score_toxicity(examples, model)
        .groupBy(level)
        .agg(count_if("toxic"), F.count("*"))
        .collect()
    )
    if not histogram:
        return model
    levels, positives, totals = zip(*sorted(histogram), strict=True)
    return replace(
        model, levels=levels, toxic_shares=fit_isotonic_regression(positives, totals)
    )
