"""Language identification with hyperdimensional profiles (Joshi, Halseth and Kanerva, 2016).

Each letter maps to a random bipolar vector. A trigram is encoded by rotating each letter vector by its position and
binding them with element-wise multiplication. A profile bundles (sums) trigram vectors, weighted by the square root of
their counts so that frequent words do not dominate. A text is assigned the language with the highest cosine similarity.
"""

import hashlib
import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, posexplode, sort_array, struct

from feedgauge.llm.rows import apply_text_udf, expand_struct
from feedgauge.llm.words import concat_texts, run_start_mask, iter_batch_slices
from feedgauge.runtime import pickle_modules_by_value

pickle_modules_by_value(__name__)

UNDETERMINED = "und"
MAX_LANGUAGES = 2000
CHANCE_Z_THRESHOLD = 3
_WORD_SEPARATOR = ord(" ")
_TEXTS_PER_SLICE = 64
_LETTER_BITS = 21


@dataclass(frozen=True)
class LanguageProfiles:
    """One L2-normalised prototype vector per language, in the order of `languages`."""

    languages: tuple[str, ...]
    prototypes: np.ndarray
    seed: int

    @property
    def dimensions(self) -> int:
        """Dimensionality of the prototype vectors."""
        return self.prototypes.shape[1]

    @property
    def chance_level(self) -> float:
        """Cosine similarity that a text is unlikely to exceed if it shares no trigrams with a language."""
        return CHANCE_Z_THRESHOLD / math.sqrt(self.dimensions)


def count_trigrams(
    texts: pa.Array, groups: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return (trigrams, groups, counts), sorted by trigram, for up to 256 groups of texts.

    Letters are lowercased, and each word boundary becomes a single separator that replaces any non-letters. Each
    trigram is three code points packed into one integer.
    """
    data, offsets = concat_texts(texts)
    decoded = [
        f" {data[start:stop].decode(errors='replace')} "
        for start, stop in pairwise(offsets)
    ]
    code_points = np.frombuffer("".join(decoded).encode("utf-32-le"), np.uint32)
    row_ids = np.repeat(
        np.arange(len(decoded), dtype=np.int32), [len(text) for text in decoded]
    )

    unique_code_points = np.flatnonzero(np.bincount(code_points))
    letters = [
        ord(char.lower()[0]) if char.isalpha() else _WORD_SEPARATOR
        for char in map(chr, unique_code_points)
    ]
    codes = np.zeros(unique_code_points[-1] + 1, np.int64)
    alphabet, codes[unique_code_points] = np.unique(letters, return_inverse=True)
    codes = codes[code_points]
    keep_mask = (codes > 0) | run_start_mask(codes, row_ids)
    codes = codes[keep_mask]
    row_ids = row_ids[keep_mask]

    radix = len(alphabet)
    keys = (((codes[:-2] * radix + codes[1:-1]) * radix + codes[2:]) << 8) + groups[
        row_ids[:-2]
    ]
    keys, counts = np.unique(keys[row_ids[:-2] == row_ids[2:]], return_counts=True)
    first, second, third = (
        alphabet[index] for index in np.unravel_index(keys >> 8, (radix,) * 3)
    )
    return (
        (((first << _LETTER_BITS) | second) << _LETTER_BITS) | third,
        keys & 255,
        counts,
    )


def encode_trigrams(trigrams: np.ndarray, dimensions: int, seed: int) -> np.ndarray:
    """Encode trigrams as bit-packed bipolar vectors. A set bit represents -1, so multiplication is XOR."""
    code_points = (trigrams >> _LETTER_BITS * np.arange(3)[:, None]) & (
        (1 << _LETTER_BITS) - 1
    )
    alphabet, letter_ids = np.unique(code_points, return_inverse=True)
    random_bytes = b"".join(
        hashlib.shake_128(b"%d:%d" % (seed, code_point)).digest(dimensions // 8)
        for code_point in alphabet
    )
    vectors = np.frombuffer(random_bytes, np.uint8).reshape(-1, dimensions // 8)
    third, second, first = (
        np.roll(vectors, position, axis=1)[letter_ids[position]]
        for position in range(3)
    )
    return first ^ second ^ third


def bundle_trigram_vectors(
    trigrams: np.ndarray,
    groups: np.ndarray,
    counts: np.ndarray,
    n_groups: int,
    dimensions: int,
    seed: int,
) -> np.ndarray:
    """Build one profile per group from counts sorted by trigram. Weights are rounded to integers so sums are exact.

    Vectors with the same group and weight are summed as uint8, in runs of at most 255 to avoid overflow.
    """
    is_new_trigram = run_start_mask(trigrams)
    weights = np.rint(4 * np.sqrt(counts))
    vectors = encode_trigrams(trigrams[is_new_trigram], dimensions, seed)
    order = np.lexsort((weights, groups))
    vector_ids = (np.cumsum(is_new_trigram) - 1)[order]
    groups = groups[order]
    weights = weights[order]
    profiles = np.zeros((n_groups, dimensions))
    for start, stop in pairwise([*np.flatnonzero(run_start_mask(groups)), len(groups)]):
        group_weights = weights[start:stop]
        run_starts = np.flatnonzero(
            run_start_mask(group_weights, np.arange(len(group_weights)) // 255)
        )
        bits = (
            np.unpackbits(vectors[run], axis=1)
            for run in np.split(vector_ids[start:stop], run_starts[1:])
        )
        profiles[groups[start]] = group_weights.sum() - 2 * group_weights[
            run_starts
        ] @ [np.add.reduce(run, dtype=np.uint8) for run in bits]
    return profiles


def fit_language_profiles(
    docs: DataFrame, dimensions: int = 4096, seed: int = 0
) -> LanguageProfiles:
    """Fit a prototype for each non-null `lang` from the trigram counts of all its texts.

    Only the prototypes are collected to the driver. Raises `ValueError` if there are more than `MAX_LANGUAGES`.
    """
    if dimensions < 64 or dimensions % 8:
        raise ValueError("dimensions must be a multiple of 8, and at least 64")

    def count_by_language(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for batch_slice in iter_batch_slices(batch["text"], max_rows=256):
                labels = batch["lang"][batch_slice].dictionary_encode()
                trigrams, groups, counts = count_trigrams(
                    batch["text"][batch_slice], labels.indices.to_numpy()
                )
                yield pa.record_batch(
                    {
                        "lang": labels.dictionary.take(groups),
                        "trigram": trigrams,
                        "n": counts,
                    }
                )

    def bundle_by_language(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in (unsorted.sort_by("trigram") for unsorted in batches):
            labels = batch["lang"].dictionary_encode()
            trigram_counts = (
                batch["trigram"].to_numpy(),
                labels.indices.to_numpy(),
                batch["n"].to_numpy(),
            )
            partial_profiles = bundle_trigram_vectors(
                *trigram_counts, len(labels.dictionary), dimensions, seed
            )
            yield pa.record_batch(
                {
                    "lang": labels.dictionary,
                    "share": pa.array(list(partial_profiles), pa.list_(pa.float64())),
                }
            )

    profile_rows = (
        docs.select(col("lang").cast("string"), col("text").cast("string"))
        .dropna()
        .mapInArrow(count_by_language, "lang string, trigram bigint, n bigint")
        .groupBy("lang", "trigram")
        .agg(F.sum("n").alias("n"))
        .mapInArrow(bundle_by_language, "lang string, share array<double>")
        .select("lang", posexplode("share").alias("dimension", "value"))
        .groupBy("lang", "dimension")
        .agg(F.sum("value").alias("value"))
        .groupBy("lang")
        .agg(
            sort_array(collect_list(struct("dimension", "value")))["value"].alias(
                "profile"
            )
        )
        .orderBy("lang")
        .take(MAX_LANGUAGES + 1)
    )
    if len(profile_rows) > MAX_LANGUAGES:
        raise ValueError(f"lang has more than {MAX_LANGUAGES} values")
    profiles = np.array([row.profile for row in profile_rows]).reshape(
        len(profile_rows), dimensions
    )
    return LanguageProfiles(
        tuple(row.lang for row in profile_rows), _l2_normalize(profiles), seed
    )


def _l2_normalize(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1)


def nearest_languages(
    texts: pa.Array, profiles: LanguageProfiles
) -> dict[str, pa.Array | np.ndarray]:
    """Compute the output columns of `identify_languages` for a small batch of texts."""
    trigrams, row_ids, counts = count_trigrams(texts, np.arange(len(texts)))
    n_trigrams = np.bincount(row_ids, counts, len(texts)).astype(np.int64)
    label_ids = np.zeros(len(texts), np.int64)
    scores = np.zeros(len(texts))
    if profiles.languages:
        vectors = bundle_trigram_vectors(
            trigrams, row_ids, counts, len(texts), profiles.dimensions, profiles.seed
        )
        similarities = np.round(_l2_normalize(vectors) @ profiles.prototypes.T, 9)
        label_ids = np.where(n_trigrams > 0, similarities.argmax(axis=1) + 1, 0)
        scores = similarities.max(axis=1).clip(0, 1)
    labels = pa.array([UNDETERMINED, *profiles.languages])
    return {
        "lang_pred": labels.take(label_ids),
        "score": scores,
        "n_trigrams": n_trigrams,
    }


def _predict_language(profiles: LanguageProfiles) -> Column:
    schema = "lang_pred string, score double, n_trigrams bigint"
    return apply_text_udf(
        partial(nearest_languages, profiles=profiles), schema, max_rows=_TEXTS_PER_SLICE
    )


def identify_languages(docs: DataFrame, profiles: LanguageProfiles) -> DataFrame:
    """Add `lang_pred`, its cosine similarity `score` in [0, 1], and `n_trigrams`. Reads only `text`, with no shuffle.

    Returns `und` with score 0 if the text is null or has no letters, or if no languages were fitted. Ties are broken
    by language name. All rows are preserved, including duplicates, and existing output columns are overwritten.
    """
    return expand_struct(docs, _predict_language(profiles))


def filter_by_language_score(
    docs: DataFrame, profiles: LanguageProfiles, min_score: float | None = None
) -> DataFrame:
    """Keep rows whose text contains a letter and scores at least `min_score`, which defaults to the chance level.

    If no languages were fitted, there is nothing to score against, so all texts containing a letter are kept.
    """
    threshold = (
        (profiles.chance_level if min_score is None else min_score)
        if profiles.languages
        else 0
    )
    prediction = _predict_language(profiles)
    return docs.filter(
        (prediction["n_trigrams"] > 0) & (prediction["score"] >= threshold)
    )
