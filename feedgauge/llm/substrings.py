"""Exact substring deduplication: removes long passages that occur more than once in a corpus.

Recompression assigns each sliding window of words an anchor, a high-level symbol that is shared by all equal windows
and constant over a span of consecutive windows. Spark counts anchors across the corpus. A span with a unique anchor
cannot contain a duplicate, which rules out most of the corpus at a fraction of a row per word. Windows with shared
anchors are then verified individually using a 96-bit hash of their words. Only one copy of each distinct text is
fingerprinted, since every window of a duplicated text is already known to be a duplicate.

Both aggregations return only unique hashes and carry the location of the single occurrence. Passages are never used
as join keys, so even one shared by a third of all documents costs just one row per task.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    monotonically_increasing_id,
    sha2,
    unhex,
    when,
)

from feedgauge.llm.recompression import find_window_anchors
from feedgauge.llm.rows import (
    document_key,
    select_id_and_text,
    apply_text_udf,
    expand_struct,
)
from feedgauge.llm.words import (
    NON_SPACE,
    Words,
    ranges_to_mask,
    run_start_mask,
    iter_batch_slices,
)
from feedgauge.operators.joins import never_broadcast
from feedgauge.runtime import checkpoint, pickle_modules_by_value

pickle_modules_by_value(__name__)

# A span (the `stretch` column) is packed into one integer: first window's word offset * base + number of windows.
_SPAN_ENCODING_BASE = 1 << 16
_FINGERPRINT_DTYPE = np.dtype([("name", "<i8"), ("check", "<i4"), ("unused", "<i4")])
_LOCATION_SCHEMA = "text_no bigint, stretch bigint"


def _build_span_batch(
    text_nos: pa.Array,
    words: Words,
    starts: np.ndarray,
    sizes: np.ndarray | int,
    **hash_cols,
) -> pa.RecordBatch:
    """Build a record batch with the hash columns and location of each span of windows."""
    row_indices = words.text_of(starts)
    spans = (starts - words.first[row_indices]) * _SPAN_ENCODING_BASE + sizes
    return pa.record_batch(
        {**hash_cols, "text_no": text_nos.take(row_indices), "stretch": spans}
    )


def _find_candidate_windows(
    words: Words, window: int, *cleared: pa.Array
) -> tuple[np.ndarray, np.ndarray]:
    """Return start and stop indices of the windows not covered by `cleared`, the per-text lists of unique spans."""
    starts, _ = words.windows(window)
    for spans in cleared:
        offsets, sizes = np.divmod(spans.flatten().to_numpy(), _SPAN_ENCODING_BASE)
        span_starts = offsets + np.repeat(
            words.first[:-1], spans.value_lengths().fill_null(0).to_numpy()
        )
        starts = starts[
            ~ranges_to_mask(span_starts, span_starts + sizes, len(words))[starts]
        ]
    return starts, starts + window


def _fingerprint_spans(
    batches: Iterator[pa.RecordBatch], window: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for chunk in iter_batch_slices(batch["text"], max_bytes=1 << 18):
            words = Words.split(batch["text"][chunk], NON_SPACE)
            starts, _ = words.windows(window)
            hashes, positions = find_window_anchors(words.hashes(), starts, window)
            run_starts = np.flatnonzero(run_start_mask(hashes, positions))
            sizes = np.diff(run_starts, append=len(starts))
            yield _build_span_batch(
                batch["text_no"][chunk],
                words,
                starts[run_starts],
                sizes,
                name=hashes[run_starts].view(np.int64),
            )


def _fingerprint_windows(
    batches: Iterator[pa.RecordBatch], window: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for chunk in iter_batch_slices(batch["text"]):
            words = Words.split(batch["text"][chunk], NON_SPACE)
            starts, stops = _find_candidate_windows(
                words, window, batch["lone_anchors"][chunk]
            )
            digests = np.frombuffer(
                b"".join(map(xxhash.xxh3_128_digest, words.phrases(starts, stops))),
                _FINGERPRINT_DTYPE,
            )
            yield _build_span_batch(
                batch["text_no"][chunk],
                words,
                starts,
                1,
                name=digests["name"],
                check=digests["check"],
            )


def _deduplicate_texts(df: DataFrame) -> DataFrame:
    """Return a document `key`, a count of `copies` and a cheap-to-shuffle surrogate `text_no` per distinct text."""
    groups = df.groupBy(unhex(sha2("text", 256))).agg(
        F.min("key").alias("key"), count("*").alias("copies")
    )
    return checkpoint(
        groups.select("key", "copies", monotonically_increasing_id().alias("text_no"))
    )


def _find_unique_spans(
    fingerprints: DataFrame, text_index: DataFrame, output_col: str
) -> DataFrame:
    """For each document `key`, collect the spans whose fingerprint occurs exactly once in the corpus."""
    return never_broadcast(
        fingerprints.groupBy(*fingerprints.drop("text_no", "stretch").columns)
        .agg(
            count("*").alias("occurrences"),
            F.min("text_no").alias("text_no"),
            F.min("stretch").alias("stretch"),
        )
        .filter("occurrences = 1")
        .repartition("text_no")
        .groupBy("text_no")
        .agg(collect_list("stretch").alias(output_col))
        .join(text_index, "text_no")
        .select("key", output_col)
    )


def _remove_duplicate_spans(
    texts: pa.Array, *cleared: pa.Array, window: int
) -> dict[str, pa.Array | np.ndarray]:
    words = Words.split(texts, NON_SPACE)
    is_duplicate = ranges_to_mask(
        *_find_candidate_windows(words, window, *cleared), len(words)
    )
    return {
        "text": words.cut_out(texts, is_duplicate),
        "n_words": words.counts,
        "n_removed": words.count_marked(is_duplicate),
        "removed_spans": words.spans(is_duplicate),
    }


def remove_repeated_passages(docs: DataFrame, window: int = 35) -> DataFrame:
    """Remove every sequence of `window` words that occurs more than once in the corpus, even within one text.

    Words are split on ASCII whitespace and compared without normalisation. Duplicates are detected on the original
    input, and all occurrences are removed. Each output row has `doc_id`, the remaining `text` with spacing preserved,
    `n_words`, `n_removed` and `removed_spans` (half-open ranges of zero-based word indices). Null texts become empty,
    texts shorter than the window are unchanged, and duplicate rows count as repeated occurrences.
    """
    if not 3 <= window < _SPAN_ENCODING_BASE:
        raise ValueError(f"window must be from 3 to {_SPAN_ENCODING_BASE - 1}")
    keyed_docs = select_id_and_text(docs).select(document_key().alias("key"), "text")
    text_index = never_broadcast(_deduplicate_texts(keyed_docs))
    texts = keyed_docs.join(text_index, "key")

    anchors = texts.mapInArrow(
        partial(_fingerprint_spans, window=window), f"name bigint, {_LOCATION_SCHEMA}"
    )
    unique_anchors = _find_unique_spans(anchors, text_index, "lone_anchors")
    with_anchors = texts.join(unique_anchors, "key", "left")
    windows = with_anchors.mapInArrow(
        partial(_fingerprint_windows, window=window),
        f"name bigint, check int, {_LOCATION_SCHEMA}",
    )
    unique_windows = _find_unique_spans(windows, text_index, "lone_windows")

    joined = (
        keyed_docs.join(text_index, "key", "left")
        .join(unique_anchors, "key", "left")
        .join(unique_windows, "key", "left")
    )
    unique_spans = [
        when(col("copies") == 1, col(name)) for name in ("lone_anchors", "lone_windows")
    ]
    schema = "text string, n_words bigint, n_removed bigint, removed_spans array<struct<start:bigint, stop:bigint>>"
    result_struct = apply_text_udf(
        partial(_remove_duplicate_spans, window=window), schema, *unique_spans
    )
    return expand_struct(joined, result_struct).select(
        "key.doc_id", "text", "n_words", "n_removed", "removed_spans"
    )
