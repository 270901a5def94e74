"""Near-duplicate detection with SimHash (Charikar, 2002), clustering texts by fingerprint Hamming distance."""

from functools import partial
from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    lower,
    lpad,
    min_by,
    monotonically_increasing_id,
    struct,
)

from feedgauge.llm.components import connected_components
from feedgauge.llm.hamming import find_hamming_edges
from feedgauge.llm.rows import (
    document_key,
    salted_join,
    filter_by_document_keys,
    apply_text_udf,
)
from feedgauge.llm.words import NON_SPACE, Words
from feedgauge.runtime import checkpoint, pickle_modules_by_value

pickle_modules_by_value(__name__)

SHINGLE_WORDS = 3
MAX_HAMMING_DISTANCE = 2
HASH_SEED = 42


def fingerprint_texts(texts: pa.Array, shingle_words: int) -> dict[str, np.ndarray]:
    """Compute each text's SimHash fingerprint. A bit is set if it is set in more than half of the shingle hashes."""
    words = Words.split(texts, NON_SPACE, fold_case=True)
    starts, stops = words.windows(shingle_words, keep_short=True)
    digests = map(
        xxhash.xxh64_intdigest, words.phrases(starts, stops), repeat(HASH_SEED)
    )
    hashes = np.fromiter(digests, "<u8", len(starts))
    row_indices = words.text_of(starts)
    byte_bits = np.unpackbits(
        np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little"
    ).astype(float)
    bit_counts = [
        np.bincount(row_indices * 256 + byte, minlength=len(texts) * 256).reshape(
            -1, 256
        )
        @ byte_bits
        for byte in hashes.view(np.uint8).reshape(-1, 8).T
    ]
    majority = (
        2 * np.hstack(bit_counts)
        > np.bincount(row_indices, minlength=len(texts))[:, None]
    )
    return {"fingerprint": np.packbits(majority, bitorder="little").view("<i8")}


def _cluster_fingerprints(
    docs: DataFrame, shingle_words: int, max_differing_bits: int
) -> DataFrame:
    """Return each row's document `key`, `fingerprint`, `row_no` and `root` (its cluster's minimum fingerprint)."""
    if shingle_words < 1:
        raise ValueError("shingle_words must be positive")
    simhash = apply_text_udf(
        partial(fingerprint_texts, shingle_words=shingle_words), "fingerprint bigint"
    )
    columns = document_key(), simhash["fingerprint"], monotonically_increasing_id()
    fingerprints = checkpoint(
        docs.select(*columns).toDF("key", "fingerprint", "row_no")
    )
    roots = connected_components(
        find_hamming_edges(fingerprints, max_differing_bits)
    ).toDF("fingerprint", "root")
    clustered = salted_join(fingerprints, roots, "fingerprint", "row_no", "left")
    return clustered.withColumn("root", coalesce("root", "fingerprint"))


def cluster_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_differing_bits: int = MAX_HAMMING_DISTANCE,
) -> DataFrame:
    """Return each row's `doc_id`, `fingerprint` (16 hex digits) and `component_id` (its cluster's minimum id).

    Clusters are the connected components of the near-duplicate graph. Texts are split on ASCII whitespace, with A-Z
    lowercased. A shingle is `shingle_words` words joined by spaces, or all words if there are fewer, and is weighted
    by its frequency. A text that is null or has no words gets fingerprint zero and is clustered like any other.
    `component_id` is null only if every id in the cluster is null. Duplicate rows are preserved, other columns are
    ignored, and empty input returns no rows.
    """
    clustered = checkpoint(
        _cluster_fingerprints(docs, shingle_words, max_differing_bits)
    )
    component_ids = clustered.groupBy("root").agg(
        F.min("key.doc_id").alias("component_id")
    )
    hex_fingerprint = lower(lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint")
    return salted_join(clustered, component_ids, "root", "row_no").select(
        "key.doc_id", hex_fingerprint, "component_id"
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_differing_bits: int = MAX_HAMMING_DISTANCE,
) -> DataFrame:
    """Keep exactly one row per `cluster_near_duplicates` cluster: the one with the smallest id, nulls last."""
    sort_key = struct(col("key.doc_id").isNull(), "key")
    canonical_keys = (
        _cluster_fingerprints(docs, shingle_words, max_differing_bits)
        .groupBy("root")
        .agg(min_by("key", sort_key).alias("key"))
    )
    return filter_by_document_keys(docs, canonical_keys)
