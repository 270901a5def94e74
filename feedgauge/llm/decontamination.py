"""Detect and remove benchmark contamination in a training corpus.

Each task splits its documents into shards of a few megabytes, builds an FM-index per shard and searches it for all
benchmark n-grams. The benchmark is sent to the tasks in size-limited blocks. If it fits in one block (about two million
words), the corpus is never shuffled; otherwise it is shuffled once to join the matches from the remaining blocks.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_union,
    coalesce,
    col,
    collect_list,
    concat_ws,
    flatten,
    lit,
    octet_length,
    sort_array,
    struct,
    xxhash64,
)

from feedgauge.llm.fm_index import FmIndex
from feedgauge.llm.rows import (
    document_key,
    apply_text_udf,
    unused_column_name,
    expand_struct,
)
from feedgauge.llm.words import (
    ALPHANUMERIC,
    Words,
    ranges_to_mask,
    group_values_by_row,
    concat_ranges,
)
from feedgauge.operators.joins import never_broadcast
from feedgauge.operators.ordering import add_cumulative_counts
from feedgauge.runtime import checkpoint, pickle_modules_by_value

pickle_modules_by_value(__name__)

WINDOW_WORDS = 10
SHARD_BYTES = 2 << 20
BLOCK_BYTES = 16 << 20
_SPANS_TYPE = "array<struct<start:bigint, stop:bigint>>"


@dataclass(frozen=True)
class Phrases:
    """Word n-grams from a block of benchmark items, stored as ranges over `codes` (indices into `vocabulary`)."""

    vocabulary: pa.Array
    codes: np.ndarray
    starts: np.ndarray
    stops: np.ndarray
    items: np.ndarray
    item_ids: pa.Array

    @classmethod
    def of(cls, items: pa.Table, window: int) -> "Phrases":
        """Extract n-grams of `window` words. A shorter item yields one phrase, or none if it has no words."""
        words = Words.split(
            items["text"].combine_chunks(), ALPHANUMERIC, fold_case=True
        )
        (codes, vocabulary), (starts, stops) = words.encoded(), words.windows(
            window, keep_short=True
        )
        index_arrays = (
            indices.astype(np.int32)
            for indices in (starts, stops, words.text_of(starts))
        )
        return cls(vocabulary, codes, *index_arrays, items["item_id"].combine_chunks())


def _match_phrases(words: Words, phrases: Phrases) -> tuple[np.ndarray, pa.Array]:
    """Return a mask of the words covered by a phrase match, and the matching benchmark item ids for each text."""
    codes, vocabulary = words.encoded()
    n_texts = len(words.counts)
    # Terminate each text with a unique sentinel so that matches cannot cross document boundaries.
    index = FmIndex(
        np.insert(codes, words.first[1:], len(vocabulary) + np.arange(n_texts))
    )
    symbols = (
        pc.index_in(phrases.vocabulary, vocabulary)
        .fill_null(-1)
        .to_numpy()[phrases.codes]
    )
    rows, counts = index.search(symbols, phrases.starts, phrases.stops)

    matched = np.flatnonzero(counts)
    matches = np.array(
        [rows[matched], counts[matched], (phrases.stops - phrases.starts)[matched]]
    )
    (rows, counts, lengths), phrase_match_ids = np.unique(
        matches, axis=1, return_inverse=True
    )
    positions = index.locate(concat_ranges(rows, counts))
    match_ids = np.repeat(np.arange(len(rows)), counts)
    text_ids = np.searchsorted(words.first[1:] + np.arange(n_texts), positions)
    starts = positions - text_ids

    text_hits = (
        pa.table({"match": match_ids, "text": text_ids})
        .group_by(["match", "text"], use_threads=False)
        .aggregate([])
    )
    item_hits = pa.table({"match": phrase_match_ids, "item": phrases.items[matched]})
    pairs = text_hits.join(item_hits, "match", use_threads=False).group_by(
        ["text", "item"], use_threads=False
    )
    pairs = pairs.aggregate([]).sort_by("text")
    item_ids = group_values_by_row(
        pairs["text"].to_numpy(),
        phrases.item_ids.take(pairs["item"].to_numpy()),
        n_texts,
    )
    return ranges_to_mask(starts, starts + lengths[match_ids], len(words)), item_ids


def _spans_to_mask(words: Words, spans: pa.Array) -> np.ndarray:
    offsets = np.repeat(words.first[:-1], spans.value_lengths().fill_null(0).to_numpy())
    return ranges_to_mask(
        *[offsets + bounds.to_numpy() for bounds in spans.flatten().flatten()],
        len(words),
    )


def _search_block(docs: DataFrame, phrases: Phrases) -> DataFrame:
    """Merge the matches for one benchmark block into `hit_spans` and `item_ids`."""

    def search_shard(
        texts: pa.Array, existing_spans: pa.Array
    ) -> dict[str, pa.Array | np.ndarray]:
        words = Words.split(texts, ALPHANUMERIC, fold_case=True)
        mask, ids = _match_phrases(words, phrases)
        mask |= _spans_to_mask(words, existing_spans)
        return {
            "n_words": words.counts,
            "n_hit": words.count_marked(mask),
            "hit_spans": words.spans(mask),
            "new": ids,
        }

    schema = f"n_words bigint, n_hit bigint, hit_spans {_SPANS_TYPE}, new array<string>"
    matches = apply_text_udf(search_shard, schema, "hit_spans", max_bytes=SHARD_BYTES)
    item_ids = sort_array(array_union("item_ids", array_compact(matches["new"])))
    return expand_struct(
        docs, matches.withField("item_ids", item_ids).dropFields("new")
    )


def _iter_benchmark_blocks(
    benchmark: DataFrame, block_bytes: int
) -> Iterator[pa.Table]:
    """Yield the benchmark as one or more blocks, each exceeding `block_bytes` by at most one item."""
    items = benchmark.select(col("item_id").cast("string"), col("text").cast("string"))
    size = octet_length(concat_ws("", "item_id", "text")) + 16
    if (items.agg(F.sum(size)).first()[0] or 0) <= block_bytes:
        yield items.toArrow()
        return
    items = items.distinct().withColumn(
        "place", xxhash64("item_id", "text").cast("double")
    )
    sizes = add_cumulative_counts(
        items.groupBy("place").agg(F.sum(size).alias("size")), [], "place", ["size"]
    )
    block_ids = sizes.selectExpr("place", f"size_below DIV {block_bytes} AS block")
    assigned_items = checkpoint(items.join(never_broadcast(block_ids), "place"))
    for row in assigned_items.select("block").distinct().collect():
        yield assigned_items.filter(col("block") == row.block).toArrow()


def _with_benchmark_matches(docs: DataFrame, blocks: Iterator[Phrases]) -> DataFrame:
    """Add unmerged `hit_spans` and `item_ids`, scanning the corpus once per block and checkpointing only matches."""
    defaults = {
        "hit_spans": array().cast(_SPANS_TYPE),
        "item_ids": array().cast("array<string>"),
    }
    join_key = unused_column_name(docs, "key")
    texts = docs.select(document_key().alias(join_key), "text").withColumns(defaults)
    hits = [
        checkpoint(
            _search_block(texts, block).filter("n_hit > 0").select(join_key, *defaults)
        )
        for block in blocks
    ]
    if not hits:
        return docs.withColumns(defaults)
    aggregates = [flatten(collect_list(name)).alias(name) for name in defaults]
    matches = (
        reduce(DataFrame.union, hits).distinct().groupBy(join_key).agg(*aggregates)
    )
    joined = (
        docs.drop(*defaults)
        .withColumn(join_key, document_key())
        .join(never_broadcast(matches), join_key, "left")
    )
    return joined.withColumns(
        {name: coalesce(name, default) for name, default in defaults.items()}
    ).drop(join_key)


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = WINDOW_WORDS,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Annotate documents with their benchmark n-gram overlap: `n_words`, `n_hit`, `hit_spans` and `item_ids`.

    `benchmark` has `item_id` and `text` columns. Words are runs of ASCII letters, digits and non-ASCII characters, with
    A-Z lowercased. An n-gram is `window` consecutive words of an item, or the whole item if it is shorter. Spans are
    merged, half-open ranges of zero-based word indices. Item ids are deduplicated and sorted as strings; an item with a
    null id still matches but is not listed. Null texts have no words, and an empty benchmark matches nothing. All rows
    are preserved, including duplicates, and existing columns with the output names are overwritten.
    """
    if window < 1:
        raise ValueError("window must be positive")
    blocks = (
        Phrases.of(items, window)
        for items in _iter_benchmark_blocks(benchmark, block_bytes)
    )
    first_block = next(blocks)
    return _search_block(_with_benchmark_matches(docs, blocks), first_block)


def remove_contaminated_spans(annotated_docs: DataFrame) -> DataFrame:
    """Remove the `hit_spans` added by `find_contamination` from `text`. Null text becomes an empty string."""

    def remove_spans(texts: pa.Array, spans: pa.Array) -> dict[str, pa.Array]:
        words = Words.split(texts, ALPHANUMERIC)
        return {"text": words.cut_out(texts, _spans_to_mask(words, spans))}

    return expand_struct(
        annotated_docs, apply_text_udf(remove_spans, "text string", "hit_spans")
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, window: int = WINDOW_WORDS
) -> DataFrame:
    """Drop rows in which `find_contamination` finds a match, leaving the remaining rows unchanged."""
    nested_docs = docs.select(
        "doc_id", "text", struct("*").withField("text", lit("")).alias("row")
    )
    clean_docs = find_contamination(nested_docs, benchmark, window).filter("n_hit = 0")
    return clean_docs.select(
        col("row").withField("text", col("text")).alias("row")
    ).select("row.*")
