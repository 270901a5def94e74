"""Corpus jobs. Each applies one operator to the full `documents` table at the given location."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    crc32,
    lit,
    octet_length,
    regexp_replace,
    sha2,
    size,
    trim,
)

from feedgauge.llm import (
    decontamination,
    language,
    licenses,
    packing,
    sharding,
    simhash,
    substrings,
    toxicity,
)
from feedgauge.llm.digest_index import DigestIndex
from feedgauge.llm.rows import select_id_and_text
from feedgauge.llm.token_files import read_token_files, write_token_files
from feedgauge.llm.tokens import count_tokens
from feedgauge.runtime import resolve_output_dir
from feedgauge.sources.inputs import read_as_stored

N_FOLDS = 4
HOLDOUT_FOLD = 2

read_documents = partial(read_as_stored, name="documents")


def held_out() -> Column:
    """Return whether a document is in the holdout fold, which is excluded from training. False for null ids."""
    return (crc32(col("doc_id").cast("string")) % N_FOLDS).eqNullSafe(HOLDOUT_FOLD)


def language_id(
    spark: SparkSession, location: str, *, dimensions: int = 4096
) -> DataFrame:
    """Predict each document's language from its text, using profiles fitted on the training folds."""
    docs = read_documents(spark, location)
    predictions = language.identify_languages(
        docs, language.fit_language_profiles(docs.filter(~held_out()), dimensions)
    )
    return predictions.select(
        "doc_id", held_out().alias("held_out"), "lang_pred", "score"
    )


def toxicity_scores(
    spark: SparkSession, location: str, *, threshold: float = 0.3
) -> DataFrame:
    """Score each document for toxicity and list its toxic passages, using a model fitted on the training folds."""
    docs = read_documents(spark, location)
    model = toxicity.fit_toxicity_model(
        docs, read_as_stored(spark, location, "labels").filter(~held_out())
    )
    predicted = (col("score") >= threshold).cast("int").alias("predicted")
    scored = toxicity.score_toxicity(docs, model)
    return scored.select(
        "doc_id",
        held_out().alias("held_out"),
        "score",
        predicted,
        "evidence",
        "passages",
    )


def substring_dedup(
    spark: SparkSession, location: str, *, window: int = 35
) -> DataFrame:
    """Remove repeated passages and return each document's word counts and the SHA-256 of its remaining words."""
    deduplicated = substrings.remove_repeated_passages(
        read_documents(spark, location), window
    )
    normalised_text = trim(
        regexp_replace("text", r"[\x20\x09-\x0D]{2,}|[\x09-\x0D]", " ")
    )
    return deduplicated.select(
        "doc_id",
        "n_words",
        "n_removed",
        sha2(normalised_text, 256).alias("kept_sha256"),
    )


def shard_placement(
    spark: SparkSession, location: str, *, shards: int = 64, target: str | None = None
) -> DataFrame:
    """Write the corpus to balanced shards under `target` and return each written document's shard and byte size."""
    sharded = sharding.assign_shards(read_documents(spark, location), shards)
    written = sharding.write_shards(
        sharded, f"{resolve_output_dir(spark, target)}/shards"
    )
    n_bytes = coalesce(octet_length(col("text").cast("string")), lit(0)).cast("bigint")
    return written.select("doc_id", "shard", n_bytes.alias("n_bytes"))


def token_output(
    spark: SparkSession,
    location: str,
    *,
    vocabulary: str | None = None,
    sequence_length: int = 2048,
    end_id: int = 0,
    target: str | None = None,
) -> DataFrame:
    """Write the corpus as Arrow files of token ids under `target` and read back a per-document summary."""
    output_dir = f"{resolve_output_dir(spark, target)}/tokens"
    write_token_files(
        read_documents(spark, location), output_dir, vocabulary, sequence_length, end_id
    )
    return read_token_files(spark, output_dir)


def license_scan(spark: SparkSession, location: str) -> DataFrame:
    """Return each document's detected licences, their most restrictive category, and the matched sentence ids."""
    scanned = licenses.scan_licenses(read_documents(spark, location))
    return scanned.select("doc_id", "licenses", "terms", "sentence_ids")


def simhash_near_dedup(
    spark: SparkSession,
    location: str,
    *,
    shingle_words: int = simhash.SHINGLE_WORDS,
    max_differing_bits: int = simhash.MAX_HAMMING_DISTANCE,
) -> DataFrame:
    """Return each document's SimHash fingerprint and near-duplicate cluster."""
    return simhash.cluster_near_duplicates(
        read_documents(spark, location), shingle_words, max_differing_bits
    )


def benchmark_decontamination(
    spark: SparkSession, location: str, *, window: int = decontamination.WINDOW_WORDS
) -> DataFrame:
    """Count each document's words that overlap passages in the `benchmark` table, and the benchmark items matched."""
    docs = select_id_and_text(read_documents(spark, location))
    benchmark = read_as_stored(spark, location, "benchmark")
    return decontamination.find_contamination(docs, benchmark, window).select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("bigint").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        (col("n_hit") > 0).alias("contaminated"),
    )


def sequence_packing(
    spark: SparkSession,
    location: str,
    *,
    capacities: Sequence[int] = packing.SEQUENCE_CAPACITIES,
    vocabulary: str | None = None,
) -> DataFrame:
    """Plan how to pack all document tokens into training sequences of the allowed capacities."""
    lengths = count_tokens(read_documents(spark, location), vocabulary)
    return packing.plan_sequence_packing(
        lengths, packing.compute_sequence_costs(capacities)
    )


def exact_dedup(
    spark: SparkSession,
    location: str,
    *,
    buckets: int | None = None,
    compact: bool = False,
    target: str | None = None,
) -> DataFrame:
    """Load the corpus into the digest index under `target` and report which copy of each document is retained.

    If `compact` is set, files from earlier loads are compacted first, which also allows `buckets` to change.
    """
    index = DigestIndex(
        spark,
        f"{resolve_output_dir(spark, target)}/digest_index",
        None if compact else buckets,
    )
    if compact:
        index.compact(buckets)
    return index.load(read_documents(spark, location))
