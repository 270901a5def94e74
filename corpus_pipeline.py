"""Corpus preparation pipeline: language identification, deduplication, decontamination and sequence packing.

Each stage takes a SparkSession, the previous stage's output and the input directory. Every stage except the last is a
row filter that preserves all input columns. Empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession

from feedgauge.llm import decontamination, language, packing, simhash
from feedgauge.llm.digest_index import DigestIndex
from feedgauge.llm.jobs import read_documents
from feedgauge.llm.tokens import count_tokens
from feedgauge.runtime import resolve_output_dir
from feedgauge.sources.inputs import read_as_stored
from feedgauge.sources.tables import SnapshotTable


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents whose text is null, has no letters, or scores no better than chance for all `lang` labels."""
    return language.filter_by_language_score(docs, language.fit_language_profiles(docs))


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate on exact text, keeping the row with the highest id. Null and empty texts are treated as equal."""
    return DigestIndex(
        spark, f"{resolve_output_dir(spark, None)}/digest_index"
    ).drop_copies(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop SimHash near-duplicates (3-word shingles, Hamming distance <= 2), keeping the lowest id per cluster."""
    return simhash.drop_near_duplicates(docs, shingle_words=3, max_differing_bits=2)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain ten consecutive words of a benchmark item, or all of a shorter item."""
    return decontamination.drop_contaminated(
        docs, read_as_stored(spark, sf_dir, "benchmark")
    )


def pack_into_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign each document's tokens, including its end token, to sequences. Returns one row per document segment."""
    return packing.plan_sequence_packing(count_tokens(docs))


PIPELINE_STAGES = [
    ("language_id", keep_known_languages),
    ("exact_dedup", drop_exact_copies),
    ("simhash_near_dedup", drop_near_copies),
    ("benchmark_decontamination", drop_benchmark_leaks),
    ("sequence_packing", pack_into_sequences),
]


def run_pipeline(
    spark: SparkSession, sf_dir: str, target: str | None = None
) -> DataFrame:
    """Run all stages on `documents`. Each stage writes Parquet under `target`, which the next stage reads."""
    output_dir = resolve_output_dir(spark, target)
    docs = read_documents(spark, sf_dir)
    for name, stage in PIPELINE_STAGES:
        docs = SnapshotTable(spark, f"{output_dir}/{name}").publish(
            stage(spark, docs, sf_dir)
        )
    return docs
