"""DataFrame transformations shared by the corpus operators."""

from collections.abc import Callable, Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, row_number, xxhash64

from feedgauge.llm.words import SLICE_BYTES, iter_batch_slices
from feedgauge.operators.joins import never_broadcast, add_salt


def select_id_and_text(docs: DataFrame, *extra_cols: Column) -> DataFrame:
    """Select `doc_id` as bigint, `text` as string, and any extra columns."""
    return docs.select(
        col("doc_id").cast("bigint"), col("text").cast("string"), *extra_cols
    )


def unused_column_name(df: DataFrame, base_name: str) -> str:
    """Return a temporary column name that does not collide with any column of `df`."""
    existing_names = {name.lower() for name in df.columns}
    return (
        unused_column_name(df, f"_{base_name}")
        if base_name in existing_names
        else base_name
    )


def document_key() -> Column:
    """Build a composite key of `doc_id` and text hash, which distinguishes documents with null or duplicate ids."""
    text_hash = xxhash64(col("text").cast("string"))
    return F.struct(
        col("doc_id").cast("bigint").alias("doc_id"), text_hash.alias("text_hash")
    )


def apply_text_udf(
    func: Callable[..., Mapping[str, pa.Array | np.ndarray]],
    schema: str,
    *extra_cols: Column | str,
    max_bytes: int = SLICE_BYTES,
    max_rows: int = 10_000,
) -> Column:
    """Apply `func` as an Arrow UDF to size-limited slices of `text` and `extra_cols`, returning a `schema` struct."""

    @arrow_udf(schema)
    def apply_in_slices(*columns: pa.Array) -> pa.Array:
        chunks = iter_batch_slices(columns[0], max_bytes, max_rows)
        results = (func(*[column[chunk] for column in columns]) for chunk in chunks)
        return pa.concat_arrays(
            [pa.record_batch(result).to_struct_array() for result in results]
        )

    return apply_in_slices(col("text").cast("string"), *extra_cols)


def expand_struct(df: DataFrame, struct: Column) -> DataFrame:
    """Add each field of `struct` as a top-level column, replacing any existing column of the same name."""
    name = unused_column_name(df, "fields")
    df = df.withColumn(name, struct)
    return df.withColumns(
        {field: df[name][field] for field in df.schema[name].dataType.names}
    ).drop(name)


def salted_join(
    skewed_df: DataFrame,
    lookup_df: DataFrame,
    key: str,
    salt_by: str,
    how: str = "inner",
) -> DataFrame:
    """Join `skewed_df`, which may have hot keys, to `lookup_df`, which has one row per key.

    Both sides may grow with the corpus. A salt derived from `salt_by` distributes each key's rows across all tasks,
    and each lookup row is replicated only for the salt values that occur with its key.
    """
    salted_df = add_salt(skewed_df, salt_by)
    replicated_df = (
        salted_df.select(key, "_salt").distinct().join(never_broadcast(lookup_df), key)
    )
    return salted_df.join(never_broadcast(replicated_df), [key, "_salt"], how).drop(
        "_salt"
    )


def filter_by_document_keys(docs: DataFrame, keys: DataFrame) -> DataFrame:
    """Return one row of `docs`, with all its columns, for each `document_key` in the `key` column of `keys`.

    Rows with the same id and text are deduplicated, with the other columns as the tiebreaker. Spark partially
    deduplicates them before the shuffle.
    """
    key = unused_column_name(docs, "key")
    rank = unused_column_name(docs, "place")
    tiebreakers = [
        docs["`" + name.replace("`", "``") + "`"] for name in docs.drop("text").columns
    ]
    window = Window.partitionBy(key).orderBy(F.struct(*tiebreakers).cast("string"))
    deduped = (
        docs.withColumn(key, document_key())
        .withColumn(rank, row_number().over(window))
        .filter(f"{rank} = 1")
    )
    return deduped.join(
        never_broadcast(keys.select(col("key").alias(key))), key, "left_semi"
    ).drop(key, rank)
