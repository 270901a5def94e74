"""Storage for a tokenised corpus as Arrow IPC files of fixed-length sequences, which a trainer can memory-map.

Each file is an Arrow stream with a footer that indexes its record batches. Each row is one sequence:

- `input_ids` and `attention_mask` are fixed-size lists. Documents are packed contiguously across the rows of a file.
  Only the last row is padded, and its mask is false for the padding. Masks use one bit per token.
- `documents` lists the `doc_id`, `offset` and `n_tokens` of each document that starts in the row. The EOS token id
  can also occur inside a text, so it is not a reliable document delimiter.

Each task attempt writes to unique file names. Only files in the manifest, which Spark commits last, belong to the
corpus, so executor failures and reruns are safe. The directory must be accessible to both Spark and PyArrow.
"""

import re
import uuid
import zlib
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, xxhash64

from feedgauge.llm.tokens import sanitize_utf8, encode_batches, broadcast_vocabulary
from feedgauge.llm.words import group_values_by_row
from feedgauge.operators.ordering import add_cumulative_counts
from feedgauge.runtime import (
    checkpoint,
    pickle_modules_by_value,
    get_shuffle_partitions,
)
from feedgauge.sources.files import qualify_path
from feedgauge.sources.tables import SnapshotTable

pickle_modules_by_value(__name__)

SEQUENCES_PER_BATCH = 1024
_FILES_PER_TASK = 1 << 20


def _resolve_filesystem(uri: str) -> tuple[fs.FileSystem, str]:
    filesystem, path = fs.FileSystem.from_uri(re.sub("^s3[an]:", "s3:", uri))
    return (
        fs.LocalFileSystem(use_mmap=True)
        if filesystem.type_name == "local"
        else filesystem
    ), path


class TokenFile:
    """Random-access reader for a token file. Local files are memory-mapped for zero-copy access to ids and masks."""

    def __init__(self, uri: str):
        filesystem, path = _resolve_filesystem(uri)
        self._reader = pa.ipc.open_file(filesystem.open_input_file(path))

    def __len__(self) -> int:
        full_batches = self._reader.num_record_batches - 1
        return (
            full_batches * SEQUENCES_PER_BATCH
            + self._reader.get_batch(full_batches).num_rows
        )

    def __getitem__(self, index: int) -> tuple[np.ndarray, pa.BooleanArray]:
        """Return a sequence's token ids and attention mask. The mask stays in Arrow, as NumPy has no bit-level view."""
        batch_index, row = divmod(range(len(self))[index], SEQUENCES_PER_BATCH)
        batch = self._reader.get_batch(batch_index)
        return (
            batch["input_ids"][row].values.to_numpy(),
            batch["attention_mask"][row].values,
        )

    def documents(self) -> tuple[pa.Array, np.ndarray, np.ndarray]:
        """Return the document ids, their concatenated token ids without padding, and the document offsets."""
        table = self._reader.read_all()
        ids, mask, doc_lists = (column.combine_chunks() for column in table.columns)
        entries = doc_lists.flatten()
        starts = (
            doc_lists.value_parent_indices().to_numpy() * ids.type.list_size
            + entries.field("offset").to_numpy()
        )
        tokens = ids.flatten().to_numpy()[: mask.flatten().true_count]
        return entries.field("doc_id"), tokens, np.append(starts, len(tokens))


def _build_sequence_table(
    doc_ids: pa.Array, ids: np.ndarray, offsets: np.ndarray, length: int, end_id: int
) -> pa.Table:
    """Append `end_id` to each document and pack the tokens into a table of fixed-length sequences."""
    with_eos = np.insert(ids, offsets[1:], end_id)
    padded = np.pad(with_eos, (0, -len(with_eos) % length), constant_values=end_id)
    mask = np.repeat([True, False], [len(with_eos), len(padded) - len(with_eos)])
    row_indices, positions = np.divmod(offsets[:-1] + np.arange(len(doc_ids)), length)
    entries = pa.StructArray.from_arrays(
        [doc_ids, positions, np.diff(offsets) + 1], ["doc_id", "offset", "n_tokens"]
    )
    columns = {
        "input_ids": pa.FixedSizeListArray.from_arrays(padded, length),
        "attention_mask": pa.FixedSizeListArray.from_arrays(mask, length),
        "documents": group_values_by_row(row_indices, entries, len(padded) // length),
    }
    return pa.table(columns)


def write_token_files(
    docs: DataFrame,
    path: str,
    vocab_path: str | None = None,
    sequence_length: int = 2048,
    end_id: int = 0,
) -> DataFrame:
    """Encode each text, append `end_id`, write the token ids in ascending `doc_id` order, and return the manifest.

    The manifest lists each `file` relative to `path`, with its `n_documents`, `n_sequences`, `n_tokens` and `start`
    (its global token offset). Token ids use 16 bits if the vocabulary allows. A null or empty text encodes to just
    `end_id`. Null document ids sort first, and ties are broken by text hash. Other columns are ignored, and empty
    input produces no files and an empty manifest.
    """
    if sequence_length < 1:
        raise ValueError("sequence_length must be positive")
    spark = docs.sparkSession
    vocab_broadcast = broadcast_vocabulary(spark, vocab_path)
    uri = qualify_path(spark, path)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem, root = _resolve_filesystem(uri)
        partition_id = TaskContext.get().partitionId()
        for file_no, (doc_ids, ids, offsets) in enumerate(
            encode_batches(batches, vocab_broadcast)
        ):
            table = _build_sequence_table(
                doc_ids, ids, offsets, sequence_length, end_id
            )
            name = (
                f"sequences/{partition_id:06d}-{file_no:04d}-{uuid.uuid4().hex}.arrow"
            )
            filesystem.create_dir(f"{root}/sequences")
            with filesystem.open_output_stream(
                f"{root}/{name}"
            ) as sink, pa.ipc.new_file(sink, table.schema) as writer:
                writer.write_table(table, SEQUENCES_PER_BATCH)
            stats = {
                "n_documents": len(doc_ids),
                "n_sequences": len(table),
                "n_tokens": len(ids) + len(doc_ids),
            }
            yield pa.RecordBatch.from_pylist(
                [
                    {
                        "place": partition_id * _FILES_PER_TASK + file_no,
                        "file": name,
                        **stats,
                    }
                ]
            )

    sort_keys = [col("doc_id"), xxhash64("text")]
    sorted_docs = (
        sanitize_utf8(docs)
        .repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
    )
    schema = "place bigint, file string, n_documents bigint, n_sequences bigint, n_tokens bigint"
    files = add_cumulative_counts(
        checkpoint(sorted_docs.mapInArrow(write_partition, schema)),
        [],
        "place",
        ["n_tokens"],
    )
    manifest = files.selectExpr(
        "file", "n_documents", "n_sequences", "n_tokens", "n_tokens_below AS start"
    )
    return SnapshotTable(spark, f"{path}/manifest").publish(manifest)


def read_token_files(
    spark: SparkSession, path: str, with_ids: bool = False
) -> DataFrame:
    """Read the token files and return `doc_id`, `start`, `n_tokens` and `ids_crc32` for each document.

    `start` is the document's global token offset. The checksum covers its token ids, including the EOS token, as
    little-endian uint32 values. Set `with_ids` to also return the token ids as `input_ids`.
    """
    uri = qualify_path(spark, path)

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for entry in (entry for batch in batches for entry in batch.to_pylist()):
            doc_ids, ids, offsets = TokenFile(f"{uri}/{entry['file']}").documents()
            columns = {
                "doc_id": doc_ids,
                "start": entry["start"] + offsets[:-1],
                "n_tokens": np.diff(offsets),
                "ids_crc32": [
                    zlib.crc32(ids[start:stop].astype("<u4"))
                    for start, stop in pairwise(offsets)
                ],
            }
            if with_ids:
                columns["input_ids"] = pa.ListArray.from_arrays(
                    offsets.astype(np.int32), ids.astype(np.int32)
                )
            yield pa.record_batch(columns)

    manifest = (
        SnapshotTable(spark, f"{path}/manifest")
        .read()
        .repartition(get_shuffle_partitions(spark), "file")
    )
    schema = "doc_id bigint, start bigint, n_tokens bigint, ids_crc32 bigint"
    return manifest.mapInArrow(
        read_partition, f"{schema}, input_ids array<int>" if with_ids else schema
    )
