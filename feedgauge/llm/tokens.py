"""Text tokenisation using a vocabulary file from the Hugging Face `tokenizers` library."""

import os
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import make_valid_utf8
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from feedgauge.llm.rows import select_id_and_text
from feedgauge.llm.words import (
    NON_SPACE,
    build_byte_class_table,
    concat_texts,
    sizes_to_offsets,
    split_at_offsets,
    iter_batch_slices,
)
from feedgauge.runtime import pickle_modules_by_value

pickle_modules_by_value(__name__)

DEFAULT_VOCABULARY = "byte_bpe_50k.json"
ENCODING_BYTES = 24 << 20
_BYTES_PER_CALL = 1 << 13
_ASCII_LETTER = build_byte_class_table(rb"[A-Za-z]")
_ASCII_OTHER = build_byte_class_table(rb"[^A-Za-z\x80-\xFF]")
# The last two UTF-8 bytes of each non-ASCII whitespace character.
_UNICODE_SPACE_SUFFIXES = [
    int.from_bytes(char.encode()[-2:])
    for char in map(chr, range(0x80, 0x3001))
    if char.isspace()
]


def broadcast_vocabulary(spark: SparkSession, path: str | None = None) -> Broadcast:
    """Broadcast a vocabulary file, defaulting to the byte-level vocabulary in TOKENIZER_DIR."""
    if path is None and "TOKENIZER_DIR" not in os.environ:
        raise ValueError("name a vocabulary file, or set TOKENIZER_DIR")
    vocab_file = (
        Path(path) if path else Path(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY)
    )
    return spark.sparkContext.broadcast(vocab_file.read_text(encoding="utf-8"))


def _find_safe_split_points(data: bytes, text_offsets: np.ndarray) -> np.ndarray:
    """Return byte offsets that no byte-level token can span.

    These are text boundaries, the starts of whitespace runs, and transitions from ASCII letters to ASCII non-letters.
    """

    def byte_class_mask(table: bytes) -> np.ndarray:
        return np.frombuffer(data.translate(table), bool)

    values = np.frombuffer(data, np.uint8)
    is_non_space = byte_class_mask(NON_SPACE)
    is_split = np.zeros(len(data) + 1, bool)
    is_split[1:-1] = is_non_space[:-1] > is_non_space[1:]
    ambiguous = np.flatnonzero(is_split[1:] & (values >= 0x80)) + 1
    is_split[ambiguous] = ~np.isin(
        values[ambiguous - 2].astype(np.int32) * 256 + values[ambiguous - 1],
        _UNICODE_SPACE_SUFFIXES,
    )
    is_split[1:-1] |= (
        byte_class_mask(_ASCII_LETTER)[:-1] & byte_class_mask(_ASCII_OTHER)[1:]
    )
    is_split[text_offsets] = True
    return np.flatnonzero(is_split)


def _to_string_list(texts: pa.Array) -> list[str]:
    return (
        texts.cast(pa.large_string())
        .fill_null("")
        .to_numpy(zero_copy_only=False)
        .tolist()
    )


class Encoder:
    """Encodes texts without truncating or adding special tokens. Special token strings are treated as plain text.

    A plain byte-level vocabulary encodes each word independently, so each distinct word in a batch is encoded only
    once, which yields the same token ids. With any other vocabulary, full texts are passed to the tokenizer.
    """

    def __init__(self, vocab_json: str):
        self._tokenizer = Tokenizer.from_str(vocab_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._tokenizer.encode_special_tokens = True
        token_to_id = self._tokenizer.get_vocab()
        self._token_bytes = np.zeros(max(token_to_id.values()) + 1, np.int32)
        self._token_bytes[list(token_to_id.values())] = [
            len(token) for token in token_to_id
        ]
        self.id_type = np.uint16 if len(self._token_bytes) <= 1 << 16 else np.uint32

        pre_tokenizer = self._tokenizer.pre_tokenizer
        self._word_by_word = (
            self._tokenizer.normalizer is None
            and isinstance(pre_tokenizer, ByteLevel)
            and pre_tokenizer.use_regex
            and not pre_tokenizer.add_prefix_space
            and all(char in token_to_id for char in ByteLevel.alphabet())
            and all(
                token.special
                for token in self._tokenizer.get_added_tokens_decoder().values()
            )
        )

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids and each text's offset into them. The texts must be valid UTF-8."""
        if not self._word_by_word:
            ids_per_text = [self._ids(text) for text in _to_string_list(texts)]
            return np.concatenate(ids_per_text), sizes_to_offsets(
                [len(ids) for ids in ids_per_text]
            )
        data, text_offsets = concat_texts(texts)
        split_points = _find_safe_split_points(data, text_offsets)
        words = split_at_offsets(data, split_points).dictionary_encode()
        encoded = self._encode_words(words.dictionary).take(words.indices)
        offsets = encoded.offsets.to_numpy()[
            np.searchsorted(split_points, text_offsets)
        ]
        return encoded.values.to_numpy(), offsets.astype(np.int64)

    def _encode_words(self, words: pa.Array) -> pa.ListArray:
        id_chunks = [
            self._ids(_to_string_list(words[chunk]))
            for chunk in iter_batch_slices(words, _BYTES_PER_CALL)
        ]
        ids = np.concatenate([np.zeros(0, self.id_type), *id_chunks])
        offsets = np.searchsorted(
            sizes_to_offsets(self._token_bytes[ids]), concat_texts(words)[1]
        )
        return pa.ListArray.from_arrays(offsets.astype(np.int32), ids)

    def _ids(self, text: str | list[str]) -> np.ndarray:
        options = {
            "is_pretokenized": isinstance(text, list),
            "add_special_tokens": False,
        }
        return np.array(
            self._tokenizer.encode_batch_fast([text], **options)[0].ids, self.id_type
        )


def sanitize_utf8(docs: DataFrame) -> DataFrame:
    """Select `doc_id` and `text`, replacing invalid UTF-8 bytes with the Unicode replacement character."""
    return select_id_and_text(docs).withColumn("text", make_valid_utf8("text"))


def encode_batches(
    batches: Iterator[pa.RecordBatch], vocab_broadcast: Broadcast
) -> Iterator[tuple[pa.Array, np.ndarray, np.ndarray]]:
    """Yield document ids, token ids and offsets for size-limited slices of a task's batches, in input order.

    The rows must come from `sanitize_utf8`.
    """
    encoder = None
    for batch in batches:
        encoder = encoder or Encoder(vocab_broadcast.value)
        for chunk in iter_batch_slices(batch["text"], ENCODING_BYTES):
            yield batch["doc_id"][chunk], *encoder.encode(batch["text"][chunk])


def count_tokens(docs: DataFrame, vocab_path: str | None = None) -> DataFrame:
    """Return `doc_id` and `n_tokens` for each row. The count includes one EOS token, so a null or empty text has 1."""
    vocab_broadcast = broadcast_vocabulary(docs.sparkSession, vocab_path)

    def count_partition_tokens(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for doc_ids, _, offsets in encode_batches(batches, vocab_broadcast):
            yield pa.record_batch({"doc_id": doc_ids, "n_tokens": np.diff(offsets) + 1})

    return sanitize_utf8(docs).mapInArrow(
        count_partition_tokens, "doc_id bigint, n_tokens bigint"
    )


def encode_documents(
    docs: DataFrame, vocab_path: str | None = None, end_id: int = 0
) -> DataFrame:
    """Return `doc_id` and `input_ids` for each row, with `end_id` appended. A null or empty text has only `end_id`."""
    vocab_broadcast = broadcast_vocabulary(docs.sparkSession, vocab_path)

    def encode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for doc_ids, ids, offsets in encode_batches(batches, vocab_broadcast):
            with_eos = np.insert(ids.astype(np.int32), offsets[1:], end_id)
            input_ids = pa.ListArray.from_arrays(
                sizes_to_offsets(np.diff(offsets) + 1).astype(np.int32), with_eos
            )
            yield pa.record_batch({"doc_id": doc_ids, "input_ids": input_ids})

    return sanitize_utf8(docs).mapInArrow(
        encode_partition, "doc_id bigint, input_ids array<int>"
    )
