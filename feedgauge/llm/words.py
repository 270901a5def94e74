"""Vectorised tokenisation of UTF-8 text batches into flat arrays, avoiding per-word Python loops in tasks."""

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from feedgauge.runtime import pickle_modules_by_value

pickle_modules_by_value(__name__)

SLICE_BYTES = 1 << 20


def build_byte_class_table(pattern: bytes) -> bytes:
    """Build a translation table that maps bytes matching `pattern` to 1 and all others to 0."""
    return bytes(bool(re.fullmatch(pattern, bytes([byte]))) for byte in range(256))


NON_SPACE = build_byte_class_table(rb"[^\x20\x09-\x0D]")
ALPHANUMERIC = build_byte_class_table(rb"[0-9A-Za-z\x80-\xFF]")


def iter_batch_slices(
    texts: pa.Array, max_bytes: int = SLICE_BYTES, max_rows: int = 10_000
) -> Iterator[slice]:
    """Yield row slices bounded by `max_bytes` and `max_rows`. An oversized text gets its own slice."""
    offsets = sizes_to_offsets(pc.binary_length(texts).fill_null(0).to_numpy())
    start = 0
    while start < len(texts):
        max_stop = (
            int(np.searchsorted(offsets, offsets[start] + max_bytes, side="right")) - 1
        )
        stop = min(max(max_stop, start + 1), start + max_rows)
        yield slice(start, stop)
        start = stop


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert consecutive sizes to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges defined by `starts` and `sizes`."""
    offsets = sizes_to_offsets(sizes)
    return np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])


def run_start_mask(*columns: np.ndarray) -> np.ndarray:
    """Return a mask that is true at the first row and wherever any column differs from the previous row."""
    changed = np.zeros(len(columns[0]), bool)
    changed[:1] = True
    for values in columns:
        changed[1:] |= values[1:] != values[:-1]
    return changed


def ranges_to_mask(starts: np.ndarray, stops: np.ndarray, size: int) -> np.ndarray:
    """Return a mask of length `size` that is true inside any of the half-open ranges."""
    deltas = np.bincount(starts, minlength=size + 1) - np.bincount(
        stops, minlength=size + 1
    )
    return np.cumsum(deltas[:size]) > 0


def group_values_by_row(rows: np.ndarray, values: pa.Array, n_rows: int) -> pa.Array:
    """Group values into one list per row. The values must be sorted by row index."""
    return pa.ListArray.from_arrays(
        np.searchsorted(rows, np.arange(n_rows + 1)).astype(np.int32), values
    )


def concat_texts(texts: pa.Array, terminator: bytes = b"") -> tuple[bytes, np.ndarray]:
    """Return the concatenated texts, each followed by `terminator`, and their offsets. Nulls are treated as empty."""
    empty = pa.scalar(b"", pa.large_binary())
    filled = texts.cast(pa.large_binary()).fill_null(empty)
    terminated = pc.binary_join_element_wise(
        filled, pa.scalar(terminator, pa.large_binary()), empty
    )
    offsets = sizes_to_offsets(pc.binary_length(terminated).to_numpy())
    return terminated.buffers()[2][: offsets[-1]].to_pybytes(), offsets


def split_at_offsets(data: bytes, offsets: np.ndarray) -> pa.Array:
    """Return a zero-copy array of the slices of `data` between consecutive offsets."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64, copy=False)),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def combine_hashes(left: np.ndarray, right: np.ndarray | int) -> np.ndarray:
    """Hash ordered pairs of unsigned 64-bit values to 64 bits, using the SplitMix64 multipliers."""
    value = left * np.uint64(0x9E3779B97F4A7C15) + np.asarray(right, np.uint64)
    value = (value ^ (value >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    value = (value ^ (value >> 27)) * np.uint64(0x94D049BB133111EB)
    return value ^ (value >> 31)


@dataclass(frozen=True)
class Words:
    """Tokenised texts with batch-wide word indices. Text `i` contains the words in `[first[i], first[i + 1])`."""

    data: bytes
    text_offsets: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray

    @classmethod
    def split(
        cls, texts: pa.Array, byte_class: bytes, fold_case: bool = False
    ) -> "Words":
        """Split texts into maximal runs of bytes in `byte_class`. `fold_case` lowercases ASCII letters only."""
        data, text_offsets = concat_texts(texts, b" ")
        bounds = np.flatnonzero(
            np.diff(np.frombuffer(data.translate(byte_class), bool), prepend=False)
        )
        starts = bounds[0::2].copy()
        ends = bounds[1::2].copy()
        first = np.searchsorted(starts, text_offsets)
        return cls(
            data.lower() if fold_case else data, text_offsets, starts, ends, first
        )

    def __len__(self) -> int:
        return len(self.starts)

    @property
    def counts(self) -> np.ndarray:
        """The word count of each text."""
        return np.diff(self.first)

    def text_of(self, word_indices: np.ndarray) -> np.ndarray:
        """Return the index of the text containing each word."""
        return np.searchsorted(self.first, word_indices, side="right") - 1

    def windows(
        self, size: int, keep_short: bool = False
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return starts and stops of each text's `size`-word windows. With `keep_short`, a shorter text forms one."""
        sizes = np.clip(self.counts, 1 if keep_short else size, size)
        window_counts = np.maximum(self.counts - sizes + 1, 0)
        starts = concat_ranges(self.first[:-1], window_counts)
        return starts, starts + np.repeat(sizes, window_counts)

    def encoded(self) -> tuple[np.ndarray, pa.Array]:
        """Dictionary-encode the words, returning their codes and the batch vocabulary."""
        bounds = np.append(np.column_stack([self.starts, self.ends]), len(self.data))
        encoded = (
            split_at_offsets(self.data, bounds)
            .take(np.arange(0, 2 * len(self), 2))
            .dictionary_encode()
        )
        return encoded.indices.to_numpy(), encoded.dictionary

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word that is deterministic across tasks."""
        codes, vocabulary = self.encoded()
        distinct = vocabulary.to_numpy(zero_copy_only=False)
        return np.fromiter(
            map(xxhash.xxh3_64_intdigest, distinct), np.uint64, len(distinct)
        )[codes]

    def stems(self, size: int) -> np.ndarray:
        """Return the first `size` bytes (at most eight) of each word as a little-endian integer."""
        sliding_view = np.ndarray(
            len(self.data), "<u8", self.data + bytes(7), strides=(1,)
        )
        unused_bits = (64 - 8 * np.minimum(self.ends - self.starts, size)).astype(
            np.uint64
        )
        return sliding_view[self.starts] << unused_bits >> unused_bits

    def phrases(self, starts: np.ndarray, stops: np.ndarray) -> Iterator[bytes]:
        """Return the words in each range, joined by single spaces."""
        buffer = np.frombuffer(self.data, np.uint8).copy()
        buffer[self.ends] = ord(" ")
        gap_starts = np.append(0, self.ends + 1)
        buffer = np.delete(
            buffer,
            concat_ranges(gap_starts, np.append(self.starts, len(buffer)) - gap_starts),
        ).tobytes()
        offsets = sizes_to_offsets(self.ends - self.starts + 1)
        return map(
            buffer.__getitem__,
            map(slice, offsets[starts].tolist(), (offsets[stops] - 1).tolist()),
        )

    def marked_runs(self, mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return starts and stops of the maximal runs of words marked in `mask`, split at text boundaries."""
        bounds = np.union1d(np.flatnonzero(run_start_mask(mask)), self.first)
        is_marked = mask[bounds[:-1]]
        return bounds[:-1][is_marked], bounds[1:][is_marked]

    def spans(self, mask: np.ndarray) -> pa.Array:
        """Return each text's runs of marked words as half-open ranges of zero-based word indices."""
        starts, stops = self.marked_runs(mask)
        rows = self.text_of(starts)
        spans = pa.StructArray.from_arrays(
            [starts - self.first[rows], stops - self.first[rows]], ["start", "stop"]
        )
        return group_values_by_row(rows, spans, len(self.counts))

    def count_marked(self, mask: np.ndarray) -> np.ndarray:
        """Count the marked words in each text."""
        return np.diff(sizes_to_offsets(mask)[self.first])

    def cut_out(self, texts: pa.Array, mask: np.ndarray) -> pa.Array:
        """Remove each run of marked words from the original `texts`, leaving all other bytes unchanged."""
        starts, stops = self.marked_runs(mask)
        rows = self.text_of(starts)
        sizes = self.ends[stops - 1] - self.starts[starts]
        data, offsets = concat_texts(texts)
        remaining = np.delete(
            np.frombuffer(data, np.uint8),
            concat_ranges(self.starts[starts] - rows, sizes),
        )
        offset_shifts = sizes_to_offsets(sizes)[
            np.searchsorted(rows, np.arange(len(offsets)))
        ]
        return (
            split_at_offsets(remaining.tobytes(), offsets - offset_shifts)
            .cast(pa.binary())
            .view(pa.string())
        )
