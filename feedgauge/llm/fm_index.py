"""A word-level FM-index (Ferragina and Manzini, 2000) over a single shard, with vectorized batch search."""

import numpy as np

from feedgauge.llm.words import sizes_to_offsets, run_start_mask
from feedgauge.runtime import pickle_modules_by_value

pickle_modules_by_value(__name__)

SUFFIX_SAMPLE_INTERVAL = 16


def build_suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Build a suffix array by prefix doubling, re-sorting only the suffixes that are still tied.

    Every symbol must be less than `len(symbols)`, and the last symbol must be unique.
    """
    size = len(symbols)
    suffix_array = np.arange(size)
    tied = np.arange(size)
    ranks = symbols.astype(np.int64)
    prefix_len = 1
    while len(tied):
        suffixes = suffix_array[tied]
        keys = ranks[suffixes] * size + ranks.take(suffixes + prefix_len, mode="clip")
        sort_order = np.argsort(keys)
        suffix_array[tied] = suffixes = suffixes[sort_order]
        is_run_start = run_start_mask(keys[sort_order])
        ranks[suffixes] = np.maximum.accumulate(tied * is_run_start)
        tied = tied[~(is_run_start & np.append(is_run_start[1:], True))]
        prefix_len = 2 * prefix_len
    return suffix_array


class RankBitVector:
    """A packed bit vector with constant-time rank queries."""

    def __init__(self, bits: np.ndarray):
        self._words = np.packbits(
            np.pad(bits, (0, 64 - len(bits) % 64)), bitorder="little"
        ).view("<u8")
        self._before = sizes_to_offsets(np.bitwise_count(self._words))
        self._zeros = len(bits) - self._before[-1]

    def __getitem__(self, positions: np.ndarray) -> np.ndarray:
        return (
            (self._words[positions >> 6] >> (positions & 63).astype(np.uint64)) & 1
        ).astype(bool)

    def ones_before(self, positions: np.ndarray) -> np.ndarray:
        """Return the rank of each position: the number of set bits before it."""
        low_mask = (np.uint64(1) << (positions & 63).astype(np.uint64)) - 1
        return self._before[positions >> 6] + np.bitwise_count(
            self._words[positions >> 6] & low_mask
        )

    def descend(self, positions: np.ndarray, bits: np.ndarray) -> np.ndarray:
        """Follow `bits` to map positions to the next wavelet matrix level, where zeros are ordered before ones."""
        ranks = self.ones_before(positions)
        return np.where(bits, self._zeros + ranks, positions - ranks)


class FmIndex:
    """Stores the Burrows-Wheeler transform and a suffix array sampled at every 16th text position, but not the text.

    The transform is stored as a wavelet matrix, least significant bit first. Traversing all levels therefore yields the
    number of smaller symbols plus the symbol's rank, which is the LF-mapping needed for each backward search step.
    """

    def __init__(self, symbols: np.ndarray):
        self.size = len(symbols)
        suffix_array = build_suffix_array(symbols)
        is_sampled = suffix_array % SUFFIX_SAMPLE_INTERVAL == 0
        self._sampled = RankBitVector(is_sampled)
        self._samples = suffix_array[is_sampled]
        self._levels = []
        bwt = symbols[suffix_array - 1]
        for level in range(int(symbols.max()).bit_length()):
            bits = (bwt & (1 << level)).astype(bool)
            self._levels.append(RankBitVector(bits))
            bwt = np.concatenate([bwt.compress(~bits), bwt.compress(bits)])

    def search(
        self, symbols: np.ndarray, starts: np.ndarray, stops: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the first matching suffix array row and the match count for each phrase `symbols[start:stop]`.

        Negative symbols represent out-of-vocabulary words and never match.
        """
        oov_counts = sizes_to_offsets(symbols < 0)
        phrases = np.flatnonzero(oov_counts[starts] == oov_counts[stops])
        bounds = np.zeros((2, len(starts)), np.int64)
        positions = stops[phrases] - 1
        bounds[1, phrases] = self.size
        while len(phrases):
            rows = bounds[:, phrases]
            query_symbols = symbols[positions]
            for level, bit_vector in enumerate(self._levels):
                rows = bit_vector.descend(rows, query_symbols & (1 << level))
            bounds[:, phrases] = rows
            is_active = (rows[0] < rows[1]) & (positions > starts[phrases])
            phrases = phrases[is_active]
            positions = positions[is_active] - 1
        return bounds[0], bounds[1] - bounds[0]

    def locate(self, rows: np.ndarray) -> np.ndarray:
        """Resolve suffix array rows to text positions by following the LF-mapping to a sampled row."""
        positions = np.zeros(len(rows), np.int64)
        pending = np.arange(len(rows))
        for steps in range(SUFFIX_SAMPLE_INTERVAL):
            is_sampled = self._sampled[rows]
            positions[pending[is_sampled]] = (
                self._samples[self._sampled.ones_before(rows[is_sampled])] + steps
            )
            rows = rows[~is_sampled]
            pending = pending[~is_sampled]
            for bit_vector in self._levels:
                rows = bit_vector.descend(rows, bit_vector[rows])
        return positions
