"""Recompression (Jez, 2016): a locally consistent parsing in which equal passages share symbols except near their ends.

Rounds alternate between block compression, which replaces each run of a symbol with a new symbol, and pair
compression, which partitions the symbols into left and right sets and replaces each left-right pair. A new symbol is
a hash of the symbols it replaces, and its side is a hash of the symbol and the round number. All tasks therefore
derive the same symbols from the same words, without a shuffle per round.
"""

from itertools import count

import numpy as np

from feedgauge.llm.words import combine_hashes, run_start_mask
from feedgauge.runtime import pickle_modules_by_value

pickle_modules_by_value(__name__)

_SERIAL_BITS = 40


def _merge_runs(
    symbols: np.ndarray, offsets: np.ndarray, word_hashes: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return masks of the symbols that start a run, might merge left and might merge right in block compression.

    Possible merges are determined from a single word of the neighbouring symbol.
    """
    might_merge_left = word_hashes[offsets[:-1] - 1] == word_hashes[offsets[1:] - 1]
    might_merge_right = (
        word_hashes.take(offsets[1:], mode="clip") == word_hashes[offsets[:-1]]
    )
    return run_start_mask(symbols), might_merge_left, might_merge_right


def _merge_pairs(symbols: np.ndarray, round_no: int) -> tuple[np.ndarray, ...]:
    """Return the same masks as `_merge_runs` for pair compression, where a symbol's side sets its merge direction."""
    is_right = (combine_hashes(symbols, round_no) & 1).astype(bool)
    return np.append(True, is_right[:-1] | ~is_right[1:]), is_right, ~is_right


def find_window_anchors(
    word_hashes: np.ndarray, starts: np.ndarray, size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the anchor hash and the anchor's first word index for each window of `size` words.

    A window's core consists of the symbols that do not depend on the surrounding text. It starts as the window's
    interior words, and each round drops any boundary symbol that might merge with one outside the core. The anchor is
    the longest symbol in the core across all rounds. It depends only on the window's words, so equal windows always
    have equal anchors.
    """
    symbols = word_hashes
    offsets = np.arange(len(word_hashes) + 1)
    all_symbols = [word_hashes[:0]]
    all_starts = [offsets[:0]]
    serial = 0
    anchors = np.zeros(len(starts), np.int64)
    windows = np.arange(len(starts))
    left = starts + 1
    right = starts + size - 2
    best = anchors.copy()
    for round_no in count():
        if not len(windows):
            break
        masks = (
            _merge_pairs(symbols, round_no)
            if round_no % 2
            else _merge_runs(symbols, offsets, word_hashes)
        )
        is_first, might_merge_left, might_merge_right = masks

        scores = (np.minimum(np.diff(offsets), size) << _SERIAL_BITS) + np.arange(
            serial, serial + len(symbols)
        )
        best = np.maximum(best, np.maximum(scores[left], scores[right]))
        all_symbols.append(symbols)
        all_starts.append(offsets[:-1])
        serial += len(symbols)

        parents = np.cumsum(is_first) - 1
        left = (parents + might_merge_left)[left]
        right = (parents - might_merge_right)[right]
        if not (has_core := left <= right).all():
            anchors[windows] = best
            windows = windows[has_core]
            left = left[has_core]
            right = right[has_core]
            best = best[has_core]

        bounds = np.append(np.flatnonzero(is_first), len(symbols))
        heads = symbols[bounds[:-1]]
        tails = symbols[bounds[1:] - 1]
        widths = np.diff(bounds)
        merged = np.flatnonzero(widths > 1)
        heads[merged] = combine_hashes(
            combine_hashes(heads[merged], widths[merged]), tails[merged]
        )
        symbols, offsets = heads, offsets[bounds]
    anchor_indices = anchors & ((1 << _SERIAL_BITS) - 1)
    return (
        np.concatenate(all_symbols)[anchor_indices],
        np.concatenate(all_starts)[anchor_indices],
    )
