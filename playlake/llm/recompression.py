"""Recompression (Jeż, 2015): a parse that maps equal substrings to equal symbols, except near their boundaries.

Levels alternate between run compression, which replaces each run of a symbol with a new symbol, and pair compression,
which pseudorandomly marks each symbol as left or right and merges each left-right pair. Symbol ids and left/right
assignments come from content hashes, so they are consistent across tasks without a shared dictionary.
"""

from dataclasses import dataclass

import numpy as np

from playlake.llm.word_blocks import pair_hash, run_starts

# Stop compressing a window once its interior has at most this many symbols. For a 50-word window, the longest symbol
# then spans about eight words.
_TOP_SYMBOLS = 6


@dataclass(frozen=True)
class _CompressionLevel:
    """One parse level: symbol ids, their lengths in words, and each window's first and last interior symbol index."""

    names: np.ndarray
    sizes: np.ndarray
    first: np.ndarray
    last: np.ndarray


def window_anchors(words: np.ndarray, starts: np.ndarray, width: int) -> np.ndarray:
    """Return the id of a high-level symbol inside each window of ``width`` words. Equal windows get equal ids.

    Each level excludes boundary symbols that could merge with symbols outside the window. The remaining interior
    depends only on the window's words, and so does any anchor selected from it.
    """
    return _compute_anchors(
        _CompressionLevel(
            words, np.ones(len(words), np.int32), starts, starts + width - 1
        ),
        0,
    )


def _compute_anchors(level: _CompressionLevel, height: int) -> np.ndarray:
    anchors = np.empty(len(level.first), np.uint64)
    if not len(anchors):
        return anchors
    next_level = _compress_pairs(level, height) if height % 2 else _compress_runs(level)
    is_done = (level.last - level.first < _TOP_SYMBOLS) | (
        next_level.first > next_level.last
    )
    interior = np.minimum(
        level.first[is_done, None] + np.arange(_TOP_SYMBOLS), level.last[is_done, None]
    )
    anchors[is_done] = level.names[
        level.first[is_done] + level.sizes[interior].argmax(axis=1)
    ]

    # Adjacent windows quickly converge to the same interior, so deduplicate them before recursing.
    first = next_level.first[~is_done]
    last = next_level.last[~is_done]
    is_distinct = run_starts(first, last)
    next_anchors = _compute_anchors(
        _CompressionLevel(
            next_level.names, next_level.sizes, first[is_distinct], last[is_distinct]
        ),
        height + 1,
    )
    anchors[~is_done] = next_anchors[np.cumsum(is_distinct) - 1]
    return anchors


def _compress_runs(level: _CompressionLevel) -> _CompressionLevel:
    is_start = run_starts(level.names)
    run_offsets = np.flatnonzero(is_start)
    run_lengths = np.diff(run_offsets, append=len(is_start))
    symbols = level.names[run_offsets]
    is_run = run_lengths > 1
    symbols[is_run] = pair_hash(symbols[is_run], run_lengths[is_run])
    parent = np.cumsum(is_start, dtype=np.int32) - 1
    return _CompressionLevel(
        symbols,
        level.sizes[run_offsets] * run_lengths,
        parent[level.first] + 1,
        parent[level.last] - 1,
    )


def _compress_pairs(level: _CompressionLevel, height: int) -> _CompressionLevel:
    is_left = pair_hash(level.names, height).view(np.int64) < 0
    right_indices = np.flatnonzero(is_left[:-1] & ~is_left[1:]) + 1
    is_start = np.ones(len(is_left), bool)
    is_start[right_indices] = False
    parent = np.cumsum(is_start, dtype=np.int32) - 1
    symbols = level.names[is_start]
    sizes = level.sizes[is_start]
    pair_indices = parent[right_indices]
    symbols[pair_indices] = pair_hash(symbols[pair_indices], level.names[right_indices])
    sizes[pair_indices] += level.sizes[right_indices]
    return _CompressionLevel(
        symbols,
        sizes,
        parent[level.first] + ~is_left[level.first],
        parent[level.last] - is_left[level.last],
    )
