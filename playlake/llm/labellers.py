"""Heuristic labellers that vote on whether a text is prose.

The heuristics overlap so that each type of low-quality text triggers several of them.
"""

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow.compute as pc

from playlake.llm.label_model import ABSTAIN, BAD, GOOD
from playlake.llm.word_blocks import pair_hash, run_starts
from playlake.llm.words import WordBatch


@dataclass(frozen=True)
class Labeller:
    """Labels each text in a batch by comparing its ``measure`` with the inclusive ``good`` and ``bad`` thresholds.

    Abstains on values between the thresholds and on texts with fewer than ``min_words`` words.
    """

    measure: Callable[[WordBatch], np.ndarray]
    good: float
    bad: float
    min_words: int = 1

    def votes(self, words: WordBatch) -> np.ndarray:
        """Return ``GOOD``, ``BAD`` or ``ABSTAIN`` for each text."""
        scaled_score = (self.measure(words) - self.good) / (self.bad - self.good)
        return np.select(
            [words.lengths < self.min_words, scaled_score <= 0, scaled_score >= 1],
            [ABSTAIN, GOOD, BAD],
            ABSTAIN,
        )


def _make_match_rate_measure(pattern: str) -> Callable[[WordBatch], np.ndarray]:
    return lambda words: words.mean(
        pc.count_substring_regex(words.spellings, pattern).to_numpy()[words.codes]
    )


def _consecutive_repeat_rate(words: WordBatch) -> np.ndarray:
    return words.mean(words.codes == words.previous())


def _distinct(words: WordBatch, values: np.ndarray) -> np.ndarray:
    """Count the distinct values in each text, given one 32-bit value per word."""
    packed_keys = np.sort(words.texts << 32 | values)
    return np.bincount(
        packed_keys[run_starts(packed_keys)] >> 32, minlength=len(words.lengths)
    )


def _lexical_diversity(words: WordBatch) -> np.ndarray:
    """Compute Herdan's C, which is much less sensitive to text length than the plain type-token ratio."""
    return np.log(np.maximum(_distinct(words, words.codes), 1)) / np.log(
        np.maximum(words.lengths, 2)
    )


def _bigram_diversity(words: WordBatch) -> np.ndarray:
    bigram_hashes = pair_hash(
        words.codes.astype(np.uint64), words.previous() + 1
    ).astype(np.uint32)
    return _distinct(words, bigram_hashes) / np.maximum(words.lengths, 1)


LABELLERS = {
    "symbols": Labeller(_make_match_rate_measure(r"[#*$%&|<>]"), good=0.05, bad=0.25),
    "punctuation": Labeller(
        _make_match_rate_measure(r"[\pP\pS]"), good=0.3, bad=0.5, min_words=20
    ),
    "stray_punctuation": Labeller(
        _make_match_rate_measure(r"[\pP\pS]{2,}|^[\pP\pS]$"), good=0.1, bad=0.3
    ),
    "capitals": Labeller(
        _make_match_rate_measure(r"\p{Lu}{2,}"), good=0.1, bad=0.4, min_words=5
    ),
    "stutters": Labeller(_consecutive_repeat_rate, good=0.05, bad=0.3, min_words=10),
    "short_words": Labeller(
        _make_match_rate_measure(r"^\pL{1,3}$"), good=0.15, bad=0.05, min_words=30
    ),
    "word_variety": Labeller(_lexical_diversity, good=0.82, bad=0.75, min_words=20),
    "pair_variety": Labeller(_bigram_diversity, good=0.6, bad=0.45, min_words=20),
}
