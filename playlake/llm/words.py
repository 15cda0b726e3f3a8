"""Split batches of texts into dictionary-encoded words, so string operations run once per distinct word."""

from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash


@dataclass(frozen=True)
class WordBatch:
    """Dictionary-encoded words of a batch of texts.

    ``spellings`` is the dictionary. For each word in order, ``codes`` holds its dictionary index and ``texts`` the
    index of its source text. ``lengths`` holds the word count of each text.
    """

    spellings: pa.Array
    codes: np.ndarray
    texts: np.ndarray
    lengths: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> Self:
        """Split texts on ASCII whitespace, treating null texts as empty."""
        tokens = pc.ascii_split_whitespace(texts.fill_null(""))
        encoded = tokens.flatten().dictionary_encode()
        is_word = pc.binary_length(tokens.flatten()).to_numpy() > 0
        text_indices = tokens.value_parent_indices().to_numpy()[is_word]
        codes = encoded.indices.to_numpy()[is_word]
        return cls(
            encoded.dictionary,
            codes,
            text_indices,
            np.bincount(text_indices, minlength=len(texts)),
        )

    def mean(self, values: np.ndarray) -> np.ndarray:
        """Average per-word ``values`` within each text, returning 0 for texts with no words."""
        return np.bincount(self.texts, values, len(self.lengths)) / np.maximum(
            self.lengths, 1
        )

    def previous(self) -> np.ndarray:
        """Return the preceding word's code for each word, or -1 for the first word of a text."""
        return np.where(
            np.diff(self.texts, prepend=-1) == 0, np.roll(self.codes, 1), -1
        )


def hash_strings(strings: pa.Array) -> np.ndarray:
    """Compute the 64-bit XXH3 hash of each string."""
    encoded = strings.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxhash.xxh3_64_intdigest, encoded), np.uint64, len(encoded))
