"""Streaming byte-level BPE encoder and decoder with bounded state."""

import codecs
import re
from array import array
from collections.abc import Iterable, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import regex

from playlake.llm.vocabulary import Vocabulary

_WORD_CACHE_SIZE = 1 << 19
# Longer words are not cached, and longer pieces (pre-tokens) go through the bounded buffer.
_SHORT_LENGTH_LIMIT = 64

# A space followed by non-whitespace always starts a new piece and does not affect the preceding pieces.
_WORD_BREAK = re.compile(r" (?=\S)")
_UP_TO_LAST_BREAK = re.compile(r"(?s).*(?= \S)|")


class Encoder:
    """Encodes text incrementally, emitting each token as a 32-bit id once no further input can change it.

    Between chunks it buffers a few dozen characters, plus about twice the lookahead in bytes of an incomplete piece.
    It also caches the token ids of a bounded number of short words.
    """

    def __init__(self, vocabulary: Vocabulary):
        self._vocabulary = vocabulary
        self._pieces = regex.compile(vocabulary.piece_pattern).findall
        special_tokens = sorted(vocabulary.special_ids, key=len, reverse=True)
        self._around_specials = regex.compile(
            f"({'|'.join(map(regex.escape, special_tokens)) or '(?!)'})"
        ).split
        self._special_prefix = max(map(len, special_tokens), default=1) - 1
        # Cache of packed token ids by word. Each word is encoded with a leading space.
        self._words: dict[str, bytes] = {}
        self._unsplit = ""
        self._unmerged = b""

    @property
    def held_bytes(self) -> int:
        """The number of input bytes buffered but not yet emitted."""
        return len(self._unsplit.encode()) + len(self._unmerged)

    def expect(self, text: str) -> None:
        """Warm the cache by batch-encoding the uncached words in upcoming text. This only affects performance."""
        if len(self._words) >= _WORD_CACHE_SIZE:
            self._words.clear()
        uncached = set(text.split(" ")).difference(self._words)
        new_words = [
            word
            for word in uncached
            if 0 < len(word) <= _SHORT_LENGTH_LIMIT and not word[0].isspace()
        ]
        ids, starts = self._vocabulary.merge_all(
            list(map(str.encode, self._pieces(" ".join(["", *new_words]))))
        )
        offsets = (
            np.searchsorted(
                starts, np.cumsum([0, *(1 + len(word.encode()) for word in new_words)])
            )
            * ids.itemsize
        )
        packed = ids.tobytes()
        self._words.update(
            zip(
                new_words,
                (packed[start:end] for start, end in pairwise(offsets.tolist())),
                strict=True,
            )
        )

    def feed(self, chunk: str, final: bool = False) -> bytes:
        """Consume ``chunk`` and return the finalized ids. ``final`` flushes the buffers, ready for the next text."""
        *segments, remainder = self._around_specials(self._unsplit + chunk)
        emitted = []
        for text, special_token in zip(segments[::2], segments[1::2], strict=True):
            emitted += [
                self._complete(text),
                _pack_ids([self._vocabulary.special_ids[special_token]]),
            ]
        self._unsplit = ""
        emitted.append(self._complete(remainder) if final else self._advance(remainder))
        return b"".join(emitted)

    def _complete(self, text: str) -> bytes:
        """Fully encode text that ends on a piece boundary."""
        first, *words = text.split(" ")
        cached_ids = list(map(self._words.get, words))
        if all(cached_ids):
            return self._close(self._pieces(first)) + b"".join(cached_ids)
        first, *words = _WORD_BREAK.split(text)
        first_ids = self._close(self._pieces(first))
        return first_ids + b"".join(
            self._words.get(word) or self._close(self._pieces(f" {word}"))
            for word in words
        )

    def _advance(self, text: str) -> bytes:
        """Encode the stable prefix of partial text and buffer the rest, which may begin a special token."""
        safe_end = max(0, len(text) - self._special_prefix)
        last_break = _UP_TO_LAST_BREAK.match(text, 0, safe_end).end()
        emitted = self._complete(text[:last_break])
        pieces = self._pieces(text[last_break:safe_end])
        # The pattern looks ahead at most two characters, so a piece followed by two characters is complete.
        n_pending = 1 if pieces and len(pieces[-1]) > 1 else 2
        emitted = emitted + self._close(pieces[:-n_pending])
        pending = pieces[-n_pending:]
        if pending and len(pending[0]) > _SHORT_LENGTH_LIMIT:
            # Keep the last two characters of a run so the next split matches them as the same kind of run.
            emitted += self._extend(pending[0][:-2].encode())
            pending[0] = pending[0][-2:]
        self._unsplit = "".join(pending) + text[safe_end:]
        return emitted

    def _close(self, pieces: Sequence[str]) -> bytes:
        """Encode complete pieces. The first one completes the buffered piece, if there is one."""
        emitted = []
        for piece in pieces:
            data = piece.encode()
            if self._unmerged or len(piece) > _SHORT_LENGTH_LIMIT:
                emitted.append(self._extend(data))
                data, self._unmerged = self._unmerged, b""
            emitted.append(_pack_ids(self._vocabulary.merge(data)))
        return b"".join(emitted)

    def _extend(self, data: bytes) -> bytes:
        """Append bytes to the buffered piece and emit the tokens followed by at least ``lookahead`` bytes."""
        lookahead = max(self._vocabulary.lookahead, 1)
        stable_ids = []
        for start in range(0, len(data), lookahead):
            buffer = self._unmerged + data[start : start + lookahead]
            consumed = 0
            for token_id in self._vocabulary.merge(buffer):
                end = consumed + len(self._vocabulary.tokens[token_id])
                if end + lookahead > len(buffer):
                    break
                stable_ids.append(token_id)
                consumed = end
            self._unmerged = buffer[consumed:]
        return _pack_ids(stable_ids)


def _pack_ids(ids: Iterable[int]) -> bytes:
    return array("i", ids).tobytes()


class Decoder:
    """Decodes token ids incrementally, emitting each character once complete and buffering at most three bytes.

    Invalid UTF-8 is replaced with U+FFFD, and out-of-vocabulary ids are skipped.
    """

    def __init__(self, tokens: dict[int, bytes]):
        self._tokens = pa.array(
            [tokens.get(token_id, b"") for token_id in range(max(tokens) + 1)]
        )
        self._characters = codecs.getincrementaldecoder("utf-8")(errors="replace")

    def feed(self, ids: Sequence[int], final: bool = False) -> str:
        """Consume ``ids`` and return the newly decoded text. ``final`` flushes the buffer, ready for the next text."""
        ids = np.asarray(ids)
        tokens = self._tokens.take(
            ids[(ids >= 0) & (ids < len(self._tokens))].astype(np.int32)
        )
        return self._characters.decode(
            tokens.buffers()[2][: tokens.total_values_length].to_pybytes(), final
        )
