"""Byte-level BPE vocabulary: tokens, merge rules and the lookahead an encoder requires."""

import json
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from functools import cached_property
from itertools import pairwise, repeat
from typing import Self

import numpy as np
import pandas as pd
import regex
from tokenizers import Regex
from tokenizers.pre_tokenizers import Split


def compute_safe_lookahead(merges: Iterable[tuple[bytes, bytes]]) -> int:
    """Return a lookahead, in bytes, beyond which further input cannot change a token.

    Unread input can change the last token only through a merge with that token on the left. That can in turn change
    the preceding token, but only through a later merge whose right side starts with the affected token, and so on.
    The longest such chain of increasing-rank merges, measured in bytes, bounds how far back a change can propagate
    (cf. Berglund and van der Merwe, 2023).
    """
    chain_bytes: dict[bytes, int] = {}
    for left, right in merges:
        right_chain_bytes = max(
            chain_bytes.get(right[:length], 0) for length in range(1, len(right) + 1)
        )
        chain_bytes[left] = max(chain_bytes.get(left, 0), right_chain_bytes + len(left))
    return max(chain_bytes.values(), default=0)


@dataclass(frozen=True)
class Vocabulary:
    """Tokens, merge rules and pre-tokenization pattern of a byte-level BPE tokenizer."""

    tokens: dict[int, bytes]
    byte_ids: list[int]
    ranks: dict[tuple[int, int], int]
    merged_ids: list[int]
    special_ids: dict[str, int]
    lookahead: int
    piece_pattern: str

    @classmethod
    def from_json(cls, content: str) -> Self:
        """Parse the ``tokenizers`` JSON format, rejecting unsupported settings that would change the output."""
        config = json.loads(content)
        _check_supported(config)
        char_to_byte = _bytes_by_character()

        def to_bytes(token: str) -> bytes:
            return (
                bytes(map(char_to_byte.get, token))
                if set(token) <= char_to_byte.keys()
                else token.encode()
            )

        special_ids = {
            token["content"]: token["id"] for token in config["added_tokens"]
        }
        ids = {
            to_bytes(token): token_id
            for token, token_id in config["model"]["vocab"].items()
        }
        pairs = (
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in config["model"]["merges"]
        )
        merges = [(to_bytes(left), to_bytes(right)) for left, right in pairs]
        rank_by_token = {
            left + right: rank for rank, (left, right) in enumerate(merges)
        }
        if any(
            rank_by_token.get(part, -1) >= rank
            for rank, merge in enumerate(merges)
            for part in merge
        ):
            raise ValueError(
                "a merge uses a token that a later merge makes, so no lookahead is sure to suffice"
            )
        if len(set(merges)) < len(merges):
            raise ValueError("a merge is listed twice")
        return cls(
            tokens={token_id: token for token, token_id in ids.items()}
            | {token_id: to_bytes(token) for token, token_id in special_ids.items()},
            byte_ids=[ids[bytes([byte])] for byte in range(256)],
            ranks={
                (ids[left], ids[right]): rank
                for rank, (left, right) in enumerate(merges)
            },
            merged_ids=[ids[left + right] for left, right in merges],
            special_ids=special_ids,
            lookahead=compute_safe_lookahead(merges),
            piece_pattern=_build_pretokenizer_pattern(),
        )

    def merge(self, data: bytes) -> list[int]:
        """Encode a bounded byte sequence as token IDs, applying the lowest-rank merge first, leftmost on ties."""
        no_merge_rank = len(self.merged_ids)
        get_rank = self.ranks.get
        ids = list(map(self.byte_ids.__getitem__, data))
        ranks = list(map(get_rank, pairwise(ids), repeat(no_merge_rank)))
        while ranks and (rank := min(ranks)) < no_merge_rank:
            position = ranks.index(rank)
            ids[position] = merged_id = self.merged_ids[rank]
            del ids[position + 1], ranks[position]
            if position:
                ranks[position - 1] = get_rank(
                    (ids[position - 1], merged_id), no_merge_rank
                )
            if position < len(ranks):
                ranks[position] = get_rank(
                    (merged_id, ids[position + 1]), no_merge_rank
                )
        return ids

    def merge_all(self, pieces: Sequence[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Run a vectorized :meth:`merge` over many short pieces, returning all token IDs and their byte offsets."""
        pair_index, merged_ids = self._merge_arrays
        data = np.frombuffer(b"".join(pieces), np.uint8)
        bounds = np.cumsum([0, *map(len, pieces)])
        # Insert a sentinel ID that never merges before, between and after the pieces.
        ids, offsets = np.insert(np.take(self.byte_ids, data), bounds, -1), np.insert(
            np.arange(len(data)), bounds, -1
        )

        def get_pair_ranks(left_positions: np.ndarray) -> np.ndarray:
            return pair_index.get_indexer(
                ids[left_positions] << 32 | ids[left_positions + 1]
            ).astype(np.uint32)

        ranks = np.append(get_pair_ranks(np.arange(len(ids) - 1)), len(merged_ids))
        while True:
            best_merges = np.minimum.reduceat(
                ranks << 30 | np.arange(len(ids)), np.flatnonzero(ids < 0)
            )
            positions = best_merges[best_merges >> 30 < len(merged_ids)] & (1 << 30) - 1
            if not len(positions):
                return ids[ids >= 0].astype(np.int32), offsets[ids >= 0]
            ids[positions] = merged_ids[ranks[positions]]
            remaining = np.delete(np.arange(len(ids)), positions + 1)
            ids, offsets, ranks = ids[remaining], offsets[remaining], ranks[remaining]
            positions -= np.arange(len(positions))
            ranks[positions - 1], ranks[positions] = get_pair_ranks(
                positions - 1
            ), get_pair_ranks(positions)

    @cached_property
    def _merge_arrays(self) -> tuple[pd.Index, np.ndarray]:
        return pd.Index(
            [left << 32 | right for left, right in self.ranks], np.int64
        ), np.array(self.merged_ids)


def _check_supported(config: dict) -> None:
    model = config["model"]
    pretokenizer = config["pre_tokenizer"] or {}
    unsupported = [
        config["normalizer"],
        pretokenizer.get("add_prefix_space"),
        not pretokenizer.get("use_regex", True),
    ]
    unsupported += map(
        model.get,
        ("dropout", "continuing_subword_prefix", "end_of_word_suffix", "ignore_merges"),
    )
    unsupported += [
        token[key]
        for token in config["added_tokens"]
        for key in ("single_word", "lstrip", "rstrip")
    ]
    if (
        model.get("type") != "BPE"
        or pretokenizer.get("type") != "ByteLevel"
        or any(unsupported)
    ):
        raise ValueError("only plain byte-level BPE is supported")


def _bytes_by_character() -> dict[str, int]:
    """Map the characters used in vocabulary files to their byte values.

    Visible Latin-1 bytes represent themselves; the rest are assigned consecutive code points from U+0100.
    """
    visible = [
        byte for byte in range(256) if chr(byte).isprintable() and chr(byte) != " "
    ]
    remapped = sorted(set(range(256)) - set(visible))
    return {chr(byte): byte for byte in visible} | {
        chr(256 + index): byte for index, byte in enumerate(remapped)
    }


def _build_pretokenizer_pattern() -> str:
    """Build the byte-level split regex, limiting letters and digits to the Unicode version ``tokenizers`` uses."""
    alphanumerics = "".join(
        regex.findall(r"[\p{L}\p{N}]+", "".join(map(chr, range(0x110000))))
    )
    unknown_runs = Split(Regex(r"[\p{L}\p{N}]+"), "removed").pre_tokenize_str(
        alphanumerics
    )
    unknown_codes = {ord(character) for run, _ in unknown_runs for character in run}
    letter, digit = r"\p{L}", r"\p{N}"
    if unknown_codes:
        starts, ends = (
            sorted(code for code in unknown_codes if code + step not in unknown_codes)
            for step in (-1, 1)
        )
        char_ranges = "".join(
            f"{chr(start)}-{chr(end)}" for start, end in zip(starts, ends, strict=True)
        )
        # Check the bounding range first so that common letters skip the individual ranges.
        excluded = f"[[{chr(starts[0])}-{chr(ends[-1])}]&&[{char_ranges}]]"
        letter = f"[{letter}--{excluded}]"
        digit = f"[{digit}--{excluded}]"
    return rf"(?V1)'(?:s|t|re|ve|m|ll|d)| ?{letter}+| ?{digit}+| ?[^\s{letter}{digit}]+|\s+(?!\S)|\s+"
