"""Benchmark contamination detection using an Aho-Corasick automaton."""

import math
import re
from collections import defaultdict
from collections.abc import Sequence

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from playlake.llm.documents import (
    ascii_lower,
    count_span_words,
    with_struct_fields,
    word_ngrams,
    extract_words,
)
from playlake.session import materialize, materialize_with_metric

# Matches runs of digits, a-z and non-ASCII characters in lowercased text.
_WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
_WORD_IN_ANY_CASE = re.compile(r"[0-9A-Za-z\x80-\U0010FFFF]+")
# Lowercases word bytes and maps all other bytes to spaces.
_BYTE_NORMALIZATION_TABLE = bytes(
    byte if _WORD_IN_ANY_CASE.match(chr(byte)) else ord(" ") for byte in range(256)
).lower()

_SPAN = pa.struct(
    [
        (name, pa.int64())
        for name in ("first_word", "end_word", "first_char", "end_char")
    ]
)
_SCAN_RESULT_TYPE = pa.struct(
    [
        ("n_words", pa.int64()),
        ("hit_spans", pa.list_(_SPAN)),
        ("item_ids", pa.list_(pa.string())),
    ]
)


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    text_columns: Sequence[str] = ("text",),
    window: int = 10,
    automaton_bytes: int = 4 << 20,
) -> DataFrame:
    """Flag the spans in each document that match ``window`` consecutive words of a benchmark item.

    ``benchmark`` has an ``item_id`` and the ``text_columns``, such as a question and an answer. A benchmark text
    shorter than ``window`` words forms a single n-gram. ASCII case, punctuation and whitespace are ignored on both
    sides. One automaton holds all n-grams and scans each text once, without a shuffle. It uses about 40 times the
    memory of its n-grams, so if they exceed ``automaton_bytes`` they are hash-partitioned across several automata,
    with one pass per automaton.

    Returns every input row with ``n_words``, ``hit_spans`` (merged, end-exclusive word and code point offsets into
    the original text), ``item_ids`` (distinct, sorted as strings), ``n_hit`` and ``contaminated``. A row's result
    depends only on its text, so null and duplicate document IDs have no effect. Null and empty texts have no words,
    and long texts are not truncated. Items with the same ID are treated as one item. Items with a null ID still
    produce matches but are omitted from ``item_ids``.
    """
    passages = benchmark.select(
        F.col("item_id").cast("string"),
        F.explode(F.array(*text_columns)).alias("passage"),
    )
    words = extract_words(ascii_lower(F.col("passage")), _WORD)
    ngrams = passages.select(
        "item_id", F.explode(word_ngrams(words, window)).alias("window")
    ).distinct()
    ngrams, total_bytes = materialize_with_metric(
        ngrams, F.sum(F.octet_length(F.concat_ws("", "item_id", "window")))
    )
    n_shards = max(1, math.ceil(total_bytes / automaton_bytes))

    empty_results = {
        name: F.array().cast(from_arrow_type(_SCAN_RESULT_TYPE[name].type))
        for name in ("hit_spans", "item_ids")
    }
    scanned = docs.withColumns(empty_results)
    for shard in range(n_shards):
        automaton = _build_automaton(
            ngrams.where(F.pmod(F.xxhash64("item_id", "window"), n_shards) == shard)
        )
        scanned = _scan(materialize(scanned) if shard else scanned, automaton)
    return scanned.withColumns(
        {
            "n_hit": count_span_words(F.col("hit_spans")),
            "contaminated": F.size("hit_spans") > 0,
        }
    )


def _encode_for_automaton(words: Sequence[bytes]) -> str:
    """Encode words as one character per byte, padded with spaces so that n-grams only match whole words."""
    return f" {b' '.join(words).decode('latin-1')} "


def _build_automaton(ngrams: DataFrame) -> ahocorasick.Automaton | None:
    item_ids_by_ngram = defaultdict(set)
    for item_id, ngram in ngrams.collect():
        item_ids_by_ngram[tuple(ngram.encode().split())].add(item_id)
    if not item_ids_by_ngram:
        return None
    automaton = ahocorasick.Automaton()
    for words, item_ids in item_ids_by_ngram.items():
        automaton.add_word(
            _encode_for_automaton(words), (len(words), tuple(item_ids - {None}))
        )
    automaton.make_automaton()
    return automaton


def _scan(docs: DataFrame, automaton: ahocorasick.Automaton | None) -> DataFrame:
    automaton_bc = docs.sparkSession.sparkContext.broadcast(automaton)

    @F.arrow_udf(from_arrow_type(_SCAN_RESULT_TYPE))
    def scan(texts: pa.Array, spans: pa.Array, item_ids: pa.Array) -> pa.Array:
        rows = zip(texts, spans.to_pylist(), item_ids.to_pylist(), strict=True)
        return pa.array(
            [
                _find_matches(automaton_bc.value, text.as_py() or b"", *prior_matches)
                for text, *prior_matches in rows
            ],
            _SCAN_RESULT_TYPE,
        )

    return with_struct_fields(
        docs, scan(F.col("text").cast("binary"), "hit_spans", "item_ids")
    )


def _find_matches(
    automaton: ahocorasick.Automaton | None,
    text: bytes,
    spans: list[dict],
    item_ids: list[str],
) -> dict:
    """Find matches in ``text`` and merge them with the spans and item IDs from earlier passes."""
    words = text.translate(_BYTE_NORMALIZATION_TABLE).split()
    encoded_text = _encode_for_automaton(words)
    hits = [(span["first_word"], span["end_word"]) for span in spans]
    matched_ids = set(item_ids)
    prev_offset = end_word = 0
    for end_offset, (ngram_length, ngram_item_ids) in (
        automaton.iter(encoded_text) if automaton else ()
    ):
        end_word += encoded_text.count(" ", prev_offset, end_offset)
        prev_offset = end_offset
        hits.append((end_word - ngram_length, end_word))
        matched_ids.update(ngram_item_ids)
    return {
        "n_words": len(words),
        "hit_spans": _merge_and_locate_spans(hits, text) if hits else [],
        "item_ids": sorted(matched_ids),
    }


def _merge_and_locate_spans(
    hits: list[tuple[int, int]], text: bytes
) -> list[tuple[int, int, int, int]]:
    """Merge overlapping or adjacent word ranges and add their character offsets in the original text."""
    merged = []
    for start, end in sorted(hits):
        if merged and start <= merged[-1][1]:
            merged[-1][1] = max(merged[-1][1], end)
        else:
            merged.append([start, end])
    boundary_indices = {index for start, end in merged for index in (start, end - 1)}
    words = enumerate(_WORD_IN_ANY_CASE.finditer(text.decode(errors="replace")))
    char_offsets = {
        index: word.span() for index, word in words if index in boundary_indices
    }
    return [
        (start, end, char_offsets[start][0], char_offsets[end - 1][1])
        for start, end in merged
    ]
