"""Substring deduplication: remove long passages that already appear in an earlier document."""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playlake.functions.arrays import bind
from playlake.llm.documents import (
    ROW_KEY,
    WORD,
    join_on_row_key,
    or_empty,
    count_span_words,
    extract_words,
)
from playlake.llm.recompression import window_anchors
from playlake.llm.tallies import (
    KEY_128,
    combine_by_key,
    index_keys,
    plan_key_space,
    map_blocks_with_lookups,
    sort_keys,
)
from playlake.llm.word_blocks import (
    BLOCK_BYTES,
    BLOCK_SCHEMA,
    ORIGIN_TYPE,
    WordBlock,
    pair_hash,
    concat_ranges,
    run_starts,
    store_blocks,
    build_word_blocks,
)
from playlake.session import materialize_and_clean_up

_SPAN_SCHEMA = "first_word long, end_word long"
_KEYED_SPAN_SCHEMA = f"doc_id long, text_hash long, {_SPAN_SCHEMA}"


def dedup_substrings(
    docs: DataFrame, window: int = 50, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Remove every sequence of ``window`` consecutive words that also appears in a document with a smaller id.

    Words are split on ASCII whitespace and compared without normalization, and windows are matched against the
    original input. Recompression assigns each window an anchor that is shared by identical windows and by about ten
    neighbours. Only spans whose anchor also occurs in another row are verified, using a 128-bit fingerprint per window.

    All rows are returned, with ``n_words``, ``removed_spans`` (zero-based word positions, end-exclusive), ``n_removed``
    and ``kept_text``, which preserves each word's trailing whitespace. Null and empty texts have no words; long texts
    are processed in full. Duplicates within a document, or among rows with the same id, are kept. Rows with a null id
    are excluded from matching and keep their text.
    """
    if window < 1:
        raise ValueError("a window has one word at least")
    duplicates_df = materialize_and_clean_up(
        docs.sparkSession, lambda: _find_duplicate_spans(docs, window, block_bytes)
    )
    spans = F.coalesce(
        "removed_spans", F.array().cast(f"array<struct<{_SPAN_SCHEMA}>>")
    )
    text = or_empty(F.col("text"))
    return join_on_row_key(docs, duplicates_df, "removed_spans").withColumns(
        {
            "removed_spans": spans,
            "n_words": F.regexp_count(text, F.lit(WORD)).cast("long"),
            "n_removed": count_span_words(spans),
            "kept_text": F.when(F.size(spans) == 0, text).otherwise(
                _remove_spans(text, spans)
            ),
        }
    )


def _remove_spans(text: Column, spans: Column) -> Column:
    def slice_outside_spans(words: Column) -> Column:
        starts = F.array_prepend(spans["end_word"].cast("array<int>"), 0)
        ends = F.array_append(spans["first_word"].cast("array<int>"), F.size(words))
        return F.zip_with(
            starts, ends, lambda start, end: F.slice(words, start + 1, end - start)
        )

    return F.array_join(
        F.flatten(bind(extract_words(text, rf"{WORD}\s*"), slice_outside_spans)), ""
    )


def _find_candidate_blocks(docs: DataFrame, width: int, block_bytes: int) -> DataFrame:
    """Return blocks of candidate spans, whose window anchors occur in more than one row."""
    blocks_df, n_words = build_word_blocks(
        docs.filter(F.col("doc_id").isNotNull()), False, block_bytes
    )
    key_space = plan_key_space(docs.sparkSession, n_words)
    counts_df = key_space.combined(
        key_space.entries(blocks_df, partial(_count_anchors, width=width)), np.add
    )
    return map_blocks_with_lookups(
        blocks_df,
        counts_df,
        partial(_extract_candidate_spans, width=width),
        BLOCK_SCHEMA,
    )


def _find_duplicate_spans(docs: DataFrame, width: int, block_bytes: int) -> DataFrame:
    spark = docs.sparkSession
    candidates_df, n_candidate_words = store_blocks(
        spark, partial(_find_candidate_blocks, docs, width, block_bytes)
    )
    key_space = plan_key_space(spark, n_candidate_words, KEY_128)
    min_ids_df = key_space.combined(
        key_space.entries(candidates_df, partial(_min_doc_id_per_window, width=width)),
        np.minimum,
    )
    spans_df = map_blocks_with_lookups(
        candidates_df,
        min_ids_df,
        partial(_find_block_duplicates, width=width),
        _KEYED_SPAN_SCHEMA,
    )
    sorted_spans = F.sort_array(F.collect_set(F.struct("first_word", "end_word")))
    return spans_df.groupBy(*ROW_KEY).agg(sorted_spans.alias("removed_spans"))


def _window_positions(block: WordBlock, width: int) -> tuple[np.ndarray, np.ndarray]:
    return block.first_positions(np.maximum(block.lengths - width + 1, 0))


def _count_anchors(block: WordBlock, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return a block's distinct anchors and the number of texts that contain each."""
    text_indices, starts = _window_positions(block, width)
    anchors = window_anchors(block.words, starts, width)
    is_run_start = run_starts(text_indices, anchors)
    sorted_anchors, order = sort_keys(anchors[is_run_start])
    return np.unique(
        sorted_anchors[run_starts(sorted_anchors, text_indices[is_run_start][order])],
        return_counts=True,
    )


def _extract_candidate_spans(
    block: WordBlock, counts: np.ndarray, width: int
) -> pa.RecordBatch:
    text_indices, starts = _window_positions(block, width)
    anchors = window_anchors(block.words, starts, width)
    is_run_start = run_starts(text_indices, anchors)
    _, inverse = index_keys(anchors[is_run_start])
    is_candidate = (counts[inverse] > 1)[np.cumsum(is_run_start) - 1]
    return _extract_covered_spans(
        block, text_indices[is_candidate], starts[is_candidate], width
    ).as_row()


def _extract_covered_spans(
    block: WordBlock, text_indices: np.ndarray, starts: np.ndarray, width: int
) -> WordBlock:
    """Merge overlapping or adjacent windows into spans and return a block with one text per span."""
    is_span_start = run_starts(text_indices) | (np.diff(starts, prepend=0) > width)
    source_indices = text_indices[is_span_start]
    span_starts = starts[is_span_start]
    lengths = starts[np.roll(is_span_start, -1)] + width - span_starts
    doc_ids, text_hashes, first_words = block.origins.take(source_indices).flatten()
    origins = [
        doc_ids,
        text_hashes,
        pa.array(first_words.to_numpy() + span_starts - block.offsets[source_indices]),
    ]
    return WordBlock(
        pa.StructArray.from_arrays(origins, fields=ORIGIN_TYPE),
        lengths,
        block.words[concat_ranges(span_starts, lengths)],
    )


def _fingerprint_windows(
    words: np.ndarray, starts: np.ndarray, width: int
) -> np.ndarray:
    """Return a 128-bit fingerprint per window: two independent hashes, each computed by prefix doubling."""
    halves = []
    for seed in (1, 2):
        hashes, length = pair_hash(words, seed), 1
        while length < width:
            step = min(length, width - length)
            hashes = pair_hash(hashes[:-step], hashes[step:])
            length = length + step
        halves.append(hashes[starts])
    return np.column_stack(halves).view(KEY_128).ravel()


def _min_doc_id_per_window(
    block: WordBlock, width: int
) -> tuple[np.ndarray, np.ndarray]:
    text_indices, starts = _window_positions(block, width)
    doc_ids = block.origins.field("doc_id").to_numpy()[text_indices]
    return combine_by_key(
        _fingerprint_windows(block.words, starts, width), doc_ids, np.minimum
    )[:2]


def _find_block_duplicates(
    block: WordBlock, holders: np.ndarray, width: int
) -> pa.RecordBatch:
    text_indices, starts = _window_positions(block, width)
    _, inverse = index_keys(_fingerprint_windows(block.words, starts, width))
    is_duplicate = (
        holders[inverse] < block.origins.field("doc_id").to_numpy()[text_indices]
    )
    duplicates = _extract_covered_spans(
        block, text_indices[is_duplicate], starts[is_duplicate], width
    )
    spans = pa.RecordBatch.from_struct_array(duplicates.origins)
    return spans.append_column(
        "end_word", pa.array(spans["first_word"].to_numpy() + duplicates.lengths)
    )
