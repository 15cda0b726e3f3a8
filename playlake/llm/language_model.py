"""Score documents with stupid backoff (Brants et al., 2007) using corpus-wide n-gram counts."""

from collections.abc import Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playlake.llm.tallies import (
    KeySpace,
    plan_key_space,
    map_blocks_with_lookups,
    sort_keys,
)
from playlake.llm.word_blocks import (
    BLOCK_BYTES,
    WordBlock,
    pair_hash,
    run_starts,
    build_word_blocks,
)
from playlake.session import materialize_and_clean_up, materialize

_SCORE_SCHEMA = (
    "doc_id long, n_words long, n_unseen long, n_backed_off long, log10_score double"
)


def score_documents(
    docs: DataFrame,
    corpus: DataFrame | None = None,
    order: int = 3,
    backoff: float = 0.4,
    passes: int = 4,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Score each word by the longest corpus n-gram ending at that word, and sum the log scores per document.

    Text is split on ASCII whitespace and A-Z is lowercased. A word's score is the n-gram count divided by its context
    count, multiplied by ``backoff`` for each context word dropped. An unseen word scores ``backoff`` times as much as
    a word seen once. If ``corpus`` is omitted, each row is scored against all other rows of ``docs`` (leave-one-out).

    N-grams are exploded to 64-bit hashes, counted in hash-partitioned tables, and joined to those tables without
    pruning. The hash range is processed in ``passes`` passes to reduce peak shuffle storage.

    Returns one row per input row, including duplicates and null ids, with only these columns: ``doc_id``,
    ``n_words``, ``n_unseen``, ``n_backed_off`` (words whose full n-gram is unseen), ``log10_score`` and
    ``perplexity``. Long texts are not truncated. A null or empty text scores 0 and has null perplexity.
    """
    if order < 1 or passes < 1 or not 0 < backoff <= 1:
        raise ValueError(
            "order and passes must be positive, and backoff must be above 0 and at most 1"
        )

    def compute_scores() -> DataFrame:
        blocks, n_words = build_word_blocks(docs, True, block_bytes)
        corpus_blocks, n_known = (
            (blocks, n_words)
            if corpus is None
            else build_word_blocks(corpus, True, block_bytes)
        )
        space = plan_key_space(docs.sparkSession, order * max(n_words, n_known))
        lookups = []
        for turn in range(passes):
            count_fn = partial(
                _count_ngrams, order=order, space=space, turn=turn, passes=passes
            )
            ngrams = space.entries(blocks, count_fn)
            counts = space.totals(
                ngrams if corpus is None else space.entries(corpus_blocks, count_fn)
            )
            lookups.append(materialize(space.join(ngrams, counts)))
        score_fn = partial(
            _score_block,
            order=order,
            backoff=backoff,
            n_known=n_known,
            leave_out=corpus is None,
        )
        return map_blocks_with_lookups(
            blocks, reduce(DataFrame.union, lookups), score_fn, _SCORE_SCHEMA
        )

    mean_log_score = F.try_divide("log10_score", "n_words")
    return materialize_and_clean_up(docs.sparkSession, compute_scores).withColumn(
        "perplexity", F.pow(10.0, -mean_log_score)
    )


def _iter_ngram_hashes(
    block: WordBlock, order: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield n-gram end positions and hashes for n from 1 to ``order``. N-grams never cross document boundaries."""
    word_positions = np.arange(len(block.words)) - np.repeat(
        block.offsets, block.lengths
    )
    hashes = np.zeros_like(block.words)
    for context_length in range(order):
        hashes = pair_hash(np.roll(hashes, 1), block.words)
        ends = np.flatnonzero(word_positions >= context_length)
        yield ends, hashes[ends]


def _count_ngrams(
    block: WordBlock, order: int, space: KeySpace, turn: int, passes: int
) -> tuple[np.ndarray, ...]:
    pass_hashes = [
        space.share(hashes, turn, passes)
        for _, hashes in _iter_ngram_hashes(block, order)
    ]
    return np.unique(np.concatenate(pass_hashes), return_counts=True)


def _counts_by_position(
    block: WordBlock, counts: np.ndarray, order: int, leave_out: bool
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Like :func:`_iter_ngram_hashes`, with counts instead of hashes. ``counts`` has one entry per distinct hash."""
    ends_by_length, hashes_by_length = zip(
        *_iter_ngram_hashes(block, order), strict=True
    )
    hashes, sort_indices = sort_keys(np.concatenate(hashes_by_length))
    doc_indices = np.repeat(
        np.arange(len(block.lengths), dtype=np.int32), block.lengths
    )
    # The sort is stable, so equal n-grams from the same document are contiguous.
    run_offsets = np.flatnonzero(
        run_starts(
            hashes,
            np.concatenate([doc_indices[ends] for ends in ends_by_length])[
                sort_indices
            ],
        )
    )
    in_doc_counts = np.diff(run_offsets, append=len(hashes))
    corpus_counts = counts[np.cumsum(run_starts(hashes[run_offsets])) - 1]
    ngram_counts = np.empty(len(hashes), np.int64)
    ngram_counts[sort_indices] = np.repeat(
        corpus_counts - in_doc_counts if leave_out else corpus_counts, in_doc_counts
    )
    return zip(
        ends_by_length,
        np.split(ngram_counts, np.cumsum([len(ends) for ends in ends_by_length])[:-1]),
        strict=True,
    )


def _score_block(
    block: WordBlock,
    counts: np.ndarray,
    order: int,
    backoff: float,
    n_known: int,
    leave_out: bool,
) -> pa.RecordBatch:
    doc_indices = np.repeat(np.arange(len(block.lengths)), block.lengths)
    counts_by_length = _counts_by_position(block, counts, order, leave_out)
    _, lower_order_counts = next(counts_by_length)
    unseen = lower_order_counts == 0
    n_corpus_words = np.maximum(n_known - leave_out * block.lengths, 1)
    scores = np.where(unseen, backoff, lower_order_counts) / n_corpus_words[doc_indices]
    backed_off = unseen.copy()
    for ends, ngram_counts in counts_by_length:
        scores[ends] = np.where(
            ngram_counts > 0,
            ngram_counts / np.maximum(lower_order_counts[ends - 1], 1),
            backoff * scores[ends],
        )
        backed_off[ends] = ngram_counts == 0
        lower_order_counts[ends] = ngram_counts

    def sum_per_doc(values: np.ndarray) -> np.ndarray:
        return np.bincount(doc_indices, values, len(block.lengths)).astype(np.float64)

    return pa.record_batch(
        {
            "doc_id": block.origins.field("doc_id"),
            "n_words": block.lengths,
            "n_unseen": sum_per_doc(unseen).astype(np.int64),
            "n_backed_off": sum_per_doc(backed_off).astype(np.int64),
            "log10_score": sum_per_doc(np.log10(scores)),
        }
    )
