"""Test Stupid Backoff scores against a recursive reference implementation."""

import math
import random
from collections import Counter

import pytest

from playlake.llm import queries
from playlake.llm.language_model import score_documents
from tests.llm.corpus import EDGE_CASE_ROWS, ascii_lower, generate_prose, split, table
from tests.support.compare import assert_same_rows


def count_ngrams(text, order):
    words = split(ascii_lower(text or ""))
    counts = Counter(
        tuple(words[i : i + n])
        for n in range(1, order + 1)
        for i in range(len(words) - n + 1)
    )
    counts[()] = len(words)
    return counts


def brute_force(rows, corpus=None, order=3, backoff=0.4):
    corpus_counts = Counter()
    for _, text in rows if corpus is None else corpus:
        corpus_counts.update(count_ngrams(text, order))

    def score_document(doc_id, text):
        held_out_counts = count_ngrams(text, order) if corpus is None else Counter()

        def count(ngram):
            return corpus_counts[ngram] - held_out_counts[ngram]

        def score(ngram):
            if not ngram:
                return 1 / max(count(()), 1)
            return (
                count(ngram) / count(ngram[:-1])
                if count(ngram)
                else backoff * score(ngram[1:])
            )

        words = split(ascii_lower(text or ""))
        ngrams = [
            tuple(words[max(0, end - order) : end]) for end in range(1, len(words) + 1)
        ]
        log10_score = math.fsum(math.log10(score(ngram)) for ngram in ngrams)
        return {
            "doc_id": doc_id,
            "n_words": len(words),
            "n_unseen": sum(not count(ngram[-1:]) for ngram in ngrams),
            "n_backed_off": sum(not count(ngram) for ngram in ngrams),
            "log10_score": log10_score,
            "perplexity": 10 ** (-log10_score / len(words)) if words else None,
        }

    return [score_document(*row) for row in rows]


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(7)
    texts = (
        [generate_prose(rng, rng.randint(1, 200)) for _ in range(40)]
        + ["the same pair " * 50] * 20
        + [generate_prose(rng, 20_000)]
    )
    return [*enumerate(texts), *EDGE_CASE_ROWS]


def test_leave_one_out_scores_match_brute_force(spark, rows):
    docs = table(spark, rows, ["n_words", "perplexity", "bucket", "text_hash"])
    assert_same_rows(
        score_documents(docs, passes=2, block_bytes=5000), brute_force(rows)
    )


@pytest.mark.parametrize("order", [1, 5])
def test_scores_against_separate_training_corpus(spark, rows, order):
    result = score_documents(
        table(spark, rows[::2]), table(spark, rows[10:]), order, backoff=0.5, passes=1
    )
    assert_same_rows(result, brute_force(rows[::2], rows[10:], order, 0.5))


def test_empty_tables(spark):
    assert score_documents(table(spark, []), passes=1).count() == 0
    assert_same_rows(
        score_documents(table(spark, EDGE_CASE_ROWS), table(spark, []), passes=1),
        brute_force(EDGE_CASE_ROWS, []),
    )


def test_report_matches_brute_force_on_full_corpus(spark, sample_lake):
    rows = [(row["doc_id"], row["text"]) for row in sample_lake.rows("documents")]
    assert_same_rows(
        queries.language_model_scores(spark, sample_lake.path), brute_force(rows)
    )
