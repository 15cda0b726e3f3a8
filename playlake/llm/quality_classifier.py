"""A weakly supervised quality classifier that needs no labelled data.

Heuristic labellers vote on every document, and a label model estimates their accuracies from the votes. Its posteriors
are the soft labels for a logistic regression on the relative frequencies of hashed word shapes.
"""

from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from playlake.llm.documents import WORD, with_struct_fields
from playlake.llm.label_model import LabelModel
from playlake.llm.labellers import LABELLERS, Labeller
from playlake.llm.words import WordBatch, hash_strings
from playlake.session import materialize, scratch_scope

# Fitting the label model collects one row per vote pattern to the driver, up to 3 ** MAX_LABELLERS rows.
MAX_LABELLERS = 12

# (pattern, replacement) pairs, applied in order. Short words are preserved because they carry a language's grammar.
_WORD_SHAPES = ((r"\p{Ll}{4,}", "aaaa"), (r"\p{Lu}{2,}", "AA"), (r"[0-9]+", "0"))
# Feature index for a word that repeats the previous word, regardless of its shape.
_CONSECUTIVE_REPEAT_FEATURE = 0

_EXAMPLE_SCHEMA = StructType().add("features", VectorUDT()).add("posterior", "double")


@dataclass(frozen=True)
class QualityClassifier:
    """The label model and hashed feature weights fitted by :func:`fit_quality_classifier`."""

    label_model: LabelModel
    weights: np.ndarray
    intercept: float

    def classify(self, docs: DataFrame, min_score: float = 0.5) -> DataFrame:
        """Add ``quality_score`` (0 to 1) and ``kept`` (whether the score is at least ``min_score``) to every row.

        The score depends only on the full text, so null and duplicate ids have no effect. Null texts and texts without
        words score 0. If the training set was empty, all other texts score 1.
        """
        weights, intercept = self.weights, self.intercept

        @F.arrow_udf("quality_score double, kept boolean")
        def predict(texts: pa.Array) -> pa.Array:
            words = WordBatch.of(texts)
            log_odds = intercept + words.mean(weights[_features(words, len(weights))])
            scores = (1 + np.tanh(log_odds / 2)) / 2 * (words.lengths > 0)
            return pa.StructArray.from_arrays(
                [scores, scores >= min_score], ["quality_score", "kept"]
            )

        return with_struct_fields(docs, predict(F.make_valid_utf8("text")))


def fit_quality_classifier(
    docs: DataFrame,
    labellers: Mapping[str, Labeller] = LABELLERS,
    training_rows: int = 20_000,
    n_features: int = 1 << 16,
) -> QualityClassifier:
    """Fit the label model on all documents' votes, and the logistic regression on about ``training_rows`` documents.

    Training rows are sampled by text hash and deduplicated, so heavily duplicated texts cannot dominate the sample.
    Texts without words are excluded. Only vote pattern counts and model weights are collected to the driver.
    """
    if not 0 < len(labellers) <= MAX_LABELLERS:
        raise ValueError(f"between 1 and {MAX_LABELLERS} labellers are needed")
    texts_df = docs.where(F.col("text").rlike(WORD)).select(
        F.make_valid_utf8("text").alias("text")
    )
    batch_counts_df = texts_df.mapInArrow(
        partial(_count_vote_patterns, labellers=labellers),
        "votes array<long>, count long",
    )
    pattern_counts = sorted(batch_counts_df.groupBy("votes").sum("count").collect())
    patterns = np.array([votes for votes, _ in pattern_counts]).reshape(
        len(pattern_counts), len(labellers)
    )
    counts = np.array([count for _, count in pattern_counts])
    label_model = LabelModel.fit(patterns, counts)

    is_sampled = (
        F.shiftrightunsigned(F.xxhash64("text"), 11) / 2.0**53 * float(counts.sum())
        < training_rows
    )
    build_examples = partial(
        _build_training_examples,
        labellers=labellers,
        label_model=label_model,
        n_features=n_features,
    )
    with scratch_scope():
        training_df = materialize(
            texts_df.where(is_sampled)
            .distinct()
            .mapInArrow(build_examples, _EXAMPLE_SCHEMA)
        )
        if training_df.isEmpty():
            return QualityClassifier(label_model, np.zeros(n_features), np.inf)
        # Represent soft labels by emitting each example once per class, weighted by the class probability.
        weighted_labels = F.posexplode(
            F.array(1 - F.col("posterior"), F.col("posterior"))
        ).alias("label", "weight")
        estimator = LogisticRegression(
            weightCol="weight", family="binomial", regParam=0.01, tol=1e-4
        )
        lr_model = estimator.fit(training_df.select("features", weighted_labels))
    return QualityClassifier(
        label_model, lr_model.coefficients.toArray(), lr_model.intercept
    )


def _build_vote_matrix(
    words: WordBatch, labellers: Mapping[str, Labeller]
) -> np.ndarray:
    return np.column_stack([labeller.votes(words) for labeller in labellers.values()])


def _count_vote_patterns(
    batches: Iterator[pa.RecordBatch], labellers: Mapping[str, Labeller]
) -> Iterator[pa.RecordBatch]:
    for batch in filter(len, batches):
        patterns, counts = np.unique(
            _build_vote_matrix(WordBatch.of(batch["text"]), labellers),
            axis=0,
            return_counts=True,
        )
        yield pa.record_batch({"votes": patterns.tolist(), "count": counts})


def _features(words: WordBatch, n_features: int) -> np.ndarray:
    """Return the feature index of each word."""
    shapes = words.spellings
    codes = np.arange(len(words.spellings))
    for pattern, replacement in _WORD_SHAPES:
        encoded = pc.replace_substring_regex(
            shapes, pattern, replacement
        ).dictionary_encode()
        shapes = encoded.dictionary
        codes = encoded.indices.to_numpy()[codes]
    vocab_features = (hash_strings(shapes) % n_features).astype(np.int32)[codes]
    return np.where(
        words.codes == words.previous(),
        _CONSECUTIVE_REPEAT_FEATURE,
        vocab_features[words.codes],
    )


def _build_training_examples(
    batches: Iterator[pa.RecordBatch],
    labellers: Mapping[str, Labeller],
    label_model: LabelModel,
    n_features: int,
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        words = WordBatch.of(batch["text"])
        flat_indices, counts = np.unique(
            words.texts * n_features + _features(words, n_features), return_counts=True
        )
        doc_indices, features = np.divmod(flat_indices, n_features)
        ends = np.searchsorted(doc_indices, np.arange(1, len(batch)))
        rows = zip(
            np.split(np.int32(features), ends),
            np.split(counts / words.lengths[doc_indices], ends),
            strict=True,
        )
        vectors = [
            {"type": 0, "size": n_features, "indices": indices, "values": freqs}
            for indices, freqs in rows
        ]
        posteriors = label_model.posteriors(_build_vote_matrix(words, labellers))
        yield pa.record_batch(
            [vectors, posteriors], schema=to_arrow_schema(_EXAMPLE_SCHEMA)
        )
