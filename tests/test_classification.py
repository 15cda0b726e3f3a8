"""Test the seven classifiers against exact reference fits where available, and on held-out labels otherwise."""

from collections import Counter

import numpy as np
import pytest

from playlake.learning import queries
from playlake.learning.datasets import WATER_FEATURES
from playlake.plans.queries import classification_job
from tests.support import fits, plain
from tests.support.awkward import SCHEMAS
from tests.support.compare import assert_same_rows, collect_rows
from tests.support.lake import Lake

# (query, target column, minimum training accuracy, minimum holdout accuracy)
CLASSIFIERS = [
    (queries.classify_random_forest, "quality", 0.76, 0.60),
    (queries.classify_boosted_trees, "quality", 0.78, 0.60),
    (queries.classify_linear_svm, "quality", 0.68, 0.60),
    (queries.classify_perceptron, "stable", 0.85, 0.78),
    (queries.classify_kernel_svm, "stable", 0.85, 0.78),
]


def _join_predictions(predictions_df, samples: list[dict], target: str) -> list[dict]:
    """Join predictions to samples on sample_id, asserting that each sample appears once with its original label."""
    predictions = collect_rows(predictions_df)
    assert_same_rows(
        *(
            [plain.pick(row, "sample_id", target) for row in rows]
            for rows in (predictions, samples)
        )
    )
    predictions_by_id = {
        prediction["sample_id"]: prediction for prediction in predictions
    }
    return [sample | predictions_by_id[sample["sample_id"]] for sample in samples]


def _assert_valid_predictions(rows: list[dict], labels: list) -> None:
    for row in rows:
        assert row["prediction"] in labels
        for scores in (
            row[name] for name in ("probabilities", "scores") if name in row
        ):
            assert len(scores) == len(labels) and scores[
                labels.index(row["prediction"])
            ] == max(scores)
        if "probabilities" in row:
            assert (
                sum(row["probabilities"]) == pytest.approx(1)
                and min(row["probabilities"]) >= 0
            )
        if "probability" in row:
            assert row["prediction"] == (row["probability"] > 0.5)
        if "margin" in row:
            assert row["prediction"] == (row["margin"] > 0)


@pytest.mark.parametrize(("query", "target", "on_seen", "on_hidden"), CLASSIFIERS)
def test_meets_minimum_training_and_holdout_accuracy(
    spark, sample_lake, tmp_path, query, target, on_seen, on_hidden
):
    samples = sample_lake.rows("lab_samples")
    holdout_ids = set(
        np.random.default_rng(1)
        .permutation(fits.values(samples, "sample_id"))[: len(samples) // 5]
        .tolist()
    )
    masked_samples = [
        row | {target: None} if row["sample_id"] in holdout_ids else row
        for row in samples
    ]
    lake = Lake(tmp_path).write("lab_samples", masked_samples, SCHEMAS["lab_samples"])

    rows = _join_predictions(query(spark, lake.path), fits.load_samples(lake), target)
    labels = sorted({row[target] for row in rows} - {None})
    _assert_valid_predictions(rows, labels)
    assert fits.accuracy(rows, target) >= on_seen
    true_labels = {
        row["sample_id"]: row[target] for row in fits.load_samples(sample_lake)
    }
    holdout_rows = [
        row | {target: true_labels[row["sample_id"]]}
        for row in rows
        if row["sample_id"] in holdout_ids
    ]
    assert fits.accuracy(holdout_rows, target) >= on_hidden


@pytest.mark.parametrize(("query", "target"), [entry[:2] for entry in CLASSIFIERS])
def test_handles_rare_labels_and_constant_feature(spark, awkward_lake, query, target):
    rows = _join_predictions(
        query(spark, awkward_lake.path), fits.load_samples(awkward_lake), target
    )
    _assert_valid_predictions(rows, sorted({row[target] for row in rows} - {None}))


@pytest.mark.parametrize(
    ("query", "target", "label"),
    [
        (queries.classify_logistic_regression, "quality", "low"),
        (queries.classify_linear_svm, "quality", "low"),
        (queries.classify_perceptron, "stable", False),
        (queries.classify_kernel_svm, "stable", True),
    ],
)
def test_single_training_class_is_always_predicted(
    spark, awkward_lake, tmp_path, query, target, label
):
    samples = [
        row | {target: label if row["sample_id"] % 2 else None}
        for row in awkward_lake.rows("lab_samples")
    ]
    lake = Lake(tmp_path).write("lab_samples", samples, SCHEMAS["lab_samples"])
    _assert_valid_predictions(
        _join_predictions(query(spark, lake.path), fits.load_samples(lake), target),
        [label],
    )


def test_logistic_regression_reaches_maximum_likelihood(spark, lake):
    rows = _join_predictions(
        queries.classify_logistic_regression(spark, lake.path),
        fits.load_samples(lake),
        "quality",
    )
    labelled_rows = plain.drop_null_rows(rows, ["quality"])
    labels = fits.values(labelled_rows, "quality")
    _assert_valid_predictions(rows, sorted(set(labels)))
    reference_probs = fits.fit_multinomial_probabilities(
        fits.build_feature_matrix(labelled_rows, WATER_FEATURES), labels
    )
    label_mask = fits.one_hot_encode(labels) == 1
    assert (
        np.log(fits.values(labelled_rows, "probabilities")[label_mask]).mean()
        > np.log(reference_probs[label_mask]).mean() - 0.002
    )


def test_decision_tree_predicts_majority_class_per_leaf(spark, lake, sample_lake):
    rows = _join_predictions(
        classification_job(spark, lake.path), fits.load_samples(lake), "quality"
    )
    for leaf in fits.assert_valid_tree_leaves(rows, WATER_FEATURES):
        counts = Counter(
            row["quality"] for row in plain.drop_null_rows(leaf, ["quality"])
        )
        ((prediction, confidence),) = {
            (row["prediction"], row["confidence"]) for row in leaf
        }
        assert counts[prediction] == max(counts.values())
        assert confidence == pytest.approx(counts[prediction] / counts.total())
    assert lake is not sample_lake or fits.accuracy(rows, "quality") >= 0.75
