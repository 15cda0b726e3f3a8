"""Reference model fits in NumPy, and invariant checks for clustering and decision tree results."""

from itertools import combinations

import numpy as np

from playlake.learning.datasets import (
    VOYAGE_FEATURES,
    WATER_FEATURES,
    WATER_TYPE_CENTROIDS,
    WATER_MEASURES,
)
from tests.support import plain


def load_samples(lake, features=WATER_FEATURES) -> list[dict]:
    return plain.distinct(
        plain.drop_null_rows(plain.normalize_values(lake.rows("lab_samples")), features)
    )


def load_voyages(lake, *required_columns: str) -> list[dict]:
    return plain.drop_null_rows(
        plain.normalize_values(lake.rows("ship_reports")),
        [*VOYAGE_FEATURES, *required_columns],
    )


def values(rows: list[dict], column: str) -> np.ndarray:
    return np.array([row[column] for row in rows])


def build_feature_matrix(rows: list[dict], features) -> np.ndarray:
    return np.array([[row[name] for name in features] for row in rows], dtype=float)


def build_design_matrix(rows: list[dict], features) -> np.ndarray:
    return np.column_stack([np.ones(len(rows)), build_feature_matrix(rows, features)])


def one_hot_encode(labels: np.ndarray, categories=None) -> np.ndarray:
    return (
        labels[:, None] == np.unique(labels if categories is None else categories)
    ).astype(float)


def standardize(x: np.ndarray) -> np.ndarray:
    return (x - x.mean(axis=0)) / np.where(np.ptp(x, axis=0) > 0, x.std(axis=0), np.inf)


def fit_least_squares(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    return np.linalg.lstsq(x, y, rcond=None)[0]


def errors(actual: np.ndarray, predicted: np.ndarray) -> dict:
    mse = float(np.mean(np.square(actual - predicted)))
    r2 = 1 - mse / float(actual.var()) if np.ptp(actual) > 0 else None
    return {
        "rmse": mse**0.5,
        "mae": float(np.mean(np.abs(actual - predicted))),
        "r2": r2,
    }


def fit_log_link_means(x: np.ndarray, y: np.ndarray, variance_power: int) -> np.ndarray:
    """Fit log-link GLM means by iteratively reweighted least squares (variance power 1 for Poisson, 2 for gamma)."""
    means = np.full(len(y), y.mean())
    for _ in range(200):
        sqrt_weights = means ** (1 - variance_power / 2)
        working_response = np.log(means) + (y - means) / means
        means = np.exp(
            x
            @ fit_least_squares(
                x * sqrt_weights[:, None], working_response * sqrt_weights
            )
        )
    return means


def fit_multinomial_probabilities(x: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Multinomial logistic regression without a penalty, by damped Newton steps."""
    x, y = np.column_stack([np.ones(len(x)), standardize(x)]), one_hot_encode(labels)
    weights = np.zeros((y.shape[1], x.shape[1]))
    for _ in range(30):
        logits = x @ weights.T
        exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
        probs = exp_logits / exp_logits.sum(axis=1, keepdims=True)
        classes = range(y.shape[1])
        hessian = np.block(
            [
                [(x.T * probs[:, a] * ((a == b) - probs[:, b])) @ x for b in classes]
                for a in classes
            ]
        )
        weights += 0.7 * fit_least_squares(
            hessian, ((y - probs).T @ x).ravel()
        ).reshape(weights.shape)
    return probs


def squared_distances(x: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    return np.square(x[:, None] - centroids).sum(axis=2)


def assign_water_clusters(rows: list[dict]) -> np.ndarray:
    """Return the cluster assignments from the tenth k-means iteration, starting from fixed centroids."""
    x = standardize(build_feature_matrix(rows, WATER_MEASURES))
    centroids = np.array(WATER_TYPE_CENTROIDS, dtype=float)
    for _ in range(10):
        clusters = squared_distances(x, centroids).argmin(axis=1)
        for cluster in np.unique(clusters):
            centroids[cluster] = x[clusters == cluster].mean(axis=0)
    return clusters


def assert_kmeans_converged(
    x: np.ndarray, clusters: np.ndarray, k: int, settled_share: float
) -> np.ndarray:
    """Assert approximate convergence to k clusters and return each point's squared distance to its centroid."""
    assert sorted(set(clusters)) == list(range(k))
    assert len(np.unique(np.column_stack([x, clusters]), axis=0)) == len(
        np.unique(x, axis=0)
    )
    distances = squared_distances(
        x, np.array([x[clusters == cluster].mean(axis=0) for cluster in range(k)])
    )
    assigned_distances = distances[np.arange(len(x)), clusters]
    assert np.mean(assigned_distances <= distances.min(axis=1) + 1e-9) >= settled_share
    return assigned_distances


def assert_valid_tree_leaves(rows: list[dict], features) -> list[list[dict]]:
    """Assert that there are at most 32 leaves, with disjoint bounding boxes, and return the rows grouped by leaf."""
    leaves = list(plain.group_by(rows, "leaf").values())
    bounds = [
        (
            build_feature_matrix(leaf, features).min(axis=0),
            build_feature_matrix(leaf, features).max(axis=0),
        )
        for leaf in leaves
    ]
    assert len(leaves) <= 32
    for (low, high), (other_low, other_high) in combinations(bounds, 2):
        assert (high < other_low).any() or (other_high < low).any()
    return leaves


def accuracy(rows: list[dict], target: str) -> float:
    labelled_rows = plain.drop_null_rows(rows, [target])
    return float(
        np.mean(values(labelled_rows, "prediction") == values(labelled_rows, target))
    )


def compute_r2(rows: list[dict], target: str) -> float:
    labelled_rows = plain.drop_null_rows(rows, [target])
    return errors(values(labelled_rows, target), values(labelled_rows, "prediction"))[
        "r2"
    ]
