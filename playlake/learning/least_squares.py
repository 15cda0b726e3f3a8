"""Linear and generalized linear regression that stay exact when features are collinear.

A least-squares fit needs only counts, means and covariances. One aggregate gives them per group,
and groups can be pooled afterwards, so all folds of a cross-validation, or all categories of a
text feature, cost a single pass.
"""

import math
from collections.abc import Iterable, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.ml import Estimator
from pyspark.ml.feature import VectorSlicer
from pyspark.ml.regression import GeneralizedLinearRegression, LinearRegression
from pyspark.ml.stat import Correlation, Summarizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playlake.functions.cells import column
from playlake.learning.encoding import VECTOR, sql_number
from playlake.learning.examples import LABEL, PREDICTION, TrainingSet, Fitted

# Above these limits the aggregation gets too large, so fall back to MLlib's solver.
MAX_NUMERIC_FEATURES = 32
MAX_GROUPS = 2_000
# Directions in which the standardized features vary less than this are treated as rounding error.
RANK_TOLERANCE = 1e-11

_INDEPENDENT = "_independent"


@dataclass(frozen=True)
class Moments:
    """Sufficient statistics for a group of rows, with the target last. ``scatter`` is count times covariance."""

    count: int
    mean: np.ndarray
    low: np.ndarray
    high: np.ndarray
    scatter: np.ndarray

    def correlation(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the feature correlation matrix and the standardization factors (0 for constant features)."""
        norms = np.sqrt(np.diag(self.scatter)[:-1])
        has_variance = (self.high > self.low)[:-1] & (norms > 0)
        scale_factors = np.divide(
            1.0, norms, out=np.zeros_like(norms), where=has_variance
        )
        return (
            self.scatter[:-1, :-1] * np.outer(scale_factors, scale_factors),
            scale_factors,
        )


@dataclass(frozen=True)
class LinearFit:
    """A least-squares solution. Fitted values on the training rows are unique even if ``unique`` is false."""

    intercept: float
    slopes: np.ndarray
    unique: bool

    def value(self, features: Sequence[str]) -> Column:
        """Return an expression for each row's fitted value."""
        terms = (
            column(name) * float(slope)
            for name, slope in zip(features, self.slopes, strict=True)
        )
        return sum(terms, F.lit(self.intercept))


def compute_moments_by_group(
    df: DataFrame,
    value_cols: Sequence[str],
    keys: Sequence[str] = (),
    max_groups: int = MAX_GROUPS,
) -> dict[tuple, Moments]:
    """Compute per-group moments of finite, non-null columns. Raise if there are more than ``max_groups`` groups.

    A single row of all covariances would be too wide for Spark to compile, so each column is exploded into
    its own row, holding its covariances with the next half of the columns in a circular window.
    """
    num_cols = len(value_cols)
    offsets = range(len(value_cols) // 2 + 1)
    values = [column(name).cast("double") for name in value_cols]
    windows = (
        F.struct(
            *(
                values[(index + offset) % num_cols].alias(f"_{offset}")
                for offset in offsets
            )
        )
        for index in range(num_cols)
    )
    by_column = df.select(
        *keys, F.posexplode(F.array(*windows)).alias("place", "arc")
    ).groupBy(*keys, "place")
    col = F.col("arc._0")
    covariances = F.array(*(F.covar_pop(col, f"arc._{offset}") for offset in offsets))
    summary = by_column.agg(
        F.count("*"), F.avg(col), F.min(col), F.max(col), covariances
    ).take(max_groups * num_cols + 1)
    if len(summary) > max_groups * num_cols:
        raise ValueError(f"more than {max_groups} groups of {', '.join(keys)}")
    moments_by_key = {}
    for *key, index, count, mean, low, high, cov_values in summary:
        group = moments_by_key.setdefault(
            tuple(key),
            Moments(count, *np.zeros((3, num_cols)), np.zeros((num_cols, num_cols))),
        )
        group.mean[index], group.low[index], group.high[index] = mean, low, high
        window_indices = [(index + offset) % num_cols for offset in offsets]
        group.scatter[index, window_indices] = group.scatter[window_indices, index] = (
            np.array(cov_values) * count
        )
    return moments_by_key


def pool_moments(groups: Iterable[Moments]) -> Moments:
    """Combine per-group moments into the moments of all their rows."""
    counts = []
    means = []
    lows = []
    highs = []
    within_scatter = 0.0
    for group in groups:
        counts.append(group.count)
        means.append(group.mean)
        lows.append(group.low)
        highs.append(group.high)
        within_scatter = within_scatter + group.scatter
    mean = np.average(means, axis=0, weights=counts)
    deviations = np.array(means) - mean
    between_scatter = (deviations.T * counts) @ deviations
    return Moments(
        sum(counts),
        mean,
        np.min(lows, axis=0),
        np.max(highs, axis=0),
        within_scatter + between_scatter,
    )


def solve_least_squares(moments: Moments) -> LinearFit:
    """Solve least squares with an intercept, standardizing the features so that the fit is scale-invariant."""
    correlation, scale_factors = moments.correlation()
    solution, _, rank, _ = np.linalg.lstsq(
        correlation, moments.scatter[:-1, -1] * scale_factors, rcond=RANK_TOLERANCE
    )
    slopes = solution * scale_factors
    return LinearFit(
        float(moments.mean[-1] - slopes @ moments.mean[:-1]),
        slopes,
        bool(rank == len(slopes)),
    )


def fit_shared_slopes(groups: dict[tuple, Moments]) -> dict[tuple, LinearFit]:
    """Fit a fixed-effects model with shared slopes and one intercept per group."""
    if not groups:
        return {}
    centred = (
        Moments(g.count, 0 * g.mean, 0 * g.low, g.high - g.low, g.scatter)
        for g in groups.values()
    )
    shared = solve_least_squares(pool_moments(centred))
    return {
        key: LinearFit(
            float(group.mean[-1] - shared.slopes @ group.mean[:-1]),
            shared.slopes,
            shared.unique,
        )
        for key, group in groups.items()
    }


def _vector_moments(examples: TrainingSet) -> Moments | None:
    """Return the moments of the feature vector and label, or None if the design is too wide for one aggregation.

    Rows are grouped by their categorical features. One-hot indicators are constant within a group, so they
    need no aggregates and contribute to the scatter matrix only when the groups are pooled.
    """
    slots = examples.encoding.slots
    categorical_cols = [slot for slot, feature in slots.items() if feature.is_category]
    numeric_cols = [slot for slot in slots if slot not in categorical_cols]
    is_wide = len(numeric_cols) > MAX_NUMERIC_FEATURES or any(
        feature.is_array for feature in slots.values()
    )
    if (
        is_wide
        or math.prod(slots[slot].width for slot in categorical_cols) > MAX_GROUPS
    ):
        return None
    offsets = dict(
        zip(
            [*slots, LABEL],
            np.cumsum([0, *(feature.width for feature in slots.values())]),
            strict=True,
        )
    )
    indices = [offsets[name] for name in (*numeric_cols, LABEL)]

    def to_vector(codes: tuple, values: np.ndarray) -> np.ndarray:
        vector = np.zeros(examples.encoding.width + 1)
        vector[
            [
                offsets[slot] + code
                for slot, code in zip(categorical_cols, codes, strict=True)
            ]
        ] = 1.0
        vector[indices] = values
        return vector

    groups = compute_moments_by_group(
        examples.rows, [*numeric_cols, LABEL], categorical_cols
    )
    pooled = pool_moments(
        Moments(
            group.count,
            to_vector(codes, group.mean),
            to_vector(codes, group.low),
            to_vector(codes, group.high),
            0.0,
        )
        for codes, group in groups.items()
    )
    pooled.scatter[np.ix_(indices, indices)] += sum(
        group.scatter for group in groups.values()
    )
    return pooled


def _find_independent_indices(correlation: np.ndarray) -> list[int]:
    """Return linearly independent feature indices, using a Cholesky factorization that skips collinear features."""
    factor, indices = np.zeros_like(correlation), []
    for index in range(len(correlation)):
        residual = (
            correlation[index] - factor[: len(indices), index] @ factor[: len(indices)]
        )
        if residual[index] > RANK_TOLERANCE:
            factor[len(indices)] = residual / math.sqrt(residual[index])
            indices.append(index)
    return indices


def _wide_correlation(vectors_df: DataFrame) -> np.ndarray:
    """Compute the same matrix as :meth:`Moments.correlation` from MLlib's distributed Gram matrix."""
    matrix = Correlation.corr(vectors_df, VECTOR).first()[0].toArray()
    low, high = vectors_df.agg(
        Summarizer.metrics("min", "max").summary(F.col(VECTOR))
    ).first()[0]
    has_variance = high.toArray() > low.toArray()
    return np.where(np.outer(has_variance, has_variance), np.nan_to_num(matrix), 0.0)


def _fit_on_indices(
    vectors_df: DataFrame, indices: list[int], estimator: Estimator
) -> Fitted:
    slicer = VectorSlicer(inputCol=VECTOR, outputCol=_INDEPENDENT, indices=indices)
    estimator.setParams(
        featuresCol=_INDEPENDENT, labelCol=LABEL, predictionCol=PREDICTION
    )
    return [slicer, estimator.fit(slicer.transform(vectors_df))]


def fit_linear(examples: TrainingSet) -> Fitted:
    """Fit ordinary least squares with an intercept and no regularization."""
    moments = _vector_moments(examples)
    if moments is None:
        # MLlib's linear solver handles collinear numeric features, so drop only each categorical's first level.
        features = examples.encoding.features
        keep_mask = [
            not feature.is_category or level > 0
            for feature in features
            for level in range(feature.width)
        ]
        estimator = LinearRegression(tol=1e-12, maxIter=500)
        return _fit_on_indices(
            examples.vectors(), np.flatnonzero(keep_mask).tolist(), estimator
        )
    solution = solve_least_squares(moments)
    return f"{sql_number(solution.intercept)} + {examples.encoding.dot_sql(solution.slopes)}"


def fit_generalized(
    examples: TrainingSet,
    family: str = "gaussian",
    link: str | None = None,
    max_iterations: int = 100,
) -> Fitted:
    """Fit a generalized linear model by maximum likelihood. ``link`` defaults to the family's canonical link.

    Collinear features are dropped first, regardless of vector size. This leaves the fitted means unchanged
    and keeps MLlib's solver exact.
    """
    moments = _vector_moments(examples)
    vectors_df = examples.vectors()
    indices = _find_independent_indices(
        _wide_correlation(vectors_df) if moments is None else moments.correlation()[0]
    )
    if not indices:
        return sql_number(vectors_df.agg(F.avg(LABEL)).first()[0])
    estimator = GeneralizedLinearRegression(
        family=family, maxIter=max_iterations, tol=1e-9
    )
    return _fit_on_indices(
        vectors_df, indices, estimator.setLink(link) if link else estimator
    )
