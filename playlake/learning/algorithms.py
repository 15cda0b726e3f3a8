"""Registry of supported algorithms, each implemented as a function that fits a model to a training set.

Each function's keyword arguments are the hyperparameters that a job can set.
"""

from collections.abc import Callable
from dataclasses import dataclass, replace

from pyspark.ml import Estimator, Transformer, classification, regression
from pyspark.ml.feature import PolynomialExpansion
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playlake.functions.paths import CLASSIFICATION, CLUSTERING, REGRESSION
from playlake.learning.binning import (
    should_bin_rows,
    get_binned_tree_params,
    build_binned_vectors,
)
from playlake.learning.encoding import VECTOR
from playlake.learning.examples import (
    LABEL,
    LEAF,
    MARGIN,
    PREDICTION,
    PROBABILITY,
    SEED,
    TrainingSet,
    Fitted,
)
from playlake.learning.kmeans import fit_kmeans
from playlake.learning.least_squares import fit_generalized, fit_linear
from playlake.session import map_concurrently

_EXPANDED = "_expanded"


def _fit_regressor(examples: TrainingSet, estimator: Estimator) -> Fitted:
    return [
        estimator.setParams(
            featuresCol=VECTOR, labelCol=LABEL, predictionCol=PREDICTION
        ).fit(examples.vectors())
    ]


def _fit_classifier(examples: TrainingSet, estimator: Estimator) -> Fitted:
    return _fit_regressor(
        examples,
        estimator.setParams(probabilityCol=PROBABILITY, rawPredictionCol="_raw"),
    )


def _fit_one_vs_rest(
    train_df: DataFrame, label_count: int, estimator_factory: Callable[[int], Estimator]
) -> list[Transformer]:
    """Fit one binary classifier per label concurrently, or a single classifier if there are only two labels.

    MLlib's OneVsRest is avoided because it scores every row through Python UDFs.
    """

    def fit_binary_classifier(label: int) -> Transformer:
        binary_df = train_df.withColumn(LABEL, (F.col(LABEL) == label).cast("double"))
        binary_df = binary_df.withMetadata(LABEL, {"ml_attr": {"type": "binary"}})
        estimator = estimator_factory(label).setParams(
            labelCol=LABEL, predictionCol=f"_is_label{label}"
        )
        return estimator.setRawPredictionCol(f"{MARGIN}{label}").fit(binary_df)

    return map_concurrently(
        train_df.sparkSession,
        fit_binary_classifier,
        [1] if label_count == 2 else range(label_count),
    )


def _fit_logistic_regression(
    examples: TrainingSet, penalty: float = 0.0, max_iterations: int = 200
) -> Fitted:
    estimator = classification.LogisticRegression(
        family="multinomial", regParam=penalty, maxIter=max_iterations
    )
    return _fit_classifier(examples, estimator)


def _fit_decision_tree_classifier(
    examples: TrainingSet, depth: int = 5, bins: int = 64
) -> Fitted:
    estimator = classification.DecisionTreeClassifier(
        maxDepth=depth, maxBins=bins, leafCol=LEAF, seed=SEED
    )
    return _fit_classifier(examples, estimator)


def _fit_random_forest_classifier(
    examples: TrainingSet, trees: int = 20, depth: int = 7
) -> Fitted:
    return _fit_classifier(
        examples,
        classification.RandomForestClassifier(
            numTrees=trees, maxDepth=depth, seed=SEED
        ),
    )


def _fit_gbt_classifier(
    examples: TrainingSet, trees: int = 10, depth: int = 5, step: float = 0.3
) -> Fitted:
    def create_estimator(label: int) -> Estimator:
        estimator = classification.GBTClassifier(
            maxIter=trees, maxDepth=depth, stepSize=step, seed=SEED
        )
        return estimator.setFeaturesCol(VECTOR).setProbabilityCol(f"_chance{label}")

    return _fit_one_vs_rest(examples.vectors(), examples.label_count, create_estimator)


def _fit_mlp_classifier(
    examples: TrainingSet, hidden: tuple[int, ...] = (12,), max_iterations: int = 60
) -> Fitted:
    layers = [examples.encoding.width, *hidden, examples.label_count]
    estimator = classification.MultilayerPerceptronClassifier(
        layers=layers, maxIter=max_iterations, seed=SEED
    )
    return _fit_classifier(examples, estimator)


def _make_svm_factory(
    features_col: str, penalty: float, max_iterations: int
) -> Callable[[int], Estimator]:
    return lambda _: classification.LinearSVC(
        featuresCol=features_col, regParam=penalty, maxIter=max_iterations, tol=1e-4
    )


def _fit_linear_svm(
    examples: TrainingSet, penalty: float = 0.001, max_iterations: int = 30
) -> Fitted:
    return _fit_one_vs_rest(
        examples.vectors(),
        examples.label_count,
        _make_svm_factory(VECTOR, penalty, max_iterations),
    )


def _fit_kernel_svm(
    examples: TrainingSet,
    degree: int = 2,
    penalty: float = 0.001,
    max_iterations: int = 30,
) -> Fitted:
    """Fit a polynomial-kernel SVM using an explicit feature map, so that training scales linearly with row count."""
    expansion = PolynomialExpansion(degree=degree, inputCol=VECTOR, outputCol=_EXPANDED)
    expanded_df = expansion.transform(examples.vectors())
    return [
        expansion,
        *_fit_one_vs_rest(
            expanded_df,
            examples.label_count,
            _make_svm_factory(_EXPANDED, penalty, max_iterations),
        ),
    ]


def _fit_decision_tree_regressor(
    examples: TrainingSet, depth: int = 5, bins: int = 64
) -> Fitted:
    estimator = regression.DecisionTreeRegressor(
        maxDepth=depth, maxBins=bins, leafCol=LEAF, seed=SEED
    )
    return _fit_regressor(examples, estimator)


def _fit_random_forest_regressor(
    examples: TrainingSet, trees: int = 20, depth: int = 7, feature_share: float = 0.75
) -> Fitted:
    estimator = regression.RandomForestRegressor(
        numTrees=trees,
        maxDepth=depth,
        featureSubsetStrategy=str(float(feature_share)),
        seed=SEED,
    )
    return _fit_regressor(examples, estimator)


def _fit_gbt_regressor(
    examples: TrainingSet, trees: int = 15, depth: int = 5, step: float = 0.25
) -> Fitted:
    """Fit a gradient-boosted tree regressor.

    Boosting scans the cached rows for every level of every tree, so large training sets are aggregated by bin first.
    """
    estimator = regression.GBTRegressor(
        maxIter=trees, maxDepth=depth, stepSize=step, seed=SEED
    )
    if not should_bin_rows(examples):
        return _fit_regressor(examples, estimator)
    binned_examples = replace(examples, shared_vectors=build_binned_vectors(examples))
    return _fit_regressor(
        binned_examples,
        estimator.setParams(**get_binned_tree_params(examples.encoding)),
    )


@dataclass(frozen=True)
class Algorithm:
    """An algorithm's job title and fit function, and whether it requires standardized features."""

    title: str
    fit: Callable[..., Fitted]
    standardize: bool = False


# Supported algorithms, keyed by the name used in playbooks.
ALGORITHMS = {
    "logistic regression": Algorithm(CLASSIFICATION, _fit_logistic_regression),
    "decision tree classifier": Algorithm(
        CLASSIFICATION, _fit_decision_tree_classifier
    ),
    "random forest classifier": Algorithm(
        CLASSIFICATION, _fit_random_forest_classifier
    ),
    "gradient-boosted tree classifier": Algorithm(CLASSIFICATION, _fit_gbt_classifier),
    "multilayer perceptron classifier": Algorithm(
        CLASSIFICATION, _fit_mlp_classifier, standardize=True
    ),
    "linear support vector machine": Algorithm(CLASSIFICATION, _fit_linear_svm),
    "support vector machine": Algorithm(
        CLASSIFICATION, _fit_kernel_svm, standardize=True
    ),
    "linear regression": Algorithm(REGRESSION, fit_linear),
    "generalized linear regression": Algorithm(
        REGRESSION, fit_generalized, standardize=True
    ),
    "decision tree regression": Algorithm(REGRESSION, _fit_decision_tree_regressor),
    "random forest regression": Algorithm(REGRESSION, _fit_random_forest_regressor),
    "gradient-boosted tree regression": Algorithm(REGRESSION, _fit_gbt_regressor),
    "k-means clustering": Algorithm(CLUSTERING, fit_kmeans),
}

# Defaults for jobs that specify no algorithm. The lenient defaults also apply to unknown algorithm names.
STRICT_DEFAULTS = {
    CLASSIFICATION: "logistic regression",
    REGRESSION: "linear regression",
    CLUSTERING: "k-means clustering",
}
LENIENT_DEFAULTS = {
    CLASSIFICATION: "decision tree classifier",
    REGRESSION: "decision tree regression",
    CLUSTERING: "k-means clustering",
}


def algorithm_names(title: str) -> list[str]:
    """Return the algorithm names supported for a job title."""
    return [name for name, algorithm in ALGORITHMS.items() if algorithm.title == title]


def resolve_algorithm(title: str, requested: str | None, lenient: bool = False) -> str:
    """Return the name of the algorithm to run. An unknown name raises ``ValueError`` unless ``lenient`` is set."""
    if requested in algorithm_names(title):
        return requested
    if lenient:
        return LENIENT_DEFAULTS[title]
    if requested is None:
        return STRICT_DEFAULTS[title]
    raise ValueError(
        f"unknown {title} algorithm {requested!r}; choose from: {', '.join(algorithm_names(title))}"
    )
