"""Fit models by algorithm name, score DataFrames, and persist models with their feature encoding."""

import json
from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass, replace

from pyspark.ml import PipelineModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from playlake import filesystem
from playlake.functions.arrays import index_in_literals, string_array_literal
from playlake.functions.cells import all_of, as_double, column, tidy_cell
from playlake.functions.paths import CLASSIFICATION, CLUSTERING, REGRESSION
from playlake.learning.algorithms import ALGORITHMS
from playlake.learning.encoding import (
    MAX_LEVELS,
    Encoding,
    Feature,
    clean_feature_column,
)
from playlake.learning.examples import (
    LABEL,
    LEAF,
    MARGIN,
    PREDICTION,
    PROBABILITY,
    TrainingSet,
    Fitted,
)
from playlake.learning.features import select_features
from playlake.operators.rows import resolve_column_name
from playlake.session import create_local_table, scratch_scope, map_concurrently

MAX_LABELS = 1_000


@dataclass(frozen=True)
class Model:
    """A model and its scoring metadata. With no training rows, ``fitted`` is None and predictions are null."""

    algorithm: str
    encoding: Encoding
    labels: Sequence[str]
    prediction_type: str
    fitted: Fitted | None

    def predict(self, rows: DataFrame, details: Sequence[str] = ()) -> DataFrame:
        """Add a ``prediction`` column, which is null for rows with a missing feature or an unseen category.

        ``details`` selects extra columns: ``outcome`` (scoring status), ``probabilities`` or ``scores``
        (one per label, in label order) and ``leaf``. Outputs that the model does not support are null.
        Also works on streaming DataFrames.
        """
        scored_df = self._apply(
            rows.withColumn("_outcome", self.encoding.outcome(rows))
        )
        is_scored = (F.col("_outcome") == "scored") & F.lit(self.fitted is not None)
        outputs = {
            name: F.when(is_scored, expr)
            for name, expr in self._answers(scored_df.columns).items()
        }
        outputs["outcome"] = F.col("_outcome")
        output_cols = (outputs[name].alias(name) for name in ("prediction", *details))
        return scored_df.select(*map(column, rows.columns), *output_cols)

    def _apply(self, rows: DataFrame) -> DataFrame:
        if self.fitted is None:
            return rows.withColumn(PREDICTION, F.lit(None))
        encoded_df = self.encoding.with_slots(rows)
        if isinstance(self.fitted, str):
            return encoded_df.withColumn(PREDICTION, F.expr(self.fitted))
        return PipelineModel(self.fitted).transform(
            self.encoding.with_vector(encoded_df)
        )

    def _answers(self, scored_cols: Sequence[str]) -> dict[str, Column]:
        """Build the prediction and detail expressions from the fitted model's output columns, ``scored_cols``."""
        has_one_label = F.lit(len(self.labels) == 1)
        single_label_probs = F.when(has_one_label, F.array(F.lit(1.0)))
        prediction = F.col(PREDICTION)
        details = {
            "probabilities": (
                vector_to_array(F.col(PROBABILITY))
                if PROBABILITY in scored_cols
                else single_label_probs
            ),
            "scores": single_label_probs,
            "leaf": (
                F.col(LEAF).cast("int")
                if LEAF in scored_cols
                else F.when(has_one_label, 0)
            ),
        }
        if margins := [
            vector_to_array(F.col(name))[1]
            for name in scored_cols
            if name.startswith(MARGIN)
        ]:
            details["scores"] = (
                F.array(-margins[0], margins[0])
                if len(margins) == 1
                else F.array(*margins)
            )
            prediction = (
                F.array_position(details["scores"], F.array_max(details["scores"])) - 1
            )
        if self.labels:
            prediction = F.get(
                string_array_literal(self.labels), prediction.cast("int")
            )
        return {"prediction": prediction.cast(self.prediction_type), **details}

    def importances(self) -> dict[str, float]:
        """Return a tree model's gain-based feature importances, summed over the levels of categorical features."""
        stages = self.fitted if isinstance(self.fitted, list) else []
        gains = [
            stage.featureImportances.toArray()
            for stage in stages
            if hasattr(stage, "featureImportances")
        ]
        if not gains:
            raise ValueError(f"this {self.algorithm} model has no trees")
        subvectors = self.encoding.split(sum(gains) / len(gains))
        return {
            feature.name: float(sum(subvector))
            for feature, subvector in zip(
                self.encoding.features, subvectors, strict=True
            )
        }

    def save(self, spark: SparkSession, path: str) -> None:
        """Save any MLlib stages, then the metadata. It is written last so that a partial save cannot be loaded."""
        metadata = vars(self).copy()
        if isinstance(self.fitted, list):
            PipelineModel(metadata.pop("fitted")).write().overwrite().save(
                f"{path}/stages"
            )
        payload = json.dumps(metadata, default=asdict)
        create_local_table(spark, [(payload,)], "value string").write.mode(
            "overwrite"
        ).text(f"{path}/description")

    @staticmethod
    def is_saved(spark: SparkSession, path: str) -> bool:
        """Check whether ``path`` contains a fully saved model."""
        return filesystem.glob_exists(spark, f"{path}/description/part-*")

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "Model":
        """Load a model written by :meth:`save`."""
        metadata = json.loads(spark.read.text(f"{path}/description").first().value)
        metadata["encoding"] = Encoding(
            [Feature(**feature) for feature in metadata["encoding"]["features"]]
        )
        if "fitted" not in metadata:
            metadata["fitted"] = PipelineModel.load(f"{path}/stages").stages
        return cls(**metadata)


def get_positive_class_value(per_label_col: str, default: float) -> Column:
    """Return the ``true`` entry of a boolean target's per-label array; ``default`` if training saw only ``false``."""
    is_negative_only = (F.size(per_label_col) == 1) & ~F.col("prediction")
    return F.when(is_negative_only, default).otherwise(F.element_at(per_label_col, -1))


def fit_model(
    rows: DataFrame,
    algorithm: str,
    target: str | None = None,
    features: Sequence[str] | None = None,
    exclude: Sequence[str] = (),
    standardize: bool | None = None,
    max_labels: int = MAX_LABELS,
    max_levels: int = MAX_LEVELS,
    **options,
) -> Model:
    """Fit a model on all rows that have every feature and, except for clustering, the ``target``.

    ``features`` defaults to all usable columns except ``target`` and ``exclude``; numeric arrays must be
    listed explicitly. Column names are case-insensitive. ``options`` are passed to the algorithm.
    Labels and category levels are stored with the model, so exceeding ``max_labels`` or ``max_levels`` is an error.
    """
    (model,) = fit_models(
        rows,
        [(algorithm, options)],
        target,
        features,
        exclude,
        standardize,
        max_labels,
        max_levels,
    )
    return model


@scratch_scope()
def fit_models(
    rows: DataFrame,
    candidates: Sequence[tuple[str, Mapping]],
    target: str | None = None,
    features: Sequence[str] | None = None,
    exclude: Sequence[str] = (),
    standardize: bool | None = None,
    max_labels: int = MAX_LABELS,
    max_levels: int = MAX_LEVELS,
) -> list[Model]:
    """Fit (algorithm, options) candidates of one job type concurrently on a shared encoding. See :func:`fit_model`."""
    specs = [ALGORITHMS[algorithm] for algorithm, _ in candidates]
    job_type = specs[0].title
    if any(spec.title != job_type for spec in specs):
        raise ValueError("the algorithms serve different kinds of job")
    if target is None and job_type != CLUSTERING:
        raise ValueError(f"{job_type} needs a target column")
    if standardize is None:
        standardize = any(spec.standardize for spec in specs)

    names = _resolve_feature_names(
        rows, features, [name for name in (target, *exclude) if name is not None]
    )
    train_df = _select_training_rows(rows, names, target, job_type)
    if job_type == CLASSIFICATION:
        encoding, labels = _fit_encoding_and_labels(
            train_df, names, standardize, max_levels + max_labels
        )
    else:
        encoding, labels = Encoding.fit(train_df, names, standardize, max_levels), []
    if len(labels) > max_labels:
        raise ValueError(
            f"{target} has more than {max_labels} different values and cannot be a label"
        )
    prediction_type = train_df.schema[LABEL].dataType.simpleString()
    fits = zip(
        candidates, _fit_candidates(train_df, encoding, labels, candidates), strict=True
    )
    return [
        Model(algorithm, encoding, labels, prediction_type, fitted)
        for (algorithm, _), fitted in fits
    ]


def fit_model_or_raise(
    rows: DataFrame, algorithm: str, target: str | None, **options
) -> Model:
    """Call :func:`fit_model` on the rows to be scored. Raise if there are rows but none is usable for training."""
    model = fit_model(rows, algorithm, target, **options)
    if model.fitted is None and not rows.isEmpty():
        raise ValueError("the data set has no complete row to learn from")
    return model


def with_predictions(
    rows: DataFrame,
    algorithm: str,
    target: str | None,
    details: Sequence[str] = (),
    **options,
) -> DataFrame:
    """Fit a model on ``rows`` and add its in-sample predictions."""
    return fit_model_or_raise(rows, algorithm, target, **options).predict(rows, details)


def input_counts(
    model: Model, rows: DataFrame, target: str | None
) -> dict[str, Column]:
    """Return aggregates counting a model's input rows: total, skipped for missing features, and used in training."""
    has_features = _has_features(
        rows, [feature.name for feature in model.encoding.features]
    )
    has_label = _label(rows, target, ALGORITHMS[model.algorithm].title).isNotNull()
    skipped_count = F.count_if(~has_features)
    train_count = F.count_if(has_features & has_label)
    return {
        "rows_in": F.count("*"),
        "rows_skipped": skipped_count,
        "train_rows": train_count,
    }


def _resolve_feature_names(
    rows: DataFrame, features: Sequence[str] | None, excluded: Sequence[str]
) -> list[str]:
    excluded = {resolve_column_name(rows, name) for name in excluded}
    if features is None:
        names = select_features(
            rows.select(
                *(column(name) for name in rows.columns if name not in excluded)
            )
        )
    else:
        names = [
            name
            for name in (resolve_column_name(rows, name) for name in features)
            if name not in excluded
        ]
    if not names and not rows.isEmpty():
        raise ValueError("the data set has no column that can serve as a feature")
    return names


def _label(rows: DataFrame, target: str | None, job_type: str) -> Column:
    if job_type == CLUSTERING:
        return F.lit(0)
    field = rows.schema[resolve_column_name(rows, target)]
    return (as_double if job_type == REGRESSION else tidy_cell)(
        column(field.name), field.dataType
    )


def _has_features(rows: DataFrame, names: Sequence[str]) -> Column:
    return all_of(clean_feature_column(rows, name).isNotNull() for name in names)


def _select_training_rows(
    rows: DataFrame, names: Sequence[str], target: str | None, job_type: str
) -> DataFrame:
    label = _label(rows, target, job_type)
    return rows.filter(_has_features(rows, names) & label.isNotNull()).select(
        *map(column, names), label.alias(LABEL)
    )


def _fit_encoding_and_labels(
    train_df: DataFrame, names: Sequence[str], standardize: bool, max_values: int
) -> tuple[Encoding, list[str]]:
    """Fit the encoding and collect the class labels in the same pass by treating the label as a categorical feature."""
    string_label_df = train_df.withColumn(LABEL, F.col(LABEL).cast("string"))
    *features, label = Encoding.fit(
        string_label_df, [*names, LABEL], standardize, max_values
    ).features
    is_numeric_label = isinstance(train_df.schema[LABEL].dataType, NumericType)
    return Encoding(features), sorted(
        label.levels, key=float if is_numeric_label else str
    )


def _fit_candidates(
    train_df: DataFrame,
    encoding: Encoding,
    labels: Sequence[str],
    candidates: Sequence[tuple[str, Mapping]],
) -> list[Fitted | None]:
    if not labels and train_df.isEmpty():
        return [None] * len(candidates)
    if len(labels) == 1:
        return ["0"] * len(candidates)
    encoded_df = encoding.with_slots(train_df).select(
        *encoding.slots, _encode_label(labels)
    )
    examples = TrainingSet(encoded_df, encoding, len(labels))
    if len(candidates) > 1:
        examples = replace(examples, shared_vectors=examples.vectors())

    def fit(candidate: tuple[str, Mapping]) -> Fitted:
        algorithm, options = candidate
        return ALGORITHMS[algorithm].fit(examples, **options)

    return map_concurrently(train_df.sparkSession, fit, candidates)


def _encode_label(labels: Sequence[str]) -> Column:
    if not labels:
        return F.col(LABEL)
    label_index = index_in_literals(labels, F.col(LABEL).cast("string")).cast("double")
    return label_index.alias(
        LABEL, metadata={"ml_attr": {"type": "nominal", "num_vals": len(labels)}}
    )
