"""Feature encoding: convert input columns to a numeric vector, consistently across training and scoring."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.ml.feature import OneHotEncoder, VectorAssembler
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from playlake.functions.arrays import index_in_literals
from playlake.functions.cells import (
    all_of,
    as_double,
    column,
    is_finite,
    is_text,
    trim_to_null,
)
from playlake.operators.rows import collect_distinct_strings

VECTOR = "_features"

# Maximum total number of category levels across all features, since levels are stored with the model.
MAX_LEVELS = 100_000


def clean_feature_column(rows: DataFrame, name: str) -> Column:
    """Return a column as a trimmed string, finite double or array of finite doubles; null if any value is missing."""
    col = column(name)
    data_type = rows.schema[name].dataType
    if isinstance(data_type, ArrayType):
        return F.when(F.forall(col, is_finite), col.cast("array<double>"))
    return trim_to_null(col) if is_text(data_type) else as_double(col, data_type)


def sql_number(value: float) -> str:
    """Format a double as a SQL literal that round-trips exactly."""
    return f"({float(value)!r}D)"


def _sql_sum(terms: Sequence[str]) -> str:
    """Build a SQL sum as a balanced tree to keep the expression shallow."""
    mid = len(terms) // 2
    return f"({_sql_sum(terms[:mid])} + {_sql_sum(terms[mid:])})" if mid else terms[0]


@dataclass(frozen=True)
class Feature:
    """An input column: categorical if ``levels`` is set, an array if ``length`` is set, otherwise numeric.

    Categorical features are one-hot encoded. Only numeric scalars are centred and scaled.
    """

    name: str
    levels: Sequence[str] | None = None
    length: int | None = None
    centre: float = 0.0
    spread: float = 1.0

    @property
    def is_category(self) -> bool:
        """Whether this feature is categorical."""
        return self.levels is not None

    @property
    def is_array(self) -> bool:
        """Whether this feature is a numeric array."""
        return self.length is not None

    @property
    def width(self) -> int:
        """The number of dimensions this feature occupies in the feature vector."""
        if self.is_category:
            return len(self.levels)
        return self.length if self.is_array else 1

    def code(self, col: Column) -> Column:
        """Encode a cleaned column as a category index, an array or a scaled number.

        Missing values and unseen categories are encoded as zeros so that the model can process every row.
        """
        if self.is_category:
            return F.zeroifnull(index_in_literals(self.levels, col))
        if self.is_array:
            return F.when(self.knows(col), col).otherwise(
                F.array_repeat(F.lit(0.0), self.length)
            )
        is_scaled = (self.centre, self.spread) != (0.0, 1.0)
        return F.zeroifnull((col - self.centre) / self.spread if is_scaled else col)

    def knows(self, col: Column) -> Column:
        """Check whether the value's category or array length was seen in training."""
        return (
            index_in_literals(self.levels, col).isNotNull()
            if self.is_category
            else F.size(col) == self.length
        )

    def places_sql(self, slot: str) -> list[str]:
        """Return one SQL expression per dimension of this feature, given its encoded column ``slot``."""
        if self.is_category:
            return [f"double({slot} = {level})" for level in range(self.width)]
        return (
            [f"{slot}[{index}]" for index in range(self.width)]
            if self.is_array
            else [slot]
        )


@dataclass(frozen=True)
class Encoding:
    """A model's ordered features, fitted on the training data and stored with the model."""

    features: Sequence[Feature]

    @classmethod
    def fit(
        cls,
        rows: DataFrame,
        names: Sequence[str],
        standardize: bool = False,
        max_levels: int = MAX_LEVELS,
    ) -> "Encoding":
        """Fit category levels and array lengths, and optionally scale numbers to zero mean and unit variance."""
        string_cols = [name for name in names if is_text(rows.schema[name].dataType)]
        array_cols = [
            name for name in names if isinstance(rows.schema[name].dataType, ArrayType)
        ]
        numeric_cols = [name for name in names if name not in string_cols + array_cols]
        fitted = (
            _fit_category_and_array_features(rows, string_cols, array_cols, max_levels)
            if string_cols or array_cols
            else {}
        )
        if standardize and numeric_cols:
            fitted |= _fit_standardized_features(rows, numeric_cols)
        return cls([fitted.get(name, Feature(name)) for name in names])

    @property
    def width(self) -> int:
        """The length of the feature vector."""
        return sum(feature.width for feature in self.features)

    @property
    def slots(self) -> dict[str, Feature]:
        """The features keyed by slot, the name of the encoded column that :meth:`with_slots` adds."""
        return {f"_x{index}": feature for index, feature in enumerate(self.features)}

    def outcome(self, rows: DataFrame) -> Column:
        """Return each row's status: ``scored`` if it can be encoded, else ``incomplete`` or ``unseen_category``."""
        cleaned = [
            (feature, clean_feature_column(rows, feature.name))
            for feature in self.features
        ]
        is_complete = all_of(
            feature.knows(col) if feature.is_array else col.isNotNull()
            for feature, col in cleaned
        )
        is_known = all_of(
            feature.knows(col) for feature, col in cleaned if feature.is_category
        )
        return F.when(
            is_complete, F.when(is_known, "scored").otherwise("unseen_category")
        ).otherwise("incomplete")

    def with_slots(self, rows: DataFrame) -> DataFrame:
        """Add an encoded column for each feature."""
        exprs = {
            slot: feature.code(clean_feature_column(rows, feature.name))
            for slot, feature in self.slots.items()
        }
        return rows.withColumns(exprs)

    def with_vector(self, encoded_df: DataFrame) -> DataFrame:
        """Assemble the encoded columns into an MLlib vector, which is sparse if one-hot encoding makes it wide."""
        if any(feature.is_category for feature in self.features):
            assembled_df = self._assemble(encoded_df)
        else:
            arrays = (
                slot if feature.is_array else f"array({slot})"
                for slot, feature in self.slots.items()
            )
            assembled_df = encoded_df.withColumn(
                VECTOR, array_to_vector(F.expr(f"concat({', '.join(arrays)})"))
            )
        return assembled_df.withMetadata(VECTOR, {"ml_attr": {"num_attrs": self.width}})

    def _assemble(self, df: DataFrame) -> DataFrame:
        """One-hot encode and assemble the features. Sizes are set as metadata so MLlib needs no scan to infer them."""
        vector_cols = {
            slot: f"{slot}_vector"
            for slot, feature in self.slots.items()
            if feature.is_category or feature.is_array
        }
        for slot, feature in self.slots.items():
            if feature.is_category:
                df = df.withMetadata(
                    slot, {"ml_attr": {"type": "nominal", "num_vals": feature.width}}
                )
            elif feature.is_array:
                df = df.withColumn(vector_cols[slot], array_to_vector(F.col(slot)))
                df = df.withMetadata(
                    vector_cols[slot], {"ml_attr": {"num_attrs": feature.width}}
                )
        categorical_cols = [
            slot for slot, feature in self.slots.items() if feature.is_category
        ]
        encoder = OneHotEncoder(
            inputCols=categorical_cols,
            outputCols=[vector_cols[slot] for slot in categorical_cols],
            dropLast=False,
        )
        assembler = VectorAssembler(
            inputCols=[vector_cols.get(slot, slot) for slot in self.slots],
            outputCol=VECTOR,
        )
        return assembler.transform(encoder.fit(df).transform(df)).drop(
            *vector_cols.values()
        )

    def values(self) -> list[Column]:
        """Return one expression per vector dimension. Requires the columns added by :meth:`with_slots`."""
        return [
            F.expr(expr)
            for slot, feature in self.slots.items()
            for expr in feature.places_sql(slot)
        ]

    def dot_sql(self, weights: Sequence[float]) -> str:
        """Build SQL for the dot product of the feature vector and ``weights``."""
        return self._sum_sql(
            weights, "{place} * {value}", lambda level_weights: level_weights
        )

    def squared_distance_sql(self, point: Sequence[float]) -> str:
        """Build SQL for the squared Euclidean distance from the feature vector to ``point``."""

        def compute_level_distances(subvector: Sequence[float]) -> list[float]:
            squared_norm = sum(value * value for value in subvector)
            return [squared_norm + 1 - 2 * value for value in subvector]

        return self._sum_sql(
            point, "({place} - {value}) * ({place} - {value})", compute_level_distances
        )

    def split(self, vector: Sequence[float]) -> list[Sequence[float]]:
        """Split a vector into one subvector per feature."""
        subvectors, start = [], 0
        for feature in self.features:
            subvectors.append(vector[start : start + feature.width])
            start += feature.width
        return subvectors

    def _sum_sql(
        self, vector: Sequence[float], template: str, level_terms_fn: Callable
    ) -> str:
        """Build SQL summing ``template`` over all dimensions. Categorical terms are looked up by category index."""
        terms = []
        for (slot, feature), subvector in zip(
            self.slots.items(), self.split(vector), strict=True
        ):
            if feature.is_category:
                terms.append(
                    f"array({', '.join(map(sql_number, level_terms_fn(subvector)))})[{slot}]"
                )
            else:
                pairs = zip(feature.places_sql(slot), subvector, strict=True)
                terms += [
                    template.format(place=expr, value=sql_number(value))
                    for expr, value in pairs
                ]
        return _sql_sum(terms)


def _fit_category_and_array_features(
    rows: DataFrame,
    string_cols: Sequence[str],
    array_cols: Sequence[str],
    max_levels: int,
) -> dict[str, Feature]:
    exprs = {name: clean_feature_column(rows, name) for name in string_cols} | {
        name: F.array_size(column(name)) for name in array_cols
    }
    distinct_values = collect_distinct_strings(rows, exprs, max_levels)
    if distinct_values is None:
        raise ValueError(
            f"the features {', '.join(string_cols)} have more than {max_levels} different values"
        )
    if ragged_cols := [name for name in array_cols if len(distinct_values[name]) > 1]:
        raise ValueError(f"the arrays in {', '.join(ragged_cols)} differ in length")
    categorical = {
        name: Feature(name, levels=distinct_values[name]) for name in string_cols
    }
    return categorical | {
        name: Feature(name, length=max(map(int, distinct_values[name]), default=0))
        for name in array_cols
    }


def _fit_standardized_features(
    rows: DataFrame, names: Sequence[str]
) -> dict[str, Feature]:
    cols = [clean_feature_column(rows, name) for name in names]
    stats = rows.agg(
        *(
            F.array(F.min(col), F.max(col), F.avg(col), F.stddev_pop(col))
            for col in cols
        )
    ).first()
    return {
        name: (
            Feature(name, centre=mean, spread=stddev)
            if low != high
            else Feature(name, centre=low or 0.0)
        )
        for name, (low, high, mean, stddev) in zip(names, stats, strict=True)
    }
