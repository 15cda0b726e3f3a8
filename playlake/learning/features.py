"""Automatic feature selection.

A job specifies only its target, so every other usable column is a feature: numbers, booleans, dates,
timestamps, and strings with low enough cardinality to be categorical.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playlake.functions.cells import column, is_numeric, is_text
from playlake.operators.profiles import profile_columns
from playlake.operators.rows import (
    collect_distinct_values,
    resolve_column_name,
    normalize_values,
)

# String columns with more distinct values than this are treated as free text and are not selected as features.
MAX_CATEGORIES = 1_000


def infer_feature_roles(
    df: DataFrame, target: str, id_cols: Sequence[str] = ()
) -> DataFrame:
    """Return each column's role in a model of ``target``, with its exact null and distinct counts."""
    col_name = F.col("column_name")
    distinct_count = F.col("distinct_count")
    string_cols = [field.name for field in df.schema if is_text(field.dataType)]
    numeric_cols = [field.name for field in df.schema if is_numeric(field.dataType)]
    role = (
        F.when(col_name == resolve_column_name(df, target), "target")
        .when(
            col_name.isin([resolve_column_name(df, id_col) for id_col in id_cols]),
            "identifier",
        )
        .when(
            col_name.isin(string_cols) & distinct_count.between(1, MAX_CATEGORIES),
            "category",
        )
        .when(col_name.isin(numeric_cols) & (distinct_count > 0), "numeric")
        .otherwise("left_out")
    )
    width = (
        F.when(role == "category", distinct_count)
        .when(role == "numeric", 1)
        .otherwise(0)
    )
    return profile_columns(normalize_values(df)).select(
        col_name,
        role.alias("feature_role"),
        F.col("missing_count").alias("null_count"),
        distinct_count,
        width.cast("int").alias("width"),
    )


def select_features(df: DataFrame) -> list[str]:
    """Return the columns to which :func:`infer_feature_roles` assigns a nonzero width.

    Approximate distinct counts avoid a shuffle for most string columns; only those near the limit are counted exactly.
    """
    string_cols = [field.name for field in df.schema if is_text(field.dataType)]
    numeric_cols = [field.name for field in df.schema if is_numeric(field.dataType)]
    if not string_cols and not numeric_cols:
        return []
    normalized_df = normalize_values(df)
    cardinalities = [F.approx_count_distinct(column(name)) for name in string_cols]
    non_null_counts = [F.count(column(name)) for name in numeric_cols]
    counts = dict(
        zip(
            string_cols + numeric_cols,
            normalized_df.agg(*cardinalities, *non_null_counts).first(),
            strict=True,
        )
    )

    def is_categorical(name: str) -> bool:
        if MAX_CATEGORIES / 2 < counts[name] < MAX_CATEGORIES * 2:
            return (
                collect_distinct_values(normalized_df, name, MAX_CATEGORIES) is not None
            )
        return counts[name] <= MAX_CATEGORIES

    return [
        name
        for name in df.columns
        if counts.get(name) and (name in numeric_cols or is_categorical(name))
    ]
