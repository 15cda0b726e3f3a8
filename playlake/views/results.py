"""Summary tables and evaluation metrics for job outputs, selected by job kind."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import AtomicType, NumericType

from playlake.functions.arrays import string_array_literal
from playlake.functions.cells import as_double, column, finite_or_null, tidy_cell
from playlake.functions.paths import CLASSIFICATION, CLUSTERING, REGRESSION
from playlake.learning.evaluation import error_measures
from playlake.learning.model import MAX_LABELS
from playlake.operators.lookup import ScalarLookup
from playlake.operators.profiles import profile_columns
from playlake.operators.rows import collect_distinct_values, resolve_column_name
from playlake.session import materialize
from playlake.views.distributions import histograms, top_values


def _sum_counts_where(condition: Column) -> Column:
    return F.sum(F.when(condition, F.col("count")).otherwise(0))


def _count_label_pairs(predictions: DataFrame, target: str) -> DataFrame:
    actual = tidy_cell(column(target), predictions.schema[target].dataType).cast(
        "string"
    )
    pairs = predictions.select(
        actual.alias("actual"), F.col("prediction").cast("string").alias("predicted")
    ).dropna()
    return pairs.groupBy("actual", "predicted").count()


def confusion_matrix(
    predictions: DataFrame, target: str, max_labels: int = MAX_LABELS
) -> DataFrame:
    """Count the labelled rows for each (actual, predicted) pair and attach the overall accuracy."""
    counts = materialize(_count_label_pairs(predictions, target))
    all_labels = counts.select(F.explode(F.array("actual", "predicted")).alias("label"))
    labels = collect_distinct_values(all_labels, "label", max_labels)
    if labels is None:
        raise ValueError(
            f"{target} has more than {max_labels} labels, too many for a confusion matrix"
        )
    n_correct = _sum_counts_where(F.col("actual") == F.col("predicted"))
    accuracy_lookup = ScalarLookup(
        counts.agg((n_correct / F.sum("count")).alias("accuracy"))
    )
    by_actual = counts.groupBy("actual").agg(
        F.map_from_entries(F.collect_list(F.struct("predicted", "count"))).alias(
            "found"
        ),
        F.sum("count").alias("actual_rows"),
    )
    matrix = by_actual.withColumn("predicted", F.explode(string_array_literal(labels)))
    row_count = F.zeroifnull(F.try_element_at("found", "predicted")).alias("row_count")
    return accuracy_lookup.join(
        matrix.select("actual", "predicted", row_count, "actual_rows")
    )


def compute_class_metrics(predictions: DataFrame, target: str) -> DataFrame:
    """Compute per-class precision, recall and F1. Accuracy alone hides a rare class that is never predicted."""
    actual = F.col("actual")
    predicted = F.col("predicted")
    label = F.col("label")
    pair_labels = F.explode(F.array_distinct(F.array(actual, predicted)))
    counts = _count_label_pairs(predictions, target).withColumn("label", pair_labels)
    n_actual = _sum_counts_where(actual == label)
    n_predicted = _sum_counts_where(predicted == label)
    n_correct = _sum_counts_where(actual == predicted)
    return counts.groupBy("label").agg(
        n_actual.alias("actual_rows"),
        n_predicted.alias("predicted_rows"),
        F.try_divide(n_correct, n_predicted).alias("precision"),
        F.try_divide(n_correct, n_actual).alias("recall"),
        (2 * n_correct / (n_actual + n_predicted)).alias("f1"),
    )


def compute_roc_curve(
    predictions: DataFrame, is_positive: Column, probability: Column, steps: int = 100
) -> DataFrame:
    """Compute the ROC curve and precision at ``steps`` + 1 evenly spaced probability thresholds.

    Rows are binned by the highest threshold they meet, which avoids a sort.
    """
    # Floating-point error can leave the product just below an integer, so compare against the nearest threshold.
    nearest_step = F.rint(probability * steps).cast("int")
    highest_step = nearest_step - (probability < nearest_step / steps).cast("int")
    binned = predictions.select(
        is_positive.alias("positive"), highest_step.alias("reached")
    ).dropna()
    counts = (
        binned.groupBy("positive", "reached")
        .count()
        .withColumn("step", F.explode(F.expr(f"sequence(0, {steps})")))
    )
    positive = F.col("positive")
    flagged = F.col("reached") >= F.col("step")
    return counts.groupBy((F.col("step") / steps).alias("threshold")).agg(
        _sum_counts_where(flagged).alias("flagged_rows"),
        F.try_divide(
            _sum_counts_where(flagged & positive), _sum_counts_where(positive)
        ).alias("true_positive_rate"),
        F.try_divide(
            _sum_counts_where(flagged & ~positive), _sum_counts_where(~positive)
        ).alias("false_positive_rate"),
        F.try_divide(
            _sum_counts_where(flagged & positive), _sum_counts_where(flagged)
        ).alias("precision"),
    )


def _with_residuals(predictions: DataFrame, target: str) -> DataFrame:
    with_actual = predictions.withColumn(
        "_actual", as_double(column(target), predictions.schema[target].dataType)
    )
    return with_actual.withColumn(
        "_residual", F.col("_actual") - F.col("prediction")
    ).filter(F.col("_residual").isNotNull())


def compute_regression_errors(
    predictions: DataFrame, target: str, scope: Column | None = None
) -> DataFrame:
    """Compute error metrics overall (scope ``all``) and for each non-null ``scope`` value."""
    scopes = F.array(F.lit("all"), *([] if scope is None else [scope]))
    scoped = _with_residuals(predictions, target).select(
        "_actual", "prediction", F.explode(scopes).alias("scope")
    )
    return (
        scoped.filter(F.col("scope").isNotNull())
        .groupBy("scope")
        .agg(
            F.count("*").alias("row_count"),
            *error_measures(F.col("_actual"), F.col("prediction")),
        )
    )


def compute_residual_histogram(
    predictions: DataFrame, target: str, bins: int = 20
) -> DataFrame:
    """Compute a histogram of residuals (actual - predicted). A perfect fit gives one bin despite rounding noise."""
    return histograms(
        _with_residuals(predictions, target), ["_residual"], bins, min_range=1e-6
    ).drop("column_name")


def profile_clusters(predictions: DataFrame, features: Sequence[str]) -> DataFrame:
    """Compute the row count and feature means of each cluster."""
    clusters = predictions.filter(F.col("prediction").isNotNull()).groupBy(
        F.col("prediction").alias("cluster_no")
    )
    means = (
        F.avg(finite_or_null(column(name))).alias(f"mean_{name}") for name in features
    )
    return clusters.agg(F.count("*").alias("row_count"), *means)


def build_chart_tables(
    df: DataFrame, job_kind: str, column_name: str | None = None
) -> dict[str, DataFrame]:
    """Build the chart tables, keyed by name, that the front end renders for a visualize message about ``df``.

    For loaded and cleaned data, the charts cover ``column_name``, or all columns if it is omitted.
    """
    if job_kind == CLASSIFICATION:
        return {
            "confusion_matrix": confusion_matrix(
                df, resolve_column_name(df, column_name)
            )
        }
    if job_kind == REGRESSION:
        target = resolve_column_name(df, column_name)
        return {
            "errors": compute_regression_errors(df, target),
            "residuals": compute_residual_histogram(df, target),
        }
    if column_name and job_kind != CLUSTERING:
        df = df.select(column(resolve_column_name(df, column_name)))
    numeric_cols = [
        field.name for field in df.schema if isinstance(field.dataType, NumericType)
    ]
    if job_kind == CLUSTERING:
        return {
            "clusters": profile_clusters(
                df, [name for name in numeric_cols if name != "prediction"]
            )
        }
    non_numeric_cols = [
        field.name
        for field in df.drop(*numeric_cols).schema
        if isinstance(field.dataType, AtomicType)
    ]
    charts = {"profile": profile_columns(df)}
    if numeric_cols:
        charts["histograms"] = histograms(df, numeric_cols)
    if non_numeric_cols:
        charts["top_values"] = top_values(df, non_numeric_cols)
    return charts
