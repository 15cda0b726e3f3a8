"""Chart tables for the lake's datasets and for the models fitted to them."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playlake.functions.cells import trim_to_null
from playlake.learning.datasets import (
    VOYAGE_FEATURES,
    WATER_FEATURES,
    WATER_MEASURES,
    load_complete_samples,
    load_complete_voyages,
    cluster_samples_by_water_type,
)
from playlake.learning.model import get_positive_class_value, fit_model
from playlake.operators.cleaning import build_cleaning_report
from playlake.operators.lookup import Lookup
from playlake.operators.profiles import profile_columns
from playlake.operators.rows import normalize_values
from playlake.session import create_local_table, materialize
from playlake.sources.tables import read_table
from playlake.sources.uploads import get_current_files
from playlake.views import distributions, results

SHIP_MEASURES = (
    "speed_kn",
    "draft_m",
    "wind_ms",
    "wave_m",
    "hull_days",
    "fuel_t",
    "alarms",
)


def _predict_fuel(spark: SparkSession, tables_dir: str) -> DataFrame:
    reports = load_complete_voyages(spark, tables_dir).filter(
        F.col("fuel_t").isNotNull()
    )
    return fit_model(reports, "linear regression", "fuel_t", VOYAGE_FEATURES).predict(
        reports
    )


def view_histograms(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute a 10-bin histogram for each measurement in the ship reports."""
    return distributions.histograms(
        read_table(spark, tables_dir, "ship_reports"), SHIP_MEASURES
    )


def view_top_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the 10 most frequent values of the ship id, string and boolean columns in the raw ship reports."""
    reports = read_table(spark, tables_dir, "ship_reports")
    return distributions.top_values(
        reports, ["ship_id", "ship_type", "laden", "remark"]
    )


def view_frequent_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the ship ids and remarks that appear in at least 1% of the reports, with estimated counts."""
    return distributions.estimate_frequent_values(
        read_table(spark, tables_dir, "ship_reports"), ["ship_id", "remark"]
    )


def view_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimate box-plot quantiles of speed, draft, wave height and fuel per ship type."""
    reports = normalize_values(read_table(spark, tables_dir, "ship_reports"))
    measures = ["speed_kn", "draft_m", "wave_m", "fuel_t"]
    return distributions.estimate_quantiles(
        reports, "ship_type", measures, percents=[1, 25, 50, 75, 99]
    )


def view_correlations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute pairwise correlations of the ship report measurements to identify redundant features."""
    return distributions.compute_correlations(
        read_table(spark, tables_dir, "ship_reports"), SHIP_MEASURES
    )


def view_scatter_sample(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return a reproducible random sample of 200 (speed, fuel) points per ship type."""
    points = read_table(spark, tables_dir, "ship_reports").select(
        "ship_type", "report_id", "speed_kn", "fuel_t"
    )
    return distributions.sample_points(
        normalize_values(points).dropna(), "ship_type", size=200
    )


def estimate_distinct_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count each user's non-empty uploaded lines and estimate how many are distinct."""
    files = get_current_files(read_table(spark, tables_dir, "uploads"))
    owners = files.select(
        "upload_id", F.substring_index("file_path", "/", 1).alias("database_id")
    )
    lines = read_table(spark, tables_dir, "raw_lines").filter(F.col("line_text") != "")
    hashes = Lookup(owners, ["upload_id"]).join(
        lines.select("upload_id", F.xxhash64("line_text").alias("line"))
    )
    estimates = distributions.estimate_distinct_counts(hashes, "database_id", "line")
    return estimates.withColumnRenamed("value_count", "line_count")


def view_column_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return missing counts, distinct counts and summary statistics for every lab sample column except the id."""
    return profile_columns(
        read_table(spark, tables_dir, "lab_samples").drop("sample_id")
    )


def view_cleaning_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Report per-column cleaning and imputation results for the lab samples with ``max_shrink=0.56``."""
    return build_cleaning_report(
        read_table(spark, tables_dir, "lab_samples"), max_shrink=0.56
    )


def view_confusion_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The confusion matrix of a logistic regression of water quality."""
    samples = materialize(
        load_complete_samples(spark, tables_dir)
        .select(*WATER_FEATURES, "quality")
        .dropna()
    )
    predictions = fit_model(
        samples, "logistic regression", "quality", WATER_FEATURES
    ).predict(samples)
    return results.confusion_matrix(predictions, "quality")


def view_feature_importances(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rank a random forest fuel model's features by importance. They are inferred, as a job names only its target."""
    reports = read_table(spark, tables_dir, "ship_reports")
    model = fit_model(
        reports,
        "random forest regression",
        "fuel_t",
        exclude=["report_id", "ship_id", "remark"],
    )
    importances = {} if model.fitted is None else model.importances()
    ranked_features = sorted(importances, key=lambda name: (-importances[name], name))
    rows = [
        (name, importances[name], rank)
        for rank, name in enumerate(ranked_features, start=1)
    ]
    return create_local_table(
        spark, rows, "column_name string, importance double, place int"
    )


def view_regression_errors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute error metrics for the linear fuel model, overall and per ship type."""
    scope = F.concat(F.lit("type:"), trim_to_null(F.col("ship_type")))
    return results.compute_regression_errors(
        _predict_fuel(spark, tables_dir), "fuel_t", scope
    )


def view_residual_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute a 20-bin histogram of the linear fuel model's residuals."""
    return results.compute_residual_histogram(
        _predict_fuel(spark, tables_dir), "fuel_t"
    )


def view_cluster_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the size and unscaled means of the four k-means water type clusters in the lab samples."""
    return results.profile_clusters(
        cluster_samples_by_water_type(spark, tables_dir), WATER_MEASURES
    )
