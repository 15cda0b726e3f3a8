"""Loaders and feature lists for the lake datasets shared by several models and views."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playlake.functions.cells import finite_or_null, trim_to_null
from playlake.learning.model import fit_model
from playlake.operators.rows import filter_finite
from playlake.session import materialize
from playlake.sources.tables import read_table

WATER_MEASURES = ("ph", "salinity", "oxygen", "turbidity")
WATER_FEATURES = (*WATER_MEASURES, "temp_c")
VOYAGE_FEATURES = ("speed_kn", "draft_m", "wave_m", "hull_days")

# Initial centroids for four water types, in standardized WATER_MEASURES. Fixed so that clustering is reproducible.
WATER_TYPE_CENTROIDS = ((0, -1, 1, 0), (1, 1, 0, -1), (0, 0, -1, 1), (-1, -1, -1, 0))


def load_complete_samples(
    spark: SparkSession, tables_dir: str, features: Sequence[str] = WATER_FEATURES
) -> DataFrame:
    """Load deduplicated lab samples whose ``features`` are all finite, with ``quality`` trimmed (null if blank)."""
    samples_df = filter_finite(
        read_table(spark, tables_dir, "lab_samples"), features
    ).distinct()
    return samples_df.withColumn("quality", trim_to_null(F.col("quality")))


def load_complete_voyages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load ship reports whose VOYAGE_FEATURES are all finite, replacing non-finite ``fuel_t`` with null."""
    reports_df = filter_finite(
        read_table(spark, tables_dir, "ship_reports"), VOYAGE_FEATURES
    )
    return reports_df.withColumn("fuel_t", finite_or_null(F.col("fuel_t")))


def cluster_samples_by_water_type(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Assign lab samples to clusters using up to ten k-means iterations initialized from WATER_TYPE_CENTROIDS."""
    samples_df = materialize(load_complete_samples(spark, tables_dir, WATER_MEASURES))
    options = {
        "features": WATER_MEASURES,
        "standardize": True,
        "start": WATER_TYPE_CENTROIDS,
        "max_iterations": 10,
    }
    return fit_model(samples_df, "k-means clustering", **options).predict(samples_df)
