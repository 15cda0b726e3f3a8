"""ML jobs that predict water quality from lab samples and fuel consumption from ship reports.

Jobs that write output accept an ``output_dir`` and default to a scratch directory.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playlake.functions.cells import is_finite
from playlake.learning.datasets import (
    VOYAGE_FEATURES,
    WATER_FEATURES,
    WATER_MEASURES,
    load_complete_samples,
    load_complete_voyages,
    cluster_samples_by_water_type,
)
from playlake.learning.encoding import Encoding, Feature
from playlake.learning.features import MAX_CATEGORIES, infer_feature_roles
from playlake.learning.least_squares import compute_moments_by_group, fit_shared_slopes
from playlake.learning.model import Model, get_positive_class_value, fit_model
from playlake.operators.lookup import Lookup
from playlake.operators.rows import (
    collect_distinct_values,
    index_distinct_values,
    normalize_values,
    filter_finite,
)
from playlake.session import materialize, scratch_folder
from playlake.sources.folders import write_output
from playlake.sources.tables import read_table

EMBEDDING_WIDTH = 64
FOLDS = 5


def _classify(
    spark: SparkSession,
    tables_dir: str,
    output_dir: str | None,
    algorithm: str,
    target: str,
    *detail_columns: str,
) -> DataFrame:
    samples = materialize(load_complete_samples(spark, tables_dir))
    model = fit_model(samples, algorithm, target, WATER_FEATURES)
    predictions = write_output(
        model.predict(samples, detail_columns), output_dir, "classified"
    )
    return predictions.select("sample_id", target, "prediction", *detail_columns)


def _regress(
    rows: DataFrame,
    output_dir: str | None,
    algorithm: str,
    target: str,
    features: Sequence[str],
    **options,
) -> DataFrame:
    return write_output(
        fit_model(rows, algorithm, target, features, **options).predict(rows),
        output_dir,
        "regressed",
    )


def choose_feature_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Infer the feature role and encoded width of each ship report column for a fuel model."""
    return infer_feature_roles(
        read_table(spark, tables_dir, "ship_reports"),
        "FUEL_T",
        ["report_id", "ship_id"],
    )


def encode_feature_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Encode each complete lab sample as a feature vector with its quality label index."""
    samples = materialize(
        normalize_values(
            read_table(spark, tables_dir, "lab_samples").drop("nitrate")
        ).distinct()
    )
    site_feature = Feature(
        "site", collect_distinct_values(samples, "site", MAX_CATEGORIES) or ()
    )
    encoding = Encoding(
        [site_feature, *map(Feature, WATER_FEATURES), Feature("stable")]
    )
    label_lookup = Lookup(
        index_distinct_values(samples, "quality", "label_index"), ["quality"]
    )
    complete_samples = encoding.with_slots(
        samples.filter(encoding.outcome(samples) != "incomplete")
    )
    return label_lookup.join(complete_samples, "left").select(
        "sample_id",
        F.array(*encoding.values()).alias("features"),
        F.col("label_index").cast("int"),
    )


def classify_logistic_regression(
    spark: SparkSession, tables_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Water quality by multinomial logistic regression, with a probability for each label."""
    return _classify(
        spark, tables_dir, output_dir, "logistic regression", "quality", "probabilities"
    )


def classify_random_forest(
    spark: SparkSession, tables_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Predict water quality and class probabilities with a random forest."""
    return _classify(
        spark,
        tables_dir,
        output_dir,
        "random forest classifier",
        "quality",
        "probabilities",
    )


def classify_boosted_trees(
    spark: SparkSession, tables_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Predict water quality with one-vs-rest gradient-boosted trees."""
    return _classify(
        spark, tables_dir, output_dir, "gradient-boosted tree classifier", "quality"
    )


def classify_linear_svm(
    spark: SparkSession, tables_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Water quality by linear support vector machines, with each label's score against the rest."""
    return _classify(
        spark,
        tables_dir,
        output_dir,
        "linear support vector machine",
        "quality",
        "scores",
    )


def classify_perceptron(
    spark: SparkSession, tables_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Predict sample stability and the positive-class probability with a multilayer perceptron."""
    predictions = _classify(
        spark,
        tables_dir,
        output_dir,
        "multilayer perceptron classifier",
        "stable",
        "probabilities",
    )
    return predictions.withColumn(
        "probability", get_positive_class_value("probabilities", 0.0)
    ).drop("probabilities")


def classify_kernel_svm(
    spark: SparkSession, tables_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Whether a sample is stable, by a support vector machine with a curved boundary, with its signed margin."""
    predictions = _classify(
        spark, tables_dir, output_dir, "support vector machine", "stable", "scores"
    )
    return predictions.withColumn(
        "margin", get_positive_class_value("scores", -1.0)
    ).drop("scores")


def regress_linear(
    spark: SparkSession, tables_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Predict fuel consumption with least-squares regression on numeric, boolean and categorical features."""
    features = [*VOYAGE_FEATURES, "laden", "ship_type"]
    reports = normalize_values(read_table(spark, tables_dir, "ship_reports")).dropna(
        subset=[*features, "fuel_t"]
    )
    predictions = _regress(reports, output_dir, "linear regression", "fuel_t", features)
    return predictions.select("report_id", "ship_type", "fuel_t", "prediction")


def regress_generalized_gamma(
    spark: SparkSession, tables_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Predict fuel consumption, which is positive and skewed, with a log-link gamma GLM."""
    reports = load_complete_voyages(spark, tables_dir).filter(F.col("fuel_t") > 0)
    options = {"family": "gamma", "link": "log"}
    predictions = _regress(
        reports,
        output_dir,
        "generalized linear regression",
        "fuel_t",
        VOYAGE_FEATURES,
        **options,
    )
    return predictions.select("report_id", "fuel_t", "prediction")


def regress_generalized_poisson(
    spark: SparkSession, tables_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Predict the expected alarm count with a Poisson GLM, including for reports where it is missing."""
    reports = load_complete_voyages(spark, tables_dir).withColumn(
        "alarms", F.when(F.col("alarms") >= 0, F.col("alarms"))
    )
    options = {"family": "poisson", "link": "log"}
    predictions = _regress(
        reports,
        output_dir,
        "generalized linear regression",
        "alarms",
        VOYAGE_FEATURES,
        **options,
    )
    return predictions.select("report_id", "alarms", "prediction")


def regress_random_forest(
    spark: SparkSession, tables_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Predict fuel consumption with a random forest, including for reports where it is missing."""
    reports = load_complete_voyages(spark, tables_dir)
    predictions = _regress(
        reports, output_dir, "random forest regression", "fuel_t", VOYAGE_FEATURES
    )
    return predictions.select("report_id", *VOYAGE_FEATURES, "fuel_t", "prediction")


def regress_boosted_trees(
    spark: SparkSession, tables_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Predict fuel consumption with gradient-boosted trees, including for reports where it is missing."""
    reports = load_complete_voyages(spark, tables_dir)
    predictions = _regress(
        reports,
        output_dir,
        "gradient-boosted tree regression",
        "fuel_t",
        VOYAGE_FEATURES,
    )
    return predictions.select("report_id", *VOYAGE_FEATURES, "fuel_t", "prediction")


def cluster_then_regress(
    spark: SparkSession, tables_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Cluster the lab samples, then regress nitrate on turbidity with an intercept per cluster."""
    output_dir = output_dir or scratch_folder(spark)
    clustered = write_output(
        cluster_samples_by_water_type(spark, tables_dir), output_dir, "clustered"
    )
    samples = clustered.withColumnRenamed("prediction", "cluster_no")
    cluster_moments = compute_moments_by_group(
        filter_finite(samples, ["nitrate"]), ["turbidity", "nitrate"], ["cluster_no"]
    )
    prediction = F.lit(None).cast("double")
    for (cluster_id,), fit in fit_shared_slopes(cluster_moments).items():
        if fit.unique:
            prediction = F.when(
                F.col("cluster_no") == cluster_id, fit.value(["turbidity"])
            ).otherwise(prediction)
    predictions = write_output(
        samples.withColumn("prediction", prediction), output_dir, "regressed"
    )
    return predictions.select("sample_id", "cluster_no", "prediction")


def score_with_saved_model(
    spark: SparkSession, tables_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train a fuel model on reports through Q1 2024, save it, and score all later reports with the reloaded model."""
    output_dir = output_dir or scratch_folder(spark)
    reports = read_table(spark, tables_dir, "ship_reports")
    in_training_period = F.col("reported_at") < F.lit("2024-04-01").cast(
        "timestamp_ntz"
    )
    features = ["speed_kn", "draft_m", "wave_m", "ship_type"]
    fit_model(
        reports.filter(in_training_period), "linear regression", "fuel_t", features
    ).save(spark, f"{output_dir}/model")
    predictions = Model.load(spark, f"{output_dir}/model").predict(
        reports.filter(~in_training_period), ["outcome"]
    )
    return write_output(predictions, output_dir, "regressed").select(
        "report_id", "outcome", "prediction"
    )
