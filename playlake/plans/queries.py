"""Jobs that query the lake's stored playbooks or run individual steps on its datasets.

Jobs that write output take an ``output_dir``, which defaults to a scratch folder.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playlake import filesystem
from playlake.functions.paths import CLASSIFICATION, CLUSTERING, REGRESSION
from playlake.learning.datasets import (
    VOYAGE_FEATURES,
    WATER_FEATURES,
    WATER_MEASURES,
    load_complete_samples,
    load_complete_voyages,
)
from playlake.plans import steps
from playlake.plans.jobs import cleaning_step, model_step
from playlake.plans.store import Store
from playlake.session import scratch_folder
from playlake.sources.folders import write_folder, write_output
from playlake.sources.tables import read_table, get_table_path

# Token used by the lake's sample submissions. Deployments supply their own.
SAMPLE_TOKEN = "sample-token"


def _read_playbooks(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "playbooks")


def _open_store(spark: SparkSession, output_dir: str | None) -> Store:
    return Store(spark, output_dir or scratch_folder(spark))


def cleaning_job(
    spark: SparkSession, tables_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run the cleaning step on the lab samples with a max-shrink of 0.56."""
    samples_path = filesystem.qualify_path(
        spark, get_table_path(tables_dir, "lab_samples")
    )
    return cleaning_step(
        _open_store(spark, output_dir),
        samples_path,
        "lab/analysis-water/cleaned-2",
        max_shrink=0.56,
    )


def classification_job(
    spark: SparkSession, tables_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Classify water quality with a decision tree, including each sample's leaf and the leaf's purity."""
    store = _open_store(spark, output_dir)
    source = "lab/analysis-quality/cleaned-2"
    target = "lab/analysis-quality/classified-3"
    write_folder(load_complete_samples(spark, tables_dir), store.location(source))
    options = {"features": WATER_FEATURES, "details": ["leaf", "probabilities"]}
    df = model_step(
        store,
        CLASSIFICATION,
        "decision tree classifier",
        source,
        target,
        "quality",
        **options
    )
    return df.select(
        "sample_id",
        "quality",
        "leaf",
        "prediction",
        F.array_max("probabilities").alias("confidence"),
    )


def regression_job(
    spark: SparkSession, tables_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Predict fuel consumption with a decision tree regressor, including each report's leaf."""
    store = _open_store(spark, output_dir)
    columns = ("report_id", *VOYAGE_FEATURES, "fuel_t")
    source = "fleet/analysis-fuel/cleaned-2"
    target = "fleet/analysis-fuel/regressed-3"
    write_folder(
        load_complete_voyages(spark, tables_dir).select(*columns),
        store.location(source),
    )
    options = {"features": VOYAGE_FEATURES, "details": ["leaf"]}
    df = model_step(
        store,
        REGRESSION,
        "decision tree regression",
        source,
        target,
        "fuel_t",
        **options
    )
    return df.select(*columns, "leaf", "prediction")


def clustering_job(
    spark: SparkSession, tables_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Cluster standardized water measurements with k-means (k=4), passing the site column through."""
    store = _open_store(spark, output_dir)
    source = "lab/analysis-kinds/cleaned-2"
    target = "lab/analysis-kinds/clustered-3"
    write_folder(
        load_complete_samples(spark, tables_dir, WATER_MEASURES), store.location(source)
    )
    df = model_step(
        store,
        CLUSTERING,
        None,
        source,
        target,
        "site",
        features=WATER_MEASURES,
        standardize=True,
        k=4,
    )
    return df.select("sample_id", "site", "prediction")


def visualize_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each visualize step's message: the source folder, the job type that wrote it and the column to plot."""
    return steps.build_visualize_messages(_read_playbooks(spark, tables_dir))


def flatten_playbook_jobs(
    spark: SparkSession, tables_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write and return the table of all playbooks' jobs."""
    return write_output(
        steps.build_jobs_table(_read_playbooks(spark, tables_dir)), output_dir, "jobs"
    )


def flatten_playbook_canvas(
    spark: SparkSession, tables_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the canvas node and connection tables, and return the nodes with their in-degree and out-degree."""
    playbooks_df = _read_playbooks(spark, tables_dir)
    output_dir = output_dir or scratch_folder(spark)
    write_output(steps.build_connections_table(playbooks_df), output_dir, "connections")
    return write_output(steps.build_nodes_table(playbooks_df), output_dir, "nodes")


def last_job_per_step(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the last job listed for each playbook step, with the order of the start steps."""
    return steps.resolve_step_jobs(_read_playbooks(spark, tables_dir))


def playbook_step_folders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the input and output folders of every step that writes data."""
    return steps.resolve_step_folders(_read_playbooks(spark, tables_dir))


def resolve_algorithms(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Resolve each model job's algorithm in strict and lenient modes, flagging substitutions."""
    return steps.resolve_algorithm_choices(
        _read_playbooks(spark, tables_dir), read_table(spark, tables_dir, "algorithms")
    )
