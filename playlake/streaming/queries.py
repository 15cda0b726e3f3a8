"""Run the streaming jobs on the data currently available in the lake's tables.

When rerun with the same ``output_dir``, a job processes only new files. Without an ``output_dir``, it
starts from the beginning in a scratch folder.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playlake.learning.datasets import VOYAGE_FEATURES
from playlake.learning.model import Model, fit_model
from playlake.plans.queries import SAMPLE_TOKEN
from playlake.session import scratch_folder
from playlake.sources.tables import read_table, stream_table
from playlake.streaming.jobs import (
    LineLoader,
    PlaybookIntake,
    PlaybookService,
    ProgressTracker,
    RowCleaner,
    RowScorer,
)


def stream_playbook_intake(
    spark: SparkSession,
    tables_dir: str,
    output_dir: str | None = None,
    token: str = SAMPLE_TOKEN,
) -> DataFrame:
    """Ingest the posted playbooks as a stream, and return the counts per day and validation status."""
    intake = PlaybookIntake(spark, output_dir or scratch_folder(spark))
    intake.start(
        stream_table(spark, tables_dir, "playbook_posts"), token
    ).awaitTermination()
    return intake.daily_counts()


def stream_load_lines(
    spark: SparkSession, tables_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the lines of text uploads as a stream, and return the totals per raw folder."""
    loader = LineLoader(spark, output_dir or scratch_folder(spark))
    lines = stream_table(spark, tables_dir, "raw_lines")
    loader.start(lines, read_table(spark, tables_dir, "uploads")).awaitTermination()
    return loader.folder_totals()


def stream_clean_reports(
    spark: SparkSession, tables_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Clean the ship reports as a stream, and aggregate the cleaned table by day and ship type."""
    cleaner = RowCleaner(spark, output_dir or scratch_folder(spark))
    reports = stream_table(spark, tables_dir, "ship_reports")
    cleaner.start(reports).awaitTermination()
    grouped_reports = cleaner.cleaned(reports.schema).groupBy(
        F.to_date("reported_at").alias("report_day"), "ship_type"
    )
    return grouped_reports.agg(
        F.count("*").alias("row_count"),
        F.count_distinct("ship_id").alias("ship_count"),
        F.sum("fuel_t").alias("fuel_sum"),
    )


def stream_score_reports(
    spark: SparkSession, tables_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Score streamed ship reports with a saved fuel model trained through January 2024, and return its daily error."""
    output_dir = output_dir or scratch_folder(spark)
    model_folder = f"{output_dir}/model"
    if not Model.is_saved(spark, model_folder):
        reports = read_table(spark, tables_dir, "ship_reports")
        training_reports = reports.filter(
            F.col("reported_at") < F.lit("2024-02-01").cast("timestamp_ntz")
        )
        fit_model(
            training_reports, "linear regression", "fuel_t", VOYAGE_FEATURES
        ).save(spark, model_folder)
    scorer = RowScorer(spark, output_dir)
    report_stream = stream_table(spark, tables_dir, "ship_reports")
    scorer.start(
        report_stream, Model.load(spark, model_folder), "fuel_t", "reported_at"
    ).awaitTermination()
    return scorer.daily_errors().withColumnRenamed("day", "report_day")


def stream_analysis_progress(
    spark: SparkSession, tables_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Consume the analysis records as a stream, and return the state of every analysis."""
    tracker = ProgressTracker(spark, output_dir or scratch_folder(spark))
    tracker.start(
        stream_table(spark, tables_dir, "analysis_records")
    ).awaitTermination()
    return tracker.progress()
