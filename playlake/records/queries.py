"""Reports over the lake's ``analysis_records`` and ``store_objects`` tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playlake.records import reports
from playlake.records.log import AnalysisLog
from playlake.session import scratch_folder
from playlake.sources.tables import read_table


def records_by_kind(
    spark: SparkSession, tables_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Append the records to a log in two batches, split at 2024-04-01, and summarize each analysis."""
    records = read_table(spark, tables_dir, "analysis_records")
    log = AnalysisLog(spark, f"{output_dir or scratch_folder(spark)}/records")
    is_before_cutoff = F.col("inserted_at") < F.lit("2024-04-01").cast("timestamp_ntz")
    log.append_missing(records.filter(is_before_cutoff))
    log.append_missing(records.filter(~is_before_cutoff))
    return reports.summarize_by_kind(log.read())


def analysis_metadata(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the latest end-of-run metadata for each analysis, one row per entry."""
    return reports.get_latest_metadata(
        read_table(spark, tables_dir, "analysis_records")
    )


def step_lead_times(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Report the lead time from input availability to output for each job kind and algorithm."""
    return reports.compute_lead_times(read_table(spark, tables_dir, "analysis_records"))


def folder_job_kind(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Infer the job kind of each recorded folder from its path."""
    return reports.infer_folder_kinds(read_table(spark, tables_dir, "analysis_records"))


def audit_step_folders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Report lost, empty and unrecorded step folders and leftover success markers. Nothing is deleted."""
    records = read_table(spark, tables_dir, "analysis_records")
    return reports.audit_folders(
        records, read_table(spark, tables_dir, "store_objects")
    )


def storage_by_user(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Report step folder storage usage by user and folder kind, with subtotals."""
    return reports.compute_storage_totals(
        read_table(spark, tables_dir, "store_objects")
    )
