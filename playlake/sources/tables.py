"""The lake's input tables: ``<tables_dir>/<name>.parquet``, each a file or a folder of files."""

from pyspark.sql import DataFrame, SparkSession

from playlake.session import prepare_session

# One row per accepted submission. The lowercased ids identify the analysis; nodes and connections form its diagram.
_PLAYBOOKS_SCHEMA = """
    submission_id bigint, received_at timestamp_ntz, database_id string, analysis_id string, analysis_datetime string,
    jobs array<struct<
        job_id: bigint, step: int, from_step: int, next_steps: array<int>, title: string, save: boolean,
        files: string, dataset_name: string, max_shrink: double, algorithm: string, column_name: string>>,
    nodes array<struct<
        node_id: bigint, place: struct<top_px: double, left_px: double>, caption: string, field_name: string,
        node_type: string>>,
    connections array<struct<from_id: bigint, to_id: bigint>>,
    metadata map<string, string>, automodel boolean
"""
# One row per request to the intake endpoint; the body is an unvalidated playbook document.
_POSTS_SCHEMA = "post_id bigint, received_at timestamp_ntz, body string"

# Explicit schemas avoid a schema inference job on every read.
SCHEMAS = {
    "playbooks": _PLAYBOOKS_SCHEMA,
    # Later submissions of analyses in ``playbooks``.
    "playbook_revisions": _PLAYBOOKS_SCHEMA,
    "playbook_posts": _POSTS_SCHEMA,
    # Posts whose raw files are stored in ``study_files``, one whole file per row.
    "study_posts": _POSTS_SCHEMA,
    "study_files": "file_path string, modified_at timestamp_ntz, content string",
    # The algorithms a model job can request, each with the job type it applies to.
    "algorithms": "algorithm string, title string",
    # A later upload of a path replaces the earlier one.
    "uploads": "upload_id bigint, file_path string, uploaded_at timestamp_ntz",
    "raw_lines": "upload_id bigint, line_no bigint, line_text string",
    # The run log: one record per folder, plus a "metadata" record that marks the end of a run.
    "analysis_records": """
        record_id bigint, inserted_at timestamp_ntz, database_id string, analysis_id string, kind string,
        directory_kind string, dir_path string, for_job_step string, job_json string, metadata map<string, string>
    """,
    # A listing of the step folders in the object store.
    "store_objects": "object_path string, size_bytes bigint, modified_at timestamp_ntz",
    # The remaining tables are user datasets.
    "ship_reports": """
        report_id bigint, ship_id bigint, reported_at timestamp_ntz, ship_type string, laden boolean, speed_kn double,
        draft_m double, wind_ms double, wave_m double, hull_days int, fuel_t double, alarms int, remark string
    """,
    "lab_samples": """
        sample_id bigint, site string, ph double, salinity double, oxygen double, turbidity double, temp_c double,
        nitrate double, stable boolean, quality string
    """,
    "visit_forms": "form_id bigint, age string, weight_kg string, visit_date string, smoker string, details string",
    "embeddings": "vec_id bigint, embedding array<float>, label int",
}


def get_table_path(tables_dir: str, table_name: str) -> str:
    """Return the Parquet path of a table."""
    return f"{tables_dir}/{table_name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, table_name: str) -> DataFrame:
    """Read a table as a batch DataFrame using its declared schema."""
    return (
        prepare_session(spark)
        .read.schema(SCHEMAS[table_name])
        .parquet(get_table_path(tables_dir, table_name))
    )


def stream_table(
    spark: SparkSession, tables_dir: str, table_name: str, files_per_batch: int = 1000
) -> DataFrame:
    """Read a table's existing and newly arriving files as a stream."""
    reader = prepare_session(spark).readStream.schema(SCHEMAS[table_name])
    # Use a glob, which can also match a single file; a plain path would have to be a folder.
    return reader.option("maxFilesPerTrigger", files_per_batch).parquet(
        get_table_path(tables_dir, f"{{{table_name}}}")
    )
