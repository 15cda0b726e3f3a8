"""Load jobs over the lake's ``uploads`` and ``raw_lines`` tables.

Jobs that write output take an ``output_dir``, which defaults to a scratch folder.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playlake.functions import strict_json
from playlake.functions.cells import null_if_empty, parse_as, trim_to_null
from playlake.session import scratch_folder
from playlake.sources import uploads
from playlake.sources.folders import write_by_status
from playlake.sources.lines import (
    HEADER_EXTENSIONS,
    LINE_EXTENSIONS,
    explode_cells,
    strings_and_integers,
)
from playlake.sources.tables import read_table

JSON_FIELD_PARSERS = {
    "name": strict_json.as_string,
    "age": strict_json.as_integer,
    "amount": strict_json.as_integer,
    "score": strict_json.as_number,
    "active": strict_json.as_boolean,
}
COMMON_COLUMNS = {"name": "string", "age": "int", "amount": "int", "town": "string"}


def _read_files_and_lines(
    spark: SparkSession, tables_dir: str, extensions: tuple[str, ...]
) -> tuple[DataFrame, DataFrame]:
    files = uploads.get_current_files(
        read_table(spark, tables_dir, "uploads"), extensions
    )
    return files, read_table(spark, tables_dir, "raw_lines")


def _get_load_output_dir(spark: SparkSession, output_dir: str | None) -> str:
    return f"{output_dir or scratch_folder(spark)}/loaded"


def load_files_with_header(
    spark: SparkSession, tables_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load CSV and TSV uploads using each file's own header, and return one row per cell of the valid lines."""
    parsed_df = uploads.load_cells(
        *_read_files_and_lines(spark, tables_dir, HEADER_EXTENSIONS)
    )
    valid_df = write_by_status(
        parsed_df, _get_load_output_dir(spark, output_dir), "line_text"
    ).kept
    return explode_cells(valid_df, "upload_id", "line_no").withColumn(
        "cell", null_if_empty(F.col("cell"))
    )


def load_json_lines(
    spark: SparkSession, tables_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load JSON Lines uploads into typed columns. Type mismatches become null; malformed lines are rejected."""
    parsed_df = uploads.load_json_members(
        *_read_files_and_lines(spark, tables_dir, ("jsonl",)), JSON_FIELD_PARSERS
    )
    return write_by_status(
        parsed_df, _get_load_output_dir(spark, output_dir), "line_text"
    ).kept


def load_mixed_folders(
    spark: SparkSession, tables_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load each raw folder as one dataset, matching columns by name across all four formats."""
    files, lines = _read_files_and_lines(spark, tables_dir, LINE_EXTENSIONS)
    parsed_df = uploads.load_cells(files, lines, strings_and_integers)
    typed_cols = {
        name: parse_as(trim_to_null(F.col("cells")[name]), sql_type)
        for name, sql_type in COMMON_COLUMNS.items()
    }
    typed_df = parsed_df.withColumns(typed_cols).select(
        "upload_id", "line_no", "dir_path", *typed_cols, "line_text", "reason"
    )
    return write_by_status(
        typed_df,
        _get_load_output_dir(spark, output_dir),
        "line_text",
        keys=["dir_path"],
    ).kept


def infer_column_types(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Infer the schema of each raw folder's CSV and TSV files, since playbooks do not declare one."""
    return uploads.infer_schemas_by_folder(
        *_read_files_and_lines(spark, tables_dir, HEADER_EXTENSIONS)
    )


def check_file_headers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Validate the header of each CSV and TSV upload and report which of its folder's columns are missing."""
    return uploads.build_header_report(
        *_read_files_and_lines(spark, tables_dir, HEADER_EXTENSIONS)
    )


def report_rejected_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Report what loading each raw folder would reject and why, so that its owner can fix the files first."""
    return uploads.build_rejection_report(
        *_read_files_and_lines(spark, tables_dir, LINE_EXTENSIONS)
    )
