"""Cleaning jobs for the lake's ship report and clinic visit form datasets.

Jobs that write output take an optional ``output_dir``, which defaults to a scratch directory.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playlake.operators import cleaning, schemas
from playlake.session import scratch_folder, spread
from playlake.sources.folders import write_by_key, write_folder, write_output
from playlake.sources.tables import read_table

VISIT_TYPES_SCHEMA = """{"age": "integer", "weight_kg": "number", "visit_date": "date", "smoker": "boolean"}"""

VISIT_CONSTRAINTS_SCHEMA = """{
  "type": "object",
  "properties": {
    "age": {"type": "integer", "minimum": 0, "maximum": 120},
    "weight_kg": {"type": "number", "minimum": 1, "maximum": 500},
    "visit_date": {"type": "string", "format": "date"},
    "smoker": {"type": "boolean"}
  }
}"""

VISIT_DETAILS_SCHEMA = """{
  "details": {
    "type": "object",
    "properties": {
      "pulse": {"type": "integer"},
      "pressure": {"type": "object", "properties": {"high": {"type": "integer"}, "low": {"type": "integer"}}},
      "symptoms": {"type": "array", "items": {"type": "string"}}
    }
  }
}"""


def clean_without_limit(
    spark: SparkSession, tables_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Deduplicate the ship reports and drop rows with nulls, without imputation."""
    return write_output(
        cleaning.clean(read_table(spark, tables_dir, "ship_reports")),
        output_dir,
        "cleaned",
    )


def clean_tight_limit(
    spark: SparkSession, tables_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Clean the ship reports, imputing as needed to drop at most 10% of the rows."""
    reports = read_table(spark, tables_dir, "ship_reports")
    return write_output(cleaning.clean(reports, max_shrink=0.1), output_dir, "cleaned")


def plan_shrink_limits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Preview the effect of five shrink limits on the ship reports, to help choose one before cleaning."""
    return cleaning.preview_shrink_limits(
        read_table(spark, tables_dir, "ship_reports"), [1, 5, 10, 25, 56]
    )


def clean_each_dataset(
    spark: SparkSession, tables_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Clean each ship's measurements independently with a 25% shrink limit, and report ships that cannot meet it."""
    output_dir = output_dir or scratch_folder(spark)
    reports = read_table(spark, tables_dir, "ship_reports").select(
        "ship_id",
        "report_id",
        "speed_kn",
        "draft_m",
        "wave_m",
        F.col("hull_days").cast("double"),
        "fuel_t",
    )
    cleaned = cleaning.clean_by_group(reports, ["ship_id"], max_shrink=0.25)
    write_folder(cleaned.failures, f"{output_dir}/failures")
    return write_by_key(cleaned.rows, f"{output_dir}/cleaned", ["ship_id"])


def clean_with_schema(
    spark: SparkSession, tables_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Cast the visit forms' string columns using a JSON schema, then drop duplicates and rows with nulls."""
    forms = read_table(spark, tables_dir, "visit_forms")
    return write_output(
        cleaning.clean(forms, json_schema=VISIT_TYPES_SCHEMA), output_dir, "cleaned"
    )


def clean_nested_schema(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Parse and flatten each visit form's JSON details, setting fields that violate the nested schema to null."""
    forms = spread(read_table(spark, tables_dir, "visit_forms"))
    return schemas.apply_schema(forms, VISIT_DETAILS_SCHEMA).select(
        "form_id",
        F.col("details").isNotNull().alias("parsed"),
        "details.pulse",
        F.col("details.pressure.high").alias("pressure_high"),
        F.col("details.pressure.low").alias("pressure_low"),
        "details.symptoms",
    )


def report_schema_violations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Validate the visit forms against type and range constraints, and count values by column and outcome."""
    return schemas.count_schema_violations(
        read_table(spark, tables_dir, "visit_forms"), VISIT_CONSTRAINTS_SCHEMA
    )


def count_null_patterns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count how often each combination of null columns occurs in the ship reports."""
    return cleaning.summarize_null_patterns(
        read_table(spark, tables_dir, "ship_reports")
    )
