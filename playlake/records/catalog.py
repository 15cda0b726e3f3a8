"""A catalog of every recorded folder, with the settings of the job that last wrote it."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playlake.functions.strict_json import (
    as_number,
    as_string,
    get_member,
    parse_object,
)
from playlake.operators.rows import get_latest_by_key
from playlake.records.log import RECORD_ORDER
from playlake.sources.keyed_table import KeyedTable

_RECORD_COLUMNS = ("dir_path", "record_id", "inserted_at", "directory_kind", "job_json")


def _get_latest_records(records: DataFrame) -> DataFrame:
    return get_latest_by_key(records, ["dir_path"], RECORD_ORDER)


def _with_job_settings(records: DataFrame) -> DataFrame:
    job = F.col("job")
    return records.withColumn("job", parse_object(F.col("job_json"))).select(
        *_RECORD_COLUMNS,
        as_string(get_member(job, "title")).alias("title"),
        as_string(get_member(job, "algorithm")).alias("algorithm"),
        F.lower(as_string(get_member(job, "column"))).alias("column_name"),
        as_number(get_member(job, "max-shrink")).alias("max_shrink"),
    )


class FolderCatalog:
    """A table of the latest record for each folder. Merges are idempotent and independent of batch order."""

    def __init__(self, spark: SparkSession, folder: str):
        self.table = KeyedTable(spark, folder, ["dir_path"], _get_latest_records)

    def merge(self, records: DataFrame) -> None:
        """Upsert ``records`` into the catalog by folder path."""
        self.table.merge(
            records.filter(F.col("dir_path").isNotNull()).select(*_RECORD_COLUMNS)
        )

    def read(self) -> DataFrame:
        """Return the current catalog."""
        return _with_job_settings(self.table.read()).drop("job_json")
