"""A table that is loaded incrementally as text files are uploaded and re-uploaded."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playlake.operators.lookup import Lookup
from playlake.operators.rows import get_latest_by_key
from playlake.session import scratch_scope
from playlake.sources.folders import write_by_status
from playlake.sources.keyed_table import KeyedTable
from playlake.sources.lines import with_text_records
from playlake.sources.uploads import UPLOAD_ORDER, get_current_files

_ROW_SCHEMA = "upload_id bigint, line_no bigint, name string, age int, amount int, batch bigint, status string"


def _get_latest_uploads(files: DataFrame) -> DataFrame:
    return get_latest_by_key(files, ["file_path"], UPLOAD_ORDER)


class LoadedFiles:
    """A table of the rows from each file's latest upload.

    Rows are written once to their batch partition and never rewritten. A small index tracks the current
    upload and batch for each file. Merging into that index is the commit: it atomically replaces all
    rows of a file, and rows from a merge that fails before the commit are never visible.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.rows_folder = f"{folder}/rows"
        self.index = KeyedTable(
            spark, f"{folder}/index", ["file_path"], _get_latest_uploads
        )

    @scratch_scope()
    def merge(self, uploads: DataFrame, lines: DataFrame) -> None:
        """Load the uploads that are new files or are newer than the stored upload for their path."""
        batch_id = self.index.next_version()
        files = get_current_files(uploads, ["txt"]).select("file_path", *UPLOAD_ORDER)
        if batch_id > 0:
            stored_df = self.index.read(uploads).select(
                "file_path", F.struct(*UPLOAD_ORDER).alias("stored")
            )
            is_newer = F.col("stored").isNull() | (
                F.struct(*UPLOAD_ORDER) > F.col("stored")
            )
            files = (
                files.join(stored_df, "file_path", "left")
                .filter(is_newer)
                .drop("stored")
            )
        new_uploads = Lookup(files, ["upload_id"])
        parsed_df = with_text_records(new_uploads.join(lines, "left_semi"))
        write_by_status(parsed_df, f"{self.rows_folder}/batch={batch_id}", "line_text")
        self.index.merge(
            new_uploads.table.withColumn("batch", F.lit(batch_id).cast("bigint"))
        )

    def read(self) -> DataFrame:
        """Return one row per valid line of each file's latest upload."""
        valid_df = (
            self.spark.read.schema(_ROW_SCHEMA)
            .parquet(self.rows_folder)
            .filter(F.col("status") == "kept")
        )
        current_uploads = Lookup(
            self.index.read().drop("uploaded_at"), ["upload_id", "batch"]
        )
        return current_uploads.join(valid_df).select(
            "file_path", "line_no", "upload_id", "name", "age", "amount"
        )
