"""Streaming jobs. Each stores its checkpoint and output under one folder and resumes from it on restart.

A job processes the available data and stops, or keeps running if given a ``trigger_interval``. Rows are
written to one subfolder per micro-batch and totals are merged by batch id, so replaying a batch after a
restart is idempotent. No job uses a watermark: late rows count toward their event date no matter when
they arrive.
"""

from collections.abc import Callable, Iterator, Sequence

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from playlake.bulk.runner import BulkRunner
from playlake.functions.cells import column, is_finite, row_digest
from playlake.learning.model import Model
from playlake.operators.lookup import Lookup
from playlake.operators.rows import normalize_values, drop_null_rows
from playlake.plans.intake import screen_posts
from playlake.plans.store import Store
from playlake.records.log import ANALYSIS_KEY, METADATA, RECORD_ORDER
from playlake.session import default_settings, create_local_table, scratch_scope, spread
from playlake.sources.folders import write_folder, write_by_status
from playlake.sources.keyed_table import KeyedTable
from playlake.sources.lines import with_text_records
from playlake.sources.raw_files import RawFiles
from playlake.sources.uploads import get_current_files

_STATE_STORE_PREFIX = "spark.sql.streaming.stateStore"
# Keep state on executor disks; changelog checkpointing uploads only each batch's changes.
_ROCKSDB_STATE_SETTINGS = {
    f"{_STATE_STORE_PREFIX}.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    f"{_STATE_STORE_PREFIX}.rocksdb.changelogCheckpointing.enabled": "true",
    f"{_STATE_STORE_PREFIX}.rocksdb.trackTotalNumberOfRows": "false",
}


class _StreamingJob:
    def __init__(
        self, spark: SparkSession, folder: str, trigger_interval: str | None = None
    ):
        self.spark = spark
        self.folder = folder
        self.rows_folder = f"{folder}/rows"
        self._trigger = (
            {"processingTime": trigger_interval}
            if trigger_interval
            else {"availableNow": True}
        )

    def _start(self, writer: DataStreamWriter) -> StreamingQuery:
        return (
            writer.option("checkpointLocation", f"{self.folder}/checkpoint")
            .trigger(**self._trigger)
            .start()
        )


class _StreamingJobWithTotals(_StreamingJob):
    """A job that maintains an aggregate table with schema ``TOTALS``, keyed by ``KEYS``."""

    KEYS: Sequence[str]
    TOTALS: str

    @property
    def _table(self) -> KeyedTable:
        return KeyedTable(
            self.spark, f"{self.folder}/totals", self.KEYS, self._combined
        )

    def _combined(self, partial_totals: DataFrame) -> DataFrame:
        sums = (
            F.zeroifnull(F.sum(name)).alias(name)
            for name in partial_totals.columns
            if name not in self.KEYS
        )
        return partial_totals.groupBy(*self.KEYS).agg(*sums)

    def _totals(self) -> DataFrame:
        empty_totals = create_local_table(self.spark, [], self.TOTALS)
        return (
            self._table.read().select(*empty_totals.columns)
            if self._table.next_version()
            else empty_totals
        )

    def _start_summing(
        self, stream: DataFrame, write_batch: Callable[[DataFrame, str], DataFrame]
    ) -> StreamingQuery:
        """Start the query. ``write_batch`` writes a batch to its folder and returns the deltas to add to the totals."""

        @scratch_scope()
        def process_batch(batch: DataFrame, batch_id: int) -> None:
            self._table.merge(
                write_batch(batch, f"{self.rows_folder}/batch={batch_id}"), batch_id
            )

        return self._start(stream.writeStream.foreachBatch(process_batch))


class PlaybookIntake(_StreamingJobWithTotals):
    """Accept posted playbooks with a valid token, quarantine the rest, and count both by day."""

    KEYS = ("post_day", "verdict")
    TOTALS = "post_day date, verdict string, post_count bigint, job_count bigint"

    def start(self, posts: DataFrame, token: str) -> StreamingQuery:
        """Start validating a stream of posts."""

        def write_batch(batch: DataFrame, folder: str) -> DataFrame:
            accepted, rejected = write_by_status(
                screen_posts(spread(batch), token), folder, "body"
            )
            common_cols = (
                F.to_date("received_at").alias("post_day"),
                F.lit(1).alias("post_count"),
            )
            return accepted.select(
                *common_cols, F.lit("passed").alias("verdict"), "job_count"
            ).unionByName(
                rejected.select(*common_cols, F.col("reason").alias("verdict")),
                allowMissingColumns=True,
            )

        return self._start_summing(posts, write_batch)

    def daily_counts(self) -> DataFrame:
        """Return the number of posts, and of jobs in accepted posts, per day and validation status."""
        return self._totals()


class PlaybookService(_StreamingJob):
    """Run playbooks as they are submitted, using the job's folder as the store.

    The store tracks the last submission run for each analysis. Submissions that are replayed, were already processed
    by a batch run, or arrive after a newer one are therefore skipped, regardless of the stream's batch ids.
    """

    @property
    def runner(self) -> BulkRunner:
        """The runner for this job's store, which exposes the step folders, records and messages."""
        return BulkRunner(Store(self.spark, self.folder))

    def start(
        self,
        playbooks: DataFrame,
        get_files: Callable[[], RawFiles],
        algorithms: DataFrame,
    ) -> StreamingQuery:
        """Start running a stream of playbooks. ``get_files`` returns the current raw files as each batch begins."""

        def process_batch(batch: DataFrame, _: int) -> None:
            self.runner.run(batch, get_files(), algorithms)

        return self._start(playbooks.writeStream.foreachBatch(process_batch))


class LineLoader(_StreamingJobWithTotals):
    """Load the lines of text uploads as they arrive, and maintain running totals per raw folder."""

    KEYS = ("dir_path",)
    TOTALS = (
        "dir_path string, loaded_rows bigint, rejected_lines bigint, amount_sum bigint"
    )

    def start(self, lines: DataFrame, uploads: DataFrame) -> StreamingQuery:
        """Start loading a stream of lines. ``uploads`` is read only once, at startup."""
        files = Lookup(
            get_current_files(uploads, ["txt"]).select("upload_id", "dir_path"),
            ["upload_id"],
        )

        def write_batch(batch: DataFrame, folder: str) -> DataFrame:
            loaded, rejected = write_by_status(
                with_text_records(files.join(batch)), folder, "line_text"
            )
            deltas = loaded.select(
                "dir_path",
                F.lit(1).alias("loaded_rows"),
                F.col("amount").alias("amount_sum"),
            )
            return deltas.unionByName(
                rejected.select("dir_path", F.lit(1).alias("rejected_lines")),
                allowMissingColumns=True,
            )

        return self._start_summing(lines, write_batch)

    def folder_totals(self) -> DataFrame:
        """Return the loaded row count, rejected line count and total amount per raw folder."""
        return self._totals()


def _deduplicate_within_batches(stream: DataFrame, key: str) -> DataFrame:
    """Deduplicate each Arrow batch by ``key``, so the stream does not shuffle every duplicate of a row to one task."""

    def deduplicate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.take(pc.index_in(pc.unique(batch[key]), batch[key]))

    return stream.mapInArrow(deduplicate, stream.schema)


class RowCleaner(_StreamingJob):
    """Clean a streaming dataset: drop incomplete rows and deduplicate across all batches."""

    def start(self, stream: DataFrame) -> StreamingQuery:
        """Start cleaning a stream of rows.

        Deduplication state never expires, so it holds only a 32-byte digest per distinct row and is
        stored on executor disks (RocksDB) unless the session configures another state store.
        """
        hashed = drop_null_rows(normalize_values(stream)).withColumn(
            "_digest", row_digest(stream.schema)
        )
        deduplicated = (
            _deduplicate_within_batches(hashed, "_digest")
            .dropDuplicates(["_digest"])
            .drop("_digest")
        )
        with default_settings(self.spark, _ROCKSDB_STATE_SETTINGS):
            return self._start(
                deduplicated.writeStream.format("parquet").option(
                    "path", self.rows_folder
                )
            )

    def cleaned(self, schema: StructType) -> DataFrame:
        """Read the cleaned rows of all committed batches, using the stream's ``schema``."""
        return self.spark.read.schema(schema).parquet(self.rows_folder)


class RowScorer(_StreamingJobWithTotals):
    """Score incoming rows with a fixed regression model and track its daily error."""

    KEYS = ("day",)
    TOTALS = "day date, row_count bigint, predictions bigint, predicted double, squared_error double"

    def start(
        self, stream: DataFrame, model: Model, target_col: str, time_col: str
    ) -> StreamingQuery:
        """Start scoring a stream. Metrics cover only rows with all features, a timestamp and a finite target."""

        def write_batch(batch: DataFrame, folder: str) -> DataFrame:
            scored = write_folder(
                batch.filter(F.col("outcome") == "scored").drop("outcome"), folder
            )
            return scored.filter(
                column(time_col).isNotNull() & is_finite(column(target_col))
            ).select(
                F.to_date(column(time_col)).alias("day"),
                F.lit(1).alias("row_count"),
                F.col("prediction").isNotNull().cast("int").alias("predictions"),
                F.col("prediction").alias("predicted"),
                F.pow(column(target_col) - F.col("prediction"), 2).alias(
                    "squared_error"
                ),
            )

        return self._start_summing(model.predict(stream, ["outcome"]), write_batch)

    def daily_errors(self) -> DataFrame:
        """Return the evaluated row count, mean prediction and RMSE per day."""
        mean = F.try_divide("predicted", "predictions")
        rmse = F.sqrt(F.try_divide("squared_error", "predictions"))
        return self._totals().select(
            "day", "row_count", mean.alias("mean_prediction"), rmse.alias("rmse")
        )


class ProgressTracker(_StreamingJobWithTotals):
    """Consume records as they are appended and maintain the current state of every analysis."""

    KEYS = ANALYSIS_KEY
    TOTALS = """
        database_id string, analysis_id string, record_count bigint, times_ended bigint,
        last_record struct<inserted_at: timestamp_ntz, record_id: bigint, ends: boolean>,
        last_folder struct<inserted_at: timestamp_ntz, record_id: bigint, dir_path: string>
    """

    def start(self, records: DataFrame) -> StreamingQuery:
        """Start consuming a stream of records. States are merged with sum and max, so arrival order is irrelevant."""
        is_end_record = F.col("kind").eqNullSafe(METADATA)
        states = records.select(
            *ANALYSIS_KEY,
            F.lit(1).alias("record_count"),
            is_end_record.cast("int").alias("times_ended"),
            F.struct(*RECORD_ORDER, is_end_record.alias("ends")).alias("last_record"),
            F.when(
                F.col("dir_path").isNotNull(), F.struct(*RECORD_ORDER, "dir_path")
            ).alias("last_folder"),
        )
        return self._start(states.writeStream.foreachBatch(self._table.merge))

    def _combined(self, partial_totals: DataFrame) -> DataFrame:
        sums = (F.sum(name).alias(name) for name in ("record_count", "times_ended"))
        latest = (F.max(name).alias(name) for name in ("last_record", "last_folder"))
        return partial_totals.groupBy(*ANALYSIS_KEY).agg(*sums, *latest)

    def progress(self) -> DataFrame:
        """Return each analysis's record count, latest folder, and whether its latest record ended a run."""
        return self._totals().select(
            *ANALYSIS_KEY,
            "record_count",
            F.col("last_record.inserted_at").alias("last_at"),
            F.col("last_folder.dir_path").alias("last_folder"),
            F.col("last_record.ends").alias("ended"),
            "times_ended",
        )
