"""Reports on analyses, folders and storage, built from the records and the store's object listing."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playlake.functions.paths import (
    CLUSTERING,
    FOLDER_NAMES_BY_TITLE,
    folder_word,
    job_kind,
)
from playlake.functions.strict_json import (
    as_integer,
    as_string,
    get_member,
    parse_object,
)
from playlake.operators.rows import get_latest_by_key
from playlake.records.log import ANALYSIS_KEY, METADATA, RAW_DATA, RECORD_ORDER
from playlake.session import materialize, spread


def summarize_by_kind(records: DataFrame) -> DataFrame:
    """Compute the record count, distinct folder count and time range per analysis and record kind."""
    kind = F.coalesce("directory_kind", "kind", F.lit("unknown")).alias("record_kind")
    return records.groupBy(*ANALYSIS_KEY, kind).agg(
        F.count("*").alias("record_count"),
        F.count_distinct("dir_path").alias("folder_count"),
        F.min("inserted_at").alias("first_at"),
        F.max("inserted_at").alias("last_at"),
    )


def get_latest_metadata(records: DataFrame) -> DataFrame:
    """Return each analysis's latest end-of-run metadata entries. Earlier runs only count toward ``times_ended``."""
    metadata_df = records.filter(F.col("kind") == METADATA).select(
        *ANALYSIS_KEY, *RECORD_ORDER, "metadata"
    )
    return get_latest_by_key(
        metadata_df, ANALYSIS_KEY, RECORD_ORDER, times_ended=F.count("*")
    ).select(
        *ANALYSIS_KEY,
        F.explode("metadata").alias("entry_key", "entry_value"),
        F.col("inserted_at").alias("ended_at"),
        "times_ended",
    )


def compute_lead_times(records: DataFrame) -> DataFrame:
    """Aggregate the seconds between each step's input and output records by job kind and algorithm.

    Only the latest record of each step is used. Steps whose input has since been rewritten are excluded.
    """
    job = F.col("job")
    job_records = spread(records.filter(F.col("job_json").isNotNull()))
    parsed_df = job_records.withColumn("job", parse_object(F.col("job_json"))).select(
        *ANALYSIS_KEY,
        *RECORD_ORDER,
        *(as_integer(get_member(job, name)).alias(name) for name in ("step", "from")),
        *(
            as_string(get_member(job, name)).alias(name)
            for name in ("title", "algorithm")
        ),
    )
    steps = materialize(
        get_latest_by_key(parsed_df, [*ANALYSIS_KEY, "step"], RECORD_ORDER)
    ).filter(F.col("step").isNotNull())
    inputs = steps.select(
        *ANALYSIS_KEY,
        F.col("step").alias("from"),
        F.col("inserted_at").alias("ready_at"),
    )
    joined_df = (
        steps.filter(F.col("from") != 0)
        .join(inputs, [*ANALYSIS_KEY, "from"])
        .filter("ready_at <= inserted_at")
    )
    seconds = F.timestamp_diff("MICROSECOND", "ready_at", "inserted_at") / 1e6
    return joined_df.groupBy("title", "algorithm").agg(
        F.count("*").alias("step_count"),
        F.min(seconds).alias("min_seconds"),
        F.avg(seconds).alias("mean_seconds"),
        F.max(seconds).alias("max_seconds"),
    )


def infer_folder_kinds(records: DataFrame) -> DataFrame:
    """Infer each recorded folder's job kind as the front end does, flagging fallbacks to the default."""
    folders = (
        records.select("dir_path").filter(F.col("dir_path").isNotNull()).distinct()
    )
    kinds = folders.withColumn("word", folder_word(F.col("dir_path"))).withColumn(
        "job_kind", job_kind(F.col("word"))
    )
    is_fallback = (F.col("job_kind") == CLUSTERING) & (
        F.col("word") != FOLDER_NAMES_BY_TITLE[CLUSTERING]
    )
    return kinds.withColumn("by_default", F.coalesce(is_fallback, F.lit(False)))


def _filter_step_folder_objects(objects: DataFrame) -> DataFrame:
    """Keep the objects inside a step folder, adding their relative path as ``name``."""
    named_df = objects.withColumn("name", F.get(F.split("object_path", "/", 4), 3))
    return named_df.filter(F.col("name").isNotNull())


def audit_folders(records: DataFrame, objects: DataFrame) -> DataFrame:
    """Reconcile the records with the store, classifying each step folder as ok, unrecorded, lost or empty.

    The inputs are unioned and aggregated instead of joined, so folders with very many objects or records
    are partially aggregated before the only shuffle.
    """
    is_data_file = F.col("name").rlike(r"\A[^_./][^/]*\z")
    stored_df = _filter_step_folder_objects(objects).select(
        F.substring_index("object_path", "/", 3).alias("dir_path"),
        F.lit(False).alias("is_record"),
        F.when(is_data_file, F.col("size_bytes")).alias("data_size"),
        (F.col("name") == "_SUCCESS").alias("is_marker"),
    )
    recorded_df = records.filter(
        F.col("dir_path").isNotNull() & ~F.col("directory_kind").eqNullSafe(RAW_DATA)
    )
    combined_df = stored_df.unionByName(
        recorded_df.select("dir_path", F.lit(True).alias("is_record")),
        allowMissingColumns=True,
    )
    status = (
        F.when(~F.bool_or("is_record"), "unrecorded")
        .when(F.bool_and("is_record"), "lost")
        .when(F.count("data_size") == 0, "empty")
        .otherwise("ok")
    )
    return combined_df.groupBy("dir_path").agg(
        status.alias("verdict"),
        F.count("data_size").alias("data_files"),
        F.zeroifnull(F.sum("data_size")).alias("data_bytes"),
        (F.count_if("is_marker") > 0).alias("marker_left"),
    )


def compute_storage_totals(objects: DataFrame) -> DataFrame:
    """Roll up analysis counts, object counts and bytes per user and folder prefix, per user, and overall."""
    path = F.col("object_path")
    analysis_totals = (
        _filter_step_folder_objects(objects)
        .groupBy(
            F.substring_index(path, "/", 2).alias("analysis"),
            folder_word(path).alias("folder_word"),
        )
        .agg(F.count("*").alias("objects"), F.sum("size_bytes").alias("bytes"))
        .withColumn("database_id", F.substring_index("analysis", "/", 1))
    )
    grain = (
        F.when(F.grouping("database_id") == 1, "all")
        .when(F.grouping("folder_word") == 1, "user")
        .otherwise("word")
    )
    totals = analysis_totals.rollup("database_id", "folder_word").agg(
        grain.alias("grain"),
        F.count_distinct("analysis").alias("analysis_count"),
        F.sum("objects").alias("object_count"),
        F.sum("bytes").alias("total_bytes"),
    )
    return totals.select(
        "grain",
        "database_id",
        "folder_word",
        "analysis_count",
        "object_count",
        "total_bytes",
    )


def before_and_after(cleaning_records: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Explode each cleaning step's stored metrics into one row per column. Cleaned rows never contain nulls."""
    return cleaning_records.select(
        *passthrough_cols,
        F.col("rows_in").alias("rows_before"),
        F.col("row_count").alias("rows_after"),
        "repeats_dropped",
        F.inline("gaps"),
    )
