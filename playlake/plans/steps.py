"""Resolve the effective job, input and output of each step in a DataFrame of playbooks.

Each playbook is one row, so per-playbook logic operates directly on its array columns.
This avoids a shuffle and reads only the requested job fields.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playlake.functions.arrays import bind, index_of
from playlake.functions.cells import parse_playbook_time
from playlake.functions.paths import (
    FOLDER_NAMES_BY_TITLE,
    LOAD,
    MODEL_TITLES,
    VISUALIZE,
    analysis_folder,
    step_folder,
    translate,
)
from playlake.learning.algorithms import LENIENT_DEFAULTS, STRICT_DEFAULTS
from playlake.operators.rows import get_latest_by_key
from playlake.records.log import ANALYSIS_KEY

SUBMISSION_ORDER = ("received_at", "submission_id")


def get_analysis_folder() -> Column:
    """Return the analysis folder path for a playbook row."""
    return analysis_folder(F.col("database_id"), F.col("analysis_id"))


def filter_submissions_with_ids(playbooks_df: DataFrame) -> DataFrame:
    """Keep submissions with non-null database and analysis IDs, and lowercase both."""
    filtered_df = playbooks_df.filter(
        F.col("database_id").isNotNull() & F.col("analysis_id").isNotNull()
    )
    return filtered_df.withColumns({name: F.lower(name) for name in ANALYSIS_KEY})


def get_latest_submissions(playbooks_df: DataFrame) -> DataFrame:
    """Return the latest submission for each analysis."""
    return get_latest_by_key(
        filter_submissions_with_ids(playbooks_df), ANALYSIS_KEY, SUBMISSION_ORDER
    )


def get_latest_jobs(playbooks_df: DataFrame) -> DataFrame:
    """Return the IDs, timestamp and ``jobs`` of each analysis's latest submission; nothing else is read or shuffled."""
    return get_latest_submissions(
        playbooks_df.select(*SUBMISSION_ORDER, *ANALYSIS_KEY, "jobs")
    )


def with_effective_jobs(playbooks_df: DataFrame, *fields: str) -> DataFrame:
    """Add a ``winners`` array of effective jobs: the last job listed per step, ordered by the step's first occurrence.

    Each element has ``step``, ``job_index`` (its one-based position in ``jobs``) and ``fields``.
    """
    field_names = ("step", *fields)
    projected_jobs = F.arrays_zip(
        *(F.col("jobs")[name].alias(name) for name in field_names)
    )

    def add_job_index(job: Column, index: Column) -> Column:
        return job.withField("job_index", index + 1)

    def deduplicate_by_step(reversed_jobs: Column) -> Column:
        steps = F.array_distinct(F.array_compact(F.col("jobs")["step"]))
        positions = bind(
            reversed_jobs["step"],
            lambda reversed_steps: F.transform(
                steps, lambda step: F.array_position(reversed_steps, step)
            ),
        )
        return F.transform(
            positions,
            lambda position: F.element_at(reversed_jobs, position.cast("int")),
        )

    return playbooks_df.withColumn(
        "winners",
        bind(
            F.reverse(F.transform(projected_jobs, add_job_index)), deduplicate_by_step
        ),
    )


def get_effective_job(step: Column) -> Column:
    """Return the effective job for a step in the same playbook, or null if there is none."""
    return F.get("winners", index_of(F.col("winners.step"), step))


def explode_non_null(
    df: DataFrame, array_column: Column | str, output_column: str
) -> DataFrame:
    """Explode an array into ``output_column``, dropping null elements."""
    # A plain explode would make Spark add a filter that recomputes the array.
    return df.withColumn(output_column, F.explode_outer(array_column)).filter(
        F.col(output_column).isNotNull()
    )


def explode_effective_jobs(playbooks_df: DataFrame, *fields: str) -> DataFrame:
    """Return one row per step, with the playbook's columns and the effective job in ``job``."""
    return explode_non_null(
        with_effective_jobs(playbooks_df, *fields), "winners", "job"
    )


def get_next_steps(job: Column) -> Column:
    """Return a job's ``next_steps``, excluding nulls and zeros."""
    return F.coalesce(F.filter(job["next_steps"], lambda step: step != 0), F.array())


def get_start_steps() -> Column:
    """Return a playbook's start steps in order. Requires the ``winners`` column."""
    return F.filter("winners", lambda job: job["from_step"] == 0)["step"]


def _explode_with_index(
    playbooks_df: DataFrame, array_column: str, index_column: str
) -> DataFrame:
    exploded_df = playbooks_df.select(
        "*", F.posexplode(array_column).alias(index_column, "element")
    )
    return exploded_df.filter(F.col("element").isNotNull()).withColumn(
        index_column, F.col(index_column) + 1
    )


def build_jobs_table(playbooks_df: DataFrame) -> DataFrame:
    """Return one row per job, including overridden jobs, with its playbook's IDs and timestamp."""
    normalized_df = playbooks_df.withColumns(
        {key: F.lower(key) for key in ANALYSIS_KEY}
    )
    timestamped_df = normalized_df.withColumn(
        "analysis_time", parse_playbook_time(F.col("analysis_datetime"))
    )
    return _explode_with_index(timestamped_df, "jobs", "job_index").select(
        "submission_id",
        "job_index",
        *ANALYSIS_KEY,
        "analysis_time",
        "automodel",
        "element.*",
    )


def build_nodes_table(playbooks_df: DataFrame) -> DataFrame:
    """Return one row per canvas node, with its in-degree and out-degree."""

    def count_links(endpoint_field: str) -> Column:
        endpoints = F.col("connections")[endpoint_field]
        return F.zeroifnull(
            F.array_size(endpoints)
            - F.array_size(F.array_remove(endpoints, F.col("element.node_id")))
        )

    return _explode_with_index(playbooks_df, "nodes", "node_index").select(
        "submission_id",
        "node_index",
        *(
            f"element.{name}"
            for name in ("node_id", "node_type", "caption", "field_name", "place.*")
        ),
        count_links("to_id").alias("links_in"),
        count_links("from_id").alias("links_out"),
    )


def build_connections_table(playbooks_df: DataFrame) -> DataFrame:
    """Return one row per canvas connection."""
    connections_df = _explode_with_index(
        playbooks_df, "connections", "connection_index"
    )
    return connections_df.select("submission_id", "connection_index", "element.*")


def resolve_step_jobs(playbooks_df: DataFrame) -> DataFrame:
    """Return each step's effective job, the number of jobs it overrides and the order of the start steps."""
    resolved_df = with_effective_jobs(
        playbooks_df.withColumn("listed", F.col("jobs.step")),
        "job_id",
        "title",
        "from_step",
    )
    listed_steps = F.col("listed")
    return explode_non_null(
        resolved_df.withColumn("starts", get_start_steps()), "winners", "job"
    ).select(
        "submission_id",
        *(
            f"job.{name}"
            for name in ("step", "job_index", "job_id", "title", "from_step")
        ),
        (
            F.size(listed_steps)
            - F.size(F.array_remove(listed_steps, F.col("job.step")))
            - 1
        ).alias("overridden"),
        (index_of(F.col("starts"), F.col("job.step")) + 1).alias("start_order"),
    )


def resolve_step_folders(playbooks_df: DataFrame) -> DataFrame:
    """Return the input and output folders of every step that writes data."""
    job = F.col("job")
    reads_parent = (job["title"] != LOAD) & (job["from_step"] != 0)
    write_steps_df = explode_effective_jobs(
        filter_submissions_with_ids(playbooks_df), "title", "from_step"
    ).filter(job["title"].isin(*FOLDER_NAMES_BY_TITLE))
    return write_steps_df.select(
        "submission_id",
        "job.step",
        F.when(
            reads_parent,
            step_folder(get_analysis_folder(), get_effective_job(job["from_step"])),
        ).alias("input_path"),
        step_folder(get_analysis_folder(), job).alias("output_path"),
    )


def build_visualize_messages(playbooks_df: DataFrame) -> DataFrame:
    """Build each visualize step's front-end message: its parent's folder and job type, and the column to plot.

    The column comes from the first job listed for the parent step, even if a later job overrides it.
    """
    annotated_df = playbooks_df.withColumns(
        {
            "listed_steps": F.col("jobs.step"),
            "listed_columns": F.col("jobs.column_name"),
        }
    )
    jobs_df = explode_effective_jobs(annotated_df, "title", "from_step").filter(
        F.col("job.title") == VISUALIZE
    )
    with_parent_df = jobs_df.withColumn(
        "parent", get_effective_job(F.col("job.from_step"))
    )
    first_parent_index = index_of(F.col("listed_steps"), F.col("job.from_step"))
    return with_parent_df.filter(
        F.col("parent.title").isin(*FOLDER_NAMES_BY_TITLE)
    ).select(
        "submission_id",
        "job.step",
        step_folder(get_analysis_folder(), F.col("parent")).alias("dir_path"),
        F.col("parent.title").alias("job_kind"),
        F.lower(F.get("listed_columns", first_parent_index)).alias("column_name"),
    )


def with_known_algorithm(jobs_df: DataFrame, algorithms_df: DataFrame) -> DataFrame:
    """Add an ``is_known`` flag indicating whether the job's (algorithm, title) pair exists in ``algorithms_df``."""
    lookup_df = algorithms_df.select(
        F.col("algorithm").alias("_offered"), F.col("title").alias("_serves")
    )
    join_condition = (F.col("job.algorithm") == F.col("_offered")) & (
        F.col("job.title") == F.col("_serves")
    )
    joined_df = jobs_df.join(lookup_df, join_condition, "left")
    return joined_df.withColumn("is_known", F.col("_offered").isNotNull()).drop(
        *lookup_df.columns
    )


def resolve_algorithm_choices(
    playbooks_df: DataFrame, algorithms_df: DataFrame
) -> DataFrame:
    """Resolve each model job's algorithm in strict and lenient modes."""
    title = F.col("job.title")
    requested = F.col("job.algorithm")
    is_known = F.col("is_known")
    model_jobs_df = explode_effective_jobs(playbooks_df, "title", "algorithm").filter(
        title.isin(*MODEL_TITLES)
    )
    strict_algorithm = F.when(is_known, requested).when(
        requested.isNull(), translate(title, STRICT_DEFAULTS)
    )
    return with_known_algorithm(model_jobs_df, algorithms_df).select(
        "submission_id",
        "job.step",
        "job.title",
        requested.alias("requested"),
        strict_algorithm.alias("strict_algorithm"),
        F.when(is_known, requested)
        .otherwise(translate(title, LENIENT_DEFAULTS))
        .alias("lenient_algorithm"),
        (requested.isNotNull() & ~is_known).alias("substituted"),
    )
