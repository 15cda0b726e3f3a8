"""Path expressions for the store layout: ``<database>/analysis-<analysis>/<prefix>-<step>``, all lowercase."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

# Job titles used in playbooks.
LOAD = "data-load"
CLEANING = "cleaning"
CLASSIFICATION = "classification"
REGRESSION = "regression"
CLUSTERING = "clustering"
VISUALIZE = "visualize"

# Output directory prefix for each job title that writes data.
FOLDER_NAMES_BY_TITLE = {
    LOAD: "loaded",
    CLEANING: "cleaned",
    CLASSIFICATION: "classified",
    REGRESSION: "regressed",
    CLUSTERING: "clustered",
}
MODEL_TITLES = (CLASSIFICATION, REGRESSION, CLUSTERING)
TITLES = (*FOLDER_NAMES_BY_TITLE, VISUALIZE)


def translate(key: Column, mapping: Mapping[str, str]) -> Column:
    """Look up ``key`` in a small constant mapping, returning null if it is not found."""
    lookup_map = F.create_map(
        *(F.lit(part) for entry in mapping.items() for part in entry)
    )
    return F.try_element_at(lookup_map.cast("map<string, string>"), key)


def analysis_folder(database_id: Column, analysis_id: Column) -> Column:
    """Return the directory of an analysis, or null if either id is null."""
    return F.concat(F.lower(database_id), F.lit("/analysis-"), F.lower(analysis_id))


def step_folder(base_dir: Column, job: Column) -> Column:
    """Return a job's output directory under ``base_dir``, or null if its title has no output directory."""
    return F.concat(
        base_dir,
        F.lit("/"),
        translate(job["title"], FOLDER_NAMES_BY_TITLE),
        F.lit("-"),
        job["step"].cast("string"),
    )


def parent_folder(path: Column) -> Column:
    """Return the path before its last slash, or an empty string if it has no slash."""
    return F.left(path, F.length(path) - F.length(F.substring_index(path, "/", -1)) - 1)


def raw_folder_of(path: Column) -> Column:
    """Return the raw directory that contains an uploaded file at any depth, or an empty string if there is none."""
    return F.regexp_extract(path, r"(?s)\A(.*?/analysis-.*?/raw(?:-[^/]*+)?)/", 1)


def file_extension(path: Column) -> Column:
    """Return the lowercase text after the last dot, or null if there is no dot."""
    return F.when(path.contains("."), F.lower(F.substring_index(path, ".", -1)))


def folder_word(path: Column) -> Column:
    """Return the step directory prefix (the third path segment up to its first hyphen), or null for shorter paths."""
    return F.substring_index(F.get(F.split(path, "/", 4), 2), "-", 1)


def job_kind(prefix: Column) -> Column:
    """Map a directory prefix to its job title. Unknown prefixes default to clustering, matching the front end."""
    titles_by_prefix = {
        folder_name: title for title, folder_name in FOLDER_NAMES_BY_TITLE.items()
    }
    return F.when(
        prefix.isNotNull(),
        F.coalesce(translate(prefix, titles_by_prefix), F.lit(CLUSTERING)),
    )
