"""Load uploaded files from two tables: ``uploads`` (one row per upload) and their lines.

Lines can be heavily skewed toward a single upload, so they are always joined to their file through a
:class:`Lookup` and are never grouped by file.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playlake.functions import strict_json
from playlake.functions.paths import file_extension, parent_folder
from playlake.operators.lookup import Lookup
from playlake.operators.rows import get_latest_by_key
from playlake.sources.lines import (
    HEADER_EXTENSIONS,
    all_values,
    infer_column_types,
    parse_headers,
    explode_cells,
    with_cells,
    with_json_members,
)

UPLOAD_ORDER = ("uploaded_at", "upload_id")


def get_current_files(
    uploads: DataFrame, extensions: Sequence[str] | None = None
) -> DataFrame:
    """Return the latest upload per path with its ``dir_path`` and ``ending``, optionally filtered by extension."""
    extension = file_extension(F.col("file_path"))
    filtered_uploads = (
        uploads if extensions is None else uploads.filter(extension.isin(*extensions))
    )
    files = get_latest_by_key(filtered_uploads, ["file_path"], UPLOAD_ORDER)
    return files.withColumns(
        {"dir_path": parent_folder(F.col("file_path")), "ending": extension}
    )


def with_headers(files: DataFrame, lines: DataFrame) -> DataFrame:
    """Add each file's column ``names`` and ``header_verdict``."""
    first_lines = lines.filter(F.col("line_no") == 1).select(
        "upload_id", F.col("line_text").alias("first_line")
    )
    return parse_headers(files.join(first_lines, "upload_id", "left"))


def _join_data_lines(headers: Lookup, lines: DataFrame) -> DataFrame:
    is_header = F.col("ending").isin(*HEADER_EXTENSIONS) & (F.col("line_no") == 1)
    return headers.join(lines).filter(~is_header | (F.col("header_verdict") != "ok"))


def load_cells(
    files: DataFrame,
    lines: DataFrame,
    json_cells: Callable[[Column], Column] = all_values,
) -> DataFrame:
    """Return each line from :func:`join_lines_with_headers` with its parsed ``cells`` or rejection ``reason``."""
    return with_cells(
        join_lines_with_headers(files.select("upload_id", "dir_path", "ending"), lines),
        json_cells,
    )


def join_lines_with_headers(files: DataFrame, lines: DataFrame) -> DataFrame:
    """Join each data line to its file's metadata and parsed header.

    A rejected file yields all of its lines, plus one file-level row with null line columns.
    """
    headers = Lookup(with_headers(files, lines), ["upload_id"])
    rejected_files = headers.table.filter(F.col("header_verdict") != "ok")
    return _join_data_lines(headers, lines).unionByName(
        rejected_files, allowMissingColumns=True
    )


def build_rejection_report(files: DataFrame, lines: DataFrame) -> DataFrame:
    """Count affected files and rejected lines per folder and reason, and locate the first rejection."""
    grouped_lines = load_cells(files, lines).groupBy("dir_path", "upload_id", "reason")
    # Aggregate the valid lines too and filter them out afterwards, so Spark does not parse each line twice.
    file_counts = grouped_lines.agg(
        F.count("line_no").alias("lines"),
        F.min("line_no").alias("line_no"),
        F.count("reason").alias("rejected"),
    )
    grouped_rejections = file_counts.filter(F.col("rejected") > 0).groupBy(
        "dir_path", "reason"
    )
    return grouped_rejections.agg(
        F.count("*").alias("file_count"),
        F.sum("lines").alias("line_count"),
        F.min("upload_id").alias("first_upload_id"),
        F.min_by("line_no", "upload_id").alias("first_line_no"),
    )


def load_json_members(
    files: DataFrame, lines: DataFrame, parsers: dict[str, Callable[[Column], Column]]
) -> DataFrame:
    """Parse JSON lines into one typed column per parser, and list the remaining keys in ``other_keys``."""
    matched_lines = Lookup(files.select("upload_id"), ["upload_id"]).join(
        lines, "left_semi"
    )
    members = F.col("members")
    return with_json_members(matched_lines, F.col("line_text")).select(
        *lines.columns,
        *(
            parse(strict_json.get_member(members, name)).alias(name)
            for name, parse in parsers.items()
        ),
        F.sort_array(F.array_except(F.map_keys(members), F.lit(list(parsers)))).alias(
            "other_keys"
        ),
        F.when(members.isNull(), "malformed").alias("reason"),
    )


def infer_schemas_by_folder(files: DataFrame, lines: DataFrame) -> DataFrame:
    """Infer each folder's column types from all of its values, without sampling."""
    headers = Lookup(
        with_headers(files.select("upload_id", "dir_path", "ending"), lines),
        ["upload_id"],
    )
    valid_headers = headers.table.filter(F.col("header_verdict") == "ok")
    cells = explode_cells(
        with_cells(_join_data_lines(headers, lines)), "dir_path"
    ).unionByName(
        valid_headers.select("dir_path", F.explode("names").alias("column_name")),
        allowMissingColumns=True,
    )
    return infer_column_types(cells, ["dir_path"])


def build_header_report(files: DataFrame, lines: DataFrame) -> DataFrame:
    """Report each file's header validation status and the columns it lacks compared with the rest of its folder."""
    is_valid = F.col("header_verdict") == "ok"
    headers = with_headers(files, lines).withColumn(
        "names", F.when(is_valid, F.col("names"))
    )
    col_names = headers.select(
        "dir_path", F.explode_outer("names").alias("name")
    ).distinct()
    folder_cols = Lookup(
        col_names.groupBy("dir_path").agg(F.collect_list("name").alias("folder_names")),
        ["dir_path"],
    )
    return folder_cols.join(headers).select(
        "file_path",
        "upload_id",
        F.col("header_verdict").alias("verdict"),
        F.array_size("names").alias("column_count"),
        F.sort_array(F.array_except("folder_names", "names")).alias("missing_columns"),
    )


def summarize_upload_folders(uploads: DataFrame) -> DataFrame:
    """Return the file count and latest upload time for each folder that directly contains uploads."""
    files = uploads.groupBy("file_path").agg(F.max("uploaded_at").alias("uploaded_at"))
    return files.groupBy(parent_folder(F.col("file_path")).alias("dir_path")).agg(
        F.count("*").alias("file_count"), F.max("uploaded_at").alias("last_uploaded_at")
    )
