"""Storage layout for analysis step folders, records and visualize messages."""

import re
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from playlake.records.log import MESSAGE_SCHEMA, AnalysisLog
from playlake.session import prepare_session

_STEP_FOLDER_PATTERN = re.compile(
    r"(?P<database_id>[^/]+)/analysis-(?P<analysis_id>[^/]+)/(?P<name>[^/]+)"
)
# Characters that a file system interprets as a path separator, URI scheme or glob pattern.
_UNSAFE_PATH_PATTERN = re.compile(r"[/\\:*?\[\]{}\x00-\x1f]|\A\.{0,2}\Z")


def checked_path_part(text: str) -> str:
    """Validate and return ``text`` as a single path segment, preventing path traversal out of a playbook's analysis."""
    if _UNSAFE_PATH_PATTERN.search(text):
        raise ValueError(f"{text!r} cannot be part of a folder name")
    return text


def parse_analysis_key(dir_path: str) -> tuple[str, str]:
    """Extract the database ID and analysis ID from a step folder path."""
    match = _STEP_FOLDER_PATTERN.fullmatch(dir_path)
    if not match:
        raise ValueError(
            f"{dir_path!r} is not of the form <database>/analysis-<analysis>/<folder>"
        )
    database_id, analysis_id, _ = map(checked_path_part, match.groups())
    return database_id, analysis_id


class Store:
    """A root folder containing ``data/<database>/analysis-<analysis>/<folder>``, ``records`` and ``messages``.

    Columns in ``identifiers`` are excluded from model features unless the job lists them explicitly.
    """

    def __init__(self, spark: SparkSession, root: str, identifiers: Sequence[str] = ()):
        self.spark = prepare_session(spark)
        self.identifiers = [name.lower() for name in identifiers]
        self.root = root.rstrip("/")
        self.records = AnalysisLog(spark, f"{self.root}/records")
        self.messages = AnalysisLog(spark, f"{self.root}/messages", MESSAGE_SCHEMA)

    def location(self, folder: str) -> str:
        """Resolve a folder against the store's data directory. Absolute paths and URIs are returned unchanged."""
        return (
            folder
            if re.match(r"/|[a-zA-Z][a-zA-Z0-9+.-]*:/", folder)
            else f"{self.root}/data/{folder}"
        )

    def read(self, folder: str) -> DataFrame:
        """Read a step folder as a DataFrame."""
        return self.spark.read.parquet(self.location(folder))
