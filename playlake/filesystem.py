"""Hadoop FileSystem helpers that work on any storage backend Spark can access."""

from typing import NamedTuple

from pyspark.sql import SparkSession


class FileEntry(NamedTuple):
    """A file or subdirectory in a directory listing."""

    path: str
    is_folder: bool

    @property
    def name(self) -> str:
        """The final component of the path."""
        return self.path.rpartition("/")[2]


def _get_fs_and_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at ``path``."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def entries(spark: SparkSession, directory: str) -> list[FileEntry]:
    """List a directory non-recursively. Return an empty list if it does not exist."""
    fs, hadoop_path = _get_fs_and_path(spark, directory)
    statuses = fs.listStatus(hadoop_path) if fs.exists(hadoop_path) else []
    return [
        FileEntry(status.getPath().toString(), status.isDirectory())
        for status in statuses
    ]


def get_size_bytes(spark: SparkSession, path: str) -> int:
    """Return the total size in bytes of all files at or under ``path``."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def glob_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Return the sorted paths that match a glob pattern."""
    fs, hadoop_path = _get_fs_and_path(spark, pattern)
    return sorted(
        status.getPath().toString() for status in fs.globStatus(hadoop_path) or []
    )


def glob_exists(spark: SparkSession, pattern: str) -> bool:
    """Return whether any path matches a glob pattern."""
    fs, hadoop_path = _get_fs_and_path(spark, pattern)
    return bool(fs.globStatus(hadoop_path))


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified URI of a path, so that equivalent paths compare equal."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString().rstrip("/")


def contains(spark: SparkSession, directory: str, path: str) -> bool:
    """Return whether ``path`` is ``directory`` or one of its descendants."""
    return f"{qualify_path(spark, path)}/".startswith(
        f"{qualify_path(spark, directory)}/"
    )


def create_marker_file(spark: SparkSession, path: str) -> None:
    """Create an empty file, failing if it already exists."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    fs.create(hadoop_path, False).close()


def make_temporary_folder(spark: SparkSession, directory: str) -> None:
    """Create a directory that is deleted on application exit, failing if it already exists."""
    fs, hadoop_path = _get_fs_and_path(spark, directory)
    if fs.exists(hadoop_path):
        raise FileExistsError(directory)
    fs.mkdirs(hadoop_path)
    fs.deleteOnExit(hadoop_path)


def remove_temporary_folder(spark: SparkSession, directory: str) -> None:
    """Immediately delete a directory created by :func:`make_temporary_folder`. No-op for any other path."""
    fs, hadoop_path = _get_fs_and_path(spark, directory)
    if fs.cancelDeleteOnExit(hadoop_path):
        fs.delete(hadoop_path, True)
