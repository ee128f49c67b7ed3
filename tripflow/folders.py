"""Path and folder utilities for any file system accessible to Spark."""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

# Writer options that disable Hadoop's ``.crc`` sidecar files on ``file:`` paths. Parquet pages have
# their own checksums, and without native libraries Hadoop spawns a process for every file it creates.
NO_CHECKSUM_OPTIONS = {
    "fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
    "fs.file.impl.disable.cache": "true",
}


def get_fs_and_path(spark: SparkSession, path: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for a path."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def as_uri(spark: SparkSession, path: str) -> str:
    """Return the fully qualified URI of a path, so it resolves the same way on every node."""
    fs, hadoop_path = get_fs_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toUri().toASCIIString()


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the unescaped form of ``as_uri``, as expected by Spark's readers, writers and catalog."""
    fs, hadoop_path = get_fs_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at the path."""
    fs, hadoop_path = get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def total_bytes(spark: SparkSession, path: str) -> int:
    """Return the size in bytes of a file or of all files under a folder, or zero if the path does not exist."""
    fs, hadoop_path = get_fs_and_path(spark, path)
    return (
        fs.getContentSummary(hadoop_path).getLength() if fs.exists(hadoop_path) else 0
    )


def list_child_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the names of a folder's direct children, or an empty list if it does not exist."""
    fs, hadoop_path = get_fs_and_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    return [status.getPath().getName() for status in fs.listStatus(hadoop_path)]


def is_folder(spark: SparkSession, path: str) -> bool:
    """Return whether the path is an existing folder."""
    fs, hadoop_path = get_fs_and_path(spark, path)
    return fs.isDirectory(hadoop_path)


def has_data(spark: SparkSession, folder: str) -> bool:
    """Return whether a folder contains anything besides the hidden and metadata entries that Spark ignores."""
    return any(
        not name.startswith((".", "_")) for name in list_child_names(spark, folder)
    )


def is_same_filesystem(spark: SparkSession, path: str, other_path: str) -> bool:
    """Return whether two paths are on the same file system, as required by ``move``."""
    return (
        get_fs_and_path(spark, path)[0].getUri()
        == get_fs_and_path(spark, other_path)[0].getUri()
    )


def move(spark: SparkSession, source: str, target: str) -> None:
    """Move a file or folder, raising ``OSError`` if the target exists or the rename fails."""
    fs, target_path = get_fs_and_path(spark, target)
    fs.mkdirs(target_path.getParent())
    if fs.exists(target_path) or not fs.rename(
        get_fs_and_path(spark, source)[1], target_path
    ):
        raise OSError(f"could not move {source} to {target}")


@contextmanager
def staging_folder(spark: SparkSession, parent: str) -> Iterator[str]:
    """Create a hidden staging folder under ``parent``, yield its name and delete it on exit."""
    name = f".partial-{uuid.uuid4().hex}"
    fs, hadoop_path = get_fs_and_path(spark, f"{parent}/{name}")
    fs.mkdirs(hadoop_path)
    try:
        yield name
    finally:
        fs.delete(hadoop_path, True)


def require_disjoint_paths(spark: SparkSession, **folders: str) -> None:
    """Raise ``ValueError`` if any folder path is unset, equal to another or nested inside another."""
    for role, folder in folders.items():
        if not folder:
            raise ValueError(f"the {role} folder is required")
    uris = {
        role: as_uri(spark, folder).rstrip("/") + "/"
        for role, folder in folders.items()
    }
    for role, uri in uris.items():
        for other_role, other_uri in uris.items():
            if role != other_role and uri.startswith(other_uri):
                raise ValueError(
                    f"the {role} folder must lie outside the {other_role} folder"
                )
