"""File system utilities built on the Hadoop FileSystem API, so they support any path that Spark can read."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def _get_hadoop_class(spark: SparkSession, name: str):
    return getattr(spark._jvm, f"org.apache.hadoop.fs.{name}")


def _resolve_path(spark: SparkSession, path: str):
    hadoop_path = _get_hadoop_class(spark, "Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def is_file(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` is a file."""
    filesystem, hadoop_path = _resolve_path(spark, path)
    return filesystem.isFile(hadoop_path)


def _list_children(spark: SparkSession, folder: str, pattern: str):
    filesystem, hadoop_path = _resolve_path(spark, folder)
    if not filesystem.isDirectory(hadoop_path):
        return []
    return filesystem.listStatus(
        hadoop_path, _get_hadoop_class(spark, "GlobFilter")(pattern)
    )


def has_child(spark: SparkSession, folder: str, pattern: str) -> bool:
    """Return whether any direct child of ``folder`` matches a glob pattern."""
    return len(_list_children(spark, folder, pattern)) > 0


def list_child_names(spark: SparkSession, folder: str, pattern: str) -> list[str]:
    """Return the sorted names of direct children matching a glob pattern, or an empty list if ``folder`` is missing."""
    return sorted(
        child.getPath().getName() for child in _list_children(spark, folder, pattern)
    )


def list_partition_values(spark: SparkSession, folder: str, column: str) -> list[str]:
    """Return the values of the ``column=value`` partitions in ``folder`` without listing their files."""
    return [
        name.partition("=")[2]
        for name in list_child_names(spark, folder, f"{column}=*")
    ]


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at ``path``."""
    filesystem, hadoop_path = _resolve_path(spark, path)
    return filesystem.exists(hadoop_path)


def glob_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Return the sorted paths that match a glob pattern."""
    filesystem, hadoop_path = _resolve_path(spark, pattern)
    return sorted(
        status.getPath().toString()
        for status in filesystem.globStatus(hadoop_path) or []
    )


def make_folder(spark: SparkSession, path: str) -> None:
    """Create a folder if it does not exist."""
    filesystem, hadoop_path = _resolve_path(spark, path)
    filesystem.mkdirs(hadoop_path)


def remove_folder(spark: SparkSession, path: str) -> None:
    """Recursively delete a folder. Intended only for folders created by this process."""
    filesystem, hadoop_path = _resolve_path(spark, path)
    filesystem.delete(hadoop_path, True)


def write_bytes(spark: SparkSession, path: str, content: bytes) -> str:
    """Create a small file and return its fully qualified path."""
    filesystem, hadoop_path = _resolve_path(spark, path)
    stream = filesystem.create(hadoop_path, False)
    try:
        stream.write(content)
    finally:
        stream.close()
    return filesystem.makeQualified(hadoop_path).toString()


def move(spark: SparkSession, source: str, target: str) -> None:
    """Move a folder within the same file system."""
    filesystem, hadoop_path = _resolve_path(spark, source)
    if not filesystem.rename(hadoop_path, _get_hadoop_class(spark, "Path")(target)):
        raise OSError(f"cannot move {source} to {target}")


def new_temporary_folder(spark: SparkSession, parent: str, prefix: str) -> str:
    """Create a uniquely named folder in ``parent``. Only the new folder is deleted when the application exits."""
    path = f"{parent.rstrip('/')}/{prefix}-{uuid.uuid4().hex}"
    filesystem, hadoop_path = _resolve_path(spark, path)
    filesystem.mkdirs(hadoop_path)
    filesystem.deleteOnExit(hadoop_path)
    return path
