"""Path utilities for any Hadoop-compatible file system that Spark can read."""

import uuid
from contextlib import closing
from typing import NamedTuple

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


class FolderSize(NamedTuple):
    """File count and total size in bytes of a folder."""

    files: int
    bytes: int


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including the file system scheme."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.makeQualified(hadoop_path).toString()


def path_exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.exists(hadoop_path)


def make_folder(spark: SparkSession, path: str) -> None:
    """Create a folder and its parents if they do not exist."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    file_system.mkdirs(hadoop_path)


def remove_folder(spark: SparkSession, path: str) -> None:
    """Recursively delete a folder. Use only on folders that the caller created."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    file_system.delete(hadoop_path, True)


def list_folder(spark: SparkSession, folder: str) -> list[str]:
    """Return the paths of a folder's entries, or an empty list if it does not exist."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, folder)
    if not file_system.exists(hadoop_path):
        return []
    return [
        status.getPath().toString() for status in file_system.listStatus(hadoop_path)
    ]


def get_folder_size(spark: SparkSession, folder: str) -> FolderSize:
    """Return a folder's file count and total bytes, including subfolders."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, folder)
    summary = file_system.getContentSummary(hadoop_path)
    return FolderSize(summary.getFileCount(), summary.getLength())


def write_text_atomically(spark: SparkSession, path: str, text: str) -> bool:
    """Atomically create a small text file. Return False, changing nothing, if the path already exists."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    temp_path = hadoop_path.suffix(f".{uuid.uuid4().hex}.draft")
    with closing(file_system.create(temp_path, False)) as stream:
        stream.write(text.encode())
    if not file_system.exists(hadoop_path) and file_system.rename(
        temp_path, hadoop_path
    ):
        return True
    file_system.delete(temp_path, False)
    if not file_system.exists(hadoop_path):
        raise OSError(f"Could not write {path}.")
    return False


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small file into a string."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    with closing(file_system.open(hadoop_path)) as stream:
        return bytes(stream.readAllBytes()).decode()


def _resolve_hadoop_path(
    spark: SparkSession, path: str
) -> tuple[JavaObject, JavaObject]:
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(str(path))
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
