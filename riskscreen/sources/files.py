"""Small-file and directory utilities for any Hadoop-compatible file system."""

import json
import uuid
from collections.abc import Iterator
from typing import NamedTuple

from pyspark.sql import SparkSession


class FileEntry(NamedTuple):
    """A file's full path, relative path components, size in bytes and modification time in epoch milliseconds."""

    path: str
    names: tuple[str, ...]
    size: int
    modified: int


def _get_filesystem_and_path(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.exists(hadoop_path)


def glob(spark: SparkSession, pattern: str) -> list[str]:
    """Return the sorted paths that match a glob pattern."""
    fs, hadoop_path = _get_filesystem_and_path(spark, pattern)
    return sorted(
        status.getPath().toString() for status in fs.globStatus(hadoop_path) or []
    )


def walk(spark: SparkSession, directory: str) -> Iterator[FileEntry]:
    """Recursively yield all files in a directory, including hidden and empty files that Spark readers skip."""
    fs, hadoop_path = _get_filesystem_and_path(spark, directory)
    stack = [(hadoop_path, ())]
    while stack:
        hadoop_path, parent_parts = stack.pop()
        statuses = fs.listStatusIterator(hadoop_path)
        while statuses.hasNext():
            status = statuses.next()
            path = status.getPath()
            path_parts = (*parent_parts, path.getName())
            if status.isDirectory():
                stack.append((path, path_parts))
            else:
                yield FileEntry(
                    path.toString(),
                    path_parts,
                    status.getLen(),
                    status.getModificationTime(),
                )


def find_data_file(spark: SparkSession, directory: str) -> str | None:
    """Return the first part file found in a directory without listing the rest, or None if there is none."""
    fs, hadoop_path = _get_filesystem_and_path(spark, directory)
    statuses = fs.listStatusIterator(hadoop_path)
    while statuses.hasNext():
        path = statuses.next().getPath()
        if path.getName().startswith("part-"):
            return path.toString()
    return None


def get_size_in_bytes(spark: SparkSession, path: str) -> int:
    """Return the total size of the files under a path."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def make_directory(spark: SparkSession, path: str) -> None:
    """Create a directory and any missing parents."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    fs.mkdirs(hadoop_path)


def move(spark: SparkSession, source: str, target: str) -> None:
    """Rename a file or directory. The target must not already exist."""
    fs, hadoop_path = _get_filesystem_and_path(spark, source)
    if exists(spark, target) or not fs.rename(
        hadoop_path, _get_filesystem_and_path(spark, target)[1]
    ):
        raise OSError(f"cannot move {source} to {target}")


def create_json(spark: SparkSession, path: str, document: dict) -> None:
    """Create a small JSON file atomically by writing a temporary file and renaming it."""
    temp_path = f"{path}.{uuid.uuid4().hex}.draft"
    fs, hadoop_path = _get_filesystem_and_path(spark, temp_path)
    stream = fs.create(hadoop_path, False)
    try:
        stream.write(json.dumps(document, indent=2, ensure_ascii=False).encode())
    finally:
        stream.close()
    move(spark, temp_path, path)


def read_json(spark: SparkSession, path: str) -> dict:
    """Read and parse a small JSON file."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return json.loads(stream.readAllBytes())
    finally:
        stream.close()
