"""Helpers for directories and small metadata files on any file system that Spark supports."""

from __future__ import annotations

import json
import uuid

from pyarrow.fs import FileSystem
from pyspark.sql import SparkSession


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at the path."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, resolved against Spark's default file system and working directory."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def resolve_arrow_path(path: str) -> tuple[FileSystem, str]:
    """Convert a ``qualify_path`` result to an Arrow file system and path, so Python tasks can open files."""
    if path.startswith("file:"):
        return FileSystem.from_uri(path.removeprefix("file:"))
    scheme, _, rest = path.partition("://")
    authority, _, relative_path = rest.partition("/")
    fs, root = FileSystem.from_uri(
        f"{'s3' if scheme == 's3a' else scheme}://{authority}/"
    )
    return fs, f"{root.rstrip('/')}/{relative_path}"


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted names of a directory's direct children, or an empty list if it does not exist."""
    fs, hadoop_path = _resolve_hadoop_path(spark, folder)
    entries = fs.listStatus(hadoop_path) if fs.exists(hadoop_path) else []
    return sorted(entry.getPath().getName() for entry in entries)


def move(spark: SparkSession, path: str, new_path: str) -> None:
    """Move a file or directory. The destination must not already exist."""
    (fs, source), (_, destination) = _resolve_hadoop_path(
        spark, path
    ), _resolve_hadoop_path(spark, new_path)
    fs.mkdirs(destination.getParent())
    if fs.exists(destination) or not fs.rename(source, destination):
        raise OSError(f"cannot move {path} to {new_path}")


def read_json(spark: SparkSession, path: str) -> dict:
    """Read and parse a JSON file."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return json.loads(bytes(stream.readAllBytes()))
    finally:
        stream.close()


def create_json(spark: SparkSession, path: str, content: dict) -> None:
    """Create a JSON file atomically. An existing file is never overwritten."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    temp_path = hadoop_path.suffix(f".{uuid.uuid4().hex}.draft")
    stream = fs.create(temp_path, False)
    try:
        stream.write(json.dumps(content, indent=1).encode())
    finally:
        stream.close()
    if fs.exists(hadoop_path) or not fs.rename(temp_path, hadoop_path):
        raise FileExistsError(path)
