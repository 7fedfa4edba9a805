"""Path utilities for any Hadoop file system available to the Spark session."""

import posixpath
import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

REPLACED_FOLDER = "_replaced"


def _resolve(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(str(path))
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualified(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including its scheme."""
    fs, hadoop_path = _resolve(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _resolve(spark, path)
    return fs.exists(hadoop_path)


def is_folder(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _resolve(spark, path)
    return fs.isDirectory(hadoop_path)


def literal_glob(path: str) -> str:
    """Escape glob metacharacters so the resulting pattern matches only this path."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", str(path))


def matches(spark: SparkSession, path: str, pattern: str) -> bool:
    return spark._jvm.org.apache.hadoop.fs.GlobPattern(pattern).matches(path)


def count_matches(spark: SparkSession, pattern: str) -> int:
    fs, hadoop_path = _resolve(spark, pattern)
    statuses = fs.globStatus(hadoop_path)
    return 0 if statuses is None else len(statuses)


def file_sizes(spark: SparkSession, pattern: str) -> dict[str, int]:
    """Return the size in bytes of each file matching a glob, keyed by path."""
    fs, hadoop_path = _resolve(spark, pattern)
    return {
        entry.getPath().toString(): entry.getLen()
        for entry in fs.globStatus(hadoop_path) or ()
        if entry.isFile()
    }


@contextmanager
def temporary_folder(spark: SparkSession, parent: str) -> Iterator[str]:
    """Create a temporary folder under ``parent`` and delete it on exit."""
    folder = f"{parent}/temporary-{uuid.uuid4().hex}"
    fs, hadoop_path = _resolve(spark, folder)
    fs.mkdirs(hadoop_path)
    try:
        yield folder
    finally:
        fs.delete(hadoop_path, True)


def make_folder(spark: SparkSession, path: str) -> None:
    fs, hadoop_path = _resolve(spark, path)
    fs.mkdirs(hadoop_path)


def _move(spark: SparkSession, source: str, target: str) -> None:
    fs, source_path = _resolve(spark, source)
    _, target_path = _resolve(spark, target)
    fs.mkdirs(target_path.getParent())
    if fs.exists(target_path) or not fs.rename(source_path, target_path):
        raise OSError(f"Could not move {source} to {target}")


def backup_existing_path(spark: SparkSession, path: str) -> None:
    """Move any existing data at ``path`` to a sibling ``_replaced`` folder, freeing the path for new output."""
    if exists(spark, path):
        parent, name = posixpath.split(qualified(spark, path))
        _move(spark, path, f"{parent}/{REPLACED_FOLDER}/{name}-{uuid.uuid4().hex}")


def write_new_file(spark: SparkSession, path: str, content: bytes) -> None:
    """Create a small file atomically by writing to a temporary path and renaming it."""
    temp_path = f"{path}.{uuid.uuid4().hex}.draft"
    fs, hadoop_path = _resolve(spark, temp_path)
    stream = fs.create(hadoop_path, False)
    try:
        stream.write(content)
    finally:
        stream.close()
    _move(spark, temp_path, path)


def read_small_file(spark: SparkSession, path: str) -> bytes:
    fs, hadoop_path = _resolve(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes())
    finally:
        stream.close()
