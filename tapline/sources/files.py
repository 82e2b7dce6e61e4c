"""File utilities for any Hadoop-compatible file system."""

import hashlib
import re
from collections.abc import Sequence

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


def resolve_hadoop_path(
    spark: SparkSession, path: str
) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop `FileSystem` and `Path` objects for a path."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return (
        hadoop_path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()),
        hadoop_path,
    )


def join(base_dir: str, *segments: str) -> str:
    """Join path segments onto a base directory, which may be a URI."""
    return "/".join([base_dir.rstrip("/"), *segments])


def resolve(base_dir: str, path: str) -> str:
    """Resolve a path against `base_dir`, leaving absolute paths and URIs unchanged."""
    return path if re.match(r"(\w[\w+.-]*:)?/", path) else join(base_dir, path)


def exists(spark: SparkSession, path: str) -> bool:
    """Check whether a file or directory exists at the path."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def version(spark: SparkSession, paths: Sequence[str]) -> str:
    """Return a hash of the names, sizes and modification times of all files at or under the paths."""
    entries = []
    for fs, hadoop_path in (
        resolve_hadoop_path(spark, path) for path in paths if exists(spark, path)
    ):
        pending = [fs.getFileStatus(hadoop_path)]
        while pending:
            status = pending.pop()
            if status.isDirectory():
                pending += fs.listStatus(status.getPath())
            else:
                entries.append(
                    (
                        str(status.getPath()),
                        status.getLen(),
                        status.getModificationTime(),
                    )
                )
    return hashlib.sha256(repr(sorted(entries)).encode()).hexdigest()[:20]


def depth(spark: SparkSession, path: str) -> int:
    """Return the number of path components, counted from the file system root."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    return fs.makeQualified(hadoop_path).depth()


def is_committed(spark: SparkSession, path: str) -> bool:
    """Check whether the directory has the `_SUCCESS` marker of a completed Spark write."""
    return exists(spark, join(path, "_SUCCESS"))


def read_text_file(spark: SparkSession, path: str) -> str:
    """Return the contents of a small text file, or an empty string if it does not exist."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    if not fs.exists(hadoop_path):
        return ""
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def write_text_file(spark: SparkSession, path: str, text: str) -> None:
    """Create or overwrite a small text file."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    stream = fs.create(hadoop_path, True)
    try:
        stream.write(bytearray(text.encode()))
    finally:
        stream.close()


def make_temporary_folder(spark: SparkSession, path: str) -> None:
    """Create a directory that is deleted on application exit. Does nothing if it already exists."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    if not fs.exists(hadoop_path) and fs.mkdirs(hadoop_path):
        fs.deleteOnExit(hadoop_path)
