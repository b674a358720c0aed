"""Hadoop FileSystem helpers for operations that Spark's readers and writers do not provide."""

import json
from collections.abc import Iterable
from contextlib import closing
from typing import Any
from urllib.parse import urlsplit

from py4j.java_gateway import JavaObject
from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession


def join(directory: str, *parts: str) -> str:
    """Join path components onto a directory path or URI."""
    return "/".join([str(directory).rstrip("/"), *parts])


def resolve_path(spark: SparkSession, path: str) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop ``FileSystem`` and ``Path`` for a path."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(str(path))
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def get_qualified_uri(spark: SparkSession, path: str) -> str:
    """Return the fully qualified URI of a path, which resolves identically on every node."""
    fs, hadoop_path = resolve_path(spark, path)
    return fs.makeQualified(hadoop_path).toUri().toString()


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at the path."""
    fs, hadoop_path = resolve_path(spark, path)
    return fs.exists(hadoop_path)


def is_committed(spark: SparkSession, path: str) -> bool:
    """Return whether the directory has the ``_SUCCESS`` marker of a committed Spark write."""
    return exists(spark, join(path, "_SUCCESS"))


def count_matching(spark: SparkSession, path: str, pattern: str) -> int:
    """Count directory entries that match a glob pattern. For a file path, match the file itself."""
    fs, hadoop_path = resolve_path(spark, path)
    if not fs.exists(hadoop_path):
        return 0
    return len(
        fs.listStatus(hadoop_path, spark._jvm.org.apache.hadoop.fs.GlobFilter(pattern))
    )


def contains_any(spark: SparkSession, directory: str, uris: Iterable[str]) -> bool:
    """Return whether any of the file URIs is under the directory."""
    root = urlsplit(get_qualified_uri(spark, directory))
    return any(
        uri.netloc == root.netloc and uri.path.startswith(f"{root.path}/")
        for uri in map(urlsplit, uris)
    )


def fingerprint(spark: SparkSession, path: str) -> str:
    """Return a fingerprint that changes when files at the path are added, removed or rewritten."""
    fs, hadoop_path = resolve_path(spark, path)
    summary = fs.getContentSummary(hadoop_path)
    modified_at = fs.getFileStatus(hadoop_path).getModificationTime()
    return f"{path}: {summary.getFileCount()} files, {summary.getLength()} bytes, at {modified_at}"


def rename(spark: SparkSession, path: str, new_path: str) -> None:
    """Rename a file or directory within the same file system."""
    fs, hadoop_path = resolve_path(spark, path)
    if not fs.rename(hadoop_path, resolve_path(spark, new_path)[1]):
        raise OSError(f"Could not rename {path} to {new_path}")


def write_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    """Write a small file, overwriting any existing one."""
    fs, hadoop_path = resolve_path(spark, path)
    with closing(fs.create(hadoop_path, True)) as stream:
        stream.write(content)


def read_bytes(spark: SparkSession, path: str) -> bytes:
    """Read a small file into memory. Raises ``FileNotFoundError`` if it is missing."""
    fs, hadoop_path = resolve_path(spark, path)
    if not fs.exists(hadoop_path):
        raise FileNotFoundError(f"No file at {path}")
    with closing(fs.open(hadoop_path)) as stream:
        return bytes(stream.readAllBytes())


def write_json(spark: SparkSession, path: str, document: Any) -> None:
    """Write a small JSON document, overwriting any existing file."""
    write_bytes(spark, path, json.dumps(document, indent=2).encode())


def read_json(spark: SparkSession, path: str) -> Any | None:
    """Read a small JSON document, or return None if it is missing or partially written."""
    try:
        return json.loads(read_bytes(spark, path))
    except (FileNotFoundError, json.JSONDecodeError):
        return None
    except Py4JJavaError as error:
        # On checksummed file systems, a partially written file fails on read, before parsing.
        if error.java_exception.getClass().getSimpleName() != "ChecksumException":
            raise
        return None
