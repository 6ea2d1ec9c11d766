"""Hadoop FileSystem helpers for paths, directory listings and small files."""

import json
import re
import uuid
from typing import Any
from urllib.parse import unquote

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, SparkSession


def get_filesystem_and_path(
    spark: SparkSession, path: str
) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for a path string."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def literal(path: str) -> str:
    """Escape glob characters so that readers treat the path literally."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the absolute path with its scheme, so that every job resolves it the same way."""
    fs, hadoop_path = get_filesystem_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def uri_to_path(uri: str) -> str:
    """Convert a file URI reported by Spark to the format returned by ``qualify_path``."""
    return unquote(uri).replace(":///", ":/", 1)


def list_input_files(df: DataFrame) -> list[str]:
    """Return the paths of a DataFrame's input files."""
    return [uri_to_path(uri) for uri in df.inputFiles()]


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at the path."""
    fs, hadoop_path = get_filesystem_and_path(spark, path)
    return fs.exists(hadoop_path)


def find_last_match(spark: SparkSession, directory: str, pattern: str) -> str | None:
    """Return the lexicographically last path in a directory that matches a glob, or None."""
    matches = _glob_status(spark, directory, pattern)
    return matches[len(matches) - 1].getPath().toString() if matches else None


def list_directory(spark: SparkSession, directory: str) -> list[str]:
    """Return the paths directly inside a directory, or an empty list if it does not exist."""
    return [
        status.getPath().toString()
        for status in _glob_status(spark, directory, "*") or ()
    ]


def read_json(spark: SparkSession, path: str) -> Any:
    """Read and parse a small JSON file."""
    fs, hadoop_path = get_filesystem_and_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return json.loads(stream.readAllBytes())
    finally:
        stream.close()


def create_json(spark: SparkSession, path: str, value: Any) -> None:
    """Create a small JSON file atomically, without overwriting an existing file."""
    fs, hadoop_path = get_filesystem_and_path(spark, path)
    _, temp_path = get_filesystem_and_path(spark, f"{path}.{uuid.uuid4().hex}.draft")
    stream = fs.create(temp_path, False)
    try:
        stream.write(json.dumps(value).encode())
    finally:
        stream.close()
    if fs.exists(hadoop_path) or not fs.rename(temp_path, hadoop_path):
        raise FileExistsError(path)


def _glob_status(
    spark: SparkSession, directory: str, pattern: str
) -> JavaObject | None:
    fs, hadoop_path = get_filesystem_and_path(spark, f"{literal(directory)}/{pattern}")
    return fs.globStatus(hadoop_path)
