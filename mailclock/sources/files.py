"""Helpers for small files and ``_SUCCESS`` markers on any Hadoop-compatible file system."""

from __future__ import annotations

import json
import re
import uuid

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession


def resolve_hadoop_path(
    spark: SparkSession, path: str
) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for ``path``."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualified_uri(spark: SparkSession, path: str) -> str:
    """Return ``path`` as an absolute, percent-encoded URI, the form Spark reports for input files."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    _, qualified_path = resolve_hadoop_path(
        spark, fs.makeQualified(hadoop_path).toString()
    )
    return qualified_path.toUri().toString().rstrip("/")


def glob_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Return the sorted paths that match a glob pattern."""
    fs, hadoop_path = resolve_hadoop_path(spark, pattern)
    return sorted(
        status.getPath().toString() for status in fs.globStatus(hadoop_path) or ()
    )


def find_hidden_data_paths(spark: SparkSession, directory: str) -> list[str]:
    """Return the non-empty paths under ``directory`` that Spark skips because of their names."""
    hidden_paths = []
    parent_glob = directory.rstrip("/")
    fs, _ = resolve_hadoop_path(spark, directory)
    while fs.globStatus(resolve_hadoop_path(spark, f"{parent_glob}/*")[1]):
        for status in fs.globStatus(
            resolve_hadoop_path(spark, f"{parent_glob}/{{_*,.*,*._COPYING_}}")[1]
        ):
            path = status.getPath()
            is_checksum_or_partition = re.fullmatch(r"\..*\.crc|_.*=.*", path.getName())
            if not is_checksum_or_partition and fs.getContentSummary(path).getLength():
                hidden_paths.append(path.toString())
        parent_glob += "/*"
    return sorted(hidden_paths)


def writer_with_success_marker(df: DataFrame) -> DataFrameWriter:
    """Return a writer that creates a ``_SUCCESS`` marker even if the cluster disables markers."""
    return df.write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "true")


def list_committed_dirs(spark: SparkSession, pattern: str) -> list[str]:
    """Return the sorted directories that match a glob pattern and have a ``_SUCCESS`` marker."""
    markers = glob_paths(spark, f"{pattern}/_SUCCESS")
    return [marker.removesuffix("/_SUCCESS") for marker in markers]


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Create a small text file atomically, failing if it already exists."""
    fs, target_path = resolve_hadoop_path(spark, path)
    if fs.exists(target_path):
        raise FileExistsError(path)
    _, temp_path = resolve_hadoop_path(
        spark, f"{target_path.getParent().toString()}/_draft-{uuid.uuid4().hex}"
    )
    stream = fs.create(temp_path, False)
    try:
        stream.write(text.encode())
    finally:
        stream.close()
    if not fs.rename(temp_path, target_path):
        raise OSError(f"Could not create {path}.")


def read_text(spark: SparkSession, path: str) -> str:
    """Return the contents of a small text file."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def pin_settings(spark: SparkSession, path: str, settings: dict) -> None:
    """Save ``settings`` as JSON on the first call; raise ``ValueError`` if later calls differ."""
    settings_json = json.dumps(settings, sort_keys=True)
    if not glob_paths(spark, path):
        write_text(spark, path, settings_json)
    elif (pinned_json := read_text(spark, path)) != settings_json:
        raise ValueError(f"{path} has other settings: {pinned_json}")
