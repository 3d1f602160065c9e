"""Readers for wide histories exported by other systems as CSV files with a header and no key."""

from __future__ import annotations

import re
from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from mailclock.operators.columns import paired_slots
from mailclock.operators.joins import join_summary
from mailclock.operators.ordering import with_row_id
from mailclock.runtime import checkpointed, create_local_df
from mailclock.schema import EXPORT_TYPES
from mailclock.sources.files import find_hidden_data_paths, qualified_uri

_SCHEME_AND_HOST = r"^[^:/]+:(//[^/]*)?"


def _with_source_position(df: DataFrame) -> DataFrame:
    """Add the file path, block offset and position within the task to each row of a file scan."""
    return df.select(
        "*",
        F.col("_metadata.file_path").alias("path"),
        F.col("_metadata.file_block_start").alias("block"),
        F.monotonically_increasing_id().alias("place"),
    )


def _check_no_hidden_paths(spark: SparkSession, directory: str) -> None:
    if hidden_paths := find_hidden_data_paths(spark, directory):
        raise ValueError(
            f"Spark would skip these for their names; rename or move them: {hidden_paths}"
        )


def read_wide_csv(spark: SparkSession, path: str, multiline: bool = False) -> DataFrame:
    """Read well-formed CSV exports with identical headers into a wide history.

    Customers are numbered from 1 in file order, and slots from 1 by their numeric suffix. The job
    fails on the first malformed line; use :func:`read_export_lines` for files with mixed layouts
    or possibly malformed data. With ``multiline``, quoted fields may contain line breaks, but each
    file is then read by a single task.
    """
    _check_no_hidden_paths(spark, path)
    header = spark.read.csv(path, header=True).columns
    slots = paired_slots(header, "TS", "TO")
    schema = ", ".join(
        f"`{name}` {EXPORT_TYPES.get(name, 'STRING')}" for name in header
    )
    raw_df = spark.read.option("multiLine", multiline).csv(
        path, schema, header=True, enforceSchema=False, nullValue="NaN", mode="FAILFAST"
    )
    keyed_df = with_row_id(
        _with_source_position(raw_df), ["path", "block", "place"], "customer_id"
    )
    return keyed_df.selectExpr(
        "customer_id",
        *(f"{name} AS {name.lower()}" for name in EXPORT_TYPES),
        *(f"{pair.sent} AS ts{j}" for j, pair in enumerate(slots, 1)),
        *(f"{pair.opened} AS to{j}" for j, pair in enumerate(slots, 1)),
    )


def _percent_decode(text: Column) -> Column:
    # Escape "+" first: it is a literal in a path, but url_decode would turn it into a space.
    return F.url_decode(F.replace(text, F.lit("+"), F.lit("%2B")))


def _export_name(spark: SparkSession, directory: str, partitioned: bool) -> Column:
    """Return an expression that derives the export name from the ``path`` column."""
    # Strip the scheme, since Spark reports local paths with either one or three slashes after it.
    root = re.sub(_SCHEME_AND_HOST, "", qualified_uri(spark, directory))
    path = F.regexp_replace("path", _SCHEME_AND_HOST, "")
    relative_path = _percent_decode(F.substr(path, F.lit(len(root) + 2)))
    if not partitioned:
        return relative_path
    escaped_name = F.regexp_extract(relative_path, "^file_name=([^/]+)/", 1)
    return F.when(escaped_name != "", _percent_decode(escaped_name)).otherwise(
        relative_path
    )


def read_export_lines(
    spark: SparkSession,
    directory: str,
    partitioned: bool = False,
    materialize: Callable[[DataFrame], DataFrame] = checkpointed,
) -> DataFrame:
    """Read all lines of the exports under ``directory`` as ``file_name, line_no, line_text``.

    Each file is one export, named by its relative path. With ``partitioned``, each Spark partition
    directory ``file_name=<name>`` holds the consecutive part files of one export. An empty file
    yields one empty line, and invalid UTF-8 becomes null. Data under a name that Spark would skip,
    such as ``_late.csv``, raises ``ValueError``.

    Large files are read in parallel. A line's number is its position in its block plus the line
    count of the preceding blocks, so only the per-block counts are sorted. ``materialize`` persists
    the scanned lines.
    """
    _check_no_hidden_paths(spark, directory)
    raw_df = spark.read.text(directory, lineSep="\n", recursiveFileLookup=True)
    # Materialize the scan, since a second scan could split the same files into different blocks.
    lines_df = materialize(_with_source_position(raw_df))

    file_name = _export_name(spark, directory, partitioned)
    file_window = Window.partitionBy("file_name").orderBy(
        F.length("path"), "path", "block"
    )
    preceding_line_count = F.sum("n_lines").over(file_window) - F.col("n_lines")
    blocks_df = (
        lines_df.groupBy("path", "block")
        .agg(F.count("*").alias("n_lines"), F.min("place").alias("first_place"))
        .withColumn("file_name", file_name)
        .withColumn("shift", preceding_line_count + 1 - F.col("first_place"))
    )

    text = F.try_validate_utf8("value")
    text_without_cr = F.when(
        F.col("value").endswith("\r"), F.left(text, F.length(text) - 1)
    )
    numbered_df = join_summary(lines_df, blocks_df, ["path", "block"]).select(
        "file_name",
        (F.col("place") + F.col("shift")).alias("line_no"),
        text_without_cr.otherwise(text).alias("line_text"),
    )
    files_df = create_local_df(spark, path=pa.array(raw_df.inputFiles(), pa.string()))
    empty_files_df = files_df.select(file_name.alias("file_name")).subtract(
        blocks_df.select("file_name")
    )
    return numbered_df.union(
        materialize(empty_files_df).selectExpr("file_name", "1L", "''")
    )
