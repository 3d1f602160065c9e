"""Read and write the mailing system's tables, each stored as ``<data_dir>/<name>.parquet``.

A table may be a single file or a directory, optionally with partitions such as ``day=2024-01-31``.
Schemas are declared explicitly, which avoids schema inference and lets a stream start before its
first file arrives.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from mailclock.schema import TABLE_SCHEMAS, column_names


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table in :data:`mailclock.schema.TABLE_SCHEMAS` with exactly its declared columns."""
    df = spark.read.schema(TABLE_SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")
    return df.selectExpr(*column_names(TABLE_SCHEMAS[name]))


def stream_table(
    spark: SparkSession, data_dir: str, name: str, files_per_batch: int = 10_000
) -> DataFrame:
    """Read a table as a file stream, oldest file first. The files must contain all columns."""
    # The file stream source rejects a path to a single file but accepts a glob that matches it.
    pattern = f"{data_dir}/{{{name}.parquet}}"
    reader = spark.readStream.options(
        maxFilesPerTrigger=files_per_batch,
        recursiveFileLookup=True,
        # By default, Spark skips files more than a week older than the newest file it has seen.
        maxFileAge="100000d",
    )
    return reader.schema(TABLE_SCHEMAS[name]).parquet(pattern)


def overwrite_table(df: DataFrame, output_dir: str, name: str) -> DataFrame:
    """Overwrite the Parquet table ``<output_dir>/<name>.parquet`` and read it back."""
    path = f"{output_dir}/{name}.parquet"
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
