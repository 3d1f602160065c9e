"""Run a streaming query into a table, either once or continuously."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from mailclock.sources.files import glob_paths

# There is no watermark, so state is never evicted. Use RocksDB so that it need not fit in memory.
_STATE_STORE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


@dataclass(frozen=True)
class StreamJob:
    """A streaming query and its output table. Each run resumes from the last checkpoint."""

    spark: SparkSession
    writer: DataStreamWriter
    read: Callable[[], DataFrame]

    def catch_up(self) -> DataFrame:
        """Process all available data, stop, and return the output table."""
        self._start(self.writer.trigger(availableNow=True)).awaitTermination()
        return self.read()

    def follow(self, interval: str = "1 minute") -> StreamingQuery:
        """Process new data every ``interval`` until the returned query is stopped."""
        return self._start(self.writer.trigger(processingTime=interval))

    def _start(self, writer: DataStreamWriter) -> StreamingQuery:
        # A query copies the session config on start. User-provided settings take precedence.
        unset_keys = [
            key
            for key in _STATE_STORE_SETTINGS
            if self.spark.conf.get(key, None) is None
        ]
        try:
            for key in unset_keys:
                self.spark.conf.set(key, _STATE_STORE_SETTINGS[key])
            return writer.start()
        finally:
            for key in unset_keys:
                self.spark.conf.unset(key)


def create_append_job(df: DataFrame, output_dir: str, name: str) -> StreamJob:
    """Create a job that appends each row exactly once to the Parquet table ``<output_dir>/<name>``."""
    spark = df.sparkSession
    path = f"{output_dir}/{name}"

    def read_output() -> DataFrame:
        return spark.read.schema(df.schema).parquet(*glob_paths(spark, path))

    writer = df.writeStream.format("parquet").option("path", path)
    return StreamJob(
        spark, writer.option("checkpointLocation", f"{path}-checkpoint"), read_output
    )


def create_update_job(
    changes_df: DataFrame,
    output_dir: str,
    name: str,
    process_batch: Callable[[DataFrame, int], None],
    read_output: Callable[[], DataFrame],
) -> StreamJob:
    """Create a job that passes new or updated rows to ``process_batch``, which must be idempotent."""
    writer = changes_df.writeStream.outputMode("update").foreachBatch(process_batch)
    checkpoint_dir = f"{output_dir}/{name}-checkpoint"
    return StreamJob(
        changes_df.sparkSession,
        writer.option("checkpointLocation", checkpoint_dir),
        read_output,
    )
