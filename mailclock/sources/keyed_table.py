"""A versioned Parquet table that supports upserts and deletes by key."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from mailclock.operators.joins import prefilter_by_keys
from mailclock.schema import column_names
from mailclock.sources.files import (
    list_committed_dirs,
    writer_with_success_marker,
    glob_paths,
)


class _Commit(NamedTuple):
    """A committed directory of a table, named ``<version>_<attempt>_<kind>_<note>``."""

    version: int
    attempt: int
    is_snapshot: bool
    note: str
    path: str

    @classmethod
    def of(cls, path: str) -> _Commit:
        version, attempt, kind, note = path.rsplit("/", 1)[1].split("_", 3)
        return cls(int(version), int(attempt), kind == "snapshot", note, path)


class KeyedTable:
    """A merge-on-read sink for incremental jobs, for clusters whose table formats lack MERGE.

    Each version is a new directory containing only the changed rows, so write cost depends on the
    size of the change rather than of the table. Readers take the latest row per key and ignore
    directories without a ``_SUCCESS`` marker, so a failed write leaves the previous version
    readable. After ``max_changes`` versions, the table is compacted into a full snapshot to keep
    reads cheap. An ``insert_only`` table assumes that no key is written twice, so it is read
    without a shuffle.

    ``partition`` is a low-cardinality integer expression over the key columns, such as a week. Each
    value gets its own subdirectory, which allows partition pruning on lookups.

    Files are never overwritten or deleted; :meth:`superseded` lists the directories that a
    retention job may remove. Concurrent writers are not supported.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        keys: Sequence[str],
        max_changes: int = 16,
        insert_only: bool = False,
        partition: Column | None = None,
    ):
        self.spark = spark
        self.path = path
        self.schema = schema
        self.keys = list(keys)
        self.columns = column_names(schema)
        self.max_changes = max_changes
        self.insert_only = insert_only
        self.partition = None if partition is None else F.zeroifnull(partition)

    def versions(self) -> dict[int, str]:
        """Return a mapping from each committed version to its note."""
        return {commit.version: commit.note for commit in self._writes()}

    def next_version(self) -> int:
        """Return the latest committed version plus one, or 0 for a new table."""
        return max(self.versions(), default=-1) + 1

    def read(
        self, before: int | None = None, wanted: DataFrame | None = None
    ) -> DataFrame:
        """Return the current rows, or the rows as they were just before version ``before``.

        ``wanted`` holds lookup values for some of the key columns. Most non-matching keys are then
        filtered out during the scan, so a batch lookup does not shuffle the whole table.
        """
        commits = self._live(before)
        df = self._scan(commits, wanted)
        if commits and wanted is not None:
            df = prefilter_by_keys(df, wanted)
        if len(commits) > 1 and not self.insert_only:
            value_columns = [
                name for name in (*self.columns, "_removed") if name not in self.keys
            ]
            df = df.groupBy(self.keys).agg(
                *(F.max_by(c, "_version").alias(c) for c in value_columns)
            )
        return df.filter(~F.col("_removed")).select(self.columns)

    def written(self, version: int) -> DataFrame:
        """Return the rows inserted, updated or deleted by ``version``."""
        return self._changes(version).select(self.columns)

    def differences(self, version: int) -> DataFrame:
        """Return a version's changelog: new rows with ``sign`` 1, replaced or deleted rows with -1."""
        changes_df = self._changes(version)
        keys_df = changes_df.select(self.keys)
        old_df = self.read(before=version, wanted=keys_df).join(
            keys_df, self.keys, "left_semi"
        )
        new_df = changes_df.filter("NOT _removed").selectExpr(
            *self.columns, "1 AS sign"
        )
        return new_df.union(old_df.selectExpr(*self.columns, "-1 AS sign"))

    def plus(self, increments_df: DataFrame, version: int) -> DataFrame:
        """Return ``increments_df`` (one row per key) plus the values stored before ``version``."""
        sum_columns = [name for name in increments_df.columns if name not in self.keys]
        previous_df = self.read(before=version, wanted=increments_df.select(self.keys))
        previous_df = previous_df.select(
            *self.keys, F.struct(sum_columns).alias("_before")
        )
        totals = {
            name: F.col(name) + F.zeroifnull(f"_before.{name}") for name in sum_columns
        }
        return (
            increments_df.join(previous_df, self.keys, "left")
            .withColumns(totals)
            .drop("_before")
        )

    def upsert(
        self,
        rows: DataFrame,
        version: int,
        remove: Column | None = None,
        note: str = "",
    ) -> None:
        """Upsert ``rows`` (at most one per key), deleting the keys for which ``remove`` is true.

        Rewriting the latest version replaces it, so replaying a micro-batch is idempotent.
        """
        self._write(rows, version, "changes", note, remove)
        if sum(not commit.is_snapshot for commit in self._live()) >= self.max_changes:
            self._write(self.read(), version, "snapshot", note)

    def superseded(self) -> list[str]:
        """Return the committed directories not needed for reads or to replay the latest version."""
        required_commits = {*self._live(), *self._live(before=self.next_version() - 1)}
        return [
            commit.path for commit in self._writes() if commit not in required_commits
        ]

    def _writes(self) -> list[_Commit]:
        return sorted(
            map(_Commit.of, list_committed_dirs(self.spark, f"{self.path}/*"))
        )

    def _live(self, before: int | None = None) -> list[_Commit]:
        """Return the latest snapshot and the latest commit of each subsequent version."""
        by_version = {
            c.version: c for c in self._writes() if before is None or c.version < before
        }
        snapshot_version = max(
            (c.version for c in by_version.values() if c.is_snapshot), default=0
        )
        return [
            commit
            for commit in by_version.values()
            if commit.version >= snapshot_version
        ]

    def _changes(self, version: int) -> DataFrame:
        attempts = [
            c for c in self._writes() if c.version == version and not c.is_snapshot
        ]
        return self._scan(attempts[-1:])

    def _scan(
        self, commits: Sequence[_Commit], wanted: DataFrame | None = None
    ) -> DataFrame:
        paths = [commit.path for commit in commits]
        if paths and wanted is not None and self.partition is not None:
            partition_values = wanted.select(self.partition).distinct().collect()
            pattern = (
                "/_part={" + ",".join(str(value) for (value,) in partition_values) + "}"
            )
            paths = [
                subdir
                for path in paths
                for subdir in glob_paths(self.spark, path + pattern)
            ]
        reader = self.spark.read.schema(
            f"{self.schema}, _removed BOOLEAN, _version BIGINT"
        )
        df = reader.parquet(*paths, recursiveFileLookup=True)
        return df if paths else df.limit(0)

    def _write(
        self,
        rows: DataFrame,
        version: int,
        kind: str,
        note: str,
        remove: Column | None = None,
    ) -> None:
        is_removed = F.lit(False) if remove is None else remove.eqNullSafe(True)
        versioned_df = rows.select(
            *self.columns,
            is_removed.alias("_removed"),
            F.lit(version).cast("long").alias("_version"),
        )
        prefix = f"{self.path}/{version:010d}"
        previous_attempts = map(_Commit.of, glob_paths(self.spark, f"{prefix}_*"))
        attempt = max((commit.attempt for commit in previous_attempts), default=0) + 1
        writer = writer_with_success_marker(versioned_df)
        if self.partition is not None:
            partitioned_df = versioned_df.withColumn("_part", self.partition).hint(
                "rebalance", "_part"
            )
            writer = writer_with_success_marker(partitioned_df).partitionBy("_part")
        writer.parquet(f"{prefix}_{attempt}_{kind}_{note}")
