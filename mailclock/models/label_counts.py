"""Aggregate each cell's label counts into arrays in one row, for iterative training algorithms.

Few rows share both cell and label, so a plain aggregation would shuffle nearly every row.
Instead, each task pre-aggregates its rows in chunks and emits one binary payload per bucket of
cells. Task memory is bounded by one chunk plus one bucket's distinct counts, for any input size.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ROWS_PER_CHUNK = 200_000

# Use a prime so that the cells of any grid are distributed evenly across buckets.
_N_BUCKETS = 251

_COUNT_DTYPE = np.dtype(
    [("set_no", "<i4"), ("cell", "<i8"), ("label", "<f8"), ("n", "<i8")]
)
_CELL_SCHEMA = "set_no INT, cell BIGINT, label ARRAY<DOUBLE>, n ARRAY<BIGINT>"


def _iter_chunks(batches: Iterable[Sequence]) -> Iterator[list]:
    chunk, n_rows = [], 0
    for batch in batches:
        chunk.append(batch)
        if (n_rows := n_rows + len(batch)) >= ROWS_PER_CHUNK:
            yield chunk
            chunk, n_rows = [], 0
    if chunk:
        yield chunk


def _run_offsets(*columns: np.ndarray) -> np.ndarray:
    """Return the start offset of each run of equal rows, then the end offset. Values cannot be -1."""
    changes = [np.diff(column, prepend=-1, append=-1) != 0 for column in columns]
    return np.flatnonzero(np.any(changes, axis=0))


def _merge_counts(counts: np.ndarray) -> np.ndarray:
    """Sum the counts by cell, training set and label, and return them sorted by those fields."""
    sort_key = np.zeros(len(counts), np.int64)
    # Sorting on a single composite key is much faster than sorting on three fields.
    for name in ("cell", "set_no", "label"):
        encoded = pa.array(counts[name]).dictionary_encode()
        _, ranks = np.unique(encoded.dictionary.to_numpy(), return_inverse=True)
        sort_key = sort_key * len(ranks) + ranks[encoded.indices.to_numpy()]
    order = sort_key.argsort()
    starts = _run_offsets(sort_key[order])[:-1]
    merged = counts.take(order[starts])
    merged["n"] = np.add.reduceat(counts["n"][order], starts)
    return merged


def _aggregate_by_bucket(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for chunk in map(pa.Table.from_batches, _iter_chunks(batches)):
        for set_no, cell_col in enumerate(chunk.column_names[:-2]):
            rows = chunk.select([cell_col, "label", "n"]).drop_null()
            if not rows.num_rows:
                continue
            fields = [
                np.full(rows.num_rows, set_no),
                *(c.to_numpy() for c in rows.columns),
            ]
            counts = _merge_counts(np.asarray(np.rec.fromarrays(fields, _COUNT_DTYPE)))
            bucket = (counts["cell"] % _N_BUCKETS).astype(np.int16)
            order = bucket.argsort(kind="stable")
            counts, bucket = counts.take(order), bucket[order].astype(np.int32)
            offsets = _run_offsets(bucket)
            payloads = [counts[start:end].tobytes() for start, end in pairwise(offsets)]
            yield pa.record_batch({"bucket": bucket[offsets[:-1]], "counts": payloads})


def _aggregate_by_cell(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    payloads = (payload.as_py() for batch in batches for payload in batch["counts"])
    counts = np.empty(0, _COUNT_DTYPE)
    for chunk in _iter_chunks(
        np.frombuffer(payload, _COUNT_DTYPE) for payload in payloads
    ):
        counts = _merge_counts(np.concatenate([counts, *chunk]))
    offsets = _run_offsets(counts["set_no"], counts["cell"])
    keys = {name: counts[name][offsets[:-1]] for name in ("set_no", "cell")}
    arrays = {
        name: pa.ListArray.from_arrays(offsets, counts[name]) for name in ("label", "n")
    }
    yield pa.record_batch(keys | arrays)


def to_unit_counts(df: DataFrame, label_col: str) -> DataFrame:
    """Copy ``label_col`` to ``label`` and give every row a count ``n`` of 1."""
    return df.withColumns({"label": F.col(label_col), "n": F.lit(1)})


def count_labels_by_cell(
    counts_df: DataFrame, cell_cols: Sequence[str] = ("cell",)
) -> DataFrame:
    """Return one row per ``set_no`` and ``cell``, with each distinct ``label`` and its total ``n``.

    ``counts_df`` has ``label``, ``n`` and one of ``cell_cols`` per training set. A row is counted
    in each set where its cell and label are both non-null. Duplicate cell/label pairs are allowed.
    """
    n_partitions = counts_df.sparkSession.sparkContext.defaultParallelism
    typed_df = counts_df.selectExpr(*cell_cols, "double(label) AS label", "n")
    buckets_df = typed_df.mapInArrow(_aggregate_by_bucket, "bucket INT, counts BINARY")
    grouped = buckets_df.repartitionById(n_partitions, "bucket").groupBy("bucket")
    return grouped.applyInArrow(_aggregate_by_cell, _CELL_SCHEMA)
