"""Detect benchmark contamination in documents using a prefix-filtered set containment join.

Each benchmark item is split into sliding *windows* of words, and each window is a set of shingles.
A document that contains a window contains all of its shingles, so with shingles ordered by corpus
frequency, only the rarest one is needed as the join key. A matching shingle determines the window's
candidate position. Length and position filters prune the candidates, and the rest are verified by
an exact word comparison.

Full document text is never shuffled. A Bloom filter of bounded size keeps documents from emitting
shingles that appear in no benchmark item.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mailclock.llm.columns import DOCUMENT_KEY_TYPE, document_key, unique_column_name
from mailclock.llm.tables import broadcast_if_small
from mailclock.llm.words import (
    PUNCTUATION_SPLIT_TABLE,
    TokenizedTexts,
    lengths_to_offsets,
    ranges,
    split_batches,
)
from mailclock.sources.scratch import ScratchDir, stored

SHINGLE_WORDS = 3

# The Bloom filter has four 64-bit cells per shingle, up to this cap. Past it, false positives rise.
MAX_BITMAP_CELLS = 1 << 21


@dataclass(frozen=True)
class ContaminationConfig:
    """Flag a document when matching ``window_words``-word windows cover ``percent`` of its words."""

    window_words: int = 13
    percent: int = 5

    def __post_init__(self) -> None:
        if self.window_words < SHINGLE_WORDS:
            raise ValueError(f"A window needs at least {SHINGLE_WORDS} words.")


class _ShingleBloomFilter:
    """A blocked Bloom filter over a ``shingle`` column. Each shingle sets two bits in one cell."""

    def __init__(self, shingles: DataFrame, widths: Sequence[int]):
        n_cells = min(1 << (4 * shingles.count()).bit_length(), MAX_BITMAP_CELLS)
        mask_expr = "shiftleft(1L, int(shingle >>> 58)) | shiftleft(1L, int((shingle >>> 52) & 63))"
        by_cell = shingles.groupBy(F.col("shingle").bitwiseAND(n_cells - 1))
        indices, values = by_cell.agg(F.expr(f"bit_or({mask_expr})")).toArrow().columns
        self._cells = np.zeros(n_cells, np.uint64)
        self._cells[indices.to_numpy()] = values.to_numpy().view(np.uint64)
        self._widths = widths

    def search(self, words: TokenizedTexts) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """For each width, yield the start indices and hashes of shingles that pass the filter."""
        one = np.uint64(1)
        for width in self._widths:
            starts, _ = words.runs(width)
            shingles = words.hash_runs(starts, width)
            masks = (one << (shingles >> 58)) | (one << ((shingles >> 52) & 63))
            shingles = shingles.view(np.int64)
            is_candidate = (
                self._cells[shingles & (len(self._cells) - 1)] & masks
            ) == masks
            yield starts[is_candidate], shingles[is_candidate]


def _extract_benchmark_windows(
    batches: Iterable[pa.RecordBatch], size: int
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches):
        words = TokenizedTexts(batch["text"], PUNCTUATION_SPLIT_TABLE)
        shingles, shingle_offsets = words.shingles(SHINGLE_WORDS)
        window_sizes = np.clip(words.counts, 1, size)
        starts, n_windows = words.runs(window_sizes)
        item_idx = np.repeat(np.arange(batch.num_rows), n_windows)
        shingle_starts = shingle_offsets[item_idx] + starts - words.bounds[item_idx]
        n_shingles = np.maximum(window_sizes[item_idx] - SHINGLE_WORDS + 1, 1)
        window_shingles = shingles[ranges(shingle_starts, n_shingles)].view(np.int64)
        yield pa.record_batch(
            {
                "item_id": batch["item_id"].take(item_idx),
                "window": words.phrases(starts, starts + window_sizes[item_idx]),
                "length": window_sizes[item_idx],
                "shingles": pa.ListArray.from_arrays(
                    lengths_to_offsets(n_shingles), window_shingles
                ),
            }
        )


def _count_shingles(
    batches: Iterable[pa.RecordBatch], wanted: _ShingleBloomFilter
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches):
        for _, shingles in wanted.search(
            TokenizedTexts(batch["text"], PUNCTUATION_SPLIT_TABLE)
        ):
            yield pa.record_batch(
                list(np.unique(shingles, return_counts=True)), ["shingle", "n"]
            )


def _probe_prefix_shingles(
    batches: Iterable[pa.RecordBatch], wanted: _ShingleBloomFilter, size: int
) -> Iterator[pa.RecordBatch]:
    """Yield each document's candidate prefix shingles with the context a window could span."""
    for batch in split_batches(batches):
        words = TokenizedTexts(batch["text"], PUNCTUATION_SPLIT_TABLE)
        starts, shingles = np.hstack(
            [np.empty((2, 0), np.int64), *wanted.search(words)]
        )
        order = np.argsort(starts)
        starts, shingles = starts[order], shingles[order]
        doc_idx = np.searchsorted(words.bounds, starts, side="right") - 1
        context_starts = np.maximum(
            starts - size + SHINGLE_WORDS, words.bounds[doc_idx]
        )
        context = words.phrases(
            context_starts, np.minimum(starts + size, words.bounds[doc_idx + 1])
        )
        probes = pa.StructArray.from_arrays(
            [
                shingles,
                starts - words.bounds[doc_idx],
                starts - context_starts,
                context,
            ],
            ["shingle", "position", "lead", "context"],
        )
        probes = pa.ListArray.from_arrays(np.searchsorted(starts, words.bounds), probes)
        id_columns = {name: batch[name] for name in ("doc_id", "document")}
        yield pa.record_batch({**id_columns, "n_words": words.counts, "probes": probes})


def _select_prefix_shingles(
    docs: DataFrame, windows: DataFrame, widths: Sequence[int]
) -> DataFrame:
    """Return each window with its least frequent ``shingle`` in ``docs`` and its word ``offset``."""
    window_shingles = windows.select(
        "*", F.posexplode("shingles").alias("offset", "shingle")
    )
    count_fn = partial(
        _count_shingles, wanted=_ShingleBloomFilter(window_shingles, widths)
    )
    counts = docs.select("text").mapInArrow(count_fn, "shingle long, n long")
    counts = counts.groupBy("shingle").agg(F.sum("n").alias("n"))
    with_counts = window_shingles.join(counts, "shingle", "left").fillna({"n": 0})
    rarest = F.min(F.struct("n", "shingle", "offset")).alias("rarest")
    prefixes = with_counts.groupBy("item_id", "window", "length").agg(rarest)
    return prefixes.select(
        "item_id", "window", "length", "rarest.shingle", "rarest.offset"
    )


def _context_matches_window() -> Column:
    start = F.greatest(F.col("lead") - F.col("offset"), F.lit(0)) + 1
    return F.concat_ws(" ", F.slice(F.split("context", " "), start, "length")) == F.col(
        "window"
    )


def _count_covered_words(spans: Column) -> Column:
    """Count the words covered by at least one span."""

    def merge_span(acc: Column, span: Column) -> Column:
        max_end = F.greatest(acc["reach"], span["end"])
        n_added = max_end - F.greatest(acc["reach"], span["start"])
        return F.struct((acc["n"] + n_added).alias("n"), max_end.alias("reach"))

    return F.aggregate(
        F.sort_array(spans), F.expr("struct(0L AS n, 0L AS reach)"), merge_span
    )["n"]


def _compute_overlaps(
    docs: DataFrame, benchmark: DataFrame, rule: ContaminationConfig
) -> DataFrame:
    """Compute the :func:`benchmark_overlap` result, including the ``document`` key column."""
    items = benchmark.select(F.col("item_id").cast("string"), "text")
    windows = items.mapInArrow(
        partial(_extract_benchmark_windows, size=rule.window_words),
        "item_id string, window string, length long, shingles array<long>",
    )
    keyed_docs = docs.select(
        F.col("doc_id").cast("long"), document_key().alias("document"), "text"
    )
    with ScratchDir(docs.sparkSession) as scratch:
        windows = scratch.store(windows)
        width = F.least("length", F.lit(SHINGLE_WORDS))
        widths = [row[0] for row in windows.select(width).distinct().collect()]
        prefixes = scratch.store(_select_prefix_shingles(docs, windows, widths))
        doc_probes = keyed_docs.mapInArrow(
            partial(
                _probe_prefix_shingles,
                wanted=_ShingleBloomFilter(prefixes, widths),
                size=rule.window_words,
            ),
            f"doc_id long, document {DOCUMENT_KEY_TYPE}, n_words long, "
            "probes array<struct<shingle: long, position: long, lead: long, context: string>>",
        )
        doc_probes = scratch.store(doc_probes)
        matches = (
            doc_probes.select("document", "n_words", F.inline("probes"))
            .join(broadcast_if_small(prefixes), "shingle")
            .withColumn("start", F.col("position") - F.col("offset"))
            .filter("length <= n_words AND start BETWEEN 0 AND n_words - length")
            .filter(_context_matches_window())
        )
        span = F.struct("start", (F.col("start") + F.col("length")).alias("end"))
        hits = matches.groupBy("document").agg(
            _count_covered_words(F.collect_set(span)).alias("n_hit"),
            F.sort_array(F.collect_set("item_id")).alias("item_ids"),
        )
        overlaps = doc_probes.drop("probes").join(
            scratch.store(hits), "document", "left"
        )
        overlaps = stored(overlaps.fillna({"n_hit": 0}))
    is_contaminated = F.expr(f"n_hit > 0 AND 100 * n_hit >= {rule.percent} * n_words")
    item_ids = F.coalesce("item_ids", F.array().cast("array<string>"))
    return overlaps.withColumns({"item_ids": item_ids, "contaminated": is_contaminated})


def benchmark_overlap(
    docs: DataFrame,
    benchmark: DataFrame,
    rule: ContaminationConfig = ContaminationConfig(),
) -> DataFrame:
    """Return ``doc_id``, ``n_words``, ``n_hit``, ``item_ids`` and ``contaminated`` per ``docs`` row.

    ``benchmark`` must have ``item_id`` and ``text`` columns. Words are runs of ASCII letters,
    digits and non-ASCII characters, with A-Z lowercased. An item shorter than the window size is
    treated as a single window. ``n_hit`` counts the words covered by any matching window.
    ``item_ids`` lists the distinct ids of the matching items as sorted strings; an item with a null
    id counts towards ``n_hit`` but is not listed.

    Texts that are null or have no words never match, on either side. Duplicate rows get the same
    result, and rows with the same id but different text are evaluated separately. The threshold is
    inclusive.
    """
    return _compute_overlaps(docs, benchmark, rule).drop("document")


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    rule: ContaminationConfig = ContaminationConfig(),
) -> DataFrame:
    """Drop the rows that :func:`benchmark_overlap` flags as contaminated, keeping all columns."""
    key_col = unique_column_name(docs, "document")
    flagged = _compute_overlaps(docs, benchmark, rule).filter("contaminated")
    flagged = broadcast_if_small(
        stored(flagged.select(F.col("document").alias(key_col)).distinct())
    )
    return docs.join(flagged, document_key() == F.col(key_col), "left_anti")
