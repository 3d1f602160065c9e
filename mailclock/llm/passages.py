"""Passage-level deduplication: remove long passages that appear in an earlier document.

Paragraphs (newline-delimited) are clustered with MinHash LSH and exact Jaccard similarity, so
lightly edited paragraphs are removed too.

Paragraph similarity misses passages that start or end mid-paragraph. To detect those, a sliding
window of ``min_words`` words moves over each text, and each window is represented by a single
MinHash sample: its *anchor*, the ``anchor_words``-gram with the smallest hash. Identical windows
have identical anchors. Consecutive windows usually share an anchor and are merged into an
*anchored span* (the ``stretches`` column), so there are far fewer spans than words.

Anchors only generate candidates. Inside a duplicated passage, entire anchored spans match, which
resolves all of their windows at once. When an anchor occurs in differing spans, such as at passage
boundaries, those spans are compared window by window in the earliest document containing each.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mailclock.llm.columns import DOCUMENT_KEY_TYPE, document_key, fingerprint, let
from mailclock.llm.minhash import SimilarityConfig
from mailclock.llm.similarity import cluster_similar_texts
from mailclock.llm.tables import with_lookup
from mailclock.llm.words import (
    TokenizedTexts,
    lengths_to_offsets,
    ranges,
    split_batches,
)
from mailclock.operators.joins import prefilter_by_keys
from mailclock.sources.scratch import ScratchDir, stored

PARAGRAPH_SIMILARITY = SimilarityConfig(
    shingle_words=5, percent=80, min_words=50, samples=128, miss=1e-3
)
ANCHOR_WORDS = 32

_SPANS_TYPE = "array<struct<start: int, end: int>>"


def _extract_paragraphs(
    batches: Iterable[pa.RecordBatch], min_words: int
) -> Iterator[pa.RecordBatch]:
    """Yield paragraphs of at least ``min_words`` words with their whitespace-trimmed byte ranges."""
    for batch in split_batches(batches):
        paragraphs = {"document": [], "start": [], "end": [], "text": []}
        for row_idx, text in enumerate(
            batch["text"].cast(pa.binary()).fill_null(b"").to_pylist()
        ):
            offset = 0
            for line in text.split(b"\n"):
                if len(line.split(maxsplit=min_words)) >= min_words:
                    end = offset + len(line.rstrip())
                    start = end - len(line.strip())
                    for values, value in zip(
                        paragraphs.values(), (row_idx, start, end, line)
                    ):
                        values.append(value)
                offset += len(line) + 1
        yield pa.record_batch(
            {
                "document": batch["document"].take(
                    pa.array(paragraphs["document"], pa.int32())
                ),
                "start": pa.array(paragraphs["start"], pa.int32()),
                "end": pa.array(paragraphs["end"], pa.int32()),
                "text": pa.array(paragraphs["text"], pa.binary()).view(pa.string()),
            }
        )


def _extract_anchored_spans(
    batches: Iterable[pa.RecordBatch], min_words: int, anchor_words: int
) -> Iterator[pa.RecordBatch]:
    """Yield each document's anchored spans: byte range, ``anchor`` and content hash (``label``)."""
    ngrams_per_window = min_words - anchor_words + 1
    for batch in split_batches(batches):
        words = TokenizedTexts(batch["text"])
        first_word, n_ngrams = words.runs(anchor_words)
        n_windows = np.maximum(n_ngrams - ngrams_per_window + 1, 0)
        window_starts = ranges(lengths_to_offsets(n_ngrams)[:-1], n_windows)
        if not len(window_starts):
            continue
        hashes = words.hash_runs(first_word, anchor_words).view(np.int64)
        anchors = sliding_window_view(hashes, ngrams_per_window).min(axis=1)[
            window_starts
        ]
        first_word = first_word[window_starts]
        row_idx = np.repeat(np.arange(batch.num_rows), n_windows)
        is_start = np.append(True, (np.diff(anchors) != 0) | (np.diff(row_idx) != 0))
        first_word, last_word, row_idx = (
            first_word[is_start],
            first_word[np.roll(is_start, -1)] + min_words - 1,
            row_idx[is_start],
        )
        fields = {
            "start": (words.starts[first_word] - words.origins[row_idx]).astype(
                np.int32
            ),
            "end": (words.ends[last_word] - words.origins[row_idx]).astype(np.int32),
            "anchor": anchors[is_start],
            "label": words.hash_runs(first_word, last_word - first_word + 1).view(
                np.int64
            ),
        }
        spans = pa.ListArray.from_arrays(
            np.searchsorted(first_word, words.bounds),
            pa.record_batch(fields).to_struct_array(),
        )
        yield pa.record_batch({"document": batch["document"], "stretches": spans})


def _hash_windows(
    batches: Iterable[pa.RecordBatch], min_words: int
) -> Iterator[pa.RecordBatch]:
    """Yield the byte range and hash (``label``) of every sliding window in ``stretches``."""
    for batch in split_batches(batches):
        words, spans = TokenizedTexts(batch["text"]), batch["stretches"].flatten()
        row_idx = pc.list_parent_indices(batch["stretches"]).to_numpy()
        start, end = (
            spans.field(name).to_numpy() + words.origins[row_idx]
            for name in ("start", "end")
        )
        first_word = np.searchsorted(words.starts, start)
        n_windows = np.searchsorted(words.starts, end) - first_word - min_words + 1
        first_word = ranges(first_word, n_windows)
        span_idx = np.repeat(np.arange(len(row_idx)), n_windows)
        doc_offsets = words.origins[row_idx[span_idx]]
        yield pa.record_batch(
            {
                "document": batch["document"].take(row_idx[span_idx]),
                "start": (words.starts[first_word] - doc_offsets).astype(np.int32),
                "end": (words.ends[first_word + min_words - 1] - doc_offsets).astype(
                    np.int32
                ),
                "label": words.hash_runs(first_word, min_words).view(np.int64),
                "is_shared": spans.field("is_shared").take(span_idx),
            }
        )


def _prefilter_duplicate_keys(
    df: DataFrame, key: str, scratch: ScratchDir
) -> DataFrame:
    """Keep rows with a duplicate ``key``, plus a few false positives. Only the key is shuffled."""
    duplicate_keys = df.groupBy(key).count().filter("count > 1").select(key)
    return prefilter_by_keys(df, scratch.store(duplicate_keys))


def _find_cross_document_duplicates(
    occurrences: DataFrame, is_shared: Column, scratch: ScratchDir
) -> DataFrame:
    """Return occurrences whose ``label`` appears in multiple documents.

    ``is_copy`` is true in all but the earliest document. ``is_shared`` marks an occurrence that
    also represents duplicates in later documents.
    """
    occurrences = occurrences.withColumn("is_shared", is_shared)
    candidates = _prefilter_duplicate_keys(occurrences, "label", scratch)
    label_stats = candidates.groupBy("label").agg(
        *_first_and_last_document(), F.bool_or("is_shared").alias("has_more")
    )
    duplicate_labels = scratch.store(
        label_stats.filter("first != last OR has_more").select("label", "first")
    )
    return candidates.join(duplicate_labels, "label").selectExpr(
        "document", "struct(start, end) AS span", "document != first AS is_copy"
    )


def _first_and_last_document() -> tuple[Column, Column]:
    return F.min("document").alias("first"), F.max("document").alias("last")


def _classify_anchored_spans(spans: DataFrame, scratch: ScratchDir) -> DataFrame:
    """Return the spans whose anchor appears in multiple documents, with duplicate flags.

    ``is_shared`` means another document contains the entire span, and ``is_copy`` means an earlier
    one does. ``has_variants`` means the anchor also occurs in a span with different content.
    """
    candidates = _prefilter_duplicate_keys(spans, "anchor", scratch)
    distinct_spans = scratch.store(
        candidates.groupBy("anchor", "label").agg(*_first_and_last_document())
    )
    has_variants = F.expr("count(*) > 1 AND min(first) != max(last)").alias(
        "has_variants"
    )
    variant_anchors = scratch.store(
        distinct_spans.groupBy("anchor").agg(has_variants).filter("has_variants")
    )
    classified = distinct_spans.join(variant_anchors, "anchor", "left").selectExpr(
        "label",
        "first",
        "first != last AS is_shared",
        "has_variants IS TRUE AS has_variants",
    )
    classified = scratch.store(classified.filter("is_shared OR has_variants"))
    return candidates.join(classified, "label").selectExpr(
        "document",
        "start",
        "end",
        "document != first AS is_copy",
        "is_shared",
        "has_variants",
    )


def _find_exact_duplicate_spans(
    keyed_docs: DataFrame, min_words: int, anchor_words: int, scratch: ScratchDir
) -> DataFrame:
    """Return spans covering exactly the windows found in another document, with ``is_copy``."""
    spans_by_doc = keyed_docs.mapInArrow(
        partial(
            _extract_anchored_spans, min_words=min_words, anchor_words=anchor_words
        ),
        f"document {DOCUMENT_KEY_TYPE}, "
        "stretches array<struct<start: int, end: int, anchor: long, label: long>>",
    )
    with ScratchDir(scratch.spark) as search_scratch:
        spans = search_scratch.store(spans_by_doc).select(
            "document", F.inline("stretches")
        )
        spans = scratch.store(_classify_anchored_spans(spans, search_scratch))
    full_matches = spans.filter("is_shared")
    full_matches = full_matches.selectExpr(
        "document", "struct(start, end) AS span", "is_copy"
    )

    unresolved = spans.filter("has_variants AND NOT is_copy").groupBy("document")
    unresolved = unresolved.agg(
        F.expr("collect_set(struct(start, end, is_shared)) AS stretches")
    )
    unresolved = scratch.store(unresolved)
    texts = prefilter_by_keys(keyed_docs, unresolved.select("document")).join(
        unresolved, "document"
    )
    windows = texts.mapInArrow(
        partial(_hash_windows, min_words=min_words),
        f"document {DOCUMENT_KEY_TYPE}, start int, end int, label long, is_shared boolean",
    )
    return full_matches.union(
        _find_cross_document_duplicates(
            scratch.store(windows), F.col("is_shared"), scratch
        )
    )


def _merge_spans(spans: Column) -> Column:
    """Merge overlapping spans into a sorted array of disjoint spans.

    Starts and ends are sorted independently; a gap exists wherever a start exceeds the previous end.
    """

    def merge(starts: Column, ends: Column) -> Column:
        merged_starts = F.filter(
            starts, lambda start, i: (i == 0) | (start > F.get(ends, i - 1))
        )
        merged_ends = F.filter(
            ends, lambda end, i: F.coalesce(end < F.get(starts, i + 1), F.lit(True))
        )
        return F.arrays_zip(merged_starts, merged_ends).cast(_SPANS_TYPE)

    ends = F.sort_array(spans["end"])
    return let(
        F.sort_array(spans["start"]), lambda starts: let(ends, partial(merge, starts))
    )


def _remove_spans(text: Column, spans: Column) -> Column:
    """Remove the given byte spans from ``text``. The spans must be sorted and disjoint."""

    def concat_remaining(text_bytes: Column) -> Column:
        def slice_text(start: Column, end: Column) -> Column:
            return text_bytes.substr(start + 1, end - start).cast("string")

        starts = F.array_prepend(spans["end"], 0)
        ends = F.array_append(spans["start"], F.length(text_bytes))
        return F.concat_ws("", F.zip_with(starts, ends, slice_text))

    return F.when(
        F.size(spans) > 0, let(text.cast("binary"), concat_remaining)
    ).otherwise(text)


def find_repeated_passages(
    docs: DataFrame,
    rule: SimilarityConfig = PARAGRAPH_SIMILARITY,
    anchor_words: int = ANCHOR_WORDS,
) -> DataFrame:
    """Return ``repeated`` and ``removed`` spans for each ``document`` key with a shared passage."""
    if not 1 <= anchor_words <= rule.min_words:
        raise ValueError(
            "An anchor must have between one word and the words of a passage."
        )
    keyed_docs = docs.select(document_key().alias("document"), "text")
    paragraphs = keyed_docs.mapInArrow(
        partial(_extract_paragraphs, min_words=rule.min_words),
        f"document {DOCUMENT_KEY_TYPE}, start int, end int, text string",
    )
    # Clustering needs no byte ranges, so split natively to avoid a second Python worker.
    lines = docs.select(F.explode_outer(F.split("text", "\n")).alias("text"))
    long_lines = lines.filter(F.octet_length("text") >= 2 * rule.min_words - 1)
    with ScratchDir(docs.sparkSession) as scratch:
        with ScratchDir(docs.sparkSession) as search_scratch:
            clusters = scratch.store(
                cluster_similar_texts(long_lines, rule, search_scratch)
            )
        occurrences = paragraphs.withColumn("fingerprint", fingerprint("text")).drop(
            "text"
        )
        occurrences = occurrences.join(clusters, "fingerprint").select(
            "document", "start", "end", "label"
        )
        fuzzy_matches = _find_cross_document_duplicates(
            scratch.store(occurrences), F.lit(False), scratch
        )
        exact_matches = _find_exact_duplicate_spans(
            keyed_docs, rule.min_words, anchor_words, scratch
        )
        spans = (
            fuzzy_matches.union(exact_matches)
            .groupBy("document")
            .agg(
                _merge_spans(F.collect_set("span")).alias("repeated"),
                _merge_spans(
                    F.collect_set(F.when(F.col("is_copy"), F.col("span")))
                ).alias("removed"),
            )
        )
        return stored(spans)


def remove_repeated_passages(
    docs: DataFrame,
    rule: SimilarityConfig = PARAGRAPH_SIMILARITY,
    anchor_words: int = ANCHOR_WORDS,
) -> DataFrame:
    """Remove passages from ``text`` that appear in an earlier document, keeping every row.

    Adds or replaces two columns of byte spans into the original UTF-8 text: ``repeated`` (all
    content shared with another document) and ``removed`` (the subset that was deleted).

    - A paragraph of at least ``rule.min_words`` words is removed if an earlier document has a
      paragraph in the same cluster.
    - An exact duplicate passage of at least that length is removed at any position, from its first
      word to its last; shorter ones are kept. Matching uses 64-bit hashes and ignores ASCII case
      and whitespace differences. ``anchor_words`` affects performance only, not the result.

    Documents are ordered by ``doc_id``, nulls last, with a text hash as the tiebreaker. Passages
    repeated only within one document are kept. Duplicate rows count as one document and get the
    same result. Null and short texts are returned unchanged, with empty span arrays.
    """
    with_spans = with_lookup(
        docs, document_key(), find_repeated_passages(docs, rule, anchor_words)
    )
    empty_spans = F.array().cast(_SPANS_TYPE)
    with_spans = with_spans.withColumns(
        {name: F.coalesce(name, empty_spans) for name in ("repeated", "removed")}
    )
    return with_spans.withColumn("text", _remove_spans(F.col("text"), F.col("removed")))
