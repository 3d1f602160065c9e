"""Cluster near-duplicate texts as connected components of a Jaccard similarity graph.

Texts that share a MinHash band fall into the same LSH *bucket* and are candidates. A candidate pair
is filtered by odd sketch distance and then verified on the full shingle sets. Candidate pairs are
never materialised, since connected components do not need every edge:

1. Exact duplicates are collapsed into one *node*.
2. Every node is compared with the pivot (smallest node id) of each of its buckets. This connects a
   group of near duplicates of any size in linear time.
3. A bucket that is still oversized mostly holds texts that only share a passage. Texts whose
   shingle overlap is provably too small to reach the threshold are pruned from it.
4. Where a bucket still spans several components, all its cross-component pairs are compared.

Both comparisons run on *tiles*, each a pair of bounded-size blocks, so a large bucket is spread
over many tasks. Full texts are joined only to tile members that pass the sketch filter.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from mailclock.llm.columns import fingerprint
from mailclock.llm.components import connected_components
from mailclock.llm.minhash import (
    SimilarityConfig,
    band_keys,
    minhash_signatures,
    odd_sketches,
    shingle_sets,
    hamming_distances,
)
from mailclock.llm.tables import broadcast_if_small
from mailclock.llm.words import (
    TokenizedTexts,
    lengths_to_offsets,
    flatten_bytes,
    to_binary_array,
    ranges,
    split_batches,
)
from mailclock.operators.joins import prefilter_by_keys
from mailclock.sources.scratch import ScratchDir

# Node weight is shingle count plus a fixed overhead, which bounds a block's bytes and node count.
BLOCK_WEIGHT = 500_000
NODE_WEIGHT = 250

_TILE = "tile struct<origin: long, row: long, col: long>"


def _sign(
    batches: Iterable[pa.RecordBatch], rule: SimilarityConfig
) -> Iterator[pa.RecordBatch]:
    n_bands, rows_per_band = rule.banding()
    for batch in split_batches(batches):
        words = TokenizedTexts(batch["text"])
        shingles, offsets = shingle_sets(words, rule.shingle_words)
        sizes = np.diff(offsets)
        is_eligible = words.counts >= rule.min_words
        signatures = minhash_signatures(
            shingles[np.repeat(is_eligible, sizes)], sizes[is_eligible], rule.samples
        )
        keys = band_keys(signatures, n_bands, rows_per_band)
        sketches = odd_sketches(signatures)
        row_offsets = np.arange(len(signatures) + 1)
        yield pa.record_batch(
            {
                "fingerprint": batch["fingerprint"].filter(is_eligible),
                "n_shingles": sizes[is_eligible],
                "bands": pa.ListArray.from_arrays(row_offsets * n_bands, keys.ravel()),
                "sketch": to_binary_array(
                    sketches.ravel(), row_offsets * sketches.shape[1]
                ),
            }
        )


class _TileBatch:
    """Flattened members of a batch of tiles, with each tile's row block before its column block."""

    def __init__(self, batch: pa.RecordBatch, max_distance: int):
        self.members = batch["members"].flatten()
        self.bounds = lengths_to_offsets(batch["members"].value_lengths().to_numpy())
        self.labels = self.members.field("label").to_numpy().copy()
        self._sides = self.members.field("side").to_numpy()
        sketch_bytes, _ = flatten_bytes(self.members.field("sketch"))
        self._sketches = sketch_bytes.view(np.uint64).reshape(len(self.members), -1)
        self._diagonal = np.equal(
            batch["tile"].field("row"), batch["tile"].field("col")
        )
        self._max_distance = max_distance

    def close_pairs(self, tile: int) -> Iterator[tuple[int, np.ndarray]]:
        """Yield each member with its sketch neighbours that currently have a different label."""
        start, end = self.bounds[tile : tile + 2]
        col_start = start + np.searchsorted(self._sides[start:end], 1)
        for member in range(start, col_start):
            scan_start = member + 1 if self._diagonal[tile] else col_start
            others = scan_start + np.flatnonzero(
                self.labels[scan_start:end] != self.labels[member]
            )
            distances = hamming_distances(
                self._sketches[others], self._sketches[member]
            )
            if len(neighbours := others[distances <= self._max_distance]):
                yield member, neighbours


def _filter_candidates(
    batches: Iterable[pa.RecordBatch], max_distance: int
) -> Iterator[pa.RecordBatch]:
    """Keep the members that have at least one sketch neighbour in their tile."""
    for batch in batches:
        tiles = _TileBatch(batch, max_distance)
        has_neighbour = np.zeros(len(tiles.members), bool)
        for tile in range(batch.num_rows):
            for member, neighbours in tiles.close_pairs(tile):
                has_neighbour[member] = has_neighbour[neighbours] = True
        tile_indices = np.repeat(np.arange(batch.num_rows), np.diff(tiles.bounds))
        columns = {
            name: tiles.members.field(name) for name in ("side", "node", "label")
        }
        yield pa.record_batch(
            {"tile": batch["tile"].take(tile_indices), **columns}
        ).filter(has_neighbour)


def _verify_candidates(
    batches: Iterable[pa.RecordBatch], rule: SimilarityConfig, max_distance: int
) -> Iterator[pa.RecordBatch]:
    """Yield a spanning forest of each tile as label edges, verified by exact Jaccard similarity."""
    for batch in batches:
        tiles, edges = _TileBatch(batch, max_distance), []
        texts = tiles.members.field("text")
        for tile, (start, end) in enumerate(pairwise(tiles.bounds.tolist())):
            shingles, offsets = shingle_sets(
                TokenizedTexts(texts[start:end]), rule.shingle_words
            )
            unique_shingles, codes = np.unique(shingles, return_inverse=True)
            sizes, labels = np.diff(offsets), tiles.labels[start:end]
            for member, neighbours in tiles.close_pairs(tile):
                member, neighbours = member - start, neighbours - start
                in_member = np.zeros(len(unique_shingles), bool)
                in_member[codes[offsets[member] : offsets[member + 1]]] = True
                is_shared = in_member[
                    codes[ranges(offsets[neighbours], sizes[neighbours])]
                ]
                intersection = np.add.reduceat(
                    is_shared,
                    lengths_to_offsets(sizes[neighbours])[:-1],
                    dtype=np.int64,
                )
                union = sizes[member] + sizes[neighbours] - intersection
                matched_labels = np.unique(
                    labels[neighbours[100 * intersection >= rule.percent * union]]
                )
                edges += [(labels[member], label) for label in matched_labels]
                labels[np.isin(labels, matched_labels)] = labels[member]
        yield pa.record_batch(
            list(np.array(edges, np.int64).reshape(-1, 2).T), ["node", "label"]
        )


def _find_similar_pairs(
    tile_members: DataFrame, candidates: DataFrame, rule: SimilarityConfig
) -> DataFrame:
    """Compare the nodes within each tile and return the verified similarity edges."""

    def group_by_tile(members: DataFrame, *columns: str) -> DataFrame:
        enriched = members.join(candidates.select("node", *columns), "node")
        member = F.struct("side", "node", "label", *columns)
        return enriched.groupBy("tile").agg(
            F.sort_array(F.collect_list(member)).alias("members")
        )

    max_distance = rule.max_distance()
    sketch_matches = group_by_tile(tile_members, "sketch").mapInArrow(
        partial(_filter_candidates, max_distance=max_distance),
        f"{_TILE}, side int, node long, label long",
    )
    return group_by_tile(sketch_matches, "sketch", "text").mapInArrow(
        partial(_verify_candidates, rule=rule, max_distance=max_distance),
        "node long, label long",
    )


def _tile_key(origin_column: str, row: Column, col: Column) -> Column:
    return F.struct(
        F.col(origin_column).alias("origin"), row.alias("row"), col.alias("col")
    ).alias("tile")


def _block_index(n_blocks: Column) -> Column:
    return F.pmod(F.xxhash64("node"), n_blocks)


def _non_pivot_members(nodes: DataFrame, scratch: ScratchDir) -> DataFrame:
    """Return non-pivot bucket members with their ``pivot`` and its block count, ``n_blocks``."""
    weight = (F.col("n_shingles") + NODE_WEIGHT).alias("weight")
    banded = nodes.select(F.explode("bands").alias("bucket"), "node", weight)
    # Most buckets are singletons. Detect them from the keys alone to avoid shuffling them again.
    shared_buckets = scratch.store(
        banded.groupBy("bucket").count().filter("count > 1").select("bucket")
    )
    members = scratch.store(prefilter_by_keys(banded, shared_buckets))
    buckets = members.groupBy("bucket").agg(
        F.min("node").alias("pivot"),
        F.sum("weight").alias("weight"),
        F.count("*").alias("count"),
    )
    # A node is the pivot of at most one bucket per band.
    n_blocks = F.ceil(F.sum("weight").over(Window.partitionBy("pivot")) / BLOCK_WEIGHT)
    pivots = buckets.filter("count > 1").select(
        "bucket", "pivot", n_blocks.alias("n_blocks")
    )
    return scratch.store(
        members.join(scratch.store(pivots), "bucket").filter("node != pivot")
    )


def _build_star_tiles(non_pivots: DataFrame) -> DataFrame:
    """Build tiles that pair each pivot with each block of its buckets' other members."""
    tile = _tile_key("pivot", F.lit(-1).cast("long"), _block_index(F.col("n_blocks")))
    sides = F.expr("stack(2, 0, pivot, 1, node) AS (side, node)")
    return non_pivots.select(tile, sides).distinct().withColumn("label", F.col("node"))


def _multi_component_buckets(members: DataFrame) -> DataFrame:
    """Return the buckets that span several components.

    ``main`` is the label of the largest component by weight, ``n_main`` is its block count, and
    ``n_rest`` is the block count of the other components combined.
    """
    component_weights = members.groupBy("bucket", "label").agg(
        F.sum("weight").alias("weight")
    )
    buckets = component_weights.groupBy("bucket").agg(
        F.max_by("label", "weight").alias("main"),
        F.ceil(F.max("weight") / BLOCK_WEIGHT).alias("n_main"),
        F.ceil((F.sum("weight") - F.max("weight")) / BLOCK_WEIGHT).alias("n_rest"),
    )
    return buckets.filter("n_rest > 0")


def _extract_shingles(
    batches: Iterable[pa.RecordBatch], width: int
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches):
        shingles, offsets = shingle_sets(TokenizedTexts(batch["text"]), width)
        shingle_lists = pa.ListArray.from_arrays(offsets, shingles.view(np.int64))
        yield pa.record_batch(
            {"node": batch["node"], "label": batch["label"], "shingles": shingle_lists}
        )


def _filter_by_shingle_overlap(
    members: DataFrame,
    candidates: DataFrame,
    rule: SimilarityConfig,
    scratch: ScratchDir,
) -> DataFrame:
    """Keep members whose shingle overlap with all other components combined meets the threshold."""
    texts = members.select("node", "label").distinct().join(candidates, "node")
    shingle_lists = texts.select("node", "label", "text").mapInArrow(
        partial(_extract_shingles, width=rule.shingle_words),
        "node long, label long, shingles array<long>",
    )
    shingles = shingle_lists.selectExpr(
        "node", "label", "size(shingles) n", "explode(shingles) shingle"
    )
    shingle_flags = shingles.groupBy("shingle").agg(
        (F.min("label") != F.max("label")).alias("several")
    )
    shared_shingles = scratch.store(shingle_flags.filter("several").select("shingle"))
    overlap_counts = (
        shingles.join(broadcast_if_small(shared_shingles), "shingle")
        .groupBy("node", "n")
        .count()
    )
    eligible_nodes = scratch.store(
        overlap_counts.filter(f"100 * count >= {rule.percent}L * n").select("node")
    )
    return members.join(eligible_nodes, "node", "left_semi").select(members.columns)


def _build_cross_component_tiles(members: DataFrame, buckets: DataFrame) -> DataFrame:
    """Build tiles covering all pairs in each bucket, except those within its largest component."""
    bucket_members = members.join(buckets, "bucket")
    is_main = F.col("label") == F.col("main")
    n_main = F.col("n_main")
    n_rest = F.col("n_rest")
    block = F.when(is_main, n_rest + _block_index(n_main)).otherwise(
        _block_index(n_rest)
    )
    n_opposite = F.when(is_main, n_rest).otherwise(n_rest + n_main)
    replicated = bucket_members.withColumn(
        "opposite", F.explode(F.sequence(F.lit(0), n_opposite - 1))
    )
    tile = _tile_key(
        "bucket", F.least(block, "opposite"), F.greatest(block, "opposite")
    )
    return replicated.select(
        tile, (block > F.col("opposite")).cast("int").alias("side"), "node", "label"
    )


def cluster_similar_texts(
    texts: DataFrame, rule: SimilarityConfig, scratch: ScratchDir
) -> DataFrame:
    """Return ``fingerprint``, ``n_shingles`` and ``label`` per distinct ``text`` with enough words.

    Texts share a label if they are in the same connected component. Label values are arbitrary.
    ``texts`` is read twice and must be deterministic.
    """
    fingerprinted = texts.select(fingerprint("text").alias("fingerprint"), "text")
    signatures = fingerprinted.mapInArrow(
        partial(_sign, rule=rule),
        "fingerprint binary, n_shingles long, bands array<long>, sketch binary",
    )
    deduplicated = signatures.dropDuplicates(["fingerprint"])
    nodes = scratch.store(
        deduplicated.withColumn("node", F.monotonically_increasing_id())
    )

    non_pivots = _non_pivot_members(nodes, scratch)
    star_tiles = scratch.store(_build_star_tiles(non_pivots))
    candidate_nodes = scratch.store(
        nodes.drop("bands").join(star_tiles, "node", "left_semi")
    )
    candidate_texts = prefilter_by_keys(
        fingerprinted, candidate_nodes.select("fingerprint")
    )
    candidates = candidate_texts.dropDuplicates(["fingerprint"]).join(
        candidate_nodes, "fingerprint"
    )
    candidates = scratch.store(candidates)

    def with_labels(df: DataFrame, labels: DataFrame) -> DataFrame:
        return df.join(labels, "node", "left").withColumn(
            "label", F.coalesce("label", "node")
        )

    labels = connected_components(
        _find_similar_pairs(star_tiles, candidates, rule), scratch
    )
    members = scratch.store(
        with_labels(non_pivots.select("bucket", "node", "weight"), labels)
    )
    buckets = scratch.store(_multi_component_buckets(members))
    # A bucket's tile count is quadratic in its block count, so prune oversized buckets first.
    if not (oversized := buckets.filter("n_rest > 1")).isEmpty():
        to_prune, to_keep = (
            members.join(oversized, "bucket", how) for how in ("semi", "anti")
        )
        members = scratch.store(
            to_keep.union(
                _filter_by_shingle_overlap(to_prune, candidates, rule, scratch)
            )
        )
        buckets = scratch.store(_multi_component_buckets(members))
    cross_edges = scratch.store(
        _find_similar_pairs(
            _build_cross_component_tiles(members, buckets), candidates, rule
        )
    )
    if not cross_edges.isEmpty():
        labels = connected_components(labels.union(cross_edges), scratch)
    return with_labels(nodes, labels).select("fingerprint", "n_shingles", "label")
