"""Partition documents into shards of nearly equal byte size, co-locating linked documents.

Implements balanced label propagation (Ugander and Backstrom, 2013). Linked documents are first
spread evenly across shards. In each round, a document proposes a move to the shard containing most
of its neighbors. Moves between each pair of shards are accepted in order of gain per byte, up to a
quota that keeps every shard within capacity. Unlinked documents do not affect the edge cut, so
they fill the remaining capacity.

Only aggregates per shard pair are collected to the driver, and no Python runs on the executors.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mailclock.functions.draws import seeded_hash, uniform
from mailclock.llm.columns import fingerprint, unique_column_name
from mailclock.llm.tables import create_literal_table, with_lookup
from mailclock.operators.ordering import with_running_total
from mailclock.sources.scratch import ScratchDir, stored

# Capped because a quota is tracked for every pair of shards.
MAX_SHARDS = 1024


def text_size(text: Column | str = "text") -> Column:
    """Return a text's size in a shard: its UTF-8 byte length (0 if null) plus a terminator."""
    return F.coalesce(F.octet_length(text), F.lit(0)).cast("long") + 1


def _build_edges(
    nodes: DataFrame, links: DataFrame | None, scratch: ScratchDir
) -> DataFrame:
    """Build a symmetric edge list. Rows with identical content form a star around one hub row."""
    representative = F.min_by("node", F.struct("draw", "node"))
    content_groups = nodes.groupBy("content").agg(
        representative.alias("other"), F.count("*").alias("n_rows")
    )
    hubs = scratch.store(content_groups.filter("n_rows > 1"))
    edges = nodes.join(hubs, "content").select("node", "other")
    if links is not None:
        node_lookup = scratch.store(
            nodes.groupBy("doc_id").agg(representative.alias("node"))
        )
        src_resolved = links.select("src", "dst").join(
            node_lookup.toDF("src", "node"), "src"
        )
        edges = edges.union(
            src_resolved.join(node_lookup.toDF("dst", "other"), "dst").select(
                "node", "other"
            )
        )
    symmetric_edges = edges.filter("node != other").selectExpr(
        "stack(2, node, other, other, node)"
    )
    return scratch.store(symmetric_edges.toDF("node", "other").distinct())


def _fill_shards(
    nodes: DataFrame, capacities: np.ndarray, scratch: ScratchDir
) -> DataFrame:
    """Add a ``shard`` column by filling shards sequentially up to their byte ``capacities``.

    Each node is assigned to the shard that contains the midpoint of its byte range.
    """
    with_offsets = with_running_total(
        nodes, "before", F.col("size"), ["draw", "node"], scratch
    )
    boundaries = F.lit(np.cumsum(capacities)[:-1].tolist()).cast("array<double>")
    midpoint = F.col("before") + F.col("size") / 2
    shard = F.size(F.filter(boundaries, lambda boundary: boundary <= midpoint))
    return with_offsets.withColumn("shard", shard).drop("before")


def _allocate_balanced_capacity(loads: np.ndarray, extra_bytes: float) -> np.ndarray:
    """Allocate ``extra_bytes`` by water-filling, so the least-loaded shards reach an equal load."""
    levels = (np.cumsum(np.sort(loads)) + extra_bytes) / np.arange(1, len(loads) + 1)
    return np.maximum(levels.min() - loads, 0)


def _sum_bytes_by_shard(
    df: DataFrame, n_shards: int, *shard_columns: str
) -> np.ndarray:
    totals = np.zeros([n_shards] * len(shard_columns))
    for *shards, size in df.groupBy(*shard_columns).sum("size").collect():
        totals[tuple(shards)] = size
    return totals


def _propose_moves(
    assignments: DataFrame, edges: DataFrame, round_idx: int
) -> DataFrame:
    """Return the nodes that would reduce the edge cut by ``gain`` by moving to shard ``target``."""
    neighbors = edges.join(
        assignments.selectExpr("node AS other", "shard AS target"), "other"
    )
    candidate = F.struct(
        "count", F.xxhash64("target", F.lit(round_idx)).alias("tie"), "target"
    )
    # The collected list is bounded: at most one candidate per shard, regardless of node degree.
    candidates = neighbors.groupBy("node", "target").count().groupBy("node")
    candidates = candidates.agg(
        F.collect_list(candidate).alias("options"), F.sum("count").alias("degree")
    )
    best_candidate = F.array_max("options")
    n_local_neighbors = F.get(
        F.filter("options", lambda x: x["target"] == F.col("shard")), 0
    )["count"]
    # Random priority weighted by degree, so higher-degree nodes are more likely to move first.
    priority = F.log(uniform(f"shard/{round_idx}", "draw")) / F.col("degree")
    return (
        assignments.join(candidates, "node")
        .select(
            *assignments.columns,
            best_candidate["target"].alias("target"),
            (best_candidate["count"] - F.coalesce(n_local_neighbors, F.lit(0))).alias(
                "gain"
            ),
            F.struct(priority.alias("chance"), "node").alias("priority"),
        )
        .filter("gain > 0")
    )


def _drop_conflicting_moves(moves: DataFrame, edges: DataFrame) -> DataFrame:
    """Drop moves outranked by a neighbor's move, so adjacent nodes cannot swap shards forever."""
    neighbor_moves = edges.join(moves.selectExpr("node AS other", "priority"), "other")
    max_neighbor_priority = neighbor_moves.groupBy("node").agg(
        F.max("priority").alias("rival")
    )
    return moves.join(max_neighbor_priority, "node", "left").filter(
        "rival IS NULL OR rival < priority"
    )


def _accept_moves(
    moves: DataFrame,
    loads: np.ndarray,
    capacity: float,
    tolerance: float,
    scratch: ScratchDir,
) -> tuple[DataFrame, np.ndarray]:
    """Return the moves that fit within capacity and a source-by-target matrix of bytes moved."""
    n_shards = len(loads)
    requested_bytes = _sum_bytes_by_shard(moves, n_shards, "shard", "target")
    # Moves in opposite directions cancel out. The remainder shares the target's free capacity.
    swap_bytes = np.minimum(requested_bytes, requested_bytes.T)
    demand = (requested_bytes - swap_bytes).sum(axis=0)
    free_capacity = np.maximum(capacity - loads, 0)
    if (demand <= free_capacity).all():
        return moves, requested_bytes
    quotas = swap_bytes + (requested_bytes - swap_bytes) * np.minimum(
        free_capacity / np.maximum(demand, 1), 1
    )

    pair_cols = ["shard", "target"]
    sort_keys = [-F.col("gain") / F.col("size"), "draw", "node"]
    ranked_moves = with_running_total(
        moves, "ahead", F.col("size"), sort_keys, scratch, by=pair_cols
    )
    ranked_moves = scratch.store(ranked_moves)
    while True:
        active_pairs = np.argwhere(quotas).tolist()
        quota_rows = (
            {"shard": i, "target": j, "quota": quotas[i, j]} for i, j in active_pairs
        )
        quota_df = create_literal_table(
            scratch.spark, quota_rows, "shard int, target int, quota double"
        )
        accepted = ranked_moves.join(F.broadcast(quota_df), pair_cols).filter(
            "ahead + size <= quota"
        )
        moved_bytes = _sum_bytes_by_shard(accepted, n_shards, *pair_cols)
        inflow = moved_bytes.sum(axis=0)
        # Whole documents rarely fill a quota exactly, so a swap may free fewer bytes than it adds.
        excess = (
            inflow
            - moved_bytes.sum(axis=1)
            - np.maximum(capacity + tolerance - loads, 0)
        )
        if (excess <= 0).all():
            return accepted, moved_bytes
        quotas = moved_bytes - np.ceil(
            moved_bytes * np.maximum(excess, 0) / np.maximum(inflow, 1)
        )


def _place(
    nodes: DataFrame, edges: DataFrame, n_shards: int, rounds: int, scratch: ScratchDir
) -> DataFrame:
    """Assign each node a ``shard`` using balanced label propagation."""
    linked_nodes = edges.select("node").distinct().withColumn("linked", F.lit(True))
    nodes = scratch.store(
        nodes.join(linked_nodes, "node", "left").fillna({"linked": False})
    )
    size_stats = nodes.selectExpr(
        "sum(size)", "sum(size) FILTER (WHERE linked)", "max(size)"
    ).first()
    total_bytes, linked_bytes, max_size = (value or 0 for value in size_stats)

    initial_capacities = np.full(n_shards, linked_bytes / n_shards)
    assignments = scratch.store(
        _fill_shards(nodes.filter("linked"), initial_capacities, scratch)
    )
    loads = _sum_bytes_by_shard(assignments, n_shards, "shard")
    for round_idx in range(rounds):
        moves = scratch.store(_propose_moves(assignments, edges, round_idx))
        if moves.isEmpty():
            break
        moves = scratch.store(_drop_conflicting_moves(moves, edges))
        accepted, moved_bytes = _accept_moves(
            moves, loads, total_bytes / n_shards, max_size / 2, scratch
        )
        if not moved_bytes.any():
            break
        loads += moved_bytes.sum(axis=0) - moved_bytes.sum(axis=1)
        updated = assignments.join(accepted.select("node", "target"), "node", "left")
        updated = updated.withColumn("shard", F.coalesce("target", "shard")).drop(
            "target"
        )
        assignments = scratch.store(updated)

    free_capacity = _allocate_balanced_capacity(loads, total_bytes - linked_bytes)
    return assignments.unionByName(
        _fill_shards(nodes.filter("NOT linked"), free_capacity, scratch)
    )


def shard_rows(
    df: DataFrame,
    size: Column,
    content: Column,
    n_shards: int = 8,
    links: DataFrame | None = None,
    rounds: int = 10,
) -> DataFrame:
    """Add a zero-based ``shard`` and ``slot``, a contiguous, randomized position within the shard.

    Rows with equal ``content`` are linked, as are the ``src`` and ``dst`` documents of each row in
    ``links``; links to null or unknown IDs are ignored. No shard exceeds the mean size by more than
    the largest ``size``, and a group too large for one shard is split. Each round reduces the edge
    cut.

    Every row is assigned, so duplicate rows get distinct slots. Existing ``shard`` and ``slot``
    columns are replaced. The result is independent of the input partitioning.
    """
    if not 1 <= n_shards <= MAX_SHARDS:
        raise ValueError(f"The number of shards must lie between 1 and {MAX_SHARDS}.")
    node_id_col = unique_column_name(df, "node")
    indexed_df = stored(df.withColumn(node_id_col, F.monotonically_increasing_id()))
    nodes = indexed_df.select(
        F.col(node_id_col).alias("node"),
        "doc_id",
        size.alias("size"),
        content.alias("content"),
    )
    with ScratchDir(df.sparkSession) as scratch:
        nodes = scratch.store(
            nodes.withColumn("draw", seeded_hash("shard", "doc_id", "content"))
        )
        edges = _build_edges(nodes, links, scratch)
        assignments = _place(
            nodes.select("node", "size", "draw"), edges, n_shards, rounds, scratch
        )
        random_order = [seeded_hash("slot", "draw"), "node"]
        with_slots = with_running_total(
            scratch.store(assignments),
            "slot",
            F.lit(1),
            random_order,
            scratch,
            by=["shard"],
        )
        slot_lookup = stored(with_slots.select("node", "shard", "slot"))
    # The lookup has one row per input row, so never broadcast it, however well it compresses.
    return with_lookup(indexed_df, F.col(node_id_col), slot_lookup.hint("merge")).drop(
        node_id_col
    )


def shard_documents(
    docs: DataFrame, n_shards: int = 8, links: DataFrame | None = None, rounds: int = 10
) -> DataFrame:
    """Apply :func:`shard_rows` by text size, linking identical texts. Null is treated as empty."""
    return shard_rows(docs, text_size(), fingerprint("text"), n_shards, links, rounds)
