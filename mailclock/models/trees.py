"""Histogram-based decision trees, grown from Spark aggregates for each non-empty grid cell."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
from numpy.typing import ArrayLike

# Histograms are built for this many nodes at a time, to bound memory without limiting tree size.
_NODES_PER_PASS = 1024


class Tree(NamedTuple):
    """A decision tree stored as parallel arrays indexed by node, with the root at index 0.

    A cell is routed to the child ``left`` if its bin for ``feature`` is below ``threshold``, and to
    ``left + 1`` otherwise. Leaf nodes have ``left`` set to 0.
    """

    feature: np.ndarray
    threshold: np.ndarray
    left: np.ndarray
    values: np.ndarray

    @classmethod
    def from_flat(cls, **arrays: ArrayLike) -> Tree:
        """Restore a tree from the output of :meth:`flat`."""
        return cls(*(np.asarray(arrays[name]) for name in cls._fields))

    def flat(self) -> dict[str, list]:
        """Return the tree as plain lists for serialisation."""
        return {name: array.tolist() for name, array in self._asdict().items()}

    def leaves(self) -> np.ndarray:
        """Return the indices of the leaf nodes."""
        return np.flatnonzero(self.left == 0)

    def predict(self, bins: np.ndarray) -> np.ndarray:
        """Return each cell's leaf value, given ``bins`` of shape (n_features, n_cells)."""
        node = np.zeros(bins.shape[1], int)
        active = np.arange(bins.shape[1])
        while len(active := active[self.left[node[active]] > 0]):
            parent = node[active]
            node[active] = self.left[parent] + (
                bins[self.feature[parent], active] >= self.threshold[parent]
            )
        return self.values[node]

    def reachable(self, feature: int, n_bins: int) -> np.ndarray:
        """Return an (n_leaves, n_bins) mask of the leaves each bin of ``feature`` can reach."""
        mask = np.ones((len(self.left), n_bins), bool)
        for node in np.flatnonzero(self.left):
            left = self.left[node]
            threshold = self.threshold[node]
            mask[left : left + 2] = mask[node]
            if self.feature[node] == feature:
                mask[left, threshold:] = mask[left + 1, :threshold] = False
        return mask[self.leaves()]

    def scaled(self, factor: float) -> Tree:
        """Return a copy of the tree with its values multiplied by ``factor``."""
        return self._replace(values=self.values * factor)


class TreeLimits(NamedTuple):
    """Tree growth limits. Each node samples ``features_per_node`` features, or all by default."""

    max_leaves: int | None = None
    min_leaf_rows: int = 1
    min_split_rows: int = 2
    features_per_node: int | None = None


def _split_gains(
    node: np.ndarray, bins: np.ndarray, cell_stats: np.ndarray, limits: TreeLimits
) -> np.ndarray:
    """Return the gain from splitting after each bin, by node and feature; -1 for invalid splits."""
    shape = (node.max() + 1, len(bins), bins.max() + 1)
    flat_idx = (
        (node * shape[1] + np.arange(shape[1])[:, None]) * shape[2] + bins
    ).ravel()
    histograms = [
        np.bincount(flat_idx, np.tile(stat, len(bins)), np.prod(shape))
        for stat in cell_stats
    ]
    left_stats = np.reshape(histograms, (3, *shape)).cumsum(axis=-1)
    n_rows, weight, target_sum = np.stack(
        [left_stats, left_stats[..., -1:] - left_stats], axis=1
    )
    is_valid = (
        (n_rows.min(axis=0) >= limits.min_leaf_rows)
        & (n_rows.sum(axis=0) >= limits.min_split_rows)
        & (weight.min(axis=0) > 0)
    )
    weight = np.where(is_valid, weight, 1.0)
    left_mean, right_mean = target_sum / weight
    gains = weight.prod(axis=0) / weight.sum(axis=0) * (left_mean - right_mean) ** 2
    return np.where(is_valid, gains, -1.0)


def _sample_features(
    node: np.ndarray, bins: np.ndarray, n_features: int, rng: np.random.Generator
) -> np.ndarray:
    """Sample feature indices, one column per node. Features constant in a node are drawn last."""
    ref_cell = np.zeros(node.max() + 1, int)
    ref_cell[node] = np.arange(len(node))
    is_constant = np.array(
        [np.bincount(node, row != row[ref_cell][node]) == 0 for row in bins]
    )
    return (rng.random(is_constant.shape) + is_constant).argsort(axis=0)[:n_features]


def grow_tree(
    bins: np.ndarray,
    cell_stats: np.ndarray,
    limits: TreeLimits,
    seed: Sequence[int] = (0,),
) -> Tree:
    """Grow a weighted least-squares tree level-wise, preferring higher gains at the leaf limit.

    ``bins`` has shape (n_features, n_cells). ``cell_stats`` has shape (3, n_cells) and holds each
    cell's row count, total weight and weighted target sum. A leaf predicts its weighted mean
    target. For a binary target, the splits match those of the Gini criterion.
    """
    rng = np.random.default_rng(seed)
    n_cells = bins.shape[1]
    max_nodes = 2 * (limits.max_leaves or max(n_cells, 1)) - 1
    feature, threshold, left = np.zeros((3, max_nodes), np.int32)
    leaf, n_visited, n_nodes = np.zeros(n_cells, int), 0, 1

    while n_cells and n_visited < n_nodes < max_nodes:
        start = n_visited
        n_visited = min(n_nodes, n_visited + _NODES_PER_PASS)
        cells = np.flatnonzero((leaf >= start) & (leaf < n_visited))
        node = leaf[cells] - start
        batch_bins = bins.take(cells, axis=1)
        candidates = np.indices((len(bins), n_visited - start))[0]
        if limits.features_per_node:
            candidates = _sample_features(
                node, batch_bins, limits.features_per_node, rng
            )
            batch_bins = np.take_along_axis(
                batch_bins, candidates.take(node, axis=1), axis=0
            )
        gains = _split_gains(node, batch_bins, cell_stats.take(cells, axis=1), limits)

        flat_gains = gains.reshape(len(gains), -1)
        max_splits = (max_nodes - n_nodes) // 2
        best_gain = flat_gains.max(axis=1)
        to_split = np.argsort(-best_gain, kind="stable")[
            : min(max_splits, np.count_nonzero(best_gain > 0))
        ]
        candidate_idx, split_bin = np.divmod(
            flat_gains[to_split].argmax(axis=1), gains.shape[2]
        )
        feature[start + to_split], threshold[start + to_split] = (
            candidates[candidate_idx, to_split],
            split_bin + 1,
        )
        left[start + to_split] = n_nodes + 2 * np.arange(len(to_split))
        n_nodes += 2 * len(to_split)

        cells = cells[left[leaf[cells]] > 0]
        parent = leaf[cells]
        leaf[cells] = left[parent] + (bins[feature[parent], cells] >= threshold[parent])

    _, weight, target_sum = (np.bincount(leaf, stat, n_nodes) for stat in cell_stats)
    values = target_sum / np.where(weight > 0, weight, np.inf)
    return Tree(feature[:n_nodes], threshold[:n_nodes], left[:n_nodes], values)
