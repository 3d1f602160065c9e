"""An additive ensemble of small trees, scored in the JVM without a shuffle, so it can be streamed.

Each feature bin has a bitmask of the leaves it can reach under a tree's thresholds. ANDing the
masks across features leaves one bit set per tree, which is the row's leaf (Lucchese et al., 2015).
"""

from __future__ import annotations

import operator
from dataclasses import dataclass, field
from functools import reduce
from typing import Any, Self

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mailclock.models.grid import FeatureGrid
from mailclock.models.stages import FittedModel
from mailclock.models.trees import Tree

_LEAVES_PER_MASK = 63


def _array_sql(values: np.ndarray, data_type: str) -> str:
    """Build SQL for a constant array. Spark plans one string much faster than many literals."""
    values_csv = ",".join(map(str, values.tolist()))
    return f"CAST(split('{values_csv}', ',') AS ARRAY<{data_type}>)"


def _tree_sql(tree: Tree, grid: FeatureGrid, cell_col: str) -> str:
    """Build the SQL expression for a tree's prediction.

    An all-zero mask gives the out-of-bounds index 64, so its lookup returns null.
    """
    leaf_values = tree.values[tree.leaves()]
    bin_exprs = grid.bins_sql(cell_col)
    reachable = [
        tree.reachable(feature, n_bins) for feature, n_bins in enumerate(grid.shape)
    ]
    lookups = []
    for start in range(0, len(leaf_values), _LEAVES_PER_MASK):
        chunk = slice(start, start + _LEAVES_PER_MASK)
        masks = [
            (1 << np.arange(len(leaf_values[chunk]))) @ leaves[chunk]
            for leaves in reachable
        ]
        mask = " & ".join(
            f"get({_array_sql(m, 'BIGINT')}, {b})" for m, b in zip(masks, bin_exprs)
        )
        lookups.append(
            f"get({_array_sql(leaf_values[chunk], 'DOUBLE')}, bit_count(({mask}) - 1))"
        )
    return f"coalesce({', '.join(lookups)})"


@dataclass(eq=False)
class TreeEnsembleModel(FittedModel):
    """Adds ``prediction``: ``base`` plus the sum of the trees, or null for non-finite features.

    ``settings`` records the hyperparameters used to fit the trees.
    """

    grid: FeatureGrid = field(repr=False)
    trees: list[Tree] = field(repr=False)
    base: float = 0.0
    settings: dict[str, Any] = field(default_factory=dict)

    def terms(self, cell_col: str = "cell") -> list[Column]:
        """Return the base score and each tree's contribution for a column of grid cell IDs."""
        base = F.when(F.col(cell_col).isNotNull(), float(self.base))
        return [
            base,
            *(F.expr(_tree_sql(tree, self.grid, cell_col)) for tree in self.trees),
        ]

    def prediction(self, cell_col: str = "cell") -> Column:
        """Return the prediction column, the sum of :meth:`terms`."""
        return reduce(operator.add, self.terms(cell_col))

    def predict_cells(self, cells: np.ndarray) -> np.ndarray:
        """Score an array of grid cell IDs. This is the NumPy equivalent of :meth:`prediction`."""
        bins = np.array(np.unravel_index(cells, self.grid.shape))
        base = np.full(len(cells), self.base, float)
        return sum((tree.predict(bins) for tree in self.trees), base)

    def to_state(self) -> dict[str, Any]:
        trees = [tree.flat() for tree in self.trees]
        return dict(
            edges=self.grid.edges, trees=trees, base=self.base, settings=self.settings
        )

    @classmethod
    def from_state(cls, state: dict[str, Any]) -> Self:
        trees = [Tree.from_flat(**tree) for tree in state["trees"]]
        return cls(FeatureGrid(state["edges"]), trees, state["base"], state["settings"])

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return (
            self.grid.with_cell(dataset)
            .withColumn("prediction", self.prediction())
            .drop("cell")
        )
