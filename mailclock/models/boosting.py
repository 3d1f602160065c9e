"""Gradient boosting with a custom loss function, which MLlib's boosting does not support.

The training data is scanned twice: to fit the feature grid and to count rows per cell and label.
Each tree then takes one Spark aggregation over those counts, with the loss as a column expression.
Multiple hyperparameter variants and training sets share these aggregations. Each one collects three
sums per non-empty cell to the driver, and the two default features have at most 255 * 255 cells.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mailclock.functions.loss import LATE_PENALTY, Objective, asymmetric_objective
from mailclock.models.ensemble import TreeEnsembleModel
from mailclock.models.grid import MAX_BINS, FeatureGrid
from mailclock.models.label_counts import count_labels_by_cell, to_unit_counts
from mailclock.models.stages import Learner
from mailclock.models.trees import TreeLimits, grow_tree
from mailclock.runtime import cached, create_local_df

TIMING_FEATURES = ("x2", "fast_prob")

_CELLS_PER_PAGE = 512


@dataclass(eq=False)
class AsymmetricBoostingRegressor(Learner):
    """Newton boosting regressor that predicts the open minute under the asymmetric loss.

    Set ``objective`` to use a custom loss. If ``progress_dir`` is set, the model is checkpointed
    there after every tree, and a later fit on the same data resumes from the latest checkpoint.
    Resuming raises ``ValueError`` if any setting other than the number of trees has changed.
    """

    features: Sequence[str] = TIMING_FEATURES
    label: str = "open_minute"
    n_trees: int = 10
    rate: float = 0.3
    penalty: float = LATE_PENALTY
    objective: Objective | None = None
    init: float = 0.0
    max_leaves: int = 32
    min_leaf_rows: int = 20
    max_bins: int = MAX_BINS
    progress_dir: str | None = None

    def derivatives(self, actual: Column, prediction: Column) -> tuple[Column, Column]:
        """Return the gradient and hessian of the loss."""
        return (self.objective or asymmetric_objective(self.penalty))(
            actual, prediction
        )

    def settings(self) -> dict:
        """Return the settings that affect tree fitting as a JSON-serialisable dict."""
        param_names = (
            "label",
            "rate",
            "penalty",
            "init",
            "max_leaves",
            "min_leaf_rows",
            "max_bins",
        )
        loss = [
            str(expr) for expr in self.derivatives(F.col("actual"), F.col("prediction"))
        ]
        params = {name: getattr(self, name) for name in param_names}
        return {"features": list(self.features), "loss": loss, **params}

    def start(self, grid: FeatureGrid) -> TreeEnsembleModel:
        """Create the initial model, with no trees."""
        return TreeEnsembleModel(grid, [], self.init, self.settings())

    def fit_variants(
        self, dataset: DataFrame, param_overrides: Sequence[dict]
    ) -> list[TreeEnsembleModel]:
        """Fit one model per set of overrides, at little more than the cost of a single fit.

        All variants share the same features, label, number of bins and number of trees.
        """
        grid = FeatureGrid.fit(dataset, self.features, self.max_bins)
        variants = [replace(self, **overrides) for overrides in param_overrides]
        models = [variant.start(grid) for variant in variants]
        fit_boosted_trees(
            to_unit_counts(grid.with_cell(dataset), self.label), variants, [models]
        )
        return models

    def _fit(self, dataset: DataFrame) -> TreeEnsembleModel:
        if self.progress_dir is None:
            return self.fit_variants(dataset, [{}])[0]

        spark = dataset.sparkSession
        model = TreeEnsembleModel.load_latest(spark, self.progress_dir)
        model = model or self.start(
            FeatureGrid.fit(dataset, self.features, self.max_bins)
        )
        if changed := [
            k for k, value in self.settings().items() if model.settings.get(k) != value
        ]:
            raise ValueError(
                f"The model in {self.progress_dir} has other settings: {changed}"
            )
        del model.trees[self.n_trees :]
        save = partial(model.save_version, spark, self.progress_dir)
        fit_boosted_trees(
            to_unit_counts(model.grid.with_cell(dataset), self.label),
            [self],
            [[model]],
            save,
        )
        return model


def _gradient_aggregates(
    variant: AsymmetricBoostingRegressor, variant_idx: int
) -> list[Column]:
    """Build the row count, hessian sum and negative gradient sum aggregates for a variant.

    With the hessian as the weight, a leaf's weighted mean equals its Newton step.
    """
    score = F.col(f"score_{variant_idx}")
    n = F.col("n")
    gradient, hessian = variant.derivatives(F.col("label"), score)
    sums = {
        "rows": F.sum(n),
        "weight": F.sum(n * hessian),
        "total": -F.sum(n * gradient),
    }
    return [column.alias(f"{name}_{variant_idx}") for name, column in sums.items()]


def _with_scores(counts: DataFrame, scores: np.ndarray) -> DataFrame:
    """Return one row per ``place`` and ``label``, with its count ``n`` and each variant's score."""
    # Packing scores into array pages gives a much smaller query plan than one row per cell.
    offsets = np.append(np.arange(0, scores.shape[1], _CELLS_PER_PAGE), scores.shape[1])
    pages = {
        f"scores_{i}": pa.ListArray.from_arrays(offsets, row)
        for i, row in enumerate(scores)
    }
    pages = create_local_df(
        counts.sparkSession, page=np.arange(len(offsets) - 1), **pages
    )
    joined_df = counts.join(
        F.broadcast(pages), F.expr(f"place DIV {_CELLS_PER_PAGE} = page")
    )
    score_exprs = [
        f"scores_{i}[place % {_CELLS_PER_PAGE}] AS score_{i}"
        for i in range(len(scores))
    ]
    scored_df = joined_df.selectExpr(
        "place", *score_exprs, "arrays_zip(label, n) AS labels"
    )
    return scored_df.select("*", F.inline_outer("labels")).drop("labels")


@contextmanager
def _index_cells(
    by_cell: DataFrame,
) -> Iterator[tuple[DataFrame, np.ndarray, np.ndarray]]:
    """Assign each non-empty cell a dense index, ``place``.

    Yields the cached counts keyed by ``place``, and the set and cell IDs in index order.
    """
    spark = by_cell.sparkSession
    join_keys = ["set_no", "cell"]
    with cached(by_cell):
        sorted_keys = (
            by_cell.select(join_keys)
            .toArrow()
            .sort_by([(k, "ascending") for k in join_keys])
        )
        set_ids, cell_ids = (column.to_numpy() for column in sorted_keys.columns)
        arrays_df = create_local_df(
            spark, set_no=[set_ids], cell=[cell_ids], place=[np.arange(len(cell_ids))]
        )
        index_df = arrays_df.select(F.inline(F.arrays_zip(*arrays_df.columns)))
        indexed_df = by_cell.join(F.broadcast(index_df), join_keys).drop(*join_keys)
        # Repartition by cell once so that the per-tree aggregations need no shuffle.
        with cached(
            indexed_df.repartition(spark.sparkContext.defaultParallelism, "place")
        ) as partitioned_df:
            yield partitioned_df, set_ids, cell_ids


def fit_boosted_trees(
    counts: DataFrame,
    variants: Sequence[AsymmetricBoostingRegressor],
    models: Sequence[Sequence[TreeEnsembleModel]],
    on_iteration_end: Callable[[], None] | None = None,
) -> None:
    """Append boosted trees in place to ``models``, indexed by training set and then by variant.

    With multiple training sets, ``counts`` has ``cell_0``, ``cell_1``, ... instead of ``cell``,
    null where a row is not in that set. Rows with the same cell and label are pre-aggregated.
    """
    is_single_set = len(models) == 1 and "cell" in counts.columns
    cell_cols = ["cell"] if is_single_set else [f"cell_{i}" for i in range(len(models))]
    agg_exprs = [
        column
        for i, variant in enumerate(variants)
        for column in _gradient_aggregates(variant, i)
    ]
    with _index_cells(count_labels_by_cell(counts, cell_cols)) as (
        indexed_df,
        set_ids,
        cell_ids,
    ):
        scores = np.zeros((len(variants), len(cell_ids)))
        fit_states = []
        for set_id, set_models in enumerate(models):
            set_slice = slice(*np.searchsorted(set_ids, [set_id, set_id + 1]))
            bins = np.array(
                np.unravel_index(cell_ids[set_slice], set_models[0].grid.shape)
            )
            for i, model in enumerate(set_models):
                scores[i, set_slice] = sum(
                    (tree.predict(bins) for tree in model.trees), model.base
                )
                fit_states.append((i, set_slice, bins, model))

        for _ in range(len(models[0][0].trees), variants[0].n_trees):
            cell_stats = (
                _with_scores(indexed_df, scores)
                .groupBy("place")
                .agg(*agg_exprs)
                .toArrow()
            )
            cell_stats = np.array(cell_stats.sort_by("place").columns[1:], float)
            for i, set_slice, bins, model in fit_states:
                limits = TreeLimits(variants[i].max_leaves, variants[i].min_leaf_rows)
                tree = grow_tree(bins, cell_stats[3 * i : 3 * i + 3, set_slice], limits)
                model.trees.append(tree.scaled(variants[i].rate))
                scores[i, set_slice] += model.trees[-1].predict(bins)
            if on_iteration_end:
                on_iteration_end()
