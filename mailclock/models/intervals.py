"""Prediction intervals for the open minute. A late lower bound means it is safe to send later."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial
from typing import Any, Self

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mailclock.models.boosting import (
    TIMING_FEATURES,
    AsymmetricBoostingRegressor,
    fit_boosted_trees,
)
from mailclock.models.ensemble import TreeEnsembleModel
from mailclock.models.grid import MAX_BINS, FeatureGrid, count_cells
from mailclock.models.stages import FittedModel, Learner
from mailclock.runtime import checkpointed


def _pinball_objective(
    actual: Column, prediction: Column, level: float
) -> tuple[Column, Column]:
    return (actual <= prediction).cast("double") - level, F.lit(1.0)


@dataclass(eq=False)
class QuantileModel(FittedModel):
    """Adds one column per quantile, such as ``q10``, sorted to prevent quantile crossing."""

    levels: dict[str, TreeEnsembleModel]

    def to_state(self) -> dict[str, Any]:
        return {name: model.to_state() for name, model in self.levels.items()}

    @classmethod
    def from_state(cls, state: dict[str, Any]) -> Self:
        return cls(
            {
                name: TreeEnsembleModel.from_state(model_state)
                for name, model_state in state.items()
            }
        )

    def _transform(self, dataset: DataFrame) -> DataFrame:
        models = list(self.levels.values())
        sorted_quantiles = F.sort_array(
            F.array([model.prediction() for model in models])
        )
        scored_df = (
            models[0].grid.with_cell(dataset).withColumn("_quantiles", sorted_quantiles)
        )
        columns = {name: F.col("_quantiles")[i] for i, name in enumerate(self.levels)}
        return scored_df.withColumns(columns).drop("cell", "_quantiles")


@dataclass(eq=False)
class QuantileTreeRegressor(Learner):
    """Fits one tree per quantile level, with each leaf predicting the exact quantile of its rows.

    Splits use the gradient of the pinball loss at the global quantile, so they separate rows by
    the target quantile rather than by the mean (Athey, Tibshirani and Wager, 2019).
    """

    features: Sequence[str] = TIMING_FEATURES
    label: str = "open_minute"
    percents: Sequence[int] = (10, 50, 90)
    max_leaves: int = 32
    min_leaf_rows: int = 200
    max_bins: int = MAX_BINS

    def _fit(self, dataset: DataFrame) -> QuantileModel:
        levels = {f"q{percent}": percent / 100 for percent in sorted(self.percents)}
        quantiles_expr = F.percentile("label", list(levels.values()), F.col("n"))
        grid = FeatureGrid.fit(dataset, self.features, self.max_bins)
        counts = checkpointed(count_cells(grid.with_cell(dataset), self.label))
        global_quantiles = counts.agg(quantiles_expr).first()[0] or [0.0] * len(levels)

        estimators = [
            AsymmetricBoostingRegressor(
                n_trees=1,
                objective=partial(_pinball_objective, level=level),
                init=base_score,
                max_leaves=self.max_leaves,
                min_leaf_rows=self.min_leaf_rows,
            )
            for level, base_score in zip(levels.values(), global_quantiles)
        ]
        boosted_models = [estimator.start(grid) for estimator in estimators]
        fit_boosted_trees(counts, estimators, [boosted_models])

        # Temporarily set each leaf's value to its node index, so predictions identify the leaf.
        trees = [model.trees[0] for model in boosted_models]
        trees = [
            tree._replace(values=np.arange(len(tree.left), dtype=float))
            for tree in trees
        ]
        models = [TreeEnsembleModel(grid, [tree]) for tree in trees]
        leaf_ids = F.array([model.prediction().cast("int") for model in models])
        leaf_counts_df = counts.select(
            "label", "n", F.posexplode(leaf_ids).alias("level_no", "leaf")
        )
        for level_idx, leaf, leaf_quantiles in (
            leaf_counts_df.groupBy("level_no", "leaf").agg(quantiles_expr).collect()
        ):
            trees[level_idx].values[leaf] = leaf_quantiles[level_idx]
        return QuantileModel(dict(zip(levels, models)))
