"""Random forests that predict the minute or day part of an open, with out-of-bag scoring.

MLlib's forests do not expose each tree's bootstrap sample, which out-of-bag scoring needs, and
rescan the data for every depth level. Here rows are counted per cell and label in one pass, each
tree samples its own weights for those counts, and one task per tree fits it from per-cell sums.

Tree size is bounded only by the data, so a forest can be large. It is kept as a DataFrame and never
collected or broadcast: blocks of trees are cogrouped with blocks of cells for scoring, and the
per-cell predictions are joined back to the rows.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass, field
from functools import partial
from itertools import groupby, pairwise
from typing import Any, NamedTuple, Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from mailclock.functions.clock import EVENING, MORNING, day_part_send_minute
from mailclock.functions.draws import SEED, choice
from mailclock.models.grid import MAX_BINS, FeatureGrid, count_cells
from mailclock.models.stages import FittedModel, Learner
from mailclock.models.trees import Tree, TreeLimits, grow_tree
from mailclock.operators.emails import filter_daytime_opens
from mailclock.operators.joins import join_summary
from mailclock.runtime import checkpointed, get_shuffle_partitions
from mailclock.schema import FEATURES

# Target sizes: identical rows are processed in chunks, and chunks are grouped into blocks.
ROWS_PER_CHUNK = 50_000
ROWS_PER_BLOCK = 5_000_000
MIN_BLOCKS = 16

# Target number of cells, tree nodes and votes (per-tree predictions) in each scoring task.
CELLS_PER_VOTE = 200_000
NODES_PER_VOTE = 4_000_000
VOTES_PER_TILE = 2_000_000

_DRAW_ORDER = ("block", "cell", "label", "n")
_SUMS_SCHEMA = "tree INT, cell ARRAY<BIGINT>, rows ARRAY<BIGINT>, total ARRAY<DOUBLE>"
_TREE_SCHEMA = "tree INT, feature ARRAY<INT>, threshold ARRAY<INT>, left ARRAY<INT>, values ARRAY<DOUBLE>"

# Decision threshold: a mean prediction above this is classified as evening. The epsilon prevents
# floating-point error from breaking ties.
_BLOCK_BOUNDARY = (MORNING + EVENING) / 2 + 1e-12


def _get_block_number(counts: pa.Table | pa.RecordBatch) -> int:
    return counts["block"][0].as_py()


def _split_by_key(counts: pa.RecordBatch, keys: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Split ``counts`` into slices of consecutive rows with the same key."""
    starts = np.flatnonzero(np.diff(keys, prepend=-1))
    return (counts[start:end] for start, end in pairwise([*starts, len(keys)]))


class PoissonBootstrap(NamedTuple):
    """Bootstrap in which each tree gives each row a Poisson weight with mean ``share``.

    ``n`` identical rows therefore need only one draw with mean ``n * share``. The draws depend only
    on the contents of a block of counts, and are regenerated for out-of-bag scoring.
    """

    n_trees: int
    share: float
    seed: int

    def draws(self, block: pa.Table) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
        """Yield chunks of a block with their bootstrap weights, indexed by count row and tree."""
        return self._draws(
            block.sort_by([(c, "ascending") for c in _DRAW_ORDER]).to_batches()
        )

    def _draws(
        self, batches: Iterable[pa.RecordBatch]
    ) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
        parts = (
            part
            for batch in batches
            for part in _split_by_key(batch, batch["block"].to_numpy())
        )
        for block_id, block_parts in groupby(parts, _get_block_number):
            rng = np.random.default_rng((self.seed, block_id))
            for part in block_parts:
                for counts in _split_by_key(
                    part, np.cumsum(part["n"].to_numpy()) // ROWS_PER_CHUNK
                ):
                    means = self.share * counts["n"].to_numpy()[:, None]
                    yield counts, rng.poisson(means, (len(means), self.n_trees))

    def sums(self, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield each tree's sampled cells with their row count (``rows``) and label ``total``.

        The input must be sorted by ``block``, ``cell``, ``label`` and ``n``. It is streamed one
        batch at a time, and the draws do not depend on batch boundaries.
        """
        for counts, weights in self._draws(batches):
            cells, starts = np.unique(counts["cell"].to_numpy(), return_index=True)
            rows = np.add.reduceat(weights, starts).T
            totals = np.add.reduceat(
                weights * counts["label"].to_numpy()[:, None], starts
            ).T
            tree_idx, cell_idx = np.nonzero(rows)
            tree_ids, offsets = np.unique(tree_idx, return_index=True)
            columns = {
                "cell": cells[cell_idx],
                "rows": rows[tree_idx, cell_idx],
                "total": totals[tree_idx, cell_idx],
            }
            offsets = np.append(offsets, len(tree_idx))
            columns = {
                name: pa.ListArray.from_arrays(offsets, flat)
                for name, flat in columns.items()
            }
            yield pa.record_batch({"tree": tree_ids.astype(np.int32), **columns})

    def out_of_bag(self, block: pa.Table, votes: pa.Table) -> Iterator[pa.RecordBatch]:
        """Yield each row's ``label``, its number of out-of-bag trees and their mean prediction."""
        votes = votes.sort_by("cell")
        tree_ids = pc.list_flatten(votes["trees"][:1]).to_numpy()
        cells = votes["cell"].to_numpy()
        cell_votes = (
            pc.list_flatten(votes["votes"])
            .to_numpy()
            .reshape(len(cells), len(tree_ids))
        )
        rng = np.random.default_rng((self.seed, block["block"][0].as_py(), 1))
        for counts, weights in self.draws(block):
            # Assign each draw uniformly at random to one of the rows its count represents.
            n = counts["n"].to_numpy()
            weights = weights[:, tree_ids]
            count_idx, tree_idx = np.divmod(
                np.repeat(np.arange(weights.size), weights.ravel()), len(tree_ids)
            )
            is_oob = np.ones((n.sum(), len(tree_ids)), bool)
            is_oob[
                (np.cumsum(n) - n)[count_idx] + rng.integers(n[count_idx]), tree_idx
            ] = False
            row_votes = cell_votes[
                np.repeat(np.searchsorted(cells, counts["cell"].to_numpy()), n)
            ]
            n_oob_trees = is_oob.sum(axis=1)
            mean = (row_votes * is_oob).sum(axis=1) / np.maximum(n_oob_trees, 1)
            yield pa.record_batch(
                {
                    "label": np.repeat(counts["label"].to_numpy(), n),
                    "n_trees": n_oob_trees,
                    "prediction": pa.array(mean, mask=n_oob_trees == 0),
                }
            )


def _fit_tree(
    sums: pa.Table, shape: Sequence[int], limits: TreeLimits, seed: int
) -> pa.Table:
    cells, rows, totals = (
        pc.list_flatten(sums[c]).to_numpy() for c in ("cell", "rows", "total")
    )
    cells, cell_idx = np.unique(cells, return_inverse=True)
    cell_stats = np.array(
        [np.bincount(cell_idx, stat) for stat in (rows, rows, totals)]
    )
    tree_id = sums["tree"][:1]
    bins = np.array(np.unravel_index(cells, shape))
    tree = grow_tree(bins, cell_stats, limits, (seed, tree_id[0].as_py(), 2))
    return pa.table(
        {"tree": tree_id, **{name: [values] for name, values in tree._asdict().items()}}
    )


def _predict_cells(cells: pa.Table, trees: pa.Table, shape: Sequence[int]) -> pa.Table:
    trees, bins = trees.sort_by("tree"), np.array(
        np.unravel_index(cells["cell"].to_numpy(), shape)
    )
    votes = np.empty((cells.num_rows, trees.num_rows))
    for i in range(trees.num_rows):
        tree = Tree.from_flat(**{name: trees[name][i].values for name in Tree._fields})
        votes[:, i] = tree.predict(bins)
    columns = {
        "trees": np.tile(trees["tree"].to_numpy(), len(votes)),
        "votes": votes.ravel(),
    }
    offsets = np.arange(len(votes) + 1) * trees.num_rows
    columns = {
        name: pa.ListArray.from_arrays(offsets, flat) for name, flat in columns.items()
    }
    return pa.table({"cell": cells["cell"], **columns})


def _group_evenly_by(rows: DataFrame, id_col: str) -> GroupedData:
    """Group by a small integer ID. Groups are compute-heavy, so partition by ID to avoid skew."""
    return rows.repartitionById(
        get_shuffle_partitions(rows.sparkSession), id_col
    ).groupBy(id_col)


@dataclass(eq=False)
class ForestModel(FittedModel):
    """Adds ``prediction``, the mean over trees; null for an empty forest or non-finite features."""

    grid: FeatureGrid = field(repr=False)
    trees: DataFrame = field(repr=False)

    def votes(self, cells_df: DataFrame) -> DataFrame:
        """Return per-tree predictions (``votes``), one row per ``cell`` and group of ``trees``."""
        cells_df = checkpointed(cells_df.select("cell").distinct()).filter(
            "cell IS NOT NULL"
        )
        n_trees, n_nodes = self.trees.selectExpr(
            "count(*)", "nvl(sum(size(left)), 0)"
        ).first()
        n_cells = cells_df.count()
        n_tasks = cells_df.sparkSession.sparkContext.defaultParallelism
        n_blocks = max(math.ceil(n_cells / CELLS_PER_VOTE), 1)
        n_votes = n_trees * n_cells / n_blocks
        target_groups = max(
            n_nodes / NODES_PER_VOTE, n_votes / VOTES_PER_TILE, n_tasks / n_blocks
        )
        n_groups = max(min(math.ceil(target_groups), n_trees), 1)
        shape = self.grid.shape

        def replicate_to_tiles(
            rows: DataFrame, start_expr: str, step: int, n_copies: int
        ) -> GroupedData:
            tiles_expr = f"explode(sequence({start_expr}, {start_expr} + {step * (n_copies - 1)}, {step}))"
            return _group_evenly_by(rows.withColumn("tile", F.expr(tiles_expr)), "tile")

        cells_by_tile = replicate_to_tiles(
            cells_df, f"pmod(hash(cell), {n_blocks}) * {n_groups}", 1, n_groups
        )
        trees_by_tile = replicate_to_tiles(
            self.trees, f"tree % {n_groups}", n_groups, n_blocks
        )
        return cells_by_tile.cogroup(trees_by_tile).applyInArrow(
            lambda cells, trees: _predict_cells(cells, trees, shape),
            "cell BIGINT, trees ARRAY<INT>, votes ARRAY<DOUBLE>",
        )

    def to_state(self) -> dict[str, Any]:
        return {"edges": self.grid.edges, "trees": self.trees}

    @classmethod
    def from_state(cls, state: dict[str, Any]) -> Self:
        return cls(FeatureGrid(state["edges"]), state["trees"])

    def _transform(self, dataset: DataFrame) -> DataFrame:
        binned_df = self.grid.with_cell(dataset)
        vote_sum = F.aggregate("votes", F.lit(0.0), lambda acc, vote: acc + vote)
        mean = F.try_divide(F.sum(vote_sum), F.sum(F.size("votes"))).alias("prediction")
        predictions_df = self.votes(binned_df).groupBy("cell").agg(mean)
        return join_summary(
            binned_df.drop("prediction"), predictions_df, ["cell"], "left"
        ).drop("cell")


@dataclass(eq=False)
class OpenTimeForest(Learner):
    """Random forest regressor for the open minute.

    Because there are few features, trees are decorrelated with small, independent bootstrap samples
    and a single random feature per node. On tiny inputs, trees with an empty sample are omitted.
    """

    features: Sequence[str] = (*FEATURES, "fast_prob")
    label: str = "open_minute"
    n_trees: int = 100
    sample_share: float = 0.1
    min_split_rows: int = 100
    features_per_node: int = 1
    max_bins: int = MAX_BINS
    seed: int = SEED

    @property
    def bootstrap(self) -> PoissonBootstrap:
        """The bootstrap sampler that selects each tree's training rows."""
        return PoissonBootstrap(self.n_trees, self.sample_share, self.seed)

    def blocks(self, dataset: DataFrame, grid: FeatureGrid) -> DataFrame:
        """Aggregate rows to ``block, cell, label, n``, splitting large counts across blocks."""
        counts = checkpointed(count_cells(grid.with_cell(dataset), self.label))
        n_blocks = (
            MIN_BLOCKS + (counts.agg(F.sum("n")).first()[0] or 0) // ROWS_PER_BLOCK
        )
        chunk_start = F.explode(
            F.sequence(F.lit(0), F.col("n") - 1, F.lit(ROWS_PER_CHUNK))
        )
        return counts.withColumn("first", chunk_start).select(
            choice("block", "cell", "first", among=n_blocks).alias("block"),
            "cell",
            "label",
            F.least(F.col("n") - F.col("first"), F.lit(ROWS_PER_CHUNK)).alias("n"),
        )

    def out_of_bag(self, dataset: DataFrame, model: ForestModel) -> DataFrame:
        """Return each row's ``label`` with its out-of-bag ``n_trees`` and mean ``prediction``.

        ``dataset`` must contain the rows this estimator used to fit ``model``, in any order.
        """
        blocks_df = self.blocks(dataset, model.grid)
        bootstrap = self.bootstrap
        vote_groups = F.sort_array(F.collect_list(F.struct("trees", "votes")))
        agg_exprs = [
            F.flatten(vote_groups[name]).alias(name) for name in ("trees", "votes")
        ]
        votes_df = model.votes(blocks_df).groupBy("cell").agg(*agg_exprs)
        votes_df = blocks_df.select("block", "cell").distinct().join(votes_df, "cell")
        # Re-alias the columns so their attribute IDs differ from those of blocks_df in the cogroup.
        votes_df = votes_df.toDF(*votes_df.columns)
        return (
            _group_evenly_by(blocks_df, "block")
            .cogroup(_group_evenly_by(votes_df, "block"))
            .applyInArrow(
                lambda block, votes: pa.Table.from_batches(
                    bootstrap.out_of_bag(block, votes)
                ),
                "label DOUBLE, n_trees BIGINT, prediction DOUBLE",
            )
        )

    def _fit(self, dataset: DataFrame) -> ForestModel:
        grid = FeatureGrid.fit(dataset, self.features, self.max_bins)
        bootstrap = self.bootstrap
        limits = TreeLimits(None, 1, self.min_split_rows, self.features_per_node)
        fit_tree = partial(_fit_tree, shape=grid.shape, limits=limits, seed=self.seed)
        n_partitions = get_shuffle_partitions(dataset.sparkSession)
        blocks_df = self.blocks(dataset, grid).repartitionById(n_partitions, "block")
        sums_df = blocks_df.sortWithinPartitions(*_DRAW_ORDER).mapInArrow(
            bootstrap.sums, _SUMS_SCHEMA
        )
        trees_df = _group_evenly_by(sums_df, "tree").applyInArrow(
            lambda sums: fit_tree(sums), _TREE_SCHEMA
        )
        return ForestModel(grid, checkpointed(trees_df))


class OpenDayPartModel(ForestModel):
    """Adds the day part as ``predicted_block`` (morning on ties), its start as ``prediction``."""

    def _transform(self, dataset: DataFrame) -> DataFrame:
        day_part = MORNING + (F.col("prediction") > _BLOCK_BOUNDARY).cast("int")
        classified_df = (
            super()._transform(dataset).withColumn("predicted_block", day_part)
        )
        return classified_df.withColumn(
            "prediction", day_part_send_minute(F.col("predicted_block"))
        )


@dataclass(eq=False)
class OpenDayPartForest(OpenTimeForest):
    """Random forest classifier for morning vs. evening. Night opens are excluded from training.

    With two classes, a leaf's mean label determines its class probabilities.
    """

    label: str = "open_block"

    def oob_accuracy(self, dataset: DataFrame, model: OpenDayPartModel) -> DataFrame:
        """Return a single row with the out-of-bag accuracy and the majority-class baseline."""
        is_evening = F.col("label") == EVENING
        evening_share = F.avg(is_evening.cast("int"))
        is_correct = (F.col("prediction") > _BLOCK_BOUNDARY) == is_evening
        return self.out_of_bag(filter_daytime_opens(dataset), model).agg(
            F.count("*").alias("n_rows"),
            F.greatest(evening_share, 1 - evening_share).alias("majority_share"),
            F.count(F.nullifzero("n_trees")).alias("n_scored"),
            F.avg(F.nullifzero("n_trees")).alias("mean_trees"),
            F.avg(is_correct.cast("int")).alias("oob_accuracy"),
        )

    def _fit(self, dataset: DataFrame) -> OpenDayPartModel:
        forest = super()._fit(filter_daytime_opens(dataset))
        return OpenDayPartModel(forest.grid, forest.trees)
