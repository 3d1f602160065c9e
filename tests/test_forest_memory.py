"""Tests that a forest's per-task memory usage does not grow with the number of training rows."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from mailclock.models import forest
from mailclock.models.forest import PoissonBootstrap, OpenTimeForest
from tests.helpers import assert_tables_equal


def test_bootstrap_sums_stream_batches_and_match_whole_block_draws():
    row_ids = np.arange(600)
    counts = pa.table(
        {
            "block": row_ids // 250,
            "cell": row_ids // 7,
            "label": row_ids % 7.0,
            "n": 1 + row_ids % 3,
        }
    )
    bootstrap = PoissonBootstrap(5, 0.5, 1)
    batches = iter(counts.to_batches(64))
    sums = bootstrap.sums(batches)
    next(sums)
    assert len(list(batches)) == 9

    actual, expected = np.zeros((2, 2, 86, 5))
    for batch in bootstrap.sums(counts.to_batches(64)):
        tree = batch["tree"].take(pc.list_parent_indices(batch["cell"])).to_numpy()
        for acc, name in zip(actual, ("rows", "total")):
            np.add.at(
                acc, (batch["cell"].flatten().to_numpy(), tree), batch[name].flatten()
            )
    for block in range(3):
        for batch, weights in bootstrap.draws(counts.filter(row_ids // 250 == block)):
            cell = batch["cell"].to_numpy()
            label = batch["label"].to_numpy()
            np.add.at(expected[0], cell, weights)
            np.add.at(expected[1], cell, weights * label[:, None])
    assert expected.any() and (actual == expected).all()


def test_tile_limit_bounds_vote_arrays_without_changing_predictions(spark, monkeypatch):
    df = spark.range(2000).selectExpr(
        "id % 10 AS x", "id % 10 * 60 + id % 7 AS open_minute"
    )
    model = OpenTimeForest(["x"]).fit(df)
    expected = model.transform(df).toArrow()
    monkeypatch.setattr(forest, "VOTES_PER_TILE", 20)
    votes = model.votes(model.grid.with_cell(df))
    assert votes.selectExpr("max(size(votes))", "sum(size(votes))").first() == (2, 1000)
    assert_tables_equal(model.transform(df), expected)
