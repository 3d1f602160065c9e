"""Unit tests for the estimators on small datasets with directly computable expected results."""

from __future__ import annotations

import math
from dataclasses import replace
from functools import cache

import numpy as np
import pytest
from pyspark.ml import Pipeline, PipelineModel
from pyspark.sql import functions as F

from mailclock.models import boosting, forest
from mailclock.models.baseline import (
    RandomPeakModel,
    RandomPeakPolicy,
    floor_minute_of_day,
)
from mailclock.models.boosting import AsymmetricBoostingRegressor
from mailclock.models.ensemble import TreeEnsembleModel
from mailclock.models.forest import OpenDayPartForest, OpenDayPartModel, OpenTimeForest
from mailclock.models.grid import FeatureGrid
from mailclock.models.intervals import QuantileTreeRegressor
from mailclock.models.propensity import PropensityClassifier, PropensityModel
from mailclock.models.segments import optimal_times_by_customer
from mailclock.models.trees import Tree, TreeLimits, grow_tree
from mailclock.models.tuning import out_of_fold_predictions
from mailclock.plans.inputs import read_labelled
from mailclock.runtime import create_local_df
from tests.helpers import assert_tables_equal, to_sorted_rows


@pytest.fixture
def steps(spark):
    """Return data where open_minute is a noisy step function of four distinct x values."""
    x = np.repeat([0.0, 1.0, 2.0, 3.0], 250)
    minutes = 500 + 150 * x + np.random.default_rng(2).integers(0, 120, len(x))
    return create_local_df(
        spark, x=x, open_minute=minutes, open_block=1 + (minutes >= 780)
    )


def predictions_by_x(model, df, column="prediction") -> list[float]:
    return [
        value
        for _, value in to_sorted_rows(
            model.transform(df).select("x", column).distinct()
        )
    ]


def minutes_by_x(df) -> np.ndarray:
    return df.toArrow()["open_minute"].to_numpy().reshape(4, -1)


def make_stump(left_value: float, right_value: float) -> Tree:
    return Tree.from_flat(
        feature=[0] * 3,
        threshold=[1] * 3,
        left=[1, 0, 0],
        values=[0, left_value, right_value],
    )


def test_root_split_minimizes_weighted_squared_error():
    rng = np.random.default_rng(3)
    weights = rng.integers(1, 9, (6, 7))
    targets = rng.normal(size=(6, 7))
    sums = np.array([weights, weights, weights * targets]).reshape(3, 42)

    def split_error(left_mask):
        masks = (left_mask, ~left_mask)
        fitted = np.select(
            masks, [np.average(targets[mask], weights=weights[mask]) for mask in masks]
        )
        return (weights * (targets - fitted) ** 2).sum()

    min_error = min(
        split_error(bins <= cut)
        for bins in np.indices((6, 7))
        for cut in range(bins.max())
    )
    cells = np.indices((6, 7)).reshape(2, 42)
    fitted = grow_tree(cells, sums, TreeLimits(2)).predict(cells).reshape(6, 7)
    assert (weights * (targets - fitted) ** 2).sum() == pytest.approx(min_error)


@pytest.mark.parametrize(
    ("limits", "n_leaves", "smallest"),
    [
        (TreeLimits(max_leaves=5), 5, 10),
        (TreeLimits(max_leaves=99), 64, 10),
        (TreeLimits(max_leaves=99, features_per_node=1), 64, 10),
        (TreeLimits(max_leaves=99, min_leaf_rows=320), 2, 320),
        (TreeLimits(max_leaves=99, min_split_rows=640), 2, 80),
        (TreeLimits(max_leaves=99, min_split_rows=641), 1, 640),
    ],
)
def test_leaves_respect_limits_and_partition_the_grid(limits, n_leaves, smallest):
    sums = np.array([[10] * 64, [10] * 64, np.random.default_rng(4).normal(size=64)])
    cells = np.indices((8, 8)).reshape(2, 64)
    tree = grow_tree(cells, sums, limits)
    leaf_masks = tree.reachable(0, 8)[:, cells[0]] & tree.reachable(1, 8)[:, cells[1]]
    assert len(tree.leaves()) == n_leaves
    assert 10 * leaf_masks.sum(axis=1).min() >= smallest
    assert (leaf_masks.sum(axis=0) == 1).all()
    leaf_means = (leaf_masks @ sums[2]) / (leaf_masks @ sums[1])
    assert tree.predict(cells) == pytest.approx(leaf_means @ leaf_masks)


def test_spark_scoring_matches_local_tree_traversal(spark):
    rng = np.random.default_rng(5)
    cells = rng.integers(0, 255, (4, 3000))
    ones = np.ones(3000)
    sums = np.array([ones, ones, rng.normal(size=3000)])
    trees = [
        grow_tree(cells, sums, TreeLimits(n_leaves)) for n_leaves in (1, 32, 33, 100)
    ]
    model = TreeEnsembleModel(
        FeatureGrid(dict.fromkeys("abcd", range(1, 255))), trees, 7.0
    )
    test_cells = rng.integers(0, 255, (4, 500))
    df = create_local_df(spark, i=range(500), **dict(zip("abcd", test_cells)))
    actual = [row.prediction for row in model.transform(df).orderBy("i").collect()]
    assert actual == pytest.approx(7 + sum(tree.predict(test_cells) for tree in trees))


def test_forest_tree_growth_is_limited_only_by_node_size(spark):
    df = spark.range(10_000).selectExpr(
        "id % 100 AS a", "id DIV 100 AS b", "id AS open_minute"
    )
    model = OpenTimeForest(["a", "b"], n_trees=1, sample_share=200).fit(df)
    assert model.trees.first().left.count(0) == 10_000
    assert (
        model.transform(df).filter("abs(prediction - open_minute) < 1e-9").count()
        == 10_000
    )


def test_boosting_splits_on_rare_binary_feature(spark):
    df = spark.range(100_000).selectExpr(
        "int(id % 100 = 0) AS x", "500 + 700 * x AS open_minute"
    )
    model = AsymmetricBoostingRegressor(["x"], n_trees=1, rate=1).fit(df)
    assert predictions_by_x(model, df) == pytest.approx([500, 1200])


def test_prediction_is_null_for_null_or_non_finite_features(spark):
    tree = make_stump(5, 7)
    model = TreeEnsembleModel(FeatureGrid({"x": [1.0]}), [tree], 100)
    df = create_local_df(
        spark, i=range(6), x=[-1e300, 1.0, 1e300, math.nan, math.inf, None]
    )
    actual = model.transform(df).orderBy("i").collect()
    assert [row.prediction for row in actual] == [105, 107, 107, None, None, None]


def test_boosting_matches_newton_updates_in_every_leaf(steps):
    minutes = minutes_by_x(steps)
    expected = np.zeros((4, 1))
    for _ in range(10):
        weights = np.where(minutes < expected, 100, 1)
        expected += 0.3 * np.average(minutes - expected, 1, weights, keepdims=True)
    model = AsymmetricBoostingRegressor(["x"]).fit(steps)
    assert predictions_by_x(model, steps) == pytest.approx(expected.ravel())


def test_boosting_supports_custom_objective_and_fits_variants_together(steps):
    def doubled_label_objective(label, prediction):
        return prediction - 2 * label, F.lit(1.0)

    overrides = [{"objective": doubled_label_objective}, {"init": 9.0}]
    models = AsymmetricBoostingRegressor(["x"], n_trees=1, rate=1).fit_variants(
        steps, overrides
    )
    custom_preds, default_preds = (predictions_by_x(model, steps) for model in models)
    means = minutes_by_x(steps).mean(axis=1)
    assert custom_preds == pytest.approx(2 * means)
    assert default_preds == pytest.approx(means)


def test_boosting_resumes_from_last_checkpointed_tree(steps, folder, monkeypatch):
    grown_trees = []

    def grow_tree_with_interrupt(*args):
        grown_trees.append(grow_tree(*args))
        if len(grown_trees) == 3:
            raise InterruptedError
        return grown_trees[-1]

    estimator = AsymmetricBoostingRegressor(["x"], n_trees=5, progress_dir=folder)
    with monkeypatch.context() as patch:
        patch.setattr(boosting, "grow_tree", grow_tree_with_interrupt)
        with pytest.raises(InterruptedError):
            estimator.fit(steps)
        resumed = estimator.fit(steps)
    assert len(grown_trees) == 2 + 1 + 3
    uninterrupted = AsymmetricBoostingRegressor(["x"], n_trees=5).fit(steps)
    assert predictions_by_x(resumed, steps) == pytest.approx(
        predictions_by_x(uninterrupted, steps)
    )

    for override in (
        {"penalty": 10},
        {"rate": 0.1},
        {"objective": lambda y, p: (p - y, F.lit(1))},
    ):
        with pytest.raises(ValueError, match="other settings"):
            replace(estimator, **override).fit(steps)


def test_forest_recovers_group_means_regardless_of_partitioning_and_batching(
    steps, monkeypatch
):
    estimator = OpenTimeForest(["x"], n_trees=20, sample_share=0.5, min_split_rows=10)
    predictions = predictions_by_x(estimator.fit(steps), steps)
    assert predictions == pytest.approx(minutes_by_x(steps).mean(axis=1), abs=2)
    monkeypatch.setattr(forest, "CELLS_PER_VOTE", 1)
    monkeypatch.setattr(forest, "NODES_PER_VOTE", 20)
    monkeypatch.setattr("mailclock.operators.joins.MAX_BROADCAST_ROWS", 1)
    assert predictions_by_x(
        estimator.fit(steps.repartition(3)), steps
    ) == pytest.approx(predictions)


def test_out_of_bag_scores_match_per_tree_computation(steps):
    df = steps.distinct()
    estimator = OpenTimeForest(["x"], n_trees=5, sample_share=0.7, min_split_rows=10)
    model = estimator.fit(df)
    blocks = estimator.blocks(df, model.grid).toArrow()
    block_ids = blocks["block"].to_numpy()
    chunks = [
        c
        for n in set(block_ids)
        for c in estimator.bootstrap.draws(blocks.filter(block_ids == n))
    ]
    cells, labels = (
        np.concatenate([chunk[c] for chunk, _ in chunks]) for c in ("cell", "label")
    )
    draw_counts = np.concatenate([weights for _, weights in chunks])
    # With independent bootstraps, a row's total draw count across trees is also Poisson distributed.
    assert (
        draw_counts.sum(axis=1).mean(),
        draw_counts.sum(axis=1).var(),
    ) == pytest.approx((3.5, 3.5), rel=0.2)

    same_cell = cells[:, None] == cells
    tree_preds = (same_cell @ (draw_counts * labels[:, None])) / (
        same_cell @ draw_counts
    )
    oob_preds = [
        row_preds[weights == 0] for row_preds, weights in zip(tree_preds, draw_counts)
    ]
    expected = [
        (y, len(p), p.mean() if len(p) else -1) for y, p in zip(labels, oob_preds)
    ]
    actual = estimator.out_of_bag(df, model).fillna(-1).collect()
    assert np.array(sorted(actual)) == pytest.approx(np.array(sorted(expected)))


def test_duplicate_rows_are_bootstrapped_independently(spark, monkeypatch):
    monkeypatch.setattr(forest, "ROWS_PER_CHUNK", 700)
    df = spark.range(20_000).selectExpr("1 AS x", "600 AS open_minute")
    estimator = OpenTimeForest(["x"])
    n_trees = (
        estimator.out_of_bag(df, estimator.fit(df)).toArrow()["n_trees"].to_numpy()
    )
    oob_prob = math.exp(-0.1)
    assert len(n_trees) == 20_000
    assert n_trees.mean() == pytest.approx(100 * oob_prob, abs=0.1)
    assert n_trees.var() == pytest.approx(100 * oob_prob * (1 - oob_prob), rel=0.05)


def test_tied_vote_predicts_morning_block(spark):
    trees = spark.createDataFrame(
        [{"tree": i, **make_stump(1.5, 1.51).flat()} for i in range(100)]
    )
    model = OpenDayPartModel(
        FeatureGrid({"x": [1.0]}), trees.withColumn("tree", F.expr("int(tree)"))
    )
    scored_df = model.transform(create_local_df(spark, x=[0.0, 1.0]))
    assert to_sorted_rows(scored_df.select("predicted_block", "prediction")) == [
        (1, 435),
        (2, 795),
    ]


def test_quantile_tree_predicts_per_leaf_quantiles(steps):
    two_groups_df = steps.filter("x IN (0, 3)")
    model = QuantileTreeRegressor(["x"], percents=[50], min_leaf_rows=10).fit(
        two_groups_df
    )
    expected = np.median(minutes_by_x(steps)[[0, 3]], axis=1)
    assert predictions_by_x(model, two_groups_df, "q50") == pytest.approx(expected)


def test_pipeline_save_load_round_trip(spark, small_dir, folder):
    emails = read_labelled(spark, small_dir)
    stages = [
        PropensityClassifier(),
        QuantileTreeRegressor(),
        OpenDayPartForest(n_trees=3),
    ]
    model = Pipeline(stages=stages).fit(emails)
    model.save(folder)
    assert_tables_equal(
        PipelineModel.load(folder).transform(emails), model.transform(emails)
    )


def test_loading_wrong_model_type_raises(spark, folder):
    RandomPeakModel(0.5).save_version(spark, folder)
    with pytest.raises(ValueError, match="RandomPeakModel"):
        PropensityModel.load_latest(spark, folder)


@pytest.mark.parametrize(
    "labels", [[0, 0, 0, 0], [1, 1, 1, 1], [0, 0, 1, 1], [0, 1, 0, 1]]
)
def test_propensity_handles_data_without_unique_mle(spark, labels):
    df = create_local_df(
        spark,
        customer_id=range(4),
        x1=[-2.0, -1.0, 1.0, 2.0],
        x3=[1] * 4,
        fast_responder=labels,
    )
    scored = PropensityClassifier().fit(df).transform(df).collect()
    assert np.mean([row.fast_prob for row in scored]) == pytest.approx(
        np.mean(labels), abs=0.01
    )


def append_labeled_row(spark, df, x1: float, label: int):
    new_row_df = create_local_df(
        spark, customer_id=[-1], x1=[x1], x3=[1], fast_responder=[label]
    )
    return df.select(new_row_df.columns).union(new_row_df)


@pytest.mark.parametrize("x1", [1e12, 1e200])
def test_outlier_consistent_with_trend_does_not_change_weights(spark, small_dir, x1):
    df = read_labelled(spark, small_dir)
    actual = PropensityClassifier().fit(append_labeled_row(spark, df, x1, 1)).weights
    assert actual == pytest.approx(PropensityClassifier().fit(df).weights, abs=1e-9)


def test_outlier_against_trend_converges_or_raises(spark, small_dir):
    df = read_labelled(spark, small_dir)
    with_outlier_df = append_labeled_row(spark, df, 1e6, 0).distinct()
    scored_df = PropensityClassifier().fit(with_outlier_df).transform(with_outlier_df)
    gradient_exprs = [
        f"avg((fast_prob - fast_responder) * {term})" for term in ("1", "x1", "x3_flag")
    ]
    assert scored_df.selectExpr(*gradient_exprs).first() == pytest.approx(
        (0, 0, 0), abs=1e-9
    )
    with pytest.raises(ArithmeticError, match="too large"):
        PropensityClassifier().fit(append_labeled_row(spark, df, 1e200, 0))
    with pytest.raises(ArithmeticError, match="did not converge"):
        PropensityClassifier(max_iterations=2).fit(df)


@pytest.fixture(scope="module")
def predict_folds(spark, small_dir):
    """Return a function that overwrites a column in fold 0, then predicts folds 0 and 1."""
    folds_df = read_labelled(spark, small_dir).withColumn(
        "fold", F.expr("int(customer_id % 2)")
    )

    @cache
    def predict(column: str = "fold", value: str = "fold") -> list[np.ndarray]:
        modified_df = folds_df.withColumn(
            column, F.expr(f"if(fold = 0, {value}, {column})")
        )
        oof_preds = out_of_fold_predictions(
            modified_df, [AsymmetricBoostingRegressor(n_trees=2)], 2
        )
        oof_preds = np.array(
            to_sorted_rows(oof_preds.select("fold", "customer_id", "prediction"))
        )
        return [oof_preds[oof_preds[:, 0] == fold, 2] for fold in (0, 1)]

    return predict


@pytest.mark.parametrize(
    ("column", "value"),
    [
        ("open_minute", "open_minute + 200"),
        ("fast_responder", "int(x2 > 0)"),
        ("open_block", "int(x2 > 0)"),
    ],
)
def test_out_of_fold_predictions_have_no_label_leakage(predict_folds, column, value):
    before = predict_folds()
    after = predict_folds(column, value)
    assert after[0] == pytest.approx(before[0], abs=1e-9)
    assert np.abs(after[1] - before[1]).mean() > 5


def test_baseline_maps_out_of_range_draws_to_midnight(spark):
    draws = create_local_df(spark, time=[-3.2, -0.5, 539.9, 1439.9, 1440.0])
    actual = draws.select(floor_minute_of_day(F.col("time"))).collect()
    assert [minute for (minute,) in actual] == [0, 0, 539, 1439, 0]


def test_baseline_samples_duplicates_independently_and_requires_daytime_opens(spark):
    duplicates_df = create_local_df(spark, customer_id=[1] * 300, open_block=[0] * 300)
    scored_df = RandomPeakModel(0.5).transform(duplicates_df)
    assert scored_df.count() == 300 and scored_df.distinct().count() > 200
    assert_tables_equal(
        RandomPeakModel(0.5).transform(duplicates_df.repartition(4)), scored_df
    )
    assert set(
        to_sorted_rows(RandomPeakPolicy().fit(duplicates_df).transform(duplicates_df))
    ) == {(1, 0, None, None, None)}


@pytest.mark.parametrize(("penalty", "expected"), [(100, 546), (1, 843), (0.01, 1140)])
def test_optimal_time_per_customer_equals_expectile(spark, penalty, expected):
    opens = create_local_df(
        spark, customer_id=[1] * 3, open_minute=[540, 1146, 5], open_block=[1, 2, 0]
    )
    assert optimal_times_by_customer(opens, penalty).first() == pytest.approx(
        (1, 2, expected, expected - 15)
    )
