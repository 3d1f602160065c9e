"""Tuning for the boosted model: number of trees, penalty, learning rate and sample weights.

``scored_df`` holds labelled e-mails from both splits, with a ``fast_prob`` column.
"""

from __future__ import annotations

import math
import random
from collections.abc import Iterator, Sequence
from functools import partial
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from mailclock.functions.clock import NIGHT, wait_minutes
from mailclock.functions.draws import SEED, choice
from mailclock.functions.loss import (
    LATE_PENALTY,
    Objective,
    asymmetric_grad_hess,
    asymmetric_loss,
)
from mailclock.models.boosting import AsymmetricBoostingRegressor, fit_boosted_trees
from mailclock.models.ensemble import TreeEnsembleModel
from mailclock.models.grid import FeatureGrid
from mailclock.models.label_counts import to_unit_counts
from mailclock.models.propensity import PropensityClassifier, aggregate_to_customers
from mailclock.operators.emails import HourRange, filter_daytime_opens
from mailclock.operators.quantiles import compute_cut_points
from mailclock.operators.sampling import filter_test_split, train_rows
from mailclock.operators.waits import compute_min_waits, compute_wait_metrics
from mailclock.runtime import checkpointed, run_concurrently, create_local_df
from mailclock.schema import SPLITS, TEST

PENALTY_RANGE = (1, 1000)
RATE_RANGE = (0.1, 0.5)


def _explode_predictions(
    binned_df: DataFrame, predictions: Column, index_col: str
) -> DataFrame:
    """Explode an array of predictions into rows, with the array position in ``index_col``."""
    # The outer variant stops Spark from evaluating the array again to check whether it is empty.
    return binned_df.select(
        "*", F.posexplode_outer(predictions).alias(index_col, "prediction")
    )


def _is_late() -> Column:
    return (F.col("prediction") > F.col("open_minute")).cast("int")


def learning_curve(
    scored_df: DataFrame, model: TreeEnsembleModel, penalty: float = LATE_PENALTY
) -> DataFrame:
    """Compute the loss on each split's daytime opens after 0, 1, 2, ... trees in a single pass."""
    rounds = range(len(model.trees) + 1)
    binned_df = model.grid.with_cell(filter_daytime_opens(scored_df))
    loss = asymmetric_loss(F.col("open_minute"), F.col("prediction"), penalty)
    in_split = {split: F.col("split") == split for split in SPLITS}
    terms = {f"_term_{i}": term for i, term in enumerate(model.terms())}
    staged_predictions = F.array(*accumulate(map(F.col, terms)))
    curve_df = (
        _explode_predictions(
            binned_df.withColumns(terms), staged_predictions, "round_no"
        )
        .groupBy("round_no")
        .agg(
            *(F.count_if(in_split[split]).alias(f"{split}_rows") for split in SPLITS),
            *(
                F.avg(F.when(in_split[split], loss)).alias(f"{split}_loss")
                for split in SPLITS
            ),
            F.avg(F.when(in_split[TEST], _is_late())).alias("late_share"),
        )
    )
    rounds_df = create_local_df(
        scored_df.sparkSession, round_no=pa.array(rounds, "int32")
    )
    return rounds_df.join(curve_df, "round_no", "left").fillna(
        0, ["train_rows", "test_rows"]
    )


def sweep_penalties(
    scored_df: DataFrame, penalties: Sequence[int] = (1, 10, 100, 1000)
) -> DataFrame:
    """Return the mean prediction, share of late predictions and wait metrics for each penalty."""
    models = AsymmetricBoostingRegressor().fit_variants(
        filter_daytime_opens(train_rows(scored_df)),
        [{"penalty": penalty} for penalty in penalties],
    )
    binned_df = models[0].grid.with_cell(filter_test_split(scored_df))
    is_daytime = F.col("open_block") > NIGHT
    prediction = F.col("prediction")
    customers_df = (
        _explode_predictions(
            binned_df, F.array([model.prediction() for model in models]), "variant"
        )
        .groupBy("variant", "customer_id")
        .agg(
            F.min(wait_minutes(F.col("open_minute"), prediction)).alias("residual"),
            F.count_if(is_daytime).alias("n_daytime"),
            F.sum(F.when(is_daytime, prediction)).alias("predicted"),
            F.sum(F.when(is_daytime, _is_late())).alias("n_late"),
        )
    )
    daytime_means = [
        F.try_divide(F.sum("predicted"), F.sum("n_daytime")).alias("mean_prediction"),
        F.try_divide(F.sum("n_late"), F.sum("n_daytime")).alias("late_share"),
    ]
    metrics_df = compute_wait_metrics(customers_df, ["variant"], also=daytime_means)
    variants_df = create_local_df(
        scored_df.sparkSession,
        variant=range(len(penalties)),
        penalty=pa.array(penalties, "int32"),
    )
    return (
        variants_df.join(metrics_df, "variant", "left")
        .drop("variant")
        .fillna(0, ["n_customers"])
    )


def sample_candidates(
    n_candidates: int = 4, seed: int = SEED
) -> list[AsymmetricBoostingRegressor]:
    """Return the default estimator plus random-search candidates with log-uniform penalties."""
    rng = random.Random(seed)
    sampled = [
        AsymmetricBoostingRegressor(
            penalty=math.exp(rng.uniform(*map(math.log, PENALTY_RANGE))),
            rate=rng.uniform(*RATE_RANGE),
        )
        for _ in range(n_candidates - 1)
    ]
    return [AsymmetricBoostingRegressor(), *sampled]


def _fit_fold_grids(
    train_df: DataFrame,
    probabilities: Sequence[Column],
    estimator: AsymmetricBoostingRegressor,
) -> list[FeatureGrid]:
    """Fit each fold's grid on the other folds, using that fold's propensity model, in one pass."""
    columns = {
        f"{name} {i}": F.when(
            F.col("fold") != i, fold_prob if name == "fast_prob" else F.col(name)
        )
        for i, fold_prob in enumerate(probabilities)
        for name in estimator.features
    }
    edges = compute_cut_points(
        train_df.withColumns(columns), list(columns), estimator.max_bins
    )
    return [
        FeatureGrid({name: edges[f"{name} {i}"] for name in estimator.features})
        for i in range(len(probabilities))
    ]


def _predict_by_cell(
    binned_df: DataFrame, models: Sequence[Sequence[TreeEnsembleModel]]
) -> DataFrame:
    """Score each row with every model of its ``fold``, giving a ``prediction`` per ``candidate``.

    A single expression for the trees of several models is too large to run efficiently. Instead,
    they are evaluated once per distinct ``_cell`` and the results are broadcast, as in boosting.
    """
    join_keys = ["fold", "_cell"]
    prediction_cols = [f"_prediction_{i}" for i in range(len(models[0]))]

    def predict_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in map(pa.RecordBatch.drop_null, batches):
            for fold, fold_models in enumerate(models):
                fold_batch = batch.filter(batch["fold"].to_numpy() == fold)
                predictions = [
                    model.predict_cells(fold_batch["_cell"].to_numpy())
                    for model in fold_models
                ]
                yield pa.record_batch(
                    [*fold_batch.columns, *predictions], [*join_keys, *prediction_cols]
                )

    cells_df = binned_df.select(join_keys).distinct()
    schema = cells_df.withColumns(dict.fromkeys(prediction_cols, F.lit(0.0))).schema
    joined_df = binned_df.join(
        F.broadcast(cells_df.mapInArrow(predict_batches, schema)), join_keys, "left"
    )
    return _explode_predictions(joined_df, F.array(prediction_cols), "candidate")


def out_of_fold_predictions(
    folds_df: DataFrame,
    candidates: Sequence[AsymmetricBoostingRegressor],
    n_folds: int,
    hours: HourRange | None = None,
) -> DataFrame:
    """Return each row once per ``candidate``, scored by models trained without its ``fold``.

    The fold is also held out from the propensity model and bin edges. Candidates are trained
    together on opens in ``hours``, so they must share their features, bin count and tree count.
    """
    fold = F.col("fold")
    folds = range(n_folds)
    base_estimator = candidates[0]
    customers_df = checkpointed(aggregate_to_customers(folds_df, also=["fold"]))
    fit_tasks = [
        partial(PropensityClassifier().fit, customers_df.filter(fold != i))
        for i in folds
    ]
    probabilities = [
        model.probability()
        for model in run_concurrently(folds_df.sparkSession, *fit_tasks)
    ]

    binned_df = folds_df
    grids = _fit_fold_grids(
        filter_daytime_opens(folds_df, hours), probabilities, base_estimator
    )
    for i in folds:
        binned_df = grids[i].with_cell(
            binned_df.withColumn("fast_prob", probabilities[i]), f"cell_{i}"
        )
    train_cells = {f"cell_{i}": F.when(fold != i, F.col(f"cell_{i}")) for i in folds}
    train_df = filter_daytime_opens(binned_df, hours).withColumns(train_cells)
    models = [[candidate.start(grid) for candidate in candidates] for grid in grids]
    fit_boosted_trees(
        to_unit_counts(train_df, base_estimator.label), candidates, models
    )

    holdout_cell = F.coalesce(*(F.when(fold == i, F.col(f"cell_{i}")) for i in folds))
    holdout_df = binned_df.filter(fold.isin(*folds)).select(
        *folds_df.columns, holdout_cell.alias("_cell")
    )
    return _predict_by_cell(holdout_df, models).select(
        *folds_df.columns, "candidate", "prediction"
    )


def cross_validate(
    train_df: DataFrame,
    candidates: Sequence[AsymmetricBoostingRegressor],
    n_folds: int = 5,
    seed: int = SEED,
    hours: HourRange | None = None,
) -> DataFrame:
    """Return each candidate's mean wait per customer fold, flagging the best candidate on average.

    The wait metric has no usable gradient for training, but it can be used for model selection.
    """
    folds_df = train_df.withColumn(
        "fold", choice("fold", "customer_id", among=n_folds, seed=seed)
    )
    key_cols = ["candidate", "fold"]
    waits_df = compute_min_waits(
        out_of_fold_predictions(folds_df, candidates, n_folds, hours), key_cols
    )
    trials_df = create_local_df(
        train_df.sparkSession,
        candidate=pa.array(range(len(candidates)), "int32"),
        penalty=[float(candidate.penalty) for candidate in candidates],
        rate=[float(candidate.rate) for candidate in candidates],
    ).withColumn("fold", F.explode(F.sequence(F.lit(0), F.lit(n_folds - 1))))

    candidate_window = Window.partitionBy("candidate")
    rank_window = Window.orderBy(F.asc_nulls_last("average_mae"), "candidate")
    return (
        trials_df.join(compute_wait_metrics(waits_df, key_cols), key_cols, "left")
        .fillna(0, ["n_customers"])
        .withColumn("average_mae", F.avg("mae").over(candidate_window))
        .select(
            *key_cols,
            "penalty",
            "rate",
            F.sum("n_customers").over(candidate_window).alias("total_customers"),
            "n_customers",
            "mae",
            (F.rank().over(rank_window) == 1).alias("is_best"),
        )
    )


def hour_balanced_objective(
    train_df: DataFrame, penalty: float = LATE_PENALTY
) -> Objective:
    """Build an asymmetric loss objective that gives every open hour the same total weight."""

    def to_hour(minute: Column) -> Column:
        return F.pmod(F.floor(minute / 60), F.lit(24)).cast("int")

    hour_counts = dict(
        train_df.groupBy(to_hour(F.col("open_minute"))).count().collect()
    )
    mean_count = sum(hour_counts.values()) / max(len(hour_counts), 1)
    weights = F.lit(
        [mean_count / hour_counts[h] if h in hour_counts else 1.0 for h in range(24)]
    )

    def objective(actual: Column, prediction: Column) -> tuple[Column, Column]:
        gradient, hessian = asymmetric_grad_hess(actual, prediction, penalty)
        return weights[to_hour(actual)] * gradient, weights[to_hour(actual)] * hessian

    return objective


def reweighted_predictions(scored_df: DataFrame) -> DataFrame:
    """Return test rows with the hour-balanced ``prediction`` and the ``unweighted_prediction``.

    Morning opens are so frequent that they bias every prediction early. Balancing the hours allows
    later send times for customers who mostly open later in the day.
    """
    train_df = filter_daytime_opens(train_rows(scored_df))
    balanced, unweighted = AsymmetricBoostingRegressor().fit_variants(
        train_df, [{"objective": hour_balanced_objective(train_df)}, {}]
    )
    predictions = {
        "prediction": balanced.prediction(),
        "unweighted_prediction": unweighted.prediction(),
    }
    return (
        unweighted.grid.with_cell(filter_test_split(scored_df))
        .withColumns(predictions)
        .drop("cell")
    )
