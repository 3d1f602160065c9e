"""Tests that per-cell out-of-fold predictions match a model fitted on the other folds."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from mailclock.models.boosting import AsymmetricBoostingRegressor
from mailclock.models.recommender import SendTimeRecommender
from mailclock.models.tuning import out_of_fold_predictions
from tests.helpers import assert_tables_equal, get_physical_plan

CANDIDATE_ESTIMATORS = [
    AsymmetricBoostingRegressor(n_trees=2, max_leaves=4, rate=r) for r in (0.3, 0.9)
]


@pytest.fixture(scope="module")
def folded(spark):
    return spark.range(3000).selectExpr(
        "id",
        "id DIV 5 AS customer_id",
        "int(customer_id % 2) AS fold",
        "sin(customer_id) AS x1",
        "if(customer_id % 50 = 0, NULL, cos(3 * customer_id)) AS x2",
        "int(customer_id % 7 % 4) AS x3",
        "int(x1 + sin(7 * customer_id) > 0) AS fast_responder",
        "int(800 + 200 * x1 + hash(id) % 150) AS open_minute",
        "int(id % 9 > 0) AS open_block",
    )


@pytest.fixture(scope="module")
def predicted(folded):
    return out_of_fold_predictions(folded, CANDIDATE_ESTIMATORS, 2)


def test_predictions_use_broadcast_join_instead_of_tree_traversal(predicted):
    plan = get_physical_plan(predicted)
    assert (
        "bit_count" not in plan and "Union" not in plan and "BroadcastHashJoin" in plan
    )


def test_fold_predictions_match_model_fitted_on_other_folds(folded, predicted):
    model = SendTimeRecommender(CANDIDATE_ESTIMATORS[1]).fit(folded.filter("fold = 1"))
    expected = model.transform(folded.filter("fold = 0")).select("id", "prediction")
    actual = predicted.filter("fold = 0 AND candidate = 1").select("id", "prediction")
    assert_tables_equal(actual, expected)
    assert predicted.selectExpr("count(*)", "count(prediction)").first() == (6000, 5880)
