"""Model quality thresholds, evaluated on held-out customers from the sample tables."""

from __future__ import annotations

import math
from statistics import NormalDist

import numpy as np
import pytest

from mailclock.plans import modelling
from tests.helpers import run_sql


@pytest.fixture(scope="module")
def splits(sample_dir):
    emails = run_sql("SELECT * FROM labelled_emails", sample_dir).to_pandas()
    return emails[emails.split == "train"], emails[emails.split == "test"]


@pytest.fixture
def run(spark, sample_dir):
    return lambda query: query(spark, sample_dir).toArrow().to_pandas()


def daytime(rows):
    return rows[rows.open_block > 0]


def mean_loss(minutes, prediction) -> float:
    error = np.asarray(minutes - prediction)
    return (np.where(error < 0, 100, 1) * error**2).mean()


def best_constant_loss(minutes) -> float:
    return min(mean_loss(minutes, constant) for constant in np.arange(400, 800, 0.5))


def assert_same_keys(result, test, columns):
    assert sorted(result[columns].values.tolist()) == sorted(
        test[columns].values.tolist()
    )


def test_baseline_matches_bimodal_distribution(run, splits):
    train, test = splits
    result = run(modelling.random_baseline_policy)
    assert_same_keys(result, test, ["customer_id", "open_minute"])
    morning_share = (daytime(train).open_block == 1).mean()
    assert result.morning_share.unique() == pytest.approx([morning_share])
    assert abs((result.peak == "morning").mean() - morning_share) < 3 / math.sqrt(
        len(result)
    )
    for peak, normal in {
        "morning": NormalDist(540, 120),
        "evening": NormalDist(1200, 180),
    }.items():
        minutes = result.prediction[result.peak == peak]
        empirical_cdf = np.bincount(minutes, minlength=1440).cumsum() / len(minutes)
        expected_cdf = [
            normal.cdf(minute + 1) + 1 - normal.cdf(1440) for minute in range(1440)
        ]
        assert empirical_cdf == pytest.approx(
            expected_cdf, abs=3 / math.sqrt(len(minutes))
        )


def test_regression_forest_beats_mean_baseline(run, splits):
    train, test = splits
    result = run(modelling.open_time_forest)
    assert_same_keys(result, test, ["customer_id", "open_minute"])
    assert result.prediction.between(
        train.open_minute.min(), train.open_minute.max()
    ).all()
    forest_rmse, baseline_rmse = (
        math.sqrt(((result.open_minute - prediction) ** 2).mean())
        for prediction in (result.prediction, train.open_minute.mean())
    )
    assert forest_rmse <= 0.95 * baseline_rmse


def test_block_forest_beats_majority_class_on_test_set_and_out_of_bag(run, splits):
    train, test = splits
    result = run(modelling.open_block_forest)
    assert_same_keys(result, test, ["customer_id", "open_block"])
    assert set(zip(result.predicted_block, result.prediction)) == {(1, 435), (2, 795)}
    daytime_opens = daytime(result)
    accuracy = (daytime_opens.predicted_block == daytime_opens.open_block).mean()
    assert (
        accuracy >= daytime_opens.open_block.value_counts(normalize=True).max() + 0.05
    )

    oob = run(modelling.open_block_oob_accuracy).iloc[0]
    assert oob.n_rows == oob.n_scored == len(daytime(train))
    majority_share = daytime(train).open_block.value_counts(normalize=True).max()
    assert oob.majority_share == pytest.approx(majority_share)
    assert 89 <= oob.mean_trees <= 92
    assert oob.oob_accuracy >= majority_share + 0.05
    assert oob.oob_accuracy == pytest.approx(accuracy, abs=0.05)


def test_boosting_rarely_predicts_later_than_actual_open(run, splits):
    result = run(modelling.asymmetric_boosting)
    assert_same_keys(result, splits[1], ["customer_id", "open_minute", "open_block"])
    assert np.isfinite(result.prediction).all() and result.prediction.nunique() > 1
    minutes = daytime(result).open_minute
    prediction = daytime(result).prediction
    assert (prediction > minutes).mean() <= 0.2
    assert mean_loss(minutes, prediction) <= 1.5 * best_constant_loss(minutes)


def test_boosted_hour_distribution_peaks_in_the_morning(run, splits):
    histogram = run(modelling.boosted_hour_distribution)
    assert len(histogram) == 24 and histogram.n_emails.sum() == len(splits[1])
    assert (
        histogram.density * (histogram.hour_hi - histogram.hour_lo)
    ).sum() == pytest.approx(1)
    assert 7 < histogram.hour_lo[histogram.n_emails.idxmax()] < 10


def test_learning_curve_starts_from_zero_prediction_and_beats_best_constant(
    run, splits
):
    train, test = map(daytime, splits)
    curve = run(modelling.boosting_learning_curve).set_index("round_no").sort_index()
    assert curve.index.tolist() == list(range(11))
    assert set(zip(curve.train_rows, curve.test_rows)) == {(len(train), len(test))}
    assert curve.loc[
        0, ["train_loss", "test_loss", "late_share"]
    ].tolist() == pytest.approx(
        [mean_loss(train.open_minute, 0), mean_loss(test.open_minute, 0), 0]
    )
    assert curve.train_loss[10] < best_constant_loss(train.open_minute)


def test_higher_penalty_predicts_earlier_times(run, splits):
    sweep = run(modelling.penalty_sweep).set_index("penalty").sort_index()
    assert sweep.index.tolist() == [1, 10, 100, 1000]
    assert set(sweep.n_customers) == {splits[1].customer_id.nunique()}
    assert (sweep[["mean_prediction", "late_share"]].diff().iloc[1:] < 0).all(axis=None)
    assert sweep.mae[100] < sweep.mae[1]


def test_cross_validation_uses_every_customer_once_per_candidate(run, splits):
    trials = run(modelling.cross_validated_tuning)
    n_customers = splits[0].customer_id.nunique()
    fold_sizes = trials.pivot(index="candidate", columns="fold", values="n_customers")
    assert fold_sizes.shape == (4, 5) and (fold_sizes.nunique() == 1).all()
    assert set(fold_sizes.sum(axis=1)) == set(trials.total_customers) == {n_customers}
    assert fold_sizes.to_numpy() == pytest.approx(n_customers / 5, rel=0.15)
    assert (
        trials.query("candidate == 0")[["penalty", "rate"]].values.tolist()
        == [[100, 0.3]] * 5
    )
    assert trials.penalty.between(1, 1000).all() and trials.rate.between(0.1, 0.5).all()
    best_candidate = trials.groupby("candidate").mae.mean().idxmin()
    assert (trials.is_best == (trials.candidate == best_candidate)).all()


def test_intervals_are_calibrated_and_beat_constant_quantiles(run, splits):
    def pinball_loss(error, level):
        return np.maximum(level * error, (level - 1) * error).mean()

    train, test = splits
    result = run(modelling.open_time_quantile_intervals)
    assert_same_keys(result, test, ["customer_id", "open_minute", "open_block"])
    assert ((result.q10 <= result.q50) & (result.q50 <= result.q90)).all()
    result = daytime(result)
    model_loss = 0
    baseline_loss = 0
    for column, level in {"q10": 0.1, "q50": 0.5, "q90": 0.9}.items():
        assert (result.open_minute <= result[column]).mean() == pytest.approx(
            level, abs=0.05
        )
        model_loss += pinball_loss(result.open_minute - result[column], level)
        baseline_loss += pinball_loss(
            result.open_minute - daytime(train).open_minute.quantile(level), level
        )
    assert model_loss <= 0.95 * baseline_loss


def test_reweighting_predicts_later_times_for_evening_opens(run, splits):
    result = run(modelling.reweighted_boosting)
    assert_same_keys(result, splits[1], ["customer_id", "open_minute", "open_block"])
    shift_by_block = (
        (result.prediction - result.unweighted_prediction)
        .groupby(result.open_block)
        .mean()
    )
    assert shift_by_block[2] > max(shift_by_block[1], 15)
