"""Fit, compare and apply send-time policies. All models are fitted on the train split only."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mailclock.functions.loss import Objective
from mailclock.jobs.modelling import run_learning_curve, run_modelling, run_experiment
from mailclock.jobs.recommendation import run_recommendation, run_retraining, run_tuning
from mailclock.models import tuning
from mailclock.models.baseline import RandomPeakPolicy
from mailclock.models.boosting import AsymmetricBoostingRegressor
from mailclock.models.forest import OpenDayPartForest, OpenTimeForest
from mailclock.models.intervals import QuantileTreeRegressor
from mailclock.models.propensity import (
    PropensityClassifier,
    feature_aucs,
    with_propensity,
)
from mailclock.models.segments import boost_segments, optimal_times_by_customer
from mailclock.operators.charts import predicted_hour_densities
from mailclock.operators.emails import filter_daytime_opens
from mailclock.operators.logs import (
    parse_open_log,
    deduplicate_opens,
    label_logged_emails,
)
from mailclock.operators.sampling import filter_test_split, train_rows
from mailclock.plans.inputs import read_history, read_labelled, read_logs
from mailclock.runtime import resolve_output_dir
from mailclock.sources.splits import write_prepared
from mailclock.sources.tables import read_table

_OPEN = ("customer_id", "open_minute", "open_block")


def _get_scored_splits(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    scored = with_propensity(read_labelled(spark, data_dir))
    return train_rows(scored), filter_test_split(scored)


def feature_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each feature's exact univariate ROC AUC against the fast-responder label."""
    return feature_aucs(read_labelled(spark, data_dir))


def propensity_coefficients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the fast-responder propensity model and return its coefficients."""
    model = PropensityClassifier().fit(train_rows(read_labelled(spark, data_dir)))
    return model.coefficients(spark)


def propensity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the fast-responder probability and class per e-mail, for downstream models."""
    return with_propensity(read_labelled(spark, data_dir)).select(
        "split", "customer_id", "open_minute", "x3_flag", "fast_prob", "fast_pred"
    )


def propensity_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute customer-level AUC and accuracy per split to validate the propensity model."""
    emails = read_labelled(spark, data_dir)
    return PropensityClassifier().fit(train_rows(emails)).validate(emails)


def random_baseline_policy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each test e-mail a random time near the morning or evening peak, as a baseline."""
    emails = read_labelled(spark, data_dir)
    model = RandomPeakPolicy().fit(train_rows(emails))
    return model.transform(
        filter_test_split(emails).select("customer_id", "open_minute")
    )


def open_time_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the open minute of each test e-mail with a random forest regressor."""
    train, test = _get_scored_splits(spark, data_dir)
    predictions = OpenTimeForest().fit(train).transform(test)
    return predictions.select("customer_id", "open_minute", "prediction")


def open_block_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Choose a morning or afternoon send for each test e-mail with a random forest classifier."""
    train, test = _get_scored_splits(spark, data_dir)
    predictions = OpenDayPartForest().fit(train).transform(test)
    return predictions.select(
        "customer_id", "open_block", "predicted_block", "prediction"
    )


def open_block_oob_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the random forest classifier's out-of-bag accuracy on the train split."""
    train, _ = _get_scored_splits(spark, data_dir)
    forest = OpenDayPartForest()
    return forest.oob_accuracy(train, forest.fit(train))


def asymmetric_boosting(
    spark: SparkSession, data_dir: str, objective: Objective | None = None
) -> DataFrame:
    """Predict each test e-mail's open minute by boosting with a 100x penalty on late predictions.

    ``objective`` overrides this loss with a custom gradient and hessian.
    """
    train, test = _get_scored_splits(spark, data_dir)
    model = AsymmetricBoostingRegressor(objective=objective).fit(
        filter_daytime_opens(train)
    )
    return model.transform(test).select(*_OPEN, "prediction")


def boosted_hour_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distribution of boosted predictions, which shows how conservative they are."""
    predictions = asymmetric_boosting(spark, data_dir).withColumn(
        "policy", F.lit("boosting")
    )
    return predicted_hour_densities(predictions, "n_emails").drop("policy")


def boosting_learning_curve(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute the loss per boosting round to check whether ten trees suffice. Resumable."""
    return run_learning_curve(
        read_labelled(spark, data_dir), resolve_output_dir(spark, output_dir)
    )


def segment_boosted_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each feature segment's send time after each of ten asymmetric boosting rounds."""
    return boost_segments(train_rows(read_labelled(spark, data_dir)))


def customer_expectile_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the time that minimises the asymmetric loss for each customer with logged opens."""
    return optimal_times_by_customer(
        parse_open_log(deduplicate_opens(read_table(spark, data_dir, "mail_opens")))
    )


def penalty_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sweep the lateness penalty to show the trade-off between late sends and wait time."""
    return tuning.sweep_penalties(with_propensity(read_labelled(spark, data_dir)))


def cross_validated_tuning(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tune penalty and learning rate by random search on five-fold cross-validated wait time."""
    train = train_rows(read_labelled(spark, data_dir))
    return tuning.cross_validate(train, tuning.sample_candidates())


def open_time_quantile_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict an open-minute interval per test e-mail, to show where a later send is safe."""
    train, test = _get_scored_splits(spark, data_dir)
    model = QuantileTreeRegressor().fit(filter_daytime_opens(train))
    return model.transform(test).select(*_OPEN, *model.levels)


def reweighted_boosting(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run boosting with rare open hours upweighted, so that evening readers are mailed later."""
    predictions = tuning.reweighted_predictions(
        with_propensity(read_labelled(spark, data_dir))
    )
    return predictions.select(*_OPEN, "prediction", "unweighted_prediction")


def train_and_compare_policies(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the labelled e-mails as CSV and run the modelling job to compare four policies."""
    emails = read_labelled(spark, data_dir)
    base_dir = resolve_output_dir(spark, output_dir)
    write_prepared(emails, f"{base_dir}/prepared")
    columns = emails.drop("split").columns
    return run_modelling(
        spark, f"{base_dir}/prepared", f"{base_dir}/policies", columns=columns
    )


def history_to_policy_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run the restartable end-to-end job from the wide history to the four-policy comparison."""
    return run_experiment(
        read_history(spark, data_dir), resolve_output_dir(spark, output_dir)
    )


def recommend_send_times(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit and save the model, then write a send time for every recipient from their features."""
    train = train_rows(read_labelled(spark, data_dir))
    recipients = read_table(spark, data_dir, "recipients")
    return run_recommendation(train, recipients, resolve_output_dir(spark, output_dir))


def tune_and_recommend(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Label the history, tune the boosted model, and score every recipient with the best model."""
    history = read_history(spark, data_dir)
    recipients = read_table(spark, data_dir, "recipients")
    return run_tuning(history, recipients, resolve_output_dir(spark, output_dir))


def retrain_from_logs(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Retrain on the live logs and promote the new model only if it lowers holdout wait time."""
    sends, opens, recipients = read_logs(spark, data_dir)
    emails = label_logged_emails(sends, opens, recipients)
    initial_train = train_rows(read_labelled(spark, data_dir))
    return run_retraining(
        emails, initial_train, recipients, resolve_output_dir(spark, output_dir)
    )
