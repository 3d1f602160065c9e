"""Fit, tune or retrain the send-time model, and score the recipients.

The *active* model is the latest fully saved version in ``<output_dir>/models``. Scoring always
reloads it from storage, so the written tables match what later consumers of the model will get.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import asdict

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mailclock.jobs.preparation import run_preparation
from mailclock.models.boosting import AsymmetricBoostingRegressor
from mailclock.models.recommender import SendTimeModel, SendTimeRecommender
from mailclock.models.tuning import cross_validate, sample_candidates
from mailclock.operators.emails import HourRange
from mailclock.operators.labels import DEFAULT_RULE, ResponderRule
from mailclock.operators.sampling import filter_test_split, assign_split, train_rows
from mailclock.operators.waits import compute_min_waits
from mailclock.runtime import cached
from mailclock.sources.scratch import ScratchDir
from mailclock.sources.tables import overwrite_table

_COMPARISON_SCHEMA = (
    "model STRING, train_customers BIGINT, train_rows BIGINT, test_rows BIGINT,"
    " n_customers BIGINT, mae DOUBLE, is_active BOOLEAN, n_recommended BIGINT"
)


def load_or_fit_model(train: DataFrame, output_dir: str) -> SendTimeModel:
    """Load the active model, or fit one on ``train`` if none exists."""
    return SendTimeModel.load_or_fit(
        SendTimeRecommender(), train, f"{output_dir}/models"
    )


def write_recommendations(recipients: DataFrame, output_dir: str) -> DataFrame:
    """Overwrite ``recommendations`` with the active model's send time for every recipient."""
    model = SendTimeModel.load_latest(recipients.sparkSession, f"{output_dir}/models")
    return overwrite_table(model.recommend(recipients), output_dir, "recommendations")


def run_recommendation(
    train: DataFrame,
    recipients: DataFrame,
    output_dir: str,
    learner: SendTimeRecommender | None = None,
) -> DataFrame:
    """Fit a new active model with ``learner`` and write its recommendations."""
    model = (learner or SendTimeRecommender()).fit(train)
    model.save_version(train.sparkSession, f"{output_dir}/models")
    return write_recommendations(recipients, output_dir)


def run_tuning(
    history: DataFrame,
    recipients: DataFrame,
    output_dir: str,
    *,
    rule: ResponderRule = DEFAULT_RULE,
    hours: HourRange = HourRange(),
    candidates: Sequence[AsymmetricBoostingRegressor] | None = None,
) -> DataFrame:
    """Label the history, cross-validate on the train split, refit the best model and score with it.

    Every run overwrites ``prepared``, ``trials`` and ``recommendations`` and saves a new active
    model. The returned recommendations include the best hyperparameters and their mean wait times.
    """
    spark, candidates = history.sparkSession, candidates or sample_candidates()
    emails = run_preparation(history, f"{output_dir}/prepared", rule=rule).emails
    required_columns = {
        name
        for candidate in candidates
        for name in (*candidate.features, candidate.label)
    }
    with cached(
        train_rows(emails).drop(*{"split", "delay", "n_sent"} - required_columns)
    ) as train:
        trials = overwrite_table(
            cross_validate(train, candidates, hours=hours), output_dir, "trials"
        )
        cv_scores = sorted(trials.groupBy("candidate", "is_best").avg("mae").collect())
        [(best_index, _, cv_mae)] = [row for row in cv_scores if row.is_best]
        model = SendTimeRecommender(candidates[best_index], hours).fit(train)
    model.training["rule"] = asdict(rule)
    model.save_version(spark, f"{output_dir}/models")

    residuals = compute_min_waits(
        load_or_fit_model(train, output_dir).transform(filter_test_split(emails))
    )
    tuning_summary = {
        "penalty": candidates[best_index].penalty,
        "rate": candidates[best_index].rate,
        "cv_mae": cv_mae,
        "default_cv_mae": cv_scores[0][-1],
        "test_mae": residuals.agg(F.avg("residual")).first()[0],
    }
    recommendations = write_recommendations(recipients, output_dir)
    return recommendations.select(
        "customer_id",
        F.col("prediction").isNotNull().alias("is_scorable"),
        *recommendations.drop("customer_id").columns,
        *(
            F.lit(value).cast("double").alias(name)
            for name, value in tuning_summary.items()
        ),
    )


def run_retraining(
    emails: DataFrame,
    initial_train: DataFrame,
    recipients: DataFrame,
    output_dir: str,
    learner: SendTimeRecommender | None = None,
) -> DataFrame:
    """Fit a challenger on 70% of the customers in labelled ``emails`` and evaluate it on the rest.

    The challenger is saved in ``challengers`` and promoted to active only if its mean wait time is
    lower than the current model's. If there is no current model, one is fitted on ``initial_train``.
    Writes both models' ``residuals``, the active model's ``recommendations``, and the returned
    ``comparison``.
    """
    spark = emails.sparkSession
    learner = learner or SendTimeRecommender()
    models = {"current": load_or_fit_model(initial_train, output_dir)}
    with ScratchDir(spark) as scratch:
        emails = scratch.store(emails)
        emails = emails.withColumn(
            "split", assign_split(emails.select("customer_id").distinct())
        )
        learner.fit(train_rows(emails)).save_version(spark, f"{output_dir}/challengers")
        models["retrained"] = SendTimeModel.load_latest(
            spark, f"{output_dir}/challengers"
        )

        test = filter_test_split(emails)
        current_preds, retrained_preds = (
            models[key].transform(test).withColumn("model", F.lit(key))
            for key in models
        )
        residuals = overwrite_table(
            compute_min_waits(current_preds.union(retrained_preds), ["model"]),
            output_dir,
            "residuals",
        )
        n_test = test.count()

    metrics = dict.fromkeys(models, (0, None))
    metrics |= (
        residuals.groupBy("model")
        .agg(F.struct(F.count("*"), F.avg("residual")))
        .collect()
    )
    (n_customers, current_mae), (_, retrained_mae) = metrics.values()
    active_name = (
        "retrained" if n_customers and retrained_mae < current_mae else "current"
    )
    if active_name == "retrained":
        models[active_name].save_version(spark, f"{output_dir}/models")
    n_recommended = write_recommendations(recipients, output_dir).dropna().count()

    rows = [
        (
            name,
            model.training["n_customers"],
            model.training["n_rows"],
            n_test,
            *metrics[name],
        )
        + ((True, n_recommended) if name == active_name else (False, 0))
        for name, model in models.items()
    ]
    return overwrite_table(
        spark.createDataFrame(rows, _COMPARISON_SCHEMA), output_dir, "comparison"
    )
