"""Fit the send-time policies on the train table and compare their wait times on the test table."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import asdict
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mailclock.jobs.preparation import run_preparation
from mailclock.models.baseline import RandomPeakPolicy
from mailclock.models.boosting import AsymmetricBoostingRegressor
from mailclock.models.forest import OpenDayPartForest, OpenTimeForest
from mailclock.models.propensity import PropensityClassifier, PropensityModel
from mailclock.models.recommender import SendTimeRecommender
from mailclock.models.tuning import learning_curve
from mailclock.operators.charts import predicted_hour_densities
from mailclock.operators.emails import filter_daytime_opens
from mailclock.operators.labels import DEFAULT_RULE, ResponderRule
from mailclock.operators.sampling import filter_test_split, train_rows
from mailclock.operators.waits import compute_min_waits, compute_wait_metrics
from mailclock.runtime import cached, run_concurrently
from mailclock.schema import FEATURES, PREPARED_COLUMNS
from mailclock.sources.files import pin_settings
from mailclock.sources.splits import read_prepared
from mailclock.sources.tables import overwrite_table

_MODEL_INPUTS = (
    "split",
    "customer_id",
    *FEATURES,
    "open_minute",
    "open_block",
    "fast_responder",
)


def _to_policy_predictions(policy_name: str, predictions: DataFrame) -> DataFrame:
    prediction = F.col("prediction").cast("double")
    return predictions.select(
        F.lit(policy_name).alias("policy"), "customer_id", "open_minute", prediction
    )


def _predict_policies(
    scored: DataFrame, output_dir: str, learner: SendTimeRecommender
) -> DataFrame:
    """Fit the four policies concurrently, write their diagnostics and return test predictions."""
    train = train_rows(scored)
    test = filter_test_split(scored)

    def run_baseline() -> DataFrame:
        model = RandomPeakPolicy().fit(train)
        return _to_policy_predictions(
            "baseline", model.transform(test.select("customer_id", "open_minute"))
        )

    def run_regression_forest() -> DataFrame:
        return _to_policy_predictions(
            "regression_forest", OpenTimeForest().fit(train).transform(test)
        )

    def run_day_part_forest() -> DataFrame:
        forest = OpenDayPartForest()
        model = forest.fit(train)
        overwrite_table(
            forest.oob_accuracy(train, model), output_dir, "block_forest_oob"
        )
        return _to_policy_predictions("block_forest", model.transform(test))

    def run_boosting() -> DataFrame:
        predictions = _to_policy_predictions(
            "boosting", learner.fit_timing(train).transform(test)
        )
        overwrite_table(
            predicted_hour_densities(predictions, "n_emails"),
            output_dir,
            "boosting_hours",
        )
        return predictions

    policy_tasks = (
        run_baseline,
        run_regression_forest,
        run_day_part_forest,
        run_boosting,
    )
    return reduce(DataFrame.union, run_concurrently(scored.sparkSession, *policy_tasks))


def run_modelling(
    spark: SparkSession,
    prepared_dir: str,
    output_dir: str,
    *,
    learner: SendTimeRecommender | None = None,
    fmt: str = "csv",
    columns: Sequence[str] = PREPARED_COLUMNS,
) -> DataFrame:
    """Fit four send-time policies on the train table and compare their wait times on the test table.

    Writes the comparison to ``output_dir``, along with the propensity model's coefficients and
    validation metrics, the day-part forest's out-of-bag accuracy, the boosted model's predicted
    hours, and each policy's residual per test customer. ``learner`` sets the penalty, learning rate
    and hour range of the boosted policy.
    """
    learner = learner or SendTimeRecommender()
    prepared = read_prepared(spark, prepared_dir, fmt, columns)
    with cached(prepared.select(*_MODEL_INPUTS)) as emails:
        propensity_model = PropensityClassifier().fit(train_rows(emails))

        def write_propensity_reports() -> None:
            overwrite_table(
                propensity_model.coefficients(spark),
                output_dir,
                "propensity_coefficients",
            )
            overwrite_table(
                propensity_model.validate(emails), output_dir, "propensity_validation"
            )

        def write_residuals() -> DataFrame:
            predictions = _predict_policies(
                propensity_model.transform(emails), output_dir, learner
            )
            return overwrite_table(
                compute_min_waits(predictions, ["policy"]), output_dir, "residuals"
            )

        _, residuals = run_concurrently(
            spark, write_propensity_reports, write_residuals
        )
    return overwrite_table(
        compute_wait_metrics(residuals, ["policy"]), output_dir, "policy_comparison"
    )


def run_learning_curve(emails: DataFrame, checkpoint_dir: str) -> DataFrame:
    """Fit the boosted model, checkpointing after each tree, and return the loss per iteration.

    After an interruption, a rerun reuses the saved propensity model and resumes at the next tree.
    """
    propensity_model = PropensityModel.load_or_fit(
        PropensityClassifier(), train_rows(emails), f"{checkpoint_dir}/propensity"
    )
    scored = propensity_model.transform(emails)
    learner = AsymmetricBoostingRegressor(progress_dir=f"{checkpoint_dir}/boosting")
    return learning_curve(scored, learner.fit(filter_daytime_opens(train_rows(scored))))


def run_experiment(
    history: DataFrame,
    work_dir: str,
    *,
    rule: ResponderRule = DEFAULT_RULE,
    learner: SendTimeRecommender | None = None,
) -> DataFrame:
    """Run preparation, then modelling. The steps share only the persisted train and test tables.

    ``work_dir`` is tied to one version of the history and one ``rule``; a different rule is
    rejected. After an interruption, a rerun reuses any fully written tables.
    """
    spark = history.sparkSession
    prepared_dir = f"{work_dir}/prepared"
    pin_settings(spark, f"{work_dir}/rule.json", asdict(rule))
    customers = run_preparation(history, prepared_dir, rule=rule, resume=True).customers
    comparison = run_modelling(
        spark, prepared_dir, f"{work_dir}/policies", learner=learner
    )

    n_test_customers = F.lit(filter_test_split(customers).count()).cast("long")
    metric_columns = comparison.drop("policy").columns
    return comparison.select(
        "policy", n_test_customers.alias("split_customers"), *metric_columns
    )
