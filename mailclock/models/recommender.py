"""The production model, which recommends a send time from customer features alone."""

from __future__ import annotations

from dataclasses import dataclass, field
from typing import Any, Self

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mailclock.functions.clock import send_minute
from mailclock.functions.features import all_finite
from mailclock.models.boosting import AsymmetricBoostingRegressor
from mailclock.models.ensemble import TreeEnsembleModel
from mailclock.models.propensity import PropensityClassifier, PropensityModel
from mailclock.models.stages import FittedModel, Learner
from mailclock.operators.emails import HourRange, filter_daytime_opens
from mailclock.schema import FEATURES


@dataclass(eq=False)
class SendTimeModel(FittedModel):
    """Adds ``fast_prob``, ``prediction`` and ``send_minute``, null unless all features are finite.

    Scoring needs no shuffle or Python UDF, and works the same on streaming DataFrames. ``training``
    records the training set's size and filter; the timing model stores its own hyperparameters.
    """

    propensity: PropensityModel
    timing: TreeEnsembleModel
    training: dict[str, Any] = field(default_factory=dict)

    def recommend(self, recipients_df: DataFrame) -> DataFrame:
        """Return one row per recipient with only ``customer_id`` and the three output columns."""
        return self.transform(recipients_df).select(
            "customer_id", "fast_prob", "prediction", "send_minute"
        )

    def to_state(self) -> dict[str, Any]:
        model_states = {
            "propensity": self.propensity.to_state(),
            "timing": self.timing.to_state(),
        }
        return {**model_states, "training": self.training}

    @classmethod
    def from_state(cls, state: dict[str, Any]) -> Self:
        propensity = PropensityModel.from_state(state["propensity"])
        return cls(
            propensity, TreeEnsembleModel.from_state(state["timing"]), state["training"]
        )

    def _transform(self, dataset: DataFrame) -> DataFrame:
        fast_prob = F.when(all_finite(FEATURES), self.propensity.probability())
        predictions_df = self.timing.transform(
            dataset.withColumn("fast_prob", fast_prob)
        )
        return predictions_df.withColumn(
            "send_minute", send_minute(F.col("prediction"))
        )


@dataclass(eq=False)
class SendTimeRecommender(Learner):
    """Fits the propensity model on labelled e-mails, then the timing model on opens in ``hours``.

    ``hours`` defaults to daytime.
    """

    timing: AsymmetricBoostingRegressor = field(
        default_factory=AsymmetricBoostingRegressor
    )
    hours: HourRange | None = None

    def fit_timing(self, scored_df: DataFrame) -> TreeEnsembleModel:
        """Fit only the timing model, on e-mails that already have a ``fast_prob`` column."""
        return self.timing.fit(filter_daytime_opens(scored_df, self.hours))

    def _fit(self, dataset: DataFrame) -> SendTimeModel:
        propensity = PropensityClassifier().fit(dataset)
        timing = self.fit_timing(propensity.transform(dataset))
        n_customers = F.count_distinct("customer_id").alias("n_customers")
        counts_df = dataset.agg(F.count("*").alias("n_rows"), n_customers)
        metadata = {
            "hours": list(self.hours or HourRange()),
            **counts_df.first().asDict(),
        }
        return SendTimeModel(propensity, timing, metadata)
