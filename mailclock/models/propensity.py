"""Estimate each customer's probability of being a fast responder, a feature of the timing models.

The label is almost linear in x1 and x3, a relationship that trees learn poorly on their own.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from mailclock.functions.features import category_indicator
from mailclock.models.logistic import fit_logistic
from mailclock.models.stages import FittedModel, Learner
from mailclock.operators.ranking import accuracy, roc_auc
from mailclock.operators.sampling import train_rows
from mailclock.runtime import cached, create_local_df

# Outlier threshold for x1: distance from the median, in multiples of the p10-p90 range.
_FENCE = 100


def aggregate_to_customers(emails_df: DataFrame, also: Sequence[str] = ()) -> DataFrame:
    """Deduplicate e-mails by customer so that frequently mailed customers are not overweighted."""
    customers_df = emails_df.select(
        *also, "customer_id", "x1", "x3", "fast_responder"
    ).distinct()
    return customers_df.withColumn("x3_flag", category_indicator(F.col("x3")))


@dataclass(eq=False)
class PropensityModel(FittedModel):
    """Adds ``x3_flag``, the probability ``fast_prob`` and the predicted class ``fast_pred``."""

    weights: dict[str, float]
    n_cases: int

    def probability(self) -> Column:
        """Return the predicted probability as a column expression over ``x1`` and ``x3``."""
        terms = {
            "intercept": F.lit(1.0),
            "x1": F.col("x1"),
            "x3_flag": category_indicator(F.col("x3")),
        }
        log_odds = sum(terms[term] * weight for term, weight in self.weights.items())
        return 1 / (1 + F.exp(-log_odds))

    def coefficients(self, spark: SparkSession) -> DataFrame:
        """Return one row per term with its log-odds coefficient."""
        terms_df = create_local_df(
            spark, term=list(self.weights), coefficient=list(self.weights.values())
        )
        return terms_df.withColumn("n_cases", F.lit(self.n_cases).cast("long"))

    def validate(self, emails_df: DataFrame) -> DataFrame:
        """Compute customer-level AUC and accuracy for each split."""
        scored_df = self.transform(aggregate_to_customers(emails_df, also=["split"]))
        return (
            accuracy(scored_df, "fast_responder", "fast_pred", ["split"])
            .join(roc_auc(scored_df, "fast_responder", "fast_prob", ["split"]), "split")
            .select("split", "n_cases", "n_positive", "auc", "accuracy")
        )

    def _transform(self, dataset: DataFrame) -> DataFrame:
        score_cols = {
            "x3_flag": category_indicator(F.col("x3")),
            "fast_prob": self.probability(),
        }
        is_positive = F.col("fast_prob") > 0.5
        return dataset.withColumns(score_cols).withColumn(
            "fast_pred", is_positive.cast("int")
        )


@dataclass(eq=False)
class PropensityClassifier(Learner):
    """Unregularised logistic regression of ``fast_responder`` on ``x1`` and ``x3_flag``.

    Takes e-mail rows but counts each customer once. Raises ``ArithmeticError`` if the fit does not
    converge, rather than returning suboptimal weights.
    """

    max_iterations: int = 100
    tolerance: float = 1e-8

    def _fit(self, dataset: DataFrame) -> PropensityModel:
        with cached(
            aggregate_to_customers(dataset).select("x1", "x3_flag", "fast_responder")
        ) as customers_df:
            quantiles_expr = "percentile_approx(x1, array(0, 0.1, 0.5, 0.9, 1), 100)"
            n_cases, quantiles = customers_df.selectExpr(
                "count(*)", quantiles_expr
            ).first()
            weights = self._weights(customers_df, quantiles) if n_cases else [0.0] * 3
        return PropensityModel(
            dict(zip(["intercept", "x1", "x3_flag"], weights)), n_cases
        )

    def _weights(
        self, customers_df: DataFrame, quantiles: Sequence[float]
    ) -> list[float]:
        x1_min, p10, median, p90, x1_max = quantiles
        scale = p90 - p10 or 1.0
        scaled_x1 = f"((x1 - {median!r}D) / {scale!r}D)"
        fit = partial(
            fit_logistic,
            customers_df,
            "fast_responder",
            self.max_iterations,
            self.tolerance,
        )
        # A single outlier can stall Newton's method for hundreds of iterations. Fitting on clipped
        # values first gives a warm start where outliers no longer matter, if they follow the trend.
        weights = fit(
            ["1D", f"greatest(-{_FENCE}, least({scaled_x1}, {_FENCE}))", "x3_flag"]
        )
        if max(x1_max - median, median - x1_min) > _FENCE * scale:
            weights = fit(["1D", scaled_x1, "x3_flag"], hint=weights)
        intercept, slope, flag_weight = weights.tolist()
        return [intercept - slope * median / scale, slope / scale, flag_weight]


def with_propensity(emails_df: DataFrame) -> DataFrame:
    """Fit the propensity model on the train split and score both splits."""
    return PropensityClassifier().fit(train_rows(emails_df)).transform(emails_df)


def feature_aucs(emails_df: DataFrame) -> DataFrame:
    """Compute the univariate customer-level AUC of x1, x2 and x3_flag for each split."""
    customers_df = aggregate_to_customers(emails_df, also=["split", "x2"])
    long_df = customers_df.unpivot(
        ["split", "fast_responder"], ["x1", "x2", "x3_flag"], "feature", "value"
    )
    return roc_auc(long_df, "fast_responder", "value", ["split", "feature"])
