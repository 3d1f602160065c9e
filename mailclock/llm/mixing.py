"""Upsample and downsample documents so that each source reaches its target share of the words."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mailclock.functions.draws import SEED, uniform
from mailclock.llm.columns import count_words, unique_column_name
from mailclock.llm.tables import broadcast_if_small, create_literal_table, with_lookup
from mailclock.operators.ordering import with_running_total
from mailclock.sources.scratch import ScratchDir, stored


@dataclass(frozen=True)
class MixtureConfig:
    """Source weights and sampling limits for a data mixture.

    ``weights`` maps sources to weights; unlisted sources get weight 0. If it is a sequence, its
    values are assigned round-robin to the sources in code point order. Null is treated as a
    separate source and sorts last.

    The target size is ``budget`` times the corpus word count. Each source's sampling rate is capped
    at ``max_repeats``, and any shortfall is redistributed among the other sources by weight.
    """

    weights: Mapping[str | None, float] | Sequence[float]
    budget: float = 1.0
    max_repeats: float = 3.0
    seed: int = SEED

    def __post_init__(self) -> None:
        weights = (
            self.weights.values() if isinstance(self.weights, Mapping) else self.weights
        )
        if not weights or min(*weights, self.budget, self.max_repeats) < 0:
            raise ValueError(
                "A mixture needs weights, and none of its numbers may be negative."
            )


def _with_weights(
    sources: DataFrame, mixture: MixtureConfig, scratch: ScratchDir
) -> DataFrame:
    weights = mixture.weights
    if isinstance(weights, Mapping):
        rows = (
            {"source": name, "weight": float(weight)}
            for name, weight in weights.items()
        )
        weight_lookup = create_literal_table(
            scratch.spark, rows, "source string, weight double"
        )
        return with_lookup(sources, F.col("source"), weight_lookup).fillna(
            {"weight": 0.0}
        )
    ranked = with_running_total(
        sources, "rank", F.lit(1), [F.asc_nulls_last("source")], scratch
    )
    weight_array = F.lit([float(weight) for weight in weights])
    return ranked.withColumn("weight", weight_array[F.col("rank") % len(weights)]).drop(
        "rank"
    )


def _solve_words_per_weight(sources: DataFrame, mixture: MixtureConfig) -> float:
    """Find the words per unit weight by water-filling until uncapped sources use up the budget."""
    max_words = mixture.max_repeats * F.col("source_size")
    words_per_weight, prev_n_capped = 0.0, None
    while True:
        is_capped = words_per_weight * F.col("weight") > max_words
        total_words, n_capped, capped_words, uncapped_weight = sources.agg(
            F.sum("source_size"),
            F.count_if(is_capped),
            F.sum(F.when(is_capped, max_words).otherwise(0.0)),
            F.sum(F.when(~is_capped, F.col("weight"))),
        ).first()
        if n_capped == prev_n_capped or not uncapped_weight:
            return words_per_weight
        words_per_weight = max(
            words_per_weight,
            (mixture.budget * total_words - capped_words) / uncapped_weight,
        )
        prev_n_capped = n_capped


def compute_sampling_rates(docs: DataFrame, mixture: MixtureConfig) -> DataFrame:
    """Return ``source_size``, ``weight``, ``target`` and ``rate`` for each ``source``.

    ``source_size`` and ``target`` are word counts. ``rate`` is the expected number of copies of
    each document, or 0 for a source with no words.
    """
    sizes = docs.groupBy("source").agg(F.sum(count_words("text")).alias("source_size"))
    with ScratchDir(docs.sparkSession) as scratch:
        sources = scratch.store(_with_weights(scratch.store(sizes), mixture, scratch))
        allocation = _solve_words_per_weight(sources, mixture) * F.col("weight")
        size = F.col("source_size")
        max_rate = F.lit(float(mixture.max_repeats))
        rate = F.when(size > 0, F.least(allocation / size, max_rate)).otherwise(0.0)
        return stored(
            sources.withColumns(
                {"target": F.least(allocation, max_rate * size), "rate": rate}
            )
        )


def _with_copy_counts(
    docs: DataFrame, mixture: MixtureConfig, plan_col: str
) -> DataFrame:
    """Add a ``plan_col`` struct with the source's sampling statistics and the row's ``copies``."""
    rates = compute_sampling_rates(docs, mixture)
    rates = broadcast_if_small(
        rates.select("source", F.struct(*rates.columns).alias(plan_col))
    )
    rate = F.col(plan_col)["rate"]
    random_value = uniform("mix", "doc_id", "text", seed=mixture.seed)
    copies = F.floor(rate) + (random_value < rate - F.floor(rate)).cast("long")
    docs_with_rates = with_lookup(docs, F.col("source"), rates)
    return docs_with_rates.withColumn(
        plan_col, F.col(plan_col).withField("copies", copies)
    )


def plan_mix(docs: DataFrame, mixture: MixtureConfig) -> DataFrame:
    """Return ``doc_id``, ``size``, the :func:`compute_sampling_rates` columns and ``copies`` per row.

    ``copies`` is the source's rate after stochastic rounding: the integer part, plus one with
    probability equal to the fractional part. The random value is a hash of the document, so reruns
    and duplicate rows get the same result. ``size`` is the word count, which is 0 for null text.
    Empty input produces an empty plan.
    """
    plan = _with_copy_counts(docs.select("doc_id", "text", "source"), mixture, "plan")
    return plan.select("doc_id", count_words("text").alias("size"), "plan.*")


def mix_sources(docs: DataFrame, mixture: MixtureConfig) -> DataFrame:
    """Return each row of ``docs`` unchanged, repeated ``copies`` times as set by :func:`plan_mix`."""
    plan_col = unique_column_name(docs, "plan")
    exploded_copies = F.explode(
        F.array_repeat(F.lit(True), F.col(plan_col)["copies"].cast("int"))
    )
    return (
        _with_copy_counts(docs, mixture, plan_col)
        .withColumn(plan_col, exploded_copies)
        .drop(plan_col)
    )
