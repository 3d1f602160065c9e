"""Baseline (control) policy that samples a random send time near one of the daily open peaks."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mailclock.functions.clock import MINUTES_PER_DAY
from mailclock.functions.draws import SEED, standard_normal, uniform
from mailclock.models.stages import FittedModel, Learner
from mailclock.operators.copies import replicate_rows
from mailclock.operators.summaries import block_shares

# Mean and standard deviation, in minutes, of the email open peaks at 09:00 and 20:00.
MORNING_PEAK = (540, 120)
EVENING_PEAK = (1200, 180)


def floor_minute_of_day(time: Column) -> Column:
    """Round down to a whole minute of the day, mapping out-of-range times to midnight."""
    is_out_of_range = (time < 0) | (time >= MINUTES_PER_DAY)
    return F.when(is_out_of_range, 0).otherwise(F.floor(time)).cast("int")


@dataclass(eq=False)
class RandomPeakModel(FittedModel):
    """Adds ``morning_share``, ``peak`` and ``prediction``; all null if the share is unknown.

    Sampling is deterministic across runs and independent for each row, including duplicates.
    """

    morning_share: float | None
    morning: Sequence[float] = MORNING_PEAK
    evening: Sequence[float] = EVENING_PEAK
    seed: int = SEED

    def _transform(self, dataset: DataFrame) -> DataFrame:
        columns = dataset.columns
        replicated_df = replicate_rows(
            dataset.groupBy(columns).agg(F.count("*").alias("n")), columns
        )

        share = F.lit(self.morning_share).cast("double")
        is_morning = uniform("peak", *columns, "copy", seed=self.seed) < share
        z_score = standard_normal("time", *columns, "copy", seed=self.seed)

        def select_by_peak(morning: float | str, evening: float | str) -> Column:
            return F.when(is_morning, morning).when(~is_morning, evening)

        mean, stddev = map(select_by_peak, self.morning, self.evening)
        sampled_df = replicated_df.select(
            *columns,
            share.alias("morning_share"),
            select_by_peak("morning", "evening").alias("peak"),
            (mean + stddev * z_score).alias("prediction"),
        )
        return sampled_df.withColumn(
            "prediction", floor_minute_of_day(F.col("prediction"))
        )


@dataclass(eq=False)
class RandomPeakPolicy(Learner):
    """Baseline estimator that fits only the fraction of daytime opens that occur in the morning."""

    morning: Sequence[float] = MORNING_PEAK
    evening: Sequence[float] = EVENING_PEAK
    seed: int = SEED

    def _fit(self, dataset: DataFrame) -> RandomPeakModel:
        share = block_shares(dataset).first().morning_share
        return RandomPeakModel(share, self.morning, self.evening, self.seed)
