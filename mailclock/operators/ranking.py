"""Evaluation metrics for binary classifiers."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from mailclock.runtime import cached, checkpointed, get_shuffle_partitions


def _with_range_bucket(df: DataFrame, column: str) -> DataFrame:
    """Add ``range_no``, a roughly equal-frequency bucket index that increases with ``column``."""
    n_buckets = max(get_shuffle_partitions(df.sparkSession), 2)
    levels = [i / n_buckets for i in range(1, n_buckets)]
    bounds = {
        -math.inf,
        0.0,
        math.inf,
        *df.approxQuantile(column, levels, 0.5 / n_buckets),
    }
    bucketizer = Bucketizer(
        splits=sorted(bounds), inputCol=column, outputCol="range_no"
    )
    return bucketizer.setHandleInvalid("keep").transform(df)


def roc_auc(
    df: DataFrame, label_col: str, score_col: str, by: Sequence[str] = ()
) -> DataFrame:
    """Compute the exact area under the ROC curve per group: ``n_positive, n_negative, auc``.

    AUC is the fraction of positive-negative pairs in which the positive scores higher, with ties
    counting as half. It is null if either class is absent. Rows are pre-aggregated by score, so a
    frequent score becomes a single row. Scores are then bucketed by range: pairs within a bucket
    are counted by that bucket's task, and pairs across buckets are derived from the bucket totals.
    """
    n_positive = F.col("n_positive")
    n_negative = F.col("n_negative")
    class_counts = [
        F.sum(n_positive).alias("n_positive"),
        F.sum(n_negative).alias("n_negative"),
    ]
    score_counts = df.groupBy(*by, score_col).agg(
        F.count_if(F.col(label_col) == 1).alias("n_positive"),
        F.count_if(F.col(label_col) == 0).alias("n_negative"),
    )

    bucket_window = Window.partitionBy(*by, "range_no").orderBy(score_col)
    with cached(score_counts):
        bucket_totals = checkpointed(
            _with_range_bucket(score_counts, score_col)
            .withColumn(
                "beaten", F.sum(n_negative).over(bucket_window) - n_negative / 2
            )
            .groupBy(*by, "range_no")
            .agg(*class_counts, F.sum(n_positive * F.col("beaten")).alias("wins"))
        )

    group_window = Window.partitionBy(*by).orderBy("range_no")
    group_totals = (
        bucket_totals.withColumn(
            "beaten", (F.sum(n_negative).over(group_window) - n_negative).cast("double")
        )
        .groupBy(*by)
        .agg(
            *class_counts,
            F.sum(F.col("wins") + n_positive * F.col("beaten")).alias("wins"),
        )
    )
    auc = F.try_divide("wins", n_positive.cast("double") * n_negative)
    return group_totals.select(*by, n_positive, n_negative, auc.alias("auc"))


def accuracy(
    df: DataFrame, label_col: str, prediction_col: str, by: Sequence[str] = ()
) -> DataFrame:
    """Compute the row count and classification accuracy per group."""
    is_correct = (F.col(label_col) == F.col(prediction_col)).cast("int")
    return df.groupBy(*by).agg(
        F.count("*").alias("n_cases"), F.avg(is_correct).alias("accuracy")
    )
