"""Feature binning for the tree models.

Trees split only on bin edges, so rows in the same grid cell are indistinguishable to them. A single
aggregation reduces a dataset of any size to counts per non-empty cell and label, and all training
runs on those counts. The representation is sparse, so empty cells have no cost.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mailclock.functions.features import is_finite
from mailclock.operators.quantiles import compute_cut_points

MAX_BINS = 255


@dataclass(frozen=True)
class FeatureGrid:
    """Left-closed bins for each feature, defined by their interior edges."""

    edges: Mapping[str, Sequence[float]]

    @classmethod
    def fit(cls, df: DataFrame, features: Sequence[str], max_bins: int) -> FeatureGrid:
        """Fit bins with :func:`compute_cut_points`; low-cardinality features get one per value."""
        return cls(compute_cut_points(df, features, max_bins))

    @property
    def shape(self) -> tuple[int, ...]:
        """The number of bins per feature."""
        return tuple(len(edges) + 1 for edges in self.edges.values())

    def with_cell(self, df: DataFrame, output_col: str = "cell") -> DataFrame:
        """Add each row's index into the flattened grid, or null if any feature is not finite."""
        value_exprs = {
            f"_value_{feature}": F.when(
                is_finite(feature), F.col(feature).cast("double")
            )
            for feature in self.edges
        }
        bin_cols = [f"_bin_{feature}" for feature in self.edges]
        # Bucketizer requires at least two bins, so a constant feature gets a dummy split. The
        # modulo below maps both of its bins back to 0.
        bucketizer = Bucketizer(
            splitsArray=[
                [-math.inf, *(edges or [0]), math.inf] for edges in self.edges.values()
            ],
            inputCols=list(value_exprs),
            outputCols=bin_cols,
        )
        cell = F.lit(0)
        for bin_col, n_bins in zip(bin_cols, self.shape):
            cell = cell * n_bins + F.col(bin_col).cast("long") % n_bins
        binned_df = bucketizer.transform(df.withColumns(value_exprs))
        return binned_df.select(*df.columns, cell.alias(output_col))

    def bins_sql(self, cell_col: str) -> list[str]:
        """Return one SQL expression per feature that extracts its bin index from ``cell_col``."""
        strides = [math.prod(self.shape[i + 1 :]) for i in range(len(self.shape))]
        return [
            f"int({cell_col} DIV {stride} % {n})"
            for stride, n in zip(strides, self.shape)
        ]


def count_cells(
    df: DataFrame, label_col: str, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Count training rows as ``n`` per ``group_cols``, ``cell`` and ``label``.

    A label in whole minutes has limited cardinality, which bounds the size of the result.
    """
    labelled_df = df.select(
        *group_cols, "cell", F.col(label_col).cast("double").alias("label")
    )
    # Count non-null rows instead of filtering first, so each row is binned only once.
    non_null_count = F.count(F.col("cell") + F.col("label"))
    return (
        labelled_df.groupBy(*group_cols, "cell", "label")
        .agg(non_null_count.alias("n"))
        .filter("n > 0")
    )
