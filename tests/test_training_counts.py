"""Check that bin edges and label counts are exact while sorting or shuffling only a few rows."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from mailclock.models import boosting, label_counts
from mailclock.models.boosting import AsymmetricBoostingRegressor
from mailclock.operators import quantiles
from mailclock.runtime import create_local_df
from tests.helpers import assert_tables_equal


def record_input_rows(monkeypatch, module, func_name: str) -> list[int]:
    original_func = getattr(module, func_name)
    row_counts = []

    def spy(df, *args, **kwargs):
        row_counts.append(df.count())
        return original_func(df, *args, **kwargs)

    monkeypatch.setattr(module, func_name, spy)
    return row_counts


def test_count_labels_by_cell_matches_group_by(spark):
    counts = spark.range(0, 5 * label_counts.ROWS_PER_CHUNK, 1, 2).selectExpr(
        "nullif(id % 300, 7) AS a",
        "if(id % 3 = 0, NULL, id % 2 * 4000000000) AS b",
        "bigint(NULL) AS c",
        "double(nullif(id % 11, 5) - 3) AS label",
        "1 + id % 4 AS n",
    )
    by_cell = label_counts.count_labels_by_cell(counts, ["a", "b", "c"])
    actual = by_cell.selectExpr("set_no", "cell", "inline(arrays_zip(label, n))")
    exploded = counts.selectExpr(
        "posexplode(array(a, b, c)) AS (set_no, cell)", "label", "n"
    )
    expected = (
        exploded.dropna().groupBy("set_no", "cell", "label").agg(F.sum("n").alias("n"))
    )
    assert_tables_equal(actual, expected)


def test_boosting_looks_up_scores_once_per_cell(spark, monkeypatch):
    row_counts = record_input_rows(monkeypatch, boosting, "_with_scores")
    df = spark.range(4000).selectExpr("id % 4 AS x", "id DIV 4 AS open_minute")
    AsymmetricBoostingRegressor(["x"], n_trees=2).fit(df)
    assert row_counts == [4, 4]


def test_cut_points_sort_only_values_near_bin_edges(spark, monkeypatch):
    row_counts = record_input_rows(monkeypatch, quantiles, "with_running_total")
    x = np.append(np.random.default_rng(6).normal(size=20_000).round(4), [0.0] * 5000)
    values, counts = np.unique(x, return_counts=True)
    cum_counts = np.minimum(counts, len(values) // 16).cumsum()
    expected = values[
        np.unique(
            np.searchsorted(cum_counts * 16, cum_counts[-1] * np.arange(1, 16), "right")
        )
    ]
    assert quantiles.compute_cut_points(create_local_df(spark, x=x), ["x"], 16) == {
        "x": expected.tolist()
    }
    assert sum(row_counts) < len(values) / 20
