"""Check quantiles, sampling, row IDs and AUC against brute-force results across partitionings."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from mailclock.operators.copies import replicate_rows
from mailclock.operators.ordering import with_row_id
from mailclock.operators.quantiles import (
    compute_cut_points,
    exact_quantiles,
    quantile_bin,
)
from mailclock.operators.ranking import roc_auc
from mailclock.operators.sampling import (
    bottom_k_condition,
    sample_fraction,
    sample_n,
    with_shuffle_rank,
    with_split,
)
from mailclock.operators.scaling import standardize
from mailclock.plans.inputs import read_history
from mailclock.plans.preparation import shuffle_customers, split_customers
from mailclock.runtime import create_local_df
from tests.helpers import assert_tables_equal, to_sorted_rows

_RNG = np.random.default_rng(5)
SAMPLE_DISTRIBUTIONS = {
    "normal": _RNG.normal(size=20_000),
    "a third are one value": np.append(_RNG.normal(size=2000), [0.15] * 1000),
    "crowded far from zero": 1e9 + _RNG.random(50_000) * 1e-3,
    "every magnitude": _RNG.choice([-1, 1], 3000) * 10 ** _RNG.uniform(-300, 300, 3000),
    "neighbouring doubles": 1 + np.arange(50) * np.finfo(float).eps,
    "both zeros": np.array([-0.0, 0.0, -5e-324, 5e-324]),
    "one value": np.array([7.0]),
}


@pytest.mark.parametrize("name", SAMPLE_DISTRIBUTIONS)
def test_exact_quantiles(spark, name):
    levels = [0, 0.2, 0.25, 0.5, 0.999, 1]
    df = create_local_df(
        spark, x=[*SAMPLE_DISTRIBUTIONS[name], None, math.nan, math.inf]
    ).repartition(5)
    expected = np.quantile(SAMPLE_DISTRIBUTIONS[name], levels)
    assert exact_quantiles(df, "x", levels) == pytest.approx(
        expected, rel=1e-14, abs=1e-323
    )


def test_cut_points_give_equal_frequency_bins_regardless_of_partitioning(spark):
    columns = {
        "a": SAMPLE_DISTRIBUTIONS["normal"],
        "b": SAMPLE_DISTRIBUTIONS["crowded far from zero"][:20_000],
    }
    df = create_local_df(spark, **columns)
    cuts = compute_cut_points(df, ["a", "b"], 8)
    assert compute_cut_points(df.repartition(7), ["a", "b"], 8) == cuts
    for name, values in columns.items():
        assert np.bincount(np.digitize(values, cuts[name])) == pytest.approx(
            [2500] * 8, rel=0.05
        )


def test_cut_points_keep_rare_values_and_shift_with_the_data(spark):
    x = SAMPLE_DISTRIBUTIONS["normal"]
    df = create_local_df(
        spark, x=x, shifted=x + 10, code=[0] * (len(x) - 3) + [1, 7, 99], same=0 * x
    )
    cuts = compute_cut_points(df, df.columns, 64)
    assert len(cuts["x"]) == 63 and cuts["shifted"] == [edge + 10 for edge in cuts["x"]]
    assert (cuts["code"], cuts["same"]) == ([1, 7, 99], [])


def test_weighted_quantiles_match_repeated_rows(spark):
    values = _RNG.normal(size=500)
    weights = _RNG.integers(0, 30, 500)
    actual = exact_quantiles(
        create_local_df(spark, x=values, n=weights), "x", [0, 0.3, 0.5, 1], "n"
    )
    assert actual == pytest.approx(
        np.quantile(np.repeat(values, weights), [0, 0.3, 0.5, 1])
    )


def test_quantiles_binning_and_standardization_on_known_values(spark):
    df = create_local_df(spark, x=[1.0, 2.0, 3.0, 4.0, 5.0], constant=[0.1] * 5)
    assert exact_quantiles(df, "x", [0.2]) == pytest.approx([1.8])
    bins = df.select(quantile_bin(df, "x", 2), quantile_bin(df, "x", 4)).collect()
    assert bins == [(0, 0), (0, 0), (0, 1), (1, 2), (1, 3)]
    scaled = (
        standardize(df.repartition(3), {"x": "z", "constant": "zero"})
        .orderBy("x")
        .collect()
    )
    assert [row.z for row in scaled] == pytest.approx(np.arange(-2, 3) / math.sqrt(2))
    assert [row.zero for row in scaled] == [0] * 5


@pytest.mark.parametrize(("n", "n_train"), [(0, 0), (1, 0), (11, 7), (90, 63)])
def test_train_size_is_rounded_down_exactly(spark, n, n_train):
    assert with_split(spark.range(n), "id").filter("split = 'train'").count() == n_train


@pytest.mark.parametrize(("n", "size"), [(10, 0), (30, 2), (50, 2), (51, 3)])
def test_sample_size_rounds_half_to_even(spark, n, size):
    assert sample_fraction(spark.range(n), ["id"]).count() == size


def test_samples_are_nested_and_capped_at_table_size(spark):
    small, large, full = (
        set(to_sorted_rows(sample_n(spark.range(40), ["id"], n))) for n in (5, 20, 99)
    )
    assert (len(small), len(large), len(full)) == (5, 20, 40)
    assert small < large


def test_bottom_k_breaks_ties_by_key(spark):
    df = spark.range(30)
    selected_df = df.filter(
        bottom_k_condition(df, F.col("id") % 3, ["id"], lambda _: 13)
    )
    assert {i for (i,) in to_sorted_rows(selected_df)} == {*range(0, 30, 3), 1, 4, 7}


def test_split_is_unbiased_and_independent_of_partitioning(spark, sample_dir):
    split = split_customers(spark, sample_dir)
    in_train = np.array(
        [row.split == "train" for row in split.orderBy("customer_id").collect()]
    )
    assert in_train.sum() == 7 * len(in_train) // 10
    for half in np.array_split(in_train, 2):
        assert abs(half.mean() - 0.7) < 3 / math.sqrt(len(in_train))
    ids = read_history(spark, sample_dir).select("customer_id")
    assert_tables_equal(with_split(ids.repartition(7)), split)
    assert to_sorted_rows(with_split(ids, seed=34)) != to_sorted_rows(split)


@pytest.mark.usefixtures("as_if_large")
def test_shuffle_is_unbiased_permutation_independent_of_partitioning(spark, sample_dir):
    shuffled = shuffle_customers(spark, sample_dir)
    ranks = [row.shuffle_rank for row in shuffled.orderBy("customer_id").collect()]
    assert sorted(ranks) == list(range(1, len(ranks) + 1))
    assert abs(np.corrcoef(ranks, range(len(ranks)))[0, 1]) < 5 / math.sqrt(len(ranks))
    reshuffled = with_shuffle_rank(
        shuffled.select("customer_id").repartition(3), ["customer_id"]
    )
    assert_tables_equal(reshuffled.select(shuffled.columns), shuffled)


@pytest.mark.usefixtures("as_if_large")
def test_row_ids_follow_sort_order_across_range_partitions(spark):
    numbered = with_row_id(spark.range(5000).repartition(6), [F.desc("id")], start=10)
    assert sorted(numbered.collect()) == [(10 + i, 4999 - i) for i in range(5000)]


def test_replicate_rows_spreads_hot_key_across_partitions(spark):
    counts = create_local_df(spark, key=["rare", "even", "hot"], n=[1, 20, 1005])
    replicated = replicate_rows(counts, ["key"], chunk_size=10)
    expected = [(key, copy) for key, n in counts.collect() for copy in range(n)]
    assert sorted(replicated.collect()) == sorted(expected)
    partition_sizes = replicated.groupBy(F.spark_partition_id()).count().collect()
    assert max(n for _, n in partition_sizes) < 300


@pytest.mark.usefixtures("as_if_large")
def test_auc_matches_pairwise_definition_with_ties_counted_as_half(spark):
    labels = _RNG.integers(0, 2, 900)
    scores = np.where(_RNG.random(900) < 1 / 3, 0.0, _RNG.normal(labels).round(1))
    groups = ["mixed"] * 900 + ["no positives"]
    df = create_local_df(spark, g=groups, label=[*labels, 0], score=[*scores, 1.0])
    actual = dict(roc_auc(df, "label", "score", ["g"]).select("g", "auc").collect())
    pairwise_auc = (
        np.sign(scores[labels == 1, None] - scores[labels == 0]).mean() + 1
    ) / 2
    assert actual == {
        "mixed": pytest.approx(pairwise_auc, rel=1e-12),
        "no positives": None,
    }
