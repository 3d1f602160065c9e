"""Tests for approximate and sampled exploration charts, and edge cases of the exact ones."""

from __future__ import annotations

from fractions import Fraction

import numpy as np
import pytest

from mailclock.operators.densities import kernel_density
from mailclock.operators.histograms import histogram, histogram_from_counts
from mailclock.operators.spread import compute_pairwise_correlations
from mailclock.plans import exploration, exploration_sql, labels_sql, quality_sql
from mailclock.plans.inputs_sql import HISTORY_EMAILS
from mailclock.plans.preparation import split_customers
from mailclock.runtime import create_local_df
from tests.helpers import assert_tables_equal, to_sorted_rows, run_sql


@pytest.fixture(scope="module")
def emails(sample_dir):
    return run_sql(
        f"WITH {HISTORY_EMAILS} SELECT * FROM emails", sample_dir
    ).to_pandas()


def test_histogram_uses_unit_range_for_constant_column(spark):
    bins = histogram(
        create_local_df(spark, g=[1] * 3, value=[5.0] * 3), ["g"], 2
    ).orderBy("bin")
    assert bins.collect() == [(1, 0, 4.5, 5.0, 0, 0.0), (1, 1, 5.0, 5.5, 3, 2.0)]


def test_histogram_falls_back_to_square_root_rule_when_iqr_is_zero(spark):
    counts = create_local_df(spark, value=[0, 10, 20], n=[1, 24, 1])
    bins = histogram_from_counts(counts).orderBy("bin").collect()
    assert [row.n for row in bins] == [1, 0, 24, 0, 1]


def test_kernel_density_returns_all_grid_points_across_data_gap(spark):
    values = [*np.linspace(0, 1, 5000), 10_000.0]
    df = create_local_df(
        spark, g=["outlier"] * len(values) + ["constant"] * 2, value=[*values, 1, 1]
    )
    curve = kernel_density(df, ["g"]).orderBy("point_no").collect()
    assert [(row.g, row.point_no) for row in curve] == [
        ("outlier", i) for i in range(100)
    ]
    assert curve[50].density == 0 < curve[99].density


def test_correlation_handles_large_offset_and_constant_column(spark):
    df = create_local_df(
        spark,
        g=[1] * 3,
        a=[1e9, 1e9 + 1, 1e9 + 2],
        b=[1.0, 2.0, 4.0],
        c=[0.1] * 3,
        n=[1, 2, 3],
    )
    rows = compute_pairwise_correlations(df, ["a", "b", "c"], ["g"], "n").collect()
    expected = np.corrcoef([0, 1, 1, 2, 2, 2], [1, 2, 2, 4, 4, 4])[0, 1]
    assert [row.correlation for row in rows] == [pytest.approx(expected), None, None]


def test_approx_quantiles_are_within_rank_error(spark, sample_dir, emails):
    rows = exploration.approx_feature_quantiles(spark, sample_dir).collect()
    assert len(rows) == 12
    for name, pct, n, estimate in rows:
        assert n == len(emails) and (emails[name] == estimate).any()
        assert (emails[name] < estimate).sum() <= (pct / 100 + 0.001) * n + 1
        assert (emails[name] <= estimate).sum() >= (pct / 100 - 0.001) * n - 1


def test_approx_distinct_customers_are_within_five_percent(spark, sample_dir):
    exact = to_sorted_rows(
        run_sql(exploration_sql.EXACT_CUSTOMERS_BY_OPEN_HOUR, sample_dir)
    )
    expected = {
        (kind, number): (n_rows, pytest.approx(n_customers, rel=0.05, abs=2))
        for kind, number, n_rows, n_customers in exact
    }
    actual = exploration.approx_customers_by_open_hour(spark, sample_dir).collect()
    assert {row[:2]: row[2:] for row in actual} == expected


def test_binned_kde_error_is_within_a_thousandth_of_peak_density(spark, sample_dir):
    train = run_sql(
        "SELECT * FROM labelled_emails WHERE split = 'train'", sample_dir
    ).to_pandas()
    curves = (
        exploration.approx_feature_density_by_label(spark, sample_dir)
        .toArrow()
        .to_pandas()
    )
    groups = curves.sort_values("point_no").groupby(
        ["label_name", "label_value", "feature"]
    )
    assert len(groups) == 10
    for (label, value, feature), curve in groups:
        x = train.loc[train[label] == value, feature].to_numpy()
        h = x.std(ddof=1) * len(x) ** -0.2
        grid = np.linspace(x.min() - 3 * h, x.max() + 3 * h, 100)
        exact = (
            np.exp(-(((grid[:, None] - x) / h) ** 2) / 2).mean(axis=1)
            / h
            / np.sqrt(2 * np.pi)
        )
        assert set(curve.n_values) == {len(x)}
        assert curve.grid_value.to_numpy() == pytest.approx(grid)
        assert curve.density.to_numpy() == pytest.approx(exact, abs=exact.max() / 1000)


def test_parallel_coordinates_sample(spark, sample_dir, emails):
    sample = (
        exploration.parallel_coordinates_sample(spark, sample_dir).toArrow().to_pandas()
    )
    daytime = emails[emails.open_hour.between(7, 23)]
    key_cols = ["open_hour", "customer_id", "slot"]
    joined = sample.merge(daytime, on=key_cols, validate="1:1").sort_values(key_cols)
    assert len(sample) == round(Fraction(len(daytime), 20))
    assert joined.row_no.tolist() == list(range(1, len(sample) + 1))
    for x, z in ((joined.x1, joined.z1), (joined.x2, joined.z2)):
        assert z.to_numpy() == pytest.approx(
            ((x - x.mean()) / x.std(ddof=0)).to_numpy()
        )


def test_prepared_train_and_test_have_similar_distributions(spark, sample_dir):
    bins = exploration.prepared_distributions(spark, sample_dir).toArrow().to_pandas()
    sums = bins.groupby("column_name")[["train_share", "test_share"]].sum()
    assert sums.to_numpy() == pytest.approx(np.ones((9, 2)))
    assert (bins.train_share - bins.test_share).abs().max() < 0.06


def test_report_uses_opens_from_training_customers_only(spark, sample_dir, folder):
    manifest = exploration.exploration_report(spark, sample_dir, folder).collect()
    charts = {
        row.chart: spark.read.parquet(f"{folder}/{row.chart}.parquet")
        for row in manifest
    }
    assert all(0 < row.n_rows == charts[row.chart].count() for row in manifest)

    train = run_sql(
        "SELECT * FROM mail_history SEMI JOIN train USING (customer_id)",
        sample_dir,
        train=split_customers(spark, sample_dir).where("split = 'train'").toArrow(),
    )
    m_filter = "column_name = 'm'"
    train_queries = {
        "timing_histograms": exploration_sql.TIMING_DENSITY_HISTOGRAMS,
        "open_hour_counts": exploration_sql.OPEN_HOUR_COUNTS,
        "delay_boxes_by_block": exploration_sql.DELAY_BOX_BY_BLOCK,
        "open_hour_densities_by_segment": exploration_sql.OPEN_HOUR_DENSITY_BY_SEGMENT,
        "label_funnel": labels_sql.LABEL_FUNNEL,
        "emails_sent_histogram": f"FROM ({exploration_sql.FEATURE_HISTOGRAMS}) WHERE {m_filter}",
        "fast_tail_histogram": exploration_sql.FAST_TAIL_DENSITY,
        "delay_gaps": exploration_sql.DELAY_VALUE_GAPS,
        "open_hour_boxes_by_emails_sent": exploration_sql.OPEN_HOUR_BOX_BY_EMAILS_SENT,
        "pair_grid_by_block": exploration_sql.EMAIL_PAIR_GRID_BY_BLOCK,
        "delay_densities_by_block": exploration_sql.DELAY_DENSITY_BY_BLOCK,
        "open_hour_boxes_by_x2_quartile": exploration_sql.OPEN_HOUR_BOX_BY_X2_QUARTILE,
        "x2_bins": labels_sql.X2_QUANTILE_BINS,
        "pair_grid_by_label": exploration_sql.EMAIL_PAIR_GRID_BY_LABEL,
        "email_feature_densities": exploration_sql.EMAIL_FEATURE_DENSITIES,
        "correlations_by_label": exploration_sql.FEATURE_CORRELATIONS_BY_LABEL,
        "habitual_pair_grid": exploration_sql.HABITUAL_PAIR_GRID,
    }
    all_customer_queries = {
        "column_profile": quality_sql.HISTORY_PROFILE,
        "feature_histograms": f"FROM ({exploration_sql.FEATURE_HISTOGRAMS}) WHERE NOT {m_filter}",
        "feature_grid_by_x3": exploration_sql.FEATURE_PAIR_GRID_BY_X3,
        "feature_densities_by_x3": exploration_sql.FEATURE_DENSITY_BY_X3,
    }
    for chart, sql in train_queries.items():
        assert_tables_equal(charts.pop(chart), run_sql(sql, folder, mail_history=train))
    for chart, sql in all_customer_queries.items():
        assert_tables_equal(charts.pop(chart), run_sql(sql, sample_dir))

    parsed_emails = run_sql(
        f"WITH {HISTORY_EMAILS} FROM readable", folder, mail_history=train
    )
    sent, hours = (
        parsed_emails[name].to_numpy() for name in ("sent_minute", "open_hour")
    )
    range_counts = np.bincount(np.digitize(sent, [0, 1440]), minlength=3)
    assert charts.pop("sent_minute_range").first() == tuple(range_counts)
    _, early, morning, evening, late = np.bincount(
        np.digitize(hours, [0, 7, 13, 24]), minlength=5
    )
    shares = charts.pop("block_shares").first()
    assert (shares.n_night, shares.n_morning, shares.n_evening) == (
        early + late,
        morning,
        evening,
    )
    assert shares.morning_share == pytest.approx(morning / (morning + evening))
    key_cols = ["customer_id", "slot", "open_hour"]
    sample = to_sorted_rows(charts.pop("parallel_coordinates").select(key_cols))
    assert len(sample) == round(Fraction(int(morning + evening), 20))
    assert set(sample) <= set(to_sorted_rows(parsed_emails.select(key_cols)))
    assert not charts
