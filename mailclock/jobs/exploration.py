"""Compute the data for all exploratory charts in one run and write one table per chart."""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from mailclock.operators import charts
from mailclock.operators.audits import range_counts, profile_table
from mailclock.operators.emails import parse_emails
from mailclock.operators.labels import (
    compute_label_funnel,
    label_customers,
    label_history,
)
from mailclock.operators.sampling import train_rows, with_split
from mailclock.operators.summaries import block_shares, rank_open_hours
from mailclock.runtime import cached, run_concurrently, create_local_df
from mailclock.schema import FEATURES
from mailclock.sources.tables import overwrite_table

Charts = dict[str, Callable[[], DataFrame]]


def _build_feature_charts(history: DataFrame) -> Charts:
    return {
        "column_profile": lambda: profile_table(history),
        "feature_histograms": lambda: charts.feature_histograms(history, FEATURES),
        "feature_grid_by_x3": lambda: charts.feature_grid(history),
        "feature_densities_by_x3": lambda: charts.feature_densities(history),
    }


def _build_timing_charts(train: DataFrame, emails: DataFrame) -> Charts:
    raw_emails = parse_emails(train)
    return {
        "emails_sent_histogram": lambda: charts.feature_histograms(train, ["m"]),
        "open_hour_counts": lambda: rank_open_hours(raw_emails),
        "sent_minute_range": lambda: raw_emails.agg(
            *range_counts(F.col("sent_minute"))
        ),
        "timing_histograms": lambda: charts.timing_histograms(emails),
        "fast_tail_histogram": lambda: charts.fast_tail_histogram(emails),
        "delay_gaps": lambda: charts.delay_gaps(emails),
        "block_shares": lambda: block_shares(emails),
        "open_hour_boxes_by_emails_sent": lambda: charts.open_hour_box_stats(
            emails, "n_sent"
        ),
        "delay_boxes_by_block": lambda: charts.delay_box_stats(emails),
        "pair_grid_by_block": lambda: charts.day_part_pair_grid(emails),
        "delay_densities_by_block": lambda: charts.delay_densities(emails),
    }


def _build_label_charts(emails: DataFrame, customers: DataFrame) -> Charts:
    return {
        "parallel_coordinates": lambda: charts.parallel_coordinates(emails),
        "open_hour_boxes_by_x2_quartile": lambda: charts.x2_quartile_box_stats(emails),
        "open_hour_densities_by_segment": lambda: charts.segment_hour_densities(emails),
        "x2_bins": lambda: charts.x2_bins(customers),
        "label_funnel": lambda: compute_label_funnel(label_customers(emails)),
        "pair_grid_by_label": lambda: charts.label_pair_grid(customers),
        "email_feature_densities": lambda: charts.email_feature_densities(customers),
        "correlations_by_label": lambda: charts.label_correlations(customers),
        "habitual_pair_grid": lambda: charts.habitual_pair_grid(customers),
    }


def run_exploration(history: DataFrame, output_dir: str) -> DataFrame:
    """Write each chart to ``<output_dir>/<chart>.parquet``; write and return the ``charts`` manifest.

    Features are profiled over all customers. Charts involving opens use only the training split, to
    avoid leaking test data into modelling decisions.
    """

    def write_chart(name: str, build_chart: Callable[[], DataFrame]) -> int:
        observation = Observation()
        overwrite_table(
            build_chart().observe(observation, F.count("*").alias("n_rows")),
            output_dir,
            name,
        )
        return observation.get["n_rows"]

    spark = history.sparkSession
    train = train_rows(with_split(history))
    with cached(label_history(train)) as emails:
        customers = charts.customer_summary(emails)
        train_charts = _build_label_charts(emails, customers) | _build_timing_charts(
            train, emails
        )
        all_charts = train_charts | _build_feature_charts(history)
        row_counts = run_concurrently(
            spark, *(partial(write_chart, *chart) for chart in all_charts.items())
        )

    scopes = [
        "train" if name in train_charts else "all_customers" for name in all_charts
    ]
    manifest = create_local_df(
        spark, chart=list(all_charts), scope=scopes, n_rows=row_counts
    )
    return overwrite_table(manifest, output_dir, "charts")
