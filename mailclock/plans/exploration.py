"""Exploratory queries that produce chart data for feature and open time distributions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from mailclock.jobs.exploration import run_exploration
from mailclock.jobs.preparation import label_splits
from mailclock.operators import charts
from mailclock.operators.emails import drop_invalid_opens, parse_emails
from mailclock.operators.labels import label_history
from mailclock.operators.logs import parse_open_log
from mailclock.operators.quantiles import approx_quantiles
from mailclock.operators.sampling import train_rows, with_split
from mailclock.operators.summaries import approx_reach, rank_open_hours
from mailclock.plans.inputs import read_emails, read_history, read_labelled
from mailclock.runtime import resolve_output_dir
from mailclock.sources.tables import read_table


def exploration_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the data for every exploration chart in one run and list the output tables."""
    return run_exploration(
        read_history(spark, data_dir), resolve_output_dir(spark, output_dir)
    )


def feature_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute histograms of the three customer features and the number of emails sent."""
    return charts.feature_histograms(read_history(spark, data_dir))


def feature_pair_grid_by_x3(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the joint distribution of x1 and x2 per x3 category on a shared grid."""
    return charts.feature_grid(read_history(spark, data_dir))


def feature_density_by_x3(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact kernel density estimates (KDEs) of x1 and x2 per x3 category."""
    return charts.feature_densities(read_history(spark, data_dir))


def open_hour_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank open hours by frequency before cleaning, to reveal peaks and invalid hours."""
    return rank_open_hours(parse_emails(read_history(spark, data_dir)))


def timing_density_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute density histograms of the delay, sent minute and open hour."""
    return charts.timing_histograms(read_emails(spark, data_dir))


def fastest_fifth_emails(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the emails whose delay is below the 20th percentile."""
    fastest_opens = charts.filter_fastest_opens(read_emails(spark, data_dir))
    return fastest_opens.select("customer_id", "slot", "delay", "threshold")


def fast_tail_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a density histogram of delays below the 20th percentile, flagging empty bins."""
    return charts.fast_tail_histogram(read_emails(spark, data_dir))


def delay_value_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag delay values that never occur, at one-minute resolution to avoid binning artefacts."""
    return charts.delay_gaps(read_emails(spark, data_dir))


def open_hour_box_by_emails_sent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute box plot statistics of the open hour by number of emails sent."""
    return charts.open_hour_box_stats(read_emails(spark, data_dir), "n_sent")


def delay_box_by_block(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute box plot statistics of the delay per day part, with and without next-day opens."""
    return charts.delay_box_stats(read_emails(spark, data_dir))


def open_hour_box_by_x2_quartile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute box plot statistics of the open hour per x2 quartile."""
    return charts.x2_quartile_box_stats(read_emails(spark, data_dir))


def email_pair_grid_by_block(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise distributions of the features and the delay per day part."""
    return charts.day_part_pair_grid(read_emails(spark, data_dir))


def email_pair_grid_by_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise feature distributions by fast-responder label."""
    return charts.label_pair_grid(charts.customer_summary(read_emails(spark, data_dir)))


def habitual_pair_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise feature distributions for morning versus evening opens.

    Fast responders and night opens are excluded.
    """
    return charts.habitual_pair_grid(
        charts.customer_summary(read_emails(spark, data_dir))
    )


def feature_correlations_by_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute feature means and correlations by fast-responder label."""
    return charts.label_correlations(
        charts.customer_summary(read_emails(spark, data_dir))
    )


def open_hour_density_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute KDEs of the open hour for each side of the x2 median and each customer segment."""
    return charts.segment_hour_densities(label_history(read_history(spark, data_dir)))


def email_feature_densities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact feature KDEs by day part, by label and for habitual readers."""
    return charts.email_feature_densities(
        charts.customer_summary(read_emails(spark, data_dir))
    )


def delay_density_by_block(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact KDEs of the delay per day part."""
    return charts.delay_densities(read_emails(spark, data_dir))


def parallel_coordinates_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return an exact 5% sample of daytime emails with scaled features, ordered by open hour."""
    return charts.parallel_coordinates(read_emails(spark, data_dir))


def train_test_distributions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the distribution of every feature and label between the train and test splits."""
    emails = read_labelled(spark, data_dir)
    return charts.split_histograms(emails, emails.drop("customer_id", "split").columns)


def prepared_distributions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare train and test distributions for the splits preparation derives from the history."""
    emails = label_splits(with_split(read_history(spark, data_dir)))
    return charts.split_histograms(emails, emails.drop("customer_id", "split").columns)


def approx_feature_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate quantiles of x1, x2 and the delay in a single pass."""
    estimates = approx_quantiles(read_emails(spark, data_dir), ["x1", "x2", "delay"])
    return estimates.selectExpr("column_name", "pct", "n AS n_emails", "estimate")


def approx_customers_by_open_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct customers per open hour and per day part."""
    opens = parse_open_log(read_table(spark, data_dir, "mail_opens"))
    return approx_reach(drop_invalid_opens(opens))


def approx_feature_density_by_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate density curves of x1 and x2 for each class of the two training labels."""
    train = train_rows(read_labelled(spark, data_dir))
    return charts.class_densities(train, ["fast_responder", "open_block"], ["x1", "x2"])
