"""Tests for the scalability properties that jobs rely on for large, skewed tables."""

from __future__ import annotations

import re
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from mailclock.jobs.preparation import label_splits
from mailclock.operators import joins
from mailclock.operators.logs import pivot_logs_to_history
from mailclock.operators.quantiles import approx_quantiles
from mailclock.operators.sampling import with_split
from mailclock.plans import evaluation, labels, preparation, quality
from mailclock.plans.inputs import read_history, read_logs
from mailclock.runtime import cached, get_shared_dir
from mailclock.sources.files import glob_paths
from mailclock.sources.scratch import ScratchDir, stored
from tests.helpers import assert_tables_equal, get_physical_plan


@pytest.fixture
def skewed(spark):
    """Return 60,000 rows where a third have key 0 and all other keys have two rows each."""
    return spark.range(0, 60_000, 1, 16).selectExpr(
        "id", "if(id % 3 = 0, 0, id DIV 3 + 1) AS key"
    )


def largest_task_share(df) -> float:
    partition_sizes = [
        n for _, n in df.groupBy(F.spark_partition_id()).count().collect()
    ]
    return max(partition_sizes) / sum(partition_sizes)


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_skew_join_spreads_hot_key_and_matches_plain_join(spark, skewed, how):
    dimension = spark.range(18_000).selectExpr("id AS key", "-id AS attribute")
    assert joins.find_hot_keys(skewed, "key") == [0]
    joined = joins.join_dimension(skewed, dimension, "key", [0], "id", how)
    assert_tables_equal(joined, skewed.join(dimension, "key", how))
    assert largest_task_share(joined) < 0.16


@pytest.mark.usefixtures("as_if_large")
def test_summary_is_broadcast_only_below_row_threshold(skewed, monkeypatch):
    summary = skewed.groupBy("key").agg(F.max("id").alias("last"))
    broadcast_join_df = joins.join_summary(skewed, summary, ["key"])
    assert "hashpartitioning" not in get_physical_plan(broadcast_join_df)

    monkeypatch.setattr(joins, "MAX_BROADCAST_ROWS", 100)
    shuffle_join_df = joins.join_summary(skewed, summary, ["key"])
    assert "Broadcast" not in get_physical_plan(shuffle_join_df)
    assert_tables_equal(shuffle_join_df, broadcast_join_df)
    assert largest_task_share(shuffle_join_df) < 0.25


@pytest.mark.parametrize(("words", "most_keys"), [(1 << 20, 110), (16, 3000)])
def test_key_prefilter_keeps_all_rows_per_key_and_has_no_false_negatives(
    spark, skewed, monkeypatch, words, most_keys
):
    monkeypatch.setattr(joins, "KEY_FILTER_WORDS", words)
    filtered_df = joins.prefilter_by_keys(skewed, spark.range(100).toDF("key"))
    key_counts = dict(filtered_df.groupBy("key").count().collect())
    assert key_counts.keys() >= set(range(100)) and len(key_counts) <= most_keys
    assert key_counts.pop(0) == 20_000 and set(key_counts.values()) == {2}


def test_preparation_does_not_shuffle_history(spark, small_dir):
    prepared_df = label_splits(with_split(read_history(spark, small_dir)))
    timing_df = preparation.email_timing_features(spark, small_dir)
    assert "Exchange" not in get_physical_plan(prepared_df) + get_physical_plan(
        timing_df
    )


def test_per_customer_metrics_do_not_shuffle_by_customer(spark, small_dir):
    assert "Exchange" not in get_physical_plan(
        labels.fast_responder_labels(spark, small_dir)
    )
    queries = (labels.fast_open_block_matrix, labels.label_funnel)
    for query in (
        *queries,
        evaluation.fixed_time_policy_metrics,
        evaluation.send_time_sweep,
    ):
        plan = get_physical_plan(query(spark, small_dir))
        assert (
            "hashpartitioning(customer_id" not in plan and plan.count("zip_with(") == 1
        )


def test_partition_sketches_are_merged_in_two_levels(skewed, monkeypatch):
    monkeypatch.setattr("mailclock.runtime.SKETCHES_PER_MERGE", 2)
    assert joins.find_hot_keys(skewed, "key") == [0]
    [median] = approx_quantiles(skewed, ["id"], [50]).collect()
    assert (median.n, median.estimate) == (60_000, pytest.approx(30_000, abs=60))


def test_scratch_cleanup_deletes_temp_tables_and_keeps_stored_tables(spark):
    with ScratchDir(spark) as scratch:
        temp_df = scratch.store(spark.range(3))
        stored_df, [temp_file, *_] = stored(temp_df), temp_df.inputFiles()
    assert stored_df.count() == 3 and not glob_paths(spark, temp_file)


def test_scans_prune_unused_columns(spark, small_dir):
    assert "ReadSchema: struct<customer_id:bigint>" in get_physical_plan(
        preparation.split_customers(spark, small_dir)
    )
    assert "ReadSchema: struct<customer_id:bigint,split:string>" in get_physical_plan(
        quality.split_leakage_check(spark, small_dir)
    )


def test_filters_do_not_duplicate_array_expressions(spark, small_dir):
    assert (
        get_physical_plan(labels.habitual_opens(spark, small_dir)).count("zip_with(")
        == 1
    )
    rejected_plan = get_physical_plan(quality.export_rejected_lines(spark, small_dir))
    assert rejected_plan.count("split(") == 1


def test_latest_emails_limit_is_applied_before_customer_shuffle(spark, small_dir):
    plan = get_physical_plan(pivot_logs_to_history(*read_logs(spark, small_dir)))
    assert re.search(r"WindowGroupLimit .*15, Partial", plan)


def test_cached_unpersists_on_exit_unless_already_cached(spark):
    df = spark.range(17)
    with cached(df):
        with cached(df):
            pass
        assert df.storageLevel.useMemory
    assert not df.storageLevel.useMemory


def test_shared_dir_requires_checkpoint_dir_on_cluster():
    def make_fake_session(master, checkpoint_dir):
        recorded_dirs = []
        context = SimpleNamespace(
            master=master,
            getCheckpointDir=lambda: None,
            setCheckpointDir=recorded_dirs.append,
        )
        return SimpleNamespace(
            sparkContext=context, conf={"spark.checkpoint.dir": checkpoint_dir}
        )

    assert (
        get_shared_dir(make_fake_session("yarn", "hdfs:///shared/")) == "hdfs:///shared"
    )
    for master in ("yarn", "local-cluster[2,1,1024]"):
        with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
            get_shared_dir(make_fake_session(master, None))
