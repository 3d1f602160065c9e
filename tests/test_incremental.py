"""Tests that incremental jobs match a full load despite failures, replays and out-of-order data."""

from __future__ import annotations

import os
from contextlib import contextmanager
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from mailclock import schema
from mailclock.jobs.profiles import OpenProfiles
from mailclock.jobs.schedule import SendSchedule, split_revisions_into_batches
from mailclock.models.recommender import SendTimeModel
from mailclock.plans import incremental, incremental_sql
from mailclock.sources.keyed_table import KeyedTable
from mailclock.sources.tables import read_table, stream_table
from mailclock.streaming.logs import delays_job
from tests import awkward_tables
from tests.helpers import assert_tables_equal, to_sorted_rows, run_sql

TABLES = awkward_tables.generate_tables()
INCREMENTAL_TABLES = ("mail_history", "mail_sends", "mail_opens", "recipients")
N_BATCHES = 3


@pytest.fixture
def data_dir(tmp_path):
    static_tables = {
        name: rows for name, rows in TABLES.items() if name not in INCREMENTAL_TABLES
    }
    return awkward_tables.write(tmp_path / "data", static_tables)


def write_input_batch(data_dir: str, number: int) -> None:
    for name in INCREMENTAL_TABLES:
        awkward_tables.append_table_file(
            Path(data_dir), name, TABLES[name][number::N_BATCHES]
        )


def delete_last_commit(output_dir: str) -> None:
    """Delete the latest checkpoint commit to simulate a crash just before the batch commits."""
    [commits_dir] = Path(output_dir).glob("*-checkpoint/commits")
    last_batch_id = max(
        int(path.name) for path in commits_dir.iterdir() if path.name.isdigit()
    )
    for name in (str(last_batch_id), f".{last_batch_id}.crc"):
        (commits_dir / name).unlink(missing_ok=True)


@contextmanager
def stopping_at_write(monkeypatch, number: int):
    """Allow ``number - 1`` keyed table upserts, then fail the next and expect the job to raise."""
    original_upsert, calls = KeyedTable.upsert, []

    def failing_upsert(*args, **kwargs):
        calls.append(args)
        if len(calls) == number:
            raise InterruptedError("stopped by the test")
        original_upsert(*args, **kwargs)

    with monkeypatch.context() as patch:
        patch.setattr(KeyedTable, "upsert", failing_upsert)
        with pytest.raises(
            (InterruptedError, StreamingQueryException), match="by the test"
        ):
            yield


@pytest.mark.parametrize(
    "name",
    [
        "stream_prepare_history",
        "stream_email_delays",
        "stream_fast_responder_labels",
        "stream_daily_open_blocks",
        "stream_policy_waits",
    ],
)
def test_stream_matches_sql_after_each_batch_and_replay(spark, data_dir, folder, name):
    query = getattr(incremental, name)
    sql = getattr(incremental_sql, name.upper())
    for batch_index in range(N_BATCHES):
        write_input_batch(data_dir, batch_index)
        assert_tables_equal(query(spark, data_dir, folder), run_sql(sql, data_dir))
        if batch_index == 1:
            delete_last_commit(folder)


@pytest.mark.parametrize(
    "name",
    ["stream_fast_responder_labels", "stream_daily_open_blocks", "stream_policy_waits"],
)
def test_stream_recovers_from_failure_between_upserts(
    spark, data_dir, folder, name, monkeypatch
):
    query = getattr(incremental, name)
    sql = getattr(incremental_sql, name.upper())
    write_input_batch(data_dir, 0)
    query(spark, data_dir, folder)
    write_input_batch(data_dir, 1)
    with stopping_at_write(monkeypatch, 2):
        query(spark, data_dir, folder)
    assert_tables_equal(query(spark, data_dir, folder), run_sql(sql, data_dir))


def test_late_arriving_invalid_first_open_removes_email_and_customer(
    spark, tmp_path, folder
):
    earlier, later = sorted({row[3] for row in TABLES["mail_opens"]})[:2]
    awkward_tables.append_table_file(
        tmp_path, "mail_sends", [(1, 1, "08:00", earlier, earlier)]
    )
    for open_time, logged_at, expected in (
        ("08:10", later, [(1, 1, 1, 1, 0)]),
        ("?", earlier, []),
    ):
        awkward_tables.append_table_file(
            tmp_path, "mail_opens", [(1, 1, open_time, logged_at, later)]
        )
        labels = incremental.stream_fast_responder_labels(spark, str(tmp_path), folder)
        assert to_sorted_rows(labels) == expected


def test_new_file_with_old_modification_time_is_not_skipped(spark, data_dir, folder):
    write_input_batch(data_dir, 0)
    incremental.stream_prepare_history(spark, data_dir, folder)
    write_input_batch(data_dir, 1)
    os.utime(f"{data_dir}/mail_history.parquet/part-1.parquet", (0, 0))
    actual = incremental.stream_prepare_history(spark, data_dir, folder)
    assert_tables_equal(
        actual, run_sql(incremental_sql.STREAM_PREPARE_HISTORY, data_dir)
    )


def test_partitioned_table_supports_batch_and_streaming_reads(
    spark, awkward_dir, tmp_path, folder
):
    opens = read_table(spark, awkward_dir, "mail_opens")
    opens_with_day = opens.withColumn("day", F.dayofweek("received_at"))
    opens_with_day.write.parquet(f"{tmp_path}/mail_opens.parquet", partitionBy="day")
    assert_tables_equal(read_table(spark, str(tmp_path), "mail_opens"), opens)
    actual = incremental.stream_daily_open_blocks(spark, str(tmp_path), folder)
    assert_tables_equal(
        actual, run_sql(incremental_sql.STREAM_DAILY_OPEN_BLOCKS, awkward_dir)
    )


def test_running_stream_processes_one_file_per_trigger(spark, awkward_dir, folder):
    logs = [
        stream_table(spark, awkward_dir, name, 1)
        for name in ("mail_sends", "mail_opens")
    ]
    job = delays_job(*logs, folder)
    query = job.follow("100 milliseconds")
    try:
        query.processAllAvailable()
        assert "rocksdb" in str(
            query.recentProgress[0]["stateOperators"][0]["customMetrics"]
        )
    finally:
        query.stop()
    assert_tables_equal(
        job.read(), run_sql(incremental_sql.STREAM_EMAIL_DELAYS, awkward_dir)
    )
    assert spark.conf.get("spark.sql.streaming.stateStore.providerClass", None) is None


def test_streaming_recommendations_fit_model_only_once(spark, data_dir, folder):
    for batch_index in range(N_BATCHES):
        write_input_batch(data_dir, batch_index)
        actual = incremental.stream_recommend_send_times(spark, data_dir, folder)
        delete_last_commit(folder)
    assert [path.name for path in Path(folder, "models").iterdir()] == ["v1"]
    model = SendTimeModel.load_latest(spark, f"{folder}/models")
    assert_tables_equal(
        actual, model.recommend(read_table(spark, data_dir, "recipients"))
    )


def test_schedule_merge_is_idempotent_and_order_independent(spark, awkward_dir, folder):
    schedule = SendSchedule(spark, folder)
    first, second, third = split_revisions_into_batches(
        read_table(spark, awkward_dir, "send_plans")
    )
    for batch in (third, first, second, first):
        schedule.merge(batch)
    assert schedule.table.written(3).count() == 0
    expected = run_sql(incremental_sql.UPSERT_SEND_SCHEDULE, awkward_dir)
    assert_tables_equal(schedule.current(), expected)


def test_profiles_resume_after_failure_and_merge_late_data(
    spark, data_dir, folder, monkeypatch
):
    sql = incremental_sql.INCREMENTAL_OPEN_PROFILES
    table = OpenProfiles(spark, folder).table
    write_input_batch(data_dir, 0)
    with stopping_at_write(monkeypatch, 4):
        incremental.incremental_open_profiles(spark, data_dir, folder)
    assert list(table.versions()) == [0]

    write_input_batch(data_dir, 1)
    profiles = incremental.incremental_open_profiles(spark, data_dir, folder)
    assert_tables_equal(profiles, run_sql(sql, data_dir))
    committed_versions = table.versions()
    incremental.incremental_open_profiles(spark, data_dir, folder)
    assert table.versions() == committed_versions

    OpenProfiles(spark, folder).merge(read_table(spark, data_dir, "mail_opens"))
    assert_tables_equal(OpenProfiles(spark, folder).current(), run_sql(sql, data_dir))


def test_distinct_loads_with_same_month_and_size_are_each_merged_once(spark, folder):
    profiles = OpenProfiles(spark, folder)
    timestamp = TABLES["mail_opens"][0][3]
    for customer_id in (1, 2, 1, 2):
        row = (customer_id, 1, "08:00", timestamp, timestamp)
        profiles.catch_up(
            spark.createDataFrame([row], schema.TABLE_SCHEMAS["mail_opens"])
        )
    assert to_sorted_rows(profiles.current()) == [
        (1, 0, 1, 0, 480, 1),
        (2, 0, 1, 0, 480, 1),
    ]
    assert list(profiles.table.versions()) == [0, 1]


def test_key_lookup_prunes_partitions(spark, folder):
    table = KeyedTable(spark, folder, "k BIGINT", ["k"], partition=F.expr("k DIV 10"))
    table.upsert(spark.range(50).toDF("k"), 0)
    actual = table.read(wanted=spark.range(19, 21).toDF("k"))
    assert to_sorted_rows(actual) == [(19,), (20,)] and len(actual.inputFiles()) == 2
    assert table.read(wanted=spark.range(0).toDF("k")).count() == 0
    assert table.read().count() == 50


def test_keyed_table_inserts_updates_deletes_and_snapshots(spark, folder):
    table = KeyedTable(spark, folder, "k INT, v STRING", ["k"], max_changes=3)
    steps = [
        ({1: "a", 2: "b", 3: "c"}, [(1, "a"), (2, "b"), (3, "c")]),
        ({1: None, 2: "remove", 9: "remove"}, [(1, None), (3, "c")]),
        ({4: "d"}, [(1, None), (3, "c"), (4, "d")]),
        ({2: "back", 3: "remove"}, [(1, None), (2, "back"), (4, "d")]),
    ]
    assert to_sorted_rows(table.read()) == []
    for version, (changes, expected) in enumerate(steps):
        changes_df = spark.createDataFrame(changes.items(), table.schema)
        table.upsert(changes_df, version, remove=F.col("v") == "remove")
        assert to_sorted_rows(table.read()) == expected
    assert to_sorted_rows(table.read(before=2)) == steps[1][1]
    assert len(table.superseded()) == 3
    assert set(to_sorted_rows(table.differences(1))) == {
        (1, None, 1),
        (1, "a", -1),
        (2, "b", -1),
    }


def test_keyed_table_ignores_uncommitted_write(spark, folder):
    table = KeyedTable(spark, folder, "k INT, v STRING", ["k"])
    for version, value in enumerate(["complete", "torn"]):
        table.upsert(spark.createDataFrame([(1, value)], table.schema), version)
    (max(Path(folder).iterdir()) / "_SUCCESS").unlink()
    assert to_sorted_rows(table.read()) == [(1, "complete")]
    table.upsert(
        spark.createDataFrame([(2, "again")], table.schema), table.next_version()
    )
    assert to_sorted_rows(table.read()) == [(1, "complete"), (2, "again")]
