"""End-to-end tests for the batch jobs and their output files."""

from __future__ import annotations

from pathlib import Path

import numpy as np
import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from mailclock import cli
from mailclock.jobs.modelling import run_experiment
from mailclock.jobs.preparation import ingest_exports, prepare_exports, run_preparation
from mailclock.jobs.recommendation import run_recommendation, run_retraining, run_tuning
from mailclock.models.boosting import AsymmetricBoostingRegressor
from mailclock.models.recommender import SendTimeModel, SendTimeRecommender
from mailclock.operators.emails import HourRange
from mailclock.operators.labels import ResponderRule, label_history
from mailclock.operators.sampling import train_rows, with_split
from mailclock.plans import modelling, modelling_sql, preparation, quality, quality_sql
from mailclock.plans.catalog import discover_queries
from mailclock.plans.inputs import read_history, read_labelled
from mailclock.plans.inputs_sql import HISTORY_EMAILS, WAIT_METRICS
from mailclock.plans.preparation_sql import (
    CLOCK_AUDIT_GIVEN_SPLIT,
    PREPARED_EMAILS_GIVEN_SPLIT,
)
from mailclock.schema import PREPARED_COLUMNS, TABLE_SCHEMAS
from mailclock.sources.exports import read_export_lines, read_wide_csv
from mailclock.sources.splits import read_prepared
from mailclock.sources.tables import read_table
from tests import awkward_tables
from tests.helpers import assert_tables_equal, to_sorted_rows, run_sql

POLICIES = {"baseline", "regression_forest", "block_forest", "boosting"}


def list_part_files(table_dir: str) -> set[str]:
    return {path.name for path in Path(table_dir).glob("part-*")}


@pytest.fixture
def export_files(tmp_path):
    """Write the edge-case exports to files, filling missing line numbers with blank lines."""
    export_dir = tmp_path / "in put"
    export_dir.mkdir()
    files: dict[str, dict[int, bytes]] = {}
    for name, line_no, text in awkward_tables.generate_tables()["export_lines"]:
        # These two synthetic bytes are deliberately invalid UTF-8.
        files.setdefault(name, {})[line_no] = (
            b"\xff\xfe" if text is None else text.encode()
        )
    for file_index, (name, lines) in enumerate(files.items()):
        newline = b"\r\n" if file_index % 2 else b"\n"
        content = b"".join(
            lines.get(i, b"") + newline for i in range(1, max(lines) + 1)
        )
        (export_dir / name).write_bytes(content)
    return str(export_dir)


def test_line_numbers_are_preserved_across_input_splits(
    spark, export_files, awkward_dir, set_conf
):
    set_conf("spark.sql.files.maxPartitionBytes", "2000")
    not_empty = "line_text IS NULL OR line_text != ''"
    expected = run_sql(f"SELECT * FROM export_lines WHERE {not_empty}", awkward_dir)
    assert_tables_equal(
        read_export_lines(spark, f"{export_files}/").where(not_empty), expected
    )


def test_export_report_reconciles_line_and_email_counts(
    spark, export_files, awkward_dir, folder
):
    [report] = prepare_exports(spark, export_files, folder).collect()
    history = run_sql(quality_sql.INGEST_HISTORY_EXPORTS, awkward_dir)
    rejected = run_sql(quality_sql.EXPORT_REJECTED_LINES, awkward_dir)
    assert_tables_equal(spark.read.parquet(f"{folder}/mail_history.parquet"), history)
    assert_tables_equal(
        spark.read.parquet(f"{folder}/rejected_lines.parquet"), rejected
    )

    assert report.n_files == len(list(Path(export_files).iterdir()))
    assert (report.n_customers, report.n_rejected) == (
        history.num_rows,
        rejected.num_rows,
    )
    assert report.train_customers == 7 * history.num_rows // 10
    assert report.train_customers + report.test_customers == report.n_customers
    hours = run_sql(f"WITH {HISTORY_EMAILS} SELECT open_hour FROM readable", folder)[
        0
    ].to_numpy()
    assert (report.n_emails, report.n_negative) == (len(hours), (hours < 0).sum())
    assert report.train_rows + report.test_rows + report.n_dropped == report.n_emails
    assert report.shared_customers == 0 < report.n_dropped < report.n_negative


CSV_EXPORTS = {
    "empty.csv": "",
    "jan/a.csv": "X1,X2,X3,M,TS1,TO1\n1,2,0,1,08:00,09:00\n",
    "jan/b.csv": "TO1,TS1,M,X3,X2,X1\n11:00,10:00,1,0,4,3\n",
    "z 100%+.csv": "X1,X2,X3,M,TS0,TO0\n5,6,0,1,12:00,13:00\n",
    "é.csv": "X1,X2,X3,M,TS1,TO1\n7,8,0,1,14:00,15:00\n9,10,0,1,16:00,17:00\n",
}


@pytest.mark.parametrize("in_pieces", [False, True])
def test_each_export_keeps_its_own_header_and_file_name(
    spark, tmp_path, folder, in_pieces
):
    export_dir = tmp_path / "exports"
    lines = [
        (name, *line)
        for name in CSV_EXPORTS
        for line in enumerate(CSV_EXPORTS[name].split("\n"), 1)
    ]
    lines = spark.createDataFrame(lines, TABLE_SCHEMAS["export_lines"])
    if in_pieces:
        writer = lines.coalesce(1).drop("line_no").write.option("maxRecordsPerFile", 1)
        writer.partitionBy("file_name").text(str(export_dir))
    else:
        (export_dir / "jan").mkdir(parents=True)
        for name, text in CSV_EXPORTS.items():
            (export_dir / name).write_text(text)

    report = prepare_exports(
        spark, str(export_dir), folder, in_pieces=in_pieces
    ).first()
    assert (report.n_files, report.n_customers, report.n_rejected) == (5, 5, 0)
    history = spark.read.parquet(f"{folder}/mail_history.parquet")
    assert_tables_equal(history, ingest_exports(lines, f"{folder}/from-lines").history)
    assert to_sorted_rows(history.select("customer_id", "file_name", "x1", "ts1")) == [
        (1, "jan/a.csv", 1, "08:00"),
        (2, "jan/b.csv", 3, "10:00"),
        (3, "z 100%+.csv", 5, "12:00"),
        (4, "é.csv", 7, "14:00"),
        (5, "é.csv", 9, "16:00"),
    ]


@pytest.mark.parametrize("name", ["_late.csv", "jan/.late.csv", "jan/_old/a.csv"])
def test_rejects_hidden_export_paths_that_spark_would_skip(spark, tmp_path, name):
    (tmp_path / name).parent.mkdir(parents=True, exist_ok=True)
    (tmp_path / name).write_text(CSV_EXPORTS["jan/a.csv"])
    with pytest.raises(ValueError, match="would skip"):
        read_export_lines(spark, str(tmp_path))


def test_read_wide_csv_assigns_customer_ids_in_file_order(spark, tmp_path, set_conf):
    set_conf("spark.sql.files.maxPartitionBytes", "300")
    header = "M,TO0,TO1,TS0,TS1,X1,X2,X3\n"
    lines = [f"1,09:{i:02d},,08:00,,{i}.5,NaN,3\n" for i in range(60)]
    (tmp_path / "a.csv").write_text(header + "".join(lines[:45]))
    (tmp_path / "b.csv").write_text(header + "".join(lines[45:]))
    history = read_wide_csv(spark, str(tmp_path))
    assert history.columns == [
        "customer_id",
        "x1",
        "x2",
        "x3",
        "m",
        "ts1",
        "ts2",
        "to1",
        "to2",
    ]
    assert sorted(history.collect()) == [
        (i + 1, i + 0.5, None, 3, 1, "08:00", None, f"09:{i:02d}", None)
        for i in range(60)
    ]


def test_reingestion_assigns_same_ids(spark, small_dir, folder):
    first_run = quality.ingest_history_exports(spark, small_dir, folder).toArrow()
    assert_tables_equal(
        quality.ingest_history_exports(spark, small_dir, folder), first_run
    )


def test_only_train_is_cleaned_and_rerun_overwrites_both_tables(
    spark, awkward_dir, folder
):
    splits = preparation.split_customers(spark, awkward_dir).toArrow()
    for _ in range(2):
        result = preparation.prepare_train_test(spark, awkward_dir, folder)
    valid_sql = f"{PREPARED_EMAILS_GIVEN_SPLIT} WHERE open_hour >= 0"
    assert_tables_equal(result, run_sql(valid_sql, awkward_dir, sides=splits))
    stored = read_prepared(spark, folder)
    assert_tables_equal(
        stored, run_sql(PREPARED_EMAILS_GIVEN_SPLIT, awkward_dir, sides=splits)
    )
    assert to_sorted_rows(stored.where("open_hour < 0").select("split").distinct()) == [
        ("test",)
    ]

    part_file = next(Path(folder, "train").glob("part-*.csv"))
    assert part_file.read_text().splitlines()[0] == ",".join(PREPARED_COLUMNS)
    stored_audit = spark.read.parquet(f"{folder}/clock_audit.parquet")
    assert_tables_equal(
        stored_audit, run_sql(CLOCK_AUDIT_GIVEN_SPLIT, awkward_dir, sides=splits)
    )


def test_both_splits_can_be_cleaned_and_written_as_parquet(spark, awkward_dir, folder):
    history = read_history(spark, awkward_dir)
    prepared = run_preparation(history, folder, fmt="parquet", clean_test=True)
    expected_sql = (
        f"WITH {HISTORY_EMAILS} SELECT {', '.join(PREPARED_COLUMNS)} FROM labelled"
    )
    assert_tables_equal(
        prepared.emails.drop("split"), run_sql(expected_sql, awkward_dir)
    )


def test_resume_with_different_seed_detects_train_test_overlap(
    spark, small_dir, folder
):
    history = read_history(spark, small_dir)
    run_preparation(history, folder)
    Path(folder, "test", "_SUCCESS").unlink()
    with pytest.raises(ValueError, match="in both tables"):
        run_preparation(history, folder, seed=34, resume=True)


def test_read_prepared_rejects_header_schema_mismatch(spark, small_dir, folder):
    columns = (
        preparation.prepared_csv_round_trip(spark, small_dir, folder)
        .drop("split")
        .columns
    )
    swapped = [columns[0], columns[2], columns[1], *columns[3:]]
    with pytest.raises(
        (Py4JJavaError, PySparkException), match="header does not conform"
    ):
        read_prepared(spark, folder, columns=swapped).collect()


def test_policy_comparison_favors_boosting_and_writes_all_reports(
    spark, sample_dir, folder
):
    comparison = modelling.train_and_compare_policies(spark, sample_dir, folder)
    mae = dict(comparison.select("policy", "mae").collect())
    assert set(mae) == POLICIES
    assert mae["boosting"] < min(mae["baseline"], mae["regression_forest"])

    def read_report(name):
        return spark.read.parquet(f"{folder}/policies/{name}.parquet")

    metrics_sql = (
        f"SELECT policy, count(*) AS n_customers, {WAIT_METRICS} FROM r GROUP BY policy"
    )
    assert_tables_equal(
        comparison, run_sql(metrics_sql, folder, r=read_report("residuals").toArrow())
    )
    for name in ("propensity_coefficients", "propensity_validation"):
        assert_tables_equal(
            read_report(name), run_sql(getattr(modelling_sql, name.upper()), sample_dir)
        )
    assert read_report("block_forest_oob").first().oob_accuracy > 0.6
    assert read_report("boosting_hours").count() == 24


def test_experiment_reuses_complete_tables_and_rebuilds_partial_ones(
    spark, sample_dir, folder
):
    prepared_dir = f"{folder}/prepared"
    sizes = run_preparation(read_history(spark, sample_dir), prepared_dir).sizes
    train_files = list_part_files(f"{prepared_dir}/train")
    Path(prepared_dir, "test", "_SUCCESS").unlink()
    # Simulate a truncated part file left by an interrupted write.
    Path(prepared_dir, "test", "part-99.csv").write_text("customer_id,x1\n12,0.")

    report = modelling.history_to_policy_report(spark, sample_dir, folder)
    rows = {row.policy: row for row in report.collect()}
    assert list_part_files(f"{prepared_dir}/train") == train_files
    assert set(rows) == POLICIES
    n = read_history(spark, sample_dir).count()
    counts = {(row.split_customers, row.n_customers) for row in rows.values()}
    assert counts == {(n - 7 * n // 10, sizes.test_customers)}
    assert rows["boosting"].mae < min(
        rows["baseline"].mae, rows["regression_forest"].mae
    )
    with pytest.raises(ValueError, match="other settings"):
        run_experiment(
            read_history(spark, sample_dir), folder, rule=ResponderRule(within=30)
        )


def test_recommendations_cover_all_recipients_and_match_saved_model(
    spark, sample_dir, folder
):
    recommendations = modelling.recommend_send_times(spark, sample_dir, folder)
    recipients = read_table(spark, sample_dir, "recipients")
    loaded_model = SendTimeModel.load_latest(spark, f"{folder}/models")
    assert_tables_equal(recommendations, loaded_model.recommend(recipients))

    rows = recommendations.join(recipients, "customer_id").toArrow().to_pandas()
    assert len(rows) == recipients.count()
    scorable = np.isfinite(rows[["x1", "x2", "x3"]]).all(axis=1)
    assert recommendations.dropna().count() == scorable.sum() < len(rows)
    assert (
        rows.loc[~scorable, ["fast_prob", "prediction", "send_minute"]]
        .isna()
        .all(axis=None)
    )
    assert (rows.send_minute == rows.prediction - 15)[scorable].all()
    assert rows.prediction[scorable].between(420, 660).mean() >= 0.8


def test_tuning_uses_best_candidate_for_recommendations(spark, sample_dir, folder):
    history = read_history(spark, sample_dir)
    recipients = read_table(spark, sample_dir, "recipients")
    rule = ResponderRule(within=30, min_blocks=1)
    hours = HourRange(6, 22)
    candidates = [AsymmetricBoostingRegressor(penalty=penalty) for penalty in (1, 200)]
    result = run_tuning(
        history, recipients, folder, rule=rule, hours=hours, candidates=candidates
    )
    [metrics] = result.select(result.columns[-5:]).distinct().collect()
    assert (
        metrics.penalty == 200
        and max(metrics.cv_mae, metrics.test_mae) < metrics.default_cv_mae
    )
    assert spark.read.parquet(f"{folder}/trials.parquet").count() == 10

    saved_model = SendTimeModel.load_latest(spark, f"{folder}/models")
    assert saved_model.timing.settings["penalty"] == 200
    assert (saved_model.training["hours"], saved_model.training["rule"]["within"]) == (
        [6, 22],
        30,
    )
    train = label_history(train_rows(with_split(history)), rule)
    expected = (
        SendTimeRecommender(candidates[1], hours).fit(train).recommend(recipients)
    )
    assert_tables_equal(
        spark.read.parquet(f"{folder}/recommendations.parquet"), expected
    )


def test_retrained_model_is_promoted_only_if_better(spark, folder):
    def create_opens_df(minute):
        features = (
            "double(id % 7) AS x1",
            "0D AS x2",
            "1 AS x3",
            "int(id % 2) AS fast_responder",
        )
        open_cols = (f"{minute} AS open_minute", "1 AS open_block")
        return spark.range(100).selectExpr("id AS customer_id", *features, *open_cols)

    recipients = create_opens_df(0).limit(3).withColumn("x1", F.nullifzero("x1"))
    recommender = SendTimeRecommender(AsymmetricBoostingRegressor(n_trees=1, rate=1))
    run_recommendation(create_opens_df(500), recipients, folder, recommender)

    def retrain():
        return to_sorted_rows(
            run_retraining(
                create_opens_df(700),
                create_opens_df(500),
                recipients,
                folder,
                recommender,
            )
        )

    assert retrain() == [
        ("current", 100, 100, 30, 30, 215, False, 0),
        ("retrained", 70, 70, 30, 30, 15, True, 2),
    ]
    assert retrain() == [
        ("current", 70, 70, 30, 30, 15, True, 2),
        ("retrained", 70, 70, 30, 30, 15, False, 0),
    ]
    stored = spark.read.parquet(f"{folder}/recommendations.parquet")
    assert to_sorted_rows(stored.select("customer_id", "send_minute")) == [
        (0, None),
        (1, 685),
        (2, 685),
    ]


def test_model_save_load_round_trip_preserves_predictions(spark, awkward_dir, folder):
    fitted = SendTimeRecommender().fit(read_labelled(spark, awkward_dir))
    fitted.save(folder)
    recipients = read_table(spark, awkward_dir, "recipients")
    loaded = SendTimeModel.load(folder)
    assert to_sorted_rows(loaded.recommend(recipients)) == to_sorted_rows(
        fitted.recommend(recipients)
    )


def test_command_line(spark, small_dir, export_files, folder, capsys, monkeypatch):
    captured_conf = {}
    monkeypatch.setattr(
        cli, "build_session", lambda _, conf: captured_conf.update(conf) or spark
    )
    cli.main(["list"])
    assert len(capsys.readouterr().out.splitlines()) == len(discover_queries())
    cli.main(
        [
            "run",
            "label_funnel",
            small_dir,
            "--save",
            f"{folder}/funnel",
            "--conf",
            "a=b=c",
        ]
    )
    assert captured_conf == {"a": "b=c"}
    assert spark.read.parquet(f"{folder}/funnel").count() == 4
    cli.main(["prepare", export_files, f"{folder}/prepared"])
    assert "n_rejected" in capsys.readouterr().out
    with pytest.raises(SystemExit):
        cli.main(["run", "label_funnel", small_dir, "--output-dir", folder])
