"""Tests for toxicity scoring on held-out texts. Synthetic toxic examples are random words plus insults."""

from __future__ import annotations

import zlib

import numpy as np
import pytest

from mailclock.llm import queries
from mailclock.llm.toxicity import TrainingConfig, fit_toxicity, score_toxicity
from tests.helpers import assert_tables_equal
from tests.llm import corpus
from tests.llm.corpus import LABELS_SCHEMA, make_df

VOCABULARY = corpus.words(400, "vocabulary")
INSULTS = ["worthless", "disgusting", "pathetic"]


def text(seed: int, *extra_words: str) -> str:
    return " ".join([*np.random.default_rng(seed).choice(VOCABULARY, 80), *extra_words])


EXAMPLES = [(i, text(i, *[INSULTS[i % 3]] * 3 * (i % 4 == 0))) for i in range(200)]
TRUE_LABELS = [(i, int(i % 4 == 0)) for i in range(200)]


@pytest.fixture(scope="module")
def model(spark):
    edge_case_labels = [
        (0, 0),
        (1, None),
        (None, 1),
        (-1, 0),
        (-7, 0),
        (-8, 0),
        (999, 1),
    ]
    docs = make_df(spark, [*EXAMPLES, *corpus.EDGE_CASE_ROWS, *corpus.AMBIGUOUS_ROWS])
    return fit_toxicity(
        docs, make_df(spark, TRUE_LABELS + edge_case_labels, LABELS_SCHEMA)
    )


def test_detects_unseen_misspellings(spark, model):
    misspellings = ["worthlesss", "disgustng", "pathetik"]
    suffixes = [[], ["harmless", "unknown"], ["PATHETIC!"] * 3, misspellings * 2]
    docs = make_df(
        spark, [(i, text(500, *suffix)) for i, suffix in enumerate(suffixes)]
    )
    predictions = score_toxicity(docs, model).orderBy("doc_id").collect()
    assert [row.predicted for row in predictions] == [0, 0, 1, 1]


def test_edge_case_scores_depend_only_on_text(spark, model):
    rows = [*corpus.EDGE_CASE_ROWS, *corpus.AMBIGUOUS_ROWS]
    predictions = score_toxicity(make_df(spark, rows), model).collect()
    assert len(predictions) == len(rows) and all(
        0 <= row.score < 0.5 for row in predictions
    )
    scores = {row.doc_id: row.score for row in predictions}
    assert scores[-1] == scores[-2] == scores[-3] and scores[-4] == scores[-5]


def test_held_out_labels_do_not_leak_into_training(spark, tmp_path):
    def compute_scores(labels):
        tables = {
            "documents": corpus.table(EXAMPLES),
            "labels": corpus.table(labels, LABELS_SCHEMA),
        }
        return queries.toxicity_scores(
            spark, corpus.write_tables(tmp_path, **tables)
        ).toArrow()

    held_out = {i: zlib.crc32(str(i).encode()) % 5 == 0 for i, _ in TRUE_LABELS}
    baseline = compute_scores(TRUE_LABELS)
    assert_tables_equal(
        compute_scores([(i, toxic ^ held_out[i]) for i, toxic in TRUE_LABELS]), baseline
    )
    assert {row["doc_id"]: row["held_out"] for row in baseline.to_pylist()} == held_out


def test_recall_and_false_positive_rate_on_held_out_sample(spark, sample_dir):
    labels = spark.read.parquet(f"{sample_dir}/labels.parquet")
    predictions = (
        queries.toxicity_scores(spark, sample_dir)
        .filter("held_out")
        .join(labels, "doc_id")
    )
    positive_rates = dict(predictions.groupBy("toxic").avg("predicted").collect())
    assert positive_rates[1] > 0.6 and positive_rates[0] < 0.08


def test_training_respects_sample_limits_and_handles_empty_input(spark, model):
    docs = make_df(spark, EXAMPLES)
    labels = make_df(spark, TRUE_LABELS, LABELS_SCHEMA)
    row_limited_model = fit_toxicity(
        docs, labels, TrainingConfig(max_examples=1, steps=1)
    )
    byte_limited_model = fit_toxicity(
        docs, labels, TrainingConfig(max_bytes=1000, steps=1)
    )
    assert (
        0 < len(row_limited_model.buckets) == len(byte_limited_model.buckets) < 80 * 40
    )

    untrained_model = fit_toxicity(docs, labels.limit(0))
    assert {row.score for row in score_toxicity(docs, untrained_model).collect()} == {
        0.5
    }
    assert (
        score_toxicity(docs.limit(0), fit_toxicity(docs.limit(0), labels)).count() == 0
    )
