"""Tests for source mixing: per-source targets and per-document copy counts."""

from __future__ import annotations

from collections import Counter

import pytest

from mailclock.llm import queries, queries_sql
from mailclock.llm.mixing import (
    MixtureConfig,
    mix_sources,
    plan_mix,
    compute_sampling_rates,
)
from tests.helpers import assert_tables_equal
from tests.llm import corpus
from tests.llm.corpus import make_df


def test_targets_match_sql_on_sample_and_edge_cases(spark, small_dir, tmp_path):
    data_dir = corpus.write_tables(
        tmp_path, documents=corpus.load_documents_with_edge_cases(small_dir)
    )
    expected = corpus.run_reference_sql(queries_sql.MIX_TARGETS, data_dir, "documents")
    report = queries.source_mix(spark, data_dir)
    assert_tables_equal(report.select(expected.column_names), expected)
    assert (
        report.filter("taken > 3 * size").count()
        == 0
        < report.filter("copies = 3").count()
    )


def test_redistributes_shortfall_from_capped_sources(spark):
    # Of 1,000 words, sources B and a are capped at 450 in total; null and ä split the other 550 at 5:1.
    sizes = {"B": 120, "a": 30, "ä": 650, None: 200}
    docs = make_df(
        spark, [(1, "word " * size, source) for source, size in sizes.items()]
    )
    targets = dict(
        compute_sampling_rates(docs, queries.MIXTURE)
        .select("source", "target")
        .collect()
    )
    assert targets == pytest.approx(
        {"B": 360, "a": 90, "ä": 550 / 6, None: 5 * 550 / 6}
    )


def test_copy_counts_match_sampling_rates_regardless_of_partitioning(
    spark, monkeypatch, as_if_large
):
    rows = [
        (i, f"text {i}", ["hot", "hot", "rare", "unnamed"][i % 4]) for i in range(4000)
    ]
    docs = make_df(spark, [*rows, (None, None, None), (None, None, None)])
    mixture = MixtureConfig({"hot": 3, "rare": 5, "absent": 1})
    copies = dict(plan_mix(docs, mixture).select("doc_id", "copies").collect())
    for first_id, rate in [(0, 0.75), (2, 2.5), (3, 0)]:
        copy_counts = [copies[i] for i in range(first_id, 4000, 4)]
        assert sum(copy_counts) == pytest.approx(1000 * rate, abs=50)
        assert all(abs(n - rate) < 1 for n in copy_counts)

    monkeypatch.setattr("mailclock.llm.tables.MAX_BROADCAST_ROWS", 0)
    mixed_df = mix_sources(docs.repartition(5), mixture)
    assert mixed_df.columns == docs.columns
    assert Counter(row.doc_id for row in mixed_df.collect()) == Counter(copies)


def test_handles_empty_input_and_rejects_negative_weights(spark):
    assert mix_sources(make_df(spark, []), queries.MIXTURE).count() == 0
    with pytest.raises(ValueError, match="negative"):
        MixtureConfig([1, -1])
