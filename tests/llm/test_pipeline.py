"""Tests that each corpus pipeline stage processes the output of the previous stage."""

from __future__ import annotations

import pyarrow as pa

import corpus_pipeline
from tests.llm import corpus
from tests.llm.corpus import BENCHMARK_SCHEMA, replace_words, make_df, random_sentence


def run(spark, tmp_path, output_dir, rows):
    docs = (
        make_df(spark, rows)
        .toArrow()
        .append_column("n_chars", pa.nulls(len(rows), pa.int64()))
    )
    items = corpus.table([(1, random_sentence(20, "item"))], BENCHMARK_SCHEMA)
    data_dir = corpus.write_tables(tmp_path, documents=docs, benchmark=items)
    result = corpus_pipeline.run(spark, data_dir, output_dir)
    stages = [corpus.read(output_dir, name) for name, _ in corpus_pipeline.STAGES]
    assert all(stage.column_names == docs.column_names for stage in stages[:-1])
    assert result.columns == [*docs.column_names, "shard", "slot"]
    return stages


def test_applies_every_stage(spark, tmp_path, folder):
    clean_rows = [(i, random_sentence(100, i), "ab"[i % 2]) for i in range(40)]
    bad_rows = [
        (100, "spam " * 100, "a"),
        (101, replace_words(random_sentence(100, 0), 1, 1), "a"),
        (102, f"Home | News | About\n{random_sentence(100, 1)}", "b"),
        (103, f"{random_sentence(100, 103)} {random_sentence(20, 'item')}", "a"),
    ]
    stages = run(
        spark,
        tmp_path,
        folder,
        clean_rows + bad_rows + corpus.EDGE_CASE_ROWS + corpus.AMBIGUOUS_ROWS,
    )
    cleaned, deduplicated, decontaminated, mixed, sharded = (
        stage["doc_id"].to_pylist() for stage in stages
    )

    retained_ids = [*range(40), -7, -8, -10, -10, None, None]
    assert sorted(cleaned, key=str) == sorted(
        [*retained_ids, -8, 101, 102, 103], key=str
    )
    assert sorted(deduplicated, key=str) == sorted([*retained_ids, 103], key=str)
    assert sorted(decontaminated, key=str) == sorted(retained_ids, key=str)
    assert set(mixed) <= set(decontaminated) and mixed.count(0) == 3
    assert sorted(sharded, key=str) == sorted(mixed, key=str)
    assert all(row["n_chars"] == len(row["text"]) for row in stages[-1].to_pylist())


def test_handles_empty_corpus(spark, tmp_path, folder):
    assert [stage.num_rows for stage in run(spark, tmp_path, folder, [])] == [0] * 5
