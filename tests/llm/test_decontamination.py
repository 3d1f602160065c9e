"""Tests for benchmark decontamination, using hand-computed cases and a brute-force SQL reference."""

from __future__ import annotations

import random

import pyarrow as pa

from mailclock.llm import decontamination, queries, queries_sql
from mailclock.llm.decontamination import benchmark_overlap, drop_contaminated
from tests.helpers import assert_tables_equal, to_sorted_rows
from tests.llm import corpus
from tests.llm.corpus import BENCHMARK_SCHEMA, make_df, random_sentence, table, words

BENCHMARK_ITEM = words(15, "item")


def assert_matches_sql(spark, data_dir):
    sql = queries_sql.BENCHMARK_CONTAMINATION
    expected = corpus.run_reference_sql(sql, data_dir, "documents", "benchmark")
    assert 0 < sum(expected["contaminated"].to_pylist()) < expected.num_rows
    assert_tables_equal(queries.benchmark_contamination(spark, data_dir), expected)


def test_matches_sql_on_sample_and_edge_cases(spark, small_dir, tmp_path):
    docs = [
        corpus.load_documents_with_edge_cases(small_dir),
        table(corpus.AMBIGUOUS_ROWS),
    ]
    edge_case_items = [
        (900, None),
        (901, "?!"),
        (None, random_sentence(20, "nameless")),
        (902, random_sentence(14, "one")),
    ]
    items = [
        corpus.read(small_dir, "benchmark").cast(BENCHMARK_SCHEMA),
        table(edge_case_items, BENCHMARK_SCHEMA),
    ]
    tables = {"documents": pa.concat_tables(docs), "benchmark": pa.concat_tables(items)}
    assert_matches_sql(spark, corpus.write_tables(tmp_path, **tables))


def test_small_vocabulary_with_saturated_bitmap_and_no_broadcast(
    spark, tmp_path, monkeypatch, as_if_large
):
    monkeypatch.setattr(decontamination, "MAX_BITMAP_CELLS", 1)
    monkeypatch.setattr("mailclock.llm.tables.MAX_BROADCAST_ROWS", 0)
    rng = random.Random(1)

    def make_text(n_words):
        return " ".join(rng.choices(["a", "A,", "b", "c"], [20, 20, 20, 1], k=n_words))

    items = [(i % 12, make_text(rng.randint(6, 18))) for i in range(25)] + [
        (30, "c"),
        (31, "c b"),
    ]
    docs = table([(i, make_text(i)) for i in range(120)])
    data_dir = corpus.write_tables(
        tmp_path, documents=docs, benchmark=table(items, BENCHMARK_SCHEMA)
    )
    assert_matches_sql(spark, data_dir)


def test_drops_five_percent_overlap_and_ignores_twelve_word_match(spark):
    quote = ", ".join(BENCHMARK_ITEM[1:14]).replace("a", "A")
    rows = [
        (1, f"{quote} {random_sentence(247, 1)}"),
        (1, f"{quote} {random_sentence(247, 1)}"),
        (2, f"{random_sentence(248, 2)} {quote}"),
        (3, " ".join(BENCHMARK_ITEM[:12])),
        (3, " ".join(BENCHMARK_ITEM)),
        (None, None),
    ]
    clean_df = drop_contaminated(
        make_df(spark, rows),
        make_df(spark, [(7, " ".join(BENCHMARK_ITEM))], BENCHMARK_SCHEMA),
    )
    assert_tables_equal(clean_df, make_df(spark, [rows[2], rows[3], rows[5]]))


def test_handles_empty_documents_or_benchmark(spark):
    docs = make_df(spark, [(1, "two words")])
    items = make_df(spark, [(1, "two")], BENCHMARK_SCHEMA)
    assert to_sorted_rows(benchmark_overlap(docs, items.limit(0))) == [
        (1, 2, 0, [], False)
    ]
    assert benchmark_overlap(docs.limit(0), items).count() == 0
