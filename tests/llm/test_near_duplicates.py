"""Tests for near-duplicate grouping, checked against the connected components of an all-pairs comparison."""

from __future__ import annotations

import random

import pytest

from mailclock.llm import queries, queries_sql, similarity
from mailclock.llm.components import connected_components
from mailclock.llm.near_duplicates import drop_near_duplicates, near_duplicate_groups
from mailclock.runtime import create_local_df
from mailclock.sources.scratch import ScratchDir
from tests.helpers import assert_tables_equal, get_physical_plan, to_sorted_rows
from tests.llm import corpus
from tests.llm.corpus import replace_words, make_df, random_sentence, words


def assert_matches_sql(spark, data_dir):
    expected = corpus.run_reference_sql(
        queries_sql.NEAR_DUPLICATES, data_dir, "documents"
    )
    assert_tables_equal(queries.near_duplicates(spark, data_dir), expected)
    return dict(
        zip(expected["doc_id"].to_pylist(), expected["component_id"].to_pylist())
    )


def test_matches_sql_on_sample_and_edge_cases(spark, small_dir, tmp_path):
    docs = corpus.load_documents_with_edge_cases(small_dir)
    groups = assert_matches_sql(spark, corpus.write_tables(tmp_path, documents=docs))
    assert [groups[i] for i in (-1, -2, -3, -4, -5)] == [-1, -2, -3, -5, -5]


@pytest.mark.parametrize("block_weight", [similarity.BLOCK_WEIGHT, 3000])
def test_finds_all_matches_in_skewed_buckets(
    spark, tmp_path, monkeypatch, block_weight
):
    monkeypatch.setattr(similarity, "BLOCK_WEIGHT", block_weight)
    chain_words = words(400, "chain")
    boundary_words = words(102, "edge")
    # These are similar enough to share LSH buckets, but each matches only its own edited copy.
    similar_texts = [
        replace_words(random_sentence(150, "base"), 6, i) for i in range(60)
    ]
    texts = [
        *(" ".join(boundary_words[:n]) for n in (102, 87, 73)),
        *(" ".join(chain_words[i : i + 100]) for i in range(0, 300, 6)),
        *similar_texts,
        *(replace_words(text, 3, ("copy", i)) for i, text in enumerate(similar_texts)),
        *(replace_words(random_sentence(150, "crowd"), i % 2, i) for i in range(100)),
    ]
    docs = corpus.table(enumerate(texts))
    groups = assert_matches_sql(spark, corpus.write_tables(tmp_path, documents=docs))
    assert [groups[i] for i in (0, 1, 2, 52, 172, 272)] == [0, 0, 2, 3, 112, 173]


def test_finds_pairs_that_do_not_match_the_bucket_pivot(spark, monkeypatch):
    monkeypatch.setattr(similarity, "BLOCK_WEIGHT", 2000)
    original_band_keys = similarity.band_keys
    monkeypatch.setattr(
        similarity, "band_keys", lambda *args: original_band_keys(*args) * 0
    )
    rows = [(i, replace_words(random_sentence(120, i // 3), 1, i)) for i in range(45)]
    groups_df = near_duplicate_groups(make_df(spark, rows)).select(
        "doc_id", "component_id"
    )
    assert dict(groups_df.collect()) == {i: i - i % 3 for i in range(45)}


def test_keeps_one_row_per_group_with_a_single_shuffle(spark, as_if_large):
    text = random_sentence(200, "text")
    expected_rows = [(3, text, "a"), (4, None), (5, None), *corpus.AMBIGUOUS_ROWS]
    duplicate_rows = [
        (3, text, "a"),
        (7, text.replace("a", "A")),
        (8, replace_words(text, 3, 1)),
        (None, text),
    ]
    deduplicated_df = drop_near_duplicates(
        make_df(spark, duplicate_rows + expected_rows)
    )
    # The second Exchange is for the keys of the retained rows.
    assert get_physical_plan(deduplicated_df).count("Exchange") == 2
    assert_tables_equal(deduplicated_df, make_df(spark, expected_rows))


def test_handles_empty_input(spark):
    assert drop_near_duplicates(make_df(spark, [])).count() == 0


def test_connected_components_of_long_chain_and_star(spark):
    chain = random.Random(1).sample(range(40), 40)
    edges = [
        *zip(chain, chain[1:]),
        *((500, i) for i in range(100, 300)),
        (7, 7),
        (None, 600),
    ]
    a, b = zip(*edges * 2)
    with ScratchDir(spark) as scratch:
        components = dict(
            to_sorted_rows(
                connected_components(create_local_df(spark, a=a, b=b), scratch)
            )
        )
    assert components == dict.fromkeys(chain, 0) | dict.fromkeys(
        [500, *range(100, 300)], 100
    )
