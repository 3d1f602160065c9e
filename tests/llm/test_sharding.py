"""Tests that sharding is balanced, complete and deterministic, with a small edge cut."""

from __future__ import annotations

import zlib
from collections import defaultdict
from itertools import combinations

import pytest

from mailclock.llm import queries
from mailclock.llm.sharding import shard_documents
from mailclock.runtime import create_local_df
from tests.helpers import assert_tables_equal
from tests.llm import corpus
from tests.llm.corpus import make_df, random_sentence


def assert_shards_balanced(assignments, sizes, n_shards):
    slots_by_shard = defaultdict(list)
    shard_sizes = [0] * n_shards
    for row, size in zip(assignments, sizes):
        slots_by_shard[row.shard].append(row.slot)
        shard_sizes[row.shard] += size
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )
    assert max(shard_sizes) <= sum(sizes) / n_shards + max(sizes)


def get_row_sizes(rows):
    return [len((row.text or "").encode()) + 1 for row in rows]


def test_balances_sample_documents_and_colocates_duplicates(spark, sample_dir):
    assignments = queries.document_shards(spark, sample_dir).collect()
    docs = corpus.read(sample_dir, "documents").to_pylist()
    texts = {row["doc_id"]: row["text"].encode() for row in docs}
    expected = [
        (i, len(text) + 1, zlib.crc32(text)) for i, text in sorted(texts.items())
    ]
    assert sorted(row[:3] for row in assignments) == expected
    assert_shards_balanced(assignments, [row.size for row in assignments], 8)
    assert len({(texts[row.doc_id], row.shard) for row in assignments}) == len(
        set(texts.values())
    )


def test_splits_oversized_group_deterministically(spark):
    rows = [(7, random_sentence(20, "hot"))] * 150 + [
        (i, random_sentence(20, i)) for i in range(100, 250)
    ]
    docs = make_df(spark, [*rows, *corpus.EDGE_CASE_ROWS[:6], *corpus.AMBIGUOUS_ROWS])
    sharded_df = shard_documents(docs, 4, rounds=2)
    assignments = sharded_df.collect()
    assert_tables_equal(sharded_df.drop("shard", "slot"), docs)
    assert_shards_balanced(assignments, get_row_sizes(assignments), 4)
    assert_tables_equal(
        shard_documents(sharded_df.repartition(3), 4, rounds=2), sharded_df
    )


def test_label_propagation_reduces_edge_cut_when_shards_are_full(spark):
    edges = [
        pair for i in range(0, 240, 6) for pair in combinations(range(i, i + 6), 2)
    ]
    src, dst = zip(*edges, (0, None), (0, 999))
    docs = make_df(spark, [(i, f"text {i:03}") for i in range(240)])

    def count_cut_edges(rounds):
        assignments = shard_documents(
            docs, 2, create_local_df(spark, src=src, dst=dst), rounds
        ).collect()
        assert_shards_balanced(assignments, get_row_sizes(assignments), 2)
        shard_by_doc_id = {row.doc_id: row.shard for row in assignments}
        return sum(shard_by_doc_id[a] != shard_by_doc_id[b] for a, b in edges)

    assert count_cut_edges(4) < count_cut_edges(0) / 3


def test_handles_long_document_and_empty_input_and_rejects_zero_shards(spark):
    [row] = shard_documents(make_df(spark, [(1, random_sentence(30_000, 1))])).collect()
    assert row.slot == 0
    assert shard_documents(make_df(spark, [])).count() == 0
    with pytest.raises(ValueError, match="number of shards"):
        shard_documents(make_df(spark, []), 0)
