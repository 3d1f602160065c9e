"""Tests that token files round-trip the tokenizer output exactly."""

from __future__ import annotations

import os
import zlib
from collections import Counter

import numpy as np
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

from mailclock.llm import queries
from mailclock.llm.token_files import (
    DEFAULT_TOKENIZER,
    read_token_files,
    write_token_files,
)
from tests.llm import corpus


@pytest.fixture(scope="module")
def encode():
    tokenizer = Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)
    )
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


def test_round_trips_sample_and_edge_cases(
    spark, small_dir, tmp_path, folder, encode, as_if_large
):
    docs = corpus.load_documents_with_edge_cases(small_dir)
    expected, token_counts = [], Counter()
    for row in docs.sort_by("doc_id").to_pylist():
        ids = [*encode(row["text"]), 0]
        expected.append(
            (
                row["doc_id"],
                token_counts.total(),
                len(ids),
                zlib.crc32(np.array(ids, "<u4")),
            )
        )
        token_counts.update(ids)
    actual = queries.token_stream(
        spark, corpus.write_tables(tmp_path, documents=docs), folder
    )
    assert sorted(map(tuple, actual.collect())) == expected

    ranked_tokens = (
        pq.read_table(f"{folder}/ranks").sort_by("rank")["token_id"].to_pylist()
    )
    assert ranked_tokens == sorted(
        token_counts, key=lambda token: (-token_counts[token], token)
    )
    blocks = pq.read_table(f"{folder}/blocks")
    assert len(blocks["part"].unique()) > 1
    min_bytes = sum(
        token_counts[token] * (1 + (rank > 255))
        for rank, token in enumerate(ranked_tokens)
    )
    assert (
        0
        <= sum(map(len, blocks["data"].to_pylist())) - min_bytes
        <= 3 * blocks.num_rows
    )


def test_writes_every_row_with_null_ids_last(spark, folder, encode):
    rows = [*corpus.AMBIGUOUS_ROWS, (5, "five")]
    write_token_files(corpus.make_df(spark, rows), folder, end_id=70_000)
    actual = read_token_files(spark, folder).orderBy("start").collect()
    assert [row.doc_id for row in actual] == [-10, -10, 5, None, None, None]
    written_ids = sorted(np.frombuffer(row.ids, "<u4").tolist() for row in actual)
    assert written_ids == sorted([*encode(row[1]), 70_000] for row in rows)


def test_handles_empty_input(spark, folder):
    write_token_files(corpus.make_df(spark, []), folder)
    assert read_token_files(spark, folder).count() == 0
