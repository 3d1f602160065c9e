"""The array helpers that run inside tasks, against plain Python."""

from __future__ import annotations

import os
import re
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from mailclock.llm import tokenizing, varbyte
from mailclock.llm.minhash import (
    SimilarityConfig,
    band_keys,
    minhash_signatures,
    odd_sketches,
    shingle_sets,
    hamming_distances,
)
from mailclock.llm.words import (
    PUNCTUATION_SPLIT_TABLE,
    WHITESPACE_SPLIT_TABLE,
    TokenizedTexts,
    split_batches,
)

TEXT_FRAGMENTS = [
    *"aAbé,1'\x00\t\n\x1f  　😀",
    " ",
    " ",
    "'s",
    "abcdefgh",
    "<|endoftext|>",
]
TEXT_STRATEGY = st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=30).map("".join)
TEXT_LIST_STRATEGY = st.lists(st.none() | TEXT_STRATEGY, max_size=6)
deterministic_settings = settings(
    deadline=None, derandomize=True, database=None, max_examples=200
)


@pytest.mark.parametrize(
    ("folding", "word"),
    [
        (WHITESPACE_SPLIT_TABLE, rb"[^ \t-\r]+"),
        (PUNCTUATION_SPLIT_TABLE, rb"[0-9a-z\x80-\xff]+"),
    ],
)
@deterministic_settings
@given(texts=TEXT_LIST_STRATEGY)
def test_shingles_are_equal_exactly_where_their_words_are(folding, word, texts):
    split = [re.findall(word, (text or "").encode().lower()) for text in texts]
    runs = [
        [tuple(w[i : i + 3]) for i in range(max(len(w) - 2, bool(w)))] for w in split
    ]
    words = TokenizedTexts(pa.array(texts, pa.string()), folding)
    hashes, bounds = words.shingles(3)
    assert np.diff(bounds).tolist() == [len(own) for own in runs]
    flat = [run for own in runs for run in own]
    assert len(set(flat)) == len(set(hashes)) == len(set(zip(flat, hashes)))
    assert np.diff(shingle_sets(words, 3)[1]).tolist() == [
        len(set(own)) for own in runs
    ]


def test_small_batches_keep_every_row_whole():
    batch = pa.record_batch({"text": ["a" * 50, None, "b", "c" * 7, "d" * 7, ""]})
    parts = list(split_batches([batch, batch.slice(0, 0)], max_bytes=10))
    assert [part.num_rows for part in parts] == [1, 4, 1]
    assert pa.Table.from_batches(parts) == pa.table(batch)


def test_bands_and_sketches_miss_no_more_often_than_promised():
    rule = SimilarityConfig(percent=80, samples=128, miss=0.02)
    n_pairs = 3000
    pool = np.random.default_rng(1).integers(0, 2**63, (n_pairs, 200), np.uint64)

    def compare(n_shared):
        size = (200 + n_shared) // 2
        sides = pool[:, :size], pool[:, -size:]
        one, other = (
            minhash_signatures(s.ravel(), np.full(n_pairs, size), 128) for s in sides
        )
        collide = (
            band_keys(one, *rule.banding()) == band_keys(other, *rule.banding())
        ).any(axis=1)
        close = (
            hamming_distances(odd_sketches(one), odd_sketches(other))
            <= rule.max_distance()
        )
        return collide.mean(), close.mean()

    assert min(compare(160)) > 0.97
    assert compare(100)[1] < 0.01


def test_a_resemblance_that_cannot_be_met_is_refused():
    with pytest.raises(ValueError, match="too few samples"):
        SimilarityConfig(percent=5, samples=32)


def test_stream_vbyte_by_hand():
    control, data = varbyte.encode(np.array([1, 0x0302, 0x060504, 0x0A090807, 0xFF]))
    assert control == bytes([0b11_10_01_00, 0])
    assert data == bytes([*range(1, 11), 0xFF, 0, 0, 0])
    with pytest.raises(ValueError, match="do not fit"):
        varbyte.decode(control, data[:-1], 5)


@deterministic_settings
@given(st.lists(st.integers(0, 300) | st.integers(0, 2**32 - 1)))
def test_stream_vbyte_round_trip(values):
    assert (
        varbyte.decode(*varbyte.encode(np.array(values)), len(values)).tolist()
        == values
    )


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_remembering_words_does_not_change_token_ids(name, monkeypatch):
    monkeypatch.setattr(tokenizing, "MAX_KNOWN_BYTES", 2000)
    plain = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], name))
    batched = tokenizing.BatchTokenizer(plain.to_str())

    @deterministic_settings
    @given(TEXT_LIST_STRATEGY)
    def agree(texts):
        ids, bounds = batched.encode(pa.array(texts, pa.string()))
        expected = [
            plain.encode(text or "", add_special_tokens=False).ids for text in texts
        ]
        assert [ids[start:end].tolist() for start, end in pairwise(bounds)] == expected

    agree()
