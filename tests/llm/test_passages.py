"""Tests that passage deduplication removes repeats from later documents and preserves all other text."""

from __future__ import annotations

import random
import re
from collections import defaultdict

import pytest

from mailclock.llm import queries
from mailclock.llm.passages import ANCHOR_WORDS, remove_repeated_passages
from tests.llm import corpus
from tests.llm.corpus import make_df, random_sentence, words


def runs(text: str, n: int) -> set[tuple[str, ...]]:
    tokens = text.split()
    return {tuple(tokens[i : i + n]) for i in range(len(tokens) - n + 1)}


def test_removes_near_duplicate_paragraphs_and_preserves_edge_cases(spark):
    paragraph = words(90, "paragraph")
    intro = random_sentence(60, "lead")
    short_text = random_sentence(30, "short")

    def edit_paragraph(*positions):
        return " ".join(
            f"new{i}" if i in positions else word for i, word in enumerate(paragraph)
        )

    # Two edits leave no matching n-gram of anchor length. Each version is linked to the previous one.
    removal_cases = {
        2: (f"{intro}\n  {edit_paragraph(30, 60)}\r\nEnd.", f"{intro}\n  \r\nEnd."),
        3: (edit_paragraph(30), ""),
        None: (f"Été.\n{edit_paragraph(30, 60, 75).replace('a', 'A')}", "Été.\n"),
    }
    unchanged_rows = [
        (1, edit_paragraph()),
        (4, f"{short_text}\n{random_sentence(40, 4)}"),
        (5, f"{short_text}\n{random_sentence(40, 5)}"),
        (6, f"{random_sentence(60, 6)}\n{random_sentence(60, 6)}\n" + "again " * 300),
        *corpus.EDGE_CASE_ROWS,
        *corpus.AMBIGUOUS_ROWS,
    ]
    docs = make_df(
        spark,
        [*((i, before) for i, (before, _) in removal_cases.items()), *unchanged_rows],
    )
    result = remove_repeated_passages(docs)
    actual = result.collect()
    expected = [
        *((i, after) for i, (_, after) in removal_cases.items()),
        *(row[:2] for row in unchanged_rows),
    ]
    assert sorted((row[:2] for row in actual), key=str) == sorted(expected, key=str)
    assert result.columns == [*docs.columns, "repeated", "removed"]
    [first_doc] = [row for row in actual if row.doc_id == 1]
    assert (first_doc.repeated, first_doc.removed) == (
        [(0, len(edit_paragraph().encode()))],
        [],
    )


def test_removes_exact_duplicate_passages_at_any_offset(spark, tmp_path, as_if_large):
    rng = random.Random(2)

    def make_text(i):
        passage = words(50 + 5 * (i % 12), ("passage", i % 12)) if i < 60 else []
        tokens = [
            *words(rng.randrange(90), ("before", i)),
            *passage,
            *words(45, ("after", i)),
        ]
        # Keep lines too short to trigger whole-paragraph removal.
        return "\n".join(
            " ".join(tokens[j : j + 40]) for j in range(0, len(tokens), 40)
        )

    texts = [make_text(i) for i in range(80)]
    data_dir = corpus.write_tables(tmp_path, documents=corpus.table(enumerate(texts)))
    seen_ngrams = set()
    actual = queries.passage_dedup(spark, data_dir).orderBy("doc_id").collect()
    for original, row in zip(texts, actual, strict=True):
        assert row.has_repeats == (row.doc_id < 60)
        assert not runs(row.text, 50) & seen_ngrams
        duplicated_words = {
            word for ngram in runs(original, 50) & seen_ngrams for word in ngram
        }
        assert set(original.split()) - set(row.text.split()) == duplicated_words
        assert row.removed_bytes == len(original.encode()) - len(row.text.encode())
        seen_ngrams |= runs(original, 50)


@pytest.mark.parametrize("anchor_words", [3, ANCHOR_WORDS])
def test_spans_cover_exactly_the_words_in_shared_ngrams(spark, anchor_words):
    rng = random.Random(5)
    source_words = [*words(400, "source"), *["tic", "tac"] * 40]

    def make_text(i):
        tokens = []
        for segment in range(rng.randrange(1, 4)):
            start = rng.randrange(0, len(source_words) - 50, 20)
            tokens += source_words[
                start : start + rng.choice([35, 49, 50, 51, 70, 130])
            ]
            tokens += words(rng.randrange(3), ("own", i, segment))
        # Keep lines too short to trigger whole-paragraph removal.
        separators = (
            "\n" if j % 40 == 39 else rng.choice([" ", "\t "])
            for j in range(len(tokens))
        )
        return "".join(word + separator for word, separator in zip(tokens, separators))

    texts = [make_text(i) for i in range(50)]
    texts += texts[:5]
    doc_ids_by_ngram = defaultdict(set)
    for i, text in enumerate(texts):
        for ngram in runs(text, 50):
            doc_ids_by_ngram[ngram].add(i)

    docs = make_df(spark, [*enumerate(texts), (7, texts[7])])
    for row in remove_repeated_passages(docs, anchor_words=anchor_words).collect():
        tokens, expected = texts[row.doc_id].split(), {
            "repeated": set(),
            "removed": set(),
        }
        for j in range(len(tokens) - 49):
            other_doc_ids = doc_ids_by_ngram[tuple(tokens[j : j + 50])] - {row.doc_id}
            if other_doc_ids:
                expected["repeated"].update(range(j, j + 50))
            if other_doc_ids and min(other_doc_ids) < row.doc_id:
                expected["removed"].update(range(j, j + 50))
        word_offsets = [
            word.start() for word in re.finditer(rb"\S+", texts[row.doc_id].encode())
        ]
        for column, positions in expected.items():
            covered = {
                j
                for j, offset in enumerate(word_offsets)
                for start, end in row[column]
                if start <= offset < end
            }
            assert covered == positions


def test_handles_empty_input(spark):
    assert remove_repeated_passages(make_df(spark, [])).count() == 0
