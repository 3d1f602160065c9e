"""Tests for line-level and document-level quality filters."""

from __future__ import annotations

from pyspark.sql import functions as F

from mailclock.llm import queries, queries_sql
from mailclock.llm.quality import assess_quality, clean_documents, line_rejection_reason
from mailclock.runtime import create_local_df
from tests.helpers import assert_tables_equal, get_physical_plan
from tests.llm import corpus
from tests.llm.corpus import make_df, random_sentence, words

LINE_CASES = {
    "A plain sentence.": None,
    "Really?!": None,
    "这是一个句子。": None,
    "": None,
    " \r": None,
    " ".join(words(20, "no marks")): None,
    f"{random_sentence(40, 'essay')} It discusses the privacy policy.": None,
    "Home | News | Sport | Weather": "navigation",
    "Shop > Garden > Tools.": "navigation",
    "Read more...": "navigation",
    "© Somebody. All Rights Reserved.": "boilerplate",
    "This site uses cookies.": "boilerplate",
    "Posted in misc": "punctuation",
    "WIN!! BIG!! NOW!!": "punctuation",
    "-- ... --": "punctuation",
}


def test_line_rejection_reasons(spark):
    lines = create_local_df(spark, line=list(LINE_CASES))
    assert (
        dict(lines.select("line", line_rejection_reason(F.col("line"))).collect())
        == LINE_CASES
    )


def test_counts_match_sql_on_sample_and_edge_cases(spark, small_dir, tmp_path):
    data_dir = corpus.write_tables(
        tmp_path, documents=corpus.load_documents_with_edge_cases(small_dir)
    )
    expected = corpus.run_reference_sql(
        queries_sql.QUALITY_COUNTS, data_dir, "documents"
    )
    report = queries.quality_report(spark, data_dir)
    assert_tables_equal(report.select(expected.column_names), expected)
    assert report.filter("base_failed AND kept").count() == 0


def test_document_filters_at_threshold_boundaries(spark):
    body = random_sentence(200, "body")[:700]
    repeated_phrase = " ".join(words(15, "half"))
    filler_words = words(30, "rest")
    accepted = {
        1: (random_sentence(50, 1), random_sentence(50, 1)),
        2: (f"{body}\n{'#' * 299}", body),
        3: (f"Home\n{body}\n\nThe end.\nShare this", f"{body}\n\nThe end."),
        None: (" ".join([repeated_phrase, *filler_words, repeated_phrase]),) * 2,
    }
    rejected = [
        random_sentence(49, 1),
        f"{body}\n{'#' * 300}",
        " ".join([repeated_phrase, *filler_words[1:], repeated_phrase]),
        "",
        None,
    ]
    rows = [(i, before) for i, (before, _) in accepted.items()]
    docs = make_df(spark, [*rows, *rows, *enumerate(rejected, 10)])
    expected = make_df(spark, 2 * [(i, after) for i, (_, after) in accepted.items()])
    assert_tables_equal(clean_documents(docs), expected)
    assert assess_quality(docs).filter("kept").count() == 8
    assert clean_documents(docs.limit(0)).count() == 0


def test_report_matches_labels_without_shuffle(spark, sample_dir):
    report = queries.quality_report(spark, sample_dir)
    assert not any(
        node in get_physical_plan(report) for node in ("Exchange", "Python", "Arrow")
    )
    labelled_df = report.join(
        spark.read.parquet(f"{sample_dir}/labels.parquet"), "doc_id"
    )
    pass_rates = (
        labelled_df.filter("n_words >= 50")
        .groupBy("quality")
        .agg(F.expr("avg(int(kept))"))
    )
    pass_rates = dict(pass_rates.collect())
    assert pass_rates[1] > 0.97 and pass_rates[0] < 0.05
