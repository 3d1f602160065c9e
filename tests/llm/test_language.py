"""Tests for language identification: held-out accuracy and signal weighting. All hosts are fictional."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from mailclock.llm import queries
from mailclock.llm.language import (
    UNKNOWN_LANGUAGE,
    fit_language_model,
    identify_languages,
)
from mailclock.runtime import create_local_df
from tests.llm.corpus import PAGES_SCHEMA, make_df

TEXTS_BY_LANGUAGE = {
    "de": "über die brücke zwischen den häusern geht ein kleines mädchen zur schule",
    "en": "the weather was rather warm when they walked through the old town with their friends",
    "fr": "les élèves vont à l'école où ils apprennent beaucoup de choses chaque journée",
}


@pytest.fixture(scope="module")
def model(spark):
    docs = create_local_df(
        spark,
        lang=[*TEXTS_BY_LANGUAGE, None, "EN"],
        text=[*TEXTS_BY_LANGUAGE.values(), "unlabelled", None],
    )
    return fit_language_model(docs)


def test_classifies_held_out_documents_from_text(spark, sample_dir):
    docs = spark.read.parquet(f"{sample_dir}/documents.parquet")
    model = fit_language_model(docs.filter("doc_id % 2 = 0"))
    [held_out] = docs.filter("doc_id % 2 = 1").toArrow().combine_chunks().to_batches()
    scores = model.log_likelihoods(held_out["text"])
    predictions = np.take(model.languages, scores.argmax(axis=1))
    assert np.mean(predictions == held_out["lang"].to_pylist()) > 0.97
    assert model.log_likelihoods(held_out["text"][3:4]) == pytest.approx(scores[3:4])


def test_sample_page_languages_match_url_path(spark, sample_dir):
    predictions = queries.page_languages(spark, sample_dir)
    pages = predictions.join(
        spark.read.parquet(f"{sample_dir}/pages.parquet"), "page_id", "right"
    )
    assert (
        pages.select(F.avg(F.expr("int(lang <=> split_part(url, '/', 4))"))).first()[0]
        > 0.97
    )


def test_falls_back_to_metadata_only_when_text_is_inconclusive(spark, model):
    german, english, french = (f"<p>{text}</p>" for text in TEXTS_BY_LANGUAGE.values())
    crawl = [
        *[("http://news.example.org/", f"<html lang=en>{english}")] * 30,
        *[("http://www.zeitung.test/", german)] * 10,
        *[("http://fr.zeitung.test/", french)] * 6,
    ]
    cases = {
        ("http://WWW.zeitung.test:80/empty", None): "de",
        ("http://fr.zeitung.test/empty", ""): "fr",
        ("http://new.zeitung.test/", "<img>"): "de",
        ("http://unseen.example.fr/", None): "fr",
        (None, "<html class=x LANG='fr-CA'>"): "fr",
        (None, "<html lang='xx'>"): "en",
        ("junk", None): "en",
        (
            "http://news.example.org/",
            f"<html lang=en><script>{english * 9}</script>{german}",
        ): "de",
        ("http://example.de/", french * 5000 + "<" * 50_000): "fr",
    }
    rows = [
        *((None, *page) for page in crawl),
        *((i, *page) for i, page in enumerate(cases)),
    ]
    predictions = (
        identify_languages(make_df(spark, rows, PAGES_SCHEMA), model)
        .orderBy("page_id")
        .collect()
    )
    assert [row.lang for row in predictions[len(crawl) :]] == list(cases.values())


def test_host_prior_matches_hand_computed_value(spark, model):
    rows = [(1, "http://a.test/", TEXTS_BY_LANGUAGE["de"] * 9)] * 2 + [
        (2, "http://a.test/", None)
    ]
    prediction = (
        identify_languages(make_df(spark, rows, PAGES_SCHEMA), model)
        .filter("page_id = 2")
        .first()
    )
    # The crawl-wide prior is (2 + 1) / (2 + 3), weighted as five pages alongside the host's two.
    assert (prediction.lang, prediction.text_lang) == ("de", None)
    assert prediction.confidence == pytest.approx((5 * 3 / 5 + 2) / 7)


def test_handles_empty_training_data_or_pages(spark, model):
    pages = make_df(spark, [(1, "http://a.test/", "words")], PAGES_SCHEMA)
    untrained_model = fit_language_model(
        make_df(spark, []).withColumn("lang", F.col("source"))
    )
    assert identify_languages(pages, untrained_model).first().lang == UNKNOWN_LANGUAGE
    assert identify_languages(pages.limit(0), model).count() == 0
