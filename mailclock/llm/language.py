"""Bayesian language identification for web pages, combining text, markup and URL signals.

    P(language | page)  ~  P(text | language) * P(declared | language) * P(language | host)

- The text likelihood comes from a byte n-gram model trained on labelled documents.
- The reliability of a declared language is estimated from the crawl, by comparing declarations
  with the text-based predictions.
- The host prior is a leave-one-out estimate from the text of the host's *other* pages. It is
  smoothed hierarchically: towards the rest of the domain, then the rest of the suffix (TLD), and
  finally the whole crawl and the languages of the suffix's country.

The text likelihood therefore dominates for long texts, while short or empty texts fall back on the
declared language and the host prior.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mailclock.llm.pages import (
    extract_attribute,
    normalise_host,
    url_host,
    extract_visible_text,
)
from mailclock.llm.words import (
    SPACE_BYTE,
    TokenizedTexts,
    mix,
    segment_sums,
    split_batches,
)
from mailclock.sources.scratch import ScratchDir, stored

NGRAM_BYTES = (2, 4)
NGRAM_HASH_BITS = 16
MAX_LANGUAGES = 256
UNKNOWN_LANGUAGE = "und"

# Typical page languages for each country-code TLD.
COUNTRY_LANGUAGES = {
    "ar": "es",
    "at": "de",
    "au": "en",
    "be": "fr nl",
    "br": "pt",
    "ca": "en fr",
    "ch": "de fr it",
    "cl": "es",
    "cn": "zh",
    "cz": "cs",
    "de": "de",
    "dk": "da",
    "es": "es",
    "fi": "fi",
    "fr": "fr",
    "gr": "el",
    "hu": "hu",
    "id": "id",
    "ie": "en",
    "it": "it",
    "jp": "ja",
    "kr": "ko",
    "mx": "es",
    "nl": "nl",
    "no": "no",
    "nz": "en",
    "pl": "pl",
    "pt": "pt",
    "ro": "ro",
    "ru": "ru",
    "se": "sv",
    "th": "th",
    "tr": "tr",
    "tw": "zh",
    "ua": "uk",
    "uk": "en",
    "us": "en",
    "vn": "vi",
}

# Registrable domain: the last two labels of a host, or three under a suffix such as co.uk.
_DOMAIN_PATTERN = (
    r"(?:^|\.)([^.]++\.(?:(?:ac|co|com|edu|gov|net|org)\.[a-z]{2}|[^.]++))\z"
)

_HOST_LEVELS = ("suffix", "domain", "host")


@dataclass(frozen=True)
class FusionConfig:
    """Hyperparameters that weight the priors against the counts observed in the crawl."""

    # Pseudo-count, in pages, given to each level's prior when smoothing the level below.
    smoothing: float = 5.0
    # Assumed fraction of pages under a country-code TLD that are in that country's languages.
    country_share: float = 0.7
    # Assumed fraction of language declarations that are correct.
    declared_right: float = 0.9


@dataclass(frozen=True)
class LanguageModel:
    """Log probabilities of hashed n-grams, with one row per entry in ``languages``."""

    languages: tuple[str, ...]
    log_probabilities: np.ndarray

    def log_likelihoods(self, texts: pa.Array) -> np.ndarray:
        """Return one row of scores per text, scaled down because n-grams count each byte repeatedly."""
        scores = np.zeros((len(self.languages), len(texts)))
        for ngrams, offsets in _hash_ngrams(texts):
            for row, log_probs in zip(scores, self.log_probabilities):
                row += segment_sums(log_probs.take(ngrams).astype(float), offsets)
        return scores.T / sum(NGRAM_BYTES)


def _hash_ngrams(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each length, yield hashed n-grams starting in or just before a word, and text offsets."""
    words = TokenizedTexts(texts)
    in_word = words.data != SPACE_BYTE
    positions = np.flatnonzero(in_word[:-1] | in_word[1:])
    offsets = np.searchsorted(positions, [*(words.origins - 1), len(words.data)])
    for n_bytes in NGRAM_BYTES:
        yield (mix(words.read(positions, n_bytes)) >> 64 - NGRAM_HASH_BITS).view(
            np.int64
        ), offsets


def _count_ngrams(
    batches: Iterable[pa.RecordBatch], n_languages: int
) -> Iterator[pa.RecordBatch]:
    counts = np.zeros((n_languages, 1 << NGRAM_HASH_BITS), np.int64)
    for batch in split_batches(batches):
        languages = batch["language"].to_numpy()
        for language in np.unique(languages):
            for ngrams, _ in _hash_ngrams(batch["text"].filter(languages == language)):
                counts[language] += np.bincount(ngrams, minlength=1 << NGRAM_HASH_BITS)
    language, ngram = np.nonzero(counts)
    yield pa.record_batch(
        {"language": language, "gram": ngram, "n": counts[language, ngram]}
    )


def _language_index(language: Column, languages: tuple[str, ...]) -> Column:
    """Return the zero-based index of ``language`` in ``languages``, or -1 if it is absent."""
    return F.coalesce(F.array_position(F.lit(list(languages)), language), F.lit(0)) - 1


def fit_language_model(docs: DataFrame, smoothing: float = 0.01) -> LanguageModel:
    """Fit an n-gram model on ``text`` for each ``lang``. Rows with a null ``lang`` are skipped.

    A ``smoothing`` fraction of each language's probability mass is spread uniformly, so an n-gram
    unseen in every language favours none of them. If there are no labelled rows, the only language
    is :data:`UNKNOWN_LANGUAGE`.
    """
    labelled = docs.select("text", F.lower("lang").alias("lang")).filter(
        "lang IS NOT NULL"
    )
    language_rows = labelled.select("lang").distinct().take(MAX_LANGUAGES + 1)
    if len(language_rows) > MAX_LANGUAGES:
        raise ValueError(f"There are more than {MAX_LANGUAGES} languages.")
    languages = tuple(sorted(row.lang for row in language_rows)) or (UNKNOWN_LANGUAGE,)

    indexed = labelled.select(
        "text", _language_index(F.col("lang"), languages).alias("language")
    )
    partial_counts = indexed.mapInArrow(
        partial(_count_ngrams, n_languages=len(languages)),
        "language long, gram long, n long",
    )
    language, ngram, n = (
        partial_counts.groupBy("language", "gram").sum("n").toArrow().columns
    )
    counts = np.zeros((len(languages), 1 << NGRAM_HASH_BITS))
    counts[language.to_numpy(), ngram.to_numpy()] = n.to_numpy()
    frequencies = counts / np.maximum(counts.sum(axis=1, keepdims=True), 1)
    smoothed = (1 - smoothing) * frequencies + smoothing / counts.shape[1]
    return LanguageModel(languages, np.log(smoothed).astype(np.float32))


def _normalise(weights: np.ndarray) -> np.ndarray:
    return weights / weights.sum(axis=-1, keepdims=True)


def _score_texts(
    batches: Iterable[pa.RecordBatch], model: LanguageModel
) -> Iterator[pa.RecordBatch]:
    """Replace ``text`` with ``page_votes``, the probability of each language given only the text."""
    for batch in split_batches(batches):
        scores = model.log_likelihoods(batch["text"])
        votes = _normalise(np.exp(scores - scores.max(axis=1, keepdims=True)))
        # Pages with no words contribute no votes.
        votes[~scores.any(axis=1)] = 0
        votes = pa.ListArray.from_arrays(
            np.arange(len(votes) + 1) * votes.shape[1], votes.ravel()
        )
        yield batch.drop_columns("text").append_column("page_votes", votes)


def _extract_language_signals(pages: DataFrame, model: LanguageModel) -> DataFrame:
    host = normalise_host(url_host("url"))
    html_tag = F.regexp_extract("html", r"(?i)<html\s[^<>]*+>", 0)
    declared = F.lower(
        F.regexp_extract(extract_attribute(html_tag, "(?:xml:)?lang"), "[A-Za-z]+", 0)
    )
    parsed = pages.select(
        "page_id",
        host.alias("host"),
        F.coalesce(
            F.nullif(F.regexp_extract(host, _DOMAIN_PATTERN, 1), F.lit("")), host
        ).alias("domain"),
        F.substring_index(host, ".", -1).alias("suffix"),
        F.nullif(declared, F.lit("")).alias("declared_lang"),
        extract_visible_text("html").alias("text"),
    )
    schema = (
        parsed.drop("text")
        .withColumn("page_votes", F.lit(None).cast("array<double>"))
        .schema
    )
    scored = parsed.mapInArrow(partial(_score_texts, model=model), schema)
    return scored.withColumn(
        "declared", _language_index(F.col("declared_lang"), model.languages)
    )


def _sum_votes(votes_col: str, n_languages: int) -> Column:
    return F.array(
        *(F.sum(F.col(votes_col)[language]) for language in range(n_languages))
    )


def _aggregate_votes_by_host(
    signals: DataFrame, n_languages: int, scratch: ScratchDir
) -> DataFrame:
    """Return host, domain and suffix vote totals per host. Each level rolls up the one below."""
    tables = []
    level_df = signals.filter("host != ''")
    votes_col = "page_votes"
    for depth in range(len(_HOST_LEVELS), 0, -1):
        total = _sum_votes(votes_col, n_languages)
        votes_col = f"{_HOST_LEVELS[depth - 1]}_votes"
        level_df = scratch.store(
            level_df.groupBy(*_HOST_LEVELS[:depth]).agg(total.alias(votes_col))
        )
        tables.append(level_df)
    hosts, domains, suffixes = tables
    return scratch.store(
        hosts.join(domains.join(suffixes, "suffix"), ["suffix", "domain"])
    )


def _fuse_signals(
    batches: Iterable[pa.RecordBatch],
    languages: tuple[str, ...],
    by_declared: np.ndarray,
    fusion: FusionConfig,
) -> Iterator[pa.RecordBatch]:
    """Combine the text, declared-language and host signals into a prediction for each page.

    ``by_declared`` holds the crawl's vote totals by declared language. Its last row covers pages
    whose declaration is missing or unknown to the model.
    """
    n = len(languages)
    language_codes = np.array(languages)
    global_prior = _normalise(by_declared.sum(axis=0) + 1)
    confusion_prior = (
        fusion.declared_right * np.eye(n) + (1 - fusion.declared_right) / n
    )
    confusion = _normalise((by_declared[:n] + fusion.smoothing * confusion_prior).T).T
    confusion = np.vstack([confusion, np.ones(n)])
    country_priors = {
        suffix: fusion.country_share * _normalise(mask)
        + (1 - fusion.country_share) * global_prior
        for suffix, country_languages in COUNTRY_LANGUAGES.items()
        if (mask := np.isin(language_codes, country_languages.split())).any()
    }
    for batch in batches:
        votes = [
            batch[f"{level}_votes"].flatten().to_numpy()
            for level in (*_HOST_LEVELS, "page")
        ]
        votes = [level_votes.reshape(-1, n) for level_votes in votes]
        suffixes = batch["suffix"].to_pylist()
        prior = np.array(
            [country_priors.get(suffix, global_prior) for suffix in suffixes]
        )
        # Subtract the child level's votes from its parent's to avoid double counting.
        for parent_votes, child_votes in pairwise(votes):
            prior = _normalise(
                fusion.smoothing * prior + np.maximum(parent_votes - child_votes, 0)
            )
        is_empty = ~votes[-1].any(axis=1)
        likelihood = votes[-1] + is_empty[:, None]
        posterior = _normalise(
            likelihood * confusion[batch["declared"].to_numpy()] * prior
        )
        yield pa.record_batch(
            {
                "page_id": batch["page_id"],
                "host": batch["host"],
                "lang": language_codes[posterior.argmax(axis=1)],
                "confidence": posterior.max(axis=1),
                "text_lang": pa.array(
                    language_codes[likelihood.argmax(axis=1)], mask=is_empty
                ),
                "declared_lang": batch["declared_lang"],
                "host_lang": language_codes[prior.argmax(axis=1)],
            }
        )


def identify_languages(
    pages: DataFrame, model: LanguageModel, fusion: FusionConfig = FusionConfig()
) -> DataFrame:
    """Predict the most likely ``lang`` for each row of ``pages`` (``page_id``, ``url``, ``html``).

    ``confidence`` is the posterior probability of that language. ``text_lang``, ``declared_lang``
    and ``host_lang`` are the predictions from each signal alone. Other input columns are dropped.

    A missing signal favours no language. This covers HTML that is null or has no words, a null or
    malformed URL, and a declared language unknown to the model. A page with no signals gets the
    most common language in the crawl. Ties are broken alphabetically, and duplicate rows count as
    separate pages.
    """
    n_languages = len(model.languages)
    with ScratchDir(pages.sparkSession) as scratch:
        signals = scratch.store(_extract_language_signals(pages, model))
        by_declared = np.zeros((n_languages + 1, n_languages))
        totals = signals.groupBy("declared").agg(_sum_votes("page_votes", n_languages))
        for declared, votes in totals.collect():
            by_declared[declared] = votes

        host_votes = _aggregate_votes_by_host(signals, n_languages, scratch)
        joined = signals.join(host_votes, list(_HOST_LEVELS), "left")
        zeros = F.array_repeat(F.lit(0.0), n_languages)
        filled = {
            f"{level}_votes": F.coalesce(f"{level}_votes", zeros)
            for level in _HOST_LEVELS
        }
        predictions = joined.withColumns(
            {**filled, "page_id": F.col("page_id").cast("long")}
        ).mapInArrow(
            partial(
                _fuse_signals,
                languages=model.languages,
                by_declared=by_declared,
                fusion=fusion,
            ),
            "page_id long, host string, lang string, confidence double, "
            "text_lang string, declared_lang string, host_lang string",
        )
        return stored(predictions)
