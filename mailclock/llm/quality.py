"""Quality rules that clean line by line, and reject a document that loses too much that way.

Everything is computed inside the document's row with built-in functions, so nothing is shuffled.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mailclock.llm.columns import WORD_PATTERN, unique_column_name, let

SYMBOL_PATTERN = r"[#*$%&|<>]"
NOISE_PATTERN = r"[#*$%&|<>!?^~=_{}\\]"
SENTENCE_PUNCTUATION_PATTERN = r"[.!?:;…。！？؟।]"
MENU_SEPARATOR_PATTERN = r" [|»›·•>/] "

# Whole lines that are buttons or links.
NAVIGATION_LABELS = (
    "back to top",
    "contact us",
    "home",
    "log in",
    "menu",
    "next page",
    "previous page",
    "read more",
    "search",
    "share this",
    "sign in",
    "sign up",
    "skip to content",
)

# Phrases that mark a short line as a site's notice rather than its content.
BOILERPLATE_PHRASES = (
    "all rights reserved",
    "cookie policy",
    "enable javascript",
    "lorem ipsum",
    "privacy policy",
    "subscribe to our newsletter",
    "terms of service",
    "terms of use",
    "use cookies",
    "uses cookies",
)

LINE_REJECTION_REASONS = ("navigation", "boilerplate", "punctuation")
REPETITION_NGRAM_SIZE = 3


@dataclass(frozen=True)
class QualityRules:
    """The limits for lines, in characters, and for documents."""

    # A line of three or more separated entries is a menu if they are this short on average.
    max_menu_entry: int = 30
    # A longer line only mentions a boilerplate phrase.
    max_notice: int = 200
    # A longer line needs no sentence mark, since some scripts have none.
    max_fragment: int = 60
    max_noise_percent: int = 15
    min_words: int = 50
    max_repeat_percent: int = 50
    max_loss_percent: int = 30


def line_rejection_reason(line: Column, rules: QualityRules = QualityRules()) -> Column:
    """The first of :data:`LINE_FAULTS` that a line shows. Null for a good or a blank line."""
    length = F.length(line)
    is_menu = let(
        F.regexp_count(line, F.lit(MENU_SEPARATOR_PATTERN)) + 1,
        lambda entries: (entries >= 3)
        & (length <= entries.cast("long") * rules.max_menu_entry),
    )
    is_label = line.rlike(rf"(?i)^\W*+(?:{'|'.join(NAVIGATION_LABELS)})\W*+$")
    is_notice = (length <= rules.max_notice) & line.rlike(
        f"(?i){'|'.join(BOILERPLATE_PHRASES)}"
    )
    is_fragment = (length <= rules.max_fragment) & ~line.rlike(
        SENTENCE_PUNCTUATION_PATTERN
    )
    # Three marks are always allowed, so that a short exclamation is no noise.
    noise_limit = F.greatest(F.lit(3.0), length * (rules.max_noise_percent / 100))
    is_noisy = (F.regexp_count(line, F.lit(NOISE_PATTERN)) > noise_limit) | ~line.rlike(
        r"[\p{L}\p{N}]"
    )
    return (
        F.when(~line.rlike(WORD_PATTERN), F.lit(None))
        .when(is_menu | is_label, "navigation")
        .when(is_notice, "boilerplate")
        .when(is_fragment | is_noisy, "punctuation")
    )


def _count_repeated_words(words: Column) -> Column:
    """How many words lie in a run of three that occurs twice or more, found by sorting the runs."""

    def run_at(_: Column, i: Column) -> Column:
        run = F.concat_ws(
            " ", *(words[i + offset] for offset in range(REPETITION_NGRAM_SIZE))
        )
        return F.struct(run.alias("run"), i.alias("start"))

    def repeated_starts(runs: Column) -> Column:
        def has_twin(this: Column, i: Column) -> Column:
            return this["run"].isin(
                F.get(runs, i - 1)["run"], F.get(runs, i + 1)["run"]
            )

        return F.sort_array(F.filter(runs, has_twin)["start"])

    def covered(starts: Column) -> Column:
        new_words = F.transform(
            starts,
            lambda start, i: F.least(
                start - F.get(starts, i - 1), F.lit(REPETITION_NGRAM_SIZE)
            ),
        )
        return F.aggregate(new_words, F.lit(0).cast("long"), lambda total, n: total + n)

    n_runs = F.greatest(F.size(words) - REPETITION_NGRAM_SIZE + 1, F.lit(0))
    runs = F.sort_array(F.transform(F.slice(words, 1, n_runs), run_at))
    return let(let(runs, repeated_starts), covered)


def _compute_text_stats(text: Column) -> Column:
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))
    n_dup_lines = let(
        lines, lambda found: F.size(found) - F.size(F.array_distinct(found))
    )
    return let(
        F.regexp_extract_all(text, F.lit(WORD_PATTERN), 0),
        lambda words: F.struct(
            F.size(words).cast("long").alias("n_words"),
            F.length(F.concat_ws("", words)).cast("long").alias("word_chars"),
            F.regexp_count(text, F.lit(SYMBOL_PATTERN)).cast("long").alias("n_symbols"),
            n_dup_lines.cast("long").alias("n_dup_lines"),
            _count_repeated_words(words).alias("n_repeat_words"),
        ),
    )


def _clean_lines(text: Column, rules: QualityRules) -> Column:
    def judge(line: Column) -> Column:
        return F.struct(
            line.alias("line"), line_rejection_reason(line, rules).alias("fault")
        )

    def summarise(lines: Column) -> Column:
        def count(fault: str) -> Column:
            return F.size(F.filter(lines, lambda line: line["fault"] == fault)).cast(
                "long"
            )

        good = F.filter(lines, lambda line: line["fault"].isNull())
        counts = [
            count(fault).alias(f"n_{fault}_lines") for fault in LINE_REJECTION_REASONS
        ]
        return F.struct(*counts, F.concat_ws("\n", good["line"]).alias("clean_text"))

    return let(F.transform(F.split(text, "\n"), judge), summarise)


def _with_quality_metrics(docs: DataFrame, name: str, rules: QualityRules) -> DataFrame:
    text = F.coalesce("text", F.lit(""))
    findings = F.struct(
        _compute_text_stats(text).alias("counts"),
        _clean_lines(text, rules).alias("lines"),
    )
    # Behind a generator the findings are computed once, however they are used or filtered later.
    return docs.withColumn(name, F.explode(F.array(findings)))


def _evaluate_quality_rules(
    findings: Column, rules: QualityRules
) -> tuple[Column, Column]:
    """Whether the whole text is too short or repetitive, and whether the document is kept."""
    n_words = findings["counts"]["n_words"]
    n_repeated = findings["counts"]["n_repeat_words"]
    failed = (n_words < rules.min_words) | (
        100 * n_repeated > rules.max_repeat_percent * n_words
    )
    before = F.coalesce(F.length("text"), F.lit(0)).cast("long")
    lost = before - F.length(findings["lines"]["clean_text"])
    return failed, ~failed & (100 * lost <= rules.max_loss_percent * before)


def assess_quality(docs: DataFrame, rules: QualityRules = QualityRules()) -> DataFrame:
    """One row per row of ``docs``, with its ``doc_id``; other input columns are left out.

    Of the text as it came: ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines`` (lines with
    a word that equal an earlier one), ``n_repeat_words`` and ``base_failed`` (too short or too
    repetitive). Of the cleaning: ``kept``, the lines removed for each fault, and ``clean_text``.

    A null text counts as empty and is rejected. A value exactly at a limit passes.
    """
    found = _with_quality_metrics(docs.select("doc_id", "text"), "findings", rules)
    failed, kept = _evaluate_quality_rules(F.col("findings"), rules)
    verdicts = failed.alias("base_failed"), kept.alias("kept")
    return found.select("doc_id", "findings.counts.*", *verdicts, "findings.lines.*")


def clean_documents(docs: DataFrame, rules: QualityRules = QualityRules()) -> DataFrame:
    """The rows that :func:`assess_quality` keeps, with the cleaned text and all other columns."""
    name = unique_column_name(docs, "findings")
    _, kept = _evaluate_quality_rules(F.col(name), rules)
    passed = _with_quality_metrics(docs, name, rules).filter(kept)
    return passed.withColumn("text", F.col(name)["lines"]["clean_text"]).drop(name)
