"""Predefined report queries that run each corpus operator on a directory of tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from mailclock.llm.columns import fingerprint
from mailclock.llm.decontamination import benchmark_overlap
from mailclock.llm.language import fit_language_model, identify_languages
from mailclock.llm.minhash import SimilarityConfig
from mailclock.llm.mixing import MixtureConfig, plan_mix
from mailclock.llm.near_duplicates import near_duplicate_groups
from mailclock.llm.passages import remove_repeated_passages
from mailclock.llm.quality import assess_quality
from mailclock.llm.sharding import shard_rows, text_size
from mailclock.llm.tables import read_corpus_table
from mailclock.llm.token_files import read_token_files, write_token_files
from mailclock.llm.toxicity import fit_toxicity, score_toxicity
from mailclock.llm.url_filter import ALLOW, BLOCK, classify_urls
from mailclock.runtime import create_local_df, resolve_output_dir

N_SHARDS = 8
MIXTURE = MixtureConfig(weights=(5, 2, 1), budget=1.0, max_repeats=3.0)
NEAR_DUPLICATE_SIMILARITY = SimilarityConfig(shingle_words=3, percent=85)
URL_RULES = (
    (ALLOW, "com", "/"),
    (BLOCK, "example.com", "/en/"),
    (ALLOW, "www.example.com", "/en/"),
    (BLOCK, "net", "/es/"),
    (BLOCK, "net", "/fr/"),
)


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's benchmark overlap and a digest of the matched item IDs."""
    docs, benchmark = (
        read_corpus_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return benchmark_overlap(docs, benchmark).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", "item_ids"), 256).alias("items_sha256"),
        "contaminated",
    )


def token_stream(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the corpus as token files and read back each document's offset, length and checksum."""
    token_dir = resolve_output_dir(spark, output_dir)
    write_token_files(read_corpus_table(spark, data_dir, "documents"), token_dir)
    tokenized_docs = read_token_files(spark, token_dir)
    return tokenized_docs.select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def page_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify the language of each page, using a text model trained on the documents."""
    model = fit_language_model(read_corpus_table(spark, data_dir, "documents"))
    return identify_languages(read_corpus_table(spark, data_dir, "pages"), model)


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document a shard and slot, balancing shard bytes and co-locating duplicates."""
    doc_metadata = read_corpus_table(spark, data_dir, "documents").select(
        "doc_id",
        text_size().alias("size"),
        F.crc32(F.coalesce("text", F.lit(""))).alias("text_crc32"),
        fingerprint("text").alias("content"),
    )
    sharded = shard_rows(doc_metadata, F.col("size"), F.col("content"), N_SHARDS)
    # grown_shard is null: only key-based sharding can predict the assignment after adding a shard.
    assignment_exprs = ["'bytes' AS law", "shard", "slot", "int(NULL) AS grown_shard"]
    return sharded.selectExpr("doc_id", "size", "text_crc32", *assignment_exprs)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity, holding out one of five label folds from training."""
    docs, labels = (
        read_corpus_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    fold = F.crc32(F.col("doc_id").cast("string")) % 5
    scored = score_toxicity(docs, fit_toxicity(docs, labels.filter(fold != 0)))
    return scored.select(
        "doc_id", fold.eqNullSafe(0).alias("held_out"), "score", "predicted"
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words sampled from each document, alongside its source's target."""
    return plan_mix(
        read_corpus_table(spark, data_dir, "documents"), MIXTURE
    ).selectExpr(
        "doc_id",
        "size",
        "source_size",
        "target",
        "size * copies AS taken",
        "source",
        "copies",
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each page as allowed or blocked, and report the matching rule or alias."""
    actions, hosts, paths = map(list, zip(*URL_RULES))
    rules = create_local_df(spark, action=actions, host=hosts, path=paths)
    return classify_urls(read_corpus_table(spark, data_dir, "pages"), rules)


def passage_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate long passages across documents and report the repeated and removed bytes."""

    def sum_span_bytes(spans_col: str) -> Column:
        total = F.aggregate(
            spans_col, F.lit(0), lambda acc, span: acc + span["end"] - span["start"]
        )
        return total.cast("long").alias(f"{spans_col}_bytes")

    deduped = remove_repeated_passages(read_corpus_table(spark, data_dir, "documents"))
    has_repeats = (F.size("repeated") > 0).alias("has_repeats")
    return deduped.select(
        "doc_id",
        has_repeats,
        sum_span_bytes("repeated"),
        sum_span_bytes("removed"),
        "text",
    )


def quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics, removed line counts and ``kept`` flag."""
    return assess_quality(read_corpus_table(spark, data_dir, "documents"))


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster and whether it is the canonical copy to keep."""
    return near_duplicate_groups(
        read_corpus_table(spark, data_dir, "documents"), NEAR_DUPLICATE_SIMILARITY
    )
