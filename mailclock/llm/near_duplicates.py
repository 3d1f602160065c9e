"""Group and remove near-duplicate documents using MinHash LSH and odd sketches."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mailclock.llm.columns import document_key, fingerprint, unique_column_name
from mailclock.llm.minhash import SimilarityConfig
from mailclock.llm.similarity import cluster_similar_texts
from mailclock.sources.scratch import ScratchDir, stored


def _assign_duplicate_groups(docs: DataFrame, rule: SimilarityConfig) -> DataFrame:
    """Return each row's ``doc_id``, ``n_shingles``, ``document`` key and group representative (``first``)."""
    keyed_docs = docs.select(
        "doc_id",
        document_key().alias("document"),
        fingerprint("text").alias("fingerprint"),
    )
    doc_ref = F.struct("document", "doc_id")
    with ScratchDir(docs.sparkSession) as scratch:
        clusters = scratch.store(cluster_similar_texts(docs, rule, scratch))
        labelled = scratch.store(
            keyed_docs.join(clusters, "fingerprint", "left").drop("fingerprint")
        )
        representatives = scratch.store(
            labelled.groupBy("label").agg(F.min(doc_ref).alias("first"))
        )
        return stored(
            labelled.join(representatives, "label", "left").select(
                "doc_id",
                F.coalesce("n_shingles", F.lit(0)).alias("n_shingles"),
                "document",
                F.coalesce("first", doc_ref).alias("first"),
            )
        )


def near_duplicate_groups(
    docs: DataFrame, rule: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for each row.

    Text is tokenised on ASCII whitespace, with A-Z lowercased; a text shorter than the shingle size
    is treated as a single shingle. Each group is a connected component of the similarity graph.
    ``component_id`` is the group's smallest id, and ``kept`` marks the document with that id. Ties
    between equal ids are broken by a hash of the text, and null ids sort last. Duplicate rows get
    the same result.

    A text that is null or has no words produces no shingles and forms a singleton group.
    """
    return _assign_duplicate_groups(docs, rule).selectExpr(
        "doc_id",
        "n_shingles",
        "first.doc_id AS component_id",
        "document = first.document AS kept",
    )


def drop_near_duplicates(
    docs: DataFrame, rule: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep exactly one row per :func:`near_duplicate_groups` group, preserving all columns."""
    key_col = unique_column_name(docs, "document")
    representatives = _assign_duplicate_groups(docs, rule).filter(
        "document = first.document"
    )
    deduplicated = docs.withColumn(key_col, document_key()).dropDuplicates([key_col])
    return deduplicated.join(
        representatives.select(F.col("document").alias(key_col)), key_col, "left_semi"
    ).drop(key_col)
