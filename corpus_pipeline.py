"""Build training shards from raw documents: clean, deduplicate, decontaminate, mix and shard.

Each stage reads the full output of the previous stage and passes all input columns through. Empty
input produces empty output. See the operators for how nulls, ties and duplicate rows are handled.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mailclock.llm.decontamination import drop_contaminated
from mailclock.llm.mixing import mix_sources
from mailclock.llm.near_duplicates import drop_near_duplicates
from mailclock.llm.quality import clean_documents
from mailclock.llm.queries import MIXTURE, N_SHARDS
from mailclock.llm.sharding import shard_documents
from mailclock.llm.tables import read_corpus_table
from mailclock.runtime import resolve_output_dir
from mailclock.session import build_session


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop low-quality lines and documents, including null texts, and recompute ``n_chars``."""
    return clean_documents(docs).withColumn("n_chars", F.length("text").cast("long"))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the row with the smallest id in each near-duplicate cluster (similarity threshold 0.8)."""
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with at least 5% overlap with the ``benchmark`` table."""
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample to match the source weights. Repeated rows keep their ``doc_id``."""
    return mix_sources(docs, MIXTURE)


def shard(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign every row, including duplicates, a ``shard`` and a ``slot`` within that shard."""
    return shard_documents(docs, N_SHARDS)


STAGES = [
    ("quality_rules", apply_quality_rules),
    ("near_dedup", remove_near_duplicates),
    ("decontamination", decontaminate),
    ("mixing", mix),
    ("sharding", shard),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Apply the stages to the ``documents`` table, writing each result to ``<stage>.parquet``."""
    resolved_dir = resolve_output_dir(spark, output_dir)
    docs = read_corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{resolved_dir}/{name}.parquet")
        docs = read_corpus_table(spark, resolved_dir, name)
    return docs


def main() -> None:
    """Run the pipeline from the command line and print the row count after each stage."""
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "data_dir", help="holds documents.parquet and benchmark.parquet"
    )
    parser.add_argument("output_dir", help="a new folder for the result of each stage")
    args = parser.parse_args()
    spark = build_session()
    run(spark, args.data_dir, args.output_dir)
    for name, _ in STAGES:
        print(
            f"{name:16} {read_corpus_table(spark, args.output_dir, name).count():>12,}"
        )


if __name__ == "__main__":
    main()
