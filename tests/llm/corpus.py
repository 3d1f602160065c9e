"""Helpers for building small synthetic corpora from random words."""

from __future__ import annotations

import random

import pyarrow as pa
import pyarrow.parquet as pq

from tests.helpers import run_sql

DOCUMENTS_SCHEMA = pa.schema(
    {"doc_id": pa.int64(), "text": pa.string(), "source": pa.string()}
)
BENCHMARK_SCHEMA = pa.schema({"item_id": pa.int64(), "text": pa.string()})
PAGES_SCHEMA = pa.schema(
    {"page_id": pa.int64(), "url": pa.string(), "html": pa.string()}
)
LABELS_SCHEMA = pa.schema({"doc_id": pa.int64(), "toxic": pa.int32()})

# Column names that collide with the operators' internal columns, plus one that needs quoting.
CONFLICTING_COLUMNS = (
    "document",
    "findings",
    "found",
    "node",
    "plan",
    "size",
    "Label",
    "count",
    "a.b",
)


def words(n: int, seed: object) -> list[str]:
    """Generate ``n`` random words. Duplicates are very unlikely."""
    rng = random.Random(str(seed))
    return [
        "".join(rng.choices("abcdefghijklmnoé", k=rng.randint(4, 11))) for _ in range(n)
    ]


def random_sentence(n: int, seed: object) -> str:
    """Generate a sentence of ``n`` random words."""
    return " ".join(words(n, seed)) + "."


def replace_words(text: str, n_edits: int, seed: object) -> str:
    """Return the text with ``n_edits`` of its words replaced by random words."""
    parts = text.split(" ")
    positions = random.Random(str(seed)).sample(range(len(parts)), n_edits)
    for position, word in zip(positions, words(n_edits, ("edit", seed))):
        parts[position] = word
    return " ".join(parts)


def table(rows, schema: pa.Schema = DOCUMENTS_SCHEMA) -> pa.Table:
    """Build an Arrow table from tuples, filling missing trailing values with nulls."""
    return pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)


def make_df(spark, rows, schema: pa.Schema = DOCUMENTS_SCHEMA):
    """Build a DataFrame like :func:`table`, with :data:`CONFLICTING_COLUMNS` appended."""
    arrow_table = table(rows, schema)
    for name in CONFLICTING_COLUMNS:
        arrow_table = arrow_table.append_column(
            name, pa.array(["extra"] * arrow_table.num_rows, pa.string())
        )
    return spark.createDataFrame(arrow_table)


def write_tables(output_dir, **tables: pa.Table) -> str:
    """Write each table to ``<name>.parquet`` in ``output_dir`` and return the directory path."""
    for name, arrow_table in tables.items():
        pq.write_table(arrow_table, f"{output_dir}/{name}.parquet")
    return str(output_dir)


def read(data_dir: str, name: str) -> pa.Table:
    """Read the named Parquet table from ``data_dir``."""
    return pq.read_table(f"{data_dir}/{name}.parquet")


def run_reference_sql(sql: str, data_dir: str, *table_names: str) -> pa.Table:
    """Run a DuckDB query against the named tables in ``data_dir``."""
    return run_sql(
        sql, data_dir, **{name: read(data_dir, name) for name in table_names}
    )


def load_documents_with_edge_cases(data_dir: str) -> pa.Table:
    """Load the documents in ``data_dir`` and append :data:`EDGE_CASE_ROWS`."""
    sample = (
        read(data_dir, "documents")
        .select(DOCUMENTS_SCHEMA.names)
        .cast(DOCUMENTS_SCHEMA)
    )
    return pa.concat_tables([sample, table(EDGE_CASE_ROWS)])


EDGE_CASE_ROWS = [
    (-1, None, "odd"),
    (-2, "", None),
    (-3, " \t\r\n\x0b\x0c ", "odd"),
    (-4, "One", None),
    (-5, "ONE", "Öd"),
    (-6, "ÉTÉ ici \x00 😀 　 a-b,c <|endoftext|> x  y\n\n z ", "odd"),
    (-7, random_sentence(30_000, "long") + " " + "x" * 5000, "long"),
    (-8, random_sentence(80, "twice"), "odd"),
    (-8, random_sentence(80, "twice"), "odd"),
    (-9, "a b c a b c d\nsame line\n\nsame line\n\n#*$", "odd"),
]

# Rows whose ID is null or shared by different texts.
AMBIGUOUS_ROWS = [
    (None, random_sentence(70, "nameless"), "odd"),
    (None, random_sentence(70, "also nameless"), "odd"),
    (None, None, None),
    (-10, random_sentence(70, "one"), "odd"),
    (-10, random_sentence(70, "other"), "odd"),
]
