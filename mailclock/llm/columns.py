"""Column expressions shared by the corpus operators."""

from __future__ import annotations

import string
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

DOCUMENT_KEY_TYPE = "struct<position: long, digest: long>"


def document_key() -> Column:
    """Return a non-null document key that sorts by ``doc_id``, with null ids last."""
    position = F.coalesce(F.col("doc_id").cast("long"), F.lit(2**63 - 1))
    # Match the nullable fields of persisted keys, so joins to them can reuse partitioning on this key.
    return F.struct(position, F.xxhash64("doc_id", "text")).cast(DOCUMENT_KEY_TYPE)


def fingerprint(text: Column | str) -> Column:
    """Return the first 128 bits of the text's SHA-256 hash, treating null as an empty string."""
    return F.unhex(F.substring(F.sha2(F.coalesce(text, F.lit("")), 256), 1, 32))


def count_words(text: Column | str) -> Column:
    """Count words delimited by ASCII whitespace. Null input returns 0."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD_PATTERN)), F.lit(0)).cast("long")


def lower_ascii(text: Column | str) -> Column:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` only once, even inside higher-order functions."""
    return F.transform(F.array(value), lambda x: body(x))[0]


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column of ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name
