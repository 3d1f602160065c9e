"""Read and write a corpus as one compact stream of token ids, ordered by document id.

Token ids are replaced by their corpus-wide frequency rank, so the most frequent take one byte, and
are encoded with :mod:`mailclock.llm.varbyte`. A token file directory holds three tables. Parquet is
only the container format, which makes them splittable and lets a write survive executor loss.

- ``ranks``: the ``token_id`` and ``count`` of each ``rank``.
- ``blocks``: consecutive documents of one ``part`` of the stream, from token ``offset`` of that
  part: their ``doc_ids`` and ``lengths``, and the ``control`` and ``data`` bytes of their ranks.
- ``parts``: the ``start`` of each ``part`` in the stream. It is written last.
"""

from __future__ import annotations

import os
from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from mailclock.llm.tokenizing import BatchTokenizer
from mailclock.llm.varbyte import decode, encode
from mailclock.llm.words import (
    lengths_to_offsets,
    flatten_bytes,
    to_binary_array,
    split_batches,
)
from mailclock.runtime import create_local_df
from mailclock.sources.scratch import ScratchDir

DEFAULT_TOKENIZER = "byte_bpe_50k.json"

_TEXT_BYTES_PER_CALL = 4 << 20
_RANKS_SCHEMA = "rank long, token_id long, count long"
_PARTS_SCHEMA = "part int, start long"
_BLOCKS_SCHEMA = (
    "part int, offset long, n_tokens long, doc_ids array<long>, lengths array<long>, "
    "control binary, data binary"
)


def _tokenize(
    batches: Iterable[pa.RecordBatch], definition: str, end_id: int, id_type: np.dtype
) -> Iterator[pa.RecordBatch]:
    tokenizer = None
    for batch in split_batches(batches, _TEXT_BYTES_PER_CALL):
        tokenizer = tokenizer or BatchTokenizer(definition)
        ids, offsets = tokenizer.encode(batch["text"])
        terminated_ids = np.insert(ids.astype(id_type), offsets[1:], end_id)
        packed = to_binary_array(terminated_ids, offsets + np.arange(len(offsets)))
        yield pa.record_batch({"doc_id": batch["doc_id"], "ids": packed})


def _count_token_ids(
    batches: Iterable[pa.RecordBatch], id_type: np.dtype
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches, column="ids"):
        counts = np.bincount(flatten_bytes(batch["ids"])[0].view(id_type))
        yield pa.record_batch(
            {"token_id": np.flatnonzero(counts), "count": counts[counts > 0]}
        )


def _encode_blocks(
    batches: Iterable[pa.RecordBatch], rank_of: np.ndarray, id_type: np.dtype
) -> Iterator[pa.RecordBatch]:
    token_offset = 0
    for batch in split_batches(batches, column="ids"):
        id_bytes, byte_offsets = flatten_bytes(batch["ids"])
        ranks = rank_of.take(id_bytes.view(id_type))
        control, data = encode(ranks)
        list_offsets = [0, batch.num_rows]
        yield pa.record_batch(
            {
                "part": batch["part"][:1],
                "offset": [token_offset],
                "n_tokens": [len(ranks)],
                "doc_ids": pa.ListArray.from_arrays(list_offsets, batch["doc_id"]),
                "lengths": pa.ListArray.from_arrays(
                    list_offsets, np.diff(byte_offsets) // id_type.itemsize
                ),
                "control": [control],
                "data": [data],
            }
        )
        token_offset += len(ranks)


def _decode_blocks(
    batches: Iterable[pa.RecordBatch], id_of: np.ndarray
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start, doc_ids, lengths, control, data in zip(*batch.columns):
            offsets = lengths_to_offsets(lengths.values.to_numpy())
            ids = id_of.take(decode(control.as_py(), data.as_py(), offsets[-1]))
            yield pa.record_batch(
                {
                    "doc_id": doc_ids.values,
                    "start": start.as_py() + offsets[:-1],
                    "n_tokens": lengths.values,
                    "ids": to_binary_array(ids, offsets),
                }
            )


def write_token_files(
    docs: DataFrame, output_dir: str, tokenizer_path: str | None = None, end_id: int = 0
) -> None:
    """Tokenize each text in full, append ``end_id``, and write the stream to a new directory.

    ``tokenizer_path`` is a ``tokenizers`` JSON file on the driver. It defaults to
    :data:`DEFAULT_TOKENIZER` in the directory set by the ``TOKENIZER_DIR`` environment variable.

    Every row is written, including duplicates. A null text is treated as empty and yields only the
    end id. Null document ids sort last, and ties are broken by a hash of the tokens. Equally
    frequent tokens are ranked by id. Invalid UTF-8 is replaced with U+FFFD. An empty table produces
    an empty stream, and other columns are ignored.
    """
    path = tokenizer_path or os.path.join(
        os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER
    )
    tokenizer = Tokenizer.from_file(path)
    spark = docs.sparkSession
    max_id = max(end_id, *tokenizer.get_vocab().values())
    id_type = np.min_scalar_type(max_id).newbyteorder("<")
    tokenize = partial(
        _tokenize, definition=tokenizer.to_str(), end_id=end_id, id_type=id_type
    )
    texts = docs.select(
        F.col("doc_id").cast("long"), F.make_valid_utf8("text").alias("text")
    )

    with ScratchDir(spark) as scratch:
        encoded = texts.mapInArrow(tokenize, "doc_id long, ids binary")
        # The row id lets range partitioning split a long run of duplicate rows across partitions.
        tiebreakers = {
            "digest": F.xxhash64("ids"),
            "row": F.monotonically_increasing_id(),
        }
        encoded = scratch.store(encoded.withColumns(tiebreakers))
        counts = encoded.select("ids").mapInArrow(
            partial(_count_token_ids, id_type=id_type), "token_id long, count long"
        )
        # Safe to collect: there is at most one row per vocabulary id.
        counts = counts.groupBy("token_id").agg(F.sum("count").alias("count")).toArrow()
        ids, counts = counts.sort_by(
            [("count", "descending"), ("token_id", "ascending")]
        ).columns
        ranks = create_local_df(
            spark, rank=np.arange(len(ids)), token_id=ids, count=counts
        )
        ranks.coalesce(1).write.parquet(f"{output_dir}/ranks")
        rank_of = np.zeros(max_id + 1, np.uint32)
        rank_of[ids.to_numpy()] = np.arange(len(ids))

        sort_keys = [F.asc_nulls_last("doc_id"), *tiebreakers]
        ordered = encoded.repartitionByRange(*sort_keys).sortWithinPartitions(
            *sort_keys
        )
        ordered = ordered.select(F.spark_partition_id().alias("part"), "doc_id", "ids")
        blocks = ordered.mapInArrow(
            partial(_encode_blocks, rank_of=rank_of, id_type=id_type), _BLOCKS_SCHEMA
        )
        blocks.write.parquet(f"{output_dir}/blocks", compression="none")

    blocks = spark.read.schema(_BLOCKS_SCHEMA).parquet(f"{output_dir}/blocks")
    parts, sizes = (
        blocks.groupBy("part").sum("n_tokens").toArrow().sort_by("part").columns
    )
    part_offsets = create_local_df(
        spark, part=parts, start=lengths_to_offsets(sizes.to_numpy())[:-1]
    )
    part_offsets.coalesce(1).write.parquet(f"{output_dir}/parts")


def read_token_files(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return ``doc_id``, ``start`` (stream offset), ``n_tokens`` and ``ids`` for each document.

    ``ids`` holds the original token ids, including the end id, as little-endian 32-bit integers.
    """
    ranks = (
        spark.read.schema(_RANKS_SCHEMA)
        .parquet(f"{input_dir}/ranks")
        .toArrow()
        .sort_by("rank")
    )
    parts = spark.read.schema(_PARTS_SCHEMA).parquet(f"{input_dir}/parts")
    blocks = spark.read.schema(_BLOCKS_SCHEMA).parquet(f"{input_dir}/blocks")
    # Safe to broadcast: there is one part per write task.
    blocks_with_start = blocks.join(F.broadcast(parts), "part").selectExpr(
        "start + offset AS start", "doc_ids", "lengths", "control", "data"
    )
    decode_blocks = partial(
        _decode_blocks, id_of=ranks["token_id"].to_numpy().astype("<u4")
    )
    return blocks_with_start.mapInArrow(
        decode_blocks, "doc_id long, start long, n_tokens long, ids binary"
    )
