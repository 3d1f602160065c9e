"""The words of a batch of texts as NumPy arrays, for use inside tasks."""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SPACE_BYTE = 0x20

# Work arrays take about 30 times the bytes of their texts.
BATCH_BYTES = 1 << 20

_HASH_MULTIPLIER = 0x9E3779B97F4A7C15
_LOW_BYTE_MASKS = np.array([(1 << 8 * n) - 1 for n in range(9)], np.uint64)


def _build_translation_table(separators: bytes) -> bytes:
    """A byte table that puts A-Z in lower case and turns ``separators`` into spaces."""
    return re.sub(separators, b" ", bytes(range(256)).lower())


WHITESPACE_SPLIT_TABLE = _build_translation_table(rb"[\x09-\x0D]")
PUNCTUATION_SPLIT_TABLE = _build_translation_table(rb"[\x00-\x2F\x3A-\x60\x7B-\x7F]")


def mix(values: np.ndarray) -> np.ndarray:
    """Scramble unsigned 64-bit integers one to one, with the SplitMix64 finaliser."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def polynomial_hashes(
    values: np.ndarray, first: np.ndarray, length: np.ndarray | int
) -> np.ndarray:
    """A hash of the ``length`` well-mixed 64-bit ``values`` from each ``first`` on."""

    def powers(base: int) -> np.ndarray:
        return np.cumprod(np.full(len(values), base, np.uint64))

    # A difference of these prefix sums is a polynomial in the values, but for a power in front.
    sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * powers(_HASH_MULTIPLIER), out=sums[1:])
    inverse_powers = powers(pow(_HASH_MULTIPLIER, -1, 1 << 64))
    return mix(
        (sums.take(first + length) - sums.take(first)) * inverse_powers.take(first)
    )


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Where each of consecutive runs of these lengths begins, and where the last ends."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The ranges with these starts and lengths, one after the other."""
    bounds = lengths_to_offsets(lengths)
    return np.repeat(starts - bounds[:-1], lengths) + np.arange(bounds[-1])


def segment_sums(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """The sum of the rows of ``values`` between each two bounds; 0 where there are none."""
    sums = np.zeros((len(bounds) - 1, *values.shape[1:]), values.dtype)
    filled = bounds[:-1] < bounds[1:]
    sums[filled] = np.add.reduceat(values, bounds[:-1][filled])
    return sums


def to_binary_array(data: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """The bytes of ``data`` between each two bounds, which count its elements."""
    offsets = pa.array(bounds * data.itemsize, pa.int32()).buffers()[1]
    return pa.Array.from_buffers(
        pa.binary(), len(bounds) - 1, [None, offsets, pa.py_buffer(data)]
    )


def flatten_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all strings or binaries, none of them null, and the bounds between them."""
    values = values.cast(pa.large_binary())
    _, offsets, data = values.buffers()
    bounds = np.frombuffer(offsets, np.int64, len(values) + 1, 8 * values.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]],
        bounds - bounds[0],
    )


def split_batches(
    batches: Iterable[pa.RecordBatch],
    max_bytes: int = BATCH_BYTES,
    column: str = "text",
) -> Iterator[pa.RecordBatch]:
    """The same rows in batches whose ``column`` takes at most ``max_bytes`` plus one value."""
    for batch in batches:
        sizes = pc.binary_length(batch[column]).fill_null(0).to_numpy()
        group = lengths_to_offsets(sizes)[:-1] // max_bytes
        for start, end in pairwise(
            [*np.flatnonzero(np.diff(group, prepend=-1)), len(group)]
        ):
            yield batch.slice(start, end - start)


class TokenizedTexts:
    """All words of some texts, with A-Z in lower case. A null text has none.

    ``data`` holds the texts between spaces, text ``i`` from ``origins[i]`` on. Its words are those
    from ``bounds[i]`` up to ``bounds[i + 1]``, and word ``j`` is ``data[starts[j]:ends[j]]``.
    """

    def __init__(self, texts: pa.Array, folding: bytes = WHITESPACE_SPLIT_TABLE):
        texts = texts.cast(pa.binary()).fill_null(b"")
        padded, text_bounds = flatten_bytes(
            pc.binary_join_element_wise(b" ", texts, b" " * 8, b"")
        )
        self.data = np.frombuffer(padded.tobytes().translate(folding), np.uint8)
        self.origins = text_bounds[:-1] + 1
        in_word = self.data != SPACE_BYTE
        edges = np.flatnonzero(in_word[1:] != in_word[:-1]) + 1
        self.starts, self.ends = edges[0::2], edges[1::2]
        self.bounds = np.searchsorted(self.starts, text_bounds)
        self.counts = np.diff(self.bounds)

    def read(self, positions: np.ndarray, n_bytes: np.ndarray | int) -> np.ndarray:
        """Up to eight bytes of ``data`` from each position, as one integer."""
        overlapping = np.ndarray(len(self.data[7:]), "<u8", self.data, strides=(1,))
        return overlapping[positions] & _LOW_BYTE_MASKS[n_bytes]

    def hash_bytes(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """A 64-bit hash of each stretch of ``data``."""
        lengths = ends - starts
        hashes = mix(self.read(starts, np.minimum(lengths, 8))) + lengths.view(
            np.uint64
        )
        long = np.flatnonzero(lengths > 8)
        n_more = (lengths[long] - 1) // 8
        owner = np.repeat(long, n_more)
        skipped = 8 * ranges(np.ones_like(long), n_more)
        more = self.read(
            starts[owner] + skipped, np.minimum(lengths[owner] - skipped, 8)
        )
        hashes[long] += segment_sums(
            mix(more ^ mix(skipped.view(np.uint64))), lengths_to_offsets(n_more)
        )
        return mix(hashes)

    def hash_runs(self, first: np.ndarray, length: np.ndarray | int) -> np.ndarray:
        """A 64-bit hash of the ``length`` words from each ``first`` word on, wherever they lie."""
        return polynomial_hashes(self.hash_bytes(self.starts, self.ends), first, length)

    def runs(self, width: np.ndarray | int) -> tuple[np.ndarray, np.ndarray]:
        """The first word of every run of ``width`` words within a text, and the runs per text."""
        n_runs = np.maximum(self.counts - width + 1, 0)
        return ranges(self.bounds[:-1], n_runs), n_runs

    def shingles(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """The hashed runs of ``width`` words and the text bounds. Fewer words are one run."""
        widths = np.clip(self.counts, 1, width)
        first, n_runs = self.runs(widths)
        return self.hash_runs(first, np.repeat(widths, n_runs)), lengths_to_offsets(
            n_runs
        )

    def phrases(self, first: np.ndarray, end: np.ndarray) -> pa.Array:
        """The words from each ``first`` up to its ``end``, with one space between each two."""
        data = self.data.tobytes()
        spans = zip(self.starts[first].tolist(), self.ends[end - 1].tolist())
        joined = [b" ".join(data[start:stop].split()) for start, stop in spans]
        return pa.array(joined, pa.binary()).view(pa.string())
