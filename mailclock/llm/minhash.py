"""MinHash signatures of word shingles, with LSH band keys and odd sketches.

An odd sketch (Mitzenmacher, Pagh and Pham, 2014) is a bitmap in which each MinHash sample flips one
bit. Samples shared by two texts cancel in the XOR of their sketches, so its popcount reflects only
the symmetric difference. As a result, two bits per sample are enough at high similarity.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import pairwise

import numpy as np

from mailclock.llm.words import TokenizedTexts, lengths_to_offsets, mix


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold and false negative rate for near-duplicate detection.

    Two texts match if their sets of ``shingle_words``-word shingles have a Jaccard similarity of at
    least ``percent``. Texts with fewer than ``min_words`` words never match. For a pair exactly at
    the threshold, LSH banding and the sketch filter each have a false negative rate of at most
    ``miss``; both rates drop sharply as similarity increases.
    """

    shingle_words: int = 5
    percent: int = 80
    min_words: int = 1
    samples: int = 256
    miss: float = 1e-6

    def __post_init__(self) -> None:
        if not 0 < self.percent <= 100 or min(self.shingle_words, self.min_words) < 1:
            raise ValueError(
                "The percentage must lie in 1 to 100, and word counts be positive."
            )
        if self.samples % 32:
            raise ValueError("The number of samples must be a multiple of 32.")
        self.banding()

    def banding(self) -> tuple[int, int]:
        """Return the LSH ``(bands, rows)`` with the most rows per band that satisfies ``miss``."""
        for rows in range(self.samples, 0, -1):
            for bands in range(1, self.samples // rows + 1):
                if (1 - (self.percent / 100) ** rows) ** bands <= self.miss:
                    return bands, rows
        raise ValueError("There are too few samples for so small a chance of a miss.")

    def max_distance(self) -> int:
        """Return the sketch Hamming distance that a match exceeds with probability at most ``miss``.

        Each sample differs with probability ``1 - similarity``, in which case it flips two random
        bits of the XOR. The exact popcount distribution is computed one sample at a time.
        """
        n_bits = 2 * self.samples
        similarity = self.percent / 100
        set_bit_fraction = np.arange(n_bits + 1) / n_bits

        def flip_bit(pmf: np.ndarray) -> np.ndarray:
            return np.roll(pmf * set_bit_fraction, -1) + np.roll(
                pmf * (1 - set_bit_fraction), 1
            )

        pmf = (set_bit_fraction == 0).astype(float)
        for _ in range(self.samples):
            pmf = similarity * pmf + (1 - similarity) * flip_bit(flip_bit(pmf))
        return int(np.searchsorted(np.cumsum(pmf), 1 - self.miss))


def shingle_sets(words: TokenizedTexts, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's distinct shingles as sorted 64-bit hashes, and the per-text offsets."""
    shingles, offsets = words.shingles(width)
    for start, end in pairwise(offsets.tolist()):
        shingles[start:end].sort()
    is_first = np.ones(len(shingles) + 1, bool)
    is_first[1:-1] = shingles[1:] != shingles[:-1]
    is_first[offsets] = True
    return shingles[is_first[:-1]], lengths_to_offsets(is_first)[offsets]


def minhash_signatures(
    shingles: np.ndarray, sizes: np.ndarray, n_samples: int
) -> np.ndarray:
    """Return one MinHash signature per set, given concatenated sets and their positive ``sizes``.

    Each sample is a hash of its seed and the set's minimum under that seed's permutation.
    """
    seeds = np.arange(1, n_samples + 1, dtype=np.uint64)
    values = shingles.astype(np.uint32)
    starts = lengths_to_offsets(sizes)[:-1]
    permuted = np.empty_like(values)
    minima = np.empty((n_samples, len(sizes)), np.uint32)
    for multiplier, row in zip(mix(seeds).astype(np.uint32) | 1, minima):
        np.minimum.reduceat(
            np.multiply(values, multiplier, out=permuted), starts, out=row
        )
    return mix(np.ascontiguousarray(minima.T) | (seeds << 32))


def band_keys(samples: np.ndarray, bands: int, rows: int) -> np.ndarray:
    """Return one LSH key per set and band. Sets share a key if all samples in the band match."""
    return (
        samples[:, : bands * rows].reshape(-1, bands, rows).sum(axis=2).view(np.int64)
    )


def odd_sketches(samples: np.ndarray) -> np.ndarray:
    """Return one odd sketch per set as a row of packed bytes, using two bits per sample."""
    n_sets = len(samples)
    n_bits = 2 * samples.shape[1]
    bit_indices = (samples % n_bits).view(np.int64) + n_bits * np.arange(n_sets)[
        :, None
    ]
    parities = (
        np.bincount(bit_indices.ravel(), minlength=n_sets * n_bits).astype(np.uint8) & 1
    )
    return np.packbits(parities).reshape(n_sets, n_bits // 8)


def hamming_distances(sketches: np.ndarray, other: np.ndarray) -> np.ndarray:
    """Return the Hamming distance between each sketch and ``other``."""
    return np.bitwise_count(sketches ^ other).sum(axis=-1)
