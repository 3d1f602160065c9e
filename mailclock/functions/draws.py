"""Deterministic pseudo-random numbers derived by hashing a row's key.

Unlike ``rand()``, they do not depend on partitioning or row order, so results are reproducible
across task retries, reruns and storage layouts.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

SEED = 33


def seeded_hash(salt: str, *keys: Column | str, seed: int = SEED) -> Column:
    """Return a seeded 64-bit hash of the keys. Different salts give independent values."""
    return F.xxhash64(F.lit(f"{salt}:{seed}"), *keys)


def choice(salt: str, *keys: Column | str, among: int, seed: int = SEED) -> Column:
    """Sample an integer uniformly from 0 to ``among - 1``, inclusive."""
    return F.pmod(seeded_hash(salt, *keys, seed=seed), F.lit(among)).cast("int")


def uniform(salt: str, *keys: Column | str, seed: int = SEED) -> Column:
    """Sample uniformly from the open interval (0, 1)."""
    return (
        F.shiftrightunsigned(seeded_hash(salt, *keys, seed=seed), 12) + 0.5
    ) / 2.0**52


def standard_normal(salt: str, *keys: Column | str, seed: int = SEED) -> Column:
    """Sample from the standard normal distribution using the Box-Muller transform."""
    radius = F.sqrt(-2 * F.log(uniform(f"{salt}/radius", *keys, seed=seed)))
    return radius * F.cos(math.tau * uniform(f"{salt}/angle", *keys, seed=seed))
