"""Deterministic pseudorandom values derived from a hash of the row key.

Unlike `rand()`, they do not depend on row order or partitioning, so they are stable across reruns and task retries.
"""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

DEFAULT_SEED = 42
RANDOM_BITS = 52


def deterministic_uniform(key: Column, seed: int, salt: str) -> Column:
    """Return a uniform value in the open interval (0, 1). Different salts produce independent values."""
    bits = F.shiftrightunsigned(
        F.xxhash64(F.lit(f"{salt}:{seed}"), key), 64 - RANDOM_BITS
    )
    return (bits + 0.5) / float(2**RANDOM_BITS)


def deterministic_normal(key: Column, seed: int) -> Column:
    """Return a standard normal value using the Box-Muller transform."""
    radius = F.sqrt(-2 * F.log(deterministic_uniform(key, seed, "radius")))
    return radius * F.cos(math.tau * deterministic_uniform(key, seed, "angle"))
