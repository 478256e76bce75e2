"""Deterministic pseudo-random values derived from a seeded hash of the row id.

Results are stable across row ordering, partitioning and task retries. Each caller passes its own
``salt``, so sampling, splitting and fold assignment are independent of one another.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SEED = 42


def seeded_hash(id_column: str, salt: str, seed: int = SEED) -> Column:
    """Return a uniform 64-bit hash. It is one-to-one on a single long, so distinct ids never collide."""
    return F.xxhash64(F.lit(f"{salt}:{seed}"), F.col(id_column).cast("long"))


def uniform(id_column: str, salt: str, seed: int = SEED) -> Column:
    """Return a uniformly distributed double in [0, 1)."""
    return F.shiftrightunsigned(seeded_hash(id_column, salt, seed), 11) / float(2**53)


def choice(num_choices: int, id_column: str, salt: str, seed: int = SEED) -> Column:
    """Return a uniformly distributed integer from 0 to ``num_choices - 1``."""
    return F.pmod(seeded_hash(id_column, salt, seed), F.lit(num_choices))
