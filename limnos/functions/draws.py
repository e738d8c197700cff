"""Seeded pseudo-random draws hashed from row keys.

``rand(seed)`` depends on how rows are partitioned, so reruns on another
cluster layout would differ. These draws depend only on the row key, the
seed and a salt naming the purpose of the draw, so they repeat under any
partitioning, retry or rerun.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

_MANTISSA = (1 << 53) - 1


def _cols(keys) -> list[Column]:
    if isinstance(keys, (str, Column)):
        keys = [keys]
    return [F.col(k) if isinstance(k, str) else k for k in keys]


def uniform(keys, salt: str, seed: int = 42) -> Column:
    """A draw in [0, 1) from the key columns, seed and salt."""
    h = F.xxhash64(*_cols(keys), F.lit(f"{seed}:{salt}"))
    return h.bitwiseAND(F.lit(_MANTISSA)).cast("double") / F.lit(float(1 << 53))


def uniform_between(keys, salt: str, lo: float, hi: float, seed: int = 42) -> Column:
    return F.lit(lo) + (F.lit(hi) - F.lit(lo)) * uniform(keys, salt, seed)


def normal(keys, salt: str, seed: int = 42) -> Column:
    """A standard normal draw (Box-Muller over two hashed uniforms)."""
    u1 = uniform(keys, salt + "#r", seed)
    u2 = uniform(keys, salt + "#a", seed)
    return F.sqrt(F.lit(-2.0) * F.log(F.lit(1.0) - u1)) * F.cos(F.lit(2.0 * math.pi) * u2)
