"""Deterministic pseudo-random numbers keyed by row content."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_MANTISSA = 1 << 53


def uniform_unit(key: "str | Column", seed: int) -> Column:
    """A uniform number in [0, 1) derived from a hash of ``key`` and ``seed``.

    The same key and seed always give the same number, whatever the
    partitioning, so a retried task or a rerun keeps the same sample.
    """
    c = F.col(key) if isinstance(key, str) else key
    h = F.xxhash64(F.lit(int(seed)), c)
    return F.pmod(h, F.lit(_MANTISSA)).cast("double") / float(_MANTISSA)
