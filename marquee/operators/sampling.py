"""Reproducible uniform samples without replacement.

Each row gets a pseudo-random score from a 64-bit hash of the seed and the
row's identity; the ``k`` rows with the smallest scores form the sample.  For
a fixed seed the scores are a random permutation of the rows, so every subset
of size ``k`` is equally likely however the ids are spread, and the same seed
and input give the same rows.  ``orderBy(...).limit(k)`` runs as a distributed
top-k: each task keeps its own ``k`` best rows and only those are merged.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DEFAULT_K = 100


def sample_rows(rows: DataFrame, identity: list[str], k: int = DEFAULT_K, seed: int = 0) -> DataFrame:
    """``min(k, n)`` rows of ``rows``, drawn uniformly without replacement."""
    if k < 0:
        raise ValueError("k must not be negative")
    score = F.xxhash64(F.lit(int(seed)), *[F.col(c) for c in identity])
    return rows.orderBy(score, *identity).limit(k)
