"""Deterministic hash-based sampling."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Train/test split defaults: the seed and the percentage of players in the training set.
SEED = 42
TRAIN_PERCENT = 70


def hash_bucket(key: str, seed: int = SEED) -> Column:
    """Hash the key to a deterministic bucket from 0 to 99.

    Unlike a random split, this is stable across task retries and repartitioning, and it assigns
    all rows with the same key to the same bucket.
    """
    digest = f"md5(concat('{seed:d}:', CAST(`{key}` AS STRING)))"
    return F.expr(f"CAST(CAST(conv(left({digest}, 8), 16, 10) AS BIGINT) % 100 AS INT)")
