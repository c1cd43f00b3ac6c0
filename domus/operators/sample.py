"""Positional slices and repeatable exact-size samples.

Samples rank rows by a seeded hash of a unique key, so the same seed and table
give the same rows and codes whatever the partitioning, and the size is exact
(``df.sample`` only approximates it). A small sample is a top-k; a large one is
a rank cut over a range-partitioned ranking, so no task ever holds the sample.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from domus.functions import uuid_from_key
from domus.operators.keys import assign_ids

# Above this many rows a sample is cut from a distributed ranking instead of a top-k.
TOP_K_LIMIT = 10_000


def row_slice(df: DataFrame, order: str, n: int, offset: int = 0, from_end: bool = False) -> DataFrame:
    """Rows at 1-based positions ``offset+1 … offset+n`` in ``order``, with ``position``.

    With ``from_end`` the positions count from the last row (the last rows first).
    A top-k of ``offset + n`` rows; positions are numbered over those rows only.
    """
    key = F.col(order).desc() if from_end else F.col(order).asc()
    head = df.orderBy(key).limit(offset + n)
    w = Window.orderBy(key)
    return head.withColumn("position", F.row_number().over(w).cast("bigint")).filter(
        F.col("position") > offset
    )


def _hash_order(seed: int, key: str):
    return [F.xxhash64(F.lit(seed), F.col(key)).asc(), F.col(key).asc()]


def sample_exact(df: DataFrame, k: int, seed: int, key: str) -> DataFrame:
    """Exactly ``min(k, rows)`` rows, chosen by a seeded hash of the unique ``key``."""
    if k <= TOP_K_LIMIT:
        return df.orderBy(*_hash_order(seed, key)).limit(k)
    ranked = assign_ids(df, _hash_order(seed, key), id_col="_rank", start=1)
    return ranked.filter(F.col("_rank") <= k).drop("_rank")


def with_new_codes(df: DataFrame, seed: int, key: str) -> DataFrame:
    """Each row with ``new_code``: a UUID-shaped text from the seed and the row's key."""
    return df.withColumn("new_code", uuid_from_key(F.lit(seed), key, salt="sample"))


def sample_rows(df: DataFrame, n: int, seed: int, key: str) -> DataFrame:
    """A repeatable sample of exactly ``n`` rows (or all), each with a new code."""
    return with_new_codes(sample_exact(df, n, seed, key), seed, key)


def sample_fraction(df: DataFrame, fraction: float, seed: int, key: str) -> DataFrame:
    """A repeatable sample of exactly ``floor(rows × fraction)`` rows, each with a new code."""
    k = math.floor(df.count() * fraction)
    return with_new_codes(sample_exact(df, k, seed, key), seed, key)
