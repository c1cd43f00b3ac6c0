"""How a table differs from an earlier version of itself."""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def change_counts(before: DataFrame, after: DataFrame, key: str, ignore: Collection[str] = ()) -> DataFrame:
    """One row: ``n_before``, ``n_new`` (new keys), ``n_changed`` (known keys with another value), ``n_after``.

    Two nulls are the same value; columns in ``ignore`` may differ. Keys are unique in both
    versions, and none of the earlier ones is missing in the later. Rows are compared by a
    64-bit checksum, so that only keys and checksums are shuffled.
    """
    columns = [c for c in after.columns if c != key and c not in ignore]
    values = [F.col(c).cast(after.schema[c].dataType) for c in columns]
    checksum = F.xxhash64(F.lit(0), *values, *[F.isnull(v) for v in values])
    old = before.select(key, checksum.alias("_old"))
    both = after.select(key, checksum.alias("_new")).join(old, key, "left")
    known = F.col("_old").isNotNull()
    return both.agg(
        F.count_if(known).alias("n_before"),
        F.count_if(~known).alias("n_new"),
        F.count_if(known & (F.col("_old") != F.col("_new"))).alias("n_changed"),
        F.count(F.lit(1)).alias("n_after"),
    )
