"""Repeatable codes and null-safe comparisons."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def uuid_from_key(*parts: str | Column, salt: str = "") -> Column:
    """A lower-case, UUID-shaped (8-4-4-4-12) text derived from the given values.

    The same values always give the same code, whatever the partitioning, so it can
    be written to two tables, recomputed after a failure, or checked by SQL. The
    text is an MD5 digest laid out as a UUID, with the version nibble set to 4 and
    the variant bits to ``10``, so it reads as a random UUID.
    """
    cols = [F.lit(salt)] + [
        F.coalesce((F.col(p) if isinstance(p, str) else p).cast("string"), F.lit("\u0000"))
        for p in parts
    ]
    h = F.md5(F.concat_ws("\u0001", *cols))
    variant = F.substring(F.lit("89ab"), (F.conv(F.substring(h, 17, 1), 16, 10).cast("int") % 4) + 1, 1)
    return F.concat_ws(
        "-",
        F.substring(h, 1, 8),
        F.substring(h, 9, 4),
        F.concat(F.lit("4"), F.substring(h, 14, 3)),
        F.concat(variant, F.substring(h, 18, 3)),
        F.substring(h, 21, 12),
    )


def same_value(a: str | Column, b: str | Column) -> Column:
    """Null-safe equality: two nulls are the same value."""
    a = F.col(a) if isinstance(a, str) else a
    b = F.col(b) if isinstance(b, str) else b
    return a.eqNullSafe(b)


def computed_once(df, **columns: Column):
    """``df`` with the given columns added so that each is computed once per row.

    The columns come out of a generator (``inline`` of a one-element array).
    Spark substitutes projected expressions into filters it pushes down, so a
    filter on several fields of a parsed JSON column would otherwise parse the
    payload again for every field; generator outputs are never substituted.
    """
    return df.select("*", F.inline(F.array(F.struct(*[c.alias(n) for n, c in columns.items()]))))
