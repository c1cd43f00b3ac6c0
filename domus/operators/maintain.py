"""Table maintenance: hard deletes with their cascades, re-keying, reference checks, price edits.

A stored table cannot be edited in place, so each operator returns the new
tables; the caller writes them to new version folders together.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from domus import schemas as S
from domus.operators.joins import join_small
from domus.operators.keys import assign_ids


def purge(parent: DataFrame, key: str, doomed: Column, children: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
    """Hard-delete the parent rows matching ``doomed`` and every child row that refers to them.

    Children are filtered with an anti-join against the deleted keys, so a child
    row with a null key stays, as it refers to nothing.
    """
    gone = parent.filter(doomed).select(key).distinct()
    # Rows the predicate does not mark (false or null) stay; written without
    # coalesce so that a simple predicate still reaches the Parquet scan.
    out = {"__parent__": parent.filter(~doomed | doomed.isNull())}
    for name, child in children.items():
        out[name] = child.join(gone, key, "left_anti")
    return out


def purge_counts(before: Mapping[str, DataFrame], after: Mapping[str, DataFrame]) -> DataFrame:
    """rows_before, rows_deleted and rows_after per table, from one count of each frame."""
    spark = next(iter(before.values())).sparkSession
    rows = []
    for name, df in before.items():
        b, a = df.count(), after[name].count()
        rows.append((name, b, b - a, a))
    return spark.createDataFrame(rows, "table_name string, rows_before bigint, rows_deleted bigint, rows_after bigint")


def rekey_mapping(listings: DataFrame) -> DataFrame:
    """Each listing id with its new id: its 1-based rank among all ids ascending."""
    return assign_ids(listings.select(F.col("id_vivienda").alias("old_id")), ["old_id"], id_col="new_id", start=1)


def rekey(table: DataFrame, row_key: str, mapping: DataFrame, ref: str = "id_vivienda") -> DataFrame:
    """The table's ``ref`` column carried through the mapping; ids missing from it or null keep their value."""
    return table.join(mapping, table[ref] == mapping["old_id"], "left").select(
        *[
            F.coalesce(F.col("new_id"), table[c]).alias(c) if c == ref else table[c]
            for c in table.columns
        ]
    )


def rekey_report(tables: Mapping[str, tuple[DataFrame, str]], mapping: DataFrame, ref: str = "id_vivienda") -> DataFrame:
    """One row per row of each table: table_name, row_id, old_id and new_id."""
    out = None
    for name, (df, row_key) in tables.items():
        part = df.select(F.col(row_key).alias("row_id"), F.col(ref).alias("old_id")).join(
            mapping.withColumnRenamed("new_id", "_new"), "old_id", "left"
        ).select(
            F.lit(name).alias("table_name"), "row_id", "old_id",
            F.coalesce(F.col("_new"), F.col("old_id")).alias("new_id"),
        )
        out = part if out is None else out.unionByName(part)
    return out


def orphans(child: DataFrame, child_name: str, child_key: str, column: str, parent: DataFrame, parent_key: str) -> DataFrame:
    """Child rows whose non-null reference is missing from the parent (retired parents count)."""
    keys = parent.select(F.col(parent_key).alias(column)).distinct()
    return (
        child.filter(F.col(column).isNotNull())
        .join(keys, column, "left_anti")
        .select(
            F.lit(child_name).alias("child_table"),
            F.lit(column).alias("child_column"),
            F.col(child_key).alias("child_id"),
            F.col(column).alias("missing_id"),
        )
    )


def check_references(child: DataFrame, parent: DataFrame, key: str, parent_key: str | None = None) -> tuple[DataFrame, DataFrame]:
    """(valid, orphans): child rows whose ``key`` is null or found in the parent, and the others.

    A retired parent counts as present.
    """
    keys = parent.select(F.col(parent_key or key).alias(key)).distinct()
    null_key = child.filter(F.col(key).isNull())
    present = child.filter(F.col(key).isNotNull()).join(keys, key, "left_semi")
    orphans = child.filter(F.col(key).isNotNull()).join(keys, key, "left_anti")
    return null_key.unionByName(present), orphans


def set_prices(listings: DataFrame, changes: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(new listings table, changed rows) setting the price by id; unit price and history untouched.

    ``changes`` holds one ``id_vivienda`` and ``precio_pounds`` per listing.
    """
    upd = changes.select("id_vivienda", F.col("precio_pounds").alias("_new"), F.lit(True).alias("_hit"))
    joined = join_small(listings, upd, "id_vivienda", "left")
    hit = F.col("_hit").isNotNull()
    table = joined.select(
        *[F.when(hit, F.col("_new")).otherwise(F.col(c)).alias(c) if c == "precio_pounds" else F.col(c) for c in S.LISTING_COLUMNS]
    )
    changed = joined.filter(hit).select(
        "id_vivienda",
        F.col("precio_pounds").alias("old_precio_pounds"),
        F.col("_new").alias("precio_pounds"),
        "precio_metro_cuadrado",
    )
    return table, changed


def custom_transform(
    tables: Mapping[str, DataFrame], step: Callable[[dict[str, DataFrame]], dict[str, DataFrame]]
) -> dict[str, DataFrame]:
    """Run a user-supplied table-to-table step over a named set of tables.

    The step receives the tables by name and returns a new named set; nothing is
    executed until a result is written or collected.
    """
    result = step(dict(tables))
    if not isinstance(result, dict) or not all(isinstance(v, DataFrame) for v in result.values()):
        raise TypeError("a custom step must return a dict of DataFrames")
    return result


def tag_first_table(column: str, value) -> Callable[[dict[str, DataFrame]], dict[str, DataFrame]]:
    """A step that takes the first table of the set and adds a constant column to it."""

    def step(tables: dict[str, DataFrame]) -> dict[str, DataFrame]:
        name, df = next(iter(tables.items()))
        return {name: df.withColumn(column, F.lit(value))}

    return step
