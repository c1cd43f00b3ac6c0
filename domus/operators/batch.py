"""How a landed batch relates to the stored listings, by business code.

Codes compare exactly (case and white space matter) and a null code matches
nothing. The codes that batch and listings share are written once. The lines then meet
them in a broadcast or, if there are too many, in a plain shuffle join, where adaptive
execution can split a code that very many lines have.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from domus.functions import active, same_value
from domus.operators.joins import join_small
from domus.operators.keys import stage

CODE = "code_vivienda"


def active_codes(listings: DataFrame) -> DataFrame:
    """Codes held by at least one active listing, each once."""
    return listings.filter(active() & F.col(CODE).isNotNull()).select(CODE).distinct()


def all_codes(listings: DataFrame) -> DataFrame:
    """Codes held by any stored listing, retired ones included."""
    return listings.filter(F.col(CODE).isNotNull()).select(CODE).distinct()


def stored_matches(listings: DataFrame, batch: DataFrame) -> DataFrame:
    """Active stored listings whose code occurs in the batch, however often."""
    codes = batch.filter(F.col(CODE).isNotNull()).select(CODE).distinct()
    return (
        listings.filter(active())
        .join(codes, CODE, "left_semi")
        .select("id_vivienda", CODE, "precio_metro_cuadrado", "tamano")
    )


def _shared(batch: DataFrame, codes: DataFrame) -> DataFrame:
    """Those of ``codes`` that occur in the batch."""
    return stage(codes.join(batch.select(CODE).distinct(), CODE, "left_semi"), "shared-codes")


def known_rows(batch: DataFrame, listings: DataFrame) -> DataFrame:
    """Batch lines whose code belongs to an active stored listing."""
    known = _shared(batch, active_codes(listings))
    return join_small(batch, known, CODE, "left_semi").select("file_name", "line_no", CODE)


def new_rows(batch: DataFrame, listings: DataFrame) -> DataFrame:
    """Batch lines with a code that no active listing holds; a retired code counts as new."""
    coded = batch.filter(F.col(CODE).isNotNull())
    return join_small(coded, _shared(batch, active_codes(listings)), CODE, "left_anti").select("file_name", "line_no", CODE)


def unseen_rows(batch: DataFrame, listings: DataFrame) -> DataFrame:
    """Batch lines with a code that no stored listing ever held, retired ones included."""
    coded = batch.filter(F.col(CODE).isNotNull())
    return join_small(coded, _shared(batch, all_codes(listings)), CODE, "left_anti").select("file_name", "line_no", CODE)


def price_changes(batch: DataFrame, listings: DataFrame) -> DataFrame:
    """Pairs of batch line and active listing with the same code whose unit prices differ.

    Two null unit prices count as equal. Every batch line counts, not only the last
    one per code.
    """
    stored = listings.filter(active() & F.col(CODE).isNotNull()).select(
        "id_vivienda", CODE, F.col("precio_metro_cuadrado").alias("old_precio_metro_cuadrado")
    )
    return (
        batch.filter(F.col(CODE).isNotNull())
        .join(stored, CODE)
        .filter(~same_value("old_precio_metro_cuadrado", "precio_metro_cuadrado"))
        .select(
            "file_name", "line_no", "id_vivienda", CODE, "old_precio_metro_cuadrado",
            "precio_metro_cuadrado", "precio_pounds",
        )
    )


def batch_counts(batch: DataFrame, listings: DataFrame) -> DataFrame:
    """Total, known, new and code-less lines of a batch, in one row.

    Lines are counted by code before the codes are looked up, so a frequent code is one row.
    """
    lines = batch.groupBy(CODE).agg(F.count(F.lit(1)).alias("_n"))
    flagged = lines.join(active_codes(listings).withColumn("_known", F.lit(True)), CODE, "left")
    known, has_code = F.col("_known").isNotNull(), F.col(CODE).isNotNull()
    total = lambda which: F.coalesce(F.sum(F.when(which, F.col("_n"))), F.lit(0)).cast("bigint")
    return flagged.agg(
        total(F.lit(True)).alias("total_rows"),
        total(known).alias("known_rows"),
        total(has_code & ~known).alias("new_rows"),
        total(~has_code).alias("no_code_rows"),
    )
