"""Cleaning landed listing lines into typed listing rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from domus import schemas as S
from domus.functions import (
    construction_year,
    integer_text,
    number_text,
    unit_price,
    yes_flag,
    yes_no_flag,
)

LINE_KEY = ["file_name", "line_no"]
BATCH_ORDER = ["load_date", "file_name", "line_no"]


def clean_columns(raw: DataFrame) -> dict[str, Column]:
    """The 19 cleaned listing columns as expressions over the raw text columns.

    * Text columns are renamed and kept exactly as sent (case and spaces).
    * Room counts, area and floors are the integer the text denotes, else null.
    * Garden and garage are true exactly when the text is ``'Yes'``.
    * The price is the trimmed text as a double when it is a plain number.
    * The year built is the reference year minus the building age.
    * The unit price is price over area, half-up to one decimal; null for area 0.
    """
    cols: dict[str, Column] = {}
    for src, dst in S.TEXT_RENAMES.items():
        cols[dst] = F.col(src)
    for src, dst in S.INT_RENAMES.items():
        cols[dst] = integer_text(src)
    for src, dst in S.FLAG_RENAMES.items():
        cols[dst] = yes_flag(src)
    cols["precio_pounds"] = number_text("price_gbp")
    cols["ano_construccion"] = construction_year(integer_text("building_age"))
    cols["precio_metro_cuadrado"] = unit_price(cols["precio_pounds"], cols["tamano"])
    cols["code_vivienda"] = F.col("code_vivienda")
    return {c: cols[c] for c in S.CLEAN_COLUMNS}


def clean_listings(raw: DataFrame, lineage: Sequence[str] = LINE_KEY) -> DataFrame:
    """Typed listing rows, one per landed line, with the given lineage columns first.

    One projection, so it runs on batch and streaming frames alike and keeps every
    line, repeated lines included.
    """
    exprs = [F.col(c) for c in lineage] + [e.alias(n) for n, e in clean_columns(raw).items()]
    return raw.select(*exprs)


def distinct_lines(raw: DataFrame) -> DataFrame:
    """Each landed line once: a line read twice repeats the same (file_name, line_no)."""
    return raw.dropDuplicates(LINE_KEY)


def clean_batch(raw: DataFrame) -> DataFrame:
    """The batch of a merge: distinct landed lines, cleaned, with their load date."""
    return clean_listings(distinct_lines(raw), lineage=BATCH_ORDER)


def yes_no_nullable_flags(raw: DataFrame) -> DataFrame:
    """Garden and garage as three-valued flags, one row per distinct line."""
    return distinct_lines(raw).select(
        *LINE_KEY,
        yes_no_flag("garden").alias("hay_jardin"),
        yes_no_flag("garage").alias("hay_garaje"),
    )
