"""The price history: reading it, checking it against the listings and appending to it.

The history is append-only and ordered by ``id_precio``; each row holds a new
price from its time on. "The newest row of a listing" is always the one with the
highest ``id_precio``, found with a pre-aggregated ``max_by``.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from domus import schemas as S
from domus.functions import same_value, unit_price, unit_price_or_zero
from domus.operators.joins import join_small
from domus.operators.keys import assign_ids, next_id
from domus.operators.messages import price_event_messages


def _none_ts():
    return F.lit(None).cast("timestamp_ntz")


def history_of_code(history: DataFrame, listings: DataFrame, code: str | Column) -> DataFrame:
    """Every history row of the listings with ``code``, by the row's own code or its listing's.

    Each row once, no active filter, with ``seq`` = its 1-based rank by ``id_precio``.
    """
    code_col = code if isinstance(code, Column) else F.lit(code)
    ids = listings.filter(F.col("code_vivienda") == code_col).select("id_vivienda").distinct()
    by_listing = history.join(ids, "id_vivienda", "left_semi")
    by_code = history.filter(F.col("code_vivienda") == code_col)
    rows = by_listing.unionByName(by_code).dropDuplicates(["id_precio"])
    ranked = assign_ids(rows, ["id_precio"], id_col="seq", start=1)
    return ranked.select(*S.HISTORY_COLUMNS, F.col("seq").cast("int").alias("seq"))


def history_with_listings(history: DataFrame, listings: DataFrame) -> DataFrame:
    """Each history row with its listing's columns; shared names of the listing get ``v_``."""
    shared = {"precio_pounds", "fecha_creacion", "fecha_modificacion", "fecha_baja", "code_vivienda"}
    side = listings.select(
        "id_vivienda",
        *[F.col(c).alias(f"v_{c}" if c in shared else c) for c in S.LISTING_COLUMNS if c != "id_vivienda"],
    )
    return history.join(side, "id_vivienda").select(
        *S.HISTORY_COLUMNS,
        *[f"v_{c}" if c in shared else c for c in S.LISTING_COLUMNS if c != "id_vivienda"],
    )


def latest_price(history: DataFrame, listings: DataFrame) -> DataFrame:
    """The single newest history row whose listing exists, with that listing's area."""
    areas = listings.select("id_vivienda", "tamano")
    top = (
        history.join(areas, "id_vivienda")
        .agg(F.max_by(F.struct("id_precio", "id_vivienda", "precio_pounds", "fecha_creacion", "tamano"), "id_precio").alias("r"))
        .filter(F.col("r").isNotNull())
    )
    return top.select("r.*")


def price_change_summary(history: DataFrame) -> DataFrame:
    """Per listing: rows, first and last logged price and the change between them."""
    return history.groupBy("id_vivienda").agg(
        F.count(F.lit(1)).alias("n_prices"),
        F.min_by("precio_pounds", "id_precio").alias("first_price"),
        F.max_by("precio_pounds", "id_precio").alias("last_price"),
    ).withColumn("change", F.col("last_price") - F.col("first_price"))


def newest_logged(history: DataFrame) -> DataFrame:
    """Per listing, the price of its newest history row."""
    return history.groupBy("id_vivienda").agg(F.max_by("precio_pounds", "id_precio").alias("last_logged_price"))


def price_drift(listings: DataFrame, history: DataFrame) -> DataFrame:
    """Listings (retired included) whose price differs from their newest logged price, or with no history.

    Two null prices are equal.
    """
    logged = newest_logged(history).withColumn("_has", F.lit(True))
    return (
        listings.select("id_vivienda", "precio_pounds", "tamano", "fecha_creacion")
        .join(logged, "id_vivienda", "left")
        .filter(F.col("_has").isNull() | ~same_value("precio_pounds", "last_logged_price"))
        .drop("_has")
    )


def drift_history_rows(drifted: DataFrame, history: DataFrame) -> DataFrame:
    """New history rows for drifted listings, stamped with the listing's creation time."""
    return assign_ids(
        drifted.select("id_vivienda", "precio_pounds", "fecha_creacion"),
        ["id_vivienda"],
        id_col="id_precio",
        start=next_id(history, "id_precio"),
    ).select(
        "id_precio", "id_vivienda", "precio_pounds", "fecha_creacion",
        _none_ts().alias("fecha_modificacion"), _none_ts().alias("fecha_baja"),
        F.lit(None).cast("string").alias("code_vivienda"),
    )


def backfill_rows(listings: DataFrame, history: DataFrame) -> DataFrame:
    """One new history row per listing, retired ones too, copying its price and two times."""
    return assign_ids(
        listings.select("id_vivienda", "precio_pounds", "fecha_creacion", "fecha_modificacion"),
        ["id_vivienda"],
        id_col="id_precio",
        start=next_id(history, "id_precio"),
    ).select(
        "id_precio", "id_vivienda", "precio_pounds", "fecha_creacion", "fecha_modificacion",
        _none_ts().alias("fecha_baja"), F.lit(None).cast("string").alias("code_vivienda"),
    )


@dataclass
class Reconciled:
    listings: DataFrame  # listings with refreshed unit prices
    history: DataFrame  # history with the drift rows appended
    new_history: DataFrame  # the drift rows
    events: DataFrame  # one price event per drift row
    refreshed: DataFrame  # id_vivienda, precio_pounds, precio_metro_cuadrado of the drifted listings


def reconcile_prices(listings: DataFrame, history: DataFrame) -> Reconciled:
    """Change capture by comparison: log each drifted listing, announce it, refresh its unit price.

    After it, the listing's price equals its newest logged price, so a second run
    finds nothing.
    """
    drifted = price_drift(listings, history)
    new_rows = drift_history_rows(drifted, history)
    refreshed = drifted.select(
        "id_vivienda", "precio_pounds", unit_price_or_zero("precio_pounds", "tamano").alias("precio_metro_cuadrado")
    )
    upd = refreshed.select("id_vivienda", F.col("precio_metro_cuadrado").alias("_unit"), F.lit(True).alias("_hit"))
    table = join_small(listings, upd, "id_vivienda", "left").select(
        *[
            F.when(F.col("_hit").isNotNull(), F.col("_unit")).otherwise(F.col(c)).alias(c)
            if c == "precio_metro_cuadrado"
            else F.col(c)
            for c in S.LISTING_COLUMNS
        ]
    )
    return Reconciled(
        listings=table,
        history=history.select(*S.HISTORY_COLUMNS).unionByName(new_rows),
        new_history=new_rows,
        events=price_event_messages(new_rows, listings),
        refreshed=refreshed,
    )


def stale_unit_prices(listings: DataFrame) -> DataFrame:
    """Listings whose unit price is not price over area, half-up to one decimal (nulls compare equal)."""
    expected = unit_price("precio_pounds", "tamano")
    return listings.select(
        "id_vivienda", "precio_pounds", "tamano", "precio_metro_cuadrado", expected.alias("expected_unit_price")
    ).filter(~same_value("precio_metro_cuadrado", "expected_unit_price"))


def monthly_unit_price_index(history: DataFrame, listings: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Per neighbourhood and month: logged prices and the approximate median of price over the listing's area.

    ``percentile_approx`` keeps a bounded sketch per group, so a dominant
    neighbourhood never holds all its values in one task.
    """
    areas = listings.select("id_vivienda", "vecindario", "tamano")
    logged = history.join(areas, "id_vivienda").select(
        "vecindario",
        F.date_trunc("month", "fecha_creacion").cast("timestamp_ntz").alias("month"),
        unit_price("precio_pounds", "tamano").alias("_unit"),
    )
    return logged.groupBy("vecindario", "month").agg(
        F.count(F.lit(1)).alias("n_prices"),
        F.percentile_approx("_unit", 0.5, accuracy).alias("median_unit_price"),
    )
