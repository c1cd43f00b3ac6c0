"""Derived listing values."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from domus.schemas import REFERENCE_YEAR


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def unit_price(price: str | Column = "precio_pounds", area: str | Column = "tamano") -> Column:
    """Price per m², rounded half-up to one decimal; null when either is null or the area is 0."""
    return F.round(F.try_divide(_col(price), _col(area).cast("double")), 1)


def unit_price_or_zero(
    price: str | Column = "precio_pounds", area: str | Column = "tamano"
) -> Column:
    """As :func:`unit_price`, but 0 when the area is 0 or unknown; null when the price is null.

    This is the unit price announced on the price-event feed.
    """
    price, area = _col(price), _col(area)
    return (
        F.when(price.isNull(), F.lit(None).cast("double"))
        .when(area.isNull() | (area == 0), F.lit(0.0))
        .otherwise(unit_price(price, area))
    )


def construction_year(age: str | Column, year: int = REFERENCE_YEAR) -> Column:
    """Year built: the reference year minus the building's age in years; null beyond the integer range."""
    return F.try_subtract(F.lit(year), _col(age))


def price_from_unit(unit: str | Column, area: str | Column) -> Column:
    """A price recomputed as unit price times area; null when either is null."""
    return _col(unit) * _col(area).cast("double")


def active(c: str | Column = "fecha_baja") -> Column:
    """A row is active while it has no retirement time."""
    return _col(c).isNull()
