"""Profiles, summaries, slices and samples of the listings table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from domus import schemas as S
from domus.functions import active
from domus.operators import profile as P
from domus.operators import sample as SM
from domus.plans.common import listings

CATS = S.CATEGORY_COLUMNS
NUMS = S.NUMERIC_COLUMNS


def null_counts(spark: SparkSession, base: str) -> DataFrame:
    """Missing values per column of the listings table (NaN counts as missing for doubles)."""
    return P.null_counts(listings(spark, base), S.LISTING_COLUMNS)


def _missing_sql(c: str) -> str:
    doubles = {"precio_pounds", "precio_metro_cuadrado"}
    return f"{c} IS NULL OR isnan({c})" if c in doubles else f"{c} IS NULL"


NULL_COUNTS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, count_if({_missing_sql(c)}) AS null_count FROM viviendas"
    for c in S.LISTING_COLUMNS
)


def distinct_values(spark: SparkSession, base: str) -> DataFrame:
    """Distinct values of each categorical listing column, missing included."""
    return P.distinct_values(listings(spark, base), CATS)


DISTINCT_VALUES_SQL = "\nUNION\n".join(
    f"SELECT DISTINCT '{c}' AS column_name, {c} AS value FROM viviendas" for c in CATS
)


def value_counts(spark: SparkSession, base: str) -> DataFrame:
    """Frequency of each categorical value, ranked by count then value."""
    return P.value_counts(listings(spark, base), CATS)


VALUE_COUNTS_SQL = f"""
WITH c AS (
  {' UNION ALL '.join(f"SELECT '{c}' AS column_name, {c} AS value, count(*) AS n FROM viviendas WHERE {c} IS NOT NULL GROUP BY {c}" for c in CATS)}
)
SELECT column_name, value, n,
  CAST(row_number() OVER (PARTITION BY column_name ORDER BY n DESC, value COLLATE "binary") AS INTEGER) AS rank
FROM c
"""


def joint_value_counts(spark: SparkSession, base: str) -> DataFrame:
    """Frequency of each (neighbourhood, property type) combination."""
    return P.joint_value_counts(listings(spark, base), ["vecindario", "tipo_vivienda"])


JOINT_VALUE_COUNTS_SQL = """
SELECT vecindario, tipo_vivienda, count(*) AS n FROM viviendas
WHERE vecindario IS NOT NULL AND tipo_vivienda IS NOT NULL GROUP BY vecindario, tipo_vivienda
"""


def numeric_summary(spark: SparkSession, base: str) -> DataFrame:
    """Count, mean, sample deviation, min, interpolated quartiles and max per numeric column."""
    return P.numeric_summary(listings(spark, base), NUMS)


NUMERIC_SUMMARY_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{c}' AS column_name, count({c}) AS count, avg({c}) AS mean, stddev_samp({c}) AS std,
  min({c})::DOUBLE AS min, quantile_cont({c}, 0.25)::DOUBLE AS q25, quantile_cont({c}, 0.5)::DOUBLE AS q50,
  quantile_cont({c}, 0.75)::DOUBLE AS q75, max({c})::DOUBLE AS max FROM viviendas"""
    for c in NUMS
)


def numeric_summary_approx(spark: SparkSession, base: str) -> DataFrame:
    """As the numeric summary, with approximate quartiles for large data."""
    return P.numeric_summary_approx(listings(spark, base), NUMS)


def distinct_counts_approx(spark: SparkSession, base: str) -> DataFrame:
    """Approximate distinct non-null values per listing column."""
    return P.distinct_counts_approx(listings(spark, base), S.LISTING_COLUMNS)


def price_summary_by_neighbourhood(spark: SparkSession, base: str) -> DataFrame:
    """Active listing counts and price statistics per neighbourhood as stored."""
    return P.group_price_summary(listings(spark, base).filter(active()), "vecindario")


PRICE_SUMMARY_BY_NEIGHBOURHOOD_SQL = """
SELECT vecindario, count(*) AS n, avg(precio_pounds) AS avg_price, avg(precio_metro_cuadrado) AS avg_unit_price,
  min(precio_pounds) AS min_price, max(precio_pounds) AS max_price
FROM viviendas WHERE fecha_baja IS NULL GROUP BY vecindario
"""


def row_slice(spark: SparkSession, base: str, n: int = 10, offset: int = 5) -> DataFrame:
    """Listings at positions offset+1 … offset+n in id order, with their position."""
    return SM.row_slice(listings(spark, base), "id_vivienda", n, offset)


ROW_SLICE_SQL = f"""
SELECT {', '.join(S.LISTING_COLUMNS)}, position FROM (
  SELECT *, row_number() OVER (ORDER BY id_vivienda) AS position FROM viviendas
) WHERE position BETWEEN 6 AND 15
"""


def sample_rows(spark: SparkSession, base: str, n: int = 100, seed: int = 7) -> DataFrame:
    """A repeatable sample of exactly n listings, each with a new code."""
    return SM.sample_rows(listings(spark, base), n, seed, "id_vivienda")


def sample_fraction(spark: SparkSession, base: str, fraction: float = 0.1, seed: int = 7) -> DataFrame:
    """A repeatable 10% sample of the listings with new codes, used as a second test batch."""
    return SM.sample_fraction(listings(spark, base), fraction, seed, "id_vivienda")
