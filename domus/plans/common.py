"""Shared helpers of the query plans: reading the tables of a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from domus import schemas as S
from domus.operators.clean import clean_batch
from domus.sources.tables import read_table


def table(spark: SparkSession, base: str, name: str) -> DataFrame:
    return read_table(spark, base, name)


def listings(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, S.LISTINGS)


def history(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, S.HISTORY)


def users(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, S.USERS)


def favorites(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, S.FAVORITES)


def raw_listings(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, S.RAW_LISTINGS)


def api_calls(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, S.API_CALLS)


def landed_batch(spark: SparkSession, base: str) -> DataFrame:
    """The landed lines, each once, cleaned, with their load date."""
    return clean_batch(raw_listings(spark, base))


# Reference SQL (DuckDB) shared by the landing queries: the cleaned landed lines,
# written with the same rules as the Spark cleaning.
_INT = r"NULLIF(regexp_extract({c}, '^\s*([+-]?[0-9]+)\s*$', 1), '')"
_NUM = r"NULLIF(regexp_extract({c}, '^\s*([+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+))\s*$', 1), '')"


def _int(c: str) -> str:
    return f"TRY_CAST({_INT.format(c=c)} AS INTEGER)"


CLEAN_LINES_SQL = f"""
WITH parsed AS (
  SELECT load_date, file_name, line_no,
    address AS direccion, neighborhood AS vecindario,
    {_int('bedrooms')} AS n_dormitorios,
    {_int('bathrooms')} AS n_banos,
    {_int('square_meters')} AS tamano,
    coalesce(garden = 'Yes', false) AS hay_jardin,
    coalesce(garage = 'Yes', false) AS hay_garaje,
    {_int('floors')} AS n_plantas,
    property_type AS tipo_vivienda, heating_type AS tipo_calefaccion, balcony AS tipo_hay_terraza,
    interior_style AS tipo_decorado, view_type AS tipo_vistas, materials AS tipo_materiales,
    building_status AS estado_vivienda,
    TRY_CAST({_NUM.format(c='price_gbp')} AS DOUBLE) AS precio_pounds,
    2025 - {_int('building_age')} AS ano_construccion,
    code_vivienda
  FROM raw_listings
)
SELECT load_date, file_name, line_no, direccion, vecindario, n_dormitorios, n_banos, tamano,
  hay_jardin, hay_garaje, n_plantas, tipo_vivienda, tipo_calefaccion, tipo_hay_terraza,
  tipo_decorado, tipo_vistas, tipo_materiales, estado_vivienda, precio_pounds, ano_construccion,
  CASE WHEN tamano IS NULL OR tamano = 0 OR precio_pounds IS NULL THEN NULL
       ELSE round(CAST(CAST(precio_pounds / tamano AS VARCHAR) AS DECIMAL(38, 12)), 1)::DOUBLE END
    AS precio_metro_cuadrado,
  code_vivienda
FROM parsed
"""

# The same, each (file_name, line_no) once.
DISTINCT_LINES_SQL = f"""
SELECT * FROM ({CLEAN_LINES_SQL}) c
QUALIFY row_number() OVER (PARTITION BY file_name, line_no ORDER BY load_date) = 1
"""
