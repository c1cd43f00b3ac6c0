"""Price history queries: lookups, drift between listings and their log, appends."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from domus import schemas as S
from domus.operators import history as H
from domus.operators import messages as MS
from domus.plans.common import history, listings

_HIST = ", ".join(S.HISTORY_COLUMNS)


def code_of_listing(listings_df: DataFrame, id_vivienda: int = 1) -> str | None:
    """The code of one listing, read as a scalar (the default parameter of the code lookup)."""
    row = listings_df.filter(F.col("id_vivienda") == id_vivienda).select("code_vivienda").first()
    return None if row is None else row["code_vivienda"]


def price_history_for_listing(spark: SparkSession, base: str, code: str | None = None) -> DataFrame:
    """Every logged price of the listings with a code (by default that of listing 1), in logging order."""
    lst = listings(spark, base)
    c = code if code is not None else code_of_listing(lst)
    return H.history_of_code(history(spark, base), lst, F.lit(c).cast("string"))


PRICE_HISTORY_FOR_LISTING_SQL = f"""
WITH c AS (SELECT code_vivienda AS code FROM viviendas WHERE id_vivienda = 1),
rows AS (
  SELECT h.* FROM historico_precios h
  WHERE h.code_vivienda = (SELECT code FROM c)
     OR h.id_vivienda IN (SELECT id_vivienda FROM viviendas WHERE code_vivienda = (SELECT code FROM c))
)
SELECT {_HIST}, CAST(row_number() OVER (ORDER BY id_precio) AS INTEGER) AS seq FROM rows
"""


def history_with_listings(spark: SparkSession, base: str) -> DataFrame:
    """Each history row joined to its listing, all columns of both."""
    return H.history_with_listings(history(spark, base), listings(spark, base))


HISTORY_WITH_LISTINGS_SQL = """
SELECT h.id_precio, h.id_vivienda, h.precio_pounds, h.fecha_creacion, h.fecha_modificacion, h.fecha_baja,
  h.code_vivienda, v.direccion, v.vecindario, v.n_dormitorios, v.n_banos, v.tamano, v.hay_jardin,
  v.hay_garaje, v.n_plantas, v.tipo_vivienda, v.tipo_calefaccion, v.tipo_hay_terraza, v.tipo_decorado,
  v.tipo_vistas, v.tipo_materiales, v.estado_vivienda, v.precio_pounds AS v_precio_pounds,
  v.fecha_creacion AS v_fecha_creacion, v.fecha_modificacion AS v_fecha_modificacion,
  v.fecha_baja AS v_fecha_baja, v.ano_construccion, v.precio_metro_cuadrado,
  v.code_vivienda AS v_code_vivienda
FROM historico_precios h JOIN viviendas v USING (id_vivienda)
"""


def latest_price(spark: SparkSession, base: str) -> DataFrame:
    """The single newest history row overall, with the listing's area."""
    return H.latest_price(history(spark, base), listings(spark, base))


LATEST_PRICE_SQL = """
SELECT h.id_precio, h.id_vivienda, h.precio_pounds, h.fecha_creacion, v.tamano
FROM historico_precios h JOIN viviendas v USING (id_vivienda)
ORDER BY h.id_precio DESC LIMIT 1
"""


def price_change_summary(spark: SparkSession, base: str) -> DataFrame:
    """Per listing: first and latest logged price and the change between them."""
    return H.price_change_summary(history(spark, base))


PRICE_CHANGE_SUMMARY_SQL = """
SELECT id_vivienda, count(*) AS n_prices,
  arg_min_null(precio_pounds, id_precio) AS first_price,
  arg_max_null(precio_pounds, id_precio) AS last_price,
  arg_max_null(precio_pounds, id_precio) - arg_min_null(precio_pounds, id_precio) AS change
FROM historico_precios GROUP BY id_vivienda
"""


def price_drift(spark: SparkSession, base: str) -> DataFrame:
    """Listings whose current price differs from their newest logged price."""
    return H.price_drift(listings(spark, base), history(spark, base)).select(
        "id_vivienda", "precio_pounds", "last_logged_price"
    )


_DRIFT_CTE = """
drift AS (
  SELECT v.id_vivienda, v.precio_pounds, v.tamano, v.fecha_creacion, l.last_logged_price
  FROM viviendas v LEFT JOIN (
    SELECT id_vivienda, arg_max_null(precio_pounds, id_precio) AS last_logged_price, true AS has
    FROM historico_precios GROUP BY id_vivienda
  ) l USING (id_vivienda)
  WHERE l.has IS NULL OR v.precio_pounds IS DISTINCT FROM l.last_logged_price
)
"""

PRICE_DRIFT_SQL = f"WITH {_DRIFT_CTE} SELECT id_vivienda, precio_pounds, last_logged_price FROM drift"


def log_price_drift(spark: SparkSession, base: str) -> DataFrame:
    """New history rows for drifted listings, stamped with the listing's creation time."""
    h = history(spark, base)
    return H.drift_history_rows(H.price_drift(listings(spark, base), h), h)


LOG_PRICE_DRIFT_SQL = f"""
WITH {_DRIFT_CTE}
SELECT (SELECT coalesce(max(id_precio), 0) FROM historico_precios) + row_number() OVER (ORDER BY id_vivienda)
    AS id_precio,
  id_vivienda, precio_pounds, fecha_creacion, NULL::TIMESTAMP AS fecha_modificacion,
  NULL::TIMESTAMP AS fecha_baja, NULL::VARCHAR AS code_vivienda
FROM drift
"""


def reconcile_prices(spark: SparkSession, base: str) -> DataFrame:
    """Drifted listings with their refreshed unit price (the change-capture pass)."""
    return H.reconcile_prices(listings(spark, base), history(spark, base)).refreshed


_UNIT_OR_ZERO = """CASE WHEN precio_pounds IS NULL THEN NULL WHEN tamano IS NULL OR tamano = 0 THEN 0.0
       ELSE round(CAST(CAST(precio_pounds / tamano AS VARCHAR) AS DECIMAL(38, 12)), 1)::DOUBLE END"""

RECONCILE_PRICES_SQL = f"""
WITH {_DRIFT_CTE}
SELECT id_vivienda, precio_pounds, {_UNIT_OR_ZERO} AS precio_metro_cuadrado FROM drift
"""


def publish_price_events(spark: SparkSession, base: str) -> DataFrame:
    """Every logged price as a price event keyed by listing, unit price from the listing's area."""
    return MS.price_event_messages(history(spark, base), listings(spark, base))


PUBLISH_PRICE_EVENTS_SQL = f"""
SELECT CAST(h.id_vivienda AS VARCHAR) AS msg_key, h.id_precio, h.id_vivienda, h.precio_pounds,
  {_UNIT_OR_ZERO.replace('precio_pounds', 'h.precio_pounds').replace('tamano', 'v.tamano')} AS precio_metro_cuadrado,
  strftime(h.fecha_creacion, '%Y-%m-%d %H:%M:%S') AS event_time
FROM historico_precios h JOIN viviendas v USING (id_vivienda)
"""


def backfill_history(spark: SparkSession, base: str) -> DataFrame:
    """One new history row per listing, copying its price and two timestamps."""
    return H.backfill_rows(listings(spark, base), history(spark, base))


BACKFILL_HISTORY_SQL = """
SELECT (SELECT coalesce(max(id_precio), 0) FROM historico_precios) + row_number() OVER (ORDER BY id_vivienda)
    AS id_precio,
  id_vivienda, precio_pounds, fecha_creacion, fecha_modificacion, NULL::TIMESTAMP AS fecha_baja,
  NULL::VARCHAR AS code_vivienda
FROM viviendas
"""


def stale_unit_prices(spark: SparkSession, base: str) -> DataFrame:
    """Listings whose stored unit price differs from price over area (the repair list after price edits)."""
    return H.stale_unit_prices(listings(spark, base))


STALE_UNIT_PRICES_SQL = """
SELECT id_vivienda, precio_pounds, tamano, precio_metro_cuadrado,
  CASE WHEN tamano IS NULL OR tamano = 0 OR precio_pounds IS NULL THEN NULL
       ELSE round(CAST(CAST(precio_pounds / tamano AS VARCHAR) AS DECIMAL(38, 12)), 1)::DOUBLE END AS expected_unit_price
FROM viviendas
WHERE precio_metro_cuadrado IS DISTINCT FROM (
  CASE WHEN tamano IS NULL OR tamano = 0 OR precio_pounds IS NULL THEN NULL
       ELSE round(CAST(CAST(precio_pounds / tamano AS VARCHAR) AS DECIMAL(38, 12)), 1)::DOUBLE END)
"""


def monthly_unit_price_index(spark: SparkSession, base: str) -> DataFrame:
    """Per neighbourhood and month of logging: logged prices and their approximate median unit price."""
    return H.monthly_unit_price_index(history(spark, base), listings(spark, base))
