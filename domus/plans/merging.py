"""Queries of the batch merge: how the landed batch meets the stored listings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from domus import schemas as S
from domus.operators import batch as B
from domus.operators import merge as M
from domus.plans.common import DISTINCT_LINES_SQL, history, landed_batch, listings, raw_listings

NOW = S.DEFAULT_NOW


def merge_listings(spark: SparkSession, base: str) -> DataFrame:
    """What the merge does with every distinct landed line: insert, update, unchanged or rejected."""
    result = M.merge_listings(listings(spark, base), history(spark, base), landed_batch(spark, base), NOW)
    return result.report.select("file_name", "line_no", "code_vivienda", "action")


# Shared reference SQL for the merge: distinct lines, winners and their matches.
_MERGE_CTES = f"""
batch AS ({DISTINCT_LINES_SQL}),
winners AS (
  SELECT * FROM batch WHERE code_vivienda IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY code_vivienda
                             ORDER BY load_date DESC, file_name DESC, line_no DESC) = 1
),
stored AS (
  SELECT id_vivienda, code_vivienda, precio_metro_cuadrado AS old_pmc
  FROM viviendas WHERE fecha_baja IS NULL AND code_vivienda IS NOT NULL
),
pairs AS (
  SELECT w.*, s.id_vivienda, s.old_pmc,
         s.id_vivienda IS NOT NULL AND s.old_pmc IS DISTINCT FROM w.precio_metro_cuadrado AS changed
  FROM winners w LEFT JOIN stored s USING (code_vivienda)
),
inserts AS (
  SELECT p.*, (SELECT coalesce(max(id_vivienda), 0) FROM viviendas)
              + row_number() OVER (ORDER BY load_date, file_name, line_no) AS new_id
  FROM pairs p WHERE id_vivienda IS NULL
),
updates AS (SELECT * FROM pairs WHERE changed)
"""

MERGE_LISTINGS_SQL = f"""
WITH {_MERGE_CTES},
status AS (
  SELECT file_name, line_no, code_vivienda, count(id_vivienda) AS matches, bool_or(changed) AS any_changed
  FROM pairs GROUP BY file_name, line_no, code_vivienda
)
SELECT file_name, line_no, code_vivienda,
  CASE WHEN matches = 0 THEN 'insert' WHEN any_changed THEN 'update' ELSE 'unchanged' END AS action
FROM status
UNION ALL
SELECT b.file_name, b.line_no, b.code_vivienda, 'rejected' AS action
FROM batch b ANTI JOIN winners w USING (file_name, line_no)
"""


def merged_listings_table(spark: SparkSession, base: str) -> DataFrame:
    """The listings table after the merge has applied the whole landed batch."""
    return M.merge_listings(listings(spark, base), history(spark, base), landed_batch(spark, base), NOW).listings


_LISTING_SELECT = ", ".join(S.LISTING_COLUMNS)

MERGED_LISTINGS_TABLE_SQL = f"""
WITH {_MERGE_CTES}
SELECT v.id_vivienda, v.direccion, v.vecindario, v.n_dormitorios, v.n_banos, v.tamano, v.hay_jardin,
  v.hay_garaje, v.n_plantas, v.tipo_vivienda, v.tipo_calefaccion, v.tipo_hay_terraza, v.tipo_decorado,
  v.tipo_vistas, v.tipo_materiales, v.estado_vivienda,
  CASE WHEN u.id_vivienda IS NOT NULL THEN u.precio_pounds ELSE v.precio_pounds END AS precio_pounds,
  v.fecha_creacion,
  CASE WHEN u.id_vivienda IS NOT NULL THEN TIMESTAMP '{NOW}' ELSE v.fecha_modificacion END AS fecha_modificacion,
  v.fecha_baja, v.ano_construccion,
  CASE WHEN u.id_vivienda IS NOT NULL THEN u.precio_metro_cuadrado ELSE v.precio_metro_cuadrado END
    AS precio_metro_cuadrado,
  v.code_vivienda
FROM viviendas v LEFT JOIN updates u USING (id_vivienda)
UNION ALL
SELECT new_id AS id_vivienda, direccion, vecindario, n_dormitorios, n_banos, tamano, hay_jardin,
  hay_garaje, n_plantas, tipo_vivienda, tipo_calefaccion, tipo_hay_terraza, tipo_decorado,
  tipo_vistas, tipo_materiales, estado_vivienda, precio_pounds, TIMESTAMP '{NOW}' AS fecha_creacion,
  NULL::TIMESTAMP AS fecha_modificacion, NULL::TIMESTAMP AS fecha_baja, ano_construccion,
  precio_metro_cuadrado, code_vivienda
FROM inserts
"""


def merged_price_history(spark: SparkSession, base: str) -> DataFrame:
    """The price history after the merge: old rows plus one per insert and per price update."""
    return M.merge_listings(listings(spark, base), history(spark, base), landed_batch(spark, base), NOW).history


MERGED_PRICE_HISTORY_SQL = f"""
WITH {_MERGE_CTES},
logged AS (
  SELECT load_date, file_name, line_no, new_id AS id_vivienda, precio_pounds, code_vivienda FROM inserts
  UNION ALL
  SELECT load_date, file_name, line_no, id_vivienda, precio_pounds, code_vivienda FROM updates
)
SELECT id_precio, id_vivienda, precio_pounds, fecha_creacion, fecha_modificacion, fecha_baja, code_vivienda
FROM historico_precios
UNION ALL
SELECT (SELECT coalesce(max(id_precio), 0) FROM historico_precios)
       + row_number() OVER (ORDER BY load_date, file_name, line_no, id_vivienda) AS id_precio,
  id_vivienda, precio_pounds, TIMESTAMP '{NOW}' AS fecha_creacion, NULL::TIMESTAMP AS fecha_modificacion,
  NULL::TIMESTAMP AS fecha_baja, code_vivienda
FROM logged
"""


def initial_load_listings(spark: SparkSession, base: str) -> DataFrame:
    """First load into empty tables: every distinct landed line becomes a listing, ids 1, 2, 3, …"""
    loaded, _history = M.initial_load(landed_batch(spark, base), NOW)
    return loaded


INITIAL_LOAD_LISTINGS_SQL = f"""
SELECT row_number() OVER (ORDER BY load_date, file_name, line_no) AS id_vivienda,
  direccion, vecindario, n_dormitorios, n_banos, tamano, hay_jardin, hay_garaje, n_plantas,
  tipo_vivienda, tipo_calefaccion, tipo_hay_terraza, tipo_decorado, tipo_vistas, tipo_materiales,
  estado_vivienda, precio_pounds, TIMESTAMP '{NOW}' AS fecha_creacion,
  NULL::TIMESTAMP AS fecha_modificacion, NULL::TIMESTAMP AS fecha_baja, ano_construccion,
  precio_metro_cuadrado, code_vivienda
FROM ({DISTINCT_LINES_SQL}) b
"""


def reprice_listings(spark: SparkSession, base: str) -> DataFrame:
    """Listings whose unit price the update-only merge changes, with old and new price."""
    _table, updates = M.reprice_listings(listings(spark, base), landed_batch(spark, base), NOW)
    return updates.select(
        "id_vivienda", "code_vivienda", "old_precio_pounds", "precio_pounds", "precio_metro_cuadrado"
    )


REPRICE_LISTINGS_SQL = f"""
WITH {_MERGE_CTES}
SELECT u.id_vivienda, u.code_vivienda, v.precio_pounds AS old_precio_pounds, u.precio_pounds,
  u.precio_metro_cuadrado
FROM updates u JOIN viviendas v USING (id_vivienda)
"""


def reprice_from_unit_price(spark: SparkSession, base: str) -> DataFrame:
    """History rows of the update-only merge, logging new unit price times the stored area."""
    _table, updates = M.reprice_listings(listings(spark, base), landed_batch(spark, base), NOW)
    return M.unit_price_history(updates, NOW)


REPRICE_FROM_UNIT_PRICE_SQL = f"""
WITH {_MERGE_CTES}
SELECT u.id_vivienda, u.code_vivienda, u.precio_metro_cuadrado * v.tamano AS precio_pounds,
  TIMESTAMP '{NOW}' AS fecha_creacion
FROM updates u JOIN viviendas v USING (id_vivienda)
"""


def stored_matches(spark: SparkSession, base: str) -> DataFrame:
    """Active stored listings whose code occurs in the landed batch."""
    return B.stored_matches(listings(spark, base), landed_batch(spark, base))


STORED_MATCHES_SQL = f"""
SELECT id_vivienda, code_vivienda, precio_metro_cuadrado, tamano FROM viviendas
WHERE fecha_baja IS NULL AND code_vivienda IN (
  SELECT code_vivienda FROM ({DISTINCT_LINES_SQL}) b WHERE code_vivienda IS NOT NULL)
"""


def known_rows(spark: SparkSession, base: str) -> DataFrame:
    """Landed lines whose code belongs to an active stored listing."""
    return B.known_rows(landed_batch(spark, base), listings(spark, base))


KNOWN_ROWS_SQL = f"""
SELECT file_name, line_no, code_vivienda FROM ({DISTINCT_LINES_SQL}) b
WHERE code_vivienda IN (SELECT code_vivienda FROM viviendas WHERE fecha_baja IS NULL AND code_vivienda IS NOT NULL)
"""


def new_rows(spark: SparkSession, base: str) -> DataFrame:
    """Landed lines with a code no active listing holds (a retired code counts as new)."""
    return B.new_rows(landed_batch(spark, base), listings(spark, base))


NEW_ROWS_SQL = f"""
SELECT file_name, line_no, code_vivienda FROM ({DISTINCT_LINES_SQL}) b
WHERE code_vivienda IS NOT NULL AND code_vivienda NOT IN (
  SELECT code_vivienda FROM viviendas WHERE fecha_baja IS NULL AND code_vivienda IS NOT NULL)
"""


def unseen_rows(spark: SparkSession, base: str) -> DataFrame:
    """Landed lines with a code no stored listing ever held."""
    return B.unseen_rows(landed_batch(spark, base), listings(spark, base))


UNSEEN_ROWS_SQL = f"""
SELECT file_name, line_no, code_vivienda FROM ({DISTINCT_LINES_SQL}) b
WHERE code_vivienda IS NOT NULL AND code_vivienda NOT IN (
  SELECT code_vivienda FROM viviendas WHERE code_vivienda IS NOT NULL)
"""


def price_changes(spark: SparkSession, base: str) -> DataFrame:
    """(landed line, active listing) pairs with the same code whose unit prices differ."""
    return B.price_changes(landed_batch(spark, base), listings(spark, base))


PRICE_CHANGES_SQL = f"""
SELECT b.file_name, b.line_no, v.id_vivienda, b.code_vivienda,
  v.precio_metro_cuadrado AS old_precio_metro_cuadrado, b.precio_metro_cuadrado, b.precio_pounds
FROM ({DISTINCT_LINES_SQL}) b JOIN viviendas v
  ON v.code_vivienda = b.code_vivienda AND v.fecha_baja IS NULL
WHERE v.precio_metro_cuadrado IS DISTINCT FROM b.precio_metro_cuadrado
"""


def batch_counts(spark: SparkSession, base: str) -> DataFrame:
    """Total, known, new and code-less landed lines."""
    return B.batch_counts(landed_batch(spark, base), listings(spark, base))


BATCH_COUNTS_SQL = f"""
WITH b AS ({DISTINCT_LINES_SQL}),
k AS (SELECT DISTINCT code_vivienda FROM viviendas WHERE fecha_baja IS NULL AND code_vivienda IS NOT NULL)
SELECT count(*) AS total_rows,
  count_if(k.code_vivienda IS NOT NULL) AS known_rows,
  count_if(b.code_vivienda IS NOT NULL AND k.code_vivienda IS NULL) AS new_rows,
  count_if(b.code_vivienda IS NULL) AS no_code_rows
FROM b LEFT JOIN k USING (code_vivienda)
"""


def seed_history(spark: SparkSession, base: str) -> DataFrame:
    """Opening history rows for active listings whose code occurs in the landed files."""
    codes = raw_listings(spark, base).select("code_vivienda")
    return M.seed_history(history(spark, base), listings(spark, base), codes, NOW)


SEED_HISTORY_SQL = f"""
SELECT (SELECT coalesce(max(id_precio), 0) FROM historico_precios)
       + row_number() OVER (ORDER BY id_vivienda) AS id_precio,
  id_vivienda, precio_pounds, TIMESTAMP '{NOW}' AS fecha_creacion,
  NULL::TIMESTAMP AS fecha_modificacion, NULL::TIMESTAMP AS fecha_baja, code_vivienda
FROM viviendas
WHERE fecha_baja IS NULL AND code_vivienda IN (
  SELECT code_vivienda FROM raw_listings WHERE code_vivienda IS NOT NULL)
"""


def add_listings(spark: SparkSession, base: str) -> DataFrame:
    """Distinct cleaned landed lines appended as listings under new ids, without history."""
    return M.add_listings(listings(spark, base), landed_batch(spark, base), NOW)


ADD_LISTINGS_SQL = f"""
SELECT (SELECT coalesce(max(id_vivienda), 0) FROM viviendas)
       + row_number() OVER (ORDER BY load_date, file_name, line_no) AS id_vivienda,
  direccion, vecindario, n_dormitorios, n_banos, tamano, hay_jardin, hay_garaje, n_plantas,
  tipo_vivienda, tipo_calefaccion, tipo_hay_terraza, tipo_decorado, tipo_vistas, tipo_materiales,
  estado_vivienda, precio_pounds, TIMESTAMP '{NOW}' AS fecha_creacion,
  TIMESTAMP '{NOW}' AS fecha_modificacion, NULL::TIMESTAMP AS fecha_baja, ano_construccion,
  precio_metro_cuadrado, code_vivienda
FROM ({DISTINCT_LINES_SQL}) b
"""


def merge_daily_batches(spark: SparkSession, base: str) -> DataFrame:
    """Replay of the landing folders day by day, each merged into the previous day's result.

    Runs the daily job into a fresh run folder (both tables written after each
    date), then reports per code its final prices and the history rows added.
    """
    from domus.operators.replay import replay_daily_batches, replay_outcome
    from domus.session import new_run_dir

    lst, hist, batch = listings(spark, base), history(spark, base), landed_batch(spark, base)
    result = replay_daily_batches(spark, lst, hist, batch, new_run_dir(spark, "daily-merge"))
    # nothing was merged in this folder before, so the winners have every code of the batch
    return replay_outcome(lst, result, hist, result.winners)
