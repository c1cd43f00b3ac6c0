"""Table maintenance queries: price edits, hard deletes, re-keying, checks and custom steps."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from domus import schemas as S
from domus.functions import active
from domus.operators import keys as K
from domus.operators import maintain as MT
from domus.plans.common import favorites, history, listings, users


def purge_retired_listings(spark: SparkSession, base: str) -> DataFrame:
    """Hard-delete retired listings with their history and favourites; rows per table."""
    lst, hist, fav = listings(spark, base), history(spark, base), favorites(spark, base)
    out = MT.purge(lst, "id_vivienda", ~active(), {S.HISTORY: hist, S.FAVORITES: fav})
    before = {S.LISTINGS: lst, S.HISTORY: hist, S.FAVORITES: fav}
    after = {S.LISTINGS: out["__parent__"], S.HISTORY: out[S.HISTORY], S.FAVORITES: out[S.FAVORITES]}
    return MT.purge_counts(before, after)


PURGE_RETIRED_LISTINGS_SQL = """
WITH gone AS (SELECT DISTINCT id_vivienda FROM viviendas WHERE fecha_baja IS NOT NULL)
SELECT 'viviendas' AS table_name, count(*) AS rows_before, count_if(fecha_baja IS NOT NULL) AS rows_deleted,
  count_if(fecha_baja IS NULL) AS rows_after FROM viviendas
UNION ALL
SELECT 'historico_precios', count(*), count_if(id_vivienda IN (SELECT id_vivienda FROM gone)),
  count(*) - count_if(id_vivienda IN (SELECT id_vivienda FROM gone)) FROM historico_precios
UNION ALL
SELECT 'viviendas_favoritas', count(*), count_if(id_vivienda IN (SELECT id_vivienda FROM gone)),
  count(*) - count_if(id_vivienda IN (SELECT id_vivienda FROM gone)) FROM viviendas_favoritas
"""


def purge_retired_users(spark: SparkSession, base: str) -> DataFrame:
    """Hard-delete retired users with their favourites; rows per table."""
    usr, fav = users(spark, base), favorites(spark, base)
    out = MT.purge(usr, "id_usuario", ~active(), {S.FAVORITES: fav})
    return MT.purge_counts({S.USERS: usr, S.FAVORITES: fav}, {S.USERS: out["__parent__"], S.FAVORITES: out[S.FAVORITES]})


PURGE_RETIRED_USERS_SQL = """
WITH gone AS (SELECT DISTINCT id_usuario FROM usuarios WHERE fecha_baja IS NOT NULL)
SELECT 'usuarios' AS table_name, count(*) AS rows_before, count_if(fecha_baja IS NOT NULL) AS rows_deleted,
  count_if(fecha_baja IS NULL) AS rows_after FROM usuarios
UNION ALL
SELECT 'viviendas_favoritas', count(*), count_if(id_usuario IN (SELECT id_usuario FROM gone)),
  count(*) - count_if(id_usuario IN (SELECT id_usuario FROM gone)) FROM viviendas_favoritas
"""


def rekey_listings(spark: SparkSession, base: str) -> DataFrame:
    """Dense new listing ids carried into history and favourites: one row per row of each table."""
    lst = listings(spark, base)
    mapping = MT.rekey_mapping(lst)
    return MT.rekey_report(
        {
            S.LISTINGS: (lst, "id_vivienda"),
            S.HISTORY: (history(spark, base), "id_precio"),
            S.FAVORITES: (favorites(spark, base), "id_favorita"),
        },
        mapping,
    )


REKEY_LISTINGS_SQL = """
WITH m AS (SELECT id_vivienda AS old_id, row_number() OVER (ORDER BY id_vivienda) AS new_id FROM viviendas)
SELECT 'viviendas' AS table_name, v.id_vivienda AS row_id, v.id_vivienda AS old_id, coalesce(m.new_id, v.id_vivienda) AS new_id
FROM viviendas v LEFT JOIN m ON m.old_id = v.id_vivienda
UNION ALL
SELECT 'historico_precios', h.id_precio, h.id_vivienda, coalesce(m.new_id, h.id_vivienda)
FROM historico_precios h LEFT JOIN m ON m.old_id = h.id_vivienda
UNION ALL
SELECT 'viviendas_favoritas', f.id_favorita, f.id_vivienda, coalesce(m.new_id, f.id_vivienda)
FROM viviendas_favoritas f LEFT JOIN m ON m.old_id = f.id_vivienda
"""


def orphan_references(spark: SparkSession, base: str) -> DataFrame:
    """Child rows whose non-null parent id is missing from the parent table."""
    lst, usr, fav, hist = listings(spark, base), users(spark, base), favorites(spark, base), history(spark, base)
    return (
        MT.orphans(fav, S.FAVORITES, "id_favorita", "id_usuario", usr, "id_usuario")
        .unionByName(MT.orphans(fav, S.FAVORITES, "id_favorita", "id_vivienda", lst, "id_vivienda"))
        .unionByName(MT.orphans(hist, S.HISTORY, "id_precio", "id_vivienda", lst, "id_vivienda"))
    )


ORPHAN_REFERENCES_SQL = """
SELECT 'viviendas_favoritas' AS child_table, 'id_usuario' AS child_column, id_favorita AS child_id, id_usuario AS missing_id
FROM viviendas_favoritas WHERE id_usuario IS NOT NULL AND id_usuario NOT IN (SELECT id_usuario FROM usuarios WHERE id_usuario IS NOT NULL)
UNION ALL
SELECT 'viviendas_favoritas', 'id_vivienda', id_favorita, id_vivienda
FROM viviendas_favoritas WHERE id_vivienda IS NOT NULL AND id_vivienda NOT IN (SELECT id_vivienda FROM viviendas WHERE id_vivienda IS NOT NULL)
UNION ALL
SELECT 'historico_precios', 'id_vivienda', id_precio, id_vivienda
FROM historico_precios WHERE id_vivienda IS NOT NULL AND id_vivienda NOT IN (SELECT id_vivienda FROM viviendas WHERE id_vivienda IS NOT NULL)
"""


def custom_transform(spark: SparkSession, base: str) -> DataFrame:
    """A user-supplied step run over the named tables: here, tag the first table with its source."""
    out = MT.custom_transform({S.LISTINGS: listings(spark, base)}, MT.tag_first_table("source_table", S.LISTINGS))
    return out[S.LISTINGS]


def assign_ids(spark: SparkSession, base: str) -> DataFrame:
    """Consecutive ids from 1 by (code ascending with nulls first, id), whatever the partitioning."""
    lst = listings(spark, base).select("id_vivienda", "code_vivienda")
    return K.assign_ids(lst, ["code_vivienda", "id_vivienda"], id_col="row_id", start=1).select("id_vivienda", "row_id")


ASSIGN_IDS_SQL = """
SELECT id_vivienda, row_number() OVER (ORDER BY code_vivienda ASC NULLS FIRST, id_vivienda) AS row_id FROM viviendas
"""


def assign_listing_codes(spark: SparkSession, base: str) -> DataFrame:
    """A new repeatable UUID-shaped code per listing, derived from its id."""
    return K.assign_listing_codes(listings(spark, base))
