"""Users and favourites: the API's reads and writes answered over whole call logs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from domus import schemas as S
from domus.functions import active, timestamp_text
from domus.operators import api as A
from domus.operators import favorites as FV
from domus.operators import users as U
from domus.plans.common import api_calls, favorites, history, listings, users

_ID_SQL = r"TRY_CAST(NULLIF(regexp_extract({c}, '^\s*([+-]?[0-9]+)\s*$', 1), '') AS BIGINT)"


def apply_user_requests(spark: SparkSession, base: str) -> DataFrame:
    """The users table after the add, replace and retire calls, in arrival order."""
    return U.apply_user_calls(users(spark, base), api_calls(spark, base)).users


def validate_user_requests(spark: SparkSession, base: str) -> DataFrame:
    """Replace-user calls whose body lacks required keys, with the missing keys in order."""
    return U.validate_replace_calls(api_calls(spark, base))


VALIDATE_USER_REQUESTS_SQL = """
WITH c AS (
  SELECT call_id, body, CASE WHEN json_valid(body) AND json_type(body) = 'OBJECT'
                             THEN json_keys(body) END AS k
  FROM api_calls WHERE http_method = 'PUT' AND route = '/user'
), m AS (
  SELECT call_id, k,
    list_filter(['nombre', 'apellido1', 'apellido2', 'email', 'recibir_emails'],
                lambda x: NOT list_contains(k, x)) AS missing_list
  FROM c
)
SELECT call_id,
  CASE WHEN k IS NULL THEN 'unparsable' ELSE array_to_string(missing_list, ', ') END AS missing
FROM m WHERE k IS NULL OR len(missing_list) > 0
"""


def lookup_users(users_df: DataFrame, calls: DataFrame) -> DataFrame:
    """Each get-user call with the active user it names, or not found."""
    asked = A.with_ids(calls, "user_id").select("call_id", F.col("user_id_n").alias("id_usuario"))
    cols = [c for c in S.USER_COLUMNS if c != "fecha_baja"]
    live = users_df.filter(active()).select(*cols).withColumn("_hit", F.lit(True))
    joined = asked.join(live, "id_usuario", "left")
    return joined.select(
        "call_id",
        F.col("_hit").isNotNull().alias("found"),
        F.when(F.col("_hit").isNotNull(), F.col("id_usuario")).alias("id_usuario"),
        *[c for c in cols if c != "id_usuario"],
    )


def lookup_requested_users(spark: SparkSession, base: str) -> DataFrame:
    """Answer each get-user call with the active user it names, or not found."""
    return lookup_users(users(spark, base), A.calls(api_calls(spark, base), "GET", "/user"))


LOOKUP_REQUESTED_USERS_SQL = f"""
WITH c AS (
  SELECT call_id, {_ID_SQL.format(c='user_id')} AS uid FROM api_calls
  WHERE http_method = 'GET' AND route = '/user'
)
SELECT c.call_id, u.id_usuario IS NOT NULL AS found, u.id_usuario, u.nombre, u.apellido1, u.apellido2,
  u.email, u.recibir_emails, u.fecha_creacion, u.fecha_modificacion
FROM c LEFT JOIN usuarios u ON u.id_usuario = c.uid AND u.fecha_baja IS NULL
"""


def list_active_users(spark: SparkSession, base: str) -> DataFrame:
    """All active users, every column, with the key renamed to id."""
    return users(spark, base).filter(active()).select(
        F.col("id_usuario").alias("id"), *[c for c in S.USER_COLUMNS if c != "id_usuario"]
    )


LIST_ACTIVE_USERS_SQL = """
SELECT id_usuario AS id, nombre, apellido1, apellido2, email, recibir_emails, fecha_creacion,
  fecha_modificacion, fecha_baja
FROM usuarios WHERE fecha_baja IS NULL
"""


def format_user_rows(users_df: DataFrame) -> DataFrame:
    """Users rendered for the API: times as ``yyyy-MM-dd HH:mm:ss`` text, consent as '1' or '0'."""
    return users_df.select(
        "id_usuario", "nombre", "apellido1", "apellido2", "email",
        F.col("recibir_emails").cast("int").cast("string").alias("recibir_emails"),
        *[timestamp_text(c).alias(c) for c in S.AUDIT_COLUMNS],
    )


def format_users(spark: SparkSession, base: str) -> DataFrame:
    """Every user rendered for the API."""
    return format_user_rows(users(spark, base))


FORMAT_USERS_SQL = """
SELECT id_usuario, nombre, apellido1, apellido2, email,
  CASE WHEN recibir_emails THEN '1' WHEN NOT recibir_emails THEN '0' END AS recibir_emails,
  strftime(fecha_creacion, '%Y-%m-%d %H:%M:%S') AS fecha_creacion,
  strftime(fecha_modificacion, '%Y-%m-%d %H:%M:%S') AS fecha_modificacion,
  strftime(fecha_baja, '%Y-%m-%d %H:%M:%S') AS fecha_baja
FROM usuarios
"""


def apply_favorite_requests(spark: SparkSession, base: str) -> DataFrame:
    """The favourites table after the add and remove calls, in arrival order."""
    return FV.apply_favorite_calls(
        favorites(spark, base), users(spark, base), listings(spark, base), api_calls(spark, base)
    ).favorites


def user_favorites(spark: SparkSession, base: str) -> DataFrame:
    """For all users at once, active favourites that point to active listings."""
    return FV.visible_favorites(favorites(spark, base), listings(spark, base))


USER_FAVORITES_SQL = """
SELECT f.id_favorita, f.id_usuario, f.id_vivienda, v.direccion, v.precio_pounds
FROM viviendas_favoritas f JOIN viviendas v ON v.id_vivienda = f.id_vivienda AND v.fecha_baja IS NULL
WHERE f.fecha_baja IS NULL
"""


def requested_user_favorites(spark: SparkSession, base: str) -> DataFrame:
    """Each list-favourites call with the user's visible favourites."""
    calls = A.calls(api_calls(spark, base), "GET", "/favorite_properties")
    return FV.favorites_for_calls(favorites(spark, base), listings(spark, base), calls)


REQUESTED_USER_FAVORITES_SQL = f"""
WITH c AS (
  SELECT call_id, {_ID_SQL.format(c='user_id')} AS uid FROM api_calls
  WHERE http_method = 'GET' AND route = '/favorite_properties'
)
SELECT c.call_id, f.id_favorita, f.id_vivienda, f.direccion, f.precio_pounds
FROM c JOIN ({USER_FAVORITES_SQL}) f ON f.id_usuario = c.uid
"""


def price_cut_alerts(spark: SparkSession, base: str) -> DataFrame:
    """For consenting active users, favourites that have become cheaper since, with the cut."""
    return FV.price_cuts(favorites(spark, base), users(spark, base), listings(spark, base), history(spark, base))


PRICE_CUT_ALERTS_SQL = """
WITH f AS (
  SELECT row_number() OVER () AS n, f.id_favorita, f.id_usuario, u.email, f.id_vivienda, f.fecha_creacion
  FROM viviendas_favoritas f
  JOIN usuarios u ON u.id_usuario = f.id_usuario AND u.fecha_baja IS NULL AND u.recibir_emails
  JOIN viviendas v ON v.id_vivienda = f.id_vivienda AND v.fecha_baja IS NULL
  WHERE f.fecha_baja IS NULL
), before AS (
  SELECT f.*, h.precio_pounds AS price_then
  FROM f JOIN historico_precios h ON h.id_vivienda = f.id_vivienda AND h.fecha_creacion <= f.fecha_creacion
  QUALIFY row_number() OVER (PARTITION BY f.n ORDER BY h.fecha_creacion DESC, h.id_precio) = 1
), newest AS (
  SELECT id_vivienda, precio_pounds AS latest_price FROM historico_precios
  QUALIFY row_number() OVER (PARTITION BY id_vivienda ORDER BY id_precio DESC) = 1
)
SELECT id_favorita, id_usuario, email, id_vivienda, price_then, latest_price, price_then - latest_price AS cut
FROM before JOIN newest USING (id_vivienda) WHERE latest_price < price_then
"""


def price_alerts_for_favorites(spark: SparkSession, base: str) -> DataFrame:
    """For consenting active users, favourited active listings logged after the favourite."""
    return FV.price_alerts(favorites(spark, base), users(spark, base), listings(spark, base), history(spark, base))


PRICE_ALERTS_FOR_FAVORITES_SQL = """
WITH pairs AS (
  SELECT f.id_usuario, f.id_vivienda, min(f.fecha_creacion) AS since
  FROM viviendas_favoritas f
  JOIN usuarios u ON u.id_usuario = f.id_usuario AND u.fecha_baja IS NULL AND u.recibir_emails
  JOIN viviendas v ON v.id_vivienda = f.id_vivienda AND v.fecha_baja IS NULL
  WHERE f.fecha_baja IS NULL
  GROUP BY f.id_usuario, f.id_vivienda
)
SELECT p.id_usuario, u.email, p.id_vivienda, count(*) AS n_changes,
  arg_max_null(h.precio_pounds, h.id_precio) AS latest_price
FROM pairs p JOIN usuarios u USING (id_usuario)
JOIN historico_precios h ON h.id_vivienda = p.id_vivienda AND h.fecha_creacion > p.since
GROUP BY p.id_usuario, u.email, p.id_vivienda
"""


def retire_listings(listings_df: DataFrame, calls: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(new listings table, retired ids with their time) from delete-property calls.

    Each named listing, retired or not, takes the time of its last such call.
    """
    asked = A.with_ids(calls, "property_id").select(
        "call_id", "received_at", F.col("property_id_n").alias("id_vivienda")
    ).filter(F.col("id_vivienda").isNotNull())
    last = asked.groupBy("id_vivienda").agg(F.max_by("received_at", "call_id").alias("_at"))
    hits = listings_df.select("id_vivienda").join(last, "id_vivienda").select(
        "id_vivienda", F.col("_at").alias("fecha_baja")
    )
    table = listings_df.join(last, "id_vivienda", "left").select(
        *[
            F.coalesce(F.col("_at"), F.col(c)).alias(c) if c == "fecha_baja" else F.col(c)
            for c in S.LISTING_COLUMNS
        ]
    )
    return table, hits


def retire_requested_listings(spark: SparkSession, base: str) -> DataFrame:
    """Listings soft-deleted by delete-property calls, with their new retirement time."""
    _table, hits = retire_listings(listings(spark, base), A.calls(api_calls(spark, base), "DELETE", "/property"))
    return hits


RETIRE_REQUESTED_LISTINGS_SQL = f"""
WITH c AS (
  SELECT call_id, received_at, {_ID_SQL.format(c='property_id')} AS pid FROM api_calls
  WHERE http_method = 'DELETE' AND route = '/property'
)
SELECT v.id_vivienda, arg_max(c.received_at, c.call_id) AS fecha_baja
FROM c JOIN viviendas v ON v.id_vivienda = c.pid
GROUP BY v.id_vivienda
"""
