"""Favourites: reading them and applying the favourites API's calls as set operations.

A favourite is a (user, listing) row; the same pair may occur several times.
Removing a pair retires every row of the pair at midnight of the call's day. A
row is affected by the last remove of its pair that comes after the row was
created, which is simply the pair's last remove when that one is later than the
row's creation; so only one row per pair (its last remove, a pre-aggregated
``max_by``) ever meets the favourite rows, however hot the pair.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from domus import schemas as S
from domus.functions import active, integer_text
from domus.operators import api as A
from domus.operators.keys import assign_ids, next_id

PAIR = ["id_usuario", "id_vivienda"]
# Calls or favourites of one user that are joined together.
PART_ROWS = 1000


@dataclass
class FavoriteChanges:
    favorites: DataFrame  # the resulting favourites table
    rejects: DataFrame  # call_id, id_usuario, id_vivienda, reason


def visible_favorites(favorites: DataFrame, listings: DataFrame) -> DataFrame:
    """Active favourites whose listing exists and is active, with address and price.

    The user's own status does not matter; a pair favourited twice appears twice.
    """
    live = listings.filter(active()).select("id_vivienda", "direccion", "precio_pounds")
    return (
        favorites.filter(active())
        .join(live, "id_vivienda")
        .select("id_favorita", "id_usuario", "id_vivienda", "direccion", "precio_pounds")
    )


def favorites_for_calls(favorites: DataFrame, listings: DataFrame, calls: DataFrame) -> DataFrame:
    """Each list-favourites call with its user's visible favourites.

    A user with many calls and favourites has as many answers as their product. Both are
    dealt into parts, and each pair of parts meets on its own, so the answers spread over the tasks.
    """
    asked = A.with_ids(calls, "user_id").select("call_id", F.col("user_id_n").alias("id_usuario")).filter(
        F.col("id_usuario").isNotNull()
    )
    call_parts = _parts(asked, "_call_parts")
    liked_parts = _parts(favorites.filter(active()), "_liked_parts")

    def dealt(rows: DataFrame, key: str, own: str, other: str) -> DataFrame:
        rows = rows.join(F.broadcast(call_parts), "id_usuario", "left").join(F.broadcast(liked_parts), "id_usuario", "left")
        part = F.pmod(F.xxhash64(key), F.coalesce(own, F.lit(1)))
        rows = rows.withColumn(f"{own}_at", part)
        rows = rows.withColumn(f"{other}_at", F.explode(F.sequence(F.lit(0).cast("bigint"), F.coalesce(other, F.lit(1)) - 1)))
        return rows.drop(own, other)

    calls_dealt = dealt(asked, "call_id", "_call_parts", "_liked_parts")
    liked_dealt = dealt(visible_favorites(favorites, listings), "id_favorita", "_liked_parts", "_call_parts")
    keys = ["id_usuario", "_call_parts_at", "_liked_parts_at"]
    # a fixed number of tasks: the rows are few, but not their answers
    tasks = int(favorites.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return calls_dealt.join(liked_dealt.repartition(tasks, *keys), keys).select(
        "call_id", "id_favorita", "id_vivienda", "direccion", "precio_pounds"
    )


def _parts(rows: DataFrame, name: str) -> DataFrame:
    """Into how many parts the rows of a user are dealt, for users with more than ``PART_ROWS``: few, whatever the table's size."""
    counts = rows.groupBy("id_usuario").agg(F.count(F.lit(1)).alias("_n")).filter(F.col("_n") > PART_ROWS)
    return counts.select("id_usuario", F.ceil(F.col("_n") / PART_ROWS).alias(name))


def apply_favorite_calls(
    favorites: DataFrame, users: DataFrame, listings: DataFrame, api: DataFrame
) -> FavoriteChanges:
    """Apply add-favourite and remove-favourite calls in arrival order.

    An add needs the user and the listing to exist (retired ones count) and
    creates a row even for an existing pair, with created and modified times at
    the call. A remove retires every row of the pair existing at that time.
    """
    add_calls = A.with_ids(A.calls(api, "POST", "/favorite_properties"), "user_id")
    body_id = integer_text(F.get_json_object("body", "$.id_vivienda"), "bigint")
    asked = add_calls.select(
        "call_id", "received_at", F.col("user_id_n").alias("id_usuario"), body_id.alias("id_vivienda")
    )
    user_ids = users.select("id_usuario").distinct().withColumn("_u", F.lit(True))
    listing_ids = listings.select("id_vivienda").distinct().withColumn("_l", F.lit(True))
    checked = asked.join(user_ids, "id_usuario", "left").join(listing_ids, "id_vivienda", "left")
    ok = F.col("_u").isNotNull() & F.col("_l").isNotNull()
    added = assign_ids(
        checked.filter(ok).select("call_id", "received_at", *PAIR),
        ["call_id"],
        id_col="id_favorita",
        start=next_id(favorites, "id_favorita"),
    )
    rows = favorites.select(*S.FAVORITE_COLUMNS, F.lit(-1).cast("bigint").alias("_born")).unionByName(
        added.select(
            "id_favorita",
            *PAIR,
            F.col("received_at").alias("fecha_creacion"),
            F.col("received_at").alias("fecha_modificacion"),
            F.lit(None).cast("timestamp_ntz").alias("fecha_baja"),
            F.lit(None).cast("string").alias("code_vivienda"),
            F.col("call_id").alias("_born"),
        )
    )
    removes = (
        A.with_ids(A.calls(api, "PUT", "/favorite_properties"), "user_id", "property_id")
        .select(
            "call_id",
            F.col("user_id_n").alias("id_usuario"),
            F.col("property_id_n").alias("id_vivienda"),
            F.date_trunc("day", "received_at").cast("timestamp_ntz").alias("_day"),
        )
        .filter(F.col("id_usuario").isNotNull() & F.col("id_vivienda").isNotNull())
    )
    last_remove = removes.groupBy(*PAIR).agg(
        F.max("call_id").alias("_rm_call"), F.max_by("_day", "call_id").alias("_rm_day")
    )
    hit = F.col("_rm_call").isNotNull() & (F.col("_rm_call") > F.col("_born"))
    result = rows.join(last_remove, PAIR, "left").select(
        "id_favorita",
        *PAIR,
        "fecha_creacion",
        F.when(hit, F.col("_rm_day")).otherwise(F.col("fecha_modificacion")).alias("fecha_modificacion"),
        F.when(hit, F.col("_rm_day")).otherwise(F.col("fecha_baja")).alias("fecha_baja"),
        "code_vivienda",
    )
    rejects = checked.filter(~ok).select(
        "call_id",
        *PAIR,
        F.when(F.col("id_usuario").isNull() | F.col("id_vivienda").isNull(), F.lit("invalid_id"))
        .when(F.col("_u").isNull() & F.col("_l").isNull(), F.lit("missing_user_and_listing"))
        .when(F.col("_u").isNull(), F.lit("missing_user"))
        .otherwise(F.lit("missing_listing"))
        .alias("reason"),
    )
    return FavoriteChanges(favorites=result, rejects=rejects)


def price_alerts(
    favorites: DataFrame, users: DataFrame, listings: DataFrame, history: DataFrame
) -> DataFrame:
    """For consenting active users, favourited active listings logged after the favourite.

    Pairs are first reduced to one row each (earliest favourite time), so the
    join with the history is pair × that listing's history rows.
    """
    fans = users.filter(active() & F.col("recibir_emails")).select("id_usuario", "email")
    live = listings.filter(active()).select("id_vivienda")
    pairs = (
        favorites.filter(active())
        .groupBy(*PAIR)
        .agg(F.min("fecha_creacion").alias("_since"))
        .join(fans, "id_usuario")
        .join(live, "id_vivienda")
    )
    logged = history.select("id_vivienda", "id_precio", "precio_pounds", F.col("fecha_creacion").alias("_at"))
    return (
        pairs.join(logged, "id_vivienda")
        .filter(F.col("_at") > F.col("_since"))
        .groupBy("id_usuario", "email", "id_vivienda")
        .agg(F.count(F.lit(1)).alias("n_changes"), F.max_by("precio_pounds", "id_precio").alias("latest_price"))
        .select("id_usuario", "email", "id_vivienda", "n_changes", "latest_price")
    )


def price_cuts(favorites: DataFrame, users: DataFrame, listings: DataFrame, history: DataFrame) -> DataFrame:
    """Favourites of consenting active users whose active listing is now logged cheaper than when it was favourited.

    The earlier price is the last one logged up to the favourite's time, of equal times
    the lowest ``id_precio``; the latest is that of the highest ``id_precio``. If either row is missing or
    has no price, there is no alert. Logged prices and favourites of a listing pass
    in order of time, so no favourite is paired with every logged price. Each hour passes
    on its own, led by the last price of the hours before, so a listing that very
    many users like is no single task's burden.
    """
    fans = users.filter(active() & F.col("recibir_emails")).select("id_usuario", "email")
    live = listings.filter(active()).select("id_vivienda")
    marked = favorites.filter(active() & F.col("fecha_creacion").isNotNull()).select(
        "id_favorita", *PAIR, F.col("fecha_creacion").alias("_at")
    )
    marked = marked.join(fans, "id_usuario").join(live, "id_vivienda").withColumn("_fan", F.lit(True))
    price = F.struct(F.col("precio_pounds").alias("price"))
    logged = (
        history.filter(F.col("fecha_creacion").isNotNull())
        .groupBy("id_vivienda", F.col("fecha_creacion").alias("_at"))
        .agg(F.min_by(price, "id_precio").alias("_logged"))
        .withColumn("_fan", F.lit(False))
    )
    hour = F.unix_date(F.to_date("_at")) * 24 + F.hour("_at")
    timeline = marked.unionByName(logged, allowMissingColumns=True).withColumn("_hour", hour)
    priced_at = F.when(F.col("_logged").isNotNull(), F.col("_at"))
    hours = timeline.groupBy("id_vivienda", "_hour").agg(F.max_by("_logged", priced_at).alias("_last"))
    earlier = Window.partitionBy("id_vivienda").orderBy("_hour").rowsBetween(Window.unboundedPreceding, -1)
    carried = hours.select(
        "id_vivienda", "_hour", F.last("_last", ignorenulls=True).over(earlier).alias("_logged"), F.lit(False).alias("_fan")
    )
    # carried prices have no time and so come first
    so_far = Window.partitionBy("id_vivienda", "_hour").orderBy("_at", "_fan").rowsBetween(Window.unboundedPreceding, 0)
    timeline = timeline.unionByName(carried, allowMissingColumns=True)
    then = timeline.withColumn("price_then", F.last("_logged", ignorenulls=True).over(so_far)["price"]).filter("_fan")
    latest = history.groupBy("id_vivienda").agg(F.max_by("precio_pounds", "id_precio").alias("latest_price"))
    return (
        then.join(latest, "id_vivienda")
        .filter("latest_price < price_then")
        .select(
            "id_favorita", "id_usuario", "email", "id_vivienda", "price_then", "latest_price",
            (F.col("price_then") - F.col("latest_price")).alias("cut"),
        )
    )
