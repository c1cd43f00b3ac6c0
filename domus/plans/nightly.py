"""The nightly update: API calls and landed files applied to all four tables as one change."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from domus import schemas as S
from domus.operators import api as A
from domus.operators import favorites as FV
from domus.operators import merge as M
from domus.operators import users as U
from domus.operators.changes import change_counts
from domus.operators.clean import BATCH_ORDER, clean_listings
from domus.plans.accounts import retire_listings
from domus.plans.common import api_calls, raw_listings
from domus.session import new_run_dir
from domus.sources.tables import Update

TABLE_KEYS = {S.USERS: "id_usuario", S.FAVORITES: "id_favorita", S.LISTINGS: "id_vivienda", S.HISTORY: "id_precio"}
# Calls received and files landed before this day belong to the first of the two updates of the query.
SECOND_NIGHT = "2024-07-01"


def nightly_job(job: Update, calls: DataFrame, landed: DataFrame, name: str, now: str = S.DEFAULT_NOW) -> bool:
    """Apply the calls and landed lines of one night to the tables and publish them together.

    The steps follow each other, each on the tables that the one before left: users' calls,
    favourites' calls, delete-property calls, then the merge of the landed lines. So a
    favourite may name a user added the same night, and a retired listing's code counts as new when it
    lands. ``update_rejects`` lists every call and line that had no effect, with the reason.

    Nothing is visible to readers before all steps are done, so a stopped update can simply be run
    again. An update that has been published under ``name`` is not applied twice; the result tells whether
    this run did it. If another job publishes meanwhile, this one fails and leaves that job's tables.
    """
    if job.published(name):
        return False
    calls = calls_by_kind(calls)
    called = U.apply_user_calls(job.table(S.USERS), calls)
    users = job.write(S.USERS, called.users)
    liked = FV.apply_favorite_calls(job.table(S.FAVORITES), users, job.table(S.LISTINGS), calls)
    job.write(S.FAVORITES, liked.favorites)
    deletes = A.calls(calls, "DELETE", "/property")
    stored = job.table(S.LISTINGS)
    kept, _retired = retire_listings(stored, deletes)
    merged = M.merge_listings(kept, job.table(S.HISTORY), clean_listings(landed, lineage=BATCH_ORDER), now)
    # rejects first: afterwards the listings table is the merged one
    job.write("update_rejects", _rejects(called.rejects, liked.rejects, _unknown_listings(deletes, stored), merged.rejects))
    listings, new_history = merged.listings, merged.new_history
    job.write(S.LISTINGS, listings)
    job.write(S.HISTORY, new_history, added=True)
    job.publish(name)
    return True


def calls_by_kind(calls: DataFrame) -> DataFrame:
    """The calls, written once with a folder for each method and route: every step reads a few kinds, several times."""
    folder = new_run_dir(calls.sparkSession, "night-calls")
    calls.write.partitionBy("http_method", "route").parquet(folder)
    return calls.sparkSession.read.schema(calls.schema).parquet(folder)


def _unknown_listings(deletes: DataFrame, listings: DataFrame) -> DataFrame:
    """Delete-property calls that name no stored listing."""
    asked = A.with_ids(deletes, "property_id").select("call_id", F.col("property_id_n").alias("id_vivienda"))
    reason = F.when(F.col("id_vivienda").isNull(), F.lit("invalid_id")).otherwise(F.lit("unknown_listing"))
    return asked.join(listings.select("id_vivienda"), "id_vivienda", "left_anti").select("call_id", reason.alias("reason"))


def _rejects(users: DataFrame, favorites: DataFrame, listings: DataFrame, lines: DataFrame) -> DataFrame:
    parts = [
        users.select(F.lit("user call").alias("step"), "call_id", "reason"),
        favorites.select(F.lit("favourite call").alias("step"), "call_id", "reason"),
        listings.select(F.lit("delete-property call").alias("step"), "call_id", "reason"),
        lines.select(F.lit("landed line").alias("step"), "file_name", "line_no", "reason"),
    ]
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts)


def nightly_update(spark: SparkSession, base: str) -> DataFrame:
    """Two nightly updates in a row, and what each did to each of the four tables.

    The second starts from the tables that the first has published. Modification times alone
    don't count as a change.
    """
    root = new_run_dir(spark, "nightly-update")
    calls, landed = api_calls(spark, base), raw_listings(spark, base)
    early = F.col("received_at") < F.lit(SECOND_NIGHT).cast("timestamp_ntz"), F.col("load_date") < SECOND_NIGHT
    nights = {1: (calls.filter(early[0]), landed.filter(early[1])), 2: (calls.filter(~early[0]), landed.filter(~early[1]))}
    counts = []
    for run, (night_calls, night_lines) in nights.items():
        job = Update(spark, base, root)
        before = {name: job.table(name) for name in TABLE_KEYS}
        nightly_job(job, night_calls, night_lines, f"night {run}")
        for name, key in TABLE_KEYS.items():
            changes = change_counts(before[name], job.table(name), key, ignore=["fecha_modificacion"])
            counts.append(changes.select(F.lit(run).alias("run"), F.lit(name).alias("table_name"), "*"))
    return reduce(DataFrame.unionByName, counts)
