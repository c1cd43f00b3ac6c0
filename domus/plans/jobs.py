"""Batch jobs: run an operator over a data folder and publish its output tables.

Each job reads the tables as last published under ``out_root``, or as stored in
``base`` before the first run, so that jobs given the same ``out_root`` build on each
other. It writes every output, rejected inputs included, to a new folder and then
publishes all of them at once: a reader never sees a half-written table, nor new
listings without their history. If another job has published meanwhile, it fails
instead of undoing that job's changes, and can be run again.
"""

from __future__ import annotations

import uuid
from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from domus import schemas as S
from domus.functions import active
from domus.operators import api as A
from domus.operators import favorites as FV
from domus.operators import history as H
from domus.operators import maintain as MT
from domus.operators import merge as M
from domus.operators.estimates import estimate_errors, estimate_prices
from domus.operators.homes import FeedMerge
from domus.operators.messages import encode_text, encode_typed
from domus.operators import users as U
from domus.plans.accounts import retire_listings
from domus.plans.common import api_calls, landed_batch, table
from domus.plans.feeds import valid_price_changes
from domus.sources.exports import numbered_lines, write_lines
from domus.sources.tables import Update, log_publication


def _publish(job: Update, tables: dict[str, DataFrame], added: Collection[str] = ()) -> dict[str, str]:
    for name, table in tables.items():
        job.write(name, table, added=name in added)
    return job.publish()


def merge_job(spark: SparkSession, base: str, out_root: str, now: str = S.DEFAULT_NOW) -> dict[str, str]:
    """Merge the landed batch: new listings table, appended history rows, report and rejects.

    Listings and history come from one written copy of the classification.
    Merging the same batch again changes nothing.
    """
    job = Update(spark, base, out_root)
    result = M.merge_listings(job.table(S.LISTINGS), job.table(S.HISTORY), landed_batch(spark, base), now)
    tables = {S.LISTINGS: result.listings, S.HISTORY: result.new_history, "merge_report": result.report, "merge_rejects": result.rejects}
    return _publish(job, tables, added=[S.HISTORY])


def merge_feed_job(spark: SparkSession, base: str, out_root: str) -> dict[str, str]:
    """Merge the listing feed by recognising known homes: listings, history rows, report and rejected messages."""
    job = Update(spark, base, out_root)
    merge = FeedMerge(table(spark, base, S.LISTING_MESSAGES), job.table(S.LISTINGS), job.table(S.HISTORY))
    tables = {S.LISTINGS: merge.listings, S.HISTORY: merge.new_history, "feed_report": merge.report, "feed_rejects": merge.rejects}
    return _publish(job, tables, added=[S.HISTORY])


def user_requests_job(spark: SparkSession, base: str, out_root: str) -> dict[str, str]:
    """Apply the users API's calls: the new users table and the rejected calls with a reason."""
    job = Update(spark, base, out_root)
    out = U.apply_user_calls(job.table(S.USERS), api_calls(spark, base))
    return _publish(job, {S.USERS: out.users, "user_call_rejects": out.rejects})


def favorite_requests_job(spark: SparkSession, base: str, out_root: str) -> dict[str, str]:
    """Apply the favourites API's calls: the new favourites table and the rejected adds."""
    job = Update(spark, base, out_root)
    out = FV.apply_favorite_calls(job.table(S.FAVORITES), job.table(S.USERS), job.table(S.LISTINGS), api_calls(spark, base))
    return _publish(job, {S.FAVORITES: out.favorites, "favorite_call_rejects": out.rejects})


def retire_listings_job(spark: SparkSession, base: str, out_root: str) -> dict[str, str]:
    """Soft-delete the listings named by delete-property calls: the new listings table."""
    job = Update(spark, base, out_root)
    table, _hits = retire_listings(job.table(S.LISTINGS), A.calls(api_calls(spark, base), "DELETE", "/property"))
    return _publish(job, {S.LISTINGS: table})


def set_prices_job(spark: SparkSession, base: str, out_root: str) -> dict[str, str]:
    """Set listing prices from the price feed: the new listings table (unit prices untouched)."""
    job = Update(spark, base, out_root)
    table, _changed = MT.set_prices(job.table(S.LISTINGS), valid_price_changes(spark, base))
    return _publish(job, {S.LISTINGS: table})


def purge_listings_job(spark: SparkSession, base: str, out_root: str) -> dict[str, str]:
    """Hard-delete retired listings with their history and favourites; the three tables together."""
    job = Update(spark, base, out_root)
    children = {S.HISTORY: job.table(S.HISTORY), S.FAVORITES: job.table(S.FAVORITES)}
    out = MT.purge(job.table(S.LISTINGS), "id_vivienda", ~active(), children)
    return _publish(job, {S.LISTINGS: out["__parent__"], S.HISTORY: out[S.HISTORY], S.FAVORITES: out[S.FAVORITES]})


def purge_users_job(spark: SparkSession, base: str, out_root: str) -> dict[str, str]:
    """Hard-delete retired users with their favourites; both tables together."""
    job = Update(spark, base, out_root)
    out = MT.purge(job.table(S.USERS), "id_usuario", ~active(), {S.FAVORITES: job.table(S.FAVORITES)})
    return _publish(job, {S.USERS: out["__parent__"], S.FAVORITES: out[S.FAVORITES]})


def rekey_job(spark: SparkSession, base: str, out_root: str) -> dict[str, str]:
    """Renumber listing ids densely and write the three re-keyed tables together."""
    job = Update(spark, base, out_root)
    before = {name: job.table(name) for name in (S.LISTINGS, S.HISTORY, S.FAVORITES)}
    mapping = MT.rekey_mapping(before[S.LISTINGS])
    keys = {S.LISTINGS: "id_vivienda", S.HISTORY: "id_precio", S.FAVORITES: "id_favorita"}
    return _publish(job, {name: MT.rekey(table, keys[name], mapping) for name, table in before.items()})


def reconcile_job(spark: SparkSession, base: str, out_root: str) -> dict[str, str]:
    """Change capture by comparison: history rows appended, events announced, unit prices refreshed."""
    job = Update(spark, base, out_root)
    out = H.reconcile_prices(job.table(S.LISTINGS), job.table(S.HISTORY))
    events = out.events.select("msg_key", F.to_json(F.struct("id_precio", "id_vivienda", "precio_pounds", "precio_metro_cuadrado", F.col("event_time").alias("timestamp"))).alias("value"))
    tables = {S.LISTINGS: out.listings, S.HISTORY: out.new_history, "price_event_messages": events}
    return _publish(job, tables, added=[S.HISTORY])


def estimate_prices_job(spark: SparkSession, base: str, out_root: str) -> dict[str, str]:
    """Estimate all active listings' prices; the second table sets the mean error beside that of the median price."""
    job = Update(spark, base, out_root)
    estimates = job.write("price_estimates", estimate_prices(job.table(S.LISTINGS)))
    job.write("price_estimate_errors", estimate_errors(estimates))
    return job.publish()


def export_job(spark: SparkSession, base: str, out_root: str, style: str = "sql") -> str:
    """Write the cleaned landed lines as SQL value tuples (``sql``) or quoted text tuples, in order."""
    batch = landed_batch(spark, base)
    lines = numbered_lines(batch, ["load_date", "file_name", "line_no"], S.CLEAN_COLUMNS, with_id=style == "sql", style=style)
    folder = f"{out_root.rstrip('/')}/export_{style}/v={uuid.uuid4().hex}"
    write_lines(lines, folder)
    log_publication(spark, out_root, {f"export_{style}": folder}, folder)
    return folder


def publish_listings_job(spark: SparkSession, base: str, out_root: str, as_text: bool = False) -> str:
    """Send each cleaned landed line to the listing feed's text sink as one JSON message per line.

    With ``as_text`` every value is sent as text. Returns the published folder.
    """
    batch = landed_batch(spark, base)
    encode = encode_text if as_text else encode_typed
    folder = f"{out_root.rstrip('/')}/listing_messages/v={uuid.uuid4().hex}"
    batch.select(encode(batch, S.CLEAN_COLUMNS).alias("value")).write.mode("error").text(folder)
    log_publication(spark, out_root, {"listing_messages": folder}, folder)
    return folder
