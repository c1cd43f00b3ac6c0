"""The streaming jobs run end to end over the feeds as received.

Each query starts its stream on a fresh run folder under the checkpoint root,
drains what is available (``availableNow``), and returns the job's output read
back from its folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from domus import schemas as S
from domus.operators.keys import next_id
from domus.plans.common import listings
from domus.plans.feeds import EVENTS_CTE
from domus.session import new_run_dir
from domus.sources.tables import publish_tables
from domus.streaming import feeds as ST


def run_listing_ingest(spark: SparkSession, base: str, run_dir: str, max_files: int | None = None) -> str:
    """Drain the listing feed of ``base`` into ``run_dir``; returns the output root."""
    feed = ST.table_feed(spark, base, S.LISTING_MESSAGES, max_files)
    out = f"{run_dir}/out"
    query = ST.ingest_listing_messages(
        feed, out, f"{run_dir}/checkpoint", start_id=next_id(listings(spark, base), "id_vivienda")
    )
    query.awaitTermination()
    return out


def ingest_listing_messages(spark: SparkSession, base: str) -> DataFrame:
    """Streaming ingest of the listing feed: each valid message appended once as a listing row."""
    out = run_listing_ingest(spark, base, new_run_dir(spark, "listing-ingest"))
    rows = ST.ingested_rows(spark, out)
    return rows.select(*["msg_partition", "msg_offset"], *[c for c in S.LISTING_COLUMNS if c not in ("id_vivienda", "code_vivienda")])


def run_price_events(spark: SparkSession, base: str, run_dir: str, max_files: int | None = None) -> str:
    """Drain the price feed of ``base`` into ``run_dir`` and write the updated listings table."""
    feed = ST.table_feed(spark, base, S.PRICE_EVENTS, max_files)
    out = f"{run_dir}/out"
    ST.apply_price_events(feed, out, f"{run_dir}/checkpoint").awaitTermination()
    rejects_feed = ST.table_feed(spark, base, S.PRICE_EVENTS, max_files)
    ST.price_event_rejects_stream(rejects_feed, out, f"{run_dir}/checkpoint-rejects").awaitTermination()
    applied = ST.applied_prices(spark, out)
    publish_tables({S.LISTINGS: ST.with_applied_prices(listings(spark, base), applied)}, out)
    return out


def apply_price_events(spark: SparkSession, base: str) -> DataFrame:
    """Streaming job: each listing's unit price from its newest price event by sequence."""
    out = run_price_events(spark, base, new_run_dir(spark, "price-events"))
    known = listings(spark, base).select("id_vivienda")
    return ST.applied_prices(spark, out).join(known, "id_vivienda", "left_semi").select(
        "id_vivienda", "precio_metro_cuadrado", "id_precio"
    )


APPLY_PRICE_EVENTS_SQL = f"""
WITH {EVENTS_CTE}
SELECT o.id_vivienda, arg_max(o.unit, o.id_precio) AS precio_metro_cuadrado, max(o.id_precio) AS id_precio
FROM ok o JOIN viviendas v USING (id_vivienda) WHERE o.valid
GROUP BY o.id_vivienda
"""
