"""Feeds, streams, exports and the merge's properties."""

from __future__ import annotations

import json
import math
import os

import pytest
from pyspark.sql import functions as F

from domus import schemas as S
from domus.operators import merge as M
from domus.operators.keys import stage
from domus.plans import landing, merging, streams
from domus.plans.common import history, landed_batch, listings
from domus.session import new_run_dir
from domus.sources import landing as L
from domus.streaming import feeds as ST
from tests.conftest import assert_same_rows, duck

FOLDERS = ["sf0.001", "odd"]

SQL_CASES = [
    (streams.apply_price_events, streams.APPLY_PRICE_EVENTS_SQL),
]


def _base(folder):
    return os.path.join(os.environ["TEST_DATA_DIR"], folder)


@pytest.mark.parametrize("query,sql", SQL_CASES, ids=[q.__name__ for q, _ in SQL_CASES])
@pytest.mark.parametrize("folder", FOLDERS)
def test_matches_sql(spark, query, sql, folder):
    assert_same_rows(query(spark, _base(folder)), sql, _base(folder))


@pytest.mark.parametrize("query", [streams.apply_price_events, streams.ingest_listing_messages], ids=lambda q: q.__name__)
def test_feed_tables_may_be_folders_of_files(spark, sf_dir, tmp_path, query):
    for name in (S.PRICE_EVENTS, S.LISTING_MESSAGES, S.LISTINGS):
        spark.read.parquet(f"{sf_dir}/{name}.parquet").repartition(3).write.parquet(f"{tmp_path}/{name}.parquet")
    got, want = query(spark, str(tmp_path)), query(spark, sf_dir)
    assert want.count() > 0
    assert got.exceptAll(want).isEmpty() and want.exceptAll(got).isEmpty()


def test_listing_stream_restart_and_replay_add_nothing(spark):
    base = _base("odd")
    run = new_run_dir(spark, "test-listing-stream")
    out = streams.run_listing_ingest(spark, base, run, max_files=1)
    first = sorted(map(tuple, ST.ingested_rows(spark, out).select("msg_partition", "msg_offset", "id_vivienda").collect()))
    # A restart on the same checkpoint finds nothing new.
    streams.run_listing_ingest(spark, base, run, max_files=1)
    again = sorted(map(tuple, ST.ingested_rows(spark, out).select("msg_partition", "msg_offset", "id_vivienda").collect()))
    assert again == first
    # Replaying micro-batch 0 by hand replaces its own output.
    batch = spark.read.parquet(f"{base}/listing_messages.parquet")
    ST.listing_batch_writer(out, start_id=min(r[2] for r in first))(batch, 0)
    replayed = sorted(map(tuple, ST.ingested_rows(spark, out).select("msg_partition", "msg_offset", "id_vivienda").collect()))
    assert replayed == first


def test_price_stream_keeps_the_newest_event_whatever_the_order(spark):
    # Invented events for the test: listing 7 gets sequence 3, then 1 (late), then 2.
    rows = [
        (0, 0, "2024-01-01 00:00:00", "7", json.dumps({"id_precio": 3, "id_vivienda": 7, "precio_metro_cuadrado": 30.0})),
        (0, 1, "2024-01-01 00:00:01", "7", json.dumps({"id_precio": 1, "id_vivienda": 7, "precio_metro_cuadrado": 10.0})),
        (0, 2, "2024-01-01 00:00:02", "7", json.dumps({"id_precio": 2, "id_vivienda": 7, "precio_metro_cuadrado": "20"})),
        (0, 3, "2024-01-01 00:00:03", None, '{"id_precio": 4, "precio_metro_cuadrado": 1'),
    ]
    run = new_run_dir(spark, "test-price-stream")
    feed_dir = f"{run}/feed"
    df = spark.createDataFrame(rows, "msg_partition int, msg_offset bigint, ts string, msg_key string, payload string")
    df = df.select("msg_partition", "msg_offset", F.col("ts").cast("timestamp_ntz").alias("msg_timestamp"), "msg_key", "payload")
    for i in range(len(rows)):
        df.filter(F.col("msg_offset") == i).coalesce(1).write.parquet(f"{feed_dir}/part{i}")
    feed = ST.parquet_feed(spark, feed_dir + "/*", max_files=1)
    ST.apply_price_events(feed, f"{run}/out", f"{run}/ckpt").awaitTermination()
    got = ST.applied_prices(spark, f"{run}/out").collect()
    assert [(r["id_vivienda"], r["precio_metro_cuadrado"], r["id_precio"]) for r in got] == [(7, 30.0, 3)]


def test_merge_rerun_changes_nothing(spark):
    base = _base("odd")
    batch = landed_batch(spark, base)
    first = M.merge_listings(listings(spark, base), history(spark, base), batch)
    run = new_run_dir(spark, "test-merge")
    first.listings.write.parquet(f"{run}/l")
    first.history.write.parquet(f"{run}/h")
    lst, hist = spark.read.parquet(f"{run}/l"), spark.read.parquet(f"{run}/h")
    again = M.merge_listings(lst, hist, batch)
    actions = {r["action"] for r in again.report.select("action").distinct().collect()}
    assert actions <= {"unchanged", "rejected"}
    assert again.new_history.count() == 0
    assert again.listings.count() == lst.count()


def test_merge_counts_add_up(spark):
    base = _base("odd")
    report = merging.merge_listings(spark, base)
    total = duck(base).sql("SELECT count(*) FROM (SELECT DISTINCT file_name, line_no FROM raw_listings)").fetchall()[0][0]
    assert report.count() == total
    logged = merging.merged_price_history(spark, base).count() - duck(base).sql("SELECT count(*) FROM historico_precios").fetchall()[0][0]
    inserts = report.filter("action = 'insert'").count()
    updates = merging.reprice_listings(spark, base).count()
    assert logged == inserts + updates


def test_landing_csv_reader_keeps_lines(spark, tmp_path):
    # Invented landing file for the test, with a quoted comma, a padded price and a repeated line.
    folder = tmp_path / "landing" / "load_date=2024-05-01"
    folder.mkdir(parents=True)
    header = ",".join(S.RAW_FILE_COLUMNS)
    row = '"Flat 2, 10 High St",Soho,2,1,50,10,Yes,No,1,Apartment,Gas,No Balcony,Modern,City,Wood,New, 500000,abc'
    (folder / "a.csv").write_text("\n".join([header, row, row]) + "\n", encoding="utf-8")
    got = L.read_landing_csv(spark, str(tmp_path / "landing")).orderBy("line_no").collect()
    assert [r["line_no"] for r in got] == [2, 3]
    assert got[0]["address"] == "Flat 2, 10 High St" and got[0]["price_gbp"] == " 500000"
    assert got[0]["load_date"] == "2024-05-01"
    clean = landing.C.clean_listings(L.read_landing_csv(spark, str(tmp_path / "landing"))).first()
    assert clean["precio_pounds"] == 500000.0 and math.isclose(clean["precio_metro_cuadrado"], 10000.0)
