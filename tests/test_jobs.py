"""Batch jobs publish complete outputs, and a merge rerun on its own output changes nothing."""

from __future__ import annotations

import os

from domus import schemas as S
from domus.plans import jobs
from domus.session import new_run_dir
from domus.sources.tables import current_table, publications


def _base(folder):
    return os.path.join(os.environ["TEST_DATA_DIR"], folder)


def test_merges_build_on_what_was_published(spark):
    base, out = _base("odd"), new_run_dir(spark, "test-merge-job")
    stored = current_table(spark, base, out, S.HISTORY).count()
    first = jobs.merge_job(spark, base, out)
    # A run that stops before it publishes, made up for the test: its folders stay unread.
    spark.range(3).write.parquet(f"{out}/{S.LISTINGS}/v=unpublished")
    assert {p["path"] for p in publications(spark, out)} == set(first.values())
    added = spark.read.parquet(first[S.HISTORY]).count()
    assert added and current_table(spark, base, out, S.HISTORY).count() == stored + added
    again = jobs.merge_job(spark, base, out)
    assert spark.read.parquet(again[S.HISTORY]).count() == 0
    actions = {r[0] for r in spark.read.parquet(again["merge_report"]).select("action").distinct().collect()}
    assert actions <= {"unchanged", "rejected"}


def test_purge_job_leaves_no_orphans(spark):
    base = _base("odd")
    paths = jobs.purge_listings_job(spark, base, new_run_dir(spark, "test-purge"))
    lst = spark.read.parquet(paths[S.LISTINGS])
    retired = spark.read.parquet(f"{base}/{S.LISTINGS}.parquet").filter("fecha_baja IS NOT NULL").select("id_vivienda")
    for name in (S.HISTORY, S.FAVORITES):
        assert spark.read.parquet(paths[name]).join(retired, "id_vivienda", "left_semi").count() == 0
    assert lst.filter("fecha_baja IS NOT NULL").count() == 0


def test_user_and_favorite_jobs_write_tables_and_rejects(spark):
    base = _base("odd")
    u = jobs.user_requests_job(spark, base, new_run_dir(spark, "test-users"))
    f = jobs.favorite_requests_job(spark, base, new_run_dir(spark, "test-favs"))
    assert spark.read.parquet(u["user_call_rejects"]).count() > 0
    assert spark.read.parquet(f[S.FAVORITES]).select("id_favorita").distinct().count() == spark.read.parquet(f[S.FAVORITES]).count()


def test_create_tables_registers_declared_schemas(spark, tmp_path):
    from domus.sources.catalog import create_tables

    names = create_tables(spark, "domus_test", str(tmp_path / "tables"))
    assert len(names) == 4
    cols = [f.name for f in spark.table("domus_test.viviendas").schema.fields]
    assert cols == S.LISTING_COLUMNS
    # Creating again leaves the tables as they are.
    assert create_tables(spark, "domus_test", str(tmp_path / "tables")) == names


def test_publish_job_writes_one_message_per_line(spark):
    import json

    base = _base("sf0.001")
    folder = jobs.publish_listings_job(spark, base, new_run_dir(spark, "test-publish"))
    lines = [r[0] for r in spark.read.text(folder).collect()]
    distinct = spark.read.parquet(f"{base}/raw_listings.parquet").select("file_name", "line_no").distinct().count()
    assert len(lines) == distinct
    assert all(set(json.loads(x)) == set(S.CLEAN_COLUMNS) for x in lines)


def test_rekey_reconcile_and_export_jobs(spark):
    base = _base("odd")
    rk = jobs.rekey_job(spark, base, new_run_dir(spark, "test-rekey"))
    ids = sorted(r[0] for r in spark.read.parquet(rk[S.LISTINGS]).select("id_vivienda").collect())
    assert ids == list(range(1, len(ids) + 1))
    hist_ids = spark.read.parquet(rk[S.HISTORY]).join(spark.read.parquet(rk[S.LISTINGS]), "id_vivienda", "left_anti")
    orphans_before = spark.read.parquet(f"{base}/{S.HISTORY}.parquet").join(
        spark.read.parquet(f"{base}/{S.LISTINGS}.parquet"), "id_vivienda", "left_anti"
    )
    assert hist_ids.count() == orphans_before.count()
    rc = jobs.reconcile_job(spark, base, new_run_dir(spark, "test-reconcile"))
    assert spark.read.parquet(rc["price_event_messages"]).count() == spark.read.parquet(rc[S.HISTORY]).join(
        spark.read.parquet(f"{base}/{S.LISTINGS}.parquet"), "id_vivienda", "left_semi"
    ).count()
    folder = jobs.export_job(spark, base, new_run_dir(spark, "test-export-job"), style="tuple")
    assert spark.read.text(folder).count() == spark.read.parquet(f"{base}/raw_listings.parquet").select(
        "file_name", "line_no"
    ).distinct().count()
