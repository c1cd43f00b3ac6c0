"""History, profile and maintenance queries against SQL; approximate and sampled ones by their properties."""

from __future__ import annotations

import os
import re

import pytest

from domus.plans import prices, profiles, upkeep
from tests.conftest import assert_same_rows, duck

SQL_CASES = [
    (prices.price_history_for_listing, prices.PRICE_HISTORY_FOR_LISTING_SQL),
    (prices.history_with_listings, prices.HISTORY_WITH_LISTINGS_SQL),
    (prices.latest_price, prices.LATEST_PRICE_SQL),
    (prices.price_change_summary, prices.PRICE_CHANGE_SUMMARY_SQL),
    (prices.price_drift, prices.PRICE_DRIFT_SQL),
    (prices.log_price_drift, prices.LOG_PRICE_DRIFT_SQL),
    (prices.reconcile_prices, prices.RECONCILE_PRICES_SQL),
    (prices.publish_price_events, prices.PUBLISH_PRICE_EVENTS_SQL),
    (prices.backfill_history, prices.BACKFILL_HISTORY_SQL),
    (prices.stale_unit_prices, prices.STALE_UNIT_PRICES_SQL),
    (profiles.null_counts, profiles.NULL_COUNTS_SQL),
    (profiles.distinct_values, profiles.DISTINCT_VALUES_SQL),
    (profiles.value_counts, profiles.VALUE_COUNTS_SQL),
    (profiles.joint_value_counts, profiles.JOINT_VALUE_COUNTS_SQL),
    (profiles.numeric_summary, profiles.NUMERIC_SUMMARY_SQL),
    (profiles.price_summary_by_neighbourhood, profiles.PRICE_SUMMARY_BY_NEIGHBOURHOOD_SQL),
    (profiles.row_slice, profiles.ROW_SLICE_SQL),
    (upkeep.purge_retired_listings, upkeep.PURGE_RETIRED_LISTINGS_SQL),
    (upkeep.purge_retired_users, upkeep.PURGE_RETIRED_USERS_SQL),
    (upkeep.rekey_listings, upkeep.REKEY_LISTINGS_SQL),
    (upkeep.orphan_references, upkeep.ORPHAN_REFERENCES_SQL),
    (upkeep.assign_ids, upkeep.ASSIGN_IDS_SQL),
]
FOLDERS = ["sf0.001", "odd"]


def _base(folder):
    return os.path.join(os.environ["TEST_DATA_DIR"], folder)


@pytest.mark.parametrize("query,sql", SQL_CASES, ids=[q.__name__ for q, _ in SQL_CASES])
@pytest.mark.parametrize("folder", FOLDERS)
def test_matches_sql(spark, query, sql, folder):
    assert_same_rows(query(spark, _base(folder)), sql, _base(folder))


@pytest.mark.parametrize("folder", FOLDERS)
def test_approximate_summary_within_one_percent(spark, folder):
    base = _base(folder)
    got = {r["column_name"]: r for r in profiles.numeric_summary_approx(spark, base).collect()}
    con = duck(base)
    for c in profiles.NUMS:
        vals = sorted(v[0] for v in con.sql(f"SELECT {c}::DOUBLE FROM viviendas WHERE {c} IS NOT NULL").fetchall())
        n = len(vals)
        assert got[c]["count"] == n
        assert got[c]["min"] == vals[0] and got[c]["max"] == vals[-1]
        for p, name in ((0.25, "q25"), (0.5, "q50"), (0.75, "q75")):
            target = p * (n - 1)
            lo = next(i for i, v in enumerate(vals) if v >= got[c][name])
            hi = max(i for i, v in enumerate(vals) if v <= got[c][name])
            assert lo - 0.01 * n <= target <= hi + 0.01 * n, (c, name)


@pytest.mark.parametrize("folder", FOLDERS)
def test_approximate_distinct_counts_within_five_percent(spark, folder):
    base = _base(folder)
    got = {r["column_name"]: r["approx_distinct"] for r in profiles.distinct_counts_approx(spark, base).collect()}
    con = duck(base)
    for c, n in got.items():
        exact = con.sql(f"SELECT count(DISTINCT {c}) FROM viviendas").fetchall()[0][0]
        assert abs(n - exact) <= 0.05 * exact + 1, c


UUID = re.compile(r"^[0-9a-f]{8}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{12}$")


def test_samples_are_exact_repeatable_and_partition_independent(spark):
    base = _base("sf0.001")
    a = profiles.sample_rows(spark, base).toPandas()
    total = duck(base).sql("SELECT count(*) FROM viviendas").fetchall()[0][0]
    assert len(a) == min(100, total) and a.id_vivienda.is_unique and a.new_code.is_unique
    assert all(UUID.match(c) for c in a.new_code)
    b = profiles.sample_fraction(spark, base).toPandas()
    assert len(b) == total // 10 and b.new_code.is_unique
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        a2 = profiles.sample_rows(spark, base).toPandas()
        b2 = profiles.sample_fraction(spark, base).toPandas()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    assert sorted(zip(a.id_vivienda, a.new_code)) == sorted(zip(a2.id_vivienda, a2.new_code))
    assert sorted(zip(b.id_vivienda, b.new_code)) == sorted(zip(b2.id_vivienda, b2.new_code))


def test_listing_codes_are_uuid_shaped_and_a_function_of_the_id(spark):
    base = _base("odd")
    a = upkeep.assign_listing_codes(spark, base).toPandas()
    assert a.new_code.is_unique and all(UUID.match(c) for c in a.new_code)
    b = upkeep.assign_listing_codes(spark, base).toPandas()
    assert dict(zip(a.id_vivienda, a.new_code)) == dict(zip(b.id_vivienda, b.new_code))


def test_assign_ids_independent_of_partitioning(spark):
    base = _base("odd")
    one = {r[0]: r[1] for r in upkeep.assign_ids(spark, base).collect()}
    spark.conf.set("spark.sql.shuffle.partitions", "5")
    try:
        two = {r[0]: r[1] for r in upkeep.assign_ids(spark, base).collect()}
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    assert one == two and sorted(one.values()) == list(range(1, len(one) + 1))


def test_custom_transform_tags_the_first_table(spark):
    out = upkeep.custom_transform(spark, _base("sf0.001"))
    assert out.columns[-1] == "source_table"
    assert {r[0] for r in out.select("source_table").distinct().collect()} == {"viviendas"}


def test_reconcile_twice_finds_nothing(spark):
    from domus.operators import history as H
    from domus.plans.common import history, listings

    base = _base("odd")
    first = H.reconcile_prices(listings(spark, base), history(spark, base))
    again = H.reconcile_prices(first.listings, first.history)
    assert first.refreshed.count() > 0
    assert again.refreshed.count() == 0


def test_monthly_index_counts_and_medians(spark):
    base = _base("odd")
    got = {(r["vecindario"], r["month"]): r for r in prices.monthly_unit_price_index(spark, base).collect()}
    con = duck(base)
    rows = con.sql(
        "SELECT v.vecindario, date_trunc('month', h.fecha_creacion) AS m, count(*) AS n, "
        "list(CASE WHEN v.tamano IS NULL OR v.tamano = 0 OR h.precio_pounds IS NULL THEN NULL "
        "ELSE h.precio_pounds / v.tamano END) AS u "
        "FROM historico_precios h JOIN viviendas v USING (id_vivienda) GROUP BY ALL"
    ).fetchall()
    assert len(rows) == len(got)
    for hood, month, n, units in rows:
        g = got[(hood, month)]
        assert g["n_prices"] == n
        vals = sorted(round(u, 1) for u in units if u is not None)
        if not vals:
            assert g["median_unit_price"] is None
            continue
        m, target, tol = g["median_unit_price"], (len(vals) - 1) / 2, 0.01 * len(vals) + 1
        lo = sum(1 for v in vals if v < m)
        hi = sum(1 for v in vals if v <= m) - 1
        assert lo - tol <= target <= hi + tol
