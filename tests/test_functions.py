"""Column functions and the merge's edge cases on small rows built by the tests."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from domus import schemas as S
from domus.functions import decimal_text, integer_text, number_text, unit_price, unit_price_or_zero, uuid_from_key, yes_flag, yes_no_flag
from domus.operators.merge import merge_listings


def _one(spark, expr, value, kind="string"):
    return spark.createDataFrame([(value,)], f"v {kind}").select(expr(F.col("v")).alias("r")).first()["r"]


@pytest.mark.parametrize(
    "text,want",
    [(" 3 ", 3), ("+4", 4), ("-2", -2), ("72.5", None), ("two", None), ("", None), (None, None), ("99999999999", None)],
)
def test_integer_text(spark, text, want):
    assert _one(spark, integer_text, text) == want


@pytest.mark.parametrize(
    "text,want",
    [(" 500000", 500000.0), ("500000.50", 500000.5), ("1,200,000", None), ("POA", None), ("", None), ("NaN", None)],
)
def test_number_text(spark, text, want):
    assert _one(spark, number_text, text) == want


def test_flags(spark):
    rows = spark.createDataFrame([("Yes",), ("No",), ("yes",), ("Y",), ("",), (None,)], "v string")
    got = rows.select(yes_flag("v").alias("a"), yes_no_flag("v").alias("b")).collect()
    assert [r["a"] for r in got] == [True, False, False, False, False, False]
    assert [r["b"] for r in got] == [True, False, None, None, None, None]


@pytest.mark.parametrize(
    "price,area,want",
    [(1986399.0, 191, 10400.0), (1703000.0, 131, 13000.0), (2343333.0, 185, 12666.7), (1881600.0, 168, 11200.0),
     (1.0, 4, 0.3), (500000.0, 0, None), (None, 10, None), (500000.0, None, None)],
)
def test_unit_price_rounds_half_up(spark, price, area, want):
    df = spark.createDataFrame([(price, area)], "p double, a int")
    assert df.select(unit_price("p", "a").alias("u")).first()["u"] == want


def test_unit_price_or_zero(spark):
    df = spark.createDataFrame([(100.0, 0), (100.0, None), (None, 10), (100.0, 8)], "p double, a int")
    assert [r[0] for r in df.select(unit_price_or_zero("p", "a")).collect()] == [0.0, 0.0, None, 12.5]


def test_codes_repeatable_and_distinct(spark):
    df = spark.range(1000).select(uuid_from_key("id").alias("c"))
    codes = [r["c"] for r in df.collect()]
    assert len(set(codes)) == 1000 and all(len(c) == 36 and c[14] == "4" for c in codes)
    assert codes == [r["c"] for r in spark.range(1000).select(uuid_from_key("id").alias("c")).collect()]


T0 = dt.datetime(2024, 1, 1)


def _listing(i, code, price, area, retired=False):
    row = {c: None for c in S.LISTING_COLUMNS}
    row.update(id_vivienda=i, code_vivienda=code, precio_pounds=price, tamano=area, fecha_creacion=T0,
               precio_metro_cuadrado=None if not area else round(price / area, 1),
               fecha_baja=T0 if retired else None, direccion=f"{i} Test Street")
    return tuple(row[c] for c in S.LISTING_COLUMNS)


def _line(n, code, price, area, day="2024-02-01"):
    row = {c: None for c in S.CLEAN_COLUMNS}
    row.update(code_vivienda=code, precio_pounds=price, tamano=area,
               precio_metro_cuadrado=None if not area or price is None else round(price / area, 1))
    return (day, "f.csv", n, *[row[c] for c in S.CLEAN_COLUMNS])


@pytest.fixture()
def stored(spark):
    # Invented listings for the test: code A active at 500,000 and 100 m2; code R retired.
    listings = spark.createDataFrame([_listing(1, "A", 500000.0, 100), _listing(2, "R", 300000.0, 50, retired=True)], S.LISTINGS_SCHEMA)
    history = spark.createDataFrame([(1, 1, 500000.0, T0, None, None, "A"), (2, 2, 300000.0, T0, None, None, "R")], S.HISTORY_SCHEMA)
    return listings, history


def _merge(spark, stored, lines):
    schema = "load_date string, file_name string, line_no int, " + ", ".join(
        f"{f.name} {f.dataType.simpleString()}" for f in S.LISTINGS_SCHEMA.fields if f.name in S.CLEAN_COLUMNS
    )
    batch = spark.createDataFrame(lines, schema)
    listings, history = stored
    return merge_listings(listings, history, batch)


def _actions(result):
    return {(r["line_no"]): r["action"] for r in result.report.collect()}


def test_merge_same_price_changes_nothing(spark, stored):
    r = _merge(spark, stored, [_line(2, "A", 500000.0, 100)])
    assert _actions(r) == {2: "unchanged"} and r.new_history.count() == 0


def test_merge_new_price_updates_both_price_columns(spark, stored):
    r = _merge(spark, stored, [_line(2, "A", 600000.0, 100)])
    row = r.listings.filter("id_vivienda = 1").first()
    assert (row["precio_pounds"], row["precio_metro_cuadrado"], row["tamano"]) == (600000.0, 6000.0, 100)
    assert [h["precio_pounds"] for h in r.new_history.collect()] == [600000.0]


def test_merge_ignores_moves_below_the_unit_price_rounding(spark, stored):
    r = _merge(spark, stored, [_line(2, "A", 500004.0, 100)])
    assert _actions(r) == {2: "unchanged"}


def test_merge_area_change_logs_the_price_but_keeps_the_area(spark, stored):
    r = _merge(spark, stored, [_line(2, "A", 500000.0, 125)])
    row = r.listings.filter("id_vivienda = 1").first()
    assert (row["precio_metro_cuadrado"], row["tamano"]) == (4000.0, 100)
    assert [h["precio_pounds"] for h in r.new_history.collect()] == [500000.0]


def test_merge_last_line_per_code_wins(spark, stored):
    r = _merge(spark, stored, [_line(2, "A", 600000.0, 100), _line(3, "A", 700000.0, 100)])
    assert _actions(r) == {2: "rejected", 3: "update"}
    assert r.listings.filter("id_vivienda = 1").first()["precio_pounds"] == 700000.0


def test_merge_inserts_new_and_returning_retired_codes(spark, stored):
    r = _merge(spark, stored, [_line(2, "N", 400000.0, 80), _line(3, "R", 310000.0, 50), _line(4, None, 1.0, 1)])
    assert _actions(r) == {2: "insert", 3: "insert", 4: "rejected"}
    rows = {x["code_vivienda"]: x for x in r.listings.filter("id_vivienda > 2").collect()}
    assert set(rows) == {"N", "R"} and rows["N"]["id_vivienda"] == 3 and rows["R"]["id_vivienda"] == 4
    assert r.listings.filter("id_vivienda = 2").first()["precio_pounds"] == 300000.0
    assert r.new_history.count() == 2


def test_merge_zero_area_inserts_null_unit_price(spark, stored):
    r = _merge(spark, stored, [_line(2, "Z", 400000.0, 0)])
    assert r.listings.filter("code_vivienda = 'Z'").first()["precio_metro_cuadrado"] is None


def test_merge_empty_batch_changes_nothing(spark, stored):
    r = _merge(spark, stored, [])
    assert r.report.count() == 0 and r.new_history.count() == 0 and r.listings.count() == 2


def test_decimal_text_keeps_every_digit(spark):
    values = [0.123456789012, 1e28, -1.5e-7, 1450000.0, 12345678.9, 1e7, 0.0, 5e-324, 1.7976931348623157e308, None, float("inf")]
    rows = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, v double")
    texts = [r[0] for r in rows.orderBy("i").select(decimal_text("v")).collect()]
    assert texts[-2:] == [None, None]
    assert all("E" not in t and "." in t and float(t) == v for t, v in zip(texts[:-2], values))
    assert texts[1] == "1" + "0" * 28 + ".0" and texts[2] == "-0.00000015" and texts[3] == "1450000.0"
