"""Applying the unit prices of landed lines to stored listings."""

from __future__ import annotations

import os

from domus.operators import merge as M
from domus.plans import merging
from tests.conftest import cleaned_lines, data_root


def test_updates_are_found_once(spark):
    updates = merging.reprice_listings(spark, os.path.join(data_root(), "odd"))
    assert not [path for path in updates.inputFiles() if "raw_listings" in path]


def test_last_line_of_a_code_reprices_its_active_listings(spark):
    new_day = ("2024-01-02", "a.csv")
    lines = [
        ("2024-01-01", "z.csv", 9, "c1", 10.0, 1.0),
        (*new_day, 1, "c1", 30.0, 3.0),
        (*new_day, 2, "c2", None, None),
        (*new_day, 3, "c3", 70.0, None),
        (*new_day, 4, None, 80.0, 8.0),
        (*new_day, 5, "unknown", 90.0, 9.0),
    ]
    batch = cleaned_lines(spark, lines, "code_vivienda string, precio_pounds double, precio_metro_cuadrado double")
    stored = [(1, "c1", 5.0, None), (2, "c1", 5.0, None), (3, "c2", 5.0, None), (4, "c3", None, None), (5, "c1", 5.0, "2023-05-05"), (6, None, 5.0, None)]
    codes = cleaned_lines(spark, [("", "", i, code, unit) for i, code, unit, _ in stored]).withColumnRenamed("line_no", "id_vivienda")
    retired = spark.createDataFrame([(i, day) for i, _, _, day in stored], "id_vivienda long, day string")
    listings = codes.join(retired, "id_vivienda").selectExpr(
        "*", "cast(null as timestamp_ntz) fecha_creacion", "cast(null as timestamp_ntz) fecha_modificacion", "cast(day as timestamp_ntz) fecha_baja"
    )
    table, updates = M.reprice_listings(listings, batch)
    found = sorted(tuple(r) for r in updates.select("id_vivienda", "precio_pounds", "precio_metro_cuadrado").collect())
    assert found == [(1, 30.0, 3.0), (2, 30.0, 3.0), (3, None, None)]
    units = {r.id_vivienda: r.precio_metro_cuadrado for r in table.collect()}
    assert units == {1: 3.0, 2: 3.0, 3: None, 4: None, 5: 5.0, 6: 5.0}
