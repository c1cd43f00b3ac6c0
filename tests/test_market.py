"""Market reports against SQL, and exact quantiles of skewed groups against numpy."""

from __future__ import annotations

import os
from datetime import datetime

import numpy as np
import pytest

from domus import schemas as S
from domus.operators.market import market_report
from domus.operators.quantiles import exact_quantiles
from domus.plans import market
from tests.conftest import assert_same_rows


def table_of(spark, schema, rows):
    """A table with the given values; all others are null."""
    return spark.createDataFrame([[row.get(f.name) for f in schema.fields] for row in rows], schema)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_monthly_report_matches_sql(spark, folder):
    base = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    assert_same_rows(market.monthly_market_report(spark, base), market.MONTHLY_MARKET_REPORT_SQL, base)


def test_report_of_odd_lives(spark):
    # Made up for the test: retired before it was created, created before the report begins, never created, and one with a later price.
    day = datetime.fromisoformat
    listings = table_of(spark, S.LISTINGS_SCHEMA, [
        {"id_vivienda": 1, "vecindario": " Soho", "fecha_creacion": day("2024-03-05"), "fecha_baja": day("2024-01-05")},
        {"id_vivienda": 2, "vecindario": "soho ", "fecha_creacion": day("2020-03-05"), "fecha_baja": day("2024-03-01")},
        {"id_vivienda": 3, "vecindario": "soho"},
        {"id_vivienda": 4, "fecha_creacion": day("2024-02-29 23:59:59")},
    ])
    history = table_of(spark, S.HISTORY_SCHEMA, [
        {"id_precio": 1, "id_vivienda": 2, "precio_pounds": 10.0, "fecha_creacion": day("2019-01-01")},
        {"id_precio": 3, "id_vivienda": 4, "precio_pounds": 7.0, "fecha_creacion": day("2024-02-29")},
        {"id_precio": 2, "id_vivienda": 4, "precio_pounds": 5.0, "fecha_creacion": day("2024-02-29")},
        {"id_precio": 4, "id_vivienda": 4, "fecha_creacion": day("2024-04-01")},
    ])
    rows = sorted(map(tuple, market_report(listings, history, "2024-01", "2024-04").collect()), key=str)
    assert rows == sorted([
        ("2024-01", "soho", 1, 0, 1, 10.0), ("2024-02", "soho", 1, 0, 0, 10.0), ("2024-03", "soho", 0, 1, 1, None),
        ("2024-02", None, 1, 1, 0, 5.0), ("2024-03", None, 1, 0, 0, 5.0), ("2024-04", None, 1, 0, 0, None)], key=str)
    assert market_report(listings.limit(0), history, "2024-01", "2024-04").isEmpty()


def test_quantiles_of_a_group_with_most_rows(spark):
    rng = np.random.default_rng(5)
    values = {"hot": rng.normal(size=20_000).round(2), None: np.array([3.0]), "two": np.array([1.0, 2.0]), "same": np.full(500, 7.0)}
    rows = [(g, float(v)) for g, group in values.items() for v in group] + [("none", None), ("two", None)]
    wanted = {"low": 0.0, "q25": 0.25, "q50": 0.5, "q99": 0.99, "high": 1.0}
    found = exact_quantiles(spark.createDataFrame(rows, "g string, v double"), ["g"], "v", wanted).collect()
    assert {r.g for r in found} == set(values)
    for r in found:
        assert np.allclose([r[name] for name in wanted], np.quantile(values[r.g], list(wanted.values())), rtol=1e-12)
