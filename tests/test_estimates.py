"""Price estimates: independent of the listing's own price, always there, and better than the median price."""

from __future__ import annotations

import math
import os

import pytest
from pyspark.sql import functions as F

from domus import schemas as S
from domus.operators.estimates import estimate_prices
from domus.plans import jobs
from domus.plans.common import listings
from domus.session import new_run_dir
from tests.test_market import table_of


def _estimates(table, **options):
    return {r.id_vivienda: r.estimated_price for r in estimate_prices(table, **options).collect()}


def test_own_prices_have_no_influence(spark):
    table = listings(spark, os.path.join(os.environ["TEST_DATA_DIR"], "odd"))
    before, someone = _estimates(table), F.col("id_vivienda") == 8
    for price in (F.lit(1e300), F.lit(0.01), F.lit(None).cast("double"), F.lit(-5.0)):
        changed = {c: F.when(someone, price).otherwise(F.col(c)) for c in ("precio_pounds", "precio_metro_cuadrado")}
        after = _estimates(table.withColumns(changed))
        assert after[8] == before[8] and sum(after[i] != before[i] for i in before) > len(before) / 2
    assert len(before) == table.filter("fecha_baja is null").count()
    assert all(0 < e < math.inf for e in before.values())


def test_errors_are_below_those_of_the_median_price(spark):
    paths = jobs.estimate_prices_job(spark, os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01"), new_run_dir(spark, "test-estimates"))
    errors = spark.read.parquet(paths["price_estimate_errors"]).first()
    assert errors.n_priced >= 2000 and errors.mean_error < 0.98 * errors.median_price_error


@pytest.mark.parametrize("parts", [1, 5])
def test_few_prices(spark, parts):
    # Made up for the test: no listing, none with a price, one with a price, and two with extreme features.
    odd = {"tamano": -(2**31), "n_banos": 2**31 - 1, "ano_construccion": -(2**31), "tipo_vistas": "once"}
    table = lambda *rows: table_of(spark, S.LISTINGS_SCHEMA, [{"id_vivienda": i + 1, **row} for i, row in enumerate(rows)])
    assert _estimates(table(), parts=parts) == {}
    assert _estimates(table({}, {"precio_pounds": 0.0}), parts=parts) == {1: None, 2: None}
    one = _estimates(table({"precio_pounds": 300.0}, {}, odd), parts=parts)
    assert one[1] is None and one[2] == pytest.approx(300, rel=1e-3) and 0 < one[3] < math.inf
    two = _estimates(table({"precio_pounds": 300.0}, {"precio_pounds": 500.0, **odd}, {}), parts=parts)
    assert two[1] == pytest.approx(500, rel=1e-2) and two[2] == pytest.approx(300, rel=1e-2) and 300 <= round(two[3]) <= 500
