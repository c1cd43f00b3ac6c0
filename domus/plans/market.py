"""The housing market: monthly reports and price estimates."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from domus.operators import market as MK
from domus.operators.estimates import estimate_prices
from domus.plans.common import history, listings

FIRST_MONTH, LAST_MONTH = "2023-01", "2025-01"


def monthly_market_report(spark: SparkSession, base: str) -> DataFrame:
    """Per month and neighbourhood: listings on the market at month's end, their median price then, and those added and retired."""
    return MK.market_report(listings(spark, base), history(spark, base), FIRST_MONTH, LAST_MONTH)


MONTHLY_MARKET_REPORT_SQL = rf"""
WITH m AS (
  SELECT strftime(t, '%Y-%m') AS month, t AS start, t + INTERVAL 1 MONTH AS stop
  FROM generate_series(TIMESTAMP '{FIRST_MONTH}-01', TIMESTAMP '{LAST_MONTH}-01', INTERVAL 1 MONTH) g(t)
), v AS (
  SELECT id_vivienda, lower(trim(vecindario, E' \t\n\x0b\f\r')) AS vecindario, fecha_creacion AS created, fecha_baja AS retired
  FROM viviendas
), p AS (
  SELECT m.month, h.id_vivienda, h.precio_pounds
  FROM m JOIN historico_precios h ON h.fecha_creacion < m.stop
  QUALIFY row_number() OVER (PARTITION BY m.month, h.id_vivienda ORDER BY h.fecha_creacion DESC, h.id_precio) = 1
), r AS (
  SELECT m.month, v.vecindario, v.id_vivienda,
    coalesce(v.created < m.stop AND (v.retired IS NULL OR v.retired >= m.stop), false) AS listed,
    coalesce(v.created >= m.start AND v.created < m.stop, false) AS new,
    coalesce(v.retired >= m.start AND v.retired < m.stop, false) AS gone
  FROM m CROSS JOIN v
)
SELECT month, vecindario, count_if(listed) AS n_listed, count_if(new) AS n_new, count_if(gone) AS n_retired,
  median(precio_pounds) FILTER (WHERE listed) AS median_price
FROM r LEFT JOIN p USING (month, id_vivienda)
GROUP BY month, vecindario HAVING n_listed > 0 OR n_new > 0 OR n_retired > 0
"""


def estimate_listing_prices(spark: SparkSession, base: str) -> DataFrame:
    """Each active listing's price beside the one that its features and other listings' prices suggest."""
    return estimate_prices(listings(spark, base))
