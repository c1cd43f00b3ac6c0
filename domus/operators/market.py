"""The housing market over time, from the listings' lifetimes and the price log."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from domus.operators.quantiles import exact_quantiles

_WHITE_SPACE = " \t\n\x0b\f\r"


def month_number(time: str | Column) -> Column:
    """Months since the year 0; null for a null time."""
    return F.year(time) * 12 + F.month(time) - 1


def month_text(number: str | Column) -> Column:
    """A month number as ``yyyy-MM``."""
    n = F.col(number) if isinstance(number, str) else number
    return F.format_string("%04d-%02d", F.floor(n / 12), n % 12 + 1)


def _number(month: str) -> int:
    year, month_of_year = map(int, month.split("-"))
    return year * 12 + month_of_year - 1


def market_report(listings: DataFrame, history: DataFrame, first: str, last: str) -> DataFrame:
    """Per month from ``first`` to ``last`` (``yyyy-MM``) and neighbourhood: supply, changes and median price.

    ``n_listed`` counts the listings created before the month's end and not retired before it, ``n_new`` and
    ``n_retired`` those created and retired in the month. ``median_price`` is the exact median of the listed
    ones' prices at the month's end, as logged; listings without a logged price are left out of it. Names of
    neighbourhoods are compared in lower case without surrounding white space; null is a group of its own. Months
    without any listing have no row.

    A listing counts +1 when it appears and -1 when it goes, so its row is read once, however long it stays.
    """
    start, end = _number(first), _number(last)
    hood = F.lower(F.btrim("vecindario", F.lit(_WHITE_SPACE))).alias("vecindario")
    lives = listings.select("id_vivienda", hood, month_number("fecha_creacion").alias("_created"), month_number("fecha_baja").alias("_retired"))
    lives = lives.withColumns({
        "_in": F.when(F.col("_created").isNotNull(), F.greatest("_created", F.lit(start))),
        "_out": F.coalesce(F.least("_retired", F.lit(end + 1)), F.lit(end + 1)),
    })
    listed = F.coalesce(F.col("_in") < F.col("_out"), F.lit(False))

    event = lambda month, when, **n: F.struct(
        F.when(when, F.col(month)).alias("month"), *[F.lit(n.get(c, 0)).alias(c) for c in ("step", "n_new", "n_retired")]
    )
    events = F.array(
        event("_in", listed, step=1), event("_out", listed, step=-1),
        event("_created", F.col("_created") >= start, n_new=1), event("_retired", F.col("_retired") >= start, n_retired=1),
    )
    changes = lives.select("vecindario", F.inline(events)).filter(F.col("month") <= end)
    changes = changes.groupBy("vecindario", "month").agg(*[F.sum(c).alias(c) for c in ("step", "n_new", "n_retired")])
    every = changes.select("vecindario").distinct().select("vecindario", F.explode(F.sequence(F.lit(start), F.lit(end))).alias("month"))
    months = changes.unionByName(every, allowMissingColumns=True).groupBy("vecindario", "month")
    months = months.agg(*[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in ("step", "n_new", "n_retired")])
    so_far = Window.partitionBy("vecindario").orderBy("month")  # one row a month
    counts = months.withColumn("n_listed", F.sum("step").over(so_far)).filter("n_listed > 0 or n_new > 0 or n_retired > 0")

    prices = _monthly_prices(history, start, end).join(lives.filter(listed), "id_vivienda")
    stay = F.sequence(F.greatest("_from", "_in"), F.least("_until", "_out") - 1)
    prices = prices.filter(F.greatest("_from", "_in") < F.least("_until", "_out")).select("vecindario", F.explode(stay).alias("month"), "precio_pounds")
    medians = exact_quantiles(prices, ["month", "vecindario"], "precio_pounds", {"median_price": 0.5})
    medians = medians.select(F.col("month").alias("_month"), F.col("vecindario").alias("_hood"), "median_price")
    same = (F.col("month") == F.col("_month")) & F.col("vecindario").eqNullSafe(F.col("_hood"))
    return counts.join(medians, same, "left").select(
        month_text("month").alias("month"), "vecindario", "n_listed", "n_new", "n_retired", "median_price"
    )


def _monthly_prices(history: DataFrame, start: int, end: int) -> DataFrame:
    """The price of each listing at the months' ends ``_from`` up to before ``_until``.

    A month's last logged price counts, of equal times that with the lowest ``id_precio``: later ones are
    back-dated copies. It holds until the listing's next month with a logged price.
    """
    newest = F.struct("fecha_creacion", -F.col("id_precio"))
    logged = history.filter(F.col("fecha_creacion").isNotNull())
    logged = logged.withColumn("_from", F.greatest(month_number("fecha_creacion"), F.lit(start))).filter(F.col("_from") <= end)
    last = logged.groupBy("id_vivienda", "_from").agg(F.max_by(F.struct("precio_pounds"), newest).alias("_price"))
    following = F.lead("_from").over(Window.partitionBy("id_vivienda").orderBy("_from"))  # at most one row a month
    return last.select("id_vivienda", "_from", F.coalesce(following, F.lit(end + 1)).alias("_until"), "_price.precio_pounds")
