"""Estimating a listing's price from its features and other listings' prices.

A ridge regression on the logarithm of the price needs only sums over the listings: of each
feature times each other one and times the price. Listings are dealt to a few parts by
their id and the sums are kept apart, so every part is estimated from the sums of the others, and a
price never reaches its own listing's estimate. All sums are of whole numbers, so they don't
depend on the order in which Spark adds them up.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from domus import schemas as S
from domus.functions import active
from domus.operators.keys import stage

PARTS = 5
TEXTS = S.CATEGORY_COLUMNS
FLAGS = ["hay_jardin", "hay_garaje"]
NUMBERS = ["n_dormitorios", "n_banos", "n_plantas", "tamano"]
# Values of a text column that get an effect of their own: the most frequent, with this many listings at least.
# All others count as average. This bounds what the driver solves, whatever the number of listings.
MOST_LEVELS, LEAST_LISTINGS = 100, 20
# Whole units in which logarithms are summed.
_NUMBER_SCALE, _PRICE_SCALE = 16, 10_000
# Strengths of the penalty to choose from, in listings of an average size of effect.
_PENALTIES = [3.0, 10.0, 30.0, 100.0, 300.0, 1000.0]
_WHITE_SPACE = " \t\n\x0b\f\r"


def _log(c: Column) -> Column:
    """The logarithm of a count, in whole units and with its sign, so that no value is extreme."""
    size = F.log1p(F.abs(c.cast("double"))) * _NUMBER_SCALE
    return F.round(F.when(c < 0, -size).otherwise(size)).cast("bigint")


@dataclass
class _Levels:
    """Positions of the features: the constant, two for each number and flag (missing, value), then each text value's."""

    numbers: dict[str, int]
    texts: dict[str, list[str]]
    size: int


def _number_features() -> dict[str, Column]:
    age = F.try_subtract(F.lit(S.REFERENCE_YEAR), F.col("ano_construccion"))
    found = {c: _log(F.col(c)) for c in NUMBERS} | {"age": _log(age)}
    return found | {c: F.col(c).cast("bigint") for c in FLAGS}


def _find_levels(listings: DataFrame) -> _Levels:
    values = listings.select(*[F.lower(F.btrim(c, F.lit(_WHITE_SPACE))).alias(c) for c in TEXTS])
    counts = values.unpivot([], TEXTS, "column", "value").dropna().groupBy("column", "value").count()
    frequent = counts.filter(F.col("count") >= LEAST_LISTINGS)
    tops = frequent.groupBy("column").agg(F.slice(F.sort_array(F.collect_list(F.struct(-F.col("count"), "value"))), 1, MOST_LEVELS).alias("top"))
    texts = {r.column: [level.value for level in r.top] for r in tops.orderBy("column").collect()}
    numbers = {c: 1 + 2 * i for i, c in enumerate(_number_features())}
    return _Levels(numbers, texts, 1 + 2 * len(numbers) + sum(map(len, texts.values())))


def _with_features(listings: DataFrame, levels: _Levels) -> DataFrame:
    """``features``: the (position, value) pairs of a listing that aren't 0, positions ascending."""
    pair = lambda at, value: F.struct(at.cast("int").alias("at"), value.cast("bigint").alias("value"))
    features = [pair(F.lit(0), F.lit(1))]
    for name, value in _number_features().items():
        at = levels.numbers[name]
        features.append(F.when(value.isNull(), pair(F.lit(at), F.lit(1))).otherwise(pair(F.lit(at + 1), value)))
    at = 1 + 2 * len(levels.numbers)
    for column, values in levels.texts.items():
        place = F.array_position(F.lit(values), F.lower(F.btrim(column, F.lit(_WHITE_SPACE))))
        features.append(F.when(place > 0, pair(place + (at - 1), F.lit(1))))
        at += len(values)
    return listings.select("id_vivienda", "precio_pounds", F.array_compact(F.array(*features)).alias("features"))


def _solve(sums: np.ndarray, products: np.ndarray, penalty: float) -> np.ndarray:
    """Coefficients for the sums of feature pairs and of features times prices."""
    n = max(sums[0, 0], 1)
    spread = np.maximum(np.diag(sums) / n - (sums[0] / n) ** 2, 0)
    numeric = np.arange(len(sums)) < 1 + 2 * (len(NUMBERS) + 1 + len(FLAGS))
    # the second term keeps what few listings have in common in the constant
    weight = np.where(numeric, spread, 1) * penalty + np.diag(sums) / n + 1e-6
    weight[0] = 1e-6  # the constant is free
    return np.linalg.solve(sums + np.diag(weight), products)


def _choose_and_solve(sums: np.ndarray, products: np.ndarray, squares: np.ndarray, parts: list[int]) -> np.ndarray:
    """Coefficients from ``parts``, with the penalty that predicts each of them best from the others."""

    def error(penalty: float) -> float:
        total = 0.0
        for left_out in parts:
            rest = [p for p in parts if p != left_out]
            beta = _solve(sums[rest].sum(0), products[rest].sum(0), penalty)
            total += squares[left_out] - 2 * beta @ products[left_out] + beta @ sums[left_out] @ beta
        return total

    return _solve(sums[parts].sum(0), products[parts].sum(0), min(_PENALTIES, key=error))


def estimate_prices(listings: DataFrame, parts: int = PARTS) -> DataFrame:
    """Per active listing: ``id_vivienda``, ``precio_pounds`` as stored and ``estimated_price``.

    Learned from the active listings with a price above 0. Every estimate is above 0 and finite, whatever is
    missing or rare; it is null only if no other active listing has a price. Of all listings only sums reach the
    driver, their number bounded by :data:`MOST_LEVELS`.
    """
    live = listings.filter(active())
    levels = _find_levels(live)
    rows = _with_features(live, levels).withColumn("part", F.pmod(F.xxhash64("id_vivienda"), F.lit(parts)).cast("int"))
    rows = stage(rows, "price-features")
    price = F.col("precio_pounds")
    priced = rows.filter((price > 0) & (price < float("inf"))).withColumn("y", F.round(F.log("precio_pounds") * _PRICE_SCALE).cast("bigint"))

    # each pair of a listing's features once, a feature with itself included
    each = priced.select("part", "y", "features", F.inline("features"))
    each = each.select("part", "y", F.col("at").alias("a"), F.col("value").alias("x"), F.inline("features")).filter("a <= at")
    of_own = lambda c: F.sum(F.when(F.col("a") == F.col("at"), c))
    pairs = each.groupBy("part", "a", "at").agg(F.sum(F.col("x") * F.col("value")).alias("xx"), of_own(F.col("x") * F.col("y")).alias("xy"))
    found: pd.DataFrame = pairs.toPandas()
    sums, products, squares = np.zeros((parts, levels.size, levels.size)), np.zeros((parts, levels.size)), np.zeros(parts)
    part, a, b = (found[c].to_numpy(np.int64) for c in ("part", "a", "at"))
    sums[part, a, b] = sums[part, b, a] = found["xx"].to_numpy(float)
    own = a == b
    products[part[own], a[own]] = found["xy"].to_numpy(float)[own] / _PRICE_SCALE
    for p, square in priced.groupBy("part").agg(F.sum((F.col("y") * F.col("y")).cast("decimal(38,0)"))).collect():
        squares[p] = float(square) / _PRICE_SCALE**2

    filled = [p for p in range(parts) if sums[p, 0, 0]]
    betas = np.zeros((parts, levels.size))
    for p in range(parts):
        others = [q for q in filled if q != p]
        if others:
            betas[p] = _choose_and_solve(sums, products, squares, others)
    # with all prices in one part, its listings take the price of another one
    spare = priced.orderBy("id_vivienda").select("id_vivienda", "precio_pounds").limit(2).collect() if len(filled) == 1 else []

    beta = F.element_at(F.lit([b.tolist() for b in betas]), F.col("part") + 1)
    terms = F.transform("features", lambda f: f["value"] * F.element_at(F.col("beta"), f["at"] + 1))
    log_price = F.aggregate(terms, F.lit(0.0), lambda total, term: total + term)
    learned = F.exp(F.greatest(F.lit(-700.0), F.least(F.lit(700.0), log_price)))
    trained = F.lit([any(q != p for q in filled) for p in range(parts)])
    other = F.lit(None).cast("double")
    for row in reversed(spare):
        other = F.when(F.col("id_vivienda") != row.id_vivienda, F.lit(row.precio_pounds)).otherwise(other)
    estimate = F.when(F.element_at(trained, F.col("part") + 1), learned).otherwise(other)
    return rows.withColumn("beta", beta).select("id_vivienda", "precio_pounds", estimate.alias("estimated_price"))


def estimate_errors(estimates: DataFrame) -> DataFrame:
    """One row: how many listings have a price, the mean error of their estimates, and that of their median price.

    An error is the distance between the logarithms of the two prices.
    """
    priced = estimates.filter((F.col("precio_pounds") > 0) & F.col("estimated_price").isNotNull())
    # an approximate median's error is hardly above the least possible one
    median = priced.agg(F.percentile_approx("precio_pounds", F.lit(0.5), F.lit(10_000))).first()[0]
    error = lambda guess: F.avg(F.abs(F.log(guess) - F.log("precio_pounds")))
    return priced.agg(
        F.count(F.lit(1)).alias("n_priced"),
        error(F.col("estimated_price")).alias("mean_error"),
        error(F.lit(median).cast("double")).alias("median_price_error"),
    )
