"""Profiling a table: missing values, distinct values, frequencies and numeric summaries.

Every profile is computed in a bounded number of passes with map-side partial
aggregation. Columns are handled together by unpivoting to (column, value) rows,
so a hot value is pre-aggregated on each task rather than sent to one reducer,
and no per-column value set is ever held by a single task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from domus.operators.quantiles import exact_quantiles


def _missing(df: DataFrame, c: str) -> Column:
    col = F.col(c)
    if isinstance(df.schema[c].dataType, (T.DoubleType, T.FloatType)):
        return col.isNull() | F.isnan(col)
    return col.isNull()


def _stack(df: DataFrame, cols: Sequence[str], value: str = "value", cast: str | None = "string") -> DataFrame:
    """(column_name, value) rows, one per input row and column."""
    ids = [c for c in df.columns if c not in cols]
    src = df.select(*ids, *[(F.col(c).cast(cast) if cast else F.col(c)).alias(c) for c in cols])
    return src.unpivot(ids, list(cols), "column_name", value)


def null_counts(df: DataFrame, cols: Sequence[str] | None = None) -> DataFrame:
    """Missing values per column (null, or NaN for doubles); empty text is not missing."""
    cols = list(cols or df.columns)
    one = df.agg(*[F.count_if(_missing(df, c)).alias(c) for c in cols])
    return one.unpivot([], cols, "column_name", "null_count")


def column_profile(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Per column: all rows, missing values and distinct non-null values (text compared exactly)."""
    per_value = (
        _stack(df, cols)
        .groupBy("column_name", "value")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    return per_value.groupBy("column_name").agg(
        F.sum("n").alias("rows"),
        F.coalesce(F.sum(F.when(F.col("value").isNull(), F.col("n"))), F.lit(0)).alias("null_count"),
        F.count("value").alias("distinct_count"),
    )


def distinct_values(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Each distinct value of each column as text, null included."""
    return _stack(df.select(*cols), cols).select("column_name", "value").distinct()


def value_counts(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Frequency of each non-null value per column, ranked by count then value.

    The rank window is partitioned by column, over the distinct values only.
    """
    counts = (
        _stack(df.select(*cols), cols)
        .filter(F.col("value").isNotNull())
        .groupBy("column_name", "value")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    w = Window.partitionBy("column_name").orderBy(F.desc("n"), F.asc("value"))
    return counts.withColumn("rank", F.row_number().over(w))


def joint_value_counts(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Frequency of each combination of the columns, rows with a missing value excluded."""
    return df.dropna(subset=list(cols)).groupBy(*cols).agg(F.count(F.lit(1)).alias("n"))


def _moments(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    long = _stack(df.select(*cols), cols, cast="double").filter(F.col("value").isNotNull())
    return long.groupBy("column_name").agg(
        F.count("value").alias("count"),
        F.avg("value").alias("mean"),
        F.stddev_samp("value").alias("std"),
        F.min("value").alias("min"),
        F.max("value").alias("max"),
    )


QUARTILES = (0.25, 0.5, 0.75)


def numeric_summary(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Count, mean, sample deviation, min, interpolated quartiles and max per column.

    Quartile ``p`` is the value at 0-based position ``p·(count−1)`` in ascending
    order, interpolated between neighbours. Equal values are counted first, and only the
    value ranges that hold a quartile are put in order (:func:`exact_quantiles`).
    """
    long = _stack(df.select(*cols), cols, cast="double")
    quartiles = exact_quantiles(long, ["column_name"], "value", dict(zip(("q25", "q50", "q75"), QUARTILES)))
    return _moments(df, cols).join(quartiles, "column_name", "left").select(
        "column_name", "count", "mean", "std", "min", "q25", "q50", "q75", "max"
    )


def numeric_summary_approx(df: DataFrame, cols: Sequence[str], accuracy: int = 10000) -> DataFrame:
    """As :func:`numeric_summary`, with quartiles from ``percentile_approx`` (rank error ≤ 1/accuracy)."""
    long = _stack(df.select(*cols), cols, cast="double").filter(F.col("value").isNotNull())
    approx = long.groupBy("column_name").agg(
        F.percentile_approx("value", list(QUARTILES), accuracy).alias("_q"),
        F.count("value").alias("count"),
        F.avg("value").alias("mean"),
        F.stddev_samp("value").alias("std"),
        F.min("value").alias("min"),
        F.max("value").alias("max"),
    )
    return approx.select(
        "column_name",
        "count",
        "mean",
        "std",
        "min",
        F.col("_q")[0].alias("q25"),
        F.col("_q")[1].alias("q50"),
        F.col("_q")[2].alias("q75"),
        "max",
    )


def distinct_counts_approx(df: DataFrame, cols: Sequence[str] | None = None, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct non-null values per column (HyperLogLog++, relative error ``rsd``)."""
    cols = list(cols or df.columns)
    one = df.agg(*[F.approx_count_distinct(c, rsd).alias(c) for c in cols])
    return one.unpivot([], cols, "column_name", "approx_distinct")


def group_price_summary(df: DataFrame, key: str) -> DataFrame:
    """Rows, mean price, mean unit price, minimum and maximum price per group."""
    return df.groupBy(key).agg(
        F.count(F.lit(1)).alias("n"),
        F.avg("precio_pounds").alias("avg_price"),
        F.avg("precio_metro_cuadrado").alias("avg_unit_price"),
        F.min("precio_pounds").alias("min_price"),
        F.max("precio_pounds").alias("max_price"),
    )
