"""Exact quantiles of very large groups, without one task that holds a group.

Equal values of a group are counted first. The counts are then cut into ranges of about equal
size, whatever the groups' sizes. The totals of a group's ranges tell in which of them a
quantile lies, and only those are put in order.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from domus.operators.joins import join_small
from domus.operators.keys import stage


def exact_quantiles(df: DataFrame, groups: Sequence[str], value: str, quantiles: dict[str, float]) -> DataFrame:
    """One row per group with the named quantiles (0 to 1) of ``value``, interpolated between neighbours.

    Null values don't count, and a group without others has no row. Nulls in ``groups`` are groups of their own.
    """
    counts = df.filter(F.col(value).isNotNull()).groupBy(*groups, value).agg(F.count(F.lit(1)).alias("_n"))
    # written twice: the ranges are sampled from one pass over the counts and must not be drawn again
    ordered = stage(counts, "value-counts").repartitionByRange(*groups, value)
    counts = stage(ordered.withColumn("_range", F.spark_partition_id()), "value-ranges")

    own = [f"_{g}" for g in groups]
    ranges = counts.groupBy(*groups, "_range").agg(F.sum("_n").alias("_size")).toDF(*own, "_part", "_size")
    of_group = Window.partitionBy(*own)
    before = F.sum("_size").over(of_group.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1))
    ranges = ranges.withColumns({"_before": F.coalesce(before, F.lit(0)), "_total": F.sum("_size").over(of_group)})
    place = {name: (F.col("_total") - 1) * F.lit(float(q)) for name, q in quantiles.items()}
    ends = {name: (F.floor(p), F.ceil(p)) for name, p in place.items()}
    within = lambda at, start, size: (at >= start) & (at < start + size)
    any_within = lambda start, size: reduce(Column.__or__, [within(at, start, size) for pair in ends.values() for at in pair])
    wanted = ranges.filter(any_within(F.col("_before"), F.col("_size")))

    same = reduce(Column.__and__, [F.col(g).eqNullSafe(F.col(o)) for g, o in zip(groups, own)], F.col("_range") == F.col("_part"))
    so_far = Window.partitionBy(*own, "_part").orderBy(value).rowsBetween(Window.unboundedPreceding, 0)
    start = F.col("_before") + F.sum("_n").over(so_far) - F.col("_n")
    rows = join_small(counts, wanted, same).withColumn("_start", start)
    at = lambda position: F.max(F.when(within(position, F.col("_start"), F.col("_n")), F.col(value)))
    found = rows.groupBy(*own).agg(
        F.first("_total").alias("_total"), *[at(e).alias(f"_{side}_{name}") for name, pair in ends.items() for side, e in zip(("low", "high"), pair)]
    )

    def interpolated(name: str) -> Column:
        low, high, weight = F.col(f"_low_{name}"), F.col(f"_high_{name}"), place[name] - ends[name][0]
        return F.when(low == high, low).otherwise(low * (1 - weight) + high * weight).cast("double")

    return found.select(*[F.col(o).alias(g) for g, o in zip(groups, own)], *[interpolated(name).alias(name) for name in quantiles])
