"""Surrogate keys: consecutive ids by a sort key, and the next free id of a table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from domus.functions import uuid_from_key
from domus.session import new_run_dir

# Bits of monotonically_increasing_id() that hold the row's position in its partition.
_LOCAL_BITS = 33


def _order_cols(order: Sequence[str | Column]) -> list[Column]:
    return [F.col(c).asc_nulls_first() if isinstance(c, str) else c for c in order]


def assign_ids(
    df: DataFrame,
    order: Sequence[str | Column],
    id_col: str = "row_id",
    start: int | Column = 1,
    num_partitions: int | None = None,
    keep_range: bool = False,
) -> DataFrame:
    """Give rows consecutive ids ``start, start+1, …`` following ``order``.

    ``order`` must be a total order (end it with a unique column); plain names sort
    ascending with nulls first. The ids do not depend on how ``df`` is partitioned.

    The plan avoids a single-partition window: rows are range-partitioned by the
    sort key (the sampled bounds split even a hot leading key, thanks to the unique
    tie-breaker) and sorted within each range. Each row's range and position in it
    (``spark_partition_id`` and ``monotonically_increasing_id``) are computed once
    and written with the rows as a Parquet table in a new folder under the shared
    checkpoint root. Both the per-range counts and the positions are read from
    that one copy: a recomputed range shuffle may sample other bounds, so nothing
    downstream may depend on recomputing it. The write also cuts the lineage. The
    per-range counts, summed over the few ranges, give each range's offset.

    The range partitioner samples its input in a separate pass, so an expensive
    input is best staged (written) by the caller first, see :func:`stage`.
    """
    spark = df.sparkSession
    n = num_partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    keys = _order_cols(order)
    staged = (
        df.repartitionByRange(n, *keys)
        .sortWithinPartitions(*keys)
        .withColumn("_range", F.spark_partition_id().cast("bigint"))
        .withColumn("_local", F.monotonically_increasing_id().bitwiseAND(F.lit((1 << _LOCAL_BITS) - 1)))
    )
    folder = new_run_dir(spark, "ranked")
    staged.write.parquet(folder)
    ranged = spark.read.schema(staged.schema).parquet(folder)
    counts = ranged.groupBy("_range").agg(F.count(F.lit(1)).alias("_n"))
    # One row per range: the window runs over a table as small as the partition count.
    before = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(
        "_range", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset")
    )
    start_col = start if isinstance(start, Column) else F.lit(start)
    return (
        ranged.join(F.broadcast(offsets), "_range")
        .withColumn(id_col, (start_col + F.col("_offset") + F.col("_local")).cast("bigint"))
        .drop("_local", "_offset", *([] if keep_range else ["_range"]))
    )


# Largest table of (range, group) starts that is broadcast back to the ranked rows.
BROADCAST_STARTS = 1_000_000


def rank_within_groups(
    df: DataFrame,
    group: str,
    order: Sequence[str | Column],
    id_col: str = "position",
) -> DataFrame:
    """1-based rank of each row within its group by ``order`` (a total order within the group).

    All rows get one global, range-partitioned position by (group, order), so a
    group holding a third of the rows is still spread over many tasks. A group's
    first position is the minimum over the (range, group) minima, a table no
    larger than the number of groups plus ranges; it is joined back on
    (range, group), broadcast when its counted size is small and sort-merged
    otherwise, and each rank is the row's position minus its group's first.
    """
    numbered = assign_ids(
        stage(df), [F.col(group).asc(), *_order_cols(order)], id_col="_row", start=0, keep_range=True
    )
    per_range = numbered.groupBy("_range", group).agg(F.min("_row").alias("_pmin"))
    firsts = per_range.groupBy(group).agg(F.min("_pmin").alias("_first"))
    starts = per_range.join(firsts, group).select("_range", group, "_first")
    small = starts.count() <= BROADCAST_STARTS
    return (
        numbered.join(F.broadcast(starts) if small else starts, ["_range", group])
        .withColumn(id_col, (F.col("_row") - F.col("_first") + 1).cast("bigint"))
        .drop("_row", "_first", "_range")
    )


def stage(df: DataFrame, job: str = "staged") -> DataFrame:
    """Write ``df`` once as a Parquet table under the shared checkpoint root and read it back.

    Used before operators that read their input several times (sampling, then
    shuffling), so an expensive input is computed once; it also cuts the lineage.
    """
    folder = new_run_dir(df.sparkSession, job)
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


class WorkingCopies:
    """Staged tables that a job needs only for a while, and deletes once a later one is written.

    It deletes only folders that it made itself.
    """

    def __init__(self, spark: SparkSession):
        self.spark, self.folders = spark, {}

    def write(self, name: str, df: DataFrame) -> DataFrame:
        """Stage ``df`` as :func:`stage` does, under a name that hasn't been used yet."""
        self.folders[name] = new_run_dir(self.spark, name)
        df.write.parquet(self.folders[name])
        return self.spark.read.schema(df.schema).parquet(self.folders[name])

    def delete(self, name: str) -> None:
        path = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(self.folders.pop(name))
        path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)


def next_id(df: DataFrame, id_col: str) -> int:
    """One above the largest id of a table, retired rows included; 1 for an empty table.

    Only this scalar reaches the driver.
    """
    top = df.agg(F.max(id_col).alias("m")).first()["m"]
    return 1 if top is None else int(top) + 1


def assign_listing_codes(listings: DataFrame, key: str = "id_vivienda", salt: str = "") -> DataFrame:
    """A new repeatable UUID-shaped code per listing, a function of its id alone."""
    return listings.select(key, uuid_from_key(key, salt=salt).alias("new_code"))
