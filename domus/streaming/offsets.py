"""What a feed job has already taken, as merged ranges of message offsets.

A feed numbers the messages of each partition without gaps, or nearly so. However many have
been taken, they are then a few ranges, and a micro-batch needs no look at what earlier ones
stored. Each batch writes the ranges up to and including its own, with the last id given out,
to its own folder; the next batch reads only that.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from domus.operators.messages import MESSAGE_KEY

# ``last_id`` stands in a row of its own, without a range.
TAKEN_SCHEMA = "msg_partition int, first bigint, last bigint, last_id bigint"

# Offsets of one partition that are put in order, or looked up, together.
BLOCK = 1 << 16


def _block(offset: str):
    return F.floor(F.col(offset) / BLOCK)


def offset_ranges(messages: DataFrame) -> DataFrame:
    """(msg_partition, first, last): the offsets of ``messages`` as ranges without gaps, cut at block borders.

    Repeated messages count once; those without a partition or an offset are left out.
    """
    keys = messages.select(*MESSAGE_KEY).dropna().distinct().withColumn("_block", _block("msg_offset"))
    place = F.row_number().over(Window.partitionBy("msg_partition", "_block").orderBy("msg_offset"))
    runs = keys.withColumn("_run", F.col("msg_offset") - place).groupBy("msg_partition", "_block", "_run")
    return runs.agg(F.min("msg_offset").alias("first"), F.max("msg_offset").alias("last")).drop("_block", "_run")


def merge_ranges(ranges: DataFrame) -> DataFrame:
    """``ranges`` with those that overlap or touch made one."""
    in_order = Window.partitionBy("msg_partition").orderBy("first", "last")
    reached = F.max("last").over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    opens = ranges.withColumn("_opens", F.coalesce(F.col("first") > reached + 1, F.lit(True)).cast("int"))
    groups = opens.withColumn("_range", F.sum("_opens").over(in_order)).groupBy("msg_partition", "_range")
    return groups.agg(F.min("first").alias("first"), F.max("last").alias("last")).drop("_range")


def outside_ranges(messages: DataFrame, ranges: DataFrame) -> DataFrame:
    """The ``messages`` whose offset lies in none of ``ranges``.

    Ranges are first cut to the offsets that the messages of their partition span, so
    what was taken long ago costs nothing unless old messages come again.
    """
    spans = messages.groupBy(F.col("msg_partition").alias("_partition")).agg(F.min("msg_offset").alias("_low"), F.max("msg_offset").alias("_high"))
    near = ranges.join(spans, (F.col("msg_partition") == F.col("_partition")) & (F.col("last") >= F.col("_low")) & (F.col("first") <= F.col("_high")))
    near = near.select("_partition", F.greatest("first", "_low").alias("_first"), F.least("last", "_high").alias("_last"))
    near = near.withColumn("_block", F.explode(F.sequence(_block("_first"), _block("_last"))))
    inside = (
        (F.col("msg_partition") == F.col("_partition"))
        & (_block("msg_offset") == F.col("_block"))
        & F.col("msg_offset").between(F.col("_first"), F.col("_last"))
    )
    return messages.join(near, inside, "left_anti")


def write_taken(taken: DataFrame, batch: DataFrame, last_id: int | None, folder: str) -> None:
    """Store what is taken after ``batch``: the ranges of ``taken`` (before it) and its own."""
    before = taken.filter("first IS NOT NULL").select("msg_partition", "first", "last")
    ranges = merge_ranges(before.union(offset_ranges(batch))).withColumn("last_id", F.lit(None).cast("bigint"))
    ids = taken.sparkSession.createDataFrame([(None, None, None, last_id)], TAKEN_SCHEMA)
    ranges.union(ids).write.mode("overwrite").parquet(folder)


def nothing_taken(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame([], TAKEN_SCHEMA)
