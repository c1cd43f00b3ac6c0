"""Exact ranks of very many rows by parallel sorting with regular samples.

Every task sorts its own rows and hands out every so-many-th of them. Splitters taken
at regular steps from all these samples cut each sorted run into segments of about the
same number of rows. Equal segments of all runs meet in one task and are merged
there; the numbers of rows in the segments before give each row its rank.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from domus.llm.batches import append_columns

# Samples for each splitter: more of them make the segments more even.
_SAMPLES = 32
# Bits of monotonically_increasing_id() that hold the row's position in its partition.
_LOCAL_BITS = 33


def rank_highest(rows: DataFrame, most: int, segment_rows: int = 1_000_000) -> DataFrame:
    """``rows`` with ``rank`` 1, 2, 3, … for the ``most`` highest by ``score``; the others' rank is null.

    Of equal scores the smaller ``key`` comes first, of equal keys the smaller ``tie``. All three are
    long columns without nulls; ``rows`` must be a written table, since it is read several
    times, and ``tie`` should differ between rows, so that no value is too frequent to be
    split. Only segments that reach the first ``most`` ranks are exchanged.
    """
    spark, total = rows.sparkSession, rows.count()
    segments = max(int(spark.conf.get("spark.sql.shuffle.partitions")), -(-total // segment_rows))
    step = max(1, total // (segments * _SAMPLES))
    order = [F.desc("score"), F.asc("key"), F.asc("tie")]

    runs = rows.select("score", "key", "tie").sortWithinPartitions(*order)
    position = F.monotonically_increasing_id().bitwiseAND(F.lit((1 << _LOCAL_BITS) - 1))
    samples = runs.withColumn("_at", position).filter(F.col("_at") % step == step // 2).drop("_at").toPandas()
    samples = samples.sort_values(["score", "key", "tie"], ascending=[False, True, True])
    splitters = spark.sparkContext.broadcast([samples[c].to_numpy(np.int64)[_SAMPLES::_SAMPLES] for c in samples.columns])

    def start():
        score, key, tie = splitters.value

        def compute(batch: pa.RecordBatch) -> list:
            # sorted together with the splitters, a row's segment is the number of splitters before it
            own = [batch.column(c).to_numpy() for c in ("score", "key", "tie")]
            order = np.lexsort((np.append(tie, own[2]), np.append(key, own[1]), -np.append(score, own[0])))
            before = np.empty(len(order), np.int32)
            before[order] = np.cumsum(order < len(score))
            return [before[len(score) :]]

        return compute

    cut = append_columns(rows, "segment int", start)
    sizes = [(r.segment, r["count"]) for r in cut.groupBy("segment").count().orderBy("segment").collect()]
    offsets, so_far = [], 0
    for segment, size in sizes:
        offsets.append((segment, so_far))
        so_far += size
    reached = [(segment, offset) for segment, offset in offsets if offset < most]
    starts = spark.createDataFrame(reached, "segment int, offset bigint")
    last = reached[-1][0] if reached else -1

    within = Window.partitionBy("segment").orderBy(*order)
    first = cut.filter(F.col("segment") <= last).join(F.broadcast(starts), "segment")
    rank = F.col("offset") + F.row_number().over(within)
    first = first.withColumn("rank", F.when(rank <= most, rank)).drop("segment", "offset")
    others = cut.filter(F.col("segment") > last).drop("segment")
    return first.unionByName(others, allowMissingColumns=True)
