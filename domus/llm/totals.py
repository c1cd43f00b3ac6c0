"""Summing large arrays that every task holds one of, and joining linked ids into classes."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from domus.operators.keys import stage

_BLOCK = 8192
# Tasks whose arrays are added up together before all are.
_TASKS_TOGETHER = 200


def sum_over_tasks(df: DataFrame, size: int, accumulate: Callable[[Iterator[pa.RecordBatch], np.ndarray], None]) -> np.ndarray:
    """The sum of the float arrays of ``size`` numbers that ``accumulate`` fills from each task's batches.

    Arrays travel in blocks and are added in two steps, so no task gets more than a
    few hundred blocks at a time; the driver receives one array.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(size)
        accumulate(batches, total)
        blocks = [(at // _BLOCK, total[at : at + _BLOCK]) for at in range(0, size, _BLOCK)]
        blocks = [(i, b.astype(np.float32).tobytes()) for i, b in blocks if b.any()]
        team = TaskContext.get().partitionId() // _TASKS_TOGETHER
        if blocks:
            number, data = zip(*blocks)
            yield pa.RecordBatch.from_arrays(
                [pa.array(number, pa.int32()), pa.array([team] * len(blocks), pa.int32()), pa.array(data, pa.binary())],
                names=["block", "team", "data"],
            )

    def add(group: pd.DataFrame) -> pd.DataFrame:
        data = np.sum([np.frombuffer(x, np.float32) for x in group["data"]], axis=0, dtype=np.float64)
        return group[["block", "team"]].head(1).assign(data=data.astype(np.float32).tobytes())

    schema = "block int, team int, data binary"
    sums = df.mapInArrow(run, schema).groupBy("block", "team").applyInPandas(add, schema)
    total = np.zeros(size)
    for block, _, data in sums.toLocalIterator():
        total[block * _BLOCK : block * _BLOCK + len(data) // 4] += np.frombuffer(data, np.float32)
    return total


def classes_of(links: DataFrame) -> DataFrame:
    """(id, class_id) for ids in ``links`` (a, b): the smallest id that each is linked to, directly or not.

    Alternates two steps until nothing changes: every id hands its smallest
    neighbour to its larger ones, then to its smaller ones. The number of steps
    grows with the logarithm of the longest chain; each is written to the shared
    work folder, and smallest neighbours are aggregated before they are joined, so an
    id with very many links is no single task's burden.
    """
    links = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).filter("a != b").distinct()
    links, before = stage(links, "links"), None
    while True:
        both = links.union(links.select("b", "a"))
        least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        links = both.join(least, "a").filter("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        least = links.groupBy("a").agg(F.min("b").alias("m"))
        down = links.join(least, "a").filter("b != m").select(F.col("b").alias("a"), F.col("m").alias("b"))
        links = stage(down.union(least).distinct(), "links")
        now = links.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("a", "b"))).first()
        if now == before:
            break
        before = now
    roots = links.select("b").distinct()
    return links.union(roots.select("b", "b")).toDF("id", "class_id")
