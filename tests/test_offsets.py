"""Offset ranges of taken messages, against sets of offsets, and feed batches that build on them."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from domus.session import new_run_dir
from domus.streaming import feeds, offsets

KEYS = "msg_partition int, msg_offset bigint"


def test_ranges_hold_exactly_the_offsets_taken(spark, monkeypatch):
    monkeypatch.setattr(offsets, "BLOCK", 16)
    rng = random.Random(5)
    old = {(p, o) for p in (0, 1) for o in rng.sample(range(120), 70)} | {(2, o) for o in range(40)}
    newer = {(p, rng.randrange(200)) for p in (0, 1, 2, 3) for _ in range(60)}
    frame = lambda keys: spark.createDataFrame([*keys, *list(keys)[:5], (None, 3), (1, None)], KEYS)
    ranges = offsets.merge_ranges(offsets.offset_ranges(frame(old)))
    rows = ranges.collect()
    assert {(p, o) for p, first, last in rows for o in range(first, last + 1)} == old
    assert len(rows) == len([k for k in old if (k[0], k[1] - 1) not in old])
    fresh = offsets.outside_ranges(frame(newer).dropna().distinct(), ranges)
    assert {tuple(r) for r in fresh.collect()} == newer - old


def test_a_batch_reads_only_what_the_last_one_left(spark, sf_dir):
    run = new_run_dir(spark, "test-offsets")
    messages = spark.read.parquet(f"{sf_dir}/listing_messages.parquet")
    parts = [messages.filter(F.col("msg_offset") % 2 == i) for i in (0, 1)]
    step = feeds.listing_batch_writer(f"{run}/out")
    step(parts[0], 0)
    step(parts[1], 1)
    stored = feeds.ingested_rows(spark, f"{run}/out").count()
    left = spark.read.parquet(f"{run}/out/taken/batch=1")
    keys = messages.select("msg_partition", "msg_offset").distinct()
    assert left.filter("first is not null").agg(F.sum(F.expr("last - first + 1"))).first()[0] == keys.count()
    assert left.agg(F.max("last_id")).first()[0] == stored

    # everything again: nothing is new, and the ids go on from the stored one
    step(messages, 2)
    later = messages.filter("msg_offset < 50").withColumn("msg_offset", F.col("msg_offset") + 10_000_000)
    step(later, 3)
    # without the ranges of the batch before, they come from what is stored
    step(messages.union(later), 9)
    ids = [r[0] for r in feeds.ingested_rows(spark, f"{run}/out").select("id_vivienda").collect()]
    assert len(ids) > stored and sorted(ids) == list(range(1, len(ids) + 1))
