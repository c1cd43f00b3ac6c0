"""Consecutive ids and per-group ranks: exact, gap-free and independent of partitioning."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from domus.operators.keys import assign_ids, rank_within_groups


def _rows(n: int, hot_share: float = 0.34):
    rnd = random.Random(11)
    # Invented rows for the test: one key holds a third of the rows, some keys are null.
    return [
        ("hot" if rnd.random() < hot_share else (None if i % 17 == 0 else f"k{rnd.randint(0, 50)}"), i)
        for i in range(n)
    ]


def test_assign_ids_exact_after_shuffles(spark):
    df = spark.createDataFrame(_rows(5000), "k string, i long").repartition(7).withColumn("x", F.rand(3))
    got = assign_ids(df, ["k", "i"], id_col="rid", start=10).select("k", "i", "rid").toPandas()
    want = got.sort_values(["k", "i"], na_position="first").reset_index(drop=True)
    assert list(want.rid) == list(range(10, 10 + len(got)))


def test_rank_within_groups_matches_sorting(spark):
    df = spark.createDataFrame(_rows(3000), "k string, i long").repartition(5)
    got = rank_within_groups(df.filter("k IS NOT NULL"), "k", [F.col("i").desc()], id_col="pos").toPandas()
    for _, g in got.groupby("k"):
        g = g.sort_values("i", ascending=False)
        assert list(g.pos) == list(range(1, len(g) + 1))


def test_row_slice_from_the_end_and_reference_check(spark):
    from domus.operators.maintain import check_references
    from domus.operators.sample import row_slice

    df = spark.createDataFrame([(i,) for i in range(1, 21)], "id long")
    tail = [r["id"] for r in row_slice(df, "id", 3, 1, from_end=True).orderBy("position").collect()]
    assert tail == [19, 18, 17]
    # Invented child rows for the test: one orphan, one null key, two valid.
    child = spark.createDataFrame([(1, 5), (2, 99), (3, None), (4, 6)], "cid long, pid long")
    parent = spark.createDataFrame([(5,), (6,)], "pid long")
    valid, orphans = check_references(child, parent, "pid")
    assert sorted(r["cid"] for r in valid.collect()) == [1, 3, 4]
    assert [r["cid"] for r in orphans.collect()] == [2]
