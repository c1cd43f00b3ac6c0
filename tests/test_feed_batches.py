"""The listing feed over several micro-batches, broken first writes, and values at the edge of what can be read."""

from __future__ import annotations

from domus.functions import construction_year, json_fields
from domus.session import new_run_dir
from domus.streaming import feeds


def test_restart_after_a_broken_first_write(spark, sf_dir):
    run = new_run_dir(spark, "test-feed")
    # an empty folder is what a stopped first write leaves
    spark.range(0).write.parquet(f"{run}/out/rows/batch=0/_temporary/0")
    batch = spark.read.parquet(f"{sf_dir}/listing_messages.parquet")
    feeds.listing_batch_writer(f"{run}/out")(batch, 0)
    assert feeds.ingested_rows(spark, f"{run}/out").count() > 0


def test_text_after_an_object_is_not_json(spark):
    texts = ['{"a":1}', ' {"a":{"b":2}} ', "{}", '{"a":1} x', '{"a":1}}', '{"a":1},{"b":2}', '{"a":1}]{}', "[1]", "", '{"a":1},5]', '{"a":1},5] x', '{"a":1},0],[0', None]
    got = spark.createDataFrame([(t,) for t in texts], "t string").select(json_fields("t")).collect()
    assert [r[0] for r in got] == [["a"], ["a"], [], *[None] * 10]


def test_extreme_age_has_no_year(spark):
    ages = spark.createDataFrame([(-(2**31),), (25,), (None,)], "age int")
    years = [r[0] for r in ages.select(construction_year("age")).collect()]
    assert years[0] is None and years[1] is not None and years[2] is None
