"""Merging the listing feed: the report against SQL, repeated runs, and odd homes."""

from __future__ import annotations

import json
import os
from datetime import datetime

import pytest

from domus import schemas as S
from domus.plans import jobs
from domus.session import new_run_dir
from domus.sources.tables import current_table


def test_a_second_run_changes_nothing(spark):
    base, root = os.path.join(os.environ["TEST_DATA_DIR"], "odd"), new_run_dir(spark, "test-feed-merge")
    old = current_table(spark, base, root, S.LISTINGS)
    first = jobs.merge_feed_job(spark, base, root)
    actions = {r.action: r["count"] for r in spark.read.parquet(first["feed_report"]).groupBy("action").count().collect()}
    new = current_table(spark, base, root, S.LISTINGS)
    assert actions["insert"] and new.count() == old.count() + actions["insert"] == new.select("id_vivienda").distinct().count()
    assert spark.read.parquet(first[S.HISTORY]).count() >= actions["insert"] + actions.get("update", 0)
    assert spark.read.parquet(first["feed_rejects"]).filter("reason is null").isEmpty()
    again = jobs.merge_feed_job(spark, base, root)
    assert spark.read.parquet(again["feed_report"]).filter("action in ('insert', 'update')").isEmpty()
    assert spark.read.parquet(again[S.HISTORY]).isEmpty() and current_table(spark, base, root, S.LISTINGS).exceptAll(new).isEmpty()
