"""What a new version of a table changed, and merging lines that were read twice."""

from __future__ import annotations

from pyspark.sql import functions as F

from domus import schemas as S
from domus.operators.changes import change_counts
from domus.operators.clean import BATCH_ORDER
from domus.operators.merge import classify, merge_listings
from domus.plans.nightly import calls_by_kind
from domus.sources.tables import empty_table
from tests.conftest import cleaned_lines


def test_changes_are_found_by_checksum(spark):
    schema = "id int, a string, b string, price double, seen int"
    before = spark.createDataFrame([(1, "x", None, 0.0, 1), (2, "x", None, 1.0, 1), (3, None, None, None, 1)], schema)
    after = spark.createDataFrame([(1, "x", None, -0.0, 2), (2, None, "x", 1.0, 1), (3, None, None, None, 2), (4, "", "", 1.0, 1)], schema)
    counts = change_counts(before, after, "id", ignore=["seen"])
    assert tuple(counts.first()) == (3, 1, 1, 4)
    # whole rows are not joined
    assert "struct" not in counts._jdf.queryExecution().optimizedPlan().toString()


def test_copies_of_a_line_are_merged_once(spark):
    types = {f.name: f.dataType for f in S.LISTINGS_SCHEMA.fields}
    lines = spark.createDataFrame(
        [("2024-01-01", "a.csv", 1, "c1"), ("2024-01-01", "a.csv", 2, "c1"), ("2024-01-01", "a.csv", 3, None)],
        "load_date string, file_name string, line_no long, code_vivienda string",
    )
    others = [F.lit(None).cast(types[c]).alias(c) for c in S.CLEAN_COLUMNS if c != "code_vivienda"]
    lines = lines.select(*BATCH_ORDER, "code_vivienda", *others)
    found = classify(lines.union(lines), empty_table(spark, S.LISTINGS))
    rows = sorted((r.line_no, r.action, r.reason) for r in found.lines.collect())
    assert rows == [(1, "rejected", "superseded"), (2, "insert", None), (3, "rejected", "null_code")]
    assert [r.line_no for r in found.pairs.collect()] == [2]


def test_rejected_lines_are_those_that_did_not_win(spark):
    lines = [("2024-01-01", "a.csv", 1, "c1", 1.0), ("2024-01-02", "a.csv", 2, "c1", 2.0), ("2024-01-02", "a.csv", 3, None, 3.0)]
    batch = cleaned_lines(spark, [*lines, lines[0], lines[2]])
    merged = merge_listings(empty_table(spark, S.LISTINGS), empty_table(spark, S.HISTORY), batch)
    rejects = sorted(tuple(r) for r in merged.rejects.select("line_no", "reason").collect())
    assert rejects == [(1, "superseded"), (3, "null_code")]
    assert set(merged.rejects.collect()) == set(merged.report.filter("action = 'rejected'").collect())
    # the winners aren't searched for again
    assert [path for path in merged.rejects.inputFiles() if "merge-pairs" in path]


def test_calls_are_the_same_when_kept_by_kind(spark):
    # calls made up for this test
    rows = [(1, "PUT", "/user", "7", None), (2, "PUT", "/user", None, "{}"), (3, "POST", "/all_users", "", "not json"), (4, "GET", "/user", "7", "")]
    calls = spark.createDataFrame(rows, "call_id long, http_method string, route string, user_id string, body string")
    kept = calls_by_kind(calls)
    assert sorted(tuple(r) for r in kept.select(*calls.columns).collect()) == rows
    assert kept.filter("route = '/user' and http_method = 'PUT'").count() == 2
    assert calls_by_kind(calls.filter("call_id < 0")).isEmpty()
