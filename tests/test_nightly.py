"""The nightly update against a replay of calls and lines one by one; stops, retries and rival jobs."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from domus import schemas as S
from domus.plans import jobs, nightly
from domus.plans.common import CLEAN_LINES_SQL, api_calls, raw_listings
from domus.session import new_run_dir
from domus.sources.tables import PublishedMeanwhile, Update, current_table, publications
from tests.conftest import duck
from tests.test_accounts import _id, _records, replay_favorite_calls, replay_user_calls


def replay_deletes(listings, calls):
    stored = {v["id_vivienda"]: dict(v) for v in listings}
    for c in sorted(calls, key=lambda c: c["call_id"]):
        if (c["http_method"], c["route"]) == ("DELETE", "/property") and _id(c["property_id"]) in stored:
            stored[_id(c["property_id"])]["fecha_baja"] = c["received_at"]
    return list(stored.values())


def replay_merge(listings, history, lines):
    """The landed lines, the last of each code, compared with the active listings one by one."""
    listings, history = [dict(v) for v in listings], list(history)
    last = {}
    for line in sorted(lines, key=lambda r: (r["load_date"], r["file_name"], r["line_no"])):
        if line["code_vivienda"] is not None:
            last[line["code_vivienda"]] = line
    stored = {}
    for v in listings:
        if v["fecha_baja"] is None:
            stored.setdefault(v["code_vivienda"], []).append(v)
    top_listing, top_price = max(v["id_vivienda"] for v in listings), max(h["id_precio"] for h in history)
    for code, line in last.items():
        changed = [v for v in stored.get(code, []) if v["precio_metro_cuadrado"] != line["precio_metro_cuadrado"]]
        if code not in stored:
            top_listing += 1
            changed = [{c: line.get(c) for c in S.LISTING_COLUMNS} | {"id_vivienda": top_listing}]
            listings += changed
        for v in changed:
            v.update({c: line[c] for c in ("precio_pounds", "precio_metro_cuadrado")})
            top_price += 1
            history.append({"id_precio": top_price, "id_vivienda": v["id_vivienda"], "precio_pounds": v["precio_pounds"]})
    return listings, history


def _counts(before, after, key):
    values = lambda row: {k: v for k, v in row.items() if k != "fecha_modificacion"}
    old = {r[key]: values(r) for r in before}
    changed = sum(r[key] in old and old[r[key]] != values(r) for r in after)
    return len(before), len(after) - len(before), changed, len(after)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_two_nights_match_a_replay(spark, folder):
    base = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    con = duck(base)
    tables = {name: _records(con, f"SELECT * FROM {name}") for name in nightly.TABLE_KEYS}
    calls = _records(con, "SELECT * FROM api_calls")
    lines = _records(con, f"SELECT DISTINCT ON (file_name, line_no) * FROM ({CLEAN_LINES_SQL}) c")
    want = set()
    for run in (1, 2):
        tonight = [c for c in calls if (str(c["received_at"]) < nightly.SECOND_NIGHT) == (run == 1)]
        landed = [r for r in lines if (r["load_date"] < nightly.SECOND_NIGHT) == (run == 1)]
        new = {S.USERS: replay_user_calls(tables[S.USERS], tonight)}
        new[S.FAVORITES] = replay_favorite_calls(tables[S.FAVORITES], new[S.USERS], tables[S.LISTINGS], tonight)
        listings = replay_deletes(tables[S.LISTINGS], tonight)
        new[S.LISTINGS], new[S.HISTORY] = replay_merge(listings, tables[S.HISTORY], landed)
        want |= {(run, name, *_counts(tables[name], new[name], key)) for name, key in nightly.TABLE_KEYS.items()}
        tables = new
    assert set(map(tuple, nightly.nightly_update(spark, base).collect())) == want


def _night(spark, base, root):
    return nightly.nightly_job(Update(spark, base, root), api_calls(spark, base), raw_listings(spark, base), "night")


def _sums(spark, base, root):
    tables = {name: current_table(spark, base, root, name) for name in nightly.TABLE_KEYS}
    return {name: t.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64(*t.columns))).first() for name, t in tables.items()}


def test_a_stopped_night_leaves_the_old_tables_and_can_be_repeated(spark, monkeypatch):
    base = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    root, calm = new_run_dir(spark, "test-nightly"), new_run_dir(spark, "test-nightly")
    before, write = _sums(spark, base, root), Update.write
    for stopped_at in (S.USERS, S.LISTINGS, S.HISTORY):
        def stop(job, name, df, added=False):
            if name == stopped_at:
                raise InterruptedError(name)
            return write(job, name, df, added)

        monkeypatch.setattr(Update, "write", stop)
        with pytest.raises(InterruptedError):
            _night(spark, base, root)
        assert _sums(spark, base, root) == before and not publications(spark, root)
    monkeypatch.setattr(Update, "write", write)
    assert _night(spark, base, root) and _night(spark, base, calm)
    after = _sums(spark, base, root)
    assert after == _sums(spark, base, calm) and all(after[name] != before[name] for name in after)
    assert not _night(spark, base, root) and _sums(spark, base, root) == after
    rejects = spark.read.parquet(next(p["path"] for p in publications(spark, root) if p["name"] == "update_rejects"))
    steps = {r.step for r in rejects.select("step").distinct().collect()}
    assert steps >= {"user call", "landed line"} and rejects.filter("reason is null").isEmpty()


def test_of_two_jobs_at_once_the_later_fails(spark):
    base, root = os.path.join(os.environ["TEST_DATA_DIR"], "odd"), new_run_dir(spark, "test-rivals")
    slow = Update(spark, base, root)
    slow.write(S.USERS, slow.table(S.USERS).limit(1))
    jobs.retire_listings_job(spark, base, root)
    with pytest.raises(PublishedMeanwhile):
        slow.publish()
    assert [p["name"] for p in publications(spark, root)] == [S.LISTINGS]
    assert current_table(spark, base, root, S.USERS).count() > 1
