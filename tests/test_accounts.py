"""Users and favourites: set-based call application against a call-by-call replay, reads against SQL."""

from __future__ import annotations

import datetime as dt
import json
import os
import re

import pytest
from pyspark.sql import functions as F

from domus.operators import favorites as FV
from domus.plans import accounts
from tests.conftest import assert_same_rows, duck, rows_of

SQL_CASES = [
    (accounts.validate_user_requests, accounts.VALIDATE_USER_REQUESTS_SQL),
    (accounts.lookup_requested_users, accounts.LOOKUP_REQUESTED_USERS_SQL),
    (accounts.list_active_users, accounts.LIST_ACTIVE_USERS_SQL),
    (accounts.format_users, accounts.FORMAT_USERS_SQL),
    (accounts.user_favorites, accounts.USER_FAVORITES_SQL),
    (accounts.requested_user_favorites, accounts.REQUESTED_USER_FAVORITES_SQL),
    (accounts.price_alerts_for_favorites, accounts.PRICE_ALERTS_FOR_FAVORITES_SQL),
    (accounts.price_cut_alerts, accounts.PRICE_CUT_ALERTS_SQL),
    (accounts.retire_requested_listings, accounts.RETIRE_REQUESTED_LISTINGS_SQL),
]

FOLDERS = ["sf0.001", "odd"]


@pytest.mark.parametrize("query,sql", SQL_CASES, ids=[q.__name__ for q, _ in SQL_CASES])
@pytest.mark.parametrize("folder", FOLDERS)
def test_reads_match_sql(spark, query, sql, folder):
    base = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    assert_same_rows(query(spark, base), sql, base)


_ID = re.compile(r"^\s*([+-]?[0-9]+)\s*$")


def _id(text):
    if text is None:
        return None
    m = _ID.match(text)
    return int(m.group(1)) if m else None


def _records(con, sql):
    df = con.sql(sql).df()
    return df.astype(object).where(df.notna(), None).to_dict("records")


def _text(v):
    return v if isinstance(v, str) or v is None else json.dumps(v)


def _flag(v):
    t = _text(v)
    if t is None:
        return None
    t = t.strip(" ").lower()
    return True if t == "true" else False if t == "false" else None


def replay_user_calls(users, calls):
    """The users API applied one call at a time, as a database would."""
    fields = ["nombre", "apellido1", "apellido2", "email", "recibir_emails"]
    state = {u["id_usuario"]: dict(u) for u in users}
    nxt = max(state, default=0) + 1
    for c in sorted(calls, key=lambda c: c["call_id"]):
        route = (c["http_method"], c["route"])
        try:
            body = json.loads(c["body"]) if c["body"] is not None else None
        except ValueError:
            body = None
        if route == ("POST", "/all_users"):
            if isinstance(body, dict):
                row = {f: _text(body.get(f)) for f in fields}
                row["recibir_emails"] = _flag(body.get("recibir_emails"))
                row.update(id_usuario=nxt, fecha_creacion=c["received_at"],
                           fecha_modificacion=c["received_at"], fecha_baja=None)
                state[nxt] = row
                nxt += 1
        elif route == ("PUT", "/user"):
            uid = _id(c["user_id"])
            if uid in state and isinstance(body, dict) and all(f in body for f in fields):
                new = {f: _text(body[f]) for f in fields}
                new["recibir_emails"] = _flag(body["recibir_emails"])
                if any(new[f] != state[uid][f] for f in fields):
                    state[uid].update(new, fecha_modificacion=c["received_at"])
        elif route == ("DELETE", "/user"):
            uid = _id(c["user_id"])
            if uid in state:
                if state[uid]["fecha_baja"] != c["received_at"]:
                    state[uid]["fecha_modificacion"] = c["received_at"]
                state[uid]["fecha_baja"] = c["received_at"]
    return list(state.values())


def replay_favorite_calls(favorites, users, listings, calls):
    """The favourites API applied one call at a time."""
    user_ids = {u["id_usuario"] for u in users}
    listing_ids = {v["id_vivienda"] for v in listings}
    rows = {f["id_favorita"]: dict(f) for f in favorites}
    nxt = max(rows, default=0) + 1
    for c in sorted(calls, key=lambda c: c["call_id"]):
        route = (c["http_method"], c["route"])
        if route == ("POST", "/favorite_properties"):
            try:
                body = json.loads(c["body"]) if c["body"] is not None else None
            except ValueError:
                body = None
            raw = body.get("id_vivienda") if isinstance(body, dict) else None
            lid = raw if isinstance(raw, int) and not isinstance(raw, bool) else _id(raw) if isinstance(raw, str) else None
            uid = _id(c["user_id"])
            if uid in user_ids and lid in listing_ids:
                rows[nxt] = dict(id_favorita=nxt, id_usuario=uid, id_vivienda=lid,
                                 fecha_creacion=c["received_at"], fecha_modificacion=c["received_at"],
                                 fecha_baja=None, code_vivienda=None)
                nxt += 1
        elif route == ("PUT", "/favorite_properties"):
            uid, lid = _id(c["user_id"]), _id(c["property_id"])
            day = c["received_at"].replace(hour=0, minute=0, second=0, microsecond=0)
            for r in rows.values():
                if r["id_usuario"] == uid and r["id_vivienda"] == lid and uid is not None:
                    r["fecha_baja"] = day
                    r["fecha_modificacion"] = day
    return list(rows.values())


def _as_rows(records, cols):
    import pandas as pd

    return rows_of(pd.DataFrame([[r[c] for c in cols] for r in records], columns=cols))


@pytest.mark.parametrize("folder", FOLDERS)
def test_user_calls_match_replay(spark, folder):
    base = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    con = duck(base)
    users = _records(con, "SELECT * FROM usuarios")
    calls = _records(con, "SELECT * FROM api_calls")
    want = replay_user_calls(users, calls)
    got = accounts.apply_user_requests(spark, base).toPandas()
    assert rows_of(got) == _as_rows(want, list(got.columns))


@pytest.mark.parametrize("folder", FOLDERS)
def test_favorite_calls_match_replay(spark, folder):
    base = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    con = duck(base)
    want = replay_favorite_calls(
        _records(con, "SELECT * FROM viviendas_favoritas"),
        _records(con, "SELECT id_usuario FROM usuarios"),
        _records(con, "SELECT id_vivienda FROM viviendas"),
        _records(con, "SELECT * FROM api_calls"),
    )
    got = accounts.apply_favorite_requests(spark, base).toPandas()
    assert rows_of(got) == _as_rows(want, list(got.columns))


def test_user_call_edge_cases(spark):
    # Invented calls for the test: a replace with an explicit null, a replace that
    # changes nothing, a double retire, an add followed by a replace of the new id,
    # and calls with bad parameters or bodies.
    t = [dt.datetime(2024, 1, d, 10) for d in range(1, 10)]
    users = spark.createDataFrame(
        [(1, "Ana", "Ruiz", None, "a@x.test", True, t[0], t[0], None),
         (2, "Bo", "Lee", "K", "b@x.test", False, t[0], t[0], None)],
        "id_usuario bigint, nombre string, apellido1 string, apellido2 string, email string, "
        "recibir_emails boolean, fecha_creacion timestamp_ntz, fecha_modificacion timestamp_ntz, "
        "fecha_baja timestamp_ntz",
    )
    same = json.dumps({"nombre": "Bo", "apellido1": "Lee", "apellido2": "K", "email": "b@x.test", "recibir_emails": False})
    calls = spark.createDataFrame(
        [
            (1, t[1], "PUT", "/user", " 1 ", None, json.dumps({"nombre": "Ana", "apellido1": "Ruiz", "apellido2": None, "email": None, "recibir_emails": True})),
            (2, t[2], "PUT", "/user", "2", None, same),
            (3, t[3], "DELETE", "/user", "2", None, None),
            (4, t[4], "DELETE", "/user", "2", None, None),
            (5, t[5], "POST", "/all_users", None, None, json.dumps({"nombre": "Cy"})),
            (6, t[6], "PUT", "/user", "3", None, json.dumps({"nombre": "Cy", "apellido1": "Ng", "apellido2": None, "email": None, "recibir_emails": "TRUE"})),
            (7, t[7], "PUT", "/user", "x", None, same),
            (8, t[8], "POST", "/all_users", None, None, "{broken"),
        ],
        "call_id bigint, received_at timestamp_ntz, http_method string, route string, "
        "user_id string, property_id string, body string",
    )
    from domus.operators.users import apply_user_calls

    got = {r["id_usuario"]: r for r in apply_user_calls(users, calls).users.collect()}
    assert got[1]["email"] is None and got[1]["fecha_modificacion"] == t[1]
    assert got[2]["fecha_baja"] == t[4] and got[2]["fecha_modificacion"] == t[4]
    assert got[3]["apellido1"] == "Ng" and got[3]["recibir_emails"] is True
    assert got[3]["fecha_creacion"] == t[5] and got[3]["fecha_modificacion"] == t[6]
    assert len(got) == 3


def test_price_cut_takes_the_price_at_the_favourites_time(spark):
    from domus.operators.favorites import price_cuts

    # Made up for the test: three favourites of one listing, whose price is logged at 100, 90 and, back-dated, 80.
    made = lambda sql: spark.sql(sql)
    users = made("SELECT 1L id_usuario, 'a@example.org' email, true recibir_emails, cast(null AS timestamp_ntz) fecha_baja")
    listings = made("SELECT 5L id_vivienda, cast(null AS timestamp_ntz) fecha_baja")
    favorites = made("""SELECT *, 1L id_usuario, 5L id_vivienda, cast(null AS timestamp_ntz) fecha_baja FROM VALUES
        (1L, timestamp_ntz'2024-01-01'), (2L, timestamp_ntz'2024-01-02'), (3L, timestamp_ntz'2024-03-01'), (4L, null) t(id_favorita, fecha_creacion)""")
    history = made("""SELECT *, 5L id_vivienda FROM VALUES (1L, timestamp_ntz'2024-01-02', 100d),
        (2L, timestamp_ntz'2024-02-02', 90d), (3L, timestamp_ntz'2024-01-02', 80d) t(id_precio, fecha_creacion, precio_pounds)""")
    got = price_cuts(favorites, users, listings, history).select("id_favorita", "price_then", "latest_price", "cut")
    assert sorted(map(tuple, got.collect())) == [(2, 100.0, 80.0, 20.0), (3, 90.0, 80.0, 10.0)]


def test_price_cuts_split_a_popular_listing(spark):
    from domus.operators.favorites import price_cuts

    # Made up for the test: one listing, favourited every ten minutes, its price logged at 500, 400 and 300.
    users = spark.sql("SELECT 1L id_usuario, 'a@example.org' email, true recibir_emails, cast(null AS timestamp_ntz) fecha_baja")
    listings = spark.sql("SELECT 5L id_vivienda, cast(null AS timestamp_ntz) fecha_baja")
    favorites = spark.sql("""SELECT id id_favorita, 1L id_usuario, 5L id_vivienda, cast(null AS timestamp_ntz) fecha_baja,
        timestamp_ntz'2024-01-01' + make_dt_interval(0, 0, id * 10) fecha_creacion FROM range(600)""")
    history = spark.sql("""SELECT *, 5L id_vivienda FROM VALUES (1L, timestamp_ntz'2024-01-01 00:30:00', 500d),
        (2L, timestamp_ntz'2024-01-02 10:05:00', 400d), (3L, timestamp_ntz'2024-01-04', 300d) t(id_precio, fecha_creacion, precio_pounds)""")
    found = price_cuts(favorites, users, listings, history)
    assert {r.id_favorita: r.price_then for r in found.collect()} == {i: 500.0 if i < 205 else 400.0 for i in range(3, 432)}
    plan = found._jdf.queryExecution().executedPlan().toString()
    windows = [line for line in plan.splitlines() if "Window [" in line and "_fan" in line]
    assert windows and all("[id_vivienda#" in w and "_hour#" in w for w in windows)


def test_answers_for_a_busy_user_spread_over_the_tasks(spark, monkeypatch):
    # invented rows: user 1 has 40 calls and 60 favourites, user 2 has one of each
    monkeypatch.setattr(FV, "PART_ROWS", 10)
    at = F.lit("2024-01-01 00:00:00").cast("timestamp_ntz")
    none = F.lit(None).cast("timestamp_ntz").alias("fecha_baja")
    user = F.when(F.col("id") == 0, 2).otherwise(1)
    liked = spark.range(61).select(F.col("id").alias("id_favorita"), user.cast("bigint").alias("id_usuario"), (F.col("id") % 7).alias("id_vivienda"), at.alias("fecha_creacion"), none)
    homes = spark.range(7).select(F.col("id").alias("id_vivienda"), F.lit("a street").alias("direccion"), F.lit(1.0).alias("precio_pounds"), none)
    calls = spark.range(41).select(F.col("id").alias("call_id"), user.cast("string").alias("user_id"))
    found = FV.favorites_for_calls(liked, homes, calls)
    assert found.count() == found.select("call_id", "id_favorita").distinct().count() == 40 * 60 + 1
    parts = FV._parts(liked, "parts").collect()
    assert [tuple(r) for r in parts] == [(1, 6)]
