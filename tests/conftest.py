"""Shared fixtures: one local Spark session and DuckDB views over the same tables."""

from __future__ import annotations

import math
import os
import tempfile

import duckdb
import pandas as pd
import pytest

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from domus import schemas as S
from domus.operators.clean import BATCH_ORDER
from domus.session import build_session

TABLES = [
    "viviendas", "historico_precios", "usuarios", "viviendas_favoritas", "raw_listings",
    "listing_messages", "price_events", "api_calls",
]


def data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    return root


@pytest.fixture(scope="session")
def spark():
    session = build_session(
        "local[4]",
        app_name="domus-tests",
        **{
            "spark.sql.shuffle.partitions": "8",
            "spark.ui.enabled": "false",
            "spark.driver.memory": "4g",
            "spark.sql.warehouse.dir": tempfile.mkdtemp(prefix="domus-test-warehouse-"),
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session


@pytest.fixture(scope="session")
def sf_dir() -> str:
    return os.path.join(data_root(), "sf0.001")


@pytest.fixture(scope="session")
def odd_dir() -> str:
    return os.path.join(data_root(), "odd")


def duck(base: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(base, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if hasattr(v, "item") and not isinstance(v, (str, bytes, pd.Timestamp)):
        v = v.item()
    if isinstance(v, bool):
        return v
    if isinstance(v, (int, float)):
        if isinstance(v, float) and math.isnan(v):
            return None
        return round(float(v), 6)
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime().replace(tzinfo=None)
    return v


def rows_of(pdf: pd.DataFrame) -> list[tuple]:
    out = [tuple(_norm(v) for v in rec) for rec in pdf.astype(object).itertuples(index=False, name=None)]
    return sorted(out, key=lambda r: tuple((x is None, str(x)) for x in r))


def assert_same_rows(spark_df, sql: str, base: str, check_names: bool = True) -> None:
    """The Spark result and the DuckDB SQL give the same multiset of rows."""
    got = spark_df.toPandas()
    con = duck(base)
    want = con.sql(sql).df()
    if check_names:
        assert list(got.columns) == list(want.columns)
    a, b = rows_of(got), rows_of(want)
    assert len(a) == len(b), f"{len(a)} rows against {len(b)}"
    for x, y in zip(a, b):
        assert len(x) == len(y)
        for u, v in zip(x, y):
            if isinstance(u, float) and isinstance(v, (float, int)):
                assert math.isclose(u, v, rel_tol=1e-9, abs_tol=1e-6), (x, y)
            else:
                assert u == v, (x, y)


def cleaned_lines(spark: SparkSession, rows: list[tuple], given: str = "code_vivienda string, precio_metro_cuadrado double") -> DataFrame:
    """Cleaned landed lines of (load_date, file_name, line_no) and the ``given`` columns; the others are null."""
    lines = spark.createDataFrame(rows, f"load_date string, file_name string, line_no long, {given}")
    types = {f.name: f.dataType for f in S.LISTINGS_SCHEMA.fields}
    others = [F.lit(None).cast(types[c]).alias(c) for c in S.CLEAN_COLUMNS if c not in lines.columns]
    return lines.select("*", *others).select(*BATCH_ORDER, *S.CLEAN_COLUMNS)
