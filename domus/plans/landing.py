"""Queries over the landed listing files: cleaning, scanning and profiling a batch."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from domus import schemas as S
from domus.operators import clean as C
from domus.operators import profile as P
from domus.plans.common import CLEAN_LINES_SQL, DISTINCT_LINES_SQL, raw_listings
from domus.sources import landing as L


def clean_listings(spark: SparkSession, base: str) -> DataFrame:
    """Every landed line as a typed listing row with year built and unit price.

    Repeated lines are kept: this is the line-for-line view of the landing files.
    """
    return C.clean_listings(raw_listings(spark, base))


CLEAN_LISTINGS_SQL = f"""
SELECT {', '.join(S.CLEAN_LINE_COLUMNS)} FROM ({CLEAN_LINES_SQL}) c
"""


def busiest_load_date(raw: DataFrame) -> str:
    """The load date holding most landed lines (the earliest on a tie); a scalar on the driver."""
    row = (
        raw.groupBy("load_date")
        .count()
        .orderBy(F.desc("count"), F.asc("load_date"))
        .select("load_date")
        .first()
    )
    return row["load_date"]


def landing_scan(spark: SparkSession, base: str, load_date: str | None = None) -> DataFrame:
    """One landing date folder, every field as stored text, plus file and line.

    Without ``load_date`` the busiest date is scanned.
    """
    raw = raw_listings(spark, base)
    day = load_date or busiest_load_date(raw)
    return L.landing_date(raw, day)


LANDING_SCAN_SQL = f"""
WITH d AS (
  SELECT load_date FROM raw_listings GROUP BY load_date ORDER BY count(*) DESC, load_date LIMIT 1
)
SELECT file_name, line_no, {', '.join(S.RAW_FILE_COLUMNS)}
FROM raw_listings WHERE load_date = (SELECT load_date FROM d)
"""


def yes_no_nullable_flags(spark: SparkSession, base: str) -> DataFrame:
    """Garden and garage text read as Yes true, No false, anything else missing."""
    return C.yes_no_nullable_flags(raw_listings(spark, base))


YES_NO_NULLABLE_FLAGS_SQL = """
SELECT file_name, line_no,
  CASE WHEN garden = 'Yes' THEN true WHEN garden = 'No' THEN false END AS hay_jardin,
  CASE WHEN garage = 'Yes' THEN true WHEN garage = 'No' THEN false END AS hay_garaje
FROM raw_listings
QUALIFY row_number() OVER (PARTITION BY file_name, line_no ORDER BY load_date) = 1
"""


def infer_listing_schema(spark: SparkSession, base: str) -> DataFrame:
    """A type for each landed column (int, double, boolean or string) from all its values."""
    return L.infer_text_schema(raw_listings(spark, base), S.RAW_FILE_COLUMNS)


INFER_LISTING_SCHEMA_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{c}' AS column_name, CASE
  WHEN count({c}) = 0 THEN 'string'
  WHEN count_if(TRY_CAST(NULLIF(regexp_extract({c}, '^\\s*([+-]?[0-9]+)\\s*$', 1), '') AS INTEGER) IS NULL) = count_if({c} IS NULL) THEN 'int'
  WHEN count_if(NULLIF(regexp_extract({c}, '^\\s*([+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+))\\s*$', 1), '') IS NULL) = count_if({c} IS NULL) THEN 'double'
  WHEN count_if(lower(trim({c})) IN ('true', 'false')) = count({c}) THEN 'boolean'
  ELSE 'string' END AS inferred_type
FROM raw_listings"""
    for c in S.RAW_FILE_COLUMNS
)


def profile_listings(spark: SparkSession, base: str) -> DataFrame:
    """Rows, missing and distinct values per cleaned column of the whole landed batch."""
    cleaned = C.clean_listings(raw_listings(spark, base))
    return P.column_profile(cleaned, S.CLEAN_COLUMNS)


def _profile_sql() -> str:
    parts = []
    for c in S.CLEAN_COLUMNS:
        parts.append(
            f"SELECT '{c}' AS column_name, count(*) AS rows, count(*) - count({c}) AS null_count, "
            f"count(DISTINCT {c}) AS distinct_count FROM cleaned"
        )
    return f"WITH cleaned AS ({CLEAN_LINES_SQL})\n" + "\nUNION ALL\n".join(parts)


PROFILE_LISTINGS_SQL = _profile_sql()
DISTINCT_CLEAN_LINES_SQL = DISTINCT_LINES_SQL
