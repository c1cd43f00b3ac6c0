"""Landed listing files: scanning them as text and inferring column types.

Landing folders follow ``<root>/load_date=YYYY-MM-DD/<file>.csv``. Every field
is read as text with a declared schema (never inferred), so a stray space or a
word in a numeric column cannot silently turn into a null during the read;
the cleaning step decides what each text means.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from domus import schemas as S
from domus.functions import boolean_text, integer_text, number_text
from domus.operators.joins import join_small
from domus.operators.keys import stage


def read_landing_csv(
    spark: SparkSession,
    root: str,
    load_date: str | None = None,
    sep: str = ",",
    quote: str = '"',
) -> DataFrame:
    """Landed CSV files as text rows with ``load_date``, ``file_name`` and ``line_no``.

    ``line_no`` is the line on which a record begins (the header is line 1), so repeated records stay
    distinguishable. A quoted line break stays inside its field; a quote that is never closed doesn't hide the lines
    behind it, which are then read one by one. Empty lines are left out. Fields are parsed with ``from_csv``
    against the all-text file schema. With ``load_date`` only that date's folder is listed.

    Large files are read by many tasks, see :func:`csv_records`.
    """
    path = f"{root.rstrip('/')}/load_date={load_date}" if load_date else root
    ddl = ", ".join(f"`{c}` STRING" for c in S.RAW_FILE_COLUMNS)
    parsed = csv_records(spark, path, sep, quote).filter("line_no > 1").select(
        "file_name",
        F.col("line_no").cast("int").alias("line_no"),
        F.from_csv("record", ddl, {"sep": sep, "quote": quote, "escape": quote}).alias("_r"),
    )
    day = F.regexp_extract("file_name", r"load_date=([^/]+)", 1)
    return parsed.select(
        *[F.col(f"_r.{c}").alias(c) for c in S.RAW_FILE_COLUMNS],
        F.when(day != "", day).alias("load_date"),
        "file_name",
        "line_no",
    )


def _quote_rules(sep: str, quote: str) -> tuple[str, str]:
    """Patterns of lines that end inside quotes: if they begin outside, and if they begin inside.

    A quote opens only at the start of a field and is doubled inside; elsewhere it is an ordinary character.
    """
    s, q = f"\\x{ord(sep):02x}", f"\\x{ord(quote):02x}"
    inside = f"[^{q}]*+(?:{q}{q}[^{q}]*+)*+"
    field = f"(?:{q}{inside}{q}[^{s}]*+|[^{q}{s}][^{s}]*+)?+"
    opened = f"(?:{field}{s})*+{q}{inside}\\z"
    return f"^{opened}", f"^{inside}(?:\\z|{q}[^{s}]*+{s}{opened})"


def csv_records(spark: SparkSession, path: str, sep: str = ",", quote: str = '"') -> DataFrame:
    """The records of CSV files under ``path``: ``file_name``, ``line_no`` of their first line, and ``record``.

    Spark reads each byte range of a file in a task of its own, which can't know whether it begins inside quotes. So
    each line is first judged for both cases. Counts and judgements of whole ranges then tell where each range
    begins: at which line, and in which case. Only records of several lines are brought together.
    """
    text = spark.read.option("recursiveFileLookup", True).option("lineSep", "\n").text(path)
    from_outside, from_inside = (F.col("value").rlike(rule) for rule in _quote_rules(sep, quote))
    # written once: the ranges and the order of their lines must not change between the passes
    lines = stage(
        text.select(
            F.col("_metadata.file_path").alias("file_name"),
            F.col("_metadata.file_block_start").alias("_range"),
            F.monotonically_increasing_id().alias("_id"),
            "value",
            from_outside.alias("_out"),
            from_inside.alias("_in"),
        ),
        "csv-lines",
    )
    # A line after which the case is certain settles it; others keep or swap it. What counts is the last
    # settled case and the number of swaps since.
    settled = F.when(F.col("_out") == F.col("_in"), F.col("_out").cast("int"))
    swap = F.when(F.col("_out") & ~F.col("_in"), 1).otherwise(0)
    so_far = Window.partitionBy("file_name", "_range").orderBy("_id").rowsBetween(Window.unboundedPreceding, 0)
    lines = lines.withColumn("_swaps", F.sum(swap).over(so_far))
    lines = lines.withColumn("_settled", F.last(settled + F.col("_swaps"), ignorenulls=True).over(so_far))
    ranges = lines.groupBy("file_name", "_range").agg(
        F.count(F.lit(1)).alias("_lines"), F.max("_swaps").alias("_swaps"), F.max_by("_settled", "_id").alias("_settled")
    )
    # Within a file, ranges follow each other like lines within a range: one short row each.
    before = Window.partitionBy("file_name").orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    earlier = F.coalesce(F.sum("_swaps").over(before), F.lit(0))
    ranges = ranges.withColumn("_earlier", earlier).select(
        "file_name",
        "_range",
        F.coalesce(F.sum("_lines").over(before), F.lit(0)).alias("_lines_before"),
        ((F.coalesce(F.last(F.col("_settled") + F.col("_earlier"), ignorenulls=True).over(before), F.lit(0)) + F.col("_earlier")) % 2).alias("_begins"),
    )
    lines = join_small(lines, ranges, ["file_name", "_range"])
    number = F.col("_lines_before") + F.row_number().over(Window.partitionBy("file_name", "_range").orderBy("_id"))
    ends = (F.coalesce("_settled", "_begins") + F.col("_swaps")) % 2 == 1
    in_order = Window.partitionBy("file_name", "_range").orderBy("_id")
    lines = lines.select("file_name", "_range", "_id", "value", "_begins", number.alias("line_no"), ends.alias("_open"))
    lines = lines.withColumn("_inside", F.coalesce(F.lag("_open").over(in_order), F.col("_begins") == 1))

    single = lines.filter("not _inside and not _open").select("file_name", "line_no", "value")
    parts = stage(lines.filter("_inside or _open").select("file_name", "_range", "line_no", "value", "_inside", "_open"), "csv-parts")
    return single.unionByName(_join_lines(parts)).select(
        "file_name", "line_no", F.regexp_replace("value", "\r$", "").alias("record")
    ).filter("record != ''")


def _join_lines(parts: DataFrame) -> DataFrame:
    """Records of several lines from those lines; ``_inside`` and ``_open`` tell whether a line begins and ends inside quotes.

    If a file ends inside quotes, its last record has no end, and each of its lines is returned by itself.
    """
    start = F.when(~F.col("_inside"), F.col("line_no"))
    ranges = parts.groupBy("file_name", "_range").agg(F.max(start).alias("_last"), F.max_by("_open", "line_no").alias("_open"))
    in_file = Window.partitionBy("file_name").orderBy("_range")
    whole_file = in_file.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    ranges = ranges.select(
        "file_name",
        "_range",
        F.last("_last", ignorenulls=True).over(in_file.rowsBetween(Window.unboundedPreceding, -1)).alias("_earlier"),
        F.when(F.last("_open").over(whole_file), F.max("_last").over(whole_file)).alias("_endless"),
    )
    so_far = Window.partitionBy("file_name", "_range").orderBy("line_no").rowsBetween(Window.unboundedPreceding, 0)
    parts = parts.withColumn("_start", F.last(start, ignorenulls=True).over(so_far))
    parts = join_small(parts, ranges, ["file_name", "_range"]).withColumn("_start", F.coalesce("_start", "_earlier"))
    endless = F.coalesce(F.col("_start") == F.col("_endless"), F.lit(False))
    line = F.struct("line_no", "value")
    joined = parts.filter(~endless).groupBy("file_name", "_start").agg(F.sort_array(F.collect_list(line)).alias("lines"))
    text = F.array_join(F.transform("lines", lambda line: line["value"]), "\n")
    return joined.select("file_name", F.col("_start").alias("line_no"), text.alias("value")).unionByName(
        parts.filter(endless).select("file_name", "line_no", "value")
    )


def read_csv_inferred(spark: SparkSession, path: str) -> DataFrame:
    """A header CSV with column types inferred by Spark (a quick look; jobs use the all-text scan)."""
    return spark.read.csv(path, header=True, inferSchema=True)


def landing_date(raw: DataFrame, load_date: str) -> DataFrame:
    """The landed lines of one load date, every field as stored, plus file and line."""
    return raw.filter(F.col("load_date") == load_date).select(
        "file_name", "line_no", *S.RAW_FILE_COLUMNS
    )


def infer_text_schema(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """A type for each text column from all of its values, in one pass.

    ``int`` if every non-null value is an optional sign and digits within 32 bits;
    else ``double`` if every one is a plain decimal number; else ``boolean`` if
    every one is true or false in any case; else ``string``. Surrounding white
    space is ignored; a column with only nulls is ``string``.
    """
    aggs = []
    for c in cols:
        v = F.col(c)
        present = v.isNotNull()
        aggs += [
            F.count(v).alias(f"{c}__n"),
            F.count_if(present & integer_text(v).isNull()).alias(f"{c}__int"),
            F.count_if(present & number_text(v).isNull()).alias(f"{c}__dbl"),
            F.count_if(present & boolean_text(v).isNull()).alias(f"{c}__bool"),
        ]
    one = df.agg(*aggs)
    rows = [
        F.struct(
            F.lit(c).alias("column_name"),
            F.when(F.col(f"{c}__n") == 0, F.lit("string"))
            .when(F.col(f"{c}__int") == 0, F.lit("int"))
            .when(F.col(f"{c}__dbl") == 0, F.lit("double"))
            .when(F.col(f"{c}__bool") == 0, F.lit("boolean"))
            .otherwise(F.lit("string"))
            .alias("inferred_type"),
        )
        for c in cols
    ]
    return one.select(F.explode(F.array(*rows)).alias("r")).select("r.*")
