"""Repeated lines of a corpus, copies with a few typing errors included.

Built from Spark expressions only. Lines within k edits of each other share, in the
same place give or take k characters, at least one of k + 1 segments. The segments
of all lines are an index that the lines' own substrings probe. Hits whose letters
differ by too much go at once; a banded edit distance confirms the others. In short lines a few
edits make another statement, so those are repeated only by exact copies.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from domus.llm.totals import classes_of
from domus.operators.keys import stage

MAX_EDITS = 2
# Shorter lines are compared for equality only.
MIN_CHARS = 40
# Hashes share this many marks in the broadcast filters before a shuffle.
_MARKS = 1 << 20


def _segment(length: Column, number: int, parts: int) -> tuple[Column, Column]:
    """(start from 0, length) of segment ``number`` of a line cut into ``parts`` as even as can be."""
    at = lambda i: F.floor(length * i / parts).cast("int")
    return at(number), at(number + 1) - at(number)


def _segment_keys(wide: Column, chars: Column, edits: int) -> Column:
    """Keys of a line of ``chars`` characters, ``wide`` with four bytes for each: first its own ``edits`` + 1 segments, which are also the index, then its other probes.

    A probe is a substring that an equally long or shorter line within ``edits`` may have as a segment.
    """
    own, others = [], []
    for shorter in range(edits + 1):
        length = chars - shorter
        for i in range(edits + 1):
            start, size = _segment(length, i, edits + 1)
            # errors left of the segment shift it by at most i, those on its right leave at most edits - i
            for shift in range(max(-i, shorter - (edits - i)), min(i, shorter + edits - i) + 1):
                key = F.xxhash64(length, F.lit(i), F.substring(wide, (start + shift) * 4 + 1, size * 4))
                (others if shorter or shift else own).append(key)
    return F.array(*own, *others)


def _parities(items: Column) -> Column:
    """A bit for each of 64 groups of ``items``: whether the array has an odd number of them."""
    flip = lambda bits, item: bits.bitwiseXOR(F.call_function("shiftleft", F.lit(1).cast("bigint"), F.pmod(F.hash(item), F.lit(64))))
    return F.aggregate(items, F.lit(0).cast("bigint"), flip)


def _with_parities(lines: DataFrame) -> DataFrame:
    """``lines`` with the parities of their characters and of their pairs of neighbouring characters.

    One edit changes at most two of the former and four of the latter.
    """
    pairs = F.zip_with(F.split("line", ""), F.split(F.expr("substring(line, 2)"), ""), lambda c, following: F.struct(c, following))
    return lines.withColumns({"letters": _parities(F.split("line", "")), "neighbours": _parities(pairs)})


def _lines(documents: DataFrame, min_chars: int = 1) -> DataFrame:
    """(doc_id, at, line, line_id) of all lines of at least ``min_chars`` characters."""
    each = documents.select("doc_id", F.posexplode(F.split("text", "\n")).alias("at", "line"))
    return each.filter(F.length("line") >= min_chars).withColumn("line_id", F.xxhash64("line"))


def _marked(rows: DataFrame, column: str, wanted: DataFrame) -> DataFrame:
    """``rows`` without most of those whose ``column`` isn't in ``wanted``, by a broadcast of at most _MARKS marks."""
    mark = F.pmod(column, F.lit(_MARKS)).alias("_mark")
    return rows.select("*", mark).join(F.broadcast(wanted.select(mark).distinct()), "_mark", "left_semi").drop("_mark")


def similar_lines(documents: DataFrame, max_edits: int = MAX_EDITS, min_chars: int = MIN_CHARS) -> DataFrame:
    """Pairs (a, b) of ids of different lines of at least ``min_chars`` characters that are within ``max_edits`` of each other."""
    lines = _lines(documents, min_chars).select("line_id", "line")
    # characters of equal width are found without reading the line from its start for every segment
    wide = lines.select("line_id", F.encode("line", "UTF-32").alias("wide"), F.length("line").alias("chars"))
    keys = wide.select("line_id", F.posexplode(_segment_keys(F.col("wide"), F.col("chars"), max_edits)).alias("place", "key"))
    indexed = F.col("place") <= max_edits
    # three numbers a key, however many lines have it, tell whether an indexed line meets another one there
    shared = keys.groupBy("key").agg(F.min("line_id").alias("low"), F.max("line_id").alias("high"), F.max(indexed).alias("indexed"))
    shared = stage(shared.filter("indexed and low != high").select("key"), "shared-segments")
    members = _marked(keys, "key", shared).groupBy("key", "line_id").agg(F.min("place").alias("place"))
    members = stage(members.join(shared, "key", "left_semi"), "segment-lines")

    wanted = members.select("line_id").distinct()
    texts = _marked(lines, "line_id", wanted).groupBy("line").agg(F.min("line_id").alias("line_id"))
    texts = stage(_with_parities(texts.join(wanted, "line_id", "left_semi")), "lines")
    members = stage(members.join(texts.drop("line"), "line_id"), "segment-parities")
    one, two = members.filter(indexed).alias("one"), members.alias("two")
    differ = lambda name: F.bit_count(F.col(f"one.{name}").bitwiseXOR(F.col(f"two.{name}")))
    plausible = (differ("letters") <= 2 * max_edits) & (differ("neighbours") <= 4 * max_edits)
    pairs = one.join(two, F.expr("one.key = two.key and one.line_id != two.line_id") & plausible)
    pairs = pairs.select(F.least("one.line_id", "two.line_id").alias("a"), F.greatest("one.line_id", "two.line_id").alias("b"))
    pairs = stage(pairs.distinct(), "line-pairs")

    both = pairs.join(texts.select(F.col("line_id").alias("a"), F.col("line").alias("one")), "a").join(
        texts.select(F.col("line_id").alias("b"), F.col("line").alias("two")), "b"
    )
    return both.filter(F.levenshtein("one", "two", max_edits) >= 0).select("a", "b")


def line_classes(documents: DataFrame, max_edits: int = MAX_EDITS, min_chars: int = MIN_CHARS) -> DataFrame:
    """(doc_id, at, class_id, n_links, first_doc, first_at) of every line of ``documents`` (doc_id, text) that stands in several places.

    Lines are equal if up to ``max_edits`` edits, directly or through other lines,
    turn one into the other. Of each class, the first line of the document with the
    smallest id is the original; it is returned too, and ``first_doc`` and ``first_at``
    name its place. ``at`` counts a text's lines from 0; ``n_links`` is the
    number of other wordings within ``max_edits`` of the line. Lines under
    ``min_chars`` characters are equal only to exact copies. Empty lines separate
    paragraphs and are left alone. Null texts have no lines; lines of rows without an id are compared but never reported;
    repeated rows are one document; other columns are ignored. Lines are identified by
    a 64-bit hash.
    """
    links = stage(similar_lines(documents, max_edits, min_chars), "line-links")
    degree = links.select(F.col("a").alias("line_id")).union(links.select("b")).groupBy("line_id").agg(F.count(F.lit(1)).alias("n_links"))
    # written, so that the lines meet them in plain joins, where adaptive execution splits a very common line
    known = stage(classes_of(links).withColumnRenamed("id", "line_id").join(degree, "line_id"), "line-classes")
    places = _lines(documents).filter("doc_id is not null").select("doc_id", "at", "line_id")
    named = places.join(known, "line_id", "left").select(
        "doc_id", "at", F.coalesce("class_id", "line_id").alias("class_id"), F.coalesce("n_links", F.lit(0)).alias("n_links")
    )
    named = stage(named, "line-places")
    # the original: least document, then least place in it
    inside = named.groupBy("class_id", "doc_id").agg(F.min("at").alias("first_at"), F.max("at").alias("last_at"))
    several = (F.count(F.lit(1)) > 1) | F.max(F.col("last_at") > F.col("first_at"))
    original = inside.groupBy("class_id").agg(F.min("doc_id").alias("first_doc"), several.alias("several")).filter("several")
    original = original.join(inside.select("class_id", F.col("doc_id").alias("first_doc"), "first_at"), ["class_id", "first_doc"])
    members = named.join(stage(original, "line-originals"), "class_id")
    return members.select("doc_id", "at", "class_id", "n_links", "first_doc", "first_at").distinct()


def repeated_lines(documents: DataFrame, max_edits: int = MAX_EDITS, min_chars: int = MIN_CHARS) -> DataFrame:
    """The rows of :func:`line_classes` without the originals: (doc_id, at, class_id, n_links) of every line that repeats an earlier one."""
    members = line_classes(documents, max_edits, min_chars)
    return members.filter("doc_id != first_doc or at != first_at").select("doc_id", "at", "class_id", "n_links")


def drop_repeated_lines(
    documents: DataFrame, max_edits: int = MAX_EDITS, min_chars: int = MIN_CHARS, least_left: float = 0.0
) -> DataFrame:
    """``documents`` without the lines that :func:`repeated_lines` reports; all columns stay.

    A text that repeats others throughout becomes empty. With ``least_left`` above 0, a row goes if
    less than this share of its characters is left: it was a near copy, and its few odd lines make no text. Lines that a
    text repeats itself count once for the share. All other rows stay, null texts included.
    """
    gone = repeated_lines(documents, max_edits, min_chars).groupBy("doc_id").agg(F.collect_set("at").alias("gone"))
    joined = documents.select("doc_id", F.struct("*").alias("row")).join(gone, "doc_id", "left")
    lines = F.split("row.text", "\n")
    rest = F.array_join(F.filter(lines, lambda _, i: ~F.array_contains("gone", i)), "\n")
    joined = joined.withColumn("rest", F.when(F.col("gone").isNull(), F.col("row.text")).otherwise(rest))
    if least_left > 0:
        own = F.length(F.array_join(F.array_distinct(lines), "\n"))
        joined = joined.filter(F.col("gone").isNull() | (F.length("rest") >= own * least_left))
    return joined.select(*[F.col("rest" if c.lower() == "text" else f"row.`{c}`").alias(c) for c in documents.columns])
